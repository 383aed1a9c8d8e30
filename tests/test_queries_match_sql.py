"""Tests that each query matches its reference SQL, where one exists."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cardscreen.operators.timelines import GROUP_ROWS_SETTING
from cardscreen.queries.plain_sql import has_plain_sql, build_plain_sql
from cardscreen.queries.registry import all_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()

# Queries with a hot-key code path, mapped to a group size that triggers it on the dirty inputs.
HOT_KEY_LIMITS = {
    "backtest_rules": 60,
    "card_velocity": 40,
    "clipped_limits": 12,
    "fraud_episodes": 40,
    "fraud_hotspots": 3,
    "fraud_rings": 10,
    "linked_accounts": 10,
    "point_in_time_profiles": 8,
    "rank_genuine_transactions": 40,
    "repeated_message_verdicts": 40,
    "score_batch": 15,
    "score_stream_in_bulk": 40,
    "score_threshold_curve": 2,
    "similar_terminals": 20,
    "speed_limit_sweep": 40,
    "stream_late_events": 20,
    "terminal_location_history": 40,
}
REALISTIC_INPUT_QUERIES = [
    "apply_reviewed_files",
    "backtest_rules",
    "import_card_members",
    "load_history_files",
    "neighbourhood_fraud_rate",
    "quarantine_messages",
    "refresh_profiles",
    "score_batch",
    "screen_end_to_end",
]
CASES = (
    [(name, "dirty_folder", None) for name in QUERIES if has_plain_sql(name)]
    + [(name, "dirty_folder", limit) for name, limit in HOT_KEY_LIMITS.items()]
    + [(name, "small_folder", None) for name in REALISTIC_INPUT_QUERIES]
)


@pytest.fixture(scope="module")
def results(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, folder: str, group_limit: int | None) -> pa.Table:
        session = spark.newSession()
        if group_limit:
            session.conf.set(GROUP_ROWS_SETTING, group_limit)
        return QUERIES[name](session, folder).toArrow()

    selected = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, input_fixture, limit): pool.submit(
            run_query, name, request.getfixturevalue(input_fixture), limit
        )
        for name, input_fixture, limit in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: "-".join(map(str, filter(None, case)))
)
def test_query_matches_reference_sql(case, results, request):
    name, input_fixture, _ = case
    expected = run_sql(build_plain_sql(name), request.getfixturevalue(input_fixture))
    assert expected.num_rows, "the inputs should give the query something to find"
    assert_same_rows(results[case].result(), expected)
