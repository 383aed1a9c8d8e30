"""Tests for the jobs' shuffle volume when tables are too large to broadcast."""

import re
from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import broadcast, expr

from cardscreen import schemas
from cardscreen.learning.classifier import labelled_examples
from cardscreen.operators import keyed
from cardscreen.plans.ledger import load_history_files
from cardscreen.plans.profiles import refresh_profiles
from cardscreen.plans.replay import replay_with_weekly_refresh
from cardscreen.plans.upkeep import archive_ledger
from cardscreen.queries.screening import live_screening
from cardscreen.sources.topic import FolderTopic
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming.consumer import Consumer
from tests.building import (
    collect_by_seq,
    make_df,
    messages,
    payment,
    postcodes,
    collect_tuples,
)

N_STORED_ROWS = 300


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture
def broadcasts_by_size(session) -> None:
    """Restore Spark's default size threshold for automatic broadcast joins."""
    session.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def loaded(session, tmp_path) -> Warehouse:
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    warehouse.upsert_ledger(
        make_df(session, schemas.LEDGER_SCHEMA, map(payment, range(N_STORED_ROWS)))
    )
    return warehouse


@pytest.fixture
def streamed(loaded) -> Warehouse:
    """Append two verdicts: one updates a stored payment, the other inserts into the same month."""
    loaded.declare_screening()
    verdicts = [
        payment(second, seq=second, status="FRAUD") for second in (0, N_STORED_ROWS)
    ]
    loaded.screened.append(
        make_df(loaded.spark, schemas.SCREENED_MESSAGES_SCHEMA, verdicts), "late"
    )
    return loaded


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written after this fixture is set up."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


def collect_exchange_nodes(df: DataFrame, node_name: str = "Exchange") -> list:
    """Execute a query and return the physical plan nodes named `node_name`."""

    def traverse(node) -> Iterator:
        yield node
        for child_index in range(node.children().size()):
            yield from traverse(node.children().apply(child_index))

    df.collect()
    nodes = traverse(df._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName() == node_name]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a query and return the number of rows written by each shuffle."""
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in collect_exchange_nodes(df)
    ]


def collect_statuses(ledger_df: DataFrame) -> list[str]:
    return [
        status for _, status in collect_tuples(ledger_df, "transaction_dt", "status")
    ]


def test_ledger_view_does_not_shuffle_full_month_for_late_verdict(streamed):
    ledger_df = streamed.spark.table(streamed.name("ledger"))
    assert sum(get_shuffle_row_counts(ledger_df)) < N_STORED_ROWS / 10
    assert collect_statuses(ledger_df) == [
        "FRAUD",
        *["GENUINE"] * (N_STORED_ROWS - 1),
        "FRAUD",
    ]


def test_anti_join_with_saturated_bitmap_removes_only_matching_keys(
    session, monkeypatch
):
    monkeypatch.setattr(keyed, "_SIEVE_WORDS", 1)
    df = make_df(session, "id long", [(key,) for key in [*range(100), 99, None]])
    keys_df = make_df(session, "id int", [(key,) for key in [*range(97), 0, None]])
    assert collect_tuples(keyed.anti_join(df, keys_df, ["id"])) == [
        (97,),
        (98,),
        (99,),
        (99,),
        (None,),
    ]


def test_archived_rows_are_written_and_read_without_shuffle(loaded, written):
    archive_ledger(loaded, date(2024, 2, 1))
    full_df = loaded.whole_ledger()
    assert (
        max(size for df in [*written, full_df] for size in get_shuffle_row_counts(df))
        < N_STORED_ROWS / 10
    )
    assert (loaded.archive.read().count(), full_df.count()) == (
        N_STORED_ROWS - 10,
        N_STORED_ROWS,
    )


def test_weekly_refresh_shuffles_recent_rows_of_inactive_cards_once(session, written):
    inactive_card_payments = [
        payment(second, card_id=str(second // 10)) for second in range(N_STORED_ROWS)
    ]
    ledger_df = make_df(
        session,
        schemas.LEDGER_SCHEMA,
        [payment(0, amount=9.0), *inactive_card_payments],
    )
    # Each week's message overwrites the card's only payment, which sets the next week's limit.
    messages_df = messages(
        session, [payment(0, amount=amount) for amount in (7.0, 5.0, 6.0)]
    )
    weekly_df = messages_df.withColumn(
        "arrived_at", expr("timestampadd(WEEK, seq, arrived_at)")
    )
    members_df = make_df(session, schemas.MEMBERS_SCHEMA, [("c", "m")])
    scores_df = make_df(session, schemas.SCORES_SCHEMA, [("m", 200)])
    verdicts_df = replay_with_weekly_refresh(
        weekly_df, ledger_df, members_df, scores_df, postcodes(session)
    )
    assert collect_by_seq(verdicts_df, "ucl") == [9.0, 7.0, 5.0]
    n_initial_shuffles, n_refreshes = 3, 2
    large_shuffles = [
        size
        for df in written
        for size in get_shuffle_row_counts(df)
        if size >= N_STORED_ROWS
    ]
    assert len(large_shuffles) == n_initial_shuffles + n_refreshes


def test_large_batch_is_not_broadcast(session):
    batch_df = session.range(200_000).selectExpr("id % 3 AS id")
    matched_df = keyed.with_keys_of(
        session.range(10), batch_df, ["id"], batch_df.count()
    )
    assert not collect_exchange_nodes(matched_df, "BroadcastExchange")
    assert collect_tuples(matched_df) == [(0,), (1,), (2,)]


def test_large_low_cardinality_batch_is_not_auto_broadcast(session, broadcasts_by_size):
    batch_df = session.range(200_000).selectExpr("nullif(id % 3, 2) AS id")
    lookup_df = make_df(session, "id long", [(key,) for key in (0, 1, 1, 2, None)])
    matched_df = keyed.with_keys_of(lookup_df, batch_df, ["id"], batch_df.count())
    assert not collect_exchange_nodes(matched_df, "BroadcastExchange")
    assert collect_tuples(matched_df) == [(0,), (1,), (1,)]


def test_delivery_shuffles_only_upsert_candidates(loaded, written):
    lines = ["header", *(f"c,m,2,A,{pos},15-01-2024 11:30:00,FRAUD" for pos in "tu")]
    delivery_df = make_df(
        loaded.spark,
        schemas.FILE_LINES_SCHEMA,
        [(n, "f", line) for n, line in enumerate(lines)],
    )
    ledger_df = load_history_files(delivery_df, loaded)
    assert (
        max(size for df in [*written, ledger_df] for size in get_shuffle_row_counts(df))
        < N_STORED_ROWS / 10
    )
    origin_counts = collect_tuples(ledger_df.groupBy("origin").count())
    assert origin_counts == [
        ("HISTORY", N_STORED_ROWS - 1),
        ("INSERTED", 1),
        ("REPLACED", 1),
    ]


def test_examples_are_shuffled_once_each_by_member_terminal_and_card(loaded, written):
    scores_df = make_df(loaded.spark, schemas.SCORES_SCHEMA, [("m", 200)])
    examples_df = labelled_examples(
        loaded.ledger(), scores_df, broadcast(postcodes(loaded.spark))
    )
    assert examples_df.count() == N_STORED_ROWS
    assert [size for df in written for size in get_shuffle_row_counts(df)].count(
        N_STORED_ROWS
    ) == 3


def test_late_verdict_upsert_does_not_shuffle_full_month(streamed, written):
    streamed.upsert_ledger()
    assert (
        sum(size for df in written for size in get_shuffle_row_counts(df))
        < N_STORED_ROWS / 10
    )
    assert collect_statuses(streamed.ledger_table.read()) == [
        "FRAUD",
        *["GENUINE"] * (N_STORED_ROWS - 1),
        "FRAUD",
    ]


def test_full_ledger_read_broadcasts_only_verdict_bitmap(streamed, broadcasts_by_size):
    ledger_df = streamed.whole_ledger()
    broadcasts = collect_exchange_nodes(ledger_df, "BroadcastExchange")
    assert {tuple(node.schema().fieldNames()) for node in broadcasts} == {
        ("_word", "_bits")
    }
    assert collect_statuses(ledger_df) == [
        "FRAUD",
        *["GENUINE"] * (N_STORED_ROWS - 1),
        "FRAUD",
    ]


def test_live_refresh_between_large_batches_does_not_broadcast_keys(
    loaded, broadcasts_by_size, written, monkeypatch
):
    monkeypatch.setattr(keyed, "_MOST_BROADCAST_KEYS", 0)
    spark = loaded.spark
    loaded.postcodes.replace(postcodes(spark))
    loaded.members.replace(make_df(spark, schemas.MEMBERS_SCHEMA, [("c", "m")]))

    def refresh(score: int) -> None:
        loaded.scores.replace(make_df(spark, schemas.SCORES_SCHEMA, [("m", score)]))
        refresh_profiles(loaded)

    refresh(score=200)
    with live_screening(
        Consumer(FolderTopic(spark, loaded.path("topic")), loaded)
    ) as send_batch:
        send_batch(messages(spark, [payment(0)]))
        refresh(score=199)
        send_batch(messages(spark, [payment(N_STORED_ROWS)], first_seq=1))
    assert collect_by_seq(loaded.verdicts(), "reason") == ["OK", "LOW_SCORE"]
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in written)
    joins = set(re.findall(r"(\w+Join) .*, (LeftSemi|LeftAnti)", plans))
    assert joins == {("SortMergeJoin", "LeftSemi"), ("SortMergeJoin", "LeftAnti")}


def test_refresh_does_not_broadcast_cardholders_scores_or_positions(
    loaded, broadcasts_by_size, written
):
    spark = loaded.spark
    loaded.members.replace(make_df(spark, schemas.MEMBERS_SCHEMA, [("c", "m")]))
    loaded.scores.replace(make_df(spark, schemas.SCORES_SCHEMA, [("m", 200)]))
    refresh_profiles(loaded)
    position_updates = [payment(N_STORED_ROWS, seq=7, postcode="B")]
    loaded.screened.append(
        make_df(spark, schemas.SCREENED_MESSAGES_SCHEMA, position_updates), "moved"
    )

    written.clear()
    profiles_df = refresh_profiles(loaded)
    broadcasts = [
        node
        for df in written
        for node in collect_exchange_nodes(df, "BroadcastExchange")
    ]
    assert {tuple(node.schema().fieldNames()) for node in broadcasts} == {
        ("_word", "_bits")
    }
    assert collect_tuples(profiles_df, "card_id", "score", "postcode", "last_seq") == [
        ("c", 200, "B", 7)
    ]
