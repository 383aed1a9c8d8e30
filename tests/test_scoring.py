"""Tests that batch and streaming scoring produce the same manually verified verdicts."""

from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from cardscreen.operators import positions
from cardscreen.operators.scoring import score_payments
from cardscreen.operators.timelines import GROUP_ROWS_SETTING
from cardscreen.plans.profiles import merge_into_profiles
from cardscreen.queries.screening import stream_adaptive_limits, weekly_refresh_replay
from cardscreen.schemas import PAYMENTS_SCHEMA, PROFILES_SCHEMA, VERDICTS_SCHEMA
from cardscreen.sources.topic import FolderTopic
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming.consumer import Consumer
from cardscreen.streaming.screening import start_screening
from tests import brute_force
from tests.building import (
    collect_by_seq,
    make_df,
    messages,
    payment,
    postcodes,
    profile,
    collect_tuples,
)
from tests.comparing import assert_same_rows

# Each case holds the default profile's overrides (None for no profile), the amount, the payments
# as postcode@second in arrival order, and the expected reasons.
CASES = {
    "both boundaries pass": ({}, 500, "A@60", "OK"),
    "low score": ({"score": 199}, 1, "A@60", "LOW_SCORE"),
    "null score": ({"score": None}, 1, "A@60", "LOW_SCORE"),
    "over the limit": ({}, 500.01, "A@60", "OVER_UCL"),
    "null limit": ({"ucl": None}, 0.01, "A@60", "OVER_UCL"),
    "first rule wins": ({"score": 199}, 900, "C@1", "LOW_SCORE"),
    "unknown card": (None, 1, "A@60", "LOW_SCORE"),
    "just too fast": ({}, 1, "B@444", "SPEED"),
    "just slow enough": ({}, 1, "B@445", "OK"),
    "same place, same second": ({}, 1, "A@0", "OK"),
    "other place, same second": ({}, 1, "B@0", "SPEED"),
    "two postcodes at one point": ({"postcode": "D"}, 1, "E@0", "OK"),
    "an unknown postcode passes twice": ({}, 1, "X@1 C@2", "OK OK"),
    "fraud does not move the card": ({}, 1, "C@60 C@120 A@180", "SPEED SPEED OK"),
    "genuine does move it": ({}, 1, "B@445 A@446", "OK SPEED"),
    "late and too fast": ({}, 1, "B@-444", "SPEED"),
    "late and genuine winds back": ({}, 1, "A@-1000 B@1", "OK OK"),
    "a repeat can flip": ({}, 1, "A@10 B@455 B@20 A@10", "OK OK OK SPEED"),
}
CASE_PROFILES = [
    profile(card_id=name, **overrides)
    for name, (overrides, *_) in CASES.items()
    if overrides is not None
]
CASE_PAYMENTS = [
    payment(int(event[2:]), card_id=name, amount=float(amount), postcode=event[0])
    for name, (_, amount, events, _) in CASES.items()
    for event in events.split()
]


def score(spark, payments, profiles):
    sequenced = [{"seq": seq, **row} for seq, row in enumerate(payments)]
    Random(0).shuffle(sequenced)
    input_dfs = (
        make_df(spark, PAYMENTS_SCHEMA, sequenced),
        make_df(spark, PROFILES_SCHEMA, profiles),
        postcodes(spark),
    )
    return score_payments(*input_dfs).select(*VERDICTS_SCHEMA.names)


def make_random_payments(count: int, postcode_choices: str, step: int) -> list[dict]:
    choice = Random(1).choice
    return [
        payment(
            step * n,
            postcode=choice(postcode_choices),
            amount=choice([1.0, 1.0, 900.0]),
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def reasons(spark):
    return collect_tuples(
        score(spark, CASE_PAYMENTS, CASE_PROFILES), "seq", "card_id", "reason"
    )


@pytest.mark.parametrize("case", CASES)
def test_verdict_reasons_match_expected(case, reasons):
    assert [reason for _, card_id, reason in reasons if card_id == case] == CASES[case][
        3
    ].split()


@pytest.mark.parametrize("batches", [1, 5])
def test_streaming_matches_batch_regardless_of_micro_batch_count(
    spark, warehouse: Warehouse, batches
):
    merge_into_profiles(
        make_df(spark, PROFILES_SCHEMA, CASE_PROFILES), warehouse, through=0
    )
    warehouse.postcodes.replace(postcodes(spark))
    topic = FolderTopic(spark, warehouse.path("topic"), files_per_batch=2)
    topic.publish(messages(spark, CASE_PAYMENTS), batches)
    start_screening(Consumer(topic, warehouse)).awaitTermination()

    assert warehouse.screened.last_batch_no() == batches
    expected_df = score(spark, CASE_PAYMENTS, CASE_PROFILES)
    assert_same_rows(warehouse.verdicts().select(*VERDICTS_SCHEMA.names), expected_df)


def test_removing_fraud_does_not_change_other_verdicts(spark):
    payments = make_random_payments(200, "AABBCX", step=150)
    statuses = collect_by_seq(score(spark, payments, [profile()]), "status")
    genuine = [row for row, status in zip(payments, statuses) if status == "GENUINE"]
    assert 0 < len(genuine) < len(payments)
    assert set(collect_by_seq(score(spark, genuine, [profile()]), "status")) == {
        "GENUINE"
    }


def test_position_state_is_preserved_across_arrow_batches(spark):
    payments = make_random_payments(100, "ABC", step=150) + CASE_PAYMENTS
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    small_batch_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 500)
    profiles = [profile(), *CASE_PROFILES]
    assert_same_rows(
        score(small_batch_session, payments, profiles), score(spark, payments, profiles)
    )


def test_hot_card_scoring_is_exact_when_position_scans_never_converge(
    spark, small_groups, monkeypatch
):
    # Once the card moves to C, every payment at A fails the speed rule, while a scan that
    # starts from A stays at A.
    payments = [
        payment(9000, postcode="C"),
        *[payment(9000, postcode=p) for p in "AC" * 400],
    ]
    expected = ["OK" if row["postcode"] == "C" else "SPEED" for row in payments]
    walk_spy = Mock(wraps=positions._walk)
    monkeypatch.setattr(positions, "_walk", walk_spy)
    assert collect_by_seq(score(spark, payments, [profile()]), "reason") == expected
    assert walk_spy.call_count <= 5 < len(payments) / small_groups


@pytest.mark.parametrize(
    "query, simulation",
    [
        (stream_adaptive_limits, brute_force.adaptive_verdicts),
        (weekly_refresh_replay, brute_force.weekly_verdicts),
    ],
)
def test_moving_limits_match_brute_force_simulation(
    spark, dirty_folder, query, simulation
):
    verdicts = query(spark, dirty_folder).toArrow()
    assert_same_rows(
        verdicts, pa.Table.from_pylist(simulation(dirty_folder), verdicts.schema)
    )


def test_weekly_replay_matches_simulation_when_hot_cards_are_split(
    spark, dirty_folder, small_groups
):
    spark.conf.set(GROUP_ROWS_SETTING, 12)
    verdicts = weekly_refresh_replay(spark, dirty_folder)
    assert (
        max(collect_tuples(verdicts.groupBy("card_id", "week_start").count(), "count"))[
            0
        ]
        > 12
    )
    verdicts = verdicts.toArrow()
    expected = brute_force.weekly_verdicts(dirty_folder)
    assert_same_rows(verdicts, pa.Table.from_pylist(expected, verdicts.schema))


def test_adaptive_limits_match_simulation_when_hot_cards_are_split(
    spark, dirty_folder, small_groups
):
    verdicts = stream_adaptive_limits(spark, dirty_folder)
    # There are three micro-batches, so this card exceeds the per-task row limit in at least one.
    assert (
        max(collect_tuples(verdicts.groupBy("card_id").count(), "count"))[0]
        > 3 * small_groups
    )
    verdicts = verdicts.toArrow()
    expected = brute_force.adaptive_verdicts(dirty_folder)
    assert_same_rows(verdicts, pa.Table.from_pylist(expected, verdicts.schema))
