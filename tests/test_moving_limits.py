"""Tests that slicing a hot card's timeline does not change its moving-limit verdicts."""

import random

import pytest

from cardscreen.config import DEFAULT_RULES
from cardscreen.operators.moving_limits import (
    CARD_STATES_SCHEMA,
    score_with_moving_limits,
)
from cardscreen.operators.timelines import SLICE, Timelines

PAYMENT_SCHEMA = (
    "card_id string, seq long, amount double, second long, lat double, lon double"
)
N_PAYMENTS = 280
INITIAL_STATE = (500, (0, 1.0, 1.0), [(-1, 90.0, 1), (-2, 10.0, 1)])


def varied(seq):
    return 5000.0 if seq % 7 == 0 else random.Random(seq).uniform(1, 100)


def nearly_all_declined(seq):
    return 50.0 if seq % 35 == 0 else 5000.0


def outcome(rows):
    verdicts = sorted(
        (row.seq, row.ucl, row.reason) for row in rows if row.seq is not None
    )
    return verdicts, max((row[SLICE], row.card) for row in rows if row.seq is None)[1]


@pytest.mark.parametrize(
    ("amount", "n_slices"), [(varied, 7), (nearly_all_declined, 4)]
)
def test_sliced_scoring_matches_unsliced_verdicts_and_state(
    spark, small_groups, amount, n_slices
):
    rows = [("c", seq, amount(seq), 60 * seq, 1.0, 1.0) for seq in range(N_PAYMENTS)]
    payments_df = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    states_df = spark.createDataFrame([("c", INITIAL_STATE)], CARD_STATES_SCHEMA)
    unsliced = Timelines.of(payments_df, ["card_id"], ["seq"], max_rows=0)
    sliced = Timelines.of(payments_df, ["card_id"], ["seq"])

    result = score_with_moving_limits(sliced, states_df, DEFAULT_RULES).collect()
    assert outcome(result) == outcome(
        score_with_moving_limits(unsliced, states_df, DEFAULT_RULES).collect()
    )
    assert len({row[SLICE] for row in result if row.seq is not None}) == n_slices
    assert outcome(result)[0][0][1] == pytest.approx(50 + 3 * 40)
