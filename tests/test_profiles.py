"""Tests for card limits and profiles, using histories small enough to verify by hand."""

import pytest

from cardscreen import Rules
from cardscreen.operators.limits import card_limits
from cardscreen.operators.profiles import build_profiles, merge_profiles
from cardscreen.schemas import (
    LEDGER_SCHEMA,
    MEMBERS_SCHEMA,
    PROFILES_SCHEMA,
    SCORES_SCHEMA,
)
from tests.building import at, make_df, payment, profile, collect_tuples

TEN_PAYMENTS = [payment(second, amount=10.0 * second) for second in range(1, 11)]

HISTORY_CASES = {
    "population deviation": ([payment(1, amount=100.0), payment(2, amount=300.0)], 500),
    "one payment is its own limit": ([payment(1, amount=70.0)], 70),
    "ten payments": (TEN_PAYMENTS, 141.168440),
    "older rows do not count": ([*TEN_PAYMENTS, payment(0, amount=900.0)], 141.168440),
    "fraud does not count": (
        [*TEN_PAYMENTS, payment(11, amount=900.0, status="FRAUD")],
        141.168440,
    ),
    "a tie for tenth counts": (
        [*TEN_PAYMENTS, payment(1, amount=10.0, pos_id="u")],
        141.772716,
    ),
    "a null amount takes a place": (
        [*TEN_PAYMENTS, payment(11, amount=None)],
        137.459667,
    ),
    "only null amounts give no limit": ([payment(1, amount=None)], None),
}


@pytest.fixture(scope="module")
def limits(spark):
    rows = [
        {**row, "card_id": case}
        for case, (history, _) in HISTORY_CASES.items()
        for row in history
    ]
    return dict(
        collect_tuples(
            card_limits(make_df(spark, LEDGER_SCHEMA, rows)), "card_id", "ucl"
        )
    )


@pytest.mark.parametrize("case", HISTORY_CASES)
def test_card_limit_matches_expected(case, limits):
    assert limits[case] == pytest.approx(HISTORY_CASES[case][1])


def test_limit_equals_amount_for_constant_history(spark):
    ledger_df = make_df(
        spark,
        LEDGER_SCHEMA,
        [payment(second, amount=123456789.1) for second in range(7)],
    )
    assert collect_tuples(card_limits(ledger_df), "stddev_amount", "ucl") == [
        (0.0, 123456789.1)
    ]


def test_limit_uses_configured_window_size_and_sigmas(spark):
    ledger_df = make_df(spark, LEDGER_SCHEMA, TEN_PAYMENTS)
    assert collect_tuples(
        card_limits(ledger_df, Rules(recent_n=2, sigmas=1)), "ucl"
    ) == [(100.0,)]


def test_profile_requires_genuine_history_score_row_and_cardholder(spark):
    ledger = [
        payment(1, card_id="listed"),
        payment(1, card_id="unlisted"),
        payment(1, card_id="only fraud", status="FRAUD"),
        payment(1, card_id="no score", member_id="unscored"),
        payment(1, card_id="no holder", member_id="stranger"),
    ]
    members = [
        ("a sibling", "m", None, "2001"),
        ("listed", "m", None, "2002"),
        ("x", "unscored"),
    ]
    scores = [("m", 700), ("m", None), ("m", 300), ("stranger", 700)]
    profiles_df = build_profiles(
        make_df(spark, LEDGER_SCHEMA, ledger),
        make_df(spark, MEMBERS_SCHEMA, members),
        make_df(spark, SCORES_SCHEMA, scores),
    )
    actual = collect_tuples(profiles_df, "card_id", "card_purchase_dt", "score")
    assert actual == [("listed", "2002", 300), ("unlisted", "2001", 300)]


def test_merge_upserts_profiles_without_deleting(spark):
    existing = [profile(city="Ayr"), profile(card_id="old")]
    updates = [
        profile(city="", score=None, transaction_dt=at(-5)),
        profile(card_id="new"),
    ]
    merged_df = merge_profiles(
        make_df(spark, PROFILES_SCHEMA, existing),
        make_df(spark, PROFILES_SCHEMA, updates),
    )
    assert collect_tuples(
        merged_df, "card_id", "city", "score", "transaction_dt", "change"
    ) == [
        ("c", "", 200, at(-5), "UPDATED"),
        ("new", None, 200, at(0), "INSERTED"),
        ("old", None, 200, at(0), "KEPT"),
    ]
