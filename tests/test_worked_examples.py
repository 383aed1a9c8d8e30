"""Tests for reports on small ledgers, with hand-computed results and threshold boundary cases."""

from random import Random

import pytest

from cardscreen.analytics import cards, networks, terminals
from cardscreen.analytics.clipping import clipped_limits
from cardscreen.analytics.velocity import VELOCITY_METRICS, card_velocity
from cardscreen.functions.times import DAY, HOUR
from cardscreen.operators.timelines import GROUP_ROWS_SETTING
from cardscreen.schemas import LEDGER_SCHEMA
from tests.building import at, make_df, payment, postcodes, collect_tuples

A_TO_B_KM = pytest.approx(111.18957696)


@pytest.fixture(params=["whole keys", "split keys"])
def either_way(spark, request):
    """Return a session that treats either no keys or all multi-row keys as hot keys."""
    session = spark.newSession()
    if request.param == "split keys":
        session.conf.set(GROUP_ROWS_SETTING, 1)
    return session


def ledger(spark, *rows):
    return make_df(spark, LEDGER_SCHEMA, rows)


def make_ledger_from_amounts(spark, **amounts):
    rows = [
        payment(second, card_id=card_id, amount=float(amount))
        for card_id, card_amounts in amounts.items()
        for second, amount in enumerate(card_amounts)
    ]
    return ledger(spark, *rows, payment(-1, amount=None), payment(-2, status="FRAUD"))


def test_clipping_iterates_until_no_outliers_are_removed(either_way):
    limits_df = clipped_limits(
        make_ledger_from_amounts(
            either_way,
            a=[5],
            b=[1, 3],
            d=[10] * 20 + [100, 10_000],
            e=[10] * 19 + [-90],
        )
    )
    assert collect_tuples(limits_df) == [
        ("a", 5, 1, 0, 0),
        ("b", 5, 2, 0, 0),
        ("d", 10, 20, 2, 2),
        ("e", pytest.approx(5 + 15 * 19**0.5), 20, 0, 0),
    ]


def test_outlier_equal_to_limit_is_not_clipped(either_way):
    # With nine equal amounts, a larger tenth is exactly three standard deviations above the mean.
    randint = Random(0).randint
    outliers = {f"{n:02}": randint(10**8, 10**10) / 100 for n in range(40)}
    amounts = {
        card_id: [randint(1, 50_000) / 100] * 9 + [outlier]
        for card_id, outlier in outliers.items()
    }
    limits = collect_tuples(
        clipped_limits(make_ledger_from_amounts(either_way, **amounts))
    )
    assert limits == [
        (card_id, outlier, 10, 0, 0) for card_id, outlier in outliers.items()
    ]


def test_velocity_windows_include_both_bounds_but_exclude_current_second(either_way):
    ledger_df = ledger(
        either_way,
        payment(0, amount=5.0),
        payment(0, pos_id="u", amount=None),
        payment(HOUR, amount=-2.0),
        payment(HOUR + 1, amount=1.0),
        payment(DAY, amount=3.0),
        payment(DAY + 1),
    )
    assert [
        row[1:]
        for row in collect_tuples(
            card_velocity(ledger_df), "transaction_dt", *VELOCITY_METRICS
        )
    ] == [
        (0, 0, 0, None, 0),
        (0, 0, 0, None, 0),
        (2, 2, 5, 5, 2),
        (1, 3, 5, 5, 2),
        (0, 4, 6, 5, 2),
        (1, 3, 4, 3, 1),
    ]


def test_duplicate_charges_match_on_terminal_and_amount_within_two_minutes(spark):
    midnight = 45_000
    repeated_charges = [
        payment(second) for second in (0, 120, 121, 242, midnight - 1, midnight)
    ]
    other_charges = [
        payment(1, amount=2.0),
        payment(2, pos_id="u"),
        payment(200, status="FRAUD"),
    ]
    refunds = [payment(second, amount=-1.0) for second in (3, 4)]
    duplicates_df = cards.duplicate_charges(
        ledger(spark, *repeated_charges, *other_charges, *refunds)
    )
    assert collect_tuples(
        duplicates_df, "transaction_dt", "previous_dt", "seconds"
    ) == [
        (at(120), at(0), 120),
        (at(121), at(120), 1),
        (at(midnight), at(midnight - 1), 1),
    ]


def test_card_is_dormant_after_sixty_full_days_of_inactivity(spark):
    ledger_df = ledger(
        spark,
        payment(0),
        payment(60 * DAY, postcode="B", pos_id="u", status="FRAUD"),
        payment(120 * DAY - 1, postcode="X", pos_id="v"),
        payment(182 * DAY - 2),
    )
    reactivations_df = cards.dormant_reactivations(ledger_df, postcodes(spark))
    assert collect_tuples(
        reactivations_df, "previous_dt", "silent_days", "km", "new_terminal", "status"
    ) == [
        (at(0), 60, A_TO_B_KM, True, "FRAUD"),
        (at(120 * DAY - 1), 61, None, False, "GENUINE"),
    ]


def test_common_points_of_purchase_use_thirty_day_lookback_from_first_fraud(spark):
    visits = {
        "a": -30 * DAY,
        "b": -1,
        "c": -5,
        "too early": -30 * DAY - 1,
        "too late": 0,
    }
    rows = [payment(second, card_id=card_id) for card_id, second in visits.items()]
    rows += [
        payment(s, card_id=c, pos_id="x", status="FRAUD")
        for c in visits
        for s in (0, 99)
    ]
    rows += [
        payment(-6),
        payment(-7, card_id="unharmed"),
        payment(-8, pos_id="one victim"),
    ]
    common_points_df = terminals.common_points_of_purchase(ledger(spark, *rows))
    assert collect_tuples(common_points_df) == [("t", 6, 3, 0.5, at(-30 * DAY), at(-1))]


def test_only_genuine_payment_ends_fraud_episode(either_way):
    ledger_df = ledger(
        either_way,
        payment(0, status="FRAUD", amount=None),
        payment(0, pos_id="u"),
        payment(1, status="FRAUD", amount=2.0),
        payment(2, status="PENDING"),
        payment(3, status="FRAUD", amount=3.0),
        payment(90 * DAY, status="FRAUD", pos_id="u", amount=None),
    )
    assert collect_tuples(cards.fraud_episodes(ledger_df)) == [
        ("c", 1, at(0), at(0), 1, 1, 0, None, at(0)),
        ("c", 2, at(1), at(90 * DAY), 3, 2, 5, at(0), None),
    ]


def test_location_history_starts_new_interval_on_return_and_ignores_unknown_postcodes(
    either_way,
):
    payments = [
        payment(second, postcode=postcode) for second, postcode in enumerate("AXAB")
    ]
    payments = ledger(either_way, *payments, payment(3, card_id="d"))
    assert collect_tuples(
        terminals.location_history(payments, postcodes(either_way))
    ) == [
        ("t", 1, "A", at(0), at(3), 2, None),
        ("t", 2, "B", at(3), at(3), 1, A_TO_B_KM),
        ("t", 3, "A", at(3), None, 1, A_TO_B_KM),
    ]


def test_risk_propagates_equally_through_terminal_regardless_of_payment_count(spark):
    # Terminal t always has a risk of 1, split equally between its two cards: each gets 0.85 / 2,
    # plus 0.15 for a seed card.
    ledger_df = ledger(
        spark,
        payment(0, status="FRAUD"),
        *[payment(second, card_id="d") for second in range(5)],
        *[
            payment(0, card_id="e", pos_id=terminal, status="FRAUD")
            for terminal in "uv"
        ],
        payment(0, card_id="f", pos_id="w", status="fraud"),
    )
    assert collect_tuples(networks.risk_propagation(ledger_df)) == [
        ("c", 1, True, pytest.approx(0.575)),
        ("d", 1, False, pytest.approx(0.425)),
        ("e", 2, True, pytest.approx(1)),
        ("f", 1, False, 0),
    ]
