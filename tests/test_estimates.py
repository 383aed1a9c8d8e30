"""Tests that sketch estimates stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cardscreen.analytics.sketches import active_cards
from cardscreen.queries import investigations, monitoring
from cardscreen.queries.workbench import QueryContext
from cardscreen.streaming.feed import heavy_hitters
from tests.brute_force import run_reference_query
from tests.building import messages, payment, postcodes, collect_tuples


@pytest.fixture(params=["dirty_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_cards(spark, folder):
    cards = defaultdict(list)
    for row in run_reference_query("located_ledger", folder):
        cards[row["state_name"], row["transaction_dt"].date()].append(row["card_id"])
    estimates = collect_tuples(investigations.approx_active_cards(spark, folder))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(cards[key])) for key in cards
    )

    for state, day, _, estimate_1d, estimate_30d in estimates:
        window_days = [
            day - timedelta(offset) for offset in range(min(30, day.toordinal()))
        ]
        cards_30d = {card for d in window_days for card in cards.get((state, d), [])}
        assert estimate_1d == pytest.approx(
            len(set(cards[state, day])), rel=0.05, abs=2
        )
        assert estimate_30d == pytest.approx(len(cards_30d), rel=0.05, abs=2)


def test_active_cards_at_high_cardinality(spark):
    ledger = spark.range(400_000).selectExpr(
        "CAST(id % 300000 AS STRING) AS card_id",
        "'A' AS postcode",
        "timestamp_seconds(86400 * (id DIV 200000)) AS transaction_dt",
    )
    estimates = collect_tuples(
        active_cards(ledger, postcodes(spark)), "day", "cards_1d", "cards_30d"
    )
    assert estimates[1][1:] == pytest.approx((200_000, 300_000), rel=0.03)


def test_amount_quantiles(spark, folder):
    amounts = defaultdict(list)
    for row in run_reference_query("filter_genuine", folder):
        if row["amount"] is not None:
            amounts[row["pos_id"]].append(row["amount"])
    estimates = collect_tuples(investigations.approx_amount_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == sorted(
        (t, len(a), max(a)) for t, a in amounts.items()
    )

    for terminal, count, _, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts[terminal]
            assert (
                sum(a < estimate for a in amounts[terminal])
                <= (probability + 0.005) * count
            )
            assert (
                sum(a <= estimate for a in amounts[terminal])
                >= (probability - 0.005) * count
            )


def test_first_terminal_use(spark, folder):
    seen_pairs = {
        (row["card_id"], row["pos_id"])
        for row in run_reference_query("filter_genuine", folder)
    }
    flags = collect_tuples(investigations.approx_first_terminal_use(spark, folder))
    assert [row[0] for row in flags] == sorted(
        m["seq"] for m in run_reference_query("decode_messages", folder)
    )

    flagged_pairs = {row[1:3] for row in flags if row[3]}
    unseen_pairs = {row[1:3] for row in flags} - seen_pairs
    assert flagged_pairs <= unseen_pairs
    assert len(unseen_pairs - flagged_pairs) <= 0.02 * len(unseen_pairs) + 3


def assert_heavy_hitters(actual, payments):
    column_by_kind = {"CARD": "card_id", "TERMINAL": "pos_id", "POSTCODE": "postcode"}
    counts = Counter(
        (kind, row[column])
        for row in payments
        for kind, column in column_by_kind.items()
        if row[column] is not None
    )
    required = {
        item for item, count in counts.items() if count >= 0.005 * len(payments)
    }
    assert required <= {row[:2] for row in actual}
    for kind, item, estimate, total in actual:
        assert total == len(payments)
        assert counts[kind, item] >= 0.004 * total
        assert abs(estimate - counts[kind, item]) <= 0.001 * total


def test_heavy_hitters(spark, dirty_folder):
    actual = collect_tuples(monitoring.stream_heavy_hitters(spark, dirty_folder))
    assert_heavy_hitters(actual, run_reference_query("decode_messages", dirty_folder))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, dirty_folder):
    def make_card_id(n: int) -> str:
        return "just enough" if n % 200 == 0 else "too rare" if n % 260 == 1 else str(n)

    payments = [payment(n, card_id=make_card_id(n)) for n in range(40_000)]
    consumer = QueryContext(spark, dirty_folder).idle_consumer()
    consumer.topic.publish(messages(spark, payments))
    assert_heavy_hitters(
        collect_tuples(heavy_hitters(consumer).final_result()), payments
    )
