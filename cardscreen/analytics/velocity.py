"""Card velocity metrics over trailing windows before each payment.

Spark recomputes a sliding window frame for every row, which is quadratic for a high-volume card.
This module uses running aggregates instead, over one-day blocks with a one-day lookback.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lag, lead, lit, pmod, when

from cardscreen.functions.numbers import or_zero
from cardscreen.functions.times import DAY, HOUR, epoch_seconds
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.lookback import with_lookback_blocks
from cardscreen.operators.timelines import split_hot_keys
from cardscreen.schemas import LEDGER_KEY

VELOCITY_METRICS = [
    "payments_1h",
    "payments_24h",
    "amount_24h",
    "max_amount_24h",
    "terminals_24h",
]


def card_velocity(ledger: DataFrame) -> DataFrame:
    """Compute the card's velocity metrics over the hour and the 24 hours before each payment."""
    payments = ledger.select(
        *LEDGER_KEY, "amount", epoch_seconds("transaction_dt").alias("second")
    )
    split = split_hot_keys(payments, ["card_id"])
    if split is None:
        return _compute_velocity_per_card(payments)
    return _compute_velocity_per_card(split.ordinary).unionByName(
        _compute_velocity_per_second(split.hot)
    )


def _compute_velocity_per_card(payments: DataFrame) -> DataFrame:
    """Compute the metrics with a single shuffle by repartitioning on ``card_id``."""
    return _compute_window_metrics(
        _build_metric_contributions(payments.repartition("card_id"))
    ).select(*LEDGER_KEY, *VELOCITY_METRICS)


def _compute_velocity_per_second(payments: DataFrame) -> DataFrame:
    """Compute hot-key metrics, pre-aggregating per second to cap windows at ``2 * DAY`` rows."""
    by_second = _build_metric_contributions(payments).groupBy(
        "card_id", "block", "second", "borrowed"
    )
    sums = [
        F.sum(name).alias(name) for name in ("payments", "spent", "opens", "closes")
    ]
    metrics = _compute_window_metrics(
        by_second.agg(*sums, F.max("amount").alias("amount"))
    )
    enriched = lookup_join(
        payments,
        metrics.select("card_id", "second", *VELOCITY_METRICS),
        "card_id",
        "second",
    )
    return enriched.select(*LEDGER_KEY, *VELOCITY_METRICS)


def _build_metric_contributions(payments: DataFrame) -> DataFrame:
    """Compute each payment's contribution to the metrics of its own day and the next.

    A terminal is counted from the first payment of a card's session there until a day after the
    last. ``opens`` and ``closes`` flag those two payments; a gap of over a day ends a session.
    """
    second = col("second")
    terminal_window = Window.partitionBy("card_id", "pos_id", "block").orderBy(second)
    gaps = {
        "opens": second - lag(second).over(terminal_window),
        "closes": lead(second).over(terminal_window) - second,
    }
    return with_lookback_blocks(payments, lookback=DAY, block_seconds=DAY).withColumns(
        {
            "payments": lit(1),
            "spent": greatest("amount", lit(0.0)),
            **{name: when(gap <= DAY, 0).otherwise(1) for name, gap in gaps.items()},
        }
    )


def _compute_window_metrics(contributions: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("card_id", "block")
    is_lookback = col("borrowed")

    def running_agg(seconds_ago: int, aggregate: Column) -> Column:
        frame = block_window.orderBy("second").rangeBetween(
            Window.unboundedPreceding, -seconds_ago
        )
        return aggregate.over(frame)

    def trailing_count(entry_col: str, exit_col: str, seconds: int) -> Column:
        return or_zero(running_agg(1, F.sum(entry_col))) - or_zero(
            running_agg(seconds + 1, F.sum(exit_col))
        )

    def partial_aggs_24h(
        aggregate: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        """Aggregate the trailing 24 hours in two parts: the current day and the previous day."""
        lookback_window = block_window.orderBy(desc(pmod("second", lit(DAY))))
        current_day = when(~is_lookback, col(name))
        previous_day = when(is_lookback, col(name))
        return running_agg(1, aggregate(current_day)), aggregate(previous_day).over(
            lookback_window
        )

    metrics = {
        "payments_1h": trailing_count("payments", "payments", HOUR),
        "payments_24h": trailing_count("payments", "payments", DAY),
        "amount_24h": sum(map(or_zero, partial_aggs_24h(F.sum, "spent"))),
        "max_amount_24h": greatest(*partial_aggs_24h(F.max, "amount")),
        "terminals_24h": trailing_count("opens", "closes", DAY),
    }
    return contributions.withColumns(metrics).filter(~is_lookback)
