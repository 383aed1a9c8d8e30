"""Features that measure how a payment deviates from its card and terminal baselines.

Baselines aggregate payments of every status, so they never leak the label.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    rint,
    sin,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from cardscreen.functions.numbers import clamp, or_zero
from cardscreen.functions.rules import low_score
from cardscreen.functions.times import utc_hour, utc_month
from cardscreen.operators.keyed import lookup_join

# Grouping keys for each baseline level.
BASELINE_KEYS = {
    "card": ["card_id"],
    "terminal": ["pos_id"],
    "card_in_state": ["card_id", "state_name"],
}

# Prior standard deviation of log amounts, and its weight as a pseudo-count of payments.
_PRIOR_STDDEV = 0.7
_PRIOR_PAYMENTS = 4


def log_amount() -> Column:
    """Return the natural log of ``amount``, or null if it is not positive."""
    return when(col("amount") > 0, log("amount"))


def _baseline_aggregates() -> dict[str, Column]:
    return {
        "payments": count("*"),
        "amounts": count(log_amount()),
        "logs": F.sum(log_amount()),
        "squares": F.sum(log_amount() ** 2),
    }


def compute_baselines(df: DataFrame) -> dict[str, DataFrame]:
    """Aggregate all of ``df`` into one DataFrame per baseline level."""
    aggs = struct(*[expr.alias(name) for name, expr in _baseline_aggregates().items()])
    return {
        level: df.groupBy(*key).agg(aggs.alias(level))
        for level, key in BASELINE_KEYS.items()
    }


def with_baselines(df: DataFrame, baselines: Mapping[str, DataFrame]) -> DataFrame:
    """Join each baseline as a struct column, which is null for an unseen card or terminal."""
    for level, baseline in baselines.items():
        df = lookup_join(
            df, baseline, *[name for name in baseline.columns if name != level]
        )
    return df


def with_point_in_time_baselines(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add baselines computed from ``history`` before each row's month, as in a monthly refresh.

    The two card baselines share one table, which saves a shuffle of ``df``.
    """
    month = utc_month("transaction_dt")
    aggs = _baseline_aggregates()
    df = df.withColumn("month", month)
    history = history.withColumn("month", month)
    for levels in (["terminal"], ["card", "card_in_state"]):
        join_keys = [*BASELINE_KEYS[levels[-1]], "month"]
        monthly_stats = history.groupBy(*join_keys).agg(
            *[aggs[name].alias(name) for name in aggs]
        )
        for level in levels:
            window = Window.partitionBy(*BASELINE_KEYS[level]).orderBy(
                unix_date("month")
            )
            preceding = window.rangeBetween(Window.unboundedPreceding, -1)
            running_totals = struct(
                *[F.sum(name).over(preceding).alias(name) for name in aggs]
            )
            monthly_stats = monthly_stats.withColumn(level, running_totals)
        df = lookup_join(df, monthly_stats.select(*join_keys, *levels), *join_keys)
    return df


def amount_z_score(level: str) -> Column:
    """Return the log amount's z-score against a baseline, clamped to [-6, 6]; 0 if unknown."""
    baseline = col(level)
    mean = try_divide(baseline.logs, baseline.amounts)
    sum_sq = (
        baseline.squares - baseline.logs * mean + _PRIOR_PAYMENTS * _PRIOR_STDDEV**2
    )
    z_score = (log_amount() - mean) / sqrt(
        sum_sq / (baseline.amounts + _PRIOR_PAYMENTS)
    )
    return clamp(or_zero(z_score), 6.0)


def place_surprise() -> Column:
    """Return the negative log share of the card's payments in this state; 0 for a new card."""
    return log((or_zero("card.payments") + 1) / (or_zero("card_in_state.payments") + 1))


def fraud_features() -> dict[str, Column]:
    """Build non-null feature columns from a payment, its baselines and its ``score``."""
    hour = utc_hour("transaction_dt")
    amount = or_zero("amount")
    features = {
        "log_amount": log1p(least(F.abs(amount), lit(1e6))),
        "tiny_amount": (amount > 0) & (amount <= 2),
        "whole_amount": amount == rint(amount),
        "night": hour < 6,
        "hour_sine": sin(hour * (math.pi / 12)),
        "hour_cosine": cos(hour * (math.pi / 12)),
        "low_score": low_score("score"),
        "no_score": isnull("score"),
        "new_card": isnull("card.payments"),
        "card_activity": log1p(or_zero("card.payments")),
        "terminal_activity": log1p(or_zero("terminal.payments")),
        "new_state": isnull("card_in_state.payments"),
        "place_surprise": place_surprise(),
    }
    for level in ("card", "terminal"):
        z_score = amount_z_score(level)
        features[f"above_{level}_habit"] = greatest(z_score, lit(0.0))
        features[f"below_{level}_habit"] = greatest(-z_score, lit(0.0))
    return {name: expr.cast("double") for name, expr in features.items()}
