"""Apply the screening rules to a batch of payments."""

from collections.abc import Iterator
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.geo import great_circle_km, travel_speed
from cardscreen.functions.rules import (
    first_triggered_rule,
    low_score,
    over_limit,
    status_from_reason,
    too_fast,
)
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.positions import follow_positions
from cardscreen.operators.postcodes import with_coordinates
from cardscreen.operators.timelines import Timelines
from cardscreen.storage.scratch import materialize

RULE_FLAGS = ["low_score", "over_ucl", "too_fast"]

_POSITION_TYPE = "struct<postcode: string, second: long, lat: double, lon: double>"


def with_position(df: DataFrame, postcodes: DataFrame, output_col: str) -> DataFrame:
    """Add a struct with each row's postcode, epoch second and coordinates."""
    position_expr = (
        "struct(postcode, unix_seconds(transaction_dt), point.lat, point.lon)"
    )
    geocoded = with_coordinates(df, postcodes)
    return geocoded.withColumn(
        output_col, expr(position_expr).cast(_POSITION_TYPE)
    ).drop("point")


def with_limits(
    payments: DataFrame, profiles: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Add the profile's ``score`` and ``ucl`` (0 if null or missing), plus any ``extra_cols``."""
    enriched = lookup_join(
        payments, profiles.select("card_id", "score", "ucl", *extra_cols), "card_id"
    )
    return enriched.fillna(0, ["score", "ucl"])


def build_card_timelines(payments: DataFrame) -> Timelines:
    """Group payments into per-card timelines ordered by ``seq``."""
    return Timelines.of(payments, ["card_id"], ["seq"])


def apply_fixed_rules(
    payments: Timelines,
    profiles: DataFrame,
    postcodes: DataFrame,
    rules: Rules,
    *extra_cols: str
) -> Iterator[Timelines]:
    """Apply the order-independent score and limit rules, and add the speed rule's inputs.

    Yields the regular cards first, whose join can share a shuffle with the subsequent sort. Any hot
    cards follow, joined only to their own small set of profiles. ``extra_cols`` are additional
    profile columns to include.
    """
    start_states = with_position(profiles, postcodes, "position")
    start_states = start_states.selectExpr(
        "card_id", "score", "ucl", "position", *extra_cols
    )
    for part in payments.parts():
        rows = with_position(part.rows, postcodes, "here")
        if part.sliced:
            hot_cards = part.rows.select("card_id").distinct()
            rows = lookup_join(
                rows, materialize(hot_cards.join(start_states, "card_id")), "card_id"
            )
        else:
            rows = rows.join(start_states, "card_id", "left")
        rows = rows.fillna(0, ["score", "ucl"]).withColumns(_fixed_rule_columns(rules))
        yield replace(part, rows=rows)


def score_payments(
    payments: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score each card's payments in ``seq`` order, starting from its profile.

    Returns the payment columns, the verdict, its supporting values, and one flag per rule showing
    whether that rule triggered, independently of the others.
    """
    parts = apply_fixed_rules(
        build_card_timelines(payments), profiles, postcodes, rules
    )
    scanned = reduce(DataFrame.unionByName, map(follow_positions, parts))
    verdict_cols = _verdict_columns(rules)
    output_cols = [
        *payments.columns,
        "score",
        "ucl",
        "low_score",
        "over_ucl",
        *verdict_cols,
    ]
    return scanned.withColumns(verdict_cols).selectExpr(output_cols)


def screen_payments(
    payments: Timelines,
    states: DataFrame,
    postcodes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score payments like :func:`score_payments`, resuming from earlier batches' card ``states``.

    ``seconds_late`` is how far a payment's event time lags the latest one already seen for its card.
    """
    state_cols = ["profile_version", "latest_second"]
    parts = apply_fixed_rules(payments, states, postcodes, rules, *state_cols)
    parts = (part.with_running_maxima(reached=col("here.second")) for part in parts)
    scanned = reduce(DataFrame.unionByName, map(follow_positions, parts))
    progress_cols = {
        "seconds_late": expr("greatest(reached, latest_second) - here.second"),
        "profile_version": expr("coalesce(profile_version, 0)"),
    }
    return scanned.withColumns(_verdict_columns(rules) | progress_cols)


@cache
def _fixed_rule_columns(rules: Rules) -> dict[str, Column]:
    is_low_score = low_score("score", rules)
    is_over_limit = over_limit(col("amount"), "ucl")
    return {
        "low_score": is_low_score,
        "over_ucl": is_over_limit,
        "eligible": ~is_low_score & ~is_over_limit,
        "max_speed": lit(float(rules.max_speed)),
    }


@cache
def _verdict_columns(rules: Rules) -> dict[str, Column]:
    origin = col("position")
    destination = col("here")
    eligible = col("eligible")
    speed = travel_speed(
        great_circle_km(origin, destination), F.abs(destination.second - origin.second)
    )
    reason = first_triggered_rule(col("low_score"), col("over_ucl"), ~col("moves"))
    return {
        "too_fast": when(eligible, ~col("moves")).otherwise(too_fast(speed, rules)),
        "last_postcode": origin.postcode,
        "last_dt": timestamp_seconds(origin.second),
        "speed": when(eligible, speed),
        "reason": reason,
        "status": status_from_reason(reason),
    }
