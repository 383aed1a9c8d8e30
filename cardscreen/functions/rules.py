"""Expressions for the three screening rules and the resulting verdict."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from cardscreen.config import (
    AMOUNT_TOLERANCE,
    DEFAULT_RULES,
    FRAUD,
    GENUINE,
    LOW_SCORE,
    OK,
    OVER_UCL,
    SPEED,
    Rules,
)
from cardscreen.functions.numbers import or_zero


def is_genuine(status_col: str = "status") -> Column:
    """Check whether the status is exactly GENUINE. Never returns null."""
    return expr(f"{status_col} <=> '{GENUINE}'")


def is_fraud(status_col: str = "status") -> Column:
    """Check whether the status is exactly FRAUD. Never returns null."""
    return expr(f"{status_col} <=> '{FRAUD}'")


def is_labelled(status_col: str = "status") -> Column:
    """Check whether the status is GENUINE or FRAUD. Never returns null."""
    return is_genuine(status_col) | is_fraud(status_col)


def low_score(score: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a credit score is below the minimum. A null score counts as 0."""
    return or_zero(score) < rules.min_score


def over_limit(amount: Column, ucl: Column | str) -> Column:
    """Check whether an amount exceeds the card's upper control limit. A null limit counts as 0."""
    return amount - or_zero(ucl) > AMOUNT_TOLERANCE


def too_fast(speed: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a travel speed exceeds ``rules.max_speed``."""
    return speed > rules.max_speed


def first_triggered_rule(
    is_low_score: Column, is_over_limit: Column, is_too_fast: Column
) -> Column:
    """Return the reason code of the first triggered rule, or OK if there is none."""
    return (
        when(is_low_score, LOW_SCORE)
        .when(is_over_limit, OVER_UCL)
        .when(is_too_fast, SPEED)
        .otherwise(OK)
    )


def status_from_reason(reason: Column) -> Column:
    """Return GENUINE if the reason is OK, otherwise FRAUD."""
    return when(reason == OK, GENUINE).otherwise(FRAUD)
