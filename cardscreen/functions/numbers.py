"""Numeric parsing and aggregation helpers shared by reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

# Stricter than Spark's casts, which also accept "NaN", "1d", hexadecimal and tabs.
_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, returning null if it is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match ``where``, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def or_zero(value: Column | str) -> Column:
    """Return the value, or 0 if it is null."""
    return coalesce(value, lit(0))


def clamp(value: Column, bound: float) -> Column:
    """Clamp a non-null value to the range ``[-bound, bound]``."""
    return greatest(lit(-bound), least(lit(bound), value))
