"""Parsing, formatting and bucketing of payment timestamps.

All timestamps are UTC with second precision. Nothing here depends on the session time zone.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# The two accepted formats: day-month-year from terminals, year-month-day from stored text.
_DAY_FIRST_PATTERN = r"\A(\d\d?)-(\d\d?)-((?!0000)\d{4}) (\d\d?:\d\d?:\d\d?)\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp, returning null for invalid dates or extra characters."""
    year_first = when(
        text.rlike(_DAY_FIRST_PATTERN),
        regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4"),
    ).when(text.rlike(_YEAR_FIRST_PATTERN), text)
    return concat(year_first, lit("Z")).try_cast("timestamp")


def epoch_seconds(instant: Column | str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return unix_seconds(instant)


def format_time(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, as used in row keys."""
    wall_clock = timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )
    return wall_clock.cast("string")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the absolute difference between two timestamps in whole seconds."""
    return F.abs(epoch_seconds(end) - epoch_seconds(start))


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return floor(epoch_seconds(instant) / bucket_seconds)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_bucket(instant, HOUR), lit(24)).cast("int")


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal."""
    return lit(datetime.combine(day, time.min, timezone.utc))
