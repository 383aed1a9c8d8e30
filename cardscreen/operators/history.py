"""Validate and deduplicate staged history into ledger rows, accounting for every excluded row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, max_by, struct, xxhash64

from cardscreen.functions.keys import row_key
from cardscreen.functions.numbers import finite_or_null
from cardscreen.functions.times import parse_time
from cardscreen.operators.keyed import last_write_wins, lookup_join
from cardscreen.operators.projection import with_columns_once
from cardscreen.schemas import (
    HISTORY_FILE_SCHEMA,
    HISTORY_REJECTS_SCHEMA,
    LEDGER_KEY,
    LEDGER_VALUES,
    STAGED_HISTORY_SCHEMA,
)
from cardscreen.sources.delimited import parse_lines, skip_headers
from cardscreen.storage.scratch import materialize

# The ledger key with the timestamp first, so most sort comparisons resolve on the first column.
TIME_FIRST_KEY = ["transaction_dt", "card_id", "pos_id"]

_REJECT_REASON_SQL = """
    CASE WHEN coalesce(card_id, '') = '' THEN 'NO_CARD'
         WHEN coalesce(pos_id, '') = '' THEN 'NO_POS'
         WHEN parsed_dt IS NULL THEN 'BAD_TIME' END"""


def stage_files(lines: DataFrame) -> DataFrame:
    """Parse each history file line into a staged row, skipping each file's header."""
    return parse_lines(skip_headers(lines), HISTORY_FILE_SCHEMA).select(
        *STAGED_HISTORY_SCHEMA.names
    )


def _validate(staged: DataFrame) -> DataFrame:
    parsed = with_columns_once(staged, parsed_dt=parse_time(col("transaction_dt")))
    return parsed.withColumn("reason", expr(_REJECT_REASON_SQL))


def valid_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows with a complete key, cast to the ledger types and keeping ``line_no``."""
    typed_cols = {
        "transaction_dt": col("parsed_dt"),
        "amount": finite_or_null(col("amount")),
    }
    valid = _validate(staged).filter(isnull("reason"))
    return valid.withColumns(typed_cols).selectExpr(
        "line_no", *LEDGER_KEY, *LEDGER_VALUES
    )


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows missing a card, terminal or valid time, unchanged, with the reason."""
    return (
        _validate(staged)
        .filter(isnotnull("reason"))
        .select(*HISTORY_REJECTS_SCHEMA.names)
    )


def latest_per_payment(df: DataFrame, *order_cols: str) -> DataFrame:
    """Deduplicate by card, terminal and time, keeping the latest row by ``order_cols``."""
    return last_write_wins(df, TIME_FIRST_KEY, *order_cols)


def ledger_rows(staged: DataFrame) -> DataFrame:
    """Return the last valid row for each card, terminal and time, regardless of status."""
    return latest_per_payment(valid_rows(staged), "line_no").drop("line_no")


def with_row_key(ledger: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the published ledger columns: key, string ``row_key``, values and ``extra_cols``."""
    return ledger.select(
        *LEDGER_KEY, row_key().alias("row_key"), *LEDGER_VALUES, *extra_cols
    )


def quarantined_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows excluded from the ledger: rejected, exact duplicates or overwritten.

    Duplicate keys are rare. Counting key hashes finds them while shuffling little data, and only
    the rows with those hashes are then compared.
    """
    key = ["parsed_dt", "card_id", "pos_id"]
    is_valid = isnull("reason")
    validated = _validate(staged).withColumns(
        {"amount": finite_or_null(col("amount")), "key_hash": xxhash64(*key)}
    )
    duplicate_hashes = (
        validated.filter(is_valid).groupBy("key_hash").count().filter("count > 1")
    )
    candidates = materialize(
        lookup_join(validated, duplicate_hashes, "key_hash")
        .filter(~is_valid | isnotnull("count"))
        .select(
            "line_no",
            "transaction_dt",
            *key,
            "reason",
            struct(*LEDGER_VALUES).alias("row")
        )
    )

    valid = candidates.filter(is_valid)
    latest = valid.groupBy(*key).agg(
        F.max("line_no").alias("winner_line_no"),
        max_by("row", "line_no").alias("winner_row"),
    )
    superseded = (
        lookup_join(valid, latest, *key)
        .filter("line_no < winner_line_no")
        .withColumn("reason", expr("IF(row <=> winner_row, 'REPEAT', 'OVERWRITTEN')"))
    )
    quarantined = superseded.unionByName(
        candidates.filter(~is_valid), allowMissingColumns=True
    )
    return quarantined.select("line_no", *LEDGER_KEY, "reason", "winner_line_no")
