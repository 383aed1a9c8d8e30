"""Intermediate transformations from raw history to profiles, for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from cardscreen.config import DEFAULT_RULES
from cardscreen.functions import keys, times
from cardscreen.functions.rules import is_genuine
from cardscreen.operators import history, limits, profiles
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import LEDGER_KEY


def _parse_history_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    parsed = times.parse_time(col("transaction_dt")).alias("parsed_dt")
    return (
        QueryContext(spark, folder)
        .history()
        .select("line_no", "transaction_dt", parsed)
    )


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history line's raw timestamp and its parsed value, which is null if invalid."""
    return _parse_history_timestamps(spark, folder)


def epoch_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history line's timestamp as epoch seconds, sortable across input formats."""
    seconds = times.epoch_seconds("parsed_dt").alias("epoch_seconds")
    return _parse_history_timestamps(spark, folder).select("line_no", seconds)


def format_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history line's timestamp in the canonical format used in row keys."""
    canonical = times.format_time("parsed_dt").alias("canonical_dt")
    return _parse_history_timestamps(spark, folder).select("line_no", canonical)


def struct_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid history lines for each ledger key."""
    valid_df = history.valid_rows(QueryContext(spark, folder).history())
    by_key = valid_df.groupBy(keys.struct_key().alias("key"))
    return by_key.agg(count("*").alias("lines")).select("key.*", "lines")


def string_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row key of each valid history line."""
    valid_df = history.valid_rows(QueryContext(spark, folder).history())
    return valid_df.select("line_no", keys.row_key().alias("row_key"))


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid history lines by ledger key, keeping the last line."""
    valid_df = history.valid_rows(QueryContext(spark, folder).history())
    return history.latest_per_payment(valid_df, "line_no")


def project_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Project every valid history line onto the ledger schema, before deduplication."""
    return history.with_row_key(
        history.valid_rows(QueryContext(spark, folder).history()), "line_no"
    )


def filter_genuine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger rows used to build profiles: those whose status is exactly GENUINE."""
    return QueryContext(spark, folder).ledger().filter(is_genuine())


def rank_by_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each card's genuine payments by recency, returning the rank and both sort columns."""
    ranked = limits.rank_genuine(QueryContext(spark, folder).stored_ledger())
    return ranked.select(*LEDGER_KEY, "amount", "ranking")


def recent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's last ten genuine payments (including ties), which determine its limit."""
    recent = limits.recent_genuine(
        QueryContext(spark, folder).ledger(), DEFAULT_RULES.recent_n
    )
    return recent.select(*limits.RANKED_COLUMNS, "ranking")


def latest_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's latest genuine payment (including ties), which determines its position."""
    latest = limits.recent_genuine(QueryContext(spark, folder).ledger(), 1)
    return latest.select(*limits.RANKED_COLUMNS)


def card_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean of each card's recent genuine amounts."""
    return limits.card_limits(QueryContext(spark, folder).ledger()).select(
        "card_id", "mean_amount"
    )


def card_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Return the population standard deviation of each card's recent genuine amounts."""
    return limits.card_limits(QueryContext(spark, folder).ledger()).select(
        "card_id", "stddev_amount"
    )


def card_ucl(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upper control limit of each card that has one."""
    all_limits = limits.card_limits(QueryContext(spark, folder).ledger())
    return all_limits.filter(isnotnull("ucl")).select("card_id", "ucl")


def join_card_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Join each card's latest genuine payments to its limit."""
    latest = limits.latest_with_limit(QueryContext(spark, folder).ledger())
    return latest.select(*LEDGER_KEY, "amount", "ucl")


def join_member_score(spark: SparkSession, folder: str) -> DataFrame:
    """Join each card's latest genuine payments to the member's score, where a score row exists."""
    ctx = QueryContext(spark, folder)
    scored = profiles.with_member_score(
        limits.recent_genuine(ctx.ledger(), 1), ctx.scores()
    )
    return scored.select(*LEDGER_KEY, "member_id", "score")


def join_card_member(spark: SparkSession, folder: str) -> DataFrame:
    """Join each card's latest genuine payments to the member's details, where they exist."""
    ctx = QueryContext(spark, folder)
    latest = limits.recent_genuine(ctx.ledger(), 1).select(*LEDGER_KEY, "member_id")
    return profiles.with_holder_details(latest, ctx.members())
