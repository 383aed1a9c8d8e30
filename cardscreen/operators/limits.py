"""Rank each card's genuine payments and compute its spending limit from the most recent ones."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, when

from cardscreen.config import DEFAULT_RULES, GENUINE, Rules
from cardscreen.functions.rules import is_genuine
from cardscreen.functions.times import MINUTE
from cardscreen.operators.timelines import group_row_limit

RANKED_COLUMNS = [
    "card_id",
    "pos_id",
    "transaction_dt",
    "member_id",
    "amount",
    "postcode",
]

# Caps the broadcast list of hot cards. Any card left out has under 1/100,000 of the rows.
_MAX_HOT_CARDS = 100_000
_HOT_CARD_BUCKET_SECONDS = 10 * MINUTE
_NEWEST_FIRST = "transaction_dt DESC, amount DESC NULLS LAST"


def ranking_sql(ledger_table: str, hot_card_threshold: int) -> str:
    """Build a query that returns all genuine rows with their per-card ``ranking``.

    Rows are ranked by time and then amount, both descending. To limit skew, a card with more than
    ``hot_card_threshold`` rows is ranked in ten-minute buckets, and each bucket's ranks are offset
    by the number of rows in later buckets.
    """
    columns = ", ".join(RANKED_COLUMNS)
    return f"""
        WITH genuine AS (
            SELECT {columns} FROM {ledger_table} WHERE status = '{GENUINE}'
        ), busy AS (
            SELECT card_id, count(*) AS busy_rows FROM genuine GROUP BY card_id
            HAVING busy_rows > {hot_card_threshold} ORDER BY busy_rows DESC, card_id LIMIT {_MAX_HOT_CARDS}
        ), dated AS (
            SELECT /*+ BROADCAST(busy) */ *,
                   IF(busy_rows IS NULL, 0, unix_seconds(transaction_dt) DIV {_HOT_CARD_BUCKET_SECONDS})
                       AS period
            FROM genuine LEFT JOIN busy USING (card_id)
        ), offsets AS (
            SELECT card_id, period,
                   sum(count(*)) OVER (PARTITION BY card_id ORDER BY period DESC) - count(*)
                       AS ahead
            FROM dated WHERE busy_rows IS NOT NULL GROUP BY card_id, period
        ), ranked AS (
            SELECT *, rank() OVER (PARTITION BY card_id, period ORDER BY {_NEWEST_FIRST}) AS place
            FROM dated
        )
        SELECT {columns}, int(place + coalesce(ahead, 0)) AS ranking
        FROM ranked LEFT JOIN offsets USING (card_id, period)"""


def rank_genuine(ledger: DataFrame) -> DataFrame:
    """Run :func:`ranking_sql` on a DataFrame of ledger rows."""
    spark = ledger.sparkSession
    return spark.sql(ranking_sql("{ledger}", group_row_limit(spark)), ledger=ledger)


def recent_genuine(ledger: DataFrame, recent_n: int, *extra_keys: str) -> DataFrame:
    """Return each card's genuine rows with a ``ranking`` of at most ``recent_n``, including ties.

    Spark applies the rank limit in each task before the shuffle, so hot cards cause no downstream
    skew. ``extra_keys`` are additional columns to partition the ranking by.
    """
    partition_by = ", ".join(["card_id", *extra_keys])
    ranking = expr(
        f"rank() OVER (PARTITION BY {partition_by} ORDER BY {_NEWEST_FIRST})"
    )
    ranked = ledger.filter(is_genuine()).withColumn("ranking", ranking)
    return ranked.filter(f"ranking <= {recent_n}")


def amount_statistics(
    amount: Column, over: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return a group's or window's mean and population stddev, exact if all amounts are equal."""
    aggs = [agg_func(amount) for agg_func in (F.min, F.max, avg, stddev_pop)]
    min_amount, max_amount, mean, stddev = (
        [agg.over(over) for agg in aggs] if over else aggs
    )
    all_equal = min_amount == max_amount
    return when(all_equal, min_amount).otherwise(mean), when(all_equal, 0.0).otherwise(
        stddev
    )


def card_limits(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the upper control limit and its statistics for each card with a genuine payment."""
    mean, stddev = amount_statistics(col("amount"))
    by_card = recent_genuine(ledger, rules.recent_n).groupBy("card_id")
    return by_card.agg(
        count("*").alias("recent_rows"),
        mean.alias("mean_amount"),
        stddev.alias("stddev_amount"),
        (mean + rules.sigmas * stddev).alias("ucl"),
    )


def latest_with_limit(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each card's latest genuine rows with its ``ucl``, using a single shuffle for both."""
    mean, stddev = amount_statistics(col("amount"), over=Window.partitionBy("card_id"))
    recent = recent_genuine(ledger, rules.recent_n)
    return recent.withColumn("ucl", mean + rules.sigmas * stddev).filter("ranking = 1")
