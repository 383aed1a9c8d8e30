"""Streaming data quality jobs: quarantine, deduplication, latency metrics and heavy hitters."""

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from cardscreen.functions.times import HOUR, epoch_seconds, utc_day
from cardscreen.operators.messages import validate_messages, get_rejected_messages
from cardscreen.schemas import LEDGER_KEY
from cardscreen.streaming.consumer import Consumer, RunningJob

_HEAVY_HITTER_COLUMNS = {
    "CARD": "card_id",
    "TERMINAL": "pos_id",
    "POSTCODE": "postcode",
}


def quarantine_messages(consumer: Consumer) -> RunningJob:
    """Store every malformed message once, unchanged and with its reject reason."""
    rejected_df = get_rejected_messages(validate_messages(consumer.topic.stream()))
    return consumer.append("quarantine", rejected_df)


def first_arrivals(consumer: Consumer) -> RunningJob:
    """Deduplicate payments, keeping the first message no matter how late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary row within a batch. An aggregation can keep the one
    with the lowest ``seq``, and it combines duplicates map-side before the shuffle. A payment is
    new if all its messages have the same batch timestamp.
    """
    first_message = min_by(struct("seq", "member_id", "amount", "postcode"), "seq")
    is_new = F.min("batch_time") == F.max("batch_time")
    payments_df = (
        consumer.payments()
        .withColumn("batch_time", current_timestamp())
        .groupBy(*LEDGER_KEY)
        .agg(first_message.alias("first"), is_new.alias("is_new"))
    )
    new_payments_df = payments_df.filter("is_new").select(*LEDGER_KEY, "first.*")
    return consumer.append("first_arrivals", new_payments_df, mode="update")


def feed_health(consumer: Consumer, late_after: int = HOUR) -> RunningJob:
    """Track volume, malformed messages, key mismatches and delays per partition and arrival day."""
    is_valid = isnull("reject_reason")
    delay = when(
        is_valid, epoch_seconds("arrived_at") - epoch_seconds("transaction_dt")
    )
    daily_metrics_df = (
        validate_messages(consumer.topic.stream())
        .groupBy("msg_partition", utc_day("arrived_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            count_if(~is_valid).alias("rejected"),
            count_if(is_valid & ~col("msg_key").eqNullSafe(col("card_id"))).alias(
                "miskeyed"
            ),
            count_if(delay > late_after).alias("late"),
            count_if(delay < 0).alias("future_dated"),
            F.max(delay).alias("max_delay"),
        )
    )
    return consumer.upsert("feed_health", daily_metrics_df, ["msg_partition", "day"])


def heavy_hitters(
    consumer: Consumer, share: float = 0.005, error: float = 0.0005
) -> RunningJob:
    """Track the cards, terminals and postcodes with at least ``share`` of all payments.

    The state is one frequent-items sketch per kind, whose size depends only on ``error``. Counts
    are off by at most ``error * total``, so all items above ``share`` are reported, and none
    below ``share - 2 * error``.
    """
    # A sketch that tracks n items is off by at most 3.5 / n of the total.
    max_items_tracked = int(3.5 / error) + 1
    top_k = int(1 / (share - 2 * error)) + 1
    sketches = [
        struct(
            lit(kind).alias("kind"),
            expr(f"approx_top_k({column_name}, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
        for kind, column_name in _HEAVY_HITTER_COLUMNS.items()
    ]
    heavy_hitters_df = (
        consumer.payments()
        .agg(array(*sketches).alias("kinds"), count("*").alias("total"))
        .select(inline("kinds"), "total")
        .select("kind", inline("top"), "total")
        .filter(isnotnull("item") & (col("count") >= (share - error) * col("total")))
        .withColumnRenamed("count", "estimate")
    )
    return consumer.replace("heavy_hitters", heavy_hitters_df)
