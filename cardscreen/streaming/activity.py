"""Streaming jobs that monitor card activity.

State is keyed by both card and time, and each entry has a bounded size, so a hot card is
distributed across many tasks and cannot grow any single entry without limit.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    lag,
    lit,
    timestamp_seconds,
    when,
    window,
)

from cardscreen.functions.times import (
    MINUTE,
    elapsed_seconds,
    epoch_seconds,
    time_bucket,
)
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.lookback import with_lookback_blocks
from cardscreen.streaming.consumer import Consumer, RunningJob


def velocity_alerts(
    consumer: Consumer,
    min_messages: int = 4,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> RunningJob:
    """Upsert one alert per card and sliding window with at least ``min_messages`` messages."""
    key = ["card_id", "window_start"]
    window_start = window("transaction_dt", length, slide).start
    payments_df = consumer.payments().withColumn("window_start", window_start)
    # Streaming does not support distinct counts, so add one deduplicated row per terminal instead.
    terminals_df = payments_df.select(*key, "pos_id").dropDuplicates()
    windows_df = (
        payments_df.select(*key, "amount")
        .unionByName(terminals_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            count("amount").alias("messages"),
            count("pos_id").alias("terminals"),
            F.sum("amount").alias("amount"),
        )
    )
    return consumer.upsert(
        "velocity_alerts", windows_df.filter(col("messages") >= min_messages), key
    )


def card_sessions(consumer: Consumer, gap: int = 30 * MINUTE) -> RunningJob:
    """Sessionize each card's payments, splitting on more than ``gap`` seconds of inactivity.

    A late payment can merge two sessions at any time, so sessions are never final. The stream
    aggregates by ``gap``-second bucket, which cannot span a session boundary, and the buckets are
    merged into sessions on read.
    """
    key = ["card_id", "period", "postcode"]
    fragments_df = (
        consumer.payments()
        .withColumn("period", time_bucket("transaction_dt", gap))
        .groupBy(*key)
        .agg(
            F.min("transaction_dt").alias("earliest"),
            F.max("transaction_dt").alias("latest"),
            count("*").alias("messages"),
            F.sum("amount").alias("amount"),
        )
    )
    job = consumer.upsert("card_sessions", fragments_df, key)
    return replace(job, result=lambda: _merge_session_fragments(job.result(), gap))


def _merge_session_fragments(fragments_df: DataFrame, gap: int) -> DataFrame:
    card_window = Window.partitionBy("card_id").orderBy("period")
    is_same_session = (
        elapsed_seconds(lag("latest").over(card_window), "earliest") <= gap
    )
    periods_df = (
        fragments_df.groupBy("card_id", "period")
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
        .withColumn("opening", when(~is_same_session.eqNullSafe(True), col("earliest")))
        .select(
            "card_id", "period", F.max("opening").over(card_window).alias("first_dt")
        )
    )
    by_session = lookup_join(fragments_df, periods_df, "card_id", "period").groupBy(
        "card_id", "first_dt"
    )
    return by_session.agg(
        F.max("latest").alias("last_dt"),
        F.sum("messages").alias("messages"),
        F.sum("amount").alias("amount"),
        count_distinct("postcode").alias("postcodes"),
    )


def card_testing_alerts(
    consumer: Consumer,
    max_probe: float = 2.0,
    min_strike: float = 50.0,
    min_probes: int = 2,
    within: int = 30 * MINUTE,
) -> RunningJob:
    """Detect card testing fraud: a large payment that follows several small probe payments.

    For each card and time block, the state holds per-second probe counts and the seconds with a
    large payment. Each state update re-emits the probe statistics for those seconds, so a probe is
    counted even if it arrives after the large payment that it preceded in event time.
    """
    amount, second = col("amount"), col("second")
    is_probe = (amount > 0) & (amount <= max_probe)
    is_large = amount >= min_strike
    payments_df = consumer.payments().withColumn(
        "second", epoch_seconds("transaction_dt")
    )

    # Size the sketch for every second in the block and its lookback, plus null, so counts are exact.
    capacity = lit(2 * within + 1)
    blocks_df = (
        with_lookback_blocks(payments_df, lookback=within, block_seconds=within)
        .filter(is_probe | (is_large & ~col("borrowed")))
        .groupBy("card_id", "block")
        .agg(
            call_function(
                "approx_top_k", when(is_probe, second), capacity, capacity
            ).alias("probed"),
            collect_set(when(is_large & ~col("borrowed"), second)).alias("struck"),
        )
    )
    recent_probes = F.filter(
        "probed", lambda probe: (second - probe.item).between(1, within)
    )
    probe_stats_df = (
        blocks_df.withColumn("second", explode("struck"))
        .select(
            "card_id",
            "second",
            aggregate(
                recent_probes["count"], lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("probes"),
            timestamp_seconds(array_min(recent_probes.item)).alias("first_probe_dt"),
        )
        .filter(col("probes") >= min_probes)
    )
    large_payments_df = payments_df.filter(is_large).drop(
        "member_id", "postcode", "pos_id"
    )
    findings_df = large_payments_df.unionByName(
        probe_stats_df, allowMissingColumns=True
    )
    job = consumer.append("card_testing", findings_df, mode="update")
    return replace(job, result=lambda: _get_card_testing_alerts(job.result()))


def _get_card_testing_alerts(findings_df: DataFrame) -> DataFrame:
    """Join large payments to their latest probe statistics.

    Probe counts never decrease, so the maximum is the latest value.
    """
    output_columns = ["seq", "card_id", "transaction_dt", "amount"]
    probe_stats_df = (
        findings_df.filter(isnotnull("probes"))
        .groupBy("card_id", "second")
        .agg(
            F.max("probes").alias("probes"),
            F.min("first_probe_dt").alias("first_probe_dt"),
        )
    )
    large_payments_df = findings_df.filter(isnotnull("seq")).select(
        *output_columns, "second"
    )
    alerts_df = lookup_join(
        large_payments_df, probe_stats_df, "card_id", "second", how="inner"
    )
    return alerts_df.select(*output_columns, "probes", "first_probe_dt")
