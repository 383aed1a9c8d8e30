"""Streaming and batch queries that screen payment messages for fraud."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cardscreen.functions.times import start_of_day
from cardscreen.operators.history import with_row_key
from cardscreen.plans import imports, replay
from cardscreen.plans.end_to_end import run_pipeline
from cardscreen.plans.profiles import refresh_profiles
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import PAYMENTS_SCHEMA, PROFILES_SCHEMA
from cardscreen.session import SHUFFLE_PARTITIONS, run_concurrently
from cardscreen.storage.scratch import scratch_path
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming.adaptive import adaptive_screening
from cardscreen.streaming.consumer import Consumer
from cardscreen.streaming.screening import get_late_verdicts, start_screening

SECOND_RUN_START = date(2024, 2, 1)

_VERDICT_COLUMNS = ["reason", "status"]

# Example analyst query against the tables and views registered in the catalog.
CARD_OVERVIEW_SQL = """
    WITH payments AS (
        SELECT card_id, count(*) AS ledger_rows, count_if(status = 'FRAUD') AS fraud_rows
        FROM ledger GROUP BY card_id
    ), genuine AS (
        SELECT card_id, count(*) AS ranked_rows, max(transaction_dt) AS latest_dt,
               avg(amount) FILTER (WHERE ranking <= 10) AS recent_mean
        FROM ranked_transactions GROUP BY card_id
    )
    SELECT card_id, ledger_rows, fraud_rows, coalesce(ranked_rows, 0) AS ranked_rows, latest_dt,
           recent_mean, postcode AS last_postcode, transaction_dt AS last_dt
    FROM payments LEFT JOIN genuine USING (card_id) LEFT JOIN profiles USING (card_id)"""


def split_at_arrival(messages: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    """Split messages by ``seq`` just before the first one that arrived on or after ``day``."""
    (split_seq,) = (
        messages.filter(col("arrived_at") >= start_of_day(day))
        .agg(F.min("seq"))
        .first()
    )
    is_before_split = lit(True) if split_seq is None else col("seq") < split_seq
    return messages.filter(is_before_split), messages.filter(~is_before_split)


@contextmanager
def live_screening(consumer: Consumer) -> Iterator[Callable[[DataFrame], None]]:
    """Run a live stream and yield a function that publishes messages and awaits their verdicts."""
    query = start_screening(replace(consumer, live=True))

    def publish_and_wait(messages: DataFrame) -> None:
        consumer.topic.publish(messages, min_batches=2)
        # The first call can return early if the source was polled just before the messages appeared.
        query.processAllAvailable()
        query.processAllAvailable()

    try:
        yield publish_and_wait
    finally:
        query.stop()


def _run_no(last_batch_of_first_run: int) -> Column:
    return (
        when(col("batch_no") <= last_batch_of_first_run, 1).otherwise(2).alias("run_no")
    )


def _refresh_from_next_snapshots(ctx: QueryContext, warehouse: Warehouse) -> None:
    run_concurrently(
        ctx.spark,
        lambda: imports.import_members(ctx.next_members(), warehouse),
        lambda: imports.import_scores(ctx.next_scores(), warehouse),
    )
    refresh_profiles(warehouse)


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid message with the verdict stored by the screening stream."""
    warehouse = QueryContext(spark, folder).screened_warehouse()
    return warehouse.verdicts().select(*PAYMENTS_SCHEMA.names, *_VERDICT_COLUMNS)


def score_stream_in_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the whole topic in the largest possible micro-batches and return the verdicts."""
    consumer = QueryContext(spark, folder).screening_consumer(
        with_ledger=False, min_batches=1
    )
    start_screening(consumer).awaitTermination()
    return consumer.warehouse.verdicts().select(
        *PAYMENTS_SCHEMA.names, *_VERDICT_COLUMNS
    )


def stream_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger after upserting the stream's verdicts; only streamed rows have a ``seq``."""
    return with_row_key(
        QueryContext(spark, folder).screened_warehouse().ledger(), "seq"
    )


def stream_position_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored profiles with positions updated from genuine streamed payments."""
    warehouse = QueryContext(spark, folder).screened_warehouse(with_ledger=False)
    return warehouse.profiles().select(*PROFILES_SCHEMA.names, "last_seq")


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-order messages and whether each overwrote a more recent card position."""
    warehouse = QueryContext(spark, folder).screened_warehouse(with_ledger=False)
    return get_late_verdicts(warehouse.verdicts())


def score_stream_restart(
    spark: SparkSession, folder: str, restart_on: date = SECOND_RUN_START
) -> DataFrame:
    """Screen messages across a stream restart and return each verdict with its run number."""
    ctx = QueryContext(spark, folder)
    earlier_messages, later_messages = split_at_arrival(ctx.messages(), restart_on)
    consumer = ctx.screening_consumer(earlier_messages, min_batches=2)
    start_screening(consumer).awaitTermination()
    run_no = _run_no(consumer.warehouse.screened.last_batch_no())

    consumer.topic.publish(later_messages, min_batches=2)
    start_screening(consumer).awaitTermination()
    return consumer.warehouse.verdicts().select(
        "seq", "card_id", run_no, *_VERDICT_COLUMNS
    )


def score_stream_with_refresh(
    spark: SparkSession, folder: str, refresh_on: date = SECOND_RUN_START
) -> DataFrame:
    """Refresh profiles between two stream runs and return the verdicts with the limits applied."""
    ctx = QueryContext(spark, folder)
    earlier_messages, later_messages = split_at_arrival(ctx.messages(), refresh_on)
    consumer = ctx.screening_consumer(earlier_messages, min_batches=2)
    warehouse = consumer.warehouse
    start_screening(consumer).awaitTermination()
    run_no = _run_no(warehouse.screened.last_batch_no())

    run_concurrently(
        spark,
        lambda: _refresh_from_next_snapshots(ctx, warehouse),
        lambda: consumer.topic.publish(later_messages, min_batches=2),
    )
    start_screening(consumer).awaitTermination()
    return warehouse.verdicts().select(
        "seq", "card_id", run_no, "score", "ucl", *_VERDICT_COLUMNS
    )


def refresh_profiles_live(
    spark: SparkSession, folder: str, refresh_on: date = SECOND_RUN_START
) -> DataFrame:
    """Refresh profiles without stopping the live stream and return the verdicts.

    ``profile_version`` is the version used to score a message, or 0 if the card had no profile.
    """
    ctx = QueryContext(spark, folder)
    earlier_messages, later_messages = split_at_arrival(ctx.messages(), refresh_on)
    consumer = ctx.idle_screening_consumer()
    with live_screening(consumer) as publish_and_wait:
        publish_and_wait(earlier_messages)
        _refresh_from_next_snapshots(ctx, consumer.warehouse)
        publish_and_wait(later_messages)
    verdicts = consumer.warehouse.verdicts()
    return verdicts.select(
        "seq", "card_id", "profile_version", "score", "ucl", *_VERDICT_COLUMNS
    )


def query_live_tables(
    spark: SparkSession, folder: str, split_on: date = SECOND_RUN_START
) -> DataFrame:
    """Query the card overview from separate sessions before, during and after a live stream."""
    ctx = QueryContext(spark, folder)
    consumer = ctx.idle_screening_consumer()
    warehouse = consumer.warehouse
    warehouse.declare()
    snapshots_path = scratch_path(spark, "looks")

    def write_snapshot(stage: int) -> None:
        analyst_session = spark.newSession()
        analyst_session.conf.set(SHUFFLE_PARTITIONS, spark.conf.get(SHUFFLE_PARTITIONS))
        analyst_session.catalog.setCurrentDatabase(warehouse.database)
        analyst_session.sql(CARD_OVERVIEW_SQL).write.parquet(
            f"{snapshots_path}/stage={stage}"
        )

    write_snapshot(stage=1)
    with live_screening(consumer) as publish_and_wait:
        for stage, messages in enumerate(split_at_arrival(ctx.messages(), split_on), 2):
            publish_and_wait(messages)
            write_snapshot(stage)
    snapshots = spark.read.parquet(snapshots_path)
    return snapshots.select(col("stage").cast("int"), *snapshots.drop("stage").columns)


def stream_adaptive_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed verdicts with the limit applied, updating it after every genuine payment."""
    consumer = QueryContext(spark, folder).screening_consumer()
    return adaptive_screening(consumer).final_result()


def screen_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline in an empty warehouse and return each card's final state."""
    return run_pipeline(spark, folder, scratch_path(spark, "warehouse"))


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the whole topic as a batch job and return each verdict with its rule inputs."""
    ctx = QueryContext(spark, folder)
    verdicts = replay.score_messages(
        ctx.messages(), ctx.profiles(), ctx.postcodes(), ctx.empty_warehouse()
    )
    rule_input_cols = ["score", "ucl", "last_postcode", "last_dt", "speed"]
    return verdicts.select("seq", "card_id", *rule_input_cols, *_VERDICT_COLUMNS)


def weekly_refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay messages with weekly profile refreshes and return the verdicts and limits applied."""
    ctx = QueryContext(spark, folder)
    verdicts = replay.replay_with_weekly_refresh(
        ctx.messages(), ctx.ledger(), ctx.members(), ctx.scores(), ctx.postcodes()
    )
    return verdicts.select(
        "seq", "card_id", "week_start", "score", "ucl", *_VERDICT_COLUMNS
    )
