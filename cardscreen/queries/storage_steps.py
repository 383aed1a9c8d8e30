"""Individual table and topic reads and writes, for smoke testing a deployment."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from cardscreen.operators.history import ledger_rows, stage_files, with_row_key
from cardscreen.operators.profiles import build_profiles, update_positions
from cardscreen.operators.scoring import score_payments
from cardscreen.plans import imports
from cardscreen.plans.end_to_end import load_warehouse
from cardscreen.plans.profiles import merge_into_profiles
from cardscreen.queries.screening import SECOND_RUN_START, split_at_arrival
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import LEDGER_KEY, LEDGER_VALUES, PROFILES_SCHEMA
from cardscreen.storage.warehouse import RANKED_VIEW


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse and return the row count of each main table, read through the catalog."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    load_warehouse(ctx, warehouse)
    counts = [
        spark.table(warehouse.name(name)).agg(
            lit(name).alias("table_name"), count("*").alias("stored_rows")
        )
        for name in ("card_member", "member_score", "postcodes", "ledger", "profiles")
    ]
    return reduce(DataFrame.unionByName, counts)


def export_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Export the member snapshot to delimited files, as an import does, and return their lines."""
    ctx = QueryContext(spark, folder)
    return imports.export_snapshot(ctx.members(), ctx.empty_warehouse(), "card_member")


def load_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the staged history with the delivered files and read it through the catalog."""
    ctx = QueryContext(spark, folder)
    staging = ctx.empty_warehouse().staged_history
    staging.replace(ctx.history())
    staging.replace(stage_files(ctx.delivered_lines()))
    return spark.table(staging.catalog_name)


def ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the history and then the delivered corrections, and return the stored ledger."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.ledger_warehouse()
    warehouse.upsert_ledger(ledger_rows(stage_files(ctx.delivered_lines())))
    return with_row_key(warehouse.ledger())


def profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert profiles rebuilt from the next snapshots and the same ledger, and return the table."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    ledger = ctx.stored_ledger()
    merge_into_profiles(
        build_profiles(ledger, ctx.members(), ctx.scores()), warehouse, through=0
    )
    rebuilt = build_profiles(ledger, ctx.next_members(), ctx.next_scores())
    return merge_into_profiles(rebuilt, warehouse, through=0).select(
        *PROFILES_SCHEMA.names, "change"
    )


def profile_position_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return each profile's position, updated from the genuine payments of a batch replay."""
    payments, profiles, postcodes = QueryContext(spark, folder).scoring_inputs()
    updated = update_positions(
        profiles, score_payments(payments, profiles, postcodes), "seq"
    )
    return updated.select("card_id", "postcode", "transaction_dt")


def ranked_view(spark: SparkSession, folder: str) -> DataFrame:
    """Query the ranked view in SQL for each card's genuine row count and maximum rank."""
    warehouse = QueryContext(spark, folder).ledger_warehouse()
    warehouse.declare_ranking()
    return spark.sql(
        "SELECT card_id, count(*) AS genuine_rows, max(ranking) AS deepest_rank "
        f"FROM {warehouse.name(RANKED_VIEW)} GROUP BY card_id"
    )


def scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Count the batch-loaded and streamed rows in the current ledger, per month."""
    ledger = QueryContext(spark, folder).screened_warehouse().ledger()
    return ledger.groupBy("month").agg(
        count_if(isnull("seq")).alias("loaded_rows"),
        count("seq").alias("streamed_rows"),
    )


def stream_ledger_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row the screening stream wrote to the ledger, including superseded ones."""
    verdicts = (
        QueryContext(spark, folder).screened_warehouse(with_ledger=False).verdicts()
    )
    return verdicts.select(*LEDGER_KEY, *LEDGER_VALUES, "seq")


def stream_card_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the card state before each streamed payment, with the resulting verdict."""
    verdicts = (
        QueryContext(spark, folder).screened_warehouse(with_ledger=False).verdicts()
    )
    state_cols = ["last_postcode", "last_dt"]
    return verdicts.select("seq", "card_id", *state_cols, "speed", "reason", "status")


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic and return every raw message exactly once."""
    consumer = QueryContext(spark, folder).consumer()
    return consumer.append("copy", consumer.topic.stream()).final_result()


def stream_micro_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run a live consumer, polling every second, until caught up and return the stored payments."""
    consumer = replace(QueryContext(spark, folder).consumer(), live=True)
    job = consumer.append("payments", consumer.payments())
    try:
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    return job.result()


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages in each partition exactly once across a consumer restart."""
    ctx = QueryContext(spark, folder)
    consumer = ctx.idle_consumer()
    for messages in split_at_arrival(ctx.messages(), SECOND_RUN_START):
        consumer.topic.publish(messages, min_batches=1)
        by_partition = consumer.topic.stream().groupBy("msg_partition")
        progress = by_partition.agg(
            count("*").alias("messages"), F.max("seq").alias("last_seq")
        )
        partition_counts = consumer.upsert(
            "progress", progress, ["msg_partition"]
        ).final_result()
    return partition_counts
