"""Operational queries: ledger maintenance and health checks for rules and profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscreen.analytics import verdict_audits
from cardscreen.operators.history import latest_per_payment, stage_files, with_row_key
from cardscreen.operators.keyed import lookup_join, upsert
from cardscreen.operators.profiles import build_profiles
from cardscreen.operators.scoring import score_payments
from cardscreen.plans.end_to_end import load_warehouse
from cardscreen.plans.ledger import load_history_files, with_origins
from cardscreen.plans.profiles import refresh_profiles
from cardscreen.plans.screening import backfill
from cardscreen.plans.upkeep import archive_ledger, compact
from cardscreen.queries.loading import ARCHIVE_BEFORE
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import LEDGER_KEY, LEDGER_VALUES
from cardscreen.storage.scratch import materialize, materialize_all
from cardscreen.streaming.screening import start_screening


def compact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the streamed batches into the ledger and return its catalog table."""
    warehouse = QueryContext(spark, folder).screened_warehouse()
    compact(warehouse)
    return with_row_key(
        spark.table(warehouse.ledger_table.catalog_name), "seq", "month"
    )


def backfill_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the ledger by screening all messages in a batch job instead of the stream."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    load_warehouse(ctx, warehouse)
    backfill(ctx.messages(), warehouse, "all-messages")
    return with_row_key(warehouse.ledger(), "seq")


def apply_reviewed_files(
    spark: SparkSession, folder: str, archive_before: date = ARCHIVE_BEFORE
) -> DataFrame:
    """Upsert reviewed files over streamed and archived rows; return both tiers with profiles."""
    ctx = QueryContext(spark, folder)
    consumer = ctx.screening_consumer()
    warehouse = consumer.warehouse
    archive_ledger(warehouse, archive_before)
    start_screening(consumer).awaitTermination()

    audit_cols = ["origin", "previous_status"]
    origins = load_history_files(ctx.delivered_lines(), warehouse).select(
        *LEDGER_KEY, *audit_cols
    )
    upserted = origins.filter("origin IN ('INSERTED', 'REPLACED')")
    profiles = refresh_profiles(warehouse).selectExpr(
        "card_id", "ucl", "postcode AS last_postcode", "transaction_dt AS last_dt"
    )
    tiers = with_origins(
        archive_ledger(warehouse, archive_before), materialize(upserted)
    )
    return lookup_join(
        tiers.select(*LEDGER_KEY, "tier", *LEDGER_VALUES, *audit_cols),
        profiles,
        "card_id",
    )


def rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Count the payments confirmed as fraud by the delivered files, per verdict reason."""
    ctx = QueryContext(spark, folder)
    return verdict_audits.rule_precision(
        ctx.verdicts(), stage_files(ctx.delivered_lines())
    )


def stuck_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return card positions that caused repeated declines under the travel rule."""
    return verdict_audits.stuck_positions(QueryContext(spark, folder).verdicts())


def stale_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards whose limit drifts by more than 25% once all messages are in the ledger."""
    ctx = QueryContext(spark, folder)
    ledger, payments, postcodes = materialize_all(
        ctx.ledger(), ctx.payments(), ctx.postcodes()
    )
    profiles = materialize(build_profiles(ledger, ctx.members(), ctx.scores()))
    verdicts = latest_per_payment(score_payments(payments, profiles, postcodes), "seq")
    updated_ledger = upsert(
        ledger, materialize(verdicts.select(*ledger.columns)), LEDGER_KEY
    )
    return verdict_audits.stale_limits(profiles, updated_ledger)
