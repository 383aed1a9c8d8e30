"""Ingestion queries: snapshot imports, ledger loads and quarantined records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardscreen.operators import history
from cardscreen.plans import imports, ledger, upkeep
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import LEDGER_KEY, LEDGER_VALUES
from cardscreen.session import run_concurrently
from cardscreen.storage.scratch import scratch_path

ARCHIVE_BEFORE = date(2023, 11, 1)


def import_card_members(spark: SparkSession, folder: str) -> DataFrame:
    """Import both member snapshots and return the table; the second overwrites the first."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    imports.import_members(ctx.members(), warehouse)
    return imports.import_members(ctx.next_members(), warehouse)


def import_member_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Import both score snapshots and return the table; the second overwrites the first."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    imports.import_scores(ctx.scores(), warehouse)
    return imports.import_scores(ctx.next_scores(), warehouse)


def load_earlier_export(spark: SparkSession, folder: str) -> DataFrame:
    """Restore an earlier export over a later import and return the member and score rows."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    export_path = scratch_path(spark, "export")
    run_concurrently(
        spark,
        lambda: imports.export_snapshot(
            ctx.members(), warehouse, "card_member", export_path
        ),
        lambda: imports.export_snapshot(
            ctx.scores(), warehouse, "member_score", export_path
        ),
        lambda: imports.import_members(ctx.next_members(), warehouse),
        lambda: imports.import_scores(ctx.next_scores(), warehouse),
    )
    members, scores = imports.load_export(export_path, warehouse)
    members = members.select(lit("MEMBER").alias("table_name"), "*")
    scores = scores.withColumn("table_name", lit("SCORE"))
    return members.unionByName(scores, allowMissingColumns=True)


def load_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Load postcode coordinates, keeping the last valid line per postcode."""
    ctx = QueryContext(spark, folder)
    return imports.load_postcodes(ctx.postcode_lines(), ctx.empty_warehouse())


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the history into the ledger, keeping the last line per card, terminal and timestamp."""
    ctx = QueryContext(spark, folder)
    return history.with_row_key(
        ledger.load_history(ctx.history(), ctx.empty_warehouse())
    )


def stage_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered files into the typed staging table, skipping header lines."""
    ctx = QueryContext(spark, folder)
    return ledger.stage_history_files(ctx.delivered_lines(), ctx.empty_warehouse())


def load_history_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered files into the ledger and return it with each row's origin."""
    ctx = QueryContext(spark, folder)
    corrected = ledger.load_history_files(ctx.delivered_lines(), ctx.ledger_warehouse())
    return history.with_row_key(corrected, "origin")


def quarantine_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return history rows excluded from the ledger, with the reason and any superseding line."""
    ctx = QueryContext(spark, folder)
    return ledger.quarantine_history(ctx.history(), ctx.empty_warehouse())


def archive_ledger(
    spark: SparkSession, folder: str, before: date = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive old rows not needed for limits and return the live ledger and monthly archive."""
    tiers = upkeep.archive_ledger(
        QueryContext(spark, folder).ledger_warehouse(), before
    )
    return tiers.select(*LEDGER_KEY, *LEDGER_VALUES, "tier", "month")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each valid terminal message into a typed payment."""
    return QueryContext(spark, folder).payments()
