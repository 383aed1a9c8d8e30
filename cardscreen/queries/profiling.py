"""Queries for transaction rankings, card limits and card profiles."""

from pyspark.sql import DataFrame, SparkSession

from cardscreen.operators import limits
from cardscreen.plans import imports, ledger, profiles
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import PROFILES_SCHEMA
from cardscreen.session import run_concurrently
from cardscreen.storage.warehouse import RANKED_VIEW


def rank_genuine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each card's genuine ledger rows by timestamp and then amount, both descending."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    run_concurrently(
        spark, lambda: warehouse.upsert_ledger(ctx.ledger()), warehouse.declare_ranking
    )
    return spark.table(warehouse.name(RANKED_VIEW))


def card_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each card's upper control limit from its last ten genuine payments."""
    return limits.card_limits(QueryContext(spark, folder).ledger())


def build_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store card profiles: limit, score, cardholder details and last genuine position."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    ctx.store_profile_inputs(warehouse)
    return profiles.refresh_profiles(warehouse).select(*PROFILES_SCHEMA.names)


def refresh_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored profiles after loading the delivered files and the next snapshots."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.empty_warehouse()
    ctx.store_profile_inputs(warehouse)
    staged, _ = run_concurrently(
        spark,
        lambda: ledger.stage_history_files(ctx.delivered_lines(), warehouse),
        lambda: profiles.refresh_profiles(warehouse),
    )
    run_concurrently(
        spark,
        lambda: ledger.load_history(staged, warehouse),
        lambda: imports.import_members(ctx.next_members(), warehouse),
        lambda: imports.import_scores(ctx.next_scores(), warehouse),
    )
    return profiles.refresh_profiles(warehouse).select(*PROFILES_SCHEMA.names, "change")


def incremental_limit_update(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute limits only for cards in the delivered files and return the old and new values."""
    ctx = QueryContext(spark, folder)
    warehouse = ctx.ledger_warehouse()
    staged, _ = run_concurrently(
        spark,
        lambda: ledger.stage_history_files(ctx.delivered_lines(), warehouse),
        lambda: profiles.store_limits(warehouse),
    )
    ledger.load_history(staged, warehouse)
    return profiles.update_delivered_limits(warehouse)
