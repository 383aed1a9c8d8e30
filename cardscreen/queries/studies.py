"""Queries for rule analysis, verdict audits and input data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscreen.analytics import (
    clipping,
    data_quality,
    point_in_time,
    rule_studies,
    verdict_audits,
)
from cardscreen.operators.history import stage_files
from cardscreen.operators.profiles import build_profiles
from cardscreen.operators.scoring import score_payments
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import LEDGER_KEY

HOLDOUT_MONTH = date(2023, 12, 1)
STREAM_START = date(2024, 1, 1)


def point_in_time_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the card's limit and last position as of each historical payment."""
    profiles = point_in_time.point_in_time_profiles(
        QueryContext(spark, folder).stored_ledger()
    )
    return profiles.select(
        *LEDGER_KEY, "recent_rows", "ucl", "last_postcode", "last_dt"
    )


def backtest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each rule and report its true and false positives per month."""
    ctx = QueryContext(spark, folder)
    ledger, postcodes = ctx.stored_ledger_and_postcodes()
    return rule_studies.backtest_rules(ledger, ctx.scores(), postcodes)


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages flagged by each combination of the three rules."""
    return rule_studies.rule_overlap(QueryContext(spark, folder).verdicts())


def limit_parameter_sweep(
    spark: SparkSession, folder: str, held_out_from: date = HOLDOUT_MONTH
) -> DataFrame:
    """Evaluate history lengths and sigma multipliers for the limit on a holdout month."""
    return rule_studies.limit_parameter_sweep(
        QueryContext(spark, folder).ledger(), held_out_from
    )


def score_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the decline rates of fraudulent and genuine payments at each score threshold."""
    ctx = QueryContext(spark, folder)
    return rule_studies.score_threshold_curve(ctx.ledger(), ctx.scores())


def speed_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the verdicts that change when the topic is replayed with other speed limits."""
    return rule_studies.speed_limit_sweep(*QueryContext(spark, folder).scoring_inputs())


def clipped_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each card's limit after iteratively removing amounts above three sigmas."""
    return clipping.clipped_limits(QueryContext(spark, folder).ledger())


def locked_out_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards declined only because their profile or score is missing, with the cause."""
    ctx = QueryContext(spark, folder)
    ledger = ctx.stored_ledger()
    profiles = build_profiles(ledger, ctx.members(), ctx.scores())
    return verdict_audits.locked_out_cards(
        ctx.payments(), profiles, ledger, ctx.members()
    )


def unknown_postcode_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the payments that bypass the travel rule, per postcode without coordinates."""
    payments, profiles, postcodes = QueryContext(spark, folder).scoring_inputs()
    verdicts = score_payments(payments, profiles, postcodes)
    return verdict_audits.unknown_postcode_exposure(verdicts, postcodes)


def repeated_message_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with duplicate messages and whether a duplicate reversed the verdict."""
    return verdict_audits.repeated_message_verdicts(
        QueryContext(spark, folder).verdicts()
    )


def reconcile_stream_with_files(
    spark: SparkSession, folder: str, since: date = STREAM_START
) -> DataFrame:
    """Reconcile verdicts with the reviewed outcomes in the delivered files."""
    ctx = QueryContext(spark, folder)
    staged = stage_files(ctx.delivered_lines())
    return verdict_audits.reconcile_with_files(ctx.verdicts(), staged, since)


def member_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Sum card limits, approved amounts and declined amounts per member."""
    payments, profiles, postcodes = QueryContext(spark, folder).scoring_inputs()
    return verdict_audits.member_exposure(
        score_payments(payments, profiles, postcodes), profiles
    )


def profile_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards with an ambiguous profile and whether the ambiguity affects a verdict."""
    ctx = QueryContext(spark, folder)
    return data_quality.profile_conflicts(ctx.ledger(), ctx.members(), ctx.scores())


def ledger_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ledger rows and cards failing each check against members, scores and postcodes."""
    ctx = QueryContext(spark, folder)
    return data_quality.ledger_integrity_audit(
        ctx.ledger(), ctx.members(), ctx.scores(), ctx.postcodes()
    )


def score_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return members whose score changed between snapshots and whether it crossed the threshold."""
    ctx = QueryContext(spark, folder)
    return data_quality.score_changes(ctx.scores(), ctx.next_scores())


def member_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, deletes and updates between the two member snapshots."""
    ctx = QueryContext(spark, folder)
    return data_quality.member_changes(ctx.members(), ctx.next_members())


def amount_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift per state between streamed amounts and those used to compute the limits."""
    ctx = QueryContext(spark, folder)
    return data_quality.amount_drift(ctx.ledger(), ctx.payments(), ctx.postcodes())
