"""Audits of screening verdicts that were affected by missing data or later overturned."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from cardscreen.config import DEFAULT_RULES, SPEED, Rules
from cardscreen.functions.numbers import or_zero, total
from cardscreen.functions.rules import is_fraud, is_genuine, is_labelled
from cardscreen.functions.times import elapsed_seconds, start_of_day
from cardscreen.operators.history import latest_per_payment, ledger_rows
from cardscreen.operators.keyed import lookup_join, with_membership_flag
from cardscreen.operators.limits import card_limits, recent_genuine
from cardscreen.operators.timelines import Timelines
from cardscreen.schemas import LEDGER_KEY
from cardscreen.storage.scratch import materialize

RECONCILIATION_TOLERANCE = 0.005


def locked_out_cards(
    payments: DataFrame, profiles: DataFrame, ledger: DataFrame, members: DataFrame
) -> DataFrame:
    """Return cards that have payments but no profile or score, with the cause.

    These cards are always declined, so they never build the genuine history needed to unblock them.
    """
    activity = payments.groupBy("card_id").agg(
        count("*").alias("messages"),
        F.sum("amount").alias("amount"),
        F.min("transaction_dt").alias("first_dt"),
    )
    profile_scores = profiles.select("card_id", "score", lit(True).alias("has_profile"))
    history_flags = ledger.groupBy("card_id").agg(
        bool_or(is_genuine()).alias("has_genuine")
    )
    latest_genuine = with_membership_flag(
        recent_genuine(ledger, 1), members, ["member_id"], "listed"
    )
    holder_flags = latest_genuine.groupBy("card_id").agg(
        bool_or("listed").alias("has_holder")
    )
    cause = (
        when(isnull("has_genuine"), "NO_HISTORY")
        .when(~col("has_genuine"), "NO_GENUINE")
        .when(~col("has_holder"), "NO_HOLDER")
        .when(isnull("has_profile"), "NO_SCORE")
        .otherwise("NULL_SCORE")
    )
    return (
        activity.join(profile_scores, "card_id", "left")
        .filter(isnull("score"))
        .join(history_flags, "card_id", "left")
        .join(holder_flags, "card_id", "left")
        .select("card_id", cause.alias("cause"), "messages", "amount", "first_dt")
    )


def unknown_postcode_exposure(verdicts: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Aggregate payments approved without a speed check at or right after each unknown postcode.

    A null postcode is treated as an empty string.
    """
    approved = verdicts.filter(is_genuine()).fillna("", ["postcode", "last_postcode"])
    endpoints = explode(array_distinct(array("at", "last_postcode")))
    exploded = approved.withColumnRenamed("postcode", "at").withColumn(
        "postcode", endpoints
    )
    is_destination = col("at") == col("postcode")
    is_origin = col("last_postcode") == col("postcode")
    unmatched = lookup_join(exploded, postcodes, "postcode", how="left_anti")
    return unmatched.groupBy("postcode").agg(
        count_if(is_destination).alias("approved_at"),
        count_distinct(when(is_destination, col("pos_id"))).alias("terminals"),
        count_if(is_origin).alias("approved_after"),
        F.sum("amount").alias("amount"),
    )


def repeated_message_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return payments with duplicate messages and how often rescoring changed their status."""
    messages = materialize(verdicts.select(*LEDGER_KEY, "seq", "amount", "status"))
    ordered = Timelines.of(messages, LEDGER_KEY, ["seq"]).with_previous(
        before=col("status")
    )
    payments = ordered.rows.groupBy(*LEDGER_KEY).agg(
        count("*").alias("messages"),
        count_distinct("amount").alias("amounts"),
        min_by("status", "seq").alias("first_status"),
        max_by("status", "seq").alias("last_status"),
        count_if(col("status") != col("before")).alias("flips"),
    )
    return payments.filter(col("messages") > 1)


def reconcile_with_files(
    verdicts: DataFrame, staged: DataFrame, since: date
) -> DataFrame:
    """Reconcile each payment's latest verdict with its latest file record, from ``since`` on."""

    def prepare_source(df: DataFrame, source: str) -> DataFrame:
        return df.filter(col("transaction_dt") >= start_of_day(since)).select(
            *LEDGER_KEY,
            col("amount").alias(f"{source}_amount"),
            col("status").alias(f"{source}_status"),
            lit(True).alias(f"in_{source}"),
        )

    stream_records = prepare_source(latest_per_payment(verdicts, "seq"), "stream")
    file_records = prepare_source(ledger_rows(staged), "file")
    amount_diff = F.abs(col("file_amount") - col("stream_amount"))
    outcome = (
        when(isnull("in_file"), "STREAM_ONLY")
        .when(isnull("in_stream"), "FILE_ONLY")
        .when(~is_labelled("file_status"), "UNREVIEWED")
        .when(is_fraud("file_status") & is_genuine("stream_status"), "MISSED_FRAUD")
        .when(is_genuine("file_status") & is_fraud("stream_status"), "FALSE_ALARM")
        .when(
            amount_diff.isNull() | (amount_diff > RECONCILIATION_TOLERANCE),
            "AMOUNT_DIFFERS",
        )
        .otherwise("MATCH")
    )
    joined = stream_records.join(file_records, LEDGER_KEY, "full")
    return joined.withColumn("outcome", outcome).drop("in_stream", "in_file")


def member_exposure(verdicts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate card limits and verdict totals by the member on each card's profile."""
    aggregates = {
        "approved": count_if(is_genuine()),
        "declined": count_if(is_fraud()),
        "approved_amount": total("amount", where=is_genuine()),
        "declined_amount": total("amount", where=is_fraud()),
    }
    card_totals = verdicts.groupBy("card_id").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    by_member = profiles.join(card_totals, "card_id", "left").groupBy("member_id")
    return by_member.agg(
        count("*").alias("cards"),
        F.min("score").alias("score"),
        total("ucl").alias("total_ucl"),
        *[total(name).alias(name) for name in aggregates],
    )


def rule_precision(verdicts: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute the confirmed fraud rate per verdict reason, using labels from delivered files.

    The files are biased towards suspicious payments, so ``fraud_share`` can rank the rules but
    overestimates their precision.
    """
    labels = ledger_rows(staged).select(*LEDGER_KEY, col("status").alias("outcome"))
    labelled_count = count_if(is_labelled("outcome"))
    fraud_count = count_if(is_fraud("outcome"))
    latest_verdicts = latest_per_payment(verdicts, "seq").join(
        labels, LEDGER_KEY, "left"
    )
    return latest_verdicts.groupBy("reason").agg(
        count("*").alias("payments"),
        labelled_count.alias("checked"),
        fraud_count.alias("confirmed_fraud"),
        try_divide(fraud_count, labelled_count).alias("fraud_share"),
        total("amount", where=is_fraud("outcome")).alias("fraud_amount"),
    )


def stuck_positions(verdicts: DataFrame, min_declines: int = 2) -> DataFrame:
    """Find last known card positions that caused repeated speed declines.

    Only a genuine payment updates a card's position. One approved at a misleading location, such
    as an online shop's address, blocks the cardholder until enough time has passed.
    """
    by_position = verdicts.filter(col("reason") == SPEED).groupBy(
        "card_id", "last_postcode", "last_dt"
    )
    positions = by_position.agg(
        count("*").alias("declines"),
        count_distinct("postcode").alias("postcodes"),
        F.sum("amount").alias("amount"),
        F.max(elapsed_seconds("last_dt", "transaction_dt")).alias("seconds_blocked"),
    )
    return positions.filter(col("declines") >= min_declines)


def stale_limits(
    profiles: DataFrame,
    ledger: DataFrame,
    tolerance: float = 0.25,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find cards whose recomputed and stored limits differ beyond the relative ``tolerance``."""
    current_limits = card_limits(ledger, rules).select(
        "card_id", col("ucl").alias("current_ucl")
    )
    stored_limits = profiles.select("card_id", col("ucl").alias("stored_ucl"))
    ucl_diff = col("current_ucl") - or_zero("stored_ucl")
    joined = stored_limits.join(current_limits, "card_id").withColumn("shift", ucl_diff)
    return joined.filter(
        F.abs("shift")
        > tolerance * F.abs(or_zero("stored_ucl")) + RECONCILIATION_TOLERANCE
    )
