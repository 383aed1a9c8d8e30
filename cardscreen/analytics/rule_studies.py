"""Backtests and parameter sweeps for the three screening rules."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from cardscreen.analytics.point_in_time import judge_history
from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.numbers import total
from cardscreen.functions.rules import is_fraud, is_genuine, is_labelled, over_limit
from cardscreen.functions.times import start_of_day, utc_month
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.limits import amount_statistics, recent_genuine
from cardscreen.operators.positions import follow_positions
from cardscreen.operators.profiles import lowest_scores
from cardscreen.operators.scoring import (
    RULE_FLAGS,
    apply_fixed_rules,
    build_card_timelines,
)
from cardscreen.operators.timelines import SLICE, Timelines
from cardscreen.storage.scratch import materialize


def rule_overlap(verdicts: DataFrame) -> DataFrame:
    """Aggregate message count, card count and amount for each combination of triggered rules."""
    return verdicts.groupBy(*RULE_FLAGS).agg(
        count("*").alias("messages"),
        count_distinct("card_id").alias("cards"),
        F.sum("amount").alias("amount"),
    )


def backtest_rules(
    ledger: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest the rules and aggregate fraud and genuine payments by month and reason."""
    evaluated = judge_history(ledger, scores, postcodes, rules)
    return evaluated.groupBy(utc_month("transaction_dt").alias("month"), "reason").agg(
        count_if(is_fraud()).alias("fraud_rows"),
        count_if(is_genuine()).alias("genuine_rows"),
        total("amount", where=is_fraud()).alias("fraud_amount"),
        total("amount", where=is_genuine()).alias("genuine_amount"),
    )


def limit_parameter_sweep(
    ledger: DataFrame,
    held_out_from: date,
    recent_ns: Sequence[int] = (5, 10, 20, 50),
    sigma_choices: Sequence[int] = (1, 2, 3, 4),
) -> DataFrame:
    """Compute the limit rule's confusion matrix on held-out payments for each parameter pair.

    The whole grid is evaluated with one ranking and a single pass over the held-out rows.
    """
    is_held_out = col("transaction_dt") >= start_of_day(held_out_from)
    train_df = recent_genuine(ledger.filter(~is_held_out), max(recent_ns))
    stat_exprs = []
    for n in recent_ns:
        mean, stddev = amount_statistics(when(col("ranking") <= n, col("amount")))
        stat_exprs += [mean.alias(f"mean_{n}"), stddev.alias(f"deviation_{n}")]
    card_stats = train_df.groupBy("card_id").agg(*stat_exprs)
    test_df = lookup_join(
        ledger.filter(is_held_out & is_labelled()), card_stats, "card_id", how="inner"
    )

    # The grid produces few distinct flag patterns, so count by pattern before exploding.
    params = [(n, sigmas) for n in recent_ns for sigmas in sigma_choices]
    limits = array(
        *[expr(f"mean_{n} + {sigmas} * deviation_{n}") for n, sigmas in params]
    )
    amount = col("amount")
    flags = transform(
        limits, lambda ucl: when(ucl.isNotNull(), over_limit(amount, ucl))
    )
    pattern_counts = test_df.groupBy(
        is_fraud().alias("fraud"), flags.alias("flags")
    ).count()
    outcomes = {
        "caught": "flagged AND fraud",
        "missed": "NOT flagged AND fraud",
        "false_alarms": "flagged AND NOT fraud",
        "passed": "NOT flagged AND NOT fraud",
    }
    confusion_counts = (
        pattern_counts.select(
            "fraud", "count", posexplode("flags").alias("setting", "flagged")
        )
        .groupBy("setting")
        .agg(
            *[
                total("count", where=expr(cond)).alias(name)
                for name, cond in outcomes.items()
            ]
        )
    )
    values_sql = ", ".join(
        f"({index}, {n}, {sigmas})" for index, (n, sigmas) in enumerate(params)
    )
    grid = ledger.sparkSession.sql(
        f"VALUES {values_sql} AS grid(setting, recent_n, sigmas)"
    )
    results = grid.join(confusion_counts, "setting", "left").drop("setting").fillna(0)
    return results.withColumn(
        "hit_rate", expr("try_divide(caught, caught + false_alarms)")
    )


def score_threshold_curve(ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """Count the payments that would be declined with each observed score as the minimum."""
    by_member = ledger.filter(is_labelled()).groupBy("member_id")
    member_counts = by_member.agg(
        count_if(is_fraud()).alias("fraud"), count_if(is_genuine()).alias("genuine")
    )
    score_counts = materialize(
        member_counts.join(lowest_scores(scores), "member_id", "left")
        .fillna(0, ["score"])
        .groupBy(lit("all").alias("curve"), col("score").alias("min_score"))
        .agg(F.sum("fraud").alias("fraud"), F.sum("genuine").alias("genuine"))
    )
    curve = Timelines.of(score_counts, ["curve"], ["min_score"]).with_running_sums(
        including_row=False, fraud_stopped=col("fraud"), genuine_stopped=col("genuine")
    )
    total_fraud, total_genuine = score_counts.agg(
        total("fraud"), total("genuine")
    ).first()
    return curve.rows.select(
        "min_score",
        "fraud_stopped",
        "genuine_stopped",
        try_divide("fraud_stopped", lit(total_fraud)).alias("fraud_share"),
        try_divide("genuine_stopped", lit(total_genuine)).alias("genuine_share"),
    )


def speed_limit_sweep(
    payments: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    metres_per_second: Sequence[int] = (30, 100, 250, 500, 1000),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay all payments under each speed limit and compare with the baseline in ``rules``.

    Each replay updates card positions from its own verdicts. Payments that fail the score or amount
    rule are declined under any speed limit and never update a position, so they are filtered out.
    """
    speed_limits = sorted(
        {speed / 1000 for speed in metres_per_second} | {float(rules.max_speed)}
    )

    def replay_per_limit(timelines: Timelines) -> DataFrame:
        exploded = (
            timelines.rows.filter("eligible")
            .select(*timelines.group, "seq", "amount", "here", "position", "eligible")
            .withColumn("max_speed", explode(lit(speed_limits)))
        )
        timelines_per_limit = replace(
            timelines, rows=exploded, key=["card_id", "max_speed"]
        )
        return follow_positions(timelines_per_limit).drop(SLICE)

    timeline_parts = apply_fixed_rules(
        build_card_timelines(payments), profiles, postcodes, rules
    )
    replayed = reduce(DataFrame.unionByName, map(replay_per_limit, timeline_parts))
    by_payment = replayed.filter(~col("moves")).groupBy("seq", "card_id", "amount")
    declines = by_payment.agg(collect_list("max_speed").alias("declined_at"))

    def summarize_declines(speed: int) -> Column:
        declined = array_contains("declined_at", speed / 1000)
        baseline_declined = array_contains("declined_at", float(rules.max_speed))
        return struct(
            lit(speed).alias("max_speed_ms"),
            count_if(declined).alias("speed_declines"),
            count_distinct(when(declined, col("card_id"))).alias("cards"),
            total("amount", where=declined).alias("declined_amount"),
            count_if(declined & ~baseline_declined).alias("newly_declined"),
            count_if(~declined & baseline_declined).alias("newly_approved"),
        )

    outcomes = array(*[summarize_declines(speed) for speed in metres_per_second])
    return declines.agg(outcomes.alias("outcomes")).select(inline("outcomes"))
