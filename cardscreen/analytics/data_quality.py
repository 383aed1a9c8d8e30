"""Data quality checks for the screening inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    try_divide,
    when,
    zip_with,
)

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.numbers import total
from cardscreen.functions.rules import is_genuine, is_labelled, low_score
from cardscreen.operators.keyed import lookup_join, with_membership_flag
from cardscreen.operators.limits import recent_genuine
from cardscreen.operators.postcodes import with_place_names
from cardscreen.operators.profiles import lowest_scores
from cardscreen.schemas import MEMBERS_SCHEMA

AMOUNT_BIN_EDGES = (0, 10, 25, 50, 100, 250, 1000)


def profile_conflicts(
    ledger: DataFrame,
    members: DataFrame,
    scores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find cards with more than one combination of latest payment, score row and cardholder row.

    Combinations are counted by multiplying per-member row counts, which avoids join fan-out.
    """
    is_low = low_score("score", rules)
    score_stats = scores.groupBy("member_id").agg(
        count("*").alias("score_rows"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        bool_or(is_low).alias("can_fail"),
        bool_or(~is_low).alias("can_pass"),
    )
    holder_counts = members.groupBy("member_id").agg(count("*").alias("holder_rows"))
    member_stats = score_stats.join(holder_counts, "member_id")
    latest = with_membership_flag(
        recent_genuine(ledger, 1), members, ["card_id", "member_id"], "listed"
    )
    by_card = lookup_join(latest, member_stats, "member_id", how="inner").groupBy(
        "card_id"
    )
    card_stats = by_card.agg(
        F.sum(col("score_rows") * col("holder_rows")).alias("combinations"),
        count("*").alias("latest_rows"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
        (bool_or("can_fail") & bool_or("can_pass")).alias("verdict_at_stake"),
        bool_or("listed").alias("own_card_listed"),
    )
    return card_stats.filter(col("combinations") > 1)


def ledger_integrity_audit(
    ledger: DataFrame, members: DataFrame, scores: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Count the ledger rows and cards that fail each of eight integrity checks."""
    row_checks = {
        "BAD_STATUS": ~is_labelled(),
        "NO_AMOUNT": isnull("amount"),
        "NON_POSITIVE_AMOUNT": col("amount") <= 0,
        "UNKNOWN_POSTCODE": ~col("known_postcode"),
    }
    holder_checks = {
        "UNKNOWN_CARD": ~col("known_card"),
        "UNKNOWN_MEMBER": ~col("known_member"),
        "WRONG_HOLDER": col("known_card") & col("known_member") & ~col("known_pair"),
        "NO_SCORE": ~col("has_score"),
    }
    # Cardholder checks depend only on (card_id, member_id), so aggregate by that key before joining.
    flagged_rows = with_membership_flag(
        ledger, postcodes, ["postcode"], "known_postcode"
    )
    pairs = flagged_rows.groupBy("card_id", "member_id").agg(
        count("*").alias("rows"),
        *[count_if(failed).alias(name) for name, failed in row_checks.items()],
    )
    pairs = with_membership_flag(pairs, members, ["card_id", "member_id"], "known_pair")
    pairs = with_membership_flag(pairs, members, ["member_id"], "known_member")
    pairs = with_membership_flag(pairs, members, ["card_id"], "known_card")
    pairs = with_membership_flag(
        pairs, scores.filter(isnotnull("score")), ["member_id"], "has_score"
    )
    card_counts = pairs.groupBy("card_id").agg(
        *[total(name).alias(name) for name in ["rows", *row_checks]],
        *[
            total("rows", where=failed).alias(name)
            for name, failed in holder_checks.items()
        ],
    )

    def summarize_check(name: str) -> Column:
        return struct(
            lit(name).alias("check_name"),
            total(name).alias("failed_rows"),
            count_if(col(name) > 0).alias("failed_cards"),
            try_divide(total(name), total("rows")).alias("failed_share"),
        )

    check_results = array(
        *[summarize_check(name) for name in [*row_checks, *holder_checks]]
    )
    return card_counts.agg(check_results.alias("findings")).select(inline("findings"))


def _union_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )


def score_changes(
    old: DataFrame, new: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Diff two score snapshots and report whether each change blocks or unblocks the member."""
    old_scores = (
        lowest_scores(old).toDF("member_id", "old_score").withColumn("was", lit(True))
    )
    new_scores = (
        lowest_scores(new).toDF("member_id", "new_score").withColumn("is", lit(True))
    )
    change_type = (
        when(isnull("was"), "ADDED")
        .when(isnull("is"), "REMOVED")
        .when(~col("old_score").eqNullSafe(col("new_score")), "CHANGED")
    )
    was_low = low_score("old_score", rules)
    is_low = low_score("new_score", rules)
    effect = (
        when(was_low == is_low, "NONE").when(is_low, "BLOCKED").otherwise("UNBLOCKED")
    )
    changed = old_scores.join(new_scores, "member_id", "full").filter(
        change_type.isNotNull()
    )
    return changed.select(
        "member_id",
        "old_score",
        "new_score",
        change_type.alias("change"),
        effect.alias("effect"),
    )


def member_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two cardholder snapshots and return the result as a change data feed."""
    is_new = col("is_new")
    keys = ["card_id", "member_id"]
    in_both_snapshots = (F.min(is_new) != F.max(is_new)).alias("on_both_sides")
    by_row = _union_snapshots(old, new).groupBy(*MEMBERS_SCHEMA.names)
    distinct_rows = by_row.agg(in_both_snapshots, F.max(is_new).alias("is_new"))
    changed = distinct_rows.filter(~col("on_both_sides")).drop("on_both_sides")
    updated = changed.groupBy(*keys).agg(in_both_snapshots).filter("on_both_sides")
    change_type = when(
        col("on_both_sides"), when(is_new, "UPDATE_AFTER").otherwise("UPDATE_BEFORE")
    ).otherwise(when(is_new, "INSERT").otherwise("DELETE"))
    return lookup_join(changed, updated, *keys).select(
        *MEMBERS_SCHEMA.names, change_type.alias("change")
    )


def amount_drift(
    ledger: DataFrame,
    payments: DataFrame,
    postcodes: DataFrame,
    edges: Sequence[float] = AMOUNT_BIN_EDGES,
) -> DataFrame:
    """Compute each state's population stability index (PSI) of new amounts vs. genuine history.

    Bins are right-inclusive. Add-one smoothing ensures that no bin is empty.
    """
    history = ledger.filter(is_genuine() & isnotnull("amount"))
    combined = _union_snapshots(
        history.select("postcode", "amount"), payments.select("postcode", "amount")
    )
    bin_index = expr(" + ".join(f"int(amount > {edge})" for edge in edges))
    bins = range(len(edges) + 1)

    def bin_proportions(predicate: str) -> Column:
        counts_sql = ", ".join(
            f"count_if({predicate} AND bin = {index})" for index in bins
        )
        proportion_sql = f"n -> (n + 1) / (count_if({predicate}) + {len(bins)})"
        return expr(f"transform(array({counts_sql}), {proportion_sql})")

    psi_terms = zip_with(
        bin_proportions("is_new"),
        bin_proportions("NOT is_new"),
        lambda new, old: (new - old) * log(new / old),
    )
    by_state = (
        with_place_names(combined, postcodes)
        .withColumn("bin", bin_index)
        .groupBy("state_name")
    )
    state_stats = by_state.agg(
        expr("count_if(NOT is_new)").alias("history_rows"),
        count_if("is_new").alias("stream_rows"),
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )
    return state_stats.filter("history_rows > 0 AND stream_rows > 0")
