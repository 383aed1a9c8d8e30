"""Card profiles: the spending limit, cardholder score and details, and last genuine position.

The holder, score and position tables grow with the number of cards, so profiles are built and
updated with sort-merge joins. Without the hints, Spark would collect those tables for a broadcast
on every refresh as long as their compressed files look small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.rules import is_genuine
from cardscreen.operators.keyed import first_per_key, last_write_wins, lookup_join
from cardscreen.operators.limits import latest_with_limit
from cardscreen.schemas import PROFILES_SCHEMA

HOLDER_DETAIL_COLUMNS = ["card_purchase_dt", "member_joining_dt", "country", "city"]

# The ``change`` value for a profile that a merge neither inserted nor updated.
KEPT = "KEPT"


def lowest_scores(scores: DataFrame) -> DataFrame:
    """Return each member's minimum non-null ``score``, which is the conservative choice."""
    member_scores = scores.filter(isnotnull("member_id"))
    return member_scores.groupBy("member_id").agg(F.min("score").alias("score"))


def with_member_score(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the member's ``score``, dropping rows whose member is not in ``scores``."""
    return lookup_join(df, lowest_scores(scores), "member_id", how="inner")


def _deduplicate_holder_details(
    members: DataFrame, key: list[str], output_col: str
) -> DataFrame:
    """Return one details struct per key, choosing the lowest card ID, then the lowest values."""
    sort_exprs = [
        f"{column} NULLS LAST" for column in ["card_id", *HOLDER_DETAIL_COLUMNS]
    ]
    deduplicated = first_per_key(members, key, *sort_exprs)
    return deduplicated.selectExpr(
        *key, f"struct({', '.join(HOLDER_DETAIL_COLUMNS)}) AS {output_col}"
    )


def with_holder_details(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the cardholder's dates and address, dropping rows whose member is not in ``members``.

    The join key is the member, so an unlisted card falls back to the details of another card of the
    same member. ``members`` is deduplicated by key first, to avoid a many-to-many join for members
    with multiple cards.
    """
    fallback_details = _deduplicate_holder_details(members, ["member_id"], "any_card")
    enriched = _join_card_details_with_fallback(
        lookup_join(df, fallback_details, "member_id", how="inner"), members
    )
    return enriched.selectExpr(*df.columns, *HOLDER_DETAIL_COLUMNS)


def _join_card_details_with_fallback(df: DataFrame, members: DataFrame) -> DataFrame:
    """Join holder details on card and member, falling back to the ``any_card`` column.

    ``df`` holds only each card's latest payments, so the join key is not skewed.
    """
    join_key = ["card_id", "member_id"]
    joined = df.join(
        _deduplicate_holder_details(members, join_key, "own_card").hint("merge"),
        join_key,
        "left",
    )
    return joined.withColumn("details", coalesce("own_card", "any_card")).select(
        "*", "details.*"
    )


def deduplicate_by_card(candidates: DataFrame) -> DataFrame:
    """Keep one of each card's latest payments, breaking ties by the lowest ``pos_id``."""
    return first_per_key(candidates, ["card_id"], "pos_id")


def build_profiles(
    ledger: DataFrame,
    members: DataFrame,
    scores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build one profile per card whose latest genuine payment's member has details and a score."""
    # Both tables are already partitioned by member, so joining them first adds no shuffle.
    fallback_details = _deduplicate_holder_details(members, ["member_id"], "any_card")
    holders = fallback_details.join(
        lowest_scores(scores).hint("merge"), "member_id"
    ).hint("merge")
    candidates = lookup_join(
        latest_with_limit(ledger, rules), holders, "member_id", how="inner"
    )
    return _join_card_details_with_fallback(
        deduplicate_by_card(candidates), members
    ).selectExpr(PROFILES_SCHEMA.names)


def merge_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``old`` column by column, recording the change type in ``change``.

    Nothing is deleted: cards missing from ``new`` are retained, and nulls never overwrite values.
    """
    joined = old.alias("old").join(
        new.alias("new"), expr("old.card_id = new.card_id"), "full"
    )
    return joined.selectExpr(
        *[f"coalesce(new.{name}, old.{name}) AS {name}" for name in new.columns],
        *[name for name in old.columns if name not in [*new.columns, "change"]],
        f"""CASE WHEN new.card_id IS NULL THEN '{KEPT}'
                 WHEN old.card_id IS NULL THEN 'INSERTED' ELSE 'UPDATED' END AS change""",
    )


def update_positions(
    profiles: DataFrame, verdicts: DataFrame, *arrival_order: str
) -> DataFrame:
    """Update each card's postcode, timestamp and ``last_seq`` from its last genuine verdict.

    The last verdict by arrival order is used, even if it has an earlier event time or no postcode.
    """
    last_genuine = last_write_wins(
        verdicts.filter(is_genuine()), ["card_id"], *arrival_order
    )
    update_expr = "struct(postcode, transaction_dt, seq AS last_seq) AS move"
    updates = last_genuine.selectExpr("card_id", update_expr).hint("merge")
    updated_cols = {
        name: expr(f"IF(move IS NULL, {name}, move.{name})")
        for name in updates.schema["move"].dataType.names
        if name in profiles.columns
    }
    return (
        profiles.join(updates, "card_id", "left").withColumns(updated_cols).drop("move")
    )
