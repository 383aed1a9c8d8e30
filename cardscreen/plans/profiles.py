"""Jobs that build and refresh the stored profiles and limits.

These jobs also read the archive: when a recent payment is corrected to fraud, an archived payment
can become one of the card's most recent genuine payments again.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.operators.history import valid_rows
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.limits import card_limits
from cardscreen.operators.profiles import build_profiles, merge_profiles
from cardscreen.schemas import DOUBLE, LONG, TEXT, schema
from cardscreen.storage.scratch import materialize
from cardscreen.storage.tables import Table
from cardscreen.storage.warehouse import Warehouse

_LIMITS_SCHEMA = schema(
    card_id=TEXT, recent_rows=LONG, mean_amount=DOUBLE, stddev_amount=DOUBLE, ucl=DOUBLE
)


def refresh_profiles(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build profiles from the stored ledger, members and scores, and merge them into the table.

    Handles both the initial build and later refreshes. Safe to run alongside the stream: it reads
    a snapshot as of one screened batch, and later position updates still apply on top of its result.
    Returns the stored profiles, with each profile's change type in ``change``.
    """
    through = warehouse.screened.last_batch_no()
    members = warehouse.members.read()
    scores = warehouse.scores.read()
    rebuilt = build_profiles(warehouse.whole_ledger(through), members, scores, rules)
    return merge_into_profiles(rebuilt, warehouse, through)


def merge_into_profiles(
    rebuilt: DataFrame, warehouse: Warehouse, through: int
) -> DataFrame:
    """Upsert profiles that were built as of screened batch ``through``, and return the table."""
    warehouse.replace_profiles(
        merge_profiles(warehouse.profiles(through), rebuilt), through
    )
    return warehouse.profiles()


def limits_table(warehouse: Warehouse) -> Table:
    """Return the table of limits for all cards with a genuine payment, with or without a profile."""
    return warehouse.table("card_limits", _LIMITS_SCHEMA)


def store_limits(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute every card's limit from the full ledger and store it."""
    return limits_table(warehouse).replace(card_limits(warehouse.whole_ledger(), rules))


def update_delivered_limits(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute the stored limits only for cards in the most recently loaded delivery.

    Each affected card is recomputed from all its ledger rows, since a correction can move an older
    payment back into the latest ten. Returns each affected card's old and new limit.
    """
    table = limits_table(warehouse)
    old_limits = table.read()
    delivered = valid_rows(warehouse.staged_history.read())
    affected_cards = materialize(
        delivered.groupBy("card_id").agg(count("*").alias("delivered_rows"))
    )
    affected_rows = lookup_join(
        warehouse.whole_ledger(), affected_cards, "card_id", how="left_semi"
    )
    unchanged_limits = old_limits.join(affected_cards, "card_id", "left_anti")
    new_limits = table.replace(
        unchanged_limits.unionByName(card_limits(affected_rows, rules))
    )

    old_ucls = old_limits.select("card_id", col("ucl").alias("old_ucl"))
    new_ucls = new_limits.select("card_id", col("ucl").alias("new_ucl"))
    return affected_cards.join(old_ucls, "card_id", "left").join(
        new_ucls, "card_id", "left"
    )
