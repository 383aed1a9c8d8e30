"""Warehouse maintenance: compaction, archiving and retention."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.rules import is_genuine
from cardscreen.functions.times import start_of_day
from cardscreen.operators.keyed import split_by_bloom_filter, upsert, anti_join
from cardscreen.operators.limits import recent_genuine
from cardscreen.schemas import LEDGER_KEY, schema
from cardscreen.session import run_concurrently
from cardscreen.storage.files import Folder
from cardscreen.storage.scratch import materialize
from cardscreen.storage.tables import MonthlyTable, in_months, get_distinct_months
from cardscreen.storage.warehouse import Warehouse, get_last_included_batch

# Nesting depth of the tables under each top-level folder that is not itself a table.
_TABLE_DEPTHS = {"exports": 1, "consumers": 3}


def compact(warehouse: Warehouse) -> None:
    """Compact the screened batches into the ledger and profile tables to avoid merge-on-read."""
    run_concurrently(
        warehouse.spark, warehouse.upsert_ledger, warehouse.store_positions
    )


def archive_ledger(
    warehouse: Warehouse, cutoff: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Move rows dated before ``cutoff`` to the archive, unless a card's limit depends on them.

    Tiers are reassigned for the full ledger, so archived rows are restored if corrections make them
    recent again. Each row is written to its new tier before removal from the old one, and live rows
    override archived copies, so reruns and partial failures never lose or duplicate rows.
    Returns both live and archived rows, each with its ``tier``.
    """
    warehouse.upsert_ledger()
    last_compacted = get_last_included_batch(warehouse.ledger_table.current())
    full_ledger = warehouse.whole_ledger(last_compacted)
    live = warehouse.ledger_table.read()
    is_old = (col("month") < cutoff) & (col("transaction_dt") < start_of_day(cutoff))
    retained = materialize(_get_old_rows_to_retain(full_ledger, is_old, rules))
    target_live = retained.unionByName(full_ledger.filter(~is_old))

    to_archive = anti_join(live.filter(is_old), retained, LEDGER_KEY)
    months = set(get_distinct_months(to_archive))
    if archived_months := list(warehouse.archive.month_folders()):
        overlapping = materialize(target_live.filter(in_months(archived_months)))
        candidates, _ = split_by_bloom_filter(
            warehouse.archive.read(), overlapping, LEDGER_KEY
        )
        to_restore = materialize(overlapping.join(candidates, LEDGER_KEY, "left_semi"))
        if restore_months := get_distinct_months(to_restore):
            warehouse.rewrite_ledger(
                restore_months, upsert(live, to_restore, LEDGER_KEY)
            )
            months.update(restore_months)
    if months:
        target_archive = anti_join(
            full_ledger.filter(is_old & in_months(months)), retained, LEDGER_KEY
        )
        warehouse.archive.replace_months(target_archive, even_if_empty=months)
        warehouse.rewrite_ledger(sorted(months), target_live)

    live = warehouse.ledger().withColumn("tier", lit("LIVE"))
    return live.unionByName(warehouse.archive.read().withColumn("tier", lit("ARCHIVE")))


def _get_old_rows_to_retain(
    ledger: DataFrame, is_old: Column, rules: Rules
) -> DataFrame:
    """Return the old rows that a limit depends on. Cards with enough newer rows need no ranking."""
    by_card = ledger.filter(is_genuine()).groupBy("card_id")
    sparse_cards = by_card.agg(count_if(~is_old).alias("newer")).filter(
        col("newer") < rules.recent_n
    )
    candidates, _ = split_by_bloom_filter(
        ledger, materialize(sparse_cards), ["card_id"]
    )
    return (
        recent_genuine(candidates, rules.recent_n).filter(is_old).select(ledger.columns)
    )


def list_superseded_folders(warehouse: Warehouse) -> Iterator[str]:
    """Yield the superseded folders of all warehouse tables, which a retention policy may expire."""
    spark = warehouse.spark
    for top_folder in Folder(spark, warehouse.location).names():
        paths = [warehouse.path(top_folder)]
        for _ in range(_TABLE_DEPTHS.get(top_folder, 0)):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in Folder(spark, path).names()
            ]
        for path in paths:
            # MonthlyTable also works for non-monthly tables, which have no superseded months.
            yield from MonthlyTable(spark, path, schema()).superseded()
