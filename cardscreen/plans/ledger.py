"""Jobs that load transaction history into the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from cardscreen.operators.history import (
    ledger_rows,
    quarantined_rows,
    rejected_rows,
    stage_files,
)
from cardscreen.operators.keyed import lookup_join, split_by_bloom_filter
from cardscreen.schemas import LEDGER_KEY
from cardscreen.session import run_concurrently
from cardscreen.storage.scratch import materialize
from cardscreen.storage.tables import in_months, get_distinct_months
from cardscreen.storage.warehouse import Warehouse, as_ledger_rows


def _store_rejects(staged: DataFrame, warehouse: Warehouse) -> None:
    """Store the rejected rows. Reloading a file replaces that file's previous rejects."""
    file_names = staged.select("file_name").distinct()
    other_rejects = lookup_join(
        warehouse.history_rejects.read(), file_names, "file_name", how="left_anti"
    )
    warehouse.history_rejects.replace(other_rejects.unionByName(rejected_rows(staged)))


def load_history(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert staged rows of every status into the ledger and return the ledger.

    Deduplicates by card, terminal and time, keeping the last line. Rows missing this key are rejected.
    """
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert_ledger(ledger_rows(staged)),
        lambda: _store_rejects(staged, warehouse),
        warehouse.declare_profiles,
        warehouse.declare_ranking,
    )
    return warehouse.ledger()


def quarantine_history(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store and return the staged rows excluded from the ledger, with the reason for each."""
    quarantined = quarantined_rows(staged)
    return warehouse.table("history_quarantine", quarantined.schema).replace(
        quarantined
    )


def stage_history_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the staging table with the rows of the delivered files and return it."""
    return warehouse.staged_history.replace(stage_files(lines))


def load_history_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage and load a delivery of history files.

    Returns the full ledger with each row's ``origin``: HISTORY or STREAM for unaffected rows,
    INSERTED for new rows, and REPLACED for overwritten rows, which also have a ``previous_status``.
    A correction to an archived payment is stored as a live row that overrides the archived one.
    """
    previous_ledger = warehouse.whole_ledger()
    staged = stage_history_files(lines, warehouse)
    updates = materialize(as_ledger_rows(ledger_rows(staged)))
    months = get_distinct_months(updates)
    candidates, _ = split_by_bloom_filter(
        previous_ledger.filter(in_months(months)), updates, LEDGER_KEY
    )
    old_statuses = candidates.select(*LEDGER_KEY, struct("status").alias("previous"))
    changes, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            updates.select(*LEDGER_KEY).join(old_statuses, LEDGER_KEY, "left")
        ),
        lambda: warehouse.upsert_ledger(updates, months),
        lambda: _store_rejects(staged, warehouse),
    )
    origins = changes.selectExpr(
        *LEDGER_KEY,
        "IF(previous IS NULL, 'INSERTED', 'REPLACED') AS origin",
        "previous.status AS previous_status",
    )
    return with_origins(warehouse.whole_ledger(), origins)


def with_origins(ledger: DataFrame, origins: DataFrame) -> DataFrame:
    """Add ``origin`` and ``previous_status`` to the ledger, using ``origins`` for upserted keys."""
    candidates, unmatched = split_by_bloom_filter(ledger, origins, LEDGER_KEY)
    labelled = materialize(candidates.join(origins, LEDGER_KEY, "left"))
    origin = expr("coalesce(origin, IF(seq IS NULL, 'HISTORY', 'STREAM'))")
    return labelled.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "origin", origin
    )
