"""Screen a streaming micro-batch or a full backlog of messages into a warehouse.

Each card's state is stored as a separate row in the warehouse tables. A batch looks up only the
cards it references, using the currently committed profiles and postcodes, and writes only its own
verdicts. Scoring uses the batch operator, which handles skew by splitting a hot card across
multiple tasks.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.operators.card_state import build_card_states, last_verdicts
from cardscreen.operators.keyed import with_keys_of
from cardscreen.operators.messages import (
    validate_messages,
    get_rejected_messages,
    valid_payments,
)
from cardscreen.operators.scoring import screen_payments
from cardscreen.operators.timelines import Timelines, tune_for_batch_size
from cardscreen.schemas import LAST_VERDICTS_SCHEMA
from cardscreen.session import run_concurrently
from cardscreen.storage.warehouse import Warehouse, get_last_included_batch

# A batch reads fewer than this many prior batches; older ones are compacted to 1-2 rows per card.
COMPACTION_INTERVAL_BATCHES = 8


def screen_batch(
    messages: DataFrame,
    warehouse: Warehouse,
    sink: Callable[[DataFrame], None],
    rules: Rules,
) -> None:
    """Screen messages in ``arrival``, ``seq`` order and write verdicts and rejects to ``sink``."""
    validated = validate_messages(
        messages.select("arrival", "seq", "msg_value")
    ).persist()
    try:
        _screen_and_store(validated, warehouse, sink, rules)
    finally:
        validated.unpersist()


def backfill(
    messages: DataFrame, warehouse: Warehouse, name: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Screen a backlog into the ledger and the profiles as one large micro-batch.

    Run this only while no consumer is screening. The backfill is skipped if one with the same
    ``name`` has already run.
    """
    if not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"a backfill's name may hold only letters, digits and hyphens: {name!r}"
        )
    warehouse.require_screening_tables()
    warehouse.declare_screening()
    if not warehouse.screened.has(name):
        batch = messages.withColumn("arrival", lit(0))
        screen_batch(
            batch, warehouse, lambda df: warehouse.screened.append(df, name), rules
        )


def _screen_and_store(
    validated: DataFrame,
    warehouse: Warehouse,
    sink: Callable[[DataFrame], None],
    rules: Rules,
) -> None:
    profile_version = warehouse.profile_table.current()
    postcode_version = warehouse.postcodes.current()
    n_rows, payments, profiles, prior_verdicts, postcodes = run_concurrently(
        warehouse.spark,
        validated.count,
        lambda: valid_payments(validated, "arrival"),
        lambda: warehouse.profile_table.read_version(profile_version),
        lambda: _read_last_verdicts(warehouse),
        lambda: warehouse.postcodes.read_version(postcode_version),
    )
    card_filter = partial(
        with_keys_of, batch=payments, key=["card_id"], max_rows=n_rows
    )
    states = build_card_states(
        profiles,
        get_last_included_batch(profile_version),
        prior_verdicts,
        only=card_filter,
    )
    timelines = Timelines.of(payments, ["card_id"], ["arrival", "seq"], n_rows)
    verdicts = screen_payments(timelines, states, postcodes, rules)
    verdicts = verdicts.withColumn("postcode_version", lit(postcode_version.number))
    results = verdicts.unionByName(
        get_rejected_messages(validated), allowMissingColumns=True
    )
    with tune_for_batch_size(validated.sparkSession, n_rows):
        sink(results)


def _read_last_verdicts(warehouse: Warehouse) -> DataFrame:
    """Return ``LAST_VERDICTS_SCHEMA`` rows that include the latest verdict per card and status."""
    compacted_table = warehouse.last_verdicts
    last_batch = warehouse.screened.last_batch_no()
    last_compacted = get_last_included_batch(compacted_table.current())
    recent = warehouse.verdicts(last_compacted, last_batch).withColumnRenamed(
        "batch_no", "screened_in"
    )
    recent = recent.selectExpr(LAST_VERDICTS_SCHEMA.names)
    if last_batch - last_compacted < COMPACTION_INTERVAL_BATCHES:
        return (
            recent.union(compacted_table.read().drop("batch_no"))
            if last_compacted
            else recent
        )
    compacted_table.add(last_verdicts(recent), note=str(last_batch))
    return compacted_table.read().drop("batch_no")
