"""Expressions for the ledger's composite key: card, terminal and timestamp."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, struct

from cardscreen.functions.times import format_time
from cardscreen.schemas import LEDGER_KEY

KEY_SEPARATOR = "~"


def struct_key() -> Column:
    """Return the ledger key as a struct."""
    return struct(*LEDGER_KEY)


def row_key() -> Column:
    """Return the ledger key as a ``card~terminal~time`` string, or null if any part is null."""
    separator = lit(KEY_SEPARATOR)
    return concat(
        "card_id", separator, "pos_id", separator, format_time("transaction_dt")
    )
