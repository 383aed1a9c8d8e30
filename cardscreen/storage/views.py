"""SQL view definitions for querying a warehouse.

Each view merges the ``screened`` batches with a stored table on read, so a batch is visible as soon
as it is committed. ``included`` is the last batch already merged into the stored table. It is None
while the warehouse has no stream, which avoids the cost of planning an empty merge.
"""

from cardscreen import schemas
from cardscreen.config import GENUINE
from cardscreen.functions.keys import KEY_SEPARATOR
from cardscreen.functions.times import DAY
from cardscreen.operators.keyed import bloom_filter_exprs

_KEY = ", ".join(schemas.LEDGER_KEY)
_UTC_TIME = (
    "timestampadd(MICROSECOND, unix_micros(transaction_dt), TIMESTAMP_NTZ '1970-01-01')"
)
_ROW_KEY = (
    f"concat_ws('{KEY_SEPARATOR}', card_id, pos_id, string({_UTC_TIME})) AS row_key"
)
_LEDGER_COLUMNS = ", ".join([*schemas.LEDGER_SCHEMA.names, "month", _ROW_KEY])
_SCREENING_ORDER_DESC = ", ".join(f"{name} DESC" for name in schemas.SCREENING_ORDER)
_UTC_DAY = f"date_from_unix_date(int(floor(unix_seconds(transaction_dt) / {DAY})))"


def _pending_batches_sql(database: str, included: int) -> str:
    return f"{database}.screened WHERE last_batch_no > {included} AND batch_no > {included}"


def ledger(database: str, included: int | None) -> str:
    """Return SQL that selects the latest row for each payment.

    A Bloom filter of the pending keys in stored months finds the stored rows that may be superseded.
    Only those rows are joined, so a few late payments do not cause entire months to be shuffled.
    """
    if included is None:
        return f"SELECT {_LEDGER_COLUMNS} FROM {database}.stored_ledger"
    word_index, bit_mask = bloom_filter_exprs(schemas.LEDGER_KEY)
    return f"""
        WITH pending AS (
            SELECT *, trunc({_UTC_DAY}, 'month') AS month
            FROM {_pending_batches_sql(database, included)} AND reject_reason IS NULL
        ), streamed AS (
            SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_SCREENING_ORDER_DESC}) AS place
            FROM pending
        ), months AS (
            SELECT DISTINCT month FROM {database}.stored_ledger
        ), rivals AS (
            SELECT /*+ BROADCAST(months) */ {_KEY} FROM pending SEMI JOIN months USING (month)
        ), bitmap AS (
            SELECT {word_index} AS word, bit_or({bit_mask}) AS bits FROM rivals GROUP BY {word_index}
        ), stored AS (
            SELECT /*+ BROADCAST(bitmap) */ *, (coalesce(bits, 0) & {bit_mask}) = {bit_mask} AS contested
            FROM {database}.stored_ledger LEFT JOIN bitmap ON word = {word_index}
        )
        SELECT {_LEDGER_COLUMNS} FROM stored WHERE NOT contested
        UNION ALL
        SELECT {_LEDGER_COLUMNS} FROM stored ANTI JOIN rivals USING ({_KEY}) WHERE contested
        UNION ALL
        SELECT {_LEDGER_COLUMNS} FROM streamed WHERE place = 1"""


def profiles(database: str, included: int | None) -> str:
    """Return SQL that selects each profile with the position of its card's last genuine verdict."""
    column_names = [*schemas.PROFILES_SCHEMA.names, "last_seq"]
    if included is None:
        return f"SELECT {', '.join(column_names)} FROM {database}.stored_profiles"
    position_columns = {
        "postcode": "postcode",
        "transaction_dt": "transaction_dt",
        "last_seq": "seq",
    }
    select_exprs = [
        (
            f"IF(move.card_id IS NULL, stored.{name}, move.{position_columns[name]}) AS {name}"
            if name in position_columns
            else f"stored.{name}"
        )
        for name in column_names
    ]
    return f"""
        WITH moves AS (
            SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY {_SCREENING_ORDER_DESC}) AS place
            FROM {_pending_batches_sql(database, included)} AND status = '{GENUINE}'
        )
        SELECT {", ".join(select_exprs)}
        FROM {database}.stored_profiles AS stored
        LEFT JOIN moves AS move ON move.card_id = stored.card_id AND move.place = 1"""


def verdicts(database: str) -> str:
    """Return SQL that selects one row per valid message."""
    columns = ", ".join([*schemas.STREAMED_VERDICTS_SCHEMA.names, "batch_no"])
    return f"SELECT {columns} FROM {database}.screened WHERE reject_reason IS NULL"


def message_rejects(database: str) -> str:
    """Return SQL that selects one row per message that could not be scored."""
    columns = ", ".join(schemas.MESSAGE_REJECTS_SCHEMA.names)
    return f"SELECT {columns} FROM {database}.screened WHERE reject_reason IS NOT NULL"
