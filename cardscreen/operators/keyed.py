"""Key-based DataFrame operations: deduplication, upserts and lookup joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit

_MOST_BROADCAST_KEYS = 50_000
_SIEVE_WORDS = 1 << 20


def first_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the first row for each key, ordered by the SQL sort expressions in ``order``.

    Spark also applies the limit before the shuffle, so each task shuffles only one row even for a
    heavily skewed key.
    """
    row_num = expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return rows.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def last_write_wins(
    rows: DataFrame, key: Sequence[str], *write_order: str
) -> DataFrame:
    """Return the most recently written row for each key, including its null values."""
    return first_per_key(rows, key, *[f"{name} DESC" for name in write_order])


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert whole rows from ``updates`` into ``target``. Both must be unique by key.

    The join uses only the keys of ``updates``, so a small update needs no shuffle.
    """
    unchanged = target.join(updates, list(key), "left_anti")
    return updates.selectExpr(target.columns).unionByName(unchanged)


def bloom_filter_exprs(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL for a key's word index and three-bit mask in a fixed-size Bloom filter."""
    key_hash = f"xxhash64({', '.join(key)})"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    ]
    return f"({key_hash} & {_SIEVE_WORDS - 1})", f"({' | '.join(bits)})"


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    Neither result is shuffled, and only a Bloom filter of the keys is broadcast. The filter
    saturates beyond roughly ten million keys, which raises the false positive rate.
    """
    word_index, mask = bloom_filter_exprs(key)
    cast_keys = keys.select(
        *[col(name).try_cast(rows.schema[name].dataType) for name in key]
    )
    bitmap = cast_keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    joined = rows.join(broadcast(bitmap), expr(f"_word = {word_index}"), "left")
    may_match = expr(f"(coalesce(_bits, 0) & {mask}) = {mask}")
    return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
        ~may_match
    ).drop("_word", "_bits")


def anti_join(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join ``rows`` with ``keys``, shuffling only the rows that may match.

    Both inputs are read more than once. The Bloom filter already keeps most rows out of the
    shuffle, so the keys themselves are never collected for a broadcast.
    """
    candidates, unmatched = split_by_bloom_filter(rows, keys, key)
    return unmatched.unionByName(
        candidates.join(keys.hint("merge"), list(key), "left_anti")
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup ``table``.

    Spark broadcasts the table if its runtime size allows, and otherwise splits a hot key across
    tasks. Skew handling applies only if the join shares its partitioning with no adjacent operator,
    such as an aggregation on the same key. Also joining on the key's hash guarantees this.
    """
    key_aliases = {name: f"_table_{name}" for name in key}
    same_key = " AND ".join(f"{name} = {key_aliases[name]}" for name in key)
    same_hash = f"hash({', '.join(key)}) = hash({', '.join(key_aliases.values())})"
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), expr(f"{same_key} AND {same_hash}"), how
    )
    return joined.drop(*key_aliases.values())


def with_keys_of(
    table: DataFrame, batch: DataFrame, key: Sequence[str], max_rows: int
) -> DataFrame:
    """Filter a large ``table`` to the keys in a ``batch`` of at most ``max_rows`` rows.

    A small batch's keys are broadcast, so the table is scanned but never shuffled. A larger batch
    uses a sort-merge join on its distinct keys. Without the hint, Spark would collect those keys
    whenever their estimated size is small, once per part of the table and per batch of a backlog.
    """
    keys = batch.select(*key)
    keys = (
        broadcast(keys)
        if max_rows <= _MOST_BROADCAST_KEYS
        else keys.distinct().hint("merge")
    )
    return table.join(keys, list(key), "left_semi")


def with_membership_flag(
    rows: DataFrame, table: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``table``. Null keys never match."""
    keys = table.select(*key).distinct().withColumn(name, lit(True))
    return lookup_join(rows, keys, *key).withColumn(name, isnotnull(name))
