"""Pairwise row comparison within arbitrarily large groups, using tasks of bounded size.

Each group is split into blocks. A tile holds the rows of two blocks, ``low`` and ``high``, or of
one block if they are equal, so each row pair is compared in exactly one tile. Pairs exist only as
temporary index arrays inside a task and are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, greatest, least

from cardscreen.llm import ragged
from cardscreen.llm.workers import release_free_memory

_TILE_KEY = ("group", "low", "high")
_PAIRS_PER_BATCH = 1 << 17
_BYTES_PER_BATCH = 2 << 20


class Tiles:
    """A record batch of complete tiles, with ``offsets`` marking their boundaries in ``rows``."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows
        self.offsets = _run_offsets(rows, _TILE_KEY)
        block_offsets = _run_offsets(rows, [*_TILE_KEY, "block"])
        is_single_block = self.column("low") == self.column("high")
        next_block_start = np.repeat(block_offsets[1:], np.diff(block_offsets))
        self._first_partner = np.where(
            is_single_block, np.arange(len(rows)) + 1, next_block_start
        )
        self._n_partners = (
            np.repeat(self.offsets[1:], np.diff(self.offsets)) - self._first_partner
        )

    def column(self, name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self.rows[name].to_numpy()

    def pairs(
        self, rows: slice = slice(None)
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left and right row indices of the pairs to compare, in bounded batches."""
        row_indices = np.arange(*rows.indices(len(self.rows)))
        for chunk in ragged.bounded_slices(self._n_partners[rows], _PAIRS_PER_BATCH):
            left = row_indices[chunk]
            counts = self._n_partners[left]
            yield np.repeat(left, counts), ragged.concat_ranges(
                self._first_partner[left], counts
            )


def map_tiles(
    rows: DataFrame,
    partner_blocks_col: str,
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Compare each row of a ``block`` with its ``group``'s blocks listed in ``partner_blocks_col``.

    ``compare`` receives batches of complete tiles and returns rows matching the DDL ``schema``.
    """
    exploded = rows.withColumn("partner", explode(partner_blocks_col))
    exploded = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    exploded = exploded.drop("partner", partner_blocks_col)
    partitioned = exploded.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (compare(Tiles(batch)) for batch in _align_batches_to_tiles(batches))

    return partitioned.mapInArrow(compare_tiles, schema)


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in _split_batches(batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _run_offsets(rows, _TILE_KEY)[-2]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield smaller batches, since comparing texts uses many times their size in memory."""
    for batch in filter(len, batches):
        release_free_memory()
        chunk_size = max(1, len(batch) * _BYTES_PER_BATCH // batch.nbytes)
        for start in range(0, len(batch), chunk_size):
            yield batch[start : start + chunk_size]


def _run_offsets(rows: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(rows[name].to_numpy()) != 0 for name in key], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(rows)]])
