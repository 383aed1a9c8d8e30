"""Streaming sink tables that write one version per micro-batch."""

import itertools
import math
import sys
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cardscreen.operators.keyed import last_write_wins
from cardscreen.schemas import LONG, schema
from cardscreen.storage import catalog
from cardscreen.storage.files import Folder
from cardscreen.storage.tables import Table, Version

BatchSink = Callable[[DataFrame, int], None]

_PARTITION_COLUMN = "last_batch_no"


class BatchLog(Table):
    """An append-only log of a stream's output rows, each tagged with its ``batch_no``.

    Every ``merge_every`` batches are compacted into one version, and every ``merge_every`` such
    versions are compacted again. This keeps the folder count low for long-running streams.
    """

    # Compaction never drops rows, so each additional level would block the stream for longer.
    merge_levels: float = 2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row_schema: StructType,
        merge_every: int = 64,
        catalog_name: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema(row_schema, batch_no=LONG), catalog_name)
        self.merge_every = merge_every

    def declare(self) -> None:
        """Register the table in the catalog if needed, with one partition per live version."""
        if self.catalog_name:
            table_args = (
                self.catalog_name,
                schema(self.layout, **{_PARTITION_COLUMN: LONG}),
                self.folder,
            )
            paths = {version.number: version.path for version in self._live_versions()}
            catalog.register_partitioned_table(
                self.spark, *table_args, _PARTITION_COLUMN, paths
            )

    def last_batch_no(self) -> int:
        """Return the last committed batch number, or 0 if there is none."""
        version = self.current()
        return version.number if version else 0

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read the rows with ``after < batch_no <= through``."""
        max_batch_no = sys.maxsize if through is None else through
        versions = self._versions_after(after)
        df = self._load(
            [version.path for version in versions if version.first <= max_batch_no]
        )
        return df.filter(f"batch_no > {after} AND batch_no <= {max_batch_no}")

    def contents(self) -> DataFrame:
        """Return the stream's output so far, without ``batch_no``."""
        return self.read().drop("batch_no")

    def sink(self) -> BatchSink:
        """Return an idempotent ``foreachBatch`` function that does not rewrite replayed batches."""
        batch_numbers = self._take_over()
        current_version = self.current()
        last_note = current_version.note if current_version else None

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal last_note
            # Batch IDs restart with every new checkpoint; the query ID identifies the checkpoint.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            note = f"{batch_id}-{query_id}"
            if note == last_note:
                # A stateful query must still run the batch in order to commit its state.
                batch.write.format("noop").mode("append").save()
                return
            self._append(batch, next(batch_numbers), note)
            last_note = note

        return write_batch

    def has(self, note: str) -> bool:
        """Return whether :meth:`append` has written a batch with this note."""
        return self.folder.has(f"_appended/{note}") or any(
            version.note == note for version in self._live_versions()
        )

    def append(self, batch: DataFrame, note: str) -> None:
        """Append a batch outside a streaming query. Its note is preserved across compactions."""
        self._append(batch, next(self._take_over()), note)
        self.folder.make(f"_appended/{note}")

    def _take_over(self) -> Iterator[int]:
        """Fence off earlier writers and return an iterator of batch numbers.

        The iterator raises once a newer writer takes over.
        """
        writers = Folder(self.spark, f"{self.folder.path}/_writers")
        writer_epoch = len(writers.names())
        writers.make(str(writer_epoch))
        self.declare()

        def check_not_fenced(batch_no: int) -> int:
            if writers.has(str(writer_epoch + 1)):
                raise RuntimeError(
                    f"another job has taken over writing {self.folder.path}"
                )
            return batch_no

        return map(check_not_fenced, itertools.count(self.next_number()))

    def _append(self, batch: DataFrame, batch_no: int, note: str) -> None:
        first_batch_no = self._first_merged(batch_no)
        df = batch.withColumn("batch_no", lit(batch_no))
        path = self._version_path(batch_no, first_batch_no, note)
        superseded = (
            self._versions_after(first_batch_no - 1)
            if first_batch_no < batch_no
            else []
        )
        self._write(self._merged(df, first_batch_no) if superseded else df, path)
        if self.catalog_name:
            table_args = self.spark, self.catalog_name, _PARTITION_COLUMN
            catalog.add_partitions(*table_args, {batch_no: path})
            catalog.drop_partitions(
                *table_args, [version.number for version in superseded]
            )

    def _versions_after(self, batch_no: int) -> list[Version]:
        return list(
            itertools.takewhile(lambda v: v.number > batch_no, self._live_versions())
        )

    def _first_merged(self, batch_no: int) -> int:
        """Return the first batch number compacted into the version for ``batch_no``."""
        level = 0
        while (
            level < self.merge_levels
            and batch_no % self.merge_every ** (level + 1) == 0
        ):
            level += 1
        return batch_no - self.merge_every**level + 1

    def _merged(self, batch: DataFrame, first_batch_no: int) -> DataFrame:
        return batch.unionByName(self.read(after=first_batch_no - 1))


class UpsertLog(BatchLog):
    """A sink table for update output mode, where rows are upserted by key."""

    merge_levels = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row_schema: StructType,
        key: Sequence[str],
        merge_every: int = 8,
    ) -> None:
        super().__init__(spark, path, row_schema, merge_every)
        self.key = key

    def contents(self) -> DataFrame:
        """Return the latest row for each key."""
        return last_write_wins(self.read(), self.key, "batch_no").drop("batch_no")

    def add(self, changes: DataFrame, note: str) -> None:
        """Upsert changes without fencing. Only the upstream table's writer should call this."""
        self._append(changes, self.next_number(), note)

    def _merged(self, batch: DataFrame, first_batch_no: int) -> DataFrame:
        return last_write_wins(
            super()._merged(batch, first_batch_no), self.key, "batch_no"
        )


class SnapshotLog(BatchLog):
    """A sink table for complete output mode, where each batch replaces all previous batches."""

    def _first_merged(self, batch_no: int) -> int:
        return 1

    def _merged(self, batch: DataFrame, first_batch_no: int) -> DataFrame:
        return batch
