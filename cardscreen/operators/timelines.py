"""Skew-resistant window operations over the ordered rows of each key.

A window partitioned by key processes all rows of that key in one task. To avoid this, hot keys are
range-partitioned into consecutive slices. Windows run within each slice, and state from preceding
slices is carried forward through a summary with one row per slice. If there are no hot keys, the
plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from cardscreen.functions.numbers import or_zero
from cardscreen.operators.keyed import lookup_join
from cardscreen.session import SHUFFLE_PARTITIONS, session_settings
from cardscreen.storage.scratch import materialize

SLICE = "slice_no"
UNSLICED = -1
GROUP_ROWS_SETTING = "spark.cardscreen.maxGroupRows"

# Below the minimum, splitting costs more than it saves; above the maximum, a task would spill.
_MIN_GROUP_ROW_LIMIT = 50_000
_MAX_GROUP_ROW_LIMIT = 4_000_000
_SMALL_BATCH_TASK_ROWS = 4_000


def group_row_limit(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the hot-key row threshold: the configured value, or the clamped rows per core."""
    configured_limit = spark.conf.get(GROUP_ROWS_SETTING, None)
    if configured_limit:
        return int(configured_limit)
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    return min(max(rows_per_core, _MIN_GROUP_ROW_LIMIT), _MAX_GROUP_ROW_LIMIT)


def tune_for_batch_size(spark: SparkSession, n_rows: int) -> AbstractContextManager:
    """Return a context manager that disables AQE and sets shuffle partitions for a small batch.

    For a batch too small to be skewed, adaptive replanning takes longer than the stages themselves.
    """
    n_partitions = min(
        n_rows // _SMALL_BATCH_TASK_ROWS + 1, spark.sparkContext.defaultParallelism
    )
    overrides = {"spark.sql.adaptive.enabled": False, SHUFFLE_PARTITIONS: n_partitions}
    return session_settings(
        spark, overrides if n_rows <= group_row_limit(spark) else {}
    )


@dataclass(frozen=True)
class HotKeySplit:
    """Rows split into ordinary keys and hot keys, which are too large for one task."""

    ordinary: DataFrame
    hot: DataFrame
    hot_tasks: int


def split_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeySplit | None:
    """Split out rows whose key exceeds :func:`group_row_limit`, or return None if no key does."""
    key_counts = df.groupBy(*key).count()
    total_rows, max_key_rows = key_counts.agg(F.sum("count"), F.max("count")).first()
    row_limit = group_row_limit(df.sparkSession, total_rows or 0)
    if not total_rows or max_key_rows <= row_limit:
        return None
    hot_keys = materialize(key_counts.filter(col("count") > row_limit))
    return HotKeySplit(
        ordinary=lookup_join(df, hot_keys, *key, how="left_anti"),
        hot=lookup_join(df, hot_keys, *key, how="left_semi"),
        hot_tasks=math.ceil(total_rows / row_limit),
    )


@dataclass(frozen=True)
class Timelines:
    """The rows of each key in ascending order, with hot keys range-partitioned into slices.

    Attributes:
        rows: The rows, with their slice number in the ``slice_no`` column.
        key: Columns that identify a timeline. They must not be null.
        order: Sort columns. Rows that tie on all of them are in the same slice.
        slices: Number of range partitions for the hot keys, or 0 if there are no hot keys.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    slices: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        max_rows: float = math.inf,
    ) -> Timelines:
        """Detect and slice hot keys. ``df`` is read several times, so it should be cheap to read.

        Detection is skipped if ``max_rows`` is too small for any key to be hot.
        """
        may_have_hot_keys = max_rows > group_row_limit(df.sparkSession)
        split = split_hot_keys(df, key) if may_have_hot_keys else None
        if split is None:
            return cls(df.withColumn(SLICE, lit(UNSLICED)), key, order, slices=0)
        partitioned_df = split.hot.repartitionByRange(split.hot_tasks, *key, *order)
        # Range bounds are sampled, so materialize the slice numbers to keep them stable across reads.
        sliced_df = materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))
        unsliced_df = split.ordinary.withColumn(SLICE, lit(UNSLICED))
        return cls(
            unsliced_df.unionByName(sliced_df), key, order, slices=split.hot_tasks
        )

    @property
    def sliced(self) -> bool:
        """Whether any key was split into slices."""
        return self.slices > 0

    @property
    def group(self) -> list[str]:
        """Partition columns that keep each group small enough for one task."""
        return [*self.key, SLICE] if self.sliced else list(self.key)

    @property
    def hot_rows(self) -> DataFrame:
        """The rows that belong to hot keys."""
        return self.rows.filter(col(SLICE) != UNSLICED)

    @property
    def earlier_slices(self) -> WindowSpec:
        """Window over a key's preceding slices, for a DataFrame with one row per slice."""
        slice_window = Window.partitionBy(*self.key).orderBy(SLICE)
        return slice_window.rowsBetween(Window.unboundedPreceding, -1)

    def parts(self) -> list[Timelines]:
        """Return the unsliced timelines, followed by the sliced ones if there are any."""
        if not self.sliced:
            return [self]
        unsliced = replace(
            self, rows=self.rows.filter(col(SLICE) == UNSLICED), slices=0
        )
        return [unsliced, replace(self, rows=self.hot_rows)]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Apply a transformation, which must preserve the key, order and slice columns."""
        return replace(self, rows=func(self.rows))

    def with_previous(self, **exprs: Column) -> Timelines:
        """Add each expression's last non-null value over the key's preceding rows."""
        sort_key = struct(*self.order)
        return self._scan(
            exprs,
            running=lambda expr: last(expr, ignorenulls=True),
            of_slice=lambda expr: max_by(expr, when(expr.isNotNull(), sort_key)),
            combine=coalesce,
            last_row=-1,
        )

    def with_running_sums(self, *, including_row: bool, **exprs: Column) -> Timelines:
        """Add each expression's running sum per key, or 0 if there are no values to sum."""
        return self._scan(
            exprs,
            running=F.sum,
            of_slice=F.sum,
            combine=lambda *sums: sum(map(or_zero, sums[1:]), or_zero(sums[0])),
            last_row=0 if including_row else -1,
        )

    def with_running_maxima(self, **exprs: Column) -> Timelines:
        """Add each expression's running maximum per key, including the current row."""
        return self._scan(
            exprs,
            running=F.max,
            of_slice=F.max,
            combine=lambda *maxima: reduce(greatest, maxima),
            last_row=0,
        )

    def _scan(
        self,
        exprs: Mapping[str, Column],
        running: Callable[[Column], Column],
        of_slice: Callable[[Column], Column],
        combine: Callable[..., Column],
        last_row: int,
    ) -> Timelines:
        """Compute a running aggregate per slice and ``combine`` it with that of preceding slices."""
        ordered_window = Window.partitionBy(*self.group).orderBy(*self.order)
        running_window = ordered_window.rowsBetween(Window.unboundedPreceding, last_row)
        local_aggs = {
            name: running(expr).over(running_window) for name, expr in exprs.items()
        }
        if not self.sliced:
            columns = {name: combine(local_aggs[name]) for name in exprs}
            return replace(self, rows=self.rows.withColumns(columns))

        slice_summaries = self.hot_rows.groupBy(*self.group).agg(
            *[of_slice(expr).alias(name) for name, expr in exprs.items()]
        )
        prior_aggs = [
            running(col(name)).over(self.earlier_slices).alias(name) for name in exprs
        ]
        carryover_df = slice_summaries.select(
            *self.group, struct(*prior_aggs).alias("_carried")
        )
        columns = {
            name: combine(local_aggs[name], col("_carried")[name]) for name in exprs
        }
        result_df = self.rows.join(carryover_df, self.group, "left").withColumns(
            columns
        )
        return replace(self, rows=result_df.drop("_carried"))
