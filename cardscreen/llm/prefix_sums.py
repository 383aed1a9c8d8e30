"""Compute global prefix sums without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    block_col: str,
    sort_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``, ordered by ``block_col`` then ``sort_cols``.

    Blocks are summed in parallel; only one total per block is shuffled to a single partition.
    ``df`` is scanned twice.
    """
    totals = df.groupBy(block_col).agg(F.sum(value_col).alias(value_col))
    # Block ids are never null, so this gives one partition with no unpartitioned-window warning.
    window = Window.partitionBy(isnull(block_col)).orderBy(block_col)
    offsets = totals.select(
        block_col, _exclusive_running_sum(value_col, window).alias(output_col)
    )
    local_sum = _exclusive_running_sum(
        value_col, Window.partitionBy(block_col).orderBy(*sort_cols)
    )
    return df.join(offsets, block_col).withColumn(
        output_col, col(output_col) + local_sum
    )


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value_col).over(running_window) - col(value_col)
