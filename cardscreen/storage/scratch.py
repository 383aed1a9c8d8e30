"""Scratch storage for intermediate results in the cluster's shared checkpoint folder."""

import tempfile
import threading
import uuid
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cardscreen.session import run_concurrently
from cardscreen.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[SparkSession, TemporaryFolder] = WeakKeyDictionary()
_folders_lock = threading.Lock()


def _shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return shared_dir or tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the session's scratch folder, accessible to all executors."""
    with _folders_lock:
        if spark not in _folders:
            _folders[spark] = TemporaryFolder(spark, _shared_folder(spark))
        return f"{_folders[spark].path}/{prefix}-{uuid.uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete the session's intermediate results without waiting for application exit."""
    with _folders_lock:
        if spark in _folders:
            _folders.pop(spark).discard()


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and return the result with its lineage truncated.

    The result is written as Parquet, so it survives executor loss, supports column pruning, and
    gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )
