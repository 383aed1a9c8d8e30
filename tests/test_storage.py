"""Tests for table storage under repeated, failed and concurrent writes."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, when

from cardscreen.schemas import DATE, LONG, schema
from cardscreen.storage import tables
from cardscreen.storage.files import Folder
from cardscreen.storage.logs import BatchLog, UpsertLog
from cardscreen.storage.scratch import (
    CHECKPOINT_SETTING,
    clear_scratch,
    materialize,
    scratch_path,
)
from cardscreen.storage.warehouse import Warehouse
from tests.building import make_df, collect_tuples

ID_SCHEMA = schema(id=LONG)
MONTHLY_SCHEMA = schema(month=DATE, id=LONG)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_declared_table_is_empty_until_written(spark, warehouse):
    warehouse.declare()
    assert spark.table(warehouse.members.catalog_name).isEmpty()
    assert spark.table(warehouse.ledger_table.catalog_name).isEmpty()
    assert warehouse.ledger().isEmpty() and warehouse.profiles().isEmpty()


def test_replace_preserves_reader_snapshot_and_updates_catalog(spark, warehouse):
    table = warehouse.table("ids", ID_SCHEMA)
    snapshot_df = table.replace(spark.range(1))
    assert collect_tuples(spark.table(table.catalog_name)) == [(0,)]
    table.replace(snapshot_df.select((col("id") + 1).alias("id")))
    assert collect_tuples(snapshot_df) == [(0,)]
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.table(table.catalog_name))
        == [(1,)]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("ids", ID_SCHEMA)
    table.replace(spark.range(1))
    failing_col = (
        when(col("id") == 3, raise_error("lost")).otherwise(col("id")).alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(4).select(failing_col))
    assert collect_tuples(table.read()) == [(0,)]
    assert table.superseded() == []

    assert collect_tuples(table.replace(spark.range(7, 8))) == [(7,)]
    assert len(table.superseded()) == 2


def test_monthly_partitions_are_overwritten_independently(spark, warehouse):
    table = warehouse.monthly_table("monthly", MONTHLY_SCHEMA)

    def read_and_verify_catalog():
        assert collect_tuples(
            spark.table(table.catalog_name), "month", "id"
        ) == collect_tuples(table.read())
        return collect_tuples(table.read())

    table.replace_months(make_df(spark, MONTHLY_SCHEMA, [(JANUARY, 1), (FEBRUARY, 2)]))
    assert read_and_verify_catalog() == [(JANUARY, 1), (FEBRUARY, 2)]
    table.replace_months(make_df(spark, MONTHLY_SCHEMA, [(FEBRUARY, 3)]))
    assert read_and_verify_catalog() == [(JANUARY, 1), (FEBRUARY, 3)]
    assert [Path(path).name for path in table.superseded()] == ["month=2024-02-01"]
    table.replace(make_df(spark, MONTHLY_SCHEMA, [(FEBRUARY, 4)]))
    assert read_and_verify_catalog() == [(FEBRUARY, 4)]


def test_batch_replay_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ID_SCHEMA)
    log.sink()(spark.range(1), 0)
    restarted_sink = log.sink()
    restarted_sink(spark.range(1), 0)
    restarted_sink(spark.range(1, 2), 1)
    assert collect_tuples(log.read()) == [(0, 1), (1, 2)]
    assert collect_tuples(log.read(after=1)) == [(1, 2)]
    assert collect_tuples(log.read(through=1)) == [(0, 1)]


def test_second_writer_fences_first_writer(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ID_SCHEMA)
    first_sink, second_sink = log.sink(), log.sink()
    second_sink(spark.range(1), 0)
    with pytest.raises(RuntimeError, match="taken over"):
        first_sink(spark.range(5), 0)
    assert collect_tuples(log.contents()) == [(0,)]


def test_compacted_batches_remain_readable_by_batch_number(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), ID_SCHEMA, merge_every=3)
    sink = log.sink()
    for batch_id in range(7):
        sink(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_tuples(log.contents()) == [(n,) for n in range(7)]
    assert collect_tuples(log.read(after=1, through=4), "batch_no") == [
        (2,),
        (3,),
        (4,),
    ]
    assert len(log.superseded()) == 4


def test_long_log_compacts_in_two_levels_and_finds_last_batch_without_full_listing(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_PER_SHELF", 4)
    log = BatchLog(spark, warehouse.path("log"), ID_SCHEMA, 3, warehouse.name("log"))
    sink = log.sink()
    for batch_id in range(22):
        sink(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    expected = [(n,) for n in range(22)]
    assert (
        collect_tuples(log.contents())
        == collect_tuples(spark.table(log.catalog_name), "id")
        == expected
    )
    assert collect_tuples(
        spark.table(log.catalog_name).select("last_batch_no").distinct()
    ) == [(batch_no,) for batch_no in (9, 18, 21, 22)]

    listed_paths, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder, "names", lambda self: listed_paths.append(self.path) or list_names(self)
    )
    assert log.last_batch_no() == 22
    assert {Path(path).name for path in listed_paths} == {"log", "shelf5"}


def test_upsert_log_auto_compaction_preserves_all_keys(spark, tmp_path):
    log_schema = schema(id=LONG, value=LONG)
    log = UpsertLog(spark, str(tmp_path), log_schema, ["id"], merge_every=3)
    sink = log.sink()
    for batch_id, row in enumerate([(1, 10), (2, 20), (2, 21), (3, 30)]):
        sink(make_df(spark, log_schema, [row]), batch_id)
    assert collect_tuples(log.contents()) == [(1, 10), (2, 21), (3, 30)]
    assert len(log.superseded()) == 2


def test_warehouse_location_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "bank's tables"), "odd_location")
    warehouse.table("ids", ID_SCHEMA).replace(spark.range(1))
    assert collect_tuples(spark.table("odd_location.ids")) == [(0,)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert checkpoint_dir is None or all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_clear_scratch_deletes_files_only_for_given_session(spark):
    other_session = spark.newSession()
    scratch_dirs = [
        scratch_path(session, "rows").rpartition("/")[0]
        for session in (spark, other_session)
    ]
    clear_scratch(other_session)
    assert [Folder(spark, path).has() for path in scratch_dirs] == [True, False]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(session, "rows")
