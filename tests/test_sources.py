"""Tests for file, database and Kafka sources."""

import itertools

import pytest

from cardscreen import schemas
from cardscreen.operators.history import stage_files
from cardscreen.sources.delimited import read_delimited, read_numbered_lines
from cardscreen.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from cardscreen.storage.files import Folder
from cardscreen.storage.logs import BatchLog
from cardscreen.streaming.consumer import Consumer
from tests.building import at, collect_by_seq, make_df, messages, collect_tuples


def test_line_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    lines = {
        name: [f"{name} {n}" for n in range(size)]
        for name, size in [("a", 3), ("b", 900)]
    }
    for name in lines:
        (tmp_path / name).write_text("\r\n".join(lines[name]))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    small_split_session.conf.set("spark.sql.files.openCostInBytes", 0)
    numbered_df = read_numbered_lines(small_split_session, str(tmp_path))
    assert collect_tuples(numbered_df, "line_no", "line_text") == list(
        enumerate(lines["a"] + lines["b"], 1)
    )


def test_malformed_history_lines_are_staged_with_parseable_fields(spark, tmp_path):
    # Synthetic file with deliberately malformed lines.
    (tmp_path / "h.csv").write_text(
        'any header\n\n"c,\\N, 1e1 ,,t\nc,m,abc,p,t,when,OK,extra\n'
    )
    staged_df = stage_files(read_numbered_lines(spark, str(tmp_path))).drop("file_name")
    assert collect_tuples(staged_df) == [
        (2, "", None, None, None, None, None, None),
        (3, '"c', None, 10.0, "", "t", None, None),
        (4, "c", "m", None, "p", "t", "when", "OK"),
    ]


def test_external_files_are_not_unescaped(spark, tmp_path):
    (tmp_path / "scores").write_text("007,650\n\\054,null\n\\N,\n")
    scores_df = read_delimited(spark, str(tmp_path), schemas.SCORES_SCHEMA)
    assert collect_tuples(scores_df) == [("007", 650), ("\\054", None), (None, None)]


def test_kafka_records_keep_their_order_within_a_partition(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    records = [
        (b"c", b"2nd", 1, 2**40, at(0)),
        (b"c", b"1st", 1, 9, at(5)),
        (None, None, 0, 9, at(0)),
    ]
    messages_df = from_kafka_records(make_df(spark, kafka_schema, records))
    assert messages_df.schema == schemas.MESSAGES_SCHEMA
    assert collect_by_seq(messages_df, "msg_value") == [None, "1st", "2nd"]


def test_kafka_reads_from_earliest_without_rate_limit_to_preserve_order(spark):
    assert KafkaTopic(spark, "broker:9092", "payments").options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "payments",
        "startingOffsets": "earliest",
    }


@pytest.fixture(params=["file system", "object store"])
def storage(request, monkeypatch):
    """Optionally simulate an object store: mtime cannot be set, and a rename resets it."""
    if request.param == "object store":
        rename = Folder.rename
        set_modified_ms = Folder.set_modified_ms
        clock = itertools.count(10**12)

        def rename_and_reset_mtime(folder, name, new_name):
            rename(folder, name, new_name)
            set_modified_ms(folder, new_name, next(clock))

        monkeypatch.setattr(Folder, "set_modified_ms", lambda *_: None)
        monkeypatch.setattr(Folder, "rename", rename_and_reset_mtime)


def test_folder_topic_delivers_bounded_batches_in_order(
    spark, warehouse, tmp_path, storage
):
    topic = FolderTopic(
        spark, str(tmp_path / "topic"), files_per_batch=3, max_file_rows=10
    )
    topic.publish(messages(spark, [""] * 120), min_batches=1)
    topic.publish(messages(spark, [""] * 30, first_seq=120), min_batches=1)
    log = BatchLog(spark, str(tmp_path / "log"), schemas.MESSAGES_SCHEMA)
    query = Consumer(topic, warehouse).start(
        "copy", topic.stream(), log.sink(), "append"
    )
    query.awaitTermination()
    assert collect_by_seq(log.read(), "batch_no") == [
        1 + seq // 30 for seq in range(150)
    ]
