"""Streaming sources for POS terminal messages: a Kafka topic or a file-based substitute.

Both read from the earliest message.
"""

import math
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, unix_micros

from cardscreen.schemas import MESSAGES_SCHEMA
from cardscreen.storage.files import Folder

_OFFSET_BITS = 48
_MAX_CONCURRENT_FILE_OPS = 8
# Small row groups let decoding run in parallel across many tasks even when a batch has few files.
_ROW_GROUP_BYTES = 4 * 2**20


class Topic(Protocol):
    """A streaming source of messages."""

    # Whether ``seq`` gives the arrival order across the whole topic, or only within a partition.
    seq_spans_partitions: ClassVar[bool]

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame with ``MESSAGES_SCHEMA``."""


def with_arrival(batch: DataFrame, topic: Topic) -> DataFrame:
    """Add an ``arrival`` column so that a batch can be ordered by ``(arrival, seq)``.

    Messages from different Kafka partitions are ordered by broker timestamp. Within a partition,
    offset order is preserved even if the clock moves backwards.
    """
    if topic.seq_spans_partitions:
        return batch.withColumn("arrival", lit(0))
    running_window = Window.partitionBy("msg_partition").orderBy("seq")
    return batch.withColumn(
        "arrival", F.max(unix_micros("arrived_at")).over(running_window)
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing the partition and offset into ``seq``."""
    seq = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records.select(
        seq.alias("seq"),
        col("partition").alias("msg_partition"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("arrived_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    Each micro-batch reads all available messages. A rate limit would be split across partitions by
    backlog rather than by time, which could reorder a card's messages if they span partitions.
    """

    seq_spans_partitions: ClassVar[bool] = False

    spark: SparkSession
    servers: str
    name: str
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.extra_options,
        }

    def stream(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, read in publication order.

    Each micro-batch reads up to ``files_per_batch`` files, one per core by default.
    """

    seq_spans_partitions: ClassVar[bool] = True

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    max_file_rows: int = 250_000

    @property
    def _batch_files(self) -> int:
        return self.files_per_batch or self.spark.sparkContext.defaultParallelism

    def publish(self, messages: DataFrame, min_batches: int = 3) -> None:
        """Append stored messages, to be consumed in ``seq`` order over several micro-batches."""
        min_files = math.ceil(messages.count() / self.max_file_rows)
        num_files = max(min_files, min_batches * self._batch_files)
        partitioned = messages.select(*MESSAGES_SCHEMA.names).repartitionByRange(
            num_files, "seq"
        )
        staging_dir = f"_unpublished-{uuid.uuid4().hex}"
        partitioned.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{self.path}/{staging_dir}"
        )
        self._reveal_in_order(staging_dir)

    def _reveal_in_order(self, staging_dir: str) -> None:
        """Publish staged files to the stream, which reads them in modification time order."""
        folder = Folder(self.spark, self.path)
        names = Folder(self.spark, f"{self.path}/{staging_dir}").names()
        part_files = [name for name in names if name.startswith("part-")]
        part_files.sort(key=lambda name: int(name.split("-")[1]))
        start_ms = max([time.time_ns() // 1_000_000, *self._publication_times()])
        published_dir = f"until-{start_ms + len(part_files)}"
        paths = [f"{staging_dir}/{name}" for name in part_files]
        with ThreadPoolExecutor(_MAX_CONCURRENT_FILE_OPS) as pool:
            list(
                pool.map(
                    folder.set_modified_ms,
                    paths,
                    range(start_ms, start_ms + len(paths)),
                )
            )
        if not paths or folder.modified_ms(paths[-1]) == start_ms + len(paths) - 1:
            folder.rename(staging_dir, published_dir)
            return

        # Object stores set the modification time on rename, so move the files one by one in order.
        folder.make(published_dir)
        for name in part_files:
            folder.rename(f"{staging_dir}/{name}", f"{published_dir}/{name}")
        modified_times = [
            folder.modified_ms(f"{published_dir}/{name}") for name in part_files
        ]
        if modified_times != sorted(modified_times):
            raise OSError(
                f"the file system of {self.path} cannot keep a topic's files in order"
            )

    def is_empty(self) -> bool:
        """Return True if nothing has been published yet."""
        return not self._publication_times()

    def _publication_times(self) -> list[int]:
        names = Folder(self.spark, self.path).names()
        return [
            int(name.removeprefix("until-"))
            for name in names
            if name.startswith("until-")
        ]

    def stream(self) -> DataFrame:
        """Return the published messages as a streaming DataFrame."""
        reader = self.spark.readStream.schema(MESSAGES_SCHEMA)
        reader = reader.option("maxFilesPerTrigger", self._batch_files)
        return reader.parquet(f"{self.path}/until-*")
