"""Source, sink, checkpoint and trigger configuration for streaming jobs."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardscreen.operators.messages import decode_messages
from cardscreen.session import SHUFFLE_PARTITIONS, session_settings
from cardscreen.sources.topic import Topic
from cardscreen.storage.logs import BatchLog, BatchSink, SnapshotLog, UpsertLog
from cardscreen.storage.warehouse import Warehouse

LIVE_INTERVAL = "1 second"

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its current result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def final_result(self) -> DataFrame:
        """Wait for the query to terminate, then return its result."""
        self.query.awaitTermination()
        return self.result()


@dataclass(frozen=True)
class Consumer:
    """A named consumer of a topic.

    Attributes:
        topic: The source of messages.
        warehouse: Storage for results, checkpoints and state.
        name: Checkpoint namespace. Jobs resume from their checkpoint under the same name, and
            start from the earliest message under a new one.
        live: Whether to poll for messages every second until stopped. Otherwise a job terminates
            after processing the messages available when it started.
        state_partitions: Number of state store partitions, by default one per core. Fixed on the
            first run. The session's shuffle partition count is tuned for large batch jobs and
            would be far too high for one micro-batch per second.
    """

    topic: Topic
    warehouse: Warehouse
    name: str = "default"
    live: bool = False
    state_partitions: int | None = None

    def path(self, job_name: str, *parts: str) -> str:
        """Return a path scoped to this consumer and ``job_name``."""
        return self.warehouse.path("consumers", self.name, job_name, *parts)

    def payments(self, *extra_columns: str) -> DataFrame:
        """Return the stream of valid payments, with any ``extra_columns`` from their messages."""
        return decode_messages(self.topic.stream(), *extra_columns)

    def append(
        self, job_name: str, rows: DataFrame, mode: str = "append"
    ) -> RunningJob:
        """Start a job that appends each emitted row to a table exactly once."""
        log = BatchLog(rows.sparkSession, self.path(job_name, "output"), rows.schema)
        return RunningJob(self.start(job_name, rows, log.sink(), mode), log.contents)

    def upsert(
        self, job_name: str, aggregates_df: DataFrame, key: Sequence[str]
    ) -> RunningJob:
        """Start a job that upserts rows by key. Each batch writes only the keys that changed."""
        log = UpsertLog(
            aggregates_df.sparkSession,
            self.path(job_name, "output"),
            aggregates_df.schema,
            key,
        )
        return RunningJob(
            self.start(job_name, aggregates_df, log.sink(), "update"), log.contents
        )

    def replace(self, job_name: str, summary_df: DataFrame) -> RunningJob:
        """Start a job that overwrites a table of bounded size on every batch."""
        log = SnapshotLog(
            summary_df.sparkSession, self.path(job_name, "output"), summary_df.schema
        )
        return RunningJob(
            self.start(job_name, summary_df, log.sink(), "complete"), log.contents
        )

    def start(
        self, job_name: str, rows: DataFrame, sink: BatchSink, mode: str
    ) -> StreamingQuery:
        """Start writing micro-batches of ``rows`` to ``sink`` in the given output mode."""
        trigger = (
            {"processingTime": LIVE_INTERVAL} if self.live else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode(mode).foreachBatch(sink).trigger(**trigger)
        spark = rows.sparkSession
        n_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        # A streaming query copies the session configuration at startup.
        with _START_LOCK, session_settings(spark, {SHUFFLE_PARTITIONS: n_partitions}):
            return writer.option(
                "checkpointLocation", self.path(job_name, "checkpoint")
            ).start()
