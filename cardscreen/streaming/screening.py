"""Streaming job that screens each incoming payment and records its verdict."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.rules import is_genuine
from cardscreen.plans.screening import screen_batch
from cardscreen.sources.topic import with_arrival
from cardscreen.storage.scratch import clear_scratch
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming.consumer import Consumer


def start_screening(
    consumer: Consumer,
    rules: Rules = DEFAULT_RULES,
    after_batch: Sequence[Callable[[Warehouse], object]] = (),
) -> StreamingQuery:
    """Start screening the topic's messages and writing the results to the consumer's warehouse.

    Each micro-batch is committed in a single write, which upserts its verdicts into the ledger,
    updates profile positions from its genuine payments and records its malformed messages as
    rejects. Profiles and postcodes committed during a batch take effect from the next one. The
    ``after_batch`` callbacks run after every write and may be rerun after a crash. Only one
    consumer should screen a warehouse at a time.
    """
    warehouse = consumer.warehouse
    warehouse.require_screening_tables()
    warehouse.declare_screening()
    write_batch = warehouse.screened.sink()

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        try:
            sequenced_df = with_arrival(messages_df, consumer.topic)
            screen_batch(
                sequenced_df, warehouse, lambda df: write_batch(df, batch_id), rules
            )
        finally:
            # Each micro-batch has its own session object, and therefore its own scratch folder.
            clear_scratch(messages_df.sparkSession)
        for callback in after_batch:
            callback(warehouse)

    return consumer.start("screening", consumer.topic.stream(), process_batch, "append")


def get_late_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return the streamed payments that arrived after a later-dated payment on the same card.

    ``rewinds`` flags those that were accepted and so moved the card's position back in event time.
    """
    rewinds_position = is_genuine() & (
        col("transaction_dt") < col("last_dt")
    ).eqNullSafe(True)
    return verdicts_df.filter(col("seconds_late") > 0).select(
        "seq",
        "card_id",
        "transaction_dt",
        "status",
        "seconds_late",
        rewinds_position.alias("rewinds"),
    )
