"""Screening with adaptive limits that update after every accepted payment.

Each card's state is a row in a keyed table. A micro-batch selects and upserts only the rows of the
cards it contains. The scoring operator handles skew by splitting a hot card across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.rules import status_from_reason
from cardscreen.operators.keyed import last_write_wins, with_keys_of
from cardscreen.operators.messages import decode_messages
from cardscreen.operators.moving_limits import (
    CARD_STATES_SCHEMA,
    VERDICTS_SCHEMA,
    score_with_moving_limits,
    geocode_payments,
    build_initial_card_states,
)
from cardscreen.operators.timelines import SLICE, Timelines, tune_for_batch_size
from cardscreen.schemas import TEXT, schema
from cardscreen.sources.topic import with_arrival
from cardscreen.storage.logs import BatchLog, UpsertLog
from cardscreen.storage.scratch import clear_scratch, materialize
from cardscreen.storage.tables import Table
from cardscreen.streaming.consumer import Consumer, RunningJob

_JOB_NAME = "adaptive_limits"


def adaptive_screening(consumer: Consumer, rules: Rules = DEFAULT_RULES) -> RunningJob:
    """Score each payment against a moving limit and store its verdict with the ``ucl`` applied.

    The job snapshots the profiles, latest genuine ledger rows and postcodes on its first run and
    never refreshes them. It writes only its own tables, so it can run alongside regular screening.
    """
    warehouse = consumer.warehouse
    state_log = get_card_state_log(consumer)
    spark = warehouse.spark
    postcode_table = warehouse.postcodes
    warehouse.require_screening_tables()
    postcode_snapshot = Table(
        spark, consumer.path(_JOB_NAME, "postcodes"), postcode_table.layout
    )
    if state_log.current() is None:
        source_dfs = (
            warehouse.profiles(),
            warehouse.whole_ledger(),
            postcode_snapshot.replace(postcode_table.read()),
        )
        state_log.append(build_initial_card_states(*source_dfs, rules), note="start")
    verdict_log = BatchLog(
        spark, consumer.path(_JOB_NAME, "output"), schema(VERDICTS_SCHEMA, status=TEXT)
    )
    write_verdicts = verdict_log.sink()
    write_states = state_log.sink()

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        payments_df = decode_messages(
            with_arrival(messages_df, consumer.topic), "arrival"
        )
        payments_df = geocode_payments(
            payments_df, postcode_snapshot.read(), "arrival"
        ).persist()
        try:
            results_df = _score_batch(payments_df, state_log, rules)
            verdicts_df = results_df.filter(isnotnull("seq"))
            # Write verdicts first: a batch replayed after a crash must see the previous card state.
            write_verdicts(
                verdicts_df.withColumn("status", status_from_reason(col("reason"))),
                batch_id,
            )
            final_states_df = last_write_wins(
                results_df.filter(isnull("seq")), ["card_id"], SLICE
            )
            write_states(final_states_df.select(*CARD_STATES_SCHEMA.names), batch_id)
        finally:
            payments_df.unpersist()
            clear_scratch(messages_df.sparkSession)

    query = consumer.start(_JOB_NAME, consumer.topic.stream(), process_batch, "append")
    return RunningJob(query, verdict_log.contents)


def get_card_state_log(consumer: Consumer) -> UpsertLog:
    """Return this consumer's log of per-card state: score, position and recent payments."""
    return UpsertLog(
        consumer.warehouse.spark,
        consumer.path(_JOB_NAME, "cards"),
        CARD_STATES_SCHEMA,
        ["card_id"],
    )


def _score_batch(
    payments_df: DataFrame, state_log: UpsertLog, rules: Rules
) -> DataFrame:
    n_rows = payments_df.count()
    matched_states_df = with_keys_of(state_log.read(), payments_df, ["card_id"], n_rows)
    latest_states_df = last_write_wins(matched_states_df, ["card_id"], "batch_no").drop(
        "batch_no"
    )
    timelines = Timelines.of(payments_df, ["card_id"], ["arrival", "seq"], n_rows)
    results_df = score_with_moving_limits(timelines, latest_states_df, rules)
    with tune_for_batch_size(payments_df.sparkSession, n_rows):
        return materialize(results_df)
