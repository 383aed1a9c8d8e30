"""Streaming model inference that predicts a fraud probability for each payment."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cardscreen.learning import classifier
from cardscreen.learning.features import (
    BASELINE_KEYS,
    compute_baselines,
    with_baselines,
)
from cardscreen.operators.keyed import lookup_join, with_keys_of
from cardscreen.operators.postcodes import with_place_names
from cardscreen.operators.profiles import lowest_scores
from cardscreen.operators.timelines import tune_for_batch_size
from cardscreen.schemas import DOUBLE, LONG, TEXT, schema
from cardscreen.session import run_concurrently
from cardscreen.storage.logs import BatchLog
from cardscreen.storage.tables import Table
from cardscreen.streaming.consumer import Consumer, RunningJob

_JOB_NAME = "model_scoring"
_SCORED_SCHEMA = schema(seq=LONG, card_id=TEXT, probability=DOUBLE)


def model_scoring(
    consumer: Consumer,
    ledger_df: DataFrame,
    scores_df: DataFrame,
    postcodes_df: DataFrame,
) -> RunningJob:
    """Store each payment's fraud probability, predicted by a model trained on the ledger.

    The first run trains the model and saves it with its feature tables. Every run loads them, so
    scoring is identical after a restart. Use a new consumer name to retrain.
    """
    spark = ledger_df.sparkSession
    source_dfs = compute_baselines(with_place_names(ledger_df, postcodes_df))
    source_dfs |= {"scores": lowest_scores(scores_df), "postcodes": postcodes_df}
    feature_tables = {
        name: Table(spark, consumer.path(_JOB_NAME, name), df.schema)
        for name, df in source_dfs.items()
    }

    registry = classifier.ModelRegistry(spark, consumer.path(_JOB_NAME, "model"))
    model = registry.newest()
    if model is None:
        build_examples = partial(
            classifier.labelled_examples, ledger_df, scores_df, postcodes_df, key=()
        )
        trained_model, *_ = run_concurrently(
            spark,
            lambda: classifier.train(build_examples()),
            *[
                partial(feature_tables[name].replace, source_dfs[name])
                for name in source_dfs
            ],
        )
        registry.save(trained_model)
        model = registry.newest()

    lookup_dfs = {name: table.read() for name, table in feature_tables.items()}
    log = BatchLog(spark, consumer.path(_JOB_NAME, "output"), _SCORED_SCHEMA)
    write_batch = log.sink()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_df = batch_df.persist()
        try:
            n_rows = payments_df.count()
            features_df = with_batch_features(payments_df, n_rows, lookup_dfs).select(
                "seq", "card_id", "features"
            )
            with tune_for_batch_size(batch_df.sparkSession, n_rows):
                write_batch(classifier.with_probability(features_df, model), batch_id)
        finally:
            payments_df.unpersist()

    return RunningJob(
        consumer.start(_JOB_NAME, consumer.payments(), process_batch, "append"),
        log.contents,
    )


def with_batch_features(
    payments_df: DataFrame, n_rows: int, lookup_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the ``features`` column, filtering lookups to the batch's keys before any shuffle."""
    baselines = {
        kind: with_keys_of(lookup_dfs[kind], payments_df, key[:1], n_rows)
        for kind, key in BASELINE_KEYS.items()
    }
    scores_df = with_keys_of(lookup_dfs["scores"], payments_df, ["member_id"], n_rows)
    enriched_df = with_place_names(
        lookup_join(payments_df, scores_df, "member_id"), lookup_dfs["postcodes"]
    )
    return classifier.with_features(with_baselines(enriched_df, baselines))
