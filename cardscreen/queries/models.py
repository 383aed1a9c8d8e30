"""Queries that train and apply machine learning models on the raw inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardscreen.analytics.point_in_time import judge_history
from cardscreen.functions.times import start_of_day
from cardscreen.learning import classifier
from cardscreen.learning.anomalies import anomaly_scores
from cardscreen.learning.rule_weights import rule_weights
from cardscreen.learning.spending import card_segments, spending_limits
from cardscreen.queries.workbench import QueryContext
from cardscreen.session import run_concurrently
from cardscreen.streaming.model_scoring import model_scoring

HOLDOUT_START = date(2023, 11, 1)


def learn_fraud_classifier(
    spark: SparkSession, folder: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Train a classifier on earlier payments and predict fraud probability for the holdout set."""
    ctx = QueryContext(spark, folder)
    ledger, postcodes = ctx.stored_ledger_and_postcodes()
    examples = classifier.labelled_examples(ledger, ctx.scores(), postcodes)
    return classifier.train_and_evaluate(examples, held_out_from, ctx.empty_warehouse())


def stream_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each streamed payment's fraud probability with a model trained on the history."""
    ctx = QueryContext(spark, folder)
    consumer, (ledger, postcodes) = run_concurrently(
        spark, ctx.consumer, ctx.stored_ledger_and_postcodes
    )
    return model_scoring(consumer, ledger, ctx.scores(), postcodes).final_result()


def learn_rule_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return logistic regression weights measuring how strongly each rule indicates fraud."""
    ctx = QueryContext(spark, folder)
    ledger, postcodes = ctx.stored_ledger_and_postcodes()
    return rule_weights(judge_history(ledger, ctx.scores(), postcodes))


def learn_spending_limits(
    spark: SparkSession, folder: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Fit a limit per card on earlier payments, aiming to cover 95% of its later payments."""
    ledger = QueryContext(spark, folder).ledger()
    return spending_limits(
        ledger.filter(col("transaction_dt") < start_of_day(held_out_from))
    )


def learn_card_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards into six segments and return each card's usage features and cluster."""
    return card_segments(QueryContext(spark, folder).ledger())


def learn_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each historical payment."""
    return anomaly_scores(*QueryContext(spark, folder).stored_ledger_and_postcodes())
