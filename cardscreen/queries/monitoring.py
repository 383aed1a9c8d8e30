"""Queries that run the monitoring streams over the whole topic and return their final results."""

from pyspark.sql import DataFrame, SparkSession

from cardscreen.plans.summaries import total_hourly_verdicts
from cardscreen.queries.workbench import QueryContext
from cardscreen.streaming import activity, feed
from cardscreen.streaming.screening import start_screening


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each malformed message unchanged, with its rejection reason."""
    return feed.quarantine_messages(
        QueryContext(spark, folder).consumer()
    ).final_result()


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate retries and redeliveries, keeping the first message for each payment."""
    return feed.first_arrivals(QueryContext(spark, folder).consumer()).final_result()


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report volume, malformed messages, key mismatches and latency per partition and day."""
    return feed.feed_health(QueryContext(spark, folder).consumer()).final_result()


def stream_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cards, terminals and postcodes that account for at least 0.5% of payments."""
    return feed.heavy_hitters(QueryContext(spark, folder).consumer()).final_result()


def stream_verdict_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly totals of approvals and of declines by rule."""
    consumer = QueryContext(spark, folder).screening_consumer(with_ledger=False)
    start_screening(consumer, after_batch=[total_hourly_verdicts]).awaitTermination()
    return total_hourly_verdicts(consumer.warehouse)


def stream_velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten-minute windows in which a card made at least four payments."""
    return activity.velocity_alerts(
        QueryContext(spark, folder).consumer()
    ).final_result()


def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each card's payments, splitting on inactivity gaps of more than 30 minutes."""
    return activity.card_sessions(QueryContext(spark, folder).consumer()).final_result()


def stream_card_testing(spark: SparkSession, folder: str) -> DataFrame:
    """Return large payments preceded by at least two very small ones within 30 minutes."""
    return activity.card_testing_alerts(
        QueryContext(spark, folder).consumer()
    ).final_result()
