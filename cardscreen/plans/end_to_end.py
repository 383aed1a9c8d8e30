"""End-to-end pipeline from raw inputs to screened tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.numbers import total
from cardscreen.functions.rules import is_fraud, is_genuine
from cardscreen.plans.imports import import_members, import_scores, load_postcodes
from cardscreen.plans.ledger import load_history
from cardscreen.plans.profiles import refresh_profiles
from cardscreen.session import run_concurrently
from cardscreen.sources.inputs import Inputs
from cardscreen.sources.topic import FolderTopic
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming.consumer import Consumer
from cardscreen.streaming.screening import start_screening


def load_warehouse(
    inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> None:
    """Create and load the tables required for screening, then build the profiles."""
    run_concurrently(
        warehouse.spark,
        warehouse.declare_screening,
        lambda: load_history(inputs.history(), warehouse),
        lambda: import_members(inputs.members(), warehouse),
        lambda: import_scores(inputs.scores(), warehouse),
        lambda: load_postcodes(inputs.postcode_lines(), warehouse),
    )
    refresh_profiles(warehouse, rules)


def run_pipeline(
    spark: SparkSession, input_folder: str, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load a warehouse at ``location``, screen the input messages and return a per-card report.

    An interrupted run resumes where it stopped.
    """
    inputs = Inputs(spark, input_folder)
    warehouse = Warehouse(spark, location)
    topic = FolderTopic(spark, warehouse.path("topic"))
    steps = []
    if warehouse.profile_table.current() is None:
        steps.append(lambda: load_warehouse(inputs, warehouse, rules))
    if topic.is_empty():
        steps.append(lambda: topic.publish(inputs.messages()))
    run_concurrently(spark, *steps)
    start_screening(Consumer(topic, warehouse), rules).awaitTermination()
    return build_card_report(warehouse)


def build_card_report(warehouse: Warehouse) -> DataFrame:
    """Return the totals and current profile of every card in the ledger."""
    totals = warehouse.ledger().groupBy("card_id")
    totals = totals.agg(
        count("*").alias("ledger_rows"),
        count_if(is_genuine()).alias("genuine_rows"),
        count_if(is_fraud()).alias("fraud_rows"),
        total("amount", where=is_genuine()).alias("genuine_amount"),
    )
    profiles = warehouse.profiles().select(
        "card_id",
        lit(True).alias("has_profile"),
        "ucl",
        "score",
        "postcode",
        "transaction_dt",
    )
    return totals.join(profiles, "card_id", "left").fillna(False, ["has_profile"])
