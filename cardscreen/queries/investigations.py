"""Reports on cards, terminals, locations and the networks that link them."""

from pyspark.sql import DataFrame, SparkSession

from cardscreen.analytics import cards, networks, places, sketches, terminals, velocity
from cardscreen.operators.history import ledger_rows, stage_files
from cardscreen.operators.keyed import upsert
from cardscreen.plans.summaries import publish_monthly_summary
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import LEDGER_KEY


def travel_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distance, time and speed between each card's consecutive genuine payments."""
    return cards.travel_legs(*QueryContext(spark, folder).stored_ledger_and_postcodes())


def monthly_card_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each card's monthly totals, with history corrections applied."""
    ctx = QueryContext(spark, folder)
    corrected = upsert(
        ctx.ledger(), ledger_rows(stage_files(ctx.delivered_lines())), LEDGER_KEY
    )
    return publish_monthly_summary(corrected, ctx.empty_warehouse())


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the card's activity over the hour and the day preceding each payment."""
    return velocity.card_velocity(QueryContext(spark, folder).stored_ledger())


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate charges: the same card, terminal and amount within two minutes."""
    return cards.duplicate_charges(QueryContext(spark, folder).ledger())


def fraud_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each card's runs of consecutive fraud, with the genuine activity before and after."""
    return cards.fraud_episodes(QueryContext(spark, folder).stored_ledger())


def dormant_card_reactivations(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments after 60 days of inactivity, when the travel rule can no longer trigger."""
    return cards.dormant_reactivations(
        *QueryContext(spark, folder).stored_ledger_and_postcodes()
    )


def distance_from_home(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's home postcode and its distance to genuine and fraudulent payments."""
    ctx = QueryContext(spark, folder)
    return cards.distance_from_home(ctx.ledger(), ctx.postcodes())


def terminal_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each terminal's locations over time."""
    return terminals.location_history(
        *QueryContext(spark, folder).stored_ledger_and_postcodes()
    )


def terminal_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 terminals by confidence-adjusted fraud rate."""
    return terminals.risk_ranking(QueryContext(spark, folder).ledger())


def common_point_of_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Find possibly skimmed terminals: those that many cards used before their first fraud."""
    return terminals.common_points_of_purchase(
        QueryContext(spark, folder).stored_ledger()
    )


def similar_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of terminals that serve largely the same cards."""
    return terminals.similar_terminals(QueryContext(spark, folder).ledger())


def fraud_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate recorded fraud by month for each city and state, with grand totals."""
    ctx = QueryContext(spark, folder)
    return places.fraud_by_place(ctx.ledger(), ctx.postcodes())


def neighbourhood_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraud rate of all payments within 10 km of each postcode."""
    ctx = QueryContext(spark, folder)
    return places.neighbourhood_fraud_rate(ctx.ledger(), ctx.postcodes())


def fraud_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster high-fraud postcodes into contiguous hotspots."""
    ctx = QueryContext(spark, folder)
    return places.fraud_hotspots(ctx.ledger(), ctx.postcodes())


def fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of defrauded cards and suspect terminals connected by fraudulent payments."""
    return networks.fraud_rings(QueryContext(spark, folder).ledger())


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each card's account group: the cards and members linked by shared cardholders."""
    ctx = QueryContext(spark, folder)
    return networks.linked_accounts(ctx.ledger(), ctx.members())


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each card by propagating risk from defrauded cards through shared terminals."""
    return networks.risk_propagation(QueryContext(spark, folder).ledger())


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 30-day active card counts per state and day."""
    ctx = QueryContext(spark, folder)
    return sketches.active_cards(ctx.ledger(), ctx.postcodes())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each terminal's payment amounts."""
    return sketches.amount_quantiles(QueryContext(spark, folder).ledger())


def approx_first_terminal_use(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each message's card is new to the terminal, using a sketch of the history."""
    ctx = QueryContext(spark, folder)
    return sketches.first_terminal_use(ctx.payments(), ctx.stored_ledger())
