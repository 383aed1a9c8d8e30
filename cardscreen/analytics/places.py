"""Geographic fraud rates and hotspot detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from cardscreen.functions.numbers import total
from cardscreen.functions.rules import is_fraud, is_labelled
from cardscreen.functions.times import utc_month
from cardscreen.operators.graph import connected_components, with_component_totals
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.postcodes import with_place_names, with_coordinates
from cardscreen.operators.spatial import find_neighbours_within
from cardscreen.storage.scratch import materialize

NEIGHBOURHOOD_KM = 10.0


def fraud_by_place(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Roll up monthly recorded fraud at city, state and overall level."""
    month = utc_month("transaction_dt")
    fraud_card = when(is_fraud(), col("card_id"))
    # Pre-aggregate before expanding the three grouping sets; only fraud needs card granularity.
    pre_aggregated = (
        with_place_names(ledger.filter(is_labelled()), postcodes)
        .groupBy(
            month.alias("month"), "state_name", "city", fraud_card.alias("fraud_card")
        )
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    keys = ["month", "state_name", "city"]
    has_fraud = isnotnull("fraud_card")
    rollup = pre_aggregated.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("rows").alias("payments"),
        total("rows", where=has_fraud).alias("fraud_rows"),
        count_distinct("fraud_card").alias("fraud_cards"),
        total("amount", where=has_fraud).alias("fraud_amount"),
    )
    level = (
        when(isnull("state_name"), "TOTAL")
        .when(isnull("city"), "STATE")
        .otherwise("CITY")
    )
    return rollup.select(
        "month",
        level.alias("level"),
        *[coalesce(name, lit("ALL")).alias(name) for name in keys[1:]],
        "payments",
        "fraud_rows",
        (col("fraud_rows") / col("payments")).alias("fraud_rate"),
        "fraud_cards",
        "fraud_amount",
    )


def _active_postcodes(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    by_postcode = ledger.filter(is_labelled()).groupBy("postcode")
    counts = by_postcode.agg(
        count("*").alias("own_rows"), count_if(is_fraud()).alias("own_fraud")
    )
    return materialize(with_coordinates(counts, postcodes).filter(isnotnull("point")))


def _postcode_aggregates() -> list[Column]:
    return [
        count("*").alias("postcodes"),
        F.sum("own_rows").alias("payments"),
        F.sum("own_fraud").alias("fraud_rows"),
    ]


def _aggregate_neighbourhoods(active_postcodes: DataFrame, km: float) -> DataFrame:
    """Add neighbourhood counts and rates to each postcode, computed once per distinct point."""
    points = active_postcodes.groupBy("point").agg(*_postcode_aggregates())
    sum_exprs = [F.sum(f"neighbour.{name}").alias(name) for name in points.columns[1:]]
    neighbourhood_totals = (
        find_neighbours_within(points, km).groupBy("point").agg(*sum_exprs)
    )
    overall_rate = active_postcodes.agg(F.sum("own_fraud") / F.sum("own_rows")).scalar()
    fraud_rate = col("fraud_rows") / col("payments")
    rate_cols = {"fraud_rate": fraud_rate, "lift": try_divide(fraud_rate, overall_rate)}
    return lookup_join(active_postcodes, neighbourhood_totals, "point").withColumns(
        rate_cols
    )


def neighbourhood_fraud_rate(
    ledger: DataFrame, postcodes: DataFrame, km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Compute the fraud rate within ``km`` of each active postcode, and its lift over average."""
    stats = _aggregate_neighbourhoods(_active_postcodes(ledger, postcodes), km)
    return stats.select(
        "postcode", "postcodes", "payments", "fraud_rows", "fraud_rate", "lift"
    )


def fraud_hotspots(
    ledger: DataFrame,
    postcodes: DataFrame,
    km: float = NEIGHBOURHOOD_KM,
    min_fraud_rows: int = 3,
    min_lift: float = 1.5,
) -> DataFrame:
    """Cluster postcodes in high-fraud neighbourhoods, linking those at most ``km`` apart."""
    stats = _aggregate_neighbourhoods(_active_postcodes(ledger, postcodes), km)
    high_fraud = materialize(
        stats.filter(
            (col("fraud_rows") >= min_fraud_rows) & (col("lift") >= min_lift)
        ).select("postcode", "point", "own_rows", "own_fraud")
    )
    points = high_fraud.groupBy("point").agg(F.min("postcode").alias("node"))
    edges = (
        find_neighbours_within(points, km)
        .join(points, "point")
        .select("node", "neighbour.node")
    )
    components = points.join(connected_components(edges.toDF("a", "b")), "node")
    hotspots = with_component_totals(
        lookup_join(high_fraud, components, "point"),
        F.min("postcode").alias("hotspot_id"),
        *_postcode_aggregates(),
    )
    return hotspots.select(
        "postcode", "hotspot_id", "postcodes", "payments", "fraud_rows"
    )
