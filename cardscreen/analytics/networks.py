"""Analytics on the card-terminal and card-member bipartite graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    nullif,
    when,
)

from cardscreen.functions.numbers import total
from cardscreen.functions.rules import is_fraud
from cardscreen.operators.graph import connected_components, with_component_totals
from cardscreen.operators.keyed import lookup_join
from cardscreen.storage.scratch import materialize

# Iterations within one query plan reuse the edge shuffles, but a long plan is slow to optimize.
_ITERATIONS_PER_CHECKPOINT = 5


def _node_id(id_col: str) -> Column:
    """Prefix an ID with its column name, since card and terminal IDs can collide."""
    return concat(lit(f"{id_col}:"), id_col)


def _with_components(edges: DataFrame, dst_col: str) -> DataFrame:
    """Add ``component`` to edges from ``card_id`` to ``dst_col``; nulls do not connect cards."""
    src = _node_id("card_id")
    node_pairs = edges.select(
        src.alias("a"), coalesce(_node_id(dst_col), src).alias("b")
    )
    components = connected_components(node_pairs)
    return lookup_join(edges.withColumn("node", src), components, "node")


def _component_totals_per_card(edges: DataFrame, *agg_exprs: Column) -> DataFrame:
    cards = edges.select("card_id", "component").distinct()
    return with_component_totals(cards, *agg_exprs, over=edges).drop("component")


def fraud_rings(ledger: DataFrame, suspect_one_in: int = 10) -> DataFrame:
    """Return cards connected by fraud at suspect terminals, each with the size of its ring.

    A terminal is suspect if at least one in ``suspect_one_in`` of its payments is fraud.
    """
    # Only fraud rows are grouped by card, so a single ledger scan yields a small aggregate.
    by_edge = ledger.groupBy(
        "pos_id", when(is_fraud(), col("card_id")).alias("card_id")
    )
    counts = materialize(
        by_edge.agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    has_fraud = isnotnull("card_id")
    is_suspect = total("rows", where=has_fraud) * suspect_one_in >= F.sum("rows")
    suspects = (
        counts.groupBy("pos_id").agg(is_suspect.alias("suspect")).filter("suspect")
    )
    edges = materialize(
        lookup_join(counts.filter(has_fraud), suspects, "pos_id", how="left_semi")
    )
    return _component_totals_per_card(
        _with_components(edges, "pos_id"),
        F.min("card_id").alias("ring_id"),
        count_distinct("card_id").alias("ring_cards"),
        count_distinct("pos_id").alias("ring_terminals"),
        total("amount").alias("ring_amount"),
    )


def linked_accounts(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Return each card with a summary of its connected component in the card-member graph."""
    id_cols = [nullif(name, lit("")).alias(name) for name in ("card_id", "member_id")]
    pairs = ledger.select(*id_cols, is_fraud().alias("fraud")).unionByName(
        members.select(*id_cols, lit(False).alias("fraud"))
    )
    by_edge = pairs.filter(isnotnull("card_id")).groupBy("card_id", "member_id")
    edges = materialize(by_edge.agg(bool_or("fraud").alias("fraud")))
    return _component_totals_per_card(
        _with_components(edges, "member_id"),
        F.min("card_id").alias("group_id"),
        count_distinct("card_id").alias("group_cards"),
        count_distinct("member_id").alias("group_members"),
        count_distinct(when(col("fraud"), col("card_id"))).alias("defrauded_cards"),
    )


def risk_propagation(
    ledger: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from defrauded cards to other cards through shared terminals.

    Runs personalised PageRank on the card-terminal graph. Risk is propagated from cards to
    terminals and back, which avoids a self-join of each terminal's cards.
    """
    by_edge = ledger.groupBy("card_id", "pos_id")
    edges = materialize(by_edge.agg(bool_or(is_fraud()).alias("fraud")))
    degree = count("*").alias("terminals")
    defrauded = bool_or("fraud").alias("defrauded")
    seed_risk = bool_or("fraud").cast("double")

    cards = edges.groupBy("card_id").agg(degree, defrauded, seed_risk.alias("risk"))
    for step in range(1, steps + 1):
        card_contribs = cards.select(
            "card_id", (col("risk") / col("terminals")).alias("sent")
        )
        by_terminal = lookup_join(edges, card_contribs, "card_id").groupBy("pos_id")
        terminal_contribs = by_terminal.agg(avg("sent").alias("each"))
        risk = (1 - damping) * seed_risk + damping * F.sum("each")
        by_card = lookup_join(edges, terminal_contribs, "pos_id").groupBy("card_id")
        cards = by_card.agg(degree, defrauded, risk.alias("risk"))
        if step % _ITERATIONS_PER_CHECKPOINT == 0 and step < steps:
            cards = materialize(cards)
    return cards
