"""Terminal analytics: location history, fraud risk, common points of purchase and similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from cardscreen.functions.rules import is_fraud, is_genuine, is_labelled
from cardscreen.functions.times import DAY, epoch_seconds
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.postcodes import filter_known_postcodes, with_distance
from cardscreen.operators.timelines import Timelines
from cardscreen.schemas import LEDGER_KEY
from cardscreen.storage.scratch import materialize


def location_history(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return one row per stay, a terminal's run of consecutive payments at one known postcode."""
    payments = filter_known_postcodes(ledger.select(*LEDGER_KEY, "postcode"), postcodes)
    is_new_stay = ~col("postcode").eqNullSafe(col("came_from"))
    numbered = (
        Timelines.of(payments, ["pos_id"], ["transaction_dt", "card_id"])
        .with_previous(came_from=col("postcode"))
        .with_running_sums(including_row=True, own_stay=is_new_stay.cast("int"))
    )
    # A stay's first payment also sets valid_to of the previous stay, so assign it to both.
    stay_numbers = sequence(col("own_stay") - is_new_stay.cast("int"), "own_stay").cast(
        "array<int>"
    )
    is_own_stay = col("stay_no") == col("own_stay")
    history = (
        numbered.rows.withColumn("stay_no", explode(stay_numbers))
        .filter(col("stay_no") > 0)
        .groupBy("pos_id", "stay_no")
        .agg(
            F.max(when(is_own_stay, col("postcode"))).alias("postcode"),
            F.min("transaction_dt").alias("valid_from"),
            F.max(when(~is_own_stay, col("transaction_dt"))).alias("valid_to"),
            count_if(is_own_stay).alias("payments"),
            F.max(when(is_own_stay & is_new_stay, col("came_from"))).alias("came_from"),
        )
    )
    moves = with_distance(history, postcodes, "came_from", "postcode")
    return moves.drop("came_from").withColumnRenamed("km", "moved_km")


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval for a binomial proportion."""
    n = trials.cast("double")
    p = successes / n
    margin = z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) - margin) / (1 + z * z / n)


def risk_ranking(ledger: DataFrame, top: int = 100) -> DataFrame:
    """Rank the ``top`` terminals by fraud rate, using a Wilson bound to discount small samples."""
    by_terminal = ledger.filter(is_labelled()).groupBy("pos_id")
    terminal_stats = by_terminal.agg(
        count("*").alias("payments"),
        count_if(is_fraud()).alias("fraud_rows"),
        count_distinct(when(is_fraud(), col("card_id"))).alias("fraud_cards"),
    )
    risk_order = [desc("risk"), asc("pos_id")]
    return (
        terminal_stats.filter(col("fraud_rows") > 0)
        .withColumn("risk", wilson_lower_bound(col("fraud_rows"), col("payments")))
        .orderBy(*risk_order)
        .limit(top)
        .withColumn("ranking", row_number().over(Window.orderBy(*risk_order)))
        .select("pos_id", "ranking", "payments", "fraud_rows", "fraud_cards", "risk")
    )


def common_points_of_purchase(
    ledger: DataFrame, days: int = 30, min_victims: int = 3
) -> DataFrame:
    """Find terminals used by ``min_victims`` or more cards in the ``days`` before first fraud."""
    frauds_by_card = ledger.filter(is_fraud()).groupBy("card_id")
    first_frauds = frauds_by_card.agg(F.min("transaction_dt").alias("first_fraud"))
    lead_time = epoch_seconds("first_fraud") - epoch_seconds("transaction_dt")
    exposure_time = when(lead_time.between(1, days * DAY), col("transaction_dt"))
    return (
        lookup_join(ledger.filter(is_genuine()), first_frauds, "card_id")
        .groupBy("pos_id", "card_id")
        .agg(
            F.min(exposure_time).alias("earliest"), F.max(exposure_time).alias("latest")
        )
        .groupBy("pos_id")
        .agg(
            count("*").alias("visitors"),
            count("earliest").alias("victims"),
            (count("earliest") / count("*")).alias("victim_share"),
            F.min("earliest").alias("exposed_from"),
            F.max("latest").alias("exposed_to"),
        )
        .filter(col("victims") >= min_victims)
    )


def similar_terminals(
    ledger: DataFrame, threshold: float = 0.5, min_cards: int = 5
) -> DataFrame:
    """Find all terminal pairs whose card sets have a Jaccard similarity of at least ``threshold``.

    The result is exact. Candidates come from prefix filtering (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", 2008): with each terminal's cards sorted by
    ascending frequency, a similar pair must share a card in the prefix of both lists. A card used
    at every terminal sorts last, outside the prefixes, so it generates no candidates.
    """
    terminal_cards = materialize(ledger.select("pos_id", "card_id").distinct())
    set_sizes = terminal_cards.groupBy("pos_id").agg(count("*").alias("size"))
    card_frequencies = terminal_cards.groupBy("card_id").agg(count("*").alias("spread"))
    eligible = lookup_join(
        terminal_cards,
        set_sizes.filter(col("size") >= min_cards),
        "pos_id",
        how="inner",
    )
    cards = materialize(lookup_join(eligible, card_frequencies, "card_id"))

    candidates = _find_candidate_pairs(cards, threshold)
    small_set_cards = terminal_cards.toDF("small_id", "card_id")
    overlaps = (
        lookup_join(small_set_cards, candidates, "small_id", how="inner")
        .join(
            terminal_cards.toDF("large_id", "card_id"),
            ["large_id", "card_id"],
            "left_semi",
        )
        .groupBy("small_id", "large_id", "sizes")
        .agg(count("*").alias("shared_cards"))
    )
    similarity = col("shared_cards") / (col("sizes") - col("shared_cards"))
    return overlaps.filter(similarity >= threshold).select(
        least("small_id", "large_id").alias("pos_a"),
        greatest("small_id", "large_id").alias("pos_b"),
        "shared_cards",
        similarity.alias("similarity"),
    )


def _find_candidate_pairs(cards: DataFrame, threshold: float) -> DataFrame:
    """Return the terminal pairs that pass the prefix and positional filters for ``threshold``."""
    threshold -= 1e-12
    min_overlap_ratio = threshold / (1 + threshold)
    sorted_cards = Timelines.of(cards, ["pos_id"], ["spread", "card_id"])
    prefix_entries = (
        sorted_cards.with_running_sums(including_row=False, rarer=lit(1))
        .rows.withColumn("left", col("size") - col("rarer"))
        .filter((col("spread") > 1) & (col("left") >= threshold * col("size")))
        .select("card_id", struct("size", "pos_id", "left").alias("entry"))
    )
    small, large = col("small"), col("large")
    in_index_prefix = small.left >= 2 * min_overlap_ratio * small.size
    index_entries = prefix_entries.toDF("card_id", "small").filter(in_index_prefix)
    total_size = small.size + large.size
    return (
        index_entries.join(prefix_entries.toDF("card_id", "large"), "card_id")
        .filter(
            (small < large)
            & (least(small.left, large.left) >= min_overlap_ratio * total_size)
        )
        .select(small.pos_id, large.pos_id, total_size)
        .toDF("small_id", "large_id", "sizes")
        .distinct()
    )
