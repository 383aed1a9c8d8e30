"""Per-card usage analytics over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    first,
    floor,
    isnotnull,
    lag,
    struct,
    when,
)

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.geo import great_circle_km, travel_speed
from cardscreen.functions.numbers import total
from cardscreen.functions.rules import is_fraud, is_genuine, is_labelled, too_fast
from cardscreen.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_seconds,
    epoch_seconds,
    time_bucket,
    utc_month,
)
from cardscreen.operators.lookback import with_lookback_blocks
from cardscreen.operators.postcodes import with_distance, with_coordinates
from cardscreen.operators.timelines import Timelines
from cardscreen.schemas import LEDGER_KEY

CARD_SORT_COLUMNS = ["transaction_dt", "pos_id"]


def travel_legs(
    ledger: DataFrame, postcodes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute distance, time and speed between consecutive genuine payments on each card."""
    genuine_payments = ledger.filter(is_genuine()).select(*LEDGER_KEY, "postcode")
    timelines = Timelines.of(genuine_payments, ["card_id"], CARD_SORT_COLUMNS)
    legs = (
        timelines.with_previous(start=struct("postcode", "transaction_dt"))
        .rows.filter(isnotnull("start"))
        .select(
            *LEDGER_KEY,
            col("start.postcode").alias("from_postcode"),
            "postcode",
            elapsed_seconds("start.transaction_dt", "transaction_dt").alias("seconds"),
        )
    )
    return (
        with_distance(legs, postcodes, "from_postcode", "postcode")
        .withColumn("speed", travel_speed(col("km"), col("seconds")))
        .withColumn("too_fast", too_fast(col("speed"), rules))
    )


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by card and month, with a running total of genuine spend."""
    monthly_totals = ledger.groupBy(
        "card_id", utc_month("transaction_dt").alias("month")
    ).agg(
        count_if(is_genuine()).alias("genuine_rows"),
        count_if(is_fraud()).alias("fraud_rows"),
        count_if(~is_labelled()).alias("other_rows"),
        total("amount", where=is_genuine()).alias("genuine_amount"),
        total("amount", where=is_fraud()).alias("fraud_amount"),
        count_distinct("pos_id").alias("terminals"),
    )
    running_total = F.sum("genuine_amount").over(
        Window.partitionBy("card_id").orderBy("month")
    )
    return monthly_totals.withColumn("genuine_to_date", running_total)


def duplicate_charges(ledger: DataFrame, within_seconds: int = 2 * MINUTE) -> DataFrame:
    """Find genuine payments that repeat a card, terminal and amount within ``within_seconds``."""
    charges = ledger.filter(is_genuine() & (col("amount") > 0))
    charges = charges.select(
        *LEDGER_KEY, "amount", epoch_seconds("transaction_dt").alias("second")
    )
    charge_window = Window.partitionBy("card_id", "pos_id", "amount", "block").orderBy(
        "second"
    )
    return (
        with_lookback_blocks(
            charges, lookback=within_seconds, block_seconds=max(HOUR, within_seconds)
        )
        .withColumn("previous_dt", lag("transaction_dt").over(charge_window))
        .withColumn("seconds", elapsed_seconds("previous_dt", "transaction_dt"))
        .filter(~col("borrowed") & (col("seconds") <= within_seconds))
        .select(*LEDGER_KEY, "amount", "previous_dt", "seconds")
    )


def fraud_episodes(ledger: DataFrame) -> DataFrame:
    """Summarize each run of consecutive fraud on a card, with adjacent genuine payment times."""
    fraud = col("fraud")
    timestamp = col("transaction_dt")
    labelled = ledger.filter(is_labelled()).select(
        *LEDGER_KEY, "amount", is_fraud().alias("fraud")
    )
    follows_fraud = col("previous.fraud").eqNullSafe(True)
    # The genuine row that ends an episode is retained and shares its episode_no.
    episodes = (
        Timelines.of(labelled, ["card_id"], CARD_SORT_COLUMNS)
        .with_previous(previous=struct(fraud, timestamp))
        .transform(lambda df: df.filter(fraud | follows_fraud))
        .with_running_sums(including_row=True, episode_no=(~follows_fraud).cast("int"))
    )
    episode_rows = episodes.rows.withColumn("episode_no", col("episode_no").cast("int"))
    return episode_rows.groupBy("card_id", "episode_no").agg(
        F.min(timestamp).alias("first_dt"),
        F.max(when(fraud, timestamp)).alias("last_dt"),
        count_if(fraud).alias("payments"),
        count_distinct(when(fraud, col("pos_id"))).alias("terminals"),
        total("amount", where=fraud).alias("amount"),
        F.max(when(~follows_fraud, col("previous.transaction_dt"))).alias(
            "genuine_before"
        ),
        F.max(when(~fraud, timestamp)).alias("genuine_after"),
    )


def dormant_reactivations(
    ledger: DataFrame, postcodes: DataFrame, days: int = 60
) -> DataFrame:
    """Find payments made after a card was inactive for at least ``days`` days.

    A gap that long cannot fit inside a time bucket of the same length, so only the first and last
    payment of each bucket are needed. Partial aggregation finds them before the shuffle.
    """
    payment = struct(*CARD_SORT_COLUMNS, "postcode", "amount", "status")
    period = time_bucket("transaction_dt", days * DAY).alias("period")
    period_bounds = ledger.groupBy("card_id", period).agg(
        F.min(payment).alias("first"), F.max(payment).alias("last")
    )
    previous_payment = lag("last").over(Window.partitionBy("card_id").orderBy("period"))
    gap_seconds = elapsed_seconds("previous.transaction_dt", "first.transaction_dt")
    reactivations = (
        period_bounds.withColumn("previous", previous_payment)
        .filter(gap_seconds >= days * DAY)
        .select(
            "card_id",
            "first.*",
            col("previous.postcode").alias("previous_postcode"),
            col("previous.transaction_dt").alias("previous_dt"),
            floor(gap_seconds / DAY).cast("int").alias("silent_days"),
        )
    )
    first_uses = ledger.groupBy("card_id", "pos_id").agg(
        F.min("transaction_dt").alias("first_use")
    )
    is_new_terminal = col("first_use") == col("transaction_dt")
    return (
        with_distance(reactivations, postcodes, "previous_postcode", "postcode")
        .join(first_uses, ["card_id", "pos_id"])
        .withColumn("new_terminal", is_new_terminal)
        .select(
            *LEDGER_KEY,
            "amount",
            "status",
            "previous_dt",
            "silent_days",
            "km",
            "new_terminal",
        )
    )


def distance_from_home(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Summarize how far genuine and fraud payments were from each card's most used postcode.

    Medians are exact. They are computed from counts per card and known postcode, so a card's window
    partition is never larger than the postcode table.
    """
    by_card_postcode = ledger.filter(is_labelled()).groupBy("card_id", "postcode")
    counts = by_card_postcode.agg(
        count_if(is_genuine()).alias("genuine"), count_if(is_fraud()).alias("fraud")
    )
    window = Window.partitionBy("card_id")
    home = first(struct("postcode", "point")).over(
        window.orderBy(desc("genuine"), "postcode")
    )
    distances = (
        with_coordinates(counts, postcodes)
        .filter(isnotnull("point"))
        .withColumn("home", home)
        .withColumn("km", great_circle_km(col("home.point"), col("point")))
    )
    # Positive once the cumulative count, ordered by distance, exceeds half of the card's total.
    median_offsets = {
        f"{label}_past_half": 2 * F.sum(label).over(window.orderBy("km"))
        - F.sum(label).over(window)
        for label in ("genuine", "fraud")
    }

    def median_km(label: str) -> Column:
        km = when(col(label) > 0, col("km"))
        offset = col(f"{label}_past_half")
        return (F.min(when(offset >= 0, km)) + F.min(when(offset > 0, km))) / 2

    by_card = distances.withColumns(median_offsets).groupBy("card_id")
    card_stats = by_card.agg(
        first("home.postcode").alias("home_postcode"),
        F.sum("genuine").alias("genuine_rows"),
        F.sum("fraud").alias("fraud_rows"),
        median_km("genuine").alias("median_km"),
        F.max(when(col("genuine") > 0, col("km"))).alias("max_km"),
        median_km("fraud").alias("fraud_median_km"),
    )
    return card_stats.filter(col("genuine_rows") > 0)
