"""Point-in-time card profiles as of each historical payment."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.geo import travel_speed
from cardscreen.functions.numbers import or_zero
from cardscreen.functions.rules import (
    first_triggered_rule,
    is_genuine,
    is_labelled,
    low_score,
    over_limit,
    too_fast,
)
from cardscreen.functions.times import elapsed_seconds, epoch_seconds
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.postcodes import with_distance
from cardscreen.operators.profiles import lowest_scores
from cardscreen.operators.timelines import Timelines

NO_HISTORY = "NO_HISTORY"


def _oldest_first() -> list[Column]:
    """Return the reverse of the recency order, so the row that sets the position sorts last."""
    return [asc("transaction_dt"), asc_nulls_first("amount"), desc("pos_id")]


def _count_preceding_ties(timelines: Timelines) -> Column:
    """Count the preceding rows that have the same rank as the current row."""
    tie_window = Window.partitionBy(
        *timelines.group, "genuine", "transaction_dt", "amount"
    )
    return row_number().over(tie_window.orderBy(desc("pos_id"))) - 1


def _get_lookback_rows(timelines: Timelines, n: int) -> DataFrame:
    """Return copies of the ``n`` genuine rows that precede each slice of a hot key."""
    keys = timelines.group
    hot_rows = timelines.hot_rows
    newest_first = [desc("transaction_dt"), desc_nulls_last("amount"), asc("pos_id")]
    tail_rows = (
        hot_rows.filter("genuine")
        .withColumn("ties", _count_preceding_ties(timelines))
        .withColumn(
            "age", row_number().over(Window.partitionBy(*keys).orderBy(*newest_first))
        )
        .filter(col("age") <= n)
    )
    row = struct("transaction_dt", "amount", "pos_id", "postcode", "genuine", "ties")
    window = (
        Window.partitionBy("card_id").orderBy(*_oldest_first()).rowsBetween(1 - n, 0)
    )
    end_states = tail_rows.withColumn("rows", collect_list(row).over(window)).filter(
        col("age") == 1
    )
    slices = (
        hot_rows.select(*keys)
        .distinct()
        .join(end_states.select(*keys, "rows"), keys, "left")
    )
    start_state = last("rows", ignorenulls=True).over(timelines.earlier_slices)
    return slices.withColumn("rows", start_state).select(*keys, inline("rows"))


def _running_profile(ordered_window: WindowSpec, rules: Rules) -> Column:
    """Build the rolling profile from a genuine row and its preceding rows.

    The profile covers the last ``recent_n`` rows plus any that tie with the oldest of them. Tied
    rows share the same amount, so their count is enough to update the mean and variance.
    """
    rolling_window = ordered_window.rowsBetween(1 - rules.recent_n, 0)
    min_amount = F.min("amount").over(rolling_window)
    all_equal = min_amount == F.max("amount").over(rolling_window)
    count = F.count("amount").over(rolling_window)
    mean = avg("amount").over(rolling_window)

    oldest = lag(struct("amount", "ties"), rules.recent_n - 1).over(ordered_window)
    tie_count = or_zero(when(oldest.amount.isNotNull(), oldest.ties))
    weight = try_divide(tie_count, count + tie_count)
    delta = or_zero(oldest.amount - mean)
    variance = (1 - weight) * (
        var_pop("amount").over(rolling_window) + weight * delta * delta
    )
    ucl = mean + weight * delta + rules.sigmas * sqrt(variance)
    return struct(
        (F.count("*").over(rolling_window) + or_zero(oldest.ties)).alias("recent_rows"),
        when(all_equal, min_amount).otherwise(ucl).alias("ucl"),
        col("postcode").alias("last_postcode"),
        col("transaction_dt").alias("last_dt"),
    )


def point_in_time_profiles(
    ledger: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the card's limit and last position to each ledger row, based on earlier genuine rows.

    Rows in the same second are excluded from each other's profiles.
    """
    timelines = Timelines.of(
        ledger.withColumn("genuine", is_genuine()), ["card_id"], ["transaction_dt"]
    )
    keys = timelines.group
    rows = timelines.rows.withColumn("ties", lit(None).cast("int"))
    if timelines.sliced:
        rows = rows.unionByName(
            _get_lookback_rows(timelines, rules.recent_n), allowMissingColumns=True
        )

    ordered_window = Window.partitionBy(*keys, "genuine").orderBy(*_oldest_first())
    is_last_in_second = (
        ~lead("transaction_dt").over(ordered_window).eqNullSafe(col("transaction_dt"))
    )
    time_window = Window.partitionBy(*keys).orderBy(epoch_seconds("transaction_dt"))
    history_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    profile = when(
        col("genuine") & is_last_in_second, _running_profile(ordered_window, rules)
    )
    return (
        rows.repartition(*keys)
        .withColumn("own", isnull("ties"))
        .withColumn("ties", coalesce("ties", _count_preceding_ties(timelines)))
        .withColumn("profile", profile)
        .withColumn("profile", last("profile", ignorenulls=True).over(history_window))
        .filter("own")
        .select(*ledger.columns, "profile.*")
        .fillna(0, ["recent_rows"])
    )


def judge_history(
    ledger: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate each rule on every labelled historical payment with a non-null amount.

    Limits and positions are based on the recorded labels. ``reason`` is NO_HISTORY if the card has
    no earlier genuine payment, otherwise the first triggered rule, or OK if none is triggered.
    """
    rows = point_in_time_profiles(ledger, rules).filter(
        is_labelled() & isnotnull("amount")
    )
    rows = lookup_join(rows, lowest_scores(scores), "member_id")
    speed = travel_speed(col("km"), elapsed_seconds("last_dt", "transaction_dt"))
    flags = {
        "low_score": low_score("score", rules),
        "over_ucl": over_limit(col("amount"), "ucl"),
        "too_fast": too_fast(speed, rules),
    }
    triggered_rule = first_triggered_rule(*map(col, flags))
    reason = when(col("recent_rows") == 0, NO_HISTORY).otherwise(triggered_rule)
    rows_with_distance = with_distance(rows, postcodes, "last_postcode", "postcode")
    return rows_with_distance.withColumns(flags).withColumn("reason", reason)
