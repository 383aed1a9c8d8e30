"""Spending limits and usage segments, learned from genuine payments with a positive amount."""

from statistics import NormalDist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    exp,
    greatest,
    lit,
    percentile,
    rint,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
)

from cardscreen.functions.numbers import clamp, or_zero
from cardscreen.functions.rules import is_genuine
from cardscreen.functions.times import utc_hour
from cardscreen.operators.keyed import lookup_join
from cardscreen.storage.scratch import materialize

# Pseudo-count of payments used to shrink each card's variance towards the average across cards.
_PRIOR_PAYMENTS = 8
# Variance floor that prevents division by zero when amounts are constant.
_MIN_VARIANCE = 1e-4
# Quantisation step and bound for prediction errors, in standard deviations.
_ERROR_STEP = 0.01
_MAX_ERROR = 20.0
# Doubles overflow near exp(709).
_MAX_LOG_AMOUNT = 700.0


def _get_genuine_purchases(ledger: DataFrame) -> DataFrame:
    return ledger.filter(is_genuine() & (col("amount") > 0)).withColumn(
        "log", F.log("amount")
    )


def spending_limits(ledger: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Estimate each card's limit as the ``coverage`` quantile of its future genuine payments.

    Each card has its own mean and variance of log amounts, both shrunk towards the population
    values when its history is short. The number of standard deviations between the mean and the
    limit is calibrated on leave-one-out prediction errors within each card.
    """
    purchases = materialize(_get_genuine_purchases(ledger).select("card_id", "log"))
    count, log = F.count("*"), col("log")
    cards = materialize(
        purchases.groupBy("card_id").agg(
            count.alias("n"),
            avg(log).alias("mean"),
            (var_pop(log) * count).alias("squares"),
        )
    )
    n = col("n")
    mean = col("mean")
    sum_sq = col("squares")
    priors = cards.agg(avg(mean), var_pop(mean), avg(try_divide(sum_sq, n - 1))).first()
    prior_mean = priors[0] or 0.0
    between_var, within_var = [max(var or 0.0, _MIN_VARIANCE) for var in priors[1:]]

    def predict(n: Column, mean: Column, sum_sq: Column) -> tuple[Column, Column]:
        """Return the predictive mean and standard deviation of a card's next log amount."""
        dof = greatest(n - 1, lit(0))
        var = (sum_sq + _PRIOR_PAYMENTS * within_var) / (dof + _PRIOR_PAYMENTS)
        weight = n * between_var / (n * between_var + var)
        return prior_mean + weight * (mean - prior_mean), sqrt(
            var + (1 - weight) * between_var
        )

    loo_mean = or_zero(try_divide(n * mean - log, n - 1))
    loo_sum_sq = greatest(sum_sq - (log - mean) * (log - loo_mean), lit(0.0))
    expected, stddev = predict(n - 1, loo_mean, loo_sum_sq)
    # Quantised errors have low cardinality, so their exact quantile is cheap and reproducible.
    error = (
        rint(clamp((log - expected) / stddev, _MAX_ERROR) / _ERROR_STEP) * _ERROR_STEP
    )
    (margin,) = (
        lookup_join(purchases, cards, "card_id")
        .agg(percentile(error, coverage))
        .first()
    )
    if margin is None:
        margin = NormalDist().inv_cdf(coverage)

    expected, stddev = predict(n, mean, sum_sq)
    limit = exp(clamp(expected + margin * stddev, _MAX_LOG_AMOUNT))
    return cards.select(
        "card_id", n.alias("training_rows"), limit.alias("spending_limit")
    )


def card_segments(ledger: DataFrame, segments: int = 6, seed: int = 0) -> DataFrame:
    """Cluster cards by k-means on standardised activity, spend, terminal variety and night use."""
    features = {
        "activity": F.log(F.count("*")),
        "spend": avg("log"),
        "variety": count_distinct("pos_id") / F.count("*"),
        "night_share": count_if(utc_hour("transaction_dt") < 6) / F.count("*"),
    }
    by_card = _get_genuine_purchases(ledger).groupBy("card_id")
    cards = materialize(by_card.agg(*[features[name].alias(name) for name in features]))
    if cards.isEmpty():
        return cards.withColumn("segment", lit(0))

    moments = cards.agg(
        *[struct(avg(name), stddev_pop(name)) for name in features]
    ).first()
    standardised = [
        (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(features, moments)
    ]
    features_df = cards.withColumn("features", array_to_vector(array(*standardised)))
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=50,
        tol=1e-2,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
