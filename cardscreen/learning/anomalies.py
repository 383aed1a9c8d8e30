"""Unsupervised anomaly scoring of payments."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays, posexplode, rint

from cardscreen.functions.times import utc_hour
from cardscreen.learning.features import (
    amount_z_score,
    compute_baselines,
    place_surprise,
    with_baselines,
)
from cardscreen.operators.postcodes import with_place_names
from cardscreen.schemas import LEDGER_KEY
from cardscreen.storage.scratch import materialize


def _binned_features() -> list[Column]:
    """Discretise each feature into a few dozen equal-width bins."""
    features = [
        2 * amount_z_score("card"),
        2 * amount_z_score("terminal"),
        place_surprise(),
        utc_hour("transaction_dt"),
    ]
    return [rint(feature).cast("int") for feature in features]


def anomaly_scores(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Compute each payment's ``anomaly`` score, the sum of its bins' negative log frequencies.

    This is the histogram-based outlier score of Goldstein and Dengel (2012). The features are the
    amount's z-scores for the card and the terminal, the state's rarity for the card, and the hour.
    """
    payments = with_place_names(ledger.drop("status"), postcodes)
    features = _binned_features()
    enriched = with_baselines(payments, compute_baselines(payments))
    binned = materialize(enriched.select(*LEDGER_KEY, array(*features).alias("bins")))

    histograms = (
        binned.select(posexplode("bins")).groupBy("pos", "col").count().collect()
    )
    payment_count = sum(count for pos, _, count in histograms if pos == 0)
    score = lit(0.0)
    for feature_index in range(len(features) if payment_count else 0):
        bin_counts = {
            bin_no: count for pos, bin_no, count in histograms if pos == feature_index
        }
        bin_scores = [math.log(payment_count / count) for count in bin_counts.values()]
        score_by_bin = map_from_arrays(lit(list(bin_counts)), lit(bin_scores))
        score += score_by_bin[col("bins")[feature_index]]
    return binned.select(*LEDGER_KEY, score.alias("anomaly"))
