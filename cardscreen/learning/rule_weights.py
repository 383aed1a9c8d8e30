"""Estimate how strongly each screening rule indicates fraud."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from cardscreen.analytics.point_in_time import NO_HISTORY
from cardscreen.config import LOW_SCORE, OVER_UCL, SPEED
from cardscreen.functions.rules import is_fraud
from cardscreen.operators.scoring import RULE_FLAGS

FEATURES = [LOW_SCORE, OVER_UCL, SPEED, "INTERCEPT"]


def rule_weights(scored: DataFrame) -> DataFrame:
    """Return the weights of a ridge logistic regression of fraud labels on the three rule flags.

    Three flags give at most eight combinations. Spark counts the payments and frauds for each, and
    those counts are sufficient statistics for the fit.
    """
    by_flags = scored.filter(col("reason") != NO_HISTORY).groupBy(*RULE_FLAGS)
    counts = by_flags.agg(count("*"), count_if(is_fraud())).collect()
    table = np.array(sorted(counts), dtype=np.int64).reshape(-1, len(RULE_FLAGS) + 2)
    features = np.column_stack([table[:, :-2], np.ones(len(table), dtype=np.int64)])
    payments, frauds = table[:, -2], table[:, -1]

    rows = zip(
        FEATURES,
        (payments @ features).tolist(),
        _fit_logistic_regression(features, payments, frauds).tolist(),
    )
    return scored.sparkSession.createDataFrame(
        rows, "feature string, hits long, weight double"
    )


def _fit_logistic_regression(
    features: np.ndarray, payments: np.ndarray, frauds: np.ndarray
) -> np.ndarray:
    """Minimise log loss plus an L2 penalty of ||w||^2 / 2 using clipped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(1000):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (payments * probability - frauds) + weights
        variance = payments * probability * (1 - probability)
        hessian = (features.T * variance) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).sum()
        weights -= step / max(1.0, step_norm)
        if step_norm < 1e-12:
            break
    return weights
