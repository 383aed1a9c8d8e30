"""Tests that the models are accurate on holdout payments and free of data leakage."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cardscreen.learning import classifier
from cardscreen.queries import models
from cardscreen.queries.plain_sql import build_plain_sql
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import LEDGER_KEY
from tests.comparing import assert_same_rows, run_sql

CUT = pd.Timestamp(models.HOLDOUT_START)


def run_reference_sql(name: str, folder: str) -> pd.DataFrame:
    return run_sql(build_plain_sql(name), folder).to_pandas()


def collect_to_pandas(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    if "transaction_dt" in pdf:
        pdf["transaction_dt"] = pdf.transaction_dt.dt.tz_convert(None)
    return pdf


def auc(is_fraud: pd.Series, score: pd.Series) -> float:
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (score.rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def filter_labelled(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.status.isin(["GENUINE", "FRAUD"])]


@pytest.fixture(scope="module")
def swapped_folder(dirty_folder, tmp_path_factory):
    """Copy the dirty inputs, swapping GENUINE and FRAUD labels in the holdout period."""
    folder = shutil.copytree(
        dirty_folder, tmp_path_factory.mktemp("swapped") / "inputs"
    )
    swap_labels_sql = f"""
        SELECT s.* REPLACE (
            CASE WHEN parsed_dt >= '{CUT}' AND status = 'FRAUD' THEN 'GENUINE'
                 WHEN parsed_dt >= '{CUT}' AND status = 'GENUINE' THEN 'FRAUD'
                 ELSE status END AS status)
        FROM card_transactions_stg s JOIN ({build_plain_sql("parse_timestamps")}) USING (line_no)"""
    pq.write_table(
        run_sql(swap_labels_sql, dirty_folder),
        Path(folder, "card_transactions_stg.parquet"),
    )
    return str(folder)


def test_classifier_detects_holdout_fraud_and_records_auc(
    spark, medium_folder, warehouse
):
    data = QueryContext(spark, medium_folder)
    examples = classifier.labelled_examples(
        data.stored_ledger(), data.scores(), data.postcodes()
    )
    scored = collect_to_pandas(
        classifier.train_and_evaluate(examples, models.HOLDOUT_START, warehouse)
    )

    ledger = filter_labelled(run_reference_sql("load_history", medium_folder))
    assert len(scored) == (ledger.transaction_dt >= CUT).sum()
    assert auc(scored.is_fraud, scored.probability) >= 0.85
    assert 0.5 <= scored.probability.mean() / scored.is_fraud.mean() <= 2
    metrics = spark.table(f"{warehouse.database}.fraud_model_quality").first()
    assert metrics.auc == pytest.approx(
        auc(scored.is_fraud, scored.probability), abs=0.01
    )


@pytest.mark.parametrize(
    "query",
    [
        models.learn_fraud_classifier,
        models.learn_anomaly_scores,
        models.learn_spending_limits,
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, dirty_folder, swapped_folder, query
):
    scores = query(spark, dirty_folder).drop("is_fraud").toArrow()
    assert np.isfinite(scores.columns[-1].to_numpy()).all()
    assert_same_rows(query(spark, swapped_folder).drop("is_fraud"), scores)


def test_streamed_probabilities_rank_confirmed_fraud_high(spark, medium_folder):
    payments = run_reference_sql("decode_messages", medium_folder)
    scored = collect_to_pandas(models.stream_model_scoring(spark, medium_folder))
    assert sorted(scored.seq) == sorted(payments.seq)
    assert scored.probability.between(0, 1).all()

    labels = filter_labelled(run_reference_sql("delivered_ledger", medium_folder))
    labelled = scored.merge(payments).merge(labels, on=LEDGER_KEY)
    assert auc(labelled.status == "FRAUD", labelled.probability) >= 0.8


def test_anomaly_scores_rank_fraud_high(spark, medium_folder):
    ledger = run_reference_sql("load_history", medium_folder)
    scores = collect_to_pandas(models.learn_anomaly_scores(spark, medium_folder))
    assert len(scores) == len(ledger)
    labelled = filter_labelled(scores.merge(ledger))
    assert auc(labelled.status == "FRAUD", labelled.anomaly) >= 0.8


@pytest.mark.parametrize("inputs", ["dirty_folder", "medium_folder"])
def test_rule_weights_minimise_regularised_log_loss(spark, request, inputs):
    folder = request.getfixturevalue(inputs)
    fitted = collect_to_pandas(models.learn_rule_weights(spark, folder)).set_index(
        "feature"
    )
    fitted = fitted.loc[["LOW_SCORE", "OVER_UCL", "SPEED", "INTERCEPT"]]

    scored_history = run_reference_sql("judged_history", folder).query(
        "reason != 'NO_HISTORY'"
    )
    features = (
        scored_history[["low_score", "over_ucl", "too_fast"]]
        .assign(intercept=True)
        .to_numpy(float)
    )
    weights = fitted.weight.to_numpy()
    errors = (
        1 / (1 + np.exp(-features @ weights))
        - (scored_history.status == "FRAUD").to_numpy()
    )
    assert list(fitted.hits) == list(features.sum(axis=0))
    assert features.T @ errors + weights == pytest.approx(0, abs=1e-7)


def test_learned_limits_meet_holdout_coverage_and_beat_global_baseline(
    spark, medium_folder
):
    purchases = run_reference_sql("filter_genuine", medium_folder).query("amount > 0")
    train = purchases[purchases.transaction_dt < CUT]
    limits = collect_to_pandas(models.learn_spending_limits(spark, medium_folder))
    assert dict(zip(limits.card_id, limits.training_rows)) == dict(
        train.card_id.value_counts()
    )

    holdout = purchases[purchases.transaction_dt >= CUT].merge(limits)

    def pinball_loss(limit) -> float:
        error = np.log(holdout.amount / limit)
        return np.maximum(0.95 * error, -0.05 * error).mean()

    assert 0.92 <= (holdout.amount <= holdout.spending_limit).mean() <= 0.98
    assert pinball_loss(holdout.spending_limit) <= 0.9 * pinball_loss(
        train.amount.quantile(0.95)
    )


def test_segments_have_low_inertia_and_correct_features(spark, medium_folder):
    cards = collect_to_pandas(
        models.learn_card_segments(spark, medium_folder)
    ).set_index("card_id")
    purchases = run_reference_sql("filter_genuine", medium_folder).query("amount > 0")
    by_card = purchases.assign(
        log=np.log(purchases.amount), night=purchases.transaction_dt.dt.hour < 6
    ).groupby("card_id")
    features = pd.DataFrame(
        {
            "activity": np.log(by_card.size()),
            "spend": by_card.log.mean(),
            "variety": by_card.pos_id.nunique() / by_card.size(),
            "night_share": by_card.night.mean(),
        }
    )
    pd.testing.assert_frame_equal(cards.drop(columns="segment").sort_index(), features)

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(cards.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = (
        (scaled - scaled.groupby(cards.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert set(cards.segment) <= set(range(6))
    assert assigned_sq_distances.sum() <= 0.55 * scaled.size
    assert np.isclose(assigned_sq_distances, sq_distances.min(axis=1)).mean() >= 0.95
