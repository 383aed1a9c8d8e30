"""Train and persist a fraud classifier, and evaluate it on held-out months."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.regression import GeneralizedLinearRegressionModel as Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, count, lit, when

from cardscreen.functions.rules import is_fraud, is_labelled
from cardscreen.functions.times import start_of_day
from cardscreen.learning.features import fraud_features, with_point_in_time_baselines
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.postcodes import with_place_names
from cardscreen.operators.profiles import lowest_scores
from cardscreen.schemas import LEDGER_KEY
from cardscreen.storage.files import Folder
from cardscreen.storage.scratch import materialize
from cardscreen.storage.warehouse import Warehouse

QUALITY_TABLE = "fraud_model_quality"


class ModelRegistry:
    """Stores models in versioned folders. A version is visible only once its save completes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def save(self, model: Model) -> None:
        """Save a model as the latest version."""
        version = f"{max(map(int, self.folder.names()), default=0) + 1:08d}"
        model.save(f"{self.folder.path}/{version}")
        self.folder.make(f"{version}/_SAVED")

    def newest(self) -> Model | None:
        """Load the latest fully saved model, or return None if there is none."""
        versions = [
            name for name in self.folder.names() if self.folder.has(f"{name}/_SAVED")
        ]
        return Model.load(f"{self.folder.path}/{versions[-1]}") if versions else None


def with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` array. Requires the baseline columns and the member's ``score``."""
    return df.withColumn("features", array(*fraud_features().values()))


def labelled_examples(
    ledger: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    key: Sequence[str] = LEDGER_KEY,
) -> DataFrame:
    """Return the key, label and features of each labelled payment, without look-ahead leakage.

    ``key`` can be empty if only training. Scores are joined first, while the rows are still narrow.
    """
    enriched = with_place_names(ledger, postcodes)
    scored = lookup_join(
        enriched.filter(is_labelled()), lowest_scores(scores), "member_id"
    )
    features_df = with_features(with_point_in_time_baselines(scored, enriched))
    examples = features_df.select(*key, is_fraud().alias("is_fraud"), "features")
    return materialize(examples, compression="zstd")


def train(examples: DataFrame) -> Model:
    """Fit a logistic regression, whose mean predicted probability matches the fraud rate.

    Iteratively reweighted least squares needs under ten passes and no caching. One all-zero example
    per class acts as a prior, which keeps the model well defined on any training set.
    """
    labelled = examples.select(
        col("is_fraud").cast("double").alias("label"), "features"
    )
    zero_features = array_repeat(lit(0.0), len(fraud_features()))
    both_labels = examples.sparkSession.range(2, numPartitions=1)
    prior = both_labels.select(col("id").cast("double"), zero_features)
    training_df = labelled.union(prior).withColumn(
        "vector", array_to_vector("features")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="vector",
        predictionCol="probability",
        regParam=0.01,
        tol=1e-3,
    )
    return estimator.fit(training_df)


def with_probability(df: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with the fraud ``probability`` in a batch or streaming DataFrame."""
    predictions = model.transform(df.withColumn("vector", array_to_vector("features")))
    return predictions.drop("features", "vector")


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics for ``probability`` vs. ``is_fraud``. AUC needs both classes."""
    label = col("is_fraud").cast("double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(predictions.withColumn("label", label))
    return predictions.agg(
        count("*").alias("payments"),
        avg(label).alias("fraud_share"),
        avg("probability").alias("mean_probability"),
        avg((col("probability") - label) ** 2).alias("brier_score"),
        when(F.min(label) < F.max(label), auc).alias("auc"),
    )


def train_and_evaluate(
    examples: DataFrame, holdout_start: date, warehouse: Warehouse
) -> DataFrame:
    """Train on examples before ``holdout_start`` and return predictions for the holdout set.

    Saves the model to the warehouse and its evaluation metrics to ``QUALITY_TABLE``.
    """
    is_holdout = col("transaction_dt") >= start_of_day(holdout_start)
    registry = ModelRegistry(warehouse.spark, warehouse.path("fraud_model"))
    registry.save(train(examples.filter(~is_holdout)))
    predictions = with_probability(examples.filter(is_holdout), registry.newest())
    metrics = quality(predictions).withColumn("held_out_from", lit(holdout_start))
    warehouse.table(QUALITY_TABLE, metrics.schema).replace(metrics)
    return predictions
