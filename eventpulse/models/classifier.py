"""Shared logistic regression helpers to train, save, apply and evaluate binary classifiers.

Examples have a `features` array of doubles, a boolean `label` and a `split`.
"""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, when

from eventpulse.operators.lineage import materialize_and_measure
from eventpulse.sources.files import Folder

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"


class TrainingResult(NamedTuple):
    """All examples with a `score` column, and the ROC AUC on the test split."""

    scored: DataFrame
    test_auc: float | None


def train_and_score(
    examples: DataFrame, model_dir: str, max_iterations: int = 300
) -> TrainingResult:
    """Fit on the training split only, save the model as a new version, and score every example.

    If the training split does not contain both classes, no model is saved and every score is 0.5.
    The AUC is None unless both the training and test splits contain both classes.
    """
    examples, has_both_labels = materialize_and_measure(
        examples, **{split: _has_both_labels(split) for split in (TRAIN, TEST)}
    )
    if not has_both_labels[TRAIN]:
        log.warning(
            "no model saved to %s: training needs examples of both labels", model_dir
        )
        return TrainingResult(
            examples.withColumn("score", lit(0.5)).drop("features"), None
        )

    model = LogisticRegression(regParam=0.01, maxIter=max_iterations, tol=1e-4).fit(
        _select_split(examples, TRAIN).select(
            "label", array_to_vector("features").alias("features")
        )
    )
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "training was stopped at its limit of %d iterations", max_iterations
        )
    versions = Folder(examples.sparkSession, model_dir)
    with versions.staging() as staging_dir:
        model.save(staging_dir.path)
        staging_dir.move_to(
            versions / f"{max(map(int, versions.names()), default=0) + 1:06d}"
        )

    scored = score(model, examples)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    test_auc = (
        evaluator.evaluate(_select_split(scored, TEST))
        if has_both_labels[TEST]
        else None
    )
    log.info("saved a model to %s; its test AUC is %s", model_dir, test_auc)
    return TrainingResult(scored, test_auc)


def has_model(spark: SparkSession, model_dir: str) -> bool:
    return bool(Folder(spark, model_dir).names())


def load_model(spark: SparkSession, model_dir: str) -> LogisticRegressionModel:
    """Load the latest model version that `train_and_score` saved under `model_dir`."""
    versions = Folder(spark, model_dir)
    if not (names := versions.names()):
        raise FileNotFoundError(f"no model has been saved to {model_dir}")
    return LogisticRegressionModel.load((versions / names[-1]).path)


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace `features` with `score`, the predicted probability of the positive class.

    The model is applied as a column expression to avoid shipping it to the executors.
    """
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return df.withColumn("score", probability).drop("features")


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that match `condition`."""
    return count_if(condition) / count("*")


def _select_split(examples: DataFrame, split: str) -> DataFrame:
    split_examples = examples.filter(col("split") == split)
    return split_examples.withColumn("label", col("label").cast("double"))


def _has_both_labels(split: str) -> Column:
    label = when(col("split") == split, col("label"))
    return F.min(label) != F.max(label)
