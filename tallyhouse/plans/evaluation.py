"""Queries that evaluate the logged predictions of deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.cyclic import (
    HOUR,
    MONTH,
    Cycle,
    get_cycle_period,
    probability_at,
)
from tallyhouse.operators import metrics
from tallyhouse.operators.metrics import MODEL_KEYS
from tallyhouse.sources.tables import read_table


def cyclic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest cyclic distance from each month or hour prediction to its true label."""
    errors = metrics.with_cyclic_error(
        _scores(spark, data_dir), get_cycle_period(col("label_name"))
    )
    return errors.select("score_id", "correct", "distance")


def true_class_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each prediction assigned to the true label."""
    true_probability = probability_at(col("probability"), col("true_label")).alias(
        "true_probability"
    )
    return _scores(spark, data_dir).select("score_id", "true_label", true_probability)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy alongside the majority-class baseline."""
    return metrics.accuracy(_scores(spark, data_dir), MODEL_KEYS)


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy across all logged predictions."""
    return metrics.accuracy(_scores(spark, data_dir)).select("scored_rows", "accuracy")


def cyclic_eval_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each month model: percent exact, within one and two months, and true-class probability."""
    return _evaluate_cyclic_models(_scores(spark, data_dir), MONTH)


def cyclic_eval_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each hour model: percent exact, within one and two hours, and true-class probability."""
    return _evaluate_cyclic_models(_scores(spark, data_dir), HOUR)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's RMSE and the accuracy of its rounded predictions."""
    return metrics.evaluate_regression(_scores(spark, data_dir), MODEL_KEYS)


def overall_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE across all logged predictions."""
    return metrics.evaluate_regression(_scores(spark, data_dir)).select(
        "scored_rows", "rmse"
    )


def overall_rounded_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all predictions that are correct after rounding."""
    return metrics.evaluate_regression(_scores(spark, data_dir)).drop("rmse")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each month and hour model."""
    return metrics.confusion_matrix(_scores(spark, data_dir), MODEL_KEYS)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's mean confidence with its accuracy across ten confidence bins."""
    return metrics.compute_calibration(_scores(spark, data_dir), MODEL_KEYS)


def _evaluate_cyclic_models(scores: DataFrame, cycle: Cycle) -> DataFrame:
    cycle_scores = scores.filter(col("label_name") == cycle.name)
    return metrics.evaluate_cyclic_predictions(cycle_scores, cycle, by=["model_name"])


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")
