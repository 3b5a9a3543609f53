"""Tests for prediction metrics against hand-computed values and Spark ML's evaluators."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from tallyhouse.functions.cyclic import MONTH
from tallyhouse.operators import metrics
from tallyhouse.sources.tables import read_table
from tests.rows import NAN, create_df, collect_rows, score


@pytest.fixture(scope="module")
def month_scores(spark):
    cases = [
        (1, 1.0, {1: 0.5, 2: 0.25, 3: 0.25}),
        (1, 12.0, {1: 0.25, 12: 0.75}),
        (12, 2.0, {2: 0.5, 11: 0.25, 12: 0.25}),
        (6, 12.0, {12: 1.0}),
        (13, 1.0, {}),
        (1, NAN, {}),
        (None, 1.0, {}),
    ]
    rows = [
        score(label, pred, probability=[probs.get(k, 0.0) for k in range(13)])
        for label, pred, probs in cases
    ]
    return create_df(spark, "model_scores", rows)


def test_tolerances_are_cumulative_and_wrap_at_year_end(month_scores):
    assert collect_rows(metrics.evaluate_cyclic_predictions(month_scores, MONTH)) == [
        (4, 25.0, 50.0, 75.0, 25.0)
    ]


def test_index_offset_shifts_probability_lookup(month_scores):
    metrics_df = metrics.evaluate_cyclic_predictions(
        month_scores, MONTH, index_offset=-1
    )
    assert collect_rows(metrics_df, "true_prob_pct") == [(6.25,)]


def test_evaluates_spark_ml_output_with_custom_column_names(month_scores):
    probability_vector = array_to_vector(col("probability")).alias("chances")
    predictions = month_scores.select(
        col("true_label").alias("month"), "prediction", probability_vector
    )
    columns = metrics.ScoreColumns("month", "prediction", "chances")
    metrics_df = metrics.evaluate_cyclic_predictions(
        predictions, MONTH, columns=columns
    )
    assert collect_rows(metrics_df) == [(4, 25.0, 50.0, 75.0, 25.0)]


def test_empty_input_returns_null_metrics(month_scores):
    assert collect_rows(
        metrics.evaluate_cyclic_predictions(month_scores.limit(0), MONTH)
    ) == [(0, *[None] * 4)]


def test_regression_predictions_are_rounded_but_never_clamped(spark):
    rows = [score(*pair) for pair in [(1, 1.4), (2, 2.5), (3, 2.5), (12, 13.0)]]
    (metrics_row,) = collect_rows(
        metrics.evaluate_regression(create_df(spark, "model_scores", rows))
    )
    assert metrics_row == pytest.approx((4, math.sqrt(0.415), 50.0))


def test_accuracy_and_rmse_match_spark_ml_evaluators(spark, sample_dir):
    score_log = read_table(spark, sample_dir, "model_scores")
    scores = score_log.filter(metrics.SCORE_LOG_COLUMNS.can_be_judged()).select(
        "true_label", "prediction"
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="true_label", metricName="accuracy"
    )
    assert metrics.accuracy(scores).first().accuracy == pytest.approx(
        evaluator.evaluate(scores)
    )
    expected_rmse = RegressionEvaluator(labelCol="true_label").evaluate(scores)
    assert metrics.evaluate_regression(scores).first().rmse == pytest.approx(
        expected_rmse
    )
