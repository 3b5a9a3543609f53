"""Tests that training optimizations skip redundant work without changing the model."""

import math
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.cyclic import MONTH
from tallyhouse.learning import cells, depths, experiments, models, studies
from tallyhouse.learning.splits import get_test_split, with_split
from tallyhouse.operators import copies
from tallyhouse.operators.readings import (
    MEASUREMENT_COLUMNS,
    READING_KEYS,
    get_labelled_readings,
)
from tests.rows import NAN, collect_sorted_rows, create_df, collect_rows, reading


@pytest.fixture(scope="module")
def readings(spark) -> DataFrame:
    """Return a year of noisy, upward-trending measurements, many of which are zero."""
    rng = random.Random(1)
    rows = [
        reading(
            n * 50_000,
            **{m: round(rng.gauss(n / 200 - 1), 0) for m in MEASUREMENT_COLUMNS},
        )
        for n in range(600)
    ]
    return create_df(spark, "sensor_minutes", rows)


def assert_same_forest(
    actual: models.Model, expected: models.Model, df: DataFrame
) -> None:
    def summarize(model: models.Model) -> tuple:
        forest = model.stages[-1]
        nodes = forest.toDebugString.splitlines()[1:]
        importances = forest.featureImportances.toArray().round(12).tolist()
        return (
            forest.getMaxDepth(),
            nodes,
            importances,
            collect_sorted_rows(models.classify(model, df, MONTH)),
        )

    assert summarize(actual) == summarize(expected)


def test_tuning_fits_only_deepest_forests_and_best_candidate(readings, monkeypatch):
    fit_forest, fitted_params = models.fit_forest, []

    def fit_forest_spy(examples, features, cycle, trees, depth, seed):
        fitted_params.append((trees, depth))
        return fit_forest(examples, features, cycle, trees, depth, seed)

    monkeypatch.setattr(models, "fit_forest", fit_forest_spy)
    candidates_df = studies.tune_forest(readings, tree_counts=[2, 3], depths=[1, 3])
    assert candidates_df.where("validation_accuracy > 0").count() == 4
    assert sorted(fitted_params[:-1]) == [(2, 3), (3, 3)]
    assert fitted_params[-1:] == collect_sorted_rows(
        candidates_df.where("chosen"), "num_trees", "max_depth"
    )


def test_truncated_forest_matches_forest_trained_at_same_depth(readings):
    with models.cached_examples(get_labelled_readings(readings)) as examples_df:
        forests = depths.fit_forests(
            examples_df, MEASUREMENT_COLUMNS, MONTH, 20, [5, 0, 8]
        )
        for depth in (0, 5):
            expected = models.fit_forest(
                examples_df, MEASUREMENT_COLUMNS, MONTH, 20, depth
            )
            assert_same_forest(forests[depth], expected, examples_df)


def test_forest_is_trained_directly_when_levels_may_need_multiple_passes(
    readings, monkeypatch
):
    monkeypatch.delattr(depths, "_cut")
    forests = depths.fit_forests(
        get_labelled_readings(readings.limit(80)),
        MEASUREMENT_COLUMNS,
        MONTH,
        2,
        [14, 15],
    )
    assert [forests[depth].stages[-1].getMaxDepth() for depth in (14, 15)] == [14, 15]


def test_dense_features_produce_same_forest_as_vector_assembler(readings, monkeypatch):
    assembler = VectorAssembler(
        inputCols=list(MEASUREMENT_COLUMNS), outputCol="features"
    )
    estimator = RandomForestClassifier(labelCol="month", seed=1)
    fit = RandomForestClassifier.fit
    vector_types = set()

    def fit_spy(self, features_df):
        vector_types.update(type(row.features) for row in features_df.collect())
        return fit(self, features_df)

    with models.cached_examples(get_labelled_readings(readings)) as examples_df:
        expected = Pipeline(stages=[assembler, estimator]).fit(examples_df)
        monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
        assert_same_forest(
            models.fit_forest(examples_df, MEASUREMENT_COLUMNS, MONTH),
            expected,
            examples_df,
        )
    assert vector_types == {DenseVector}


@pytest.mark.parametrize(
    ("complete_rows_only", "cached", "usable"), [(False, 30, 20), (True, 10, 10)]
)
def test_unusable_rows_are_filtered_before_shuffle_and_cache(
    spark, monkeypatch, complete_rows_only, cached, usable
):
    missing_values = [
        {},
        {"humidity": NAN},
        {"wind_speed": None},
        {"humidity": None, "wind_speed": NAN},
    ]
    readings_df = create_df(
        spark,
        "sensor_minutes",
        [reading(n * 900_000, **missing_values[n % 4]) for n in range(40)],
    )
    cases = [
        experiments.ExperimentCase("linear", MONTH, [name])
        for name in ("humidity", "wind_speed")
    ]
    cached_examples = models.cached_examples
    row_counts = []

    def cached_examples_spy(examples, partitions):
        row_counts.append(examples.count())
        return cached_examples(examples, partitions)

    monkeypatch.setattr(models, "cached_examples", cached_examples_spy)
    metrics_df = experiments.run_cases(
        readings_df, cases, complete_rows_only=complete_rows_only
    )
    assert row_counts == [cached]
    assert collect_rows(metrics_df, "usable_rows") == [(usable,)] * 2


def test_forest_scores_each_cell_once_and_matches_per_row_metrics(spark, monkeypatch):
    rng = random.Random(1)
    rows = [reading(n * 1_200, humidity=rng.gauss(n / 2_000)) for n in range(10_000)]
    readings_df = create_df(spark, "sensor_minutes", rows)
    classify, calls = models.classify, []

    def classify_spy(model, test_df, cycle):
        calls.append((model, test_df.count()))
        return classify(model, test_df, cycle)

    monkeypatch.setattr(models, "classify", classify_spy)
    metrics = experiments.run_cases(
        readings_df, [experiments.ExperimentCase("forest", MONTH, ["humidity"])]
    ).first()
    [(forest, scored_row_count)] = calls
    assert scored_row_count <= 32 * 5

    predictions = classify(
        forest,
        get_test_split(with_split(get_labelled_readings(readings_df), READING_KEYS)),
        MONTH,
    ).toPandas()
    abs_errors = (predictions["prediction"] - predictions["month"]).abs()
    accuracies = [metrics.exact_pct, metrics.within1_pct, metrics.within2_pct]
    assert metrics.test_rows == len(predictions) > 1_500
    assert accuracies == [
        100 * (abs_errors <= tolerance).sum() / len(predictions)
        for tolerance in range(3)
    ]
    assert metrics.true_prob_pct == pytest.approx(
        100 * predictions["true_probability"].mean(), rel=1e-12
    )


@pytest.mark.parametrize("features", [["humidity", "wind_speed"], MEASUREMENT_COLUMNS])
def test_cell_aggregation_preserves_predictions_for_thresholds_and_special_values(
    spark, readings, features
):
    forest = models.fit_forest(get_labelled_readings(readings), features, MONTH)
    thresholds = [n / 2 for n in range(-9, 10)]
    above_thresholds = [math.nextafter(threshold, math.inf) for threshold in thresholds]
    values = [*thresholds, *above_thresholds, -0.0, math.inf, -math.inf, NAN, None]
    rows = [
        reading(0, humidity=humidity, wind_speed=wind_speed)
        for humidity in values
        for wind_speed in values
    ]
    test_df = create_df(spark, "sensor_minutes", rows).withColumn("month", lit(6))
    scored_df = models.classify(
        forest, cells.aggregate_by_cell(forest, test_df, "month"), MONTH
    )
    prediction_cols = ["prediction", "top_probability", "true_probability"]
    expected = collect_sorted_rows(
        models.classify(forest, test_df, MONTH), *prediction_cols
    )
    assert (
        collect_sorted_rows(
            copies.explode_chunks(copies.split_counts_into_chunks(scored_df)),
            *prediction_cols,
        )
        == expected
    )
