"""Tests for train/test splits and models, evaluated on held-out rows and against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnull, when

from tallyhouse.functions.cyclic import HOUR, MONTH
from tallyhouse.jobs import sensors as jobs
from tallyhouse.learning import clusters, experiments, models, shots, studies
from tallyhouse.learning.splits import is_sampled, with_split
from tallyhouse.operators.readings import (
    FEATURE_SETS,
    MEASUREMENT_COLUMNS,
    POWER_COLUMNS,
    READING_KEYS,
    WEATHER_COLUMNS,
    get_labelled_readings,
)
from tallyhouse.plans import models as queries
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.sources.tables import read_table, table_path
from tests.comparing import assert_same_rows
from tests.rows import (
    GOAL,
    INFINITY,
    NAN,
    collect_sorted_rows,
    event,
    create_df,
    collect_rows,
    reading,
)


@pytest.fixture(scope="module")
def series(sample_dir) -> pd.DataFrame:
    readings = pd.read_parquet(table_path(sample_dir, "sensor_minutes"))
    timestamps = pd.to_datetime(readings["unix_time"], unit="s").dt
    return readings.assign(month=timestamps.month, hour=timestamps.hour)


def usable(readings: pd.DataFrame, features=MEASUREMENT_COLUMNS) -> pd.DataFrame:
    return readings.dropna(subset=["unix_time", *features])


def majority_class_share(labels: pd.Series) -> float:
    return labels.value_counts(normalize=True).max()


def assert_holdout_fraction(splits: pd.Series) -> None:
    assert abs((splits == "test").mean() - 0.2) <= 0.01 + 2 / math.sqrt(len(splits))


def assert_accuracy_doubles_baseline(scored: pd.DataFrame, label_col: str) -> None:
    train, test = (scored[scored["split"] == split] for split in ("train", "test"))
    baseline_accuracy = (test[label_col] == train[label_col].mode()[0]).mean()
    assert (test[label_col] == test["prediction"]).mean() >= 2 * baseline_accuracy


def test_split_holds_out_20_percent_per_month_and_keeps_duplicates_together(
    spark, sample_dir, series
):
    split = QUERIES["train_test_split"](spark, sample_dir).toPandas()
    assert len(split) == len(usable(series))
    assert split.groupby(list(READING_KEYS))["split"].nunique().max() == 1
    for _, month_rows in split.groupby(
        pd.to_datetime(split["unix_time"], unit="s").dt.month
    ):
        assert_holdout_fraction(month_rows["split"])


def test_split_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    keys_df = read_table(spark, awkward_dir, "sensor_minutes").select(*READING_KEYS)
    split = collect_sorted_rows(with_split(keys_df, READING_KEYS))
    assert (
        collect_sorted_rows(with_split(keys_df.repartition(7), READING_KEYS)) == split
    )
    assert collect_sorted_rows(with_split(keys_df, READING_KEYS, seed=2)) != split


def test_month_forest_beats_baseline_with_consistent_probabilities(
    spark, sample_dir, series
):
    scored = queries.forest_month_predictions(spark, sample_dir).toPandas()
    assert len(scored) == len(usable(series))
    assert_holdout_fraction(scored["split"])
    assert_accuracy_doubles_baseline(scored, "month")
    assert scored.eval("0 <= true_probability <= top_probability <= 1").all()
    assert (
        scored.query("month == prediction")
        .eval("true_probability == top_probability")
        .all()
    )


def test_hour_forest_beats_baseline_and_reports_cyclic_distance(
    spark, sample_dir, series
):
    scored = queries.forest_hour_predictions(spark, sample_dir).toPandas()
    assert len(scored) == len(usable(series, POWER_COLUMNS))
    assert_accuracy_doubles_baseline(scored, "hour")
    abs_error = (scored["hour"] - scored["prediction"]).abs()
    assert (scored["distance"] == np.minimum(abs_error, 24 - abs_error)).all()


def test_weather_forest_beats_baseline_with_temperature_as_top_feature(
    spark, sample_dir, series
):
    scored = queries.weather_month_predictions(spark, sample_dir).toPandas()
    assert len(scored) == len(usable(series, WEATHER_COLUMNS))
    assert_accuracy_doubles_baseline(scored, "month")
    trees = queries.weather_forest_trees(spark, sample_dir).toPandas()
    assert (len(trees), trees["depth"].max()) == (20, 5)
    assert trees["main_feature"].mode()[0] == "temperature"


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_linear_model_matches_least_squares_fit_on_training_rows(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scored = queries.linear_month_predictions(spark, data_dir).toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(scored)), scored[list(WEATHER_COLUMNS)]]
    )
    is_train = scored["split"] == "train"
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_train], scored["month"][is_train])[0]
    )
    assert scored["prediction"].to_numpy() == pytest.approx(expected, abs=1e-4)
    assert ((scored["rounded_prediction"] - scored["prediction"]).abs() <= 0.5).all()
    terms = queries.linear_month_coefficients(spark, data_dir).toPandas()
    assert design_matrix @ terms["coefficient"] == pytest.approx(expected, abs=1e-4)


def test_standard_cases_filter_rows_per_feature_set_and_beat_baseline(
    spark, sample_dir, series
):
    cases = queries.sensor_experiment_job(spark, sample_dir).collect()
    assert [case.case_id for case in cases] == list(range(1, 9))
    assert cases[7].test_rows == cases[0].test_rows
    for case in cases:
        rows = usable(series, FEATURE_SETS[case.feature_set])
        assert case.usable_rows == len(rows)
        assert 0.15 < case.test_rows / case.usable_rows < 0.25
        assert 100 * majority_class_share(rows[case.label_name]) < case.exact_pct
        assert case.exact_pct <= case.within1_pct <= case.within2_pct <= 100
        is_forest = case.model == "forest"
        assert (case.true_prob_pct is not None, case.rmse is None) == (
            is_forest,
            is_forest,
        )


def test_linear_case_metrics_match_its_predictions(spark, sample_dir):
    readings = read_table(spark, sample_dir, "sensor_minutes")
    case = experiments.run_cases(readings, experiments.STANDARD_CASES[-1:]).first()
    test = (
        queries.linear_month_predictions(spark, sample_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert case.exact_pct == pytest.approx(
        100 * test.eval("rounded_prediction == month").mean()
    )
    assert case.rmse == pytest.approx(
        math.sqrt(test.eval("(prediction - month) ** 2").mean())
    )


def test_complete_rows_only_drops_rows_missing_unused_features(spark):
    rows = [
        reading(n * 900_000, temperature=n, humidity=[1.0, NAN][n % 2])
        for n in range(60)
    ]
    case = experiments.ExperimentCase("linear", MONTH, "warmth")
    for complete_rows_only, expected_count in [(False, 60), (True, 30)]:
        result = experiments.run_cases(
            create_df(spark, "sensor_minutes", rows),
            [case],
            feature_sets={"warmth": ["temperature"]},
            complete_rows_only=complete_rows_only,
        )
        assert collect_rows(result, "usable_rows") == [(expected_count,)]


def test_held_out_rows_do_not_leak_into_training(spark):
    """Only held-out rows link high temperature to hour 1, so predicting it indicates leakage."""
    daily_readings = create_df(
        spark,
        "sensor_minutes",
        [reading(n * 86_400 + n % 2 * 3_600) for n in range(600)],
    )
    is_hour_one = col("unix_time") % 86_400 > 0
    correlated_df = daily_readings.withColumn("temperature", is_hour_one.cast("double"))
    readings = correlated_df.where(is_hour_one == is_sampled(READING_KEYS))
    result = experiments.run_cases(
        readings, [experiments.ExperimentCase("forest", HOUR, "weather")]
    )
    assert collect_rows(result, "exact_pct", "true_prob_pct") == [(0.0, 0.0)]


def test_saved_model_predictions_match_original_model(spark, awkward_dir, tmp_path):
    readings = read_table(spark, awkward_dir, "sensor_minutes")
    features = ["wind_speed", "temperature"]
    examples = get_labelled_readings(readings, features)
    forest = models.fit_forest(examples, features, HOUR, trees=3)
    assert not models.has_model(spark, str(tmp_path))
    models.save_model(spark, forest, str(tmp_path))
    assert (
        models.get_feature_columns(models.load_model(spark, str(tmp_path))) == features
    )

    predictions = jobs.score_with_saved_model(readings, str(tmp_path))
    expected = collect_rows(
        models.predict(forest, readings), *READING_KEYS, "prediction"
    )
    assert_same_rows(collect_rows(predictions, *READING_KEYS, "prediction"), expected)
    status_flags = predictions.select(
        "scored", isnull("prediction"), isnull("top_probability")
    )
    assert set(map(tuple, status_flags.collect())) == {
        (True, False, False),
        (False, True, True),
    }


def test_saved_hour_model_mean_error_is_under_four_hours_on_later_data(
    spark, sample_dir, series
):
    scored = queries.saved_model_scoring(spark, sample_dir).toPandas()
    later_readings = series[series["unix_time"] >= queries.HISTORY_END]
    assert (len(scored), scored["scored"].sum()) == (
        len(later_readings),
        len(usable(later_readings)),
    )
    abs_error = (scored["hour"] - scored["prediction"]).abs()
    assert np.minimum(abs_error, 24 - abs_error).mean() < 4


def test_feature_importances_sum_to_one_and_favour_predictive_features(
    spark, sample_dir
):
    ranking = queries.forest_feature_importance(spark, sample_dir).toPandas()
    for label, predictive_feature in [
        ("month", "temperature"),
        ("hour", "power_tenants"),
    ]:
        importances = (
            ranking[ranking["label_name"] == label]
            .set_index("feature")
            .sort_values("pos")
        )
        assert list(importances["pos"]) == list(range(1, 8))
        assert importances["importance"].is_monotonic_decreasing
        assert importances["importance"].sum() == pytest.approx(1)
        assert importances["pos"][predictive_feature] < importances["pos"]["wind_speed"]


def test_tuning_evaluates_only_best_candidate_on_test_set(spark, small_dir):
    candidates = queries.forest_tuning(spark, small_dir).collect()
    assert [(c.max_depth, c.num_trees) for c in candidates] == [
        (5, 20),
        (5, 40),
        (8, 20),
        (8, 40),
    ]
    best = max(candidates, key=lambda candidate: candidate.validation_accuracy)
    assert [c for c in candidates if c.chosen] == [best]
    assert [c for c in candidates if c.test_accuracy is not None] == [best]
    assert best.test_accuracy > 2 * 2 / 13


def test_corrupting_test_rows_does_not_affect_validation_accuracy(spark, small_dir):
    readings = read_table(spark, small_dir, "sensor_minutes").repartition(
        4, "unix_time"
    )
    sign = when(is_sampled(READING_KEYS), -1).otherwise(1)
    corrupted_df = readings.withColumns(
        {name: col(name) * sign for name in MEASUREMENT_COLUMNS}
    )
    before = studies.tune_forest(readings, tree_counts=[3], depths=[4]).first()
    after = studies.tune_forest(corrupted_df, tree_counts=[3], depths=[4]).first()
    assert after.validation_accuracy == before.validation_accuracy
    assert after.test_accuracy < before.test_accuracy


def test_day_holdout_keeps_train_and_test_days_disjoint(spark, sample_dir, series):
    by_row, by_day = queries.day_holdout_comparison(spark, sample_dir).collect()
    assert by_row.shared_days > 0 and by_day.shared_days == 0
    for split in (by_row, by_day):
        assert (
            split.train_rows + split.test_rows
            == split.usable_rows
            == len(usable(series))
        )
        assert 0.05 < split.test_rows / split.usable_rows < 0.35
        assert split.accuracy > 0.2


def test_both_classifiers_beat_majority_class_baseline(spark, sample_dir):
    results = (
        queries.classifier_comparison(spark, sample_dir).toPandas().set_index("model")
    )
    assert results["exact_pct"].idxmin() == "majority"
    split = QUERIES["train_test_split"](spark, sample_dir).toPandas()
    train, test = (
        split.query("split == @s")["unix_time"] // 3_600 % 24 for s in ("train", "test")
    )
    assert set(results["test_rows"]) == {len(test)}
    baseline = results.loc["majority"]
    assert baseline["exact_pct"] == pytest.approx(
        100 * (test == train.mode()[0]).mean()
    )
    class_priors = train.value_counts(normalize=True)
    assert baseline["true_prob_pct"] == pytest.approx(
        100 * test.map(class_priors).mean()
    )


def test_six_clusters_explain_most_power_variance(spark, sample_dir, series):
    centroids = queries.power_usage_clusters(spark, sample_dir).toPandas()
    power = series[list(POWER_COLUMNS)].dropna().to_numpy()
    scaled_offsets = (
        power[:, None] - centroids[list(POWER_COLUMNS)].to_numpy()
    ) / power.std(axis=0)
    squared_distances = (scaled_offsets**2).sum(axis=2)
    assert list(centroids["cluster_id"]) == list(range(6))
    assert centroids["power_tenants"].is_monotonic_increasing
    assert list(centroids["readings"]) == list(
        np.bincount(squared_distances.argmin(axis=1), minlength=6)
    )
    assert squared_distances.min(axis=1).sum() <= 0.4 * power.size


def test_extra_clusters_stay_empty_and_constant_features_are_ignored(spark):
    rows = [reading(0, power_tenants=watts) for watts in (10.0, 10.0, 30.0, NAN, None)]
    centroids = collect_rows(
        clusters.cluster_operating_states(
            create_df(spark, "sensor_minutes", rows), count=3
        )
    )
    expected = [(0, 2, 10.0, 1.0, 1.0), (1, 1, 30.0, 1.0, 1.0), (2, 0, 30.0, 1.0, 1.0)]
    assert_same_rows(centroids, expected, ordered=True)


def test_shot_model_beats_mean_goal_rate_baseline(spark, sample_dir):
    scored = QUERIES["shot_goal_model"](spark, sample_dir).toPandas()
    assert_holdout_fraction(scored["split"])
    assert scored.groupby(["x", "y"])["goal_probability"].nunique().max() == 1
    train, test = (scored[scored["split"] == split] for split in ("train", "test"))
    brier_score = ((test["goal_probability"] - test["is_goal"]) ** 2).mean()
    assert brier_score < ((train["is_goal"].mean() - test["is_goal"]) ** 2).mean()


@pytest.mark.parametrize(
    ("tags", "chance"), [(None, 0.0), (["Own goal", *GOAL], 0.0), (GOAL, 1.0)]
)
def test_single_class_shots_get_probability_zero_or_one(spark, tags, chance):
    positions = [
        *({"x": x, "y": 50} for x in range(81, 101)),
        {"x": 101, "y": 1},
        {"x": 1},
        None,
    ]
    events = create_df(
        spark,
        "match_events",
        [event("A", "Shot", tags, start_position=p) for p in positions],
    )
    assert (
        collect_rows(shots.score_shots(events), "goal_probability") == [(chance,)] * 20
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("complete_row_experiments", 8),
        ("forest_month_predictions", 0),
        ("linear_month_predictions", 0),
        ("forest_feature_importance", 14),
        ("forest_tuning", 4),
        ("day_holdout_comparison", 2),
        ("classifier_comparison", 3),
        ("power_usage_clusters", 0),
        ("shot_goal_model", 0),
    ],
)
def test_model_queries_handle_empty_input(spark, empty_dir, name, rows):
    assert len(QUERIES[name](spark, empty_dir).collect()) == rows


def test_training_tolerates_infinite_values_and_out_of_range_timestamps(spark):
    rows = [reading(0)] * 20 + [reading(0, humidity=INFINITY), reading(2**62)]
    examples = get_labelled_readings(create_df(spark, "sensor_minutes", rows))
    forest = models.fit_forest(examples, WEATHER_COLUMNS, MONTH, trees=2)
    assert collect_rows(models.predict(forest, examples), "prediction") == [(1.0,)] * 22


def test_train_and_save_model_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="to learn from"):
        jobs.train_and_save_model(
            create_df(spark, "sensor_minutes", []),
            WEATHER_COLUMNS,
            MONTH,
            str(tmp_path),
        )
