"""Queries and jobs that train models on the sensor time series."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.cyclic import HOUR, MONTH, WEEKDAY, Cycle, cyclic_distance
from tallyhouse.jobs import sensors as jobs
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.learning import clusters, experiments, models, site_regression, studies
from tallyhouse.learning.experiments import ExperimentCase
from tallyhouse.learning.splits import get_train_split, with_split
from tallyhouse.operators.readings import (
    MEASUREMENT_COLUMNS,
    POWER_COLUMNS,
    READING_KEYS,
    WEATHER_COLUMNS,
    get_labelled_readings,
)
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_scratch_path, create_summary_df

# Training cutoff for saved models: the end of the first twelve months of data.
HISTORY_END = int(datetime(2024, 5, 1, tzinfo=UTC).timestamp())

EXAMPLE_CASES = (
    ExperimentCase(
        "logistic",
        MONTH,
        ["temperature", "humidity", "power_solar_panels", "electricity_price"],
    ),
    ExperimentCase(
        "forest",
        HOUR,
        ["power_tenants", "power_solar_panels", "electricity_price"],
        10,
        10,
    ),
    ExperimentCase("forest", WEEKDAY, POWER_COLUMNS, trees=30, depth=8),
)


def sensor_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate seven random forests and a linear regression, and store their metrics."""
    output = ReportFolder(spark, new_scratch_path(spark, "sensor-reports"))
    jobs.write_experiment_report(_read_sensor_readings(spark, data_dir), output)
    return output.read(jobs.SENSOR_REPORT).orderBy("case_id")


def complete_row_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight standard experiments on complete readings only, so all use the same rows."""
    return experiments.compute_standard_metrics(
        _read_sensor_readings(spark, data_dir), complete_rows_only=True
    )


def custom_experiment_job(
    spark: SparkSession, data_dir: str, cases: Sequence[ExperimentCase] = EXAMPLE_CASES
) -> DataFrame:
    """Run custom experiments, each with its own features, label, classifier and hyperparameters."""
    output = ReportFolder(spark, new_scratch_path(spark, "own-experiments"))
    jobs.write_custom_experiments(_read_sensor_readings(spark, data_dir), cases, output)
    return (
        output.read(jobs.CUSTOM_EXPERIMENTS)
        .drop("feature_set", "rmse")
        .orderBy("case_id")
    )


def power_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's actual hourly demand and day-ahead forecast for the last month."""
    output = ReportFolder(spark, new_scratch_path(spark, "forecasts"))
    jobs.write_forecasts(_read_sensor_readings(spark, data_dir), HISTORY_END, output)
    return output.read(jobs.FORECASTS)


def forest_month_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each complete reading's month from all seven measurements with a random forest."""
    predictions = _train_and_predict_forest(
        _read_sensor_readings(spark, data_dir), MEASUREMENT_COLUMNS, MONTH
    )
    return predictions.select(
        *READING_KEYS,
        "month",
        "split",
        "prediction",
        "top_probability",
        "true_probability"
    )


def forest_hour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each usable reading's hour from the three power features with a random forest."""
    predictions = _train_and_predict_forest(
        _read_sensor_readings(spark, data_dir), POWER_COLUMNS, HOUR
    )
    distance = cyclic_distance(col("hour"), col("prediction"), HOUR.period).alias(
        "distance"
    )
    return predictions.select(
        *READING_KEYS, "hour", "split", "prediction", "true_probability", distance
    )


def weather_month_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each usable reading's month from the weather features with a random forest."""
    predictions = _train_and_predict_forest(
        _read_sensor_readings(spark, data_dir), WEATHER_COLUMNS, MONTH
    )
    return predictions.select(
        *READING_KEYS, "month", "split", "prediction", "top_probability"
    )


def weather_forest_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return depth, node count and most important feature per tree of the weather-based forest."""
    model = _train_forest(
        _build_examples(_read_sensor_readings(spark, data_dir), WEATHER_COLUMNS),
        WEATHER_COLUMNS,
        MONTH,
    )
    tree_stats = [
        {
            "tree": tree_number,
            "depth": tree.depth,
            "nodes": tree.numNodes,
            "main_feature": WEATHER_COLUMNS[tree.featureImportances.toArray().argmax()],
        }
        for tree_number, tree in enumerate(
            model.stages[-1].trees if model else [], start=1
        )
    ]
    return create_summary_df(
        spark, tree_stats, "tree int, depth int, nodes int, main_feature string"
    )


def linear_month_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each usable reading's month number from weather features with linear regression."""
    examples = _build_examples(_read_sensor_readings(spark, data_dir), WEATHER_COLUMNS)
    model = models.fit_linear(get_train_split(examples), WEATHER_COLUMNS, "month")
    rounded = F.round("prediction").alias("rounded_prediction")
    predictions = models.predict(model, examples)
    return predictions.select(
        *READING_KEYS, *WEATHER_COLUMNS, "month", "split", "prediction", rounded
    )


def linear_month_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and coefficients of the linear regression of month on weather."""
    examples = _build_examples(_read_sensor_readings(spark, data_dir), WEATHER_COLUMNS)
    model = models.fit_linear(get_train_split(examples), WEATHER_COLUMNS, "month")
    coefficients = (
        [model.stages[-1].intercept, *model.stages[-1].coefficients] if model else []
    )
    terms = [
        {"term": term, "coefficient": value}
        for term, value in zip(["intercept", *WEATHER_COLUMNS], coefficients)
    ]
    return create_summary_df(spark, terms, "term string, coefficient double")


def site_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of maintenance power on the weather features for each site."""
    return site_regression.fit_per_site(_read_sensor_readings(spark, data_dir))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an hour classifier on the first twelve months, then score later readings."""
    readings = _read_sensor_readings(spark, data_dir)
    unix_time = col("unix_time")
    model_path = new_scratch_path(spark, "hour-model")
    predictions_table = StoredTable(spark, new_scratch_path(spark, "hour-predictions"))
    jobs.train_and_save_model(
        readings.filter(unix_time < HISTORY_END), MEASUREMENT_COLUMNS, HOUR, model_path
    )
    jobs.write_predictions(
        readings.filter(unix_time >= HISTORY_END), model_path, predictions_table
    )
    return predictions_table.read()


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for the month and hour random forests."""
    return studies.compute_feature_importance(_read_sensor_readings(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four month forest sizes on the validation set; report test accuracy for the best."""
    return studies.tune_forest(_read_sensor_readings(spark, data_dir))


def day_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much splitting by row instead of by day inflates the month forest's metrics."""
    return studies.compare_split_units(_read_sensor_readings(spark, data_dir))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hour random forest with logistic regression and a majority-class baseline."""
    return studies.compare_classifiers(_read_sensor_readings(spark, data_dir))


def power_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster building readings into six operating states using the three power features."""
    return clusters.cluster_operating_states(_read_sensor_readings(spark, data_dir))


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_minutes")


def _build_examples(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    return with_split(get_labelled_readings(readings, features), READING_KEYS)


def _train_forest(
    examples: DataFrame, features: Sequence[str], cycle: Cycle
) -> models.Model:
    with models.cached_examples(get_train_split(examples)) as train:
        return models.fit_forest(train, features, cycle)


def _train_and_predict_forest(
    readings: DataFrame, features: Sequence[str], cycle: Cycle
) -> DataFrame:
    examples = _build_examples(readings, features)
    return models.classify(_train_forest(examples, features, cycle), examples, cycle)
