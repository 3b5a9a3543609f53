"""Jobs that clean sensor time series, train models and score readings with saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size

from tallyhouse.functions.calendar import UTC
from tallyhouse.functions.cyclic import Cycle
from tallyhouse.functions.numeric import all_present
from tallyhouse.jobs.loading import ValidationResult, validate_and_write
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.learning import forecasts, models
from tallyhouse.learning.experiments import (
    ExperimentCase,
    run_cases,
    compute_standard_metrics,
)
from tallyhouse.operators import sensor_cleaning
from tallyhouse.operators.readings import (
    READING_KEYS,
    get_labelled_readings,
    with_labels,
)
from tallyhouse.sources.store import StoredTable

SENSOR_REPORT = "sensor_experiment_job"
CUSTOM_EXPERIMENTS = "own_experiments"
FORECASTS = "demand_forecasts"
FORECAST_ERRORS = "forecast_errors"


def write_experiment_report(
    readings: DataFrame,
    output: ReportFolder,
    zone: str = UTC,
    complete_rows_only: bool = False,
) -> None:
    """Train and evaluate the standard cases, and write their metrics to ``SENSOR_REPORT``."""
    output.write(
        SENSOR_REPORT, compute_standard_metrics(readings, zone, complete_rows_only)
    )


def write_custom_experiments(
    readings: DataFrame,
    cases: Sequence[ExperimentCase],
    output: ReportFolder,
    zone: str = UTC,
) -> None:
    """Train and evaluate the given cases, and write their metrics to ``CUSTOM_EXPERIMENTS``."""
    output.write(CUSTOM_EXPERIMENTS, run_cases(readings, cases, zone=zone))


def write_forecasts(readings: DataFrame, since: int, output: ReportFolder) -> None:
    """Backtest day-ahead demand forecasts, and write ``FORECASTS`` and ``FORECAST_ERRORS``.

    ``since`` is the start of the backtest in epoch seconds.
    """
    output.write(FORECASTS, forecasts.demand_forecasts(readings, since))
    output.write(FORECAST_ERRORS, forecasts.forecast_errors(output.read(FORECASTS)))


def validate_readings(readings: DataFrame, path: str) -> ValidationResult:
    """Split readings into valid rows for training and quarantined rows with outlier ``flags``."""
    flagged_df = sensor_cleaning.with_outlier_flags(readings)
    result = validate_and_write(flagged_df, array_size("flags") == 0, path)
    return ValidationResult(result.accepted.drop("flags"), result.quarantined)


def store_repaired(readings: DataFrame, path: str) -> DataFrame:
    """Write one row per site and minute, with short gaps filled, and return the stored table."""
    table = StoredTable(readings.sparkSession, path)
    table.write(sensor_cleaning.repaired_series(readings))
    return table.read()


def train_and_save_model(
    readings: DataFrame,
    features: Sequence[str],
    cycle: Cycle,
    model_path: str,
    zone: str = UTC,
) -> None:
    """Train a random forest on all usable readings and save it for later scoring."""
    with models.cached_examples(
        get_labelled_readings(readings, features, zone)
    ) as examples:
        forest = models.fit_forest(examples, features, cycle)
    if forest is None:
        raise ValueError(
            f"No reading has a time and all of {', '.join(features)} to learn from."
        )
    models.save_model(readings.sparkSession, forest, model_path)


def score_with_saved_model(
    readings: DataFrame, model_path: str, zone: str = UTC
) -> DataFrame:
    """Return each reading's true label and the saved model's prediction. Supports streaming.

    Readings missing any of the model's features are kept, with ``scored`` set to false.
    """
    model = models.load_model(readings.sparkSession, model_path)
    cycle = models.get_label_cycle(model)
    is_scored = all_present(models.get_feature_columns(model)).alias("scored")
    predictions = models.classify(model, with_labels(readings, zone), cycle)
    return predictions.select(
        *READING_KEYS, cycle.name, is_scored, "prediction", "top_probability"
    )


def write_predictions(
    readings: DataFrame, model_path: str, target: StoredTable, zone: str = UTC
) -> None:
    """Write the output of ``score_with_saved_model`` to ``target`` without retraining."""
    target.write(score_with_saved_model(readings, model_path, zone))
