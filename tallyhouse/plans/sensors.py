"""Queries that preprocess and profile the sensor time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tallyhouse.functions.calendar import date_of
from tallyhouse.functions.numeric import nan_to_null
from tallyhouse.jobs import sensors as jobs
from tallyhouse.learning.splits import with_split
from tallyhouse.operators import readings, sensor_cleaning, sensor_stats
from tallyhouse.operators.readings import (
    MEASUREMENT_COLUMNS,
    READING_KEYS,
    WEATHER_COLUMNS,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_scratch_path

BUILDING_ZONE = "Europe/Helsinki"


def sensor_clean_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete readings with UTC month and hour labels, the shared input for all models."""
    return readings.get_labelled_readings(_read_sensor_readings(spark, data_dir))


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, timestamped weather readings, even if other measurements are missing."""
    return (
        _read_sensor_readings(spark, data_dir)
        .filter(readings.is_usable(WEATHER_COLUMNS))
        .select(*READING_KEYS, *WEATHER_COLUMNS)
    )


def case_row_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra rows each feature set retains by filtering only on its own missing values."""
    return readings.compute_row_retention(_read_sensor_readings(spark, data_dir))


def calendar_labels_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its month and hour in UTC."""
    return readings.with_labels(
        _read_sensor_readings(spark, data_dir).select(*READING_KEYS)
    )


def calendar_labels_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its date, month and hour in the building's time zone."""
    local_date = date_of(col("unix_time"), BUILDING_ZONE).alias("local_date")
    dated_readings = _read_sensor_readings(spark, data_dir).select(
        *READING_KEYS, local_date
    )
    return readings.with_labels(dated_readings, BUILDING_ZONE)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled examples for each feature set, with the features as an ordered array."""
    return readings.build_feature_examples(_read_sensor_readings(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete readings to a reproducible random 80/20 train/test split."""
    complete_readings = _read_sensor_readings(spark, data_dir).filter(
        readings.is_usable()
    )
    return with_split(complete_readings.select(*READING_KEYS), READING_KEYS)


def measurement_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each measurement across all sites and timestamps."""
    means = (avg(nan_to_null(name)).alias(name) for name in MEASUREMENT_COLUMNS)
    return _read_sensor_readings(spark, data_dir).agg(*means)


def month_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per measurement by month and hour, the models' target labels."""
    return sensor_stats.month_hour_profile(_read_sensor_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measurement's monthly median and quantile range, which are robust to spikes."""
    return sensor_stats.compute_monthly_quantiles(
        _read_sensor_readings(spark, data_dir)
    )


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive minutes in which a site has no complete reading."""
    return sensor_stats.find_coverage_gaps(_read_sensor_readings(spark, data_dir))


def daily_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy consumption, solar production and net electricity cost per site and day."""
    return sensor_stats.compute_daily_energy(_read_sensor_readings(spark, data_dir))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurements to guide feature selection."""
    return sensor_stats.compute_correlations(_read_sensor_readings(spark, data_dir))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid readings for training, and return all spikes and out-of-range values."""
    validated = jobs.validate_readings(
        _read_sensor_readings(spark, data_dir), new_scratch_path(spark, "readings")
    )
    return sensor_cleaning.explode_outlier_flags(validated.quarantined)


def sensor_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per site and minute, averaging duplicates and interpolating short gaps."""
    return jobs.store_repaired(
        _read_sensor_readings(spark, data_dir),
        new_scratch_path(spark, "repaired-series"),
    )


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_minutes")
