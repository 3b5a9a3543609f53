"""Prepare sensor readings for model training: cleaning, labelling and building feature sets.

A measurement is missing if it is null or NaN. Rows are never deduplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.calendar import UTC, hour_of, month_of
from tallyhouse.functions.numeric import all_present

WEATHER_COLUMNS = ("temperature", "humidity", "wind_speed")
POWER_COLUMNS = ("power_tenants", "power_maintenance", "power_solar_panels")
MEASUREMENT_COLUMNS = (*WEATHER_COLUMNS, *POWER_COLUMNS, "electricity_price")

FEATURE_SETS = {
    "weather": WEATHER_COLUMNS,
    "power": POWER_COLUMNS,
    "all": MEASUREMENT_COLUMNS,
    "humidity_price": ("humidity", "electricity_price"),
}

READING_KEYS = ("site_id", "unix_time")

FeatureSets = Mapping[str, Sequence[str]]


def is_usable(features: Sequence[str] = MEASUREMENT_COLUMNS) -> Column:
    """Return a predicate for readings with a timestamp and no missing ``features``."""
    return isnotnull("unix_time") & all_present(features)


def with_labels(readings: DataFrame, timezone: str = UTC) -> DataFrame:
    """Add the ``month`` and ``hour`` of each reading in the given time zone."""
    unix_time = col("unix_time")
    return readings.withColumns(
        {"month": month_of(unix_time, timezone), "hour": hour_of(unix_time, timezone)}
    )


def get_labelled_readings(
    readings: DataFrame,
    features: Sequence[str] = MEASUREMENT_COLUMNS,
    timezone: str = UTC,
) -> DataFrame:
    """Filter to readings usable for training on ``features`` and add their labels."""
    return with_labels(readings.filter(is_usable(features)), timezone)


def build_feature_examples(
    readings: DataFrame, feature_sets: FeatureSets = FEATURE_SETS, timezone: str = UTC
) -> DataFrame:
    """Build one labelled example per reading and fully populated feature set, in a single scan."""
    feature_structs = [
        struct(
            lit(name).alias("feature_set"),
            when(all_present(features), array(*features)).alias("features"),
        )
        for name, features in feature_sets.items()
    ]
    return (
        with_labels(readings.filter(isnotnull("unix_time")), timezone)
        .select(*READING_KEYS, inline(array(*feature_structs)), "month", "hour")
        .filter(isnotnull("features"))
    )


def compute_row_retention(
    readings: DataFrame, feature_sets: FeatureSets = FEATURE_SETS
) -> DataFrame:
    """Count usable rows per site and feature set, and the gain over keeping only complete rows."""
    site_counts = readings.groupBy("site_id").agg(
        count("*").alias("input_rows"),
        count_if(is_usable()).alias("complete_rows"),
        *(
            count_if(is_usable(features)).alias(name)
            for name, features in feature_sets.items()
        ),
    )
    feature_set_counts = site_counts.unpivot(
        ["site_id", "input_rows", "complete_rows"],
        list(feature_sets),
        "feature_set",
        "usable_rows",
    )
    additional_rows = (col("usable_rows") - col("complete_rows")).alias("rescued_rows")
    return feature_set_counts.select(
        "site_id",
        "feature_set",
        "input_rows",
        "usable_rows",
        "complete_rows",
        additional_rows,
    )
