"""Day-ahead forecasts of each building's hourly power demand, and their error metrics.

Forecasts are seasonal means. Readings are aggregated by hour first, so a site's window partition
holds at most 8,760 rows per year regardless of how many readings the site sends.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ifnull, isnotnull, lit

from tallyhouse.functions.calendar import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to,
    hour_of,
    local_weekday,
)
from tallyhouse.functions.numeric import all_finite

_DEMAND_COLUMNS = ("power_tenants", "power_maintenance")
_SATURDAY = 5


def demand_forecasts(
    readings: DataFrame, since: int, lookback_days: int = 28
) -> DataFrame:
    """Return ``actual_w``, ``forecast_w`` and ``baseline_w`` per site and hour from ``since`` on.

    Both estimates use only earlier UTC days, and are null if there are none. The baseline is the
    mean of all those hours. The forecast refines it in two steps: first with the same hour on all
    earlier days, then with that hour on days of the same type (weekday or weekend) within
    ``lookback_days``. Each step counts the previous estimate as one extra observation, which
    smooths the forecast when history is sparse.
    """
    hour = col("hour_start")
    hourly_df = (
        readings.filter(isnotnull("unix_time") & all_finite(_DEMAND_COLUMNS))
        .groupBy(
            "site_id", floor_to(col("unix_time"), SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(avg(sum(map(col, _DEMAND_COLUMNS))).alias("actual_w"))
    )

    def history_window(
        partition_keys: list[Column], range_start: int = Window.unboundedPreceding
    ) -> WindowSpec:
        by_day = Window.partitionBy("site_id", *partition_keys).orderBy(
            floor_to(hour, SECONDS_PER_DAY)
        )
        return by_day.rangeBetween(range_start, -1)

    def smoothed_mean(prior_column: str, window: WindowSpec) -> Column:
        total = ifnull(F.sum("actual_w").over(window), lit(0.0))
        return (total + col(prior_column)) / (count("*").over(window) + 1)

    day_type_window = history_window(
        [hour_of(hour), local_weekday(hour) >= _SATURDAY],
        -lookback_days * SECONDS_PER_DAY,
    )
    return (
        hourly_df.withColumn("baseline_w", avg("actual_w").over(history_window([])))
        .withColumn(
            "forecast_w", smoothed_mean("baseline_w", history_window([hour_of(hour)]))
        )
        .withColumn("forecast_w", smoothed_mean("forecast_w", day_type_window))
        .filter(hour >= since)
        .select("site_id", "hour_start", "actual_w", "forecast_w", "baseline_w")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the forecast count and the forecast and baseline mean absolute errors per site."""
    errors = (
        avg(F.abs(col(f"{prefix}_w") - col("actual_w"))).alias(f"{prefix}_mae_w")
        for prefix in ("forecast", "baseline")
    )
    return forecasts.groupBy("site_id").agg(
        count("forecast_w").alias("forecasts"), *errors
    )
