"""Sensor time series cleaning: outlier detection and interpolation of short gaps.

Both need only a few minutes on either side of a reading, so windows are partitioned by site and
day, with boundary rows replicated to adjacent days. No task holds a site's full history.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    ifnull,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    percentile,
    sequence,
    stddev_pop,
    struct,
    try_add,
    try_divide,
    when,
)

from tallyhouse.functions.calendar import SECONDS_PER_DAY, SECONDS_PER_MINUTE, floor_to
from tallyhouse.functions.numeric import flag, is_finite, nan_to_null
from tallyhouse.operators import copies
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.readings import (
    MEASUREMENT_COLUMNS,
    POWER_COLUMNS,
    READING_KEYS,
    WEATHER_COLUMNS,
)
from tallyhouse.workspace import materialize

# Physically possible (min, max) values, in each measurement's unit.
_VALID_RANGES = {
    "temperature": (-273.15, float("inf")),
    "humidity": (0, 100),
    **dict.fromkeys(("wind_speed", *POWER_COLUMNS), (0, float("inf"))),
    "electricity_price": (float("-inf"), float("inf")),
}
# Prices can legitimately jump, so they are excluded from spike detection.
_SPIKE_CHECK_COLUMNS = (*WEATHER_COLUMNS, *POWER_COLUMNS)


def with_outlier_flags(
    readings: DataFrame,
    radius_seconds: int = 300,
    num_stddevs: float = 2,
    min_values: int = 3,
) -> DataFrame:
    """Add ``flags``: each outlier's ``measurement``, ``value``, ``reason`` and ``local_median``.

    A value is ``impossible`` if it is not physically valid. It is a ``spike`` if it is more than
    ``num_stddevs`` site-level standard deviations from the rolling median, which requires at least
    ``min_values`` valid values within ``radius_seconds``. Missing values are never flagged.
    """
    time = col("unix_time")
    site_stddevs = readings.filter(time.isNotNull()).groupBy("site_id")
    site_stddevs = site_stddevs.agg(
        *(
            stddev_pop(_in_range_or_null(n)).alias(f"spread_{n}")
            for n in _SPIKE_CHECK_COLUMNS
        )
    )
    site_stddevs = broadcast_if_small(materialize(site_stddevs, "spreads"))
    rolling_window = _site_day_window(time).rangeBetween(
        -radius_seconds, radius_seconds
    )

    def rolling_median(name: str) -> Column:
        valid_count = F.sum(
            when(_in_range_or_null(name).isNotNull(), col(copies.COPY_COUNT_COL))
        ).over(rolling_window)
        median = percentile(
            _in_range_or_null(name), 0.5, col(copies.COPY_COUNT_COL)
        ).over(rolling_window)
        return when(valid_count >= min_values, median)

    def median_if_spike(name: str) -> Column:
        median = col(f"median_{name}")
        stddev = col(f"spread_{name}")
        return when(
            F.abs(_in_range_or_null(name) - median) > num_stddevs * stddev, median
        )

    # Collapse duplicates into counts first, so a heavily duplicated reading is one row in the window.
    deduplicated = copies.count_duplicates(readings.filter(time.isNotNull()))
    with_timestamp = (
        _replicate_to_adjacent_days(deduplicated, time, radius_seconds)
        .withColumns(
            {f"median_{name}": rolling_median(name) for name in _SPIKE_CHECK_COLUMNS}
        )
        .filter(_is_own_day(time))
        .join(site_stddevs, "site_id")
        .select(
            *readings.columns,
            copies.COPY_COUNT_COL,
            _build_outlier_flags({n: median_if_spike(n) for n in _SPIKE_CHECK_COLUMNS}),
        )
    )
    without_timestamp = readings.filter(time.isNull()).select(
        "*", _build_outlier_flags({})
    )
    return copies.explode_chunks(
        copies.split_counts_into_chunks(with_timestamp).hint("rebalance")
    ).unionByName(without_timestamp)


def explode_outlier_flags(flagged: DataFrame) -> DataFrame:
    """Return one row per flag added by ``with_outlier_flags``."""
    return flagged.select(*READING_KEYS, inline("flags"))


def repaired_series(readings: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Resample to one row per site and minute, averaging readings and filling short gaps.

    Each measurement is linearly interpolated across up to ``max_gap_minutes`` without a finite
    value. ``readings`` counts a minute's input rows, and ``filled_values`` its interpolated
    measurements. Longer gaps stay null, as do leading and trailing gaps.
    """
    minute = col("minute_start")
    max_gap_seconds = max_gap_minutes * SECONDS_PER_MINUTE
    observed = (
        readings.filter(isnotnull("unix_time"))
        .groupBy(
            "site_id",
            floor_to(col("unix_time"), SECONDS_PER_MINUTE).alias("minute_start"),
        )
        .agg(
            count("*").alias("readings"),
            *(avg(_finite_or_null(n)).alias(n) for n in MEASUREMENT_COLUMNS),
        )
    )
    minute_window = _site_day_window(minute)
    cumulative_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timestamp_cols = {
        f"{name}_at": when(isnotnull(name), minute) for name in MEASUREMENT_COLUMNS
    }
    # Finding previous and next values in one ordering, before upsampling, needs one sort of narrow rows.
    neighbour_cols = {
        "silence": lead(minute).over(minute_window) - minute - SECONDS_PER_MINUTE
    }
    for name in (*MEASUREMENT_COLUMNS, *timestamp_cols):
        neighbour_cols[f"last_{name}"] = last(name, True).over(cumulative_window)
        neighbour_cols[f"next_{name}"] = expr(f"lead({name}) IGNORE NULLS").over(
            minute_window
        )
    fill_seconds = when(col("silence") <= max_gap_seconds, col("silence")).otherwise(0)
    is_generated = col("step") > 0
    upsampled = (
        _replicate_to_adjacent_days(observed, minute, max_gap_seconds)
        .withColumns(timestamp_cols)
        .withColumns(neighbour_cols)
        .withColumn(
            "step", explode(sequence(lit(0), fill_seconds, lit(SECONDS_PER_MINUTE)))
        )
        .withColumns(
            {
                name: when(~is_generated, col(name))
                for name in ("readings", *MEASUREMENT_COLUMNS)
            }
        )
        .withColumn("minute_start", minute + col("step"))
    )

    def interpolate(name: str) -> Column:
        prev_value = col(f"last_{name}")
        next_value = col(f"next_{name}")
        prev_time = col(f"last_{name}_at")
        interval = col(f"next_{name}_at") - prev_time
        delta = (next_value - prev_value) * try_divide(minute - prev_time, interval)
        return when(
            isnull(name) & (interval <= max_gap_seconds + SECONDS_PER_MINUTE),
            prev_value + delta,
        )

    filled_count = reduce(
        add, (flag(isnotnull(f"bridge_{name}")) for name in MEASUREMENT_COLUMNS)
    )
    return (
        upsampled.withColumns(
            {f"bridge_{name}": interpolate(name) for name in MEASUREMENT_COLUMNS}
        )
        .filter(_is_own_day(minute) & (isnotnull("readings") | (filled_count > 0)))
        .select(
            "site_id",
            minute,
            ifnull("readings", lit(0)).alias("readings"),
            *(
                coalesce(name, f"bridge_{name}").alias(name)
                for name in MEASUREMENT_COLUMNS
            ),
            filled_count.alias("filled_values"),
        )
    )


def _finite_or_null(name: str) -> Column:
    return when(is_finite(col(name)), col(name))


def _in_range_or_null(name: str) -> Column:
    return when(col(name).between(*_VALID_RANGES[name]), _finite_or_null(name))


def _build_outlier_flags(spike_medians: dict[str, Column]) -> Column:
    def build_flag(name: str) -> Column:
        median = spike_medians.get(name, lit(None).cast("double"))
        is_out_of_range = (
            nan_to_null(name).isNotNull() & _in_range_or_null(name).isNull()
        )
        return struct(
            lit(name).alias("measurement"),
            col(name).alias("value"),
            when(is_out_of_range, "impossible")
            .when(median.isNotNull(), "spike")
            .alias("reason"),
            median.alias("local_median"),
        )

    candidate_flags = array(*map(build_flag, MEASUREMENT_COLUMNS))
    return F.filter(candidate_flags, lambda x: x["reason"].isNotNull()).alias("flags")


def _replicate_to_adjacent_days(
    df: DataFrame, time: Column, overlap_seconds: int
) -> DataFrame:
    """Replicate each row to every ``day`` within ``overlap_seconds`` of its timestamp."""
    first_day, last_day = (
        floor_to(ifnull(try_add(time, lit(offset)), time), SECONDS_PER_DAY)
        for offset in (-overlap_seconds, overlap_seconds)
    )
    return df.withColumn(
        "day", explode(sequence(first_day, last_day, lit(SECONDS_PER_DAY)))
    )


def _is_own_day(time: Column) -> Column:
    return floor_to(time, SECONDS_PER_DAY) == col("day")


def _site_day_window(order_by: Column) -> WindowSpec:
    return Window.partitionBy("site_id", "day").orderBy(order_by)
