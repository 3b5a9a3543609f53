"""Sensor time series statistics: profiles, gaps, energy costs and correlations."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    sequence,
    spark_partition_id,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.calendar import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    UTC,
    date_of,
    floor_to,
)
from tallyhouse.functions.numeric import all_present, nan_to_null
from tallyhouse.operators.readings import (
    MEASUREMENT_COLUMNS,
    POWER_COLUMNS,
    is_usable,
    with_labels,
)
from tallyhouse.workspace import create_summary_df

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

_MAX_SKETCH_MERGE_TASKS = 512
_WATT_MINUTES_PER_KWH = 60_000
_KWH_PER_MWH = 1_000


def month_hour_profile(readings: DataFrame, timezone: str = UTC) -> DataFrame:
    """Compute each measurement's count, mean, stddev, min and max per month and hour of day."""

    def build_stats(value: Column) -> list[Column]:
        return [
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_per_measurement(
        readings, ["month", "hour"], timezone, build_stats
    )


def compute_monthly_quantiles(
    readings: DataFrame, timezone: str = UTC, sketch_size: int = 800
) -> DataFrame:
    """Estimate each measurement's monthly ``QUANTILES``, with rank error of about 3 / ``sketch_size``.

    Each input task builds KLL sketches. These are merged in two stages: first by up to
    ``_MAX_SKETCH_MERGE_TASKS`` tasks per month, then in a final merge of the partial results.
    """

    def build_sketch(value: Column) -> list[Column]:
        return [kll_sketch_agg_double(value, sketch_size).alias("sketch")]

    salted = readings.withColumn(
        "merger", spark_partition_id() % _MAX_SKETCH_MERGE_TASKS
    )
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    estimates = (
        kll_sketch_get_quantile_double(merged_sketch, lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        _aggregate_per_measurement(salted, ["month", "merger"], timezone, build_sketch)
        .groupBy("month", "measurement")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Compute means and total and complete reading counts per site and hour. Supports streaming."""
    return (
        readings.filter(isnotnull("unix_time"))
        .groupBy(
            "site_id", floor_to(col("unix_time"), SECONDS_PER_HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("readings"),
            count_if(is_usable()).alias("complete_readings"),
            *(avg(nan_to_null(name)).alias(name) for name in MEASUREMENT_COLUMNS),
        )
    )


def find_coverage_gaps(readings: DataFrame) -> DataFrame:
    """Find each site's runs of minutes with no complete reading, excluding leading and trailing gaps.

    Covered minutes are first aggregated into one bitmask per hour. This limits a site's window
    partition to 8,760 rows a year, regardless of how many readings the site sends.
    """
    time, hour, minute, coverage_mask = map(
        col, ("unix_time", "hour", "minute", "covered")
    )
    hourly_coverage = (
        readings.filter(is_usable())
        .withColumn("hour", floor_to(time, SECONDS_PER_HOUR))
        .withColumn("minute", ((time - hour) / SECONDS_PER_MINUTE).cast("int"))
        .groupBy("site_id", "hour")
        .agg(bit_or(expr("shiftleft(1L, minute)")).alias("covered"))
    )
    site_window = Window.partitionBy("site_id").orderBy("hour")
    next_in_later_hour = lead(
        hour + _lowest_set_bit_index(coverage_mask) * SECONDS_PER_MINUTE
    ).over(site_window)

    gap_start = hour + (minute + 1) * SECONDS_PER_MINUTE
    remaining_mask = expr("shiftright(covered, minute + 1)")
    next_in_same_hour = (
        gap_start + _lowest_set_bit_index(remaining_mask) * SECONDS_PER_MINUTE
    )
    next_covered_time = when(remaining_mask != 0, next_in_same_hour).otherwise(
        col("in_later_hour")
    )
    return (
        hourly_coverage.withColumn("in_later_hour", next_in_later_hour)
        .withColumn("minute", explode(sequence(lit(0), lit(59))))
        .filter((bit_get(coverage_mask, minute) == 1) & (next_covered_time > gap_start))
        .select(
            "site_id",
            gap_start.alias("gap_start"),
            (next_covered_time - SECONDS_PER_MINUTE).alias("gap_end"),
            ((next_covered_time - gap_start) / SECONDS_PER_MINUTE)
            .cast("long")
            .alias("missing_minutes"),
        )
    )


def compute_daily_energy(readings: DataFrame, timezone: str = UTC) -> DataFrame:
    """Compute consumption (kWh), solar generation (kWh) and net cost (euros) per site and day.

    Readings within the same minute are averaged first to avoid double billing.
    """
    billing_cols = (*POWER_COLUMNS, "electricity_price")
    minute_means = (
        readings.filter(is_usable(billing_cols))
        .groupBy(
            "site_id", floor_to(col("unix_time"), SECONDS_PER_MINUTE).alias("minute")
        )
        .agg(*(avg(name).alias(name) for name in billing_cols))
    )
    used_kwh = (col("power_tenants") + col("power_maintenance")) / _WATT_MINUTES_PER_KWH
    solar_kwh = col("power_solar_panels") / _WATT_MINUTES_PER_KWH
    return minute_means.groupBy(
        "site_id", date_of(col("minute"), timezone).alias("day")
    ).agg(
        count("*").alias("minutes"),
        F.sum(used_kwh).alias("used_kwh"),
        F.sum(solar_kwh).alias("solar_kwh"),
        F.sum((used_kwh - solar_kwh) * col("electricity_price") / _KWH_PER_MWH).alias(
            "net_cost"
        ),
    )


def compute_correlations(
    readings: DataFrame, measurements: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Compute pairwise Pearson correlations in one scan, using rows where both values are present.

    The correlation is null if either measurement is constant. Aggregating in long format keeps
    whole-stage codegen enabled; one column per statistic and pair would be too wide for it.
    """
    pairs = list(enumerate(combinations(sorted(measurements), 2)))
    pair_structs = [
        struct(lit(pair_id).alias("pair"), col(a).alias("a"), col(b).alias("b"))
        for pair_id, (a, b) in pairs
    ]
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # F.corr fails on a constant column in ANSI mode.
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlations = (
        readings.select(inline(array(*pair_structs)))
        .filter(all_present(["a", "b"]))
        .groupBy("pair")
        .agg(
            count("*").alias("readings"),
            when(both_vary, coefficient).alias("correlation"),
        )
    )
    pair_lookup = create_summary_df(
        readings.sparkSession,
        [
            {"pair": pair_id, "measurement_a": a, "measurement_b": b}
            for pair_id, (a, b) in pairs
        ],
        "pair int, measurement_a string, measurement_b string",
    )
    return (
        pair_lookup.join(correlations, "pair", "left")
        .fillna({"readings": 0})
        .drop("pair")
    )


def _aggregate_per_measurement(
    readings: DataFrame,
    group_cols: list[str],
    timezone: str,
    build_aggs: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate all measurements in wide format, then unpivot to one row per group and measurement."""
    summaries = [
        struct(
            lit(name).alias("measurement"),
            count(nan_to_null(name)).alias("readings"),
            *build_aggs(nan_to_null(name)),
        )
        for name in MEASUREMENT_COLUMNS
    ]
    return (
        with_labels(readings.filter(isnotnull("unix_time")), timezone)
        .groupBy(*group_cols)
        .agg(array(*summaries).alias("summaries"))
        .select(*group_cols, inline("summaries"))
        .filter(col("readings") > 0)
    )


def _lowest_set_bit_index(bitmask: Column) -> Column:
    """Return the index of the lowest set bit of a positive integer."""
    return bit_count(bitmask.bitwiseXOR(bitmask - 1)) - 1
