"""Streaming aggregations over sales files, sensor readings and logged predictions.

Each job applies the batch operator to a stream, so batch and streaming results always match.
Spark partially aggregates before the shuffle, and the state is no larger than the stored result.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import SECONDS_PER_DAY
from tallyhouse.operators import metrics, sales, sensor_stats
from tallyhouse.sources.store import range_bucket_expr
from tallyhouse.streaming.runner import StreamingTable, start_aggregate_stream


def publisher_totals(
    records: DataFrame,
    folder: str,
    every: str | None = None,
    years: sales.YearRange = sales.REPORT_YEARS,
    region: str = "na",
) -> StreamingTable:
    """Maintain each publisher's release count, missing-value count and total sales for a region."""
    totals = sales.aggregate_publisher_sales(records, years, region)
    return start_aggregate_stream(totals, ["publisher"], folder, every)


def hourly_means(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Maintain hourly mean measurements for each site."""
    means = sensor_stats.hourly_means(readings)
    week_bucket = range_bucket_expr("hour_start", 7 * SECONDS_PER_DAY)
    return start_aggregate_stream(
        means, ["site_id", "hour_start"], folder, every, week_bucket
    )


def model_monitor(
    score_log: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Maintain daily cyclic accuracy for each deployed model."""
    hit_rates = metrics.compute_daily_hit_rates(score_log)
    return start_aggregate_stream(
        hit_rates, ["day", *metrics.MODEL_KEYS], folder, every
    )
