"""Tests for spike detection, gap interpolation and forecasts, with hand-computed expected results."""

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.functions.calendar import SECONDS_PER_DAY
from tallyhouse.jobs import sensors as jobs
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.learning.forecasts import demand_forecasts
from tallyhouse.operators import sensor_cleaning
from tallyhouse.plans.models import HISTORY_END, power_demand_forecast
from tallyhouse.sources.tables import read_sensor_series, read_table
from tests.comparing import assert_same_rows
from tests.plans import get_final_plan
from tests.rows import (
    INFINITY,
    NAN,
    collect_sorted_rows,
    create_df,
    collect_rows,
    reading,
)

MIDNIGHT = 5 * SECONDS_PER_DAY


def test_spike_is_detected_across_midnight_and_excluded_from_training(spark, tmp_path):
    valid_rows = [*[reading(MIDNIGHT - 300)] * 2, *[reading(0, humidity=NAN)] * 20]
    isolated_row = reading(MIDNIGHT + 301, temperature=50.0)
    spike_row = reading(MIDNIGHT, temperature=50.0, electricity_price=900.0)
    out_of_range_rows = [reading(None, humidity=101.0, wind_speed=INFINITY)] * 2
    readings_df = create_df(
        spark,
        "sensor_minutes",
        [*valid_rows, isolated_row, spike_row, *out_of_range_rows],
    )
    validated = jobs.validate_readings(readings_df, str(tmp_path))
    assert collect_sorted_rows(
        sensor_cleaning.explode_outlier_flags(validated.quarantined)
    ) == [
        *[(1, None, "humidity", 101.0, "impossible", None)] * 2,
        *[(1, None, "wind_speed", INFINITY, "impossible", None)] * 2,
        (1, MIDNIGHT, "temperature", 50.0, "spike", 1.0),
    ]
    expected = collect_rows(
        create_df(spark, "sensor_minutes", [*valid_rows, isolated_row])
    )
    assert_same_rows(collect_rows(read_sensor_series(spark, str(tmp_path))), expected)


def test_interpolates_only_gaps_up_to_fifteen_minutes_even_across_midnight(spark):
    values = [(-1, -2.0), (-0.5, 2.0), (3, NAN), (15, 16.0), (32, 0.0)]
    rows = [
        reading(MIDNIGHT + int(60 * minute), temperature=value)
        for minute, value in values
    ]
    repaired_df = sensor_cleaning.repaired_series(
        create_df(spark, "sensor_minutes", rows)
    )
    minutes_df = repaired_df.withColumn("minute", (col("minute_start") - MIDNIGHT) / 60)
    interpolated = [(n, 1, 4.0, 1) if n == 3 else (n, 0, n + 1.0, 7) for n in range(15)]
    expected = [(-1, 2, 0.0, 0), *interpolated, (15, 1, 16.0, 0), (32, 1, 0.0, 0)]
    assert (
        collect_sorted_rows(
            minutes_df, "minute", "readings", "temperature", "filled_values"
        )
        == expected
    )


def test_repair_sorts_series_only_once(spark):
    readings_df = create_df(spark, "sensor_minutes", [reading(0), reading(180)])
    assert (
        get_final_plan(sensor_cleaning.repaired_series(readings_df)).count("Sort [")
        == 1
    )


def test_forecasts_and_errors_match_hand_computed_values(spark, tmp_path):
    demands = {0: 9.0, 60: 9.0, 3600: 49.0, SECONDS_PER_DAY: 19.0}
    rows = [reading(time, power_tenants=watts) for time, watts in demands.items()]
    readings_df = create_df(
        spark, "sensor_minutes", [*rows, reading(SECONDS_PER_DAY, site_id=2)]
    )
    output = ReportFolder(spark, str(tmp_path))
    jobs.write_forecasts(readings_df, SECONDS_PER_DAY, output)
    forecasts = collect_sorted_rows(output.read(jobs.FORECASTS).drop("hour_start"))
    assert forecasts == [
        (1, 20.0, (10 + (10 + 30) / 2) / 2, 30.0),
        (2, 2.0, None, None),
    ]
    assert collect_sorted_rows(output.read(jobs.FORECAST_ERRORS)) == [
        (1, 1, 5.0, 10.0),
        (2, 0, None, None),
    ]


def test_forecast_does_not_leak_same_day_or_future_data(spark, small_dir):
    readings_df = read_table(spark, small_dir, "sensor_minutes")
    day_start = HISTORY_END + 9 * SECONDS_PER_DAY
    factor = when(col("unix_time") >= day_start, 9).otherwise(1)
    perturbed_df = readings_df.withColumn(
        "power_tenants", col("power_tenants") * factor
    )
    before_day_end = col("hour_start") < day_start + SECONDS_PER_DAY
    results = (
        demand_forecasts(df, HISTORY_END).where(before_day_end)
        for df in (readings_df, perturbed_df)
    )
    assert_same_rows(
        *(collect_rows(result_df.drop("actual_w")) for result_df in results)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_mae_is_at_least_25_percent_below_baseline(spark, data_root, scale):
    forecasts_pdf = power_demand_forecast(spark, str(data_root / scale)).toPandas()
    mae = (
        forecasts_pdf[["forecast_w", "baseline_w"]]
        .sub(forecasts_pdf["actual_w"], axis=0)
        .abs()
        .mean()
    )
    assert mae["forecast_w"] <= 0.75 * mae["baseline_w"]
