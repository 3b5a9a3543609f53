"""Tests for sensor statistics, checked against hand-computed values and NumPy."""

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning.site_regression import fit_per_site
from tallyhouse.operators import sensor_stats
from tallyhouse.operators.readings import MEASUREMENT_COLUMNS, WEATHER_COLUMNS
from tallyhouse.plans.models import site_linear_models
from tallyhouse.plans.sensors import approx_sensor_quantiles, calendar_labels_local
from tallyhouse.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.plans import get_final_plan
from tests.rows import (
    NAN,
    collect_sorted_rows,
    append_parquet_file,
    create_df,
    collect_rows,
    reading,
)


def read_sensor_minutes(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "sensor_minutes"))


def test_gaps_are_found_within_and_across_hours(spark):
    timestamps = [-61, 0, 59, 60, 3_540, 3_600, 3_720, 90_000]
    rows = [
        *map(reading, timestamps),
        reading(120, humidity=NAN),
        reading(0, site_id=2),
    ]
    assert collect_sorted_rows(
        sensor_stats.find_coverage_gaps(create_df(spark, "sensor_minutes", rows))
    ) == [
        (1, -60, -60, 1),
        (1, 120, 3_480, 57),
        (1, 3_660, 3_660, 1),
        (1, 3_780, 89_940, 1_437),
    ]


def test_minute_with_multiple_readings_is_billed_once(spark):
    common_fields = {
        "power_maintenance": 0.0,
        "power_solar_panels": 60_000.0,
        "electricity_price": 500.0,
    }
    rows = [
        reading(0, power_tenants=120_000.0, **common_fields),
        reading(30, power_tenants=240_000.0, **common_fields),
    ]
    daily_df = sensor_stats.compute_daily_energy(
        create_df(spark, "sensor_minutes", rows)
    )
    assert collect_rows(daily_df, "minutes", "used_kwh", "solar_kwh", "net_cost") == [
        (1, 3.0, 1.0, 1.0)
    ]


def test_correlations_are_numerically_stable_with_large_offsets(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    b = a + rng.normal(size=200)
    rows = [
        reading(
            0, temperature=1e8 + x, humidity=-1e8 + y, wind_speed=[1.0, None][n % 2]
        )
        for n, (x, y) in enumerate(zip(a, b))
    ]
    result_df = sensor_stats.compute_correlations(
        create_df(spark, "sensor_minutes", rows).repartition(3), WEATHER_COLUMNS
    )
    assert collect_sorted_rows(result_df) == [
        (
            "humidity",
            "temperature",
            200,
            pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-6),
        ),
        ("humidity", "wind_speed", 100, None),
        ("temperature", "wind_speed", 100, None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    readings_pdf = read_sensor_minutes(data_dir)
    readings_pdf["month"] = pd.to_datetime(readings_pdf["unix_time"], unit="s").dt.month
    non_null_pdf = readings_pdf.melt("month", list(MEASUREMENT_COLUMNS)).dropna()
    groups = non_null_pdf.groupby(["month", "variable"])["value"]
    estimates = approx_sensor_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group((row.month, row.measurement)).to_numpy()
        assert row.readings == len(values)
        for name, quantile in sensor_stats.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.01) * len(values) - 1


def least_squares(features: np.ndarray, target: np.ndarray) -> tuple:
    design_matrix = np.column_stack([np.ones(len(target)), features])
    coeffs, _, rank, _ = np.linalg.lstsq(design_matrix, target)
    return (
        (*coeffs, np.sqrt(np.mean((design_matrix @ coeffs - target) ** 2)))
        if rank == 4
        else (None,) * 5
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_site_models_match_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sites = read_sensor_minutes(data_dir).groupby("site_id")
    for row, (site_id, site_pdf) in zip(
        collect_sorted_rows(site_linear_models(spark, data_dir)), sites, strict=True
    ):
        complete_rows = (
            site_pdf[[*WEATHER_COLUMNS, "power_maintenance"]].dropna().to_numpy()
        )
        expected_fit = least_squares(complete_rows[:, :3], complete_rows[:, 3])
        assert_same_rows([row], [(site_id, len(complete_rows), *expected_fit)])


def test_site_model_requires_full_rank_design_matrix(spark):
    points = np.random.default_rng(2).uniform(0, 30, (20, 3)).round(2).tolist()
    weather_by_site = {
        1: points[:4],
        2: points[:3] * 5,
        3: [(t, 0.1, w) for t, _, w in points],
        4: [(t, h, 0.3 * t - h) for t, h, _ in points],
        5: [(t, h, NAN) for t, h, _ in points],
    }
    rows = [
        reading(None, site_id, temperature=t, humidity=h, wind_speed=w)
        | {"power_maintenance": 7 + 2 * t - h + 3 * w}
        for site_id, values in weather_by_site.items()
        for t, h, w in values
    ]
    fitted, *unfitted = collect_sorted_rows(
        fit_per_site(create_df(spark, "sensor_minutes", rows).repartition(3))
    )
    assert fitted == pytest.approx((1, 4, 7, 2, -1, 3, 0), abs=1e-7)
    assert unfitted == [
        (site_id, n, *[None] * 5) for site_id, n in [(2, 15), (3, 20), (4, 20), (5, 0)]
    ]


def test_quantile_sketches_are_merged_in_two_stages(spark, small_dir):
    plan = get_final_plan(approx_sensor_quantiles(spark, small_dir))
    last_exchange, first_exchange = (
        line for line in plan.splitlines() if "Exchange" in line
    )
    assert "merger" in first_exchange and "merger" not in last_exchange


def test_out_of_range_timestamps_get_null_local_labels(spark, tmp_path):
    timestamps = [
        -(2**63),
        -9 * 10**12,
        1_700_000_000,
        9 * 10**12,
        1_700_000_000_000_000,
        2**63 - 1,
    ]
    append_parquet_file(tmp_path, "sensor_minutes", map(reading, timestamps))
    labels = collect_sorted_rows(
        calendar_labels_local(spark, str(tmp_path)), "unix_time", "month", "hour"
    )
    assert [month is None for _, month, _ in labels] == [
        True,
        False,
        False,
        False,
        True,
        True,
    ]
    assert labels[2] == (1_700_000_000, 11, 0)
