"""Test custom experiment cases and the reproducibility of seeded models."""

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.functions.cyclic import HOUR, MONTH
from tallyhouse.learning import models
from tallyhouse.learning.experiments import ExperimentCase, run_cases
from tallyhouse.plans import models as queries
from tallyhouse.sources.tables import read_table, table_path
from tests.comparing import assert_same_rows
from tests.rows import create_df, collect_rows, reading


def test_predictions_are_independent_of_file_layout(spark, small_dir, tmp_path):
    repartitioned_df = read_table(spark, small_dir, "sensor_minutes").repartition(5)
    repartitioned_df.write.parquet(table_path(str(tmp_path), "sensor_minutes"))
    expected, actual = (
        queries.forest_month_predictions(spark, path)
        for path in (small_dir, str(tmp_path))
    )
    assert_same_rows(collect_rows(expected), collect_rows(actual))


def test_case_metrics_match_across_standalone_batch_and_query_runs(spark, small_dir):
    readings = read_table(spark, small_dir, "sensor_minutes")
    case = ExperimentCase("forest", HOUR, "power")
    standalone = run_cases(readings, [case]).first()
    other_cases = [
        ExperimentCase("forest", MONTH, "all", trees=2),
        ExperimentCase("linear", MONTH, "weather"),
    ]
    assert_same_rows(
        [tuple(run_cases(readings, [case, *other_cases]).first())], [tuple(standalone)]
    )

    predictions = queries.forest_hour_predictions(spark, small_dir).toPandas()
    train, test = (
        predictions[predictions["split"] == split] for split in ("train", "test")
    )
    assert standalone.exact_pct == pytest.approx(
        100 * test.eval("prediction == hour").mean()
    )
    baseline_correct = test["hour"] == train["hour"].mode()[0]
    assert standalone.baseline_pct == pytest.approx(100 * baseline_correct.mean())


def test_skewed_duplicate_readings_are_spread_across_partitions(spark):
    skewed_df = (
        create_df(spark, "sensor_minutes", [reading(0)])
        .join(spark.range(200_001))
        .drop("id")
    )
    with models.cached_examples(skewed_df, partitions=3) as examples:
        sizes = [
            n for _, n in collect_rows(examples.groupBy(spark_partition_id()).count())
        ]
    assert len(sizes) == 3 and sum(sizes) == 200_001


def test_all_grid_cases_use_only_complete_rows(spark, small_dir):
    readings = pd.read_parquet(table_path(small_dir, "sensor_minutes"))
    grid = queries.complete_row_experiments(spark, small_dir)
    assert collect_rows(grid, "usable_rows") == [(len(readings.dropna()),)] * 8
    assert len(readings.dropna()) < len(
        readings.dropna(subset=["unix_time", "humidity"])
    )


def test_custom_cases_use_configured_model_and_beat_baseline(spark, sample_dir):
    readings = pd.read_parquet(table_path(sample_dir, "sensor_minutes"))
    rows = queries.custom_experiment_job(spark, sample_dir).collect()
    assert [row[:5] for row in rows] == [
        (1, "logistic", "month", None, None),
        (2, "forest", "hour", 10, 10),
        (3, "forest", "weekday", 30, 8),
    ]
    for row, case, min_lift in zip(rows, queries.EXAMPLE_CASES, (2, 2, 1)):
        assert row.usable_rows == len(
            readings.dropna(subset=["unix_time", *case.feature_set])
        )
        assert 0.15 < row.test_rows / row.usable_rows < 0.25
        assert row.exact_pct > min_lift * row.baseline_pct


@pytest.mark.parametrize(
    "wrong",
    [
        {"model": "oak"},
        {"label": "oak"},
        {"feature_set": "oak"},
        {"feature_set": ["oak"]},
    ],
)
def test_invalid_case_config_raises_before_training(spark, monkeypatch, wrong):
    monkeypatch.delattr(models, "cached_examples")
    valid_config = {"model": "forest", "label": "hour", "feature_set": "power"}
    with pytest.raises(ValueError, match="'oak'"):
        cases = [
            ExperimentCase.from_json(config)
            for config in (valid_config, valid_config | wrong)
        ]
        run_cases(create_df(spark, "sensor_minutes", []), cases)
