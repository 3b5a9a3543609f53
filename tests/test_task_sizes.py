"""Tests that rows per task stay bounded for large inputs and large Parquet row groups."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.jobs import event_log
from tallyhouse.jobs.imports import import_exports
from tallyhouse.plans.event_log import stored_log_report_job
from tallyhouse.sources import folders
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import read_event_log
from tallyhouse.streaming.scores import ScoreStore
from tests.rows import (
    GOAL,
    collect_sorted_rows,
    append_parquet_file,
    event,
    create_df,
    make_message,
)

NUM_EVENTS = 2_000


@pytest.fixture
def configure(spark, request):
    def set_conf(key: str, value: str) -> None:
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


def max_rows_per_task(output_dir: Path) -> int:
    """Return the maximum rows written by one task. File names identify the task and write job."""
    row_counts = Counter()
    for file in output_dir.rglob("part-*.parquet"):
        row_counts[file.name] += pq.read_metadata(file).num_rows
    return max(row_counts.values())


def test_table_write_uses_small_tasks_even_with_low_parallelism(
    spark, tmp_path, configure
):
    spark.range(0, 3_000_000, 1, 4).select(xxhash64("id").alias("id")).write.parquet(
        f"{tmp_path}/input"
    )
    configure("spark.sql.files.minPartitionNum", "1")
    table = StoredTable(spark, f"{tmp_path}/table", key=["id"])
    table.write(spark.read.parquet(f"{tmp_path}/input"))
    assert max_rows_per_task(tmp_path / "table") <= 1_500_000
    assert table.read().count() == 3_000_000


def test_small_files_are_combined_into_one_task(spark, tmp_path, configure):
    spark.range(0, 20, 1, 20).write.parquet(f"{tmp_path}/input")
    configure("spark.sql.files.minPartitionNum", "1")
    StoredTable(spark, f"{tmp_path}/table").write(
        spark.read.parquet(f"{tmp_path}/input")
    )
    assert max_rows_per_task(tmp_path / "table") == 20


@pytest.fixture
def crowded_log(tmp_path, monkeypatch, configure) -> str:
    """Write an event log of home goals as one row group that is too large for one task to sort."""
    monkeypatch.setattr(folders, "TASK_ROWS", NUM_EVENTS // 20)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    goals = (
        event("A", "Shot", GOAL, event_id=event_id) for event_id in range(NUM_EVENTS)
    )
    return append_parquet_file(tmp_path, "match_events", goals)


def test_initial_merge_repartitions_large_row_group(spark, tmp_path, crowded_log):
    feed_df = create_df(
        spark,
        "event_feed",
        [make_message(1, event(event_id=7)), make_message(2, event())],
    )
    merged_table = event_log.merge_feed(
        read_event_log(spark, crowded_log), feed_df, f"{tmp_path}/merged"
    )
    assert max_rows_per_task(tmp_path / "merged") < NUM_EVENTS / 2
    action_counts_df = merged_table.read().groupBy("action").count()
    assert collect_sorted_rows(action_counts_df) == [
        ("inserted", 1),
        ("kept", NUM_EVENTS - 1),
        ("updated", 1),
    ]


def test_load_repartitions_large_single_league_row_group(spark, tmp_path, crowded_log):
    events_df = read_event_log(spark, crowded_log)
    event_log.store_by_league(events_df, f"{tmp_path}/log")
    assert max_rows_per_task(tmp_path / "log") < NUM_EVENTS / 2
    assert collect_sorted_rows(
        read_event_log(spark, f"{tmp_path}/log")
    ) == collect_sorted_rows(events_df)


def test_validation_repartitions_large_row_group(spark, tmp_path, crowded_log):
    kinds_df = create_df(
        spark, "event_kinds", [{"event_type": "Shot", "sub_event": "Short pass"}]
    )
    tags_df = create_df(spark, "tag_names", [{"tag_name": tag} for tag in GOAL])
    append_parquet_file(tmp_path, "match_events", [event("A", "Dive")])
    events_df = read_event_log(spark, crowded_log)
    validated = event_log.validate_events(
        events_df, kinds_df, tags_df, f"{tmp_path}/validated"
    )
    assert max_rows_per_task(tmp_path / "validated") < NUM_EVENTS / 2
    assert (validated.accepted.count(), validated.quarantined.count()) == (
        NUM_EVENTS,
        1,
    )


def test_import_repartitions_large_row_group(spark, tmp_path, crowded_log):
    sensors_path = append_parquet_file(tmp_path, "sensor_minutes", [{"site_id": 1}])
    summary_df = import_exports(
        spark, crowded_log, sensors_path, f"{tmp_path}/imported"
    )
    assert max_rows_per_task(tmp_path / "imported") < NUM_EVENTS / 2
    assert set(collect_sorted_rows(summary_df, "row_count")) == {(1,), (NUM_EVENTS,)}


def test_reports_count_all_goals_in_repartitioned_log(spark, tmp_path, crowded_log):
    append_parquet_file(tmp_path, "event_feed", [make_message(1, event(event_id=7))])
    standings_df = stored_log_report_job(spark, str(tmp_path), f"{tmp_path}/archive")
    assert max_rows_per_task(tmp_path / "archive") < NUM_EVENTS / 2
    goals = collect_sorted_rows(standings_df.filter("team = 'A'"), "stage", "gf")
    assert goals == [(0, NUM_EVENTS), (1, NUM_EVENTS - 1), (2, NUM_EVENTS - 1)]


def test_score_store_repartitions_large_row_group_in_history(
    spark, tmp_path, crowded_log
):
    score_store = ScoreStore(
        spark, f"{tmp_path}/book", read_event_log(spark, crowded_log)
    )
    score_store.apply(
        create_df(spark, "event_feed", [make_message(1, event(event_id=7))]), 1
    )
    assert max_rows_per_task(tmp_path / "book") < NUM_EVENTS / 2
    assert collect_sorted_rows(
        score_store.results(), "home_team_goals", "away_team_goals"
    ) == [(NUM_EVENTS - 1, 0)]
