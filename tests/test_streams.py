"""Tests that streaming results match batch results regardless of micro-batching and restarts."""

import os
import shutil
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs.sensors import score_with_saved_model
from tallyhouse.operators.league.feed import confirm_goals, extract_goal_signals
from tallyhouse.plans import streams, streams_sql
from tallyhouse.sources.deliveries import stream_sales_files
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import read_table, stream_table, table_path
from tallyhouse.streaming import feed, rollups, scores, scoring
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import (
    GOAL,
    collect_sorted_rows,
    append_parquet_file,
    event,
    create_df,
    collect_rows,
    make_message,
)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def in_instalments(spark, awkward_dir, tmp_path):
    """Stream a table in three parts, restarting the query between parts and replaying one batch."""

    def run(table_name: str, start_stream):
        rows = pq.read_table(table_path(awkward_dir, table_name)).to_pylist()
        for part in range(3):
            append_parquet_file(tmp_path, table_name, rows[part::3])
            if part == 2:
                delete_last_commit(tmp_path / "job")
            result_df = start_stream(
                stream_table(spark, str(tmp_path), table_name), str(tmp_path / "job")
            ).final()
        return result_df

    return run


def test_ingest_stores_each_message_exactly_once_and_unchanged(
    spark, awkward_dir, in_instalments
):
    source_rows = collect_rows(read_table(spark, awkward_dir, "event_feed"))
    deduplicated_rows = list({row[0]: row for row in source_rows}.values())
    assert_same_rows(
        collect_rows(in_instalments("event_feed", feed.ingest)), deduplicated_rows
    )


@pytest.mark.parametrize(
    ("table", "start", "sql"),
    [
        ("event_feed", feed.pass_windows, streams_sql.STREAM_PASS_WINDOWS),
        ("event_feed", feed.goal_confirmations, streams_sql.STREAM_GOAL_CONFIRMATION),
        ("sensor_minutes", rollups.hourly_means, streams_sql.STREAM_SENSOR_HOURLY),
        ("model_scores", rollups.model_monitor, streams_sql.STREAM_MODEL_MONITOR),
    ],
    ids=["pass windows", "goal confirmations", "hourly means", "model monitor"],
)
def test_late_and_replayed_rows_count_exactly_once(
    awkward_dir, in_instalments, table, start, sql
):
    assert_matches_sql(in_instalments(table, start), sql, awkward_dir)


def test_match_scores_apply_out_of_order_corrections(
    spark, awkward_dir, in_instalments
):
    history_df = read_table(spark, awkward_dir, "match_events")
    result_df = in_instalments(
        "event_feed", lambda df, job_dir: scores.match_scores(df, history_df, job_dir)
    )
    assert_matches_sql(result_df, streams_sql.STREAM_MATCH_SCORES, awkward_dir)


def test_league_tables_apply_out_of_order_corrections(awkward_dir, in_instalments):
    def start_stream(stream_df, job_dir):
        return scores.league_tables(stream_df, job_dir, season=streams.LIVE_SEASON)

    result_df = in_instalments("event_feed", start_stream).drop("season")
    assert_matches_sql(result_df, streams_sql.STREAM_LEAGUE_TABLES, awkward_dir)


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_recovers_from_failure_between_writes_within_batch(
    spark, tmp_path, monkeypatch, writes_before_the_stop
):
    def run_stream():
        stream_df = stream_table(spark, str(tmp_path), "event_feed")
        return scores.league_tables(stream_df, str(tmp_path / "job")).final()

    goal = event("A", "Shot", GOAL, competition="misfiled")
    append_parquet_file(
        tmp_path, "event_feed", [make_message(1, goal), make_message(2, event())]
    )
    assert len(collect_sorted_rows(run_stream())) == 4

    allowed_writes = iter(range(writes_before_the_stop))
    original_replace = StoredTable.replace

    def replace_or_fail(*args, **kwargs):
        if next(allowed_writes, None) is None:
            raise InterruptedError("stopped")
        original_replace(*args, **kwargs)

    append_parquet_file(
        tmp_path,
        "event_feed",
        [make_message(3, {**goal, "competition": "L1", "event_team": "B"})],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "replace", replace_or_fail)
        run_stream()
    standings = collect_sorted_rows(run_stream(), "competition", "pos", "team", "gf")
    assert standings == [("L1", 1, "B", 1), ("L1", 2, "A", 0)]


def test_replay_succeeds_after_compaction_and_retention_cleanup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scores, "StoredTable", partial(StoredTable, compact_after=0))
    score_store = scores.ScoreStore(spark, str(tmp_path))
    goal = event("A", "Shot", GOAL)

    def assign_goal(team: str, version: int) -> None:
        correction = make_message(version, {**goal, "event_team": team})
        score_store.apply(create_df(spark, "event_feed", [correction]), version)

    assign_goal("B", 1)
    assign_goal("A", 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(score_store, "_scores_after", Mock(side_effect=InterruptedError))
        assign_goal("B", 3)
    (superseded_path,) = StoredTable(spark, f"{tmp_path}/ledger").superseded_paths()
    shutil.rmtree(superseded_path)
    assign_goal("B", 3)
    assert collect_rows(
        score_store.results(), "home_team_goals", "away_team_goals"
    ) == [(0, 1)]


def test_each_sales_file_is_processed_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, (na_sales, file_times) in enumerate(
        [("1.5", None), ("", (0, 0)), ("2", None)]
    ):
        path = input_dir / f"{index}.csv"
        path.write_text(
            f"header\nt||d|2010-01-01|PC||{na_sales}\nt|Old|d|1999-01-01|PC||1\n"
        )
        os.utime(path, file_times)
        stream_df = stream_sales_files(spark, str(input_dir))
        totals_df = rollups.publisher_totals(stream_df, str(tmp_path / "job")).final()
    assert collect_rows(totals_df) == [(None, 3, 1, 3.5)]


def test_restarts_reuse_model_from_first_run(
    spark, awkward_dir, tmp_path, in_instalments
):
    readings_df = read_table(spark, awkward_dir, "sensor_minutes")
    training_dfs = iter([readings_df, readings_df.limit(0), readings_df.limit(0)])
    result_df = in_instalments(
        "sensor_minutes",
        lambda df, job_dir: scoring.score_readings(df, next(training_dfs), job_dir),
    )
    batch_result_df = score_with_saved_model(
        readings_df, str(tmp_path / "job" / "model")
    )
    assert_same_rows(collect_rows(result_df), collect_rows(batch_result_df))


def test_streaming_month_predictions_exceed_accuracy_threshold(spark, sample_dir):
    predictions_pdf = streams.stream_sensor_scoring(spark, sample_dir).toPandas()
    assert (
        len(predictions_pdf) == read_table(spark, sample_dir, "sensor_minutes").count()
    )
    assert (predictions_pdf["scored"] == predictions_pdf["prediction"].notna()).all()
    assert (
        predictions_pdf[predictions_pdf["scored"]].eval("prediction == month").mean()
        > 0.3
    )


def test_processing_time_trigger_keeps_table_up_to_date(spark, tmp_path):
    append_parquet_file(tmp_path, "event_feed", [make_message(1, event())])
    stream_df = stream_table(spark, str(tmp_path), "event_feed")
    live_table = feed.pass_windows(
        stream_df, str(tmp_path / "job"), every="100 milliseconds"
    )
    try:
        live_table.query.processAllAvailable()
        assert collect_rows(live_table.read(), "total_passes") == [(1,)]
        append_parquet_file(
            tmp_path,
            "event_feed",
            [make_message(2, event(), 899), make_message(3, event(), 900)],
        )
        live_table.query.processAllAvailable()
        assert collect_sorted_rows(live_table.read(), "total_passes") == [(1,), (2,)]
    finally:
        live_table.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_goal_is_confirmed_by_nearest_keeper_event_within_one_minute(spark):
    goal_times = {1: 100, 2: 300, 3: 500, 4: 700, 5: 705}
    keeper_times = {12: 90, 11: 110, 13: 240, 14: 560.000001, 16: 702, 15: 702, 10: 650}
    rows = [
        make_message(n, event("A", "Shot", GOAL), second)
        for n, second in goal_times.items()
    ]
    rows += [
        make_message(n, event("B", "Save attempt", ["Goal"]), s)
        for n, s in keeper_times.items()
    ]
    rows += [make_message(20, event("B", "Save attempt", ["Goal"], match_id=2), 500)]
    signals_df = extract_goal_signals(create_df(spark, "event_feed", rows))
    confirmed_df = confirm_goals(
        signals_df.where("is_goal"), signals_df.where("NOT is_goal")
    )
    pairs = collect_sorted_rows(confirmed_df, "message_id", "keeper_message_id")
    assert pairs == [(1, 11), (2, 13), (3, None), (4, 15), (5, 15)]


def test_sparse_corrections_read_only_affected_buckets(spark, tmp_path):
    events = [
        event("A", "Shot", GOAL, event_id=n, match_id=n // 100) for n in range(2000)
    ]
    events_to_correct = [row for row in events if row["match_id"] in (0, 7, 19)]
    scores.ScoreStore(
        spark, str(tmp_path), create_df(spark, "match_events", events), bucket_rows=100
    )
    # Corrupt all other buckets and restart with an empty event log, so neither can be relied on.
    ledger_files = list(tmp_path.glob("past-ledger/*/_bucket=*/*.parquet"))
    for path in ledger_files:
        if path.parent.name not in ("_bucket=0", "_bucket=7", "_bucket=19"):
            path.write_bytes(b"unreadable")
    score_store = scores.ScoreStore(
        spark, str(tmp_path), create_df(spark, "match_events", []), bucket_rows=100
    )
    batch = [
        make_message(n, {**row, "event_team": "B"})
        for n, row in enumerate(events_to_correct[1:])
    ]
    score_store.apply(create_df(spark, "event_feed", batch), 1)
    assert len({path.parent for path in ledger_files}) == 20
    results = collect_sorted_rows(
        score_store.results(), "match_id", "home_team_goals", "away_team_goals"
    )
    assert results == [(0, 1, 99), (7, 0, 100), (19, 0, 100)]


def test_league_table_updates_without_reading_earlier_matches(spark, tmp_path):
    def process_goals(*goals):
        append_parquet_file(
            tmp_path,
            "event_feed",
            [make_message(goal["event_id"], goal) for goal in goals],
        )
        stream_df = stream_table(spark, str(tmp_path), "event_feed")
        return scores.league_tables(stream_df, str(tmp_path / "job")).final()

    second_bucket_match = {"match_id": scores.BUCKET_ROWS}
    process_goals(
        event("A", "Shot", GOAL, match_id=0),
        event("A", "Shot", GOAL, **second_bucket_match),
    )
    first_bucket_files = list(tmp_path.glob("job/scores/*/_bucket=0/*.parquet"))
    for path in first_bucket_files:
        path.write_bytes(b"unreadable")
    standings = collect_sorted_rows(
        process_goals(event("B", "Shot", GOAL, **second_bucket_match)),
        "team",
        "pld",
        "gd",
        "pts",
    )
    assert first_bucket_files and standings == [("A", 2, "+1", 4), ("B", 2, "-1", 1)]
