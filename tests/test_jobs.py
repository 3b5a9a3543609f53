"""Tests for batch job outputs, idempotency and recovery after an interruption."""

from pathlib import Path

import pytest

from tallyhouse.jobs import all_reports, event_log, league, sales
from tallyhouse.jobs.loading import merge_into
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.operators.league.matches import filter_league_season
from tallyhouse.plans import event_log_sql, league_sql, play_sql
from tallyhouse.plans.event_log import stored_log_report_job
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import read_event_log, read_table, table_path
from tallyhouse.sources.versions import VersionedFolder
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plans import get_scan_details
from tests.rows import (
    GOAL,
    collect_sorted_rows,
    append_parquet_file,
    event,
    create_df,
    make_archived_lines,
    collect_rows,
    make_message,
    make_sale,
)


@pytest.fixture
def output(spark, tmp_path):
    return ReportFolder(spark, str(tmp_path))


def test_every_delivered_record_is_either_accepted_or_quarantined(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = ["t|p|d|2010-01-01|PC|1||||||", "", "t|p", "t|p", "t|p|d|TBA|PC|||||||"]
    archive = create_df(spark, "game_sales_lines", make_archived_lines(*lines))
    validated = sales.validate_deliveries(archive, str(tmp_path))
    assert collect_rows(validated.accepted, "title", "total_sales") == [("t", 1.0)]
    rejected = collect_sorted_rows(validated.quarantined, "line_no", "reason")
    assert rejected == [(4, "cell_count"), (5, "cell_count"), (6, "bad_date")]


def test_sales_job_writes_top_publisher_and_yearly_sales(spark, output):
    rows = [
        make_sale("Acme", "2010-01-01", na_sales=1.0),
        make_sale("Acme", "2011-01-01"),
    ]
    sales.write_sales_reports(create_df(spark, "game_sales", rows), output)
    assert collect_rows(output.read("leading_publisher")) == [("Acme", 1)]
    yearly_sales = output.read(sales.SALES_REPORT)
    assert collect_rows(yearly_sales, "year", "na_total") == [(2010, 1.0), (2011, None)]


def test_merged_values_are_independent_of_batch_order(spark, tmp_path):
    initial_df = spark.createDataFrame(
        [("a", 0), ("a", 0), (None, 0)], "key string, value int"
    )
    early = [("a", 1, 1), ("b", 1, 2)]
    late = [("a", None, 3), ("a", None, 3), ("b", 2, 4)]
    for case_id, batches in enumerate([[early + late], [early, late], [late, early]]):
        table = StoredTable(spark, f"{tmp_path}/{case_id}", key=["key"])
        for batch in batches:
            changes_df = spark.createDataFrame(
                batch, "key string, value int, number long"
            )
            merge_into(table, initial_df, changes_df, "number")
        assert collect_sorted_rows(table.read().drop("action")) == [
            (None, 0, None),
            ("a", None, 3),
            ("b", 2, 4),
        ]


def test_merge_deliveries_is_idempotent(spark, awkward_dir, tmp_path):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("game_sales", "game_sales_lines")
    ]
    first_run_rows = collect_rows(sales.merge_deliveries(*tables, str(tmp_path)).read())
    rerun_table = sales.merge_deliveries(*tables, str(tmp_path))
    assert_same_rows(collect_rows(rerun_table.read()), first_run_rows)
    assert rerun_table.written_in(2).isEmpty()


def test_merge_feed_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    events, feed = (
        read_table(spark, awkward_dir, name) for name in ("match_events", "event_feed")
    )
    expected_df = event_log.merge_feed(events, feed, f"{tmp_path}/undisturbed").read()
    log_table = event_log.merge_feed(
        events, feed.filter("message_id > 450"), f"{tmp_path}/log"
    )
    rows_before = collect_rows(log_table.read())

    def fail_before_commit(_, version):
        Path(version.path, "_SUCCESS").unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "finish", fail_before_commit)
        event_log.merge_feed(events, feed, f"{tmp_path}/log")
    assert_same_rows(collect_rows(log_table.read()), rows_before)

    merged_rows = collect_rows(
        event_log.merge_feed(events, feed, f"{tmp_path}/log").read()
    )
    assert_same_rows(
        [row[:-1] for row in merged_rows], collect_rows(expected_df.drop("action"))
    )
    assert_same_rows(
        collect_rows(event_log.merge_feed(events, feed, f"{tmp_path}/log").read()),
        merged_rows,
    )


def test_stored_log_matches_source_after_overwrite(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "match_events")
    event_log.store_by_league(
        create_df(spark, "match_events", [event(season="stale")]), str(tmp_path)
    )
    event_log.store_by_league(events, str(tmp_path))
    stored_df = read_event_log(spark, str(tmp_path))
    assert stored_df.dtypes == events.dtypes
    assert_same_rows(collect_rows(stored_df), collect_rows(events))
    assert list(
        tmp_path.glob("*/by_season=2017-2018/by_competition=English Premier League")
    )
    partition_filters = get_scan_details(
        filter_league_season(stored_df, "2017-2018", "a=b"), "PartitionFilters"
    )
    assert "2017-2018" in partition_filters and "a=b" in partition_filters


def test_every_event_is_accepted_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    table_names = ("match_events", "event_kinds", "tag_names")
    tables = [read_table(spark, awkward_dir, name) for name in table_names]
    validated = event_log.validate_events(*tables, str(tmp_path))
    accepted = collect_rows(validated.accepted)
    quarantined = collect_rows(validated.quarantined)
    assert accepted and all(row[-1] for row in quarantined)
    assert_same_rows(
        accepted + [row[:-1] for row in quarantined], collect_rows(tables[0])
    )


def test_refresh_rewrites_only_affected_league_seasons(spark, tmp_path):
    wrong_league_goal = event("A", "Shot", GOAL, competition="wrong")
    events = create_df(
        spark,
        "match_events",
        [wrong_league_goal, event(), event(competition="untouched")],
    )
    feed = create_df(
        spark,
        "event_feed",
        [make_message(1, {**wrong_league_goal, "competition": "L1"})],
    )
    records = event_log.get_season_records_table(spark, str(tmp_path))
    event_log.store_records(events, str(tmp_path))
    for _ in range(2):
        affected = event_log.refresh_records(events, feed, str(tmp_path))
        assert collect_sorted_rows(affected, "competition") == [("L1",), ("wrong",)]
        assert set(
            collect_rows(records.written_in(records.version()), "competition")
        ) == {("L1",)}
        assert collect_sorted_rows(records.read(), "competition", "team", "points") == [
            ("L1", "A", 3),
            ("L1", "B", 0),
            ("untouched", "A", 1),
            ("untouched", "B", 1),
        ]


def test_incremental_refresh_matches_full_recompute(spark, awkward_dir, tmp_path):
    events, feed = (
        read_table(spark, awkward_dir, name) for name in ("match_events", "event_feed")
    )
    path = f"{tmp_path}/records"
    event_log.store_records(events, path)
    for out_of_order_batch in (
        feed.filter("message_id > 450"),
        feed.filter("message_id <= 450"),
    ):
        event_log.refresh_records(events, out_of_order_batch, path)
        events = event_log.merge_feed(
            events, out_of_order_batch, f"{tmp_path}/log"
        ).read()
    recompute_sql = league_sql.records(f"({event_log_sql.MERGED_EVENTS})")
    assert_matches_sql(
        event_log.get_season_records_table(spark, path).read(),
        recompute_sql,
        awkward_dir,
    )


def test_league_job_writes_all_reports_and_releases_cache(spark, sample_dir, output):
    league.write_league_reports(read_table(spark, sample_dir, "match_events"), output)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    for name in league.LEAGUE_RESULTS:
        sql = getattr(league_sql, name.upper(), None) or getattr(play_sql, name.upper())
        assert_matches_sql(
            output.read(name), sql, sample_dir, not name.startswith("match_")
        )


def test_tables_are_published_per_season_as_csv_with_header(spark, tmp_path):
    league.publish_tables(
        create_df(spark, "match_events", [event("A", "Shot", GOAL)]), str(tmp_path)
    )
    (csv_path,) = tmp_path.glob("*/by_season=2017-2018/*.csv")
    header, first_row, _ = csv_path.read_text().splitlines()
    assert header == "competition,season,pos,team,pld,w,d,l,gf,ga,gd,pts,pass_ratio"
    assert first_row.startswith("L1,2017-2018,1,A,1,1,0,0,1,0,+1,3,")
    reloaded_df = StoredTable(spark, str(tmp_path)).read()
    assert collect_sorted_rows(reloaded_df, "season", "pos", "gd", "pts")[0] == (
        "2017-2018",
        1,
        "+1",
        3,
    )


def test_all_reports_can_be_resumed_and_rerun(spark, small_dir, output, monkeypatch):
    inputs = all_reports.InputPaths(
        restore_deliveries(spark, small_dir),
        table_path(small_dir, "match_events"),
        table_path(small_dir, "sensor_minutes"),
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(all_reports, "write_experiment_report", interrupt)
        all_reports.run_all(inputs, output)

    resume_summary = collect_sorted_rows(
        all_reports.run_all(inputs, output, resume=True)
    )
    rows_by_report = {
        name: collect_rows(output.read(name)) for name in all_reports.REPORTS
    }
    assert resume_summary == sorted(
        (name, len(rows), 1) for name, rows in rows_by_report.items()
    )

    rerun_summary = collect_sorted_rows(
        all_reports.run_all(inputs, output, resume=True)
    )
    assert rerun_summary == [(name, count, 2) for name, count, _ in resume_summary]
    for name, rows in rows_by_report.items():
        assert_same_rows(collect_rows(output.read(name)), rows)


def test_reports_reflect_stored_log_after_each_feed_batch(spark, tmp_path):
    goal = event("A", "Shot", GOAL, competition="English Premier League")
    away_event = event("B", competition="English Premier League")
    later_update = make_message(2, {**goal, "event_team": "B"}, second=40 * 86_400)
    append_parquet_file(tmp_path, "match_events", [goal, away_event])
    append_parquet_file(
        tmp_path, "event_feed", [make_message(1, {**goal, "tags": None}), later_update]
    )
    tables = stored_log_report_job(spark, str(tmp_path), f"{tmp_path}/out")
    leaders = collect_sorted_rows(tables.filter("pos = 1"), "stage", "team", "gd")
    assert leaders == [(0, "A", "+1"), (1, "A", "0"), (2, "B", "+1")]
    final_reports = ReportFolder(spark, f"{tmp_path}/out/stage-2")
    for name in ("league_tables_all", "league_table", "best_teams"):
        assert collect_sorted_rows(final_reports.read(name), "pos", "team", "pts") == [
            (1, "B", 3),
            (2, "A", 0),
        ]
    assert collect_rows(final_reports.read("worst_passers_overall"), "team") == [("B",)]
