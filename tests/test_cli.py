"""Test CLI commands using the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from tallyhouse import cli
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.plans import event_log_sql, league_sql
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import table_path
from tests.comparing import assert_matches_sql
from tests.rows import (
    GOAL,
    collect_sorted_rows,
    append_parquet_file,
    event,
    make_message,
    reading,
    make_sale,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_query_with_description(run):
    entries = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _description in entries] == list(QUERIES)


def test_query_prints_or_writes_results(run, small_dir, tmp_path):
    assert "|pos|team" in run("query", "league_table", small_dir)
    run("query", "league_table", small_dir, "--output", tmp_path, "--format", "csv")
    (output_file,) = tmp_path.glob("league_table/*/*.csv")
    assert output_file.read_text().startswith("pos,team,pld")


def test_sales_report_accepts_years_and_region(run, tmp_path):
    sales_file = tmp_path / "sales.csv"
    sales_file.write_text(
        "header\nt|Acme|d|1999-01-01|PC|3|2|1\nt|Bolt|d|1999-01-01|PC|3|1|2\n"
    )
    options = ["--years", 1999, 2000, "--region", "japan", "--output", tmp_path / "out"]
    stdout = run("sales-report", sales_file, *options)
    assert "japan_total" in stdout and "Bolt" in stdout


def test_league_report_accepts_competition_and_season(run, spark, tmp_path):
    log_path = append_parquet_file(
        tmp_path, "match_events", [event("B", "Shot", GOAL, season="1999")]
    )
    output_dir = str(tmp_path / "out")
    run(
        "league-report",
        log_path,
        "--competition",
        "L1",
        "--season",
        "1999",
        "--output",
        output_dir,
    )
    table = ReportFolder(spark, output_dir).read("league_table")
    assert collect_sorted_rows(table, "pos", "team") == [(1, "B"), (2, "A")]


def test_load_sales_overwrites_previous_load(run, spark, tmp_path):
    for publisher in ("Earlier", "Later"):
        (tmp_path / "sales.csv").write_text(f"header\nt|{publisher}\n")
        run("load-sales", tmp_path / "sales.csv", tmp_path / "loaded")
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path / "loaded")).read(), "publisher"
    ) == [("Later",)]


def test_sales_files_are_archived_and_upserted(run, spark, tmp_path):
    (tmp_path / "new.csv").write_text(
        "header\nt|First|d||PC|||||||\nt|Last|d||PC|||||||\n"
    )
    append_parquet_file(
        tmp_path,
        "game_sales",
        [make_sale("Stored", None), make_sale("Other", None, platform="TV")],
    )
    run("archive-sales", tmp_path / "new.csv", tmp_path / "game_sales_lines.parquet")
    run("maintain", "merge-sales", tmp_path, tmp_path / "merged")
    merged_df = StoredTable(spark, str(tmp_path / "merged")).read()
    assert collect_sorted_rows(merged_df, "publisher", "action") == [
        ("Last", "updated"),
        ("Other", "kept"),
    ]


def test_trained_model_predicts_its_target_label(run, spark, tmp_path):
    rows = [reading(n % 2 * 3_600, temperature=float(n % 2)) for n in range(40)]
    readings_path = append_parquet_file(tmp_path, "sensor_minutes", rows)
    run(
        "train",
        readings_path,
        tmp_path / "model",
        "--label",
        "hour",
        "--features",
        "weather",
    )
    run("score", readings_path, tmp_path / "model", tmp_path / "predictions")
    predictions = StoredTable(spark, str(tmp_path / "predictions")).read()
    assert set(collect_sorted_rows(predictions, "hour", "prediction")) == {
        (0, 0.0),
        (1, 1.0),
    }


def test_stream_with_initial_state_requires_history(run, tmp_path):
    log_path = append_parquet_file(tmp_path, "match_events", [event("A", "Shot", GOAL)])
    feed_path = append_parquet_file(
        tmp_path, "event_feed", [make_message(1, event("A", "Shot", GOAL))]
    )
    with pytest.raises(SystemExit):
        run("stream", "match-scores", feed_path, tmp_path / "job")
    stdout = run(
        "stream", "match-scores", feed_path, tmp_path / "job", "--history", log_path
    )
    assert "|A|B|2|0|" in stdout.replace(" ", "")


def test_league_report_uses_latest_event_log_load(run, spark, tmp_path):
    league = "Nømüsk 1/2"
    for winner in ("A", "B"):
        goal = event(winner, "Shot", GOAL, competition=league)
        append_parquet_file(tmp_path / winner, "match_events", [goal])
        run("maintain", "load-events", tmp_path / winner, tmp_path / "log")
    run(
        "league-report",
        tmp_path / "log",
        "--competition",
        league,
        "--output",
        tmp_path / "out",
    )
    table = ReportFolder(spark, str(tmp_path / "out")).read("league_table")
    assert collect_sorted_rows(table, "pos", "team", "pts") == [
        (1, "B", 3),
        (2, "A", 0),
    ]


def test_incremental_feed_updates_match_full_recompute(
    run, spark, awkward_dir, tmp_path
):
    log_path = table_path(tmp_path / "stored", "match_events")
    records_path = str(tmp_path / "records")
    run("maintain", "load-events", awkward_dir, log_path)
    run("maintain", "store-records", tmp_path / "stored", records_path)
    messages = pq.read_table(table_path(awkward_dir, "event_feed")).to_pylist()
    batch_paths = [
        append_parquet_file(tmp_path / str(i), "event_feed", messages[i::2])
        for i in (0, 1)
    ]
    for batch_path in (*batch_paths, batch_paths[0]):
        run("apply-feed", batch_path, log_path, "--records", records_path)
    merged_sql = f"({event_log_sql.MERGED_EVENTS})"
    assert_matches_sql(
        StoredTable(spark, records_path).read(),
        league_sql.records(merged_sql),
        awkward_dir,
    )
    results = QUERIES["match_results"](spark, str(tmp_path / "stored"))
    assert_matches_sql(results, league_sql.results(merged_sql), awkward_dir)
    assert StoredTable(spark, log_path).written_in(4).isEmpty()


def test_loads_custom_experiments_from_json_file(run, tmp_path):
    rows = [reading(n * 86_400, temperature=float(n % 7)) for n in range(140)]
    cases_file = tmp_path / "cases.json"
    cases_file.write_text(
        '[{"model": "forest", "label": "weekday", "feature_set": ["temperature"]}]'
    )
    readings_path = append_parquet_file(tmp_path, "sensor_minutes", rows)
    stdout = run("experiments", readings_path, cases_file, "--output", tmp_path / "out")
    assert "|1|forest|weekday|temperature|20|5|140|" in stdout.replace(" ", "")
