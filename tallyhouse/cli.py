"""Run ready-made queries, report jobs and streams from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.functions.calendar import UTC
from tallyhouse.functions.cyclic import CYCLES
from tallyhouse.jobs import event_log
from tallyhouse.jobs.all_reports import InputPaths, run_all
from tallyhouse.jobs.imports import import_exports
from tallyhouse.jobs.league import LEAGUE_REPORT, publish_tables, write_league_reports
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.jobs.sales import (
    SALES_REPORT,
    merge_deliveries,
    validate_deliveries,
    write_sales_reports,
)
from tallyhouse.jobs.sensors import (
    CUSTOM_EXPERIMENTS,
    SENSOR_REPORT,
    store_repaired,
    train_and_save_model,
    validate_readings,
    write_experiment_report,
    write_custom_experiments,
    write_predictions,
)
from tallyhouse.learning.experiments import ExperimentCase
from tallyhouse.operators.league.matches import REPORT_COMPETITION, REPORT_SEASON
from tallyhouse.operators.readings import FEATURE_SETS
from tallyhouse.operators.sales import REGIONS, REPORT_YEARS
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.session import build_session, create_local_session
from tallyhouse.sources import schemas
from tallyhouse.sources.archive import read_numbered_lines
from tallyhouse.sources.deliveries import (
    SEPARATOR,
    read_sales_files,
    stream_sales_files,
)
from tallyhouse.sources.store import FILE_FORMATS, StoredTable
from tallyhouse.sources.tables import (
    read_event_log,
    read_sensor_series,
    read_table,
    stream_files,
)
from tallyhouse.streaming import feed, rollups, scores, scoring

Command = Callable[[SparkSession, argparse.Namespace], None]

_LABELS = {cycle.name: cycle for cycle in CYCLES}

# Table maintenance jobs: name -> (job function, input table names).
_TABLE_JOBS = {
    "validate-sales": (validate_deliveries, ["game_sales_lines"]),
    "merge-sales": (merge_deliveries, ["game_sales", "game_sales_lines"]),
    "load-events": (event_log.store_by_league, ["match_events"]),
    "validate-events": (
        event_log.validate_events,
        ["match_events", "event_kinds", "tag_names"],
    ),
    "merge-feed": (event_log.merge_feed, ["match_events", "event_feed"]),
    "store-records": (event_log.store_records, ["match_events"]),
    "refresh-records": (event_log.refresh_records, ["match_events", "event_feed"]),
    "publish-tables": (publish_tables, ["match_events"]),
    "validate-readings": (validate_readings, ["sensor_minutes"]),
    "repair-series": (store_repaired, ["sensor_minutes"]),
}

# Streaming jobs: name -> (start function, Parquet input schema, history reader). The schema is
# None for delimited sales files; the reader is None if the stream needs no historical data.
_STREAMS = {
    "feed-ingest": (feed.ingest, schemas.EVENT_FEED, None),
    "pass-windows": (feed.pass_windows, schemas.EVENT_FEED, None),
    "goal-confirmations": (feed.goal_confirmations, schemas.EVENT_FEED, None),
    "match-scores": (scores.match_scores, schemas.EVENT_FEED, read_event_log),
    "league-tables": (scores.league_tables, schemas.EVENT_FEED, None),
    "publisher-totals": (rollups.publisher_totals, None, None),
    "hourly-means": (rollups.hourly_means, schemas.SENSOR_MINUTES, None),
    "sensor-scoring": (
        scoring.score_readings,
        schemas.SENSOR_MINUTES,
        read_sensor_series,
    ),
    "model-monitor": (rollups.model_monitor, schemas.MODEL_SCORES, None),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "stream" and _STREAMS[args.name][2] and not args.history:
        parser.error(f"the stream {args.name} needs --history")
    args.run(create_local_session(args.local) if args.local else build_session(), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        ReportFolder(spark, args.output, args.format).write(args.name, result)
    else:
        result.show(args.rows, truncate=False)


def _run_sales_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on the leading publisher in delimited sales files."""
    output = ReportFolder(spark, args.output, args.format)
    sales = read_sales_files(spark, args.input, args.separator)
    write_sales_reports(sales, output, tuple(args.years), args.region)
    output.read(SALES_REPORT).show(truncate=False)


def _run_league_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write scores, records, a league table and pass reports from an event log."""
    output = ReportFolder(spark, args.output, args.format)
    write_league_reports(
        read_event_log(spark, args.input), output, args.season, args.competition
    )
    output.read(LEAGUE_REPORT).show(truncate=False)


def _run_sensor_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and test the month and hour models on a sensor series."""
    output = ReportFolder(spark, args.output, args.format)
    readings = read_sensor_series(spark, args.input)
    write_experiment_report(readings, output, args.zone, args.complete_rows_only)
    output.read(SENSOR_REPORT).orderBy("case_id").show(truncate=False)


def _run_experiments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and test your own list of models on a sensor series."""
    cases = [
        ExperimentCase.from_json(fields)
        for fields in json.loads(Path(args.cases).read_text())
    ]
    output = ReportFolder(spark, args.output, args.format)
    write_custom_experiments(
        read_sensor_series(spark, args.input), cases, output, args.zone
    )
    output.read(CUSTOM_EXPERIMENTS).orderBy("case_id").show(truncate=False)


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an exported event log and sensor series into a data folder."""
    import_exports(spark, args.events, args.sensors, args.data).show(
        100, truncate=False
    )


def _run_all_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the sales, league and sensor jobs together."""
    inputs = InputPaths(args.sales, args.events, args.sensors)
    summary = run_all(
        inputs, ReportFolder(spark, args.output, args.format), args.resume
    )
    summary.orderBy("report").show(truncate=False)


def _load_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delimited sales files into a typed table."""
    StoredTable(spark, args.target).write(
        read_sales_files(spark, args.input, args.separator)
    )


def _archive_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Number the lines of delivered sales files, for validating and merging them."""
    read_numbered_lines(spark, args.input, args.after_id).write.parquet(args.target)


def _maintain_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, validate, merge or refresh a stored table from a data folder."""
    job, tables = _TABLE_JOBS[args.name]
    job(*(read_table(spark, args.data, table) for table in tables), args.target)


def _apply_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of the feed into a stored event log, and refresh its season records."""
    messages = spark.read.schema(schemas.EVENT_FEED).parquet(args.input)
    event_log.apply_feed(messages, args.log, args.records)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a forest on a sensor series and store it."""
    readings = read_sensor_series(spark, args.input)
    features = FEATURE_SETS[args.features]
    train_and_save_model(readings, features, _LABELS[args.label], args.model, args.zone)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a sensor series with a stored forest."""
    readings = read_sensor_series(spark, args.input)
    write_predictions(readings, args.model, StoredTable(spark, args.target), args.zone)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a stream over a folder of arriving files."""
    start_stream, schema, read_history = _STREAMS[args.name]
    if schema is None:
        stream_df = stream_sales_files(spark, args.input)
    else:
        stream_df = stream_files(spark, args.input, schema)
    history = [read_history(spark, args.history)] if read_history else []
    start_stream(stream_df, *history, args.folder, args.every).final().show(
        truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_output_command(
        name: str, handler: Command, required: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--output", required=required, help="folder to write the results to"
        )
        subparser.add_argument("--format", choices=FILE_FORMATS, default="parquet")
        return subparser

    query_cmd = add_output_command("query", _run_query, required=False)
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument(
        "data", help="folder with one <table>.parquet per input table"
    )
    query_cmd.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    sales_cmd = add_output_command("sales-report", _run_sales_report)
    sales_cmd.add_argument("input", help="sales file, or folder of them")
    sales_cmd.add_argument(
        "--years", type=int, nargs=2, default=REPORT_YEARS, metavar="YEAR"
    )
    sales_cmd.add_argument("--region", choices=REGIONS, default="na")
    sales_cmd.add_argument("--separator", default=SEPARATOR)

    league_cmd = add_output_command("league-report", _run_league_report)
    league_cmd.add_argument(
        "input", help="event log: Parquet files, or a stored or merged log"
    )
    league_cmd.add_argument("--season", default=REPORT_SEASON)
    league_cmd.add_argument("--competition", default=REPORT_COMPETITION)

    sensors_cmd = add_output_command("sensor-report", _run_sensor_report)
    sensors_cmd.add_argument("input", help="Parquet sensor series")
    sensors_cmd.add_argument(
        "--zone", default=UTC, help="time zone of the month and hour labels"
    )
    sensors_cmd.add_argument("--complete-rows-only", action="store_true")

    experiments_cmd = add_output_command("experiments", _run_experiments)
    experiments_cmd.add_argument("input", help="Parquet sensor series")
    experiments_cmd.add_argument(
        "cases", help="JSON list of model, label, feature_set, trees, depth"
    )
    experiments_cmd.add_argument("--zone", default=UTC, help="time zone of the labels")

    import_cmd = add_command("import", _run_import)
    import_cmd.add_argument("events", help="Parquet event export")
    import_cmd.add_argument(
        "sensors", help="Parquet sensor export, with folders such as site=7"
    )
    import_cmd.add_argument("data", help="data folder to store both tables in")

    all_reports_cmd = add_output_command("all-reports", _run_all_reports)
    for source in ("sales", "events", "sensors"):
        all_reports_cmd.add_argument(f"--{source}", required=True)
    all_reports_cmd.add_argument(
        "--resume", action="store_true", help="skip jobs done before a stop"
    )

    load_cmd = add_command("load-sales", _load_sales)
    load_cmd.add_argument("input", help="sales file, or folder of them")
    load_cmd.add_argument("target", help="folder of the stored table")
    load_cmd.add_argument("--separator", default=SEPARATOR)

    archive_cmd = add_command("archive-sales", _archive_sales)
    archive_cmd.add_argument("input", help="sales file, or folder of them")
    archive_cmd.add_argument("target", help="new Parquet folder for the lines")
    archive_cmd.add_argument(
        "--after-id", type=int, default=0, help="highest line id used so far"
    )

    maintain_cmd = add_command("maintain", _maintain_table)
    maintain_cmd.add_argument("name", choices=_TABLE_JOBS)
    maintain_cmd.add_argument(
        "data", help="folder with one <table>.parquet per input table"
    )
    maintain_cmd.add_argument("target", help="folder of the stored table")

    feed_cmd = add_command("apply-feed", _apply_feed)
    feed_cmd.add_argument("input", help="Parquet messages")
    feed_cmd.add_argument(
        "log", help="folder of a log from maintain load-events or merge-feed"
    )
    feed_cmd.add_argument(
        "--records", help="folder of the table from maintain store-records"
    )

    train_cmd = add_command("train", _train)
    score_cmd = add_command("score", _score)
    for model_cmd in (train_cmd, score_cmd):
        model_cmd.add_argument("input", help="Parquet sensor series")
        model_cmd.add_argument("model", help="folder of the stored model")
        model_cmd.add_argument("--zone", default=UTC, help="time zone of the labels")
    train_cmd.add_argument("--label", choices=_LABELS, required=True)
    train_cmd.add_argument("--features", choices=FEATURE_SETS, default="all")
    score_cmd.add_argument("target", help="folder of the stored predictions")

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("name", choices=_STREAMS)
    stream_cmd.add_argument("input", help="folder in which files arrive")
    stream_cmd.add_argument(
        "folder", help="folder for the stream's checkpoint and tables"
    )
    stream_cmd.add_argument("--history", help="stored events or readings to start from")
    stream_cmd.add_argument(
        "--every", help='keep running, at an interval such as "1 minute"'
    )
    return parser
