"""Single entry point for the sales, league and sensor reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.jobs.league import LEAGUE_RESULTS, write_league_reports
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.jobs.sales import SALES_REPORT, write_sales_reports
from tallyhouse.jobs.sensors import SENSOR_REPORT, write_experiment_report
from tallyhouse.sources.deliveries import read_sales_files
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import read_event_log, read_sensor_series
from tallyhouse.workspace import run_concurrently, create_summary_df

REPORTS = (SALES_REPORT, *LEAGUE_RESULTS, SENSOR_REPORT)


@dataclass(frozen=True)
class InputPaths:
    """Paths to the delimited sales files, the Parquet event log and the sensor series."""

    sales: str
    events: str
    sensors: str


def run_all(
    inputs: InputPaths, output: ReportFolder, resume: bool = False
) -> DataFrame:
    """Run the three jobs concurrently and return each report's ``row_count`` and ``version``.

    This summary is written last and serves as the completion marker. Rerunning after an
    interruption is always safe. With ``resume``, a job is skipped if all its reports were written
    since the last completed run; do not use it if the inputs have changed in the meantime.
    """
    spark = output.spark
    summary = StoredTable(spark, f"{output.path}/summary")
    jobs = {
        (SALES_REPORT,): (write_sales_reports, read_sales_files, inputs.sales),
        LEAGUE_RESULTS: (write_league_reports, read_event_log, inputs.events),
        (SENSOR_REPORT,): (write_experiment_report, read_sensor_series, inputs.sensors),
    }
    completed_reports = _get_updated_reports(summary, output) if resume else set()

    def run_job(reports: tuple[str, ...]) -> list[dict]:
        write_reports, read_input, path = jobs[reports]
        if not completed_reports.issuperset(reports):
            write_reports(read_input(spark, path), output)
        tables = {name: output.table(name) for name in reports}
        return [
            {
                "report": name,
                "row_count": table.read().count(),
                "version": table.version(),
            }
            for name, table in tables.items()
        ]

    counts = [row for rows in run_concurrently(spark, run_job, jobs) for row in rows]
    summary.write(
        create_summary_df(spark, counts, "report string, row_count long, version long")
    )
    return summary.read()


def _get_updated_reports(summary: StoredTable, output: ReportFolder) -> set[str]:
    """Return the reports whose version has increased since the last completed run."""
    summary_rows = (
        summary.read().take(len(REPORTS)) if summary.version() is not None else []
    )
    previous_versions = {row.report: row.version for row in summary_rows}
    return {
        name
        for name in REPORTS
        if (output.table(name).version() or 0) > previous_versions.get(name, 0)
    }
