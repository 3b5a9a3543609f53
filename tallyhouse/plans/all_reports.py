"""Run the sales, league and sensor jobs together on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.all_reports import InputPaths, run_all
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.tables import table_path
from tallyhouse.workspace import new_scratch_path


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all eight reports, read them back and return their row counts."""
    inputs = InputPaths(
        sales=restore_deliveries(spark, data_dir),
        events=table_path(data_dir, "match_events"),
        sensors=table_path(data_dir, "sensor_minutes"),
    )
    return run_all(
        inputs, ReportFolder(spark, new_scratch_path(spark, "reports"))
    ).drop("version")
