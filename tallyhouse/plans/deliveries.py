"""Queries and jobs for newly delivered sales files.

The data directory stores deliveries as an archive of raw lines. Jobs that read files first
restore them from that archive into the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import sales as jobs
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.deliveries import parse_lines, read_sales_files
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_scratch_path


def delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into typed records. Unparseable fields become null."""
    return read_sales_files(spark, restore_deliveries(spark, data_dir))


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a typed table, and return that table."""
    table = StoredTable(spark, new_scratch_path(spark, "loaded-sales"))
    table.write(delivered_sales(spark, data_dir))
    return table.read()


def sales_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered lines, and return the quarantined ones with their rejection reason."""
    path = new_scratch_path(spark, "validated-sales")
    return jobs.validate_deliveries(
        _read_sales_lines(spark, data_dir), path
    ).quarantined


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the existing sales, and return each row with its ``action``."""
    existing = read_table(spark, data_dir, "game_sales")
    path = new_scratch_path(spark, "merged-sales")
    return (
        jobs.merge_deliveries(existing, _read_sales_lines(spark, data_dir), path)
        .read()
        .drop("line_id")
    )


def stored_and_delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing and delivered sales records without deduplicating."""
    existing = read_table(spark, data_dir, "game_sales")
    return existing.union(
        parse_lines(_read_sales_lines(spark, data_dir)).select(*existing.columns)
    )


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job end to end, and return the top publisher's yearly totals."""
    output = ReportFolder(spark, new_scratch_path(spark, "sales-reports"))
    jobs.write_sales_reports(delivered_sales(spark, data_dir), output)
    return output.read(jobs.SALES_REPORT).orderBy("year")


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_sales_lines")
