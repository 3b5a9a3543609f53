"""Jobs that validate, merge and report on incoming sales files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tallyhouse.jobs.loading import ValidationResult, merge_into, validate_and_write
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.operators.sales import REPORT_YEARS, YearRange, leader_by_year
from tallyhouse.sources.deliveries import parse_lines
from tallyhouse.sources.schemas import GAME_SALES
from tallyhouse.sources.store import StoredTable
from tallyhouse.workspace import persisted

SALES_REPORT = "sales_report_job"

_RELEASE_KEY = ["title", "platform"]


def write_sales_reports(
    sales: DataFrame,
    output: ReportFolder,
    years: YearRange = REPORT_YEARS,
    region: str = "na",
) -> None:
    """Write reports on a region's top-selling publisher from a single scan.

    ``leading_publisher`` contains the publisher and its count of releases with missing sales.
    ``SALES_REPORT`` adds its yearly totals.
    """
    with persisted(leader_by_year(sales, years, region)) as yearly_df:
        output.write(
            "leading_publisher",
            yearly_df.select("publisher", "missing_rows").distinct(),
        )
        output.write(SALES_REPORT, yearly_df)


def validate_deliveries(lines: DataFrame, path: str) -> ValidationResult:
    """Parse archived lines into typed records; quarantine invalid ones with raw text and reason."""
    is_valid = isnull("reason")
    parsed_df = parse_lines(lines).withColumnRenamed("fault", "reason")
    text_if_invalid = when(~is_valid, col("line_text"))
    result = validate_and_write(
        parsed_df.withColumn("line_text", text_if_invalid), is_valid, path
    )
    return ValidationResult(
        result.accepted.select(*GAME_SALES.names),
        result.quarantined.select(
            "line_id", "file_name", "line_no", "reason", "line_text"
        ),
    )


def merge_deliveries(initial: DataFrame, lines: DataFrame, path: str) -> StoredTable:
    """Upsert archived lines into the sales table at ``path``, seeded from ``initial`` if new.

    The merge key is title and platform, and the latest line per key is kept. Lines with a null
    key are skipped, as are lines with the wrong field count, whose columns may be misaligned.
    """
    records = (
        parse_lines(lines)
        .filter(~col("fault").eqNullSafe("cell_count"))
        .dropna(subset=_RELEASE_KEY)
        .select(*GAME_SALES.names, "line_id")
    )
    table = StoredTable(lines.sparkSession, path, key=_RELEASE_KEY)
    merge_into(table, initial, records, "line_id")
    return table
