"""Report output directory with one stored table per report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.store import StoredTable
from tallyhouse.workspace import run_concurrently


class ReportFolder:
    """Output directory for a job's reports. Each report is overwritten atomically."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._format = file_format
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable:
        table = StoredTable(self.spark, f"{self.path}/{name}", file_format=self._format)
        return self._tables.setdefault(name, table)

    def write(self, name: str, df: DataFrame) -> None:
        self.table(name).write(df)

    def write_all(self, reports: Mapping[str, DataFrame]) -> None:
        """Write the reports concurrently, each to a subdirectory named after it."""
        run_concurrently(
            self.spark, lambda report: self.write(*report), reports.items()
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
