"""Import event logs and sensor series from their source systems' export formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from tallyhouse.jobs.event_log import store_by_league
from tallyhouse.sources import tables
from tallyhouse.sources.store import StoredTable


def import_exports(
    spark: SparkSession, events_path: str, sensors_path: str, data_dir: str
) -> DataFrame:
    """Import two Parquet exports into ``data_dir`` as ``match_events`` and ``sensor_minutes``.

    Columns are matched by name, and all files in an export must share a schema. If either export
    is missing a column, nothing is written. Returns a profile of each imported column: its
    ``source_name`` in the files, row and null counts, and min/max for string and bigint columns.
    """
    events_df = tables.read_event_log(spark, events_path)
    sensors_df = tables.read_sensor_series(spark, sensors_path)
    store_by_league(events_df, tables.table_path(data_dir, "match_events"))
    StoredTable(spark, tables.table_path(data_dir, "sensor_minutes")).write(sensors_df)
    profiles = (
        _profile_columns(
            name,
            tables.read_table(spark, data_dir, name),
            _get_source_column_names(export_df, rename_map),
        )
        for name, export_df, rename_map in (
            ("match_events", events_df, tables.EVENT_EXPORT_NAMES),
            ("sensor_minutes", sensors_df, tables.SENSOR_EXPORT_NAMES),
        )
    )
    return DataFrame.unionByName(*profiles)


def _get_source_column_names(
    export_df: DataFrame, rename_map: Mapping[str, str]
) -> dict[str, str]:
    """Map each column to its name in the export files, omitting path-only partition columns."""
    source_cols = export_df.sparkSession.read.parquet(export_df.inputFiles()[0]).columns
    return {rename_map.get(name, name): name for name in source_cols}


def _profile_columns(
    table_name: str, df: DataFrame, source_names: Mapping[str, str]
) -> DataFrame:
    """Return one row of statistics per column, computed in a single aggregation."""
    column_stats = []
    for name, dtype in df.dtypes:
        min_max_col = col(name) if dtype in ("string", "bigint") else lit(None)
        column_stats.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(source_names.get(name)).cast("string").alias("source_name"),
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("null_rows"),
                F.min(min_max_col).cast("string").alias("min_value"),
                F.max(min_max_col).cast("string").alias("max_value"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
