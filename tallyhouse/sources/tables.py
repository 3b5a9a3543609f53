"""Batch and streaming readers for Parquet inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.merging import to_merged_schema
from tallyhouse.sources import schemas
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.versions import VersionedFolder

# Approximate input limit per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = 64 * 2**30

# Maps the camelCase column names of exported event logs to this library's column names.
EVENT_EXPORT_NAMES = {
    "matchId": "match_id",
    "eventId": "event_id",
    "homeTeam": "home_team",
    "awayTeam": "away_team",
    "event": "event_type",
    "subEvent": "sub_event",
    "eventTeam": "event_team",
    "eventPlayerId": "event_player_id",
    "eventPeriod": "event_period",
    "eventTime": "event_time",
    "startPosition": "start_position",
    "enPosition": "end_position",
    "endPosition": "end_position",
}
SENSOR_EXPORT_NAMES = {"time": "unix_time", "site": "site_id"}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a plain Parquet table or ``StoredTable`` from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, table)
    if table == "match_events":
        return read_event_log(spark, path)
    if table == "sensor_minutes":
        return read_sensor_series(spark, path)
    if VersionedFolder(spark, path).is_in_use():
        return _conform_to_schema(
            _read_stored_or_parquet(spark, path), schemas.SCHEMAS_BY_TABLE[table], path
        )
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table from ``data_dir``, whether it is a single file or a growing directory."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return stream_files(
        spark, table_path(data_dir, f"{{{table}}}"), schemas.SCHEMAS_BY_TABLE[table]
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(batch_bytes))
        .parquet(path)
    )


def file_stream_options(batch_bytes: int) -> dict[str, str]:
    """Return file source options, overriding Spark's default of skipping files over a week old."""
    return {"maxBytesPerTrigger": str(batch_bytes), "maxFileAge": "36500d"}


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log and conform it to the declared schema, raising on missing columns.

    ``path`` holds Parquet files with snake_case or camelCase columns, or a log that this library
    has loaded or merged. A loaded log supports partition pruning on season and competition.
    A merged log keeps ``message_id`` and ``action``, which the next merge needs.
    """
    events = _read_stored_or_parquet(spark, path).withColumnsRenamed(EVENT_EXPORT_NAMES)
    if "action" not in events.columns or "message_id" not in events.columns:
        return _conform_to_schema(events, schemas.MATCH_EVENTS, path)
    return _conform_to_schema(
        to_merged_schema(events, "message_id"), schemas.MERGED_EVENTS, path
    )


def read_sensor_series(spark: SparkSession, path: str) -> DataFrame:
    """Read sensor readings and conform them to the declared schema, raising on missing columns.

    Exports name their timestamp column ``time`` and have no site column. The site comes from
    partition directories such as ``site=7``, and defaults to 0 if there are none.
    """
    readings = _read_stored_or_parquet(spark, path)
    renames = {
        old: new
        for old, new in SENSOR_EXPORT_NAMES.items()
        if new not in readings.columns
    }
    readings = readings.withColumnsRenamed(renames)
    if "site_id" not in readings.columns:
        readings = readings.withColumn("site_id", lit(0))
    return _conform_to_schema(readings, schemas.SENSOR_MINUTES, path)


def _read_stored_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet or a ``StoredTable``, keeping only accepted rows of validation output."""
    if not VersionedFolder(spark, path).is_in_use():
        return spark.read.parquet(path)
    df = StoredTable(spark, path).read()
    return df.filter(col("verdict") == "accepted") if "verdict" in df.columns else df


def _conform_to_schema(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    if df.schema == schema:
        return df
    source_fields = {field.name.lower(): field for field in df.schema.toNullable()}
    if missing := [name for name in schema.names if name not in source_fields]:
        raise ValueError(
            f"{path} lacks the columns {', '.join(map(_format_column_name, missing))}."
        )
    return df.select(
        *(
            f.name if source_fields[f.name] == f else _cast_by_name(col(f.name), f)
            for f in schema
        )
    )


def _format_column_name(name: str) -> str:
    renames = (EVENT_EXPORT_NAMES | SENSOR_EXPORT_NAMES).items()
    return next(
        (
            f"{name} ({exported})"
            for exported, canonical in renames
            if canonical == name
        ),
        name,
    )


def _cast_by_name(column: Column, field: StructField) -> Column:
    """Cast a column to the type of ``field``, matching struct fields by name, not by position."""
    if not isinstance(field.dataType, StructType):
        return column.cast(field.dataType).alias(field.name)
    nested_cols = (
        _cast_by_name(column[subfield.name], subfield) for subfield in field.dataType
    )
    return when(column.isNotNull(), struct(*nested_cols)).alias(field.name)
