"""Parse sales deliveries from pipe-delimited files with a header, or from archived raw lines.

Fields map to the sales schema by position, regardless of header names. Spark's CSV parser reads
them as strings and a shared rule then casts them, so batch files, streams and archived lines
accept the same values. The parser's own casting is more lenient: it reads ``3D`` as the number 3.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, from_csv, inline, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.sources.schemas import GAME_SALES
from tallyhouse.sources.tables import BATCH_BYTES, file_stream_options

SEPARATOR = "|"

_RAW_SCHEMA = StructType([StructField(name, StringType()) for name in GAME_SALES.names])
_CELL_PATTERNS = {
    DateType(): r"^(?!0000)\d{4}-\d{2}-\d{2}$",
    DoubleType(): r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$",
}


def read_sales_files(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> DataFrame:
    """Read typed sales records. Empty, missing or malformed fields are null; extras are ignored."""
    reader = spark.read.schema(_RAW_SCHEMA).options(
        header=True, **_csv_options(separator)
    )
    return reader.csv(path).select(*map(_cast_field, GAME_SALES))


def stream_sales_files(
    spark: SparkSession,
    path: str,
    separator: str = SEPARATOR,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream sales records as files arrive in ``path``, parsed as in ``read_sales_files``."""
    reader = spark.readStream.schema(_RAW_SCHEMA).options(
        header=True, **_csv_options(separator), **file_stream_options(batch_bytes)
    )
    return reader.csv(path).select(*map(_cast_field, GAME_SALES))


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines from the archived lines."""
    return lines.filter((col("line_no") != 1) & col("line_text").rlike(r"[^\x00-\x20]"))


def parse_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse archived record lines, adding typed columns and a ``fault`` error code.

    ``fault`` is the first failed check among ``cell_count``, ``bad_date`` and ``bad_number``, or
    null if the line parses without data loss.
    """
    # With an all-string schema, a line is marked corrupt if and only if its field count is wrong.
    schema = StructType([*_RAW_SCHEMA, StructField("miscounted", StringType())])
    options = {**_csv_options(separator), "columnNameOfCorruptRecord": "miscounted"}
    parsed_record = from_csv("line_text", schema.simpleString(), options)
    error_code = (
        when(col("miscounted").isNotNull(), "cell_count")
        .when(_has_cast_failure(DateType()), "bad_date")
        .when(_has_cast_failure(DoubleType()), "bad_number")
    )
    return (
        filter_record_lines(lines)
        # The generator blocks predicate pushdown, so filters never cause a line to be parsed twice.
        .select("*", inline(array(parsed_record))).select(
            *lines.columns, *map(_cast_field, GAME_SALES), error_code.alias("fault")
        )
    )


def _csv_options(separator: str) -> dict[str, str]:
    return {"sep": separator, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def _cast_field(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType not in _CELL_PATTERNS:
        return raw_value
    is_well_formed = raw_value.rlike(_CELL_PATTERNS[field.dataType])
    return when(is_well_formed, raw_value.try_cast(field.dataType)).alias(field.name)


def _has_cast_failure(data_type: DataType) -> Column:
    cast_failures = [
        col(field.name).isNotNull() & _cast_field(field).isNull()
        for field in GAME_SALES
        if field.dataType == data_type
    ]
    return array_contains(array(*cast_failures), True)
