"""Collapse duplicate rows into one row with a count, so heavy duplication cannot skew a task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

COPY_COUNT_COL = "_copies"
CHUNK_COL = "_lot"

_MAX_COPIES_PER_CHUNK = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``COPY_COUNT_COL``."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPY_COUNT_COL))


def split_counts_into_chunks(df: DataFrame) -> DataFrame:
    """Split large counts from ``count_duplicates`` across rows distinguished by ``CHUNK_COL``."""
    chunk_offsets = sequence(
        lit(0), col(COPY_COUNT_COL) - 1, lit(_MAX_COPIES_PER_CHUNK)
    )
    chunk_size = least(col(COPY_COUNT_COL) - col(CHUNK_COL), lit(_MAX_COPIES_PER_CHUNK))
    return df.withColumn(CHUNK_COL, explode(chunk_offsets)).withColumn(
        COPY_COUNT_COL, chunk_size
    )


def explode_chunks(chunks: DataFrame) -> DataFrame:
    """Expand the output of ``split_counts_into_chunks`` back into individual rows."""
    return chunks.withColumn(
        COPY_COUNT_COL, explode(sequence(lit(1), COPY_COUNT_COL))
    ).drop(COPY_COUNT_COL, CHUNK_COL)
