"""Helpers for writing output partitioned by string columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    ifnull,
    length,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tallyhouse.workspace import small_tasks

# Row limit per write task, since each task sorts its rows. This many events take about 700 MB.
TASK_ROWS = 1_500_000

# A shuffle is worthwhile once it would reduce the output file count by this factor.
_FILE_SAVING = 10


def encode_partition_value(name: str) -> Column:
    """Encode a string column for portable use in partition paths.

    A JVM under the POSIX locale cannot create local directories with non-ASCII names, so values
    containing non-ASCII characters or ``%`` are URL-encoded. Other values are unchanged.
    """
    value = col(name)
    is_path_safe = (octet_length(value) == length(value)) & ~value.contains("%")
    return when(is_path_safe, value).otherwise(url_encode(value))


def decode_partition_value(name: str) -> Column:
    """Reverse ``encode_partition_value``, restoring empty strings that Spark reads as null."""
    value = ifnull(name, lit(""))
    return when(value.contains("%"), url_decode(value)).otherwise(value)


def repartition_if_fragmented(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` only if the write would otherwise produce many small files.

    Each task writes one file per output partition it has rows for. Counting those files scans only
    the partition columns, and avoids a full shuffle of input that is already roughly clustered.
    """
    task_partitions = rows.select(
        spark_partition_id().alias("task"), *columns
    ).distinct()
    num_files, num_tasks, num_partitions = task_partitions.agg(
        count("*"), count_distinct("task"), count_distinct(*columns)
    ).first()
    # Rebalancing writes a small partition as one file and splits a very large one across tasks.
    return (
        rows.hint("rebalance", *columns)
        if num_files > _FILE_SAVING * max(num_tasks, num_partitions)
        else rows
    )


def repartition_for_write(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``repartition_if_fragmented``, but also shuffle if a task would exceed ``TASK_ROWS``.

    A ``StoredTable`` is written in small tasks, which is usually enough. However, files split only
    at row group boundaries, and a row group may hold millions of rows. In that case the rows are
    salted with a hash of ``key``.
    """
    file_counts = rows.groupBy(spark_partition_id().alias("task"), *columns).count()
    task_counts = file_counts.groupBy("task").agg(
        F.sum("count").alias("all"), F.max("count").alias("file")
    )
    with small_tasks(rows.sparkSession):
        max_task_rows, max_file_rows = task_counts.agg(
            F.max("all"), F.max("file")
        ).first()
        if (max_task_rows or 0) <= TASK_ROWS:
            return repartition_if_fragmented(rows, columns) if columns else rows
    # Rebalancing cannot split a single shuffle block, and a few salt values may hash to the same
    # partition, so leave headroom.
    salt = pmod(xxhash64(*key), lit(math.ceil(4 * max_file_rows / TASK_ROWS)))
    return (
        rows.withColumn("_piece", salt)
        .hint("rebalance", *columns, "_piece")
        .drop("_piece")
    )
