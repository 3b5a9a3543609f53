"""Exact deduplication that handles heavy hitters separately, using only DataFrame operations.

A Misra-Gries sketch finds potentially frequent digests without shuffling any rows. Their exact
counts and the ids to keep are then computed and broadcast, so their rows are resolved map-side.
Only rows with the remaining digests are shuffled, and none of those digests is a hot key.

Texts must be identical to match, with null treated as empty. The row with the largest id is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sha2,
    spark_partition_id,
)

from tallyhouse.llm.columns import temp_column_name, text_or_empty
from tallyhouse.workspace import materialize

COUNTERS = 2048

# Per-task sketches are merged in two stages: first by this many tasks, then by a single task.
_MERGE_PARTITIONS = 128


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each row.

    Texts are read once regardless of length, and other columns are ignored. A null id ranks below
    any other. Rows with the same id and text each count toward ``group_size`` and get the same
    ``kept`` value. Empty input gives an empty result.
    """
    digests = docs.select(col(doc_id).alias("id"), _hash_text(text).alias("digest"))
    digests = materialize(digests, "digests")
    hot_keys = broadcast(heavy_hitters(digests, counters))
    long_tail = digests.join(hot_keys, "digest", "left_anti")
    resolved = digests.join(hot_keys, "digest").unionByName(
        long_tail.join(_group_by_digest(long_tail), "digest")
    )
    return resolved.select(
        col("id").alias(doc_id),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Keep the full row with the largest id for each distinct text. Ties are broken arbitrarily."""
    digest_col, hot_key_col, keep_id_col, rank_col = (
        temp_column_name() for _ in range(4)
    )
    hashed = docs.withColumn(digest_col, _hash_text(text))
    digests = materialize(
        hashed.select(doc_id, digest_col).toDF("id", "digest"), "digests"
    )
    hot_keys = heavy_hitters(digests, counters).select("digest", "keep_id")
    is_duplicate = (col(digest_col) == col(hot_key_col)) & ~col(doc_id).eqNullSafe(
        col(keep_id_col)
    )
    filtered = hashed.join(
        broadcast(hot_keys.toDF(hot_key_col, keep_id_col)), is_duplicate, "left_anti"
    )
    window = Window.partitionBy(digest_col).orderBy(desc(doc_id))
    ranked = filtered.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, rank_col)


def heavy_hitters(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of frequent digests in ``(id, digest)`` rows.

    The result has at most ``counters`` rows, which bounds the broadcast size. It includes every
    duplicated digest that accounts for more than ``7 / counters`` of the input.

    Spark's top-k sketch is a mergeable Misra-Gries summary: a fixed number of counters that are all
    decremented when a new digest arrives and none is free. Each task maintains its own sketch.
    """
    limit = lit(counters)
    partial_sketch = call_function("approx_top_k_accumulate", col("digest"), limit)
    merged_sketch = call_function("approx_top_k_combine", col("summary"), limit)
    top_k = call_function("approx_top_k_estimate", col("summary"), limit)
    candidates = (
        digests.select(
            "digest", (spark_partition_id() % _MERGE_PARTITIONS).alias("merger")
        )
        .groupBy("merger")
        .agg(partial_sketch.alias("summary"))
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"))
        .select(explode(top_k["item"]).alias("digest"))
    )
    verified = _group_by_digest(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return materialize(verified.filter(col("group_size") > 1), "heavy-hitters")


def _hash_text(text: str) -> Column:
    return sha2(text_or_empty(text), 256)


def _group_by_digest(digests: DataFrame) -> DataFrame:
    aggregates = F.max("id").alias("keep_id"), count("*").alias("group_size")
    return digests.groupBy("digest").agg(*aggregates)
