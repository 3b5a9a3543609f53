"""Upsert sequenced change records into a target table.

A merged table tracks the provenance of each row. Its sequence column holds the sequence number of
the last applied change, and ``action`` is ``inserted``, ``updated`` or ``kept`` (never changed).
Only a higher sequence number replaces a row, so duplicate and stale changes have no effect.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import top_n_per_group


def get_latest_per_key(
    changes: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``sequence_col`` value (nulls last)."""
    return top_n_per_group(changes, keys, [desc(sequence_col)], 1, "_newness").drop(
        "_newness"
    )


def to_merged_schema(target: DataFrame, sequence_col: str) -> DataFrame:
    """Conform ``target`` to the merged table schema, whether or not it has been merged before."""
    if sequence_col in target.columns:
        return target.fillna({"action": "kept"})
    return target.withColumns(
        {sequence_col: lit(None).cast("long"), "action": lit("kept")}
    )


def filter_applicable_changes(
    target: DataFrame, latest_changes: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the changes that add a key or supersede rows in a merged table, with their ``action``.

    Only the key and sequence columns of ``target`` are read. ``latest_changes`` must have one row
    per key and should be cached.
    """
    # Spark pushes a broadcast join below the aggregation. A shuffle join runs after it, when
    # skewed keys have already been reduced to one row each.
    target_sequences = (
        target.groupBy(*keys)
        .agg(F.max(sequence_col).alias("_held"), lit("updated").alias("action"))
        .join(broadcast_if_small(latest_changes.select(*keys)), list(keys), "left_semi")
    )
    return (
        latest_changes.join(target_sequences, list(keys), "left")
        .filter(isnull("_held") | (col("_held") < col(sequence_col)))
        .fillna({"action": "inserted"})
        .select(*latest_changes.columns, "action")
    )


def upsert_changes(
    target: DataFrame, applicable_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert each change, replacing all target rows with its key or inserting it if none match.

    Only updated keys are joined to ``target``, which is not shuffled as long as those keys are few
    enough to broadcast. ``applicable_changes`` should be cached.
    """
    updated_keys = broadcast_if_small(
        applicable_changes.filter(col("action") == "updated").select(*keys)
    )
    unchanged_rows = target.join(updated_keys, list(keys), "left_anti")
    return unchanged_rows.select(*target.columns).unionByName(applicable_changes)
