"""Validation and merge steps shared by the sales and event load jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.operators import merging
from tallyhouse.sources.folders import repartition_for_write
from tallyhouse.sources.store import StoredTable
from tallyhouse.workspace import persisted, small_tasks


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and quarantined outputs of a validation. Each input row is in exactly one."""

    accepted: DataFrame
    quarantined: DataFrame


def validate_and_write(df: DataFrame, is_valid: Column, path: str) -> ValidationResult:
    """Write rows partitioned by ``verdict`` (accepted or quarantined) in one pass and commit."""
    table = StoredTable(df.sparkSession, path, partition_by=["verdict"])
    table.write(
        df.withColumn("verdict", when(is_valid, "accepted").otherwise("quarantined"))
    )
    stored_df = table.read()
    splits = (
        stored_df.filter(col("verdict") == verdict)
        for verdict in ("accepted", "quarantined")
    )
    return ValidationResult(*(split_df.drop("verdict") for split_df in splits))


def merge_into(
    table: StoredTable, initial: DataFrame, changes: DataFrame, sequence_col: str
) -> None:
    """Upsert the latest change for each key into a keyed table.

    The first merge writes ``initial`` with the changes applied. Subsequent merges ignore
    ``initial``, look up only the changed keys and write only the changed rows.
    """
    key_cols = table.key
    with (
        small_tasks(changes.sparkSession),
        persisted(
            merging.get_latest_per_key(changes, key_cols, sequence_col)
        ) as latest_df,
    ):
        if table.version() is not None:
            existing_df = merging.to_merged_schema(
                table.read(keys=latest_df.select(*key_cols)), sequence_col
            )
            table.replace(
                merging.filter_applicable_changes(
                    existing_df, latest_df, key_cols, sequence_col
                )
            )
            return
        existing_df = merging.to_merged_schema(initial, sequence_col)
        with persisted(
            merging.filter_applicable_changes(
                existing_df, latest_df, key_cols, sequence_col
            )
        ) as updates_df:
            table.write(
                merging.upsert_changes(
                    repartition_for_write(existing_df, key_cols), updates_df, key_cols
                )
            )
