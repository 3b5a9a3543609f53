"""Helpers for starting streaming queries with append or upsert sinks.

Each stream owns a directory that holds its checkpoint and tables. When restarted on the same
directory, it resumes from the checkpoint with exactly-once semantics. ``every`` is the trigger
interval, such as ``"1 minute"``; without it, the stream processes the available data and stops.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.store import StoredTable
from tallyhouse.workspace import default_settings

# Late data is never dropped, so state never expires. Keep it on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def start_append_stream(
    df: DataFrame, folder: str, every: str | None = None
) -> StreamingTable:
    """Append the stream to the Parquet table ``<folder>/table``."""
    spark, path = df.sparkSession, f"{folder}/table"
    query = _start_query(
        spark, df.writeStream.format("parquet").option("path", path), folder, every
    )
    return StreamingTable(query, lambda: spark.read.schema(df.schema).parquet(path))


def start_aggregate_stream(
    agg_df: DataFrame,
    key: Sequence[str],
    folder: str,
    every: str | None = None,
    bucket_by: str | None = None,
) -> StreamingTable:
    """Upsert a streaming aggregation into ``<folder>/table``, writing only the changed groups.

    Tables that grow over time should be bucketed by time to avoid rewriting historical data.
    """
    spark = agg_df.sparkSession
    path = f"{folder}/table"
    table = StoredTable(spark, path, key=key, bucket_by=bucket_by, schema=agg_df.schema)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        if table.has_version(version):
            # This replayed batch is already written, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.replace(batch_df, version=version)

    return StreamingTable(
        for_each_batch(agg_df, upsert_batch, folder, every), table.read
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and the 1-based table version to write.

    A batch that is replayed after a restart has the same rows and the same version.
    """
    writer = df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    return _start_query(df.sparkSession, writer, folder, every)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    # A streaming query copies the session config when it starts.
    with default_settings(spark, _ROCKSDB_STATE_CONF):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
