"""Streaming jobs over the live feed that deduplicate redelivered messages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from tallyhouse.functions.football import DEFAULT_EVENT_RULES, EventRules
from tallyhouse.operators.league import feed as reports
from tallyhouse.sources.store import StoredTable, range_bucket_expr
from tallyhouse.streaming.runner import (
    StreamingTable,
    start_append_stream,
    for_each_batch,
    start_aggregate_stream,
)
from tallyhouse.workspace import persisted

_CONFIRMATION_SCHEMA = "message_id long, event_id long, match_id long, keeper_message_id long, confirmed boolean"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``. State holds only the IDs and never expires.

    Spark shuffles all duplicates of an ID to one task. Deduplicating each Arrow batch before
    the shuffle keeps a heavily repeated message from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["message_id"], return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["message_id"]
    )


def ingest(feed: DataFrame, folder: str, every: str | None = None) -> StreamingTable:
    """Store every raw message exactly once, including corrections."""
    return start_append_stream(deduplicate_messages(feed), folder, every)


def pass_windows(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    rules: EventRules = DEFAULT_EVENT_RULES,
) -> StreamingTable:
    """Maintain pass counts per team, match and 15-minute window."""
    windows = reports.pass_windows(
        deduplicate_messages(reports.extract_pass_messages(feed, rules))
    )
    day_bucket = range_bucket_expr("unix_date(date(window_start))", 1)
    return start_aggregate_stream(
        windows, ["window_start", "match_id", "team"], folder, every, day_bucket
    )


def goal_confirmations(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    rules: EventRules = DEFAULT_EVENT_RULES,
) -> StreamingTable:
    """Maintain a table matching each goal message to the goalkeeper message that confirms it.

    A late-arriving goalkeeper message can confirm a goal or supersede its current confirmation,
    so the few relevant messages are stored by match and minute. Each micro-batch recomputes only
    the goals within one minute of its messages, using goalkeeper messages within two minutes.
    """
    spark = feed.sparkSession
    minute = floor(
        col("sent_micros") / (reports.CONFIRMATION_WINDOW_SECONDS * 1_000_000)
    )
    signal_stream = reports.extract_goal_signals(feed, rules).withColumn(
        "minute", minute
    )
    signals_table = StoredTable(
        spark,
        f"{folder}/signals",
        key=["match_id", "minute", "message_id"],
        bucket_by=range_bucket_expr("minute", 24 * 60),
    )
    goals_table = StoredTable(
        spark,
        f"{folder}/table",
        key=["message_id"],
        bucket_by=range_bucket_expr("message_id", 2**26),
        schema=_CONFIRMATION_SCHEMA,
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with persisted(batch_df.distinct()) as new_signals:
            signals_table.replace(new_signals, version=version)
            nearby_df = signals_table.read(
                keys=_get_surrounding_minutes(new_signals, 2)
            )
            affected_df = nearby_df.join(
                _get_surrounding_minutes(new_signals, 1),
                ["match_id", "minute"],
                "left_semi",
            )
            confirmations = reports.confirm_goals(
                affected_df.filter("is_goal"), nearby_df.filter("NOT is_goal")
            )
            goals_table.replace(confirmations, version=version)

    return StreamingTable(
        for_each_batch(signal_stream, process_batch, folder, every), goals_table.read
    )


def _get_surrounding_minutes(signals: DataFrame, radius: int) -> DataFrame:
    minutes = explode(sequence(col("minute") - radius, col("minute") + radius))
    return signals.select("match_id", minutes.alias("minute")).distinct()
