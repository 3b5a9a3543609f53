"""Streaming queries that process all available input and return their output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tallyhouse.plans.models import HISTORY_END
from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.deliveries import stream_sales_files
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import feed, rollups, scores, scoring
from tallyhouse.workspace import new_scratch_path

LIVE_SEASON = "2019-2020"


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event feed, writing each message exactly once."""
    messages = feed.ingest(
        _read_feed_stream(spark, data_dir), new_scratch_path(spark, "feed-ingest")
    ).final()
    columns = [
        "message_id",
        "sent_at",
        "event_id",
        "match_id",
        "event_type",
        "event_team",
    ]
    return messages.select(*columns, array_size("tags").alias("tag_count"))


def stream_pass_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported passes per match and team in 15-minute tumbling windows."""
    return feed.pass_windows(
        _read_feed_stream(spark, data_dir), new_scratch_path(spark, "pass-windows")
    ).final()


def stream_goal_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each goal in the feed to the goalkeeper message that confirms it, if any."""
    output_dir = new_scratch_path(spark, "goal-confirmations")
    return feed.goal_confirmations(
        _read_feed_stream(spark, data_dir), output_dir
    ).final()


def stream_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live score of each match in the feed, including corrections to stored matches."""
    stored_events = read_table(spark, data_dir, "match_events")
    output_dir = new_scratch_path(spark, "live-scores")
    return scores.match_scores(
        _read_feed_stream(spark, data_dir), stored_events, output_dir
    ).final()


def stream_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live league tables for the 2019-2020 season."""
    output_dir = new_scratch_path(spark, "live-tables")
    stream = scores.league_tables(
        _read_feed_stream(spark, data_dir), output_dir, season=LIVE_SEASON
    )
    return stream.final().drop("season")


def stream_publisher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each publisher's North American total for 2006-2015 as sales files arrive."""
    records = stream_sales_files(spark, restore_deliveries(spark, data_dir))
    return rollups.publisher_totals(
        records, new_scratch_path(spark, "publisher-totals")
    ).final()


def stream_sensor_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming readings into hourly means per site."""
    readings = stream_table(spark, data_dir, "sensor_minutes")
    return rollups.hourly_means(
        readings, new_scratch_path(spark, "hourly-means")
    ).final()


def stream_sensor_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming reading's month from weather features with a saved random forest."""
    history = read_table(spark, data_dir, "sensor_minutes").filter(
        col("unix_time") < HISTORY_END
    )
    readings = stream_table(spark, data_dir, "sensor_minutes")
    stream = scoring.score_readings(
        readings, history, new_scratch_path(spark, "live-predictions")
    )
    return stream.final().drop("top_probability")


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each deployed model's daily cyclic accuracy as predictions are logged."""
    score_log = stream_table(spark, data_dir, "model_scores")
    return rollups.model_monitor(
        score_log, new_scratch_path(spark, "model-monitor")
    ).final()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "event_feed")
