"""Queries and jobs that store, update and audit the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if, explode, lit

from tallyhouse.functions.football import DEFAULT_EVENT_RULES, has_tags
from tallyhouse.jobs import event_log as jobs
from tallyhouse.jobs import league
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.operators.league import audits, repeats
from tallyhouse.operators.league.matches import LEAGUE_SEASON_KEYS, MATCH_KEYS
from tallyhouse.sources.tables import read_event_log, read_table
from tallyhouse.workspace import new_scratch_path

SECOND_DELIVERY = "2019-09-01"


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the event log for tools that cannot read arrays and structs."""
    coordinates = [
        col(f"{endpoint}_position.{axis}").alias(f"{endpoint}_{axis}")
        for endpoint in ("start", "end")
        for axis in ("x", "y")
    ]
    tags = array_join("tags", ",").alias("tag_list")
    events = _read_events(spark, data_dir)
    return events.select(
        "event_id", *MATCH_KEYS, "event_type", "event_team", tags, *coordinates
    )


def event_tag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-event flags for the tags used by the goal and pass rules."""
    rules = DEFAULT_EVENT_RULES
    return _read_events(spark, data_dir).select(
        "event_id",
        has_tags(rules.accurate_tag).alias("accurate"),
        has_tags(rules.goal_tag, rules.accurate_tag).alias("accurate_goal"),
        has_tags(rules.own_goal_tag).alias("own_goal"),
    )


def match_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, passes and shots per match ID to help detect partially logged matches."""
    return (
        _read_events(spark, data_dir)
        .groupBy("match_id")
        .agg(
            count("*").alias("events"),
            count_if(DEFAULT_EVENT_RULES.is_pass()).alias("passes"),
            count_if(DEFAULT_EVENT_RULES.is_shot()).alias("shots"),
        )
    )


def event_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by season and competition, and summarize the stored data."""
    path = new_scratch_path(spark, "event-log")
    jobs.store_by_league(_read_events(spark, data_dir), path)
    return audits.summarize_event_log(read_event_log(spark, path))


def event_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log and return one row per quarantined event and failed rule."""
    path = new_scratch_path(spark, "validated-events")
    event_kinds, tag_names = (
        read_table(spark, data_dir, name) for name in ("event_kinds", "tag_names")
    )
    rejects = jobs.validate_events(
        _read_events(spark, data_dir), event_kinds, tag_names, path
    ).quarantined
    return rejects.select("event_id", "match_id", explode("reasons").alias("reason"))


def event_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the log and return each event with its message ID and merge action."""
    feed = read_table(spark, data_dir, "event_feed")
    path = new_scratch_path(spark, "merged-events")
    merged = jobs.merge_feed(_read_events(spark, data_dir), feed, path)
    return merged.read().select(
        "event_id",
        "match_id",
        *LEAGUE_SEASON_KEYS,
        "event_type",
        "event_team",
        "event_player_id",
        "event_time",
        array_join("tags", ",").alias("tag_list"),
        "message_id",
        "action",
    )


def season_records_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the season records, refresh them from the feed, and flag the recomputed rows."""
    events = _read_events(spark, data_dir)
    path = new_scratch_path(spark, "season-records")
    jobs.store_records(events, path)
    affected_seasons = jobs.refresh_records(
        events, read_table(spark, data_dir, "event_feed"), path
    )
    records = jobs.get_season_records_table(spark, path).read()
    refresh_flags = affected_seasons.withColumn("refreshed", lit(True))
    return records.join(refresh_flags, LEAGUE_SEASON_KEYS, "left").fillna(
        {"refreshed": False}
    )


def stored_log_report_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the log, upsert two feed batches, and publish all league tables after each ``stage``.

    Every report reads the stored log using only its path. The last stage writes all league reports.
    """
    folder = folder or new_scratch_path(spark, "league-archive")
    log_path = f"{folder}/log"
    feed = read_table(spark, data_dir, "event_feed")
    is_first_batch = col("sent_at") < lit(SECOND_DELIVERY).cast("timestamp_ntz")

    def publish_stage(stage: int) -> DataFrame:
        path = f"{folder}/stage-{stage}/league_tables_all"
        tables = league.publish_tables(read_event_log(spark, log_path), path)
        return tables.select(lit(stage).alias("stage"), "*")

    jobs.store_by_league(_read_events(spark, data_dir), log_path)
    published = publish_stage(0)
    for stage, batch in enumerate(
        (feed.filter(is_first_batch), feed.filter(~is_first_batch)), start=1
    ):
        jobs.apply_feed(batch, log_path)
        published = published.union(publish_stage(stage))
    output = ReportFolder(spark, f"{folder}/stage-{stage}")
    league.write_league_reports(read_event_log(spark, log_path), output)
    league.write_best_teams(output)
    return published


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events logged under different IDs, with the logged and corrected scores."""
    return repeats.get_duplicates_with_scores(_read_events(spark, data_dir))


def goal_log_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches where scorer events and goalkeeper events give different scores."""
    return audits.goal_log_mismatches(_read_events(spark, data_dir))


def round_robin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each season is a complete double round-robin, meaning its table is final."""
    return audits.check_fixture_completeness(_read_events(spark, data_dir))


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tag usage by event type as a basis for the goal and pass rules."""
    return audits.tag_usage(
        _read_events(spark, data_dir), read_table(spark, data_dir, "tag_names")
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and match counts per league season, per league and overall."""
    return audits.estimate_coverage(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")
