"""Jobs that maintain the stored event log and the season records derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from tallyhouse.jobs.loading import ValidationResult, merge_into, validate_and_write
from tallyhouse.operators import merging
from tallyhouse.operators.joins import build_key_filter
from tallyhouse.operators.league.audits import with_reject_reasons
from tallyhouse.operators.league.matches import (
    LEAGUE_SEASON_KEYS,
    MATCH_KEYS,
    match_results,
)
from tallyhouse.operators.league.standings import season_records
from tallyhouse.sources import folders
from tallyhouse.sources.schemas import MATCH_EVENTS
from tallyhouse.sources.store import StoredTable
from tallyhouse.sources.tables import read_event_log
from tallyhouse.workspace import materialize, persisted

_EVENT_KEY = ["event_id"]
_PARTITION_COLUMNS = ["season", "competition"]


def store_by_league(events: DataFrame, path: str) -> None:
    """Write the event log partitioned by season and competition, overwriting any previous load.

    Use ``read_event_log`` to read it and ``apply_feed`` to update it incrementally.
    """
    df = folders.repartition_for_write(
        events.select(*MATCH_EVENTS.names), _EVENT_KEY, _PARTITION_COLUMNS
    )
    StoredTable(
        events.sparkSession, path, key=_EVENT_KEY, partition_by=_PARTITION_COLUMNS
    ).write(df)


def validate_events(
    events: DataFrame, event_kinds: DataFrame, tag_names: DataFrame, path: str
) -> ValidationResult:
    """Split events into accepted and quarantined rows. ``reasons`` lists the rules a row failed."""
    checked_df = with_reject_reasons(
        folders.repartition_for_write(events, _EVENT_KEY), event_kinds, tag_names
    )
    result = validate_and_write(checked_df, array_size("reasons") == 0, path)
    return ValidationResult(result.accepted.drop("reasons"), result.quarantined)


def merge_feed(initial: DataFrame, feed: DataFrame, path: str) -> StoredTable:
    """Merge the feed into the event log at ``path``, seeding it from ``initial`` on the first run.

    The latest message for each event determines its final state.
    """
    table = StoredTable(feed.sparkSession, path, key=_EVENT_KEY)
    merge_into(table, initial, feed.drop("sent_at"), "message_id")
    return table


def get_season_records_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the season records table, keyed so that individual league seasons can be replaced."""
    return StoredTable(spark, path, key=LEAGUE_SEASON_KEYS)


def store_records(events: DataFrame, path: str) -> None:
    """Compute season records from the full event log and write them to the table at ``path``."""
    get_season_records_table(events.sparkSession, path).write(
        season_records(match_results(events))
    )


def refresh_records(events: DataFrame, feed: DataFrame, path: str) -> DataFrame:
    """Recompute records for the league seasons affected by the feed and return their keys.

    A correction affects both the event's new and previous league season, so ``events`` must be
    the log from before this feed was merged.
    """
    records_table = get_season_records_table(events.sparkSession, path)
    if records_table.version() is None:
        raise FileNotFoundError(f"No season records to refresh under {path}")
    lookup_cols = ["event_id", "message_id", *LEAGUE_SEASON_KEYS]
    score_cols = ["event_id", "message_id", *MATCH_KEYS, "event_team", "tags"]
    log_df = merging.to_merged_schema(events, "message_id")
    with (
        persisted(
            merging.get_latest_per_key(
                feed.select(*score_cols), _EVENT_KEY, "message_id"
            )
        ) as latest_df,
        persisted(
            build_key_filter(latest_df.select(*_EVENT_KEY))(log_df.select(*lookup_cols))
        ) as existing_df,
        persisted(
            merging.filter_applicable_changes(
                existing_df, latest_df, _EVENT_KEY, "message_id"
            )
        ) as updates_df,
    ):
        season_keys_df = updates_df.select(*LEAGUE_SEASON_KEYS).union(
            existing_df.select(*LEAGUE_SEASON_KEYS)
        )
        affected_seasons_df = materialize(season_keys_df.distinct(), "affected-seasons")
        season_events_df = build_key_filter(affected_seasons_df)(
            log_df.select(*score_cols, "action")
        )
        merged_df = merging.upsert_changes(season_events_df, updates_df, _EVENT_KEY)
        records_table.replace(
            season_records(match_results(merged_df)), cleared=affected_seasons_df
        )
    return affected_seasons_df


def apply_feed(feed: DataFrame, log_path: str, records_path: str | None = None) -> None:
    """Merge a feed batch into a stored event log and optionally refresh its season records.

    Records are refreshed first because they need the pre-merge log. This makes the job
    idempotent: rerunning it after an interruption or a completed run gives the same result.
    """
    if StoredTable(feed.sparkSession, log_path).version() is None:
        raise FileNotFoundError(f"No stored event log under {log_path}")
    log_df = read_event_log(feed.sparkSession, log_path)
    if records_path:
        refresh_records(log_df, feed, records_path)
    merge_feed(log_df, feed, log_path)
