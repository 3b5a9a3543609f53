"""Live match scores and league tables from a feed of new and corrected events.

A correction can remove a goal or move an event to another match, but streaming aggregations do
not support retractions. A ledger therefore tracks each feed event's current score contribution.
Each micro-batch subtracts its events' old entries and adds the new ones; no match is counted twice.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from tallyhouse.functions.football import DEFAULT_EVENT_RULES, EventRules
from tallyhouse.operators.league import standings
from tallyhouse.operators.league.matches import (
    GOAL_COLUMNS,
    LEAGUE_SEASON_KEYS,
    MATCH_KEYS,
    with_goal_counts,
    filter_league_season,
)
from tallyhouse.operators.merging import to_merged_schema, get_latest_per_key
from tallyhouse.sources.folders import repartition_for_write
from tallyhouse.sources.store import StoredTable, range_bucket_expr
from tallyhouse.streaming.runner import StreamingTable, for_each_batch
from tallyhouse.workspace import persisted, small_tasks

BUCKET_ROWS = 1_000_000

# Cap the bucket count so directories can be listed in one call. Larger histories get larger buckets.
_HISTORY_BUCKETS = 2**16
_MATCH_AND_GOALS = """
    match_id long, competition string, season string, home_team string, away_team string,
    home_team_goals long, away_team_goals long
"""


class ScoreStore:
    """Stores the ledger of feed events and the scores of the affected matches in one directory.

    ``history`` is the event log that predates the feed. It is read only on the first run, to
    backfill ledger entries and scores into ID-range buckets of about ``bucket_rows`` rows. Each
    micro-batch then reads only the buckets for its corrected events and newly affected matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | None = None,
        rules: EventRules = DEFAULT_EVENT_RULES,
        bucket_rows: int = BUCKET_ROWS,
    ):
        ledger_schema = f"event_id long, message_id long, {_MATCH_AND_GOALS}"
        score_schema = f"{_MATCH_AND_GOALS}, events long, in_feed boolean"
        self._ledger = _create_id_bucketed_table(
            spark, f"{folder}/ledger", "event_id", bucket_rows, ledger_schema
        )
        self._scores = _create_id_bucketed_table(
            spark, f"{folder}/scores", "match_id", bucket_rows, score_schema
        )
        self._spark = spark
        self._rules = rules
        self._history = (
            None
            if history is None
            else _HistoryTables(history, folder, rules, bucket_rows)
        )

    def apply(self, messages: DataFrame, version: int) -> None:
        """Apply a batch of messages. Idempotent per version, even after a partial write."""
        with (
            small_tasks(self._spark),
            persisted(_build_ledger_entries(messages, self._rules)) as batch_entries,
            persisted(
                self._entries_before(
                    batch_entries.select("event_id").distinct(), version
                )
            ) as old_entries,
        ):
            self._ledger.replace(
                _get_latest_entries(old_entries.unionByName(batch_entries)),
                version=version,
            )
            new_entries = self._ledger.written_in(version)
            deltas = (
                _compute_score_deltas(new_entries, 1)
                .union(_compute_score_deltas(old_entries, -1))
                .union(_compute_score_deltas(batch_entries, 0, True))
            )
            with (
                persisted(_sum_score_deltas(deltas)) as match_deltas,
                persisted(
                    self._scores.read(match_deltas.select("match_id"), version)
                ) as before,
            ):
                self._scores.replace(
                    self._scores_after(before, match_deltas), version=version
                )

    def results(self, fed_only: bool = False) -> DataFrame:
        """Return the scores of affected matches that have at least one event.

        With ``fed_only``, include only match IDs that appear in the feed.
        """
        scores = self._scores.read()
        return _select_match_results(scores.filter("in_feed") if fed_only else scores)

    def results_changed(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the (before, after) results of the matches updated by ``version``."""
        after = self._scores.written_in(version)
        return _select_match_results(
            self._scores.read(after.select("match_id"), version)
        ), _select_match_results(after)

    def league_seasons_changed(self, version: int) -> DataFrame:
        """Return the league seasons that have a score written by ``version``."""
        return self._scores.written_in(version).select(*LEAGUE_SEASON_KEYS).distinct()

    def _entries_before(self, event_ids: DataFrame, version: int) -> DataFrame:
        entries = self._ledger.read(keys=event_ids, before=version)
        if self._history is None:
            return entries
        return _get_latest_entries(
            entries.unionByName(self._history.entries.read(keys=event_ids))
        )

    def _scores_after(self, before: DataFrame, match_deltas: DataFrame) -> DataFrame:
        if self._history is not None:
            new_match_ids = match_deltas.select("match_id").join(
                before, "match_id", "left_anti"
            )
            before = before.unionByName(self._history.scores.read(keys=new_match_ids))
        # A match ID has one row per spelling of its team names, so propagate the flag to all rows.
        id_in_feed = bool_or("in_feed").over(Window.partitionBy("match_id"))
        return _sum_score_deltas(before.unionByName(match_deltas)).withColumn(
            "in_feed", id_in_feed
        )


class _HistoryTables:
    """Immutable ledger entries and scores backfilled from the event log that predates the feed."""

    def __init__(
        self, events: DataFrame, folder: str, rules: EventRules, bucket_rows: int
    ):
        entries = _build_ledger_entries(to_merged_schema(events, "message_id"), rules)
        self.entries = _store_if_absent(
            entries, f"{folder}/past-ledger", "event_id", bucket_rows
        )
        with persisted(
            _sum_score_deltas(_compute_score_deltas(self.entries.read(), 1))
        ) as scores:
            self.scores = _store_if_absent(
                scores, f"{folder}/past-scores", "match_id", bucket_rows
            )


def match_scores(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    every: str | None = None,
    rules: EventRules = DEFAULT_EVENT_RULES,
) -> StreamingTable:
    """Maintain the score of every match in the feed, including its events from ``history``."""
    score_store = ScoreStore(feed.sparkSession, folder, history, rules)
    query = for_each_batch(feed, score_store.apply, folder, every)
    return StreamingTable(query, lambda: score_store.results(fed_only=True))


def league_tables(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    season: str | None = None,
    rules: EventRules = DEFAULT_EVENT_RULES,
) -> StreamingTable:
    """Incrementally maintain league tables from feed events.

    Each micro-batch retracts its matches' old results from the stored tables, adds the new ones
    and re-ranks only the affected leagues. It reads only the score buckets for those matches.
    """
    spark = feed.sparkSession
    score_store = ScoreStore(spark, folder, rules=rules)
    schema = standings.league_tables(score_store.results()).schema
    season_bucket = range_bucket_expr("xxhash64(season)", 1)
    standings_table = StoredTable(
        spark,
        f"{folder}/table",
        key=LEAGUE_SEASON_KEYS,
        bucket_by=season_bucket,
        schema=schema,
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        score_store.apply(batch_df, version)
        old_results, new_results = (
            filter_league_season(results, season)
            for results in score_store.results_changed(version)
        )
        with persisted(
            filter_league_season(score_store.league_seasons_changed(version), season)
        ) as changed_keys:
            updated_df = standings.update_league_tables(
                standings_table.read(changed_keys, version), old_results, new_results
            )
            standings_table.replace(updated_df, cleared=changed_keys, version=version)

    return StreamingTable(
        for_each_batch(feed, process_batch, folder, every), standings_table.read
    )


def _create_id_bucketed_table(
    spark: SparkSession, path: str, key: str, width: int, schema: str
) -> StoredTable:
    return StoredTable(
        spark, path, key=[key], bucket_by=range_bucket_expr(key, width), schema=schema
    )


def _store_if_absent(
    rows: DataFrame, path: str, key: str, bucket_rows: int
) -> StoredTable:
    """Write ``rows`` bucketed by equal-width ranges of ``key``, unless the table already exists."""
    spark = rows.sparkSession
    if StoredTable(spark, path).version() is None:
        row_count, min_id, max_id = rows.agg(count("*"), F.min(key), F.max(key)).first()
        num_buckets = min(math.ceil(row_count / bucket_rows), _HISTORY_BUCKETS)
        bucket_by = (
            f"{key} div {(max_id - min_id) // num_buckets + 1 if row_count else 1}"
        )
        repartitioned_df = repartition_for_write(
            rows.withColumn("bucket", expr(bucket_by)), [key], ["bucket"]
        )
        StoredTable(spark, path, key=[key], bucket_by=bucket_by).write(
            repartitioned_df.drop("bucket")
        )
    return StoredTable(spark, path)


def _build_ledger_entries(events: DataFrame, rules: EventRules) -> DataFrame:
    goal_cols = (col(name).cast("long") for name in GOAL_COLUMNS)
    return with_goal_counts(events, rules).select(
        "event_id", "message_id", *MATCH_KEYS, *goal_cols
    )


def _select_match_results(scores: DataFrame) -> DataFrame:
    return scores.filter(col("events") > 0).select(*MATCH_KEYS, *GOAL_COLUMNS)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return get_latest_per_key(entries, ["event_id"], "message_id")


def _compute_score_deltas(
    entries: DataFrame, sign: int, in_feed: bool = False
) -> DataFrame:
    """Return score deltas that add entries (1), retract them (-1) or only flag the match (0)."""
    goal_cols = ((col(name) * sign).alias(name) for name in GOAL_COLUMNS)
    return entries.select(
        *MATCH_KEYS,
        *goal_cols,
        lit(sign).alias("events"),
        lit(in_feed).alias("in_feed"),
    )


def _sum_score_deltas(deltas: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in [*GOAL_COLUMNS, "events"])
    return deltas.groupBy(*MATCH_KEYS).agg(*totals, bool_or("in_feed").alias("in_feed"))
