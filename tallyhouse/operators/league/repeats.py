"""Detect duplicate events logged under different ids and measure their impact on match scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from tallyhouse.functions.football import DEFAULT_EVENT_RULES, EventRules
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.league.matches import GOAL_COLUMNS, MATCH_KEYS, match_results
from tallyhouse.sources.schemas import MATCH_EVENTS
from tallyhouse.workspace import materialize

_DEDUP_COLUMNS = [name for name in MATCH_EVENTS.names if name != "event_id"]


def repeats(events: DataFrame) -> DataFrame:
    """Return events that duplicate one with a lower id, with the lowest id as ``original_event_id``.

    Only event hashes are shuffled. The few events sharing a hash are then compared on every
    column except ``event_id``.
    """
    content = struct(*_DEDUP_COLUMNS)
    content_hash = xxhash64(*_DEDUP_COLUMNS)
    duplicate_hashes = (
        events.groupBy(content_hash.alias("fingerprint"))
        .count()
        .filter(col("count") > 1)
    )
    duplicate_hashes = broadcast_if_small(materialize(duplicate_hashes, "fingerprints"))
    candidates = events.join(
        duplicate_hashes, content_hash == col("fingerprint"), "left_semi"
    )
    candidates = materialize(
        candidates.select("event_id", content.alias("content")), "suspects"
    )
    originals = candidates.groupBy("content").agg(
        F.min("event_id").alias("original_event_id")
    )
    return (
        candidates.join(materialize(originals, "originals"), "content")
        .filter(col("event_id") != col("original_event_id"))
        .select("event_id", "original_event_id", "content.*")
    )


def get_duplicates_with_scores(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Return each duplicate with ``inflates_score`` and its match score before and after deduplication."""
    duplicates = materialize(repeats(events), "repeats")
    duplicate_goals = match_results(duplicates, rules).toDF(
        *MATCH_KEYS, "home_excess", "away_excess"
    )
    corrected = (
        (col(f"{side}_team_goals") - col(f"{side}_excess")).alias(
            f"corrected_{side}_goals"
        )
        for side in ("home", "away")
    )
    scores = (
        match_results(events, rules)
        .join(duplicate_goals, MATCH_KEYS)
        .select(*MATCH_KEYS, *GOAL_COLUMNS, *corrected)
    )
    inflates_score = (rules.scores_for_home() | rules.scores_for_away()).eqNullSafe(
        True
    )
    return duplicates.join(materialize(scores, "inflated-scores"), MATCH_KEYS).select(
        "event_id",
        "original_event_id",
        *MATCH_KEYS,
        inflates_score.alias("inflates_score"),
        *scores.columns[len(MATCH_KEYS) :],
    )
