"""Match play analytics: top scorers, score timelines, possession spells and pass networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tallyhouse.functions.football import (
    HALVES,
    DEFAULT_EVENT_RULES,
    EventRules,
    is_team_in_match,
)
from tallyhouse.functions.numeric import flag
from tallyhouse.operators.league.matches import LEAGUE_SEASON_KEYS, MATCH_KEYS
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.sequences import (
    SLICE_ROWS,
    collapse_runs,
    with_next_row,
    with_running_totals,
)
from tallyhouse.workspace import materialize

_PERIOD_KEYS = ["match_id", "event_period"]
_EVENT_ORDER = ["event_time", "event_id"]


def top_scorers(
    events: DataFrame, count: int = 10, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Return the top ``count`` scorers in each league season, excluding own goals."""
    scorers = (
        events.filter(
            rules.is_player_goal() & is_team_in_match() & isnotnull("event_player_id")
        )
        .groupBy(*LEAGUE_SEASON_KEYS, "event_player_id")
        .agg(
            F.count("*").alias("goals"),
            count_distinct("match_id").alias("scoring_matches"),
        )
    )
    ranked = top_n_per_group(
        scorers, LEAGUE_SEASON_KEYS, [desc("goals"), "event_player_id"], count
    )
    return ranked.select(
        *LEAGUE_SEASON_KEYS, "pos", "event_player_id", "goals", "scoring_matches"
    )


def build_score_timeline(
    events: DataFrame,
    rules: EventRules = DEFAULT_EVENT_RULES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return one row per goal with its match, the credited team and the running score.

    Goals are ordered by period, time and id, with nulls last. They are a tiny fraction of the
    event log, so they are materialized first to scan the log only once.
    """
    is_home_goal = rules.scores_for_home()
    is_away_goal = rules.scores_for_away()
    goals = events.filter(is_home_goal | is_away_goal).select(
        *MATCH_KEYS,
        "event_id",
        "event_period",
        "event_time",
        when(is_home_goal, col("home_team"))
        .otherwise(col("away_team"))
        .alias("scoring_team"),
        rules.is_own_goal().alias("own_goal"),
        flag(is_home_goal).alias("for_home"),
        flag(is_away_goal).alias("for_away"),
    )
    order_by = [asc_nulls_last(name) for name in ("event_period", *_EVENT_ORDER)]
    score_increments = {"home_score": col("for_home"), "away_score": col("for_away")}
    timeline = with_running_totals(
        materialize(goals, "goals"), MATCH_KEYS, order_by, score_increments, slice_rows
    )
    return timeline.drop("for_home", "for_away")


def possession_spells(
    events: DataFrame,
    rules: EventRules = DEFAULT_EVENT_RULES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return one row per run of consecutive events by the same team within a half."""
    in_play_events = _filter_in_play_events(events).select(
        *_PERIOD_KEYS,
        *_EVENT_ORDER,
        col("event_team").alias("team"),
        lit(1).alias("events"),
        flag(rules.is_pass()).alias("passes"),
        col("event_time").alias("end_time"),
        rules.is_shot().eqNullSafe(True).alias("has_shot"),
    )
    aggregations = {
        "events": F.sum,
        "passes": F.sum,
        "end_time": F.max,
        "has_shot": F.max,
    }
    return collapse_runs(
        in_play_events, _PERIOD_KEYS, _EVENT_ORDER, "team", aggregations, slice_rows
    ).select(
        col("event_id").alias("first_event_id"),
        *_PERIOD_KEYS,
        "team",
        "events",
        "passes",
        col("event_time").alias("start_time"),
        "end_time",
        "has_shot",
    )


def pass_links(
    events: DataFrame,
    rules: EventRules = DEFAULT_EVENT_RULES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Count the ``passes`` from each ``sender`` to each ``receiver``.

    The log has no receiver field, so a successful pass is attributed to the teammate on the next
    event in the half. ``league`` and ``squad`` are hashes of a competition and a team the pair shared.
    """
    in_play_events = _filter_in_play_events(events).select(
        *_PERIOD_KEYS,
        *_EVENT_ORDER,
        "event_team",
        "event_player_id",
        rules.is_successful_pass().alias("arrived"),
        xxhash64("competition").alias("league"),
    )
    sender = col("event_player_id")
    receiver = col("next.event_player_id")
    is_same_team = col("event_team") == col("next.event_team")
    return (
        with_next_row(
            in_play_events,
            _PERIOD_KEYS,
            _EVENT_ORDER,
            ["event_team", "event_player_id"],
            slice_rows,
        )
        .filter(col("arrived") & is_same_team & (sender != receiver))
        .groupBy(sender.alias("sender"), receiver.alias("receiver"))
        .agg(
            F.count("*").alias("passes"),
            F.min("league").alias("league"),
            F.min(xxhash64("event_team")).alias("squad"),
        )
    )


def _filter_in_play_events(events: DataFrame) -> DataFrame:
    """Keep events in either half that have a non-null time and team."""
    has_valid_timing = col("event_period").isin(*HALVES) & isnotnull("event_time")
    return events.filter(has_valid_timing & isnotnull("event_team"))
