"""Aggregate match events into goal flags, final scores and pass counts per team.

Match attributes are denormalized onto every event, and each distinct combination of them
identifies a match. Events are never filtered before grouping, which preserves goalless
matches and teams with no passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.football import DEFAULT_EVENT_RULES, EventRules
from tallyhouse.functions.numeric import flag

LEAGUE_SEASON_KEYS = ["competition", "season"]
MATCH_KEYS = ["match_id", *LEAGUE_SEASON_KEYS, "home_team", "away_team"]
GOAL_COLUMNS = ["home_team_goals", "away_team_goals"]
PASS_COLUMNS = ["successful_passes", "total_passes"]

REPORT_COMPETITION = "English Premier League"
REPORT_SEASON = "2017-2018"


def filter_league_season(
    df: DataFrame, season: str | None = None, competition: str | None = None
) -> DataFrame:
    """Filter rows by season, competition or both. None disables the corresponding filter."""
    for name, value in (("season", season), ("competition", competition)):
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def with_goal_flags(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Add the 0/1 flags ``goal``, ``own_goal``, ``home_team_goal`` and ``away_team_goal``.

    Own goals are credited to the event team's opponent, and all other goals to the event team.
    If the event team is neither the home nor the away team, neither side is credited.
    """
    return events.withColumns(
        {
            "goal": flag(rules.is_goal()),
            "own_goal": flag(rules.is_own_goal()),
            "home_team_goal": flag(rules.scores_for_home()),
            "away_team_goal": flag(rules.scores_for_away()),
        }
    )


def with_goal_counts(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Add ``GOAL_COLUMNS`` as 0/1 counts per event, to be summed per match."""
    goal_flags = [flag(rules.scores_for_home()), flag(rules.scores_for_away())]
    return events.withColumns(dict(zip(GOAL_COLUMNS, goal_flags)))


def with_pass_counts(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Add ``PASS_COLUMNS`` as 0/1 counts per event, to be summed per team."""
    pass_flags = [flag(rules.is_successful_pass()), flag(rules.is_pass())]
    return events.withColumns(dict(zip(PASS_COLUMNS, pass_flags)))


def preaggregate_event_counts(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Pre-aggregate goal and pass counts to a few rows per match, for reports that need both.

    The flags are grouping keys rather than sums, so column pruning yields the same plan for
    every consumer and they all share one scan and one shuffle of the event log.
    """
    keys = [*MATCH_KEYS, "event_team"]
    count_columns = [*GOAL_COLUMNS, *PASS_COLUMNS]
    flag_counts = (
        with_pass_counts(with_goal_counts(events, rules), rules)
        .groupBy(*keys, *count_columns)
        .count()
    )
    return flag_counts.select(
        *keys, *((col(name) * col("count")).alias(name) for name in count_columns)
    )


def aggregate_final_scores(event_counts: DataFrame) -> DataFrame:
    """Sum home and away goals per match from per-event or pre-aggregated counts."""
    return event_counts.groupBy(*MATCH_KEYS).agg(
        *(F.sum(name).alias(name) for name in GOAL_COLUMNS)
    )


def aggregate_pass_counts(event_counts: DataFrame) -> DataFrame:
    """Sum successful and attempted passes per match id and event team."""
    per_team = event_counts.groupBy(
        "match_id", col("event_team").alias("team"), *LEAGUE_SEASON_KEYS
    )
    return per_team.agg(*(F.sum(name).alias(name) for name in PASS_COLUMNS))


def match_results(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Return the final score of every match in the event log."""
    return aggregate_final_scores(with_goal_counts(events, rules))


def match_passes(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Return each team's pass counts for every match in the event log."""
    return aggregate_pass_counts(with_pass_counts(events, rules))


def compute_results_and_passes(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Compute ``match_results`` and ``match_passes`` so a query using both scans the log once."""
    event_counts = preaggregate_event_counts(events, rules)
    return aggregate_final_scores(event_counts), aggregate_pass_counts(event_counts)
