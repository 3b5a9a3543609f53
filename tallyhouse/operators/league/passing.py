"""Pass accuracy metrics by team, player and pitch zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, when

from tallyhouse.functions.football import (
    DEFAULT_EVENT_RULES,
    EventRules,
    is_on_pitch,
    is_within_pitch_bounds,
    get_pitch_zone,
)
from tallyhouse.functions.numeric import all_not_null, percent, round_half_up
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.league.matches import LEAGUE_SEASON_KEYS
from tallyhouse.operators.league.standings import TEAM_SEASON_KEYS
from tallyhouse.operators.ranking import top_n_per_group

_WORST_PASSERS_ORDER = ["pass_success_ratio", "competition", "team", "season"]


def pass_aggregates(is_successful: Column) -> list[Column]:
    """Return aggregate expressions for total passes, successful passes and success percentage."""
    attempted = F.count("*")
    successful = count_if(is_successful)
    return [
        attempted.alias("total_passes"),
        successful.alias("successful_passes"),
        percent(successful, attempted).alias("success_pct"),
    ]


def compute_season_pass_ratios(passes: DataFrame) -> DataFrame:
    """Average each team's per-match pass success percentage over a season, to two decimals.

    Matches are weighted equally regardless of pass count. Matches with no passes are ignored,
    and the ratio is null for a team with no passes.
    """
    match_success_pct = percent(col("successful_passes"), col("total_passes"))
    mean_success_pct = round_half_up(avg(match_success_pct))
    return passes.groupBy(*TEAM_SEASON_KEYS).agg(
        mean_success_pct.alias("pass_success_ratio")
    )


def get_worst_passing_teams(pass_ratios: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` teams with the lowest pass ratio across all leagues, lowest first."""
    return (
        _filter_teams_with_ratio(pass_ratios)
        .orderBy(*_WORST_PASSERS_ORDER)
        .limit(count)
    )


def worst_passers_per_league(pass_ratios: DataFrame, count: int = 1) -> DataFrame:
    """Return the ``count`` teams with the lowest pass ratio per league season, lowest first."""
    worst = top_n_per_group(
        _filter_teams_with_ratio(pass_ratios),
        LEAGUE_SEASON_KEYS,
        _WORST_PASSERS_ORDER,
        count,
    )
    return worst.drop("pos").orderBy(*_WORST_PASSERS_ORDER)


def player_pass_accuracy(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Compute each player's pooled pass success rate per team and season, alongside the team's.

    Passes with a null player id count toward the team rate but produce no player row.
    """
    player_match_stats = (
        events.filter(rules.is_pass() & isnotnull("event_team"))
        .groupBy(
            *LEAGUE_SEASON_KEYS,
            col("event_team").alias("team"),
            "event_player_id",
            "match_id"
        )
        .agg(*pass_aggregates(rules.is_successful_pass()))
    )
    attempted = F.sum("total_passes")
    successful = F.sum("successful_passes")
    success_pct = percent(successful, attempted)
    team_stats = player_match_stats.groupBy(*TEAM_SEASON_KEYS).agg(
        success_pct.alias("team_success_pct")
    )
    player_stats = player_match_stats.groupBy(*TEAM_SEASON_KEYS, "event_player_id").agg(
        F.count("event_player_id").alias("matches"),
        attempted.alias("total_passes"),
        successful.alias("successful_passes"),
        success_pct.alias("success_pct"),
    )
    # Unlike a null check on the player id, this filter is not pushed below the shared shuffle.
    return join_null_safe(
        player_stats.filter(col("matches") > 0), team_stats, TEAM_SEASON_KEYS, "left"
    )


def aggregate_passes_by_zone(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES
) -> DataFrame:
    """Compute pass counts, success rate and mean forward gain per league season and start zone."""
    start = col("start_position")
    end = col("end_position")
    forward_gain = when(is_within_pitch_bounds(end.x), end.x - start.x)
    return (
        events.filter(rules.is_pass() & is_on_pitch("start_position"))
        .groupBy(
            *LEAGUE_SEASON_KEYS,
            get_pitch_zone(start.x).alias("zone_x"),
            get_pitch_zone(start.y).alias("zone_y")
        )
        .agg(
            *pass_aggregates(rules.is_successful_pass()),
            avg(forward_gain).alias("mean_gain")
        )
    )


def _filter_teams_with_ratio(pass_ratios: DataFrame) -> DataFrame:
    return pass_ratios.filter(all_not_null("team", "pass_success_ratio"))
