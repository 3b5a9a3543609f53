"""Queries on passes, scorers and match progression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from tallyhouse.functions.football import DEFAULT_EVENT_RULES
from tallyhouse.learning.shots import score_shots
from tallyhouse.operators.league import centrality, matches, passing, play, threat
from tallyhouse.sources.tables import read_table


def match_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted and successful passes per team and match."""
    return matches.match_passes(_read_events(spark, data_dir))


def home_side_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passes made by the home team."""
    is_home_pass = DEFAULT_EVENT_RULES.is_pass() & (
        col("event_team") == col("home_team")
    )
    passes = _read_events(spark, data_dir).filter(is_home_pass)
    return passes.select(
        "event_id", "match_id", "event_team", "event_player_id", "sub_event"
    )


def pass_ratios_all_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean per-match pass success rate for every season."""
    return passing.compute_season_pass_ratios(match_passes(spark, data_dir))


def season_pass_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean per-match pass success rate for 2017-2018, in ascending order."""
    sort_keys = [
        asc_nulls_last(name) for name in ("pass_success_ratio", "competition", "team")
    ]
    return _get_report_pass_ratios(spark, data_dir).drop("season").orderBy(*sort_keys)


def worst_passers_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five teams with the lowest pass success rate across all leagues in 2017-2018."""
    return passing.get_worst_passing_teams(
        _get_report_pass_ratios(spark, data_dir)
    ).drop("season")


def worst_passers_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team with the lowest pass success rate in each league in 2017-2018."""
    return passing.worst_passers_per_league(
        _get_report_pass_ratios(spark, data_dir)
    ).drop("season")


def player_pass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's pass success rate per season alongside the team's rate."""
    return passing.player_pass_accuracy(_read_events(spark, data_dir))


def pass_zone_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pass count, success rate and forward gain by pitch zone, competition and season."""
    return passing.aggregate_passes_by_zone(_read_events(spark, data_dir))


def player_pass_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's centrality in the passing network."""
    return centrality.compute_pass_centrality(
        play.pass_links(_read_events(spark, data_dir))
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers per competition and season."""
    return play.top_scorers(_read_events(spark, data_dir))


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running score after each goal in every match."""
    goal_columns = [
        "event_id",
        "match_id",
        "event_period",
        "event_time",
        "scoring_team",
        "own_goal",
    ]
    return play.build_score_timeline(_read_events(spark, data_dir)).select(
        *goal_columns, "home_score", "away_score"
    )


def possession_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each half into possession spells of consecutive events by the same team."""
    return play.possession_spells(_read_events(spark, data_dir))


def pitch_threat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected threat (xT) per zone: the goal probability within ten passes or shots."""
    return threat.compute_zone_threat(_read_events(spark, data_dir))


def shot_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shot's goal probability (xG) with a location model fit on the training split."""
    predictions = score_shots(_read_events(spark, data_dir))
    return predictions.select(
        "event_id", "match_id", "x", "y", "is_goal", "split", "goal_probability"
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")


def _get_report_pass_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.filter_league_season(
        pass_ratios_all_seasons(spark, data_dir), matches.REPORT_SEASON
    )
