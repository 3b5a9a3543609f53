"""Queries on scores, season records and league tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tallyhouse.functions.numeric import percent, format_signed
from tallyhouse.jobs import league as jobs
from tallyhouse.jobs.reports import ReportFolder
from tallyhouse.operators.league import matches, passing, ratings, standings
from tallyhouse.operators.league.matches import (
    LEAGUE_SEASON_KEYS,
    MATCH_KEYS,
    REPORT_COMPETITION,
    REPORT_SEASON,
    filter_league_season,
)
from tallyhouse.operators.league.standings import TEAM_SEASON_KEYS
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_scratch_path

_CAMEL_CASE_HEADINGS = {
    "match_id": "matchId",
    "home_team": "homeTeam",
    "away_team": "awayTeam",
    "home_team_goals": "homeTeamGoals",
    "away_team_goals": "awayTeamGoals",
}


def goal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with flags showing which team, if any, is credited with a goal."""
    flag_columns = ["goal", "own_goal", "home_team_goal", "away_team_goal"]
    flagged_events = matches.with_goal_flags(_read_events(spark, data_dir))
    return flagged_events.select("event_id", "match_id", "event_team", *flag_columns)


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final score of every match."""
    return matches.match_results(_read_events(spark, data_dir))


def camel_case_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``match_results`` with camelCase column names for consumers that expect them."""
    return match_results(spark, data_dir).withColumnsRenamed(_CAMEL_CASE_HEADINGS)


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each match as a ``home`` win, an ``away`` win or a ``draw``."""
    home_goals = col("home_team_goals")
    away_goals = col("away_team_goals")
    outcome = (
        when(home_goals > away_goals, "home")
        .when(home_goals < away_goals, "away")
        .otherwise("draw")
    )
    return match_results(spark, data_dir).select(*MATCH_KEYS, outcome.alias("outcome"))


def results_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort match results by winning margin, then total goals, both descending."""
    home_goals = col("home_team_goals")
    away_goals = col("away_team_goals")
    sort_keys = [
        F.abs(home_goals - away_goals).desc(),
        (home_goals + away_goals).desc(),
        *MATCH_KEYS,
    ]
    return match_results(spark, data_dir).orderBy(*sort_keys)


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into one row per team, with outcome and points."""
    team_matches = standings.unpivot_matches_by_team(match_results(spark, data_dir))
    return team_matches.drop("match_id", "opponent", "at_home")


def season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, results, goals and points per team, competition and season."""
    return _compute_season_records(spark, data_dir).orderBy(
        "season", "competition", "team"
    )


def goal_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goal difference per season, as a number and as a signed string."""
    difference = standings.goal_difference()
    return _compute_season_records(spark, data_dir).select(
        *TEAM_SEASON_KEYS,
        difference.alias("goal_difference"),
        format_signed(difference).alias("gd"),
    )


def team_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize points, goal difference and wins per game to compare across unequal schedules."""
    games = col("games")
    return _compute_season_records(spark, data_dir).select(
        *TEAM_SEASON_KEYS,
        (col("points") / games).alias("points_per_game"),
        (standings.goal_difference() / games).alias("margin_per_game"),
        percent(col("wins"), games).alias("win_pct"),
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record against each opponent across all seasons."""
    return standings.head_to_head(match_results(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings adjusted for strength of schedule, a fairer mid-season metric than points."""
    return ratings.compute_strength_ratings(match_results(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of the English Premier League in 2017-2018."""
    events = filter_league_season(
        _read_events(spark, data_dir), REPORT_SEASON, REPORT_COMPETITION
    )
    table = standings.league_tables(matches.match_results(events))
    return table.drop(*LEAGUE_SEASON_KEYS).orderBy("pos")


def league_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's final position and points per competition and season."""
    tables = standings.league_tables(match_results(spark, data_dir))
    return tables.select(*TEAM_SEASON_KEYS, "pos", "pts")


def champions_and_runners_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two teams per competition and season."""
    return league_positions(spark, data_dir).filter(col("pos") <= 2)


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the season records of all teams and competitions in a single table."""
    return standings.build_all_time_table(match_results(spark, data_dir))


def records_with_pass_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each season record to the team's pass ratio, which is null if no passes were logged."""
    results, passes = matches.compute_results_and_passes(_read_events(spark, data_dir))
    ratios = passing.compute_season_pass_ratios(passes)
    return standings.with_pass_ratio(standings.season_records(results), ratios)


def best_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's top two teams by points per match in 2017-2018."""
    results, passes = matches.compute_results_and_passes(
        filter_league_season(_read_events(spark, data_dir), REPORT_SEASON)
    )
    tables = standings.league_tables(results)
    ratios = passing.compute_season_pass_ratios(passes)
    return standings.best_teams(tables, ratios).drop("season")


def league_tables_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table of every competition and season as CSV files, and read them back."""
    return jobs.publish_tables(
        _read_events(spark, data_dir), new_scratch_path(spark, "league-tables")
    )


def league_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all league reports, and return each league's two highest-placed teams of 2017-2018."""
    top_two = _write_reports(spark, data_dir).read(jobs.LEAGUE_REPORT)
    return top_two.orderBy(desc("avg"), "league", "team")


def league_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all league reports from shared aggregates and return totals for reconciliation.

    Totals per league season cover matches and goals in the results, games and goals in the records,
    and passes. Consistent reports have two games per match and equal goal totals.
    """
    output = _write_reports(spark, data_dir)
    grouped_results = output.read("match_results").groupBy(*LEAGUE_SEASON_KEYS)
    grouped_records = output.read("season_records").groupBy(*LEAGUE_SEASON_KEYS)
    grouped_passes = output.read("match_passes").groupBy(*LEAGUE_SEASON_KEYS)
    total_goals = F.sum(col("home_team_goals") + col("away_team_goals"))
    record_totals = [F.sum(name).alias(name) for name in ("games", "goals_scored")]
    return (
        grouped_results.agg(count("*").alias("matches"), total_goals.alias("goals"))
        .join(grouped_records.agg(*record_totals), LEAGUE_SEASON_KEYS)
        .join(
            grouped_passes.agg(F.sum("total_passes").alias("total_passes")),
            LEAGUE_SEASON_KEYS,
        )
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_events")


def _compute_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.season_records(match_results(spark, data_dir))


def _write_reports(spark: SparkSession, data_dir: str) -> ReportFolder:
    output = ReportFolder(spark, new_scratch_path(spark, "league-reports"))
    jobs.write_league_reports(_read_events(spark, data_dir), output)
    return output
