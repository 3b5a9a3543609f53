"""Aggregate match results into season records, league tables and team rankings."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, inline, lit, struct

from tallyhouse.functions.numeric import flag, round_half_up, format_signed
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.league.matches import LEAGUE_SEASON_KEYS
from tallyhouse.operators.ranking import top_n_per_group, with_row_number
from tallyhouse.operators.sequences import SLICE_ROWS, with_running_totals
from tallyhouse.workspace import materialize

TEAM_SEASON_KEYS = [*LEAGUE_SEASON_KEYS, "team"]
RESULT_COLUMNS = ["games", "wins", "draws", "losses", "goals_scored", "goals_conceded"]
STANDINGS_COLUMNS = ["pld", "w", "d", "l", "gf", "ga", "gd", "pts"]


@dataclass(frozen=True)
class Points:
    """Points awarded for each match outcome."""

    win: int = 3
    draw: int = 1
    loss: int = 0


STANDARD_POINTS = Points()


def goal_difference() -> Column:
    return col("goals_scored") - col("goals_conceded")


def unpivot_matches_by_team(
    results: DataFrame, points: Points = STANDARD_POINTS
) -> DataFrame:
    """Unpivot each match into one row per team, with 0/1 outcome flags and points."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team").alias("team"),
            col(f"{opponent_side}_team").alias("opponent"),
            lit(side == "home").alias("at_home"),
            col(f"{side}_team_goals").alias("goals_scored"),
            col(f"{opponent_side}_team_goals").alias("goals_conceded"),
        )

    team_rows = inline(
        array(build_team_struct("home", "away"), build_team_struct("away", "home"))
    )
    goal_diff = goal_difference()
    wins = flag(goal_diff > 0)
    draws = flag(goal_diff == 0)
    losses = flag(goal_diff < 0)
    return results.select("match_id", *LEAGUE_SEASON_KEYS, team_rows).withColumns(
        {
            "points": wins * points.win + draws * points.draw + losses * points.loss,
            "games": lit(1),
            "wins": wins,
            "draws": draws,
            "losses": losses,
        }
    )


def season_records(results: DataFrame, points: Points = STANDARD_POINTS) -> DataFrame:
    """Sum games, outcomes, goals and points per team, competition and season."""
    totals = (F.sum(name).alias(name) for name in [*RESULT_COLUMNS, "points"])
    return (
        unpivot_matches_by_team(results, points).groupBy(*TEAM_SEASON_KEYS).agg(*totals)
    )


def head_to_head(results: DataFrame, points: Points = STANDARD_POINTS) -> DataFrame:
    """Compute each team's record against each opponent per competition, across all seasons."""
    at_home = col("at_home")
    return (
        unpivot_matches_by_team(results, points)
        .groupBy("competition", "team", "opponent")
        .agg(
            *(F.sum(name).alias(name) for name in RESULT_COLUMNS),
            F.sum(col("points") * flag(at_home)).alias("home_points"),
            F.sum(col("points") * flag(~at_home)).alias("away_points"),
        )
    )


def league_tables(results: DataFrame, points: Points = STANDARD_POINTS) -> DataFrame:
    """Build the league table per competition and season, with standard column abbreviations.

    Teams are ranked by points, with ties broken by goal difference, goals scored, then team name.
    """
    return _to_league_tables(season_records(results, points))


def update_league_tables(
    tables: DataFrame,
    retracted: DataFrame,
    added: DataFrame,
    points: Points = STANDARD_POINTS,
) -> DataFrame:
    """Incrementally update the output of ``league_tables`` with retracted and added results.

    Unchanged matches are not needed because the tables already hold their totals. Teams with no
    remaining matches are dropped.
    """
    column_mapping = dict(zip(RESULT_COLUMNS, STANDINGS_COLUMNS)) | {"points": "pts"}

    def to_deltas(results: DataFrame, sign: int) -> DataFrame:
        signed_columns = ((col(name) * sign).alias(name) for name in column_mapping)
        return unpivot_matches_by_team(results, points).select(
            *TEAM_SEASON_KEYS, *signed_columns
        )

    current_totals = tables.select(*TEAM_SEASON_KEYS, *column_mapping.values()).toDF(
        *TEAM_SEASON_KEYS, *column_mapping
    )
    combined = current_totals.unionByName(to_deltas(retracted, -1)).unionByName(
        to_deltas(added, 1)
    )
    records = combined.groupBy(*TEAM_SEASON_KEYS).agg(
        *(F.sum(name).alias(name) for name in column_mapping)
    )
    return _to_league_tables(records.filter(col("games") > 0))


def build_all_time_table(
    results: DataFrame, points: Points = STANDARD_POINTS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Rank the season records of all competitions in one table, ordered as in ``league_tables``.

    The table grows with the event log, so large tables are ranked in slices rather than in one task.
    """
    records = materialize(season_records(results, points), "season-records")
    order_by = [*_standings_order(), *LEAGUE_SEASON_KEYS]
    ranked = with_running_totals(records, [], order_by, {"pos": lit(1)}, slice_rows)
    return ranked.select("pos", *TEAM_SEASON_KEYS, *_standings_columns())


def with_pass_ratio(tables: DataFrame, pass_ratios: DataFrame) -> DataFrame:
    """Add each team's season ``pass_ratio``, which is null for teams with no passes."""
    ratio_lookup = pass_ratios.select(
        *TEAM_SEASON_KEYS, col("pass_success_ratio").alias("pass_ratio")
    )
    # A plain equi-join would push a not-null filter down to only one side, preventing scan reuse.
    return join_null_safe(tables, ratio_lookup, TEAM_SEASON_KEYS, "left")


def best_teams(
    tables: DataFrame,
    pass_ratios: DataFrame,
    count: int = 2,
    by: Literal["average", "position"] = "average",
) -> DataFrame:
    """Return the top ``count`` teams per league season, sorted by descending points per match.

    ``by="average"`` selects teams by points per match and ``by="position"`` by league position.
    The two differ only when teams have played different numbers of matches.
    """
    points_per_match = col("pts") / col("pld")
    sort_orders = {"average": [points_per_match.desc(), "pos"], "position": ["pos"]}
    if by not in sort_orders:
        raise ValueError(f"by must be one of {tuple(sort_orders)}, not {by!r}")
    top_teams = top_n_per_group(
        tables, LEAGUE_SEASON_KEYS, sort_orders[by], count, "pick"
    )
    return (
        with_pass_ratio(top_teams, pass_ratios)
        .withColumns(
            {"league": col("competition"), "avg": round_half_up(points_per_match)}
        )
        .select(
            "team", "league", "season", "pos", *STANDINGS_COLUMNS, "avg", "pass_ratio"
        )
        .orderBy(desc("avg"), "league", "season", "team")
    )


def _to_league_tables(records: DataFrame) -> DataFrame:
    ranked = with_row_number(records, LEAGUE_SEASON_KEYS, _standings_order())
    return ranked.select(*LEAGUE_SEASON_KEYS, "pos", "team", *_standings_columns())


def _standings_order() -> list[Column]:
    return [desc("points"), goal_difference().desc(), desc("goals_scored"), asc("team")]


def _standings_columns() -> list[Column]:
    exprs = [*map(col, RESULT_COLUMNS), format_signed(goal_difference()), col("points")]
    return [
        expr.alias(name) for expr, name in zip(exprs, STANDINGS_COLUMNS, strict=True)
    ]
