"""Team ratings adjusted for strength of schedule (Colley, 2002).

Within a league season, the ratings solve one linear equation per team::

    (2 + games) * rating - sum of opponents' ratings, once per match = 1 + (wins - losses) / 2

The system is symmetric and positive definite, and its solution averages 0.5.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.iteration import IterationCheckpointer, ConvergenceMonitor
from tallyhouse.operators.league.matches import LEAGUE_SEASON_KEYS
from tallyhouse.operators.league.standings import (
    TEAM_SEASON_KEYS,
    unpivot_matches_by_team,
)
from tallyhouse.workspace import materialize

MAX_TEAMS_PER_TASK = 1_000

_RECORD_COLUMNS = ["games", "wins", "losses"]
_TOLERANCE = 1e-10
# The conjugate gradient residual is not monotonic and may rise for several iterations.
_MAX_STALLED_ITERATIONS = 30


def compute_strength_ratings(
    results: DataFrame, max_teams_per_task: int = MAX_TEAMS_PER_TASK
) -> DataFrame:
    """Compute each team's games, wins, losses and ``rating`` per league season from match results.

    League seasons are independent, so each is solved directly in a single task. Those with more
    than ``max_teams_per_task`` teams use a distributed conjugate gradient solver instead.
    """
    matchups = materialize(
        unpivot_matches_by_team(results.where(col("home_team") != col("away_team")))
        .groupBy(*TEAM_SEASON_KEYS, "opponent")
        .agg(*(F.sum(name).alias(name) for name in _RECORD_COLUMNS)),
        "meetings",
    )
    league_sizes = matchups.groupBy(*LEAGUE_SEASON_KEYS).agg(
        count_distinct("team").alias("teams")
    )
    large_leagues = league_sizes.where(col("teams") > max_teams_per_task)
    if large_leagues.isEmpty():
        return _solve_with_pandas(matchups)
    small_league_matchups = matchups.join(
        large_leagues, LEAGUE_SEASON_KEYS, "left_anti"
    )
    large_league_matchups = matchups.join(
        large_leagues, LEAGUE_SEASON_KEYS, "left_semi"
    )
    return _solve_with_pandas(small_league_matchups).unionByName(
        _solve_with_conjugate_gradient(large_league_matchups)
    )


def _solve_with_pandas(matchups: DataFrame) -> DataFrame:
    def solve_league_season(league_pdf: pd.DataFrame) -> pd.DataFrame:
        teams = league_pdf.groupby(TEAM_SEASON_KEYS, as_index=False)[
            _RECORD_COLUMNS
        ].sum()
        get_team_indices = pd.Index(teams["team"]).get_indexer
        matrix = np.diag(2.0 + teams["games"])
        matrix[
            get_team_indices(league_pdf["team"]),
            get_team_indices(league_pdf["opponent"]),
        ] = -league_pdf["games"]
        rhs = 1 + (teams["wins"] - teams["losses"]) / 2
        return teams.assign(rating=np.linalg.solve(matrix, rhs))

    output_template = matchups.select(
        *TEAM_SEASON_KEYS, *_RECORD_COLUMNS, lit(None).cast("double").alias("rating")
    )
    return matchups.groupBy(*LEAGUE_SEASON_KEYS).applyInPandas(
        solve_league_season, output_template.schema
    )


def _solve_with_conjugate_gradient(matchups: DataFrame) -> DataFrame:
    """Solve by conjugate gradient, computing matrix-vector products by join and aggregation."""
    rating, residual, direction, matvec = map(
        col, ("rating", "residual", "direction", "image")
    )
    # Residual of each team's equation when all ratings are initialized to 0.5.
    initial_residual = (col("wins") - col("losses")) / 2
    teams = (
        matchups.groupBy(*TEAM_SEASON_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _RECORD_COLUMNS))
        .withColumns(
            {
                "rating": lit(0.5),
                "residual": initial_residual,
                "direction": initial_residual,
            }
        )
    )
    squared_error = _total(teams, residual * residual)
    checkpointer = IterationCheckpointer("ratings")
    monitor = ConvergenceMonitor("The ratings", _MAX_STALLED_ITERATIONS)
    while squared_error > _TOLERANCE**2:
        teams = checkpointer.advance(_with_matrix_vector_product(teams, matchups))
        step_size = squared_error / _total(teams, direction * matvec)
        teams = teams.withColumns(
            {
                "rating": rating + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        previous_squared_error = squared_error
        squared_error = _total(teams, residual * residual)
        monitor.record(squared_error)
        teams = teams.withColumn(
            "direction", residual + squared_error / previous_squared_error * direction
        )
    return teams.select(*TEAM_SEASON_KEYS, *_RECORD_COLUMNS, "rating")


def _with_matrix_vector_product(teams: DataFrame, matchups: DataFrame) -> DataFrame:
    """Set ``image`` to the product of the Colley matrix and the ``direction`` vector."""
    opponents = teams.select(
        *LEAGUE_SEASON_KEYS, col("team").alias("opponent"), "direction"
    )
    opponent_sums = (
        matchups.join(opponents, [*LEAGUE_SEASON_KEYS, "opponent"])
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(F.sum(col("games") * col("direction")).alias("pull"))
    )
    matvec = (2 + col("games")) * col("direction") - col("pull")
    return (
        teams.join(opponent_sums, TEAM_SEASON_KEYS)
        .withColumn("image", matvec)
        .drop("pull")
    )


def _total(df: DataFrame, expr: Column) -> float:
    return df.agg(F.sum(expr)).first()[0]
