"""Tests for team ratings and pass centrality against Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from tallyhouse.iteration import ConvergenceMonitor
from tallyhouse.operators.league import centrality, matches, play, ratings
from tallyhouse.plans.league import match_results, team_strength_ratings
from tallyhouse.plans.play import player_pass_rank
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import get_shared_folder
from tests.rows import NAN, collect_sorted_rows, create_df, collect_rows, match

ALL_DATASETS = pytest.mark.parametrize(
    "tables", ["small_dir", "awkward_dir", "empty_dir"]
)
LINKS_SCHEMA = "sender long, receiver long, passes long, league long, squad long"


def assert_ratings_solve_their_equations(ratings_df, results_df) -> None:
    games_by_team = defaultdict(list)
    for (
        _,
        competition,
        season,
        home,
        away,
        home_goals,
        away_goals,
    ) in results_df.collect():
        if home != away:
            games_by_team[competition, season, home].append(
                (away, home_goals - away_goals)
            )
            games_by_team[competition, season, away].append(
                (home, away_goals - home_goals)
            )
    rows = collect_rows(ratings_df)
    rating_by_team = {row[:3]: row[-1] for row in rows}
    assert len(rows) == len(games_by_team)
    for competition, season, team, games, wins, losses, rating in rows:
        opponents, margins = zip(*games_by_team[competition, season, team])
        outcome_counts = Counter(np.sign(margins))
        assert (games, wins, losses) == (
            len(margins),
            outcome_counts[1],
            outcome_counts[-1],
        )
        opponent_rating_sum = sum(
            rating_by_team[competition, season, opponent] for opponent in opponents
        )
        assert rating == pytest.approx(
            (1 + (wins - losses) / 2 + opponent_rating_sum) / (2 + games), abs=1e-9
        )


def reference_pass_links(events) -> Counter:
    events_by_half = defaultdict(list)
    for row in events.collect():
        if row.event_period in ("1H", "2H") and None not in (
            row.event_team,
            row.event_time,
        ):
            events_by_half[row.match_id, row.event_period].append(row)
    links = Counter()
    for half_events in events_by_half.values():
        half_events.sort(
            key=lambda e: (np.nan_to_num(e.event_time, nan=1e300), e.event_id)
        )
        for event, next_event in pairwise(half_events):
            pair = event.event_player_id, next_event.event_player_id
            is_accurate_pass = event.event_type == "Pass" and "Accurate" in (
                event.tags or []
            )
            if (
                is_accurate_pass
                and event.event_team == next_event.event_team
                and len(set(pair) - {None}) == 2
            ):
                links[pair] += 1
    return links


def assert_centrality_matches_reference(links: Counter, centrality_df) -> None:
    players = sorted({player for pair in links for player in pair})
    pass_matrix = np.zeros((len(players), len(players)))
    for (sender, receiver), count in links.items():
        pass_matrix[players.index(receiver), players.index(sender)] = count
    passes_made = pass_matrix.sum(axis=0)
    passes_received = pass_matrix.sum(axis=1)
    weights = np.where(passes_made > 0, pass_matrix, 1)
    system_matrix = np.eye(len(players)) - 0.85 * weights / weights.sum(axis=0)
    rows = collect_sorted_rows(centrality_df)
    assert [row[:3] for row in rows] == list(zip(players, passes_made, passes_received))
    expected = np.linalg.solve(system_matrix, np.full(len(players), 0.15))
    assert [row[3] for row in rows] == pytest.approx(list(expected), rel=1e-7)


@ALL_DATASETS
def test_ratings_satisfy_colley_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings_df = team_strength_ratings(spark, data_dir)
    assert_ratings_solve_their_equations(ratings_df, match_results(spark, data_dir))


def test_leagues_too_large_for_one_task_use_join_based_solver(spark):
    games = [("A", "B", 2, 0), ("B", "C", 1, 0), ("B", "C", 1, 1), ("C", "D", 0, 3)]
    rows = [event for game in games for event in match(*game)] + match("E", "F", 1, 0)
    rows += match("A", "B", 0, 1, competition="small")
    results = matches.match_results(create_df(spark, "match_events", rows))
    ratings_df = ratings.compute_strength_ratings(results, max_teams_per_task=2)
    assert_ratings_solve_their_equations(ratings_df, results)


@ALL_DATASETS
def test_centrality_matches_reference_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    links = reference_pass_links(read_table(spark, data_dir, "match_events"))
    assert_centrality_matches_reference(links, player_pass_rank(spark, data_dir))


def test_slicing_large_matches_preserves_pass_links(spark, awkward_dir):
    events = read_table(spark, awkward_dir, "match_events")
    actual = collect_rows(
        play.pass_links(events, slice_rows=25), "sender", "receiver", "passes"
    )
    assert {
        (sender, receiver): n for sender, receiver, n in actual
    } == reference_pass_links(events)


def test_centrality_propagates_across_blocks_in_both_directions(spark):
    intra_block_links = {(1, 2): 900, (2, 1): 700, (3, 4): 800, (4, 3): 950}
    cross_block_links = {(2, 3): 1, (4, 1): 2, (1, 5): 1, (6, 4): 3}
    links = Counter({**intra_block_links, **cross_block_links})
    rows = [(sender, receiver, n, 0, 0) for (sender, receiver), n in links.items()]
    centrality_df = centrality.compute_pass_centrality(
        spark.createDataFrame(rows, LINKS_SCHEMA), block_size=6
    )
    assert_centrality_matches_reference(links, centrality_df)


@pytest.mark.parametrize("block_size", [41, centrality.BLOCK_SIZE])
def test_centrality_converges_quickly_when_one_player_links_all_leagues(
    spark, monkeypatch, block_size
):
    squads = {league: range(10 * league, 10 * league + 4) for league in range(1, 6)}
    rows = [
        (sender, receiver, 1 + (sender + 2 * receiver) % 5, league, 0)
        for league, squad in squads.items()
        for sender, receiver in permutations([0, *squad], 2)
    ]
    solver_spy = Mock(wraps=centrality._settled)
    monkeypatch.setattr(centrality, "_settled", solver_spy)
    centrality_df = centrality.compute_pass_centrality(
        spark.createDataFrame(rows, LINKS_SCHEMA), block_size=block_size
    )
    assert_centrality_matches_reference(
        Counter({row[:2]: row[2] for row in rows}), centrality_df
    )
    assert solver_spy.call_count < 20


def test_block_with_unchanged_inflow_is_not_recomputed(spark):
    # The initial scores are deliberately wrong, to reveal which blocks get recomputed.
    rows = [(1, 1, 1.0, 1.0, -1.0), (2, 2, 1.0, 2.0, -1.0), (2, 3, 1.0, 1.0, -1.0)]
    players = spark.createDataFrame(
        rows, ["block", "player", "inflow", "guess", "score"]
    )
    intra_block_links = spark.createDataFrame(
        [(2, 2, 3, 0.5)], ["block", "sender", "receiver", "share"]
    )
    scores = collect_sorted_rows(
        centrality._resettled(players, intra_block_links, 1e-9), "player", "score"
    )
    assert scores == [(1, -1.0), (2, 2.0), (3, 2.0)]


def test_stalled_iteration_raises_and_leaves_one_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(centrality, "_EXTRAPOLATED_SWEEPS", 0)
    monkeypatch.setattr(
        centrality, "_resettled", lambda players, *_: players.drop("guess")
    )
    links = spark.createDataFrame([(1, 2, 1, 0, 0), (2, 1, 1, 0, 0)], LINKS_SCHEMA)
    shared_dir = Path(get_shared_folder(spark))
    existing_checkpoints = set(shared_dir.glob("inflow-*"))
    with pytest.raises(ArithmeticError, match="stalled"):
        centrality.compute_pass_centrality(links, block_size=2)
    assert len(set(shared_dir.glob("inflow-*")) - existing_checkpoints) == 1


@pytest.mark.parametrize("errors", [[3, 4, 2, 2, 5], [1, NAN]])
def test_convergence_monitor_tolerates_error_spike_but_raises_on_stall(errors):
    monitor = ConvergenceMonitor("The loop", patience=2)
    for error in errors[:-1]:
        monitor.record(error)
    with pytest.raises(ArithmeticError):
        monitor.record(errors[-1])
