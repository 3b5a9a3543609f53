"""Tests for scores, standings and passing reports on event logs that can be verified by hand."""

import pytest
from pyspark.sql.functions import count, count_distinct, expr

from tallyhouse.functions.football import EventRules
from tallyhouse.operators.league import audits, matches, passing, play, standings
from tallyhouse.plans import play_sql
from tallyhouse.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.rows import GOAL, collect_sorted_rows, event, create_df, collect_rows, match


@pytest.fixture(scope="module")
def events(spark):
    return_match = {"match_id": 2, "home_team": "B", "away_team": "A"}
    other_league_match = {
        "match_id": 3,
        "competition": "L2",
        "home_team": "C",
        "away_team": "D",
    }
    rows = [
        event("A", "Shot", GOAL),
        event("B", "Save attempt", ["Goal", "Not accurate"]),
        event("B", "Pass", ["Own goal"]),
        event("A", "Pass", ["Accurate"]),
        event("B", "Pass", ["Accurate"]),
        event("A", "Pass", ["Accurate"], **return_match),
        *(
            event("A", "Pass", tags, **return_match)
            for tags in (["Not accurate"], None, [])
        ),
        event("B", "Foul", **return_match),
        event("C", "Shot", ["Own goal", *GOAL], **other_league_match),
        event("C", "Pass", ["Accurate"], **other_league_match),
        event("D", "Pass", ["Not accurate"], **other_league_match),
    ]
    return create_df(spark, "match_events", rows)


def compute_match_results(spark, *match_logs):
    return matches.match_results(
        create_df(spark, "match_events", [e for m in match_logs for e in m])
    )


def test_own_goals_count_for_opponent_and_save_attempts_are_ignored(events):
    scores = collect_sorted_rows(
        matches.match_results(events), "match_id", *matches.GOAL_COLUMNS
    )
    assert scores == [(1, 2, 0), (2, 0, 0), (3, 0, 1)]


def test_goals_by_teams_not_in_match_are_ignored(spark):
    unknown_team_goals = [
        event(team, "Shot", tags)
        for team in ("a", None)
        for tags in (GOAL, ["Own goal"])
    ]
    assert collect_rows(
        compute_match_results(spark, unknown_team_goals), *matches.GOAL_COLUMNS
    ) == [(0, 0)]


def test_match_results_support_custom_provider_tags(spark):
    events_df = create_df(
        spark, "match_events", [event("A", tags=["G", "ok"]), event("B", tags=GOAL)]
    )
    rules = EventRules(goal_tag="G", accurate_tag="ok")
    assert collect_rows(
        matches.match_results(events_df, rules), *matches.GOAL_COLUMNS
    ) == [(1, 0)]


def test_league_table_for_single_competition(events):
    table = standings.league_tables(
        matches.match_results(matches.filter_league_season(events, competition="L1"))
    )
    assert collect_sorted_rows(table.drop(*matches.LEAGUE_SEASON_KEYS)) == [
        (1, "A", 2, 1, 1, 0, 2, 0, "+2", 4),
        (2, "B", 2, 0, 1, 1, 0, 2, "-2", 1),
    ]


def test_ties_are_broken_by_numeric_goal_difference_then_goals_then_name(spark):
    wins = [("Z", 10, 0), ("Y", 9, 0), ("X", 3, 2), ("B", 1, 0), ("A", 1, 0)]
    table = standings.league_tables(
        compute_match_results(
            spark, *(match(team, "L", gf, ga) for team, gf, ga in wins)
        )
    )
    assert [team for _, team in collect_sorted_rows(table, "pos", "team")] == [
        "Z",
        "Y",
        "X",
        "A",
        "B",
        "L",
    ]


def test_identical_results_are_both_counted_with_custom_points(spark):
    results = compute_match_results(spark, match("A", "B", 1, 0), match("A", "B", 1, 0))
    records = standings.season_records(results, standings.Points(win=2, loss=-1))
    assert collect_sorted_rows(records, "team", "games", "points") == [
        ("A", 2, 4),
        ("B", 2, -2),
    ]


def test_pass_ratio_is_averaged_over_matches_with_passes(events):
    ratios = passing.compute_season_pass_ratios(matches.match_passes(events))
    worst_overall = collect_rows(
        passing.get_worst_passing_teams(ratios), "team", "pass_success_ratio"
    )
    assert worst_overall == [("D", 0.0), ("B", 50.0), ("A", 62.5), ("C", 100.0)]
    worst_per_league = collect_rows(
        passing.worst_passers_per_league(ratios), "competition", "team"
    )
    assert worst_per_league == [("L2", "D"), ("L1", "B")]


@pytest.mark.parametrize(
    ("by", "best"), [("average", ("C", 2, 3.0)), ("position", ("A", 1, 2.0))]
)
def test_best_team_depends_on_ranking_criterion(spark, by, best):
    rows = [*match("A", "B", 1, 0), *match("A", "B", 0, 0), *match("C", "B", 1, 0)]
    results, passes = matches.compute_results_and_passes(
        create_df(spark, "match_events", rows)
    )
    tables = standings.league_tables(results)
    ratios = passing.compute_season_pass_ratios(passes)
    best_teams = standings.best_teams(tables, ratios, count=1, by=by)
    assert collect_rows(best_teams, "team", "pos", "avg", "pass_ratio") == [
        (*best, None)
    ]


def test_pass_ratios_are_joined_by_season(spark):
    rows = [event(tags=["Accurate"], season="one"), event(tags=[], season="two")]
    results, passes = matches.compute_results_and_passes(
        create_df(spark, "match_events", rows)
    )
    tables = standings.league_tables(results)
    ratios = passing.compute_season_pass_ratios(passes)
    best_teams = standings.best_teams(tables, ratios, count=1)
    assert collect_sorted_rows(best_teams, "season", "pass_ratio") == [
        ("one", 100.0),
        ("two", 0.0),
    ]


def test_season_record_totals_reconcile(spark, sample_dir):
    results = matches.match_results(read_table(spark, sample_dir, "match_events"))
    is_balanced = expr(
        """sum(wins) = sum(losses) AND sum(goals_scored) = sum(goals_conceded)
        AND every(games = wins + draws + losses AND points = 3 * wins + draws)"""
    )
    by_league_season = standings.season_records(results).groupBy(
        *matches.LEAGUE_SEASON_KEYS
    )
    assert set(
        collect_rows(by_league_season.agg(is_balanced.alias("balanced")), "balanced")
    ) == {(True,)}


def test_slicing_large_matches_preserves_possession_spells(spark, awkward_dir):
    spells = play.possession_spells(
        read_table(spark, awkward_dir, "match_events"), slice_rows=25
    )
    assert_matches_sql(spells, play_sql.POSSESSION_SPELLS, awkward_dir)


def test_slicing_large_matches_preserves_running_scores(spark, awkward_dir):
    goals = play.build_score_timeline(
        read_table(spark, awkward_dir, "match_events"), slice_rows=10
    )
    columns = [
        "event_id",
        "match_id",
        "event_period",
        "event_time",
        "scoring_team",
        "own_goal",
    ]
    timeline = goals.select(*columns, "home_score", "away_score")
    assert_matches_sql(timeline, play_sql.SCORE_TIMELINE, awkward_dir)


def test_inlined_and_joined_tag_lookups_reject_same_events(spark, awkward_dir):
    table_names = ("match_events", "event_kinds", "tag_names")
    tables = [read_table(spark, awkward_dir, name) for name in table_names]
    inlined = audits.with_reject_reasons(*tables)
    joined = audits.with_reject_reasons(*tables, 1)
    assert collect_sorted_rows(joined, "event_id", "reasons") == collect_sorted_rows(
        inlined, "event_id", "reasons"
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    events_df = read_table(spark, request.getfixturevalue(tables), "match_events")
    exact_counts = events_df.rollup(*matches.LEAGUE_SEASON_KEYS).agg(
        count("*").alias("events"),
        count_distinct("event_player_id").alias("players"),
        count_distinct("match_id").alias("matches"),
    )
    for estimated, exact in zip(
        collect_sorted_rows(audits.estimate_coverage(events_df)),
        collect_sorted_rows(exact_counts),
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=3)


def test_coverage_of_empty_log_returns_grand_total_row(spark):
    estimates = audits.estimate_coverage(create_df(spark, "match_events", []))
    assert collect_rows(estimates) == [(None, None, 0, 0, 0)]
