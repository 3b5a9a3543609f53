"""Tests for catalog queries on small inputs with hand-calculated expected values."""

import pytest

from tallyhouse.plans.catalog import QUERIES
from tests.comparing import assert_same_rows
from tests.rows import (
    GOAL,
    NAN,
    append_parquet_file,
    event,
    collect_rows,
    match,
    reading,
    make_sale,
    score,
)

LEAGUE = ("L1", "2017-2018")
ACCURATE = ["Accurate"]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str,
        expected: list[tuple],
        where: str = "true",
        **tables: list[dict],
    ):
        for table, rows in tables.items():
            append_parquet_file(tmp_path, table, rows)
        assert_same_rows(
            collect_rows(QUERIES[query_name](spark, str(tmp_path)).filter(where)),
            expected,
        )

    return assert_query_result


def make_positions(start_x: int, end_x: int | None) -> dict:
    return {
        "start_position": {"x": start_x, "y": 0},
        "end_position": {"x": end_x, "y": 0},
    }


def test_pitch_threat_values(check):
    events = [
        event("A", "Shot", tags, **make_positions(100, 100)) for tags in (GOAL, [])
    ]
    events += [
        event("A", "Pass", tags, **make_positions(55, 95))
        for tags in (ACCURATE, [], [], [])
    ]
    events += [event("A", "Shot", GOAL, **make_positions(0, 0))]
    events += [event("A", "Pass", ACCURATE, **make_positions(0, 9))]
    # In each of ten iterations, zone 0 scores with probability 0.5 or else retains possession.
    expected = [
        ("L1", 9, 0, 2, 1, 0.5),
        ("L1", 5, 0, 4, 0, 0.125),
        ("L1", 0, 0, 2, 1, 1 - 0.5**10),
    ]
    check("pitch_threat_values", expected, match_events=events)


def test_round_robin_check(check):
    events = [*match("A", "B", 0, 0), *match("A", "B", 1, 0), *match("C", "A", 0, 0)]
    events += [
        *match("A", "B", 0, 0, season="full"),
        *match("B", "A", 0, 0, season="full"),
    ]
    expected = [(*LEAGUE, 3, 3, 6, 4, 1, False), ("L1", "full", 2, 2, 2, 0, 0, True)]
    check("round_robin_check", expected, match_events=events)


def test_goal_log_mismatches(check):
    events = [event("A", "Shot", GOAL, match_id=n) for n in (1, 2)]
    events += [event("B", "Save attempt", ["Goal", "Goal"], match_id=n) for n in (1, 2)]
    events += [event("A", "Pass", ["Own goal"], match_id=2)]
    check(
        "goal_log_mismatches", [(2, *LEAGUE, "A", "B", 1, 1, 1, 0)], match_events=events
    )


def test_head_to_head(check):
    events = [*match("A", "B", 2, 0), *match("B", "A", 1, 1, season="later")]
    expected = [
        ("L1", "A", "B", 2, 1, 1, 0, 3, 1, 3, 1),
        ("L1", "B", "A", 2, 0, 1, 1, 1, 3, 1, 0),
    ]
    check("head_to_head", expected, match_events=events)


def test_top_scorers(check):
    events = [event("A", "Shot", GOAL, event_player_id=n) for n in range(1, 13)]
    events += [
        event("B", "Free kick", GOAL, event_player_id=12, match_id=2) for _ in range(2)
    ]
    events += [event("A", "Shot", [*GOAL, "Own goal"]), event("C", "Shot", GOAL)]
    expected = [
        (*LEAGUE, 1, 12, 3, 2),
        *((*LEAGUE, n + 1, n, 1, 1) for n in range(1, 10)),
    ]
    check("top_scorers", expected, match_events=events)


def test_player_pass_accuracy(check):
    events = [event(tags=ACCURATE), event(tags=None, match_id=2)]
    events += [event(None), event("A", "Shot", GOAL)]
    events += [event(tags=ACCURATE, event_player_id=None) for _ in range(2)]
    check(
        "player_pass_accuracy",
        [(*LEAGUE, "A", 1, 2, 2, 1, 50.0, 75.0)],
        match_events=events,
    )


def test_pass_zone_accuracy(check):
    events = [
        event(tags=ACCURATE, **make_positions(90, 100)),
        event(**make_positions(100, 60)),
    ]
    events += [
        event(**make_positions(*xs))
        for xs in ((95, None), (95, 101), (9, -1), (101, 50))
    ]
    expected = [(*LEAGUE, 9, 0, 4, 1, 25.0, -15.0), (*LEAGUE, 0, 0, 1, 0, 0.0, None)]
    check("pass_zone_accuracy", expected, match_events=events)


def test_tag_usage(check):
    events = [
        event(tags=tags) for tags in (["Key", "Key", None], ["Key", "key"], [], None)
    ]
    events += [event(kind=None, tags=[""])]
    expected = [("Pass", "Key", 2, 50.0, True), ("Pass", "key", 1, 25.0, False)]
    expected += [(None, "", 1, 100.0, False)]
    check(
        "tag_usage",
        expected,
        match_events=events,
        tag_names=[{"tag_id": 1, "tag_name": "Key"}],
    )


def test_repeated_events(check):
    goal = event(
        "A", "Shot", [*GOAL, None], event_time=NAN, end_position={"x": None, "y": None}
    )
    variants = [
        {},
        {},
        {},
        {"end_position": None},
        {"tags": [None, *GOAL]},
        *[{"tags": None}] * 2,
    ]
    variants += [{"tags": []}]
    events = [{**goal, **variant, "event_id": n} for n, variant in enumerate(variants)]
    duplicates = [(1, 0, True), (2, 0, True), (6, 5, False)]
    expected = [
        (n, first_id, 1, *LEAGUE, "A", "B", is_goal, 5, 0, 3, 0)
        for n, first_id, is_goal in duplicates
    ]
    check("repeated_events", expected, match_events=events)


def test_confusion_matrix(check):
    scores = [score(1, 1.4), score(1, 1.5), score(1, 2.0), score(2, 2.0)]
    scores += [score(2, NAN), score(None, 1)]
    cells = [(1, 1, 1, 1 / 3, 1.0), (1, 2, 2, 2 / 3, 2 / 3), (2, 2, 1, 1.0, 1 / 3)]
    check(
        "confusion_matrix",
        [("m", "month", *cell) for cell in cells],
        model_scores=scores,
    )


def test_probability_calibration(check):
    predictions = [
        (1, 1.0, 1.0),
        (2, 1.0, 0.9),
        (1, 1.0, 0.25),
        (1, 1.5, 0.5),
        (2, 2.0, 0.5),
    ]
    scores = [
        score(label, pred, probability=[0.0, prob]) for label, pred, prob in predictions
    ]
    expected = [("m", "month", 9, 2, 0.95, 0.5), ("m", "month", 2, 1, 0.25, 1.0)]
    check("probability_calibration", expected, model_scores=scores)


def test_publisher_sales_coverage(check):
    rows = [
        make_sale("P", "2010-01-01", total_sales=1.0, na_sales=0.5, pal_sales=0.48),
        make_sale("P", None, total_sales=1.0, na_sales=0.0),
        make_sale(None, None, title=None, total_sales=1.0),
    ]
    expected = [("P", 2, 1, 1, 0, 0, 2, 1, 2, 1), (None, 1, 0, 1, 0, 1, 1, 1, 1, 0)]
    check("publisher_sales_coverage", expected, game_sales=rows)


def test_top_titles_per_platform(check):
    rows = [
        make_sale("P", None, title=title, total_sales=1.0) for title in "kjihgfedcbaZ"
    ]
    rows += [
        make_sale("Q", None, title="k", total_sales=0.125),
        make_sale("P", None, platform="TV"),
    ]
    expected = [
        ("PC", 1, "k", 1.13),
        *(("PC", n, t, 1.0) for n, t in enumerate("Zabcdefgh", 2)),
    ]
    check("top_titles_per_platform", expected, game_sales=rows)


def test_month_hour_profile(check):
    seconds_per_year = 365 * 86_400
    values = [
        (0, 1.0),
        (3599, 3.0),
        (seconds_per_year, 5.0),
        (60, NAN),
        (None, 9.0),
        (-1, 7.0),
    ]
    rows = [reading(time, temperature=value) for time, value in values]
    expected = [
        (1, 0, "temperature", 3, 3.0, 2.0, 1.0, 5.0),
        (12, 23, "temperature", 1, 7.0, None, 7.0, 7.0),
    ]
    check(
        "month_hour_profile",
        expected,
        "measurement = 'temperature'",
        sensor_minutes=rows,
    )


def test_case_row_retention(check):
    rows = [
        reading(0),
        reading(None),
        *[reading(0, wind_speed=NAN)] * 2,
        reading(0, humidity=None),
    ]
    usable_counts = {"weather": 1, "power": 4, "all": 1, "humidity_price": 3}
    expected = [
        (1, name, 5, count, 1, count - 1) for name, count in usable_counts.items()
    ]
    check("case_row_retention", expected, sensor_minutes=rows)


def test_assemble_features(check):
    values = {
        "humidity": 0.0,
        "wind_speed": NAN,
        "power_tenants": 7.0,
        "electricity_price": -3.0,
    }
    rows = [reading(-1, **values), reading(-1, **values), reading(None)]
    feature_sets = [("power", [7.0, 1.0, 1.0]), ("humidity_price", [0.0, -3.0])] * 2
    check(
        "assemble_features",
        [(1, -1, *feature_set, 12, 23) for feature_set in feature_sets],
        sensor_minutes=rows,
    )
