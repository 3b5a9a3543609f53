"""Test tables full of edge cases: nulls, ties, duplicates and names with special characters.

All data is synthetic, including the malformed sales lines.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tallyhouse.operators.readings import MEASUREMENT_COLUMNS
from tallyhouse.sources.schemas import GAME_SALES
from tests.rows import (
    GOAL,
    INFINITY,
    NAN,
    append_parquet_file,
    event,
    make_archived_lines,
    make_message,
    reading,
    score,
)

_NAMES = [
    "Acme",
    "acme",
    " Acme",
    "Acme ",
    "Ärt & Co, Ltd.",
    "Unknown",
    "Ａ",
    "\U0001f3ae",
    None,
]
_TEAMS = ["A", "a", "A ", "", 'Öst, "the" 1st', "back\\slash", "two\nlines", "+7"]
_LEAGUES = ["English Premier League"] * 3 + ["Nørd/Süd 50%", "a=b", "", "007"]
_SEASONS = ["2017-2018"] * 3 + ["2019-2020", "2019-2020", "2018", ""]
_TAGS = [*GOAL, "Accurate", "Own goal", "Not accurate", "goal", "", None]
_COORDINATES = [0, 9, 10, 55, 95, 99, 100, 100, 101, -1, 2**31 - 1, None]
# Covers a pre-epoch time, both DST transitions in Helsinki, and a month boundary.
_UNIX_TIMES = [-3_600, 1_698_541_200, 1_711_846_800, 1_685_570_400, 1_685_577_600]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    choice = Random(seed).choice
    matches = [_random_match(choice) for _ in range(60)]
    matches += matches[:1] * 30
    events = [_random_event(choice, matches, event_id) for event_id in range(1_500)]
    messages = [
        make_message(
            n,
            _random_event(choice, matches, choice(range(1_300, 1_700))),
            choice(range(0, 1_900, 20)),
        )
        for n in range(900)
    ]
    sales = [_random_sale(choice) for _ in range(500)]
    readings = [_random_reading(choice) for _ in range(900)]
    tables = {
        "match_events": events,
        "event_feed": messages + messages[:1] * 400 + messages[::7],
        "event_kinds": [
            {"kind_id": n, "event_type": event_type, "sub_event": "Short pass"}
            for n, event_type in enumerate(["Pass", "Pass", "Shot"])
        ],
        "tag_names": [
            {"tag_id": n, "tag_name": tag} for n, tag in enumerate(_TAGS[:5])
        ],
        "game_sales": sales + sales[::5],
        "game_sales_lines": make_archived_lines(
            *(_random_line(choice) for _ in range(200))
        )
        + make_archived_lines(
            *(_random_line(choice) for _ in range(200)), first_id=500
        ),
        "sensor_minutes": readings + readings[::9] + [reading(None, site_id=9)],
        "model_scores": [_random_score(choice) for _ in range(1_500)],
    }
    for table, rows in tables.items():
        Random(seed).shuffle(rows)
        append_parquet_file(data_dir, table, rows[::2])
        append_parquet_file(data_dir, table, rows[1::2])


def _random_match(choice) -> dict:
    return {
        "match_id": choice(range(40)),
        "competition": choice(_LEAGUES),
        "season": choice(_SEASONS),
        "home_team": choice(_TEAMS),
        "away_team": choice(_TEAMS),
    }


def _random_event(choice, matches: list[dict], event_id: int) -> dict:
    match = choice(matches)
    start, end = (
        {"x": choice(_COORDINATES), "y": choice(_COORDINATES)} for _ in range(2)
    )
    return event(
        choice([match["home_team"], match["away_team"]] * 4 + [choice(_TEAMS), None]),
        choice(
            [
                "Pass",
                "Pass",
                "Pass",
                "Shot",
                "Save attempt",
                "Save attempt",
                "pass",
                None,
            ]
        ),
        choice(
            [[choice(_TAGS) for _ in range(choice(range(5)))]] * 6 + [["Goal"], None]
        ),
        event_id=event_id,
        sub_event=choice(["Short pass", "Short pass", "Dive", None]),
        event_player_id=choice([*range(14), 2**62 + 1, None]),
        event_period=choice(["1H", "1H", "2H", "2H", "ET", None]),
        event_time=choice([0.0, -0.0, -1.0, 1.5, 1.5, 60.0, 2_700.0, NAN, None]),
        start_position=choice([start] * 8 + [None]),
        end_position=choice([end] * 8 + [None]),
        **match,
    )


def _random_sale(choice) -> dict:
    dates = [
        date(year, *month_day)
        for year in (2005, 2006, 2015, 2016)
        for month_day in ((1, 1), (12, 31))
    ]
    amounts = [0.0, -0.0, 0.01, 0.1, 0.2, 1.005, None]
    return {
        "title": choice([*_NAMES, *"abcdefgh", ""]),
        "publisher": choice([*_NAMES, ""]),
        "release_date": choice([*dates, None]),
        "platform": choice(["PC", "pc", "TV", None]),
        **{name: choice(amounts) for name in GAME_SALES.names[5:]},
    }


def _random_line(choice) -> str:
    texts = [*_NAMES[:-1], "", '""', '"a|b"', '" Acme"', "#1", "back\\slash", "null"]
    dates = ["2006-01-01", "2015-12-31", '"2010-06-01"'] * 3 + ["2016-01-01", ""]
    dates += ["TBA", "2011-02-30", "2011", "2011-2-3", "2011-02-03 x", "0000-01-01"]
    amounts = ["0.1", "1.25", "-2", ".5", "1e2", '"3.5"', "", ""] * 6
    amounts += ["N/A", "1,25", "0.4m", "3D"]
    fields = [
        choice(texts),
        choice(texts),
        choice(texts),
        choice(dates),
        choice(["PC", "TV", ""]),
    ]
    fields += [choice(amounts) for _ in range(9)]
    return choice(
        ["|".join(fields[: choice([12] * 12 + [1, 4, 7, 11, 13, 14])])] * 30
        + ["", "  "]
    )


def _random_reading(choice) -> dict:
    values = {
        name: choice([0.0, -3.5, 7.25, 1e5] * 5 + [NAN, None])
        for name in MEASUREMENT_COLUMNS
    }
    unix_time = choice(
        [choice(_UNIX_TIMES) + choice(range(-3_700, 3_700, 37))] * 20 + [None]
    )
    return reading(
        unix_time,
        choice([1, 1, 2, 3]),
        **{**values, "humidity": choice([0.1] * 20 + [None])},
    )


def _random_score(choice) -> dict:
    probabilities = [
        choice([0.0, 0.3, 0.7, 0.99, 1.0, 1.5, -0.1, NAN, None]) for _ in range(24)
    ]
    edge_case_predictions = [
        -0.0,
        -0.5,
        -2.5,
        2.5,
        0.49999999999999994,
        3e9,
        1e30,
        NAN,
        INFINITY,
        None,
    ]
    return score(
        choice([*range(-1, 26), 2**31 - 1, -(2**31), None]),
        choice([*range(24), *edge_case_predictions]),
        scored_at=choice(
            [datetime(2024, 6, 1) + timedelta(hours=choice(range(-2, 50)))] * 9 + [None]
        ),
        model_name=choice(["elm", "elm", "Elm", None]),
        label_name=choice(["month", "month", "hour", "hour", "hour ", None]),
        probability=choice(
            [probabilities, probabilities[:13], probabilities[:2], [], None]
        ),
    )
