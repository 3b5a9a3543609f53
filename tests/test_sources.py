"""Tests for reading delimited files and Parquet inputs. The malformed lines are synthetic."""

from datetime import date

import pytest

from tallyhouse.sources import schemas
from tallyhouse.sources.archive import read_numbered_lines, restore_files
from tallyhouse.sources.deliveries import parse_lines, read_sales_files
from tallyhouse.sources.tables import read_event_log, read_sensor_series
from tallyhouse.workspace import default_settings
from tests.rows import collect_sorted_rows, create_df, make_archived_lines, collect_rows

VALID_LINE = '"Go | Stop"| Ärt, Ltd. |d|2011-02-28|PC|1.5|.5|||0|7|1e1'


def test_fields_are_mapped_by_position_and_only_invalid_ones_become_null(
    spark, tmp_path
):
    lines = [
        "Other|Names",
        VALID_LINE,
        "",
        "b|p||TBA|PC|1,25|3D|N/A|1|2|3|4|extra",
        "short|p",
    ]
    (tmp_path / "delivery.csv").write_text("\r\n".join(lines), encoding="utf-8")
    assert collect_rows(read_sales_files(spark, str(tmp_path))) == [
        (
            "Go | Stop",
            " Ärt, Ltd. ",
            "d",
            date(2011, 2, 28),
            "PC",
            1.5,
            0.5,
            None,
            None,
            0,
            7,
            10,
        ),
        ("b", "p", None, None, "PC", None, None, None, 1, 2, 3, 4),
        ("short", "p", *[None] * 10),
    ]


def test_delimiter_is_configurable(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text("title;publisher\na|b;c\n")
    sales_df = read_sales_files(spark, str(tmp_path), ";")
    assert collect_rows(sales_df, "title", "publisher") == [("a|b", "c")]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        (VALID_LINE, None),
        ("|" * 11, None),
        ("|" * 10, "cell_count"),
        (VALID_LINE + "|", "cell_count"),
        ("t|p|d|TBA|PC|N/A", "cell_count"),
        ("t|p|d|2011-02-30|PC|N/A||||||", "bad_date"),
        ("t|p|d|2011-2-3|PC|||||||", "bad_date"),
        ("t|p|d||PC|||||||0.4m", "bad_number"),
    ],
)
def test_parse_lines_reports_first_error_per_line(spark, text, fault):
    archive_df = create_df(
        spark, "game_sales_lines", make_archived_lines(text, "", " ")
    )
    assert collect_rows(parse_lines(archive_df), "line_text", "fault") == [
        (text, fault)
    ]


def test_lines_are_numbered_in_file_order_across_input_splits(spark, tmp_path):
    files = {
        "a.csv": ["head", *(f"line {n}" for n in range(99))],
        "b.csv": ["head", "", VALID_LINE],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        archive_df = read_numbered_lines(spark, str(tmp_path), after_id=10)
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert archive_df.schema.simpleString() == schemas.GAME_SALES_LINES.simpleString()
    assert collect_sorted_rows(archive_df) == [
        (line_id, *line) for line_id, line in enumerate(expected, 11)
    ]


def test_restored_files_have_header_and_preserve_all_data_lines(spark, tmp_path):
    lines = [
        VALID_LINE,
        VALID_LINE,
        ' "odd" \\ quotes" ',
        *(f"t{n}|p" for n in range(20)),
    ]
    archive_df = create_df(
        spark, "game_sales_lines", make_archived_lines(*lines, "")
    ).repartition(3)
    restore_files(archive_df, str(tmp_path / "files"))
    files = [
        path.read_text("utf-8").splitlines()
        for path in (tmp_path / "files").glob("part-*")
    ]
    assert [file[0] for file in files] == ["|".join(schemas.GAME_SALES.names)] * 3
    assert sorted(line for file in files for line in file[1:]) == sorted(lines)


def test_camel_case_event_log_is_normalized_to_declared_schema(spark, tmp_path):
    source_schema = """competition string, season string, matchId int, eventId int, homeTeam string,
        awayTeam string, event string, subEvent string, eventTeam string, eventPlayerId int,
        eventPeriod string, eventTime double, tags array<string>,
        startPosition struct<x: long, y: long>, enPosition struct<y: long, x: long>"""
    row = (
        "L1",
        "s",
        1,
        2,
        "A",
        "B",
        "Pass",
        "Long",
        "A",
        3,
        "1H",
        4.5,
        ["Goal"],
        (5, 6),
        (8, 7),
    )
    spark.createDataFrame([row], source_schema).write.parquet(str(tmp_path / "log"))
    events_df = read_event_log(spark, str(tmp_path / "log"))
    assert events_df.schema == schemas.MATCH_EVENTS
    assert collect_rows(events_df) == [
        (
            2,
            "L1",
            "s",
            1,
            "A",
            "B",
            "Pass",
            "Long",
            "A",
            3,
            "1H",
            4.5,
            ["Goal"],
            (5, 6),
            (7, 8),
        )
    ]


def test_single_building_series_defaults_to_site_id_zero(spark, tmp_path):
    source_schema = ", ".join(
        ["time long", *(f"{n} double" for n in schemas.SENSOR_MINUTES.names[2:])]
    )
    spark.createDataFrame([(60, *[1.0] * 7)], source_schema).write.parquet(
        str(tmp_path / "series")
    )
    readings_df = read_sensor_series(spark, str(tmp_path / "series"))
    assert readings_df.columns == schemas.SENSOR_MINUTES.names
    assert collect_sorted_rows(readings_df) == [(0, 60, *[1.0] * 7)]
