"""Test that exports in the source schema work with built-in queries or raise a clear error."""

import pytest

from tallyhouse.jobs.imports import import_exports
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.sources.tables import EVENT_EXPORT_NAMES, table_path
from tests.rows import collect_sorted_rows, create_df, collect_rows, match, reading

EXPORT_NAME_BY_COLUMN = {
    column: export_name for export_name, column in EVENT_EXPORT_NAMES.items()
} | {"unix_time": "time"}


@pytest.fixture
def export(spark, tmp_path):
    def write_exports(drop_column: str = "") -> tuple[str, str]:
        events_path = table_path(tmp_path, "match_events")
        sensors_path = f"{tmp_path}/sensors"
        events = create_df(spark, "match_events", match("A", "B", 2, 1))
        events.drop(drop_column).withColumnsRenamed(
            EXPORT_NAME_BY_COLUMN
        ).write.parquet(events_path)
        readings = create_df(
            spark, "sensor_minutes", [reading(9), reading(3600), reading(None)]
        )
        readings = readings.drop("site_id", drop_column).withColumnsRenamed(
            EXPORT_NAME_BY_COLUMN
        )
        readings.write.parquet(f"{sensors_path}/site=7")
        return events_path, sensors_path

    return write_exports


def test_queries_return_same_results_for_raw_and_imported_exports(
    spark, tmp_path, export
):
    import_dir = f"{tmp_path}/imported"
    column_stats = {
        row[1]: row[2:]
        for row in collect_rows(import_exports(spark, *export(), import_dir))
    }
    assert len(column_stats) == 24 and column_stats["unix_time"] == (
        "time",
        3,
        1,
        "9",
        "3600",
    )
    assert column_stats["site_id"] == (None, 3, 0, "7", "7")
    for data_dir in (str(tmp_path), import_dir):
        results = QUERIES["match_results"](spark, data_dir)
        assert collect_rows(
            results, "home_team", "home_team_goals", "away_team_goals"
        ) == [("A", 2, 1)]
    labelled_df = QUERIES["sensor_clean_labelled"](spark, import_dir)
    assert collect_sorted_rows(labelled_df, "site_id", "hour") == [(7, 0), (7, 1)]


@pytest.mark.parametrize(
    ("absent", "named"), [("event_team", "eventTeam"), ("unix_time", "time")]
)
def test_import_reports_missing_column_and_writes_nothing(
    spark, tmp_path, export, absent, named
):
    with pytest.raises(ValueError, match=named):
        import_exports(spark, *export(absent), f"{tmp_path}/imported")
    assert not (tmp_path / "imported").exists()


def test_query_rejects_event_log_without_tags_column(spark, tmp_path, export):
    export("tags")
    with pytest.raises(ValueError, match="lacks the columns tags"):
        QUERIES["match_results"](spark, str(tmp_path))
