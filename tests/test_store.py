"""Tests for StoredTable: full overwrites, upserts by key and idempotent replays."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, floor, lit, raise_error

from tallyhouse.sources.folders import repartition_if_fragmented
from tallyhouse.sources.store import FILE_FORMATS, StoredTable, range_bucket_expr
from tests.plans import get_final_plan
from tests.rows import collect_sorted_rows

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), key=["key"], compact_after=3)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_edge_case_strings_round_trip_in_every_format(
    spark, tmp_path, rows, file_format
):
    input_df = rows(("+5", 1), ("", 2), (None, None), (' a, "b"\n\\ ', 4), ("Ørn", 5))
    table = StoredTable(spark, str(tmp_path), file_format=file_format)
    table.write(input_df)
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(input_df)


def test_table_can_be_overwritten_from_itself(table, rows):
    table.write(rows(("a", 1)))
    table.write(table.read().withColumn("value", col("value") + 1))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.write(rows(("a", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.write(
            rows(("b", 2)).withColumn("extra", raise_error("disk on fire").cast("int"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(rows(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("c", 3)]


def test_write_deletes_no_files_and_previous_version_is_not_superseded(
    table, rows, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    table.write(rows(("a", 1)))
    first_version_paths = table.current_paths()
    table.write(rows(("b", 2)))
    assert table.superseded_paths() == []
    table.write(rows(("c", 3)))
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert (
        table.superseded_paths() == first_version_paths
        and Path(first_version_paths[0]).exists()
    )


def test_replace_overwrites_all_rows_for_matching_keys_only(table, rows):
    table.write(rows(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4), ("gone", 5)))
    table.replace(
        rows(("a", 6), (None, 7), ("new", 8)), cleared=rows(("gone", 0), ("a", 0))
    )
    table.replace(rows(("new", 9), ("new", 9)))
    assert collect_sorted_rows(table.read()) == [
        (None, 7),
        ("a", 6),
        ("b", 3),
        ("b", 3),
        ("new", 9),
        ("new", 9),
    ]
    lookup_keys_df = rows((None, 0), ("b", 0), ("gone", 0)).select("key")
    assert collect_sorted_rows(table.read(keys=lookup_keys_df)) == [
        (None, 7),
        ("b", 3),
        ("b", 3),
    ]


def test_read_requires_only_table_path(spark, tmp_path, table, rows):
    table.write(rows(("a", 1), ("b", 2)))
    table.replace(rows(("a", 3)))
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [
        ("a", 3),
        ("b", 2),
    ]


def test_replace_skips_already_committed_versions(table, rows):
    table.replace(rows(("a", 1)), version=1)
    table.replace(rows(("a", 2)), version=2)
    table.replace(rows(("a", 3)), version=2)
    table.replace(rows(("a", 4)), version=1)
    assert collect_sorted_rows(table.read()) == [("a", 2)]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 1)]


def test_compaction_limits_directory_count_and_preserves_rows(table, rows):
    for version in range(1, 7):
        table.replace(rows((f"k{version % 4}", version)), version=version)
        assert len(table.current_paths()) <= 4
        assert collect_sorted_rows(table.written_in(version)) == [
            (f"k{version % 4}", version)
        ]
    assert collect_sorted_rows(table.read()) == [
        ("k0", 4),
        ("k1", 5),
        ("k2", 6),
        ("k3", 3),
    ]


def test_arbitrary_partition_values_round_trip_with_ascii_paths(spark, tmp_path, rows):
    input_df = rows(
        *((key, 1) for key in ["", "007", "a/b=c", "50% + more", "%C3%98", "Ørn +1"])
    )
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.write(input_df)
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(input_df)
    assert collect_sorted_rows(
        spark.read.parquet(*table.current_paths()), "key", "value"
    ) == collect_sorted_rows(input_df)
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))


def test_only_fragmented_input_is_repartitioned(spark):
    range_df = spark.range(0, 400, numPartitions=20)
    clustered_df = range_df.withColumn("key", floor(col("id") / 20))
    fragmented_df = range_df.withColumn("key", col("id") % 20)
    assert "Exchange" not in get_final_plan(
        repartition_if_fragmented(clustered_df, ["key"])
    )
    assert "REBALANCE_PARTITIONS_BY_COL" in get_final_plan(
        repartition_if_fragmented(fragmented_df, ["key"])
    )


def test_unwritten_table_reads_as_empty_only_with_schema(spark, table, tmp_path):
    assert StoredTable(spark, str(tmp_path), schema=SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_move_rows_between_partitions_and_add_columns(
    spark, tmp_path, rows
):
    original_table = StoredTable(
        spark, str(tmp_path), key=["value"], partition_by=["key"]
    )
    original_table.write(rows(("Ørn", 1), ("Ørn", 2)))
    for compact_after in (30, 0):
        reopened_table = StoredTable(spark, str(tmp_path), compact_after=compact_after)
        reopened_table.replace(rows(("b", 1)).withColumn("note", lit("moved")))
        assert collect_sorted_rows(original_table.read()) == [
            ("b", 1, "moved"),
            ("Ørn", 2, None),
        ]


def test_lookups_and_compaction_skip_unrelated_buckets(spark, tmp_path, rows):
    def get_input_files(df) -> set[str]:
        return set(df.inputFiles())

    table_options = {"key": ["value"], "bucket_by": range_bucket_expr("value", 10)}
    table = StoredTable(spark, str(tmp_path), compact_after=1, **table_options)
    table.write(rows(("old", None), ("old", 11), ("old", 12), ("old", 21), ("old", 31)))
    untouched_files = get_input_files(table.read(keys=rows(("", 31)).select("value")))
    assert len(untouched_files) == 1 and len(get_input_files(table.read())) == 4

    table.replace(rows(("new", 11), ("new", None)), cleared=rows(("", 21)))
    table.replace(rows(("new", 41)))
    (compacted_dir,) = tmp_path.glob("*-folded-*")
    assert sorted(path.name[-1] for path in compacted_dir.glob("_bucket=*")) == [
        "0",
        "1",
        "2",
        "4",
    ]
    assert {
        name for name in get_input_files(table.read()) if compacted_dir.name not in name
    } == untouched_files

    table.replace(rows(("newer", 41)))
    for path in table.superseded_paths():
        shutil.rmtree(path)
    reopened_table = StoredTable(spark, str(tmp_path))
    expected = [("new", None), ("new", 11), ("newer", 41), ("old", 12), ("old", 31)]
    assert collect_sorted_rows(reopened_table.read()) == expected and (
        "new",
        41,
    ) in collect_sorted_rows(reopened_table.read(before=4))
    assert len(list(tmp_path.glob("*-whole-*/_bucket=*"))) == 1
