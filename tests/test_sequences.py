"""Tests that sliced window operators match a per-group Python reference for any slice size."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallyhouse.operators import sequences
from tallyhouse.operators.sequences import (
    collapse_runs,
    with_next_row,
    with_running_totals,
)
from tests.comparing import assert_same_rows
from tests.rows import collect_rows

ALL_SLICE_SIZES = pytest.mark.parametrize("slice_rows", [9, 70, 10_000])


def make_groups() -> dict[str | None, list[tuple]]:
    """Build sorted (group, time, id, value) rows with many tied times and some multi-slice runs."""
    choice = Random(3).choice
    values = {
        "hot": [
            v
            for _ in range(30)
            for v in [choice(["x", "y", None])] * choice([1, 1, 2, 15])
        ],
        "steady": ["x"] * 40,
        None: [choice("xy") for _ in range(30)],
        "small": ["x", "x", "y"],
        "single": ["y"],
    }
    return {
        key: [(key, n // 25, n, v) for n, v in enumerate(vs)]
        for key, vs in values.items()
    }


GROUPS = make_groups()


@pytest.fixture(scope="module")
def rows(spark):
    shuffled = [row for group in GROUPS.values() for row in group]
    Random(4).shuffle(shuffled)
    return spark.createDataFrame(
        shuffled, "group string, time int, id int, value string"
    )


@ALL_SLICE_SIZES
def test_with_next_row(rows, slice_rows):
    expected = [
        (*row, next_row and (next_row[2], next_row[3]))
        for group in GROUPS.values()
        for row, next_row in zip(group, [*group[1:], None])
    ]
    result_df = with_next_row(
        rows, ["group"], ["time", "id"], ["id", "value"], slice_rows
    )
    assert_same_rows(
        [(*row[:4], row[4] and tuple(row[4])) for row in collect_rows(result_df)],
        expected,
    )


@ALL_SLICE_SIZES
def test_running_totals_in_descending_order(rows, slice_rows):
    expected = [
        (*row, total)
        for group in GROUPS.values()
        for row, total in zip(group[::-1], accumulate(row[2] for row in group[::-1]))
    ]
    order_by = [desc("time"), desc("id")]
    result_df = with_running_totals(
        rows, ["group"], order_by, {"total": col("id")}, slice_rows
    )
    assert_same_rows(collect_rows(result_df), expected)


@ALL_SLICE_SIZES
def test_global_row_numbering(rows, slice_rows):
    result_df = with_running_totals(
        rows, [], ["id", "group"], {"number": lit(1)}, slice_rows
    )
    row_numbers = collect_rows(result_df.orderBy("id", "group"), "number")
    assert row_numbers == [(n + 1,) for n in range(sum(map(len, GROUPS.values())))]


@ALL_SLICE_SIZES
def test_collapse_runs(rows, slice_rows):
    runs = [
        list(run)
        for group in GROUPS.values()
        for _, run in groupby(group, lambda r: r[3])
    ]
    expected = [
        (run[0][0], run[0][3], *run[0][1:3], len(run), run[-1][2]) for run in runs
    ]
    input_df = rows.withColumns({"length": lit(1), "last_id": col("id")})
    aggregations = {"length": F.sum, "last_id": F.max}
    result_df = collapse_runs(
        input_df, ["group"], ["time", "id"], "value", aggregations, slice_rows
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_all_skewed_groups_are_sliced_at_high_cardinality(spark):
    skewed_df = spark.range(1001 * 201).withColumn("group", col("id") % 1001)
    input_df = skewed_df.union(spark.range(200).withColumn("group", lit(-1)))
    unsliced_df, sliced_df = sequences._split_skewed_groups(
        input_df, ["group"], ["id"], slice_rows=200
    )
    assert (unsliced_df.count(), sliced_df.count()) == (200, 1001 * 201)
