"""Tests for size-limited broadcasts and key lookups."""

import pytest
from pyspark.sql.functions import lit

from tallyhouse.operators.joins import broadcast_if_small, build_key_filter
from tallyhouse.operators.merging import filter_applicable_changes, to_merged_schema
from tallyhouse.sources.tables import read_table
from tests.plans import has_broadcast_hint
from tests.rows import collect_sorted_rows


def test_string_length_counts_toward_broadcast_threshold(spark):
    short_keys, long_keys = (
        spark.range(10).select(lit("x" * n).alias("key")) for n in (1, 1_000)
    )
    assert has_broadcast_hint(broadcast_if_small(short_keys, max_bytes=5_000))
    assert not has_broadcast_hint(broadcast_if_small(long_keys, max_bytes=5_000))


def test_small_change_set_semi_joins_target_before_aggregation(spark, small_dir):
    sales = read_table(spark, small_dir, "game_sales")
    changes = sales.limit(5).withColumn("number", lit(1))
    applicable_changes = filter_applicable_changes(
        to_merged_schema(sales, "number"), changes, ["title"], "number"
    )
    plan = applicable_changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "limits", [{}, {"max_listed": 1}, {"max_listed": 1, "max_bytes": 1}]
)
@pytest.mark.parametrize(
    "wanted", [[], [(1, "a"), (3, None), (3, None)], [(None, None), (2, None)]]
)
def test_all_key_filter_strategies_return_same_rows(spark, limits, wanted):
    all_keys = [(number, text) for number in (None, 1, 2, 3) for text in (None, "a")]
    df = spark.createDataFrame(all_keys * 2, "number long, text string")
    matched_df = build_key_filter(spark.createDataFrame(wanted, df.schema), **limits)(
        df
    )
    assert collect_sorted_rows(matched_df) == [
        key for key in all_keys if key in wanted for _ in range(2)
    ]
