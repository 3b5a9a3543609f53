"""Skew-aware window operations for groups that may be too large for one task.

A window sorts a whole group in one task. These operators first compute group sizes, reading
only the keys. Regular groups use a plain window. Skewed groups are range-partitioned into
slices of consecutive rows; the window runs per slice, and one or two rows per slice are used to
correct the results across slice boundaries. Both paths produce the same results.

In all operators, ``order_by`` must uniquely order the rows within a group.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    ifnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import broadcast_if_small, join_null_safe
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.workspace import materialize

SLICE_ROWS = 1_000_000

OrderColumns = Sequence[Column | str]
AggregateFunction = Callable[[str], Column]


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderColumns,
    columns: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the group's next row, or null for the last row."""
    row_struct = struct(*columns)
    regular, sliced = _split_skewed_groups(df, keys, order_by, slice_rows)
    result = regular.withColumn(
        "next", lead(row_struct).over(_ordered_window(keys, order_by))
    )
    if sliced is None:
        return result
    slice_keys = [*keys, "_slice"]
    next_slice_heads = top_n_per_group(
        sliced, slice_keys, order_by, 1, "_place"
    ).select(
        *slice_keys,
        lead(row_struct).over(_ordered_window(keys, ["_slice"])).alias("_next_head"),
    )
    next_row = coalesce(
        lead(row_struct).over(_ordered_window(slice_keys, order_by)), col("_next_head")
    )
    joined = join_null_safe(
        sliced, _materialize_summary(next_slice_heads), slice_keys, "left"
    )
    return result.unionByName(
        joined.withColumn("next", next_row).select(*result.columns)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: OrderColumns,
    amounts: Mapping[str, Column],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add an inclusive per-group cumulative sum for each named amount. Amounts must be non-null.

    An amount of 1 yields row numbers. If ``keys`` is empty, the whole table is one group.
    """

    def build_running_totals(partition_keys: Sequence[str]) -> dict[str, Column]:
        window = _cumulative_window(partition_keys, order_by)
        return {name: F.sum(amount).over(window) for name, amount in amounts.items()}

    regular, sliced = _split_skewed_groups(df, keys, order_by, slice_rows)
    result = regular.withColumns(build_running_totals(keys))
    if sliced is None:
        return result
    slice_keys = [*keys, "_slice"]
    preceding_window = _ordered_window(keys, ["_slice"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *slice_keys,
            *(F.sum(n).over(preceding_window).alias(f"_before_{n}") for n in amounts),
        )
    )
    sliced_result = join_null_safe(
        sliced, _materialize_summary(slice_offsets), slice_keys, "left"
    ).withColumns(
        {
            n: total + ifnull(f"_before_{n}", lit(0))
            for n, total in build_running_totals(slice_keys).items()
        }
    )
    return result.unionByName(sliced_result.select(*result.columns))


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    aggregations: Mapping[str, AggregateFunction],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with the same ``value_col`` into one row.

    Each output row has the keys, the value, the ``order_by`` columns of the run's first row, and
    the ``aggregations``. Each aggregate function must also merge its own partial results
    correctly, as ``F.sum``, ``F.min`` and ``F.max`` do.
    """
    columns = [*keys, value_col, *order_by, *aggregations]
    regular, sliced = _split_skewed_groups(df, keys, order_by, slice_rows)
    result = _merge_adjacent_runs(
        regular, keys, order_by, value_col, aggregations
    ).select(*columns)
    if sliced is None:
        return result
    slice_keys = [*keys, "_slice"]
    is_slice_start = lag(lit(False), 1, True).over(
        _ordered_window(slice_keys, order_by)
    )
    is_slice_end = lead(lit(False), 1, True).over(_ordered_window(slice_keys, order_by))
    flagged = sliced.withColumns(
        {"_opens": is_slice_start, "_at_seam": is_slice_start | is_slice_end}
    )
    flag_aggs = {"_opens": F.max, "_at_seam": F.max}
    partial_runs = _merge_adjacent_runs(
        flagged, slice_keys, order_by, value_col, {**aggregations, **flag_aggs}
    )
    partial_runs = materialize(partial_runs, "run-pieces")
    # Only a slice's first and last runs touch a boundary, and only the first can extend a previous run.
    boundary_runs = _merge_adjacent_runs(
        partial_runs.filter("_at_seam"),
        keys,
        order_by,
        value_col,
        aggregations,
        may_continue=col("_opens"),
    )
    interior_runs = partial_runs.filter(~col("_at_seam"))
    return result.unionByName(interior_runs.select(*columns)).unionByName(
        boundary_runs.select(*columns)
    )


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: OrderColumns, slice_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups, and those of skewed groups with a ``_slice`` ID (or None)."""
    group_hash = xxhash64(lit(0), *keys)
    skewed_sizes = (
        df.groupBy(group_hash.alias("_group")).count().filter(col("count") > slice_rows)
    )
    skewed_row_count = skewed_sizes.agg(F.sum("count")).first()[0]
    if not skewed_row_count:
        return df, None
    skewed_groups = _materialize_summary(skewed_sizes.select("_group"))
    join_condition = group_hash == col("_group")
    num_slices = math.ceil(skewed_row_count / slice_rows)
    partitioned = df.join(
        skewed_groups, join_condition, "left_semi"
    ).repartitionByRange(num_slices, *keys, *order_by)
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced = materialize(
        partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    return df.join(skewed_groups, join_condition, "left_anti"), sliced


def _materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a per-group or per-slice summary to avoid recomputation, and broadcast it if small."""
    return broadcast_if_small(materialize(summary, "slice-summary"))


def _merge_adjacent_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    aggregations: Mapping[str, AggregateFunction],
    may_continue: Column | bool = True,
) -> DataFrame:
    # Wrap the value in a struct to distinguish a null previous value from no previous row.
    value_struct = struct(value_col)
    same_as_previous = (
        lag(value_struct).over(_ordered_window(keys, order_by)).eqNullSafe(value_struct)
    )
    return (
        df.withColumn("_starts", ~(same_as_previous & may_continue))
        .withColumn(
            "_run", count_if("_starts").over(_cumulative_window(keys, order_by))
        )
        .groupBy(*keys, "_run", value_col)
        .agg(
            *(F.max(when(col("_starts"), col(name))).alias(name) for name in order_by),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
    )


def _ordered_window(keys: Sequence[str], order_by: OrderColumns) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _cumulative_window(keys: Sequence[str], order_by: OrderColumns) -> WindowSpec:
    return _ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
