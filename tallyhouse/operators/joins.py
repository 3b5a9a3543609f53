"""Null-safe joins and selective key lookups in large tables."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    ifnull,
    isnull,
    lit,
    octet_length,
    struct,
)

MAX_BROADCAST_BYTES = 128 * 2**20
MAX_ISIN_KEYS = 200

# Per-row and per-column size in a broadcast hash table, excluding string data.
_ROW_BYTES = 48
_COLUMN_BYTES = 24


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``left.join(right, keys, how)`` for inner and left joins, with null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a DataFrame of scalar columns if its estimated size fits the limit.

    A larger DataFrame is returned unchanged and falls back to a shuffle join. Estimating the size
    triggers a job, so the input should be cached or materialized.
    """
    return broadcast(keys) if keys.agg(_size(keys)).first()[0] <= max_bytes else keys


def build_key_filter(
    keys: DataFrame,
    max_listed: int = MAX_ISIN_KEYS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to rows matching ``keys`` on all key columns.

    A semi-join does the exact matching. It is preceded by a pushdown predicate that lets the scan
    prune partitions and row groups: an IN list if there are few keys, otherwise a min/max range.
    ``keys`` is read more than once, so it should be cached or materialized.
    """
    key_cols = keys.columns
    key_rows = keys.take(max_listed + 1)
    if len(key_rows) <= max_listed:
        predicates = [
            _isin_null_safe(name, {row[name] for row in key_rows}) for name in key_cols
        ]
        keys = broadcast(keys)
    else:
        stats = [
            struct(F.min(name), F.max(name), bool_or(isnull(name))) for name in key_cols
        ]
        size_bytes, *ranges = keys.agg(_size(keys), *stats).first()
        predicates = [
            _between_null_safe(name, *bounds) for name, bounds in zip(key_cols, ranges)
        ]
        keys = broadcast(keys) if size_bytes <= max_bytes else keys
    return lambda df: join_null_safe(
        df.filter(reduce(and_, predicates)), keys, key_cols, "left_semi"
    )


def _isin_null_safe(col_name: str, values: set) -> Column:
    in_values = col(col_name).isin(sorted(values - {None}))
    return in_values | isnull(col_name) if None in values else in_values


def _between_null_safe(
    col_name: str, lower: object, upper: object, has_null: bool
) -> Column:
    in_range = col(col_name).between(lower, upper)
    return in_range | isnull(col_name) if has_null else in_range


def _size(df: DataFrame) -> Column:
    string_bytes = [
        ifnull(octet_length(name), lit(0)) for name, t in df.dtypes if t == "string"
    ]
    fixed_bytes = lit(_ROW_BYTES + _COLUMN_BYTES * len(df.columns)).cast("long")
    return ifnull(F.sum(reduce(add, string_bytes, fixed_bytes)), lit(0))
