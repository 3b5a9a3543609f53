"""Column expressions for missing values, ratios, rounding and signed number formatting."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnan,
    isnotnull,
    lit,
    nanvl,
    try_divide,
    when,
)

# Floating-point sums depend on row order, but only beyond this many decimal places.
_STABLE_DECIMALS = 9


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a floating-point column so that aggregates skip both."""
    return nanvl(col_name, lit(None).cast("double"))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, map(isnotnull, col_names))


def all_present(col_names: Iterable[str]) -> Column:
    """Check that none of the floating-point columns is null or NaN. Never returns null."""
    return reduce(and_, (col(name).isNotNull() & ~isnan(name) for name in col_names))


def is_finite(value: Column) -> Column:
    """Return false for either infinity and for NaN, which Spark orders above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def all_finite(col_names: Iterable[str]) -> Column:
    return reduce(and_, (is_finite(col(name)) for name in col_names))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def round_half_up(value: Column, decimals: int = 2) -> Column:
    """Round half away from zero, deterministically regardless of partitioning.

    A mean of exactly 78.125 can be computed as 78.12499999999999. Rounding off the floating-point
    error first gives 78.13 on every run.
    """
    return F.round(F.round(value, _STABLE_DECIMALS), decimals)


def format_signed(number: Column) -> Column:
    """Format an integer with its sign, e.g. ``+5``, ``0`` or ``-3``."""
    return concat(when(number > 0, "+").otherwise(""), number.cast("string"))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")
