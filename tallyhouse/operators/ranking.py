"""Row numbering and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "pos",
) -> DataFrame:
    """Add a 1-based row number per group. End ``order_by`` with a unique column to break ties.

    Each group is sorted in a single task, which suits aggregates such as the teams of a league.
    For groups that grow with the input, use ``sequences.with_running_totals``.
    """
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    output_col: str = "pos",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count``
    rows per group, however large the group is.
    """
    return with_row_number(df, keys, order_by, output_col).filter(
        col(output_col) <= count
    )
