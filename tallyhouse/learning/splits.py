"""Deterministic, hash-based train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

SEED = 1
TEST_FRACTION = 0.2

_HASH_BUCKETS = 2**32


def is_sampled(
    keys: Sequence[Column | str], share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that selects a pseudorandom ``share`` of the distinct ``keys`` values.

    Sampling is based on a hash of the keys. Unlike ``randomSplit``, it needs no sort and is stable
    across row orders, file layouts and task retries.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    return pmod(xxhash64(lit(seed), *keys), lit(_HASH_BUCKETS)) < share * _HASH_BUCKETS


def with_split(
    df: DataFrame,
    keys: Sequence[Column | str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``). Rows with equal keys get the same split."""
    split = when(is_sampled(keys, test_share, seed), "test").otherwise("train")
    return df.withColumn("split", split)


def get_train_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")


def get_test_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "test")
