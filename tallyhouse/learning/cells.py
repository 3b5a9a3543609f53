"""Aggregate rows that a random forest scores identically into a single weighted row.

A forest only compares features with its split thresholds. These divide the feature space into
cells, and all rows in a cell get the same prediction regardless of their exact values.
"""

import math
import re

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.numeric import all_present
from tallyhouse.learning import models
from tallyhouse.operators import copies

# Three features with 32 bins each. Far beyond this, cells are too sparse to justify aggregating.
_MAX_CELLS = 32**3
_SPLIT_CONDITION_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def aggregate_by_cell(model: models.Model, df: DataFrame, label: str) -> DataFrame:
    """Return rows to score in place of ``df``, weighted by ``COPY_COUNT_COL``.

    For a forest with at most ``_MAX_CELLS`` cells, return one row per cell and label. Otherwise,
    return every input row with a count of 1.
    """
    if model is not None and isinstance(
        model.stages[-1], RandomForestClassificationModel
    ):
        thresholds = _get_split_thresholds(model)
        if math.prod(len(values) + 1 for values in thresholds.values()) <= _MAX_CELLS:
            upper_bounds = [
                _round_up_to_threshold(name, values)
                for name, values in thresholds.items()
            ]
            return copies.count_duplicates(df.select(label, *upper_bounds))
    return df.withColumn(copies.COPY_COUNT_COL, lit(1))


def _get_split_thresholds(model: models.Model) -> dict[str, set[float]]:
    """Return each feature's split thresholds across all trees."""
    features = models.get_feature_columns(model)
    thresholds = {name: set() for name in features}
    for feature_index, threshold in _SPLIT_CONDITION_PATTERN.findall(
        model.stages[-1].toDebugString
    ):
        thresholds[features[int(feature_index)]].add(float(threshold))
    return thresholds


def _round_up_to_threshold(feature: str, thresholds: set[float]) -> Column:
    """Round a feature up to the nearest threshold, or infinity. Missing values map to null."""
    upper_bound = when(~all_present([feature]), None)
    for threshold in sorted(thresholds):
        upper_bound = upper_bound.when(col(feature) <= threshold, threshold)
    return upper_bound.otherwise(math.inf).alias(feature)
