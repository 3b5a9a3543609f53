"""Identify typical building operating states with k-means clustering."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    stddev_pop,
    when,
)

from tallyhouse.functions.numeric import all_finite
from tallyhouse.learning.models import cached_examples
from tallyhouse.learning.splits import SEED
from tallyhouse.operators.readings import POWER_COLUMNS
from tallyhouse.workspace import create_summary_df

# Centroids have converged once they move less than this many standard deviations per iteration.
_CONVERGENCE_TOLERANCE = 1e-2


def cluster_operating_states(
    readings: DataFrame,
    count: int = 6,
    features: Sequence[str] = POWER_COLUMNS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``count`` centroids in original feature units, with cluster sizes in ``readings``.

    Distances use standardized features, and constant features have no effect. Clusters are
    numbered from 0 in order of the first feature. Distance ties go to the lower cluster ID.
    """
    spark = readings.sparkSession
    schema = ", ".join(
        ["cluster_id int", "readings long", *(f"{n} double" for n in features)]
    )
    with cached_examples(
        readings.filter(all_finite(features)).select(*features)
    ) as examples:
        row_count, means, stddevs = examples.agg(
            F.count("*"),
            array(*map(avg, features)),
            array(*map(_safe_stddev, features)),
        ).first()
        if row_count == 0:
            return create_summary_df(spark, [], schema)
        scaled = array_to_vector(array(*_offsets(features, means, stddevs)))
        model = KMeans(k=count, seed=seed, tol=_CONVERGENCE_TOLERANCE).fit(
            examples.select(scaled.alias("features"))
        )
        centroids = sorted(
            (np.array(model.clusterCenters()) * stddevs + means).tolist()
        )
        # Pad with empty clusters when there are fewer distinct readings than requested clusters.
        centroids += centroids[-1:] * (count - len(centroids))

        distances = array(
            *(
                sum(diff * diff for diff in _offsets(features, centroid, stddevs))
                for centroid in centroids
            )
        )
        nearest_cluster = array_position(distances, array_min(distances)) - 1
        sizes = dict(examples.groupBy(nearest_cluster).count().take(count))
    states = [
        {
            "cluster_id": cluster_id,
            "readings": sizes.get(cluster_id, 0),
            **dict(zip(features, centroid)),
        }
        for cluster_id, centroid in enumerate(centroids)
    ]
    return create_summary_df(spark, states, schema)


def _safe_stddev(name: str) -> Column:
    """Return the population standard deviation, or 1.0 for a constant column.

    A constant column always equals its mean, so any nonzero scale works.
    """
    return when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0)


def _offsets(
    features: Sequence[str], origin: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (col(name) - centre) / stddev
        for name, centre, stddev in zip(features, origin, stddevs)
    ]
