"""Fit one least-squares model per site, using a single aggregation for all sites.

Spark computes means and covariances with partial aggregation, so a site's rows are never shuffled
to one task. The resulting normal equations are solved in column expressions, one row per site.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, covar_pop, sqrt, try_divide, when

from tallyhouse.functions.numeric import all_present
from tallyhouse.operators.readings import WEATHER_COLUMNS

# Anything below this fraction of a column's variance is treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12


def fit_per_site(
    readings: DataFrame,
    features: Sequence[str] = WEATHER_COLUMNS,
    target: str = "power_maintenance",
) -> DataFrame:
    """Return each site's usable row count, ``intercept``, ``<feature>_coef`` columns and ``rmse``.

    The fitted values are null when there is no unique solution: too few rows, a constant feature
    or collinear features.
    """
    num_features = len(features)
    is_complete = all_present([*features, target])
    values = [when(is_complete, col(name)) for name in (*features, target)]
    upper_triangle = list(combinations_with_replacement(range(num_features + 1), 2))
    all_features_vary = reduce(
        and_, (F.min(value) < F.max(value) for value in values[:num_features])
    )
    site_stats = readings.groupBy("site_id").agg(
        count_if(is_complete).alias("usable_rows"),
        ((count_if(is_complete) > num_features) & all_features_vary).alias("unique"),
        *(avg(value).alias(f"mean_{i}") for i, value in enumerate(values)),
        *(
            covar_pop(value, value).alias(f"variance_{i}")
            for i, value in enumerate(values)
        ),
        *(
            covar_pop(values[i], values[j]).alias(_covariance_column_name(i, j))
            for i, j in upper_triangle
        ),
    )

    # Gaussian elimination. Each diagonal entry ends up as its column's variance left unexplained
    # by the preceding columns; for the target, that is the mean squared residual.
    for k in range(num_features):
        explained = {
            _covariance_column_name(i, j): try_divide(
                col(_covariance_column_name(k, i)) * col(_covariance_column_name(k, j)),
                _covariance_column_name(k, k),
            )
            for i, j in upper_triangle
            if i > k
        }
        site_stats = site_stats.withColumns(
            {name: col(name) - term for name, term in explained.items()}
        )
    pivot_is_nonzero = [
        col(_covariance_column_name(k, k)) > _NUMERICAL_TOLERANCE * col(f"variance_{k}")
        for k in range(num_features + 1)
    ]
    site_stats = site_stats.withColumn(
        "unique", reduce(and_, pivot_is_nonzero[:num_features], col("unique"))
    )

    coef_columns = [f"{name}_coef" for name in features]
    for k in reversed(range(num_features)):
        solved_terms = sum(
            col(_covariance_column_name(k, j)) * col(coef_columns[j])
            for j in range(k + 1, num_features)
        )
        coef = try_divide(
            col(_covariance_column_name(k, num_features)) - solved_terms,
            _covariance_column_name(k, k),
        )
        site_stats = site_stats.withColumn(coef_columns[k], when(col("unique"), coef))

    mean_contribution = sum(
        col(name) * col(f"mean_{k}") for k, name in enumerate(coef_columns)
    )
    mse = when(
        pivot_is_nonzero[num_features],
        col(_covariance_column_name(num_features, num_features)),
    ).otherwise(0.0)
    return site_stats.select(
        "site_id",
        "usable_rows",
        (col(f"mean_{num_features}") - mean_contribution).alias("intercept"),
        *coef_columns,
        when(col("unique"), sqrt(mse)).alias("rmse"),
    )


def _covariance_column_name(row: int, column: int) -> str:
    return f"covariance_{row}_{column}"
