"""Model evaluation metrics. Each report takes one scan and is grouped by the columns in ``by``.

Rows without a label or a finite prediction are excluded from evaluation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    ifnull,
    isnan,
    isnotnull,
    least,
    lit,
    sqrt,
    when,
)

from tallyhouse.functions.cyclic import (
    CYCLES,
    Cycle,
    cyclic_distance,
    get_cycle_period,
    probability_at,
)
from tallyhouse.functions.numeric import flag, is_finite, percent
from tallyhouse.operators.joins import join_null_safe

MODEL_KEYS = ("model_name", "label_name")


@dataclass(frozen=True)
class ScoreColumns:
    """Names of the label, prediction and class probability columns in a scored DataFrame."""

    label: str = "true_label"
    prediction: str = "prediction"
    probability: str = "probability"

    def can_be_judged(self) -> Column:
        return isnotnull(self.label) & is_finite(col(self.prediction))

    def is_exact(self) -> Column:
        return col(self.prediction) == col(self.label)

    def probabilities(self, scores: DataFrame) -> Column:
        """Return the probability column as an array, converting from a Spark ML vector if needed."""
        is_vector = isinstance(scores.schema[self.probability].dataType, VectorUDT)
        return (
            vector_to_array(col(self.probability))
            if is_vector
            else col(self.probability)
        )


SCORE_LOG_COLUMNS = ScoreColumns()


def with_cyclic_error(
    scores: DataFrame, period: Column | int, columns: ScoreColumns = SCORE_LOG_COLUMNS
) -> DataFrame:
    """Add a ``correct`` flag and the cyclic ``distance`` between each prediction and its label."""
    return scores.withColumns(
        {
            "correct": when(columns.can_be_judged(), columns.is_exact()),
            "distance": cyclic_distance(
                col(columns.label), col(columns.prediction), period
            ),
        }
    )


def hit_rate_aggregates(
    period: Column | int,
    columns: ScoreColumns = SCORE_LOG_COLUMNS,
    weight_col: str | None = None,
) -> list[Column]:
    """Return aggregates for the percentage of predictions that are exact or within one or two steps.

    Rows are weighted by ``weight_col`` if it is given, and equally otherwise.
    """

    def count_where(condition: Column) -> Column:
        return (
            F.sum(flag(condition) * col(weight_col))
            if weight_col
            else count_if(condition)
        )

    distance = cyclic_distance(col(columns.label), col(columns.prediction), period)
    hit_conditions = {
        "exact_pct": columns.is_exact(),
        "within1_pct": distance <= 1,
        "within2_pct": distance <= 2,
    }
    valid_count = count_where(distance.isNotNull()) if weight_col else count(distance)
    return [
        percent(count_where(is_hit), valid_count).alias(name)
        for name, is_hit in hit_conditions.items()
    ]


def root_mean_squared_error(columns: ScoreColumns = SCORE_LOG_COLUMNS) -> Column:
    """Return an RMSE aggregate that treats labels as linear rather than cyclic values."""
    error = col(columns.prediction) - col(columns.label)
    return sqrt(avg(error * error))


def evaluate_cyclic_predictions(
    scores: DataFrame,
    cycle: Cycle,
    by: Sequence[str] = (),
    columns: ScoreColumns = SCORE_LOG_COLUMNS,
    index_offset: int = 0,
) -> DataFrame:
    """Compute hit rates and mean true-label probability, as percentages, for labels in ``cycle``.

    A label's probability is the entry at ``label + index_offset``. Spark ML indexes by the label
    itself; pass -1 for arrays that start with the probability of label 1.
    """
    label = col(columns.label)
    label_probability = probability_at(
        columns.probabilities(scores), label + index_offset
    )
    return (
        scores.filter(columns.can_be_judged() & cycle.contains(label))
        .groupBy(*by)
        .agg(
            count("*").alias("scored_rows"),
            *hit_rate_aggregates(cycle.period, columns),
            (100 * avg(when(~isnan(label_probability), label_probability))).alias(
                "true_prob_pct"
            ),
        )
    )


def compute_daily_hit_rates(score_log: DataFrame) -> DataFrame:
    """Compute daily hit rates for each month and hour model in the log. Supports streaming input."""
    label_name = col("label_name")
    label = col("true_label")
    is_in_cycle = reduce(
        or_, ((label_name == cycle.name) & cycle.contains(label) for cycle in CYCLES)
    )
    return (
        score_log.filter(
            isnotnull("scored_at") & SCORE_LOG_COLUMNS.can_be_judged() & is_in_cycle
        )
        .groupBy(col("scored_at").cast("date").alias("day"), *MODEL_KEYS)
        .agg(
            count("*").alias("scored_rows"),
            *hit_rate_aggregates(get_cycle_period(label_name)),
        )
    )


def accuracy(
    scores: DataFrame, by: Sequence[str] = (), columns: ScoreColumns = SCORE_LOG_COLUMNS
) -> DataFrame:
    """Compute classification accuracy alongside the majority-class baseline."""
    label_counts = (
        scores.filter(columns.can_be_judged())
        .groupBy(*by, columns.label)
        .agg(count("*").alias("scored"), count_if(columns.is_exact()).alias("correct"))
    )
    return label_counts.groupBy(*by).agg(
        ifnull(F.sum("scored"), lit(0)).alias("scored_rows"),
        ifnull(F.sum("correct"), lit(0)).alias("correct_rows"),
        (F.sum("correct") / F.sum("scored")).alias("accuracy"),
        (F.max("scored") / F.sum("scored")).alias("majority_share"),
    )


def evaluate_regression(
    scores: DataFrame, by: Sequence[str] = (), columns: ScoreColumns = SCORE_LOG_COLUMNS
) -> DataFrame:
    """Compute the non-cyclic RMSE and the accuracy of rounded predictions."""
    is_correct = F.round(columns.prediction) == col(columns.label)
    return (
        scores.filter(columns.can_be_judged())
        .groupBy(*by)
        .agg(
            count("*").alias("scored_rows"),
            root_mean_squared_error(columns).alias("rmse"),
            percent(count_if(is_correct), count("*")).alias("rounded_accuracy_pct"),
        )
    )


def confusion_matrix(
    scores: DataFrame, by: Sequence[str] = (), columns: ScoreColumns = SCORE_LOG_COLUMNS
) -> DataFrame:
    """Count rows for each pair of true label and rounded prediction.

    On the diagonal, ``share_of_true`` is the recall and ``share_of_predicted`` the precision.
    """
    predicted = F.round(columns.prediction).try_cast("long").alias("predicted")
    cell_counts = (
        scores.filter(columns.can_be_judged())
        .groupBy(*by, columns.label, predicted)
        .agg(count("*").alias("scored_rows"))
    )
    matrix = cell_counts
    for share_col, margin_col in (
        ("share_of_true", columns.label),
        ("share_of_predicted", "predicted"),
    ):
        marginal_totals = cell_counts.groupBy(*by, margin_col).agg(
            F.sum("scored_rows").alias("total")
        )
        matrix = join_null_safe(matrix, marginal_totals, [*by, margin_col], "left")
        matrix = matrix.withColumn(share_col, col("scored_rows") / col("total")).drop(
            "total"
        )
    return matrix


def compute_calibration(
    scores: DataFrame,
    by: Sequence[str] = (),
    columns: ScoreColumns = SCORE_LOG_COLUMNS,
    num_bins: int = 10,
) -> DataFrame:
    """Compare a classifier's mean confidence with its accuracy in equal-width confidence bins."""
    prediction = col(columns.prediction)
    confidence = col("confidence")
    bin_index = least((confidence * num_bins).cast("int"), lit(num_bins - 1))
    return (
        scores.filter(columns.can_be_judged() & (prediction % 1 == 0))
        .withColumn(
            "confidence", probability_at(columns.probabilities(scores), prediction)
        )
        .filter(confidence.between(0, 1))
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            count("*").alias("scored_rows"),
            avg(confidence).alias("mean_confidence"),
            avg(columns.is_exact().cast("int")).alias("accuracy"),
        )
    )
