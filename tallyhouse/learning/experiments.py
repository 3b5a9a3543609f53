"""Experiments that evaluate how well feature sets predict the month, hour or weekday."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal, Self

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, ifnull, isnotnull, lit, when

from tallyhouse.functions.calendar import UTC, local_weekday
from tallyhouse.functions.cyclic import HOUR, MONTH, WEEKDAY, Cycle
from tallyhouse.functions.numeric import percent
from tallyhouse.learning import cells, models
from tallyhouse.learning.splits import SEED, get_test_split, get_train_split, with_split
from tallyhouse.operators.copies import COPY_COUNT_COL
from tallyhouse.operators.metrics import (
    ScoreColumns,
    hit_rate_aggregates,
    root_mean_squared_error,
)
from tallyhouse.operators.readings import (
    FEATURE_SETS,
    MEASUREMENT_COLUMNS,
    READING_KEYS,
    FeatureSets,
    is_usable,
    with_labels,
)
from tallyhouse.workspace import persisted, create_summary_df

LABELS = {label.name: label for label in (MONTH, HOUR, WEEKDAY)}
MODEL_TYPES = ("forest", "logistic", "linear")

_RESULT_SCHEMA = """
    case_id int, model string, label_name string, feature_set string, num_trees int, max_depth int,
    usable_rows long, test_rows long, exact_pct double, within1_pct double, within2_pct double,
    true_prob_pct double, rmse double, baseline_pct double
"""


@dataclass(frozen=True)
class ExperimentCase:
    """Configuration for one experiment: model type, label and features.

    ``feature_set`` is a feature set name or a sequence of column names. ``trees`` and ``depth``
    apply only to random forests.
    """

    model: Literal["forest", "logistic", "linear"]
    label: Cycle
    feature_set: str | Sequence[str]
    trees: int = models.TREES
    depth: int = models.DEPTH

    def __post_init__(self):
        if self.model not in MODEL_TYPES:
            raise ValueError(
                f"Unknown model {self.model!r}. Choose from {', '.join(MODEL_TYPES)}."
            )
        if self.label not in LABELS.values():
            raise ValueError(
                f"Unknown label {self.label!r}. Choose from {', '.join(LABELS)}."
            )
        if self.trees < 1 or not 0 <= self.depth <= 30:
            raise ValueError(
                "A forest needs at least one tree, and a depth from 0 to 30."
            )

    @classmethod
    def from_json(cls, fields: Mapping) -> Self:
        """Build a case from parsed JSON fields, resolving the label by name."""
        return cls(**{**fields, "label": LABELS.get(fields["label"], fields["label"])})


STANDARD_CASES = (
    *(
        ExperimentCase("forest", label, s)
        for label in (MONTH, HOUR)
        for s in ("weather", "power", "all")
    ),
    ExperimentCase("forest", MONTH, "humidity_price"),
    ExperimentCase("linear", MONTH, "weather"),
)


def run_cases(
    readings: DataFrame,
    cases: Sequence[ExperimentCase] = STANDARD_CASES,
    *,
    feature_sets: FeatureSets = FEATURE_SETS,
    complete_rows_only: bool = False,
    zone: str = UTC,
    seed: int = SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Train and evaluate every case, and return one row of metrics per case, numbered from 1.

    Each case drops only rows missing one of its own features, unless ``complete_rows_only``
    restricts all cases to rows with no missing measurements. ``baseline_pct`` is the accuracy of
    always predicting the majority training class. Readings are read, labelled and split once, and
    cases train in parallel. A case's result depends only on the rows, ``seed`` and ``partitions``
    (see ``models.cached_examples``).
    """
    features = [_resolve_features(case, feature_sets, readings) for case in cases]
    case_filters = [
        is_usable([*MEASUREMENT_COLUMNS, *cols] if complete_rows_only else cols)
        for cols in features
    ]
    weekday = local_weekday(col("unix_time"), zone)
    usable_df = readings.filter(reduce(or_, case_filters, lit(False)))
    labelled_df = with_labels(usable_df, zone).withColumn(WEEKDAY.name, weekday)
    with models.cached_examples(
        with_split(labelled_df, READING_KEYS, seed=seed), partitions
    ) as examples:
        counts = array(*map(count_if, case_filters)).alias("rows")
        by_label = examples.groupBy("split", *{case.label.name for case in cases})
        # Safe to collect: the calendar labels have at most a few thousand combinations.
        label_counts = by_label.agg(counts).toArrow().to_pylist()

        def run_case(index: int) -> dict:
            case = cases[index]
            case_features = features[index]
            evaluate = (
                _evaluate_linear if case.model == "linear" else _evaluate_classifier
            )
            return {
                "case_id": index + 1,
                **_describe_case(case),
                **_get_counts_and_baseline(label_counts, index, case.label),
                **evaluate(
                    examples.filter(case_filters[index]), case_features, case, seed
                ),
            }

        results = models.train_in_parallel(examples, run_case, range(len(cases)))
    return create_summary_df(readings.sparkSession, results, _RESULT_SCHEMA)


def compute_standard_metrics(
    readings: DataFrame, zone: str = UTC, complete_rows_only: bool = False
) -> DataFrame:
    """Return metrics for ``STANDARD_CASES``, dropping columns that only custom cases need."""
    metrics = run_cases(readings, zone=zone, complete_rows_only=complete_rows_only)
    return metrics.drop("num_trees", "max_depth", "baseline_pct")


def _resolve_features(
    case: ExperimentCase, feature_sets: FeatureSets, readings: DataFrame
) -> Sequence[str]:
    is_named = isinstance(case.feature_set, str)
    features = feature_sets.get(case.feature_set) if is_named else case.feature_set
    if not features:
        raise ValueError(f"Unknown or empty feature set {case.feature_set!r}.")
    double_columns = [name for name, dtype in readings.dtypes if dtype == "double"]
    if unknown := [name for name in features if name not in double_columns]:
        raise ValueError(
            f"Unknown feature {unknown[0]!r}. Choose from {', '.join(double_columns)}."
        )
    return features


def _describe_case(case: ExperimentCase) -> dict:
    is_named = isinstance(case.feature_set, str)
    forest_params = (
        {"num_trees": case.trees, "max_depth": case.depth}
        if case.model == "forest"
        else {}
    )
    features = case.feature_set if is_named else ",".join(case.feature_set)
    return {
        "model": case.model,
        "label_name": case.label.name,
        "feature_set": features,
        **forest_params,
    }


def _get_counts_and_baseline(
    label_counts: list[dict], case_index: int, label: Cycle
) -> dict:
    """Return a case's usable row count and majority-class baseline. Ties go to the lowest label."""
    train, test = Counter(), Counter()
    for group in label_counts:
        (train if group["split"] == "train" else test)[group[label.name]] += group[
            "rows"
        ][case_index]
    majority_class = max(range(label.first, label.last + 1), key=train.__getitem__)
    baseline = (
        100 * test[majority_class] / test.total()
        if train.total() and test.total()
        else None
    )
    return {"usable_rows": train.total() + test.total(), "baseline_pct": baseline}


def _evaluate_classifier(
    rows: DataFrame, features: Sequence[str], case: ExperimentCase, seed: int
) -> dict:
    train_df = get_train_split(rows)
    label = case.label
    if case.model == "forest":
        model = models.fit_forest(
            train_df, features, label, case.trees, case.depth, seed
        )
    else:
        model = models.fit_logistic(train_df, features, label)
    scored_df = models.classify(
        model, cells.aggregate_by_cell(model, get_test_split(rows), label.name), label
    )
    confusion_df = scored_df.groupBy(label.name, "prediction").agg(
        F.sum(COPY_COUNT_COL).alias(COPY_COUNT_COL),
        F.sum(col("true_probability") * col(COPY_COUNT_COL)).alias("probability_sum"),
    )
    scored_count = F.sum(when(isnotnull("probability_sum"), col(COPY_COUNT_COL)))
    true_probability = percent(F.sum("probability_sum"), scored_count)
    return _compute_metrics(
        confusion_df, label, true_probability.alias("true_prob_pct")
    )


def _evaluate_linear(
    rows: DataFrame, features: Sequence[str], case: ExperimentCase, seed: int
) -> dict:
    label = case.label
    model = models.fit_linear(get_train_split(rows), features, label.name)
    scored_df = models.predict(model, get_test_split(rows)).withColumnRenamed(
        "prediction", "estimate"
    )
    prediction = F.round("estimate").alias("prediction")
    return _compute_metrics(
        scored_df.select(
            label.name, prediction, "estimate", lit(1).alias(COPY_COUNT_COL)
        ),
        label,
        root_mean_squared_error(ScoreColumns(label.name, "estimate")).alias("rmse"),
    )


def _compute_metrics(scored_df: DataFrame, label: Cycle, extra_metric: Column) -> dict:
    """Compute one case's metrics and cross-check its accuracy against Spark's evaluator.

    Each row of ``scored_df`` is weighted by ``COPY_COUNT_COL``, its number of test rows.
    """
    hit_rates = hit_rate_aggregates(
        label.period, ScoreColumns(label.name), COPY_COUNT_COL
    )
    test_rows = ifnull(F.sum(COPY_COUNT_COL), lit(0)).alias("test_rows")
    with persisted(scored_df):
        metrics = scored_df.agg(test_rows, *hit_rates, extra_metric).first()
        if metrics.exact_pct is not None:
            evaluator = MulticlassClassificationEvaluator(
                labelCol=label.name, metricName="accuracy"
            )
            accuracy = evaluator.setWeightCol(COPY_COUNT_COL).evaluate(scored_df)
            if not math.isclose(100 * accuracy, metrics.exact_pct, abs_tol=1e-6):
                raise RuntimeError(
                    f"Accuracy {accuracy} contradicts {metrics.exact_pct}% exact."
                )
    return metrics.asDict()
