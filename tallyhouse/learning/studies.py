"""Model selection studies: feature importance, tuning, split strategies and baselines.

All studies use only complete readings, with all seven measurements as features.
"""

from collections.abc import Sequence
from itertools import chain, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, ifnull, least, lit

from tallyhouse.functions.calendar import date_of
from tallyhouse.functions.cyclic import CYCLES, HOUR, MONTH, Cycle, probability_at
from tallyhouse.learning import models
from tallyhouse.learning.depths import fit_forests
from tallyhouse.learning.splits import SEED, get_test_split, get_train_split, with_split
from tallyhouse.operators.metrics import ScoreColumns, hit_rate_aggregates
from tallyhouse.operators.readings import (
    MEASUREMENT_COLUMNS,
    READING_KEYS,
    get_labelled_readings,
)
from tallyhouse.workspace import create_summary_df


def compute_feature_importance(
    readings: DataFrame, cycles: Sequence[Cycle] = CYCLES
) -> DataFrame:
    """Return each feature's impurity-based random forest importance and rank, per label."""
    with models.cached_examples(get_labelled_readings(readings)) as examples:

        def rank_features(cycle: Cycle) -> list[dict]:
            forest = models.fit_forest(examples, MEASUREMENT_COLUMNS, cycle)
            zeros = [0.0] * len(MEASUREMENT_COLUMNS)
            importances = (
                forest.stages[-1].featureImportances.toArray().tolist()
                if forest
                else zeros
            )
            ranked = sorted(
                zip(MEASUREMENT_COLUMNS, importances),
                key=lambda entry: (-entry[1], entry[0]),
            )
            return [
                {
                    "label_name": cycle.name,
                    "feature": feature,
                    "importance": importance,
                    "pos": rank,
                }
                for rank, (feature, importance) in enumerate(ranked, start=1)
            ]

        rankings = models.train_in_parallel(examples, rank_features, cycles)
    schema = "label_name string, feature string, importance double, pos int"
    return create_summary_df(readings.sparkSession, list(chain(*rankings)), schema)


def tune_forest(
    readings: DataFrame,
    cycle: Cycle = MONTH,
    tree_counts: Sequence[int] = (20, 40),
    depths: Sequence[int] = (5, 8),
    seed: int = SEED,
) -> DataFrame:
    """Grid search tree count and depth, then refit the best forest and test it once.

    The validation set is 20% of the training split, so test rows do not affect model selection.
    Ties go to the shallower forest, then to the one with fewer trees. Candidates with the same
    tree count share one training run.
    """
    param_grid = sorted(product(depths, tree_counts))
    split_df = with_split(get_labelled_readings(readings), READING_KEYS, seed=seed)
    with models.cached_examples(split_df) as examples:
        usable_rows = examples.count()
        train_df = get_train_split(examples)
        tuning_df = with_split(train_df, READING_KEYS, seed=seed + 1)

        def evaluate_depths(trees: int) -> dict[int, float | None]:
            forests = fit_forests(
                get_train_split(tuning_df),
                MEASUREMENT_COLUMNS,
                cycle,
                trees,
                depths,
                seed,
            )
            validation_df = get_test_split(tuning_df)
            return {
                depth: _compute_accuracy(forest, validation_df, cycle)
                for depth, forest in forests.items()
            }

        scores_by_trees = dict(
            zip(
                tree_counts,
                models.train_in_parallel(examples, evaluate_depths, tree_counts),
            )
        )
        scores = [scores_by_trees[trees][depth] for depth, trees in param_grid]
        best_params, _ = max(zip(param_grid, scores), key=lambda entry: entry[1] or 0)
        best_depth, best_trees = best_params
        forest = models.fit_forest(
            train_df, MEASUREMENT_COLUMNS, cycle, best_trees, best_depth, seed
        )
        test_accuracy = _compute_accuracy(forest, get_test_split(examples), cycle)
    rows = [
        {
            "num_trees": trees,
            "max_depth": depth,
            "usable_rows": usable_rows,
            "validation_accuracy": score,
            "chosen": (depth, trees) == best_params,
            "test_accuracy": test_accuracy if (depth, trees) == best_params else None,
        }
        for (depth, trees), score in zip(param_grid, scores)
    ]
    schema = """num_trees int, max_depth int, usable_rows long, validation_accuracy double,
        chosen boolean, test_accuracy double"""
    return create_summary_df(readings.sparkSession, rows, schema)


def compare_split_units(
    readings: DataFrame, cycle: Cycle = MONTH, seed: int = SEED
) -> DataFrame:
    """Compare random forest accuracy under row-level and day-level train/test splits.

    Adjacent minutes are nearly identical, so a row-level split leaks data and inflates accuracy.
    """
    day = date_of(col("unix_time"))
    split_keys = {"row": READING_KEYS, "day": [day]}
    with models.cached_examples(get_labelled_readings(readings)) as examples:
        usable_rows = examples.count()

        def evaluate_split_unit(unit: str) -> dict:
            split_df = with_split(examples, split_keys[unit], seed=seed)
            daily_counts = split_df.groupBy(day).agg(
                *(
                    count_if(col("split") == split).alias(split)
                    for split in ("train", "test")
                )
            )
            test_rows, shared_days = daily_counts.agg(
                ifnull(F.sum("test"), lit(0)), count_if(least("train", "test") > 0)
            ).first()
            forest = models.fit_forest(
                get_train_split(split_df), MEASUREMENT_COLUMNS, cycle, seed=seed
            )
            return {
                "split_unit": unit,
                "usable_rows": usable_rows,
                "train_rows": usable_rows - test_rows,
                "test_rows": test_rows,
                "shared_days": shared_days,
                "accuracy": _compute_accuracy(forest, get_test_split(split_df), cycle),
            }

        results = models.train_in_parallel(examples, evaluate_split_unit, split_keys)
    schema = """split_unit string, usable_rows long, train_rows long, test_rows long,
        shared_days long, accuracy double"""
    return create_summary_df(readings.sparkSession, results, schema)


def compare_classifiers(
    readings: DataFrame, cycle: Cycle = HOUR, seed: int = SEED
) -> DataFrame:
    """Evaluate random forest, logistic regression and majority-class models on the same split."""
    with models.cached_examples(
        with_split(get_labelled_readings(readings), READING_KEYS, seed=seed)
    ) as examples:
        usable_rows = examples.count()
        train_df = get_train_split(examples)
        test_df = get_test_split(examples)
        classifiers = {
            "forest": lambda: models.classify(
                models.fit_forest(train_df, MEASUREMENT_COLUMNS, cycle, seed=seed),
                test_df,
                cycle,
            ),
            "logistic": lambda: models.classify(
                models.fit_logistic(train_df, MEASUREMENT_COLUMNS, cycle),
                test_df,
                cycle,
            ),
            "majority": lambda: _predict_majority_class(train_df, test_df, cycle),
        }

        def evaluate_classifier(name: str) -> dict:
            metrics = classifiers[name]().agg(
                count("*").alias("test_rows"),
                *hit_rate_aggregates(cycle.period, ScoreColumns(cycle.name)),
                (100 * avg("true_probability")).alias("true_prob_pct"),
            )
            return {
                "model": name,
                "usable_rows": usable_rows,
                **metrics.first().asDict(),
            }

        results = models.train_in_parallel(examples, evaluate_classifier, classifiers)
    schema = """model string, usable_rows long, test_rows long, exact_pct double,
        within1_pct double, within2_pct double, true_prob_pct double"""
    return create_summary_df(readings.sparkSession, results, schema)


def _compute_accuracy(model: models.Model, df: DataFrame, cycle: Cycle) -> float | None:
    is_correct = ScoreColumns(cycle.name).is_exact().cast("int")
    return models.predict(model, df).agg(avg(is_correct)).first()[0]


def _predict_majority_class(
    train_df: DataFrame, test_df: DataFrame, cycle: Cycle
) -> DataFrame:
    """Predict the most frequent training label for all rows, with class priors as probabilities."""
    counts = dict(train_df.groupBy(cycle.name).count().take(cycle.period))
    if not counts:
        return models.classify(None, test_df, cycle)
    priors = [
        counts.get(label, 0) / sum(counts.values()) for label in range(cycle.last + 1)
    ]
    return test_df.withColumns(
        {
            "prediction": lit(float(priors.index(max(priors)))),
            "true_probability": probability_at(lit(priors), col(cycle.name)),
        }
    )
