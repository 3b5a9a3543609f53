"""Fit, apply and save models that predict the month or hour from measurements.

A fitted model is a ``PipelineModel`` whose first stage assembles the features in order. The fit
functions return None when there are no training rows, and a None model yields null predictions.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.ml import PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, array_position, col, lit, when

from tallyhouse.functions.cyclic import CYCLES, Cycle, probability_at
from tallyhouse.functions.numeric import all_finite, all_present
from tallyhouse.learning.splits import SEED
from tallyhouse.operators import copies
from tallyhouse.sources.schemas import SENSOR_MINUTES
from tallyhouse.sources.versions import VersionedFolder
from tallyhouse.workspace import Item, Result, persisted, run_concurrently

TREES = 20
DEPTH = 5
PARTITIONS_SETTING = "tallyhouse.training.partitions"

Model = PipelineModel | None


def cached_examples(
    rows: DataFrame, partitions: int | None = None
) -> AbstractContextManager[DataFrame]:
    """Cache rows for iterative training, with deterministic partitioning and order.

    A forest draws its bootstrap samples row by row within each partition. Hash partitioning and
    sorting ensure that the same rows, seed and number of ``partitions`` give the same model,
    regardless of file layout, core count or other models. ``partitions`` defaults to
    ``tallyhouse.training.partitions``, falling back to ``spark.sql.shuffle.partitions``.
    """
    conf = rows.sparkSession.conf
    default_partitions = conf.get(
        PARTITIONS_SETTING, conf.get("spark.sql.shuffle.partitions")
    )
    # Label and split columns are derived from the reading, so they must not affect partitioning.
    partition_keys = [
        name for name in SENSOR_MINUTES.names if name in rows.columns
    ] or rows.columns
    chunks_df = copies.split_counts_into_chunks(copies.count_duplicates(rows))
    partitioned_df = chunks_df.repartition(
        partitions or int(default_partitions), *partition_keys, copies.CHUNK_COL
    )
    return persisted(
        copies.explode_chunks(
            partitioned_df.sortWithinPartitions(*partition_keys, *rows.columns)
        )
    )


def train_in_parallel(
    examples: DataFrame, train_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one training job on ``examples`` per item, with enough concurrency to keep cores busy.

    Each job caches its own copy of the examples, so jobs run sequentially on large inputs.
    """
    spark = examples.sparkSession
    partitions = max(examples.rdd.getNumPartitions(), 1)
    max_workers = math.ceil(4 * spark.sparkContext.defaultParallelism / partitions)
    return run_concurrently(spark, train_fn, items, max_workers)


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    cycle: Cycle,
    trees: int = TREES,
    depth: int = DEPTH,
    seed: int = SEED,
) -> Model:
    """Fit a random forest classifier with ``cycle.name`` as the label column."""
    forest = RandomForestClassifier(
        labelCol=cycle.name, numTrees=trees, maxDepth=depth, seed=seed
    )
    return _fit_pipeline(forest, _with_class_metadata(examples, cycle), features)


def fit_logistic(examples: DataFrame, features: Sequence[str], cycle: Cycle) -> Model:
    """Fit a multinomial logistic regression.

    Light regularization keeps the coefficients finite when classes are separable.
    """
    logistic = LogisticRegression(
        labelCol=cycle.name, family="multinomial", regParam=1e-3, tol=1e-4
    )
    return _fit_pipeline(logistic, _with_class_metadata(examples, cycle), features)


def fit_linear(examples: DataFrame, features: Sequence[str], label: str) -> Model:
    """Fit ordinary least squares with an intercept in one pass, using the normal equations."""
    return _fit_pipeline(
        LinearRegression(labelCol=label, solver="normal"), examples, features
    )


def get_feature_columns(model: PipelineModel) -> list[str]:
    """Return the model's input columns in the order used for training."""
    return model.stages[0].getInputCols()


def get_label_cycle(model: PipelineModel) -> Cycle:
    """Return the ``Cycle`` that matches the model's label column."""
    return next(
        cycle for cycle in CYCLES if cycle.name == model.stages[-1].getLabelCol()
    )


def predict(model: Model, rows: DataFrame) -> DataFrame:
    """Add ``prediction``, which is null where a feature is missing. Supports streaming."""
    if model is None:
        return rows.withColumn("prediction", lit(None).cast("double"))
    prediction = when(all_present(get_feature_columns(model)), col("prediction"))
    return model.transform(rows).select(*rows.columns, prediction.alias("prediction"))


def classify(model: Model, rows: DataFrame, cycle: Cycle) -> DataFrame:
    """Like ``predict``, but also add the probabilities of the predicted and true labels."""
    if model is None:
        scored_df = rows.withColumn("chances", lit(None).cast("array<double>"))
    else:
        # Skip the other output columns, since they can be derived from the probabilities.
        classifier = model.stages[-1]
        param_overrides = {
            classifier.predictionCol: "",
            classifier.rawPredictionCol: "",
        }
        probabilities = when(
            all_present(get_feature_columns(model)), vector_to_array(col("probability"))
        )
        scored_df = model.transform(rows, param_overrides).withColumn(
            "chances", probabilities
        )
    top_probability = array_max("chances")
    return scored_df.select(
        *rows.columns,
        (array_position("chances", top_probability) - 1)
        .cast("double")
        .alias("prediction"),
        top_probability.alias("top_probability"),
        probability_at(col("chances"), col(cycle.name)).alias("true_probability"),
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model, including its feature order, as a new version under ``path``."""
    folder = VersionedFolder(spark, path)
    versions = folder.since_last("model")
    new_version = folder.begin(versions[-1].number + 1 if versions else 1, "model")
    model.save(new_version.path)
    folder.finish(new_version)


def has_model(spark: SparkSession, path: str) -> bool:
    return bool(VersionedFolder(spark, path).since_last("model"))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest committed model version under ``path``."""
    versions = VersionedFolder(spark, path).since_last("model")
    if not versions:
        raise FileNotFoundError(f"No model is stored under {path}")
    return PipelineModel.load(versions[-1].path)


def _fit_pipeline(
    estimator: Predictor, examples: DataFrame, features: Sequence[str]
) -> Model:
    # A single infinite value would make Spark ML abort training.
    examples = examples.filter(all_finite([*features, estimator.getLabelCol()]))
    if examples.isEmpty():
        return None
    assembler = VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )
    assembled_df = assembler.transform(examples)
    if isinstance(estimator, RandomForestClassifier):
        # Forest training builds each feature vector three times, which is cheaper from an array.
        feature_vector = array_to_vector(
            array(*(col(name).cast("double") for name in features))
        )
        metadata = assembled_df.schema["features"].metadata
        assembled_df = examples.withColumn("features", feature_vector).withMetadata(
            "features", metadata
        )
    return PipelineModel([assembler, estimator.fit(assembled_df)])


def _with_class_metadata(examples: DataFrame, cycle: Cycle) -> DataFrame:
    """Set the number of classes in the label column's metadata.

    This saves a pass over the data and gives unseen labels a probability too.
    """
    label_attribute = {"type": "nominal", "num_vals": cycle.last + 1}
    return examples.withMetadata(cycle.name, {"ml_attr": label_attribute})
