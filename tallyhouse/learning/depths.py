"""Derive random forests of several depths from a single training run.

Trees grow level by level, with one pass over the data per level. Given the same rows, seed and
number of trees, a shallow forest is therefore a truncated deeper one and needs no extra passes.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from tallyhouse.functions.cyclic import Cycle
from tallyhouse.learning import models
from tallyhouse.learning.splits import SEED
from tallyhouse.workspace import new_scratch_path

# Sentinel values that mark a leaf node in a saved forest.
_LEAF = {
    "gain": -1.0,
    "leftChild": -1,
    "rightChild": -1,
    "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1},
}


def fit_forests(
    examples: DataFrame,
    features: Sequence[str],
    cycle: Cycle,
    trees: int,
    depths: Iterable[int],
    seed: int = SEED,
) -> dict[int, models.Model]:
    """Return one forest per depth, identical to the one ``models.fit_forest`` would train."""
    forests, forest = {}, None
    for depth in sorted(set(depths), reverse=True):
        if forest and _can_truncate_to_depth(forest, depth):
            forest = _cut(examples.sparkSession, forest, depth)
        else:
            forest = models.fit_forest(examples, features, cycle, trees, depth, seed)
        forests[depth] = forest
    return forests


def _can_truncate_to_depth(model: PipelineModel, depth: int) -> bool:
    """Return whether each level above ``depth`` is guaranteed to have been trained in one pass.

    A level whose split statistics exceed ``maxMemoryInMB`` takes several passes. The order in
    which its nodes sample their features then depends on the forest's maximum depth.
    """
    forest = model.stages[-1]
    node_bytes = 8 * forest.numFeatures * forest.getMaxBins() * forest.numClasses
    return (
        forest.getNumTrees * 2 ** (depth - 1) * node_bytes
        <= forest.getMaxMemoryInMB() * 2**20
    )


def _cut(spark: SparkSession, model: PipelineModel, depth: int) -> PipelineModel:
    """Return the model truncated to ``depth``. The forest must be saved to access its nodes."""
    source_path = new_scratch_path(spark, "forest")
    target_path = new_scratch_path(spark, "forest-top")
    model.stages[-1].save(source_path)
    nodes_df = spark.read.parquet(f"{source_path}/data")
    trees: dict[int, dict[int, dict]] = {}
    for row in nodes_df.toArrow().to_pylist():
        trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"]
    retained_nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, nodes in trees.items()
        for node in _truncate_tree(nodes, nodes[0], depth, 0)
    ]
    spark.createDataFrame(
        pa.Table.from_pylist(retained_nodes), nodes_df.schema
    ).write.parquet(f"{target_path}/data")
    for subdir, file_format in (("metadata", "text"), ("treesMetadata", "parquet")):
        metadata_df = spark.read.load(f"{source_path}/{subdir}", file_format)
        json_column = next(
            name for name, column_type in metadata_df.dtypes if column_type == "string"
        )
        updated_json = regexp_replace(
            json_column, r'"maxDepth":\d+', f'"maxDepth":{depth}'
        )
        metadata_df.withColumn(json_column, updated_json).write.save(
            f"{target_path}/{subdir}", file_format
        )
    return PipelineModel(
        [*model.stages[:-1], RandomForestClassificationModel.load(target_path)]
    )


def _truncate_tree(
    nodes: dict[int, dict], node: dict, depth: int, number: int
) -> list[dict]:
    """Return ``node`` and up to ``depth`` levels below it in preorder, with IDs from ``number``."""
    leaf = [{**node, **_LEAF, "id": number}]
    if depth == 0 or node["leftChild"] < 0:
        return leaf
    left = _truncate_tree(nodes, nodes[node["leftChild"]], depth - 1, number + 1)
    right = _truncate_tree(
        nodes, nodes[node["rightChild"]], depth - 1, number + 1 + len(left)
    )
    # Merge sibling leaves with the same prediction, as Spark does during training.
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return leaf
    node_ids = {"id": number, "leftChild": left[0]["id"], "rightChild": right[0]["id"]}
    return [{**node, **node_ids}, *left, *right]
