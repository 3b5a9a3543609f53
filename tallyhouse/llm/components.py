"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tallyhouse.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` assignments for an edge list with two id columns.

    A component is identified by its smallest node, which is omitted from the output.

    Every edge points from a node to a smaller parent. Each iteration hooks a node's parents to its
    smallest parent, then repoints every edge to its parent's smallest parent, until only star
    graphs remain. The edge count never grows, and path lengths halve with each iteration. No task
    collects a node's neighbours: high-degree nodes only go through partial aggregations and joins
    that adaptive query execution can split.
    """
    src, dst = edge_list.columns
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges = materialize(
        edges.filter(node != parent).withColumn("moved", lit(True)), "edges"
    )
    while not edges.filter("moved").isEmpty():
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")), "lowest"
        )
        hooked = edges.join(min_parents, "node").select(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
            (parent != min_parent).alias("moved"),
        )
        compressed = (
            hooked.join(min_parents.toDF("parent", "above"), "parent", "left")
            .groupBy("node", coalesce("above", "parent").alias("parent"))
            .agg(bool_or(col("moved") | isnotnull("above")).alias("moved"))
        )
        edges = materialize(compressed, "edges")
    return edges.select("node", parent.alias("component"))
