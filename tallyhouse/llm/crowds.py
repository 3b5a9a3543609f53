"""Prune oversized LSH buckets caused by boilerplate or frequently quoted passages.

Texts that share a long passage collide on many bands without being near-duplicates, and comparing
them pairwise would take quadratic time. However, a shingle exclusive to one of these texts adds to
every union with that text and to no intersection. Counting exclusive shingles (the ``private``
column) takes one aggregation, and proves that most such texts have no match in their bucket.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode_outer

from tallyhouse.llm import arrays, hyperminhash
from tallyhouse.llm.comparisons import SimilarityConfig
from tallyhouse.workspace import materialize


def prune_bucket_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``members`` that could still match another member of their bucket.

    ``members`` contains ``(bucket, node, n_shingles)``, and ``texts`` contains ``(node, text)``. A
    node's intersection with any other is at most its non-exclusive shingles, and the other node
    adds at least the bucket's minimum exclusive count to their union. A node is dropped only if
    this upper bound on Jaccard similarity is below the threshold, so no edge is lost.
    """
    member_texts = texts.join(members.select("node").distinct(), "node", "left_semi")
    counts = materialize(
        _count_exclusive_shingles(member_texts, similarity.shingle_words),
        "private-shingles",
    )
    with_counts = members.join(counts, "node", "left").fillna({"private": 0})
    min_counts = materialize(
        with_counts.groupBy("bucket").agg(F.min("private").alias("fewest")), "fewest"
    )
    max_overlap = col("n_shingles") - col("private")
    min_union = col("n_shingles") + col("fewest")
    candidates = with_counts.join(min_counts, "bucket").filter(
        100 * max_overlap >= similarity.percent * min_union
    )
    return candidates.select(members.columns)


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each node as ``(node, private)``, for nodes that have any."""

    @arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in arrays.iter_text_slices(batches):
            hashes = (
                hyperminhash.shingle_hashes(text, shingle_words)
                for text in arrays.as_list(chunk)
            )
            yield pa.array(
                [values.view(np.int64) for values in hashes], pa.list_(pa.int64())
            )

    return (
        texts.select("node", explode_outer(hash_shingles("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter(col("node") == col("last"))
        .groupBy("node")
        .agg(count("shingle").alias("private"))
    )
