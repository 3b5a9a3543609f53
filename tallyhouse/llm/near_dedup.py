"""Near-duplicate detection using LSH on HyperMinHash sketches, with exact pair verification.

1. Sketch each text and collapse exact duplicates into one *node*.
2. Group nodes that match on a band of registers into a *bucket*. Only their texts are read again.
3. Compare each node with the pivot (most central node) of each of its buckets. This connects a
   cluster of near duplicates in linear time, regardless of its size.
4. In buckets with many unlinked nodes, typical of templated text, prune the nodes that have too
   many unique shingles to be similar to any other. This also takes linear time.
5. Where a bucket still spans several components, compare the nodes outside the largest one with
   all others, in tiles of bounded size. No bucket is truncated or has to fit in a single task.

Each comparison first estimates the similarity from the sketches, and reads the texts only if the
pair may reach the threshold. Every intermediate table is materialized in the shared directory.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays, crowds, hyperminhash
from tallyhouse.llm.columns import record, temp_column_name, text_or_empty
from tallyhouse.llm.comparisons import (
    SimilarityConfig,
    verify_candidates,
    to_register_matrix,
    screen,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.files import prepare_workers
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.workspace import materialize

BLOCK_NODES = 1024
CELL_SHINGLES = 50_000


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    block_nodes: int = BLOCK_NODES,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates; return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Each connected component of the similarity graph is identified by its smallest id, whose row
    is kept. There are no false positives. A pair exactly at the threshold is missed about once in
    100,000 times, and a more similar pair far less often.

    A text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Rows that share an id are treated as one document. A row with a null id matches only
    exact duplicates. Other columns are ignored, and empty input produces an empty result.

    ``block_nodes`` and ``cell_shingles`` control per-task memory use and do not affect recall.
    """
    prepare_workers(docs.sparkSession)
    node = col("node")
    texts = docs.select(col(doc_id).cast("long"), text_or_empty(text).cast("binary"))
    texts = texts.toDF("node", "text")
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    valid_sketches = sketches.filter((col("n_shingles") > 0) & node.isNotNull())
    memberships = _find_shared_buckets(valid_sketches, config)
    # A node in many large buckets is close to the original text that its cluster was copied from.
    weights = materialize(
        memberships.groupBy("node").agg(F.sum("size").alias("weight")), "weights"
    )
    candidate_ids = broadcast_if_small(weights.select("node"))
    candidate_texts = materialize(
        texts.join(candidate_ids, "node", "left_semi"), "suspects"
    )
    registers = valid_sketches.drop("digest").join(candidate_ids, "node", "left_semi")
    non_pivots = _with_pivots(memberships, weights)

    def find_components(
        tile_assignments: DataFrame, cell_assignments: DataFrame, by_band: bool
    ) -> DataFrame:
        candidates = materialize(
            screen(tile_assignments.join(registers, "node"), config, by_band), "visits"
        )
        return connected_components(
            verify_candidates(candidates, cell_assignments, candidate_texts, config)
        )

    singletons = weights.withColumns({"component": node, "cell": node})
    pivot_components = find_components(
        _assign_pivot_tiles(non_pivots), singletons, by_band=False
    )
    labelled = _relabel_components(
        non_pivots.withColumn("component", node), pivot_components
    )
    unresolved = _find_unresolved_members(labelled, block_nodes)
    is_oversized = col("outer_blocks") > 1
    if not unresolved.filter(is_oversized).isEmpty():
        retained = crowds.prune_bucket_members(
            unresolved.filter(is_oversized), candidate_texts, config
        )
        remaining = (
            unresolved.filter(~is_oversized)
            .unionByName(retained)
            .select(labelled.columns)
        )
        unresolved = _find_unresolved_members(remaining, block_nodes)
    merged_components = find_components(
        *_assign_remaining_tiles(unresolved, cell_shingles), by_band=True
    )
    clustered = _relabel_components(
        _relabel_components(_group_exact_duplicates(sketches), pivot_components),
        merged_components,
    )
    return clustered.select(
        node.alias(doc_id),
        "n_shingles",
        col("component").alias("component_id"),
        node.eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one document per cluster, as chosen by ``find_near_duplicates``, with all its columns.

    Rows are dropped by id, so all rows with a kept id are retained, as are rows with a null id.
    """
    duplicate_id_col = temp_column_name()
    clusters = find_near_duplicates(docs, config, doc_id, text)
    duplicate_ids = materialize(
        clusters.filter(~col("kept")).select(col(doc_id).alias(duplicate_id_col)),
        "losers",
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        col(doc_id) == col(duplicate_id_col),
        "left_anti",
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    width = config.shingle_words

    @arrow_udf("n_shingles long, registers binary")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text_slice in arrays.iter_text_slices(batches):
            sketches = [
                hyperminhash.sketch(text, width) for text in arrays.as_list(text_slice)
            ]
            shingle_counts = pa.array([count for count, _ in sketches], pa.int64())
            registers = pa.array(
                [values.tobytes() for _, values in sketches], pa.binary()
            )
            yield pa.StructArray.from_arrays(
                [shingle_counts, registers], ["n_shingles", "registers"]
            )

    digest = unhex(sha2("text", 256)).alias("digest")
    sketched = texts.select("node", digest, sketch_texts("text").alias("sketch"))
    return sketched.select("node", "digest", "sketch.*")


def _find_shared_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(bucket, node, n_shingles, size)`` for buckets with two or more distinct texts."""
    band_size = config.registers_per_band

    @arrow_udf("array<long>")
    def band_sketches(registers: pa.Array) -> pa.Array:
        return arrays.matrix_to_list_array(
            hyperminhash.compute_band_keys(to_register_matrix(registers), band_size)
        )

    nodes = sketches.groupBy("digest", "n_shingles", "registers").agg(
        F.min("node").alias("node")
    )
    banded = nodes.select(
        "node", "n_shingles", band_sketches("registers").alias("bucket")
    )
    members = materialize(banded, "bands").withColumn("bucket", explode("bucket"))
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    sizes = broadcast_if_small(materialize(sizes, "bucket-sizes"))
    return materialize(members.join(sizes, "bucket"), "buckets")


def _with_pivots(memberships: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each bucket's highest-weight node as ``pivot`` and return the non-pivot members."""
    pivot = F.max(struct("weight", "node"))["node"].alias("pivot")
    pivots = memberships.join(weights, "node").groupBy("bucket").agg(pivot)
    members = memberships.join(materialize(pivots, "pivots"), "bucket")
    return materialize(members.filter(col("node") != col("pivot")), "followers")


def _assign_pivot_tiles(non_pivots: DataFrame) -> DataFrame:
    """Build one tile per node to compare it with its pivots (at most one pivot per band)."""
    assignments = (
        record(
            node=node_id,
            component=node_id,
            cell=node_id,
            block=lit(block),
            rank=lit(block),
        )
        for block, node_id in enumerate((col("pivot"), col("node")))
    )
    tiles = non_pivots.select(
        col("node").alias("bucket"), inline(array(*assignments))
    ).distinct()
    return tiles.withColumns({"low_block": lit(0), "high_block": lit(1)})


def _find_unresolved_members(members: DataFrame, block_nodes: int) -> DataFrame:
    """Return members of buckets that span multiple components, with each bucket's block layout."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"), F.sum("n_shingles").alias("shingles")
    )
    # A bucket's first blocks hold nodes outside its largest component; the rest hold those in it.
    layouts = component_sizes.groupBy("bucket").agg(
        F.max(struct("nodes", "component"))["component"].alias("main"),
        ceil((F.sum("nodes") - F.max("nodes")) / block_nodes).alias("outer_blocks"),
        ceil(F.max("nodes") / block_nodes).alias("main_blocks"),
        F.sum("shingles").alias("shingles"),
    )
    layouts = materialize(layouts.filter(col("outer_blocks") > 0), "layouts")
    return materialize(members.join(layouts, "bucket"), "unsettled")


def _assign_remaining_tiles(
    unresolved: DataFrame, cell_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return tile and cell assignments covering all cross-component pairs within each bucket."""
    outer_blocks = col("outer_blocks")
    main_blocks = col("main_blocks")
    # A node's cell is a partition of its largest bucket, co-locating nodes that share candidates.
    node_hash = xxhash64("node")
    largest_bucket = F.max(struct("shingles", "bucket"))
    cell = xxhash64(
        largest_bucket["bucket"],
        pmod(node_hash, ceil(largest_bucket["shingles"] / cell_shingles)),
    )
    cell_assignments = unresolved.groupBy("node", "component").agg(
        cell.alias("cell"), largest_bucket["shingles"].alias("rank")
    )
    in_main = col("component") == col("main")
    block = when(in_main, outer_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    other_block = explode(
        sequence(
            lit(0),
            when(in_main, outer_blocks).otherwise(outer_blocks + main_blocks) - 1,
        )
    )
    block_pairs = unresolved.select(
        "bucket", "node", block.alias("block"), other_block.alias("to")
    )
    tile_cols = {
        "low_block": least("block", "to"),
        "high_block": greatest("block", "to"),
    }
    return (
        block_pairs.withColumns(tile_cols).drop("to").join(cell_assignments, "node"),
        cell_assignments,
    )


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Set each row's ``component`` to the smallest id among rows with identical text."""
    canonical_ids = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("node").alias("first"), F.count("*").alias("copies"))
    )
    canonical_ids = materialize(canonical_ids.filter(col("copies") > 1), "firsts")
    joined = sketches.join(canonical_ids, "digest", "left")
    return joined.select(
        "node", "n_shingles", coalesce("first", "node").alias("component")
    )


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
