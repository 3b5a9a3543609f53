"""Candidate generation and verification for near-duplicate detection, both in bounded memory.

``screen`` compares sketches within *tiles* (pairs of blocks in a bucket), and makes a document a
candidate for the *cell* (document group) of any possible match. ``verify_candidates`` loads the
texts of one cell at a time and streams its candidates against them. A text is therefore shuffled
once per cell rather than once per pair, and pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm import arrays, hyperminhash
from tallyhouse.workspace import materialize

_TILE_KEY = ["bucket", "low_block", "high_block"]
_CANDIDATE_COLUMNS = ["cell", "node", "component"]
_PAIRS_PER_BATCH = 4096
_CANDIDATES_PER_BATCH = 256
# A pair is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5
# Maximum false negative rate of LSH banding for a pair exactly at the threshold.
_MISS_RATE = 1e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``shingle_words``) and minimum Jaccard similarity (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 5 to 100."
            )

    @property
    def registers_per_band(self) -> int:
        """The largest, and therefore most selective, band size that satisfies ``_MISS_RATE``."""
        return max(
            size
            for size in range(1, hyperminhash.NUM_BUCKETS + 1)
            if (1 - (self.percent / 100) ** size) ** (hyperminhash.NUM_BUCKETS // size)
            <= _MISS_RATE
        )

    def may_hold(
        self, estimate: np.ndarray, buckets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair could meet the threshold, given its Jaccard estimate.

        ``sizes`` holds each pair's summed set sizes. Each bucket samples one shingle from the union
        without replacement, so estimates are tighter for small sets, which are mostly sampled.
        """
        threshold = self.percent / 100
        unsampled_fraction = np.maximum(1 - buckets * (1 + threshold) / sizes, 0)
        std_error = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / buckets)
        return estimate + _STANDARD_ERRORS * std_error + 1 / buckets >= threshold

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        if 100 * min(len(left), len(right)) < self.percent * max(len(left), len(right)):
            return False
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def to_register_matrix(registers: pa.Array) -> np.ndarray:
    return (
        arrays.flatten_bytes(registers)[0]
        .view(np.uint16)
        .reshape(-1, hyperminhash.NUM_BUCKETS)
    )


def screen(
    tile_members: DataFrame, similarity: SimilarityConfig, by_band: bool
) -> DataFrame:
    """Return the ``(cell, node, component)`` candidates that the sketches cannot rule out.

    Each input row assigns a node, with its ``component``, ``cell``, ``rank`` and sketch, to one
    ``block`` of the tile ``(bucket, low_block, high_block)``. A tile compares its low block with
    its high block. For a pair in different components, the node with the lower rank becomes a
    candidate for the other's cell. If the buckets are LSH band keys, ``by_band`` compares each
    pair only in its first shared band.
    """

    def screen_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in _rebatch_by_tile(batches):
            yield from _find_candidates(
                tiles, offsets, similarity, by_band
            ).to_batches()

    tiles = tile_members.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block"
    )
    return tiles.mapInArrow(
        screen_tiles, "cell long, node long, component long"
    ).distinct()


def verify_candidates(
    candidates: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges between components whose texts meet the threshold on their full shingle sets.

    ``candidates`` and ``members`` contain ``(cell, node, component)``, and ``texts`` contains
    ``(node, text)``. Components already connected within a cell are not compared again. To limit
    skew, a cell with many candidates is replicated into shards (the ``room`` column), and its
    candidates are hash-partitioned across them.
    """

    def verify_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, verifier = None, _CellVerifier(similarity)
        for batch in batches:
            edges = []
            for key, is_candidate, component, text in zip(
                *map(arrays.as_list, batch.columns)
            ):
                if key != current_key:
                    current_key, verifier = key, _CellVerifier(similarity)
                if is_candidate:
                    edges += [
                        {"one": component, "other": dst}
                        for dst in verifier.visit(component, text)
                    ]
                else:
                    verifier.house(component, text)
            if edges:
                yield pa.RecordBatch.from_pylist(edges)

    shards = candidates.groupBy("cell").agg(
        ceil(count("*") / _CANDIDATES_PER_BATCH).alias("rooms")
    )
    shards = materialize(shards, "rooms")
    shard_ids = explode(sequence(lit(0), col("rooms") - 1))
    build_side = (
        members.select(*_CANDIDATE_COLUMNS)
        .join(shards, "cell")
        .withColumn("room", shard_ids)
    )
    probe_side = candidates.join(shards, "cell").withColumn(
        "room", pmod(F.hash("node"), "rooms")
    )
    return (
        build_side.withColumn("visiting", lit(False))
        .unionByName(probe_side.withColumn("visiting", lit(True)))
        .join(texts, "node")
        .select(xxhash64("cell", "room").alias("room"), "visiting", "component", "text")
        .repartition("room")
        .sortWithinPartitions("room", "visiting")
        .mapInArrow(verify_shards, "one long, other long")
    )


class _CellVerifier:
    """Check candidates against a cell's shingle sets, tracking connections with union-find."""

    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        self._residents: dict[int, list[set[bytes]]] = {}
        self._parents: dict[int, int] = {}

    def house(self, component: int, text: bytes) -> None:
        shingles = hyperminhash.shingles(text, self._similarity.shingle_words)
        self._residents.setdefault(component, []).append(shingles)

    def visit(self, component: int, text: bytes) -> Iterator[int]:
        """Union ``component`` with the cell's matching components, yielding newly linked ones."""
        shingles = hyperminhash.shingles(text, self._similarity.shingle_words)
        candidate_root = self._root(component)
        for member_component, members in self._residents.items():
            root = self._root(member_component)
            if root != candidate_root and any(
                self._similarity.holds(shingles, m) for m in members
            ):
                self._parents[candidate_root] = root
                candidate_root = root
                yield member_component

    def _root(self, component: int) -> int:
        while (parent := self._parents.get(component, component)) != component:
            self._parents[component] = self._parents.get(parent, parent)
            component = parent
        return component


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
        offsets = np.append(
            0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        )
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _find_candidates(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    similarity: SimilarityConfig,
    by_band: bool,
) -> pa.Table:
    numeric_cols = (*_CANDIDATE_COLUMNS, "rank", "bucket", "n_shingles")
    cell, node, component, rank, bucket, size = (
        batch[name].to_numpy() for name in numeric_cols
    )
    registers = to_register_matrix(batch["registers"])
    bands = hyperminhash.compute_band_keys(registers, similarity.registers_per_band)
    band_idx = (bands == bucket[:, None]).argmax(axis=1)
    level_probs = hyperminhash.compute_level_probabilities(size)
    sort_pos = np.argsort(np.lexsort((node, rank)))
    cells, cell_idx = np.unique(cell, return_inverse=True)
    candidate_keys = []
    for left, right in _pairs(batch, offsets):
        should_compare = component[left] != component[right]
        if by_band:
            should_compare &= (bands[left] == bands[right]).argmax(axis=1) == band_idx[
                left
            ]
        left = left[should_compare]
        right = right[should_compare]
        estimate, buckets = hyperminhash.estimate_jaccard(
            registers[left], registers[right], level_probs[left], level_probs[right]
        )
        is_candidate = similarity.may_hold(estimate, buckets, size[left] + size[right])
        left = left[is_candidate]
        right = right[is_candidate]
        src, dst = np.where(
            sort_pos[left] < sort_pos[right], (left, right), (right, left)
        )
        candidate_keys.append(np.unique(src * len(cells) + cell_idx[dst]))
    src, dst_cell_idx = np.divmod(np.concatenate(candidate_keys), len(cells))
    candidates = pa.table(
        [cells[dst_cell_idx], node[src], component[src]], _CANDIDATE_COLUMNS
    )
    return candidates.group_by(_CANDIDATE_COLUMNS, use_threads=False).aggregate([])


def _pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare within each tile, a few thousand at a time."""
    block, low, high = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    row = np.arange(len(batch))
    sizes = np.diff(offsets)
    ends = np.repeat(offsets[1:], sizes)
    high_block_sizes = np.repeat(
        np.diff(arrays.lengths_to_offsets(block == high)[offsets]), sizes
    )
    starts = np.where(low == high, row + 1, ends - high_block_sizes)
    n_pairs = np.where(block == low, ends - starts, 0)
    for rows in arrays.iter_slices(
        arrays.lengths_to_offsets(n_pairs), _PAIRS_PER_BATCH
    ):
        yield np.repeat(row[rows], n_pairs[rows]), arrays.concat_ranges(
            starts[rows], n_pairs[rows]
        )
