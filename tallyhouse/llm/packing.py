"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens. Sequences are filled
with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that still fit, select
the one that maximizes the dot product of demand and remaining capacity, both normalized by the limits.

Each task packs its own partition from a bounded pool, so no shuffle is needed. The pool is refilled
whenever it is half empty, so only the last sequences of a partition have few candidates.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ifnull, inline, lit, substring, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import to_valid_utf8
from tallyhouse.llm.examples import ID_BYTES, token_id_to_bytes, broadcast_encoder

POOL_PIECES = 4096

# Tokenization uses about 20x the input size in memory, so batches are processed in slices.
_SLICE_BYTES = 2**19
_SEQUENCES_PER_BATCH = 128
_TASK_SHIFT = 33

_Example = tuple[object, bytes, bytes]


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Piece(NamedTuple):
    example_id: object
    example_tokens: int
    start: int
    ids: bytes
    loss_mask: bytes

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.loss_mask), 1, _count_loss_tokens(self.loss_mask)


def pack(
    examples_df: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack rows of ``example_id``, ``ids`` and, optionally, ``loss_mask`` into sequences.

    Returns ``sequence_id``, ``ids`` and ``loss_mask`` padded to ``limits.tokens``, ``n_tokens``
    and ``segments``. A segment has its ``example_id``, the ``start`` in that example, the
    ``offset`` in the sequence, its ``length`` and ``loss_tokens``, and ``example_tokens``.

    An example is split only if it exceeds a limit on its own, and then into the longest pieces
    that fit. Every token belongs to exactly one segment. Tokens beyond the end of the mask count
    as loss tokens. Examples with null or empty ids produce no segments, duplicates are packed
    separately, and a null ``example_id`` is preserved. Other columns are ignored. Ties go to the
    earlier row, so the result is deterministic for a given partitioning and row order. Sequence
    ids are unique but not consecutive.
    """

    def read_examples(batch: pa.RecordBatch) -> Iterable[_Example]:
        return zip(*batch.to_pydict().values())

    mask = col("loss_mask") if "loss_mask" in examples_df.columns else lit(None)
    binary_cols = (
        ifnull(column.cast("binary"), lit(b"")) for column in (col("ids"), mask)
    )
    input_df = examples_df.select("example_id", *binary_cols).toDF(
        "example_id", "content", "loss_mask"
    )
    return _pack_rows(input_df, read_examples, limits, pad_id, pool_pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack as in ``pack``, with loss on every token.

    Null text is treated as empty. Tokenization and packing share one Python worker to avoid
    serializing token ids twice.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_bytes = token_id_to_bytes(end_id)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterable[_Example]:
        encoded = arrays.as_list(encoder.value.encode(batch["content"]))
        return zip(
            batch["example_id"].to_pylist(),
            (ids + end_bytes for ids in encoded),
            repeat(b""),
        )

    input_df = docs.select(doc_id, to_valid_utf8(text)).toDF("example_id", "content")
    return _pack_rows(input_df, tokenize_batch, limits, pad_id, POOL_PIECES)


def explode_segments(sequences_df: DataFrame) -> DataFrame:
    """Explode ``pack`` output into one row per segment, with its ``sequence_id`` and token ``ids``."""

    def with_ids(segment: Column) -> Column:
        start, length = (
            segment[name].cast("int") * ID_BYTES for name in ("offset", "length")
        )
        return segment.withField("ids", substring("ids", start + 1, length))

    return sequences_df.select("sequence_id", inline(transform("segments", with_ids)))


def _pack_rows(
    df: DataFrame,
    extract_examples: Callable[[pa.RecordBatch], Iterable[_Example]],
    limits: SequenceLimits,
    pad_id: int,
    pool_pieces: int,
) -> DataFrame:
    segment_schema = StructType([df.schema["example_id"]])
    for name in ("start", "offset", "length", "loss_tokens", "example_tokens"):
        segment_schema.add(name, "long")
    schema = StructType.fromDDL(
        "sequence_id long, ids binary, loss_mask binary, n_tokens long"
    )
    schema = schema.add("segments", ArrayType(segment_schema)).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            for row_slice in arrays.iter_slices(
                arrays.flatten_bytes(batch["content"])[1], _SLICE_BYTES
            ):
                for example in extract_examples(batch[row_slice]):
                    yield from _cut(*example, limits)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _TASK_SHIFT
        bins = enumerate(
            _bin_pack_pieces(iter_pieces(batches), limits, pool_pieces), first_id
        )
        sequences = (
            _build_sequence(sequence_id, pieces, limits.tokens, pad_id)
            for sequence_id, pieces in bins
        )
        while output_rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(pack_partition, schema)


def _count_loss_tokens(mask: bytes) -> int:
    return len(mask) - mask.count(0)


def _cut(
    example_id: object, ids: bytes, mask: bytes, limits: SequenceLimits
) -> Iterator[_Piece]:
    n_tokens, start = len(ids) // ID_BYTES, 0
    mask = mask[:n_tokens].ljust(n_tokens, b"\x01")
    while start < n_tokens:
        piece_mask = mask[start : start + limits.tokens]
        if _count_loss_tokens(piece_mask) > limits.loss_tokens:
            piece_mask = piece_mask[
                : np.flatnonzero(bytearray(piece_mask))[limits.loss_tokens]
            ]
        end = start + len(piece_mask)
        yield _Piece(
            example_id,
            n_tokens,
            start,
            ids[start * ID_BYTES : end * ID_BYTES],
            piece_mask,
        )
        start = end


def _bin_pack_pieces(
    pieces: Iterator[_Piece], limits: SequenceLimits, pool_pieces: int
) -> Iterator[list[_Piece]]:
    capacity = np.array(astuple(limits), np.float64)
    pool: list[_Piece] = []
    while pool := pool + list(islice(pieces, pool_pieces - len(pool))):
        demands = np.array([piece.demand for piece in pool], np.float64).T.copy()
        pending = np.ones(len(pool), bool)
        refill_threshold = pool_pieces // 2 if len(pool) == pool_pieces else 0
        while np.count_nonzero(pending) > refill_threshold:
            yield [pool[index] for index in _fill_sequence(demands, pending, capacity)]
        pool = [pool[index] for index in np.flatnonzero(pending)]


def _fill_sequence(
    demands: np.ndarray, pending: np.ndarray, capacity: np.ndarray
) -> Iterator[int]:
    """Yield the indices of the pieces selected for one sequence, clearing them in ``pending``."""
    remaining_capacity = capacity.copy()
    fits = pending.copy()
    while fits.any():
        best_index = int(((remaining_capacity / capacity**2) @ demands * fits).argmax())
        yield best_index
        remaining_capacity -= demands[:, best_index]
        pending[best_index] = fits[best_index] = False
        for demand, available in zip(demands, remaining_capacity):
            fits &= demand <= available


def _build_sequence(
    sequence_id: int, pieces: list[_Piece], length: int, pad_id: int
) -> dict:
    segments, offset = [], 0
    for piece in pieces:
        n_tokens, _, loss_tokens = piece.demand
        segments.append(
            (
                piece.example_id,
                piece.start,
                offset,
                n_tokens,
                loss_tokens,
                piece.example_tokens,
            )
        )
        offset += n_tokens
    padding = token_id_to_bytes(pad_id) * (length - offset)
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in pieces) + padding,
        "loss_mask": b"".join(piece.loss_mask for piece in pieces).ljust(
            length, b"\x00"
        ),
        "n_tokens": offset,
        "segments": segments,
    }
