"""Ragged Arrow arrays as flat NumPy buffers with offsets, for work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of this size, so a task's memory does not follow the batch size.
SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of items that together span at most ``size``. A larger item is a run of its own."""
    start = 0
    while start < len(offsets) - 1:
        fitting = int(np.searchsorted(offsets, int(offsets[start]) + size, "right")) - 1
        stop = max(start + 1, fitting)
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values in a row, and where each begins and the last ends."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def merge_in_row_order(parts: Sequence[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    """One array out of parts that each give the values of some of its rows."""
    rows, values = zip(*parts)
    return pa.concat_arrays(values).take(np.argsort(np.concatenate(rows)))


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The texts of all batches, whole and in order, about ``SLICE_BYTES`` at a time."""
    for texts in batches:
        for rows in iter_slices(flatten_bytes(texts)[1], SLICE_BYTES):
            yield texts[rows]


def as_list(values: pa.Array) -> list:
    """Values as Python objects, several times faster than by ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
