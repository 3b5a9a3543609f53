"""A lexicon mapping words to token ids, stored as a minimal acyclic transducer in one flat file.

Each arc consumes a byte and emits the ids shared by all words reachable through it, and a final
arc emits the rest. Emitting outputs this early makes words with the same suffix and tokenization
reach equivalent states, which are deduplicated (Mihov and Maurel, 2001).

The file holds unsigned 32-bit integers: the root, the number of arcs, and then the arcs' keys
(state and label, sorted), targets, output offsets and outputs. It is searched in place, so all
workers on an executor share one memory-mapped copy.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tallyhouse.llm import arrays

_NUMBER_DTYPE = np.dtype("<u4")
# Label 0 marks the end of a word, and label b + 1 consumes byte b.
_NUM_LABELS = 257
_ACCEPT_STATE = 0

_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping of short words to token ids into the binary lexicon format."""
    states: dict[tuple, int] = {(): _ACCEPT_STATE}

    def build_state(sorted_entries: list[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(
            sorted_entries, lambda entry: entry[0][depth : depth + 1]
        ):
            branch = list(group)
            prefix = (
                branch[0][1]
                if len(branch) == 1
                else commonprefix([ids for _, ids in branch])
            )
            target = (
                build_state(branch, depth + 1, len(prefix)) if byte else _ACCEPT_STATE
            )
            arcs.append((byte[0] + 1 if byte else 0, target, prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(
        sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _NUM_LABELS + arc[0] for arcs, state in states.items() for arc in arcs
    ]
    targets, outputs = (
        [arc[field] for arcs in states for arc in arcs] for field in (1, 2)
    )
    offsets = arrays.lengths_to_offsets([len(ids) for ids in outputs]).tolist()
    values = chain(
        (root, len(keys)), keys, targets, offsets, chain.from_iterable(outputs)
    )
    return np.fromiter(values, _NUMBER_DTYPE).tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped from a local file."""

    def __init__(self, path: str):
        values = np.asarray(np.memmap(path, _NUMBER_DTYPE, "r"))
        self._root, self.arc_count = values[:2].tolist()
        sections = np.split(
            values[2:], np.cumsum([self.arc_count] * 2 + [self.arc_count + 1])
        )
        self._keys, self._targets, self._offsets, self._outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the words found in the lexicon, and their token ids.

        The traversal is vectorized across all words, advancing one byte at a time.
        """
        data, offsets = arrays.flatten_bytes(words)
        labels = np.insert(data.astype(_NUMBER_DTYPE) + 1, offsets[1:], 0)
        rows = np.arange(len(words) if self.arc_count else 0)
        positions = offsets[rows] + rows
        states = np.full(len(rows), self._root, _NUMBER_DTYPE)
        accepted = np.zeros(len(words), bool)
        emitting_steps = [np.empty((2, 0), np.int64)]
        while len(rows):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=self.arc_count - 1)
            has_arc = self._keys[arcs] == keys
            rows = rows[has_arc]
            positions = positions[has_arc] + 1
            arcs = arcs[has_arc]
            emitting_steps.append(
                np.stack((rows, arcs))[:, self._offsets[arcs] < self._offsets[arcs + 1]]
            )
            states = self._targets[arcs]
            is_active = states != _ACCEPT_STATE
            accepted[rows[~is_active]] = True
            rows = rows[is_active]
            positions = positions[is_active]
            states = states[is_active]

        steps = np.concatenate(emitting_steps, axis=1)
        steps = steps[:, accepted[steps[0]]]
        rows, arcs = steps[:, np.argsort(steps[0], kind="stable")]
        starts = self._offsets[arcs].astype(np.int64)
        lengths = self._offsets[arcs + 1] - starts
        counts = np.bincount(rows, lengths, len(words))[accepted].astype(np.int64)
        ids = self._outputs[arrays.concat_ranges(starts, lengths)].astype(np.int32)
        return np.flatnonzero(accepted), arrays.to_list_array(
            ids, arrays.lengths_to_offsets(counts)
        )
