"""A vectorized byte-level BPE tokenizer for batches of texts or words."""

import heapq
import json
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import arrays

_LETTER, _NUMBER, _SIGN, _SPACE = range(4)
# English contraction suffixes that form a separate word when they follow an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Words up to this many bytes are merged as rows of a matrix. Longer words use a heap.
_SHORT_WORD_BYTES = 48


class BytePairTokenizer:
    """A BPE vocabulary and its merge rules, loaded from a tokenizers library JSON file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        _require_byte_level(config)
        vocabulary = config["model"]["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _build_byte_alphabet()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)

        to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        token_bytes = {
            n: token.translate(to_byte).encode("latin-1")
            for token, n in vocabulary.items()
        }
        token_bytes |= {n: token.encode() for token, n in self._specials.items()}
        self._size = max(token_bytes) + 1
        self._spellings = pa.array(
            [token_bytes.get(n, b"") for n in range(self._size + 1)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = [
            vocabulary[left] * self._size + vocabulary[right] for left, right in merges
        ]
        self._rank_of = {pair: rank for rank, pair in enumerate(pairs)}
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        # A sentinel that sorts last represents pairs with no merge rule.
        sorted_pairs = sorted([*self._rank_of.items(), (self._size**2, len(merges))])
        self._pairs, self._pair_ranks = np.array(sorted_pairs).T.copy()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning the words and each text's offset into them.

        A word is a special token, a contraction, a run of whitespace, or a run of letters, numbers
        or other symbols with an optional leading space. Merges never cross word boundaries.
        """
        data, offsets = arrays.flatten_bytes(texts)
        joined = data.tobytes().decode()
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_starts = np.searchsorted(char_offsets, offsets)
        special_spans = list(self._special_spans(joined, text_starts.tolist()))
        boundaries = np.zeros(len(chars) + 1, bool)
        boundaries[text_starts] = boundaries[np.array(special_spans, np.intp)] = True
        is_start = _find_word_starts(chars, boundaries)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        word_offsets = char_offsets[is_start]
        return arrays.to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word's bytes as ids by repeatedly merging the leftmost lowest-rank pair."""
        data, offsets = arrays.flatten_bytes(words)
        special_idx = pc.index_in(words, pa.array(list(self._specials), pa.binary()))
        is_special = special_idx.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.where(is_special, 0, np.diff(offsets))
        long_rows = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        long_ids = [
            self._merge_long(data[offsets[row] : offsets[row + 1]]) for row in long_rows
        ]
        special_ids = pa.array(
            [[n] for n in self._specials.values()], pa.list_(pa.int32())
        )
        return arrays.merge_in_row_order(
            [
                (np.flatnonzero(is_special), special_ids.take(special_idx.drop_null())),
                (long_rows, pa.array(long_ids, pa.list_(pa.int32()))),
                *self._merge_short(data, offsets, lengths),
            ]
        )

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode id lists to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        data, offsets = arrays.flatten_bytes(self._spellings.take(lookup_ids))
        list_offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        raw_texts = arrays.as_list(arrays.to_binary_array(data, offsets[list_offsets]))
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    def _special_spans(
        self, joined: str, starts: list[int]
    ) -> Iterator[tuple[int, int]]:
        if present := [token for token in self._specials if token in joined]:
            pattern = re.compile(
                "|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in zip(starts, starts[1:]):
                yield from (
                    match.span() for match in pattern.finditer(joined, start, end)
                )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self._size + right
        indices = np.searchsorted(self._pairs, pairs)
        return self._pair_ranks[np.where(self._pairs[indices] == pairs, indices, -1)]

    def _merge_short(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Merge words batched by length. Each merge moves a word into the next shorter batch."""
        max_width = int(lengths.max(initial=1, where=lengths <= _SHORT_WORD_BYTES))
        rows = np.empty(0, np.intp)
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = self._byte_ids[
                data[offsets[new_rows, None] + np.arange(width)]
            ]
            rows = np.append(rows, new_rows)
            symbols = np.vstack((symbols, new_symbols))
            ranks = np.vstack(
                (ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:]))
            )
            min_rank = ranks.min(axis=1, initial=len(self._merged))
            done = min_rank == len(self._merged)
            yield rows[done], arrays.matrix_to_list_array(symbols[done])
            if width == 1:
                return
            rows = rows[~done]
            symbols = symbols[~done]
            ranks = ranks[~done]
            min_rank = min_rank[~done]
            merge_pos = ranks.argmin(axis=1)
            symbols[np.arange(len(rows)), merge_pos + 1] = self._merged[min_rank]
            keep_mask = np.arange(width) != merge_pos[:, None]
            symbols = symbols[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), width - 2)
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                left = pair_pos[row]
                ranks[row, left] = self._ranks(
                    symbols[row, left], symbols[row, left + 1]
                )

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge a word of any length in O(n log n) using a linked list and a heap of pairs."""
        symbols = [None, *self._byte_ids[word].tolist(), None]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))

        def get_rank(left: int) -> int | None:
            first = symbols[left]
            second = symbols[next_idx[left]]
            return (
                None
                if None in (first, second)
                else self._rank_of.get(first * self._size + second)
            )

        heap = sorted(
            (r, left) for left in range(len(word)) if (r := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for neighbour in (prev_idx[left], left):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol is not None]


def _find_word_starts(chars: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where words start. Words never cross ``boundaries``."""
    code_points = np.flatnonzero(np.bincount(chars, minlength=1))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = [_classify_char(chr(code)) for code in code_points]
    classes = class_lookup[chars]
    is_start = boundaries.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~boundaries[1:-1]
    )
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (chars[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start[:-1] & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~boundaries[positions + offset]]
            positions = positions[chars[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


@cache
def _classify_char(char: str) -> int:
    """Classify a character with the tokenizers library to use its Unicode version, not Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    return next(
        (kind for kind, sample in samples.items() if len(split(sample + char)) == 1),
        _SPACE,
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 onward."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in token_flags)
    ):
        raise ValueError(
            "Only a plain byte-level BPE tokenizer without a normalizer is supported."
        )
