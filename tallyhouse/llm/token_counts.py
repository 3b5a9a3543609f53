"""Count greedy WordPiece tokens in linear time without materializing them (Song et al., 2021).

The vocabulary is a byte-level trie. When a byte cannot extend the current match, a failure link
leads to the node for the suffix that remains after popping the longest pieces from the front. Each
link stores the number of pieces popped, so matching never backtracks.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import to_valid_utf8, with_struct_fields
from tallyhouse.llm.files import prepare_workers
from tallyhouse.llm.word_cache import WordCache

UNKNOWN = -1

# Trie roots for word-initial pieces and continuation pieces.
_FIRST, _LATER = 0, 1
_NO_NODE = -1


class WordPieceAutomaton:
    """An automaton over a WordPiece vocabulary, in which ``##`` marks continuation pieces."""

    def __init__(self, pieces: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in pieces:
            node = _LATER if piece.startswith("##") and len(piece) > 2 else _FIRST
            for byte in piece[2 if node == _LATER else 0 :].encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_nodes.add(node)
        self._arcs = {
            node << 8 | byte: child
            for node, arcs in enumerate(children)
            for byte, child in arcs.items()
        }
        self._links, self._pops = _build_failure_links(children, terminal_nodes)
        self._cache = WordCache(pa.int64())

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> Self:
        """Build from a SentencePiece model. Single characters may also begin a word."""
        model = SentencePieceProcessor(model_file=str(model_path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        pieces = [model.id_to_piece(i) for i in ids]
        word_pieces = (
            piece[1:] if piece.startswith("▁") else f"##{piece}" for piece in pieces
        )
        return cls([*word_pieces, *(piece for piece in pieces if len(piece) == 1)])

    def count(self, word: bytes) -> int:
        """Count a word's longest-match-first pieces, or return ``UNKNOWN`` if matching fails."""
        arcs = self._arcs
        links = self._links
        pops = self._pops
        node, num_pieces = _FIRST, 0
        for byte in word:
            while (child := arcs.get(node << 8 | byte)) is None:
                node, num_pieces = links[node], num_pieces + pops[node]
                if node == _NO_NODE:
                    return UNKNOWN
            node = child
        while node > _LATER:
            node, num_pieces = links[node], num_pieces + pops[node]
        return UNKNOWN if node == _NO_NODE else num_pieces

    def count_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of each word's ``count``, and each text's offset into it."""
        return self._cache.per_word(texts, lambda words: list(map(self.count, words)))


def with_token_counts(
    docs: DataFrame, automaton: WordPieceAutomaton, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown``, in one pass with no shuffle.

    Words are delimited by ASCII whitespace and may have any length. A word that cannot be tokenized
    is unknown and counts as one token. All three counts are zero for null or empty text. Rows are
    processed independently, so duplicate rows get the same counts.
    """
    prepare_workers(docs.sparkSession)
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            piece_counts, text_offsets = broadcast_automaton.value.count_words(texts)
            counts = piece_counts.to_numpy()
            is_unknown = counts == UNKNOWN
            metrics = counts != 0, np.where(is_unknown, 1, counts), is_unknown
            totals = [
                np.diff(arrays.lengths_to_offsets(metric)[text_offsets])
                for metric in metrics
            ]
            yield pa.StructArray.from_arrays(
                totals, ["n_words", "n_tokens", "n_unknown"]
            )

    return with_struct_fields(docs, count_pieces(to_valid_utf8(text_col)))


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[list[int], list[int]]:
    """Compute each node's failure link and the number of pieces popped when following it."""
    links = [_NO_NODE] * len(children)
    pops = [0] * len(children)
    queue = deque((_FIRST, _LATER))
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                links[node], pops[node] = _LATER, 1
                continue
            fallback, num_popped = links[parent], pops[parent]
            while fallback != _NO_NODE and byte not in children[fallback]:
                fallback, num_popped = links[fallback], num_popped + pops[fallback]
            if fallback != _NO_NODE:
                links[node], pops[node] = children[fallback][byte], num_popped
    return links, pops
