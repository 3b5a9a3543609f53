"""Memoize per-word computations so they run once per distinct word, not once per occurrence."""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays

_MAX_CACHED_WORD_LENGTH = 40


class WordCache:
    """A cache of results for the first ``max_words`` distinct short words encountered.

    Frequent words appear early, so they all get cached. Each entry takes about 150 bytes.
    """

    def __init__(self, result_type: pa.DataType, max_words: int = 340_000):
        self._result = result_type
        self._max_words = max_words
        self._known: dict[bytes, object] = {}

    def per_word(
        self, texts: pa.Array, compute: Callable[[list[bytes]], list]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of per-word results, and each text's offset into it.

        Texts are split on ASCII whitespace. Leading or trailing whitespace yields an empty word.
        """
        words = pc.ascii_split_whitespace(texts)
        encoded = words.values.dictionary_encode()
        distinct_words = arrays.as_list(encoded.dictionary.cast(pa.binary()))
        results = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            cache_misses, compute([distinct_words[i] for i in cache_misses])
        ):
            results[i] = result
        cacheable = (
            i for i in cache_misses if len(distinct_words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        for i in islice(cacheable, self._max_words - len(self._known)):
            self._known[distinct_words[i]] = results[i]
        return (
            pa.array(results, self._result).take(encoded.indices),
            words.offsets.to_numpy(),
        )
