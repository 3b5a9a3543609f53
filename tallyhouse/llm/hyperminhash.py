"""HyperMinHash sketches of the word shingles of a text (Yu and Weber, 2017).

Each shingle is hashed into one of ``NUM_BUCKETS`` buckets. A bucket stores its minimum hash in a
16-bit register, like a floating-point number: five bits count the leading zeros and ten hold the
bits after the leading one. Sketches are densified so that LSH banding also works for short texts:
an empty bucket copies the register of a non-empty one (Shrivastava, 2017). The top bit flags
these densified registers.
"""

import numpy as np
import xxhash

NUM_BUCKETS = 256

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_LEVELS = 32
_DENSIFIED_FLAG = np.uint16(1 << 15)
_VALUE_BITS = 52


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


# Entry (source, target) is the source bucket's rank in the target bucket's fixed probe order.
_DENSIFICATION_RANKS = (
    _splitmix64_finalize(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)


def shingles(text: bytes, width: int) -> set[bytes]:
    """Return distinct ``width``-word shingles, ASCII-lowercased. Fewer words give one shingle."""
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[shift:] for shift in range(min(width, len(words))))))
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's ``shingles`` in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    count = max(1, len(words) - width + 1)
    hashes = word_hashes[:count]
    for shift in range(1, min(width, len(words))):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift : shift + count]
        )
    hashes = np.sort(_splitmix64_finalize(hashes))
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def sketch(text: bytes, width: int) -> tuple[int, np.ndarray]:
    """Return the number of distinct shingle hashes in a text and its sketch registers."""
    hashes = shingle_hashes(text, width)
    return len(hashes), (
        _build_registers(hashes)
        if len(hashes)
        else np.full(NUM_BUCKETS, _DENSIFIED_FLAG)
    )


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute each row's LSH keys by hashing every ``band_size``-register band with its index."""
    num_bands = NUM_BUCKETS // band_size
    values = (registers[:, : num_bands * band_size] & ~_DENSIFIED_FLAG).reshape(
        -1, band_size, num_bands
    )
    keys = _splitmix64_finalize(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = _splitmix64_finalize(keys + values[:, row])
    return keys.view(np.int64)


def compute_level_probabilities(cardinalities: np.ndarray) -> np.ndarray:
    """Return the distribution of a bucket's leading-zero count for each set cardinality."""
    bounds = np.append(0.5 ** np.arange(_LEVELS), 0) / NUM_BUCKETS
    return np.diff(np.exp(np.outer(cardinalities, np.log1p(-bounds))), axis=1).astype(
        np.float32
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_probs: np.ndarray, right_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets used for each sketch pair.

    Different hashes can compress to the same register. The expected number of such collisions for
    two unrelated sets, based on ``compute_level_probabilities``, is subtracted from the matches.
    """
    matches = np.count_nonzero((left == right) & (left < _DENSIFIED_FLAG), axis=1)
    used_buckets = np.maximum(
        np.count_nonzero((left & right) < _DENSIFIED_FLAG, axis=1), 1
    )
    expected_collisions = (
        NUM_BUCKETS * np.einsum("ij,ij->i", left_probs, right_probs) / 2**_MANTISSA_BITS
    )
    return np.maximum(matches - expected_collisions, 0) / used_buckets, used_buckets


def _build_registers(sorted_hashes: np.ndarray) -> np.ndarray:
    buckets = (sorted_hashes >> (64 - _BUCKET_BITS)).astype(np.intp)
    is_bucket_min = np.concatenate(([True], buckets[1:] != buckets[:-1]))
    values = (sorted_hashes[is_bucket_min] << _BUCKET_BITS) >> (64 - _VALUE_BITS)
    mantissa, bit_length = np.frexp((values | 1).astype(np.float64))
    leading_zeros = np.minimum(_VALUE_BITS - bit_length, _LEVELS - 1)
    filled_registers = (
        (leading_zeros + 2 * mantissa - 1) * 2**_MANTISSA_BITS
    ).astype(np.uint16)
    if len(filled_registers) == NUM_BUCKETS:
        return filled_registers
    filled_buckets = buckets[is_bucket_min]
    registers = (
        filled_registers[_DENSIFICATION_RANKS[filled_buckets].argmin(axis=0)]
        | _DENSIFIED_FLAG
    )
    registers[filled_buckets] = filled_registers
    return registers
