"""Tokenize texts and conversations into examples for sequence packing.

An example's ``ids`` are little-endian uint32 token ids stored in one binary value, the format
trainers read. Its ``loss_mask`` has one byte per token, set to 1 if it contributes to the loss.
"""

from collections.abc import Collection, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    ifnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    repeat,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhouse.llm import arrays
from tallyhouse.llm.files import prepare_workers
from tallyhouse.llm.word_cache import WordCache
from tallyhouse.operators import copies
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.workspace import materialize

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_IS_PUNCTUATION = np.array([value in b".,;:!?" for value in range(256)])
_WORDS_PER_CALL = 256
_SEPARATOR = "~"


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast a ``WordEncoder``. Each worker reuses it and its word cache across tasks.

    The tokenizer must discard whitespace and must not merge tokens across word boundaries.
    """
    prepare_workers(spark)
    return spark.sparkContext.broadcast(
        WordEncoder(Path(tokenizer_path).read_text("utf-8"))
    )


def token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def build_conversation_examples(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 256,
    max_rows: int = 1024,
) -> DataFrame:
    """Build ``(example_id, ids, loss_mask)`` from ``(conv_id, turn, role, text)`` rows.

    Turns are ordered by number, then role and ids, and each is encoded as ``role: text`` followed
    by ``end_id``. Only turns from ``loss_roles`` contribute to the loss. To bound row size, a
    conversation is split into one ``part`` per ``max_turns`` turn numbers. A part that exceeds
    ``max_rows`` rows because of duplicate turn numbers is salted into groups of about that size.
    The example id is ``(conv_id, part, share)``, where ``share`` is the salt.

    A null role or text is omitted from its turn, and a null turn number is treated as 0.
    """
    turn_text = make_valid_utf8(concat_ws(": ", "role", "text"))
    turn_number = ifnull("turn", lit(0))
    chunked_turns = turns.select(
        struct("conv_id", floor(turn_number / max_turns).alias("part")).alias(
            "example_id"
        ),
        turn_number.alias("turn"),
        "role",
        "text",
    )
    ids = _tokenize_column(turns.sparkSession, tokenizer_path, turn_text, end_id)
    tokenized = _salt_large_examples(chunked_turns, max_rows).withColumn("ids", ids)
    mask_byte = when(col("role").isin(list(loss_roles)), "\x01").otherwise("\x00")
    mask = repeat(mask_byte, (octet_length("ids") / ID_BYTES).cast("int")).cast(
        "binary"
    )
    sorted_turns = sort_array(
        collect_list(struct("turn", "role", "ids", mask.alias("loss_mask")))
    )

    def concat_field(name: str) -> Column:
        return aggregate(
            sorted_turns[name], lit(b""), lambda acc, x: concat(acc, x)
        ).alias(name)

    # Packing depends on input order, which is nondeterministic after a shuffle unless sorted.
    examples = tokenized.groupBy("example_id").agg(
        concat_field("ids"), concat_field("loss_mask")
    )
    return examples.sortWithinPartitions("example_id")


class WordEncoder:
    """Caching encoder that matches the tokenizers library but calls it only for uncached words."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cache = WordCache(pa.binary())
        tokenizer = _load_tokenizer(tokenizer_json)
        expected_ids = b"".join(_encode_to_bytes(tokenizer, char) for char in "a,b.c")
        if (
            _encode_to_bytes(tokenizer, " a,  b.\nc") != expected_ids
            or len(_encode_to_bytes(tokenizer, _SEPARATOR)) != ID_BYTES
        ):
            raise ValueError(
                "The tokenizer must drop white space and split off punctuation."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        # Insert a space before punctuation so that "word" and "word," share a cache entry.
        data, offsets = arrays.flatten_bytes(texts)
        punct_indices = np.flatnonzero(_IS_PUNCTUATION.take(data[1:])) + 1
        punct_indices = punct_indices[_IS_LETTER[data[punct_indices - 1]]]
        spaced = np.insert(data, punct_indices, ord(" ")), offsets + np.searchsorted(
            punct_indices, offsets
        )
        texts = arrays.to_binary_array(*spaced).view(pa.string())
        ids_per_word, first_word_indices = self._cache.per_word(
            texts, self._encode_words
        )
        ids, word_offsets = arrays.flatten_bytes(ids_per_word)
        return arrays.to_binary_array(ids, word_offsets[first_word_indices])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, since the overhead of a call is as costly as encoding a word.

        A batch falls back to one call per word if any of its words contains the separator.
        """
        encoded = []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode()
                for word in words[batch_start : batch_start + _WORDS_PER_CALL]
            ]
            batch_bytes = _encode_to_bytes(
                self._tokenizer, f" {_SEPARATOR} ".join([*batch, ""])
            )
            ids = np.frombuffer(batch_bytes, ID_TYPE)
            ends = (np.flatnonzero(ids == ids[-1]) * ID_BYTES).tolist()
            if len(ends) == len(batch):
                starts = [0, *(end + ID_BYTES for end in ends)]
                encoded += [batch_bytes[start:end] for start, end in zip(starts, ends)]
            else:
                encoded += [_encode_to_bytes(self._tokenizer, word) for word in batch]
        return encoded


def _salt_large_examples(turns: DataFrame, max_rows: int) -> DataFrame:
    """Add a ``share`` salt to each ``example_id``. It is 0 for ids with up to ``max_rows`` rows."""
    salt_counts = turns.groupBy("example_id").agg(
        ceil(count("*") / max_rows).alias("shares")
    )
    skewed_keys = broadcast_if_small(
        materialize(salt_counts.filter(col("shares") > 1), "crowded")
    )
    # Number duplicate turns so that they do not all hash to the same salt.
    chunks = copies.split_counts_into_chunks(
        copies.count_duplicates(turns.join(skewed_keys, "example_id"))
    ).hint("rebalance")
    numbered = chunks.withColumn(
        "copy", explode(sequence(lit(1), copies.COPY_COUNT_COL))
    )
    salt = pmod(xxhash64(*turns.columns, copies.CHUNK_COL, "copy"), "shares")
    unskewed = turns.join(skewed_keys, "example_id", "left_anti").withColumn(
        "share", lit(0)
    )
    salted = unskewed.unionByName(numbered.select(*turns.columns, salt.alias("share")))
    return salted.withColumn("example_id", struct("example_id.*", "share")).drop(
        "share"
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE).tobytes()


def _tokenize_column(
    spark: SparkSession, tokenizer_path: str, text: Column, end_id: int
) -> Column:
    encoder = broadcast_encoder(spark, tokenizer_path)

    @arrow_udf("binary")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(encoder.value.encode, arrays.iter_text_slices(batches))

    return concat(encode_words(text), lit(token_id_to_bytes(end_id)))
