"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent corpus words.

A single pass counts all words. Frequent words are tokenized once and compiled into a transducer
that every executor memory-maps. Encoding looks up each word there and falls back to exact BPE
merges on a miss, so token ids match the tokenizers library regardless of the lexicon's contents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, log2, octet_length

from tallyhouse.llm import arrays
from tallyhouse.llm.byte_pairs import BytePairTokenizer
from tallyhouse.llm.columns import to_valid_utf8
from tallyhouse.llm.files import prepare_workers, distribute_file
from tallyhouse.llm.transducer import Lexicon, compile_lexicon
from tallyhouse.workspace import materialize

MAX_LEXICON_WORDS = 200_000
MAX_LEXICON_WORD_BYTES = 32


@dataclass(frozen=True)
class Codec:
    """A tokenizer and a lexicon, both distributed to the executors of one Spark session."""

    rules: Broadcast
    lexicon_file: str

    def encode(
        self, docs: DataFrame, text: str = "text", output: str = "ids"
    ) -> DataFrame:
        """Add or replace ``output`` with the token ids of each full text, without a shuffle.

        Special tokens are not added, but any that appear in the text map to their ids. Null or
        empty text gives an empty list. Texts and words can be any length, and duplicate rows get
        the same ids.
        """

        @arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(SparkFiles.get(self.lexicon_file))
            for texts in arrays.iter_text_slices(batches):
                yield encode_text_slice(self.rules.value, lexicon, texts)

        return docs.withColumn(output, encode_texts(to_valid_utf8(text)))

    def decode(
        self, df: DataFrame, ids: str = "ids", output: str = "decoded"
    ) -> DataFrame:
        """Add or replace ``output`` with the decoded text of each id list, keeping special tokens.

        A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
        is replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in arrays.iter_slices(
                    id_lists.offsets.to_numpy(), arrays.SLICE_BYTES // 4
                ):
                    yield self.rules.value.spell(id_lists[row_slice])

        return df.withColumn(output, decode_ids(ids))


def fit_codec(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> Codec:
    """Build a codec whose lexicon contains the most frequent words in ``docs``.

    At most ``lexicon_words`` words of up to ``MAX_LEXICON_WORD_BYTES`` each are collected to the
    driver for compilation. Empty input gives an empty lexicon, with which encoding is still exact.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = BytePairTokenizer(tokenizer_path)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in arrays.iter_text_slices(batch[0] for batch in batches):
            words, _ = broadcast_tokenizer.value.split(texts)
            yield pa.record_batch(words.value_counts().flatten(), ["word", "uses"])

    counts = (
        docs.select(to_valid_utf8(text).alias("text"))
        .mapInArrow(count_words, "word binary, uses long")
        .filter(octet_length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    words = _get_most_frequent_words(
        materialize(counts.filter(col("uses") > 1), "words"), lexicon_words
    )
    lexicon = compile_lexicon(
        dict(zip(arrays.as_list(words), tokenizer.merge(words).to_pylist()))
    )
    return Codec(broadcast_tokenizer, distribute_file(spark, lexicon, "lexicon"))


def encode_text_slice(
    tokenizer: BytePairTokenizer, lexicon: Lexicon, texts: pa.Array
) -> pa.Array:
    """Encode a slice of texts as token ids. Each distinct word is looked up or merged once."""
    words, text_offsets = tokenizer.split(texts)
    encoded = words.dictionary_encode()
    hits, hit_ids = lexicon.look_up(encoded.dictionary)
    misses = np.delete(np.arange(len(encoded.dictionary)), hits)
    merged_ids = tokenizer.merge(encoded.dictionary.take(misses))
    ids_by_word = arrays.merge_in_row_order(
        [(hits, hit_ids), (misses, merged_ids)]
    ).take(encoded.indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(text_offsets), ids_by_word.values
    )


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Array:
    """Return the words above the lowest frequency cutoff that keeps at most ``limit`` of them.

    The cutoff comes from a log-scale histogram, because a sort with a limit would send ``limit``
    words from every partition to a single node.
    """
    level = floor(log2("uses") * 16)
    histogram = counts.groupBy(level.alias("level")).count().toArrow().sort_by("level")
    count_at_or_above = np.cumsum(histogram["count"].to_numpy()[::-1])[::-1]
    cutoff = histogram["level"].to_numpy()[count_at_or_above > limit].max(initial=0)
    return (
        counts.filter(level > int(cutoff))
        .select("word")
        .toArrow()["word"]
        .combine_chunks()
    )
