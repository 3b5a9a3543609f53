"""Predefined reports for the corpus operators, each a function of ``(spark, data_dir)``.

Reports read the full ``documents`` table in a data directory and return narrow rows, with long
values hashed so that results are easy to compare across runs or tools. Vocabulary files are loaded
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    sha2,
)

from tallyhouse.llm import (
    bpe,
    examples,
    language,
    packing,
    personal_data,
    quality,
    spans,
)
from tallyhouse.llm.comparisons import SimilarityConfig
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.secret_scan import SECRET_FORMAT_KINDS, with_secrets
from tallyhouse.llm.token_counts import WordPieceAutomaton, with_token_counts
from tallyhouse.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder of {name}."
        )
    return os.path.join(directory, name)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir)
    model = language.fit_language_model(docs.filter(~is_held_out))
    predictions_df = language.with_language(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    codec = bpe.fit_codec(docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the corpus language profiles and pass/fail flags."""
    docs = read_documents(spark, data_dir)
    return quality.with_quality(docs, quality.fit_profiles(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id retained by deduplication."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-format matches."""
    scanned_df = with_secrets(read_documents(spark, data_dir))
    min_log10_guesses = array_min("secrets.log10_guesses").alias("fewest_log10_guesses")
    return scanned_df.select(
        "doc_id",
        *_build_span_summary(col("secrets"), SECRET_FORMAT_KINDS),
        min_log10_guesses,
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and ``ids``."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    sequences_df = packing.pack_documents(docs, tokenizer_path, END_ID)
    return packing.explode_segments(sequences_df).select(
        col("example_id").alias("doc_id"),
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``packed_pieces`` for all documents, dropping token ids but keeping their checksums."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``conversations`` under token, segment and loss-token limits and return segment positions."""
    turns_df = spark.read.parquet(table_path(data_dir, "conversations"))
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    limits = packing.SequenceLimits(tokens=2048, segments=16, loss_tokens=1536)
    sequences_df = packing.pack(
        examples.build_conversation_examples(turns_df, tokenizer_path, END_ID), limits
    )
    return packing.explode_segments(sequences_df).select(
        "example_id.*", "start", "length", "loss_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    automaton = WordPieceAutomaton.from_sentencepiece(
        get_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    )
    counts_df = with_token_counts(read_documents(spark, data_dir), automaton)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence kinds."""
    kinds = [
        recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS
    ]
    scanned_df = personal_data.with_personal_data(read_documents(spark, data_dir))
    top_score = array_max("personal_data.score").alias("top_score")
    return scanned_df.select(
        "doc_id", *_build_span_summary(col("personal_data"), kinds), top_score
    )


def _build_span_summary(
    detected_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(detected_spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(spans.format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(detected_spans).alias("spans"),
    ]
