"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last return the ``documents`` columns plus any extra input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.language import fit_language_model, filter_by_language
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.queries import packed_pieces, read_documents
from tallyhouse.llm.secret_scan import mask_secrets
from tallyhouse.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the labelled languages.

    Texts that are null, empty or contain no letters are dropped. Classification ignores a
    document's own label, so unlabelled documents can pass. If there are no labels to train on,
    the input is returned unchanged.
    """
    model = fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep each one's smallest id.

    Texts with no words never match another document and are always kept.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets without dropping rows, updating ``n_chars`` for modified texts."""
    return mask_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position and token ids.

    A null or empty text produces a piece containing only the end token.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's ``documents`` table. Empty input gives empty output.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    requires recomputing at most part of one stage.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
