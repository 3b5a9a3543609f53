"""Language identification with a byte-level recurrent network.

Each text is split into evenly sized windows of at most ``WINDOW_BYTES``. A bidirectional network
predicts language probabilities for every byte, which are averaged over the document. The model is
trained on a bounded sample, and inference is a single pass over the corpus with no shuffle.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays, gru
from tallyhouse.llm.columns import text_or_empty, to_valid_utf8, with_struct_fields
from tallyhouse.llm.files import prepare_workers

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER = r"\p{L}"
# Large enough to amortize NumPy's call overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, probabilities map<string, double>,"
    " byte_shares map<string, double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained network (tens of kilobytes). Both may be absent."""

    languages: tuple[str, ...] = ()
    tagger: gru.ByteTagger | None = None


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    docs_per_language: int = 1000,
    excerpt_chars: int = 1024,
    max_languages: int = 64,
    units: int = 8,
    steps: int = 250,
    seed: int = 1,
) -> LanguageModel:
    """Train a language identification model on labelled documents.

    For each of the ``max_languages`` most frequent labels, at most ``docs_per_language`` distinct
    texts contribute ``excerpt_chars`` characters each. Texts and excerpt offsets are sampled by a
    hash of the text, so neither ids nor the file layout affect the model. Rows without a label or
    without any letter are ignored; if no rows remain, the model is empty.
    Increase ``units`` (per direction) and ``steps`` for many or closely related languages.
    """
    labelled = docs.select(col(lang).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    labelled = labelled.filter(isnotnull("lang"))
    sample = _sample_training_texts(
        labelled, docs_per_language, excerpt_chars, max_languages
    )
    if not sample.num_rows:
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = arrays.flatten_bytes(sample["excerpt"].combine_chunks())
    text_indices, starts, lengths = _split_into_windows(offsets)
    tagger = gru.train(
        _pad_windows(data, starts, lengths), labels[text_indices], units, steps, seed
    )
    return LanguageModel(tuple(languages), tagger)


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of each text, without truncation, adding or replacing these columns:

    - ``lang_pred`` and ``score``: the most likely language and its probability. Ties are broken
      alphabetically.
    - ``probabilities``: the probability of each language.
    - ``byte_shares``: the fraction of bytes assigned to each language, for detecting mixed texts.

    A text that is null or has no letter gets ``und``, score 0 and empty maps, as does every text
    if the model is empty. Rows are scored independently, so duplicates get the same prediction.
    """
    prepare_workers(docs.sparkSession)
    return with_struct_fields(docs, _predict_language(model, text))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    prepare_workers(docs.sparkSession)
    allowed = list(model.languages if languages is None else languages)
    prediction = _predict_language(model, text)
    return docs.filter(
        when(prediction["lang_pred"].isin(allowed), prediction["score"]) >= min_score
    )


def _sample_training_texts(
    labelled: DataFrame, docs_per_language: int, excerpt_chars: int, max_languages: int
) -> pa.Table:
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
    )
    text_hash = pmod(xxhash64("text"), lit(2**52))
    start = pmod(text_hash, greatest(length("text") - excerpt_chars, lit(0)) + 1) + 1
    # Downsample before the shuffle to about twice the target row count per language.
    candidates = (
        labelled.join(broadcast(lang_counts), "lang")
        .filter(
            (text_hash / 2**52 * col("count") < 2 * docs_per_language)
            & col("text").rlike(_LETTER)
        )
        .select(
            "lang", substring("text", start.cast("int"), excerpt_chars).alias("excerpt")
        )
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("excerpt")))
    sample = candidates.withColumn("place", rank).filter(
        col("place") <= docs_per_language
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _predict_language(model: LanguageModel, text: str) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.iter_text_slices(batches):
            yield _predict_batch(model, texts)

    return identify_language(to_valid_utf8(text))


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.array([*model.languages, UNDETERMINED], dtype=object)
    has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
    is_scorable = has_letter & bool(model.languages)
    mean_probs, byte_shares = _pool_byte_predictions(model, texts.filter(is_scorable))
    best_index = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    if is_scorable.any():
        best_index[is_scorable], score[is_scorable] = mean_probs.argmax(
            axis=1
        ), mean_probs.max(axis=1)
    offsets = pa.array(
        arrays.lengths_to_offsets(is_scorable * len(model.languages)), pa.int32()
    )
    keys = pa.array(np.tile(labels[:-1], len(mean_probs)), pa.string())
    maps = [
        pa.MapArray.from_arrays(offsets, keys, values.ravel())
        for values in (mean_probs, byte_shares)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(labels[best_index], pa.string()), pa.array(score), *maps],
        ["lang_pred", "score", "probabilities", "byte_shares"],
    )


def _pool_byte_predictions(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the mean byte probability and the fraction of bytes assigned, by text and language."""
    data, offsets = arrays.flatten_bytes(texts)
    text_indices, starts, lengths = _split_into_windows(offsets)
    totals = np.zeros((2, len(texts), len(model.languages)))
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _pad_windows(data, starts[batch], lengths[batch])
        is_byte = (windows != gru.PADDING)[:, None]
        probabilities = model.tagger.probabilities(windows)
        is_top_label = probabilities == probabilities.max(axis=1, keepdims=True)
        for total, per_byte in zip(totals, (probabilities, is_top_label)):
            np.add.at(
                total,
                text_indices[batch],
                (per_byte * is_byte).sum(axis=0, dtype=np.float32).T,
            )
    # Round because the last float32 digits depend on a window's position in the batch.
    return (totals / np.diff(offsets)[:, None]).round(4)


def _split_into_windows(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into non-overlapping windows; return their text indices, starts and lengths."""
    sizes = np.diff(offsets)
    window_counts = -(-sizes // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(sizes)), window_counts)
    window_indices = arrays.concat_ranges(np.zeros_like(window_counts), window_counts)
    start, end = (
        edge * sizes[text_indices] // window_counts[text_indices]
        for edge in (window_indices, window_indices + 1)
    )
    return text_indices, offsets[text_indices] + start, end - start


def _pad_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW_BYTES)[:, None]
    values = data.take(starts + positions, mode="clip").astype(np.int16)
    return np.where(positions < lengths, values, gru.PADDING)
