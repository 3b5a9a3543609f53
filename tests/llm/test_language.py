"""Tests for the language identification GRU: numerical correctness and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tallyhouse.llm import gru, language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)

LANGS = ["north", "south", "east"] * 20


@pytest.fixture(scope="module")
def training(spark):
    texts = [generate_text(80, seed, lang) for seed, lang in enumerate(LANGS)]
    return documents(
        spark, [*texts, None, "123", "unlabelled"], [*LANGS, "west", "west", None]
    )


@pytest.fixture(scope="module")
def model(training):
    return language.fit_language_model(training, steps=60)


@pytest.fixture
def tagger():
    weights = gru.ByteTagger.untrained(3, 4, np.random.default_rng(0))
    return gru.ByteTagger(*(param.astype(np.float64) for param in weights))


def test_backpropagation_matches_finite_differences(tagger):
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 5, (7, 6))
    labels = np.array([0, 1, 2, 2, 1, 0])
    windows[4:, :2] = gru.PADDING

    def compute_loss(weights) -> float:
        true_label_probs = weights.probabilities(windows)[:, labels, np.arange(6)]
        return -np.log(true_label_probs[windows != gru.PADDING]).mean()

    for index, gradient in enumerate(tagger.gradient(windows, labels)):
        delta = rng.normal(0, 1e-6, gradient.shape)
        name = tagger._fields[index]
        plus, minus = (
            tagger._replace(**{name: tagger[index] + step}) for step in (delta, -delta)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_tagger_is_bidirectional_and_ignores_padding(tagger):
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    unpadded_probs = tagger.probabilities(windows)
    assert not np.allclose(unpadded_probs[1, :, 0], unpadded_probs[1, :, 1])
    assert not np.allclose(unpadded_probs[1, :, 0], unpadded_probs[1, :, 2])
    padded_windows = np.vstack((windows, np.full((5, 3), gru.PADDING)))
    np.testing.assert_allclose(tagger.probabilities(padded_windows)[:3], unpadded_probs)


def test_classifies_unseen_texts_regardless_of_input_label(spark, model):
    texts = [generate_text(15, 100 + seed, lang) for seed, lang in enumerate(LANGS)]
    predictions_df = language.with_language(
        documents(spark, texts, ["wrong"] * len(texts)), model
    )
    assert model.languages == ("east", "north", "south")
    assert collect_by_doc_id(predictions_df, "lang_pred") == LANGS


def test_long_text_is_scored_without_truncation(spark, model):
    north_text = generate_text(10_000, 1, "north")
    south_text = generate_text(40_000, 2, "south")
    (row,) = language.with_language(
        documents(spark, [north_text + south_text]), model
    ).collect()
    expected_share = len(south_text.encode()) / len((north_text + south_text).encode())
    assert row.lang_pred == "south" and row.score == row.probabilities["south"]
    assert row.byte_shares["south"] == pytest.approx(expected_share, abs=0.01)
    assert sum(row.probabilities.values()) == pytest.approx(1, abs=1e-3)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = language.with_language(documents(spark, EDGE_CASE_TEXTS), model)
    predictions = collect_by_doc_id(predictions_df, "lang_pred", "score")
    assert [
        n for n, prediction in enumerate(predictions) if prediction == ("und", 0)
    ] == [0, 1, 2, 4]
    assert (
        all(0 <= score <= 1 for _, score in predictions)
        and predictions[-1] == predictions[-2]
    )


def test_filter_drops_other_languages_and_mixed_texts(spark, model):
    mixed_text = " ".join(generate_text(40, 3, lang) for lang in model.languages)
    docs_df = documents(
        spark, [generate_text(30, 1), generate_text(30, 2, "south"), mixed_text, None]
    )
    assert collect_by_doc_id(language.filter_by_language(docs_df, model), "doc_id") == [
        0,
        1,
    ]
    south_df = language.filter_by_language(docs_df, model, ["south"])
    assert south_df.columns == docs_df.columns and collect_by_doc_id(
        south_df, "score"
    ) == ["extra"]


def test_model_is_independent_of_partitioning_and_doc_ids(training):
    repartitioned_df = training.repartition(5).drop("doc_id")
    fit_kwargs = {"steps": 3, "docs_per_language": 5}
    models = (
        language.fit_language_model(df, **fit_kwargs)
        for df in (training, repartitioned_df)
    )
    assert all(map(np.array_equal, *(model.tagger for model in models)))


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = language.fit_language_model(documents(spark, []))
    assert (
        language.with_language(documents(spark, ["abc"]), empty_model).first().lang_pred
        == "und"
    )
    assert language.with_language(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir)
    rows = predictions_df.join(
        queries.read_documents(spark, sample_dir), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98
