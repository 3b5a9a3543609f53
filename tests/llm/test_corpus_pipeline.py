"""Tests for each corpus pipeline stage, including edge-case and empty inputs."""

import pytest

import corpus_pipeline
from tallyhouse.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    collect_by_doc_id,
    generate_text,
    table,
)


def test_each_stage_filters_or_transforms_documents(spark, tmp_path):
    clean_texts = [generate_text(200, seed) for seed in range(5)]
    # The token is a dummy credential.
    texts = [
        *clean_texts,
        "12 34",
        clean_texts[1],
        clean_texts[2] + " more",
        generate_text(60, 9) + " token=a1b2c3d4",
    ]
    docs_df = spark.createDataFrame(table(texts))
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        ids_by_stage.append(collect_by_doc_id(docs_df, "doc_id"))
    assert ids_by_stage == [
        [0, 1, 2, 3, 4, 6, 7, 8],
        [0, 2, 3, 4, 6, 7, 8],
        *[[0, 2, 3, 4, 6, 8]] * 2,
    ]
    text, n_chars = collect_by_doc_id(docs_df, "text", "n_chars")[-1]
    assert text.endswith(" token=[SECRET]") and n_chars == len(text)
    segments_df = corpus_pipeline.run(spark, write_documents(tmp_path, table(texts)))
    assert sorted(set(collect_by_doc_id(segments_df, "doc_id"))) == ids_by_stage[-1]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [3, 3, 5, 6, 7, 8, 9]),
        ("exact_dedup", [1, 2, 3, 4, 5, 6, 8, 9]),
        ("near_dedup", [0, 1, 2, 3, 3, 4, 5, 6, 7, 9, None]),
        ("secret_scan", [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, None]),
        ("packing", [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, None]),
    ],
)
def test_stage_handles_nulls_duplicates_long_texts_and_extra_columns(
    spark, tmp_path, name, ids
):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(50_000, 1)])
    all_null_df = spark.createDataFrame([[None] * len(docs_df.columns)], docs_df.schema)
    docs_df = materialize(
        docs_df.union(docs_df.filter("doc_id = 3")).union(all_null_df), "odd"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert collect_by_doc_id(result_df, "doc_id") == ids


def test_empty_input_returns_no_segments(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, table([]))).isEmpty()


def test_language_filter_keeps_unlabelled_corpus(spark, tmp_path):
    docs_df = documents(spark, ["some text", None], [None, None])
    assert (
        corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path)).count() == 2
    )
