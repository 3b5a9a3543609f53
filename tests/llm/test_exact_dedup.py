"""Tests for exact deduplication: parity with SQL, and both heavy-hitter and regular digests."""

import pytest
from pyspark.sql.functions import col, floor, when

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    heavy_hitters,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    collect_by_doc_id,
    read_sample_texts,
    table,
)
from tests.plans import get_final_plan


def test_groups_match_sql(spark, sample_dir, tmp_path):
    long_text = "x" * 2_000_000
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        long_text,
        long_text + ".",
        long_text,
        "One",
        *read_sample_texts(sample_dir),
    ]
    data_dir = write_documents(tmp_path, table(texts))
    groups_df = queries.exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, queries_sql.EXACT_DUPLICATE_GROUPS, data_dir)
    assert "Python" not in get_final_plan(groups_df)


def test_heavy_hitters_returns_exact_counts_with_few_counters(spark):
    hot_digest = when(col("id") % 3 == 0, "hot").when(col("id") % 4 == 1, "warm")
    rare_digest = floor(col("id") / 2).cast("string")
    digests_df = spark.range(0, 12_000, numPartitions=7).withColumn(
        "digest", hot_digest.otherwise(rare_digest)
    )
    actual = {tuple(row) for row in heavy_hitters(digests_df, counters=48).collect()}
    assert {("hot", 11_997, 4000), ("warm", 11_993, 2000)} <= actual and len(
        actual
    ) <= 48


@pytest.mark.parametrize("counters", [24, 2048])
def test_result_is_independent_of_heavy_hitter_count(spark, counters):
    texts = ["hot" if n % 3 == 0 else f"text {n // 4}" for n in range(600)]
    keep_id_by_text = {text: n for n, text in enumerate(texts)}
    docs_df = documents(spark, texts)
    groups = collect_by_doc_id(
        find_exact_duplicates(docs_df, counters=counters), "keep_id", "group_size"
    )
    assert groups == [(keep_id_by_text[text], texts.count(text)) for text in texts]
    deduped_df = drop_exact_duplicates(docs_df, counters=counters)
    assert deduped_df.columns == docs_df.columns
    assert collect_by_doc_id(deduped_df, "doc_id") == sorted(keep_id_by_text.values())


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    actual = sorted(
        collect_by_doc_id(find_exact_duplicates(docs_df), "group_size", "kept")
    )
    assert actual == [(1, True), (3, False), (3, True), (3, True)]
    assert collect_by_doc_id(drop_exact_duplicates(docs_df), "doc_id", "text") == [
        (1, "a"),
        (None, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).isEmpty()
        and drop_exact_duplicates(docs_df).isEmpty()
    )
