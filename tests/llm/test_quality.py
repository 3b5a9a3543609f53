"""Test quality counts against a Python reference, and filtering on prose and synthetic noise."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
)
from tests.plans import get_final_plan

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é😀", "<#", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(100_000, 1),
        "again and\n" * 50_000,
    ]
    quality_df = quality.with_quality(documents(spark, texts), [])
    assert collect_by_doc_id(quality_df, *COUNT_COLUMNS) == [
        reference_counts(text or "") for text in texts
    ]
    assert "Python" not in get_final_plan(quality_df.select("kept"))


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (quality.jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    assert spark.range(1).select(*distances).first() == pytest.approx(
        (1, 0, 0.557923), abs=1e-6
    )


def test_fitted_profiles_match_known_values(spark):
    texts = ["aa b aa | | |", "Xy 1.", None, " ", "unlabelled"]
    docs = documents(spark, texts, ["one", "two", "three", "three", None])
    first_profile, second_profile = quality.fit_profiles(docs, common_words=1)
    assert (first_profile.lang, first_profile.words) == ("one", {"aa": 2 / 6})
    assert first_profile.chars == pytest.approx(
        [5 / 13, 5 / 13, 0, 0, 0, 3 / 13], abs=1e-3
    )
    assert second_profile.chars == pytest.approx([0.2, 0.2, 0.2, 0.2, 0.2, 0])


def test_rejects_low_quality_text_and_keeps_prose_in_known_languages(spark):
    langs = ["north", "south"] * 10
    corpus = documents(
        spark, [generate_text(300, n, lang) for n, lang in enumerate(langs)], langs
    )
    profiles = quality.fit_profiles(corpus, common_words=4)
    rare_words = [word for word in generate_text(400, 51).split() if len(word) > 5]
    cases = {
        generate_text(300, 50, "south"): True,
        generate_text(300, 52).upper(): False,
        generate_text(300, 53).replace(" ", " ### "): False,
        " ".join(rare_words): False,
        " ".join(rare_words[:100]): True,
        generate_text(49, 54): False,
    }
    docs = documents(spark, cases)
    assert collect_by_doc_id(quality.with_quality(docs, profiles), "kept") == list(
        cases.values()
    )
    assert collect_by_doc_id(
        quality.keep_quality(docs, profiles), "doc_id", "kept"
    ) == [
        (0, "extra"),
        (4, "extra"),
    ]


def test_empty_input_returns_no_profiles_or_rows(spark):
    docs = documents(spark, [])
    assert quality.fit_profiles(docs) == [] and quality.with_quality(docs, []).isEmpty()


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts = (
        queries.quality_verdicts(spark, sample_dir).join(labels, "doc_id").toPandas()
    )
    pass_rate = verdicts[~verdicts["base_failed"]].groupby("quality")["kept"].mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1
