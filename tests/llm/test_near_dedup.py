"""Tests for sketches against exact Jaccard similarity, and near-duplicates against brute force."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from tallyhouse.llm import crowds, hyperminhash, near_dedup, queries, queries_sql
from tallyhouse.llm.comparisons import SimilarityConfig
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_dedup import find_near_duplicates
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    collect_by_doc_id,
    generate_text,
    read_sample_texts,
    table,
)


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def connected_component_labels(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def build_sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes, registers = zip(*(hyperminhash.sketch(text.encode(), 1) for text in texts))
    return np.stack(registers), hyperminhash.compute_level_probabilities(
        np.array(sizes)
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_lsh_band_and_have_accurate_estimates(size):
    starts = range(0, 200 * 10_000, 10_000)
    left, left_levels = build_sketches([numbered_words(n, size) for n in starts])
    right, right_levels = build_sketches(
        [numbered_words(n + size // 9, size) for n in starts]
    )
    registers_per_band = SimilarityConfig().registers_per_band
    band_keys = (
        hyperminhash.compute_band_keys(registers, registers_per_band)
        for registers in (left, right)
    )
    assert np.equal(*band_keys).any(axis=1).all()
    estimates, _ = hyperminhash.estimate_jaccard(left, right, left_levels, right_levels)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01) and estimates.std() < 0.03


def test_bias_correction_matches_collision_rate_of_unrelated_texts():
    registers, levels = build_sketches(
        [numbered_words(n * 10_000, 2000) for n in range(150)]
    )
    left_indices, right_indices = np.triu_indices(len(registers), 1)
    collision_rate = (registers[left_indices] == registers[right_indices]).mean()
    self_similarity, _ = hyperminhash.estimate_jaccard(
        registers, registers, levels, levels
    )
    assert 1 - self_similarity.mean() == pytest.approx(collision_rate, rel=0.2)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, n) for n in range(100, 199)), (70, 70)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    component_by_node = dict(
        connected_components(
            spark.createDataFrame(edges * 2, "a long, b long")
        ).collect()
    )
    assert [
        component_by_node.get(node, node) for node in range(300)
    ] == connected_component_labels(300, edges)


def test_groups_match_sql(spark, sample_dir, tmp_path):
    long_text = generate_text(60_000, 1)
    threshold_texts = [
        numbered_words(0, 11),
        numbered_words(0, 13),
        numbered_words(3, 10),
    ]
    variants = [
        "A  b\tC",
        "a b c",
        "É b",
        "é b",
        long_text,
        "x " + long_text,
        long_text[: len(long_text) // 2],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *variants,
        *read_sample_texts(sample_dir),
    ]
    data_dir = write_documents(tmp_path, table(texts))
    groups_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)


def test_splitting_buckets_into_blocks_and_cells_preserves_components(
    spark, monkeypatch
):
    # Successive edits of one text land in the same LSH buckets, but few are similar to a pivot.
    rng = random.Random(2)
    versions = [numbered_words(0, 100).split()]
    for edit in range(240):
        words = list(rng.choice(versions[-12:] if edit % 2 else versions[:1]))
        for position in rng.sample(range(100), rng.choice([1, 3, 3])):
            words[position] = f"edit{edit}"
        versions.append(words)
    rng.shuffle(versions)
    shingles = [{tuple(words[n : n + 5]) for n in range(96)} for words in versions]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    expected = connected_component_labels(len(shingles), edges)
    docs_df = documents(spark, map(" ".join, versions))
    screen_spy = Mock(wraps=near_dedup.screen)
    monkeypatch.setattr(near_dedup, "screen", screen_spy)
    groups_df = find_near_duplicates(docs_df, block_nodes=16, cell_shingles=1000)
    # Even after pruning, at least one bucket has multiple blocks outside its main component.
    assert not screen_spy.call_args.args[0].filter("low_block > 0").isEmpty()
    assert (
        50 < len(set(expected)) < 200
        and collect_by_doc_id(groups_df, "component_id") == expected
    )


def test_bucket_pruning_keeps_only_texts_that_can_reach_threshold(spark):
    # Two texts sharing 80 shingles are similar if they have at most 20 unshared shingles in total.
    unique_word_counts = {1: [5, 15, 16, 40], 2: [11] * 30, 3: [0, 20, 21]}
    rows = [
        (bucket, num_words)
        for bucket, counts in unique_word_counts.items()
        for num_words in counts
    ]
    template = numbered_words(0, 84)
    members_df = spark.createDataFrame(
        [
            (
                bucket,
                n,
                80 + num_words,
                f"{template} {numbered_words(100 * n, num_words)}".encode(),
            )
            for n, (bucket, num_words) in enumerate(rows, 1)
        ],
        "bucket long, node long, n_shingles long, text binary",
    )
    texts_df = members_df.select("node", "text")
    candidates_df = crowds.prune_bucket_members(
        members_df.drop("text"), texts_df.union(texts_df), SimilarityConfig()
    ).drop("node")
    assert sorted(candidates_df.collect()) == [(1, 85), (1, 95), (3, 80), (3, 100)]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(-5, "a b"), (-5, "a b"), (2**62, "a b"), (None, "a b"), (None, "c")]
    groups_df = find_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    *rows_with_id, first_null_id_row, second_null_id_row = collect_by_doc_id(
        groups_df, "component_id", "kept"
    )
    assert rows_with_id == [(-5, True), (-5, True), (-5, False)]
    assert {first_null_id_row, second_null_id_row} == {(-5, False), (None, True)}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
