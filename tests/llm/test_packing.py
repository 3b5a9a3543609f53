"""Tests that packing includes every token once, within token, segment and loss-token limits."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import examples, packing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    generate_text,
    read_sample_texts,
    table,
)
from tests.plans import get_final_plan

EXAMPLES_SCHEMA = "example_id long, ids binary, loss_mask binary"
EDGE_CASE_FRAGMENTS = [
    *" \n \x1c'sA1.,!;~é́İΣ😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(library):
    return examples.WordEncoder(library.to_str())


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    expected = [
        as_bytes(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenizer_path = queries.get_tokenizer_path(queries.BYTE_TOKENIZER)
        packing.pack_documents(documents(spark, []), tokenizer_path, 1)


def test_segments_cover_every_document_and_fill_sequences(
    spark, library, small_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 1),
        "a " * 2047,
        "a " * 2048,
        *read_sample_texts(small_dir),
    ]
    report_df = queries.packed_documents(spark, write_documents(tmp_path, table(texts)))
    ids_by_doc = [
        [*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    segments = report_df.collect()
    doc_offsets = [0] * len(texts)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(token_ids),
        )
        doc_offsets[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[segment.start : doc_offsets[segment.doc_id]])
        )
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_offsets == list(map(len, ids_by_doc))
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) <= sum(doc_offsets) / 2048 + 2
    )
    assert "Exchange" not in get_final_plan(report_df)


def test_complementary_examples_share_a_sequence(spark):
    masks = [b"\1" * 4, b"\1" * 4, b"\0" * 4, b"\0" * 4]
    rows = [(n, as_bytes([n] * 4), mask) for n, mask in enumerate(masks)]
    limits = packing.SequenceLimits(tokens=8, segments=2, loss_tokens=4)
    sequences = packing.pack(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(1), limits
    ).collect()
    assert [[segment.example_id for segment in row.segments] for row in sequences] == [
        [0, 2],
        [1, 3],
    ]


def test_all_limits_hold_across_pools_and_partitions(spark):
    rng, rows = random.Random(1), []
    for example_id in range(300):
        length, density = rng.choice([1, 2, 9, 30, 150]), rng.random()
        mask = bytes(rng.random() < density for _ in range(length))
        rows.append((example_id, as_bytes(rng.choices(range(1, 99), k=length)), mask))
    examples_df = spark.createDataFrame(
        [*rows, (300, None, None), (301, b"", b"")], EXAMPLES_SCHEMA
    )
    limits = packing.SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    sequences = packing.pack(
        examples_df.repartition(3), limits, pad_id=99, pool_pieces=32
    ).collect()
    segments_by_example = defaultdict(list)
    for row in sequences:
        assert (
            len(row.segments) <= 4
            and sum(row.loss_mask) <= 24
            and len(row.loss_mask) == 64
        )
        assert row.ids[4 * row.n_tokens :] == as_bytes([99] * (64 - row.n_tokens))
        for segment in row.segments:
            start = segment.offset
            end = segment.offset + segment.length
            content = row.ids[4 * start : 4 * end], row.loss_mask[start:end]
            segments_by_example[segment.example_id].append((segment.start, *content))
    reconstructed = [
        (n, *map(b"".join, list(zip(*sorted(segments_by_example[n])))[1:]))
        for n in sorted(segments_by_example)
    ]
    assert reconstructed == rows and len({row.sequence_id for row in sequences}) == len(
        sequences
    )


def test_packs_duplicate_examples_and_null_ids(spark, path):
    docs_df = documents(spark, ["a", "a"]).selectExpr(
        "* EXCEPT (doc_id)", "bigint(NULL) AS doc_id"
    )
    segments_df = packing.explode_segments(packing.pack_documents(docs_df, path, 1))
    assert [(row.example_id, row.length) for row in segments_df.collect()] == [
        (None, 2)
    ] * 2
    assert packing.pack_documents(documents(spark, []), path, 1).isEmpty()


def test_only_assistant_turns_contribute_to_loss(spark, library, path):
    # These chat turns are synthetic test data.
    turns = [(7, 2, None, None), (7, 1, "assistant", "yes"), (7, None, "user", "ok?")]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    (example,) = examples.build_conversation_examples(turns_df, path, 1).collect()
    user_tokens, assistant_tokens = (
        [*library.encode(text).ids, 1] for text in ("user: ok?", "assistant: yes")
    )
    assert example.ids == as_bytes([*user_tokens, *assistant_tokens, 1])
    assert (
        example.loss_mask
        == b"\0" * len(user_tokens) + b"\1" * len(assistant_tokens) + b"\0"
    )


def test_skewed_turn_is_split_across_examples_without_data_loss(spark, library, path):
    # These chat turns are synthetic test data.
    turns = [*[(None, None, "user", "hi")] * 2000, *[(8, 1, "user", "hi")] * 100]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    example_rows = examples.build_conversation_examples(
        turns_df, path, 1, max_rows=100
    ).collect()
    tokens_per_turn = len(library.encode("user: hi").ids) + 1
    turn_counts = {
        tuple(row.example_id): len(row.loss_mask) / tokens_per_turn
        for row in example_rows
    }
    assert turn_counts.pop((8, 0, 0)) == 100
    assert (
        len(turn_counts) == 20
        and sum(turn_counts.values()) == 2000
        and max(turn_counts.values()) < 150
    )


def test_all_sample_conversations_are_packed_within_limits(spark, small_dir):
    segments_pdf = queries.packed_conversations(spark, small_dir).toPandas()
    turns_pdf = spark.read.parquet(f"{small_dir}/conversations.parquet").toPandas()
    sequences = segments_pdf.groupby("sequence_id")
    assert (
        set(segments_pdf["conv_id"]) == set(turns_pdf["conv_id"])
        and sequences.size().max() <= 16
    )
    assert (
        sequences["length"].sum().max() <= 2048
        and sequences["loss_tokens"].sum().max() <= 1536
    )
