"""Tests for byte-level BPE, checked against the tokenizers library, and its lexicon transducer."""

import hashlib
import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.byte_pairs import BytePairTokenizer
from tallyhouse.llm.transducer import Lexicon, compile_lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    collect_by_doc_id,
    read_sample_texts,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t 'stremlvd1.!é😀\x1c",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)
ENTRIES = st.dictionaries(
    st.text("ab\x00", max_size=4).map(str.encode),
    st.lists(st.integers(0, 2), max_size=3),
)


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def rules(path):
    return BytePairTokenizer(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def lexicon_of(tmp_path_factory):
    def build_lexicon(entries: dict) -> Lexicon:
        lexicon_path = tmp_path_factory.mktemp("lexicon") / "words"
        lexicon_path.write_bytes(compile_lexicon(entries))
        return Lexicon(str(lexicon_path))

    return build_lexicon


@settings(deadline=None, max_examples=60)
@given(entries=ENTRIES, others=ENTRIES)
def test_lexicon_is_exact_and_minimal(lexicon_of, entries, others):
    lexicon = lexicon_of(entries)
    words = [*entries, *others]
    indices, ids = lexicon.look_up(pa.array(words, pa.binary()))
    ids_by_index = dict(zip(indices.tolist(), ids.to_pylist()))
    assert ids_by_index == {
        n: entries[word] for n, word in enumerate(words) if word in entries
    }

    minimal_states = set()
    for prefix in {word[:n] for word in entries for n in range(len(word) + 1)}:
        ids_by_suffix = {
            word[len(prefix) :]: ids
            for word, ids in entries.items()
            if word.startswith(prefix)
        }
        num_shared_ids = len(commonprefix(list(ids_by_suffix.values())))
        minimal_states.add(
            frozenset(
                (suffix, tuple(ids[num_shared_ids:]))
                for suffix, ids in ids_by_suffix.items()
            )
        )
    assert lexicon.arc_count == sum(
        len({suffix[:1] for suffix, _ in state}) for state in minimal_states
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer(rules, library, lexicon_of, texts):
    lexicon = lexicon_of(
        {word.encode(): library.encode(word).ids for word in (" the", "'s", "é")}
    )
    ids = bpe.encode_text_slice(rules, lexicon, pa.array(texts))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert rules.spell(ids).to_pylist() == texts


def test_lexicon_hit_skips_bpe_merges(rules, lexicon_of):
    ids = bpe.encode_text_slice(
        rules, lexicon_of({b" the": [7, 7]}), pa.array(["! the!"])
    )
    assert ids.to_pylist() == [[0, 7, 7, 0]]


@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_300)))
def test_decoding_matches_reference_tokenizer(rules, library, ids):
    decoded = rules.spell(pa.array([ids, None, [None]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_round_trip_report_matches_reference_tokenizer(
    spark, library, small_dir, tmp_path
):
    long_words = [
        "a" * 49,
        "ab" * 40_000,
        "".join(random.Random(1).choices("etaoinsé", k=50_000)),
    ]
    texts = [*EDGE_CASE_TEXTS, *long_words, *read_sample_texts(small_dir)]
    report_df = queries.bpe_round_trip(spark, write_documents(tmp_path, table(texts)))
    for text, row in zip(
        texts, collect_by_doc_id(report_df, *report_df.columns[1:]), strict=True
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        values = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert row == (
            len(ids),
            *(hashlib.sha256(v.encode()).hexdigest() for v in values),
        )


def test_lexicon_keeps_most_frequent_words_up_to_size_limit(spark, path):
    docs_df = documents(
        spark, [" often" * 9 + " less" * 5, " often twice twice once", None]
    )
    codec = bpe.fit_codec(docs_df, path, lexicon_words=2)
    lookup_words = pa.array([b" once", b" often", b" twice", b" less"])
    assert Lexicon(SparkFiles.get(codec.lexicon_file)).look_up(lookup_words)[
        0
    ].tolist() == [1, 3]
    decoded_df = codec.decode(codec.encode(docs_df))
    assert decoded_df.columns == docs_df.columns
    assert collect_by_doc_id(decoded_df, "decoded") == [
        text or "" for text in collect_by_doc_id(docs_df, "text")
    ]


def test_codec_fitted_on_empty_input_is_usable(spark, path):
    codec = bpe.fit_codec(documents(spark, []), path)
    assert codec.decode(codec.encode(documents(spark, []))).isEmpty()
    assert collect_by_doc_id(
        codec.encode(documents(spark, ["Hello world"])), "ids"
    ) == [[15496, 995]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
