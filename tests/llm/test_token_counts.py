"""Test the token-counting automaton against the WordPiece model from the tokenizers library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import UNKNOWN, WordPieceAutomaton, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    collect_by_doc_id,
    read_sample_texts,
    table,
)

PIECES = st.sets(st.text("abéè", min_size=1, max_size=4), max_size=25)


def reference_token_count(model: WordPiece, word: str) -> int:
    pieces = [token.value for token in model.tokenize(word)]
    return UNKNOWN if pieces == ["[UNK]"] else len(pieces)


def word_piece_model(pieces: list[str]) -> WordPiece:
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)


@settings(deadline=None, max_examples=300)
@given(
    first=PIECES,
    later=PIECES,
    words=st.lists(st.text("abéè", max_size=12), max_size=20),
)
def test_counts_use_longest_match_first_for_any_vocabulary(first, later, words):
    pieces = [*first, "a", *(f"##{piece}" for piece in [*later, "a", "b"])]
    automaton = WordPieceAutomaton(pieces)
    model = word_piece_model(pieces)
    for word in words:
        assert automaton.count(word.encode()) == reference_token_count(model, word)


def test_token_counts_match_known_values(spark):
    automaton = WordPieceAutomaton(["un", "undo", "##do", "##able", "##a"])
    cases = {
        " undoable\tunable ": (2, 4, 0),
        "undoab able": (2, 2, 2),
        "un" + "a" * 300_000: (1, 300_001, 0),
        "undo " * 500_000: (500_000, 500_000, 0),
        "": (0, 0, 0),
        None: (0, 0, 0),
    }
    counts_df = with_token_counts(documents(spark, cases), automaton)
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens", "n_unknown") == list(
        cases.values()
    )
    assert with_token_counts(documents(spark, []), automaton).isEmpty()


def test_report_matches_tokenizers_library(spark, small_dir, tmp_path):
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_TOKENIZER)
    )
    pieces = [processor.id_to_piece(n) for n in range(3 + 256, len(processor))]
    word_pieces = [piece[1:] if piece[0] == "▁" else f"##{piece}" for piece in pieces]
    model = word_piece_model(
        [*word_pieces, *(piece for piece in pieces if len(piece) == 1)]
    )
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts(small_dir)]
    report = queries.word_piece_counts(spark, write_documents(tmp_path, table(texts)))
    assert collect_by_doc_id(report, "n_tokens") == [
        sum(
            len(model.tokenize(word.decode())) for word in (text or "").encode().split()
        )
        for text in texts
    ]
