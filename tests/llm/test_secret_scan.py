"""Test secret spans against Python regular expressions, and guess costs against exhaustive search.

All keys and passwords in this module are fake.
"""

import hashlib
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import guess_cost, queries
from tallyhouse.llm.secret_scan import mask_secrets, with_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    collect_by_doc_id,
    read_sample_texts,
    table,
)

RANKS = guess_cost.build_word_ranks(["password", "dragon", "pass", "word"])
PASSWORD_FRAGMENTS = [*"aQ1!İ", "pass", "word", "1999", "0102", "qwe", "rt"]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def test_fixed_format_secrets_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [*"=:'\" \né😀", "Token", "toKen", "API_key", "secret"]
    fragments += ["AKIA", "ABCD1234", "c0ffee42" * 2]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "f" * 500_000,
        "é token=abcdef " * 20_000,
        *read_sample_texts(sample_dir),
    ]
    report = queries.secret_findings(spark, write_documents(tmp_path, table(texts)))
    for text, row in zip(
        texts, collect_by_doc_id(report, *report.columns[1:6]), strict=True
    ):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_RULES
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        serialized_spans = ",".join(span[2] for span in spans)
        assert row[:4] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row[4]))
            == serialized_spans
        )


@pytest.mark.parametrize(
    ("password", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("x7#x7#x7#", ["repeat"]),
        ("asdfghjDRAGON2019", ["walk", "word", "date"]),
        ("q8Zm!xpassword", ["brute", "word"]),
        ("", []),
    ],
)
def test_min_cost_segmentation_finds_expected_patterns(password, patterns):
    assert [
        segment.pattern
        for segment in guess_cost.find_min_cost_segments(password, RANKS)
    ] == patterns


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=7))
def test_segmentation_cost_is_minimal(fragments):
    password = "".join(fragments)
    candidates = list(guess_cost.find_patterns(password, RANKS))

    @cache
    def min_cost_from(start: int) -> float:
        ends = range(start + 1, len(password) + 1)
        steps = [
            (end, sum(map(guess_cost.char_cost, password[start:end]))) for end in ends
        ]
        steps += [
            (segment.end, segment.cost)
            for segment in candidates
            if segment.start == start
        ]
        boundary_cost = guess_cost.SEGMENT_BOUNDARY_COST if start else 0
        return min(
            (boundary_cost + cost + min_cost_from(end) for end, cost in steps),
            default=0,
        )

    segments = guess_cost.find_min_cost_segments(password, RANKS)
    assert (
        "".join(password[segment.start : segment.end] for segment in segments)
        == password
    )
    assert sum(segment.cost for segment in segments) == pytest.approx(min_cost_from(0))


def test_classifies_values_in_credential_contexts_by_strength(spark):
    cases = {
        "😀 My password is Dragon1987.": [("weak_password", "Dragon1987", "word+date")],
        'pwd => "k9 #Lm2$vQx!"': [("credential", "k9 #Lm2$vQx!", "brute")],
        "token: x!9Qm#2z, secret: abc1": [("credential", "x!9Qm#2z", "brute")],
        "db://me:qwertyui@host": [("weak_password", "qwertyui", "walk")],
        "run --password " + "xy" * 20_000: [("weak_password", "xy" * 20_000, "repeat")],
        "A password is required. pwd=${PWD_FILE} pwd: ****": [],
    }
    for text, spans in zip(
        cases, collect_by_doc_id(with_secrets(documents(spark, cases)), "secrets")
    ):
        assert [
            (s.kind, text[s.value_start : s.end], s.patterns) for s in spans
        ] == cases[text]


def test_masking_replaces_only_secrets(spark):
    cases = {
        f'é token = "{"0f" * 20}" and AKIA{"Z" * 16}': 'é token = "[SECRET]" and [SECRET]',
        "password=abcdef!x y": "password=[SECRET] y",
        "😀 secret: abc123\n" * 5000: "😀 secret: [SECRET]\n" * 5000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, cases)
    masked_df = mask_secrets(docs, length="n_chars")
    expected = [(text, len(text) if text else None) for text in cases.values()]
    assert (
        masked_df.dtypes == docs.dtypes
        and collect_by_doc_id(masked_df, "text", "n_chars") == expected
    )
    assert not any(
        collect_by_doc_id(with_secrets(documents(spark, cases.values())), "secrets")
    )


def test_masks_secrets_in_config_headers_and_markup(spark):
    key = "k3j2h4G5f6d7/s8a9q0W1e2r3"
    secrets = {
        "aws_secret_access_key = {}": key,
        "SECRET_KEY='{}'": key,
        "X-Api-Key: {}": key,
        'curl -H "Authorization: Bearer {}" host': key,
        "DB_PASS\t= {}": "hunter2!x",
        "<password>{}</password>": "hunter2",
        'password="{}" next': r"ab\"cd efgh",
        "redis://:{}@host": "hunter2",
    }
    cases = {
        template.format(secret): template.format("[SECRET]")
        for template, secret in secrets.items()
    }
    negative_cases = [
        "Authorization: Bearer $TOKEN, the bearer responsibilities",
        "a mountain pass: closed; primary_key = customer_number",
        "<p>Type <password> and press enter</p>",
        "password>" * 50_000,
    ]
    cases |= {text: text for text in negative_cases}
    assert collect_by_doc_id(mask_secrets(documents(spark, cases)), "text") == list(
        cases.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert mask_secrets(documents(spark, [])).isEmpty()
