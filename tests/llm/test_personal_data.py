"""Test PII detection against Python regular expressions. All addresses and numbers are fake."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import mask_personal_data, with_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    collect_by_doc_id,
    read_sample_texts,
    table,
)
from tests.plans import get_final_plan


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_unicode_emails(text: str) -> list[str]:
    pattern = r"(?<![A-Za-z0-9À-ÿ._%+-])" + PII_RULES["email"][0].replace(
        "0-9", "0-9À-ÿ"
    )
    matches = (match for match in re.finditer(pattern, text) if not match[0].isascii())
    return [f"unicode_email:{match.start()}:{match.end()}" for match in matches]


def test_high_confidence_pii_types_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    fragments = [*"..@ -+(_é😀٣", "a@b.c", "1.2", "0255", "256", "9" * 12]
    fragments += ["4111 1111 1111 1111", " order "]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.com_x@c.org",
        "0" * 20 + "1.2.3.4",
        *read_sample_texts(sample_dir),
    ]
    report = queries.personal_data_findings(
        spark, write_documents(tmp_path, table(texts))
    )
    for text, row in zip(
        texts, collect_by_doc_id(report, *report.columns[1:7]), strict=True
    ):
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in PII_RULES.items()
        ]
        serialized_spans = ",".join(sum(spans_by_kind, []))
        all_spans = ",".join(sum(spans_by_kind, []) + find_unicode_emails(text or ""))
        assert row == (
            *map(len, spans_by_kind),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            all_spans,
        )
    assert "Python" not in get_final_plan(report) and "Exchange" not in get_final_plan(
        report
    )


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "+" + "1 " * 250_000,
        "x@" + "a." * 250_000,
    ]
    scanned_df = with_personal_data(documents(spark, [*texts, "é 10.0.0.1;" * 20_000]))
    findings = collect_by_doc_id(scanned_df, "personal_data")
    assert (
        list(map(len, findings)) == [0, 0, 0, 1, 20_000]
        and findings[-1][-1].end == 219_999
    )


def test_checksums_validate_matches_and_context_adjusts_score(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0.65)],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "Visa: 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 0.4)],
        "GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "IBAN GB83WEST12345698765432": [],
        "123-45-6789": [],
        "123-45-6789 is the SSN": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "SSN" + " " * 60 + "123-45-6789": [],
        "Call (202) 555-0142.": [("local_phone", 0.55)],
    }
    findings = collect_by_doc_id(
        with_personal_data(documents(spark, cases)), "personal_data"
    )
    assert [[(span.kind, span.score) for span in spans] for spans in findings] == list(
        cases.values()
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {"😀 u@10.0.0.1, +1 202 555 0142!": "😀 [EMAIL], [PHONE]!"}
    cases |= {text: text for text in EDGE_CASE_TEXTS}
    docs = documents(spark, cases)
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns and collect_by_doc_id(
        masked_df, "text"
    ) == list(cases.values())


def test_masks_pii_with_adjacent_digits_and_alternate_formats(spark):
    cases = {
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB": "IBAN [IBAN] BIC GEBABEBB",
        "ES91 2100 0418 4502 0005 1332 100 EUR": "[IBAN] 100 EUR",
        "gb82 west 1234 5698 7654 32 or cash": "[IBAN] or cash",
        "4111 1111 1111 1111 12/27": "[EMBEDDED_CARD] 12/27",
        "cards 4111111111111111 5500000000000004": "cards [EMBEDDED_CARD] [EMBEDDED_CARD]",
        "Amex no. 2 3782 822463 10005": "Amex no. 2 [EMBEDDED_CARD]",
        "call +1 202 555 0142 2024-01-02": "call [EMBEDDED_PHONE] 2024-01-02",
        "to jörg@bücher.example.": "to [UNICODE_EMAIL].",
        "请写信给li@mail.example谢谢": "请写信给[EMAIL]谢谢",
        "2001:db8::8a2e:370:7334: refused": "[IPV6]: refused",
        "[2001:db8:0:0:0:0:2:1]:80": "[[IPV6]]:80",
    }
    negative_cases = [
        "7001 4111 1111 1111 1111 7002",
        "card 4111 1111 1111 1112 12/28",
        "at 12:30:45 Face::add and a::b::c1 on 00:1a:2b:3c:4d:5e",
        "1:" * 200_000,
        "é" * 500_000 + "@",
    ]
    cases |= {text: text for text in negative_cases}
    assert collect_by_doc_id(
        mask_personal_data(documents(spark, cases)), "text"
    ) == list(cases.values())


def test_empty_input_returns_no_rows(spark):
    assert with_personal_data(documents(spark, [])).isEmpty()
