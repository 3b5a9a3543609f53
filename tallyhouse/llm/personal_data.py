"""Detect and mask personal data (PII) using only column expressions, with no shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum
confirms them, and context words raise or lower their confidence score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    forall,
    format_string,
    least,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    upper,
    when,
)

from tallyhouse.llm import spans
from tallyhouse.llm.columns import let, record, text_or_empty

MIN_SCORE = 0.4

_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2
# Context words suggesting that a number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version|release|build|isbn|serial|order|invoice|tracking|sku|example|dummy"
)
_PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
_EMAIL_CONTEXT_WORDS = "e-?mail|mail|contact|write|from"
_IP_CONTEXT_WORDS = "ip|address|host|client|server|login"
_CARD_CONTEXT_WORDS = "cards?|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"

# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# Match the exact length to avoid consuming a bank code or amount that follows the IBAN.
_KNOWN_IBAN_PATTERN = "|".join(
    rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
# 16-digit Visa, Mastercard and Discover numbers, and 15-digit American Express numbers.
_KNOWN_CARD_PATTERN = (
    r"(?:(?:4[0-9]|5[1-5]|2[2-7]|6[05])[0-9]{2}(?:[\x20-]?[0-9]{4}){3}"
    r"|3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5})"
)
# Digits and Latin, Greek and Cyrillic letters. Scripts written without spaces are excluded because
# an email match would consume the whole sentence.
_ALPHABETS = r"A-Za-z0-9À-ɏͰ-ӿ"
_HEXTET = "[0-9A-Fa-f]{1,4}+"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Every match must contain a digit or an ``@``.

    Args:
        is_valid: Validator for the matched text. Rejected matches are not retried.
        score: Base confidence of a valid match with no context words nearby.
        context_words: Lower-case words, separated by ``|``, that raise the score.
        cue: Prefilter substring present in every match. Texts without it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context_words: str
    cue: str = ""


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 13616 checksum, moving the first four characters last and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    """Require a digit, and 3-7 groups if compressed, to exclude ``::``-scoped names in source code."""
    n_groups = regexp_count(value, lit(_HEXTET))
    return value.rlike("[0-9]") & (~value.contains("::") | n_groups.between(3, 7))


def _is_iban(value: Column) -> Column:
    normalized = replace(value, lit(" "))
    return F.length(normalized).between(15, 34) & passes_mod_97(normalized)


def _is_ssn(value: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


# Possessive quantifiers and start-of-run lookbehinds do not affect the matches. They keep matching
# linear in time and avoid stack overflows on very long runs of letters or digits.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.8,
        _EMAIL_CONTEXT_WORDS,
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.65,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        0.65,
        _PHONE_CONTEXT_WORDS,
        cue="+",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?<!\w)(?=..[0-9]{{2}})(?:(?i:{_KNOWN_IBAN_PATTERN})"
        r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?!\w)",
        _is_iban,
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_ssn,
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])"
        r"[0-9]{2,8}(?:[\x20.-][0-9]{2,4}){0,3}(?![\w-]|[\x20.][0-9])",
        lambda value: F.length(_extract_digits(value)).between(9, 12),
        0.2,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "unicode_email",
        rf"(?<![{_ALPHABETS}._%+-])[{_ALPHABETS}._%+-]++"
        rf"@[{_ALPHABETS}-]++(?:\.[{_ALPHABETS}-]++)++",
        lambda value: octet_length(value) > F.length(value),
        0.8,
        _EMAIL_CONTEXT_WORDS,
        cue="@",
    ),
    Recognizer(
        "ipv6",
        rf"(?<![\w:]){_HEXTET}"
        rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})(?!:{{0,2}}\w)",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
        cue=":",
    ),
    # The high-confidence recognizers consume a whole run of digits, so they miss numbers next to a date.
    Recognizer(
        "embedded_card",
        rf"(?=[2-6])(?<![0-9])"
        rf"(?:{_KNOWN_CARD_PATTERN}(?=[\x20-][0-9])|(?<=[0-9][\x20-]){_KNOWN_CARD_PATTERN}(?![0-9]))",
        _is_card,
        0.3,
        rf"{_CARD_CONTEXT_WORDS}|cv[cv]|[01][0-9]/[0-9]{{2}}",
    ),
    Recognizer(
        "embedded_phone",
        r"\+(?=(?:[\x20().-]{0,3}+[0-9]){16})[0-9](?:[\x20().-]{0,3}+[0-9]){8,14}(?=\x20)",
        lambda value: lit(True),
        0.3,
        _PHONE_CONTEXT_WORDS,
        cue="+",
    ),
)


def find_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return PII spans as ``(kind, start, end, score)``, ordered by recognizer and then by start.

    Matches from ``HIGH_CONFIDENCE_RECOGNIZERS`` meet the default ``min_score`` in any context.
    Social security numbers, local phone numbers and numbers embedded in a longer run of digits
    need a supporting context word to reach it.
    """
    candidate_text = when(text.rlike("[0-9@]"), text).otherwise("")
    scored_spans = let(
        candidate_text,
        lambda value: concat(*(_find_scored_spans(value, r) for r in recognizers)),
    )
    return F.filter(scored_spans, lambda span: span["score"] >= min_score)


def with_personal_data(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace ``personal_data`` with the result of ``find_pii_spans`` on each full text.

    Null or empty text has no spans. Spans of different kinds may overlap. Rows are scanned
    independently, so duplicates get identical results.
    """
    return docs.withColumn(
        "personal_data", find_pii_spans(text_or_empty(text), min_score)
    )


def mask_personal_data(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Null texts stay null.
    """
    pii_spans = find_pii_spans(text_or_empty(text), min_score)
    masked = spans.mask_spans(
        col(text), pii_spans, lambda s: format_string("[%s]", upper(s["kind"]))
    )
    return docs.withColumn(text, masked)


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def score_match(match: Column) -> Column:
        def has_context(words: str) -> Column:
            return (
                match["context"]
                .rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")
                .cast("int")
            )

        delta = _CONTEXT_BOOST * has_context(
            recognizer.context_words
        ) - _CONTEXT_PENALTY * has_context(_NEGATIVE_CONTEXT_WORDS)
        kind = lit(recognizer.kind)
        score = least(recognizer.score + delta, lit(1.0))
        return record(
            kind=kind, start=match["start"], end=match["end"], score=F.round(score, 2)
        )

    candidate_text = when(text.contains(recognizer.cue), text).otherwise("")
    candidates = spans.matches(candidate_text, recognizer.pattern)
    return transform(
        F.filter(candidates, lambda match: recognizer.is_valid(match["value"])),
        score_match,
    )
