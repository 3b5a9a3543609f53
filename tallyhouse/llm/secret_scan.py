"""Detect and mask keys, tokens and passwords in text, in a single pass with no shuffle.

Regular expressions in the JVM find fixed-format secrets and values in a credential context. Only
the latter are sent to Python, where an estimated guess count distinguishes weak passwords from
strong ones, and real keys from placeholders.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    arrow_udf,
    col,
    concat,
    exists,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm import spans
from tallyhouse.llm.columns import let, record, temp_column_name, text_or_empty
from tallyhouse.llm.files import prepare_workers
from tallyhouse.llm.guess_cost import find_min_cost_segments, build_word_ranks

MASK = "[SECRET]"
STRONG_LOG10_GUESSES = 10

# Maps each kind to (pattern, minimum secret length). Each pattern ends with the secret as group 1.
_SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_FORMAT_KINDS = tuple(_SECRET_FORMATS)

# Field names for user-chosen passwords and machine-generated keys.
_PASSWORD_NAMES = "pass(?:word|wort|wd|phrase|code)|_pass|pwd|mot de passe|contraseña"
_KEY_NAMES = (
    "secret|token|(?:access|account|api|auth|encryption|private|secret|signing)[_-]?key"
)
_AUTHORIZATION_PATTERN = (
    r"""authorization["']?\h*+[:=]\h*+["']?(?:basic|bearer|token)\x20"""
)
# Matches a value in an assignment or XML element with one of these names, in an HTTP header,
# after a command-line option or in the password part of a URL.
_CREDENTIAL_PATTERN = (
    rf"(?i:(?:{_PASSWORD_NAMES}|{_KEY_NAMES})"
    r"""(?:["']?\h*+(?:=>|:=|[:=])\h*+|>(?=[^\s<>]++</))"""
    rf"|(?:{_PASSWORD_NAMES})\x20(?:is|was|ist|est|es):?\x20|--password\x20|{_AUTHORIZATION_PATTERN})"
    r"""["']?((?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')"""
    r"""|(?<=>)[^\s<>]++(?=</)|[^\s"']*[^\s"'.,;)])"""
    r"|://[^\s/:@]*+:([^\s/@]++)(?=@)"
)
# Every credential or assignment match contains one of these, which are much cheaper to search for.
_PREFILTER_KEYWORDS = [
    "pass",
    "pwd",
    "contrase",
    "secret",
    "token",
    "key",
    "authorization",
    "://",
]
_MIN_PASSWORD_LENGTH = 4
# Matches a variable reference, a template placeholder or an already masked value.
_PLACEHOLDER_PATTERN = r"^(?:\$[A-Z_]+|\$?\{.*\}|<.*>|\[.*\]|%.*%|\*+|[xX]+)$"

# Well-known passwords and their stems, roughly from the most to the least used.
COMMON_PASSWORDS = tuple("""
    password admin welcome letmein iloveyou monkey dragon login master sunshine princess football
    baseball shadow superman hello freedom secret root test guest changeme summer winter spring
    autumn love pass user abc flower hunter soccer batman computer internet cookie orange
    """.split())
# Words that follow "password is" or "password:" in ordinary prose and in code.
_PASSWORD_STOPWORDS = tuple("""
    the not required optional incorrect invalid wrong correct too now null none true false string
    empty missing expired changed reset stored used set sent weak strong hidden your
    """.split())


def with_secrets(
    docs: DataFrame, text: str = "text", dictionary: Sequence[str] = COMMON_PASSWORDS
) -> DataFrame:
    """Add or replace ``secrets`` with the spans found in each full text, sorted by start and kind.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. The secret value
    begins at ``value_start``, after any field name. Spans of different kinds may overlap:

    - ``assign``, ``access`` and ``hex``: an assignment to a sensitive field name, a cloud access
      key and a long hexadecimal string.
    - ``credential``: a value in a credential context scoring at least ``STRONG_LOG10_GUESSES``,
      and ``weak_password``: a password below that threshold. Keys below it are treated as
      placeholders. Both kinds include ``log10_guesses`` and the ``patterns`` of the minimum-cost
      segmentation, such as ``word+date``. ``dictionary`` is the attacker's wordlist, ordered
      from most to least likely.

    Null or empty text has no spans. Rows are scanned independently, so duplicates get identical
    results.
    """
    return _scan_secrets(docs, text, dictionary, "secrets")


def mask_secrets(
    docs: DataFrame,
    text: str = "text",
    dictionary: Sequence[str] = COMMON_PASSWORDS,
    length: str | None = None,
) -> DataFrame:
    """Replace each secret with ``MASK``, preserving all rows and columns. Null texts stay null.

    ``length`` optionally names a character-count column to recompute for masked rows.
    """
    secrets_col = temp_column_name()
    masked = spans.mask_spans(
        col(text), col(secrets_col), lambda _: lit(MASK), "value_start"
    )
    masked_df = _scan_secrets(docs, text, dictionary, secrets_col).withColumn(
        text, masked
    )
    if length:
        n_chars = F.length(text).cast(docs.schema[length].dataType)
        has_secrets = array_size(secrets_col) > 0
        masked_df = masked_df.withColumn(
            length, when(has_secrets, n_chars).otherwise(col(length))
        )
    return masked_df.drop(secrets_col)


def _scan_secrets(
    docs: DataFrame, text: str, dictionary: Sequence[str], output_col: str
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    content = text_or_empty(text)
    has_keyword_col = temp_column_name()
    matches_col = temp_column_name()
    candidate_text = when(col(has_keyword_col), content).otherwise("")
    values = zip_with(
        *(
            regexp_extract_all(content, lit(_CREDENTIAL_PATTERN), group)
            for group in (1, 2)
        ),
        lambda field_value, url_password: concat(field_value, url_password),
    )
    ratings = _score_passwords(
        when(array_size(matches_col) > 0, values).otherwise(array()), dictionary
    )
    scored_spans = zip_with(matches_col, ratings, _build_password_span)
    password_spans = F.filter(scored_spans, lambda span: span["kind"].isNotNull())
    format_spans = (
        _find_format_spans(candidate_text if kind == "assign" else content, kind)
        for kind in SECRET_FORMAT_KINDS
    )
    # The sort is stable, so spans with the same start stay in kind order.
    sorted_spans = array_sort(
        concat(*format_spans, password_spans), lambda a, b: a["start"] - b["start"]
    )
    scanned_df = docs.withColumn(
        has_keyword_col, let(lower(content), _contains_keyword)
    )
    scanned_df = scanned_df.withColumn(
        matches_col, spans.matches(candidate_text, _CREDENTIAL_PATTERN)
    )
    return scanned_df.withColumn(output_col, sorted_spans).drop(
        has_keyword_col, matches_col
    )


def _contains_keyword(lowercase_text: Column) -> Column:
    return exists(
        lit(_PREFILTER_KEYWORDS), lambda keyword: lowercase_text.contains(keyword)
    )


def _build_span(
    kind: Column, match: Column, length: Column, cost: Column, patterns: Column
) -> Column:
    return record(
        kind=kind,
        start=match["start"],
        end=match["end"],
        value_start=match["end"] - length,
        log10_guesses=cost.cast("double"),
        patterns=patterns.cast("string"),
    )


def _find_format_spans(text: Column, kind: str) -> Column:
    pattern, min_length = _SECRET_FORMATS[kind]

    def to_span(match: Column) -> Column:
        length = F.length(regexp_extract(match["value"], pattern, 1))
        return _build_span(lit(kind), match, length, lit(None), lit(None))

    candidates = transform(spans.matches(text, pattern), to_span)
    return F.filter(candidates, lambda s: s["end"] - s["value_start"] >= min_length)


def _build_password_span(match: Column, rating: Column) -> Column:
    value, cost = rating["value"], rating["cost"]
    is_false_positive = lower(value).isin(*_PASSWORD_STOPWORDS) | value.rlike(
        _PLACEHOLDER_PATTERN
    )
    is_key = match["value"].rlike(f"^(?i:{_KEY_NAMES}|{_AUTHORIZATION_PATTERN})")
    strength = when(cost >= STRONG_LOG10_GUESSES, "credential").when(
        ~is_key, "weak_password"
    )
    kind = when(
        (F.length(value) >= _MIN_PASSWORD_LENGTH) & ~is_false_positive, strength
    )
    return _build_span(kind, match, F.length(value), cost, rating["patterns"])


def _score_passwords(values: Column, dictionary: Sequence[str]) -> Column:
    ranks = build_word_ranks([*dictionary, *_PASSWORD_STOPWORDS])
    return_type = DataType.fromDDL(
        "array<struct<value: string, cost: double, patterns: string>>"
    )
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def rate_passwords(candidates: pa.Array) -> pa.Array:
        ratings = [
            [_score_password(value, ranks) for value in row]
            for row in candidates.to_pylist()
        ]
        return pa.array(ratings, arrow_type)

    return rate_passwords(values)


def _score_password(value: str, ranks: Mapping[str, int]) -> tuple[str, float, str]:
    segments = find_min_cost_segments(value, ranks)
    return (
        value,
        sum(segment.cost for segment in segments),
        "+".join(segment.pattern for segment in segments),
    )
