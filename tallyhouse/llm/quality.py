"""Text quality filtering by distribution divergence, using only DataFrame operations.

Prose in each language has a typical distribution of character classes and common words. Text with
a high Jensen-Shannon distance from every language profile is likely to be tabular, all caps or
noise. Histograms of short texts are unreliable, so each distance check requires a minimum length.
Evaluation takes a single pass with no shuffle.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_prepend,
    array_remove,
    array_size,
    col,
    concat_ws,
    desc,
    explode_outer,
    flatten,
    from_json,
    get,
    greatest,
    ifnull,
    isnotnull,
    length,
    lit,
    log2,
    map_from_entries,
    map_keys,
    map_values,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    let,
    record,
    text_or_empty,
    with_struct_fields,
    split_words,
)

# Character classes other than lower-case or caseless letters and the space character.
_RARE_CLASSES = {
    "spaces": r"\x09-\x0D",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，""",
}
_LETTERS_AND_SPACE = r"a-z\x20\p{Ll}\p{Lo}\p{Lm}\p{M}"
CHARACTER_CLASSES = ("letters", *_RARE_CLASSES, "symbols")

_PROFILES_SCHEMA = (
    "array<struct<lang: string, chars: array<double>, words: map<string, double>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of the ``CHARACTER_CLASSES`` and common words in a language."""

    lang: str
    chars: list[float]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality checks. Distances range from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    min_chars_to_compare: int = 200
    max_word_distance: float = 0.3
    min_words_to_compare: int = 150


def fit_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 20,
    max_languages: int = 64,
) -> list[LanguageProfile]:
    """Fit profiles for the ``max_languages`` most common languages, using all their documents.

    Character frequencies are medians across documents, so low-quality outliers do not skew the
    profile. Rows with a null language or no words are excluded. Ties are broken alphabetically.
    """
    labelled_df = docs.select(col(lang).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    labelled_df = labelled_df.filter(
        isnotnull("lang") & col("text").rlike(WORD_PATTERN)
    )
    # Rounding leaves at most 1001 distinct values, which bounds the exact median's aggregation state.
    medians = (
        median(F.round(col("shares")[i], 3)) for i in range(len(CHARACTER_CLASSES))
    )
    top_languages = (
        labelled_df.select("lang", _char_class_frequencies(col("text")).alias("shares"))
        .groupBy("lang")
        .agg(array(*medians).alias("medians"), F.count("*").alias("docs"))
        .orderBy(desc("docs"), "lang")
        .take(max_languages)
    )
    filtered_df = labelled_df.filter(
        col("lang").isin([row.lang for row in top_languages])
    )
    word_freqs = _common_word_frequencies(filtered_df, common_words)
    return [
        LanguageProfile(
            name,
            [freq / (sum(char_freqs) or 1) for freq in char_freqs],
            word_freqs[name],
        )
        for name, char_freqs, _ in top_languages
    ]


def with_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Compute quality metrics on each text, without truncation. Adds or replaces these columns:

    - ``n_words``, ``word_chars`` and ``n_symbols``, which counts ``# * $ % & | < >``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``char_distance`` and ``word_distance`` to the nearest profile. Each is null, and passes its
      check, if the text is too short to compare or there are no profiles.
    - ``kept``: whether the text passes all checks.

    Null or empty text has zero counts and fails. Rows are evaluated independently, so duplicates
    get identical results.
    """
    return with_struct_fields(
        docs, _evaluate_quality(text_or_empty(text), profiles, rules)
    )


def keep_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Filter to rows that pass the ``with_quality`` checks, without adding columns."""
    return docs.filter(_evaluate_quality(text_or_empty(text), profiles, rules)["kept"])


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(_total(terms), lit(0.0)))


def _common_word_frequencies(
    labelled_df: DataFrame, top_n: int
) -> dict[str, dict[str, float]]:
    # Add an empty-string sentinel to each text, weighted by its word count, to get per-language totals.
    weight = when(col("word") == "", col("length")).otherwise(1)
    word_counts_df = (
        labelled_df.select(
            "lang", array_prepend(split_words(col("text")), "").alias("words")
        )
        .withColumn("length", array_size("words") - 1)
        .select("lang", "length", explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum(weight).alias("uses"))
    )
    # Exclude symbols: they can be as frequent as words in table-heavy corpora, but are not language-specific.
    alphabetic_count = when(col("word").rlike(r"^[\p{L}\p{M}]*$"), col("uses"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word"))
    ranked_df = (
        word_counts_df.withColumn("uses", alphabetic_count)
        .dropna()
        .withColumn("place", rank)
    )
    top_words = ranked_df.filter(col("place") <= top_n + 1).collect()
    totals = {row.lang: row.uses for row in top_words if not row.word}
    return {
        name: {
            row.word: row.uses / total
            for row in top_words
            if row.lang == name and row.word
        }
        for name, total in totals.items()
    }


def _evaluate_quality(
    text: Column, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    profiles_col = from_json(
        lit(json.dumps([asdict(profile) for profile in profiles])), _PROFILES_SCHEMA
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": array_size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": let(lines, lambda v: size(v) - size(array_distinct(v))),
            "n_repeat_words": _repeated_words(words),
        }
        has_min_chars = length(text) >= max(rules.min_chars_to_compare, 1)
        has_min_words = array_size(words) >= max(rules.min_words_to_compare, 1)
        return record(
            **{name: count.cast("long") for name, count in counts.items()},
            char_distance=when(has_min_chars, _char_distance(text, profiles_col)),
            word_distance=when(
                has_min_words, _word_distance(words, profiles_col, vocabulary)
            ),
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
        is_char_outlier = metrics["char_distance"] > rules.max_char_distance
        is_word_outlier = metrics["word_distance"] > rules.max_word_distance
        passed = ~base_failed & ~ifnull(is_char_outlier | is_word_outlier, lit(False))
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return let(let(split_words(text), compute_metrics), apply_rules)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _char_class_frequencies(text: Column) -> Column:
    """Return the relative frequencies of the ``CHARACTER_CLASSES`` in a non-empty text."""

    def remove_chars(chars: Column, char_class: str) -> Column:
        return regexp_replace(chars, f"[{char_class}]+", "")

    # One pass removes the most common characters, so the per-class scans only cover the remainder.
    def count_classes(rare_chars: Column, n_spaces: Column) -> Column:
        n_breaks, *other_counts = (
            length(rare_chars) - length(remove_chars(rare_chars, pattern))
            for pattern in _RARE_CLASSES.values()
        )
        n_symbols = length(remove_chars(rare_chars, "".join(_RARE_CLASSES.values())))
        return array(
            length(text) - length(rare_chars) - n_spaces,
            n_spaces + n_breaks,
            *other_counts,
            n_symbols,
        )

    parts = record(
        rare=remove_chars(text, _LETTERS_AND_SPACE),
        blanks=octet_length(text) - octet_length(replace(text, lit(" "))),
    )
    histogram = let(parts, lambda part: count_classes(part["rare"], part["blanks"]))
    return let(
        histogram, lambda bins: transform(bins, lambda count: count / _total(bins))
    )


def _char_distance(text: Column, profiles: Column) -> Column:
    return let(
        _char_class_frequencies(text),
        lambda observed: array_min(
            transform(profiles, lambda p: jensen_shannon_distance(observed, p["chars"]))
        ),
    )


def _word_distance(words: Column, profiles: Column, vocabulary: list[str]) -> Column:
    def compute_frequencies(vocab_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            count = array_size(vocab_words) - array_size(
                array_remove(vocab_words, word)
            )
            return record(word=word, share=count / array_size(words))

        return map_from_entries(transform(array_distinct(vocab_words), build_entry))

    def add_other_bucket(freqs: Column) -> Column:
        return let(freqs, lambda v: array_append(v, greatest(1 - _total(v), lit(0.0))))

    def compute_distance(observed: Column, expected: Column) -> Column:
        aligned_freqs = transform(
            map_keys(expected), lambda word: ifnull(observed[word], lit(0.0))
        )
        return jensen_shannon_distance(
            add_other_bucket(aligned_freqs), add_other_bucket(map_values(expected))
        )

    return let(
        let(F.filter(words, lambda word: word.isin(vocabulary)), compute_frequencies),
        lambda observed: array_min(
            transform(profiles, lambda p: compute_distance(observed, p["words"]))
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to find duplicates in O(n log n).

    Integers sort much faster than strings, so each trigram is first encoded as a long with a hash
    in the high 32 bits and its position in the low 32. Only trigrams that share a hash are
    compared as strings.
    """
    n_trigrams = array_size(words) - 2
    position_bits = 32

    def encode_trigram(first_word: Column, pos: Column) -> Column:
        return (
            shiftleft(
                xxhash64(first_word, words[pos + 1], words[pos + 2]), position_bits
            )
            + pos
        )

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**position_bits - 1).cast("int")
        return record(
            phrase=concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]), at=pos
        )

    keys = transform(F.slice(words, 1, n_trigrams), encode_trigram)
    candidates = _filter_duplicate_prefixes(
        keys, lambda key: shiftright(key, position_bits)
    )
    starts = _filter_duplicate_prefixes(
        transform(candidates, decode_trigram), lambda trigram: trigram["phrase"]
    )["at"]
    positions = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
    return when(n_trigrams > 1, array_size(array_distinct(positions))).otherwise(0)


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values whose prefix occurs more than once. The prefix must be the leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, i + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)
