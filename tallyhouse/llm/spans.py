"""Find, format and mask text spans using only column expressions.

Offsets are zero-based code point positions, and end offsets are exclusive. Runtime is close to
linear in the text length, regardless of the number of matches.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    ifnull,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from tallyhouse.llm.columns import let, record, prefix_scan

CONTEXT_CHARS = 40

# Indexing into UTF-8 requires a linear scan, so texts are split into blocks for masking.
_BLOCK_CHARS = 1024


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. The pattern must not match an empty string.

    Each match is a struct of ``start``, ``end``, the matched ``value`` and its ``context``: the
    surrounding characters, extending across at most one neighbouring match on each side.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            context_chars = lit(CONTEXT_CHARS)
            value = values[i]
            before = concat_ws("", get(gaps, i - 1), get(values, i - 1), gaps[i])
            after = concat_ws("", gaps[i + 1], get(values, i + 1), get(gaps, i + 2))
            context = concat_ws(
                " ", right(before, context_chars), left(after, context_chars)
            )
            return record(
                start=end - length(value), end=end, value=value, context=context
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, add), build_match)

    def locate_matches(values: Column) -> Column:
        gaps = when(array_size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def mask_spans(
    text: Column,
    spans: Column,
    mask: Callable[[Column], Column],
    start_field: str = "start",
) -> Column:
    """Replace each span in the text with ``mask(span)``. Overlapping spans share the first mask.

    ``start_field`` names the span field that holds the offset at which masking begins.
    """

    def apply_masks(sorted_spans: Column, max_ends: Column, blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block = (start / _BLOCK_CHARS).cast("int")
            num_blocks = (end / _BLOCK_CHARS).cast("int") - first_block + 1
            joined = array_join(F.slice(blocks, first_block + 1, num_blocks), "")
            return substring(joined, start % _BLOCK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = ifnull(get(max_ends, i - 1), lit(0))
            segment = concat(slice_text(prev_end, span["start"]), span["mask"])
            return when(span["start"] >= prev_end, segment)

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        bindings = record(
            reached=prefix_scan(sorted_spans["end"], greatest), blocks=blocks
        )
        masked = let(
            bindings, lambda b: apply_masks(sorted_spans, b["reached"], b["blocks"])
        )
        return when(array_size(sorted_spans) > 0, masked).otherwise(text)

    edits = transform(
        spans, lambda s: record(start=s[start_field], end=s["end"], mask=mask(s))
    )
    return let(sort_array(edits), mask_sorted_spans)
