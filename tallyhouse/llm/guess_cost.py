"""Estimate a password's guess count from its minimum-cost segmentation (Wheeler, 2016).

Each matcher yields the substrings that match a guessable pattern, along with their guess cost.
A shortest-path recurrence over the positions then picks the minimum-cost segmentation, falling
back to brute force for unmatched characters. The running time is linear in the password length.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from math import inf, log10
from typing import NamedTuple

# US keyboard rows, unshifted and shifted. Each is offset slightly right of the one above.
_KEY_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEY_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps common leetspeak characters to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("@4310$57!", "aaeiossti")

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_ANY_YEAR = r"(?:19|20)?\d\d"
_YEAR_GUESSES = 120
# Date formats and the number of guesses needed for each.
_DATE_PATTERNS = [
    (re.compile(f"(?=({'[-/._]?'.join(fields)}))", re.ASCII), guesses)
    for fields, guesses in (
        ((_YEAR,), _YEAR_GUESSES),
        ((_DAY, _MONTH, _ANY_YEAR), 366 * _YEAR_GUESSES),
        ((_MONTH, _DAY, _ANY_YEAR), 366 * _YEAR_GUESSES),
        ((_YEAR, _MONTH, _DAY), 366 * _YEAR_GUESSES),
    )
]

_MIN_WORD_LENGTH = 3
_MAX_REPEAT_UNIT_LENGTH = 16
# Every segment after the first multiplies the guesses by five, the number of pattern types.
SEGMENT_BOUNDARY_COST = log10(5)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float  # log10 of the guess count


def build_word_ranks(words: Iterable[str]) -> dict[str, int]:
    """Map each word to its 1-based rank, and each prefix that is not itself a word to 0."""
    ranks = {
        word: rank for rank, word in enumerate(dict.fromkeys(map(str.lower, words)), 1)
    }
    return {
        word[:end]: 0 for word in ranks for end in range(_MIN_WORD_LENGTH, len(word))
    } | ranks


def find_min_cost_segments(password: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the segmentation with the fewest guesses. Segment costs sum to the password's cost.

    ``ranks`` is a dictionary returned by ``build_word_ranks``.
    """
    segments_by_end: dict[int, list[Segment]] = {}
    for segment in find_patterns(password, ranks):
        penalized = (
            segment._replace(cost=segment.cost + SEGMENT_BOUNDARY_COST)
            if segment.start
            else segment
        )
        segments_by_end.setdefault(segment.end, []).append(penalized)

    min_costs, backpointers = [0.0], []
    brute_force = Segment("brute", 0, 0, inf)
    for position, char in enumerate(password):
        boundary_cost = SEGMENT_BOUNDARY_COST if position else 0
        if (
            min_costs[position] + boundary_cost
            < min_costs[brute_force.start] + brute_force.cost
        ):
            brute_force = Segment("brute", position, position, boundary_cost)
        brute_force = Segment(
            "brute", brute_force.start, position + 1, brute_force.cost + char_cost(char)
        )
        candidates = [*segments_by_end.get(position + 1, ()), brute_force]
        best = min(
            candidates, key=lambda segment: min_costs[segment.start] + segment.cost
        )
        min_costs.append(min_costs[best.start] + best.cost)
        backpointers.append(best)

    segments, end = [], len(password)
    while end:
        segments.append(backpointers[end - 1])
        end = segments[-1].start
    return segments[::-1]


def find_patterns(password: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find all words, dates, repeats and keyboard walks in a password. Matches may overlap."""
    words = _match_words(password, ranks)
    repeats = _match_repeats(password, ranks)
    return chain(
        words, _match_dates(password), repeats, _match_keyboard_walks(password)
    )


def char_cost(char: str) -> float:
    """Return the brute-force cost of a character: log10 of the size of its character class."""
    if not char.isascii():
        return log10(100)
    return log10(
        10 if char.isdigit() else 26 if char.islower() else 52 if char.isupper() else 33
    )


def _match_words(password: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    lower = "".join(char.lower()[0] for char in password)
    for variant in dict.fromkeys((lower, lower.translate(_LEET_SUBSTITUTIONS))):
        for start in range(len(password)):
            end = start + _MIN_WORD_LENGTH
            while end <= len(password) and (word := variant[start:end]) in ranks:
                if rank := ranks[word]:
                    token = password[start:end]
                    # Each capital or leet substitution doubles the guesses; all caps counts once.
                    changes = (
                        1
                        if token == word.upper()
                        else sum(map(str.__ne__, token, word))
                    )
                    yield Segment("word", start, end, log10(rank * 2**changes))
                end += 1


def _match_dates(password: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            separator_factor = 1 if match[1].isdigit() else 4
            yield Segment("date", *match.span(1), log10(guesses * separator_factor))


def _match_repeats(password: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    for length in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(password) // 2) + 1):
        for match in re.finditer(rf"(?s)(.{{{length}}})\1++", password):
            unit_cost = sum(
                segment.cost for segment in find_min_cost_segments(match[1], ranks)
            )
            yield Segment(
                "repeat", *match.span(), unit_cost + log10(len(match[0]) // length)
            )


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    """Match runs of three or more adjacent keys. Each direction change multiplies the guesses."""
    start = 0
    straight_start = 0
    turns = 0
    direction = None
    for position in range(1, len(password)):
        prev_key = _KEY_POSITIONS.get(password[position - 1])
        key = _KEY_POSITIONS.get(password[position])
        offset = prev_key and key and (key[0] - prev_key[0], key[1] - prev_key[1])
        if offset not in _ADJACENT_KEY_OFFSETS:
            start, turns, direction = position, 0, None
            continue
        if offset != direction:
            straight_start = position - 1
            turns = turns + 1
            direction = offset
        for walk_start, walk_turns in ((start, turns), (straight_start, 1)):
            if (length := position + 1 - walk_start) >= 3:
                cost = log10(len(_KEY_POSITIONS) / 2 * length) + walk_turns * log10(
                    len(_ADJACENT_KEY_OFFSETS)
                )
                yield Segment("walk", walk_start, position + 1, cost)
