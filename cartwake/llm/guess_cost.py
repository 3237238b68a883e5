"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits (log2 of the number of
guesses), so segment costs are additive. Pattern length is unbounded: each maximal repeat, keyboard walk and sequence is
matched once, and a single dynamic programming pass over the value chooses among all their substrings.
"""

import heapq
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import accumulate, pairwise
from math import inf, lgamma, log, log2
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from cartwake.llm.arrays import find_runs
from cartwake.llm.repeats import find_maximal_repeats

# Common passwords, most likely first.
COMMON_PASSWORDS = """
    password qwerty admin letmein welcome login master dragon monkey iloveyou sunshine princess football baseball
    shadow superman hello freedom whatever trustno secret root guest user test pass love summer winter spring autumn
""".split()
# Words that appear in placeholder values and in prose about credentials.
PLACEHOLDER_WORDS = """
    changeme change me example sample dummy default placeholder redacted hidden removed your my our the a an here
    goes insert enter replace with this that token key api access auth value string none null nil true false yes no
    empty unset undefined todo tbd foo bar baz new old not is required optional missing invalid incorrect wrong
    expired reset stored encrypted unknown name env get os environ config settings self password pass secret user pwd
""".split()
_COMMON_RANKS = {
    word: rank
    for rank, word in enumerate(dict.fromkeys(COMMON_PASSWORDS + PLACEHOLDER_WORDS), 1)
}

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the row above.
_KEYBOARD = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
_SHIFTED_KEYBOARD = ["!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?"]
_KEY_POSITIONS = {
    key: (row, col, layout is _SHIFTED_KEYBOARD)
    for layout in (_KEYBOARD, _SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for col, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps each pair of adjacent keys to the direction between them and whether the shift state changes.
_KEY_TRANSITIONS = {
    (from_key, to_key): (direction, from_pos[2] != to_pos[2])
    for from_key, from_pos in _KEY_POSITIONS.items()
    for to_key, to_pos in _KEY_POSITIONS.items()
    if (direction := (to_pos[0] - from_pos[0], to_pos[1] - from_pos[1]))
    in _NEIGHBOUR_OFFSETS
}
# Cost of each additional key in a walk: same direction, change of direction, and the extra cost of toggling shift.
_STRAIGHT_BITS = 0.5
_TURN_BITS = 1 + log2(len(_NEIGHBOUR_OFFSETS))
_SHIFT_BITS = 2.0
# Maps leetspeak characters to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@310$57", "aaeiosst")

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [
    re.compile(rf"{first}([-/._]?){second}\1{third}")
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]
_LONE_YEAR = re.compile(_YEAR)
_DATE_START = re.compile("[0-9](?=[-/._0-9]{3})")
# Per-segment cost of guessing which pattern comes next.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int


class PatternMatch(NamedTuple):
    """A span that matches a pattern. Any substring of at least `shortest` characters can be a segment.

    Such a substring costs `bits` plus the increase in the cumulative cost `ramp` from its `shortest`-th character to
    its last.
    """

    pattern: str
    start: int
    end: int
    shortest: int
    bits: float
    ramp: Sequence[float] = ()


def readings(value: str) -> list[str]:
    """Return the lowercased and leetspeak-decoded variants of `value` for dictionary lookup, preserving its length."""
    lower = value.replace("İ", "i").lower()
    return list(dict.fromkeys([lower, lower.translate(_LEET_SUBSTITUTIONS)]))


class GuessCostEstimator:
    """Models an attacker who tries common passwords and placeholders first, then lowercase words in `ranks` order."""

    def __init__(self, ranks: Mapping[str, int] | None = None):
        self._ranks = {
            word: len(_COMMON_RANKS) + rank for word, rank in (ranks or {}).items()
        } | _COMMON_RANKS
        self._lengths = defaultdict(set)
        for word in self._ranks:
            self._lengths[word[:2]].add(len(word))

    def cheapest(
        self, value: str, with_repeats: bool = True
    ) -> tuple[float, list[Segment]]:
        """Return the minimum cost of `value` and the corresponding segments. An empty value has zero cost."""
        # min_costs[i] is the minimum cost of value[:i], whose last segment matches patterns[i] and begins at starts[i].
        min_costs = array("d", [0])
        starts = array("q", [0])
        patterns = [""]
        brute_force_cost = inf
        brute_force_start = 0
        bits_per_char = log2(_alphabet_size(value))
        matches = self.stretches(value, with_repeats)
        pending_by_end = defaultdict(list)
        next_match = next(matches, None)
        for end in range(1, len(value) + 1):
            while next_match and next_match.start < end:
                pending_by_end[next_match.start + next_match.shortest].append(
                    (next_match, inf, 0)
                )
                next_match = next(matches, None)
            if min_costs[-1] < brute_force_cost:
                brute_force_cost = min_costs[-1]
                brute_force_start = end - 1
            brute_force_cost += bits_per_char
            best = brute_force_cost, brute_force_start, "brute_force"
            # Each active match tracks its lowest-cost segment start so far.
            for match, entry_cost, start in pending_by_end.pop(end, ()):
                latest_start = end - match.shortest
                ramp_cost = match.ramp[latest_start - match.start] if match.ramp else 0
                if min_costs[latest_start] - ramp_cost < entry_cost:
                    entry_cost = min_costs[latest_start] - ramp_cost
                    start = latest_start
                if entry_cost + ramp_cost + match.bits < best[0]:
                    best = entry_cost + ramp_cost + match.bits, start, match.pattern
                if end < match.end:
                    pending_by_end[end + 1].append((match, entry_cost, start))
            min_costs.append(best[0] + SEGMENT_BITS)
            starts.append(best[1])
            patterns.append(best[2])
        segments, end = [], len(value)
        while end:
            segments.append(Segment(patterns[end], starts[end], end))
            end = starts[end]
        return min_costs[-1], segments[::-1]

    def stretches(
        self, value: str, with_repeats: bool = True
    ) -> Iterator[PatternMatch]:
        """Find all words and dates, and all maximal keyboard walks, sequences and repeats, ordered by start offset."""
        match_iterators = [
            *(self._words(value, variant) for variant in readings(value)),
            _match_dates(value),
        ]
        match_iterators += [
            _match_keyboard_walks(value),
            _match_sequences(value),
            self._repeats(value) if with_repeats else (),
        ]
        return heapq.merge(*match_iterators, key=attrgetter("start"))

    def _words(self, value: str, variant: str) -> Iterator[PatternMatch]:
        get_lengths = self._lengths.get
        for start, char in enumerate(variant):
            for length in (
                *get_lengths(char, ()),
                *get_lengths(variant[start : start + 2], ()),
            ):
                if (word := variant[start : start + length]) in self._ranks and len(
                    word
                ) == length:
                    original = value[start : start + length]
                    num_substitutions = sum(map(str.__ne__, original.lower(), word))
                    bits = (
                        log2(self._ranks[word] + 1)
                        + _capitalization_bits(original)
                        + num_substitutions
                    )
                    yield PatternMatch("word", start, start + length, length, bits)

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        """Yield repeat matches, each costing its base unit under the other patterns plus log2 of the repeat count."""
        unit_bits = cache(
            lambda unit: self.cheapest(unit, with_repeats=False)[0] - SEGMENT_BITS
        )
        for start, end, period in find_maximal_repeats(value):
            bits = unit_bits(value[start : start + period]) + log2(
                (end - start) / period
            )
            yield PatternMatch("repeat", start, end, 2 * period, bits)


def _alphabet_size(value: str) -> int:
    """Return the brute-force alphabet size for the character classes present in `value`."""
    class_sizes = {
        "[a-z]": 26,
        "[A-Z]": 26,
        "[0-9]": 10,
        r"[\x00-/:-@\[-`{-\x7f]": 33,
        r"[^\x00-\x7f]": 100,
    }
    return (
        sum(
            size
            for char_class, size in class_sizes.items()
            if re.search(char_class, value)
        )
        or 1
    )


def _capitalization_bits(word: str) -> float:
    num_upper = sum(map(str.isupper, word))
    if num_upper == 0:
        return 0.0
    if word.isupper() or word == word.capitalize():
        return 1.0
    return 1 + (
        lgamma(len(word) + 1)
        - lgamma(num_upper + 1)
        - lgamma(len(word) - num_upper + 1)
    ) / log(2)


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for start in map(re.Match.start, _DATE_START.finditer(value)):
        if _LONE_YEAR.match(value, start):
            yield PatternMatch("date", start, start + 4, 4, log2(200))
        for end, separator in {
            match.end(): match[1]
            for pattern in _DATE_PATTERNS
            if (match := pattern.match(value, start))
        }.items():
            yield PatternMatch(
                "date", start, end, end - start, log2(366 * 200) + 2 * bool(separator)
            )


def _match_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    """Match runs of three or more adjacent keys.

    The base cost covers the first key and two directions; each additional key adds to it.
    """
    for walk in re.finditer(
        b"\x01{2,}", bytes(map(_KEY_TRANSITIONS.__contains__, pairwise(value)))
    ):
        start, end = walk.start(), walk.end() + 1
        transitions = map(_KEY_TRANSITIONS.get, pairwise(value[start + 1 : end]))
        step_costs = (
            (_STRAIGHT_BITS if direction == prev_direction else _TURN_BITS)
            + _SHIFT_BITS * shift_changed
            for (prev_direction, _), (direction, shift_changed) in pairwise(transitions)
        )
        yield PatternMatch(
            "keyboard_walk",
            start,
            end,
            3,
            log2(len(_KEY_POSITIONS) * len(_NEIGHBOUR_OFFSETS) ** 2),
            [0, *accumulate(step_costs)],
        )


def _match_sequences(value: str) -> Iterator[PatternMatch]:
    """Match ascending or descending runs of three or more consecutive characters, such as `abcd` and `9876`."""
    deltas = np.diff(np.frombuffer(value.encode("utf-32-le"), "<i4"))
    starts, lengths = find_runs(deltas)
    is_sequence = (np.abs(deltas[starts]) == 1) & (lengths >= 2)
    for start, length in zip(
        starts[is_sequence].tolist(), (lengths[is_sequence] + 1).tolist(), strict=True
    ):
        yield PatternMatch(
            "sequence",
            start,
            start + length,
            3,
            log2(2 * _alphabet_size(value[start]) * length),
        )
