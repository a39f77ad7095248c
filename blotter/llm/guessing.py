"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation.

The model follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (USENIX Security
2016). Costs are log10 guess counts, so they are additive across consecutive segments.
"""

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from operator import attrgetter
from typing import NamedTuple

# Common passwords and placeholder words, most frequent first.
COMMON_WORDS = """
    password 123456 qwerty admin secret test login welcome letmein changeme default root user guest
    token key api pass your my the here none null true false example sample dummy placeholder
    redacted hidden required optional string value insert enter replace change me todo access auth
    private public client env local dev demo abc123 iloveyou monkey dragon football baseball master
    sunshine princess shadow superman trustno1 hello love freedom whatever summer winter spring
    autumn computer internet server database
""".split()

# US keyboard rows as (unshifted, shifted). Each starts half a key to the right of the one above.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Leetspeak substitutions. Two tables are needed because "1" can mean "i" or "l".
_LEET_TRANSLATIONS = [
    str.maketrans("4@30$57!1", f"aaeossti{letter}") for letter in "il"
]

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_PATTERN = re.compile(
    rf"{_YEAR}([-/._]?){_MONTH}\1{_DAY}|{_DAY}([-/._]?){_MONTH}\2{_YEAR}"
    rf"|{_MONTH}([-/._]?){_DAY}\3{_YEAR}"
)
_STANDALONE_YEAR_PATTERN = re.compile("(?:19|20)[0-9]{2}")
_N_CANDIDATE_YEARS = 100

_MAX_REPEAT_UNIT_LENGTH = 32

# The attacker must also guess which of the five patterns each additional segment follows.
SEGMENT_JOIN_COST = math.log10(5)

# Human-chosen strings are far from uniform, so assume about 10 guesses per character, not 95.
BRUTE_FORCE_COST = 1.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


class _Split(NamedTuple):
    """A prefix segmentation as a backward linked list. `cost` includes one join per segment."""

    cost: float = 0.0
    last: Segment | None = None
    before: "_Split | None" = None


class GuessCostEstimator:
    """Models an attacker whose ranked dictionary is `COMMON_WORDS` followed by `words`.

    `words` should be ordered by descending frequency.
    """

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked = dict.fromkeys([*COMMON_WORDS, *map(str.lower, words)])
        self._costs = {
            word: math.log10(max(rank, 10)) for rank, word in enumerate(ranked, 1)
        }
        self._beginnings = {
            word[:end] for word in ranked for end in range(len(word) + 1)
        }

    def cost(self, value: str) -> float:
        """Return the log10 guess count for the whole value, or 0 if it is empty."""
        segments = self.segments(value)
        return sum(segment.cost for segment in segments) + SEGMENT_JOIN_COST * len(
            segments[1:]
        )

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation, using linear-time dynamic programming.

        Only splits that can still be extended are retained, so memory stays low on huge values.
        """
        best_splits = {0: _Split()}

        def update_best_split(prefix: _Split, segment: Segment) -> None:
            total = prefix.cost + segment.cost + SEGMENT_JOIN_COST
            if segment.end not in best_splits or total < best_splits[segment.end].cost:
                best_splits[segment.end] = _Split(total, segment, prefix)

        matches = self.matches(value)
        match = next(matches, None)
        brute_start = 0
        brute_prefix = best_splits[0]
        for position in range(len(value)):
            current = best_splits.pop(position)
            while match and match.start == position:
                update_best_split(current, match)
                match = next(matches, None)
            # Brute-force cost per character is constant, so the best start is the same for any end.
            if current.cost < brute_prefix.cost + BRUTE_FORCE_COST * (
                position - brute_start
            ):
                brute_start, brute_prefix = position, current
            brute_cost = BRUTE_FORCE_COST * (position + 1 - brute_start)
            update_best_split(
                brute_prefix,
                Segment("brute force", brute_start, position + 1, brute_cost),
            )

        segments, split = [], best_splits[len(value)]
        while split.last:
            segments.append(split.last)
            split = split.before
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """The words, dates, repeats and keyboard walks in a value, by start. They may overlap."""
        lowered = "".join(character.lower()[0] for character in value)
        variants = dict.fromkeys([lowered, *map(lowered.translate, _LEET_TRANSLATIONS)])
        widths = range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1)
        return heapq.merge(
            *(self._words(value, variant) for variant in variants),
            _match_dates(value),
            *(self._repeats(value, width) for width in widths),
            _match_keyboard_walks(value),
            key=attrgetter("start"),
        )

    def _words(self, value: str, variant: str) -> Iterator[Segment]:
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := variant[start:end]) in self._beginnings
            ):
                if word in self._costs:
                    cost = self._costs[word] + _substitution_cost(
                        value[start:end], word
                    )
                    yield Segment("word", start, end, cost)
                end += 1

    def _repeats(self, value: str, width: int) -> Iterator[Segment]:
        for run in re.finditer(rf"(.{{{width}}})\1+", value, re.DOTALL):
            unit = run[1]
            if unit not in (unit + unit)[1:-1]:
                cost = self.cost(unit) + math.log10(len(run[0]) // width)
                yield Segment("repeat", *run.span(), cost)


def _substitution_cost(token: str, word: str) -> float:
    """Return the added cost: each substitution doubles the guesses, and all caps counts as one."""
    n_changes = sum(a != b for a, b in zip(token, word))
    n_changes_from_upper = 1 + sum(a != b for a, b in zip(token, word.upper()))
    return min(n_changes, n_changes_from_upper) * math.log10(2)


def _match_dates(value: str) -> Iterator[Segment]:
    for candidate in re.finditer("(?=([0-9][-/._0-9]{3,9}))", value):
        start = candidate.start()
        for end in range(start + 4, candidate.end(1) + 1):
            if _STANDALONE_YEAR_PATTERN.fullmatch(value, start, end):
                yield Segment("date", start, end, math.log10(_N_CANDIDATE_YEARS))
            elif _DATE_PATTERN.fullmatch(value, start, end):
                n_separators = 1 if value[start:end].isdigit() else 4
                yield Segment(
                    "date",
                    start,
                    end,
                    math.log10(365 * _N_CANDIDATE_YEARS * n_separators),
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of 3 to 48 adjacent keys, scored on starting key, length, turns and shifts."""
    positions = [_KEY_POSITIONS.get(character) for character in value]
    for start in range(len(value)):
        direction, n_turns, n_shifts = None, 0, 0
        for last in range(start + 1, min(start + 48, len(value))):
            previous = positions[last - 1]
            current = positions[last]
            step = (
                previous
                and current
                and (current[0] - previous[0], current[1] - previous[1])
            )
            if step not in _ADJACENT_KEY_OFFSETS:
                break
            n_turns = n_turns + (step != direction)
            direction = step
            n_shifts += _is_shifted(value[last]) != _is_shifted(value[last - 1])
            if (length := last + 1 - start) >= 3:
                guesses = (
                    len(_KEY_POSITIONS)
                    * length
                    * len(_ADJACENT_KEY_OFFSETS) ** n_turns
                    * 2**n_shifts
                )
                yield Segment("keyboard walk", start, last + 1, math.log10(guesses))


def _is_shifted(key: str) -> bool:
    return key in _KEYBOARD_ROWS[_KEY_POSITIONS[key][0]][1]
