"""Estimate the guesses needed to crack a value by minimum-cost segmentation (Wheeler, 2016)."""

import heapq
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from math import inf, lgamma, log, log10
from operator import itemgetter

# Common password and placeholder words, most likely first.
COMMON_WORDS = (
    "password secret admin token test example changeme default your here user login welcome "
    "letmein pass key api none null true false string value sample dummy placeholder redacted "
    "required optional master hello love dragon monkey football summer winter"
).split()
MIN_WORD_LENGTH = 3
MAX_REPEAT_UNIT_LENGTH = 32

# US keyboard rows, unshifted and shifted. Each row is offset half a key further to the right.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_COORDINATES = {
    key: complex(2 * column + row, row)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for keys in layers
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {2, -2, 1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j}
_LEET_TABLE = str.maketrans("@431!0$57", "aaeiiosst")

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE_ORDERS = ((_YEAR, _MONTH, _DAY), (_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR))
# Pairs of a regex that allows overlapping matches and the size of its search space.
_DATE_PATTERNS = [
    (re.compile(r"(?=((?:19|20)\d\d))"), 200),
    *(
        (re.compile(rf"(?=({a}([-./_]?){b}\2{c}))"), 365 * 100)
        for a, b, c in _DATE_ORDERS
    ),
]
# Each segment after the first adds the cost of choosing among the five pattern types.
_SEGMENT_PENALTY = log10(5)

Match = tuple[int, int, float, str]


class GuessEstimator:
    """Models an attacker who knows the five patterns and tries ``COMMON_WORDS``, then ``words``.

    Words may have any length. A repeated unit within a value is limited to ``max_unit_length``
    characters, unless the whole value consists of repeats of that unit.
    """

    def __init__(
        self, words: Sequence[str] = (), max_unit_length: int = MAX_REPEAT_UNIT_LENGTH
    ):
        vocabulary = dict.fromkeys([*COMMON_WORDS, *words])
        # Rank 0 marks a prefix that is not itself a word.
        self._ranks = {
            word[:end]: 0
            for word in vocabulary
            for end in range(MIN_WORD_LENGTH, len(word))
        }
        self._ranks |= {word: rank for rank, word in enumerate(vocabulary, 1)}
        self._units = [
            re.compile(rf"(.{{1,{max_unit_length}}}{lazy})\1+") for lazy in ("?", "")
        ]

    def cheapest(self, value: str, enough: float = inf) -> tuple[float, list[str]]:
        """Return the log10 guess count and the patterns of the minimum-cost segmentation.

        Exits early with ``(enough, [])`` once no segmentation can cost less than ``enough``.
        """
        matches = self.matches(value)
        best_by_end = {}
        max_viable_end = 0
        next_match = next(matches, None)

        # Track the cheapest segmentation of each prefix, and the cheapest ending in brute force.
        best = [(-_SEGMENT_PENALTY, 0, "")]
        brute_force = (inf, 0)
        for position, character in enumerate(value):
            prefix_cost = best[-1][0] + _SEGMENT_PENALTY
            while next_match and next_match[0] == position:
                _, end, cost, pattern = next_match
                candidate = (prefix_cost + cost, position, pattern)
                next_match = next(matches, None)
                best_by_end[end] = min(candidate, best_by_end.get(end, candidate))
                if candidate[0] < enough:
                    max_viable_end = max(max_viable_end, end)
            cost, start = min(brute_force, (prefix_cost, position))
            brute_force = (cost + log10(alphabet_size(character)), start)
            if brute_force[0] >= enough and position >= max_viable_end:
                return enough, []
            candidate = (*brute_force, "brute force")
            best.append(min(candidate, best_by_end.pop(position + 1, candidate)))

        patterns, end = [], len(value)
        while end:
            _, end, pattern = best[end]
            patterns.append(pattern)
        return max(best[-1][0], 0.0), patterns[::-1]

    def matches(self, value: str) -> Iterator[Match]:
        """Yield ``(start, end, log10 guesses, pattern)`` for every match, ordered by start."""
        repeats = [self._repeats(value, pattern) for pattern in self._units]
        dates = [_match_dates(value, *date_pattern) for date_pattern in _DATE_PATTERNS]
        matchers = (
            self._words(value),
            self._period(value),
            _match_keyboard_walks(value),
            *repeats,
            *dates,
        )
        return heapq.merge(*matchers, key=itemgetter(0))

    def _words(self, value: str) -> Iterator[Match]:
        for start in range(len(value)):
            for end in range(start + MIN_WORD_LENGTH, len(value) + 1):
                token = value[start:end]
                normalized = token.lower().translate(_LEET_TABLE)
                if (rank := self._ranks.get(normalized)) is None:
                    break
                if rank:
                    is_standard_case = (
                        token.islower() or token.isupper() or token.istitle()
                    )
                    case_variants = (
                        1 + (not token.islower())
                        if is_standard_case
                        else 2 * len(token)
                    )
                    leet_variants = 1 if normalized == token.lower() else 4
                    yield start, end, log10(
                        rank * case_variants * leet_variants
                    ), "word"

    def _repeats(self, value: str, pattern: re.Pattern) -> Iterator[Match]:
        for match in pattern.finditer(value):
            yield self._repeat(*match.span(), match[1])

    def _period(self, value: str) -> Iterator[Match]:
        if 0 < (period := (value + value).find(value, 1)) < len(value):
            yield self._repeat(0, len(value), value[:period])

    def _repeat(self, start: int, end: int, unit: str) -> Match:
        return (
            start,
            end,
            self.cheapest(unit)[0] + log10((end - start) // len(unit)),
            "repeat",
        )


def _match_dates(value: str, pattern: re.Pattern, choices: int) -> Iterator[Match]:
    for match in pattern.finditer(value):
        yield *match.span(1), log10(choices), "date"


def _match_keyboard_walks(value: str) -> Iterator[Match]:
    """Find runs of adjacent keys. The cost depends on the choice of first key, length and turns."""
    steps = (
        b - a for a, b in pairwise(_KEY_COORDINATES.get(key, inf) for key in value)
    )
    start = 0
    for is_adjacent, run in groupby(steps, _ADJACENT_KEY_OFFSETS.__contains__):
        moves = list(run)
        if is_adjacent and len(moves) >= 2:
            turns = sum(a != b for a, b in pairwise(moves))
            ln_turn_combinations = (
                lgamma(len(moves)) - lgamma(turns + 1) - lgamma(len(moves) - turns)
            )
            shape_cost = ln_turn_combinations / log(10) + (turns + 1) * log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            cost = log10(len(_KEY_COORDINATES) * len(moves)) + shape_cost
            yield start, start + len(moves) + 1, cost, "keyboard walk"
        start += len(moves)


def alphabet_size(character: str) -> int:
    """Return the size of the character class that a brute-force search has to cover."""
    if character.isdigit():
        return 10
    return 100 if not character.isascii() else 26 if character.isalpha() else 33
