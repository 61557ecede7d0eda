"""Tokenize texts into words, and into templates where numbers, names and units are replaced by typed slots."""

from __future__ import annotations

import string
import sys
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.arrays import lengths_to_offsets, hash_words, pack_binary

WORD, NUMBER, NAME, UNIT = range(4)
KIND_NAMES = ("word", "number", "name", "unit")

_SMALL_NUMBERS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty
"""
_LARGE_NUMBERS = "thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
# Aliases for each unit, canonical form first. They are only treated as units when adjacent to a number.
_UNITS = """
    mm millimeter millimeters, cm centimeter centimeters, m meter meters metre metres,
    km kilometer kilometers kilometre kilometres, inch inches, foot feet ft, yard yards, mile miles, mph, kph,
    mg, g gram grams, kg kilogram kilograms, ton tons tonne tonnes, ounce ounces oz, pound pounds lb lbs gbp £,
    ml, l liter liters litre litres, gallon gallons, pint pints, cup cups,
    ms, second seconds sec s, minute minutes min, hour hours hr hrs h, day days, week weeks, month months, year years,
    dollar dollars usd $, cent cents ¢, euro euros eur €, yen ¥, rupee rupees ₹,
    percent %, degree degrees °, volt volts, watt watts, kb, mb, gb
"""
# Any unit symbol can follow its number; currency symbols can also precede it.
_CURRENCY_SYMBOLS = "$€£¥₹"
# Stop words. These are never treated as names, even when capitalised.
_COMMON_WORDS = """
    a after all an and are as at before but by calculate each every find for from given he her his how i if in is it
    its of on or she so that the their then there these they this to was we were what when where which while who why
    with you
"""

_UNIT_ALIASES = {
    alias: group.split()[0] for group in _UNITS.split(",") for alias in group.split()
}
_UNIT_SYMBOLS = [alias for alias in _UNIT_ALIASES if not alias.isalpha()]
_CANONICAL_VALUES = {
    UNIT: _UNIT_ALIASES,
    NUMBER: {word: str(value) for value, word in enumerate(_SMALL_NUMBERS.split())},
}

_GAP, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
# Beyond the first two Unicode planes, all letters are ideographs.
_ALPHABETS_END, _IDEOGRAPHS_END = 0x20000, 0x40000


class TermBatch(NamedTuple):
    """Parallel arrays with one element per term in a batch of texts. A multi-word slot counts as one term.

    Attributes:
        hashes: Hash of the lower-cased word, or a constant per slot kind.
        kinds: ``WORD`` or the slot kind.
        is_common: Whether the term is a stop word.
        starts, ends: Code point offsets of the term in the joined texts.
        word_bounds: Index of each term's first word, followed by the total word count. Symbols do not count as words.
    """

    hashes: np.ndarray
    kinds: np.ndarray
    is_common: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    def cut(self, start: int, end: int) -> TermBatch:
        """Return the slice of terms in ``[start, end)``."""
        return TermBatch(
            *(values[start:end] for values in self[:-1]),
            self.word_bounds[start : end + 1],
        )


class ParsedBatch(NamedTuple):
    """A batch of newline-joined texts, with their start offsets and their terms in verbatim and template form."""

    joined: str
    text_bounds: np.ndarray
    verbatim: TermBatch
    template: TermBatch


def canonicalise_value(kind: int, raw_value: str) -> str:
    """Normalise a slot value so that ``hours`` equals ``h``, ``$`` equals ``dollars`` and ``five`` equals ``5``."""
    return _CANONICAL_VALUES.get(kind, {}).get(raw_value.lower(), raw_value.lower())


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return _IDEOGRAPH
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _GAP)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _slot_hashes() -> np.ndarray:
    return hash_words(pa.array(KIND_NAMES, pa.binary()))


def _insert_symbol_units(terms: TermBatch, code_points: np.ndarray) -> TermBatch:
    """Insert a unit slot after each unitless number next to a unit symbol, so that $5 matches 5 dollars."""

    def matches_at(positions: np.ndarray, characters: Sequence[str]) -> np.ndarray:
        return np.isin(
            code_points.take(positions, mode="wrap"), list(map(ord, characters))
        )

    number_indices = np.flatnonzero(
        (terms.kinds == NUMBER) & (np.roll(terms.kinds, -1) != UNIT)
    )
    before = terms.starts[number_indices] - 1
    after = terms.ends[number_indices]
    is_spaced = (
        matches_at(after, " ")
        & matches_at(after + 1, _UNIT_SYMBOLS)
        & ~matches_at(after + 2, string.digits)
    )
    symbol_pos = np.select(
        [
            matches_at(before, _CURRENCY_SYMBOLS),
            matches_at(after, _UNIT_SYMBOLS),
            is_spaced,
        ],
        [before, after, after + 1],
        -1,
    )
    insert_at = number_indices[symbol_pos >= 0] + 1
    symbol_pos = symbol_pos[symbol_pos >= 0]
    unit_terms = TermBatch(
        _slot_hashes()[UNIT],
        UNIT,
        False,
        symbol_pos,
        symbol_pos + 1,
        terms.word_bounds[insert_at],
    )
    return TermBatch(
        *(
            np.insert(values, insert_at, new_values)
            for values, new_values in zip(terms, unit_terms, strict=True)
        )
    )


class Canonicaliser:
    """Tokenizes texts into runs of letters, runs of digits and single ideographs, ignoring case and other characters.

    Any capitalised word that is not a stop word is treated as a name, including acronyms. This also matches many
    sentence-initial words, which is harmless: a duplicate text has the same slot there, with the same value.
    """

    def __init__(self) -> None:
        characters = list(map(chr, range(_ALPHABETS_END)))
        self._classes = np.full(sys.maxunicode + 1, _GAP, np.uint8)
        self._classes[:_ALPHABETS_END] = list(map(_classify_character, characters))
        self._classes[_ALPHABETS_END:_IDEOGRAPHS_END] = _IDEOGRAPH
        self._lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._lower[:_ALPHABETS_END] = [
            ord(character.upper().lower()[0]) for character in characters
        ]
        word_lists = {
            NUMBER: f"{_SMALL_NUMBERS} {_LARGE_NUMBERS}",
            UNIT: _UNITS,
            WORD: _COMMON_WORDS,
        }
        hashes = {
            kind: self._words(_to_code_points(words))[0].hashes
            for kind, words in word_lists.items()
        }
        self._listed = pa.array(np.concatenate(list(hashes.values())))
        self._listed_kinds = np.repeat(
            [*hashes, NAME], [*map(len, hashes.values()), 1]
        ).astype(np.uint8)

    def _words(
        self, code_points: np.ndarray
    ) -> tuple[TermBatch, np.ndarray, np.ndarray]:
        """Return the verbatim terms, a mask of digit runs and a mask of capitalised words."""
        classes = self._classes.take(code_points)
        lower = self._lower.take(code_points)
        in_word = classes != _GAP
        is_ideograph = classes == _IDEOGRAPH
        is_boundary = np.concatenate(([True], classes[1:] != classes[:-1], [True]))
        starts, last_chars = (
            np.flatnonzero(in_word & (edge | is_ideograph))
            for edge in (is_boundary[:-1], is_boundary[1:])
        )
        hashes = hash_words(
            pack_binary(lower[in_word], lengths_to_offsets(last_chars + 1 - starts))
        )
        kinds = np.full(len(starts), WORD, np.uint8)
        is_common = np.zeros(len(starts), bool)
        terms = TermBatch(
            hashes, kinds, is_common, starts, last_chars + 1, np.arange(len(starts) + 1)
        )
        return terms, classes[starts] == _DIGIT, lower[starts] != code_points[starts]

    def read(self, texts: Sequence[str]) -> ParsedBatch:
        """Parse one or more texts. Slots of the same kind separated by a single character, as in 3.5, are merged."""
        joined = "\n".join([*texts, ""])
        text_bounds = lengths_to_offsets([len(text) + 1 for text in texts])
        code_points = _to_code_points(joined)
        words, is_digits, is_capitalised = self._words(code_points)
        kinds = self._listed_kinds[
            pc.index_in(words.hashes, self._listed).fill_null(-1).to_numpy()
        ]
        kinds[is_digits], is_common = NUMBER, kinds == WORD
        is_adjacent = np.concatenate(
            ([False], words.starts[1:] - words.ends[:-1] <= 1, [False])
        )
        is_adjacent[np.searchsorted(words.starts, text_bounds)] = False
        is_adjacent = is_adjacent[: len(kinds)]
        kinds[(kinds == UNIT) & ~(is_adjacent & (np.roll(kinds, 1) == NUMBER))] = NAME
        kinds[(kinds == NAME) & ~is_capitalised] = WORD

        continues_slot = is_adjacent & (kinds != WORD) & (kinds == np.roll(kinds, 1))
        word_bounds = np.flatnonzero(np.append(~continues_slot, True))
        first_words = word_bounds[:-1]
        last_words = word_bounds[1:] - 1
        hashes = np.where(kinds == WORD, words.hashes, _slot_hashes()[kinds])
        first_word_fields = (
            values[first_words] for values in (hashes, kinds, is_common, words.starts)
        )
        template = TermBatch(*first_word_fields, words.ends[last_words], word_bounds)
        return ParsedBatch(
            joined, text_bounds, words, _insert_symbol_units(template, code_points)
        )
