"""Blocking keys for fuzzy joins: similar strings are guaranteed to share a key, and unrelated strings rarely do.

Strings of lengths a and b with M matched characters have a common subsequence of at least ``t`` *n-grams*: M unigrams,
or 3M + 1 - a - b bigrams, since an unmatched character breaks at most one bigram. If n-grams are hashed into
(t - 1) // (k - 1) buckets, some bucket holds k of the common ones, in the same order in both strings. Every subsequence
of k n-grams within a bucket is therefore a key. One n-gram has a few hundred possible values; three have millions.

``t`` is derived from the name's length. Lengths are grouped into *bands* with the same bucket count, and a lookup value
generates keys for every band that could contain a similar name.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle

# Serialize this module with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDING_TOLERANCE = 1e-9

# Below this similarity too few bigrams are guaranteed to match, so unigrams are used instead.
_MIN_BIGRAM_CUTOFF = 0.75


def character_bits(text: str) -> int:
    """Return a bit sketch of a string's character counts that fits in a signed 64-bit integer.

    The n-th occurrence of a character always flips the same bit, so the Hamming distance between two sketches is at
    most the number of unmatched characters. Successive occurrences are offset by 26 bits to reduce collisions.
    """
    bits = 0
    for character, count in Counter(text).items():
        for occurrence in range(count):
            bits ^= 1 << (ord(character) + 26 * occurrence) % 63
    return bits


def _subsequences(grams: list[str], size: int) -> Iterator[str]:
    """Yield each distinct subsequence of ``size`` n-grams once, concatenated, so repetitive text yields few."""
    if size < 2:
        yield from set(grams) if size else [""]
        return
    for gram in set(grams):
        yield from (
            gram + suffix
            for suffix in _subsequences(grams[grams.index(gram) + 1 :], size - 1)
        )


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates blocking keys of up to ``grams_per_key`` n-grams for a similarity of at least ``cutoff``."""

    cutoff: float
    grams_per_key: int

    @property
    def length_ratio(self) -> float:
        """The minimum ratio of the shorter length to the longer for two similar strings."""
        return self.cutoff / (2 - self.cutoff) * (1 - ROUNDING_TOLERANCE)

    def of_name(self, name: str) -> list[str]:
        """Return the keys under which a name is indexed."""
        return list(self._keys(name, *self._band(len(name))))

    def of_value(self, value: str) -> list[str]:
        """Return the lookup keys that match every name similar to ``value``."""
        lengths = range(
            math.ceil(len(value) * self.length_ratio),
            int(len(value) / self.length_ratio) + 1,
        )
        return [
            key
            for band in set(map(self._band, lengths))
            for key in self._keys(value, *band)
        ]

    def _band(self, name_length: int) -> tuple[int, int]:
        """Return the n-grams per key and the bucket count, which is rounded down to a power of two to keep bands few."""
        total_length = name_length + math.ceil(name_length * self.length_ratio)
        matched_chars = self.cutoff * total_length / 2
        common_grams = (
            3 * matched_chars + 1 - total_length
            if self.cutoff >= _MIN_BIGRAM_CUTOFF
            else matched_chars
        )
        common_grams = math.ceil(common_grams * (1 - ROUNDING_TOLERANCE))
        key_size = min(self.grams_per_key, common_grams)
        return key_size, (
            1 << ((common_grams - 1) // (key_size - 1)).bit_length() - 1
            if key_size > 1
            else 1
        )

    def _keys(self, text: str, key_size: int, bucket_count: int) -> Iterator[str]:
        grams = (
            map("".join, zip(f"^{text}", f"{text}$"))
            if self.cutoff >= _MIN_BIGRAM_CUTOFF
            else text
        )
        buckets = defaultdict(list, {0: []})
        for gram in grams:
            buckets[zlib.crc32(gram.encode()) % bucket_count].append(gram)
        for bucket in buckets.values():
            yield from (
                f"{bucket_count}:{key}" for key in _subsequences(bucket, key_size)
            )
