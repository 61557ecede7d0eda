"""Count and locate text units using cached summaries of content-defined chunks.

A *unit* is a run of ASCII letters, or any other single code point. A chunk ends where the rolling hash of the
preceding bytes falls below a threshold, so a passage shared by many documents yields the same chunks at any offset.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from starwright.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary

_GEAR_TABLE = np.random.default_rng(0).integers(2**16, size=256, dtype=np.uint16)
_IS_LETTER_TABLE = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_SUMMARY_DTYPE = np.dtype(
    [("units", "i8"), ("chars", "i8"), ("opens_in_word", "?"), ("closes_in_word", "?")]
)


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, avg_chunk_bytes: int
) -> np.ndarray:
    """Return the boundaries of non-empty chunks using a 16-byte gear hash. Every text boundary is included."""
    hashes = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    candidates = np.flatnonzero(hashes < 2**16 // avg_chunk_bytes) + 1
    # Enforce a minimum gap, since repetitive text could otherwise be split after every byte.
    return np.union1d(
        candidates[np.diff(candidates, prepend=0) > avg_chunk_bytes // 8], text_offsets
    )


def _classify_bytes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-byte masks for letters, code point starts, and unit starts within each chunk."""
    is_letter = np.frombuffer(data.tobytes().translate(_IS_LETTER_TABLE), bool)
    starts_char = data & 0xC0 != 0x80
    continues_word = is_letter & np.roll(is_letter, 1)
    continues_word[offsets[:-1]] = False
    return is_letter, starts_char, starts_char & ~continues_word


def _summarise_chunks(chunks: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(chunks)
    is_letter, starts_char, starts_unit = _classify_bytes(data, offsets)
    counts = (
        np.add.reduceat(mask, offsets[:-1], dtype=np.int32)
        for mask in (starts_unit, starts_char)
    )
    return np.rec.fromarrays(
        [*counts, is_letter[offsets[:-1]], is_letter[offsets[1:] - 1]], _SUMMARY_DTYPE
    )


class ChunkSummaryCache:
    """Caches one summary per distinct chunk. Lookups compare hashes and then bytes, so hash collisions are safe.

    The most frequently used chunks are retained between batches, up to ``capacity`` bytes.

    Attributes:
        summarised: The number of chunk summaries computed so far (cache misses).
    """

    def __init__(self, capacity: int = 2**22) -> None:
        self._capacity, self.summarised = capacity, 0
        self._chunks = pa.array([], pa.binary())
        self._summaries = np.empty(0, _SUMMARY_DTYPE)
        self._uses = np.empty(0, int)

    def summaries(self, chunks: pa.BinaryArray) -> np.ndarray:
        """Return each chunk's own unit and code point counts, and whether it starts and ends with a letter."""
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        codes = encoded.indices.to_numpy()[num_cached:]
        distinct_chunks = encoded.dictionary
        summaries = np.concatenate(
            (self._summaries, _summarise_chunks(distinct_chunks[num_cached:]))
        )
        self.summarised += len(distinct_chunks) - num_cached
        use_counts = np.bincount(codes, minlength=len(distinct_chunks))
        use_counts[:num_cached] += self._uses
        ranking = np.argsort(use_counts, kind="stable")[::-1]
        retained = ranking[
            np.cumsum(np.diff(unpack_binary(distinct_chunks)[1])[ranking])
            <= self._capacity
        ]
        self._chunks, self._summaries, self._uses = (
            distinct_chunks.take(retained),
            summaries[retained],
            use_counts[retained],
        )
        return summaries[codes]


class UnitIndex:
    """An index of the units in a batch of texts.

    Attributes:
        counts: The number of units in each text.
    """

    def __init__(
        self, texts: pa.Array, cache: ChunkSummaryCache, avg_chunk_bytes: int
    ) -> None:
        data, text_offsets = unpack_binary(texts)
        chunk_offsets = find_chunk_boundaries(data, text_offsets, avg_chunk_bytes)
        self._chunks = pack_binary(data, chunk_offsets)
        self._firsts = np.searchsorted(chunk_offsets, text_offsets)
        summaries = cache.summaries(self._chunks)
        # Correct for double counting: a word that spans a chunk boundary is counted in both chunks.
        self._continues_word = np.append(
            summaries["opens_in_word"] & np.roll(summaries["closes_in_word"], 1), False
        )
        self._continues_word[self._firsts] = False
        self._units_before = lengths_to_offsets(
            summaries["units"] - self._continues_word[:-1]
        )
        self._chars_before = lengths_to_offsets(summaries["chars"])
        self.counts = np.diff(self._units_before[self._firsts])

    def locate(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the code point length of the first ``unit_counts[i]`` units of text i, scanning one chunk per text."""
        end_offsets = self._chars_before[self._firsts[1:]]
        in_range = unit_counts < self.counts
        target_units = (self._units_before[self._firsts[:-1]] + unit_counts)[in_range]
        chunk_indices = np.searchsorted(self._units_before, target_units, "right") - 1
        data, chunk_offsets = unpack_binary(self._chunks.take(chunk_indices))
        char_starts, unit_starts = map(
            np.flatnonzero, _classify_bytes(data, chunk_offsets)[1:]
        )
        unit_indices = (
            target_units
            - self._units_before[chunk_indices]
            + self._continues_word[chunk_indices]
        )
        byte_offsets = unit_starts[
            np.searchsorted(unit_starts, chunk_offsets[:-1]) + unit_indices
        ]
        char_offsets = np.searchsorted(char_starts, byte_offsets) - np.searchsorted(
            char_starts, chunk_offsets[:-1]
        )
        end_offsets[in_range] = self._chars_before[chunk_indices] + char_offsets
        return end_offsets - self._chars_before[self._firsts[:-1]]
