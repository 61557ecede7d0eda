"""Array helpers for the batches of text that a task works on."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike, DTypeLike

WHITESPACE = b" \t\n\x0b\x0c\r"
# Token ids travel between operators as one binary value per document, in this layout.
TOKEN_ID = np.dtype("<u4")
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_WORDS_PER_CALL = 2**13


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """The n + 1 borders of n consecutive runs with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def pack_binary(values: np.ndarray, bounds: ArrayLike) -> pa.BinaryArray:
    """One binary value for each run ``values[bounds[i]:bounds[i + 1]]``, without copying."""
    offsets = (np.asarray(bounds, np.int64) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_lists(lists: Sequence[Sequence[int]], dtype: DTypeLike) -> pa.BinaryArray:
    """One binary value for each list of numbers."""
    return pack_binary(
        np.fromiter(chain.from_iterable(lists), dtype),
        lengths_to_offsets(list(map(len, lists))),
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`pack`, for binary values or strings; a null is an empty run."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    whole = whole.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = whole.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        whole.offset : whole.offset + len(whole) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def concat_binary_groups(pieces: pa.Array, bounds: np.ndarray) -> pa.BinaryArray:
    """Join the binary values ``pieces[bounds[i]:bounds[i + 1]]`` into one for each i."""
    data, offsets = unpack_binary(pieces)
    return pack_binary(data, offsets[bounds])


def to_list(strings: pa.Array) -> list:
    """Like ``to_pylist``, but several times faster for strings and bytes."""
    return strings.to_numpy(zero_copy_only=False).tolist()


class WordBatch(NamedTuple):
    """The words of a batch of texts. Those of text i are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.BinaryArray
    bounds: np.ndarray
    byte_starts: np.ndarray


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> WordBatch:
    """Split texts at runs of the ASCII ``separators``; ``lower`` also lower-cases A to Z."""
    data, text_bounds = unpack_binary(texts)
    raw = data.tobytes()
    inside = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    after_gap = np.concatenate(([True], ~inside))
    before_gap = np.concatenate((~inside, [True]))
    after_gap[text_bounds] = before_gap[text_bounds] = True
    starts = np.flatnonzero(inside & after_gap[:-1])
    lasts = np.flatnonzero(inside & before_gap[1:])
    letters = raw.translate(bytes(range(256)).lower() if lower else None, separators)
    values = pack_binary(
        np.frombuffer(letters, np.uint8), lengths_to_offsets(lasts + 1 - starts)
    )
    return WordBatch(values, np.searchsorted(starts, text_bounds), starts)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    coded = words.dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(coded.dictionary)), np.uint64
    )
    return distinct[coded.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    windows = np.full(count, width, np.uint64)
    for offset in range(width):
        windows *= HASH_BASE
        windows += hashes[offset : offset + count]
    return windows


class WordCache:
    """Applies a function of words once per distinct word, and remembers the first ``capacity`` results.

    The words that a task meets first are mostly the frequent ones, so nothing is ever evicted. The function gets
    a few thousand words at a time, since it usually turns them into Python objects.
    """

    def __init__(
        self, compute: Callable[[pa.BinaryArray], pa.BinaryArray], capacity: int = 2**18
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._words = self._results = pa.array([], pa.binary())

    def __call__(self, words: pa.BinaryArray) -> pa.BinaryArray:
        known = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        starts = range(known, len(coded.dictionary), _WORDS_PER_CALL)
        unseen = (coded.dictionary.slice(start, _WORDS_PER_CALL) for start in starts)
        results = pa.concat_arrays([self._results, *map(self._compute, unseen)])
        self._words, self._results = (
            coded.dictionary[: self._capacity],
            results[: self._capacity],
        )
        return results.take(coded.indices[known:])
