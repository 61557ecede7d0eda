"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and queried inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

# Caps the filter at 32 MiB. Beyond a million hashes the false positive rate rises, but false negatives never occur.
_MAX_ADDRESS_BITS = 28
_BITS_PER_HASH = 256
# Each probe derives its bit index from a different part of the hash.
_PROBE_SHIFTS = (36, 8)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words. The number of bits is a power of two."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter from the long values in ``column``."""
        num_bits = 2 ** min(
            (max(df.count(), 1) * _BITS_PER_HASH).bit_length(), _MAX_ADDRESS_BITS
        )
        probes = array(
            *(
                shiftright(column, shift).bitwiseAND(num_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
        bits_df = df.select(explode(probes).alias("bit"))
        nonzero_words = (
            bits_df.groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""

        def is_bit_set(values: np.ndarray, shift: int) -> np.ndarray:
            addresses = values >> shift
            return (
                self.words.take(addresses >> 6 & len(self.words) - 1)
                >> (addresses & 63)
                & 1
                == 1
            )

        indices = np.flatnonzero(is_bit_set(hashes, _PROBE_SHIFTS[0]))
        for shift in _PROBE_SHIFTS[1:]:
            indices = indices[is_bit_set(hashes[indices], shift)]
        return indices
