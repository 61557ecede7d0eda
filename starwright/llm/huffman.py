"""Canonical length-limited Huffman codes over token ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starwright.llm.arrays import lengths_to_offsets

# Bounds the size of the decoding table, which has 2**n entries when the longest code has n bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``. Ids that never occur get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    weights = np.empty(0, np.int64)
    leaves_by_level = []
    for _ in range(max_bits):
        candidates = np.concatenate((counts[used_ids], weights[:-1:2] + weights[1::2]))
        order = np.argsort(candidates, kind="stable")
        weights = candidates[order]
        leaves_by_level.append(order < len(used_ids))
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaves_by_level):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code. Codes are ordered by length, then id, so the code lengths alone define it.

    Attributes:
        lengths: The code length of each id.
        codes: The code of each id, left-aligned in a 64-bit word.
        table: The decoding table, which maps each ``table_bits``-bit string to the id whose code is its prefix.
    """

    lengths: np.ndarray
    codes: np.ndarray
    table: np.ndarray
    table_bits: int

    @classmethod
    def of(cls, lengths: np.ndarray) -> HuffmanCode:
        """Build the canonical code from the given code lengths."""
        lengths = np.asarray(lengths, np.uint8)
        table_bits = int(lengths.max(initial=1))
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        entry_counts = 1 << (table_bits - lengths[ids].astype(np.int64))
        codes = np.zeros(len(lengths), np.uint64)
        codes[ids] = lengths_to_offsets(entry_counts)[:-1].view(np.uint64) << (
            64 - table_bits
        )
        return cls(
            lengths, codes, np.repeat(ids.astype(np.uint32), entry_counts), table_bits
        )

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the MSB-first bitstream and the bit offset of each ``block_size``-id block."""
        offsets = lengths_to_offsets(self.lengths[ids])[:-1]
        shifted_codes = self.codes[ids] >> (offsets & 31).view(np.uint64)
        # Codes are shorter than 32 bits, so a code starts in every 32-bit word and spans at most two words.
        first_in_word = np.flatnonzero(np.diff(offsets >> 5, prepend=-1))
        word_pairs = np.bitwise_or.reduceat(shifted_codes, first_in_word)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), offsets[::block_size].copy()

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode the blocks that start at ``block_offsets``, vectorised across blocks with one table lookup per id.

        Every block yields ``block_size`` ids, so the caller must truncate the output if the last block is shorter.
        """
        words = np.frombuffer(bitstream + bytes(4), ">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        offsets = np.array(block_offsets, np.int64)
        decoded = np.empty((block_size, len(offsets)), np.uint32)
        for step_ids in decoded:
            lookahead = word_pairs.take(offsets >> 5, mode="clip") << (
                offsets & 31
            ).view(np.uint64)
            self.table.take(
                (lookahead >> (64 - self.table_bits)).view(np.int64),
                mode="clip",
                out=step_ids,
            )
            offsets += self.lengths[step_ids]
        return decoded.T.ravel()
