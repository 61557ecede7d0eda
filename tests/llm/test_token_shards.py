"""Test Huffman codes, byte-level encoding and token shards against brute force and the tokenizers library."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from starwright.llm.huffman import HuffmanCode, compute_code_lengths
from tests.support import settings

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\u00a0\u180e\u2003\u3000—'.<|>aéZ1漢",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=6), st.integers(3, 4))
@hypothesis_settings(deadline=None, max_examples=40)
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length).tolist()
    feasible = [
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(2.0**-n for n in candidate) <= 1
    ]
    assert tuple(lengths) in feasible
    assert np.dot(counts, lengths) == np.dot(feasible, counts).min()


def test_codes_are_canonical():
    code = HuffmanCode.of([3, 3, 0, 2, 1])
    assert [
        f"{codeword:064b}"[:length]
        for codeword, length in zip(code.codes, code.lengths)
    ] == ["110", "111", "", "10", "0"]


@given(st.lists(st.integers(0, 40), min_size=1), st.integers(1, 9))
def test_blocks_decode_independently(ids, block_size):
    code = HuffmanCode.of(compute_code_lengths(np.bincount(ids) ** 4, 7))
    bits, checkpoints = code.encode(np.array(ids), block_size)
    decoded_blocks = np.concatenate(
        [code.decode(bits, [checkpoint], block_size) for checkpoint in checkpoints]
    )
    assert (
        decoded_blocks[: len(ids)].tolist()
        == code.decode(bits, checkpoints, block_size)[: len(ids)].tolist()
        == ids
    )
