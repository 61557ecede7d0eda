"""Tests for sequence packing against exhaustive search and best-fit decreasing, using synthetic data."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from starwright.llm.bin_completion import pack_lengths
from starwright.llm.corpus import read_table
from starwright.llm.packing import join_candidate_slots, pack_documents
from tests.support import assert_same_rows


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum ``(closed bin count, open bin load)`` over all item orderings."""
        subproblems = (
            (*solve(remaining[:i] + remaining[i + 1 :]), length)
            for i, length in enumerate(remaining)
        )
        states = (
            (n_closed, load + size) if load + size <= capacity else (n_closed + 1, size)
            for n_closed, load, size in subproblems
        )
        return min(states, default=(0, 0))

    return solve(tuple(sorted(lengths)))[0] + 1


def best_fit_bin_count(lengths, capacity):
    residual_capacities = []
    for length in sorted(lengths, reverse=True):
        residual = min(
            (residual for residual in residual_capacities if residual >= length),
            default=capacity,
        )
        if residual < capacity:
            residual_capacities.remove(residual)
        residual_capacities.append(residual - length)
    return len(residual_capacities)


def pack_and_validate(counts, capacity, **options):
    packing = pack_lengths(counts, capacity, **options)
    packed_counts = Counter()
    for pattern, n_bins in packing.bins:
        assert (
            n_bins > 0 and sum(length * count for length, count in pattern) <= capacity
        )
        for length, count in pattern:
            packed_counts[length] += count * n_bins
    assert packed_counts == counts
    return packing


def test_small_packings_are_provably_optimal_and_can_beat_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(1200):
        capacity = rng.choice([10, 24, 60, 100])
        min_length, max_length = rng.choice(
            [(1, capacity), (capacity // 6, capacity // 2), (1, capacity // 2)]
        )
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(1, 12))
        ]
        packing = pack_and_validate(Counter(lengths), capacity)
        best_fit_size = best_fit_bin_count(lengths, capacity)
        assert (
            packing.size == packing.lower_bound == optimal_bin_count(lengths, capacity)
        )
        greedy_packing = pack_and_validate(Counter(lengths), capacity, search_steps=0)
        assert (
            greedy_packing.size == best_fit_size
            and greedy_packing.lower_bound <= packing.size
        )
        n_improved += packing.size < best_fit_size
    assert n_improved >= 5


def test_lower_bound_accounts_for_unusable_capacity_without_search():
    for lengths, items_per_bin in (
        (range(683, 1024), 2),
        (range(513, 682), 3),
        (range(98, 103), 20),
    ):
        packing = pack_and_validate(
            Counter(dict.fromkeys(lengths, 6 * 10**9)), 2048, search_steps=0
        )
        assert (
            packing.size
            == packing.lower_bound
            == 6 * 10**9 * len(lengths) // items_per_bin
        )


def test_search_finds_perfect_packing_missed_by_best_fit():
    rng, lengths = random.Random(1), []
    for _ in range(15):
        first = rng.randint(380, 490)
        second = rng.randint(250, 300)
        lengths += [first, second, 1000 - first - second]
    assert (
        pack_and_validate(Counter(lengths), 1000).size
        == 15
        < best_fit_bin_count(lengths, 1000)
    )


def test_packs_very_large_item_counts_within_search_budget():
    counts = Counter({length: 10**10 + length for length in range(60, 130)})
    packing = pack_and_validate(counts, 300, search_steps=100_000)
    assert (
        packing.lower_bound
        <= packing.size
        < 0.98 * pack_and_validate(counts, 300, search_steps=0).size
    )


def test_skewed_lengths_do_not_cause_join_explosion(spark):
    counts = Counter({7: 40_000, **dict.fromkeys(range(1100, 1600), 1)})
    packing = pack_lengths(counts, 2048, search_steps=0)
    assert (
        sum(counts[length] for pattern, _ in packing.bins for length, _ in pattern)
        > 400 * counts.total()
    )
    candidates_df = join_candidate_slots(
        spark.range(counts.total()).toDF("number"), packing
    )
    assert candidates_df.count() <= 2 * counts.total()
    matched_df = candidates_df.filter(
        "number BETWEEN first_number AND first_number + places - 1"
    )
    assert dict(matched_df.groupBy("length").count().collect()) == counts


def test_packing_preserves_all_tokens_regardless_of_partitioning(frame):
    documents = {
        doc_id: [doc_id] * size
        for doc_id, size in enumerate([7, 8, 15, 16, 30, 0, *[1] * 20, 2, 3, 4])
    }
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes() or None, "x")
        for doc_id, ids in documents.items()
    ]
    encoded_df = frame("doc_id long, ids binary, length string", rows)
    packed = pack_documents(encoded_df, capacity=8, end_id=99)
    assert_same_rows(
        pack_documents(encoded_df.repartition(5), capacity=8, end_id=99).pieces,
        packed.pieces,
    )

    tokens_by_doc = defaultdict(list)
    sequences = packed.sequences().collect()
    for sequence in sequences:
        for doc_id, ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        ):
            tokens_by_doc[doc_id] += ids.tolist()
    assert {key: sorted(ids) for key, ids in tokens_by_doc.items()} == {
        key: [*ids, 99] for key, ids in documents.items()
    }
    assert len(sequences) == packed.n_sequences == packed.least_sequences == 17
