"""Bin packing by bin completion (Korf, 2002), on a histogram of item lengths.

Items of equal length are interchangeable, so a packing is a list of *patterns*, each with the number of bins that
use it. Runtime depends on the bin capacity and the search budget, but not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# The (length, copies) pairs of the items in one bin, longest first.
BinPattern = tuple[tuple[int, int], ...]
PatternCounts = list[tuple[BinPattern, int]]

MAX_SEARCH_STEPS = 3_000_000
# Best fit is much more expensive than expanding a node, so it completes a partial packing only at this interval.
_NODES_PER_BEST_FIT = 64
# Rounding lengths to finer fractions of a bin rarely tightens the lower bound.
_MAX_BIN_DIVISIONS = 32


@dataclass(frozen=True)
class PackingSolution:
    """Bin patterns with their counts, and a lower bound on the number of bins in any packing."""

    bins: PatternCounts
    lower_bound: int

    @property
    def size(self) -> int:
        """The number of bins."""
        return _count(self.bins)


def _count(bins: PatternCounts) -> int:
    return sum(num_bins for _, num_bins in bins)


def best_fit_decreasing(counts: np.ndarray) -> PatternCounts:
    """Pack ``counts[length]`` items of each length by best fit decreasing, with bin capacity ``len(counts) - 1``."""
    capacity = len(counts) - 1
    residuals = []
    bins_by_residual = defaultdict(list)

    def add_bins(residual: int, pattern: BinPattern, num_bins: int) -> None:
        if not bins_by_residual[residual]:
            insort(residuals, residual)
        bins_by_residual[residual].append((pattern, num_bins))

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(residuals, length)
            residual = residuals[index] if index < len(residuals) else capacity
            pattern, available_bins = (
                bins_by_residual[residual].pop()
                if residual < capacity
                else ((), remaining)
            )
            if pattern and not bins_by_residual[residual]:
                del residuals[index]
            copies = min(residual // length, remaining)
            used_bins = min(remaining // copies, available_bins)
            add_bins(
                residual - copies * length, (*pattern, (length, copies)), used_bins
            )
            if pattern and used_bins < available_bins:
                add_bins(residual, pattern, available_bins - used_bins)
            remaining -= used_bins * copies
    return [entry for residual in residuals for entry in bins_by_residual[residual]]


def _waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on wasted capacity.

    An item longer than half a bin can share that bin only with items that fit in its residual capacity.
    """
    capacity = len(counts) - 1
    sizes = np.arange((capacity + 1) // 2)
    return int(np.cumsum(sizes * (counts[capacity - sizes] - counts[sizes])).max())


def _total_length(counts: np.ndarray) -> int:
    return int(counts @ np.arange(len(counts)))


def _bin_count_lower_bound(counts: np.ndarray) -> int:
    return -(-(_total_length(counts) + _waste_lower_bound(counts)) // (len(counts) - 1))


def _dual_feasible_lower_bound(counts: np.ndarray, divisions: int) -> int:
    """Return a lower bound on the bin count using a dual feasible function (Fekete and Schepers, 2001).

    This captures waste that no small item can fill, such as the space left by two items just over a third of a bin.
    An item longer than i / (``divisions`` + 1) of a bin gets weight i / ``divisions``, and no bin can hold a total
    weight above 1. The reasoning in :func:`_waste_lower_bound` then applies to the weights.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    scaled_capacity = divisions * capacity
    quotient, remainder = np.divmod(lengths * (divisions + 1), capacity)
    weights = np.where(remainder, quotient * capacity, lengths * divisions)
    small_lengths = lengths[: (capacity + 1) // 2]
    waste = np.cumsum(
        counts[capacity - small_lengths]
        * (scaled_capacity - weights[capacity - small_lengths])
        - counts[small_lengths] * weights[small_lengths]
    )
    return -(-int(counts @ weights + waste.max()) // scaled_capacity)


def _extend_subset_sums(sums: int, length: int, copies: int) -> int:
    """Extend the subset-sum bitset ``sums`` with up to ``copies`` items of the given ``length``."""
    batch_size = 1
    while copies:
        batch_size = min(batch_size, copies)
        sums |= sums << batch_size * length
        copies = copies - batch_size
        batch_size = 2 * batch_size
    return sums


def _compute_subset_sums(candidates: list[tuple[int, int]], max_sum: int) -> list[int]:
    """For each i, return the bitset of sums up to ``max_sum`` reachable with the first i ``(length, count)`` pairs."""
    reachable, full_mask = [1], (2 << max_sum) - 1
    for length, count in candidates:
        if (reachable[-1] ^ full_mask) >> length == 0:
            break
        reachable.append(
            _extend_subset_sums(reachable[-1], length, min(count, max_sum // length))
            & full_mask
        )
    return reachable + reachable[-1:] * (len(candidates) + 1 - len(reachable))


class _BinCompletionSearch:
    """Depth-first branch-and-bound search in which each node completes bins containing the longest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: int) -> None:
        self._counts = counts.copy()
        self._capacity = len(counts) - 1
        self._steps = max_steps
        self._path: PatternCounts = []
        self._used = 0
        self._incumbent = best_fit_decreasing(counts)
        self._best = _count(self._incumbent)

    def run(self) -> PackingSolution:
        dual_bounds = (
            _dual_feasible_lower_bound(self._counts, divisions)
            for divisions in range(1, _MAX_BIN_DIVISIONS + 1)
        )
        lower_bound = max(_bin_count_lower_bound(self._counts), *dual_bounds)
        stack = [self._branches()]
        num_nodes = 0
        while stack and self._best > lower_bound and self._steps > 0:
            if len(self._path) == len(stack):
                self._take(*self._path.pop(), sign=-1)
            if (branch := next(stack[-1], None)) is None:
                stack.pop()
                continue
            self._path.append(branch)
            self._take(*branch)
            if self._used + _bin_count_lower_bound(self._counts) < self._best:
                num_nodes += 1
                if num_nodes % _NODES_PER_BEST_FIT == 0 or not self._counts.any():
                    self._complete_by_best_fit()
                stack.append(self._branches())
        if self._steps <= 0:
            self._complete_by_best_fit()
        return PackingSolution(
            self._incumbent, lower_bound if self._steps <= 0 else self._best
        )

    def _take(self, pattern: BinPattern, num_bins: int, sign: int = 1) -> None:
        self._used += sign * num_bins
        for length, copies in pattern:
            self._counts[length] -= sign * num_bins * copies

    def _complete_by_best_fit(self) -> None:
        remaining_bins = best_fit_decreasing(self._counts)
        self._steps -= len(remaining_bins)
        if self._used + _count(remaining_bins) < self._best:
            self._incumbent, self._best = (
                self._path + remaining_bins,
                self._used + _count(remaining_bins),
            )

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield undominated patterns, least waste first, each with its maximum bin count and then with one bin."""
        if not self._counts.any():
            return
        max_length = int(np.flatnonzero(self._counts)[-1])
        residual = self._capacity - max_length
        candidate_counts = self._counts[: residual + 1] - (
            np.arange(residual + 1) == max_length
        )
        candidates = list(
            zip(
                np.flatnonzero(candidate_counts).tolist(),
                candidate_counts[candidate_counts > 0].tolist(),
                strict=True,
            )
        )
        reachable = _compute_subset_sums(candidates, residual)
        self._steps -= len(candidates) + self._capacity // 8
        total_length = _total_length(self._counts)
        for waste in range(residual + 1):
            if waste > (self._best - 1 - self._used) * self._capacity - total_length:
                return
            if reachable[-1] >> residual - waste & 1:
                for completion in self._completions(
                    candidates, reachable, residual - waste, waste
                ):
                    pattern = tuple(
                        (Counter({max_length: 1}) + Counter(dict(completion))).items()
                    )
                    max_bins = min(
                        int(self._counts[length]) // copies
                        for length, copies in pattern
                    )
                    yield from (
                        (pattern, num_bins)
                        for num_bins in sorted({max_bins, 1}, reverse=True)
                    )

    def _completions(
        self, candidates: list, reachable: list[int], target_sum: int, waste: int
    ) -> Iterator[BinPattern]:
        """Yield the undominated subsets of ``candidates`` that sum to ``target_sum``, those with longer items first.

        A subset is dominated if an excluded item could be added, or swapped for one shorter item or for several
        items, using at most ``waste`` extra capacity. The sums of the selected items are tracked as bitsets.
        """

        def backtrack(
            limit: int,
            remaining: int,
            single_sums: int,
            multi_sums: int,
            dominated_sums: int,
        ) -> Iterator[BinPattern]:
            if not remaining:
                if not dominated_sums & 1 and not (limit and candidates[0][0] <= waste):
                    yield ()
                return
            for index in range(limit - 1, -1, -1):
                self._steps -= 1
                if self._steps <= 0 or not reachable[index + 1] >> remaining & 1:
                    return
                length, count = candidates[index]
                dominated_if_excluded = dominated_sums | (2 << length) - (
                    1 << max(length - waste, 0)
                )
                for copies in range(
                    (
                        0
                        if dominated_sums >> length & 1
                        else min(count, remaining // length)
                    ),
                    0,
                    -1,
                ):
                    if reachable[index] >> remaining - copies * length & 1:
                        pair_sums = (
                            single_sums | multi_sums | (copies > 1) << length
                        ) << length
                        next_multi_sums = multi_sums | _extend_subset_sums(
                            (single_sums | multi_sums) << length, length, copies - 1
                        )
                        next_multi_sums |= _extend_subset_sums(
                            pair_sums, length, max(copies - 2, 0)
                        )
                        if not next_multi_sums & dominated_sums:
                            next_dominated_sums = (
                                dominated_if_excluded
                                if copies < count
                                else dominated_sums
                            )
                            for suffix in backtrack(
                                index,
                                remaining - copies * length,
                                single_sums | 1 << length,
                                next_multi_sums,
                                next_dominated_sums,
                            ):
                                yield (length, copies), *suffix
                dominated_sums = dominated_if_excluded

        return backtrack(len(candidates), target_sum, 0, 0, 0)


def pack_lengths(
    counts: Mapping[int, int], capacity: int, search_steps: int = MAX_SEARCH_STEPS
) -> PackingSolution:
    """Pack ``counts[length]`` items of each length from 1 to ``capacity``, minimizing the number of bins.

    The search stops when the packing is proven optimal or after ``search_steps`` steps. Either way, every item is
    packed and the result never uses more bins than best fit decreasing.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return _BinCompletionSearch(histogram, search_steps).run()
