"""An R-tree over the count vectors of token sets, used for set similarity search within a single task.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. Two sets share
at most the smaller count in each group, so the sum of the element-wise minima is an upper bound on their
intersection size. Applied to the upper corners of two bounding boxes, the same sum bounds every pair between them
(Zhang et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement, product
from typing import Any, NamedTuple

import numpy as np

_LEAF_CAPACITY = 32
_FAN_OUT = 4


def is_similar(overlap: Any, size_sum: Any, threshold: Fraction) -> Any:
    """Check that Jaccard similarity is at least ``threshold`` using integer math. Accepts scalars, arrays or columns."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


class _RTreeNode(NamedTuple):
    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: tuple[_RTreeNode, ...]


class CountVectorTree:
    """A bulk-loaded R-tree. ``sizes`` may also count tokens omitted from ``token_sets`` that occur in no other set."""

    def __init__(
        self, token_sets: Sequence[np.ndarray], sizes: np.ndarray, groups: int
    ) -> None:
        self._points = np.array(
            [np.bincount(tokens % groups, minlength=groups) for tokens in token_sets],
            np.int32,
        )
        self._sizes = sizes
        self._root = self._load(np.arange(len(token_sets)))

    def _load(self, members: np.ndarray) -> _RTreeNode:
        """Build a subtree by partitioning the points along the highest-variance axis. Set size counts as an axis."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        if len(members) > _LEAF_CAPACITY:
            coordinates = np.column_stack((points, sizes))
            sorted_members = members[
                np.argsort(
                    coordinates[:, coordinates.var(axis=0).argmax()], kind="stable"
                )
            ]
            partitions = np.array_split(
                sorted_members, min(_FAN_OUT, len(members) // _LEAF_CAPACITY + 1)
            )
            children = tuple(map(self._load, partitions))
        return _RTreeNode(members, points.max(axis=0), sizes.min(), children)

    def surviving_pairs(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the candidate pairs that have different ``labels`` and are not pruned by the upper bound.

        The caller may merge labels in place while iterating. Node pairs whose members all share a label are then
        skipped, so a cluster of near-duplicates yields about one pair per member.
        """
        stack = [(self._root, self._root)]
        while stack:
            left, right = stack.pop()
            max_overlap = np.minimum(left.upper_corner, right.upper_corner).sum()
            if not is_similar(
                max_overlap, left.least_size + right.least_size, threshold
            ):
                continue
            if not np.ptp(labels[np.concatenate((left.members, right.members))]):
                continue
            if not left.children and not right.children:
                yield from self._leaf_pairs(left, right, threshold, labels)
            elif left is right:
                stack += combinations_with_replacement(left.children, 2)
            else:
                stack += product(left.children or [left], right.children or [right])

    def _leaf_pairs(
        self,
        left: _RTreeNode,
        right: _RTreeNode,
        threshold: Fraction,
        labels: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        rows = left.members[:, None]
        columns = right.members
        max_overlaps = np.minimum(self._points[rows], self._points[columns]).sum(axis=2)
        is_candidate = is_similar(
            max_overlaps, self._sizes[rows] + self._sizes[columns], threshold
        )
        indices = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        for first, second in zip(
            left.members[indices[0]].tolist(),
            right.members[indices[1]].tolist(),
            strict=True,
        ):
            if labels[first] != labels[second]:
                yield first, second


def merge_similar_sets(
    token_sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
    groups: int,
) -> np.ndarray:
    """Return a copy of ``labels`` in which the clusters of each similar pair are merged under the smaller label.

    Each candidate pair from the tree is verified against its exact token overlap.
    """
    labels = labels.copy()
    for first, second in CountVectorTree(token_sets, sizes, groups).surviving_pairs(
        threshold, labels
    ):
        sorted_tokens = np.sort(
            np.concatenate((token_sets[first], token_sets[second])), kind="stable"
        )
        if is_similar(
            np.count_nonzero(sorted_tokens[1:] == sorted_tokens[:-1]),
            sizes[first] + sizes[second],
            threshold,
        ):
            min_label, max_label = sorted((labels[first], labels[second]))
            labels[labels == max_label] = min_label
    return labels
