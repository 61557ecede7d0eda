"""Align a benchmark item with a document excerpt and detect leaked passages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

from starwright.llm.arrays import lengths_to_offsets, hash_windows
from starwright.llm.templates import (
    KIND_NAMES,
    NAME,
    WORD,
    TermBatch,
    canonicalise_value,
)

# Evidence weight of a common word or a slot with a substituted value. All other terms have weight 1.
_WEAK_EVIDENCE_WEIGHT = 0.25


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a passage as a benchmark leak.

    Attributes:
        window: Number of terms per sliding window. A shorter item is treated as a single window.
        min_item_terms: Items with fewer terms are skipped as too generic.
        min_coverage: A passage is a leak if it covers this fraction of an item's words, or ``enough_words`` of them.
        max_drift: Maximum number of terms inserted or deleted between two windows of the same passage.
        min_evidence: Minimum evidence score for a template match. A word or an unchanged slot scores 1, but a common
            word or a substituted slot scores only 0.25, since patterns like "X and Y in Z" occur in any text.
    """

    window: int = 6
    min_item_terms: int = 4
    min_coverage: float = 0.7
    enough_words: int = 13
    max_drift: int = 3
    min_evidence: float = 3.5

    def needed_words(self, item_word_counts: np.ndarray) -> np.ndarray:
        """Return the minimum number of words a passage must cover for each item."""
        return np.clip(
            np.ceil(self.min_coverage * item_word_counts - 1e-9), 1, self.enough_words
        ).astype(np.int64)


class AlignmentInput(NamedTuple):
    """The terms of an item or excerpt, with the concatenated batch text that their offsets index into."""

    terms: TermBatch
    joined: str

    def written(self, index: int) -> str:
        """Return the lowercased source text of the term at ``index``."""
        return self.joined[self.terms.starts[index] : self.terms.ends[index]].lower()


class _MatchRun(NamedTuple):
    """A contiguous match: item terms ``[first, end)`` equal the excerpt terms at the same indices plus ``shift``."""

    shift: int
    first: int
    end: int


def _find_match_runs(
    item: TermBatch, excerpt: TermBatch, window_size: int
) -> Iterator[_MatchRun]:
    """Yield the maximal contiguous matches that contain a full window and a literal word, ordered by shift."""
    literal_prefix_sums = lengths_to_offsets(item.kinds == WORD).tolist()
    starts_by_hash = defaultdict(list)
    for start, window_hash in enumerate(
        hash_windows(item.hashes, window_size).tolist()
    ):
        if literal_prefix_sums[start + window_size] > literal_prefix_sums[start]:
            starts_by_hash[window_hash].append(start)
    excerpt_windows = enumerate(hash_windows(excerpt.hashes, window_size).tolist())
    for shift in sorted(
        {
            pos - start
            for pos, window_hash in excerpt_windows
            for start in starts_by_hash.get(window_hash, ())
        }
    ):
        low = max(0, -shift)
        high = min(len(item.hashes), len(excerpt.hashes) - shift)
        match_mask = item.hashes[low:high] == excerpt.hashes[low + shift : high + shift]
        for is_match, group in groupby(match_mask.tolist()):
            start, low = low, low + len(list(group))
            if (
                is_match
                and low - start >= window_size
                and literal_prefix_sums[low] > literal_prefix_sums[start]
            ):
                yield _MatchRun(shift, start, low)


def _group_runs_into_passages(
    runs: Iterator[_MatchRun], max_drift: int
) -> list[list[_MatchRun]]:
    passages = []
    for run in runs:
        if not passages or run.shift - passages[-1][-1].shift > max_drift:
            passages.append([])
        passages[-1].append(run)
    return passages


def _align_terms(passage: list[_MatchRun], one_to_one: bool) -> dict[int, int]:
    """Map item term indices to excerpt term indices, preferring the longest run that covers each term.

    A repetitive template, such as a list, also matches itself at a small shift. Without ``one_to_one``, those
    matches would bind a slot to two values and let a short list cover a long one.
    """
    alignment = {}
    for run in sorted(passage, key=lambda run: (run.first - run.end, run.shift)):
        alignment |= {
            item_idx: item_idx + run.shift
            for item_idx in range(run.first, run.end)
            if item_idx not in alignment
        }
    excerpt_to_item = {
        excerpt_idx: item_idx for item_idx, excerpt_idx in reversed(alignment.items())
    }
    return (
        {item_idx: excerpt_idx for excerpt_idx, item_idx in excerpt_to_item.items()}
        if one_to_one
        else alignment
    )


def _find_substitutions(
    item: AlignmentInput,
    excerpt: AlignmentInput,
    alignment: dict[int, int],
    min_evidence: float,
) -> list[tuple] | None:
    """Return the ``(kind, old, new)`` slot substitutions, or None if they conflict or the evidence is insufficient.

    Each item value must always map to the same replacement, and distinct names must remain distinct.
    """
    kinds = item.terms.kinds.tolist()
    bindings = set()
    substitutions = set()
    evidence = 0.0
    for item_idx, excerpt_idx in alignment.items():
        is_weak = item.terms.is_common[item_idx]
        if kinds[item_idx] != WORD:
            raw_values = item.written(item_idx), excerpt.written(excerpt_idx)
            old_value, new_value = (
                canonicalise_value(kinds[item_idx], value) for value in raw_values
            )
            bindings.add((kinds[item_idx], old_value, new_value))
            if is_weak := old_value != new_value:
                substitutions.add((KIND_NAMES[kinds[item_idx]], *raw_values))
        evidence += _WEAK_EVIDENCE_WEIGHT if is_weak else 1
    names = [new_value for kind, _, new_value in bindings if kind == NAME]
    is_consistent = len({binding[:2] for binding in bindings}) == len(bindings) and len(
        set(names)
    ) == len(names)
    return sorted(substitutions) if is_consistent and evidence >= min_evidence else None


def find_leaked_passages(
    item: AlignmentInput,
    excerpt: AlignmentInput,
    is_template: bool,
    core_range: range,
    criteria: LeakCriteria,
) -> Iterator[tuple]:
    """Yield ``(start, end, matched_words, coverage, substitutions)`` for each leak that touches ``core_range``.

    Passages entirely outside that code point range are skipped, as they may be truncated at the excerpt boundaries.
    """
    num_terms = len(item.terms.hashes)
    word_counts = np.diff(item.terms.word_bounds)
    if num_terms < criteria.min_item_terms:
        return
    starts = excerpt.terms.starts
    ends = excerpt.terms.ends
    for passage in _group_runs_into_passages(
        _find_match_runs(item.terms, excerpt.terms, min(num_terms, criteria.window)),
        criteria.max_drift,
    ):
        alignment = _align_terms(passage, one_to_one=is_template)
        matched_words = int(word_counts[list(alignment)].sum())
        excerpt_indices = list(alignment.values())
        span = slice(
            min(run.first + run.shift for run in passage),
            max(run.end + run.shift for run in passage),
        )
        touches_core = (
            starts[span].min() <= core_range.stop
            and ends[span].max() >= core_range.start
        )
        if matched_words < criteria.needed_words(word_counts.sum()) or not touches_core:
            continue
        substitutions = (
            _find_substitutions(item, excerpt, alignment, criteria.min_evidence)
            if is_template
            else []
        )
        if substitutions is not None:
            yield int(starts[excerpt_indices].min()), int(
                ends[excerpt_indices].max()
            ), matched_words, matched_words / word_counts.sum(), substitutions
