"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as memory-mappable flat arrays.

Each id is emitted on the earliest arc that determines it. States that map the same suffixes to the same ids are
then merged, so words share suffixes as well as prefixes (Mihov and Maurel, 2000).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

from starwright.llm.arrays import (
    TOKEN_ID,
    lengths_to_offsets,
    concat_binary_groups,
    pack_binary,
    unpack_binary,
)

# An arc label is either a byte value or this end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257
_CELL_DTYPE = np.dtype("<u4")

_Entry = tuple[tuple[int, ...], tuple[int, ...]]
_Arc = tuple[int, tuple[int, ...], int]


def compile_lexicon(ids_by_word: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build an FST that maps exactly these words to their ids, serialised in the format :class:`Lexicon` reads."""
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            child_entries = list(group)
            common_prefix = os.path.commonprefix([ids for _, ids in child_entries])
            target = (
                0
                if label == _END_LABEL
                else build_state(child_entries, depth + 1, len(common_prefix))
            )
            arcs.append((label, common_prefix[num_emitted:], target))
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(
        [
            ((*word, _END_LABEL), tuple(ids))
            for word, ids in sorted(ids_by_word.items())
        ],
        0,
        0,
    )
    arcs = [
        (state * _NUM_LABELS + label, ids, target)
        for state_arcs, state in states.items()
        for label, ids, target in state_arcs
    ]
    # Append a sentinel arc that never matches, so that binary search always returns a valid index.
    keys, outputs, targets = zip(
        *sorted(arcs), (np.iinfo(_CELL_DTYPE).max, (), 0), strict=True
    )
    output_offsets = lengths_to_offsets([len(ids) for ids in outputs]).tolist()
    return np.array(
        [root, len(keys), *keys, *targets, *output_offsets, *chain(*outputs)],
        _CELL_DTYPE,
    ).tobytes()


@dataclass(frozen=True)
class Lexicon:
    """A compiled FST. Arcs are sorted by ``keys``, which encode the source state and label."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: pa.BinaryArray

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a local file, so that all workers on a machine share one copy."""
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        root, num_arcs = cells[:2].tolist()
        keys, targets, output_offsets, ids = np.split(
            cells[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        return cls(root, keys, targets, pack_binary(ids.view(TOKEN_ID), output_offsets))

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.BinaryArray]:
        """Run a vectorised lookup. Return a mask of the words found and packed ids, valid only for those words."""
        data, offsets = unpack_binary(words)
        labels = np.insert(data.astype(_CELL_DTYPE), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        sentinel_arc = len(self.keys) - 1
        matched_arcs = np.full(len(labels), sentinel_arc)
        positions = offsets[:-1]
        states = np.full(len(words), self.root, _CELL_DTYPE)
        while len(positions):
            search_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self.keys, search_keys)
            is_match = self.keys[arcs] == search_keys
            matched_arcs[positions[is_match]] = arcs[is_match]
            is_active = is_match & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        return matched_arcs[offsets[1:] - 1] != sentinel_arc, concat_binary_groups(
            self.outputs.take(matched_arcs), offsets
        )
