"""License statements in text, found by ordered signature rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from starwright.llm.arrays import (
    lengths_to_offsets,
    split_words,
    to_list,
    unpack_binary,
)
from starwright.llm.corpus import prepare_texts_for_arrow
from starwright.llm.license_signatures import SIGNATURES, LicenseSignature

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "evidence": pa.string(),
        "confidence": pa.float64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class _SignatureMatch(NamedTuple):
    first_word: int
    end_word: int
    rule: int


class _LicenseScanner:
    """Applies the signatures to the batches of one task."""

    def __init__(self, signatures: Sequence[LicenseSignature]) -> None:
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )".encode())
            for signature in signatures
        ]
        self._rules_by_keyword = defaultdict(list)
        for rule, signature in enumerate(signatures):
            for keyword in signature.keywords:
                self._rules_by_keyword[keyword.encode()].append(rule)
        self._keywords = pa.array(self._rules_by_keyword.keys(), pa.binary())

    def _match(self, words: list[bytes], rules: set[int]) -> Iterator[_SignatureMatch]:
        line = b" ".join([b"", *words, b""])
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
        for rule in rules:
            for found in self._patterns[rule].finditer(line):
                yield _SignatureMatch(
                    *np.searchsorted(spaces, found.span()).tolist(), rule
                )

    def _resolve(self, matches: list[_SignatureMatch]) -> list[_SignatureMatch]:
        """Drop each match that overlaps one of higher priority, or lies within one of the same priority."""

        def precedence(match: _SignatureMatch) -> tuple[int, int, int]:
            return (
                -self._signatures[match.rule].evidence.priority,
                match.first_word - match.end_word,
                match.rule,
            )

        accepted, covering = [], defaultdict(list)
        for match in sorted(matches, key=precedence):
            evidence, words = self._signatures[match.rule].evidence, range(
                match.first_word, match.end_word
            )
            rivals = (
                self._signatures[rival.rule].evidence
                for word in words
                for rival in covering[word]
            )
            is_outranked = any(rival.priority > evidence.priority for rival in rivals)
            is_contained = any(
                rival.end_word >= match.end_word for rival in covering[match.first_word]
            )
            if evidence.always_reported or not (is_outranked or is_contained):
                accepted.append(match)
                for word in words:
                    covering[word].append(match)
        return sorted(accepted)

    def _detect(
        self, text: np.ndarray, words: list[bytes], byte_starts: np.ndarray
    ) -> list[tuple]:
        rules = {
            rule
            for word in self._rules_by_keyword.keys() & words
            for rule in self._rules_by_keyword[word]
        }
        code_points = lengths_to_offsets(text & 0xC0 != 0x80)
        detections = []
        for first, end, rule in self._resolve(list(self._match(words, rules))):
            label = self._signatures[rule].label
            evidence = self._signatures[rule].evidence
            if label:
                span = code_points[
                    [byte_starts[first], byte_starts[end - 1] + len(words[end - 1])]
                ].tolist()
                detections.append(
                    (label, evidence.name, evidence.confidence, first, end, *span)
                )
        return detections

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Only texts that hold a keyword meet a regular expression, and only those that the keyword unlocks."""
        words, (data, text_bounds) = split_words(
            batch["text"], _SEPARATORS, lower=True
        ), unpack_binary(batch["text"])
        keyword_places = np.flatnonzero(pc.is_in(words.values, self._keywords))
        detections = [[] for _ in range(len(batch))]
        for row in np.unique(
            np.searchsorted(words.bounds, keyword_places, "right") - 1
        ):
            own, (start, stop) = (
                slice(*words.bounds[row : row + 2]),
                text_bounds[row : row + 2],
            )
            detections[row] = self._detect(
                data[start:stop],
                to_list(words.values[own]),
                words.byte_starts[own] - start,
            )
        return pa.record_batch(
            [batch["doc_id"], np.diff(words.bounds), detections], _RESULT_SCHEMA
        )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[LicenseSignature] = SIGNATURES
) -> DataFrame:
    """``(doc_id, n_words, detections)`` for each row, without a shuffle.

    A detection has a ``label``, its kind of ``evidence`` with that kind's ``confidence``, and its place both in
    words (``first_word``, ``end_word``) and in code points (``start``, ``end``). Words are runs of letters, digits
    and non-ASCII characters, so punctuation, comment marks and line breaks never hide a statement. Where matches
    overlap, the higher priority wins. At equal priority a match within another goes, and of two on the same words
    the earlier signature stays.

    A null or empty text has no words and no detections, and texts of any length are read whole. Every row gets its
    own result, whether its id is null or repeated. Other columns are ignored, and no rows give no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_LicenseScanner(signatures).scan, batches)

    return prepare_texts_for_arrow(docs, "doc_id").mapInArrow(
        scan, from_arrow_schema(_RESULT_SCHEMA)
    )
