"""Tests for license signatures, keyword prefiltering and overlap resolution."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from starwright.llm.license_signatures import SIGNATURES, EvidenceType, LicenseSignature
from starwright.llm.licenses import scan_licenses
from tests.llm.corpora import generate_prose
from tests.support import assert_same_rows, collect_column

LICENSE_STATEMENTS = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa-4.0"],
    "Licensed under the Apache\n * License, Version 2.0": ["apache-2.0", "apache"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa-4.0"],
    "Dual: GPLv3 or the 3-Clause BSD License": ["gpl-3.0", "bsd-3-clause"],
    "This code is not in the public domain, but is compatible with the GPLv2.": [],
    "Tous droits réservés": ["all-rights-reserved"],
    "submit license plates, acc by, apache licensesé": [],
}


def test_assigns_most_specific_license_label(documents):
    labels = collect_column(
        scan_licenses(documents(list(LICENSE_STATEMENTS))).orderBy("doc_id"),
        "detections.label",
    )
    assert dict(zip(LICENSE_STATEMENTS, labels)) == LICENSE_STATEMENTS


def test_reports_word_and_code_point_offsets_at_end_of_long_text(documents):
    text = f"😀 {generate_prose(0, 60_000)} (Mozilla Public License 2.0)"
    ((detection,),) = collect_column(scan_licenses(documents([text])), "detections")
    assert (detection["first_word"], detection["end_word"]) == (60_001, 60_006)
    assert text[detection["start"] : detection["end"]] == "Mozilla Public License 2.0"


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([("short", "b c", 2), ("long", "a b c d", 1)], ["short"]),
        ([("inner", "b c", 1), ("outer", "a b c", 1)], ["outer"]),
        ([("left", "a b", 1), ("right", "b c", 1)], ["left", "right"]),
        ([("left", "a b", 1), ("right", "b c", 2)], ["right"]),
        ([("first", "b c", 1), ("second", "b .", 1)], ["first"]),
    ],
)
def test_overlaps_are_resolved_by_priority_containment_and_order(
    documents, rules, expected
):
    signatures = [
        LicenseSignature(label, ("b",), pattern, EvidenceType("test", priority, 1.0))
        for label, pattern, priority in rules
    ]
    assert collect_column(
        scan_licenses(documents(["a b c d"]), signatures), "detections.label"
    ) == [expected]


def test_prefilter_has_no_false_negatives():
    assert len(SIGNATURES) > 250
    for signature in SIGNATURES:

        @given(st.from_regex(re.compile(signature.pattern), fullmatch=True))
        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        def assert_contains_keyword(match):
            assert set(signature.keywords) & set(match.split(" "))

        assert_contains_keyword()


def brute_force_detections(text):
    """Yield ``(label, first_word, end_word)`` without prefiltering, checking each match against all accepted matches."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    normalised = f" {' '.join(words)} "
    matches = []
    accepted = []
    for rule_index, rule in enumerate(SIGNATURES):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised):
            start, end = (normalised.count(" ", 0, offset) for offset in match.span())
            matches.append(
                (
                    -rule.evidence.priority,
                    start - end,
                    rule_index,
                    set(range(start, end)),
                )
            )
    for rank, _, rule_index, span in sorted(matches, key=lambda match: match[:3]):
        is_suppressed = any(
            span <= other_span or (span & other_span and other_rank < rank)
            for other_rank, other_span in accepted
        )
        if SIGNATURES[rule_index].evidence.always_reported or not is_suppressed:
            accepted.append((rank, span))
            if SIGNATURES[rule_index].label:
                yield SIGNATURES[rule_index].label, min(span), max(span) + 1


def test_detections_in_random_fragments_match_brute_force(documents):
    rng = random.Random(0)
    statements = [statement.split() for statement in LICENSE_STATEMENTS]

    def sample_fragment():
        return " ".join(rng.choice(statements)[rng.randint(0, 2) : rng.randint(3, 14)])

    texts = [" ".join(sample_fragment() for _ in range(5)) for _ in range(300)]
    expected = [
        (doc_id, *detection)
        for doc_id, text in enumerate(texts)
        for detection in brute_force_detections(text)
    ]
    detections_df = scan_licenses(documents(texts)).selectExpr(
        "doc_id", "inline(detections)"
    )
    assert len(expected) > 500
    assert_same_rows(
        detections_df.select("doc_id", "label", "first_word", "end_word"), expected
    )
