"""Tests for the Jaccard similarity join against a brute-force reference, using synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from starwright.llm import shingles
from starwright.llm.count_rtree import CountVectorTree, merge_similar_sets
from starwright.llm.jaccard import (
    JaccardJoinConfig,
    find_near_duplicates,
    drop_near_duplicates,
)
from starwright.llm.shingles import find_candidate_sets, profile_shingle_sets
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings

JACCARD_THRESHOLD = Fraction(4, 5)


def brute_force_components(rows, config):
    """Return ``(doc_id, n_shingles, component_id)`` for each row by comparing all pairs."""
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + config.shingle_words]) for start in starts}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= config.threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_id_by_label = dict(
        sorted(
            (
                (label, doc_id)
                for (doc_id, _), label in zip(rows, labels)
                if doc_id is not None
            ),
            reverse=True,
        )
    )
    return [
        (doc_id, len(shingle_set), min_id_by_label.get(label))
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicate_texts():
    """Generate texts near the similarity threshold: random edits, sliding windows, and templates with varying suffixes."""
    rng, texts = random.Random(0), []
    for seed in range(4):
        base_words = generate_prose(seed, 120).split()
        for _ in range(25):
            edit_positions = set(rng.sample(range(120), rng.randint(0, 5)))
            texts.append(
                " ".join(
                    f"x{rng.random()}" if i in edit_positions else word
                    for i, word in enumerate(base_words)
                )
            )
    source_words = generate_prose(10, 400).split()
    texts += [
        " ".join(source_words[start : start + 94])
        for start in (*range(0, 120, 10), *range(121, 300, 10))
    ]
    texts += [
        f"{generate_prose(11, 60)} {generate_prose(100 + i, i % 20)}" for i in range(60)
    ]
    texts += [generate_prose(12, 30)] * 20
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(groups=7, tile_weight=600),
        JaccardJoinConfig(2, 0.5, groups=16, tile_weight=3000),
    ],
    ids=["default", "tiny tiles", "loose"],
)
def test_components_match_brute_force(spark, documents, join):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result_df = find_near_duplicates(documents(make_near_duplicate_texts()), join)
    expected = brute_force_components(make_near_duplicate_texts(), join)
    assert 5 < len({component for *_, component in expected}) < 100
    assert_same_rows(result_df.select("doc_id", "n_shingles", "component_id"), expected)


def test_handles_edge_case_rows_and_exact_threshold(documents):
    words = generate_prose(30, 104).split()
    rows = [
        *make_edge_case_documents(),
        (50, "ONE"),
        (51, "one one"),
        (52, generate_prose(1, 59_000)),
        (None, generate_prose(2, 80)),
    ]
    rows += [
        (60, " ".join(words)),
        (61, " ".join(words[:84])),
        (62, " ".join(words[21:])),
    ]
    expected = brute_force_components(rows, JaccardJoinConfig())
    assert {(61, 80, 60), (62, 79, 62), (50, 1, 3), (1, 0, 1)} < set(expected)
    assert_same_rows(
        find_near_duplicates(documents(rows)).select(
            "doc_id", "n_shingles", "component_id"
        ),
        expected,
    )


def test_keeps_one_unchanged_row_per_component(documents):
    unique_rows = [
        (1, generate_prose(0, 99)),
        (4, generate_prose(1, 50)),
        (5, None),
        (6, None),
    ]
    duplicate_rows = [
        (2, generate_prose(0, 100)),
        (None, generate_prose(0, 98)),
        unique_rows[1],
    ]
    assert_same_rows(
        drop_near_duplicates(documents(duplicate_rows + unique_rows)),
        make_document_rows(unique_rows),
    )


def test_detects_frequent_shingle_as_hot_token(documents):
    _, hot_tokens = profile_shingle_sets(
        documents(
            [
                f"{generate_prose(seed, 30)} all rights are kept here"
                for seed in range(60)
            ]
        ),
        5,
    )
    assert hot_tokens["count"].to_pylist() == [60]


def test_fan_out_limit_does_not_change_candidate_sets(spark, documents, monkeypatch):
    docs_df = documents([*make_near_duplicate_texts(), (None, None), (None, "once")])
    monkeypatch.setattr(shingles, "_MAX_HOT_TOKENS", 60)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        _, hot_tokens = profile_shingle_sets(docs_df, 5)
        baseline = collect_sorted_rows(
            find_candidate_sets(docs_df, 5, JACCARD_THRESHOLD, hot_tokens, 0)
        )
        monkeypatch.setattr(shingles, "_MAX_FAN_OUT", 3)
        assert (
            collect_sorted_rows(
                find_candidate_sets(docs_df, 5, JACCARD_THRESHOLD, hot_tokens, 0)
            )
            == baseline
        )
    assert len(baseline) > 100 and 0 < len(hot_tokens) <= 60


@given(st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=90))
@hypothesis_settings(deadline=None, max_examples=50)
def test_no_similar_pair_is_pruned(sets):
    sets = sets * 3
    tree = CountVectorTree(
        [np.array(sorted(tokens)) for tokens in sets], np.array(list(map(len, sets))), 5
    )
    candidate_pairs = [
        frozenset(pair)
        for pair in tree.surviving_pairs(JACCARD_THRESHOLD, np.arange(len(sets)))
    ]
    all_pairs = combinations(range(len(sets)), 2)
    similar_pairs = {
        frozenset((a, b))
        for a, b in all_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert similar_pairs <= set(candidate_pairs) and len(set(candidate_pairs)) == len(
        candidate_pairs
    )


def test_large_near_duplicate_clusters_need_linear_number_of_comparisons(monkeypatch):
    rng = np.random.default_rng(0)
    pairs = []
    original_surviving_pairs = CountVectorTree.surviving_pairs

    def record_pairs(*args):
        for pair in original_surviving_pairs(*args):
            pairs.append(pair)
            yield pair

    monkeypatch.setattr(CountVectorTree, "surviving_pairs", record_pairs)
    base_sets = rng.integers(2**62, size=(2, 200))
    sets = [
        np.sort(rng.choice(base_sets[i % 2], 195, replace=False)) for i in range(2000)
    ]
    labels = merge_similar_sets(
        sets, np.full(2000, 200), np.arange(2000), JACCARD_THRESHOLD, 251
    )
    assert labels.tolist() == [0, 1] * 1000 and len(pairs) == 1998
