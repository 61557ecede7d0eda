"""Tests for similarity joins and connected components against brute-force results, using synthetic words."""

import random
from collections import Counter
from difflib import SequenceMatcher, get_close_matches

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starwright.operators.components import connected_components
from starwright.operators.matching import (
    generate_candidate_pairs,
    find_best_matches,
    cluster_spellings,
    prune_candidate_pairs,
)
from starwright.operators.signatures import SignatureGenerator, character_bits
from starwright.plans import marketplace as m
from starwright.plans.value_repairs import city_fuzzy_matches
from starwright.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    collect_column,
)


def words(seed, count, alphabet, lengths):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


@pytest.mark.parametrize("cutoff", [0.5, 0.8, 0.9])
def test_best_matches_agree_with_brute_force(frame, cutoff):
    names = words(1, 80, "abé🏠", range(11))
    values = sorted(set(words(2, 1500, "abé🏠$", range(13))))
    expected = []
    for value in values:
        similarity, name = max(
            (SequenceMatcher(None, name, value).ratio(), name) for name in names
        )
        if similarity >= cutoff:
            expected.append((value, name, similarity))
    assert_same_rows(
        find_best_matches(
            frame("value string", values), frame("name string", names), cutoff
        ),
        expected,
    )


def add_typos(word, edits, rng, alphabet):
    for _ in range(edits):
        pos = rng.randint(0, len(word))
        word = (
            word[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + word[pos + rng.randint(0, 1) :]
        )
    return word


@settings(max_examples=500, deadline=None)
@given(
    st.text("abcdefgh^$é🏠", max_size=60),
    st.integers(0, 14),
    st.integers(1, 4),
    st.integers(),
)
def test_strings_share_a_blocking_key_when_similarity_equals_cutoff(
    name, edits, grams_per_key, seed
):
    value = add_typos(name, edits, random.Random(seed), "axyz")
    if similarity := SequenceMatcher(None, name, value, autojunk=False).ratio():
        generator = SignatureGenerator(similarity, grams_per_key)
        assert set(generator.of_name(name)) & set(generator.of_value(value))


@settings(max_examples=500, deadline=None)
@given(st.text("abcz \0é🏠", max_size=200), st.integers(0, 14), st.integers())
def test_sketch_hamming_distance_is_bounded_by_unmatched_characters(name, edits, seed):
    value = add_typos(name, edits, random.Random(seed), "axyz")
    matched_chars = sum(
        block.size
        for block in SequenceMatcher(
            None, name, value, autojunk=False
        ).get_matching_blocks()
    )
    assert (character_bits(name) ^ character_bits(value)).bit_count() <= len(
        name
    ) + len(value) - 2 * matched_chars
    assert 0 <= character_bits(name) < 2**63


def find_difflib_matches(values, names):
    for value in values:
        for name in get_close_matches(value, names, 1, 0.8):
            yield value, name, SequenceMatcher(None, name, value).ratio()


def test_large_dictionary_yields_few_candidates_without_missing_matches(frame):
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    rng = random.Random(0)
    names = words(3, 10_000, alphabet, range(8, 25))
    values = sorted(
        {add_typos(name, rng.randint(1, 5), rng, alphabet) for name in names[:100]}
    )
    input_dfs = frame("value string", values), frame("name string", names)
    candidates_df = generate_candidate_pairs(*input_dfs, SignatureGenerator(0.8, 3))
    candidate_rows = collect_sorted_rows(candidates_df)
    total_pairs = len(values) * len(names)
    assert (
        len(candidate_rows) < total_pairs / 50
        and len(set(candidate_rows)) < total_pairs / 200
    )
    assert prune_candidate_pairs(candidates_df, 0.8).distinct().count() < 2 * len(
        values
    )
    assert_same_rows(find_best_matches(*input_dfs), find_difflib_matches(values, names))


def test_blocking_keys_of_small_tables_are_not_broadcast(frame):
    texts_df = materialize(
        frame("text string", words(4, 20, "abcdefgh", [40])), "texts"
    )
    assert "BroadcastExchange" not in get_executed_plan(
        generate_candidate_pairs(texts_df, texts_df, SignatureGenerator(0.8, 3))
    )


def test_rare_cities_are_matched_to_frequent_cities(spark, sample):
    counts = Counter(
        collect_column(
            m.read_table(spark, sample, m.CUSTOMER).dropna(subset="customer_city"),
            "customer_city",
        )
    )
    short_name_counts = {
        city: count for city, count in counts.items() if len(city) < 200
    }
    expected = find_difflib_matches(
        [city for city in short_name_counts if short_name_counts[city] < 3],
        [city for city in counts if counts[city] >= 3],
    )
    # get_close_matches ignores frequent characters in strings of 200 or more characters (autojunk).
    matches_df = city_fuzzy_matches(spark, sample).filter("length(city) < 200")
    assert_same_rows(matches_df.drop("row_count").dropna(), expected)


def test_cutoff_is_inclusive_and_long_strings_are_compared_in_full(frame):
    long_name = "ab" * 150
    names = ["abcda", "abcdz", "wxyz", long_name]
    values = ["abcdx", "w-xy-z", f"c{long_name}", None]
    assert_same_rows(
        find_best_matches(frame("value string", values), frame("name string", names)),
        [
            ("abcdx", "abcdz", 0.8),
            ("w-xy-z", "wxyz", 0.8),
            (f"c{long_name}", long_name, 600 / 601),
        ],
    )


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    offset = len(shorter) == len(longer)
    return any(
        longer[:i] + longer[i + 1 :] == shorter[:i] + shorter[i + offset :]
        for i in range(len(longer))
    )


def test_clusters_link_single_edits_transitively_within_each_group(frame):
    rows = [
        (group, word)
        for group in (1, 2)
        for word in words(group, 220, "a1🏠", range(3, 8))
    ]
    counts, expected = Counter(rows), []
    for group, word in counts:
        candidates = {
            other
            for other_group, other in counts
            if other_group == group and min(len(other), len(word)) >= 5
        }
        cluster = [word]
        for member in cluster:
            cluster += [
                other
                for other in candidates.difference(cluster)
                if is_one_edit_apart(member, other)
            ]
        canonical = min(cluster, key=lambda member: (-counts[group, member], member))
        expected.append((group, word, counts[group, word], canonical, len(cluster)))
    assert_same_rows(
        cluster_spellings(frame("group int, word string", rows), "word", ["group"]),
        expected,
    )


def test_long_chain_and_star_graphs_each_form_one_component(spark):
    chain_edges_df = spark.range(3000).select(
        col("id").alias("source"), (col("id") + 1).alias("target")
    )
    star_edges_df = spark.range(10_001, 11_000).select(
        col("id").alias("source"), lit(10_000).alias("target")
    )
    sizes_df = (
        connected_components(chain_edges_df.union(star_edges_df))
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_rows(sizes_df.drop("component")) == [
        (0, 3001),
        (10_000, 1000),
    ]
