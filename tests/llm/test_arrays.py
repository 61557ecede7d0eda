"""Tests for the batch, array and Bloom filter helpers."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from starwright.llm.arrays import WordCache, split_words
from starwright.llm.bloom import BloomFilter
from starwright.llm.expressions import ascii_lower, cumulative_sum
from tests.support import collect_column


@given(st.lists(st.text("aZé \n\u00a0")), st.integers(0, 2))
def test_split_words_respects_text_boundaries_in_sliced_array(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:], lower=True)
    actual = [
        words.values[start:stop].to_pylist() for start, stop in pairwise(words.bounds)
    ]
    assert actual == [text.encode().lower().split() for text in texts[offset:]]


def test_word_cache_recomputes_only_uncached_words():
    computed_words = []

    def double_words(words):
        computed_words.extend(words.to_pylist())
        return pa.array([word * 2 for word in words.to_pylist()])

    cache = WordCache(double_words, capacity=2)
    for batch in ([b"a", b"b", b"a", b"c"], [b"c", b"b"], [b"a"], []):
        assert cache(pa.array(batch, pa.binary())).to_pylist() == [
            word * 2 for word in batch
        ]
    assert computed_words == [b"a", b"b", b"c", b"c"]


def test_cumulative_sum_handles_varying_array_lengths(frame):
    arrays = [list(range(1, length + 1)) for length in (*range(10), 1000)]
    sums = collect_column(
        frame("numbers array<int>", arrays), cumulative_sum(col("numbers"))
    )
    assert sums == [list(accumulate(numbers)) for numbers in arrays]


def test_ascii_lower_preserves_non_ascii_letters(frame):
    assert collect_column(
        frame("text string", ["AbZ", "ÄBİ", None]), ascii_lower(col("text"))
    ) == ["abz", "Äbİ", None]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(50_000).select(xxhash64("id").alias("hash"))
    matched_indices = BloomFilter.of(hashes_df.limit(500), "hash").passing(
        np.array(collect_column(hashes_df, "hash"))
    )
    assert set(range(500)) <= set(matched_indices) and len(matched_indices) < 520
