"""Tests for fill-in-the-middle against an unchunked regex reference, using synthetic texts."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from starwright.llm.content_chunks import ChunkSummaryCache, UnitIndex
from starwright.llm.corpus import read_table
from starwright.llm.fill_in_middle import FillInMiddleConfig, apply_fill_in_middle
from tests.llm.corpora import generate_prose
from tests.support import assert_same_rows

UNIT_PATTERN = re.compile("[A-Za-z]+|[^A-Za-z]")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_result(doc_id, text):
    units = UNIT_PATTERN.findall(text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha256(text), sha256(text)
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hash_values[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        sha256(f"{context}<M>{middle}"),
        sha256(text),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abZ é漢😀\n@[", max_size=40), min_size=1, max_size=6),
    st.sampled_from([2, 4, 16]),
    st.randoms(),
)
def test_counts_and_locates_units_across_chunk_boundaries(texts, chunk_bytes, rng):
    cache = ChunkSummaryCache(capacity=30)
    units_per_text = [UNIT_PATTERN.findall(text) for text in texts]
    for _ in range(2):
        index, split_points = UnitIndex(pa.array(texts), cache, chunk_bytes), [
            rng.randint(0, len(units)) for units in units_per_text
        ]
        assert index.counts.tolist() == list(map(len, units_per_text))
        assert index.locate(np.array(split_points)).tolist() == [
            len("".join(units[:end]))
            for units, end in zip(units_per_text, split_points)
        ]


def test_reuses_cached_chunk_summaries_for_shifted_passage():
    cache = ChunkSummaryCache()
    passage = generate_prose(0, 8000)
    UnitIndex(pa.array([passage]), cache, 256)
    baseline_count = cache.summarised
    UnitIndex(pa.array([f"{'x' * shift} {passage}" for shift in range(10)]), cache, 256)
    assert baseline_count > 100 and cache.summarised <= baseline_count + 30


def test_texts_with_sentinel_fragments_round_trip(documents):
    rng = random.Random(0)
    config = FillInMiddleConfig(
        7, 100, 50, ("<|pre|>", "<|suf|>", "[mid]"), chunk_bytes=4
    )
    texts = [
        "".join(rng.choices(["<|", "pre", "suf|>", "|>", "[", "mid]", "<P>"], k=5))
        for _ in range(500)
    ]
    result_df = apply_fill_in_middle(documents(texts), config)
    assert_same_rows(
        result_df.select("doc_id", config.restore(col("output"), col("form"))),
        enumerate(texts),
    )
    assert min(count for _, count in result_df.groupBy("form").count().collect()) > 50


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("ab", "ba", "c"), ("##", "<S>", "<M>"), ("", "a", "b")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinel"):
        FillInMiddleConfig(sentinels=sentinels)
