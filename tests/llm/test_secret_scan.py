"""Test secret spans against Python regular expressions, and the randomness model on held-out strings.

All credentials in this file are fake.
"""

import argparse
import hashlib
import random
import re
import string
import unittest
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from starwright.llm.corpus import read_table
from starwright.llm.markov import ALPHABET, RandomnessModel, generate_labelled_samples
from starwright.llm.secret_scan import scan_secrets
from tests.support import assert_same_rows, collect_column

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def model(spark, sample):
    return RandomnessModel.train(
        generate_labelled_samples(read_table(spark, sample, "documents"))
    )


def reference_span_summary(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *(serialized.count(kind) for kind in SECRET_PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_model_distinguishes_held_out_keys_from_real_identifiers(frame, model):
    rng, digits = random.Random(1), string.digits
    alphabets = [
        string.ascii_letters + digits,
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    namespaces = (
        argparse,
        argparse.ArgumentParser,
        unittest.TestCase,
        F,
        type(frame("n int", [])),
        np,
    )
    identifiers = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 20
    ]
    scores = np.array(
        collect_column(
            frame("text string", keys + identifiers), model.score(col("text"))
        )
    )
    assert len(identifiers) > 40
    assert (
        np.mean(scores[: len(keys)] >= 0.5) > 0.97
        and np.mean(scores[len(keys) :] < 0.5) > 0.97
    )


def test_model_reports_only_secrets_missed_by_patterns(documents, model):
    key = "q7Zp2XvK9mWb4TzR8cYh3NfJ"
    digest = "9f86d081884c7d659a2feaa0c55ad015"
    text = f"é {key} and {digest}, but not get_default_connection_timeout or {'-' * 30}"
    (spans,) = collect_column(scan_secrets(documents([text]), model), "spans")
    assert [(span["kind"], text[span["start"] : span["end"]]) for span in spans] == [
        ("random", key),
        ("hex", digest),
    ]


def test_substrings_of_assigned_secret_are_not_reported_twice(documents, model):
    key = "q7Zp2XvK9mWb4TzR8cYh3NfJ"
    dotted_token = ".".join([key, key[::-1], key.swapcase()])
    text = f"token={dotted_token} {key}"
    (spans,) = collect_column(scan_secrets(documents([text]), model), "spans")
    assert [(span["kind"], text[span["start"] : span["end"]]) for span in spans] == [
        ("assign", dotted_token),
        ("random", key),
    ]


def test_whole_match_starts_at_key_name_and_preserves_secret_score(documents, model):
    docs_df = documents([f'😀 Api_Key": "{"0a" * 12}"'])
    (whole_spans,), (secret_spans,) = (
        collect_column(scan_secrets(docs_df, model, whole_matches=flag), "spans")
        for flag in (True, False)
    )
    assert [(span["kind"], span["start"], span["end"]) for span in whole_spans] == [
        ("assign", 2, 37),
        ("hex", 13, 37),
    ]
    assert [span["score"] for span in whole_spans] == [
        span["score"] for span in secret_spans
    ]


def test_score_is_mean_log_likelihood_ratio(frame):
    samples_df = frame(
        "text string, is_random boolean",
        [("aba", True), ("aaa", False), (None, True), ("ab", None)],
    )
    small_model = RandomnessModel.train(samples_df, smoothing=1)
    expected = (np.log(2 / 69 / (1 / 70)) + np.log(2 / 69 / (1 / 68))) / 2
    scores = collect_column(
        frame("text string", ["aba", "a", ""]), small_model.score(col("text"))
    )
    assert scores == pytest.approx([expected, 0, 0], abs=1e-3)


def test_random_spans_match_reference_implementation(documents, model):
    rng, expected = random.Random(3), []

    def reference_score(token):
        bigrams = pairwise(ALPHABET.index(char) + 1 for char in token)
        return sum(
            model.log_ratios[first * (len(ALPHABET) + 1) + second]
            for first, second in bigrams
        ) / (len(token) - 1)

    def generate_fragment():
        key = "".join(
            rng.choices(
                rng.choice([ALPHABET, "0123456789abcdef"]), k=rng.randint(15, 40)
            )
        )
        return rng.choice(["", "", "token=", "AKIA"]) + rng.choice(
            [key, "get_default_connection_pool"]
        )

    texts = [
        "".join(
            generate_fragment() + rng.choice([" ", ".", "😀", "", "\n"])
            for _ in range(6)
        )
        for _ in range(150)
    ]
    for doc_id, text in enumerate(texts):
        matches = (
            (match, min_length)
            for pattern, min_length in SECRET_PATTERNS.values()
            for match in re.finditer(pattern, text)
        )
        pattern_spans = [
            match.span(1)
            for match, min_length in matches
            if len(match[1]) >= min_length
        ]
        for token in re.finditer("[A-Za-z0-9+/_-]{20,}", text):
            if reference_score(token[0]) >= 0.5 and not any(
                start <= token.start() < token.end() <= end
                for start, end in pattern_spans
            ):
                expected.append(
                    (doc_id, "random", *token.span(), reference_score(token[0]))
                )
    spans_df = scan_secrets(documents(texts), model).select("doc_id", inline("spans"))
    assert len(expected) > 50
    assert_same_rows(spans_df.filter("kind = 'random'"), expected)
