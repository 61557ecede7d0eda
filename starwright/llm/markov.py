"""Distinguish random strings from identifiers with character-level Markov chains, using only native Spark expressions."""

from __future__ import annotations

import json
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    greatest,
    initcap,
    instr,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from starwright.llm.expressions import bind_once

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# All characters outside the alphabet map to state 0.
_NUM_STATES = len(ALPHABET) + 1

# Words that are common in source code and rare in prose.
_CODE_WORDS = """
    abstract access account adapter application array async attribute auth base buffer build builder cache callback
    check class client column config connection context controller count create current data database debug default
    delete directory document element engine error event exception execute factory field file filter find format
    function get global handler header helper http image impl import index init input instance interface item java
    json key layout length library list listener load local lock manager map max message method min model module name
    network node null number object offset option output package page parse path pointer pool process property
    provider proxy public query queue read registry remove request resource response result runtime schema script
    security server service session set size socket source stack state static status storage stream string
    system table target task template test text thread timeout type update url user util validate value version view
    widget window worker wrapper write xml
""".split()


def _transition_indices(text: Column) -> Column:
    """Map each character bigram to its index in the flattened transition matrix."""
    states_col = transform(
        split(text, ""), lambda character: instr(lit(ALPHABET), character)
    )
    return bind_once(
        states_col,
        lambda states: transform(
            F.slice(states, 2, size(states)),
            lambda next_state, i: states[i] * _NUM_STATES + next_state,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random versus non-random strings."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
        """Fit both Markov chains on ``(text, is_random)`` rows, adding ``smoothing`` to every transition count.

        Rows with nulls are skipped. Only the counts are collected to the driver, and their number is bounded by
        the alphabet size.
        """
        transitions_df = samples.select(
            "is_random", explode(_transition_indices(col("text"))).alias("transition")
        )
        counts = {
            (label, transition): count
            for label, transition, count in transitions_df.groupBy(
                *transitions_df.columns
            )
            .count()
            .collect()
        }

        def compute_log_probs(is_random: bool) -> Iterator[float]:
            for state in range(_NUM_STATES):
                smoothed_counts = [
                    counts.get((is_random, state * _NUM_STATES + next_state), 0)
                    + smoothing
                    for next_state in range(_NUM_STATES)
                ]
                yield from (
                    math.log(count / sum(smoothed_counts)) for count in smoothed_counts
                )

        log_prob_pairs = zip(
            compute_log_probs(True), compute_log_probs(False), strict=True
        )
        return cls(
            tuple(
                round(random_log_prob - non_random_log_prob, 3)
                for random_log_prob, non_random_log_prob in log_prob_pairs
            )
        )

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio per transition, in nats.

        The score is positive for random strings and 0 for strings with no transitions.
        """
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        total = aggregate(
            _transition_indices(text),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )
        return total / greatest(length(text) - 1, lit(1))


def _select_option(selector: Column, *options: Column) -> Column:
    return array(*options)[pmod(selector, lit(len(options))).cast("int")]


def _random_key(seed: Column) -> Column:
    """Generate a synthetic secret key by hashing ``seed`` and applying one of several common key encodings."""
    digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/", "")
    letters = translate(base62, string.digits, "")
    encodings = (
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        upper(base62),
        F.lower(base62),
        letters,
    )
    return left(_select_option(seed, *encodings, F.lower(letters)), lit(40))


def _format_identifier(phrase: Column) -> Column:
    """Format ``phrase`` in one of several common identifier, path or heading styles."""
    selector = xxhash64(phrase)
    lower = F.lower(phrase)
    capitalised = initcap(phrase)
    numeric_suffix = pmod(
        F.hash(phrase),
        _select_option(F.hash(lower, lower), lit(10), lit(100), lit(2100)),
    ).cast("string")
    return _select_option(
        selector,
        *(
            translate(words, " ", sep)
            for words in (lower, capitalised, upper(phrase))
            for sep in ("", "_")
        ),
        *(translate(concat_ws(" ", lower, numeric_suffix), " ", sep) for sep in "_-/"),
        *(concat(lit(sep * 4), translate(capitalised, " ", sep)) for sep in "=-_/"),
        concat(translate(capitalised, " ", ""), numeric_suffix),
    )


def generate_labelled_samples(
    docs: DataFrame, per_class: int = 20_000, max_documents: int = 1_000
) -> DataFrame:
    """Generate up to ``per_class`` synthetic ``(text, is_random)`` samples per label, for use without labelled data.

    Random samples are hash digests. Non-random samples are three-word identifiers: half built from common code
    words, and half from a hash-based sample of at most ``max_documents`` rows of ``docs``, so the training data
    covers the languages in the corpus.
    """
    spark = docs.sparkSession
    text_hash = xxhash64("text")
    sampled_df = docs.select("text").filter(
        pmod(text_hash, lit(max(docs.count(), 1))) < max_documents
    )
    corpus_phrases_df = (
        sampled_df.distinct()
        .orderBy(text_hash)
        .limit(max_documents)
        .select(
            explode(
                regexp_extract_all("text", lit(r"\b[A-Za-z]+ [A-Za-z]+ [A-Za-z]+"), 0)
            ).alias("text")
        )
        .orderBy(text_hash)
        .limit(per_class // 2)
    )
    code_words = split(lit(" ".join(_CODE_WORDS)), " ")
    sampled_words = (
        code_words[pmod(F.hash("id", lit(position)), size(code_words))]
        for position in range(3)
    )
    code_phrases_df = spark.range(per_class // 2).select(concat_ws(" ", *sampled_words))
    non_random_df = corpus_phrases_df.union(code_phrases_df).select(
        _format_identifier(col("text")), lit(False)
    )
    random_df = spark.range(per_class).select(_random_key(col("id")), lit(True))
    return non_random_df.union(random_df).toDF("text", "is_random")
