"""Detect secrets in text: known patterns, and long tokens that a Markov model scores as random.

Uses Spark expressions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starwright.functions.logic import is_true
from starwright.llm.corpus import null_to_empty
from starwright.llm.expressions import bind_once, cumulative_max, cumulative_sum
from starwright.llm.markov import RandomnessModel

RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretPattern:
    """A Java regular expression whose first group captures the secret and ends where the match ends."""

    kind: str
    pattern: str
    min_chars: int = 1


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", "([0-9a-f]{24,})"),
)


def _find_matches(
    text: Column, pattern: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    """Return ``(start, rank, end, kind, value)`` for the leftmost non-overlapping matches that meet ``min_chars``.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and the gaps
    between them.
    """
    regex = lit(pattern.pattern)

    def build_span(capture: Column, end: Column) -> Column:
        value = capture["value"]
        span_text = capture["match" if whole_matches else "value"]
        start = (end - length(span_text)).alias("start")
        kind = lit(pattern.kind).alias("kind")
        return struct(
            start, lit(rank).alias("rank"), end.alias("end"), kind, value.alias("value")
        )

    def build_spans(matches: Column) -> Column:
        gaps = split(text, regex)
        values = regexp_extract_all(text, regex, 1)
        captures = zip_with(
            matches,
            values,
            lambda match, value: struct(match.alias("match"), value.alias("value")),
        )
        ends = cumulative_sum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(size(matches) > 0, zip_with(captures, ends, build_span)).otherwise(
            array()
        )

    spans = bind_once(regexp_extract_all(text, regex, 0), build_spans)
    return F.filter(spans, lambda span: length(span["value"]) >= pattern.min_chars)


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    min_random_chars: int = 20,
    min_score: float = 0.5,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, where a span is ``(kind, start, end, score)`` with code point offsets.

    Every match of ``patterns`` produces a span. A token of at least ``min_random_chars`` key characters produces a
    ``random`` span if the model scores it at least ``min_score`` and no earlier span covers it. Spans are sorted by
    start offset, then by pattern order. The scan is a single projection with no shuffle.

    A span covers only the secret, unless ``whole_matches`` is set to include its prefix, such as ``password=``. The
    score is always computed on the secret alone.

    Null or empty text has no spans, and texts are never truncated. Every row gets its own result, even with a null
    or duplicate id. Other columns are ignored, and empty input produces empty output.
    """
    key_character = "[A-Za-z0-9+/_-]"
    token_pattern = SecretPattern(
        RANDOM_KIND, f"(?<!{key_character})({key_character}{{{min_random_chars},}})"
    )
    ranked_patterns = enumerate([*patterns, token_pattern])
    matches = concat(
        *(
            _find_matches(null_to_empty("text"), pattern, rank, whole_matches)
            for rank, pattern in ranked_patterns
        )
    )
    scored_spans = transform(
        sort_array(matches),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            model.score(span["value"]).alias("score"),
        ),
    )

    def filter_spans(spans: Column) -> Column:
        def should_keep(span: Column, max_prior_end: Column) -> Column:
            is_covered = is_true(max_prior_end >= span["end"])
            return (span["kind"] != RANDOM_KIND) | (
                (span["score"] >= min_score) & ~is_covered
            )

        return bind_once(
            cumulative_max(spans["end"]),
            lambda max_ends: F.filter(
                spans, lambda span, index: should_keep(span, get(max_ends, index - 1))
            ),
        )

    return docs.select(
        "doc_id", explode(array(bind_once(scored_spans, filter_spans))).alias("spans")
    )
