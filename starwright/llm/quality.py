"""Document quality filtering: two fixed rules, then robust multivariate outlier detection per language and source.

Uses Spark expressions only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asin,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    ln,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starwright.llm.corpus import (
    DOCUMENT_KEY,
    null_to_empty,
    text_key,
    exclude_documents,
    working_space,
)
from starwright.llm.expressions import bind_once
from starwright.llm.robust_covariance import RobustCovariance, chi_square_quantile
from starwright.sources.workspace import materialize

ORIGIN_COLUMNS = ("lang", "source")
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Ratio features, as (numerator, denominator, resolution). They are compared after the arcsine square root
# transform, which stabilises their variance. Where a ratio is zero for typical documents, the cutoff is about five
# times the resolution: 7% symbols, half of the lines duplicated, or a third of the words repeated.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.05),
    ("n_capitals", "word_chars", 0.07),
    ("n_non_letters", "word_chars", 0.07),
    ("n_dup_lines", "n_lines", 0.15),
    ("n_repeat_words", "n_words", 0.12),
)
_LOG_WORD_LENGTH_RESOLUTION = 0.08
_WINDOW_WORDS = 3
_START_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: Documents with fewer words are always rejected.
        max_repeat_percent: Documents with a higher percentage of words in repeated trigrams are always rejected.
        confidence: The fraction of a normally distributed group that lies within the distance cutoff.
        mean_prior, spread_prior: The group size at which a group's own mean or covariance has the same weight as
            that of its parent group: the language for a source, and the whole corpus for a language.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    confidence: float = 0.9999
    mean_prior: float = 5
    spread_prior: float = 10


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Equal keys must be adjacent once the values are sorted."""

    def filter_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                *(key(get(sorted_values, i + step)) for step in (-1, 1))
            ),
        )

    return bind_once(sort_array(values), filter_duplicates)


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is encoded as an integer (its hash followed by its start index) for sorting. Only n-grams with a
    duplicate hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS) + start

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).cast("binary").alias("content"),
            start.alias("start"),
        )

    codes = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), encode_ngram)
    candidates = transform(
        _find_duplicates(codes, lambda code: shiftright(code, _START_BITS)),
        decode_ngram,
    )
    starts = _find_duplicates(candidates, lambda ngram: ngram["content"])["start"]
    positions = transform(
        starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
    )
    return when(
        size(words) > _WINDOW_WORDS, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the :data:`STATISTIC_COLUMNS` for the full text.

    Words are split on ASCII whitespace, and blank lines are ignored.
    """

    def build_stats(words: Column, lines: Column, chars: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(chars, lit("[#*$%&|<>]")),
            regexp_count(chars, lit(r"\p{Lu}")),
            regexp_count(chars, lit(r"[^\p{L}\s\p{M}]")),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            _count_repeat_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTIC_COLUMNS, values, strict=True)
            )
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    # Strip lowercase ASCII letters and spaces in one cheap pass, so the three character counts scan far less text.
    remaining_chars = regexp_replace(text, "[a-z ]++", "")
    return bind_once(
        regexp_extract_all(text, lit(r"\S+"), 0),
        lambda words: bind_once(
            non_blank_lines,
            lambda lines: bind_once(
                remaining_chars, lambda chars: build_stats(words, lines, chars)
            ),
        ),
    )


def _build_features() -> list[tuple[Column, float]]:
    """Return ``(feature, resolution)`` pairs for the transformed statistics."""
    ratios = [
        (asin(sqrt(col(count) / col(total))), resolution)
        for count, total, resolution in _RATIO_FEATURES
    ]
    return [
        (ln(col("word_chars") / col("n_words")), _LOG_WORD_LENGTH_RESOLUTION),
        *ratios,
    ]


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute the :data:`STATISTIC_COLUMNS`, ``base_failed``, ``distance`` and ``kept`` for each document.

    Input rows are ``(doc_id, text, lang, source)``. ``base_failed`` flags documents that are too short or too
    repetitive. The rest are represented by mean word length and the ratios of symbols, capitals, non-letters,
    duplicate lines and repeated words. ``distance`` is their Mahalanobis distance from the minimum covariance
    determinant estimate for their language and source, which is robust as long as less than half of that group are
    outliers. Texts are read once and never shuffled.

    The smaller a group, the more its estimate is shrunk towards those of its language and the corpus. The only
    document in a group is therefore kept only if it is typical of the corpus, while a few dozen similar documents
    establish their own baseline. In a single-document corpus, the document is kept unless it is too short or too
    repetitive.

    Null or empty text has no words and fails with a null distance. Texts are never truncated. A null language or
    source is treated as a regular value. Every row contributes and gets its own result, even with a null or duplicate
    id, and identical rows get identical results. Other columns are ignored, and empty input produces empty output.
    """
    too_short = col("n_words") < max(thresholds.min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    features, resolutions = zip(*_build_features(), strict=True)
    estimator = RobustCovariance(ORIGIN_COLUMNS, resolutions)
    is_inlier = col("squared_distance") <= chi_square_quantile(
        thresholds.confidence, len(features)
    )
    with working_space(docs.sparkSession) as persist:
        stats_df = docs.select(
            "doc_id",
            text_key(),
            *ORIGIN_COLUMNS,
            inline(array(compute_text_statistics(null_to_empty("text")))),
        )
        flagged_df = materialize(stats_df, "text-statistics").withColumn(
            "base_failed", too_short | too_repetitive
        )
        vector = when(~col("base_failed"), array(*features))
        points = materialize(flagged_df.withColumn("vector", vector), "quality-vectors")
        model = estimator.fit_nested(
            points, thresholds.mean_prior, thresholds.spread_prior
        )
        results_df = estimator.with_distance(points, model).select(
            *DOCUMENT_KEY,
            *ORIGIN_COLUMNS,
            *STATISTIC_COLUMNS,
            "base_failed",
            sqrt("squared_distance").alias("distance"),
            (~col("base_failed") & is_inlier).alias("kept"),
        )
        return persist(results_df, "quality-verdicts")


def drop_low_quality_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    return exclude_documents(
        docs, evaluate_quality(docs, thresholds).filter(~col("kept")), ORIGIN_COLUMNS
    )
