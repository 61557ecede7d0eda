"""Fuzzy string matching: correct values against a dictionary and cluster near-duplicate spellings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    negate,
    pandas_udf,
    sequence,
    sha2,
    shiftright,
    struct,
    substr,
    unhex,
)

from starwright.operators.audit import AuditedTable
from starwright.operators.components import connected_components
from starwright.operators.joins import count_unmatched_keys, lookup
from starwright.operators.signatures import (
    ROUNDING_TOLERANCE,
    SignatureGenerator,
    character_bits,
)
from starwright.session import estimate_size_bytes
from starwright.sources.workspace import materialize

# Longer blocking keys match fewer names, but each string has more of them. They pay off above a few thousand names.
_SMALL_DICTIONARY_BYTES = 2**16


def _explode_blocking_keys(
    strings_df: DataFrame, key_func: Callable[[str], list[str]]
) -> DataFrame:
    @pandas_udf("array<string>")
    def blocking_keys_udf(batch: pd.Series) -> pd.Series:
        return batch.map(key_func)

    @pandas_udf("long")
    def character_bits_udf(batch: pd.Series) -> pd.Series:
        return batch.map(character_bits)

    # Repartition explicitly: the keys are far larger than their strings, so input size is a poor guide to task count.
    strings_df = strings_df.repartition(
        strings_df.sparkSession.sparkContext.defaultParallelism, strings_df[0]
    )
    keyed_df = strings_df.withColumns(
        {
            f"{strings_df.columns[0]}_bits": character_bits_udf(strings_df[0]),
            "key": blocking_keys_udf(strings_df[0]),
        }
    )
    return keyed_df.withColumn("key", explode_outer("key"))


def generate_candidate_pairs(
    values_df: DataFrame, names_df: DataFrame, signature_generator: SignatureGenerator
) -> DataFrame:
    """Return ``(value, value_bits, name, name_bits)`` once per shared blocking key. No similar pair is missed."""
    names_df = names_df.toDF("name").dropna().distinct()
    max_name_length = names_df.agg(F.max(length("name"))).scalar()
    values_df = values_df.toDF("value").filter(
        length("value") * signature_generator.length_ratio <= max_name_length
    )
    # Force a sort-merge join: Spark estimates the keys to be as small as their strings and would broadcast them.
    join_sides = _explode_blocking_keys(
        values_df, signature_generator.of_value
    ), _explode_blocking_keys(names_df, signature_generator.of_name).hint("merge")
    return lookup(*join_sides, ["key"], "inner").drop("key")


def _max_unmatched_chars(cutoff: float) -> Column:
    return (length("value") + length("name")) * (1 - cutoff) + ROUNDING_TOLERANCE


def prune_candidate_pairs(candidates_df: DataFrame, cutoff: float) -> DataFrame:
    """Return the ``(value, name)`` pairs whose lengths and character counts allow them to reach ``cutoff``.

    The input comes from :func:`generate_candidate_pairs`. Spark pushes both checks into the join condition, so
    pruned candidates are never shuffled.
    """
    differing_bits = bit_count(col("value_bits").bitwiseXOR(col("name_bits")))
    min_unmatched_chars = greatest(
        differing_bits, F.abs(length("value") - length("name"))
    )
    return candidates_df.filter(
        min_unmatched_chars <= _max_unmatched_chars(cutoff)
    ).select("value", "name")


def find_best_matches(
    values_df: DataFrame,
    names_df: DataFrame,
    cutoff: float = 0.8,
    grams_per_key: int | None = None,
) -> DataFrame:
    """Return ``(value, name, similarity)`` for each value whose best match reaches ``cutoff``, which must be positive.

    Both inputs have a single string column. Similarity is the Ratcliff/Obershelp ratio: twice the number of
    characters in matching blocks, divided by the combined length. Ties go to the name that sorts last.

    Values are joined to names on blocking keys from :class:`SignatureGenerator`, which miss no matches for any
    ``grams_per_key``. Length, character count and edit distance filters, which all bound the similarity, prune
    nearly all non-matches before a pandas UDF scores the rest.
    """

    @pandas_udf("double")
    def similarity(names: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            [
                SequenceMatcher(None, *pair, autojunk=False).ratio()
                for pair in zip(names, values)
            ]
        )

    value, name = col("value"), col("name")
    grams_per_key = grams_per_key or (
        2 if estimate_size_bytes(names_df) <= _SMALL_DICTIONARY_BYTES else 3
    )
    return (
        prune_candidate_pairs(
            generate_candidate_pairs(
                values_df, names_df, SignatureGenerator(cutoff, grams_per_key)
            ),
            cutoff,
        )
        .groupBy(value, name)
        # Aggregating the allowance blocks predicate pushdown, so the costly filter runs per pair, not per shared key.
        .agg(F.max(_max_unmatched_chars(cutoff)).alias("allowance"))
        .filter(levenshtein(value, name) <= col("allowance"))
        .withColumn("similarity", similarity(name, value))
        .groupBy(value)
        .agg(F.max(struct("similarity", name)).alias("best"))
        .select(value, "best.name", "best.similarity")
        .filter(col("similarity") >= cutoff)
    )


def find_corrections(
    df: DataFrame, column: str, names_df: DataFrame, cutoff: float = 0.8
) -> DataFrame:
    """Return ``(value, row_count, name, similarity)`` for each non-null value of ``column`` not in ``names_df``.

    ``name`` and ``similarity`` come from :func:`find_best_matches` and are null if there is no match.
    """
    unmatched_df = count_unmatched_keys(
        df.dropna(subset=column), names_df.toDF(column), [column]
    ).toDF("value", "row_count")
    return materialize(
        lookup(
            unmatched_df,
            find_best_matches(unmatched_df.select("value"), names_df, cutoff),
            ["value"],
        ),
        "corrections",
    )


def apply_corrections(
    table: AuditedTable, column: str, corrections_df: DataFrame
) -> AuditedTable:
    """Replace values with the matches from :func:`find_corrections` and log the changes."""
    mapping_df = corrections_df.select("value", "name").toDF(column, "_correction")
    return (
        table.transform(lambda df: lookup(df, mapping_df, [column]))
        .update(
            "fuzzy_correct",
            {column: coalesce("_correction", column)},
            "closest name in the dictionary",
        )
        .drop("_correction")
    )


def _build_single_edit_edges(
    spellings_df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``(source, target)`` edges between ``spelling`` IDs that connect all strings one edit apart.

    Each string is indexed under every pattern formed by replacing a character with a wildcard or inserting one.
    Strings that share a pattern are one edit apart, so linking each to the lowest ID connects them all with one edge
    per string instead of one per pair. Patterns are hashed to keep the shuffle size linear in the string length.
    """
    text, position = col(column), col("position")
    positions_df = spellings_df.select(
        "spelling",
        *keys,
        text,
        explode(sequence(lit(0), 2 * length(text))).alias("position"),
    )
    prefix = left(text, shiftright(position, 1))
    suffix = substr(text, shiftright(position + 1, 1) + 1)
    pattern_hash = unhex(
        sha2(concat_ws(":", shiftright(position, 1), concat(prefix, suffix)), 256)
    )
    patterns_df = materialize(
        positions_df.select("spelling", *keys, pattern_hash.alias("entry")),
        "spelling-entries",
    )
    shared_patterns_df = (
        patterns_df.groupBy(*keys, "entry")
        .agg(F.min("spelling").alias("target"), count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    return lookup(patterns_df, shared_patterns_df, [*keys, "entry"], "inner").select(
        col("spelling").alias("source"), "target"
    )


def cluster_spellings(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    weight: Column | None = None,
    min_length: int = 5,
) -> DataFrame:
    """Cluster strings connected by chains of single edits within each ``keys`` group.

    Returns ``(*keys, column, row_count, canonical, cluster_size)`` per distinct string. ``canonical`` is the
    cluster's most frequent string, with ties going to the one that sorts first. Strings shorter than ``min_length``
    form singleton clusters. ``weight`` is the number of rows that each input row represents.
    """
    counts_df = df.groupBy(*keys, column).agg(
        F.sum(lit(1) if weight is None else weight).alias("row_count")
    )
    spellings_df = materialize(
        counts_df.withColumn("spelling", monotonically_increasing_id()), "spellings"
    )
    edges_df = _build_single_edit_edges(
        spellings_df.filter(length(column) >= min_length), column, keys
    )
    clustered_df = lookup(
        spellings_df,
        connected_components(edges_df).toDF("spelling", "cluster"),
        ["spelling"],
    )
    clustered_df = materialize(
        clustered_df.withColumn("cluster", coalesce("cluster", "spelling")), "clusters"
    )
    cluster_stats_df = clustered_df.groupBy("cluster").agg(
        F.min(struct(negate("row_count"), column))[column].alias("canonical"),
        count("*").alias("cluster_size"),
    )
    return lookup(clustered_df, cluster_stats_df, ["cluster"], "inner").drop(
        "spelling", "cluster"
    )
