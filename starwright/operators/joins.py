"""Skew-tolerant equi-joins for data where a single key holds a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from starwright.functions.logic import all_of, any_of
from starwright.operators.sieve import may_be_among
from starwright.session import estimate_size_bytes, fits_broadcast, map_concurrently
from starwright.sources.workspace import materialize

# Skew thresholds: the table size and the number of rows per key that a single task can handle.
TASK_BYTES, TASK_ROWS_PER_KEY = 32 * 2**20, 1000


def lookup(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``other`` to ``df`` on the shared ``keys`` columns, preserving the column order of ``df``.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly from a shuffle.
    A side that was just grouped by the join key would reuse its partitioning and prevent that. Null-safe equality
    partitions differently from grouping, so it is used even when nulls must not match.
    """
    if not nulls_match:
        other = other.filter(all_of(isnotnull(key) for key in keys))
    aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    joined_df = df.join(other.withColumnsRenamed(aliases), condition, how)
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*aliases.values())
    )


def add_membership_flag(
    df: DataFrame, members_df: DataFrame, flag_col: str, nulls_match: bool = False
) -> DataFrame:
    """Add the boolean ``flag_col``, true if the row has a match in ``members_df``, whose rows must be distinct."""
    flagged_df = lookup(
        df,
        members_df.withColumn(flag_col, lit(True)),
        members_df.columns,
        nulls_match=nulls_match,
    )
    return flagged_df.withColumn(flag_col, isnotnull(flag_col))


def _should_use_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether neither side can be broadcast and the key types match, so that equal keys have equal hashes."""
    if fits_broadcast(other) or fits_broadcast(df):
        return False
    return df.select(*keys).dtypes == other.select(*keys).dtypes


def _bloom_filter_condition(other: DataFrame, keys: Sequence[str]) -> Column:
    return may_be_among(xxhash64(*keys), other.select(xxhash64(*keys)))


def prefilter_by_keys(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter of the keys in ``stored`` if joining them would require a shuffle.

    All matching rows are kept, but non-matching rows may remain.
    """
    return (
        df.filter(_bloom_filter_condition(stored, keys))
        if _should_use_bloom_filter(df, stored, keys)
        else df
    )


def prefilter_lookup_table(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` with a Bloom filter of the keys in ``df`` if ``table`` is the larger side.

    All rows that a :func:`lookup` from ``df`` can match are kept. Without this, a left, semi or anti join shuffles
    all of a large ``table``, however small ``df`` is. Both inputs must be cheap to re-read.
    """
    if fits_broadcast(table) or df.select(*keys).dtypes != table.select(*keys).dtypes:
        return table
    return (
        table.filter(_bloom_filter_condition(df, keys))
        if df.count() < table.count()
        else table
    )


def _digest(keys: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include null flags to capture their positions.
    return xxhash64(*keys, *map(isnull, keys))


def compact_join_key(distinct_df: DataFrame) -> Column:
    """Return a single-column join key for the rows of ``distinct_df``: a 64-bit hash, checked for collisions.

    Falls back to a struct of all columns if hashes collide or the table is small. The key must not be used for
    values that are not in ``distinct_df``.
    """
    row_hash = _digest(distinct_df.columns)
    row_struct = struct(*distinct_df.columns)
    if fits_broadcast(distinct_df):
        return row_struct
    return (
        row_hash
        if distinct_df.groupBy(row_hash).count().filter(col("count") > 1).isEmpty()
        else row_struct
    )


def split_by_key_match(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a key match in ``stored``. Almost no unmatched rows are shuffled."""
    keys_df = stored.select(*keys)

    def split(input_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return lookup(input_df, keys_df.distinct(), keys, "left_semi"), lookup(
            input_df, keys_df.distinct(), keys, "left_anti"
        )

    if not _should_use_bloom_filter(df, keys_df, keys):
        return split(df)
    is_candidate = _bloom_filter_condition(keys_df, keys)
    matched_df, false_positives_df = split(df.filter(is_candidate))
    return matched_df, df.filter(~is_candidate).union(false_positives_df)


def approx_semi_join(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys are in ``stored``, allowing a few false positives to avoid a shuffle."""
    if _should_use_bloom_filter(df, stored.select(*keys), keys):
        return df.filter(_bloom_filter_condition(stored, keys))
    return split_by_key_match(df, stored, keys)[0]


def sparse_lookup(
    df: DataFrame, *stored: tuple[DataFrame, Sequence[str]], nulls_match: bool = False
) -> DataFrame:
    """Run a left :func:`lookup` against each materialized ``(table, keys)`` pair, optimised for low match rates.

    Rows ruled out by a Bloom filter bypass the shuffle joins, so shuffle size scales with the number of matches
    rather than the size of ``df``.
    """

    def join_all(
        input_df: DataFrame, tables: Iterable[tuple[DataFrame, Sequence[str]]]
    ) -> DataFrame:
        return reduce(
            lambda acc, table: lookup(acc, *table, nulls_match=nulls_match),
            tables,
            input_df,
        )

    small_tables, large_tables = [], []
    for table in stored:
        (large_tables if _should_use_bloom_filter(df, *table) else small_tables).append(
            table
        )
    if not large_tables:
        return join_all(df, small_tables)
    is_candidate = any_of(
        map_concurrently(
            df.sparkSession, lambda table: _bloom_filter_condition(*table), large_tables
        )
    )
    combined_df = stack(
        [join_all(df.filter(is_candidate), large_tables), df.filter(~is_candidate)],
        fill=True,
    )
    return join_all(combined_df, small_tables)


def add_sparse_membership_flags(
    df: DataFrame, flag_specs: Mapping[str, tuple[Sequence[Column], DataFrame]]
) -> DataFrame:
    """Add a boolean column per entry in ``flag_specs``, true if its expressions match a row of its distinct table.

    Nulls compare equal. If ``df`` is large, the tables are materialized first for use in :func:`sparse_lookup`.
    """
    if not flag_specs:
        return df
    key_exprs = {}
    tables = []
    is_small = fits_broadcast(df)
    for flag_col, (exprs, members_df) in flag_specs.items():
        keys = [f"{flag_col}_value_{i}" for i in range(len(exprs))]
        key_exprs |= zip(keys, exprs)
        tables.append((members_df.toDF(*keys).withColumn(flag_col, lit(True)), keys))
    if not is_small:
        tables = map_concurrently(
            df.sparkSession,
            lambda pair: (materialize(pair[0], "rare-keys"), pair[1]),
            tables,
        )
    flagged_df = sparse_lookup(df.withColumns(key_exprs), *tables, nulls_match=True)
    return flagged_df.withColumns(
        {flag_col: isnotnull(flag_col) for flag_col in flag_specs}
    ).drop(*key_exprs)


def is_duplicate_candidate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that is true for every row with a duplicate key, with few false positives if ``df`` is large.

    The predicate depends only on the key, and only key hashes are shuffled to build it. Nulls compare equal.
    """
    if fits_broadcast(df):
        return lit(True)
    hash_counts_df = df.groupBy(xxhash64(*keys).alias("hash")).count()
    return may_be_among(
        xxhash64(*keys),
        materialize(hash_counts_df.filter(col("count") > 1).select("hash"), "repeats"),
    )


def count_unmatched_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``(*keys, row_count)`` for the keys of ``df`` with no match in ``other``. Null keys never match.

    Both sides go through one aggregation, which needs a single shuffle and combines hot keys map-side.
    """
    left_df = df.select(*keys, lit(True).alias("_own"))
    right_df = other.select(*keys, lit(False).alias("_own")).dropna()
    counts_df = (
        left_df.union(right_df)
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), every("_own").alias("_absent"))
    )
    return counts_df.filter("_absent").drop("_absent")


def find_unmatched_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys from :func:`count_unmatched_keys` without their counts."""
    return count_unmatched_keys(df, other, keys).drop("row_count")


def add_placeholder_parents(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a placeholder row to ``parents`` for each unmatched key of ``children``, for use in :func:`fan_out`."""
    return parents.dropna(subset=list(keys)).unionByName(
        find_unmatched_keys(children, parents, keys), allowMissingColumns=True
    )


def fan_out(
    children: DataFrame, padded_parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to parents whose keys are not unique and may therefore be skewed too.

    Spark splits skewed right-side partitions only for inner joins. An inner join drops no rows as long as the
    parents have been padded by :func:`add_placeholder_parents`.
    """
    return lookup(children, padded_parents, keys, "inner", nulls_match=True)


def has_skewed_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task. Small tables are not scanned."""
    if estimate_size_bytes(df) <= TASK_BYTES:
        return False
    key_counts_df = df.dropna(subset=list(keys)).groupBy(*keys).count()
    return not key_counts_df.filter(col("count") > TASK_ROWS_PER_KEY).isEmpty()


def skew_aware_left_join(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``children`` to ``parents``, making the extra pass for :func:`fan_out` only if a parent key is skewed."""
    if has_skewed_key(parents, keys):
        return fan_out(children, add_placeholder_parents(children, parents, keys), keys)
    return lookup(children, parents, keys)


def build_range_predicates(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a ``BETWEEN`` predicate for each column, bounded by its minimum and maximum in ``df``.

    The bounds are literals, so predicate pushdown can skip files and row groups outside the range.
    """
    bounds_row = df.agg(
        count("*"), *(array(F.min(c), F.max(c)).cast("array<string>") for c in columns)
    ).first()
    return {
        column: col(column).between(
            *(lit(bound).cast(df.schema[column].dataType) for bound in bounds)
        )
        for column, bounds in zip(columns, bounds_row[1:], strict=True)
    }


def filter_to_key_range(df: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Filter ``stored`` to the range of ``column`` in ``df``, since rows outside it cannot match."""
    return stored.filter(build_range_predicates(df, [column])[column])


def stack(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With ``fill``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)
