"""Deduplicate lines across documents, such as menus and footers, using only native Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    equal_null,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starwright.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    null_to_empty,
    text_key,
    working_space,
)
from starwright.llm.expressions import ascii_lower, bind_once
from starwright.operators.joins import lookup
from starwright.sources.workspace import materialize

MIN_DOCUMENTS = 3
MIN_CHARS = 20

# Use two independent hashes because a single 64-bit hash would have collisions at a few billion lines.
_LINE_HASH_COLUMNS = ("hash_a", "hash_b")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, position and hashes of each normalized line with at least ``min_chars`` characters."""
    split_df = docs.select("doc_id", text_key(), split("text", "\n").alias("lines"))
    lines_df = split_df.select(
        *DOCUMENT_KEY, posexplode("lines").alias("position", "line")
    )
    trimmed_df = lines_df.withColumn(
        "line", btrim("line", lit(string.whitespace))
    ).filter(length("line") >= min_chars)
    normalized_df = trimmed_df.withColumn("line", ascii_lower(col("line")))
    hash_cols = (xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS)
    return normalized_df.select(*DOCUMENT_KEY, "position", *hash_cols)


def _find_duplicate_line_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return ``(*DOCUMENT_KEY, dropped)`` with the line positions to remove from each affected document."""
    with working_space(docs.sparkSession) as materialize_result:
        line_hashes_df = materialize(_hash_lines(docs, min_chars), "lines")
        duplicate_hashes_df = (
            line_hashes_df.select(*_LINE_HASH_COLUMNS, "doc_id")
            .distinct()
            .groupBy(*_LINE_HASH_COLUMNS)
            .agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
            .filter(col("documents") >= min_documents)
        )
        dropped_lines_df = lookup(
            line_hashes_df, duplicate_hashes_df, _LINE_HASH_COLUMNS, "inner"
        ).filter(~equal_null("doc_id", "keeper"))
        return materialize_result(
            dropped_lines_df.groupBy(*DOCUMENT_KEY).agg(
                collect_set("position").alias("dropped")
            ),
            "dropped-lines",
        )


def _rebuild_documents(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``dropped`` line positions and deduplicated ``text``."""
    remaining_lines = bind_once(
        split("row.text", "\n"),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), "dropped"),
            lambda position: lines[position],
        ),
    )
    text = when(isnull("dropped"), col("row.text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    return join_on_document_key(
        docs, _find_duplicate_line_positions(docs, min_documents, min_chars), "left"
    ).withColumn("text", text)


def dedup_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines across documents and return ``(doc_id, n_lines, n_dropped, text)`` for each row.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. A line with at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in the document
    with the largest ID. Only hashes and positions are aggregated, so very frequent lines add no extra cost, and
    each text is shuffled only once.

    A null or empty text counts as one empty line, and a text with all lines removed becomes an empty string. Long
    texts are not truncated. Rows with the same ID count as one document, but each produces its own output row. A
    null ID sorts before all other IDs. Other columns are ignored. Empty input yields empty output.
    """
    return _rebuild_documents(docs, min_documents, min_chars).select(
        "doc_id",
        size(split(null_to_empty("row.text"), "\n")).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
        null_to_empty("text").alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`dedup_lines`, preserving null texts and other columns."""
    updated_row = col("row").withField("text", col("text"))
    return (
        _rebuild_documents(docs, min_documents, min_chars)
        .withColumn("row", updated_row)
        .select("row.*")
    )
