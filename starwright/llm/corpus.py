"""Shared operator utilities for reading corpus tables, configuring the session, and joining results to documents."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from starwright.llm.sieve import may_be_among
from starwright.operators.joins import lookup
from starwright.session import JOIN_SETTINGS, set_defaults, temporary_defaults
from starwright.sources.workspace import scratch_scope

# Python worker memory scales with batch size, so limit batches by bytes as well as by row count.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
CLEANUP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Ids may be duplicated or null, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_key")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def configure_session(spark: SparkSession) -> None:
    """Enable skew join handling and limit the Arrow batch size, without overriding user-set values."""
    set_defaults(spark, JOIN_SETTINGS | BATCH_SETTINGS)


@contextmanager
def working_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a :func:`scratch_scope` in which shuffle files are also cleaned up as soon as each action completes."""
    configure_session(spark)
    with temporary_defaults(spark, CLEANUP_SETTINGS), scratch_scope(
        spark
    ) as checkpoint:
        yield checkpoint


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_key() -> Column:
    """Return the text hash component of :data:`DOCUMENT_KEY`."""
    return xxhash64(null_to_empty("text")).alias("text_key")


def prepare_texts_for_arrow(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``(*columns, text)`` with non-null, valid UTF-8 text, to be sent to Python in small Arrow batches."""
    configure_session(docs.sparkSession)
    return docs.select(*columns, make_valid_utf8(null_to_empty("text")).alias("text"))


def join_on_document_key(
    docs: DataFrame, lookup_df: DataFrame, how: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join ``lookup_df`` on :data:`DOCUMENT_KEY`, nesting each document in a ``row`` struct to avoid name collisions."""
    keyed_df = docs.select("doc_id", text_key(), *extra_keys, struct("*").alias("row"))
    return lookup(
        keyed_df, lookup_df, [*DOCUMENT_KEY, *extra_keys], how, nulls_match=True
    )


def build_key_prefilter(keys_df: DataFrame) -> Column:
    """Build a predicate matching every document whose :data:`DOCUMENT_KEY` is in ``keys_df``, with few false positives."""
    doc_id = col("doc_id").try_cast("long")
    return may_be_among(
        xxhash64(doc_id, text_key()), keys_df.select(xxhash64(doc_id, "text_key"))
    )


def exclude_documents(
    docs: DataFrame, excluded_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the unchanged rows of ``docs`` whose key is not in ``excluded_df``. Only prefilter matches are anti-joined."""
    keys_df = excluded_df.select(*DOCUMENT_KEY, *extra_keys).distinct()
    is_candidate = build_key_prefilter(excluded_df)
    unmatched_df = join_on_document_key(
        docs.filter(is_candidate), keys_df, "left_anti", extra_keys
    )
    return docs.filter(~is_candidate).union(unmatched_df.select("row.*"))
