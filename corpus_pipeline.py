"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and BPE encoding.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the
last preserve the input columns, including extra columns of any name. Empty DataFrames are supported, and texts
are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starwright.llm.corpus import read_table
from starwright.llm.decontamination import drop_contaminated_documents
from starwright.llm.jaccard import drop_near_duplicates
from starwright.llm.jobs import bpe_round_trip_of
from starwright.llm.line_dedup import drop_repeated_lines
from starwright.llm.quality import drop_low_quality_documents
from starwright.sources.parquet import create_table
from starwright.sources.workspace import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive, or atypical for their language and source.

    A null id, language or source is allowed. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three documents, keeping them in the one with the largest id; update ``n_chars``.

    No rows are dropped, and null texts stay null. Rows with the same id, including null, count as one document.
    """
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates; null ids sort last.

    Duplicate rows are reduced to one. Null and blank texts never match another document.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as BPE token ids, with digests of the ids and of the decoded text.

    Null and empty texts produce no tokens. Each input row gets its own result, even if its id is null or duplicated.
    """
    return bpe_round_trip_of(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in a new directory under ``output_dir``."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = create_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
