"""Split conversations into parts with a bounded number of turns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit

from starwright.operators.joins import lookup
from starwright.operators.numbering import add_row_numbers
from starwright.sources.workspace import materialize


def as_single_part(turns_df: DataFrame) -> DataFrame:
    """Add the same columns as :func:`split_into_parts`, treating each conversation as a single part."""
    return turns_df.withColumns(
        {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    )


def split_into_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to ``(conv_id, message)`` rows, with up to ``max_turns`` per part in message order.

    Only conversations longer than ``max_turns`` need row numbers, which are assigned with a distributed sort.
    """
    if max_turns < 1:
        raise ValueError("A part must hold at least one turn")
    part_counts_df = turns_df.groupBy("conv_id").agg(
        ceil(count("*") / max_turns).alias("n_parts")
    )
    long_convs_df = materialize(
        part_counts_df.filter(col("n_parts") > 1), "long-conversations"
    )
    if long_convs_df.isEmpty():
        return as_single_part(turns_df)
    short_conv_turns_df, long_conv_turns_df = (
        lookup(turns_df, long_convs_df, ["conv_id"], how, nulls_match=True)
        for how in ("left_anti", "inner")
    )
    numbered_df = add_row_numbers(
        long_conv_turns_df, "number", 0, ["conv_id", "message"]
    )
    conv_offsets_df = numbered_df.groupBy("conv_id").agg(F.min("number").alias("first"))
    parts_df = lookup(
        numbered_df, conv_offsets_df, ["conv_id"], "inner", nulls_match=True
    )
    parts_df = parts_df.withColumn(
        "part", floor((col("number") - col("first")) / max_turns)
    )
    return as_single_part(short_conv_turns_df).unionByName(
        parts_df.drop("number", "first")
    )
