"""Reassemble multiline CSV records from files that were read in parallel splits.

A line is *unbalanced* if it has an odd number of quotes. A *segment* (the ``stretch`` column) is a candidate record
that runs from one unbalanced line to the next. A prefix sum of unbalanced lines across all splits assigns segment
IDs. A segment that forms a valid record replaces its lines, even those that look like records on their own. Every
consecutive pair of unbalanced lines is tried, not just alternate pairs, so an unmatched quote does not invert the
quoting state for the rest of the file.

Validity is computed from per-line counts, so text is collected only for valid records. The input has the columns
``file_path``, ``file_block_start``, a ``position`` that is unique and consecutive within each split, ``line_text``,
``is_odd`` and ``is_record``. Single-line records, the vast majority, are never shuffled for the prefix sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    lead,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from starwright.operators.joins import lookup
from starwright.operators.numbering import add_running_total
from starwright.sources.csv_files import count_separators, strip_carriage_return
from starwright.sources.workspace import materialize, materialize_and_measure

FILE_SPLIT_KEY = ("file_path", "file_block_start")

_SEGMENT_KEY = ("file_path", "stretch")
# The range join between lines and gaps is binned into blocks of 64 positions.
_BLOCK_BITS = 6


def _find_boundary_lines(lines_df: DataFrame) -> DataFrame:
    """Return the boundary rows: all non-record lines, plus a sentinel row before each split.

    ``opened`` is the file's running count of unbalanced lines; ``gap`` counts record lines up to the next boundary.
    """
    splits_df = lines_df.groupBy(*FILE_SPLIT_KEY).agg(
        (F.min("position") - 1).alias("position"),
        F.max("position").alias("last"),
        count_if("is_odd").alias("odd"),
    )
    file_window = Window.partitionBy(FILE_SPLIT_KEY[0]).orderBy(FILE_SPLIT_KEY[1])
    split_window = Window.partitionBy(*FILE_SPLIT_KEY).orderBy("position")
    sentinels_df = splits_df.withColumns(
        {"before": F.sum("odd").over(file_window) - col("odd"), "is_odd": lit(False)}
    )
    gap_end = coalesce(
        lead("position").over(split_window) - 1, first("last").over(split_window)
    )
    return sentinels_df.unionByName(
        lines_df.filter(~col("is_record")), allowMissingColumns=True
    ).select(
        *lines_df.columns,
        (
            first("before").over(split_window) + count_if("is_odd").over(split_window)
        ).alias("opened"),
        (gap_end - col("position")).alias("gap"),
    )


def _count_segment_separators(
    is_segment_start: Column, is_segment_end: Column, separator: str
) -> Column:
    """Count the separators a line contributes to its segment, after adding the quotes supplied by other lines."""
    quote, text = lit('"'), col("line_text")
    closed_text = when(is_segment_end, strip_carriage_return(text)).otherwise(
        concat(text, quote)
    )
    return count_separators(
        concat(when(is_segment_start, "").otherwise(quote), closed_text), separator
    )


def _assign_segments(boundaries_df: DataFrame, separator: str) -> DataFrame:
    """Add ``stretch`` and ``separators`` to each boundary row. An unbalanced line ends a segment and starts the next."""
    opened_count = col("opened")
    is_odd = col("is_odd")
    is_segment_end = col("stretch") < opened_count
    return (
        boundaries_df.withColumn(
            "stretch",
            explode(sequence(opened_count - is_odd.cast("long"), opened_count)),
        )
        .withColumn(
            "separators",
            _count_segment_separators(
                is_odd & ~is_segment_end, is_segment_end, separator
            ),
        )
        .withColumn("gap", when(~is_segment_end, col("gap")))
        .drop("opened")
    )


def _find_interior_lines(
    segment_lines_df: DataFrame, lines_df: DataFrame, separator: str
) -> DataFrame:
    """Return the record lines between the given segments' boundary rows, with their segment and separator count."""
    position = col("position")
    gaps_df = segment_lines_df.filter(col("gap") > 0).select(
        "stretch", (position + 1).alias("first"), (position + col("gap")).alias("last")
    )
    block_ids = explode(
        sequence(shiftright("first", _BLOCK_BITS), shiftright("last", _BLOCK_BITS))
    )
    records_df = lines_df.filter("is_record").withColumn(
        "block", shiftright(position, _BLOCK_BITS)
    )
    candidates_df = lookup(
        records_df, gaps_df.withColumn("block", block_ids), ["block"], "inner"
    )
    interior_df = candidates_df.filter(position.between(col("first"), col("last")))
    separator_count = _count_segment_separators(lit(False), lit(False), separator)
    return interior_df.select(
        *lines_df.columns, "stretch", separator_count.alias("separators")
    )


def _find_well_quoted_segments(segment_lines_df: DataFrame) -> DataFrame:
    """Return ``(*_SEGMENT_KEY, fields, size, record_lines)`` for closed segments with valid quoting on every line."""
    return (
        segment_lines_df.groupBy(*_SEGMENT_KEY)
        .agg(
            (
                (count_if("is_odd") == 2) & (count("separators") == count("line_text"))
            ).alias("is_sound"),
            (F.sum("separators") + 1).alias("fields"),
            count("line_text").alias("size"),
            count_if("is_record").alias("record_lines"),
        )
        .filter("is_sound")
    )


def _drop_overlapping_segments(valid_segments_df: DataFrame) -> DataFrame:
    """Keep alternate segments in each chain of consecutive segments, since adjacent segments share a line.

    In a valid file, a chain starts and ends with a real record. Otherwise one end has an unmatched quote, so keep
    the alternating set that absorbs fewer single-line records, breaking ties in favor of the later set.
    """
    segment_id = col("stretch")
    chain_key = ["file_path", "chain"]
    ranked_df = add_running_total(
        valid_segments_df,
        "rank",
        lit(1),
        shiftright(segment_id, 16),
        ["stretch"],
        ["file_path"],
    )
    chains_df = ranked_df.withColumn("chain", segment_id - col("rank"))
    odd_minus_even_records = F.sum(col("record_lines") * (segment_id % 2 * 2 - 1))
    use_last_parity = (count("*") % 2 == 1) | (odd_minus_even_records == 0)
    parity = when(use_last_parity, F.max(segment_id) % 2).otherwise(
        (odd_minus_even_records < 0).cast("long")
    )
    with_parity_df = lookup(
        chains_df,
        chains_df.groupBy(*chain_key).agg(parity.alias("parity")),
        chain_key,
        "inner",
    )
    return with_parity_df.filter(segment_id % 2 == col("parity")).select(*_SEGMENT_KEY)


def merge_multiline_records(
    lines_df: DataFrame, field_count: int, separator: str, max_lines: int | None = None
) -> DataFrame:
    """Merge each valid multiline record of up to ``max_lines`` lines into one row at its first line's position."""
    segment_lines_df = _assign_segments(_find_boundary_lines(lines_df), separator)
    candidates_df = _find_well_quoted_segments(segment_lines_df).filter(
        col("fields") <= field_count
    )
    segment_lines_df = lookup(
        segment_lines_df, candidates_df, _SEGMENT_KEY, "left_semi"
    )
    segment_lines_df, metrics = materialize_and_measure(
        segment_lines_df, "stretches", lines=count("*"), in_gaps=F.sum("gap")
    )
    if not metrics["lines"]:
        return lines_df
    if metrics["in_gaps"]:
        interior_df = materialize(
            _find_interior_lines(segment_lines_df, lines_df, separator), "inner-lines"
        )
        segment_lines_df = segment_lines_df.unionByName(
            interior_df, allowMissingColumns=True
        )
    valid_segments_df = _find_well_quoted_segments(segment_lines_df).filter(
        col("fields") == field_count
    )
    valid_segments_df = materialize(
        (
            valid_segments_df
            if max_lines is None
            else valid_segments_df.filter(col("size") <= max_lines)
        ),
        "sound-stretches",
    )
    lines_to_merge_df = lookup(
        segment_lines_df.dropna(subset="line_text"),
        _drop_overlapping_segments(valid_segments_df),
        _SEGMENT_KEY,
        "left_semi",
    )
    lines_to_merge_df = materialize(lines_to_merge_df, "joined-lines")

    sorted_lines = sort_array(
        collect_list(struct("file_block_start", "position", "line_text"))
    ).alias("lines")
    merged_df = lines_to_merge_df.groupBy(*_SEGMENT_KEY).agg(sorted_lines)
    merged_df = merged_df.withColumns(
        {
            **{
                name: col("lines")[0][name] for name in ("file_block_start", "position")
            },
            "line_text": array_join("lines.line_text", "\n"),
            "is_odd": lit(False),
            "is_record": lit(True),
        }
    )
    is_merge_candidate = ~col("is_record") | bool(metrics["in_gaps"])
    unmerged_df = lines_df.filter(is_merge_candidate).join(
        lines_to_merge_df.select("position"), "position", "left_anti"
    )
    return (
        lines_df.filter(~is_merge_candidate)
        .unionByName(unmerged_df)
        .unionByName(merged_df.select(*lines_df.columns))
    )
