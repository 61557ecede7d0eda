"""Repair conversations so that user and assistant turns alternate, using minimum-cost edits with an audit trail.

Spark detects the faults and applies the edits. Python workers receive one symbol per turn, never the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    get,
    isnull,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_subtract,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from starwright.functions.logic import first_matching_label
from starwright.llm.corpus import null_to_empty, configure_session, working_space
from starwright.llm.expressions import bind_once
from starwright.llm.turn_edits import (
    END,
    START,
    UNUSABLE,
    EditCosts,
    Transition,
    TurnEditor,
    compose_transitions,
)
from starwright.llm.turns import split_into_parts
from starwright.operators.joins import lookup
from starwright.operators.numbering import add_running_total
from starwright.sources.workspace import materialize

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
TURNS_PER_PART = 2048

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_EDIT_CACHE_SIZE = 512
_PARTS_PER_BUCKET = 1024


def _is_multipart() -> Column:
    return col("n_parts") > 1


def _flag_faults(turns: DataFrame) -> DataFrame:
    """Add each turn's first matching ``fault``, and a ``repeats`` flag for duplicates of an earlier turn.

    Duplicates within a part are detected with a window. Across parts, an aggregation finds each digest's first part.
    """
    dedup_keys = ["conv_id", "role", "digest"]
    multipart_df = turns.filter(_is_multipart())
    multipart_df = multipart_df.withColumns(
        {"role": col("message.role"), "digest": unhex(sha2("message.text", 256))}
    )
    first_parts = multipart_df.groupBy(*dedup_keys).agg(
        F.min("part").alias("first_part")
    )
    multipart_df = lookup(
        multipart_df, first_parts, dedup_keys, "inner", nulls_match=True
    ).select(*turns.columns, "first_part")
    all_turns = (
        turns.filter(~_is_multipart())
        .withColumn("first_part", col("part"))
        .union(multipart_df)
    )

    dedup_window = Window.partitionBy(
        "conv_id", "part", "message.role", "message.text"
    ).orderBy("message.turn")
    is_duplicate = (row_number().over(dedup_window) > 1) | (
        col("first_part") < col("part")
    )
    last_character = right(rtrim("message.text", lit(string.whitespace)), lit(1))
    faults = {
        BLANK: last_character == "",
        DUPLICATE: col("repeats"),
        TRUNCATED: ~last_character.isin(*".!?"),
    }
    return (
        all_turns.repartition("conv_id", "part")
        .withColumn("repeats", is_duplicate)
        .withColumn("fault", first_matching_label(faults))
    )


def _role_initial(row: Column) -> Column:
    return left(row["role"], lit(1))


def _encode_turn_symbol(row: Column) -> Column:
    symbol = when(_role_initial(row).isin(*"sua"), _role_initial(row)).otherwise("x")
    return (
        when(isnull(row["fault"]), symbol)
        .when(row["fault"] == TRUNCATED, upper(symbol))
        .otherwise(UNUSABLE)
    )


def _collect_parts(turns: DataFrame) -> DataFrame:
    """Aggregate to ``(conv_id, part, n_parts, rows, symbols, last)``, where ``last`` is the final row's turn and role."""
    rows = sort_array(collect_list(struct("message.*", "repeats", "fault"))).alias(
        "rows"
    )
    end_marker = when(col("part") == col("n_parts") - 1, END).otherwise("")
    derived_columns = {
        "symbols": concat(
            array_join(transform("rows", _encode_turn_symbol), ""), end_marker
        ),
        "last": element_at("rows", -1).dropFields("text", "repeats", "fault"),
    }
    return (
        _flag_faults(turns)
        .groupBy("conv_id", "part", "n_parts")
        .agg(rows)
        .withColumns(derived_columns)
    )


def _compute_boundary_states(multipart_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Return ``(conv_id, part, entry, exit, before)``: each part's states on the optimal path, and its preceding row.

    Each part is first reduced to its transition matrices, so a conversation's task receives 32 numbers per part.
    """
    matrix_type = pa.list_(pa.list_(pa.float64()))

    @arrow_udf("costs array<array<double>>, ranks array<array<double>>")
    def compute_transitions(symbols: pa.Array) -> pa.Array:
        transitions = map(TurnEditor(costs).transition, symbols.to_pylist())
        return pa.array(
            ((t.costs, t.ranks) for t in transitions),
            pa.struct({"costs": matrix_type, "ranks": matrix_type}),
        )

    def resolve_states(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        states = compose_transitions(
            Transition(**summary) for summary in parts["summary"].to_pylist()
        ).unroll(START, START)
        previous_rows = parts["last"].take(
            pa.array([None, *range(len(parts) - 1)], pa.int64())
        )
        columns = {"entry": states[:-1], "exit": states[1:], "before": previous_rows}
        return pa.table({"conv_id": parts["conv_id"], "part": parts["part"], **columns})

    summaries = multipart_df.select(
        "conv_id", "part", "last", compute_transitions("symbols").alias("summary")
    )
    dtypes = dict(multipart_df.dtypes)
    schema = f"conv_id {dtypes['conv_id']}, part long, entry long, exit long, before {dtypes['last']}"
    return summaries.groupBy("conv_id").applyInArrow(resolve_states, schema)


def _find_optimal_edits(costs: EditCosts) -> Column:
    turn_type = pa.struct({"source": pa.int32(), "role": pa.string()})
    result_type = pa.struct(
        {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(turn_type)}
    )

    @arrow_udf("cost long, audit string, turns array<struct<source int, role string>>")
    def find_edits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_edit = lru_cache(_EDIT_CACHE_SIZE)(TurnEditor(costs).edit)
        for columns in batches:
            yield pa.array(
                map(cached_edit, *(column.to_pylist() for column in columns)),
                result_type,
            )

    return find_edits(
        "symbols", *(coalesce(state, lit(START)) for state in ("entry", "exit"))
    )


def _count_faults() -> list[Column]:
    """Return the :data:`COUNT_COLUMNS` that describe a part before repair."""
    rows = col("rows")
    previous_row = col("before")
    turn_numbers = array_compact(
        array_distinct(array_prepend(rows["turn"], previous_row["turn"]))
    )
    gaps = zeroifnull(
        try_subtract(array_max(turn_numbers), array_min(turn_numbers))
        - (F.size(turn_numbers) - 1)
    )
    initials = transform(rows, _role_initial)
    role_pairs = zip_with(
        array_prepend(initials, _role_initial(previous_row)),
        initials,
        lambda a, b: concat(a, b),
    )

    def count_fault(fault: str) -> Column:
        return F.size(F.filter(rows["fault"], lambda label: label == fault))

    counts = (
        gaps,
        *map(count_fault, FAULTS),
        F.size(F.filter(role_pairs, lambda pair: ~pair.isin(*_VALID_ROLE_PAIRS))),
    )
    return [
        value.cast("long").alias(name) for name, value in zip(COUNT_COLUMNS, counts)
    ]


def _build_repaired_messages(rows: Column) -> Column:
    def build_message(turn: Column) -> Column:
        row = get(rows, turn["source"])
        role = coalesce(turn["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            row["turn"].alias("source_turn"), role.alias("role"), text.alias("text")
        )

    return transform("edits.turns", build_message)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows; return ``(conv_id, part, n_parts, *COUNT_COLUMNS, audit, messages)``.

    A turn's fault is the first match among ``blank``, ``duplicate`` (same role and text as an earlier turn) and
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate turns are deleted. The rest are kept,
    deleted or assigned another role, and empty turns are inserted, so that the role initials match ``(s?(ua)+)?``.
    ``audit`` holds the initials of the minimum-cost edit sequence, with ties broken alphabetically. ``messages``
    holds the resulting ``(source_turn, role, text)`` structs. ``gaps`` counts skipped turn numbers, and ``illegal``
    counts adjacent turns whose roles did not alternate.

    Conversations are split into one row per ``turns_per_part`` turns to bound how many a task collects. Splitting
    does not affect the result: sum the parts' counts, and concatenate their audits and messages in order.

    Null roles and texts are treated as empty strings, and text is never truncated. Null turn numbers sort first,
    ties are broken by role and text, and repeated rows count as duplicates. Rows with a null id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    configure_session(turns.sparkSession)
    fields = (
        col("turn").cast("long").alias("turn"),
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    with working_space(turns.sparkSession) as checkpoint:
        split_turns = split_into_parts(
            turns.select("conv_id", struct(*fields).alias("message")), turns_per_part
        )
        parts = checkpoint(_collect_parts(split_turns), "conversation-parts")
        multipart_df = parts.filter(_is_multipart())
        boundary_states = checkpoint(
            _compute_boundary_states(multipart_df, costs), "part-borders"
        )
    joined_df = lookup(
        multipart_df, boundary_states, ["conv_id", "part"], "inner", nulls_match=True
    )
    return (
        joined_df.unionByName(parts.filter(~_is_multipart()), allowMissingColumns=True)
        .withColumn("edits", _find_optimal_edits(costs))
        .select(
            *("conv_id", "part", "n_parts"),
            *_count_faults(),
            *("edits.cost", "edits.audit"),
            bind_once(col("rows"), _build_repaired_messages).alias("messages"),
        )
    )


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into ``(conv_id, turn, role, text, source_turn)`` rows.

    Turns are renumbered consecutively from 0, so the result is a drop-in replacement for the unrepaired rows.
    For multipart conversations, the offsets are computed from the part sizes alone. ``source_turn`` is null for
    inserted or unnumbered turns. A conversation with no remaining turns produces no rows, and null ids stay null.
    """
    size = col("size")
    bucket = floor(col("part") / _PARTS_PER_BUCKET)
    parts = repaired_df.select(
        "conv_id", "part", "n_parts", "messages", F.size("messages").alias("size")
    )
    parts = materialize(parts, "repaired-parts")
    multipart_df = parts.filter(_is_multipart())
    end_offsets = add_running_total(
        multipart_df.select("conv_id", "part", size),
        "end",
        size,
        bucket,
        ["part"],
        ["conv_id"],
    )
    start_offsets = end_offsets.select(
        "conv_id", "part", (col("end") - size).alias("start")
    )
    return (
        lookup(
            multipart_df, start_offsets, ["conv_id", "part"], "inner", nulls_match=True
        )
        .unionByName(parts.filter(~_is_multipart()).withColumn("start", lit(0)))
        .select("conv_id", "start", posexplode("messages").alias("place", "it"))
        .select(
            "conv_id",
            (col("start") + col("place")).alias("turn"),
            "it.role",
            "it.text",
            "it.source_turn",
        )
    )
