"""Render conversations as training text with a loss mask, using only native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    decode,
    encode,
    equal_null,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from starwright.llm.corpus import null_to_empty, configure_session
from starwright.llm.expressions import bind_once, cumulative_sum
from starwright.llm.turns import split_into_parts, as_single_part


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a run of same-role turns as ``<turn>role<say>first text<say>second text</turn>`` plus a newline.

    Tags inside a role or text are escaped by inserting a backslash after the ``<``, in addition to any backslashes
    already there. This prevents content from being parsed as a tag and leaves all other text unchanged.
    """

    turn_tag: str = "turn"
    text_tag: str = "say"

    def __post_init__(self) -> None:
        tags = {self.turn_tag, self.text_tag}
        if len(tags) < 2 or not all(
            re.fullmatch(r"[\w|-]+", tag, re.ASCII) for tag in tags
        ):
            raise ValueError(
                "The tags must differ and consist of letters, digits, '_', '|' and '-'"
            )

    @property
    def opening(self) -> str:
        return f"<{self.turn_tag}>"

    @property
    def before_text(self) -> str:
        return f"<{self.text_tag}>"

    @property
    def closing(self) -> str:
        return f"</{self.turn_tag}>\n"

    @property
    def _rest_of_tag(self) -> str:
        return rf"(\\*(?:/?{re.escape(self.turn_tag)}|{re.escape(self.text_tag)})>)"

    def escape(self, text: Column) -> Column:
        """Escape any template tags in ``text``."""
        return regexp_replace(text, f"<{self._rest_of_tag}", r"<\\$1")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"<\\{self._rest_of_tag}", "<$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``(role, text)`` structs, one per turn."""

        def parse_run(fields: Column) -> Column:
            role = self.unescape(substr(fields[0], lit(len(self.opening) + 1))).alias(
                "role"
            )
            texts = F.slice(fields, 2, size(fields))
            return transform(
                texts, lambda text: struct(role, self.unescape(text).alias("text"))
            )

        runs = split(formatted, re.escape(self.closing))
        return flatten(
            transform(
                runs,
                lambda run: bind_once(
                    split(run, re.escape(self.before_text)), parse_run
                ),
            )
        )

    def text_under(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by ``spans``, unescaped and concatenated without a separator.

        Spans are sliced from a fixed-width UTF-32 copy, so offsets can be computed without scanning. Each slice
        includes the preceding character, because decoding would drop a leading byte order mark.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = substring(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"] + 1)
            )
            return self.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        encoded = encode(concat(lit(" "), formatted), "UTF-32")
        return array_join(
            bind_once(
                encoded,
                lambda utf32: transform(spans, lambda span: extract_span(utf32, span)),
            ),
            "",
        )


def _merge_consecutive_roles(messages: Column) -> Column:
    """Group sorted messages into ``(role, texts)`` runs by finding the run boundaries and slicing once per run."""

    def role_at(index: Column) -> Column:
        return get(messages, index)["role"]

    def build_run(start: Column, end: Column) -> Column:
        return struct(
            role_at(start).alias("role"),
            F.slice(messages, start + 1, end - start)["text"].alias("texts"),
        )

    def build_runs(ends: Column) -> Column:
        return transform(
            ends, lambda end, index: build_run(zeroifnull(get(ends, index - 1)), end)
        )

    indices = sequence(lit(1), size(messages))
    return bind_once(
        F.filter(
            indices, lambda index: ~equal_null(role_at(index - 1), role_at(index))
        ),
        build_runs,
    )


def _render_segments(
    run: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render a run as an array of ``(text, trained)`` segments."""

    def build_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column) -> Column:
        return array(
            build_segment(lit(template.before_text)),
            build_segment(template.escape(text), is_trained),
        )

    is_trained = run["role"].isin(*trained_roles)
    return concat(
        array(
            build_segment(concat(lit(template.opening), template.escape(run["role"])))
        ),
        flatten(transform(run["texts"], render_turn)),
        array(build_segment(lit(template.closing))),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def build_span(segment: Column, end: Column) -> Column:
        return when(
            segment["trained"],
            struct((end - length(segment["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = cumulative_sum(
        transform(segments, lambda segment: length(segment["text"]))
    )
    return array_compact(zip_with(segments, end_offsets, build_span))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int | None = None,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans)``.

    Consecutive turns with the same role share a header but remain delimited, so :meth:`ChatTemplate.parse`
    recovers every turn. ``loss_spans`` holds the ``[start, end)`` code point offsets of texts from ``trained_roles``.
    By default, each conversation becomes one row with part 0. If a conversation may be too large for a row or a
    task, set ``max_turns`` to split it into parts of that many turns, each formatted and parseable independently.
    Text is never truncated.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    configure_session(turns.sparkSession)
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    messages = turns.select("conv_id", message.alias("message"))
    parts = (
        as_single_part(messages)
        if max_turns is None
        else split_into_parts(messages, max_turns)
    )
    grouped_df = parts.groupBy("conv_id", "part").agg(
        sort_array(collect_list("message")).alias("messages")
    )
    runs = bind_once(col("messages"), _merge_consecutive_roles)
    segments = flatten(
        transform(runs, lambda run: _render_segments(run, template, trained_roles))
    )
    return grouped_df.withColumn("pieces", segments).select(
        "conv_id",
        "part",
        array_join("pieces.text", "").alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )
