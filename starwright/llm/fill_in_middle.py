"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse. Neither requires a shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    get,
    left,
    lit,
    sha2,
    split,
    substr,
    substring,
    when,
)

from starwright.functions.logic import any_of, first_matching_label
from starwright.llm.content_chunks import ChunkSummaryCache, UnitIndex
from starwright.llm.corpus import null_to_empty, prepare_texts_for_arrow
from starwright.llm.expressions import bind_once

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class FillInMiddleConfig:
    """Configuration for the fill-in-the-middle transformation.

    Attributes:
        seed: Combined with the document id to choose the split points and the form. Use a different seed per epoch.
        percent: Percentage of documents to transform.
        suffix_first_percent: Percentage of transformed documents that use suffix-prefix-middle order.
        sentinels: Sentinel tokens inserted before the prefix, the suffix and the middle, respectively.
        chunk_bytes: Average size of a cached chunk. Does not affect the output.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    chunk_bytes: int = 256

    def __post_init__(self) -> None:
        nested = any(a in b for a, b in permutations(self.sentinels, 2))
        overlapping = any(
            b.startswith(a[i:])
            for a, b in product(self.sentinels, repeat=2)
            for i in range(1, len(a))
        )
        if nested or overlapping:
            raise ValueError("No sentinel may hold another, or end as one begins")

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from an ``output`` in the given ``form``."""

        def reassemble(parts: Column) -> Column:
            _, first, second, middle = (get(parts, index) for index in range(4))
            return when(form == PREFIX_FIRST, concat(first, middle, second)).otherwise(
                concat(second, middle, first)
            )

        parts = split(output, "|".join(map(re.escape, self.sentinels)))
        return when(form == PLAIN, output).otherwise(bind_once(parts, reassemble))


def _seeded_uint32(config: FillInMiddleConfig, index: int) -> Column:
    """Return one of four deterministic unsigned 32-bit integers derived from the seed and the document id."""
    digest = sha2(concat(lit(f"{config.seed}:"), null_to_empty("doc_id")), 256)
    return (
        conv(substring(digest, 8 * index + 1, 8), 16, 10)
        .cast("long")
        .alias(f"draw_{index}")
    )


def _add_split_points(docs: DataFrame, config: FillInMiddleConfig) -> DataFrame:
    """Return ``(doc_id, text, n, prefix_end, middle_end)``, where the last two are code point offsets."""

    def compute_split_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache = ChunkSummaryCache()
        for batch in batches:
            index = UnitIndex(batch["text"], cache, config.chunk_bytes)
            split_points = np.sort(
                [
                    batch[name].to_numpy() % (index.counts + 1)
                    for name in ("draw_0", "draw_1")
                ],
                axis=0,
            )
            columns = [
                batch["doc_id"],
                batch["text"],
                index.counts,
                *map(index.locate, split_points),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "text", "n", "prefix_end", "middle_end"]
            )

    texts = prepare_texts_for_arrow(
        docs,
        col("doc_id").cast("long"),
        _seeded_uint32(config, 0),
        _seeded_uint32(config, 1),
    )
    return texts.mapInArrow(
        compute_split_points,
        "doc_id long, text string, n long, prefix_end long, middle_end long",
    )


def apply_fill_in_middle(
    docs: DataFrame, config: FillInMiddleConfig = FillInMiddleConfig()
) -> DataFrame:
    """Return ``(doc_id, n, form, prefix_chars, middle_chars, output)`` for each ``(doc_id, text)`` row.

    A text consists of ``n`` units, each a run of ASCII letters or any other single code point. It is split at two
    unit boundaries and the middle is moved to the end, in prefix-suffix-middle (``psm``) or suffix-prefix-middle
    (``spm``) order. All random choices are hashes of the id, so reruns and task retries give the same output.

    Texts that are null, empty or contain a sentinel stay ``plain`` and have null lengths. Texts are never truncated.
    Equal split points give an empty middle. Each input row produces one output row, and a null id is hashed as an
    empty string. Other columns are ignored, and an empty input gives an empty result.
    """
    text, form, prefix_end, middle_end = map(
        col, ("text", "form", "prefix_end", "middle_end")
    )
    is_ineligible = (text == "") | any_of(
        text.contains(sentinel) for sentinel in config.sentinels
    )
    form_conditions = {
        PLAIN: is_ineligible | (_seeded_uint32(config, 2) % 100 >= config.percent),
        SUFFIX_FIRST: _seeded_uint32(config, 3) % 100 < config.suffix_first_percent,
    }
    parts = (
        left(text, prefix_end),
        substr(text, middle_end + 1),
        substr(left(text, middle_end), prefix_end + 1),
    )
    prefix, suffix, middle = (
        concat(lit(sentinel), part)
        for sentinel, part in zip(config.sentinels, parts, strict=True)
    )
    context = when(form == PREFIX_FIRST, concat(prefix, suffix)).otherwise(
        concat(suffix, prefix)
    )
    return (
        _add_split_points(docs, config)
        .withColumn("form", first_matching_label(form_conditions, PREFIX_FIRST))
        .select(
            *("doc_id", "n", "form"),
            when(form != PLAIN, prefix_end).alias("prefix_chars"),
            when(form != PLAIN, middle_end - prefix_end).alias("middle_chars"),
            when(form != PLAIN, concat(context, middle))
            .otherwise(text)
            .alias("output"),
        )
    )
