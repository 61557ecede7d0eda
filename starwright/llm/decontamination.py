"""Benchmark items in a corpus, whether copied or re-parameterised with other numbers, names and units.

Windows of both sides are hashed twice, verbatim and as templates, and joined on the hash. An item takes part only with
its *anchors*: it leaves out the windows that it shares with most other items, as long as those cover too few of its
words to make a leak. So every leak holds an anchor, but a stem that thousands of questions share meets no document.

The join carries nothing but numbers. Each item is then aligned once with each *excerpt*, the stretch of a document
around its anchors, and a template passage counts only if its slots are filled consistently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    negate,
    sequence,
    sort_array,
    struct,
)

from starwright.llm.alignment import LeakCriteria, AlignmentInput, find_leaked_passages
from starwright.llm.arrays import lengths_to_offsets, hash_windows, to_list
from starwright.llm.bloom import BloomFilter
from starwright.llm.corpus import (
    DOCUMENT_KEY,
    text_key,
    prepare_texts_for_arrow,
    exclude_documents,
    working_space,
)
from starwright.llm.templates import WORD, Canonicaliser, ParsedBatch, TermBatch
from starwright.operators.joins import lookup
from starwright.sources.workspace import materialize

_WINDOW_DDL = "item long, is_template boolean, hash long, first_word long, end_word long, needed long, n_terms long"
_EXCERPT_DDL = "doc_id long, text_key long, offset long, core_start long, core_end long, excerpt string, hashes array<long>"
_DETAIL_COLUMNS = ("start", "end", "matched_words", "coverage", "substitutions")
_PASSAGE_TYPE = pa.struct(
    {
        **dict.fromkeys((*DOCUMENT_KEY, "item_id", *_DETAIL_COLUMNS[:3]), pa.int64()),
        "coverage": pa.float64(),
        "substitutions": pa.list_(
            pa.struct(dict.fromkeys(("kind", "old", "new"), pa.string()))
        ),
    }
)
_PASSAGE_DDL = """doc_id long, text_key long, item_id long, start long, end long, matched_words long,
    coverage double, substitutions array<struct<kind string, old string, new string>>"""


def _split_terms_by_text(parsed: ParsedBatch, terms: TermBatch) -> list[TermBatch]:
    return [
        terms.cut(*bounds)
        for bounds in pairwise(np.searchsorted(terms.starts, parsed.text_bounds))
    ]


def _build_window_batch(
    item: int, is_template: bool, terms: TermBatch, criteria: LeakCriteria
) -> pa.RecordBatch:
    """Return an item's windows that contain a literal word, with the word range each covers, including adjacent slots."""
    n_terms = len(terms.hashes)
    width = min(len(terms.hashes), criteria.window)
    literals = np.flatnonzero([True, *(terms.kinds == WORD), True]) - 1
    starts = np.arange(n_terms - width + 1)
    literal_start = np.searchsorted(literals, starts)
    literal_end = np.searchsorted(literals, starts + width)
    columns = {
        "item": item,
        "is_template": is_template,
        "hash": hash_windows(terms.hashes, width).view(np.int64),
        "first_word": terms.word_bounds[literals[literal_start - 1] + 1],
        "end_word": terms.word_bounds[literals[literal_end]],
        "needed": criteria.needed_words(np.ptp(terms.word_bounds)),
        "n_terms": n_terms,
    }
    windows = pa.record_batch(
        {name: np.full(len(starts), values) for name, values in columns.items()}
    )
    return windows.filter(literal_end > literal_start)


def _extract_item_windows(items: DataFrame, criteria: LeakCriteria) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in batches:
            parsed = canonicaliser.read(to_list(batch["text"]))
            for all_terms in (parsed.verbatim, parsed.template):
                for item, terms in zip(
                    batch["item"].to_pylist(),
                    _split_terms_by_text(parsed, all_terms),
                    strict=True,
                ):
                    if len(terms.hashes) >= max(criteria.min_item_terms, 1):
                        yield _build_window_batch(
                            item, all_terms is parsed.template, terms, criteria
                        )

    return items.mapInArrow(extract_windows, _WINDOW_DDL)


def _select_anchors(windows: DataFrame) -> DataFrame:
    """Return ``(item, hash)`` anchors, pruning the most frequent windows while they cover too few words for a leak."""
    group_keys = ["item", "is_template"]
    hash_counts = windows.groupBy("hash").agg(count_distinct("item").alias("items"))
    with_counts = lookup(windows, hash_counts, ["hash"], "inner")
    words = with_counts.withColumn(
        "word", explode(sequence("first_word", col("end_word") - 1))
    )
    by_word = words.groupBy(*group_keys, "needed", "word").agg(
        F.max("items").alias("items")
    )
    limit = get(
        sort_array(collect_list("items"), asc=False), col("needed").cast("int") - 1
    )
    with_limit = lookup(
        with_counts.drop("needed"),
        by_word.groupBy(*group_keys, "needed").agg(limit.alias("limit")),
        group_keys,
        "inner",
    )
    return (
        with_limit.filter(col("items") <= col("limit"))
        .select("item", "hash")
        .distinct()
    )


def _slice_excerpts(
    batch: pa.RecordBatch,
    parsed: ParsedBatch,
    start_words: np.ndarray,
    hashes: np.ndarray,
    core_size: int,
) -> dict:
    """Build one excerpt per core (a block of ``core_size`` template terms) in which any of the given windows starts.

    Each excerpt is padded by ``2 * core_size`` terms on both sides, so it contains every passage that overlaps its core.
    """
    template = parsed.template
    verbatim = parsed.verbatim
    text_bounds = parsed.text_bounds
    term_bounds = np.searchsorted(template.starts, text_bounds)
    start_terms = np.searchsorted(template.word_bounds, start_words, "right") - 1
    cores = (
        start_terms
        - (
            start_terms
            - term_bounds[np.searchsorted(term_bounds, start_terms, "right") - 1]
        )
        % core_size
    )
    unique_cores, window_counts = np.unique(cores, return_counts=True)
    text_indices = np.searchsorted(term_bounds, unique_cores, "right") - 1

    def get_boundary(core_offset: int) -> np.ndarray:
        term = unique_cores + core_offset * core_size
        position = verbatim.starts.take(
            template.word_bounds.take(term, mode="clip"), mode="clip"
        )
        clamp_conditions = [
            term <= term_bounds[text_indices],
            term >= term_bounds[text_indices + 1] - 1,
        ]
        return np.select(
            clamp_conditions,
            [text_bounds[text_indices], text_bounds[text_indices + 1] - 1],
            position,
        )

    start, core_start, core_end, end = map(get_boundary, (-2, 0, 1, 3))
    return {
        **{name: batch[name].take(text_indices) for name in DOCUMENT_KEY},
        "offset": start - text_bounds[text_indices],
        "core_start": core_start - start,
        "core_end": core_end - start,
        "excerpt": [parsed.joined[lo:hi] for lo, hi in zip(start, end, strict=True)],
        "hashes": pa.ListArray.from_arrays(
            lengths_to_offsets(window_counts), hashes[np.argsort(cores)]
        ),
    }


def _extract_excerpts(
    docs: DataFrame, widths: Sequence[int], core_size: int, anchors: BloomFilter
) -> DataFrame:
    """Extract excerpts around the windows that pass the Bloom filter, which discards almost all of a clean corpus."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in batches:
            parsed = canonicaliser.read(to_list(batch["text"]))
            start_words = []
            hashes = []
            for terms in (parsed.verbatim, parsed.template):
                for window_hashes in (
                    hash_windows(terms.hashes, width).view(np.int64) for width in widths
                ):
                    hits = anchors.passing(window_hashes)
                    start_words.append(terms.word_bounds[hits])
                    hashes.append(window_hashes[hits])
            if any(map(len, start_words)):
                yield pa.record_batch(
                    _slice_excerpts(
                        batch,
                        parsed,
                        *map(np.concatenate, (start_words, hashes)),
                        core_size,
                    )
                )

    return prepare_texts_for_arrow(
        docs, col("doc_id").cast("long"), text_key()
    ).mapInArrow(scan_batches, _EXCERPT_DDL)


def _candidates(excerpts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the distinct ``(number, item)`` pairs of excerpts and items that share an anchor."""
    windows = excerpts.select("number", explode(array_distinct("hashes")).alias("hash"))
    return lookup(windows, anchors, ["hash"], "inner").drop("hash").distinct()


def _align_candidate_pairs(pairs: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Align each row's item ``text`` with its ``excerpt`` and return the leaked passages."""

    def find_passages(
        batch: pa.RecordBatch, canonicaliser: Canonicaliser
    ) -> Iterator[tuple]:
        parsed_columns = [
            canonicaliser.read(to_list(batch[name])) for name in ("text", "excerpt")
        ]
        rows = list(
            zip(
                batch.drop_columns(["text", "excerpt"]).to_pylist(),
                parsed_columns[1].text_bounds.tolist(),
            )
        )
        for is_template in (False, True):
            term_columns = (
                _split_terms_by_text(
                    parsed, parsed.template if is_template else parsed.verbatim
                )
                for parsed in parsed_columns
            )
            for (row, excerpt_start), *terms in zip(rows, *term_columns, strict=True):
                inputs = map(
                    AlignmentInput, terms, (parsed.joined for parsed in parsed_columns)
                )
                core = range(
                    excerpt_start + row["core_start"], excerpt_start + row["core_end"]
                )
                shift = row["offset"] - excerpt_start
                for start, end, *details in find_leaked_passages(
                    *inputs, is_template, core, criteria
                ):
                    yield row["doc_id"], row["text_key"], row[
                        "item_id"
                    ], start + shift, end + shift, *details

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = None
        for batch in batches:
            canonicaliser = canonicaliser or Canonicaliser()
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(find_passages(batch, canonicaliser)), _PASSAGE_TYPE)
            )

    return pairs.mapInArrow(align_batches, _PASSAGE_DDL)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return one row per ``(doc_id, text)`` document and ``(item_id, text)`` benchmark item that leaked into it.

    Each row describes the best-matching passage: its ``start`` and ``end`` code point offsets in the document, the
    item's ``matched_words`` and ``coverage``, and the ``(kind, old, new)`` ``substitutions`` in its template slots.
    Only a bounded-size Bloom filter is broadcast, so the benchmark can be arbitrarily large.

    Null and empty texts never match, on either side. Texts are never truncated. Duplicate rows count once, a null id
    is treated like any other id, and ties go to the earliest passage. Other columns are ignored. The result is empty
    if either input is empty.
    """
    with working_space(docs.sparkSession) as persist_result:
        items = prepare_texts_for_arrow(
            benchmark, col("item_id").cast("long")
        ).distinct()
        items = materialize(
            items.withColumn("item", monotonically_increasing_id()), "items"
        )
        windows = materialize(_extract_item_windows(items, criteria), "item-windows")
        anchors = materialize(_select_anchors(windows), "anchors")
        widths, max_terms = windows.agg(
            collect_set(least("n_terms", lit(criteria.window))), F.max("n_terms")
        ).first()
        excerpts = _extract_excerpts(
            docs, widths, max_terms, BloomFilter.of(anchors, "hash")
        )
        excerpts = materialize(
            excerpts.withColumn("number", monotonically_increasing_id()), "excerpts"
        )
        pairs = lookup(_candidates(excerpts, anchors), items, ["item"], "inner")
        passages = _align_candidate_pairs(
            lookup(pairs, excerpts.drop("hashes"), ["number"], "inner"), criteria
        )
        best_passage = F.min(
            struct(negate("matched_words"), struct(*_DETAIL_COLUMNS).alias("passage"))
        )["passage"]
        leaks = passages.groupBy(*DOCUMENT_KEY, "item_id").agg(
            best_passage.alias("best")
        )
        return persist_result(leaks.select(*DOCUMENT_KEY, "item_id", "best.*"), "leaks")


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_leaks` and return the rest unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, criteria))
