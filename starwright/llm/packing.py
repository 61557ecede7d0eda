"""Pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Bin packing runs on the histogram of piece lengths, which has at most ``capacity`` entries. Spark then assigns the
pieces of each length to the slots that the packing solution reserves for that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from starwright.llm.arrays import (
    TOKEN_ID,
    WordCache,
    concat_binary_groups,
    pack_lists,
    split_words,
    to_list,
)
from starwright.llm.bin_completion import (
    MAX_SEARCH_STEPS,
    PackingSolution,
    pack_lengths,
)
from starwright.llm.byte_level import build_byte_alphabet
from starwright.llm.corpus import prepare_texts_for_arrow, working_space
from starwright.llm.expressions import bind_once
from starwright.llm.word_bpe import WordBpe
from starwright.operators.joins import lookup
from starwright.operators.numbering import add_row_numbers

_SLOT_COLUMNS = (
    "length",
    "first_number",
    "places",
    "copies",
    "first_sequence",
    "first_offset",
)
# Letters that are unchanged by normalisation, and the most common trailing punctuation.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_MARKS = ".,:;!?"


@dataclass(frozen=True)
class PackedCorpus:
    """Document pieces and their assignment to packed sequences.

    Attributes:
        contents: The materialized pieces, as ``(row, doc_id, piece, start, length, ids)``. ``start`` is the piece's
            token offset within its document.
        places: ``(row, sequence_id, offset)`` for each piece. ``offset`` is its token offset within the sequence.
        n_sequences: The number of sequences. Sequence ids run from 0 to ``n_sequences - 1``.
        least_sequences: A lower bound on the number of sequences in any packing.
    """

    contents: DataFrame
    places: DataFrame
    n_sequences: int
    least_sequences: int

    @property
    def pieces(self) -> DataFrame:
        """The pieces and their positions, as ``(doc_id, piece, start, length, ids, sequence_id, offset)``."""
        return self.layout(col("ids"))

    def layout(self, *summaries: Column) -> DataFrame:
        """Return :attr:`pieces` with ``summaries`` in place of the ids, computed before the join to avoid shuffling ids."""
        projected_df = self.contents.select(
            "row", "doc_id", "piece", "start", "length", *summaries
        )
        return projected_df.join(self.places, "row").drop("row")

    def sequences(self) -> DataFrame:
        """Return ``(sequence_id, ids, doc_ids, offsets)``: each sequence's ids, and each piece's document and offset."""
        pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
        ids = aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids")
        array_columns = (
            col(f"pieces.{name}").alias(f"{name}s") for name in ("doc_id", "offset")
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(pieces)
            .select("sequence_id", ids, *array_columns)
        )


def _split_chunks(
    chunks: pa.StringArray, split: Callable[[str], list[str]]
) -> pa.ListArray:
    """Apply ``split`` to each chunk, with an Arrow fast path for Latin letters and optional trailing punctuation."""
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(chunks))
    word_list_type = pa.list_(pa.binary())
    letters = pc.ascii_rtrim(normalized, _MARKS)
    punctuation = pc.utf8_ltrim(normalized, _LETTERS)
    is_plain = pc.match_substring_regex(letters, f"^[{_LETTERS}]+$")
    delimited = pc.ascii_rtrim_whitespace(
        pc.binary_join_element_wise(letters, punctuation, " ").filter(is_plain)
    )
    fallback_words = pa.array(
        map(split, to_list(chunks.filter(pc.invert(is_plain)))), word_list_type
    )
    indices = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
    return pa.concat_arrays(
        [fallback_words, pc.split_pattern(delimited, " ").cast(word_list_type)]
    ).take(indices)


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, using an end-of-word BPE model from the ``tokenizers`` library.

    Null text yields no ids. Each task caches encoded words and calls the model only on a cache miss, so the corpus
    is read in a single pass.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = WordBpe(tokenizer_json.value).split
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        special_ids = {
            token.content.encode(): [token_id]
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        apply_bpe = tokenizer.model.tokenize
        alphabet = list(build_byte_alphabet())

        def encode_word(word: bytes) -> list[int]:
            return special_ids.get(word) or [
                token.id
                for token in apply_bpe(word.decode("latin-1").translate(alphabet))
            ]

        word_cache = WordCache(
            lambda words: pack_lists(list(map(encode_word, to_list(words))), TOKEN_ID)
        )

        def encode_chunks(chunks: pa.BinaryArray) -> pa.BinaryArray:
            dict_encoded = chunks.dictionary_encode()
            words = _split_chunks(dict_encoded.dictionary.cast(pa.string()), split)
            return concat_binary_groups(
                word_cache(words.values), words.offsets.to_numpy()
            ).take(dict_encoded.indices)

        for batch in batches:
            chunks = split_words(batch["text"])
            ids = concat_binary_groups(encode_chunks(chunks.values), chunks.bounds)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return prepare_texts_for_arrow(docs, col("doc_id").cast("long")).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def _split_documents(encoded_df: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document and split it into ``(doc_id, piece, ids, length, content, row)`` pieces.

    ``content`` is a hash of the ids, used as a tiebreaker. ``row`` is a unique join key for the piece.
    """
    max_bytes = capacity * TOKEN_ID.itemsize

    def split_ids(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), lit(max_bytes)),
            lambda pos: substring(ids, pos, max_bytes),
        )

    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(np.array(end_id, TOKEN_ID).tobytes())
    )
    return encoded_df.select(
        "doc_id", posexplode(bind_once(terminated_ids, split_ids)).alias("piece", "ids")
    ).withColumns(
        {
            "length": (F.length("ids") / TOKEN_ID.itemsize).cast("long"),
            "content": F.hash("ids"),
            "row": monotonically_increasing_id(),
        }
    )


def _build_slot_ranges(spark: SparkSession, packing: PackingSolution) -> DataFrame:
    """Build one row per bin pattern and length, mapping a range of pieces (numbered by length) to sequences."""
    slot_ranges, first_sequence = [], 0
    for pattern, repeats in packing.bins:
        offset = 0
        for length, copies in pattern:
            slot_ranges.append(
                (length, repeats * copies, copies, first_sequence, offset)
            )
            offset += length * copies
        first_sequence += repeats
    length, n_slots, *other_columns = (
        np.array(sorted(slot_ranges), np.int64).reshape(-1, 5).T
    )
    return spark.createDataFrame(
        pa.table(
            [length, np.cumsum(n_slots) - n_slots, n_slots, *other_columns],
            _SLOT_COLUMNS,
        )
    )


def join_candidate_slots(numbered_df: DataFrame, packing: PackingSolution) -> DataFrame:
    """Join each piece to the slot ranges that overlap its block of row numbers. One of them contains its ``number``.

    This is a binned range join. The block size is the mean range size, which yields at most two rows per piece on
    average. Joining on length would duplicate the pieces of a frequent length for every bin pattern that uses it.
    """
    range_sizes = [
        repeats * copies for pattern, repeats in packing.bins for _, copies in pattern
    ]
    block_size = sum(range_sizes) // len(range_sizes) if range_sizes else 1
    blocks = expr(
        f"explode(sequence(first_number DIV {block_size}, (first_number + places - 1) DIV {block_size}))"
    )
    slots_df = _build_slot_ranges(numbered_df.sparkSession, packing).withColumn(
        "block", blocks
    )
    return lookup(
        numbered_df.withColumn("block", expr(f"number DIV {block_size}")),
        slots_df,
        ["block"],
        "inner",
    )


def pack_documents(
    encoded_df: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    search_steps: int = MAX_SEARCH_STEPS,
) -> PackedCorpus:
    """Pack ``(doc_id, ids)`` rows, each followed by ``end_id``, into as few sequences of ``capacity`` ids as it can.

    Only documents that exceed ``capacity`` are split, into full-length pieces plus a shorter remainder.
    ``search_steps`` limits the search for a better packing than best-fit decreasing; all pieces are packed regardless
    of its value. The result is independent of row order and partitioning, and no ids are shuffled until the pieces
    are read.

    Null or empty ids produce a piece containing only the end id. Rows with a null or duplicate ``doc_id`` are packed
    too, and pieces of equal length are assigned in ``doc_id`` order. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id")
    spark = encoded_df.sparkSession
    with working_space(spark) as persist:
        pieces_df = persist(
            _split_documents(encoded_df, capacity, end_id), "pieces", compression="zstd"
        )
        packing = pack_lengths(
            dict(pieces_df.groupBy("length").count().collect()), capacity, search_steps
        )
        numbered_df = add_row_numbers(
            pieces_df.drop("ids"),
            "number",
            0,
            ["length", "doc_id", "piece", "content", "row"],
        )
        rank = col("rank")
        assignments_df = (
            join_candidate_slots(numbered_df.select("row", "number"), packing)
            .withColumn("rank", col("number") - col("first_number"))
            .filter((rank >= 0) & (rank < col("places")))
            .select(
                "row",
                (col("first_sequence") + expr("rank DIV copies")).alias("sequence_id"),
                (col("first_offset") + rank % col("copies") * col("length")).alias(
                    "offset"
                ),
            )
        )
        assignments_df = persist(assignments_df, "places")
    start = (col("piece").cast("long") * capacity).alias("start")
    contents_df = pieces_df.select("row", "doc_id", "piece", start, "length", "ids")
    return PackedCorpus(contents_df, assignments_df, packing.size, packing.lower_bound)
