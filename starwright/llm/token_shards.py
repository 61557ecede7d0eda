"""Store a corpus as a single Huffman-coded stream of token ids, sorted by ascending document id.

The output folder contains ``manifest.json`` and the Parquet table ``segments``. The manifest stores the code length
of each token id and the stream offset of each shard; it is written last, so it also serves as the commit marker.
A segment holds a few megabytes of whole documents: their ids and lengths, the encoded bits, and the bit offset
of each block, which allows blocks to be decoded independently.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    crc32,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
    xxhash64,
)

from starwright.llm.arrays import (
    TOKEN_ID,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from starwright.llm.byte_level import ByteLevelEncoder, get_vocab_size
from starwright.llm.corpus import (
    configure_session,
    prepare_texts_for_arrow,
    working_space,
)
from starwright.llm.huffman import HuffmanCode, compute_code_lengths
from starwright.sources import files
from starwright.sources.parquet import create_table
from starwright.sources.workspace import materialize

_SEGMENT_DDL = """shard long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,
    checkpoints array<long>, bits binary, checksum long"""
# The encoded bits are incompressible, and rows are so large that the row group size must be checked after every row.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to decode the segments. Its size scales with the vocabulary size and the number of shards."""

    code_lengths: list[int]
    block_ids: int
    shard_starts: list[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_text(spark, f"{folder}/manifest.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        text = files.read_text(spark, f"{folder}/manifest.json")
        if text is None:
            raise FileNotFoundError(f"{folder} holds no finished token shards")
        return cls(**json.loads(text))


def _tokenize(
    docs_df: DataFrame, tokenizer_json: str, id_dtype: np.dtype, eos_id: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer_json, id_dtype)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )

    encoded_df = prepare_texts_for_arrow(
        docs_df, col("doc_id").cast("long")
    ).mapInArrow(encode_batches, "doc_id long, ids binary")
    return encoded_df.withColumn(
        "ids", concat("ids", lit(np.array([eos_id], id_dtype).tobytes()))
    )


def _count_occurrences(
    tokenized_df: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                unpack_binary(batch["ids"], id_dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokenized_df.select("ids")
        .mapInArrow(count_tokens, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    occurrences = np.zeros(vocab_size, np.int64)
    occurrences[totals[0].to_numpy()] = totals[1].to_numpy()
    return occurrences


def _encode_segments(
    sorted_df: DataFrame, id_dtype: np.dtype, code_lengths: np.ndarray, block_size: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, offset = HuffmanCode.of(code_lengths), 0
        for batch in batches:
            ids, doc_offsets = unpack_binary(batch["ids"], id_dtype)
            bits, checkpoints = codec.encode(ids, block_size)
            yield pa.record_batch(
                {
                    "shard": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(doc_offsets)],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                    "checksum": [zlib.crc32(bits)],
                }
            )
            offset += len(ids)

    return sorted_df.select("doc_id", "ids").mapInArrow(encode_batches, _SEGMENT_DDL)


def write_token_shards(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 0,
    max_code_bits: int = 20,
    block_size: int = 512,
) -> None:
    """Tokenize ``(doc_id, text)`` rows, append ``eos_id`` to each, and write them to a new ``folder``.

    Uses the optimal Huffman code for the corpus-wide token frequencies, limited to ``max_code_bits`` per token.
    Texts are tokenized once, and only their packed token ids are sorted. Each sorted partition becomes a shard.

    A null or empty text produces only ``eos_id``, and texts are never truncated. Null document ids sort first. Rows
    that share a ``doc_id``, including exact duplicates, are all written, ordered by a hash of their tokens. Other
    columns are ignored, and empty input produces an empty stream.
    """
    spark = docs_df.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(get_vocab_size(tokenizer_json), eos_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    # The unique row id lets the sort spread even identical rows across shards, which avoids skew.
    tie_breakers = {"content": xxhash64("ids"), "serial": monotonically_increasing_id()}
    with working_space(spark):
        tokenized_df = _tokenize(docs_df, tokenizer_json, id_dtype, eos_id).withColumns(
            tie_breakers
        )
        tokenized_df = materialize(tokenized_df, "token-ids", compression="zstd")
        code_lengths = compute_code_lengths(
            _count_occurrences(tokenized_df, id_dtype, vocab_size), max_code_bits
        )
        segments_df = _encode_segments(
            tokenized_df.orderBy("doc_id", *tie_breakers),
            id_dtype,
            code_lengths,
            block_size,
        )
        stored_df = create_table(
            segments_df, f"{folder}/segments", **_SEGMENT_WRITE_OPTIONS
        )
    shard_sizes = dict(stored_df.groupBy("shard").sum("n_tokens").collect())
    shard_starts = lengths_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)]
    )
    Manifest(code_lengths.tolist(), block_size, shard_starts.tolist()).save(
        spark, folder
    )


def _load_shards(spark: SparkSession, folder: str) -> tuple[DataFrame, np.ndarray, int]:
    """Return the checksum-verified segments with their ``start`` offsets, the code lengths and the block size."""
    configure_session(spark)
    manifest = Manifest.load(spark, folder)
    shard_starts = from_json(lit(json.dumps(manifest.shard_starts)), "array<long>")
    checksum_error = raise_error(
        concat(lit(f"Damaged segment in {folder}, shard "), "shard")
    )
    segments_df = (
        spark.read.schema(_SEGMENT_DDL)
        .parquet(f"{folder}/segments")
        .withColumns(
            {
                "start": get(shard_starts, col("shard").cast("int")) + col("offset"),
                "bits": when(crc32("bits") == col("checksum"), col("bits")).otherwise(
                    checksum_error
                ),
            }
        )
    )
    return segments_df, np.array(manifest.code_lengths, np.uint8), manifest.block_ids


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document, where ``start`` is its token offset in the stream.

    ``ids`` are little-endian unsigned 32-bit integers and include the EOS id. A checksum mismatch fails the read.
    """
    segments_df, code_lengths, block_size = _load_shards(spark, folder)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode.of(code_lengths)
        for segment in (row for batch in batches for row in batch.to_pylist()):
            ids = codec.decode(segment["bits"], segment["checkpoints"], block_size)
            doc_offsets = lengths_to_offsets(segment["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + doc_offsets[:-1],
                    "n_tokens": segment["lengths"],
                    "ids": pack_binary(ids.astype(TOKEN_ID, copy=False), doc_offsets),
                }
            )

    return segments_df.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as ``(start, ids)`` chunks, decoding only the overlapping blocks."""
    segments_df, code_lengths, block_size = _load_shards(spark, folder)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode.of(code_lengths)
        for segment in (row for batch in batches for row in batch.to_pylist()):
            local_start = max(start - segment["start"], 0)
            local_stop = min(stop - segment["start"], segment["n_tokens"])
            checkpoints = segment["checkpoints"][
                local_start // block_size : (local_stop - 1) // block_size + 1
            ]
            ids = codec.decode(segment["bits"], checkpoints, block_size)[
                local_start % block_size :
            ][: local_stop - local_start]
            yield pa.record_batch(
                {
                    "start": [segment["start"] + local_start],
                    "ids": [ids.astype(TOKEN_ID).tobytes()],
                }
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return (
        segments_df.filter(overlaps_range)
        .drop("doc_ids", "lengths")
        .mapInArrow(decode_batches, "start long, ids binary")
    )
