"""BPE encoding and decoding. Encoding uses a compiled lexicon of the corpus's most frequent words.

A *chunk* is a span of text delimited by ASCII whitespace. The tokenizer splits it into one or more *words*.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, length, log2, octet_length

from starwright.llm.arrays import (
    TOKEN_ID,
    WordCache,
    concat_binary_groups,
    pack_lists,
    split_words,
    to_list,
    unpack_binary,
)
from starwright.llm.corpus import prepare_texts_for_arrow, working_space
from starwright.llm.transducer import Lexicon, compile_lexicon
from starwright.llm.word_bpe import WordBpe
from starwright.sources.workspace import materialize

# Longer chunks are encoded on the fly. Together with the chunk count limit, this bounds the lexicon size.
_MAX_CHUNK_BYTES = 64
_COUNT_LEVELS_PER_DOUBLING = 8


def _load_bpe(tokenizer_file: str) -> WordBpe:
    return WordBpe(Path(tokenizer_file).read_text(encoding="utf-8"))


def _find_frequent_chunks(docs: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` chunks that occur at least twice and more often than any excluded chunk.

    The cutoff comes from a histogram of the counts, because a top-k sort would collect ``limit`` rows per partition.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks, counts = split_words(batch["text"]).values.value_counts().flatten()
            yield pa.record_batch({"chunk": chunks.cast(pa.string()), "count": counts})

    batch_counts = prepare_texts_for_arrow(docs).mapInArrow(
        count_chunks, "chunk string, count long"
    )
    level = floor(log2(F.sum("count")) * _COUNT_LEVELS_PER_DOUBLING).alias("level")
    with working_space(docs.sparkSession):
        chunk_levels = (
            batch_counts.filter(octet_length("chunk") <= _MAX_CHUNK_BYTES)
            .groupBy("chunk")
            .agg(level)
        )
        repeated_chunks = materialize(
            chunk_levels.filter(col("level") > 0), "chunk-counts"
        )
        histogram = dict(
            sorted(repeated_chunks.groupBy("level").count().collect(), reverse=True)
        )
        cumulative_counts = zip(histogram, accumulate(histogram.values()), strict=True)
        cutoff_level = next(
            (level for level, total in cumulative_counts if total > limit), 0
        )
        return (
            repeated_chunks.filter(col("level") > cutoff_level)
            .select("chunk")
            .toArrow()["chunk"]
            .to_pylist()
        )


def build_lexicon(
    docs: DataFrame, tokenizer_file: str, max_chunks: int = 2**17
) -> bytes:
    """Compile a lexicon from the words in the ``max_chunks`` most frequent chunks of ``docs``.

    By default the result is a few megabytes. It can be saved and reused for any corpus with the same tokenizer.
    """
    rules = _load_bpe(tokenizer_file)
    words = {
        word.encode()
        for chunk in _find_frequent_chunks(docs, max_chunks)
        for word in rules.split(chunk)
    }
    return compile_lexicon({word: rules.merge(word) for word in words})


def _mmap_lexicon(lexicon_broadcast: Broadcast, digest: str) -> Lexicon:
    """Memory-map the executor's copy of a lexicon. The first worker to need it writes it to the SparkFiles directory."""
    path = Path(SparkFiles.getRootDirectory(), f"lexicon-{digest}")
    if not path.exists():
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_suffix(f".{os.getpid()}")
        temp_path.write_bytes(lexicon_broadcast.value)
        temp_path.replace(path)
    return Lexicon.open(str(path))


def _encode_chunks(
    rules: WordBpe, lexicon: Lexicon, chunks: pa.BinaryArray
) -> pa.BinaryArray:
    """Split chunks into words and look them up in the lexicon, falling back to BPE merges on a miss."""
    words = pa.array(
        map(rules.split, to_list(chunks.cast(pa.string()))), pa.list_(pa.binary())
    )
    in_lexicon, ids = lexicon.look_up(words.values)
    fallback_ids = pack_lists(
        [rules.merge(word) for word in to_list(words.values.filter(~in_lexicon))],
        TOKEN_ID,
    )
    return concat_binary_groups(
        pc.replace_with_mask(ids, ~in_lexicon, fallback_ids), words.offsets.to_numpy()
    )


def _make_decoder(rules: WordBpe) -> Callable[[pa.Array], pa.Array]:
    vocab = pa.array([*rules.tokens, None], pa.string())

    def join_tokens(packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary(packed_ids, TOKEN_ID)
        tokens = vocab.take(np.minimum(ids, len(vocab) - 1))
        skipped_counts = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets - skipped_counts, tokens.drop_null()),
            " ",
        )

    return join_tokens


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    lexicon: bytes | None = None,
    include_decoded: bool = False,
) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens)`` for each row, with ids packed as little-endian unsigned 32-bit integers.

    Each executor fetches ``lexicon`` once and memory-maps it. If omitted, it is built from ``docs``. Words missing
    from it fall back to the tokenizer's merge rules, so the lexicon affects performance but never the result.
    Special tokens in the text are encoded, but none are added. ``include_decoded`` adds a ``decoded`` column in
    the same pass, whereas :func:`decode` would need a second Python worker per task.

    Null or empty text produces no ids, and texts and words are never truncated. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    lexicon = lexicon or build_lexicon(docs, tokenizer_file)
    rules = _load_bpe(tokenizer_file)
    broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)
    digest = hashlib.sha256(lexicon).hexdigest()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordCache(
            partial(_encode_chunks, rules, _mmap_lexicon(broadcast, digest))
        )
        decoder = _make_decoder(rules)
        for batch in batches:
            chunks = split_words(batch["text"])
            ids = concat_binary_groups(encoder(chunks.values), chunks.bounds)
            result = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                result.append_column("decoded", decoder(ids))
                if include_decoded
                else result
            )

    schema = "doc_id long, ids binary" + (", decoded string" if include_decoded else "")
    encoded_df = prepare_texts_for_arrow(docs, col("doc_id").cast("long")).mapInArrow(
        encode_batches, schema
    )
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / TOKEN_ID.itemsize).cast("long")
    )


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode packed ids into space-separated tokens, matching a tokenizer that has no decoder configured.

    Special tokens and end-of-word suffixes are kept, out-of-vocabulary ids are skipped, and null decodes to an
    empty string.
    """
    return arrow_udf(_make_decoder(_load_bpe(tokenizer_file)), "string")(ids)
