"""Build word shingle sets and find the shingles that occur elsewhere in the corpus.

A *token* is the 64-bit hash of a shingle. A set is identified by its *key*: its size followed by a 96-bit digest, so
that exact duplicates share a key and keys sort by size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2, xxhash64

from starwright.llm.arrays import (
    lengths_to_offsets,
    hash_windows,
    hash_words,
    pack_binary,
    split_words,
    unpack_binary,
)
from starwright.llm.corpus import DOCUMENT_KEY, text_key, prepare_texts_for_arrow
from starwright.sources.workspace import materialize

_SIZE_BYTES, _DIGEST_BYTES = 4, 12

# These settings only affect where tokens are counted, never which sets are found to be similar.
_HOT_TOKEN_BATCH_THRESHOLD = 8
_MAX_HOT_TOKENS = 2**18
_TOKENS_PER_BUCKET = 2**20
_BUCKETS_PER_PARTITION = 4
_COUNT_LEVELS_PER_DOUBLING = 8
# Limits the number of token blocks per batch, so each block still holds dozens of tokens.
_MAX_FAN_OUT = 2**13

# A token block (one row of ``parcels``) carries the tokens of one batch of sets to one bucket, and the shared tokens
# back. Between shuffle stages a block mixes tokens from many batches, and ``origins`` records each token's batch.
_TOKEN_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "batch": pa.int64(),
        "owners": pa.binary(),
        "tokens": pa.binary(),
        "counts": pa.binary(),
        "keys": pa.list_(pa.binary()),
        "origins": pa.binary(),
    }
)
_TOKEN_BLOCK_DDL = """bucket long, batch long, owners binary, tokens binary, counts binary, keys array<binary>,
    origins binary"""
_PAYLOAD_DTYPES = {
    "owners": np.int32,
    "tokens": np.int64,
    "counts": np.float32,
    "origins": np.int64,
}
_CANDIDATE_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_leading": pa.int64(),
    }
)
_CANDIDATE_DDL = "key binary, size long, n_shared long, shared binary, prefix array<long>, n_leading long"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens. Fewer than ``width`` words yield one shingle; no words yield none."""
    words = split_words(texts, lower=True)
    word_hashes = hash_words(words.values)
    shingle_hashes = hash_windows(word_hashes, width).view(np.int64)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < width:
            sets.append(
                hash_windows(word_hashes[start:stop], max(stop - start, 1)).view(
                    np.int64
                )
            )
        else:
            tokens = np.sort(shingle_hashes[start : stop - width + 1])
            sets.append(tokens[np.append(True, tokens[1:] != tokens[:-1])])
    return sets


def _compute_set_key(tokens: np.ndarray) -> bytes:
    return (
        len(tokens).to_bytes(_SIZE_BYTES)
        + xxhash.xxh3_128_digest(tokens.tobytes())[:_DIGEST_BYTES]
    )


def profile_shingle_sets(docs: DataFrame, width: int) -> tuple[DataFrame, pa.Table]:
    """Compute ``(*DOCUMENT_KEY, size, key)`` per row and a bounded ``(token, count)`` table of hot tokens in one pass.

    Hot tokens are detected per batch: a token frequent enough to skew a task is bound to repeat within single batches.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            rows = batch.select(DOCUMENT_KEY).append_column(
                "size", pa.array(map(len, sets), pa.int64())
            )
            rows = rows.append_column(
                "key", pa.array(map(_compute_set_key, sets), pa.binary())
            )
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
            hot_tokens = pa.record_batch({"token": tokens, "count": counts}).filter(
                counts >= _HOT_TOKEN_BATCH_THRESHOLD
            )
            list_arrays = (
                pa.ListArray.from_arrays([0, len(part)], part.to_struct_array())
                for part in (rows, hot_tokens)
            )
            yield pa.record_batch(list(list_arrays), ["rows", "hot"])

    schema = """rows array<struct<doc_id long, text_key long, size long, key binary>>,
        hot array<struct<token long, count long>>"""
    texts_df = prepare_texts_for_arrow(docs, col("doc_id").cast("long"), text_key())
    profiles_df = materialize(
        texts_df.mapInArrow(profile_batches, schema), "shingle-summaries"
    )
    totals = (
        profiles_df.select(inline("hot"))
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    return profiles_df.select(inline("rows")), _select_hot_tokens(
        materialize(totals, "hot-tokens")
    )


def _select_hot_tokens(totals: DataFrame) -> pa.Table:
    """Select the most frequent tokens by a histogram cutoff. A top-k sort would send each partition's top k to one task."""
    level = floor(log2("count") * _COUNT_LEVELS_PER_DOUBLING)
    histogram = dict(sorted(totals.groupBy(level).count().collect(), reverse=True))
    excluded_levels = (
        cutoff
        for cutoff, n_tokens in zip(histogram, accumulate(histogram.values()))
        if n_tokens > _MAX_HOT_TOKENS
    )
    return totals.filter(level > next(excluded_levels, -1)).toArrow()


def _build_token_blocks(
    sets: list[np.ndarray], batch: int, hot_tokens: pa.Table, buckets: int
) -> pa.RecordBatch:
    """Build a header block with the batch's set keys and already counted hot tokens, then one token block per bucket."""
    sets_by_key = {_compute_set_key(tokens): tokens for tokens in sets}
    tokens = np.concatenate(list(sets_by_key.values()))
    owners = np.repeat(
        np.arange(len(sets_by_key), dtype=np.int32),
        list(map(len, sets_by_key.values())),
    )
    hot_indices = pc.index_in(tokens, hot_tokens["token"])
    bucket_ids = np.where(hot_indices.is_valid(), 0, 1 + tokens % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=0))
    offsets = [0, *starts, len(tokens)]
    nulls = [None] * len(starts)
    columns = [
        [1 + batch % buckets, *bucket_ids[order[starts]].tolist()],
        np.full(len(starts) + 1, batch),
        pack_binary(owners[order], offsets),
        pack_binary(tokens[order], offsets),
        [
            hot_tokens["count"]
            .take(hot_indices.drop_null())
            .to_numpy()
            .astype(np.float32)
            .tobytes(),
            *nulls,
        ],
        [list(sets_by_key), *nulls],
        [None, *nulls],
    ]
    return pa.record_batch(columns, _TOKEN_BLOCK_SCHEMA)


def _pack_payload(
    values: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Pack ``values[indices]`` into one binary payload per block, or return nulls if ``values`` is empty."""
    return (
        pack_binary(values[indices], offsets)
        if len(values)
        else pa.nulls(len(offsets) - 1, pa.binary())
    )


def _repartition_blocks(
    parcels: pa.Table, partitioner: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.Table:
    """Regroup tokens into one block per bucket, as assigned by ``partitioner(tokens, batches)``. Headers pass through."""
    data_blocks = parcels.filter(parcels["keys"].is_null())
    payload = {
        name: unpack_binary(data_blocks[name], dtype)[0]
        for name, dtype in _PAYLOAD_DTYPES.items()
    }
    if not len(payload["origins"]):
        payload["origins"] = np.repeat(
            data_blocks["batch"].to_numpy(),
            np.diff(unpack_binary(data_blocks["tokens"], np.int64)[1]),
        )
    bucket_ids = partitioner(payload["tokens"], payload["origins"])
    order, (buckets, sizes) = np.argsort(bucket_ids, kind="stable"), np.unique(
        bucket_ids, return_counts=True
    )
    offsets = lengths_to_offsets(sizes)
    columns = {
        name: _pack_payload(values, order, offsets) for name, values in payload.items()
    }
    columns |= {
        "bucket": buckets,
        "batch": payload["origins"][order[offsets[:-1]]],
        "keys": [None] * len(buckets),
    }
    return pa.concat_tables(
        [parcels.filter(parcels["keys"].is_valid()), pa.table(columns, parcels.schema)]
    )


def _count_tokens(parcels: DataFrame, lanes: int) -> DataFrame:
    """Count tokens and keep only the shared ones in each block, splitting each ``bucket`` into ``lanes`` sub-buckets.

    With several lanes the shuffle is multi-stage, and each batch is assigned to one lane. An intermediate stage merges
    a lane's blocks and repartitions their tokens into the sub-buckets, and another reverses this after counting. This
    avoids tiny blocks, however many buckets the corpus needs.
    """

    def get_lane(batch: Column | np.ndarray) -> Column | np.ndarray:
        return batch % 1_000_003 % lanes

    def get_base_bucket(group: pa.Table) -> int:
        return group["bucket"][0].as_py() // lanes * lanes

    def route_to_buckets(group: pa.Table) -> pa.Table:
        return _repartition_blocks(
            group, lambda tokens, _: get_base_bucket(group) + (tokens >> 32) % lanes
        )

    def count_and_route_to_lanes(group: pa.Table) -> pa.Table:
        return _repartition_blocks(
            _filter_shared_tokens(group),
            lambda _, batches: get_base_bucket(group) + get_lane(batches),
        )

    def route_to_batches(group: pa.Table) -> pa.Table:
        return _repartition_blocks(group, lambda _, batches: batches)

    parcels = parcels.withColumn(
        "bucket", col("bucket") * lanes + get_lane(col("batch"))
    )
    for stage in (
        (route_to_buckets, count_and_route_to_lanes, route_to_batches)
        if lanes > 1
        else (_filter_shared_tokens,)
    ):
        parcels = parcels.groupBy("bucket").applyInArrow(stage, _TOKEN_BLOCK_DDL)
    return parcels


def _filter_shared_tokens(parcels: pa.Table) -> pa.Table:
    """Count the tokens in one bucket, and keep in each block only those that occur more than once."""
    data_blocks = parcels.filter(parcels["keys"].is_null())
    (tokens, offsets), (owners, _) = unpack_binary(
        data_blocks["tokens"], np.int64
    ), unpack_binary(data_blocks["owners"], np.int32)
    codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)[codes].astype(np.float32)
    shared_indices = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    payload = (
        pack_binary(values[shared_indices], offsets)
        for values in (owners, tokens, counts)
    )
    origins = _pack_payload(
        unpack_binary(data_blocks["origins"], np.int64)[0], shared_indices, offsets
    )
    counted_blocks = pa.table(
        [
            data_blocks["bucket"],
            data_blocks["batch"],
            *payload,
            data_blocks["keys"],
            origins,
        ],
        parcels.schema,
    )
    return pa.concat_tables(
        [
            parcels.filter(parcels["keys"].is_valid()),
            counted_blocks.filter(np.diff(offsets) > 0),
        ]
    )


def _select_batch_candidates(parcels: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the sets in one batch that have enough shared tokens to reach the similarity threshold."""
    (keys,) = parcels["keys"].drop_null().to_pylist()
    owners, tokens, counts, _ = (
        unpack_binary(parcels[name], dtype)[0]
        for name, dtype in _PAYLOAD_DTYPES.items()
    )
    owner_order = np.argsort(owners, kind="stable")
    rows = []
    for key, (start, stop) in zip(
        keys, pairwise(lengths_to_offsets(np.bincount(owners)).tolist()), strict=False
    ):
        size = int.from_bytes(key[:_SIZE_BYTES])
        indices = owner_order[start:stop]
        prefix_length = len(indices) - math.ceil(threshold * size) + 1
        if len(indices) and prefix_length > 0:
            rarest_first = tokens[indices][
                np.lexsort((tokens[indices], counts[indices]))
            ]
            n_leading = (
                len(indices) - math.ceil(2 * threshold / (1 + threshold) * size) + 1
            )
            values = (
                key,
                size,
                len(indices),
                np.sort(rarest_first).tobytes(),
                rarest_first[:prefix_length],
                n_leading,
            )
            rows.append(dict(zip(_CANDIDATE_SCHEMA.names, values, strict=True)))
    return pa.Table.from_pylist(rows, _CANDIDATE_SCHEMA)


def find_candidate_sets(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    hot_tokens: pa.Table,
    token_count: int,
) -> DataFrame:
    """Return ``(key, size, n_shared, shared, prefix, n_leading)`` for each distinct set that may have a near-duplicate.

    ``shared`` holds the set's sorted tokens that may occur in another set; only these can contribute to an
    intersection. ``prefix`` holds the rarest of them, for prefix filtering: if two sets are similar, one of the first
    ``n_leading`` prefix tokens of the smaller set is also in the prefix of the other (Xiao et al., 2008).

    All ``token_count`` tokens are counted in evenly sized buckets, except the ``hot_tokens`` from
    :func:`profile_shingle_sets`.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(
        token_count // _TOKENS_PER_BUCKET, _BUCKETS_PER_PARTITION * partitions
    )
    fan_out = min(buckets, _MAX_FAN_OUT)

    def emit_token_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            yield _build_token_blocks(
                shingle_sets(batch["text"], width), batch_id, hot_tokens, fan_out
            )

    # Sorting groups exact duplicates into one batch, and keeps batches deterministic when a task is retried.
    return (
        prepare_texts_for_arrow(docs)
        .sortWithinPartitions(xxhash64("text"), "text")
        .mapInArrow(emit_token_blocks, _TOKEN_BLOCK_DDL)
        .transform(_count_tokens, math.ceil(buckets / fan_out))
        .groupBy("batch")
        .applyInArrow(
            lambda parcels: _select_batch_candidates(parcels, threshold), _CANDIDATE_DDL
        )
        .dropDuplicates(["key"])
    )
