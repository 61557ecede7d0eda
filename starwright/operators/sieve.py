"""A Bloom filter built and queried using only Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    collect_list,
    conv,
    get,
    getbit,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    substring,
)

from starwright.functions.logic import all_of
from starwright.sources.workspace import materialize

# Spark bitmaps hold 2 ** 15 bits. The filter is capped at 32 MiB, so false positives increase beyond 16 million hashes.
_PAGE_BITS, _MAX_ADDRESS_BITS = 15, 28
_BITS_PER_HASH = 16
# Each probe derives its bit address from a different part of the hash.
_PROBE_SHIFTS = (0, 32)


def may_be_among(value: Column, hashes: DataFrame) -> Column:
    """Test whether a 64-bit hash is in the single column of ``hashes``, with rare false positives and no false negatives."""
    hashes = hashes.toDF("hash")
    address_bits = min(
        max((hashes.count() * _BITS_PER_HASH).bit_length(), _PAGE_BITS),
        _MAX_ADDRESS_BITS,
    )
    page_count = 2 ** (address_bits - _PAGE_BITS)

    def get_address(hash_value: Column, shift: int) -> tuple[Column, Column]:
        page = shiftright(hash_value, shift + _PAGE_BITS).bitwiseAND(page_count - 1)
        return page.alias("page"), shiftright(hash_value, shift).bitwiseAND(
            2**_PAGE_BITS - 1
        ).alias("bit")

    addresses = hashes.select(
        inline(
            array(
                *(struct(*get_address(col("hash"), shift)) for shift in _PROBE_SHIFTS)
            )
        )
    )
    all_pages = hashes.sparkSession.range(page_count, numPartitions=1).select(
        "id", lit(None)
    )
    pages = (
        addresses.union(all_pages)
        .groupBy("page")
        .agg(bitmap_construct_agg("bit").alias("bits"))
    )
    sorted_bitmaps = sort_array(collect_list(struct("page", "bits")))["bits"]
    bitmaps = materialize(pages.agg(sorted_bitmaps.alias("pages")), "sieve")

    def is_bit_set(page: Column, bit: Column) -> Column:
        byte = substring(
            get(bitmaps.scalar(), page.cast("int")),
            shiftright(bit, 3).cast("int") + 1,
            1,
        )
        return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1

    return all_of(is_bit_set(*get_address(value, shift)) for shift in _PROBE_SHIFTS)
