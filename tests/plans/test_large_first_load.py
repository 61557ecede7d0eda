"""Tests that an initial load and its inserted-row count avoid unnecessary shuffling. The rows are synthetic."""

import pytest
from pyspark.sql.functions import xxhash64

from starwright.operators import joins
from tests.shuffles import NO_BROADCAST_CONF
from tests.support import settings


@pytest.mark.parametrize("hashes_clash", [False, True])
def test_compact_join_keys_are_unique(spark, frame, monkeypatch, hashes_clash):
    df = frame("a int, b int", [(1, None), (None, 1), (1, 1), (None, None)])
    if hashes_clash:
        monkeypatch.setattr(joins, "_digest", lambda keys: xxhash64(keys[0]))
    with settings(spark, NO_BROADCAST_CONF):
        keys = df.select(joins.compact_join_key(df).alias("key"))
    assert (
        keys.distinct().count() == 4
        and (keys.dtypes == [("key", "bigint")]) != hashes_clash
    )
