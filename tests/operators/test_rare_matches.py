"""Sparse joins return the same results as regular joins without shuffling unmatched rows."""

from starwright.operators.joins import lookup, sparse_lookup, split_by_key_match
from tests.shuffles import NO_BROADCAST_CONF
from tests.support import assert_same_rows, settings


def test_null_duplicate_and_mixed_type_keys_match_as_in_a_regular_join(spark, frame):
    df = frame("key long", [1, 1, 2, 3, None])
    with settings(spark, NO_BROADCAST_CONF):
        for key_type in ("long", "int"):
            lookup_df = frame(
                f"key {key_type}, name string",
                [(1, "a"), (1, "b"), (None, "c"), (4, "d")],
            )
            matched_df, unmatched_df = split_by_key_match(df, lookup_df, ["key"])
            assert_same_rows(matched_df, [(1,), (1,)])
            assert_same_rows(unmatched_df, [(2,), (3,), (None,)])
            expected_df = lookup(df, lookup_df, ["key"], nulls_match=True)
            assert_same_rows(
                sparse_lookup(df, (lookup_df, ["key"]), nulls_match=True), expected_df
            )
