"""Test the approximate membership pre-filter that lets most rows skip a join."""

from pyspark.sql.functions import xxhash64

from starwright.llm.sieve import may_be_among
from tests.support import collect_column


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    is_candidate = may_be_among(
        xxhash64("id"), spark.range(10_000).select(xxhash64("id"))
    )
    candidate_ids = collect_column(spark.range(110_000).filter(is_candidate), "id")
    assert candidate_ids[:10_000] == list(range(10_000)) and len(candidate_ids) < 11_500
