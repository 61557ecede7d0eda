"""Tests that rows already unique at the fact table grain are not shuffled when building facts."""

from starwright.plans import sales_star
from tests.plans.regular_sales import ORDER_COUNT, build_regular_tables
from tests.shuffles import run_and_count_shuffled_rows
from tests.support import assert_same_rows


def run_and_count_shuffled_candidates(spark, monkeypatch, step):
    candidates = sales_star.candidate_rows(
        build_regular_tables(spark)
    ).localCheckpoint()
    monkeypatch.setattr(sales_star, "candidate_rows", lambda tables: candidates)
    return run_and_count_shuffled_rows(spark, "seller_city", lambda: step({}))


def test_fact_shares_shuffles_only_duplicate_keys(spark, monkeypatch):
    shares, shuffled_count = run_and_count_shuffled_candidates(
        spark, monkeypatch, sales_star.fact_shares
    )
    expected = [
        (str(order), 1, None if order == 1 else 1) for order in range(ORDER_COUNT)
    ]
    assert_same_rows(
        shares.groupBy("order_id").sum("fact_keys", "fact_count"), expected
    )
    assert 0 < shuffled_count < ORDER_COUNT / 10


def test_fact_groups_shuffles_only_duplicate_keys(spark, monkeypatch):
    groups, shuffled_count = run_and_count_shuffled_candidates(
        spark, monkeypatch, sales_star.fact_groups
    )
    expected = [
        (2000.0, 2, 3999.0),
        *((2000.0 - order, 1, 2000.0 - order) for order in range(2, ORDER_COUNT)),
    ]
    assert_same_rows(groups.select("price", "row_count", "price_total"), expected)
    assert 0 < shuffled_count < ORDER_COUNT / 10
