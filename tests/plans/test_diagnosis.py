"""Tests for diagnosis jobs with no SQL equivalent, checked against brute-force results or invariants."""

import numpy as np
import pandas as pd
import pytest

from starwright.plans import (
    amount_outliers,
    amount_outliers_sql,
    diagnosis,
    missing_values,
    missing_values_sql,
)
from starwright.plans import marketplace as m
from starwright.plans import profiles, profiles_sql, value_repairs
from tests.brute_force import local_outlier_factors, pseudo_r2
from tests.support import connect_duckdb, read_report, collect_sorted_rows

AMOUNTS = list(m.AMOUNT_COLUMNS)


@pytest.fixture(scope="module")
def items(spark, sample):
    return m.with_parsed_times(m.read_table(spark, sample, m.ITEM)).toPandas()


def select_extreme_and_interquartile_rows(scored, baseline):
    """Return the rows with an amount above the baseline's 99.9th percentile, and those with both within its IQR."""
    amounts = scored[AMOUNTS]
    quantiles = baseline[AMOUNTS].quantile([0.25, 0.75, 0.999])
    within_iqr = (amounts >= quantiles.loc[0.25]) & (amounts <= quantiles.loc[0.75])
    return (
        scored[(amounts > quantiles.loc[0.999]).any(axis=1)],
        scored[within_iqr.all(axis=1)],
    )


def test_isolation_forest_flags_most_extreme_two_percent(spark, sample, tmp_path):
    scored = amount_outliers.outlier_isolation_forest(
        spark, sample, str(tmp_path)
    ).toPandas()
    extreme, interquartile = select_extreme_and_interquartile_rows(scored, scored)
    assert scored.is_outlier.mean() == pytest.approx(0.02, abs=0.001)
    assert extreme.is_outlier.mean() >= 0.9 and not interquartile.is_outlier.any()
    assert scored.groupby(AMOUNTS, dropna=False).score.nunique().max() == 1
    [statistics] = read_report(tmp_path / "statistics")
    assert int(statistics["flagged_rows"]) == scored.is_outlier.sum()
    assert float(statistics["least_score"]) == scored.score.min()


def test_saved_isolation_forest_flags_outliers_in_later_items(
    spark, sample, items, tmp_path
):
    scored = amount_outliers.outlier_forest_reuse(
        spark, sample, str(tmp_path)
    ).toPandas()
    training_items = items[items.shipping_limit_date < "2018"]
    extreme, interquartile = select_extreme_and_interquartile_rows(
        scored, training_items
    )
    assert len(scored) == len(items) - len(training_items)
    assert extreme.is_outlier.mean() >= 0.5 and not interquartile.is_outlier.any()
    assert (tmp_path / "forest.json").exists()


def test_local_outlier_factors_match_brute_force_except_for_ties(spark, sample):
    scored = amount_outliers.outlier_local_factor(spark, sample).toPandas()
    assert (
        np.isclose(
            scored.factor, local_outlier_factors(scored[AMOUNTS], 20), rtol=0.01
        ).mean()
        > 0.99
    )
    assert (scored.is_outlier == (scored.factor > scored.factor.quantile(0.95))).all()


def test_winsorization_clips_only_consensus_outliers(spark, sample, tmp_path):
    result = value_repairs.winsorize_amounts(spark, sample, str(tmp_path)).toPandas()
    consensus = amount_outliers.outlier_consensus(spark, sample).toPandas()
    assert (
        consensus.votes == consensus[list(amount_outliers.VOTING_METHODS)].sum(axis=1)
    ).all()
    assert sorted(result[result.is_outlier].order_id) == sorted(
        consensus[consensus.votes >= 2].order_id
    )
    change_count = 0
    for column, prefix in (("price", "price"), ("freight_value", "freight")):
        low, high = result[column].quantile([0.01, 0.99])
        assert np.allclose(result[[f"{prefix}_low", f"{prefix}_high"]], [low, high])
        expected = result[column].mask(
            result.is_outlier, result[column].clip(low, high)
        )
        assert np.allclose(result[f"{prefix}_after"], expected, equal_nan=True)
        change_count += (expected - result[column]).abs().gt(0).sum()
    assert spark.read.parquet(f"{tmp_path}/audit_log").count() == change_count


def test_consensus_uses_all_five_methods(spark, sample, items):
    flagged = dict(
        collect_sorted_rows(
            amount_outliers.outlier_all_methods(spark, sample).select(
                "method", "flagged"
            )
        )
    )
    univariate = dict(
        connect_duckdb(sample)
        .sql(amount_outliers_sql.OUTLIER_COUNTS_BY_METHOD)
        .select("method", "flagged")
        .fetchall()
    )
    assert (
        univariate.pop("consensus")
        < flagged.pop("consensus")
        <= sum(flagged.values()) / 2
    )
    five_percent = pytest.approx(0.05 * len(items), rel=0.02)
    assert flagged == {
        **univariate,
        "isolation_forest": five_percent,
        "local_factor": five_percent,
    }


def test_top_outliers_are_highest_priced_items(spark, sample, items):
    top = (
        amount_outliers.outlier_top_prices(spark, sample)
        .toPandas()
        .sort_values("place")
    )
    expected = items.sort_values(
        ["price", *m.ITEM_KEY], ascending=[False, True, True]
    ).head(10)
    assert top.place.tolist() == list(range(1, 11))
    assert (
        top[["order_id", "price"]].values.tolist()
        == expected[["order_id", "price"]].values.tolist()
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_category_logistic_regression_converges_to_optimum(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    observations = (
        connect_duckdb(source_dir).sql(missing_values_sql.CATEGORY_OBSERVATIONS).df()
    )
    expected_r2 = pseudo_r2(
        observations, "category_missing", ["log_price", "log_freight"], "state_index"
    )
    fit = missing_values.missing_logit_category(spark, source_dir).first()
    assert fit.pseudo_r2 == pytest.approx(expected_r2, abs=1e-4)
    assert (fit.row_count, fit.missing_count) == (
        len(observations),
        observations.category_missing.sum(),
    )
    assert fit.predictor_count == observations.indicator_count[0] + 2


def test_saved_features_one_hot_encode_state(spark, odd, tmp_path):
    missing_values.missingness_features(spark, odd, str(tmp_path))
    for row in spark.read.parquet(f"{tmp_path}/features").collect():
        assert row.state_indicators == [
            int(index == row.state_index) for index in range(1, row.indicator_count + 1)
        ]


def test_missing_summary_skips_tables_without_missing_values(
    spark, odd, empty, tmp_path
):
    missing_values.missing_summary(spark, odd, str(tmp_path))
    percents = [
        float(row["missing_pct"])
        for row in read_report(tmp_path / "missing_summary/table_name=Order")
    ]
    assert len(percents) > 1 and percents == sorted(percents, reverse=True)
    missing_values.missing_summary(spark, empty, str(tmp_path))
    assert not list(tmp_path.glob("missing_summary/table_name=*"))


def test_diagnosis_matches_individual_statistical_tests(spark, sample, tmp_path):
    findings = {
        row[:2]: row[2:]
        for row in diagnosis.diagnose_raw_tables(spark, sample, str(tmp_path)).collect()
    }
    conn = connect_duckdb(sample)
    assert len(findings) == 12
    for test, sql, statistic in (
        ("skewness", profiles_sql.AMOUNT_SKEW, "skewness"),
        ("chi_square", missing_values_sql.CHI_SQUARE_TESTS, "chi2"),
        ("logit", missing_values_sql.STATUS_LOGITS, "pseudo_r2"),
    ):
        for column, value, verdict in (
            conn.sql(sql).select("column_name", statistic, "verdict").fetchall()
        ):
            assert findings[test, column] == (pytest.approx(value), verdict)
    votes = conn.sql(amount_outliers_sql.UNIVARIATE_VOTES).df()
    assert findings["outliers", "iqr"] == (votes.by_iqr.sum(), None)
    assert findings["outliers", "modified_z"] == (votes.by_modified_z.sum(), None)
    significant_count = conn.sql(missing_values_sql.WELCH_TESTS).df().significant.sum()
    assert findings["welch", m.CATEGORY_NAME] == (significant_count, "possible_mnar")
    expected_counts = {
        "outlier_scorecard": 4,
        "outlier_fences": 2,
        "dearest_outliers": 10,
        "findings": 12,
    }
    assert {
        name: len(read_report(tmp_path / name)) for name in expected_counts
    } == expected_counts


def test_approx_percentiles_are_within_rank_error_bound(spark, sample, items):
    estimates = profiles.approx_amount_quantiles(spark, sample).toPandas()
    months = items.shipping_limit_date.dt.strftime("%Y-%m")
    periods = pd.concat([items.assign(period="all"), items.assign(period=months)])
    groups = (
        periods.melt("period", AMOUNTS, "column_name")
        .dropna()
        .groupby(["period", "column_name"])
        .value
    )
    assert len(estimates) == 5 * groups.ngroups
    for row in estimates.itertuples():
        values = groups.get_group((row.period, row.column_name))
        quantile = row.percentile / 100
        assert row.value_count == len(values)
        assert (values < row.estimate).sum() <= (quantile + 0.001) * len(values) + 1
        assert (values > row.estimate).sum() <= (1 - quantile + 0.001) * len(values) + 1


def test_approx_distinct_counts_are_within_five_percent(spark, sample):
    tables = {
        name: df.toPandas()
        for name, df in m.read_tables(spark, sample, [m.ORDER, m.ITEM]).items()
    }
    estimates = profiles.approx_distinct_counts(spark, sample).collect()
    assert len(estimates) == 10
    for table, column, value_count, estimate in estimates:
        assert value_count == tables[table][column].count()
        assert estimate == pytest.approx(tables[table][column].nunique(), rel=0.05)
