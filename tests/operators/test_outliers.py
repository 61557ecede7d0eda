"""Tests for outlier rules, isolation forest and local outlier factor (LOF)."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, exp, when

from starwright.operators import outliers
from starwright.operators.cells import SpatialPartitioning
from starwright.operators.isolation_forest import (
    IsolationForest,
    draw_samples,
    fit_isolation_forest,
)
from starwright.operators.local_outliers import flag_local_outliers
from starwright.operators.neighbours import NeighbourSearch
from starwright.operators.pivot_cells import PivotCells
from starwright.operators.profiling import Distributions
from starwright.plans.amount_outliers import outlier_product_measures
from tests.brute_force import local_outlier_factors, standardize
from tests.support import assert_same_rows, collect_sorted_rows, collect_column


@pytest.fixture(scope="module")
def amounts(frame):
    rows = zip(
        (1.0, 2.0, 3.0, 4.0, 100.0, None, math.nan),
        (5, 5, 5, 5, 5, 5, 9),
        [0.1] * 7,
        [None] * 7,
    )
    df = frame("x double, tied int, flat double, void double", list(rows))
    return df, Distributions(df, df.columns)


def test_iqr_rule_flags_values_strictly_outside_fences(amounts):
    df, distributions = amounts
    outliers_df = outliers.find_outlier_cells(df, outliers.fit_fences(distributions))
    assert_same_rows(outliers_df, [("x", 100.0, -1.0, 7.0), ("tied", 9.0, 5.0, 5.0)])
    assert_same_rows(
        outliers.find_outlier_cells(
            df, [outliers.IqrRule("x", 2.0, 4.0 - 1e-12, 48.0)]
        ),
        [],
    )


def test_z_scores_impute_missing_values_with_mean(amounts):
    df, distributions = amounts
    outliers_df = outliers.find_outlier_cells(
        df, outliers.fit_z_scores(distributions, threshold=2.0)
    )
    assert_same_rows(
        outliers_df,
        [
            ("x", 100.0, 78 / np.std([1, 2, 3, 4, 100, 22, 22]).item()),
            ("tied", 9.0, math.sqrt(6)),
        ],
    )


def test_zero_median_absolute_deviation_flags_no_outliers(amounts):
    df, distributions = amounts
    rules = outliers.fit_modified_z_scores(distributions)
    assert_same_rows(outliers.find_outlier_cells(df, rules), [("x", 100.0, 65.4265)])
    assert_same_rows(
        outliers.summarize_rules(df, rules[:2]),
        [("x", 3.0, 1.0, 65.4265, 1, 1, 14.29), ("tied", 5.0, 0.0, None, 0, 1, 14.29)],
    )


def test_outlier_consensus_requires_minimum_votes(spark):
    methods = {
        name: col("id") >= threshold
        for name, threshold in {"a": 1, "b": 2, "c": 3}.items()
    }
    votes_df = outliers.add_outlier_votes(spark.range(4), methods)
    assert collect_sorted_rows(votes_df.select("votes", "is_outlier")) == [
        (0, False),
        (1, False),
        (2, True),
        (3, True),
    ]
    assert_same_rows(
        outliers.summarize_votes(votes_df, {"a": outliers.UNIVARIATE}),
        [("a", 3, 75.0, "Univariate"), ("consensus", 2, 50.0, "Combined")],
    )


def generate_skewed_points(size, columns="xy", seed=0):
    """Generate log-normal points where a third are identical and a few have a missing value."""
    points_pdf = pd.DataFrame(
        np.random.default_rng(seed).lognormal(size=(size, len(columns))),
        columns=list(columns),
    )
    points_pdf.iloc[::3] = 1.0
    points_pdf.iloc[1::97, 0] = np.nan
    return points_pdf


@pytest.fixture(scope="module")
def planted(spark):
    points_pdf = pd.concat(
        [
            generate_skewed_points(6000),
            pd.DataFrame({"x": [80.0, 1.0, 60.0], "y": [1.0, 90.0, 70.0]}),
        ]
    )
    df = spark.createDataFrame(points_pdf)
    return df, fit_isolation_forest(Distributions(df, ["x", "y"]), contamination=0.02)


def test_forest_matches_contamination_rate_and_flags_injected_outliers(planted):
    df, forest = planted
    scored_pdf = forest.score(df).toPandas()
    assert scored_pdf.is_outlier.mean() == pytest.approx(0.02, abs=0.001)
    assert scored_pdf[(scored_pdf.x > 50) | (scored_pdf.y > 50)].is_outlier.all()
    assert (
        scored_pdf[scored_pdf.y == 1.0][lambda pdf: pdf.x == 1.0].score.nunique() == 1
    )
    assert scored_pdf.score.between(-1, 1).all()


def test_forest_is_unchanged_by_repartitioning_or_save_and_load(
    spark, planted, tmp_path
):
    df, forest = planted
    refitted_forest = fit_isolation_forest(
        Distributions(df.repartition(5), ["x", "y"]), contamination=0.02
    )
    assert_same_rows(refitted_forest.score(df.dropna()), forest.score(df.dropna()))
    forest.save(spark, str(tmp_path / "forest.json"))
    assert IsolationForest.load(spark, str(tmp_path / "forest.json")) == forest


@pytest.mark.parametrize("columns", ["x", "xy", "uvwxyz"])
def test_anomaly_scores_match_recursive_tree_traversal(spark, columns):
    points_pdf = generate_skewed_points(400, columns)
    df = spark.createDataFrame(points_pdf)
    forest = fit_isolation_forest(Distributions(df, list(columns)), tree_count=10)

    def compute_path_length(tree, point, node=0):
        if node >= len(tree.cuts):
            return tree.path_lengths[node - len(tree.cuts)]
        return compute_path_length(
            tree, point, 2 * node + 1 + (point[tree.features[node]] > tree.cuts[node])
        )

    average_path_length = 2 * (math.log(255) + np.euler_gamma) - 2 * 255 / 256
    path_lengths = np.array(
        [
            [compute_path_length(tree, point) for tree in forest.trees]
            for point in standardize(points_pdf)
        ]
    )
    assert len(forest.trees) == 10
    assert collect_column(df, forest.anomaly()) == pytest.approx(
        2 ** (-path_lengths.mean(1) / average_path_length)
    )


@pytest.mark.parametrize("rows", [[], [(1.0, None)], [(1.0, 2.0)] * 5])
def test_tables_without_variation_have_no_outliers(frame, rows):
    df = frame("x double, y double", rows)
    distributions = Distributions(df, ["x", "y"])
    forest_scores_df = fit_isolation_forest(distributions, tree_count=3).score(df)
    for flagged_df in (forest_scores_df, flag_local_outliers(df, distributions)):
        assert collect_sorted_rows(flagged_df.select("is_outlier")) == [(False,)] * len(
            rows
        )


@pytest.mark.parametrize(
    ("size", "columns", "points_per_cell"),
    [(1500, "xy", 10_000), (1500, "xy", 60), (400, "xyz", 8), (12, "x", 2)],
)
def test_lof_matches_brute_force(spark, size, columns, points_per_cell):
    points_pdf = generate_skewed_points(size, columns)
    df = spark.createDataFrame(points_pdf.reset_index())
    flagged = flag_local_outliers(
        df, Distributions(df, list(columns)), points_per_cell=points_per_cell
    )
    flagged = flagged.toPandas().sort_values("index")
    assert flagged.factor.tolist() == pytest.approx(
        local_outlier_factors(points_pdf, 20), rel=1e-6
    )
    assert (
        flagged.is_outlier == (flagged.factor > flagged.factor.quantile(0.95))
    ).all()


def test_lof_on_seven_product_measures_matches_brute_force(spark, sample):
    flagged_pdf = outlier_product_measures(spark, sample).toPandas()
    measures_pdf = flagged_pdf.filter(regex="^product_(?!id)").astype(float)
    assert measures_pdf.shape[1] == 7 and flagged_pdf.visited_cells.min() >= 1
    assert flagged_pdf.factor.tolist() == pytest.approx(
        local_outlier_factors(measures_pdf, 20), rel=1e-6
    )


def test_pivot_search_is_exact_and_visits_fewer_cells_than_box_search_in_high_dimensions(
    spark,
):
    rng = np.random.default_rng(0)
    feature_columns = [f"x{axis}" for axis in range(12)]
    vectors = rng.normal(size=(40, 12)).repeat(60, axis=0) + rng.normal(
        scale=0.2, size=(2400, 12)
    )
    points_df = spark.createDataFrame(
        pd.DataFrame(vectors, columns=feature_columns).assign(
            point=range(2400), weight=1
        )
    )
    pivot_search, box_search = (
        NeighbourSearch(points_df, feature_columns, 10, 60, partitioning)
        for partitioning in (PivotCells, SpatialPartitioning)
    )
    visit_counts = [
        sum(collect_column(search.count_visits(), "visited_cells"))
        for search in (pivot_search, box_search)
    ]
    assert visit_counts[0] < visit_counts[1] / 2
    nearest_neighbours = (
        np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:11] for vector in vectors
    )
    expected = [
        (point, neighbour)
        for point, neighbours in enumerate(nearest_neighbours)
        for neighbour in neighbours.tolist()
    ]
    assert_same_rows(pivot_search.edges().select("point", "neighbour"), expected)


@pytest.mark.parametrize("size", [300, 40_000])
def test_spatial_partitioning_respects_cell_capacity(spark, size):
    skewed_x = when(col("id") % 3 > 0, 1e6).otherwise(exp(col("id") % 13))
    points_df = spark.range(size).select(
        skewed_x.alias("x"), (1 / (col("id") + 1)).alias("y")
    )
    cell_sizes = collect_column(
        SpatialPartitioning.of(points_df, ["x", "y"], capacity=25, others=5)
        .placed.groupBy("cell")
        .count(),
        "count",
    )
    assert sum(cell_sizes) == size and max(cell_sizes) <= 25 and np.mean(cell_sizes) > 8


def test_trees_sample_from_entire_table_in_proportion_to_weights(spark):
    points_df = spark.range(400_000).select(
        "id", when(col("id") == 0, 200_001).otherwise(1).alias("weight")
    )
    draws_pdf = draw_samples(points_df, ["id"], 600_000, 100, 256, seed=42).toPandas()
    samples_pdf = draws_pdf.sort_values("draw").groupby("tree").head(256)
    unit_weight_ids = samples_pdf.id[samples_pdf.id > 0]
    assert samples_pdf.groupby("tree").size().tolist() == [256] * 100
    assert len(unit_weight_ids) / len(samples_pdf) == pytest.approx(2 / 3, abs=0.02)
    assert unit_weight_ids.nunique() > 0.95 * len(
        unit_weight_ids
    ) and unit_weight_ids.mean() == pytest.approx(200_000, rel=0.02)
