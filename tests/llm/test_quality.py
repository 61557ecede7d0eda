"""Test robust covariance against NumPy and quality filtering against labels. Low-quality texts are synthetic."""

from itertools import combinations

import numpy as np
import pytest

from starwright.llm.corpus import read_table
from starwright.llm.quality import evaluate_quality, drop_low_quality_documents
from starwright.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.llm.corpora import make_document_rows, generate_prose
from tests.support import assert_same_rows, collect_column


def test_chi_square_quantiles():
    quantiles = [
        chi_square_quantile(*args) for args in ((0.5, 2), (0.975, 1), (0.999, 6))
    ]
    assert quantiles == pytest.approx([2 * np.log(2), 5.0239, 22.4577], abs=1e-4)


def test_estimate_is_robust_to_40_percent_clustered_outliers(frame):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.3], [0, 0.3, 2]])
    inliers = rng.multivariate_normal([5, -3, 0], covariance, 1200)
    groups = {
        "spoilt": np.vstack([inliers, rng.normal([10, -9, 0], 0.5, (800, 3))]),
        None: inliers + 100,
    }
    rows = [
        (name, index, point.tolist())
        for name, points in groups.items()
        for index, point in enumerate(points)
    ]
    points_df = frame(
        "name string, number long, vector array<double>",
        [*rows, ("single", 0, [1.0, 2.0, 3.0])],
    )
    estimator = RobustCovariance(["name"], [1e-3] * 3)
    distances_df = estimator.with_distance(points_df, estimator.fit(points_df)).orderBy(
        "name", "number"
    )
    clean, single, contaminated, outliers = np.split(
        np.sqrt(collect_column(distances_df, "squared_distance")), [1200, 1201, 2401]
    )

    centred = inliers - inliers.mean(axis=0)
    expected = np.sqrt(
        np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(inliers.T)), centred)
    )
    assert clean == pytest.approx(expected, abs=0.25) and contaminated == pytest.approx(
        expected, abs=0.25
    )
    assert single == pytest.approx(0, abs=1e-6) and outliers.min() > 10


def test_small_groups_converge_to_min_determinant_subset_regardless_of_other_groups(
    frame,
):
    rng = np.random.default_rng(1)
    estimator = RobustCovariance(["name"], [1e-4] * 2)
    groups = [
        np.vstack([rng.normal(size=(8, 2)), rng.normal(scale=300, size=(6, 2))])
        for _ in range(10)
    ]
    rows = [
        (name, point.tolist()) for name, points in enumerate(groups) for point in points
    ]
    slow_converging_rows = [
        (99, point.tolist()) for point in rng.exponential(size=(3000, 2)) ** 3
    ]
    subsets_by_group = (map(np.array, combinations(points, 8)) for points in groups)
    means = [
        min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T))).mean(axis=0)
        for subsets in subsets_by_group
    ]
    for extra_rows in ([], slow_converging_rows):
        fitted_df = estimator.fit_core(
            frame("name int, vector array<double>", rows + extra_rows)
        ).filter("name < 99")
        assert_same_rows(
            fitted_df.select("name", "mean_0", "mean_1"),
            [(name, *mean) for name, mean in enumerate(means)],
        )


def test_quality_rule_is_consistent_across_cohort_sizes_and_accounts_for_correlation(
    documents,
):
    def make_text(seed, num_uppercase, num_numeric):
        """Generate 300 words with the given counts of uppercase and numeric words."""
        words = generate_prose(seed, 300).lower().split()
        numbers = [
            str(int.from_bytes(word.encode()))[-len(word) :]
            for word in words[:num_numeric]
        ]
        return " ".join(
            [
                *map(str.upper, words[:num_uppercase]),
                *words[num_uppercase : 300 - num_numeric],
                *numbers,
            ]
        )

    rows = [(0, generate_prose(seed, 90), "en", "web") for seed in range(600)]
    rows += [
        (size, generate_prose(seed, 90).upper(), "en", f"loud {size}")
        for size in (49, 50)
        for seed in range(size)
    ]
    rows += [
        (1, generate_prose(1, 90).replace(" ", " #$%&| "), "xx", "alone"),
        (2, generate_prose(2, 90), "yy", "alone"),
    ]
    rows += [
        (3, make_text(seed, seed % 150, seed % 150), "zz", "catalogues")
        for seed in range(300)
    ]
    rows += [(4, make_text(0, 135, 0), "zz", "catalogues")]
    results_by_doc = evaluate_quality(documents(rows)).toPandas().groupby("doc_id")
    assert results_by_doc.kept.mean().to_dict() == {
        0: 1,
        49: 1,
        50: 1,
        1: 0,
        2: 1,
        3: 1,
        4: 0,
    }
    assert results_by_doc.distance.mean()[49] == pytest.approx(
        results_by_doc.distance.mean()[50], rel=0.05
    )


def test_quality_results_match_held_out_labels(spark, sample):
    quality_df = evaluate_quality(read_table(spark, sample, "documents")).filter(
        "NOT base_failed"
    )
    labelled_pdf = quality_df.join(
        read_table(spark, sample, "labels"), "doc_id"
    ).toPandas()
    keep_rate = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.1


def test_quality_baseline_is_per_source_with_language_fallback_for_small_sources(
    documents,
):
    normal_rows = [(seed, generate_prose(seed, 90), "en", None) for seed in range(30)]
    uppercase_rows = [
        (seed, generate_prose(seed, 90).upper(), "en", "telegrams")
        for seed in range(30, 60)
    ]
    small_source_rows = [
        (seed, generate_prose(seed, 90), None, f"blog {seed}") for seed in range(60, 90)
    ]
    edge_case_rows = [(None, generate_prose(90, 60_000), "en", None), normal_rows[0]]
    rejected_rows = [
        (0, generate_prose(100, 90).upper(), "en", None),
        (101, generate_prose(101, 90), "en", "telegrams"),
        (None, generate_prose(102, 90).replace(" ", " ### "), None, "blog"),
        (103, generate_prose(103, 49), "en", None),
        (104, generate_prose(104, 30) * 3, "en", None),
        (105, None, None, None),
    ]
    valid_rows = normal_rows + uppercase_rows + small_source_rows + edge_case_rows
    filtered_df = drop_low_quality_documents(documents(valid_rows + rejected_rows))
    assert_same_rows(filtered_df, make_document_rows(valid_rows))
