"""Isolation forest (Liu, Ting and Zhou, 2008): rows that can be isolated with few random splits are anomalous.

Spark counts the distinct points, samples rows for each tree, builds the trees in parallel and scores all rows
in Arrow batches. Only the trees, whose size is bounded by the hyperparameters, are collected and sent to each task.
"""

from __future__ import annotations

import json
import math
import sys
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, floor, lit, pandas_udf, sequence

from starwright.functions.logic import is_true
from starwright.functions.numbers import hash_to_fraction, number
from starwright.operators.features import (
    FeatureScaler,
    build_weighted_points,
    fit_scalers,
)
from starwright.operators.profiling import Distributions
from starwright.operators.quantiles import Histogram
from starwright.sources import files
from starwright.sources.workspace import materialize

# Pickle this module's helpers by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree gets a precomputed lookup table only if its grid can be indexed with an int16.
_MAX_GRID_CELLS = np.iinfo(np.int16).max


class IsolationTree(NamedTuple):
    """A complete binary tree stored in level order. Below an early leaf, infinite thresholds route every point left."""

    features: list[int]
    cuts: list[float]
    path_lengths: list[float]


def _expected_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the average depth at which a random tree isolates one of ``size`` points."""
    other_count = np.maximum(size - 1, 1)
    return np.where(
        size > 2,
        2 * (np.log(other_count) + np.euler_gamma - other_count / (other_count + 1)),
        size - 1,
    )


def _build_tree(points: np.ndarray, rng: np.random.Generator) -> IsolationTree:
    """Build a tree one level at a time, splitting each node on a random non-constant feature at a random threshold."""
    height = math.ceil(math.log2(max(len(points), 2)))
    features, thresholds = [], []
    nodes = np.zeros(len(points), dtype=np.intp)
    depths = np.zeros(len(points))
    for level in range(height):
        low, high = (
            np.full((2**level, points.shape[1]), initial)
            for initial in (points.max(), points.min())
        )
        np.minimum.at(low, nodes, points)
        np.maximum.at(high, nodes, points)
        feature = np.argmax(rng.random(low.shape) + (high > low), axis=1)
        low, high = (bound[np.arange(2**level), feature] for bound in (low, high))
        threshold = np.where(
            high > low, low + rng.random(2**level) * (high - low), np.inf
        )
        depths += np.isfinite(threshold[nodes])
        nodes = 2 * nodes + (
            points[np.arange(len(points)), feature[nodes]] > threshold[nodes]
        )
        features += feature.tolist()
        thresholds += threshold.tolist()
    path_lengths = np.zeros(2**height)
    path_lengths[nodes] = depths + _expected_path_length(np.bincount(nodes)[nodes])
    return IsolationTree(features, thresholds, path_lengths.tolist())


def _compute_path_lengths(tree: IsolationTree, points: np.ndarray) -> np.ndarray:
    """Return each point's path length, using a vectorised level-by-level traversal of the tree."""
    features = np.array(tree.features)
    thresholds = np.array(tree.cuts)
    flat_values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    nodes = np.zeros(len(points), dtype=np.intp)
    for _ in range(len(thresholds).bit_length()):
        nodes = (
            2 * nodes
            + 1
            + (flat_values[row_offsets + features[nodes]] > thresholds[nodes])
        )
    return np.array(tree.path_lengths)[nodes - len(thresholds)]


class _PathLengthScorer:
    """Computes each point's total path length across all trees.

    With few features, a tree's thresholds divide the feature space into a small grid. The path length of each cell
    is precomputed, so scoring a point takes one table lookup per tree instead of one step per level.
    """

    def __init__(self, trees: list[IsolationTree], feature_count: int):
        self.walked, self.tabulated = [], []
        self.cuts = [
            _get_split_thresholds(trees, feature) for feature in range(feature_count)
        ]
        for tree in trees:
            tree_thresholds = [
                _get_split_thresholds([tree], feature)
                for feature in range(feature_count)
            ]
            if math.prod(map(len, tree_thresholds)) > _MAX_GRID_CELLS:
                self.walked.append(tree)
                continue
            grid_points = np.stack(
                np.meshgrid(*tree_thresholds, indexing="ij"), axis=-1
            ).reshape(-1, feature_count)
            offsets = [
                np.searchsorted(tree_thresholds[feature], thresholds).astype(np.int16)
                * math.prod(map(len, tree_thresholds[feature + 1 :]))
                for feature, thresholds in enumerate(self.cuts)
            ]
            self.tabulated.append((offsets, _compute_path_lengths(tree, grid_points)))

    def total(self, points: np.ndarray) -> np.ndarray:
        """Return each point's path length summed over all trees.

        Each point is ranked against all thresholds once; ``offsets`` map those ranks to a cell in each tree's grid.
        """
        ranks = [
            np.searchsorted(thresholds, values)
            for thresholds, values in zip(self.cuts, points.T)
        ]
        total = sum(
            (_compute_path_lengths(tree, points) for tree in self.walked),
            np.zeros(len(points)),
        )
        for offsets, path_lengths in self.tabulated:
            total += path_lengths[
                sum(offset[rank] for offset, rank in zip(offsets, ranks))
            ]
        return total


def _get_split_thresholds(trees: list[IsolationTree], feature: int) -> np.ndarray:
    """Return the trees' distinct split thresholds for one feature, sorted ascending and ending with infinity."""
    thresholds = [
        np.array(tree.cuts)[np.equal(tree.features, feature)] for tree in trees
    ]
    return np.unique(np.concatenate([*thresholds, [np.inf]]))


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest with its feature scalers and the anomaly score threshold above which a row is an outlier."""

    scales: list[FeatureScaler]
    trees: list[IsolationTree]
    sample_size: int
    threshold: float | None = None

    def anomaly(self) -> Column:
        """Return each row's anomaly score between 0 and 1, or null if the forest was fitted on an empty table."""
        if not self.trees:
            return number(None)
        scorer = _PathLengthScorer(self.trees, len(self.scales))
        expected_total = len(self.trees) * (
            float(_expected_path_length(self.sample_size)) or 1.0
        )

        @pandas_udf("double")
        def anomaly_score(*features: pd.Series) -> pd.Series:
            return pd.Series(
                np.exp2(-scorer.total(np.column_stack(features)) / expected_total)
            )

        return anomaly_score(*(scaler.feature() for scaler in self.scales))

    def flags(self) -> Column:
        """Return a non-null boolean column that is true for outliers."""
        return is_true(self.anomaly() > number(self.threshold))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the threshold minus the anomaly score) and ``is_outlier`` (true if ``score`` is negative)."""
        scored_df = df.withColumn("score", number(self.threshold) - self.anomaly())
        return scored_df.withColumn("is_outlier", is_true(col("score") < 0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IsolationForest:
        """Load a model written by :meth:`save`."""
        text = files.read_text(spark, path)
        if text is None:
            raise FileNotFoundError(f"No isolation forest is saved at {path}")
        payload = json.loads(text)
        scalers = [FeatureScaler(**params) for params in payload["scales"]]
        trees = [IsolationTree(*tree) for tree in payload["trees"]]
        return cls(scalers, trees, payload["sample_size"], payload["threshold"])


def draw_samples(
    points_df: DataFrame,
    columns: list[str],
    row_count: int,
    tree_count: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Oversample candidate rows per ``tree``; a tree's sample is the ``sample_size`` rows with the lowest ``draw``.

    Every source row is equally likely to be sampled for each tree. A weighted point gets as many draws as its rows
    would get across all trees, assigned to the trees round-robin with a random start and stride. Draws are hashes
    of the values, so they are deterministic regardless of partitioning or task retries.
    """

    def uniform_hash(*salt: Column) -> Column:
        return hash_to_fraction(lit(seed), *salt, *columns)

    # This oversampling margin puts an incomplete sample more than ten standard deviations below the mean.
    sample_fraction = min((2 * sample_size + 100) / row_count, 1)
    strides = [
        stride
        for stride in range(1, tree_count + 1)
        if math.gcd(stride, tree_count) == 1
    ]
    stride = expr(f"array({', '.join(map(str, strides))})")[
        (uniform_hash(lit("stride")) * len(strides)).cast("int")
    ]
    start = floor(uniform_hash(lit("start")) * tree_count)
    return (
        points_df.withColumn(
            "draws",
            floor(col("weight") * tree_count * sample_fraction + uniform_hash()),
        )
        .filter(col("draws") > 0)
        .withColumn("number", explode(sequence(lit(1), "draws")))
        .withColumns(
            {
                "tree": (start + col("number") * stride) % tree_count,
                "draw": uniform_hash(col("number")),
            }
        )
    )


def fit_isolation_forest(
    distributions: Distributions,
    contamination: float = 0.05,
    tree_count: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> IsolationForest:
    """Fit a forest on the median-imputed, standardised columns, calibrated to flag a ``contamination`` fraction of rows."""
    scalers = fit_scalers(distributions)
    columns = [scaler.column for scaler in scalers]
    row_count = distributions.moments[columns[0]].row_count
    if not row_count:
        return IsolationForest(scalers, [], 0)

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree"][0].as_py()
        sample = candidates.sort_by("draw").slice(0, sample_size)
        tree = _build_tree(
            np.column_stack(sample.select(columns).columns),
            np.random.default_rng([seed, tree_id]),
        )
        return pa.Table.from_pylist([{"tree": tree_id, **tree._asdict()}])

    points_df = materialize(
        build_weighted_points(distributions.rows, scalers), "points"
    )
    trees_df = (
        draw_samples(points_df, columns, row_count, tree_count, sample_size, seed)
        .select(
            "tree",
            "draw",
            *(scaler.feature().alias(scaler.column) for scaler in scalers),
        )
        .groupBy("tree")
        .applyInArrow(
            fit_tree,
            "tree long, features array<long>, cuts array<double>, path_lengths array<double>",
        )
    )
    forest = IsolationForest(
        scalers,
        [IsolationTree(*row[1:]) for row in sorted(trees_df.collect())],
        min(sample_size, row_count),
    )
    score_histogram = Histogram.of(points_df, forest.anomaly(), weight=col("weight"))
    return replace(
        forest,
        threshold=score_histogram.quantiles(threshold=1 - contamination)
        .first()
        .threshold,
    )
