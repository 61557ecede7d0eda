"""Brute-force, single-machine reference implementations of statistics that SQL cannot express."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd


def standardize(features: pd.DataFrame) -> np.ndarray:
    """Impute missing values with the median, then scale each column to mean 0 and population standard deviation 1."""
    imputed = features.fillna(features.median())
    return ((imputed - imputed.mean()) / imputed.std(ddof=0).replace(0, 1)).to_numpy()


def pseudo_r2(
    df: pd.DataFrame, label_col: str, numeric_cols: Sequence[str], category_col: str
) -> float:
    """Compute McFadden's pseudo R-squared for a dense logistic regression fitted with damped Newton steps."""
    design = np.column_stack(
        [
            standardize(df[list(numeric_cols)]),
            pd.get_dummies(df[category_col], dtype=float),
        ]
    )
    labels = df[label_col].to_numpy(float)
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(len(weights))
        weights += 0.5 * np.linalg.solve(hessian, design.T @ (labels - probabilities))
    log_loss = np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).mean()
    base_rate = labels.mean()
    return 1 + log_loss / (
        base_rate * np.log(base_rate) + (1 - base_rate) * np.log(1 - base_rate)
    )


def local_outlier_factors(features: pd.DataFrame, k: int) -> np.ndarray:
    """Compute each row's local outlier factor using an exhaustive search for its ``k`` nearest neighbours."""
    points = standardize(features)
    k = min(k, len(features) - 1)
    neighbours = np.empty((len(points), k), int)
    distances = np.empty((len(points), k))
    for i, point in enumerate(points):
        all_distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        all_distances[i] = np.inf
        neighbours[i] = np.argpartition(all_distances, k - 1)[:k]
        distances[i] = all_distances[neighbours[i]]
    density = 1 / (
        np.maximum(distances, distances.max(axis=1)[neighbours]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density
