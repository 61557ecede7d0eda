"""Exact k-nearest-neighbour search over weighted points, without an all-pairs comparison.

Space is partitioned into cells with a bounded number of points. Each point first uses its own cell to compute
a search radius guaranteed to contain its neighbours. Only cells within that radius are then searched, which in
two dimensions is usually just its own. Cells are axis-aligned boxes in low dimensions and pivot-based otherwise.

Here, ``visitors`` are the query points sent to a cell and ``residents`` are the candidate points it contains.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, zeroifnull

from starwright.operators.cells import SpatialPartitioning
from starwright.operators.pivot_cells import (
    CellSplit,
    PivotCells,
    build_cell_splits,
    pairwise_distances,
    traverse_splits,
)
from starwright.sources.workspace import materialize

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 5_000
MAX_BOX_DIMENSIONS = 3

# Pads each radius so that floating-point error cannot exclude a neighbour on the boundary.
_RADIUS_MARGIN = 1e-9
# Minimum block size in high dimensions, where a point's neighbours are spread over more of its cell.
_WIDE_BLOCK_POINTS = 512
# Batch sizes that bound a task's search memory, regardless of the number of query points.
_VISITORS_AT_ONCE, _PAIRS_AT_ONCE = 2**16, 2**19


def _bisect_points(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Split ``indices`` into two halves along the axis on which those points have the largest range."""
    axis = np.argmax(np.ptp(points[indices], axis=0))
    return np.array_split(indices[np.argsort(points[indices, axis], kind="stable")], 2)


def _split_into_blocks(points: np.ndarray, min_size: int) -> Iterator[np.ndarray]:
    """Yield index arrays of nearby points, each with at least ``min_size`` entries if there are enough points."""
    pending_blocks = [np.arange(len(points))]
    while pending_blocks:
        indices = pending_blocks.pop()
        if len(indices) < 2 * min_size:
            yield indices
        else:
            pending_blocks += _bisect_points(points, indices)


def _compute_search_radii(points: np.ndarray, count: int) -> np.ndarray:
    """Return a radius per point that contains ``count`` other points, or infinity if there are too few."""
    radii = np.full(len(points), np.inf)
    is_high_dim = points.shape[1] > MAX_BOX_DIMENSIONS
    for block in _split_into_blocks(
        points, max(3 * (count + 1), _WIDE_BLOCK_POINTS * is_high_dim)
    ):
        if len(block) > count:
            radii[block] = np.partition(
                pairwise_distances(points[block], points[block]), count
            )[:, count]
    return radii


def _find_nearest(
    visitors: np.ndarray, radii: np.ndarray, residents: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, candidate indices and distances for each query point's ``count`` nearest candidates."""
    for block in _split_into_blocks(visitors, count):
        block_radii = radii[block, np.newaxis]
        lower = (visitors[block] - block_radii).min(axis=0)
        upper = (visitors[block] + block_radii).max(axis=0)
        candidate_idx = np.flatnonzero(
            ((residents >= lower) & (residents <= upper)).all(axis=1)
        )
        distances = pairwise_distances(visitors[block], residents[candidate_idx])
        if len(candidate_idx) > count:
            block_radii = np.minimum(
                block_radii, np.partition(distances, count - 1)[:, [count - 1]]
            )
        rows, columns = np.nonzero(distances <= block_radii)
        yield block[rows], candidate_idx[columns], distances[rows, columns]


def _find_nearest_high_dim(
    visitors: np.ndarray, radii: np.ndarray, residents: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Variant of :func:`_find_nearest` for high dimensions, where bounding boxes prune few candidates.

    A matrix product prefilters the pairs, with a small tolerance, before exact distances are computed.
    """
    centroid = residents.mean(axis=0)
    queries = visitors - centroid
    candidates = residents - centroid
    query_sq_norms, candidate_sq_norms = (
        (coords * coords).sum(axis=1) * (1 - _RADIUS_MARGIN)
        for coords in (queries, candidates)
    )
    thresholds = radii * radii * (1 + _RADIUS_MARGIN) - query_sq_norms
    batch_size = _PAIRS_AT_ONCE // len(residents) + 1
    for start in range(0, len(visitors), batch_size):
        block = np.arange(start, min(start + batch_size, len(visitors)))
        is_near = (
            queries[block] @ (-2 * candidates.T) + candidate_sq_norms
            <= thresholds[block, np.newaxis]
        )
        rows_to_prune = np.flatnonzero(np.count_nonzero(is_near, axis=1) > count)
        if len(rows_to_prune):
            distances = pairwise_distances(visitors[block[rows_to_prune]], residents)
            is_near[rows_to_prune] = (
                distances <= np.partition(distances, count - 1)[:, [count - 1]]
            )
        rows, columns = np.divmod(np.flatnonzero(is_near), len(residents))
        query_idx = block[rows]
        distances = np.sqrt(
            sum(diff**2 for diff in (visitors[query_idx] - residents[columns]).T)
        )
        in_radius = distances <= radii[query_idx]
        yield query_idx[in_radius], columns[in_radius], distances[in_radius]


def _top_k_with_ties(
    query_idx: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` smallest distances for each query point, including ties."""
    order = np.lexsort((distances, query_idx))
    _, starts, sizes = np.unique(
        query_idx[order], return_index=True, return_counts=True
    )
    kth_distances = distances[order[starts + np.minimum(sizes, count) - 1]]
    return order[distances[order] <= kth_distances.repeat(sizes)]


def _search_cell(
    visitors: pd.DataFrame, splits: Mapping[str, CellSplit], axes: list[str], count: int
) -> Iterator[pd.DataFrame]:
    """Yield each query point's ``count`` nearest candidates in a cell, plus a zero-weight row with its ``visits``."""
    points = visitors[axes].to_numpy()
    radii = visitors["radius"].to_numpy()
    point_ids = visitors["point"].to_numpy()
    weights = visitors["weight"].to_numpy()
    indices_by_cell = visitors.groupby("home").indices
    find_nearest = (
        _find_nearest if len(axes) <= MAX_BOX_DIMENSIONS else _find_nearest_high_dim
    )
    for chunk in np.array_split(
        np.arange(len(points)), len(points) // _VISITORS_AT_ONCE + 1
    ):
        visit_counts = np.zeros(len(chunk), dtype=np.int64)
        matches = []
        for cell, indices in traverse_splits(
            splits, visitors["cell"].iloc[0], points[chunk], radii[chunk]
        ):
            visit_counts[indices] += 1
            if cell in indices_by_cell:
                cell_query_idx = chunk[indices]
                candidate_idx = indices_by_cell[cell]
                for rows, columns, distances in find_nearest(
                    points[cell_query_idx],
                    radii[cell_query_idx],
                    points[candidate_idx],
                    count,
                ):
                    matches.append(
                        (cell_query_idx[rows], candidate_idx[columns], distances)
                    )
        yield pd.DataFrame(
            {
                "point": point_ids[chunk],
                "neighbour": -1,
                "weight": 0,
                "distance": 0.0,
                "visits": visit_counts,
            }
        )
        if matches:
            query_idx, neighbour_idx, distances = map(np.concatenate, zip(*matches))
            top_k = _top_k_with_ties(query_idx, distances, count)
            pairs = {
                "point": point_ids[query_idx[top_k]],
                "neighbour": point_ids[neighbour_idx[top_k]],
            }
            yield pd.DataFrame(
                {
                    **pairs,
                    "weight": weights[neighbour_idx[top_k]],
                    "distance": distances[top_k],
                    "visits": 0,
                }
            )


class NeighbourSearch:
    """Finds the ``count`` nearest other rows for each point.

    ``points`` must hold distinct points, each with a unique ``point`` ID, finite coordinates in ``axes``, and
    a ``weight`` giving the number of rows at that location. ``kind`` selects the partitioning strategy, which
    affects performance but not the result.

    Attributes:
        visits: One row per point and ``cell`` (or district of cells) to search, with the point's own cell as ``home``.
    """

    def __init__(
        self,
        points: DataFrame,
        axes: Sequence[str],
        count: int,
        points_per_cell: int = POINTS_PER_CELL,
        kind: type[SpatialPartitioning | PivotCells] | None = None,
    ) -> None:
        axes = self._axes = list(axes)
        kind = kind or (
            SpatialPartitioning if len(axes) <= MAX_BOX_DIMENSIONS else PivotCells
        )
        partitioning = kind.of(
            points.select("point", "weight", *axes), axes, points_per_cell, count
        )

        def tighten_radii(cell_pdf: pd.DataFrame) -> pd.DataFrame:
            radii = np.minimum(
                cell_pdf["radius"],
                _compute_search_radii(cell_pdf[axes].to_numpy(), count),
            )
            return cell_pdf.assign(radius=radii * (1 + _RADIUS_MARGIN) + _RADIUS_MARGIN)

        # Cells are small but CPU-heavy, so set the partition count explicitly instead of relying on AQE coalescing.
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        self._count = count
        self._tasks = min(2 * points.count() // points_per_cell + 1, 4 * parallelism)
        radii_df = self._by_cell(partitioning.placed).applyInPandas(
            tighten_radii, partitioning.placed.schema
        )
        self.visits = partitioning.reached_by(
            radii_df.withColumnRenamed("cell", "home")
        )
        self._found = self._search_cells(partitioning.inner_cuts())

    def _by_cell(self, df: DataFrame, key: str = "cell") -> GroupedData:
        return df.repartition(self._tasks, key).groupBy(key)

    def _search_cells(self, inner_splits: DataFrame | None) -> DataFrame:
        axes, count = self._axes, self._count

        def search_cell(
            visitors: pd.DataFrame, splits_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            return pd.concat(
                _search_cell(
                    visitors,
                    build_cell_splits(splits_pdf.itertuples()),
                    axes,
                    count + 1,
                ),
                ignore_index=True,
            )

        schema = "point long, neighbour long, weight long, distance double, visits long"
        by_cell = self._by_cell(self.visits)
        if inner_splits is None:
            return by_cell.applyInPandas(
                lambda visitors: search_cell(visitors, pd.DataFrame()), schema
            )
        return by_cell.cogroup(self._by_cell(inner_splits, "district")).applyInPandas(
            search_cell, schema
        )

    def count_visits(self) -> DataFrame:
        """Return ``(point, visited_cells)``, materializing the search results so that :meth:`edges` can reuse them."""
        self._found = materialize(self._found, "candidates")
        return (
            self._found.filter(col("visits") > 0)
            .groupBy("point")
            .agg(F.sum("visits").alias("visited_cells"))
        )

    def edges(self) -> DataFrame:
        """Return the nearest-neighbour graph as ``(point, neighbour, distance, taken)``.

        ``taken`` is the number of the neighbour's rows that are among the ``count`` nearest.
        A point with several rows is its own neighbour at distance 0.
        """
        candidates = self._found.filter(col("weight") > 0)
        count = self._count
        available_rows = col("weight") - (col("point") == col("neighbour")).cast("long")
        preceding_window = (
            Window.partitionBy("point")
            .orderBy("distance", "neighbour")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        selected_rows = least(
            available_rows,
            count - zeroifnull(F.sum(available_rows).over(preceding_window)),
        )
        return candidates.select(
            "point", "neighbour", "distance", selected_rows.alias("taken")
        ).filter(col("taken") > 0)
