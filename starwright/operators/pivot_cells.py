"""Pivot-based (Voronoi) partitioning for nearest-neighbour search in high dimensions.

Cells over capacity are split recursively by sampling pivots and assigning each point to the nearest one. An
axis-aligned split narrows a cell in only one dimension, whereas these cells are compact in all of them, and the
triangle inequality prunes most cells using only the distances to their pivots.

Each point still has to search many cells, and their number grows with the dataset. Points are therefore replicated
per *district* rather than per cell. A district is the coarsest cell that fits in one task, and that task traverses
the splits below it locally.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    get,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from starwright.operators.joins import lookup, stack
from starwright.sources.workspace import materialize

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of points in a district, as a multiple of the cell capacity.
CELLS_PER_DISTRICT = 128

_MAX_PIVOTS = 32
# Prevents floating-point error from pruning a cell on the boundary of a search radius.
_TOLERANCE_FACTOR = 1 + 1e-9


def pairwise_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the points in ``first`` and ``second``."""
    return np.sqrt(sum(np.subtract.outer(a, b) ** 2 for a, b in zip(first.T, second.T)))


class CellSplit(NamedTuple):
    """A cell's ``pivots``, with the indices (``numbers``) and covering radii (``covers``) of its non-empty children."""

    pivots: np.ndarray
    numbers: np.ndarray
    covers: np.ndarray

    def reached(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the child cells that each point must search.

        A child qualifies if the search radius intersects its bounding ball and reaches the hyperplane
        bisecting its pivot and the point's nearest pivot.
        """
        distances = pairwise_distances(points, self.pivots)
        radius = radii[:, np.newaxis]
        nearest_dist = distances.min(axis=1, keepdims=True)
        child_dist = distances[:, self.numbers]
        inter_pivot_dist = pairwise_distances(self.pivots, self.pivots[self.numbers])[
            distances.argmin(axis=1)
        ]
        # An infinite radius times the nearest pivot's zero distance to itself is NaN, which prunes nothing.
        with np.errstate(invalid="ignore"):
            beyond_plane = (
                child_dist * child_dist
                > (nearest_dist * nearest_dist + 2 * radius * inter_pivot_dist)
                * _TOLERANCE_FACTOR
            )
        return (
            child_dist <= (self.covers + radius) * _TOLERANCE_FACTOR
        ) & ~beyond_plane


def build_cell_splits(rows: Iterable) -> dict[str, CellSplit]:
    """Build a mapping from cell ID to :class:`CellSplit` from rows of :attr:`PivotCells.levels`."""

    def build_split(pivots: Sequence, balls: Sequence) -> CellSplit:
        return CellSplit(
            np.stack(pivots),
            *(
                np.array([ball[field] for ball in balls])
                for field in ("number", "cover")
            ),
        )

    return {row.cell: build_split(row.pivots, row.balls) for row in rows}


def traverse_splits(
    splits: Mapping[str, CellSplit], start: str, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[str, np.ndarray]]:
    """Traverse ``splits`` from ``start``, yielding each cell where points stop descending and those points' indices."""
    pending_cells = [(start, np.arange(len(points)))]
    while pending_cells:
        cell, indices = pending_cells.pop()
        if cell in splits:
            child_masks = splits[cell].reached(points[indices], radii[indices])
            pending_cells += [
                (f"{cell}.{n}", indices[mask])
                for n, mask in zip(splits[cell].numbers, child_masks.T)
                if mask.any()
            ]
            indices = indices[~child_masks.any(axis=1)]
        if len(indices):
            yield cell, indices


def _euclidean_distance(first: Sequence[Column], second: Column) -> Column:
    return sqrt(
        sum(
            (value - second[axis]) * (value - second[axis])
            for axis, value in enumerate(first)
        )
    )


def _add_pivot_distances(
    points: DataFrame, pivots_df: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Join ``pivots_df`` on ``cell``, adding the pivot ``distances`` and ``nearest`` pivot index for split cells."""
    distances = transform(
        "pivots", lambda pivot: _euclidean_distance(list(map(col, axes)), pivot)
    )
    nearest_idx = (array_position("distances", array_min("distances")) - 1).cast("int")
    return (
        lookup(points, pivots_df, ["cell"])
        .withColumn("distances", distances)
        .withColumn("nearest", nearest_idx)
    )


def _sample_pivots(
    points: DataFrame, axes: Sequence[str], capacity: int, depth: int
) -> DataFrame:
    """Return ``(cell, pivots)`` for cells over ``capacity``, aiming for enough pivots to leave child cells half full."""
    point_hash = xxhash64(lit(depth), *axes)
    samples_df = points.groupBy("cell", pmod(point_hash, _MAX_PIVOTS)).agg(
        F.min(struct(point_hash.alias("lot"), array(*axes).alias("pivot"))).alias(
            "draw"
        ),
        count("*").alias("size"),
    )
    candidate_pivots = sort_array(collect_list("draw"))["pivot"].alias("draws")
    oversized_cells = (
        samples_df.groupBy("cell")
        .agg(candidate_pivots, F.sum("size").alias("size"))
        .filter(col("size") > capacity)
    )
    num_pivots = least(ceil(2 * col("size") / capacity), lit(_MAX_PIVOTS)).cast("int")
    return oversized_cells.select(
        "cell", F.slice("draws", 1, num_pivots).alias("pivots")
    )


def _compute_bounding_balls(assigned_df: DataFrame) -> DataFrame:
    """Return ``(cell, balls)`` with each pivot's index (``number``), point count (``size``) and radius (``cover``)."""
    by_pivot = assigned_df.dropna(subset="nearest").groupBy(
        "cell", col("nearest").alias("number")
    )
    balls_df = by_pivot.agg(
        count("*").alias("size"), F.max(array_min("distances")).alias("cover")
    )
    return balls_df.groupBy("cell").agg(
        collect_list(struct("number", "size", "cover")).alias("balls")
    )


@dataclass(frozen=True)
class PivotCells:
    """Pivot-based partitioning of points, with the same interface as ``cells.SpatialPartitioning``.

    Attributes:
        placed: The points with their ``cell`` and a ``radius`` that contains the requested number of neighbours.
        levels: The pivots and bounding balls of the split cells, one DataFrame per tree level, starting at the root.
        upper_cuts: The splits above the districts: the root, and each cell that is too large to be a district.
    """

    placed: DataFrame
    levels: Sequence[DataFrame]
    axes: Sequence[str]
    upper_cuts: Mapping[str, CellSplit]

    @classmethod
    def of(
        cls, points: DataFrame, axes: Sequence[str], capacity: int, others: int
    ) -> PivotCells:
        """Split cells until none has more than ``capacity`` points. ``points`` must be distinct and finite."""

        def compute_radius_bound(ball: Column) -> Column:
            return when(
                ball["size"] > others, get("distances", ball["number"]) + ball["cover"]
            )

        partitioned_df = points.withColumns({"cell": lit("0"), "radius": lit(math.inf)})
        levels = []
        while not (
            pivots_df := materialize(
                _sample_pivots(partitioned_df, axes, capacity, len(levels)), "pivots"
            )
        ).isEmpty():
            assigned_df = materialize(
                _add_pivot_distances(partitioned_df, pivots_df, axes).drop("pivots"),
                "placed-points",
            )
            levels.append(
                materialize(
                    pivots_df.join(_compute_bounding_balls(assigned_df), "cell"),
                    "balls",
                )
            )
            next_level_exprs = {
                "radius": least(
                    "radius", array_min(transform("balls", compute_radius_bound))
                ),
                "cell": concat_ws(".", "cell", "nearest"),
            }
            partitioned_df = (
                lookup(assigned_df, levels[-1], ["cell"])
                .withColumns(next_level_exprs)
                .select(*partitioned_df.columns)
            )
        cell_size = aggregate("balls.size", lit(0).cast("long"), lambda acc, x: acc + x)
        is_upper_split = (col("cell") == "0") | (
            cell_size > CELLS_PER_DISTRICT * capacity
        )
        return cls(
            partitioned_df,
            levels,
            axes,
            build_cell_splits(
                stack(levels).filter(is_upper_split).collect() if levels else []
            ),
        )

    def reached_by(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every district that may hold a point within its ``radius``, stored in ``cell``."""
        splits, axes = self.upper_cuts, list(self.axes)

        def route_to_districts(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if indices_by_district := dict(
                    traverse_splits(
                        splits, "0", batch[axes].to_numpy(), batch["radius"].to_numpy()
                    )
                ):
                    districts = np.array(
                        list(indices_by_district), dtype=object
                    ).repeat(list(map(len, indices_by_district.values())))
                    yield batch.iloc[
                        np.concatenate(list(indices_by_district.values()))
                    ].assign(cell=districts)

        return points.mapInPandas(
            route_to_districts,
            points.withColumn("cell", lit(None).cast("string")).schema,
        )

    def inner_cuts(self) -> DataFrame | None:
        """Return the rows of ``levels`` that belong to a ``district``, or None if no cell was split."""
        if not self.levels:
            return None
        ancestors = array(
            *(
                substring_index("cell", ".", depth + 1)
                for depth in range(len(self.levels))
            )
        )
        district = get(
            F.filter(ancestors, lambda cell: ~cell.isin(list(self.upper_cuts))), 0
        )
        return (
            stack(self.levels)
            .withColumn("district", district)
            .dropna(subset="district")
        )
