"""Spatial partitioning into cells with a bounded number of points, regardless of dataset size.

Cells over capacity are recursively split along their widest axis. The splits are stored in DataFrames, and
points are assigned to cells by joining them level by level.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_size,
    ceil,
    col,
    concat_ws,
    count,
    explode_outer,
    get,
    greatest,
    hypot,
    least,
    lit,
    log2,
    percentile_approx,
    sequence,
    struct,
    transform,
    when,
)

from starwright.operators.joins import lookup
from starwright.sources.workspace import materialize

_MAX_SLABS = 16


def _find_splits(
    assigned_df: DataFrame, axes: Sequence[str], capacity: int
) -> DataFrame:
    """Return ``(cell, axis, cuts, size, diagonal)`` for the cells with more than ``capacity`` points."""
    percentiles = [slab / _MAX_SLABS for slab in range(1, _MAX_SLABS)]
    extents = [
        struct(
            (F.max(axis) - F.min(axis)).alias("width"),
            lit(axis_index).alias("axis"),
            F.min(axis).alias("low"),
            F.max(axis).alias("high"),
            percentile_approx(axis, percentiles, 1000).alias("quantiles"),
        )
        for axis_index, axis in enumerate(axes)
    ]
    size, high = col("size"), col("high")
    cell_stats_df = assigned_df.groupBy("cell").agg(
        count("*").alias("size"), array(*extents).alias("extents")
    )
    diagonal = aggregate(
        "extents.width", lit(0.0), lambda acc, width: hypot(acc, width)
    ).alias("diagonal")
    oversized_df = cell_stats_df.filter(size > capacity).select(
        "cell", size, diagonal, array_max("extents").alias("widest")
    )
    # Every 8th, 4th or 2nd quantile is enough for a cell that is only slightly over capacity.
    stride = greatest(_MAX_SLABS / F.pow(lit(2), ceil(log2(size / capacity))), lit(1))
    selected_quantiles = F.filter(
        "quantiles", lambda _, index: (index + 1) % stride == 0
    )
    # Split points must stay below the maximum, or a cell dominated by that value would never shrink.
    max_cut = greatest(
        "low", high - greatest(F.abs(high) * math.ulp(1), lit(math.ulp(0)))
    )
    cuts = array_distinct(
        transform(selected_quantiles, lambda cut: least(cut, max_cut))
    ).alias("cuts")
    return oversized_df.select("*", "widest.*").select(
        "cell", "axis", cuts, size, "diagonal"
    )


def _assign_child_cells(
    points_df: DataFrame, splits_df: DataFrame, axes: Sequence[str], radius: Column
) -> DataFrame:
    """Explode each split ``cell`` into its child cells within ``radius`` of the point, keeping the ``splits_df`` columns."""

    def get_slab_index(value: Column) -> Column:
        return array_size(F.filter("cuts", lambda cut: cut < value))

    coordinate = get(array(*axes), "axis")
    slabs = explode_outer(
        sequence(
            get_slab_index(coordinate - radius), get_slab_index(coordinate + radius)
        )
    )
    exploded_df = lookup(points_df, splits_df, ["cell"]).withColumn("slab", slabs)
    return exploded_df.withColumn("cell", concat_ws(".", "cell", "slab"))


@dataclass(frozen=True)
class SpatialPartitioning:
    """An assignment of points to spatial cells.

    Attributes:
        placed: The points with their ``cell`` and a search ``radius`` containing at least ``others`` neighbours.
        levels: The splits at each level, coarsest first.
    """

    placed: DataFrame
    levels: Sequence[DataFrame]
    axes: Sequence[str]

    @classmethod
    def of(
        cls, points_df: DataFrame, axes: Sequence[str], capacity: int, others: int
    ) -> SpatialPartitioning:
        """Split cells until none has more than ``capacity`` points. The points must be distinct and finite."""
        assigned_df = points_df.withColumns({"cell": lit("0"), "radius": lit(math.inf)})
        levels = []
        while not (
            splits_df := materialize(_find_splits(assigned_df, axes, capacity), "cuts")
        ).isEmpty():
            levels.append(splits_df)
            radius = when(col("size") > others, col("diagonal")).otherwise(
                col("radius")
            )
            reassigned_df = _assign_child_cells(
                assigned_df, splits_df, axes, lit(0.0)
            ).withColumn("radius", radius)
            assigned_df = materialize(
                reassigned_df.select(*assigned_df.columns), "placed-points"
            )
        return cls(assigned_df, levels, axes)

    def reached_by(self, points_df: DataFrame) -> DataFrame:
        """Return one row per point and ``cell`` that intersects the bounding box of the point's ``radius``."""
        point_cells_df = points_df.withColumn("cell", lit("0"))
        for splits_df in self.levels:
            point_cells_df = _assign_child_cells(
                point_cells_df, splits_df, self.axes, col("radius")
            ).select(*point_cells_df.columns)
        return point_cells_df

    def inner_cuts(self) -> None:
        """Return ``None``: :meth:`reached_by` applies every split, so none are left for a task to traverse."""
