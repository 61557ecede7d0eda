"""Local outlier factor (Breunig et al., 2000): compares each row's local density with that of its neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, monotonically_increasing_id

from starwright.functions.logic import is_true
from starwright.functions.numbers import number
from starwright.operators.features import fit_scalers
from starwright.operators.joins import lookup
from starwright.operators.neighbours import POINTS_PER_CELL, NeighbourSearch
from starwright.operators.profiling import Distributions
from starwright.operators.quantiles import Histogram
from starwright.sources.workspace import materialize, scratch_scope

# Keeps the density finite when all of a row's neighbours are at distance zero.
DENSITY_EPSILON = 1e-10


def _mean_over_neighbours(
    edges_df: DataFrame, point_stats_df: DataFrame, value: Column
) -> DataFrame:
    """Return ``(point, mean)`` with the weighted mean of ``value`` over each point's neighbours.

    ``value`` may reference the neighbour's columns in ``point_stats_df``.
    """
    joined_df = edges_df.join(
        point_stats_df.withColumnRenamed("point", "neighbour"), "neighbour"
    )
    return joined_df.groupBy("point").agg(
        (F.sum(value * col("taken")) / F.sum("taken")).alias("mean")
    )


def _compute_outlier_factors(edges_df: DataFrame) -> DataFrame:
    k_distances_df = edges_df.groupBy("point").agg(F.max("distance").alias("radius"))
    reachability_df = _mean_over_neighbours(
        edges_df, k_distances_df, greatest("distance", "radius")
    )
    densities_df = materialize(
        reachability_df.select(
            "point", (1 / (col("mean") + DENSITY_EPSILON)).alias("density")
        ),
        "densities",
    )
    joined_df = _mean_over_neighbours(edges_df, densities_df, col("density")).join(
        densities_df, "point"
    )
    return joined_df.select("point", (col("mean") / col("density")).alias("factor"))


def flag_local_outliers(
    df: DataFrame,
    distributions: Distributions,
    neighbour_count: int = 20,
    contamination: float = 0.05,
    points_per_cell: int = POINTS_PER_CELL,
    count_visits: bool = False,
) -> DataFrame:
    """Add each row's exact local outlier ``factor``, and ``is_outlier`` for the top ``contamination`` fraction.

    The columns of ``distributions`` are median-imputed and standardised first. Rows with identical features are
    collapsed into one weighted point, so a very common price costs no more to search than a rare one. The factor is
    null for a single-row table. ``count_visits`` adds ``visited_cells``, the number of cells searched for the row's
    neighbours.
    """
    scalers = fit_scalers(distributions)
    feature_exprs = {
        f"_axis_{index}": scaler.feature() for index, scaler in enumerate(scalers)
    }
    features_df = df.withColumns(feature_exprs)
    with scratch_scope(df.sparkSession) as materialize_result:
        points_df = features_df.groupBy(*feature_exprs).agg(count("*").alias("weight"))
        points_df = materialize(
            points_df.withColumn("point", monotonically_increasing_id()), "points"
        )
        search = NeighbourSearch(
            points_df, list(feature_exprs), neighbour_count, points_per_cell
        )
        if count_visits:
            points_df = points_df.join(search.count_visits(), "point")
        edges_df = materialize(search.edges(), "neighbours")
        factors_df = materialize_result(
            points_df.join(_compute_outlier_factors(edges_df), "point").drop("point"),
            "factors",
        )
    threshold = (
        Histogram.of(factors_df, col("factor"), weight=col("weight"))
        .quantiles(cut=1 - contamination)
        .first()
        .cut
    )
    scored_df = lookup(
        features_df, factors_df.drop("weight"), list(feature_exprs)
    ).drop(*feature_exprs)
    return scored_df.withColumn(
        "is_outlier", is_true(col("factor") > number(threshold))
    )
