"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starwright.operators.joins import lookup
from starwright.sources.workspace import materialize


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    ordered_df = edges_df.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return materialize(
        ordered_df.filter(col("source") != col("target")).distinct(), "edges"
    )


def _choose_representatives(edges_df: DataFrame, level: int) -> DataFrame:
    """Return ``(node, component)``, mapping each node to the minimum-rank node among itself and its neighbours.

    The first iteration ranks nodes by value, which contracts any star centred on its minimum node in one step.
    Later iterations rank them by a hash salted with ``level``.
    """
    endpoints = ("source", "target")
    ranks = {
        endpoint: xxhash64(lit(level), endpoint) if level else lit(0)
        for endpoint in endpoints
    }
    min_endpoint = least(
        *(
            struct(rank.alias("rank"), col(endpoint).alias("node"))
            for endpoint, rank in ranks.items()
        )
    )
    candidates_df = edges_df.select(
        explode(array(*endpoints)).alias("node"), min_endpoint.alias("best")
    )
    return materialize(
        candidates_df.groupBy("node").agg(F.min("best")["node"].alias("component")),
        "leaders",
    )


def _relabel_nodes(
    df: DataFrame, column: str, representatives_df: DataFrame
) -> DataFrame:
    joined_df = lookup(df, representatives_df.toDF(column, "_leader"), [column])
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by a ``(source, target)`` edge.

    A component is identified by one of its nodes. Each iteration contracts nodes into their neighbours, which
    shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
    """
    edges_df, levels = _simplify_edges(edges_df), []
    while not edges_df.isEmpty():
        representatives_df = _choose_representatives(edges_df, len(levels))
        levels.append(representatives_df)
        edges_df = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "source", representatives_df),
                "target",
                representatives_df,
            )
        )
    components_df = edges_df.toDF("node", "component")
    for representatives_df in reversed(levels):
        components_df = _relabel_nodes(representatives_df, "component", components_df)
    return components_df
