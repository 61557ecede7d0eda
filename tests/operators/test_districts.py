"""Test that high-dimensional points are replicated per district (a group of cells) rather than per cell."""

import numpy as np
import pandas as pd

from starwright.operators import pivot_cells
from starwright.operators.neighbours import NeighbourSearch
from tests.support import assert_same_rows, collect_column


def test_districts_at_any_depth_return_exact_neighbours_with_fewer_rows_than_cell_visits(
    spark, monkeypatch
):
    monkeypatch.setattr(pivot_cells, "CELLS_PER_DISTRICT", 4)
    vectors = np.random.default_rng(0).normal(size=(2500, 6))
    feature_cols = list("abcdef")
    points_df = spark.createDataFrame(
        pd.DataFrame(vectors, columns=feature_cols).assign(point=range(2500), weight=1)
    )
    search = NeighbourSearch(points_df, feature_cols, 5, 25)
    districts = collect_column(search.visits, "cell")
    assert {1, 2} <= {district.count(".") for district in districts}
    assert len(districts) < 0.75 * sum(
        collect_column(search.count_visits(), "visited_cells")
    )
    nearest = (
        np.argsort(np.linalg.norm(vectors - vector, axis=1))[1:6] for vector in vectors
    )
    expected = [
        (point, neighbour)
        for point, neighbours in enumerate(nearest)
        for neighbour in neighbours.tolist()
    ]
    assert_same_rows(search.edges().select("point", "neighbour"), expected)
