"""Check exact nearest-neighbour search against brute force and verify how many comparisons it prunes."""

import numpy as np

from cyclelens.operators import neighbours
from cyclelens.operators.neighbours import NeighbourIndex
from cyclelens.queries.preparation import exact_tomek_links
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import literal_table
from tests.helpers import (
    MEASURES,
    to_pandas_by_cycle,
    distance_matrix,
    history,
    inspected,
    robust_scale_pandas,
)


def brute_force_tomek_links(points, labels):
    nearest = distance_matrix(points).argmin(axis=1)
    return (nearest[nearest] == np.arange(len(nearest))) & (
        labels[nearest] != labels
    ), nearest


def test_deep_tree_prunes_most_cells_without_missing_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_BRANCHES", 8)
    rng = np.random.default_rng(1)
    # Integer coordinates create ties across cell boundaries. Also include duplicate points and an extreme outlier.
    points = np.vstack(
        [rng.integers(0, 14, (1100, 3)), np.full((300, 3), 5), [[1e6, 0, 0]]]
    ).astype(float)
    df = literal_table(
        spark, enumerate(points.tolist()), "id bigint, features array<double>"
    )
    index = NeighbourIndex.build(df, 2, cell_size=12)
    actual = index.search_exactly(df).toPandas().sort_values(["id", "rank"])
    assert (
        index.levels
        and (
            actual.neighbour_id
            == distance_matrix(points).argsort(kind="stable")[:, :2].ravel()
        ).all()
    )
    assert index.comparisons(index.cells_in_reach(df)) < 0.1 * len(points) ** 2


def test_checkpoint_size_does_not_grow_with_candidate_cells(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        neighbours,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    monkeypatch.setattr(neighbours, "_EXACT_QUERIES_PER_TASK", 150, raising=False)
    # Almost no cells can be pruned for unclustered, high-dimensional points.
    points = np.random.default_rng(3).normal(size=(400, 30))
    points_df = literal_table(
        spark, enumerate(points.tolist()), "id bigint, features array<double>"
    )
    index = NeighbourIndex.build(points_df, 1, cell_size=16)
    actual = index.search_exactly(points_df).toPandas().sort_values("id")
    assert (actual.neighbour_id == distance_matrix(points).argmin(axis=1)).all()
    cell_counts = [
        df.selectExpr("explode(flatten(stops.cells))").count()
        for df in checkpoints
        if "stops" in df.columns
    ]
    assert sum(cell_counts) <= 2 * len(points)
    assert index.search_exactly(points_df.limit(0)).isEmpty()


def test_exact_tomek_links_match_brute_force(spark, medium_dir):
    cycles = inspected(history(medium_dir))
    actual = to_pandas_by_cycle(exact_tomek_links(spark, medium_dir))
    removed, nearest = brute_force_tomek_links(
        robust_scale_pandas(cycles[MEASURES]), cycles.anomaly_label.to_numpy()
    )
    assert removed.any() and (actual.removed == removed).all()
    assert (actual.partner_cycle_id[removed] == cycles.index[nearest[removed]]).all()
