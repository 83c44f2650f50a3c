"""Test nearest-neighbour search, oversampling and Tomek link removal against brute force."""

import numpy as np
import pandas as pd
import pytest

from cyclelens.operators import neighbours
from cyclelens.operators.neighbours import NeighbourIndex, nearest_neighbours
from cyclelens.operators.resampling import (
    mark_tomek_links,
    oversample_minority,
    rebalance,
)
from cyclelens.queries import preparation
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


def as_points(spark, matrix, labels=None):
    labels = [0] * len(matrix) if labels is None else labels
    rows = zip(range(len(matrix)), labels, np.asarray(matrix, float).tolist())
    return literal_table(spark, rows, "id bigint, label int, features array<double>")


def brute_force_tomek_links(points, labels):
    nearest, labels = distance_matrix(points).argmin(axis=1), np.asarray(labels)
    return {
        i: j
        for i, j in enumerate(nearest)
        if nearest[j] == i and labels[i] != labels[j]
    }


@pytest.fixture(scope="module")
def scaled(medium_dir):
    cycles = inspected(history(medium_dir))
    return robust_scale_pandas(cycles[MEASURES]), cycles.anomaly_label


@pytest.mark.parametrize("max_branches", [512, 3])
def test_exhaustive_search_is_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch, max_branches
):
    monkeypatch.setattr(neighbours, "_MAX_BRANCHES", max_branches)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 100)
    rng = np.random.default_rng(3)
    outliers = [
        [1e5, 0, 0],
        [0, -1e4, 0],
        [0, 0, 1e12],
        [1, 0, 1e12],
        [0, 2, 1e12],
        [3, 3, 1e12],
    ]
    groups = [
        rng.integers(5, size=(300, 3)),
        rng.normal(20, 3, (300, 3)),
        np.ones((300, 3)),
        outliers,
    ]
    matrix = rng.permutation(np.vstack(groups))
    points = as_points(spark, matrix)
    index = NeighbourIndex.build(points, 3, cell_size=16)
    assert bool(index.levels) == (max_branches == 3)
    assert (
        index.cells.groupBy("cell").count().agg({"count": "max"}).first()[0] <= 8 * 16
    )

    actual = index.search(points, index.cell_count).orderBy("id", "rank").toPandas()
    distances = distance_matrix(matrix)
    assert (
        actual.neighbour_id.tolist()
        == distances.argsort(axis=1, kind="stable")[:, :3].ravel().tolist()
    )
    np.testing.assert_allclose(
        actual.distance, np.sort(distances, axis=1)[:, :3].ravel()
    )


def test_default_search_has_high_recall_with_many_cells(spark, scaled):
    points = as_points(spark, scaled[0])
    actual = NeighbourIndex.build(points, 5, cell_size=32).search(points).toPandas()
    kth_distances = np.sort(distance_matrix(scaled[0]), axis=1)[:, 4]
    assert (actual.groupby("id").size() == 5).all() and len(actual) == 5 * len(
        kth_distances
    )
    assert (actual.distance <= kth_distances[actual.id] + 1e-9).mean() > 0.97


def test_comparisons_per_point_stay_flat_at_10x_scale(spark):
    rng, comparisons = np.random.default_rng(4), []
    for stations in (40, 400):
        matrix = rng.normal(0, 2, (stations, 20)).repeat(100, axis=0) + rng.normal(
            size=(100 * stations, 20)
        )
        points = checkpoint(as_points(spark, matrix))
        index = NeighbourIndex.build(points, 1)
        queries = points.where("id % 97 = 0")
        probed_cells = index.visits(queries, index.probes_for(queries))
        comparisons.append(probed_cells.join(index.cells, "cell").count() / stations)
        actual = index.search(queries).collect()
        expected = [
            np.partition(np.linalg.norm(matrix - matrix[row.id], axis=1), 1)[1]
            for row in actual
        ]
        assert np.isclose([row.distance for row in actual], expected).mean() > 0.97
    assert comparisons[1] < 1.5 * comparisons[0]


def test_unclustered_points_use_more_probes_to_maintain_recall(spark):
    matrix = np.random.default_rng(5).normal(size=(1500, 30))
    index = NeighbourIndex.build(points := as_points(spark, matrix), 1, cell_size=16)
    actual = index.search(points).orderBy("id").toPandas()
    assert (
        index.probes_for(points) > 8
        and (actual.neighbour_id == distance_matrix(matrix).argmin(axis=1)).mean()
        > 0.95
    )


@pytest.mark.parametrize("size", [0, 1, 2, 4])
def test_returns_all_neighbours_when_fewer_than_k_exist(spark, size):
    assert nearest_neighbours(
        as_points(spark, np.zeros((size, 2))), 5
    ).count() == size * max(size - 1, 0)


def test_anomaly_neighbours_match_brute_force(spark, medium_dir, scaled):
    anomalies = scaled[0][scaled[1] == 1]
    actual = (
        preparation.approx_anomaly_neighbours(spark, medium_dir)
        .orderBy("cycle_id", "neighbour_rank")
        .toPandas()
    )
    distances = distance_matrix(anomalies)
    np.testing.assert_allclose(
        actual.distance, np.sort(distances, axis=1)[:, :5].ravel(), atol=1e-9
    )
    nearest = distances.argsort(kind="stable")[:, :5]
    assert (
        actual.neighbour_cycle_id.tolist() == anomalies.index[nearest.ravel()].tolist()
    )


def test_oversampling_interpolates_between_minority_neighbours(
    spark, medium_dir, scaled
):
    points, labels = scaled
    samples = preparation.oversample_minority(spark, medium_dir).toPandas()
    assert sorted(samples.sample_no) == list(
        range(int((labels == 0).sum() - labels.sum()))
    )
    assert (
        set(samples.anomaly_label)
        == set(labels[samples.source_cycle_id])
        == set(labels[samples.neighbour_cycle_id])
        == {1}
    )
    assert (samples.source_cycle_id != samples.neighbour_cycle_id).all()
    assert samples.gap.between(0, 1).all() and samples.gap.mean() == pytest.approx(
        0.5, abs=0.03
    )

    start = points.loc[samples.source_cycle_id].to_numpy()
    end = points.loc[samples.neighbour_cycle_id].to_numpy()
    np.testing.assert_allclose(
        np.stack(samples.features),
        start + samples.gap.to_numpy()[:, None] * (end - start),
        atol=1e-9,
    )
    kth_distances = pd.Series(
        np.sort(distance_matrix(points[labels == 1]), axis=1)[:, 2],
        points.index[labels == 1],
    )
    assert (
        np.linalg.norm(end - start, axis=1)
        <= kth_distances[samples.source_cycle_id] + 1e-9
    ).all()


@pytest.mark.parametrize(
    ("labels", "made"),
    [([0, 0, 1, 1, 1, 1], [0, 0]), ([0, 0, 0, 1], []), ([0, 1], []), ([], [])],
)
def test_oversamples_minority_class_with_at_least_two_points(spark, labels, made):
    points = as_points(spark, np.arange(len(labels))[:, None], labels)
    assert [row.label for row in oversample_minority(points).collect()] == made


def test_tomek_links_require_mutual_neighbours_and_break_ties_by_lowest_id(spark):
    points = as_points(
        spark, [[0], [0], [0], [10], [11], [11.5], [20], [21]], [0, 1, 1, 1, 0, 0, 1, 0]
    )
    links = dict(
        mark_tomek_links(points).where("removed").select("id", "partner_id").collect()
    )
    assert links == {0: 1, 1: 0, 6: 7, 7: 6}


def test_cycle_history_tomek_links_match_brute_force(spark, medium_dir, scaled):
    marked = to_pandas_by_cycle(preparation.remove_tomek_links(spark, medium_dir))
    ids = scaled[0].index
    assert (
        marked.index.equals(ids)
        and (marked.removed == marked.partner_cycle_id.notna()).all()
    )
    expected = {ids[i]: ids[j] for i, j in brute_force_tomek_links(*scaled).items()}
    assert expected and marked.partner_cycle_id.dropna().to_dict() == expected


@pytest.mark.parametrize("anomalies", [1, 2, 5, 25])
def test_rebalance_adapts_to_anomaly_count(spark, anomalies):
    matrix = np.random.default_rng(anomalies).normal(size=(20 + anomalies, 2))
    balanced = rebalance(
        as_points(spark, matrix, [0] * 20 + [1] * anomalies)
    ).toPandas()
    synthetic = balanced.dropna(subset="sample_no")
    assert balanced.label.value_counts().to_dict() == {0: 20, 1: max(20, anomalies)}
    assert ((synthetic.source_id == synthetic.neighbour_id) == (anomalies == 1)).all()
    assert balanced.removed.any() == (anomalies >= 6)


def test_rebalance_raises_without_anomalies(spark):
    with pytest.raises(ValueError, match="without anomalies"):
        rebalance(as_points(spark, [[0], [1]]))


def test_rebalanced_history_has_equal_class_counts(spark, small_dir):
    balanced = preparation.rebalance_training_set(spark, small_dir).toPandas()
    is_synthetic = balanced.row_key.str.startswith("new_")
    assert sorted(balanced.row_key[~is_synthetic]) == sorted(
        map(str, inspected(history(small_dir)).index)
    )
    assert set(balanced.row_key[is_synthetic]) == {
        f"new_{i}" for i in range(is_synthetic.sum())
    }
    assert (
        balanced.anomaly_label.mean() == 0.5
        and (balanced.gap.notna() == is_synthetic).all()
    )


def test_query_fan_out_to_districts_is_bounded_when_probing_all_cells(spark):
    matrix = np.random.default_rng(6).normal(size=(1200, 8))
    index = NeighbourIndex.build(points := as_points(spark, matrix), 1, cell_size=8)
    probed_cells = index.visits(points.where("id < 5"), index.cell_count).toPandas()
    per_query = (
        probed_cells.assign(district=index.districts[probed_cells.cell])
        .groupby("id")
        .nunique()
    )
    assert per_query.cell.min() > 100 and per_query.district.max() <= 16
