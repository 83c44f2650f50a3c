"""Tests for shared-pass k-means against Lloyd's algorithm, synthetic clusters and repartitioned input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclelens.ml import kmeans
from cyclelens.ml.kmeans import fit_centres, nearest_centre, refine_centres
from cyclelens.sources.tables import literal_table


def as_points(spark, matrix):
    return literal_table(
        spark, enumerate(np.asarray(matrix).tolist()), "id long, features array<double>"
    ).coalesce(2)


def reference_lloyd(matrix, centres):
    """Run Lloyd's algorithm to convergence and return the cost, iteration count and final centres."""
    for iteration in range(1, 100):
        distances = ((matrix[:, None] - centres) ** 2).sum(axis=2)
        clusters = [matrix[distances.argmin(axis=1) == i] for i in range(len(centres))]
        updated = np.array(
            [
                points.mean(axis=0) if len(points) else centre
                for points, centre in zip(clusters, centres)
            ]
        )
        if np.array_equal(updated, centres):
            return distances.min(axis=1).sum(), iteration, centres
        centres = updated
    raise AssertionError("the start never came to rest")


@pytest.fixture
def passes(monkeypatch):
    """Record how many initializations are updated in each pass over the data."""
    counts, original_step = [], kmeans._step_together
    monkeypatch.setattr(
        kmeans,
        "_step_together",
        lambda *args: counts.append(len(args[1])) or original_step(*args),
    )
    return counts


def test_initializations_share_passes_and_match_best_independent_run(spark, passes):
    blobs = np.repeat(
        [[0, 0], [30, 0], [0, 50]], [12, 10, 8], axis=0
    ) + np.random.default_rng(1).normal(size=(30, 2))
    initializations = np.array(
        [blobs[[0, 1, 12]], blobs[[0, 12, 22]], [[0, 0], [20, 20], [900, 900]]]
    )
    costs, iterations, centres = zip(
        *(
            reference_lloyd(blobs, initial_centres)
            for initial_centres in initializations
        )
    )
    actual = refine_centres(as_points(spark, blobs), initializations, 1e-5)
    np.testing.assert_allclose(actual, centres[np.argmin(costs)], atol=1e-7)
    assert len(set(costs)) > 1 and passes[0] == 3 and len(passes) <= max(iterations)


def test_overlapping_clusters_converge_in_fewer_passes_than_lloyd(spark, passes):
    line = np.linspace(0, 1, 600)[:, None]
    cost, iterations, _ = reference_lloyd(line, line[[0, 60, 120, 180]])
    actual = refine_centres(as_points(spark, line), line[None, [0, 60, 120, 180]], 1e-3)
    assert ((line - actual.T) ** 2).min(axis=1).sum() == pytest.approx(
        cost, rel=1e-3
    ) and len(passes) <= iterations * 0.6


def test_finds_small_distant_cluster_despite_duplicate_points_and_repartitioning(spark):
    true_centres = np.array([[-20.0, 0, 0], [0, 0, 0], [20, 5, 0], [4000, 0, 1]]) + 1e6
    labels = np.repeat(range(4), [1500, 3000, 1500, 3])
    matrix = (
        true_centres[labels]
        + np.random.default_rng(2).normal(size=(len(labels), 3))
        * (labels != 1)[:, None]
    )
    points = as_points(spark, matrix)
    centres = fit_centres(points, 4, 0.01)
    np.testing.assert_allclose(
        centres, [matrix[labels == i].mean(axis=0) for i in range(4)], rtol=0, atol=1e-4
    )
    assert (
        fit_centres(points.repartition(5).sortWithinPartitions(F.desc("id")), 4, 0.01)
        == centres
    )
    assignments = points.orderBy("id").select(
        nearest_centre(F.col("features"), centres)
    )
    assert [cluster for (cluster,) in assignments.collect()] == labels.tolist()


def test_nearly_identical_points_get_separate_centres(spark):
    points = as_points(spark, [[-1e9], [1.0], [1.0 + 1e-9]])
    assignments = points.select(
        nearest_centre(F.col("features"), fit_centres(points, 3, 1e6))
    )
    assert [cluster for (cluster,) in assignments.collect()] == [0, 1, 2]


def test_handles_ties_empty_input_and_invalid_parameters(spark):
    points = as_points(spark, [[1.0]])
    assert (
        points.select(nearest_centre(F.col("features"), [[5.0], [0.0], [2.0]])).first()[
            0
        ]
        == 1
    )
    assert fit_centres(points.limit(0), 3, 0.01) == []
    for num_clusters, tolerance in [(0, 0.01), (2, 0.0), (2, float("nan"))]:
        with pytest.raises(ValueError, match="positive"):
            fit_centres(points, num_clusters, tolerance)
