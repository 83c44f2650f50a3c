"""Test k-means clustering against an integer-arithmetic implementation of Lloyd's algorithm."""

import hashlib
import math
import random

import numpy as np
import pandas as pd
import pytest

from cyclelens.llm import centroids
from cyclelens.llm.centroids import (
    cluster_embeddings,
    nearest_centroids,
    walsh_hadamard,
)
from cyclelens.llm.queries import embedding_clusters
from cyclelens.sources.tables import literal_table
from tests.helpers import assert_same_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroid(vector, centers):
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, center)), i)
        for i, center in enumerate(centers)
    )


def brute_force(rows, num_clusters=16, dimensions=64):
    def is_valid_embedding(values):
        return (
            values is not None
            and len(values) == dimensions
            and np.isfinite(np.array(values, float)).all()
        )

    def null_on_overflow(value):
        return value if value < 2**63 else None

    points = [
        (vec_id, [math.floor(64 * float(x)) for x in values])
        for vec_id, values in rows
        if is_valid_embedding(values)
    ]
    candidates = sorted(
        (sha256(f"1:{'' if vec_id is None else vec_id}"), vector)
        for vec_id, vector in points
    )
    centers = [vector for _, vector in candidates[:num_clusters]]
    for _ in range(3):
        assignments = [
            find_nearest_centroid(vector, centers)[1] for _, vector in points
        ]
        for cluster in set(assignments):
            members = [
                vector
                for (_, vector), label in zip(points, assignments)
                if label == cluster
            ]
            centers[cluster] = [sum(column) // len(members) for column in zip(*members)]
    assignments = [find_nearest_centroid(vector, centers) for _, vector in points]
    inertias = [
        sum(distance for distance, label in assignments if label == cluster)
        for cluster in range(len(centers))
    ]
    return [
        (
            vec_id,
            label,
            null_on_overflow(distance),
            null_on_overflow(inertias[label]),
            null_on_overflow(sum(inertias)),
            sha256(",".join(map(str, centers[label]))),
        )
        for (vec_id, _), (distance, label) in zip(points, assignments)
    ]


def test_walsh_hadamard_is_orthogonal_and_sequency_ordered():
    basis = walsh_hadamard(np.eye(64, dtype=np.int64)).T
    assert (basis @ basis.T == 64 * np.eye(64)).all()
    assert (np.diff(basis, axis=1) != 0).sum(axis=1).tolist() == list(range(64))


@pytest.mark.parametrize(
    ("dimensions", "reach"),
    [(1, 3), (3, 2), (64, 1), (64, 40), (100, 2**24), (64, 2**62)],
)
def test_nearest_centroids_is_exact_and_breaks_ties_by_lowest_index(dimensions, reach):
    rng = np.random.default_rng(dimensions)
    vectors, centers = (
        rng.integers(-reach, reach + 1, (count, dimensions)) for count in (200, 12)
    )
    centers = np.vstack([centers, centers[:3]])
    clusters, distances = nearest_centroids(vectors, centers)
    assert list(zip(distances, clusters)) == [
        find_nearest_centroid(vector, centers.tolist()) for vector in vectors.tolist()
    ]


def test_prunes_distant_centroids_before_evaluating_fine_coefficients(monkeypatch):
    input_sizes = []
    original_squared = centroids._squared
    monkeypatch.setattr(
        centroids,
        "_squared",
        lambda values: input_sizes.append(values.size) or original_squared(values),
    )
    rng = np.random.default_rng(0)
    centers = rng.integers(-60, 60, (64, 64))
    clusters, _ = nearest_centroids(
        np.repeat(centers, 10, axis=0) + rng.integers(-3, 4, (640, 64)), centers
    )
    assert (clusters == np.repeat(np.arange(64), 10)).all() and sum(
        input_sizes
    ) < 0.3 * 640 * 64 * 64


def test_drops_invalid_vectors_and_allows_empty_clusters_from_duplicates(spark):
    rng = random.Random(4)
    valid_rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(64)]) for vec_id in range(60)
    ]
    invalid_vectors = [
        None,
        [],
        [0.1] * 63,
        [0.1] * 65,
        *([0.1] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    duplicate_rows = [(vec_id, [-0.25] * 64) for vec_id in range(200, 260)]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 100),
        *duplicate_rows,
        valid_rows[3],
        (None, [0.5] * 64),
    ]
    df = with_clashing_columns(
        literal_table(spark, rows, SCHEMA).repartition(5), "cluster", "vector", "a.b"
    )
    clustering = cluster_embeddings(df)
    assert_same_rows(clustering.report().collect(), brute_force(rows))
    assert 0 in [row.size for row in clustering.clusters().collect()]


def test_assignments_stay_exact_when_inertia_overflows(spark):
    rows = list(
        enumerate(
            [
                [1e15, 0.0],
                [-1e15, 1.0],
                [1.1e15, 5.0],
                [0.0, 0.0],
                [1.0, -1.0],
                [-1.2e17, 3.0],
            ]
        )
    )
    report = (
        cluster_embeddings(literal_table(spark, rows, SCHEMA), clusters=3, dimensions=2)
        .report()
        .collect()
    )
    assert_same_rows(report, brute_force(rows, 3, 2))
    assert {row.inertia for row in report} == {None}


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_vectors_than_clusters(spark, count):
    rows = [(vec_id, [vec_id / 7] * 64) for vec_id in range(count)] + [(9, None)]
    assert_same_rows(
        cluster_embeddings(literal_table(spark, rows, SCHEMA)).report().collect(),
        brute_force(rows),
    )


def test_embedding_clusters_query_matches_brute_force(spark, small_dir):
    pdf = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    assert_same_rows(
        embedding_clusters(spark, small_dir).collect(),
        brute_force(zip(pdf.vec_id, pdf.embedding)),
    )
