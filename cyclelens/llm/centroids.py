"""Clustering embeddings around centroids, in whole numbers, by progressive search in the Walsh-Hadamard domain.

The transform takes only sums and differences, and multiplies every squared distance by its length. The squared
differences of some coefficients are therefore an exact lower bound, which grows as finer ones are added. A centroid is
dropped once its bound is strictly above a finished distance, and the others are finished over all coefficients, so
ties survive. Nothing is rounded after the input, and the result is the same on any cluster.

Vectors never move. Tasks get the centroids, and send back one sum per centroid and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import Batches, map_arrow_batches
from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.tables import literal_table, store

_STAGES = 8
_LONGEST = (1 << 63) - 1
# How many coefficient differences a task holds at once, and how many components all centroids may have together.
_CELLS_AT_ONCE = 1 << 19
_MOST_COMPONENTS = 1 << 23
_ASSIGNED = pa.schema({"cluster": pa.int32(), "distance": pa.int64()})
_SUMS = pa.schema(
    {
        "cluster": pa.int64(),
        "component": pa.int64(),
        "size": pa.int64(),
        "total": pa.decimal128(38, 0),
    }
)


def _butterfly_transform(vectors: np.ndarray) -> np.ndarray:
    count, length = vectors.shape
    for level in range(length.bit_length() - 1):
        halves = vectors.reshape(count, -1, 2, 1 << level)
        vectors = np.stack(
            [halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]],
            axis=2,
        )
    return vectors.reshape(count, length)


def _sequency_order(length: int) -> np.ndarray:
    """The Walsh functions in order of their sign changes: the Gray codes with their bits reversed."""
    bits = length.bit_length() - 1
    return np.array(
        [int(f"{number ^ number >> 1:0{bits}b}"[::-1], 2) for number in range(length)]
    )


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The unscaled transform of each row, coarsest coefficient first. Rows are padded to a power of two."""
    length = 1 << (vectors.shape[1] - 1).bit_length()
    padding = np.zeros((len(vectors), length - vectors.shape[1]), vectors.dtype)
    return _butterfly_transform(np.hstack([vectors, padding]))[
        :, _sequency_order(length)
    ]


def _squared(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smallest on ties, and the squared distance to it."""
    reach = sum(
        max(int(values.max()), -int(values.min())) for values in (vectors, centroids)
    )
    if (2 * vectors.shape[1] * reach) ** 2 >= _LONGEST:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    points = walsh_hadamard(vectors)
    centres = walsh_hadamard(centroids)
    length = points.shape[1]
    edges = range(max(1, length // _STAGES), length + 1, max(1, length // _STAGES))

    bounds = _squared(points[:, None, : edges[0]] - centres[:, : edges[0]])
    best = _squared(points - centres[bounds.argmin(axis=1)])
    for begin, end in pairwise(edges):
        rows, rivals = np.nonzero(bounds <= best[:, None])
        bounds[rows, rivals] += _squared(
            points[rows, begin:end] - centres[rivals, begin:end]
        )
        # Finishing the centroid that now leads gives a tighter distance to beat.
        best = np.minimum(best, _squared(points - centres[bounds.argmin(axis=1)]))
    # Dropped centroids keep a bound above the best distance, so the smallest entry is a finished one.
    return bounds.argmin(axis=1), best // length


def _iter_assignments(centroids: np.ndarray, batches: Batches) -> Iterator[tuple]:
    """Slices of the batches, each with its vectors, their clusters and their distances."""
    step = max(64, _CELLS_AT_ONCE * _STAGES // centroids.size)
    for rows in (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        vectors = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
        yield rows, vectors, *nearest_centroids(vectors, centroids)


def _assign(centroids: np.ndarray, batches: Batches) -> Batches:
    for rows, _, clusters, distances in _iter_assignments(centroids, batches):
        fitting = pa.array(
            np.minimum(distances, _LONGEST).astype(np.int64), mask=distances > _LONGEST
        )
        yield pa.record_batch(
            [rows["vec_id"], clusters.astype(np.int32), fitting],
            ["vec_id", *_ASSIGNED.names],
        )


def _partial_cluster_sums(centroids: np.ndarray, batches: Batches) -> Batches:
    sizes = np.zeros(len(centroids), np.int64)
    totals = np.zeros(centroids.shape, object)
    for _, vectors, clusters, distances in _iter_assignments(centroids, batches):
        order = np.argsort(clusters)
        used, firsts, members = np.unique(
            clusters[order], return_index=True, return_counts=True
        )
        sizes[used] += members
        totals[used] += np.add.reduceat(vectors[order].astype(distances.dtype), firsts)
    clusters, components = np.nonzero(np.broadcast_to(sizes[:, None], totals.shape))
    yield pa.record_batch(
        [
            clusters,
            components,
            sizes[clusters],
            [*map(Decimal, totals[clusters, components])],
        ],
        _SUMS,
    )


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid with members at their mean, rounded down; the others where they were."""
    sums = map_arrow_batches(
        points.select("vector"), partial(_partial_cluster_sums, centroids), _SUMS
    )
    means = sums.groupBy("cluster", "component").agg(
        F.expr("(sum(total) - pmod(sum(total), sum(size))) div sum(size)")
    )
    clusters, components, values = (
        column.to_numpy() for column in means.toArrow().columns
    )
    moved = centroids.copy()
    moved[clusters, components] = values
    return moved


def quantize(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``, ``floor(scale * x)``, of the embeddings with just so many components, all finite."""
    values = F.col("embedding").cast("array<double>")
    whole = embeddings.filter(
        (F.array_size(values) == dimensions)
        & F.forall(values, lambda x: F.abs(x) < float("inf"))
    )
    return whole.select(
        "vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


@dataclass(frozen=True)
class Clustering:
    """The final ``centroids``, a row each, and the stored ``assignments``: ``vec_id, cluster, distance`` (squared)."""

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Per ``cluster``: its ``centroid`` and ``size``, and the distances summed over it and over all clusters."""
        figures = (
            F.count("*"),
            F.count("distance"),
            F.sum(F.col("distance").cast("decimal(28, 0)")),
        )
        sizes = [0] * len(self.centroids)
        sums = [0] * len(self.centroids)
        for cluster, size, known, total in (
            self.assignments.groupBy("cluster").agg(*figures).collect()
        ):
            sizes[cluster], sums[cluster] = size, (
                int(total) if known == size else _LONGEST + 1
            )
        *inertias, overall = (
            total if total <= _LONGEST else None for total in (*sums, sum(sums))
        )
        rows = (
            (no, *row, overall)
            for no, row in enumerate(zip(self.centroids.tolist(), sizes, inertias))
        )
        schema = "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint, inertia bigint"
        return literal_table(self.assignments.sparkSession, rows, schema)

    def report(self) -> DataFrame:
        """The assignments with ``cluster_inertia``, ``inertia`` and a digest of the centroid's decimal components."""
        digest = F.sha2(
            F.array_join(F.col("centroid").cast("array<string>"), ","), 256
        ).alias("centroid_sha256")
        clusters = self.clusters().select(
            "cluster", "cluster_inertia", "inertia", digest
        )
        return skew_aware_join(self.assignments, clusters, ["cluster"]).select(
            *self.assignments.columns, *clusters.columns[1:]
        )


def assign_to_centroids(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of quantized points, which need not be the ones that the centroids came from."""
    points = points.select("vec_id", "vector")
    return map_arrow_batches(
        points, partial(_assign, centroids), _ASSIGNED, [points.schema["vec_id"]]
    )


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: float = 64,
    seed: int = 1,
) -> Clustering:
    """Run Lloyd's rounds on a table of ``vec_id`` and ``embedding``, and then assign every vector once more.

    Null embeddings, those of another length and those with a null or non-finite component are left out, and other
    columns are ignored. Centroids start as the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; a null id
    counts as empty, and equal ids are ordered by their vectors. Fewer vectors than ``clusters`` give fewer centroids,
    and none an empty result. A repeated row counts, and is assigned, each time. A component beyond 64 bits stops at
    that limit, and a distance or a sum that doesn't fit in 64 bits is null; the cluster is exact all the same.
    """
    if clusters < 1 or dimensions < 1 or clusters * dimensions > _MOST_COMPONENTS:
        raise ValueError(
            f"all centroids together must have between 1 and {_MOST_COMPONENTS} components"
        )
    points = store(quantize(embeddings, dimensions, scale))
    draw = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    seeds = points.orderBy(draw, "vector").limit(clusters).toArrow()["vector"]
    centroids = np.array(seeds.to_pylist(), np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return Clustering(
            centroids, points.selectExpr("vec_id", "0 as cluster", "0L as distance")
        )
    for _ in range(rounds):
        centroids = _update_centroids(points, centroids)
    return Clustering(centroids, store(assign_to_centroids(points, centroids)))
