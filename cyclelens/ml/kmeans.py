"""Multi-start k-means in which all runs share each pass over the data; MLlib would need separate passes per run.

A few hundred candidate centres are sampled, with later rounds weighted by squared distance from earlier candidates
(Bahmani et al. 2012), and one pass aggregates all rows by nearest candidate. Many initialisations are tried on that
summary, and the best are refined together with Lloyd iterations over all rows. They start near an optimum, so they
converge quickly.

Rows are never shuffled. Random draws are hashes of ids, and sums are integer-valued, so they are exact in any order.
The result is therefore independent of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.functions.matrices import to_matrix
from cyclelens.functions.sql_text import double_array
from cyclelens.session import register_module_by_value

_CANDIDATES_PER_DRAW = 128
# A single run can converge to a poor local optimum.
_STARTS_ON_SUMMARY, _STARTS_ON_ROWS = 20, 3
_MOST_STEPS = 100
# Over-relaxation: overshooting by less than a full step still lowers the cost, and converges faster if clusters overlap.
_OVERSHOOT = 0.9
# Continue a run only if repeating its latest improvement this many times would reach the lowest cost.
_PATIENCE = 10
# Fixed-point scale: offsets from a centre are summed in this many units per tolerance.
_UNITS = 1024

Batches = Iterator[pa.RecordBatch]


class _LloydStep(NamedTuple):
    """Per-run results of a Lloyd iteration: cluster ``means`` and ``sizes``, and the sum of squared distances."""

    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


def _squared(offsets: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", offsets, offsets)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the point's offset from it."""
    # Shift the origin to the first centre to reduce precision loss in the dot products.
    shifted_centres = centres - centres[0]
    nearest = (
        _squared(shifted_centres) / 2 - (points - centres[0]) @ shifted_centres.T
    ).argmin(axis=1)
    return nearest, points - centres[nearest]


def _sample_by_distance(candidates: np.ndarray, batches: Batches) -> Batches:
    """Sample points weighted by squared distance to the nearest candidate, using ``wait`` as an exponential key."""
    for batch in filter(len, batches):
        distances = _squared(_nearest(to_matrix(batch["features"]), candidates)[1])
        if len(eligible := np.flatnonzero(distances)):
            keys = batch["wait"].to_numpy()[eligible] / distances[eligible]
            selected = keys <= np.sort(keys)[:_CANDIDATES_PER_DRAW][-1]
            yield pa.record_batch(
                [batch["features"].take(eligible[selected]), keys[selected]],
                ["features", "wait"],
            )


def _sample_candidates(points: DataFrame, count: int, seed: int) -> np.ndarray | None:
    """Sample ``count`` or more distinct points if available, at least one per round. Return None for empty input."""
    candidates = None
    for round_idx in range(max(2, count)):
        keyed_df = points.select(
            "features",
            (
                -F.log(RandomDraws(seed, ("id",)).uniform(f"candidate {round_idx}"))
            ).alias("wait"),
        )
        if round_idx:
            keyed_df = keyed_df.mapInArrow(
                partial(_sample_by_distance, candidates), keyed_df.schema
            )
        sample = (
            keyed_df.orderBy("wait", "features")
            .limit(_CANDIDATES_PER_DRAW)
            .toArrow()["features"]
        )
        if not len(sample):
            break
        candidates = np.unique(
            (
                np.vstack([candidates, to_matrix(sample)])
                if round_idx
                else to_matrix(sample)
            ),
            axis=0,
        )
        if round_idx and len(candidates) >= count:
            break
    return candidates


def _partial_cluster_sums(
    starts: np.ndarray, tolerance: float, batches: Batches
) -> Batches:
    """Yield a partition's flattened sums of offsets, point counts and squared distances per run and centre."""
    totals = np.zeros((*starts.shape[:2], starts.shape[2] + 2))
    for points in (to_matrix(batch["features"]) for batch in filter(len, batches)):
        for centres, sums in zip(starts, totals):
            nearest, offsets = _nearest(points, centres)
            offsets /= tolerance
            stats = np.rint(
                np.vstack([offsets.T * _UNITS, np.ones(len(points)), _squared(offsets)])
            )
            sums += np.transpose(
                [np.bincount(nearest, stat, len(centres)) for stat in stats]
            )
    indices = np.flatnonzero(totals)
    yield pa.record_batch([indices, totals.ravel()[indices]], ["place", "total"])


def _step_together(
    points: DataFrame, starts: np.ndarray, tolerance: float
) -> _LloydStep:
    """Perform one Lloyd iteration for all runs in a single pass. Empty clusters keep their centres."""
    sums = points.select("features").mapInArrow(
        partial(_partial_cluster_sums, starts, tolerance), "place long, total double"
    )
    indices, values = (
        column.to_numpy()
        for column in sums.groupBy("place").sum("total").toArrow().columns
    )
    totals = np.zeros((*starts.shape[:2], starts.shape[2] + 2))
    totals.flat[indices] = values
    offsets = totals[..., :-2] * (tolerance / _UNITS)
    sizes = totals[..., -2]
    costs = totals[..., -1] * tolerance**2
    return _LloydStep(
        starts + offsets / np.maximum(sizes, 1)[..., None], sizes, costs.sum(axis=1)
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation. Return the cost and the sorted centres."""
    centres, sampling_weights = points[:0], weights
    while len(centres) < count and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared(points[:, None] - centres).min(axis=1)
    for _ in range(_MOST_STEPS):
        distances = _squared(points[:, None] - centres)
        prev_centres = centres.copy()
        nearest = distances.argmin(axis=1)
        for cluster in np.unique(nearest):
            centres[cluster] = np.average(
                points[nearest == cluster], axis=0, weights=weights[nearest == cluster]
            )
        if np.array_equal(centres, prev_centres):
            break
    return float(weights @ distances.min(axis=1)), np.unique(centres, axis=0)


def _select_initial_centres(summary: _LloydStep, count: int, seed: int) -> np.ndarray:
    """Return the lowest-cost distinct solutions on the summary, giving each candidate a weight of at least 1."""
    rng = np.random.default_rng(seed % 2**64)
    weights = np.maximum(summary.sizes[0], 1)
    by_cost = dict(
        _fit_weighted_kmeans(summary.means[0], weights, count, rng)
        for _ in range(_STARTS_ON_SUMMARY)
    )
    return np.array([by_cost[cost] for cost in sorted(by_cost)[:_STARTS_ON_ROWS]])


def refine_centres(
    points: DataFrame, starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd iterations from each start until no centre moves more than ``tolerance``; return the lowest-cost fit.

    Centres that keep their direction are over-relaxed. Runs that improve too slowly to reach the best cost stop early.
    """
    starts, costs, active = (
        starts.astype(float),
        np.full(len(starts), np.inf),
        np.arange(len(starts)),
    )
    prev_shifts = np.zeros_like(starts)
    for iteration in range(_MOST_STEPS):
        step = _step_together(points, starts[active], tolerance)
        shifts = step.means - starts[active]
        gains = np.maximum(costs[active] - step.costs, 0)
        costs[active] = step.costs
        still_active = (_squared(shifts).max(axis=1) > tolerance**2) & (
            step.costs - costs.min() <= _PATIENCE * gains
        )
        # The first update only moves away from the initial centres, so it does not indicate a direction.
        should_overshoot = (
            (iteration > 1)
            & still_active[:, None]
            & ((shifts * prev_shifts[active]).sum(axis=2) > 0)
        )
        starts[active], prev_shifts[active] = (
            step.means + _OVERSHOOT * shifts * should_overshoot[..., None],
            shifts,
        )
        if not len(active := active[still_active]):
            break
    return starts[costs.argmin()]


def fit_centres(
    points: DataFrame, count: int, tolerance: float, seed: int = DEFAULT_SEED
) -> list[list[float]]:
    """Fit ``count`` clusters to points (``id``, finite equal-length ``features``) and return the sorted centres.

    With fewer than ``count`` distinct points, each becomes a centre, so an empty table yields no centres.
    """
    if count < 1 or not tolerance > 0:
        raise ValueError("the number of clusters and the tolerance must be positive")
    points = points.select("id", F.col("features").cast("array<double>")).persist()
    try:
        if (candidates := _sample_candidates(points, count, seed)) is None:
            return []
        starts = _select_initial_centres(
            _step_together(points, candidates[None], tolerance), count, seed
        )
        return sorted(refine_centres(points, starts, tolerance).tolist())
    finally:
        points.unpersist()


def squared_distance(point: Column, centre: Column) -> Column:
    """Return the squared Euclidean distance between two array columns."""
    offsets = F.zip_with(point, centre, lambda x, y: x - y)
    return F.aggregate(offsets, F.lit(0.0), lambda acc, offset: acc + offset * offset)


def nearest_centre(features: Column, centres: list[list[float]]) -> Column:
    """Return the index of the centre nearest to ``features`` (the lowest on ties), or 0 if there are no centres."""
    if len(centres) < 2:
        return F.lit(0)
    repeated_features = F.array_repeat(features, len(centres))
    centres_col = F.array(*map(double_array, centres))
    distances = F.zip_with(repeated_features, centres_col, squared_distance)
    return F.array_min(
        F.transform(
            distances,
            lambda distance, i: F.struct(distance.alias("far"), i.alias("no")),
        )
    )["no"]


register_module_by_value(__name__)
