"""Isolation forests (Liu, Ting and Zhou 2008): detect outliers as points that take few random splits to isolate."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.functions.matrices import sum_leaf_values, to_matrix
from cyclelens.session import register_module_by_value
from cyclelens.sources.storage import checkpoint

_TREES, _SAMPLE_SIZE = 100, 256
# Rows are assigned to trees at random. Oversample so that, in practice, every tree gets enough rows.
_OVERSAMPLING_FACTOR = 1.6
_NO_SPLIT = sys.float_info.max


def _average_path_length(num_points: int) -> float:
    """Return the expected number of splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def _oversampled_size(sample_size: int) -> float:
    return _OVERSAMPLING_FACTOR * sample_size + 16


def sample_shared_pool(
    df: DataFrame, key: Column, min_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return every row that a default-sized forest could sample from any subset with at least ``min_rows`` rows.

    Fitting on a subset's rows in this pool, with its full ``row_count``, gives the same forest as the full subset.
    """
    pool_size = _oversampled_size(_SAMPLE_SIZE) * _TREES
    if min_rows <= pool_size:
        return df
    return checkpoint(
        df.filter(RandomDraws(seed, (key,)).uniform("pool") < pool_size / min_rows)
    )


def _sample_rows_per_tree(
    points: DataFrame, trees: int, pool_fraction: float, tree_fraction: float, seed: int
) -> DataFrame:
    """Sample a pool of points, then subsample it for each ``tree``, adding a random sort key (``ticket``)."""
    draws = RandomDraws(seed, ("id",))
    pool = points.filter(draws.uniform("pool") < pool_fraction)
    # Explode first: Spark generates code for row filters, but interprets array filters element by element.
    pairs = pool.select(
        "id", "features", F.explode(F.expr(f"sequence(0, {trees - 1})")).alias("tree")
    )
    sort_key = draws.within(F.col("tree")).uniform("tree").alias("ticket")
    return pairs.select("tree", "features", sort_key).filter(
        F.col("ticket") < tree_fraction
    )


def _grow_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build one tree as heap-ordered arrays. Nodes below an early leaf have no split and send all points left."""
    num_internal = 2**depth - 1
    columns = np.zeros(num_internal, np.int32)
    thresholds = np.full(num_internal, _NO_SPLIT)
    lengths = np.zeros(num_internal + 1)
    stack = [(0, 0, sample)]
    while stack:
        node, level, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if level == depth or not len(splittable):
            lengths[((node + 1) << (depth - level)) - 1 - num_internal] = (
                level + _average_path_length(len(points))
            )
            continue
        column = columns[node] = splittable[rng.integers(len(splittable))]
        thresholds[node] = min(
            rng.uniform(low[column], high[column]), np.nextafter(high[column], -np.inf)
        )
        is_right = points[:, column] > thresholds[node]
        stack += [
            (2 * node + 1, level + 1, points[~is_right]),
            (2 * node + 2, level + 1, points[is_right]),
        ]
    return {"columns": columns, "cuts": thresholds, "lengths": lengths}


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest: each tree's split features and thresholds, and the path length at each leaf."""

    sample_size: int
    columns: list[list[int]]
    cuts: list[list[float]]
    lengths: list[list[float]]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        trees: int = _TREES,
        sample_size: int = _SAMPLE_SIZE,
        seed: int = DEFAULT_SEED,
        row_count: int | None = None,
    ) -> IsolationForest:
        """Fit each tree on an executor, using its own sample of points (``id``, ``features``).

        All samples are drawn in one scan. Shuffle size depends on the size of the forest, not of the table.
        Pass ``row_count``, if known, to avoid a count job.
        """
        row_count = points.count() if row_count is None else row_count
        if not row_count:
            return cls(0, [], [], [])
        rows_per_tree, sample_size = _oversampled_size(sample_size), min(
            sample_size, row_count
        )
        depth = max(1, math.ceil(math.log2(sample_size)))
        pool_size = min(row_count, rows_per_tree * trees)
        samples = _sample_rows_per_tree(
            points, trees, pool_size / row_count, rows_per_tree / pool_size, seed
        )

        def fit_tree(rows: pa.Table) -> pa.Table:
            tree = rows["tree"][0].as_py()
            sample = to_matrix(rows.sort_by("ticket")["features"])[:sample_size]
            arrays = _grow_tree(sample, depth, np.random.default_rng([seed, tree]))
            return pa.table(
                {"tree": [tree], **{name: [values] for name, values in arrays.items()}}
            )

        schema = (
            "tree bigint, columns array<int>, cuts array<double>, lengths array<double>"
        )
        fitted_trees = (
            samples.groupBy("tree")
            .applyInArrow(fit_tree, schema)
            .toArrow()
            .sort_by("tree")
        )
        return cls(sample_size, **fitted_trees.drop_columns("tree").to_pydict())

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function that maps a feature matrix to anomaly scores."""
        if self.sample_size < 2:
            return lambda points: np.full(len(points), 0.5)
        columns = np.array(self.columns)
        thresholds = np.array(self.cuts)
        lengths = np.array(self.lengths)
        expected_total_length = len(columns) * _average_path_length(self.sample_size)
        return lambda points: 2 ** (
            -sum_leaf_values(points, columns, thresholds, lengths)
            / expected_total_length
        )

    def score(self, features: Column | str) -> Column:
        """Return an anomaly score in (0, 1]: about 0.5 for inliers, approaching 1 for outliers."""
        if self.sample_size < 2:
            return F.lit(0.5)
        score_points = self.scorer()

        @F.arrow_udf("double")
        def isolation_score(vectors: pa.Array) -> pa.Array:
            return pa.array(score_points(to_matrix(vectors)))

        return isolation_score(features)


register_module_by_value(__name__)
