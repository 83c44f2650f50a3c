"""K-nearest neighbour (k-NN) search by Euclidean distance, without comparing all pairs.

Points are clustered into k-means cells, and oversized cells are split recursively until every cell's size is bounded:
a k-means tree (Muja and Lowe 2014). A query probes the few cells with the nearest centroids. The number of probes is
tuned for each search by running a brute-force search on a sample of its queries.

The centroids are broadcast, so a query finds its cells without a shuffle. Nearby cells form a logical partition (the
``district`` column), and a query is shuffled once to each partition with the list of cells to probe there, however
long that list is. Every task processes a bounded batch of queries against one partition.

Exact search starts from an approximate result, whose k-th distance is the query's search radius (``reach``). It then
probes every cell that distance bounds can't prune, and how many remain depends on how well the points cluster. As that
may be most cells, nothing is shuffled for these probes: both sides are stored once as serialized blocks, and each task
reads a bounded part of each side.

Points have a unique ``id`` and ``features``, an array of doubles without nulls.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.functions.matrices import to_matrix
from cyclelens.operators.skew import skew_aware_join, top_n_per_group
from cyclelens.session import register_module_by_value
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import literal_table

_PLACED = "id bigint, features array<double>, cell bigint, to_centre double"
_ROUTE = "id bigint, features array<double>, reach double, stops array<struct<district: bigint, cells: array<int>>>"
_FOUND = "id bigint, distance double, neighbour_id bigint, cell bigint"
_MAX_BRANCHES = 1024
# Approximate cap on the cell count. Beyond it the cell size grows instead, which bounds the centroid broadcast.
_MOST_CELLS = 32_768
# Training sample size per centroid. All points are assigned to cells after training.
_DRAWS_PER_CENTRE = 32
_TRAINING_ROUNDS = 10
_LEAST_PROBES, _TRIAL_QUERIES = 8, 200
# A cell is split again if it exceeds this multiple of the target size.
_CROWDING = 8
_DISTRICT_POINTS, _LEAST_DISTRICTS = 131_072, 12
_QUERIES_PER_TASK = 131_072
_EXACT_QUERIES_PER_TASK = 30_000
_QUERIES_PER_PRODUCT = 128
# Queries are routed in batches small enough to need at most this many query-to-centroid distances.
_CENTRES_AT_ONCE = 1 << 23
# Relative error tolerance for squared distances computed by matrix multiplication.
_PRODUCT_ERROR = 1e-12
# A generous tolerance for unsquared distances: a cell is only pruned when it is clearly outside the search radius.
_SLACK = 1e-5


def _squared_distances(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each small query block's offset and its squared distances to the points and to their median."""
    centre = np.median(points, axis=0)
    points = points - centre
    point_sq_norms = np.einsum("ij,ij->i", points, points)
    for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
        block = queries[start : start + _QUERIES_PER_PRODUCT] - centre
        query_sq_norms = np.einsum("ij,ij->i", block, block)[:, None]
        sq_dists = (-2 * block) @ points.T
        sq_dists += point_sq_norms
        sq_dists += query_sq_norms
        yield start, sq_dists, query_sq_norms


def _with_error_margin(limit: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
    """Widen a squared-distance limit to allow for floating-point error."""
    return limit + _PRODUCT_ERROR * (np.abs(limit) + sq_norms)


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` k-means centroids to a randomly ordered sample, dropping empty clusters."""

    def assign_clusters(centres: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                sq_dists.argmin(axis=1)
                for _, sq_dists, _ in _squared_distances(sample, centres)
            ]
        )

    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    centres = sample[np.sort(unique_indices)[:count]]
    for _ in range(_TRAINING_ROUNDS):
        order = np.argsort(labels := assign_clusters(centres), kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(sample[order], starts) / sizes[:, None]
    return centres[np.unique(assign_clusters(centres))]


def _indices_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return dict(zip(cells[order[starts]].tolist(), np.split(order, starts[1:])))


def _candidate_cell_mask(
    queries: np.ndarray, reach: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a query-by-cell mask of the cells that may contain a point within the search radius ``reach``.

    Pruning uses two lower bounds. By the triangle inequality, no point in a cell is closer than the centroid distance
    minus the cell radius. And since every point is assigned to its nearest centroid, none is closer than the hyperplane
    halfway between the cell's centroid and the query's nearest centroid.
    """
    pairwise = np.sqrt(
        np.concatenate(
            [block for _, block, _ in _squared_distances(centres, centres)]
        ).clip(min=0)
    )
    masks = []
    for start, sq_dists, sq_norms in _squared_distances(queries, centres):
        distances = np.sqrt(sq_dists.clip(min=0))
        tol = (
            _SLACK * (2 * np.sqrt(sq_norms) + distances + radii) + np.finfo(float).tiny
        )
        limit = reach[start : start + len(sq_dists), None] + tol
        separations = pairwise[sq_dists.argmin(axis=1)] + tol
        plane_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
            2 * separations
        )
        masks.append(np.maximum(distances - radii, plane_dists) <= limit)
    return np.concatenate(masks)


@dataclass(frozen=True)
class _KMeansTree:
    """Array-backed k-means tree storing each cell's centroid, first child and child count. Cell 0 is the root."""

    centres: np.ndarray
    firsts: np.ndarray
    branches: np.ndarray

    @classmethod
    def of(cls, root: np.ndarray) -> _KMeansTree:
        return cls(root[:1], np.zeros(1, np.int64), np.zeros(1, np.int64)).divided(
            {0: root}
        )

    def divided(self, level: Mapping[int, np.ndarray]) -> _KMeansTree:
        """Return a new tree in which each cell in ``level`` is split into children with the given centroids."""
        counts = np.array([len(centres) for centres in level.values()])
        first_child, n_children = (
            np.pad(array, (0, counts.sum())) for array in (self.firsts, self.branches)
        )
        first_child[list(level)], n_children[list(level)] = (
            len(self.centres) + counts.cumsum() - counts,
            counts,
        )
        return _KMeansTree(
            np.vstack([self.centres, *level.values()]), first_child, n_children
        )

    def below(self, cell: int) -> slice:
        return slice(self.firsts[cell], self.firsts[cell] + self.branches[cell])

    def in_steps(
        self, batches: Iterator[pa.RecordBatch], n_probes: int
    ) -> Iterator[pa.RecordBatch]:
        """Slice query batches into chunks small enough to route at once."""
        chunk_size = max(
            1, _CENTRES_AT_ONCE // int(np.sort(self.branches)[-n_probes:].sum())
        )
        return (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )

    def descend(
        self, queries: np.ndarray, rows: np.ndarray, cells: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, ...]:
        """Expand (query row, parent cell) pairs, sorted by row, to each query's ``n_probes`` nearest child cells.

        Returns the query rows, the child cells and the squared distances to their centroids.
        """
        widths = self.branches[cells]
        starts = widths.cumsum() - widths
        row_widths = np.bincount(rows, widths, len(queries)).astype(np.int64)
        row_starts = row_widths.cumsum() - row_widths
        child_sq_dists = np.full((len(queries), row_widths.max()), np.inf)
        offsets = rows * child_sq_dists.shape[1] + starts - row_starts[rows]
        for cell, indices in _indices_by_cell(cells).items():
            for start, sq_dists, _ in _squared_distances(
                queries[rows[indices]], self.centres[self.below(cell)]
            ):
                flat_idx = offsets[
                    indices[start : start + len(sq_dists)], None
                ] + np.arange(sq_dists.shape[1])
                child_sq_dists.ravel()[flat_idx] = np.fmin(
                    sq_dists, np.finfo(float).max
                )
        nearest = np.argpartition(
            child_sq_dists, min(n_probes, child_sq_dists.shape[1]) - 1, axis=1
        )[:, :n_probes]
        row, column = np.nonzero(nearest < row_widths[:, None])
        selected = row_starts[row] + nearest[row, column]
        parent = np.searchsorted(starts, selected, side="right") - 1
        return (
            row,
            self.firsts[cells[parent]] + selected - starts[parent],
            child_sq_dists[row, nearest[row, column]],
        )

    def nearest_cells(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the query rows and leaf cells found by a beam search that keeps ``n_probes`` cells per level."""
        frontier = np.stack([np.arange(len(queries)), np.zeros(len(queries), np.int64)])
        leaves = []
        while frontier.size:
            frontier = np.stack(self.descend(queries, *frontier, n_probes)[:2])
            is_internal = self.branches[frontier[1]] > 0
            leaves.append(frontier[:, ~is_internal])
            frontier = frontier[:, is_internal]
        return np.hstack(leaves)

    def leading_to(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask of the given leaf cells and their ancestors."""
        mask = np.bincount(cells, minlength=len(self.centres)) > 0
        for cell in np.flatnonzero(self.branches)[::-1]:
            mask[cell] = mask[self.below(cell)].any()
        return mask

    def cells_in_reach(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        radii: np.ndarray,
        subset: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the query rows and leaf cells (from ``subset``, if given) that may have a point within ``reach``."""
        is_allowed = (
            np.ones(len(self.centres), bool)
            if subset is None
            else self.leading_to(subset)
        )
        stack, leaves = [(0, np.arange(len(queries)))], []
        while stack:
            cell, rows = stack.pop()
            children = self.below(cell)
            is_candidate = _candidate_cell_mask(
                queries[rows], reach[rows], self.centres[children], radii[children]
            )
            is_candidate &= is_allowed[children]
            is_internal = self.branches[children] > 0
            row, child = np.nonzero(is_candidate & ~is_internal)
            leaves.append(np.stack([rows[row], children.start + child]))
            to_expand = np.flatnonzero(is_internal & is_candidate.any(axis=0))
            stack += [
                (children.start + child, rows[is_candidate[:, child]])
                for child in to_expand
            ]
        return np.hstack(leaves)


def _assign_partitions(tree: _KMeansTree, sizes: np.ndarray) -> np.ndarray:
    """Assign leaf cells to partitions by bisecting along the principal axis until each partition is small enough."""
    stack = [np.flatnonzero(tree.branches == 0)]
    partition_ids = np.zeros(len(sizes), np.int64)
    next_id = 0
    capacity = min(_DISTRICT_POINTS, sizes[stack[0]].sum() / _LEAST_DISTRICTS)
    while stack:
        cells = stack.pop()
        n_partitions = round(sizes[cells].sum() / capacity)
        if n_partitions < 2 or len(cells) < 2:
            partition_ids[cells], next_id = next_id, next_id + 1
            continue
        offsets = tree.centres[cells] - np.median(tree.centres[cells], axis=0)
        # Normalize to unit vectors so that a few outlier cells don't dominate the split axis.
        directions = np.nan_to_num(
            offsets
            / (np.linalg.norm(offsets, axis=1, keepdims=True) + np.finfo(float).eps)
        )
        cells = cells[
            np.argsort(
                offsets @ np.linalg.eigh(directions.T @ directions)[1][:, -1],
                kind="stable",
            )
        ]
        cum_sizes = sizes[cells].cumsum()
        stack += np.split(
            cells,
            [
                max(
                    1,
                    np.searchsorted(
                        cum_sizes, cum_sizes[-1] * (n_partitions // 2) / n_partitions
                    ),
                )
            ],
        )
    return partition_ids


def _build_probe_lists(
    rows: np.ndarray, cells: np.ndarray, partition_ids: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build each query row's list of partitions to search, with the cells to probe in each."""
    order = np.argsort(
        keys := rows * len(partition_ids) + partition_ids[cells], kind="stable"
    )
    rows = rows[order]
    cells = cells[order]
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    cell_lists = pa.ListArray.from_arrays(
        np.append(starts, len(cells)).astype(np.int32), cells.astype(np.int32)
    )
    probes = pa.StructArray.from_arrays(
        [partition_ids[cells[starts]], cell_lists], ["district", "cells"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[starts], np.arange(row_count + 1)).astype(np.int32), probes
    )


def _top_k_indices(
    rows: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's k nearest candidates and of its k-th nearest, breaking ties by lowest id."""
    order = np.lexsort((ids, distances, rows))
    rank = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    return order[rank < k], order[rank == k - 1]


def _local_knn(
    query_table: pa.Table,
    point_table: pa.Table,
    groups: Iterator[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Find each query's k nearest points within ``reach`` across its groups, excluding the query itself.

    A group pairs query row indices with point row indices. In each group, fast approximate distances select k + 1
    candidates, as one may be the query itself, plus any possible ties. Exact distances then re-rank the candidates and
    tighten the search radius.
    """
    queries = to_matrix(query_table["features"])
    query_ids = query_table["id"].to_numpy()
    points = to_matrix(point_table["features"])
    point_ids = point_table["id"].to_numpy()
    reach = query_table["reach"].to_numpy().copy()
    matches = [(np.zeros(0, np.intp), np.zeros(0), np.zeros(0, np.intp))]
    for query_rows, point_rows in groups:
        max_rank = min(k, len(point_rows) - 1)
        for start, sq_dists, sq_norms in _squared_distances(
            queries[query_rows], points[point_rows]
        ):
            block_rows = query_rows[start : start + len(sq_dists)]
            limit = reach[block_rows, None] ** 2
            active = np.flatnonzero(
                np.fmin.reduce(sq_dists, axis=1, keepdims=True)
                <= _with_error_margin(limit, sq_norms)
            )
            if not len(active):
                continue
            limit = np.fmin(
                limit[active],
                np.partition(sq_dists[active], max_rank, axis=1)[:, [max_rank]],
            )
            row, column = np.nonzero(
                sq_dists[active] <= _with_error_margin(limit, sq_norms[active])
            )
            row = block_rows[active[row]]
            column = point_rows[column]
            is_not_self = query_ids[row] != point_ids[column]
            row = row[is_not_self]
            column = column[is_not_self]
            distances = np.linalg.norm(queries[row] - points[column], axis=1)
            top_k, kth = _top_k_indices(row, distances, point_ids[column], k)
            np.fmin.at(reach, row[kth], distances[kth])
            matches.append((row[top_k], distances[top_k], column[top_k]))
    row, distances, column = map(np.concatenate, zip(*matches))
    top_k, _ = _top_k_indices(row, distances, point_ids[column], k)
    fields = (
        query_ids[row[top_k]],
        distances[top_k],
        point_ids[column[top_k]],
        point_table["cell"].take(column[top_k]),
    )
    return pa.table(list(fields), ["id", "distance", "neighbour_id", "cell"])


def _flatten_probes(query_table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(query_table), dtype=np.int32).repeat(
        pc.list_value_length(query_table["cells"]).to_numpy()
    )
    return rows, pc.list_flatten(query_table["cells"]).to_numpy()


def _cogroup_by_cell(
    rows: np.ndarray, cells: np.ndarray, points: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query row indices and point row indices for each probed cell."""
    point_rows = _indices_by_cell(points["cell"].to_numpy())
    return (
        (rows[idx], point_rows[cell])
        for cell, idx in _indices_by_cell(cells).items()
        if cell in point_rows
    )


def _serialize_blocks(rows: DataFrame) -> DataFrame:
    """Serialize each batch to one row holding its first ``id`` and an Arrow IPC ``block``."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {"id": batch["id"][:1], "block": [sink.getvalue().to_pybytes()]}
            )

    return checkpoint(rows.mapInArrow(serialize, "id bigint, block binary"))


def _deserialize_blocks(blocks: Iterable[pa.BinaryScalar]) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks
    )


def _limit_duplicate_points(points: DataFrame, kept: int) -> DataFrame:
    """Keep the ``kept`` lowest ids per feature vector. Only rows whose hash count exceeds that limit are sorted."""
    hashed = points.select("id", "features", F.xxhash64("features").alias("hash"))
    hot_keys = checkpoint(
        hashed.groupBy("hash").count().where(F.col("count") > kept).select("hash")
    )
    if hot_keys.isEmpty():
        return hashed.drop("hash")
    capped = top_n_per_group(
        skew_aware_join(hashed, hot_keys, ["hash"], "left_semi"),
        ["hash", "features"],
        ["id"],
        kept,
        "copy",
    )
    infrequent = skew_aware_join(hashed, hot_keys, ["hash"], "left_anti")
    return infrequent.select("id", "features").union(
        checkpoint(capped.select("id", "features"))
    )


def _assign_child_cells(points: DataFrame, tree_bc: Broadcast) -> DataFrame:
    """Assign each point to the nearest child of its cell, with the squared centroid distance in ``to_centre``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _KMeansTree(**tree_bc.value)
        for batch in tree.in_steps(batches, 1):
            vectors = to_matrix(batch["features"])
            parent_cells = batch["cell"].to_numpy()
            _, cells, sq_dists = tree.descend(
                vectors, np.arange(len(vectors)), parent_cells, 1
            )
            yield batch.set_column(2, "cell", pa.array(cells)).append_column(
                "to_centre", pa.array(sq_dists)
            )

    return checkpoint(
        points.select("id", "features", "cell").mapInArrow(assign_cells, _PLACED)
    )


def _split_cells(
    crowded: DataFrame, cell_size: int, ticket: Column
) -> dict[int, np.ndarray]:
    """Fit child centroids for each oversized ``cell``. Each input row must have its cell's size in ``count``."""
    sample = crowded.withColumn("draw", ticket).where(
        F.pmod("draw", "count") < _MAX_BRANCHES * _DRAWS_PER_CENTRE
    )

    def fit_cell(rows: pa.Table) -> pa.Table:
        n_clusters = min(math.ceil(rows["count"][0].as_py() / cell_size), _MAX_BRANCHES)
        centres = _fit_centroids(
            to_matrix(rows.sort_by("draw")["features"]), n_clusters
        )
        return pa.table({"cell": rows["cell"][:1], "centres": [list(centres)]})

    fitted = (
        sample.groupBy("cell")
        .applyInArrow(fit_cell, "cell bigint, centres array<array<double>>")
        .toArrow()
    )
    return {
        cell.as_py(): to_matrix(centres.values)
        for cell, centres in zip(*fitted.sort_by("cell").columns)
    }


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(candidates, ["id"], ["distance", "neighbour_id"], k, "rank")


def _with_unbounded_radius(queries: DataFrame) -> DataFrame:
    return queries.select("id", "features", F.lit(math.inf).alias("reach"))


def _visits(routes: DataFrame) -> DataFrame:
    return routes.select("id", F.explode(F.flatten("stops.cells")).alias("cell"))


@dataclass(frozen=True)
class NeighbourIndex:
    """An index for ``k``-nearest neighbour search over points clustered into ``cell_count`` leaf cells.

    ``levels`` holds the cells split at each level below the root. ``radii`` and ``districts`` (partition ids) are
    indexed by cell.
    """

    k: int
    tree: Broadcast
    levels: tuple[np.ndarray, ...]
    cells: DataFrame
    cell_count: int
    radii: np.ndarray
    districts: np.ndarray

    @classmethod
    def build(
        cls, points: DataFrame, k: int, cell_size: int = 128, seed: int = DEFAULT_SEED
    ) -> NeighbourIndex:
        """Index a non-empty set of points in cells of about ``cell_size``. The input is scanned several times."""
        # Cap duplicate points: only the lowest ids can be returned as neighbours, and k-means can't separate them.
        spark = points.sparkSession
        points = _limit_duplicate_points(points, k + 1)
        rng = RandomDraws(seed, ("id",))
        n_points = points.count()
        cell_size = max(cell_size, n_points // _MOST_CELLS)
        root_size = min(math.ceil(n_points / cell_size), _MAX_BRANCHES)
        # Compute the sampling key cutoff first, so that each task doesn't have to send a full sample of its own.
        keyed = points.select("features", rng.ticket("root").alias("ticket"))
        sample_keys = (
            keyed.select("ticket")
            .orderBy("ticket")
            .limit(root_size * _DRAWS_PER_CENTRE)
        )
        (cutoff,) = sample_keys.agg(F.max("ticket")).first()
        sample = keyed.where(F.col("ticket") <= cutoff).toArrow().sort_by("ticket")
        tree = _KMeansTree.of(_fit_centroids(to_matrix(sample["features"]), root_size))

        pending = points.withColumn("cell", F.lit(0))
        leaf_dfs = []
        levels = []
        prev_max_size = math.inf
        sizes, radii = np.zeros(1, np.int64), np.zeros(1)
        radius = F.sqrt(F.greatest(F.max("to_centre"), F.lit(0.0)))
        while True:
            assigned = _assign_child_cells(
                pending, tree_bc := spark.sparkContext.broadcast(vars(tree))
            )
            cell_stats = assigned.groupBy("cell").agg(F.count("*"), radius).toArrow()
            cells, counts, level_radii = (
                column.to_numpy() for column in cell_stats.columns
            )
            sizes, radii = (
                np.pad(array, (0, len(tree.centres) - len(array)))
                for array in (sizes, radii)
            )
            sizes[cells], radii[cells] = counts, level_radii
            oversized = cells[counts > _CROWDING * max(cell_size, k + 1)]
            if not len(oversized):
                break
            if counts.max() >= prev_max_size:
                raise ArithmeticError(
                    f"{prev_max_size} points differ too little for their distances to be computed"
                )
            to_split = literal_table(
                spark,
                zip(oversized.tolist(), sizes[oversized].tolist()),
                "cell bigint, count bigint",
            )
            leaf_dfs.append(assigned.join(F.broadcast(to_split), "cell", "left_anti"))
            pending = assigned.drop("to_centre").join(F.broadcast(to_split), "cell")
            prev_max_size = counts.max()
            tree = tree.divided(
                _split_cells(pending, cell_size, rng.ticket(f"level {len(levels)}"))
            )
            levels.append(oversized)
        indexed_points = reduce(DataFrame.unionByName, leaf_dfs, assigned).select(
            "cell", "id", "features"
        )
        cell_count = int(np.count_nonzero(tree.branches == 0))
        return cls(
            k,
            tree_bc,
            tuple(levels),
            indexed_points,
            cell_count,
            radii,
            _assign_partitions(tree, sizes),
        )

    def probes_for(self, queries: DataFrame, recall: float = 0.99) -> int:
        """Estimate how many cells each query must probe to reach the target ``recall``.

        The ground truth comes from a brute-force search for a small sample of queries, in one scan of the points.
        """
        k = self.k
        n_probes = max(_LEAST_PROBES, self.k + 1)
        if n_probes >= self.cell_count:
            return n_probes
        sample_key = RandomDraws(DEFAULT_SEED, ("id",)).ticket("trial")
        sample = (
            _with_unbounded_radius(queries)
            .orderBy(sample_key)
            .limit(_TRIAL_QUERIES)
            .toArrow()
        )
        if not len(sample):
            return n_probes

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                all_pairs = [(np.arange(len(sample)), np.arange(len(batch)))]
                yield from _local_knn(
                    sample, pa.table(batch), all_pairs, k
                ).to_batches()

        ground_truth = (
            _top_k_neighbours(self.cells.mapInArrow(search_brute_force, _FOUND), k)
            .select("id", "cell")
            .collect()
        )
        while n_probes < self.cell_count:
            rows, cells = _KMeansTree(**self.tree.value).nearest_cells(
                to_matrix(sample["features"]), n_probes
            )
            probes = set(zip(sample["id"].to_numpy()[rows].tolist(), cells.tolist()))
            if sum(pair in probes for pair in ground_truth) >= recall * len(
                ground_truth
            ):
                break
            n_probes += n_probes // 2
        return n_probes

    def search(self, queries: DataFrame, n_probes: int | None = None) -> DataFrame:
        """Return each query's nearest indexed points, excluding itself, as ``id, rank, neighbour_id, distance``.

        Each query probes ``n_probes`` cells, by default enough for an estimated 99% recall. With
        ``cell_count`` probes the result is exact. The queries are scanned several times.
        """
        return self._compare(
            self._routes(
                _with_unbounded_radius(queries), n_probes or self.probes_for(queries)
            )
        )

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Return each query's exact nearest neighbours, with the same schema as ``search``."""
        tree_bc, radii, k = self.tree, self.radii, self.k

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree = _KMeansTree(**tree_bc.value)
            pairs = (pair for batch in batches for pair in zip(*batch.columns))
            for _, group in groupby(pairs, lambda pair: pair[0].as_py()):
                _, query_blocks, point_blocks = zip(*group)
                query_table = _deserialize_blocks(query_blocks[:1])
                point_table = _deserialize_blocks(point_blocks)
                vectors = to_matrix(query_table["features"])
                reach = query_table["reach"].to_numpy()
                probes = tree.cells_in_reach(
                    vectors, reach, radii, point_table["cell"].to_numpy()
                )
                yield from _local_knn(
                    query_table, point_table, _cogroup_by_cell(*probes, point_table), k
                ).to_batches()

        n_partitions = max(1, math.ceil(queries.count() / _EXACT_QUERIES_PER_TASK))
        serialized_queries = _serialize_blocks(
            self._with_reach(queries).repartition(n_partitions, "id")
        )
        joined = serialized_queries.hint("shuffle_replicate_nl").crossJoin(
            self._resident_blocks
        )
        return _top_k_neighbours(joined.mapInArrow(search_blocks, _FOUND), k).select(
            "id", "rank", "neighbour_id", "distance"
        )

    def visits(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """Return one row per query and leaf ``cell`` that it probes."""
        return _visits(self._routes(_with_unbounded_radius(queries), n_probes))

    def cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and leaf ``cell`` that may contain one of its nearest neighbours."""
        return _visits(self._routes(self._with_reach(queries)))

    def comparisons(self, probes: DataFrame) -> int:
        """Count the query-to-point distance computations that the given probes require."""
        cell_sizes = self.cells.groupBy("cell").count()
        return (
            probes.join(F.broadcast(cell_sizes), "cell").agg(F.sum("count")).first()[0]
            or 0
        )

    def _residents(self) -> DataFrame:
        rows = enumerate(self.districts.tolist())
        partition_lookup = literal_table(
            self.cells.sparkSession, rows, "cell bigint, district bigint"
        )
        return self.cells.join(F.broadcast(partition_lookup), "cell")

    @cached_property
    def _resident_blocks(self) -> DataFrame:
        """Serialized points in balanced range partitions, one per ``district``. A cell never spans partitions."""
        partitioned = self._residents().repartitionByRange(
            int(self.districts.max()) + 1, "district", "cell"
        )
        return _serialize_blocks(partitioned.drop("district")).selectExpr(
            "block as residents"
        )

    def _with_reach(self, queries: DataFrame) -> DataFrame:
        bounds = (
            self.search(queries, self.k + 1)
            .where(F.col("rank") == self.k)
            .selectExpr("id", "distance as reach")
        )
        return skew_aware_join(
            queries.select("id", "features"), bounds, ["id"], "left"
        ).fillna({"reach": math.inf})

    def _routes(self, queries: DataFrame, n_probes: int | None = None) -> DataFrame:
        """Add each query's probe list as ``stops``: its nearest cells, or without ``n_probes`` all within ``reach``."""
        tree_bc = self.tree
        radii = self.radii
        partition_ids = self.districts

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree = _KMeansTree(**tree_bc.value)
            for batch in tree.in_steps(batches, n_probes or len(radii)):
                vectors = to_matrix(batch["features"])
                reach = batch["reach"].to_numpy()
                probes = (
                    tree.nearest_cells(vectors, n_probes)
                    if n_probes
                    else tree.cells_in_reach(vectors, reach, radii)
                )
                yield batch.append_column(
                    "stops", _build_probe_lists(*probes, partition_ids, len(batch))
                )

        return queries.select("id", "features", "reach").mapInArrow(
            route_queries, _ROUTE
        )

    def _compare(self, routes: DataFrame) -> DataFrame:
        """Cogroup queries and points by partition and run k-NN, salting the queries of hot partitions into batches."""
        k = self.k
        queries = checkpoint(routes).select(
            "id", "features", "reach", F.inline("stops")
        )
        load = F.greatest(
            F.count("*") / _QUERIES_PER_TASK,
            F.sum(F.array_size("cells")) / _CENTRES_AT_ONCE,
        )
        batch_counts = F.broadcast(
            checkpoint(queries.groupBy("district").agg(F.ceil(load).alias("batches")))
        )
        points = self._residents().join(batch_counts, "district")
        salted = queries.join(batch_counts, "district").withColumn(
            "batch", F.pmod(F.xxhash64("id"), "batches")
        )
        # Both sides may share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        replicated = points.toDF(*points.columns).withColumn(
            "batch", F.expr("explode(sequence(0, batches - 1))")
        )
        empty_result = to_arrow_schema(StructType.fromDDL(_FOUND)).empty_table()

        def search_group(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
            if not (query_table and point_table):
                return empty_result
            return _local_knn(
                query_table,
                point_table,
                _cogroup_by_cell(*_flatten_probes(query_table), point_table),
                k,
            )

        cogrouped = salted.groupBy("district", "batch").cogroup(
            replicated.groupBy("district", "batch")
        )
        return _top_k_neighbours(
            cogrouped.applyInArrow(search_group, _FOUND), k
        ).select("id", "rank", "neighbour_id", "distance")


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return each point's approximate ``k`` nearest other points as ``id, rank, neighbour_id, distance``."""
    if points.isEmpty():
        return points.selectExpr(
            "id", "1 as rank", "id as neighbour_id", "0D as distance"
        )
    return NeighbourIndex.build(points, k).search(points)


register_module_by_value(__name__)
