"""Deep random forests (Breiman 2001) for large tables, trained level by level from histograms.

As in MLlib, each tree trains on its own bootstrap sample of all rows, and each node picks the split with the lowest
Gini impurity among sqrt(n) of the n features. MLlib routes each row through all trees, whose combined histograms exceed
any CPU cache, and stores over a kilobyte per row. Here a row takes one byte per feature, and a task routes a block of
rows through one tree at a time. Each level takes one scan, whose histograms are aggregated by tree. The counts are
integers, so the forest is independent of row order and cluster configuration.

A dense node, which holds many of a task's rows, reads its feature columns directly. Only sparse nodes need per-row
lookups. With imbalanced classes, most rows follow the same path and are tracked with a boolean mask instead of indices.

The histogram of such a dominant node (``bulk``) is derived by subtraction. An initial scan computes root histograms
over all features, for many trees at once. Each level then reads only the rows outside the dominant node and subtracts
their counts from the root histogram.

Forests trained on overlapping subsets, such as cross-validation folds, share the two scans that bin the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import RandomDraws
from cyclelens.functions.matrices import (
    take_unchecked,
    descend_one_level,
    sum_leaf_values,
    to_matrix,
    blocked_transpose,
    tree_levels,
)
from cyclelens.ml.binning import (
    PIECE,
    bin_edges,
    binned_pieces,
    blocks_of_pieces,
    with_tickets,
)
from cyclelens.operators.statistics import coalesce_partitions
from cyclelens.session import run_concurrently, register_module_by_value
from cyclelens.sources.storage import checkpoint

# As in MLlib, bin edges are quantiles of a sample of this many rows. Histograms are then built from all rows.
_BINS, _EDGE_DRAWS = 32, 10_000
_BLOCK_ROWS = 32_768
_TASK_ROWS = 1_000_000
_TASK_TREES = 50
# A task processes several blocks at once. A node with at least this many of their rows is dense and counted separately.
_BLOCKS_AT_ONCE, _CROWD_ROWS = 8, 4096
# Once a node holds this fraction of the rows, comparing a full column is cheaper than gathering its rows by index.
_MASK_SHARE = 0.06
# Poisson(1) bootstrap weights: a row's weight is the number of CDF thresholds that its uniform 16-bit draw reaches.
_COPY_STEPS = np.round(
    np.cumsum([65_536 / math.e / math.factorial(k) for k in range(8)])
).astype(np.uint16)
_COPIES = _COPY_STEPS.searchsorted(np.arange(65_536), side="right").astype(np.uint8)
_EACH_BIN = np.ones(_BINS)
# Once a node holds this fraction of a bootstrap sample, counting all other rows twice is cheaper than counting its own.
_BULK_SHARE = 0.3
# This many full rows fit in the CPU cache, and their bootstrap weights sum to less than 65,536.
_CACHED_ROWS = 6000


@dataclass(frozen=True)
class TrainingSubset:
    """A subset of ``row_count`` rows used to train one of several forests.

    ``rows_of`` filters a record batch to the subset, and ``points_of`` extracts its feature matrix.
    """

    rows_of: Callable[[pa.RecordBatch], pa.RecordBatch]
    points_of: Callable[[pa.RecordBatch], np.ndarray]
    class_weights: Sequence[float]
    row_count: int


def _compute_bin_edges(
    rows: DataFrame, subsets: Sequence[TrainingSubset], seed: int
) -> list[np.ndarray]:
    """Compute each subset's bin edges. One sample, drawn at the smallest subset's rate, covers all subsets."""
    fractions = [_EDGE_DRAWS / subset.row_count for subset in subsets]
    pool = rows.withColumn("draw", RandomDraws(seed, ("id",)).uniform("edges")).filter(
        F.col("draw") < max(fractions)
    )
    (pool_batch,), edges = pool.toArrow().combine_chunks().to_batches(), []
    for subset, fraction in zip(subsets, fractions):
        sample = subset.rows_of(
            pool_batch.filter(pc.less(pool_batch["draw"], fraction))
        )
        points = subset.points_of(sample)
        weights = np.take(np.array(subset.class_weights, float), sample["label"])
        edges.append(
            bin_edges(
                pa.FixedSizeListArray.from_arrays(points.ravel(), points.shape[1]),
                _BINS,
                weights,
            )
        )
    return edges


def _random_draws(tree: int, ticket: int, size: int) -> np.ndarray:
    """Return a uniform 16-bit draw for each row of a block, seeded by the tree and the block's ``ticket``."""
    return (
        np.random.PCG64([tree, ticket % 2**64])
        .random_raw(math.ceil(size / 4))
        .view(np.uint16)[:size]
    )


def _bootstrap_weights(tree: int, ticket: int, size: int) -> np.ndarray:
    """Return how many times each row of a block appears in a tree's bootstrap sample."""
    return take_unchecked(_COPIES, _random_draws(tree, ticket, size))


def _listed(selection: np.ndarray) -> np.ndarray:
    return np.flatnonzero(selection) if selection.dtype == bool else selection


def _split_rows(
    selection: np.ndarray, column: np.ndarray, split_bin: int
) -> list[np.ndarray]:
    """Split rows into left and right children. Large selections stay boolean masks; small ones become indices."""
    if selection.dtype != bool:
        is_right = column.take(selection) > split_bin
        return [selection.compress(~is_right), selection.compress(is_right)]
    right = selection & (column > split_bin)
    min_mask_rows = max(_CROWD_ROWS, _MASK_SHARE * len(column))
    return [
        mask if np.count_nonzero(mask) >= min_mask_rows else _listed(mask)
        for mask in (selection ^ right, right)
    ]


def _route_rows_to_leaves(
    cells: np.ndarray, is_sampled: np.ndarray, columns: np.ndarray, bins: np.ndarray
) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Route sampled rows to a tree's leaves. Return each dense node's rows, then the other rows and their nodes."""
    dense, rows, node = {0: is_sampled}, np.zeros(0, np.intp), np.zeros(0, np.intp)
    for level_columns, level_bins in tree_levels(columns, bins):
        descend_one_level(cells, rows, node, level_columns * cells.shape[1], level_bins)
        parents, dense, sparse = dense, {}, {}
        for parent, selection in parents.items():
            for child, child_rows in enumerate(
                _split_rows(
                    selection, cells[level_columns[parent]], level_bins[parent]
                ),
                2 * parent,
            ):
                (dense if len(child_rows) >= _CROWD_ROWS else sparse)[
                    child
                ] = child_rows
        if sparse:
            rows = np.concatenate([rows, *sparse.values()])
            node = np.append(
                node, np.repeat(list(sparse), list(map(len, sparse.values())))
            )
    return (
        {dense_node: _listed(selection) for dense_node, selection in dense.items()},
        rows,
        node,
    )


def _dense_node_histogram(
    cells: np.ndarray, rows: np.ndarray, copies: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sum bootstrap weights by feature, class and bin. Feature pairs share a pass by marginalising joint counts."""
    weights = copies.astype(float)
    class_offsets = take_unchecked(cells[-1], rows) * np.uint8(_BINS)
    counts = []
    for first, *second in batched(columns, 2):
        slots = take_unchecked(cells[first], rows) + class_offsets
        if second:
            slots = slots * np.uint16(_BINS) + take_unchecked(cells[second[0]], rows)
            joint = np.bincount(slots, weights, 2 * _BINS**2).reshape(2, _BINS, _BINS)
            counts += [joint @ _EACH_BIN, _EACH_BIN @ joint]
        else:
            counts.append(np.bincount(slots, weights, 2 * _BINS).reshape(2, _BINS))
    return np.array(counts, np.uint32)


def _tree_histograms(
    cells: np.ndarray,
    copies: np.ndarray,
    columns: np.ndarray,
    bins: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Compute a tree's bootstrap-weighted leaf histograms, indexed by candidate feature, node, class and bin."""
    dense, rows, node = _route_rows_to_leaves(cells, copies > 0, columns, bins)
    counts = np.zeros((*candidates.shape, 2, _BINS), np.uint32)
    base_slots = (2 * node + cells[-1].take(rows)) * _BINS
    weights = copies.take(rows).astype(np.uint32)
    for column_offsets, histogram in zip(candidates * cells.shape[1], counts):
        indices = column_offsets.take(node)
        indices += rows
        np.add.at(
            histogram.ravel(),
            np.add(base_slots, cells.take(indices), out=indices),
            weights,
        )
    for dense_node, node_rows in dense.items():
        counts[:, dense_node] = _dense_node_histogram(
            cells,
            node_rows,
            take_unchecked(copies, node_rows),
            candidates[:, dense_node],
        )
    return counts


def _runs(size: int) -> Iterator[slice]:
    return (
        slice(start, start + _CACHED_ROWS) for start in range(0, size, _CACHED_ROWS)
    )


def _root_histograms(cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a block's bootstrap-weighted root histograms, indexed by feature, (class, bin) and tree."""
    # Pack four trees into each 64-bit word so that one addition updates all four.
    weights = np.pad(weights, ((0, -(num_trees := len(weights)) % 4), (0, 0)))
    counts = np.zeros((len(cells) - 1, 2 * _BINS, len(weights)), np.uint32)
    for chunk in _runs(cells.shape[1]):
        words = weights[:, chunk].T.astype(np.uint16, order="C").view(np.uint64)
        for slots, histogram in zip(
            cells[:-1, chunk] + cells[-1, chunk] * np.uint8(_BINS), counts
        ):
            order = slots.argsort(kind="stable")
            bounds = take_unchecked(slots, order).searchsorted(
                np.arange(2 * _BINS + 1, dtype=np.uint8)
            )
            (nonempty,) = (bounds[:-1] < bounds[1:]).nonzero()
            histogram[nonempty] += np.add.reduceat(
                words.take(order, axis=0), bounds[nonempty]
            ).view(np.uint16)
    return counts[..., :num_trees]


def _is_outside_node(
    cells: np.ndarray, columns: np.ndarray, bins: np.ndarray, node: int
) -> np.ndarray:
    """Return a mask of the rows that do not reach the given leaf node."""
    is_outside = np.zeros(cells.shape[1], bool)
    heap_index = len(columns) + node
    while heap_index:
        heap_index, is_right = divmod(heap_index - 1, 2)
        is_outside |= (np.less_equal if is_right else np.greater)(
            cells[columns[heap_index]], bins[heap_index]
        )
    return is_outside


def _update_sparse_histograms(
    rows: np.ndarray,
    copies: np.ndarray,
    levels: Sequence[tuple],
    candidates: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Route a small row-major chunk through a tree and add its bootstrap weights to ``counts`` in place."""
    row_offsets = np.arange(0, rows.size, rows.shape[1])
    node = np.zeros(len(rows), np.intp)
    for level in levels:
        descend_one_level(rows, row_offsets, node, *level)
    base_slots = (2 * node + rows[:, -1]) * _BINS
    weights = copies.astype(np.uint32)
    for columns, histogram in zip(candidates, counts):
        indices = take_unchecked(columns, node)
        indices += row_offsets
        np.add.at(
            histogram.ravel(),
            np.add(base_slots, take_unchecked(rows, indices), out=indices),
            weights,
        )


@dataclass(frozen=True)
class _PartialForest:
    """A partially trained forest: the split feature and highest left-child bin for each tree and node.

    ``bulks`` maps a tree to its dominant node, if it has one: a leaf holding a large fraction of its bootstrap sample.
    """

    seed: int
    width: int
    class_weights: np.ndarray
    columns: np.ndarray
    bins: np.ndarray
    bulks: Mapping[int, int] = field(default_factory=dict)

    def candidates(
        self, tree: int, nodes: np.ndarray | slice | int = slice(None)
    ) -> np.ndarray:
        """Sample candidate split features for all or selected nodes of a tree's next level, one row per candidate."""
        num_nodes = self.columns.shape[1] + 1
        sort_keys = np.random.default_rng(
            [self.seed % 2**64, tree, num_nodes]
        ).random((num_nodes, self.width))
        return (
            sort_keys[nodes].argsort()[..., : math.ceil(math.sqrt(self.width))].T.copy()
        )

    def blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's seed (``ticket``) and its binned features and labels in column-major layout."""
        for block_seed, packed in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            yield block_seed.as_py(), np.frombuffer(
                packed.as_buffer(), np.uint8
            ).reshape(self.width + 1, -1)

    def count_whole(
        self, trees: Sequence[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each tree's root histogram for one partition, indexed by feature, class and bin."""
        counts = np.zeros((self.width, 2 * _BINS, len(trees)), np.uint32)
        for block_seed, cells in self.blocks(batches):
            counts += _root_histograms(
                cells,
                np.array(
                    [
                        _bootstrap_weights(tree, block_seed, cells.shape[1])
                        for tree in trees
                    ]
                ),
            )
        for i, tree in enumerate(trees):
            yield pa.record_batch(
                {"tree": [tree], "nodes": [[0]], "counts": [counts[..., i].tobytes()]}
            )

    def count(
        self, trees: Sequence[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each tree's non-empty ``nodes`` and their partial histograms by candidate feature, node, class and bin.

        A dominant node's entry counts the rows outside it, for later subtraction from the root histogram.
        """
        candidates = [self.candidates(tree) for tree in trees]
        counts = np.zeros((len(trees), *candidates[0].shape, 2, _BINS), np.uint32)
        for blocks in batched(self.blocks(batches), _BLOCKS_AT_ONCE):
            cells = np.hstack([block for _, block in blocks])
            row_major = blocked_transpose(cells) if self.bulks else None
            for tree, tree_candidates, tree_counts in zip(trees, candidates, counts):
                draws = np.concatenate(
                    [
                        _random_draws(tree, block_seed, block.shape[1])
                        for block_seed, block in blocks
                    ]
                )
                columns = np.intp(self.columns[tree])
                bins = self.bins[tree]
                dominant = self.bulks.get(tree)
                if dominant is None:
                    tree_counts += _tree_histograms(
                        cells,
                        take_unchecked(_COPIES, draws),
                        columns,
                        bins,
                        tree_candidates,
                    )
                    continue
                outside = np.flatnonzero(
                    _is_outside_node(cells, columns, bins, dominant)
                    & (draws >= _COPY_STEPS[0])
                )
                weights = take_unchecked(_COPIES, take_unchecked(draws, outside))
                levels = tree_levels(columns, bins)
                tree_counts[:, dominant] += _dense_node_histogram(
                    cells, outside, weights, tree_candidates[:, dominant]
                )
                for chunk in _runs(len(outside)):
                    _update_sparse_histograms(
                        row_major.take(outside[chunk], axis=0),
                        weights[chunk],
                        levels,
                        tree_candidates,
                        tree_counts,
                    )
        for tree, tree_counts in zip(trees, counts):
            nodes = np.flatnonzero(tree_counts[0].any(axis=(1, 2)))
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "nodes": [nodes],
                    "counts": [tree_counts[:, nodes].tobytes()],
                }
            )

    def choose(
        self, root_counts: Mapping[int, np.ndarray], parts: pa.Table
    ) -> pa.Table:
        """Return a tree's best next splits, each child's class 1 probability and the dominant child (``bulk``).

        Unsplit nodes send all rows left. ``root_counts`` holds root histograms for each dominant node's candidates.
        """
        candidates = self.candidates(tree := parts["tree"][0].as_py())
        active = np.unique(pc.list_flatten(parts["nodes"]).to_numpy())
        if tree in self.bulks:
            active = np.union1d(active, [self.bulks[tree]])
        counts = np.zeros((len(candidates), len(active), 2, _BINS), np.int64)
        for part_nodes, packed in zip(parts["nodes"], parts["counts"]):
            idx = np.searchsorted(active, part_nodes.values.to_numpy())
            counts[:, idx] += np.frombuffer(packed.as_buffer(), np.uint32).reshape(
                len(counts), len(idx), 2, _BINS
            )
        if tree in self.bulks:
            idx = np.searchsorted(active, self.bulks[tree])
            counts[:, idx] = root_counts[tree] - counts[:, idx]
        left = counts.transpose(2, 1, 0, 3).cumsum(axis=-1)
        child_counts = np.stack([left, left[..., -1:] - left], axis=1).reshape(
            2, 2, len(active), len(counts) * _BINS
        )
        normal, anomalous = child_counts * self.class_weights[:, None, None, None]
        probs = anomalous / np.maximum(normal + anomalous, np.finfo(float).tiny)
        impurity = (normal * probs).sum(axis=0)
        no_split = _BINS - 1
        nodes = np.arange(candidates.shape[1])
        best = np.full(len(nodes), no_split)
        child_probs = np.zeros((len(nodes), 2))
        best[active] = np.where(
            impurity.min(axis=1) < impurity[:, no_split],
            impurity.argmin(axis=1),
            no_split,
        )
        child_probs[active] = probs[:, np.arange(len(active)), best[active]].T
        level = {
            "columns": candidates[best // _BINS, nodes],
            "bins": best % _BINS,
            "shares": child_probs,
        }
        sizes = child_counts[:, :, np.arange(len(active)), best[active]].sum(axis=0)
        side, parent = divmod(sizes.argmax(), len(active))
        dominant = pa.array(
            [
                (
                    2 * active[parent] + side
                    if sizes.max() >= _BULK_SHARE * sizes.sum()
                    else None
                )
            ],
            pa.int64(),
        )
        return pa.table(
            {
                "tree": [tree],
                "bulk": dominant,
                **{name: [values.ravel()] for name, values in level.items()},
            }
        )

    def scan(
        self, blocks: DataFrame, count: Callable, merge: Callable, fields: str
    ) -> pa.Table:
        """Run ``count`` on each partition and ``merge`` the results into one row of ``fields`` per tree."""
        groups = batched(range(len(self.columns)), _TASK_TREES)
        schema = "tree bigint, nodes array<bigint>, counts binary"
        partials = reduce(
            DataFrame.union,
            (blocks.mapInArrow(partial(count, trees), schema) for trees in groups),
        )
        merged = partials.groupBy("tree").applyInArrow(
            lambda parts: merge(parts), f"tree bigint, {fields}"
        )
        return merged.toArrow().sort_by("tree").drop_columns("tree")

    def wholes(self, blocks: DataFrame) -> np.ndarray:
        """Compute the root histograms over all blocks, indexed by tree, feature, class and bin."""

        def sum_histograms(parts: pa.Table) -> pa.Table:
            counts = sum(
                np.frombuffer(packed.as_buffer(), np.uint32).astype(np.int64)
                for packed in parts["counts"]
            )
            return pa.table({"tree": parts["tree"][:1], "counts": [counts]})

        (counts,) = self.scan(
            blocks, self.count_whole, sum_histograms, "counts array<bigint>"
        ).columns
        return to_matrix(counts).reshape(-1, self.width, 2, _BINS)

    def grow(
        self, blocks: DataFrame, root_counts: np.ndarray
    ) -> tuple[_PartialForest, np.ndarray]:
        """Grow every tree by one level. Return the new forest and each leaf's class 1 probability."""
        choose = partial(
            self.choose,
            {
                tree: root_counts[tree, self.candidates(tree, node)]
                for tree, node in self.bulks.items()
            },
        )
        fields = "bulk bigint, columns array<bigint>, bins array<bigint>, shares array<double>"
        dominant_col, *level = self.scan(blocks, self.count, choose, fields).columns
        dominant = {
            tree: node
            for tree, node in enumerate(dominant_col.to_pylist())
            if node is not None
        }
        columns, bins, probs = map(to_matrix, level)
        columns = np.hstack([self.columns, columns.astype(self.columns.dtype)])
        return (
            replace(
                self,
                columns=columns,
                bins=np.hstack([self.bins, bins.astype(np.uint8)]),
                bulks=dominant,
            ),
            probs,
        )


@dataclass(frozen=True)
class HistogramForest:
    """A fitted forest: each tree's split features and thresholds in heap order, and class 1 probability per leaf."""

    columns: list[list[int]]
    cuts: list[list[float]]
    shares: list[list[float]]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        trees: int,
        depth: int,
        class_weights: Sequence[float],
        row_count: int,
        seed: int,
    ) -> HistogramForest:
        """Fit a forest on ``row_count`` points (``id``, 0/1 ``label``, ``features``), using one scan per level."""
        full_set = TrainingSubset(
            lambda batch: batch,
            lambda batch: to_matrix(batch["features"]),
            class_weights,
            row_count,
        )
        return cls.fit_together(
            points.select("id", "label", "features"), [full_set], trees, depth, seed
        )[0]

    @classmethod
    def fit_together(
        cls,
        rows: DataFrame,
        subsets: Sequence[TrainingSubset],
        trees: int,
        depth: int,
        seed: int,
    ) -> list[HistogramForest]:
        """Fit one forest per subset of ``rows`` (``id``, 0/1 ``label``, ...). Results match fitting each separately."""
        rows = rows.withColumn("label", F.col("label").cast("byte"))
        edges = _compute_bin_edges(rows, subsets, seed)
        num_partitions = [
            math.ceil(subset.row_count / _TASK_ROWS) for subset in subsets
        ]

        def bin_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, subset in enumerate(subsets):
                    if len(subset_rows := subset.rows_of(batch)):
                        binned = binned_pieces(
                            subset_rows,
                            subset.points_of(subset_rows),
                            edges[i],
                            num_partitions[i],
                        )
                        yield binned.append_column(
                            "subset_no", pa.array([i] * len(binned))
                        )

        binned_df = with_tickets(rows, seed).mapInArrow(
            bin_subsets, f"{PIECE}, subset_no bigint"
        )
        binned_df = checkpoint(binned_df) if len(subsets) > 1 else binned_df

        def fit_subset(i: int) -> HistogramForest:
            blocks = coalesce_partitions(
                blocks_of_pieces(
                    binned_df.filter(f"subset_no = {i}"), num_partitions[i], _BLOCK_ROWS
                )
            )
            num_features = len(edges[i])
            weights = np.array(subsets[i].class_weights, float)
            empty = np.zeros((trees, 0), np.uint8)
            roots = dict.fromkeys(range(trees), 0)
            forest = _PartialForest(
                seed,
                num_features,
                weights,
                empty.astype(np.min_scalar_type(num_features)),
                empty,
                roots,
            )
            root_counts = forest.wholes(blocks)
            for _ in range(depth):
                forest, probs = forest.grow(blocks, root_counts)
            return cls(
                forest.columns.tolist(),
                edges[i][forest.columns, forest.bins].tolist(),
                probs.tolist(),
            )

        return run_concurrently(
            rows.sparkSession, *(partial(fit_subset, i) for i in range(len(subsets)))
        )

    def voter(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function that maps a feature matrix to class 1 probabilities."""
        columns = np.array(self.columns, np.intp)
        thresholds = np.array(self.cuts)
        probs = np.array(self.shares)
        return lambda points: sum_leaf_values(points, columns, thresholds, probs) / len(
            probs
        )

    def vote(self, features: Column | str) -> Column:
        """Return the class 1 probability averaged over all trees."""
        predict_proba = self.voter()

        @F.arrow_udf("double")
        def forest_vote(vectors: pa.Array) -> pa.Array:
            return pa.array(predict_proba(to_matrix(vectors)))

        return forest_vote(features)


register_module_by_value(__name__)
