"""Arrow batches as NumPy matrices, for the arithmetic that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclelens.session import register_module_by_value

# So many pairs of a point and a tree descend together, which keeps them and their points in the processor's cache.
_PATHS_AT_ONCE = 32_000
_STRIP = 1000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays, as a matrix with a row per array."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """A copy of a matrix of few, long rows with its axes swapped, made in strips that fit the processor's cache."""
    turned = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(turned), _STRIP):
        turned[start : start + _STRIP] = matrix[:, start : start + _STRIP].copy().T
    return turned


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at flat places that are known to exist, which is a third faster than having NumPy check them."""
    return values.take(places, mode="wrap")


def descend_one_level(
    cells: np.ndarray,
    starts: np.ndarray,
    node: np.ndarray,
    offsets: np.ndarray,
    cuts: np.ndarray,
) -> None:
    """Move each row's ``node``, counted from the left, past one level of a binary tree.

    The value that a node cuts lies in the flat ``cells`` at the row's start plus the node's offset.
    """
    places = take_unchecked(offsets, node)
    places += starts
    is_above = take_unchecked(cells, places) > take_unchecked(cuts, node)
    node += node
    node += is_above


def tree_levels(
    columns: np.ndarray, cuts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The columns and cuts of a heap-ordered tree, level by level."""
    spans = (
        slice(2**level - 1, 2 ** (level + 1) - 1)
        for level in range(len(columns).bit_length())
    )
    return [(columns[span], cuts[span]) for span in spans]


def sum_leaf_values(
    points: np.ndarray, columns: np.ndarray, cuts: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Per point, the sum of the leaves that it reaches in heap-ordered trees, which are given a row each."""
    if not len(leaves):
        return np.zeros(len(points))
    step = max(1, _PATHS_AT_ONCE // len(leaves))
    total = np.zeros(len(points))
    # The trees stand side by side, so that a level's nodes are counted through all of them.
    levels = [
        (own_columns.T.ravel(), own_cuts.T.ravel())
        for own_columns, own_cuts in tree_levels(columns.T, cuts.T)
    ]
    for start in range(0, len(points), step):
        block = np.ascontiguousarray(points[start : start + step])
        starts = np.tile(np.arange(len(block)) * block.shape[1], len(leaves))
        node = np.arange(len(leaves)).repeat(len(block))
        for level in levels:
            descend_one_level(block, starts, node, *level)
        # A running sum adds in the same order however many points there are.
        total[start : start + step] += (
            take_unchecked(leaves, node).reshape(len(leaves), -1).cumsum(axis=0)[-1]
        )
    return total


register_module_by_value(__name__)
