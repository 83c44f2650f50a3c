"""Tests for vectorized traversal of tree ensembles."""

import numpy as np
import pytest

from cyclelens.functions import matrices


@pytest.mark.parametrize("paths", [1, 200, 32_000])
def test_sum_leaf_values_is_independent_of_batch_size(monkeypatch, paths):
    monkeypatch.setattr(matrices, "_PATHS_AT_ONCE", paths)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(41, 5)).round(1)
    columns = rng.integers(5, size=(20, 7))
    thresholds = rng.normal(size=(20, 7)).round(1)
    leaf_values = rng.random((20, 8))
    expected = np.zeros(41)
    for row, tree in np.ndindex(41, 20):
        node = 0
        while node < 7:
            node = (
                2 * node
                + 1
                + int(points[row, columns[tree, node]] > thresholds[tree, node])
            )
        expected[row] += leaf_values[tree, node - 7]
    assert (
        matrices.sum_leaf_values(points, columns, thresholds, leaf_values).tolist()
        == expected.tolist()
    )
