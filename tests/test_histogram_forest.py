"""Tests for the histogram-based random forest used on large tables, with MLlib as the reference."""

import numpy as np
import pyarrow as pa
import pytest

from cyclelens.ml import histogram_forest
from cyclelens.ml.histogram_forest import HistogramForest
from cyclelens.ml.stages import (
    ThresholdModel,
    BalancedForest,
    DeepForest,
    HistogramForestModel,
)
from cyclelens.ml.vectors import with_vector
from cyclelens.sources.tables import literal_table
from tests.helpers import to_pandas_by_cycle, roc_area


@pytest.fixture
def no_table_is_small(spark):
    spark.conf.set(conf_key := "spark.cyclelens.smallForestRows", "0")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="module")
def cycles(spark):
    rng = np.random.default_rng(2)
    features = np.column_stack(
        [rng.normal(size=(4000, 4)), rng.integers(3, size=4000), np.ones(4000)]
    )
    labels = (features[:, 0] + features[:, 1] * features[:, 4] > 2) ^ (
        rng.random(4000) < 0.01
    )
    rows = zip(range(4000), labels.astype(int).tolist(), features.tolist())
    return with_vector(
        literal_table(spark, rows, "cycle_id bigint, label int, features array<double>")
    )


def test_holdout_probabilities_match_mllib(cycles, no_table_is_small):
    train_df = cycles.where("cycle_id < 3000")
    test_df = cycles.where("cycle_id >= 3000")
    models = [
        estimator_cls(trees=60, max_depth=5).fit(train_df)
        for estimator_cls in (DeepForest, BalancedForest)
    ]
    actual, mllib = (
        to_pandas_by_cycle(ThresholdModel().transform(model.transform(test_df)))
        for model in models
    )
    assert (
        isinstance(models[0], HistogramForestModel)
        and (actual.probability - mllib.probability).abs().mean() < 0.05
    )
    assert roc_area(actual.label, actual.probability) == pytest.approx(
        roc_area(mllib.label, mllib.probability), abs=0.02
    )


def test_fit_across_tasks_and_blocks_is_independent_of_row_order(spark, monkeypatch):
    for name, size in {"_BLOCK_ROWS": 70, "_TASK_ROWS": 200, "_TASK_TREES": 2}.items():
        monkeypatch.setattr(histogram_forest, name, size)
    points = spark.range(600).selectExpr(
        "id", "int(id % 10 > 6 or id % 97 = 0) as label", "array(id % 10D) features"
    )
    first, second = (
        HistogramForest.fit(df, 3, 2, [1, 1], 600, 42)
        for df in (points, points.repartition(5))
    )
    assert first == second and len(set(map(tuple, first.shares))) == 3
    assert all(
        thresholds[0] == 6.5 and leaf_probs[2] == 1
        for thresholds, leaf_probs in zip(first.cuts, first.shares)
    )


@pytest.mark.parametrize("crowd_rows", [1, 60, 10_000])
def test_histograms_match_for_large_and_small_nodes_and_omit_empty_nodes(
    monkeypatch, crowd_rows
):
    monkeypatch.setattr(histogram_forest, "_CROWD_ROWS", crowd_rows)
    monkeypatch.setattr(histogram_forest, "_BLOCKS_AT_ONCE", 2)
    rng = np.random.default_rng(4)
    blocks = {
        -size: rng.integers([[32]] * 7 + [[2]], size=(8, size), dtype=np.uint8)
        for size in (301, 250, 9)
    }
    columns = np.array([[3, 0, 5, 1, 6, 2, 4]], np.uint8)
    bins = np.array([[27, 15, 31, 2, 20, 9, 9]], np.uint8)
    forest = histogram_forest._PartialForest(42, 7, np.ones(2), columns, bins)
    candidates = forest.candidates(0)
    expected = np.zeros((3, 8, 2, 32), np.uint32)
    for block_seed, block in blocks.items():
        for row, weight in zip(
            block.T, histogram_forest._bootstrap_weights(0, block_seed, block.shape[1])
        ):
            node = 0
            while node < 7:
                node = 2 * node + 1 + int(row[columns[0, node]] > bins[0, node])
            expected[
                range(3), node - 7, row[-1], row[candidates[:, node - 7]]
            ] += weight

    batch = pa.record_batch(
        {
            "ticket": list(blocks),
            "cells": [block.tobytes() for block in blocks.values()],
        }
    )
    (result,) = next(forest.count([0], [batch])).to_pylist()

    assert (
        result["nodes"] == [0, 1, 2, 3, 4, 5]
        and result["counts"] == expected[:, :6].tobytes()
    )


def test_histograms_count_only_rows_outside_dominant_bin():
    block = np.array([[0] * 990 + [9] * 10, [0] * 990 + [1] * 10], np.uint8)
    forest = histogram_forest._PartialForest(
        42, 1, np.ones(2), np.uint8([[0]]), np.uint8([[4]]), bulks={0: 0}
    )
    expected = np.zeros((1, 2, 2, 32), np.uint32)
    expected[0, :, 1, 9] = histogram_forest._bootstrap_weights(0, 7, 1000)[990:].sum()
    (result,) = next(
        forest.count(
            [0], [pa.record_batch({"ticket": [7], "cells": [block.tobytes()]})]
        )
    ).to_pylist()
    assert result["nodes"] == [0, 1] and result["counts"] == expected.tobytes()


def test_trees_match_whether_dominant_bins_are_counted_or_derived(cycles, monkeypatch):
    for name, size in {
        "_BLOCK_ROWS": 700,
        "_TASK_ROWS": 2000,
        "_CACHED_ROWS": 300,
    }.items():
        monkeypatch.setattr(histogram_forest, name, size)
    points = cycles.selectExpr("cycle_id as id", "label", "features")
    derived = HistogramForest.fit(points, 7, 4, [0.6, 4.0], 4000, 42)
    monkeypatch.setattr(histogram_forest, "_BULK_SHARE", 2)
    assert derived == HistogramForest.fit(points, 7, 4, [0.6, 4.0], 4000, 42)


def test_packed_counts_do_not_overflow_into_adjacent_trees():
    bootstrap_weights = np.uint8([8, 0, 1, 8, 3])[:, None].repeat(32_768, axis=1)
    counts = histogram_forest._root_histograms(
        np.ones((2, 32_768), np.uint8), bootstrap_weights
    )
    assert (
        counts[0, 33].tolist() == bootstrap_weights.sum(axis=1).tolist()
        and counts.sum() == bootstrap_weights.sum()
    )


def test_skewed_split_returns_mask_for_majority_and_indices_for_minority():
    column = np.tile(np.arange(32, dtype=np.uint8), 1000)
    is_sampled = np.arange(len(column)) % 3 > 0
    left_mask, right_indices = histogram_forest._split_rows(is_sampled, column, 30)
    assert left_mask.dtype == bool and (left_mask == is_sampled & (column <= 30)).all()
    assert right_indices.tolist() == np.flatnonzero(is_sampled & (column > 30)).tolist()
