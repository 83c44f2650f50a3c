"""Tests for the histogram-based boosted trees used instead of MLlib's on large tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cyclelens.ml.stages import BoostedTrees
from cyclelens.ml.vectors import with_vector
from cyclelens.sources.tables import literal_table
from tests.helpers import to_pandas_by_cycle


@pytest.fixture(scope="module")
def cycles(spark):
    # No feature has more distinct values than bins, so the histogram and MLlib estimators see the same candidate splits.
    rng = np.random.default_rng(5)
    features = rng.integers([200, 50, 3, 1], size=(900, 4)).astype(float)
    labels = (
        np.sin(features[:, 0] / 30)
        + features[:, 1] * features[:, 2] / 40
        + rng.normal(0, 0.1, 900)
    )
    rows = zip(range(900), labels.tolist(), features.tolist())
    return with_vector(
        literal_table(
            spark, rows, "cycle_id bigint, label double, features array<double>"
        )
    )


def fit_as_if_large(estimator, df):
    df.sparkSession.conf.set(conf_key := "spark.cyclelens.smallBoostingRows", "0")
    try:
        return estimator.fit(df)
    finally:
        df.sparkSession.conf.unset(conf_key)


@pytest.mark.parametrize("label", [0.0, -2.5])
def test_constant_label_is_predicted_without_splits(cycles, label):
    model = fit_as_if_large(
        BoostedTrees(trees=2), cycles.withColumn("label", F.lit(label))
    )
    assert set(to_pandas_by_cycle(model.transform(cycles)).prediction) == {
        label
    } and not any(model.featureImportances)
