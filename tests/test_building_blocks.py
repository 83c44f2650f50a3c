"""Check sliced series, skew-aware joins and exact quantiles against their single-task equivalents."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cyclelens.ml.scaling import Scaler
from cyclelens.operators import quantiles
from cyclelens.operators.quantiles import exact_quantiles
from cyclelens.operators.series import (
    LookbackWindow,
    SeriesSpec,
    assign_global_positions,
)
from cyclelens.operators.skew import skew_aware_join, top_n_per_group
from cyclelens.sources.tables import literal_table, nullify_non_finite
from tests.helpers import assert_same_rows, physical_plan, robust_scale_pandas


@pytest.fixture(scope="module")
def events(spark):
    """Build events with one hot key, a null key, many rare keys, gaps in the ordering column and null values."""
    rng = np.random.default_rng(1)
    keys = [1] * 150 + [None] * 20 + rng.integers(2, 40, 130).tolist()
    values = [None if rng.random() < 0.2 else float(rng.integers(100)) for _ in keys]
    rows = zip(keys, (rng.permutation(len(keys)) * 7 - 500).tolist(), values)
    return literal_table(
        spark, rows, "key bigint, at bigint, value double"
    ).repartition(5)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that shuffle partition sizes reflect how work is distributed."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("slices", "descending"), [(1, False), (4, True), (120, False)]
)
def test_sliced_series_match_native_windows(
    events, as_if_huge, keys, slices, descending
):
    def window_exprs(window):
        return {
            "previous": F.lag("value").over(window),
            "recent": F.stddev("value").over(window.rowsBetween(-3, 0)),
        }

    value = F.col("value")
    spec = Window.partitionBy(*keys).orderBy(F.desc("at") if descending else "at")
    expected = events.withColumns(
        {
            **window_exprs(spec),
            "so_far": F.sum(value).over(spec),
            "total": F.sum(value).over(Window.partitionBy(*keys)),
        }
    )
    series = SeriesSpec(["at"], keys, descending, slices)
    actual = series.scan(
        events,
        {"so_far": value},
        {"total": value},
        LookbackWindow(window_exprs, 3, ["value"]),
    )
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize("descending", [False, True])
def test_skewed_leading_sort_key_is_split_across_partitions(
    spark, uncoalesced, descending
):
    files = spark.range(4000).selectExpr(
        "if(id % 50 = 0, id, 7) as station", "concat('dump ', id) as path"
    )
    numbered = SeriesSpec(["station", "path"], descending=descending, slices=32).number(
        files, "place"
    )
    assert largest_task_share(numbered) < 0.35
    assert [
        row.place for row in sorted(numbered.collect(), reverse=descending)
    ] == list(range(4000))


def test_global_running_sum_is_null_until_first_non_null_value(spark):
    df = literal_table(
        spark,
        [(at, None if at < 30 else 1.0) for at in range(60)],
        "at bigint, value double",
    )
    sums = dict(
        SeriesSpec(["at"])
        .scan(df, {"sum": F.col("value")})
        .select("at", "sum")
        .collect()
    )
    assert sums == {at: None if at < 30 else at - 29 for at in range(60)}


def test_global_positions_are_consecutive_across_groups(events):
    per_key = SeriesSpec(["at"], ["key"]).number(
        events.dropna(subset=["key"]), "position"
    )
    numbered = assign_global_positions(per_key, ["key"], "position", "row_no").orderBy(
        "key", "at"
    )
    assert [row.row_no for row in numbered.collect()] == list(range(280))


def test_hot_key_series_is_split_across_partitions(spark, uncoalesced):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 10 < 9, -1, id) as key")
    assert (
        largest_task_share(SeriesSpec(["id"], ["key"]).number(skewed_df, "position"))
        < 0.4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_without_broadcast_matches_native_join(
    spark, events, as_if_huge, how
):
    rows = [(1, "a"), (1, "b"), (None, "c"), *zip(range(5, 30), "x" * 25)]
    lookup = literal_table(spark, rows, "key bigint, tag string")
    assert_same_rows(
        skew_aware_join(events, lookup, ["key"], how).collect(),
        events.join(lookup, "key", how).collect(),
    )


def test_skew_aware_join_broadcasts_only_within_size_limit(
    spark, as_if_huge, uncoalesced
):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 9, 1, id) as key"
    )
    lookup = spark.range(30_000).selectExpr("id as key", "string(id) as tag")
    assert "Broadcast" not in physical_plan(skew_aware_join(skewed_df, lookup, ["key"]))

    spark.conf.set("spark.cyclelens.maxBroadcastBytes", "100000")
    hot_key_broadcast_df = skew_aware_join(skewed_df, lookup, ["key"])
    assert (
        len(
            re.findall(
                "BroadcastHashJoin|SortMergeJoin", physical_plan(hot_key_broadcast_df)
            )
        )
        == 2
    )
    assert largest_task_share(hot_key_broadcast_df) < 0.2
    assert "SortMergeJoin" not in physical_plan(
        skew_aware_join(skewed_df, lookup.where("key < 100"), ["key"])
    )


def test_top_n_per_group_limits_rows_before_shuffle(events):
    plan = physical_plan(top_n_per_group(events, ["key"], ["at"], 3, "rank"))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def make_edge_case_columns(size):
    rng = np.random.default_rng(size)
    return pd.DataFrame(
        {
            "normal": rng.normal(size=size),
            "sorted": np.arange(size, dtype=float),
            "heavy_tail": rng.standard_cauchy(size) * 1e6,
            "mostly_equal": np.where(
                rng.random(size) < 0.9, 5.0, rng.normal(size=size)
            ),
            "few_values": rng.integers(3, size=size).astype(float),
            "gappy": np.where(rng.random(size) < 0.4, np.nan, rng.normal(size=size)),
            "nearly_empty": np.where(
                rng.random(size) < 0.8, np.nan, rng.normal(size=size)
            ),
            "empty": np.full(size, np.nan),
        }
    )


@pytest.mark.parametrize(
    ("size", "candidates_per_task"),
    [(1, 10**6), (2, 10**6), (21, 10**6), (60_000, 10**6), (9_000, 50)],
)
def test_quantiles_are_exact(spark, as_if_huge, monkeypatch, size, candidates_per_task):
    monkeypatch.setattr(quantiles, "_CANDIDATES_PER_TASK", candidates_per_task)
    pdf = make_edge_case_columns(size)
    probabilities = [0, 0.001, 0.25, 0.5, 0.85, 0.999, 1]
    df = nullify_non_finite(spark.createDataFrame(pdf))
    actual = pd.DataFrame(exact_quantiles(df, list(pdf), probabilities), dtype=float)
    np.testing.assert_allclose(actual, pdf.quantile(probabilities), rtol=1e-11)


@pytest.mark.parametrize("size", [1, 4, 7, 500])
def test_robust_scaler_matches_pandas_on_imputed_columns(spark, size):
    pdf = make_edge_case_columns(size)
    df = nullify_non_finite(spark.createDataFrame(pdf))
    scaled = [
        row[0] for row in df.select(Scaler.robust(df, list(pdf)).scaled()).collect()
    ]
    np.testing.assert_allclose(scaled, robust_scale_pandas(pdf), atol=1e-12)


def test_per_subset_scalers_match_independent_fits(spark):
    # Sorting makes the folds as different as possible and leaves some of them absent from most batches.
    pdf = make_edge_case_columns(3000)
    df = nullify_non_finite(spark.createDataFrame(pdf))
    conditions = [
        "sorted >= 0",
        "sorted >= 1000",
        "sorted < 1000 or sorted >= 2000",
        "sorted < 3",
        "gappy > 0",
    ]
    *scalers, empty_scaler = Scaler.robust_per_subset(
        df, list(pdf), [*map(F.expr, conditions), F.lit(False)]
    )
    for condition, scaler in zip(conditions, scalers):
        subset = pdf.query(condition)
        scaled = ((subset - scaler.centres) / scaler.scales).fillna(0)
        np.testing.assert_allclose(scaled, robust_scale_pandas(subset), atol=1e-12)
    assert set(empty_scaler.centres) == {0} and set(empty_scaler.scales) == {1}
