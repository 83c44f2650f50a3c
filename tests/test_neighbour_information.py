"""Test the k-NN mutual information estimator against brute force and known values."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cyclelens.functions.planar import MAX_DISTANCE, KDTree2D
from cyclelens.ml.neighbour_information import (
    JointSamples,
    digamma,
    neighbour_information,
)
from cyclelens.plans.engineering import choose_features
from cyclelens.queries.preparation import knn_feature_information
from cyclelens.sources.storage import list_matching_names, shared_folder
from cyclelens.sources.tables import history_path, nullify_non_finite
from tests.helpers import MEASURES, history, report

DIGAMMA = (
    np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, 5000))]) - np.euler_gamma
)


def brute_force(x, y, k=3):
    x_distances = np.abs(x[:, None] - x)
    y_distances = np.abs(y[:, None] - y)
    radii = np.partition(np.maximum(x_distances, y_distances), k)[:, [k]]
    counts_with_self = (x_distances < radii).sum(axis=1), (y_distances < radii).sum(
        axis=1
    )
    return max(
        0.0,
        DIGAMMA[len(x)]
        + DIGAMMA[k]
        - sum(DIGAMMA[counts].mean() for counts in counts_with_self),
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 400),
    st.integers(1, 9),
    st.sampled_from([2, 50, 10**15]),
    st.sampled_from([MAX_DISTANCE, 3, 10**13]),
)
def test_kd_tree_distances_match_brute_force(size, k, spread, limit):
    rng = np.random.default_rng(size)
    points, queries = (
        rng.integers(-spread, spread, (2, count)) // [[1], [7]] for count in (size, 50)
    )
    distances = np.abs(queries[:, :, None] - points[:, None]).max(axis=0)
    expected = np.sort(np.hstack([distances, np.full((50, k), MAX_DISTANCE)]))[
        :, :k
    ].clip(max=limit)
    assert (
        KDTree2D(points, k).distances(queries, np.full(50, limit)) == expected
    ).all()


def test_digamma_matches_harmonic_sums(spark):
    values = spark.range(1, 3000).select(digamma(F.col("id"))).toPandas().iloc[:, 0]
    np.testing.assert_allclose(values, DIGAMMA[1:3000], rtol=0, atol=1e-12)


@pytest.fixture(scope="module")
def table(spark):
    rng, size = np.random.default_rng(7), 1500
    target, noise = rng.normal(size=(2, size))
    columns = {
        "correlated": 0.8 * target + 0.6 * noise,
        "constant": np.full(size, 3.0),
        "folded": target**2 + 0.1 * noise,
        "unrelated": rng.standard_cauchy(size),
        "mostly missing": np.where(rng.random(size) < 0.6, np.nan, target),
        "empty": np.full(size, np.nan),
        "stepped": np.round(target) + 1e6,
    }
    pdf = pd.DataFrame(
        {
            "cycle_id": rng.permutation(size) * 10**15,
            **columns,
            "y": target,
            "tied": target > 0.5,
        }
    )
    return (
        nullify_non_finite(spark.createDataFrame(pdf.astype({"tied": float})))
        .repartition(3)
        .cache()
    )


@pytest.mark.parametrize(
    ("target", "strip_rows"), [("y", 100_000), ("y", 90), ("tied", 130)]
)
def test_estimate_matches_brute_force_for_any_strip_size(table, target, strip_rows):
    columns = table.columns[1:-2]
    samples = JointSamples.of(table, columns, target, "cycle_id", 42)
    by_column = samples.points.toPandas().groupby("column_no")
    expected = {
        samples.columns[i]: brute_force(rows.x.to_numpy(), rows.y.to_numpy())
        for i, rows in by_column
    }
    actual = dict(
        zip(
            columns,
            neighbour_information(table, columns, target, strip_rows=strip_rows),
        )
    )
    assert actual == pytest.approx(expected | {"constant": 0, "empty": 0}, abs=1e-9)
    if target == "y":
        assert actual["correlated"] == pytest.approx(-np.log(0.6), abs=0.05)
        assert actual["unrelated"] < 0.04 and actual["folded"] > 1


def test_handles_strips_with_fewer_than_k_points(table):
    small_df = table.orderBy("cycle_id").limit(12)
    points = JointSamples.of(
        small_df, ["folded"], "y", "cycle_id", 42
    ).points.toPandas()
    expected = brute_force(points.x.to_numpy(), points.y.to_numpy())
    assert expected > 0 and neighbour_information(
        small_df, ["folded"], "y", strip_rows=1
    ) == pytest.approx([expected])


def test_points_are_processed_in_chunks_without_intermediate_tables(
    spark, table, monkeypatch
):
    monkeypatch.setattr("cyclelens.ml.neighbour_information._POINTS_AT_ONCE", 1)
    # The four copies of a row also get identical noise, so their k-NN radius is 0.
    duplicated_df = table.withColumn(
        "copy", F.expr("explode(sequence(1, if(cycle_id < 2e16, 4, 1)))")
    )
    points = JointSamples.of(
        duplicated_df, ["stepped"], "y", "cycle_id", 42
    ).points.toPandas()
    axis_distances = np.abs(
        [points[name].to_numpy()[:, None] - points[name].to_numpy() for name in "xy"]
    )
    axis_distances[:, *np.diag_indices(len(points))] = MAX_DISTANCE
    neighbour_counts = (
        axis_distances < np.partition(axis_distances.max(axis=0), 2)[:, [2]]
    ).sum(axis=2)
    expected = (
        DIGAMMA[len(points)]
        + DIGAMMA[3]
        - DIGAMMA[neighbour_counts + 1].mean(axis=1).sum()
    )
    tables_before = set(list_matching_names(spark, shared_folder(spark), "table-*"))
    actual = neighbour_information(duplicated_df, ["stepped"], "y", strip_rows=40)
    assert actual == pytest.approx([expected], abs=1e-9)
    assert (
        set(list_matching_names(spark, shared_folder(spark), "table-*"))
        == tables_before
    )


def test_estimate_is_zero_for_too_few_rows_or_constant_target(table):
    assert neighbour_information(table, ["folded"], "constant") == [0]
    assert [
        neighbour_information(table.limit(row_count), ["folded"], "y")
        for row_count in (0, 3)
    ] == [[0], [0]]


def test_query_matches_brute_force_with_independent_noise(spark, medium_dir):
    cycles = history(medium_dir)
    rng = np.random.default_rng(0)
    terms = {
        "tool_wear": (50, 160, 0.6),
        "vibration_level": (1, 2, 0.25),
        "gripper_load_imbalance_mean": (0, 30, 0.15),
    }
    waste = sum(
        weight * (cycles[name].fillna(fill) / cap).clip(upper=1)
        for name, (fill, cap, weight) in terms.items()
    )

    def preprocess(values):
        scaled = values.fillna(values.mean()).to_numpy() / values.fillna(
            values.mean()
        ).std(ddof=0)
        return scaled + 1e-10 * max(1, np.abs(scaled).mean()) * rng.normal(
            size=len(scaled)
        )

    ranked = knn_feature_information(spark, medium_dir).toPandas().set_index("measure")
    assert ranked.index.tolist() == [name for name in MEASURES if name not in terms]
    for name in [
        *ranked.index[::4],
        "cnc_param_mean",
        "conv4_speed_std",
        "peak_operation_force",
    ]:
        expected = (
            brute_force(preprocess(cycles[name]), preprocess(waste))
            if cycles[name].nunique() > 1
            else 0
        )
        assert ranked.mutual_information[name] == pytest.approx(
            expected, abs=1 / len(cycles) ** 0.5
        )
    assert (
        ranked.information_rank
        == ranked.mutual_information.rank(ascending=False, method="first")
    ).all()
    assert (ranked.selected == (ranked.information_rank <= 20)).all()


@pytest.mark.parametrize("neighbours", [True, False])
def test_feature_selection_skips_excluded_columns_and_writes_top_features(
    spark, small_dir, tmp_path, neighbours
):
    target = "vfd1_temperature_mean"
    excluded = "vfd1_temperature_max"
    choose_features(
        spark, history_path(small_dir), str(tmp_path), target, [excluded], 5, neighbours
    )
    ranks = {
        row["measure"]: row["information_rank"]
        for row in report(tmp_path, "information")
    }
    assert (
        set(ranks) == set(MEASURES) - {target, excluded}
        and ranks["avg_vfd_temperature_mean"] <= 5
    )
    selected = (tmp_path / "selected_features.txt").read_text().splitlines()
    assert selected == [name for name in MEASURES if ranks.get(name, 99) <= 5]
