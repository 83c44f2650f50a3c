"""Tests for PCA, clustering, isolation forest, feature selection and sketches, using NumPy and synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclelens.ml.clustering import with_regime_names, with_clusters
from cyclelens.ml.components import PrincipalComponents
from cyclelens.ml.isolation import IsolationForest
from cyclelens.ml.selection import select_features
from cyclelens.operators.indicators import with_indicators
from cyclelens.queries import features, labels, models, preparation, reports
from cyclelens.sources.tables import literal_table, load_history
from tests.helpers import MEASURES, to_pandas_by_cycle, history, standard_scale_pandas

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir"]


def cluster_quality(points, cluster_ids):
    """Return the fraction of points nearest their own centroid, unexplained variance ratio and centroid distances."""
    centroids = points.groupby(cluster_ids).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    unexplained_ratio = (assigned_distances**2).mean() / points.var(ddof=0).sum()
    return (
        (distances.argmin(axis=1) == cluster_ids).mean(),
        unexplained_ratio,
        assigned_distances,
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_pca_matches_numpy_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = standard_scale_pandas(history(data_dir)[MEASURES]).to_numpy()
    _, singular_values, right_vectors = np.linalg.svd(points, full_matrices=False)
    axes = right_vectors[:5].T
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(5)])
    np.testing.assert_allclose(
        to_pandas_by_cycle(models.principal_components(spark, data_dir)),
        points @ axes,
        atol=1e-8,
    )
    variance_ratios = (
        models.component_variance(spark, data_dir).toPandas().variance_share
    )
    np.testing.assert_allclose(
        variance_ratios, singular_values[:5] ** 2 / (singular_values**2).sum()
    )


def test_zero_variance_components_project_to_zero(spark):
    collinear_df = spark.range(5).selectExpr("id as a", "-2 * id as b", "7 as c")
    pca = PrincipalComponents.fit(collinear_df, ["a", "b", "c"])
    assert pca.variance_shares == pytest.approx([1, 0, 0])
    assert {
        tuple(row)
        for row in pca.transform(collinear_df).select(pca.names[1:]).collect()
    } == {(0, 0)}


def test_equipment_clusters_are_compact_and_deterministic(spark, medium_dir):
    inputs = history(medium_dir)[MEASURES[:60]]
    actual = to_pandas_by_cycle(models.equipment_clusters(spark, medium_dir))
    nearest_fraction, unexplained_ratio, distances = cluster_quality(
        inputs.fillna(inputs.mean()), actual.equipment_cluster
    )
    assert (
        set(actual.equipment_cluster) == {0, 1, 2}
        and nearest_fraction >= 0.99
        and unexplained_ratio <= 0.1
    )
    np.testing.assert_allclose(actual.centre_distance, distances)
    assert actual.equipment_cluster.equals(
        to_pandas_by_cycle(
            models.equipment_clusters(spark, medium_dir)
        ).equipment_cluster
    )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_rare_distinct_points_form_separate_clusters(spark, distinct):
    df = spark.range(500).selectExpr(
        "id as cycle_id", f"if(id < {distinct}, pow(id, 9), 0D) as x"
    )
    clustered_df = (
        with_clusters(df, F.array("x"), 4, "cluster").select("x", "cluster").distinct()
    )
    assert [row.cluster for row in clustered_df.orderBy("x").collect()] == list(
        range(distinct)
    )


@pytest.mark.parametrize(("size", "distinct"), [(1, 1), (3, 3), (30, 1)])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, size, distinct):
    df = spark.range(size).selectExpr("id as cycle_id", f"double(id % {distinct}) as x")
    clustered_df = with_clusters(df, F.array("x", "x", "x", "x"), 4, "cluster")
    assert {(row.x, row.cluster) for row in clustered_df.collect()} == {
        (i, i) for i in range(distinct)
    }


def test_operating_regimes_form_compact_clusters(spark, medium_dir):
    indicators = to_pandas_by_cycle(features.waste_indicators(spark, medium_dir))[
        ["energy_efficiency", "process_stability"]
    ]
    inputs = history(medium_dir)[
        ["avg_vfd_temperature_mean", "vfd_temperature_variance_mean"]
    ].join(indicators)
    actual = to_pandas_by_cycle(labels.operating_regimes(spark, medium_dir))
    nearest_fraction, unexplained_ratio, _ = cluster_quality(
        standard_scale_pandas(inputs), actual.operational_regime
    )
    assert (
        set(actual.operational_regime) == {0, 1, 2, 3}
        and nearest_fraction >= 0.95
        and unexplained_ratio <= 0.6
    )
    means = indicators.groupby(actual.operational_regime).transform("mean")
    conditions = [(means > 0.7).all(axis=1), means.process_stability < 0.4]
    expected = np.select(conditions, ["optimal", "high_waste"], "normal")
    assert (actual.operational_regime_name == expected).all()
    profiles = (
        labels.regime_profiles(spark, medium_dir)
        .toPandas()
        .set_index("operational_regime")
    )
    np.testing.assert_allclose(
        profiles.loc[actual.operational_regime, ["mean_efficiency", "mean_stability"]],
        means,
    )


def test_regime_names_use_first_matching_rule_and_treat_missing_scores_as_neutral(
    spark,
):
    rows = [
        (0, 0.8, 0.8, 0.9),
        (1, 0.3, 0.8, 0.7),
        (2, 0.3, 0.8, 0.1),
        (3, 0.7, 0.9, None),
    ]
    schema = (
        "operational_regime int, energy_efficiency double, "
        "overall_process_stability double, waste_prediction_score double"
    )
    regimes_df = literal_table(spark, rows, schema)
    assert [row[-1] for row in with_regime_names(regimes_df).collect()] == [
        "optimal",
        "high_waste",
        "inefficient",
        "normal",
    ]
    assert {
        row[-1]
        for row in with_regime_names(regimes_df.select("operational_regime")).collect()
    } == {"normal"}


def test_isolation_forest_scores_outliers_highest_regardless_of_partitioning(spark):
    matrix = np.vstack(
        [
            np.random.default_rng(5).normal(size=(3000, 3)),
            [[9, 9, 0], [0, -12, 6], [7, -7, 7]],
        ]
    )
    points_df = literal_table(
        spark, enumerate(matrix.tolist()), "id bigint, features array<double>"
    )
    forest = IsolationForest.fit(points_df)
    assert len(forest.cuts) == 100 and forest == IsolationForest.fit(
        points_df.repartition(3)
    )
    scores = points_df.select(forest.score("features").alias("score")).toPandas().score
    assert (
        set(scores.nlargest(3).index) == {3000, 3001, 3002}
        and 0.35 < scores.median() < 0.5
    )


@pytest.mark.parametrize("size", [1, 2, 300])
def test_identical_points_have_neutral_isolation_score(spark, size):
    points_df = spark.range(size).selectExpr("id", "array(1D, 2D) as features")
    scores = (
        points_df.select(IsolationForest.fit(points_df).score("features"))
        .distinct()
        .collect()
    )
    assert [score for (score,) in scores] == [pytest.approx(0.5)]


def test_top_decile_of_isolation_scores_is_labelled_anomalous(spark, medium_dir):
    actual = to_pandas_by_cycle(labels.isolation_anomaly_labels(spark, medium_dir))
    np.testing.assert_allclose(
        actual.anomaly_score,
        actual.iso_score.quantile(0.9) - actual.iso_score,
        atol=1e-12,
    )
    assert (
        actual.is_anomaly == (actual.anomaly_score < 0)
    ).all() and actual.is_anomaly.sum() == len(actual) // 10
    expected_severity = pd.cut(
        actual.anomaly_score,
        [-1, -0.1, 0.1, 1],
        labels=["severe", "moderate", "normal"],
    )
    assert (actual.anomaly_severity == expected_severity).all()
    inputs = standard_scale_pandas(
        history(medium_dir)[
            [name for name in MEASURES[:15] if not name.endswith("_max")]
        ]
    )
    assert (
        actual.is_anomaly[
            (inputs**2).sum(axis=1).nlargest(len(actual) // 100).index
        ].mean()
        >= 0.9
    )


def test_mutual_information_detects_nonlinear_dependence_and_ignores_noise(spark):
    df = spark.range(5000).selectExpr(
        "double(xxhash64(id)) as noise",
        "1D as flat",
        "pow(id - 2500, 2) as curved",
        "-id as a",
        "-id as b",
        "id as y",
    )
    approx_rows, exact_rows = (
        select_features(df, df.columns, "y", 4, exact)
        .orderBy("information_rank")
        .collect()
        for exact in (False, True)
    )
    for actual in (approx_rows, exact_rows):
        assert [(row.measure, row.list_no) for row in actual] == [
            ("a", 3),
            ("b", 4),
            ("curved", 2),
            ("noise", 1),
        ]
    assert [row[1] for row in approx_rows] == pytest.approx(
        [row[1] for row in exact_rows], abs=0.1
    )
    assert [row.mutual_information for row in exact_rows] == pytest.approx(
        [np.log(10), np.log(10), np.log(5), 0], abs=0.02
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_selected_features_have_highest_mutual_information(spark, request, tables):
    def assign_deciles(values):
        return np.searchsorted(values.quantile(np.arange(1, 10) / 10), values)

    def compute_mutual_information(values):
        joint = pd.crosstab(
            assign_deciles(values), assign_deciles(waste), normalize=True
        ).to_numpy()
        marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0)
        return (
            joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
        ).sum()

    data_dir = request.getfixturevalue(tables)
    measures = history(data_dir)[MEASURES]
    waste = to_pandas_by_cycle(features.waste_indicators(spark, data_dir)).iloc[:, 1]
    expected = (
        measures.fillna(measures.mean()).fillna(0).apply(compute_mutual_information)
    )
    estimated = (
        preparation.select_informative_features(spark, data_dir)
        .orderBy("information_rank")
        .toPandas()
    )
    for reference in (expected[estimated.measure], expected.nlargest(20)):
        np.testing.assert_allclose(estimated.mutual_information, reference, atol=0.05)
    cycles_df = with_indicators(load_history(spark, data_dir))
    exact_df = select_features(
        cycles_df, MEASURES, "predicted_material_waste", exact=True
    )
    actual = exact_df.orderBy("information_rank").toPandas()
    np.testing.assert_allclose(
        actual.mutual_information, expected[actual.measure], atol=1e-9
    )
    np.testing.assert_allclose(
        actual.mutual_information, expected.nlargest(20), atol=1e-9
    )


@pytest.mark.parametrize("tables", [*DATA_DIR_FIXTURES, "empty_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cycles = history(data_dir)
    estimates = reports.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(MEASURES)
    for measure, percentile, count, estimate in estimates:
        values = cycles[measure].dropna()
        assert count == len(values) and (estimate is None) == (count == 0)
        tolerance = 0.001 * count + 1
        assert (
            (values < estimate).sum() - tolerance
            <= percentile / 100 * count
            <= (values <= estimate).sum() + tolerance
        )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_cardinality_is_within_tolerance_and_other_stats_are_exact(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    unpivoted = history(data_dir).melt("station_id", MEASURES, "measure")
    expected = unpivoted.groupby(["station_id", "measure"]).value.agg(
        ["count", "size", "nunique"]
    )
    actual = reports.approx_column_cardinality(spark, data_dir).toPandas()
    actual = actual.set_index(["station_id", "measure"]).sort_index()
    assert (actual.value_count == expected["count"]).all() and (
        actual.value_count + actual.n_missing == expected["size"]
    ).all()
    assert (
        actual.stuck == ((expected["count"] > 1) & (expected["nunique"] == 1))
    ).all()
    np.testing.assert_allclose(actual.distinct_estimate, expected["nunique"], rtol=0.05)


@pytest.mark.parametrize(
    "query",
    [
        models.principal_components,
        models.equipment_clusters,
        labels.operating_regimes,
        labels.isolation_anomaly_labels,
        reports.approx_column_cardinality,
        preparation.stratified_split_and_folds,
        preparation.approx_anomaly_neighbours,
        preparation.remove_tomek_links,
        preparation.oversample_minority,
        preparation.append_targeted_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
