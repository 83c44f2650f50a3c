"""Test that sampling and augmentation produce the expected sizes and distributions regardless of row order."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclelens.operators.augment import (
    FAULT_TYPES,
    select_source_cycles,
    synthesize_anomalies,
)
from cyclelens.operators.reviews import check_synthetic
from cyclelens.operators.sampling import split_with_folds
from cyclelens.queries import preparation, telemetry
from cyclelens.sources.tables import literal_table, load_history
from tests.helpers import (
    MEASURES,
    assert_share_per_class,
    to_pandas_by_cycle,
    history,
    inspected,
    report,
)


def test_split_and_folds_are_exact_and_shuffled(spark, medium_dir):
    splits = to_pandas_by_cycle(
        preparation.stratified_split_and_folds(spark, medium_dir)
    )
    assert splits.index.equals(inspected(history(medium_dir)).index)
    for name in ("test", "validation"):
        assert_share_per_class(splits, "anomaly_label", name, 0.2)
    assert (splits.fold_no.isna() == (splits.split_name == "test")).all()
    fold_sizes = pd.crosstab(splits.fold_no, splits.anomaly_label)
    assert (
        list(fold_sizes.index) == [0, 1, 2, 3, 4]
        and (fold_sizes.max() - fold_sizes.min() <= 1).all()
    )
    assert (
        pd.Series(np.linspace(0, 1, len(splits)))
        .groupby(splits.split_name.to_numpy())
        .mean()
        .between(0.4, 0.6)
        .all()
    )


@pytest.mark.parametrize(("anomalies", "folds"), [(0, 2), (1, 2), (4, 3)])
def test_small_class_reduces_fold_count_regardless_of_partitioning(
    spark, anomalies, folds
):
    df = spark.range(40).selectExpr("id as cycle_id", f"int(id < {anomalies}) as label")
    first, second = (
        to_pandas_by_cycle(split_with_folds(df.repartition(n), {"test": 0.2}, "label"))
        for n in (1, 7)
    )
    assert first.equals(second) and first.fold_no.nunique() == folds


def test_synthetic_anomalies_are_noisy_copies_of_real_anomalies(spark, medium_dir):
    cycles = history(medium_dir)
    synthetic = preparation.generate_synthetic_anomalies(spark, medium_dir).toPandas()
    assert set(synthetic.synthetic_id) == {
        f"synth_42_{i}" for i in range(len(cycles) // 10)
    }
    assert synthetic.is_synthetic.all() and set(synthetic.anomaly_label) == set(
        cycles.anomaly_label[synthetic.source_cycle_id]
    ) == {1}
    sources = cycles.loc[synthetic.source_cycle_id, MEASURES].to_numpy()
    measures = np.stack(synthetic.measures).astype(float)
    assert (np.isnan(sources) == np.isnan(measures)).all()
    noise = (measures - sources) / (0.0125 * np.maximum(np.abs(sources), 1))
    assert (np.nanmean(noise), np.nanstd(noise)) == pytest.approx((0, 1), abs=0.03)


def test_appending_anomalies_preserves_original_cycles(spark, awkward_dir):
    cycles = history(awkward_dir)
    df = preparation.append_targeted_anomalies(spark, awkward_dir)
    original = to_pandas_by_cycle(
        df.where("source_cycle_id is null").withColumn(
            "cycle_id", F.col("row_key").cast("bigint")
        )
    )
    columns = [
        "tool_wear",
        "vibration_level",
        "vfd1_temperature_mean",
        "gripper1_load_mean",
        "waste_label",
    ]
    pd.testing.assert_frame_equal(
        original[[*columns, "anomaly_label"]], cycles[[*columns, "anomaly_label"]]
    )
    synthetic = df.where("source_cycle_id is not null").toPandas()
    assert len(synthetic) == 15 and synthetic.is_synthetic.all()
    assert (
        synthetic[columns].isna().to_numpy()
        == cycles.loc[synthetic.source_cycle_id, columns].isna().to_numpy()
    ).all()


def test_injected_faults_have_expected_magnitudes(spark):
    cycle = spark.range(1).selectExpr(
        "id as cycle_id",
        "1 as is_anomaly",
        "2 as equipment_cluster",
        "100D as tool_wear",
        "100D as vfd1_temperature_mean",
        "100D as gripper1_load_mean",
        "100D as gripper2_load_max",
        "10D as vibration_level",
        "0.6D as waste_label",
        "1e4D as vfd_conv_correlation",
        "-0.2D as anomaly_score",
        "string(null) as anomaly_severity",
    )
    synthetic = synthesize_anomalies(
        cycle, "is_anomaly", 4000, FAULT_TYPES, strength=0
    ).toPandas()
    uniform_std = 1 / np.sqrt(12)
    expected = {
        "tool_wear": (195, 110 * uniform_std),
        "vibration_level": (30, np.hypot(20 * uniform_std, 0.5)),
        "vfd1_temperature_mean": (115, np.hypot(20 * uniform_std, 20)),
        "gripper1_load_mean": (215, np.hypot(170 * uniform_std, 10)),
        "anomaly_score": (0.55, 0.5 * uniform_std),
    }
    for name, moments in expected.items():
        assert (synthetic[name].mean(), synthetic[name].std()) == pytest.approx(
            moments, rel=0.04
        ), name
    assert synthetic[list(expected)].corr().to_numpy() == pytest.approx(
        np.eye(5), abs=0.06
    )
    assert synthetic.waste_label.between(0.8, 1).all() and (
        synthetic.waste_label == 1
    ).mean() == pytest.approx(0.5, abs=0.04)
    assert (synthetic.max_vfd_temperature == synthetic.vfd1_temperature_mean).all()
    load_diff = (synthetic.gripper1_load_mean - synthetic.gripper2_load_max).abs()
    np.testing.assert_allclose(synthetic.gripper_load_asymmetry, load_diff / 2)
    constant_columns = [
        "vfd_temperature_anomaly",
        "gripper_overload_flag",
        "equipment_cluster",
        "vfd_conv_correlation",
    ]
    assert synthetic[constant_columns].drop_duplicates().values.tolist() == [
        [1, 1, 2, 1e4]
    ]
    assert set(synthetic.anomaly_severity) == {"synthetic_targeted"}


def test_synthetic_rows_depend_on_seed_not_row_order(spark, small_dir):
    cycles = load_history(spark, small_dir)
    baseline, reordered, reseeded = (
        synthesize_anomalies(df, "anomaly_label", faults=["wear"], seed=seed)
        .orderBy("synthetic_id")
        .toPandas()
        for df, seed in (
            (cycles, 1),
            (cycles.repartition(5, "tool_wear"), 1),
            (cycles, 2),
        )
    )
    assert baseline.equals(reordered) and not baseline.tool_wear.equals(
        reseeded.tool_wear
    )
    with pytest.raises(ValueError, match="unknown faults"):
        synthesize_anomalies(cycles, "anomaly_label", faults=["rust"])


def test_source_selection_falls_back_to_extreme_cycles_without_anomalies(spark):
    rows = [
        (1, 0, None, 9.0),
        (2, 0, 50.0, 1.0),
        (3, None, 50.0, 2.0),
        (4, 0, 70.0, 0.0),
    ]
    cycles = literal_table(
        spark,
        rows,
        "cycle_id bigint, label int, tool_wear double, vibration_level double",
    )

    def get_source_ids(df, count, faults=()):
        return sorted(
            row.cycle_id
            for row in select_source_cycles(df, "label", count, faults).collect()
        )

    assert get_source_ids(cycles, 2) == [2, 4]
    assert get_source_ids(cycles, 9) == [1, 2, 3, 4]
    assert get_source_ids(cycles, 1, ["vibration", "wear", "vfd"]) == [1, 4]
    assert len(get_source_ids(cycles.select("cycle_id"), 3)) == 3


def test_synthetic_anomalies_from_edge_case_cycles_pass_validation(spark, awkward_dir):
    checks = preparation.check_synthetic_anomalies(spark, awkward_dir).collect()
    rules = [
        "all_anomalous",
        "all_synthetic",
        "flag_columns",
        "label_numeric",
        "not_empty",
    ]
    assert sorted((check.check_name, check.passed) for check in checks) == [
        (rule, True) for rule in rules
    ]


def test_validation_counts_unflagged_rows_and_missing_flag_columns(spark):
    checks = check_synthetic(
        literal_table(spark, [(1,), (0,), (None,)], "is_anomaly int")
    )
    violations = dict(checks.select("check_name", "violations").collect())
    assert violations == {
        "not_empty": 0,
        "flag_columns": 1,
        "label_numeric": 1,
        "all_anomalous": 2,
        "all_synthetic": 3,
    }


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sparse_stations_get_five_jittered_variants(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cycle_counts = (
        telemetry.assign_reading_cycles(spark, data_dir)
        .toPandas()
        .groupby("station_id")
        .cycle_no.nunique()
    )
    rows = telemetry.jitter_short_stations(spark, data_dir).toPandas()
    assert (
        set(rows.station_id)
        == set(cycle_counts.index[cycle_counts.between(1, 9)])
        != set()
    )
    assert (rows.is_synthetic == (rows.variant > 0)).all()
    assert rows.variant.value_counts().tolist() == [len(rows) // 6] * 6

    pairs = rows[rows.is_synthetic].merge(
        rows[~rows.is_synthetic], on=["station_id", "cycle_no", "sensor"]
    )
    offsets = pairs.value_mean_x - pairs.value_mean_y
    np.testing.assert_allclose(
        pairs.value_max_x - pairs.value_max_y, offsets, atol=1e-9
    )
    np.testing.assert_array_equal(pairs.value_std_x, pairs.value_std_y)
    has_variance = pairs.value_std_y > 0
    noise = offsets[has_variance] / (0.1 * pairs.value_std_y[has_variance])
    assert (offsets[~has_variance] == 0).all() and (
        noise.mean(),
        noise.std(),
    ) == pytest.approx((0, 1), abs=0.1)
