"""Test formulas against known values, and the feature and label jobs on full and partial sensor sets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclelens.ml.outliers import select_outlier_features
from cyclelens.operators import features, labels
from cyclelens.operators.columns import (
    LABEL_FAMILIES,
    model_input_columns,
    sensor_columns,
)
from cyclelens.operators.indicators import with_indicators
from cyclelens.plans.engineering import define_labels, engineer_features
from cyclelens.queries import features as feature_queries
from cyclelens.queries import labels as label_queries
from cyclelens.queries.features_sql import ENGINEERED_FORMULA_FEATURES
from cyclelens.queries.labels_sql import DEFINED_RULE_LABELS, ENGINEERED_CYCLE_LABELS
from cyclelens.queries.reports import feature_and_label_catalog, rule_label_distribution
from cyclelens.sources.tables import (
    history_path,
    literal_table,
    load_history,
    write_table,
)
from tests.helpers import MEASURES, assert_matches_sql, to_pandas_by_cycle, report

ALL_LABELS = [label for family in LABEL_FAMILIES.values() for label in family]


def test_formulas_match_known_values(spark):
    conveyor_columns = {
        f"conv{conveyor_no}_speed_{statistic}": F.lit(
            0.0 if statistic == "std" else speed
        )
        for conveyor_no, speed in enumerate([111.0, 83.0, 111.0, 111.0], 1)
        for statistic in ("mean", "std", "max")
    }
    inputs = {
        "tool_wear": 61.0,
        "vibration_level": 0.3736084957147232,
        "maintenance_urgency": 0.5,
        "temperature_stability": 0.022016464370428,
        "load_stability": 0.0015767149478293,
    }
    cycle = (
        with_indicators(
            spark.range(1).withColumns(
                conveyor_columns | {name: F.lit(v) for name, v in inputs.items()}
            )
        )
        .transform(features.conveyor_health)
        .transform(features.stability_features)
        .transform(features.wear_and_vibration_grades)
        .transform(features.material_waste_risk)
        .transform(features.waste_prediction_score)
        .transform(features.optimization_potential)
        .transform(labels.optimization_labels)
    )
    expected = {
        "energy_efficiency": 0.975,
        "predicted_material_waste": 0.2754510619643404,
        "overall_efficiency": 0.7064352145847681,
        "quality_score": 0.7796391504285277,
        "conv_speed_variance": 2728.969696969697,
        "total_conveyor_power": 832.0,
        "overall_process_stability": 0.1917312872830188,
        "vibration_risk_score": 22.790118238598115,
        "material_waste_risk": 0.2840271239286808,
        "waste_prediction_score": 2.592622673431284,
        "optimization_potential": 0.2935647854152319,
        "optimization_score": -0.10859428711617769,
        "optimization_priority": "process_stability, waste_reduction",
    }
    assert cycle.select(*expected).first().asDict() == pytest.approx(expected, abs=1e-9)
    assert (
        features.waste_prediction_score(cycle, normalize=True).first().waste_risk_level
        == "medium"
    )


def test_table_without_station_id_is_treated_as_single_series(spark):
    rows = [(0, 61.0), (1, 68.0), (2, 76.0), (3, 42.0), (100, 65.0)]
    wear_df = literal_table(spark, rows, "cycle_id int, tool_wear double")
    result = to_pandas_by_cycle(features.history_features(wear_df.repartition(3)))
    assert result.tool_wear_rate.tolist() == [0, 7, 8, -34, 23]
    assert result.cumulative_tool_wear.tolist() == [61, 129, 205, 247, 312]


def test_sensor_groups_include_new_sensors_and_exclude_derived_columns(
    spark, small_dir
):
    extra_vfd_df = load_history(spark, small_dir).withColumn(
        "Q_VFD5_Temperature_max", F.lit(500.0)
    )
    cycles = features.add_formula_features(extra_vfd_df)
    assert sensor_columns(cycles, "vfd", "temperature") == [
        *MEASURES[:12],
        "Q_VFD5_Temperature_max",
    ]
    assert cycles.select("max_vfd_temperature").distinct().collect() == [(500.0,)]
    assert not {
        "cycle_id",
        "station_id",
        "waste_label",
        "anomaly_label",
        *ALL_LABELS,
    } & set(model_input_columns(cycles))


def test_energy_features_skip_thermal_ratios_without_temperature_columns(spark):
    cycle = spark.range(1).selectExpr("2D as belt_speed_mean", "3D as arm_load_mean")
    assert features.energy_features(cycle).columns[2:] == [
        "total_kinetic_energy",
        "work_performance_index",
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_engineered_features_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = feature_queries.engineer_cycle_features(spark, data_dir)
    assert_matches_sql(
        result.drop("pca_component_1", "equipment_cluster"),
        ENGINEERED_FORMULA_FEATURES,
        data_dir,
    )
    pdf = result.toPandas()
    assert (
        pdf.equipment_cluster.isin([0, 1, 2]).all()
        and abs(pdf.pca_component_1.sum(skipna=False)) < 1e-8
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_defined_labels_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = label_queries.define_cycle_labels(spark, data_dir)
    assert_matches_sql(
        result.drop("anomaly_score", "is_anomaly", "operational_regime"),
        DEFINED_RULE_LABELS,
        data_dir,
    )
    pdf = result.toPandas()
    assert (
        pdf.operational_regime.isin(range(4)).all()
        and pdf.is_anomaly.sum() == len(pdf) // 10
    )


def test_feature_job_is_idempotent_and_label_job_uses_its_output(
    spark, small_dir, tmp_path
):
    first_run = to_pandas_by_cycle(
        engineer_features(spark, history_path(small_dir), str(tmp_path))
    )
    names = (tmp_path / "selected_features.txt").read_text().splitlines()
    assert (
        len(names) == 20
        and names == [name for name in first_run if name in names]
        and "tool_wear" in names
    )
    assert len(report(tmp_path, "families")) == 8
    (overall,) = (
        row for row in report(tmp_path, "completeness") if row["cohort"] == "all"
    )
    assert overall["missing_cells"] == first_run.isna().to_numpy().sum()

    pd.testing.assert_frame_equal(
        to_pandas_by_cycle(
            engineer_features(spark, history_path(small_dir), str(tmp_path))
        ),
        first_run,
    )
    assert (tmp_path / "selected_features.txt").read_text().splitlines() == names

    output = tmp_path / "labelling"
    labelled = to_pandas_by_cycle(
        define_labels(spark, str(tmp_path / "features"), str(output))
    )
    score_columns = [labels.WASTE_SCORE, labels.EFFICIENCY, labels.STABILITY]
    pd.testing.assert_frame_equal(labelled[score_columns], first_run[score_columns])
    assert set(labelled) == {*first_run, *ALL_LABELS} and set(
        labelled.maintenance_urgency.dropna()
    ) == {"medium", "high"}
    assert sum(row["labels"] for row in report(output, "families")) == 21
    assert {row["flag_name"]: row["positives"] for row in report(output, "flags")} == {
        name: labelled[name].sum() for name in labels.FLAG_LABELS
    }
    assert sum(row["cycles"] for row in report(output, "classes")) == 8 * len(labelled)


def test_missing_inputs_reweight_scores_and_leave_labels_null(
    spark, small_dir, tmp_path
):
    cycles = load_history(spark, small_dir).select("cycle_id", "tool_wear")
    write_table(cycles, str(tmp_path / "cycles"))
    with pytest.warns(UserWarning, match="energy_waste.*is_anomaly"):
        labelled = to_pandas_by_cycle(
            define_labels(spark, str(tmp_path / "cycles"), str(tmp_path))
        )
    np.testing.assert_allclose(
        labelled.waste_prediction_score, labelled.tool_wear / 160
    )
    np.testing.assert_allclose(
        labelled.optimization_score, 1 - labelled.tool_wear / 160, atol=1e-12
    )
    assert (
        labelled[
            ["energy_waste", "process_quality", "is_anomaly", "operational_regime"]
        ]
        .isna()
        .all(axis=None)
    )


def test_computes_only_features_supported_by_available_sensors(
    spark, small_dir, tmp_path
):
    rename_exprs = [
        f"{name} as {name.replace('conv', 'Lift')}" for name in MEASURES[12:18]
    ]
    lift_df = load_history(spark, small_dir).selectExpr(
        "cycle_id", "vibration_level", *rename_exprs
    )
    write_table(lift_df, history_path(tmp_path))
    with pytest.warns(UserWarning, match="capability_level"):
        result = to_pandas_by_cycle(
            feature_queries.features_for_any_sensor_set(spark, str(tmp_path))
        )
    assert {
        "speed_stability",
        "Lift1_speed_mean_trend",
        "pca_component_5",
        *ALL_LABELS,
    } <= set(result)
    assert not {
        "shift_type",
        "max_vfd_temperature",
        "tool_wear_rate",
        "equipment_cluster",
    } & set(result)
    np.testing.assert_allclose(
        result.material_waste_risk, result.vibration_risk_score / 2
    )
    assert result.is_anomaly.sum() > 0


def test_features_and_labels_are_independent_of_column_order(
    spark, small_dir, tmp_path
):
    cycles = load_history(spark, small_dir)
    write_table(cycles.select(sorted(cycles.columns)), history_path(tmp_path))
    original, reordered = (
        feature_queries.features_for_any_sensor_set(spark, str(path))
        for path in (small_dir, tmp_path)
    )
    pd.testing.assert_frame_equal(
        to_pandas_by_cycle(original), to_pandas_by_cycle(reordered)
    )
    assert "vfd4_temperature_max_trend" in original.columns
    assert select_outlier_features(cycles) == [
        name for name in MEASURES[:24] if not name.endswith("_max")
    ]


def test_most_engineered_cycles_are_classified_with_scaled_wear(spark, small_dir):
    result = label_queries.label_engineered_cycles(spark, small_dir)
    assert_matches_sql(result, ENGINEERED_CYCLE_LABELS, small_dir)
    assert (
        result.toPandas()[["waste_severity", "optimization_class"]].notna().mean() > 0.8
    ).all()


def test_rule_label_distribution_counts_cycles_per_class(spark, awkward_dir):
    labelled = (
        labels.add_rule_based_labels(load_history(spark, awkward_dir))
        .select(*labels.LABEL_BINS)
        .toPandas()
    )
    class_counts = (
        rule_label_distribution(spark, awkward_dir).where("cycles > 0").collect()
    )
    expected = labelled.fillna("unclassified").melt().value_counts().to_dict()
    assert {
        (row.label_name, row.class_name): row.cycles for row in class_counts
    } == expected


def test_catalog_covers_all_feature_and_label_families(spark, small_dir):
    catalog = feature_and_label_catalog(spark, small_dir).toPandas()
    assert catalog.groupby("role").family.nunique().to_dict() == {
        "feature": 8,
        "label": 7,
        "input": 1,
    }
    label_entries = catalog[catalog.role == "label"].set_index("column_name")
    assert sorted(label_entries.index) == sorted(ALL_LABELS)
    assert label_entries.loc[
        "is_anomaly", ["kind", "n_unique", "completeness"]
    ].tolist() == ["binary", 2, 1.0]
