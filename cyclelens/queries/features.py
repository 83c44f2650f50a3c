"""Feature engineering queries over the cycle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelens.functions.sql_text import to_double_array
from cyclelens.operators import features, tools
from cyclelens.operators.columns import INSPECTOR_LABELS
from cyclelens.operators.indicators import with_indicators
from cyclelens.plans.engineering import (
    add_all_features,
    add_all_labels,
    engineer_features,
)
from cyclelens.plans.ingest import convert_table
from cyclelens.plans.maintenance import backtest_tool_life, estimate_tool_life
from cyclelens.sources.cycle_tables import read_cycles
from cyclelens.sources.schemas import CYCLE_MEASURES, ROLLUP_STATISTICS
from cyclelens.sources.storage import scratch_folder
from cyclelens.sources.tables import history_path, load_history, store


def _added(result_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Select ``cycle_id`` and the columns of ``result_df`` that are not in ``source_df``."""
    return result_df.select(
        "cycle_id",
        *(name for name in result_df.columns if name not in set(source_df.columns)),
    )


def cycle_csv_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle history after a CSV round trip, which must be lossless."""
    csv_df = convert_table(
        spark, history_path(data_dir), f"{scratch_folder(spark, 'handoff')}/cycles.csv"
    )
    measures = to_double_array(CYCLE_MEASURES).alias("measures")
    return csv_df.select(
        "cycle_id",
        "station_id",
        "is_synthetic",
        "started_at",
        measures,
        *INSPECTOR_LABELS,
    )


def waste_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate waste, efficiency, stability, quality and optimization potential for each cycle."""
    cycles = load_history(spark, data_dir)
    return _added(features.optimization_potential(with_indicators(cycles)), cycles)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, day of week, weekend flag and shift for each cycle."""
    cycles = load_history(spark, data_dir)
    return _added(features.calendar_features(cycles), cycles)


def equipment_health_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drive, conveyor, gripper and joint health per cycle, relative to table-wide statistics."""
    cycles = load_history(spark, data_dir)
    return _added(features.equipment_health(cycles), cycles)


def energy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cycle proxies for heat, kinetic energy and work, each with an efficiency ratio."""
    return features.energy_features(load_history(spark, data_dir)).select(
        "cycle_id",
        "total_heat_generation",
        "heat_dissipation_efficiency",
        "total_kinetic_energy",
        "energy_efficiency_ratio",
        "work_performance_index",
        "operational_efficiency",
    )


def stability_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cycle stability and consistency scores for temperature, speed, load and joint angles."""
    cycles = features.joint_health(with_indicators(load_history(spark, data_dir)))
    return _added(features.stability_features(cycles), cycles)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cycle interaction terms (products and ratios) of equipment and tool wear measures."""
    cycles = features.energy_features(load_history(spark, data_dir))
    return _added(features.interaction_features(cycles), cycles)


def wear_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tool wear deltas and running totals per station, plus the plant-wide running total."""
    wear = load_history(spark, data_dir).select("cycle_id", "station_id", "tool_wear")
    return features.history_features(
        features.plant_cumulative_wear(wear), rolled=()
    ).select(
        "cycle_id",
        "station_id",
        "tool_wear_rate",
        "cumulative_tool_wear",
        "row_no",
        "plant_cumulative_wear",
    )


def rolling_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-cycle rolling means and standard deviations, plus trends, for drives 1-3 of each station."""
    cycles = load_history(spark, data_dir)
    rolling_cols = [
        f"vfd{drive}_temperature_{statistic}"
        for drive in (1, 2, 3)
        for statistic in ROLLUP_STATISTICS
    ]
    return _added(features.history_features(cycles, rolling_cols, wear=False), cycles)


def tool_life_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycle count, final wear and mean waste per station and tool."""
    return tools.tool_life_spans(load_history(spark, data_dir))


def waste_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wear and vibration severity, maintenance urgency and the combined waste score for each cycle."""
    return features.risk_features(
        features.with_max_drive_temperature(load_history(spark, data_dir))
    ).select(
        "cycle_id",
        "tool_wear_severity",
        "vibration_severity",
        "vibration_risk_score",
        "material_waste_risk",
        "maintenance_urgency",
        "waste_prediction_score",
        "waste_risk_category",
        "waste_risk_level",
    )


def zscore_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for drive temperature, vibration and wear, flagging values beyond two standard deviations."""
    cycles = load_history(spark, data_dir)
    temperature_z, vibration_z, wear_z = features.z_scores(
        cycles, features.OUTLIER_MEASURES
    ).values()
    return cycles.select(
        "cycle_id",
        temperature_z.alias("temperature_z"),
        vibration_z.alias("vibration_z"),
        wear_z.alias("wear_z"),
        features.is_outlier(temperature_z).alias("temperature_anomaly"),
        features.is_outlier(vibration_z).alias("vibration_level_anomaly"),
        features.is_outlier(wear_z).alias("tool_wear_anomaly"),
    )


def engineer_cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and return one representative feature from each group."""
    return engineer_features(
        spark, history_path(data_dir), scratch_folder(spark, "features")
    ).selectExpr(
        "cycle_id",
        "shift_type",
        "max_vfd_temperature",
        "temperature_stability",
        "tool_wear_rate",
        "vfd1_temperature_mean_rolling_mean_3 as vfd1_rolling_mean",
        "maintenance_urgency",
        "material_waste_risk",
        "waste_prediction_score",
        "pca_component_1",
        "equipment_cluster",
    )


def features_for_any_sensor_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all features and labels supported by the columns present in the cycle table."""
    cycles = read_cycles(spark, history_path(data_dir))
    return _added(add_all_labels(store(add_all_features(cycles))), cycles)


def remaining_tool_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current tool's remaining cycles from its station's past tools, falling back to plant-wide data."""
    return estimate_tool_life(
        spark, history_path(data_dir), scratch_folder(spark, "tool-life")
    )


def tool_life_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's estimated and actual remaining tool life as of the midpoint of the history."""
    return backtest_tool_life(
        spark, history_path(data_dir), scratch_folder(spark, "tool-backtest")
    )
