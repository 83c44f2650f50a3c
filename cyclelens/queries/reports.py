"""Reporting and data profiling queries on the cycle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.operators import labels, profiling, reports
from cyclelens.operators.indicators import with_indicators
from cyclelens.operators.metrics import regression_metrics
from cyclelens.plans.engineering import add_all_features, add_all_labels
from cyclelens.sources.cycle_tables import read_cycles
from cyclelens.sources.schemas import CYCLE_MEASURES
from cyclelens.sources.tables import history_path, load, load_history, store


def _load_cycles_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_indicators(load_history(spark, data_dir))


def production_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and data completeness for real and synthetic cycles."""
    return reports.production_overview(load_history(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the five waste and efficiency KPIs."""
    return reports.kpi_summary(_load_cycles_with_indicators(spark, data_dir))


def high_waste_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tool wear and energy efficiency for cycles in the top quartile of estimated waste."""
    return reports.high_waste_cohort(_load_cycles_with_indicators(spark, data_dir))


def waste_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's absolute correlation with estimated waste and rank the top five.

    Weak and near-perfect correlations are excluded from the ranking.
    """
    return reports.waste_correlations(
        _load_cycles_with_indicators(spark, data_dir), CYCLE_MEASURES
    )


def top_waste_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top ten non-synthetic cycles by estimated material waste."""
    return reports.top_waste_cycles(
        _load_cycles_with_indicators(spark, data_dir)
    ).select(
        "cycle_id",
        "station_id",
        "waste_rank",
        reports.MATERIAL_WASTE,
        "started_at",
        "tool_wear",
        "vibration_level",
    )


def shift_waste_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate waste, efficiency and worn-tool cycle counts by station and shift."""
    return reports.shift_waste_report(_load_cycles_with_indicators(spark, data_dir))


def waste_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station regression metrics for the rule-based waste estimate against the inspection labels."""
    return regression_metrics(
        _load_cycles_with_indicators(spark, data_dir),
        "waste_label",
        reports.MATERIAL_WASTE,
        ["station_id"],
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inspection label's class distribution and mode, including empty classes and unclassified cycles."""
    severity_bins = labels.LABEL_BINS["waste_severity"]
    label_specs = {
        "anomaly_label": (F.col("anomaly_label").cast("string"), ("0", "1")),
        "waste_label": (severity_bins(F.col("waste_label")), severity_bins.labels),
        "urgency_label": (F.lower("urgency_label"), labels.URGENCY_LEVELS),
    }
    return reports.class_distribution(load_history(spark, data_dir), label_specs)


def rule_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule-based label's class distribution, to check whether its bins suit the plant's data."""
    label_specs = {
        name: (F.col(name), bins.labels) for name, bins in labels.LABEL_BINS.items()
    }
    return reports.class_distribution(
        labels.add_rule_based_labels(load_history(spark, data_dir)), label_specs
    )


def station_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the waste, maintenance, energy, quality and anomaly flag rates per station."""
    flagged_df = (
        load_history(spark, data_dir)
        .withColumnRenamed("anomaly_label", "is_anomaly")
        .transform(labels.waste_labels)
        .transform(labels.failure_labels)
        .transform(labels.energy_labels)
        .transform(labels.stability_labels)
    )
    return reports.flag_rates(flagged_df, labels.FLAG_LABELS, ["station_id"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, kind, missing value count and distinct count."""
    return profiling.profile_columns(load_history(spark, data_dir)).drop("completeness")


def feature_and_label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all engineered features and labels, then list each column's family, kind and completeness."""
    features_df = store(add_all_features(read_cycles(spark, history_path(data_dir))))
    return profiling.family_catalog(store(add_all_labels(features_df)))


def detector_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each saved detector's features the cycle table lacks and how many values need imputation."""
    return profiling.audit_model_inputs(
        load(spark, data_dir, "detector_models"), load_history(spark, data_dir)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and alarm quantiles for every measure in a single scan."""
    return profiling.approx_quantiles(load_history(spark, data_dir), CYCLE_MEASURES)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's distinct count per station to detect stuck and dead sensors."""
    return profiling.approx_cardinality(
        load_history(spark, data_dir), CYCLE_MEASURES, ["station_id"]
    )
