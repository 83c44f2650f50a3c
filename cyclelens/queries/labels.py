"""Labelling and label review queries over the cycle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.ml import clustering
from cyclelens.ml.outliers import add_anomaly_labels
from cyclelens.operators import labels, reviews
from cyclelens.operators.features import energy_features, with_max_drive_temperature
from cyclelens.operators.indicators import energy_efficiency, with_indicators
from cyclelens.plans.curation import export_review, merge_reviews, normalize_verdicts
from cyclelens.plans.engineering import define_labels, engineer_and_label
from cyclelens.sources.storage import scratch_folder
from cyclelens.sources.tables import history_path, load_history, read_table, table_path


def _with_efficiency_and_stability(cycles: DataFrame) -> DataFrame:
    return labels.derive_stability(
        cycles.withColumn(labels.EFFICIENCY, energy_efficiency(cycles))
    )


def _load_deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate reviews, keeping the source schema so a missing label column can be detected."""
    return reviews.deduplicate_reviews(
        read_table(spark, table_path(data_dir, "label_reviews"))
    )


def _with_regimes(cycles: DataFrame) -> DataFrame:
    enriched = with_indicators(cycles)
    return clustering.with_operating_regimes(
        enriched, stability="process_stability", waste="predicted_material_waste"
    )


def waste_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a waste score, severity and high-waste flag from wear, vibration, inefficiency and instability."""
    labelled = labels.waste_labels(
        _with_efficiency_and_stability(load_history(spark, data_dir))
    )
    return labelled.select(
        "cycle_id", labels.WASTE_SCORE, "waste_severity", "high_waste_binary"
    )


def equipment_failure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive failure risk and maintenance labels from unusually high temperature, vibration and wear."""
    labelled = labels.failure_labels(
        with_max_drive_temperature(load_history(spark, data_dir))
    )
    return labelled.select(
        "cycle_id",
        "equipment_failure_risk",
        "maintenance_required",
        "maintenance_urgency",
    )


def energy_efficiency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an efficiency score, class and waste flag from max-normalized temperature and motion-to-heat ratio."""
    labelled = labels.energy_labels(energy_features(load_history(spark, data_dir)))
    return labelled.select(
        "cycle_id", labels.EFFICIENCY, "energy_efficiency_class", "energy_waste"
    )


def process_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive process quality from stability and process capability from the piece counter."""
    return labels.quality_labels(load_history(spark, data_dir)).select(
        "cycle_id",
        labels.STABILITY,
        "process_quality",
        "quality_issue",
        "process_capability",
        "capability_level",
    )


def optimization_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle's optimization score and class, with flags for the plant-wide improvement priorities."""
    scored = labels.derive_waste_score(
        _with_efficiency_and_stability(load_history(spark, data_dir))
    )
    priority = F.col("optimization_priority")
    return labels.optimization_labels(scored).select(
        "cycle_id",
        "optimization_score",
        "optimization_class",
        priority.contains("energy_efficiency").alias("improve_energy"),
        priority.contains("process_stability").alias("improve_stability"),
        priority.contains("waste_reduction").alias("improve_waste"),
        (priority == "balanced_improvement").alias("balanced_improvement"),
    )


def isolation_anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 10% of cycles by isolation score on drive temperatures and conveyor speed, and assign severity."""
    sensors = [*(f"vfd{drive}_temperature" for drive in (1, 2, 3, 4)), "conv1_speed"]
    feature_cols = [
        f"{sensor}_{statistic}" for sensor in sensors for statistic in ("mean", "std")
    ]
    labelled = add_anomaly_labels(
        load_history(spark, data_dir).select("cycle_id", *feature_cols), feature_cols
    )
    return labelled.select(
        "cycle_id", "iso_score", "anomaly_score", "is_anomaly", "anomaly_severity"
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cycles into four operating regimes, named by their mean efficiency, stability and waste."""
    regimes = _with_regimes(load_history(spark, data_dir))
    return regimes.select("cycle_id", "operational_regime", "operational_regime_name")


def regime_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operating regime's cycle count and the averages used to name it."""
    by_regime = _with_regimes(load_history(spark, data_dir)).groupBy(
        "operational_regime", "operational_regime_name"
    )
    return by_regime.agg(
        F.count("*").alias("cycles"),
        F.avg("energy_efficiency").alias("mean_efficiency"),
        F.avg("process_stability").alias("mean_stability"),
        F.avg("predicted_material_waste").alias("mean_waste"),
    )


def define_cycle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table and return the main labels from each group."""
    return define_labels(
        spark, history_path(data_dir), scratch_folder(spark, "labels")
    ).select(
        "cycle_id",
        "high_waste_binary",
        "energy_waste",
        "quality_issue",
        "maintenance_required",
        "optimization_score",
        "optimization_class",
        "anomaly_score",
        "is_anomaly",
        "operational_regime",
    )


def label_engineered_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive waste severity and optimization class from the engineered scores, with wear normalized by its limit."""
    return engineer_and_label(
        spark, history_path(data_dir), scratch_folder(spark, "engineered-labels")
    ).select(
        "cycle_id",
        labels.WASTE_SCORE,
        "waste_severity",
        labels.EFFICIENCY,
        labels.STABILITY,
        "optimization_score",
        "optimization_class",
    )


def normalize_anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manually entered labels to 0, 1 or null, keeping the spelling and flagging unmapped values."""
    normalized = normalize_verdicts(
        spark, table_path(data_dir, "label_reviews"), scratch_folder(spark, "verdicts")
    )
    return normalized.select(
        "review_id", "cycle_id", "spelling", "is_anomaly", "unmapped"
    )


def unmapped_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unmapped label spellings so they can be added to the mapping or corrected."""
    normalized = reviews.normalize_labels(_load_deduplicated_reviews(spark, data_dir))
    return reviews.unmapped_spellings(normalized).withColumnRenamed("rows", "reviews")


def check_cycle_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the cycles' anomaly labels are non-null, numeric and binary, with enough positives for training."""
    return reviews.check_labels(load_history(spark, data_dir), "anomaly_label")


def check_label_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each review batch's labels are non-null, numeric and binary, with enough positives."""
    return reviews.check_labels(
        _load_deduplicated_reviews(spark, data_dir), keys=["batch_id"]
    )


def merge_label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in the latest valid review for each cycle and return the stored labels."""
    reviews_path = table_path(data_dir, "label_reviews")
    merged = merge_reviews(
        spark, history_path(data_dir), reviews_path, scratch_folder(spark, "reviews")
    )
    return merged.select("cycle_id", "anomaly_label", "review_id", "changed")


def export_label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return a review sheet of all anomalous cycles and their neighbouring rows."""
    return export_review(
        spark, history_path(data_dir), scratch_folder(spark, "export")
    ).select(
        "cycle_id",
        "row_no",
        "station_id",
        "started_at",
        "anomaly_label",
        "tool_wear",
        "vibration_level",
    )


def list_first_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 anomalous cycles for spot-checking labels."""
    return reviews.first_anomalies(load_history(spark, data_dir), "anomaly_label")
