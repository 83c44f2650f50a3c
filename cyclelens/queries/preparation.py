"""Training data preparation queries: feature matrices, splits, class balancing and synthetic anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import to_double_array
from cyclelens.ml.detector import labelled_examples
from cyclelens.ml.scaling import Scaler
from cyclelens.ml.selection import select_features
from cyclelens.ml.supervised import anomaly_target, urgency_target
from cyclelens.operators import resampling
from cyclelens.operators.augment import FAULT_TYPES, select_extreme_cycles
from cyclelens.operators.indicators import with_indicators
from cyclelens.operators.neighbours import nearest_neighbours
from cyclelens.operators.profiling import screen_features
from cyclelens.operators.reports import MATERIAL_WASTE
from cyclelens.operators.reviews import check_synthetic
from cyclelens.operators.sampling import split_with_folds
from cyclelens.plans.augmentation import (
    add_anomalies,
    audit_synthetic,
    clean_class_border,
    labelled_points,
    rebalance_cycles,
)
from cyclelens.plans.engineering import choose_features, write_feature_list
from cyclelens.sources.schemas import CYCLE_MEASURES
from cyclelens.sources.storage import scratch_folder
from cyclelens.sources.tables import history_path, load_history

_HAS_ANOMALY_LABEL = "(anomaly_label in (0, 1)) is true"
_WASTE_INPUTS = ("tool_wear", "vibration_level", "gripper_load_imbalance_mean")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cycle's median-imputed features and three encoded targets."""
    cycles_df = load_history(spark, data_dir)
    return cycles_df.select(
        "cycle_id",
        Scaler.medians(cycles_df, CYCLE_MEASURES).filled().alias("features"),
        anomaly_target("anomaly_label").alias("anomaly_target"),
        F.col("waste_label").alias("waste_target"),
        urgency_target(cycles_df, "urgency_label").alias("maintenance_target"),
    )


def screen_detector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the measures that vary across labelled cycles and are therefore usable as detector features."""
    examples_df = labelled_examples(
        load_history(spark, data_dir), CYCLE_MEASURES, "anomaly_label"
    )
    return screen_features(examples_df, CYCLE_MEASURES)


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute each cycle's measures and standardize them to z-scores."""
    cycles_df = load_history(spark, data_dir)
    return cycles_df.select(
        "cycle_id",
        Scaler.standard(cycles_df, CYCLE_MEASURES).scaled().alias("features"),
    )


def robust_scale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale each cycle's measures using the median and interquartile range of the labelled cycles."""
    cycles_df = load_history(spark, data_dir)
    features = Scaler.robust(
        cycles_df.filter(_HAS_ANOMALY_LABEL), CYCLE_MEASURES
    ).scaled()
    return cycles_df.select(
        "cycle_id",
        F.expr(_HAS_ANOMALY_LABEL).alias("is_training"),
        features.alias("features"),
    )


def stratified_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled cycles 60/20/20 and assign non-test cycles to five folds, both stratified by label."""
    labelled_df = (
        load_history(spark, data_dir)
        .filter(_HAS_ANOMALY_LABEL)
        .select("cycle_id", "anomaly_label")
    )
    return split_with_folds(
        labelled_df, {"test": 0.2, "validation": 0.2}, "anomaly_label"
    )


def approx_anomaly_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each anomalous cycle's five approximate nearest neighbours among the other anomalies."""
    anomalies_df = labelled_points(load_history(spark, data_dir)).filter("label = 1")
    return nearest_neighbours(anomalies_df, 5).toDF(
        "cycle_id", "neighbour_rank", "neighbour_cycle_id", "distance"
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SMOTE samples, interpolated between minority-class neighbours, needed to balance the classes."""
    return resampling.oversample_minority(
        labelled_points(load_history(spark, data_dir))
    ).selectExpr(
        "sample_no",
        "label as anomaly_label",
        "source_id as source_cycle_id",
        "neighbour_id as neighbour_cycle_id",
        "gap",
        "features",
    )


def remove_tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled cycles, flagging Tomek links (mutual nearest neighbours with different labels)."""
    flagged_df = resampling.mark_tomek_links(
        labelled_points(load_history(spark, data_dir))
    )
    return flagged_df.selectExpr(
        "id as cycle_id",
        "label as anomaly_label",
        "removed",
        "partner_id as partner_cycle_id",
    )


def exact_tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag Tomek links using exact nearest-neighbour search, which avoids missed and spurious links."""
    flagged_df = clean_class_border(
        spark, history_path(data_dir), scratch_folder(spark, "border"), exact=True
    )
    return flagged_df.withColumnRenamed("label", "anomaly_label")


def rebalance_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and oversampled rows of a balanced training set, flagging those removed as Tomek links."""
    return rebalance_cycles(
        spark, history_path(data_dir), scratch_folder(spark, "rebalance")
    ).selectExpr(
        "row_key",
        "label as anomaly_label",
        "source_id as source_cycle_id",
        "neighbour_id as neighbour_cycle_id",
        "gap",
        "removed",
    )


def choose_seed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 50 most extreme cycles per fault type as seeds for synthetic anomalies."""
    return select_extreme_cycles(with_indicators(load_history(spark, data_dir)))


def generate_synthetic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate noisy copies of known anomalies, totalling 10% of the cycle count."""
    synthetic_df = add_anomalies(
        spark, history_path(data_dir), scratch_folder(spark, "synthetic")
    )
    measures = to_double_array(CYCLE_MEASURES).alias("measures")
    return synthetic_df.select(
        "synthetic_id", "source_cycle_id", "anomaly_label", "is_synthetic", measures
    )


def check_synthetic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of synthetic anomalies and validate that it is non-empty and every row is flagged."""
    synthetic_df = add_anomalies(
        spark,
        history_path(data_dir),
        scratch_folder(spark, "synthetic"),
        faults=FAULT_TYPES,
    )
    return check_synthetic(synthetic_df, "anomaly_label")


def audit_synthetic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the synthetic anomaly validation checks against the cycle history and report violations."""
    return audit_synthetic(
        spark, history_path(data_dir), scratch_folder(spark, "audit")
    )


def append_targeted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycles with synthetic wear, vibration, drive, waste and gripper anomalies appended."""
    output_dir = scratch_folder(spark, "augmented")
    return add_anomalies(
        spark, history_path(data_dir), output_dir, faults=FAULT_TYPES, append=True
    ).selectExpr(
        "coalesce(synthetic_id, string(cycle_id)) as row_key",
        "source_cycle_id",
        "anomaly_label",
        "is_synthetic",
        "tool_wear",
        "vibration_level",
        "vfd1_temperature_mean",
        "gripper1_load_mean",
        "waste_label",
    )


def select_informative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 20 measures by mutual information with estimated waste and write their names to a file."""
    selected_df = select_features(
        with_indicators(load_history(spark, data_dir)), CYCLE_MEASURES, MATERIAL_WASTE
    )
    write_feature_list(
        selected_df, f"{scratch_folder(spark, 'selection')}/selected_features.txt"
    )
    return selected_df


def knn_feature_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's k-NN mutual information with estimated waste, excluding the waste formula's inputs."""
    ranked_df = choose_features(
        spark,
        history_path(data_dir),
        scratch_folder(spark, "selection"),
        exclude=_WASTE_INPUTS,
    )
    return ranked_df.withColumn("selected", F.col("list_no").isNotNull()).drop(
        "list_no"
    )
