"""Model training, scoring and drift detection queries on the cycle history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.rowwise import row_max
from cyclelens.ml import clustering, detector
from cyclelens.ml.components import PrincipalComponents
from cyclelens.ml.supervised import (
    maintenance_regressor,
    rank_anomaly_features,
    urgency_target,
)
from cyclelens.operators.series import SeriesSpec
from cyclelens.plans.detection import (
    check_input_drift,
    check_station_drift,
    diagnose_detector,
    retrain_detector,
    score_cycles,
    score_readings,
    train_detector,
)
from cyclelens.plans.engineering import extract_components
from cyclelens.plans.training import (
    CLASSIFIER,
    WASTE_REGRESSOR,
    apply_models,
    model_metrics,
    train_models,
)
from cyclelens.sources.schemas import CYCLE_MEASURES
from cyclelens.sources.storage import scratch_folder
from cyclelens.sources.tables import (
    history_path,
    literal_table,
    load_history,
    table_path,
    write_table,
)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each cycle's standardized measures onto five principal components."""
    return extract_components(
        spark, history_path(data_dir), scratch_folder(spark, "components")
    )


def component_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each of the five principal components."""
    return PrincipalComponents.fit(
        load_history(spark, data_dir), CYCLE_MEASURES
    ).variance_report(spark)


def equipment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cycle to one of three equipment-state clusters and return its distance to the centroid."""
    clustered_df = clustering.equipment_clusters(
        load_history(spark, data_dir), with_distance=True
    )
    return clustered_df.select("cycle_id", "equipment_cluster", "centre_distance")


def train_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline classifier and return each cycle's anomaly probability and flag."""
    predictions_df = train_models(
        spark, history_path(data_dir), scratch_folder(spark, "classifier"), [CLASSIFIER]
    )
    return predictions_df.selectExpr(
        "cycle_id",
        "int(target) as target",
        "split_name",
        "prediction as probability",
        "threshold",
        "int(prediction >= threshold) as flagged",
    )


def train_waste_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the waste regressor and predict waste for every cycle, including unlabelled ones."""
    predictions_df = train_models(
        spark,
        history_path(data_dir),
        scratch_folder(spark, "regressor"),
        [WASTE_REGRESSOR],
    )
    return predictions_df.selectExpr(
        "cycle_id", "target as waste_label", "split_name", "prediction"
    )


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the anomaly, waste and maintenance models and return their targets and predictions."""
    predictions_df = train_models(
        spark, history_path(data_dir), scratch_folder(spark, "models")
    )
    return predictions_df.filter("target is not null").drop("threshold")


def baseline_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three baseline models on held-out cycles.

    The classifier is evaluated at both a low and an unconstrained decision threshold.
    """
    output_dir = scratch_folder(spark, "model-metrics")
    train_models(spark, history_path(data_dir), output_dir)
    return model_metrics(spark, output_dir)


def apply_saved_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three baseline models without the latest 25% of cycles, then reload and score all cycles."""
    cycles_df = load_history(spark, data_dir)
    output_dir = scratch_folder(spark, "baseline")
    one = F.lit(1)
    ranked_df = SeriesSpec(["cycle_id"], descending=True).scan(
        cycles_df.select("cycle_id"), {"place": one}, {"cycles": one}
    )
    (first_new_cycle_id,) = (
        ranked_df.filter("4 * (place - 1) < cycles").agg(F.min("cycle_id")).first()
    )
    is_new = F.col("cycle_id") >= F.lit(first_new_cycle_id)
    write_table(cycles_df.filter(~is_new), f"{output_dir}/past")
    train_models(spark, f"{output_dir}/past", f"{output_dir}/training", test_share=0.0)
    scored_df = apply_models(
        spark, f"{output_dir}/training/models", history_path(data_dir), output_dir
    )
    prediction_cols = (
        "anomaly_probability",
        "threshold",
        "flagged",
        "waste_estimate",
        "maintenance_estimate",
    )
    return scored_df.select("cycle_id", is_new.alias("is_new"), *prediction_cols)


def fit_maintenance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of maintenance urgency and return its coefficients and intercept."""
    cycles_df = load_history(spark, data_dir)
    coefficients = []
    if not cycles_df.isEmpty():
        labelled_df = cycles_df.withColumn(
            "label", urgency_target(cycles_df, "urgency_label")
        )
        ridge_model = maintenance_regressor(CYCLE_MEASURES).fit(labelled_df).stages[-1]
        coefficients = [
            *zip(CYCLE_MEASURES, ridge_model.value("weights")),
            ("intercept", ridge_model.value("intercept")),
        ]
    return literal_table(spark, coefficients, "term string, weight double")


def anomaly_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly classifier's top ten measures by feature importance."""
    return rank_anomaly_features(
        load_history(spark, data_dir), CYCLE_MEASURES, "anomaly_label"
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold detector score for each labelled cycle."""
    examples_df = detector.labelled_examples(
        load_history(spark, data_dir), CYCLE_MEASURES, "anomaly_label"
    )
    return detector.out_of_fold_scores(examples_df, CYCLE_MEASURES).withColumnRenamed(
        "label", "anomaly_label"
    )


def train_anomaly_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the detector and return calibrated probabilities for the labelled cycles.

    Training cycles are scored out-of-fold; test cycles are scored by the saved detector.
    """
    return train_detector(
        spark, history_path(data_dir), scratch_folder(spark, "detector")
    ).selectExpr(
        "cycle_id",
        "label as anomaly_label",
        "split_name",
        "probability",
        "threshold",
        "flagged",
    )


def diagnose_saved_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a detector, then evaluate it on the validation and test splits."""
    cycles_path = history_path(data_dir)
    output_dir = scratch_folder(spark, "diagnosis")
    train_detector(spark, cycles_path, f"{output_dir}/training", validation_share=0.2)
    return diagnose_detector(
        spark, f"{output_dir}/training/detector", cycles_path, output_dir
    ).selectExpr(
        "split_name",
        "threshold_name",
        "threshold",
        "row_count as cycles",
        "positives",
        "min_score as min_probability",
        "mean_score as mean_probability",
        "max_score as max_probability",
        "flagged",
        "true_positives",
        "f1",
    )


def score_cycles_with_saved_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector on the labelled cycles, then score every cycle, including unlabelled ones."""
    cycles_path = history_path(data_dir)
    output_dir = scratch_folder(spark, "scoring")
    train_detector(spark, cycles_path, f"{output_dir}/training", test_share=0.0)
    return score_cycles(
        spark, f"{output_dir}/training/detector", cycles_path, output_dir
    ).selectExpr(
        "cycle_id",
        "(anomaly_label in (0, 1)) is true as inspected",
        "filled_inputs",
        "probability",
        "threshold",
        "flagged",
    )


def retrain_with_curated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the detector on reviewed labels and noise-augmented anomalies and return its probabilities."""
    reviews_path = table_path(data_dir, "label_reviews")
    output_dir = scratch_folder(spark, "retraining")
    return retrain_detector(
        spark, history_path(data_dir), reviews_path, output_dir
    ).selectExpr(
        "cycle_id",
        "label as anomaly_label",
        "split_name",
        "copies",
        "probability",
        "threshold",
    )


def score_new_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector on the cycle history, then score the cycles in the new telemetry."""
    output_dir = scratch_folder(spark, "new-telemetry")
    train_detector(
        spark, history_path(data_dir), f"{output_dir}/training", test_share=0.0
    )
    scored_df = score_readings(
        spark,
        f"{output_dir}/training/detector",
        table_path(data_dir, "telemetry_readings"),
        output_dir,
    )
    max_load_std = row_max(
        [f"gripper{robot_no}_load_std" for robot_no in (1, 2, 3, 4)]
    ).alias("highest_load_std")
    return scored_df.select(
        "station_id",
        "cycle_no",
        "filled_inputs",
        max_load_std,
        "probability",
        "threshold",
        "flagged",
    )


def detector_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's drift between a saved detector's training data and the new telemetry cycles."""
    output_dir = scratch_folder(spark, "drift")
    train_detector(
        spark, history_path(data_dir), f"{output_dir}/training", test_share=0.0
    )
    return check_input_drift(
        spark,
        f"{output_dir}/training/detector",
        table_path(data_dir, "telemetry_readings"),
        output_dir,
    )


def station_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's new telemetry with its own history and flag measures that drifted or have no new data."""
    readings_path = table_path(data_dir, "telemetry_readings")
    output_dir = scratch_folder(spark, "station-drift")
    return check_station_drift(spark, history_path(data_dir), readings_path, output_dir)
