"""Queries that evaluate previous detectors from their score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelens.ml.calibration import calibrate
from cyclelens.operators import metrics
from cyclelens.sources.tables import load

_MODEL = ["model_id"]
_MODEL_AND_SPLIT = ["model_id", "split_name"]


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "detector_scores")


def _load_scores_with_thresholds(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    labelled_scores = metrics.filter_labelled_rows(
        _load_score_log(spark, data_dir), *splits
    )
    return metrics.with_saved_thresholds(
        labelled_scores, load(spark, data_dir, "detector_models")
    )


def detector_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each detector and split at the detector's saved threshold."""
    return metrics.confusion_counts(
        _load_scores_with_thresholds(spark, data_dir), _MODEL_AND_SPLIT
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, with macro and weighted averages, on each detector's test set."""
    counts = metrics.confusion_counts(
        _load_scores_with_thresholds(spark, data_dir, "test"), _MODEL
    )
    return metrics.classification_report(counts, _MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 30 low thresholds on each detector's validation set and flag the best one."""
    return metrics.threshold_sweep(
        metrics.filter_labelled_rows(_load_score_log(spark, data_dir), "validation"),
        _MODEL,
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's full precision-recall curve on its validation set."""
    return metrics.precision_recall_curve(
        metrics.filter_labelled_rows(_load_score_log(spark, data_dir), "validation"),
        _MODEL,
    )


def detector_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each detector and split."""
    return metrics.roc_area(
        metrics.filter_labelled_rows(_load_score_log(spark, data_dir)), _MODEL_AND_SPLIT
    )


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each detector's best-F1 threshold on its validation set and evaluate it on its test set."""
    scores = _load_score_log(spark, data_dir)
    return metrics.tune_and_evaluate(
        metrics.filter_labelled_rows(scores, "validation"),
        metrics.filter_labelled_rows(scores, "test"),
        _MODEL,
    )


def score_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detector's score range, plus flagged count and F1 at four thresholds, on validation and test sets."""
    scored = _load_scores_with_thresholds(spark, data_dir, "validation", "test")
    return metrics.score_diagnostics(scored, _MODEL_AND_SPLIT).select(
        *_MODEL_AND_SPLIT,
        "threshold_name",
        "threshold",
        "positives",
        "min_score",
        "max_score",
        "mean_score",
        "flagged",
        "f1",
    )


def score_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's ten lowest and ten highest test scores, with their labels."""
    extremes = metrics.score_extremes(
        metrics.filter_scored_rows(_load_score_log(spark, data_dir), "test"),
        "score_id",
        _MODEL,
    )
    return extremes.select(
        "model_id", "side", "score_rank", "score_id", "score", "true_label"
    )


def calibrate_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each detector's test scores to probabilities using sigmoid calibration fitted on its validation set."""
    scores = _load_score_log(spark, data_dir)
    calibrated = calibrate(
        metrics.filter_labelled_rows(scores, "validation"),
        metrics.filter_scored_rows(scores, "test"),
        "model_id",
    )
    return calibrated.select(
        "score_id", "model_id", "slope", "intercept", "probability"
    )
