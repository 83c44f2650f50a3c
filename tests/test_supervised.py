"""Tests for baseline models and calibration: exact checks where the optimum is unique, otherwise held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from cyclelens.operators.metrics import threshold_sweep, tune_and_evaluate
from cyclelens.queries import evaluation, models
from cyclelens.sources.tables import literal_table
from tests.helpers import (
    MEASURES,
    history,
    report,
    robust_scale_pandas,
    roc_area,
)


def held_out(pdf):
    return pdf[pdf.split_name == "test"]


def test_threshold_sweep_selects_lowest_separating_threshold(spark):
    scored_df = literal_table(
        spark, [(0, 0.06), (0, 0.11), (1, 0.15), (1, 0.9)], "label int, score double"
    )
    (best,) = threshold_sweep(scored_df).where("is_best").collect()
    assert (best.threshold, best.f1) == pytest.approx(
        (np.linspace(0.05, 0.2, 30)[12], 1)
    )


def test_models_handle_edge_case_rows(spark, awkward_dir):
    predictions = models.train_all_models(spark, awkward_dir).toPandas()
    cycles = history(awkward_dir)
    expected_counts = {
        "anomaly_detection": len(cycles),
        "maintenance": len(cycles),
        "waste_severity": cycles.waste_label.count(),
    }
    assert (
        predictions.model_name.value_counts().to_dict() == expected_counts
        and np.isfinite(predictions.prediction).all()
    )


@pytest.mark.parametrize(
    "query",
    [
        models.train_all_models,
        models.baseline_model_metrics,
        models.train_anomaly_classifier,
        models.train_waste_regressor,
        models.fit_maintenance_weights,
        models.anomaly_feature_importance,
        evaluation.calibrate_detector_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_ridge_weights_solve_the_normal_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cycles = history(data_dir)
    urgency_levels = {"low": 1, "medium": 2, "high": 3, "urgent": 4, "critical": 5}
    design = robust_scale_pandas(cycles[MEASURES]).assign(intercept=1.0)
    penalty = np.diag([1.0] * len(MEASURES) + [0.0])
    target = cycles.urgency_label.str.lower().map(urgency_levels).fillna(0)
    weights = dict(models.fit_maintenance_weights(spark, data_dir).collect())
    assert list(weights) == list(design)
    expected_weights = np.linalg.solve(design.T @ design + penalty, design.T @ target)
    np.testing.assert_allclose(list(weights.values()), expected_weights, atol=1e-8)


def test_feature_importance_ranks_fault_related_measures_highest(spark, medium_dir):
    top_features = models.anomaly_feature_importance(spark, medium_dir).toPandas()
    assert (
        top_features.importance_rank.tolist() == list(range(1, 11))
        and top_features.importance.is_monotonic_decreasing
    )
    assert (
        0.35 <= top_features.importance.sum() <= 1
        and top_features.measure.str.contains("pot|joint|cycle_count").sum() <= 2
    )


def assert_optimal_sigmoid(labels, scores, slope, intercept):
    """Assert that the gradient of the convex Platt scaling loss is zero, which identifies its unique optimum."""
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    residuals = (1 + np.tanh((slope * scores + intercept) / 2)) / 2 - targets
    assert (
        residuals.mean(),
        (residuals * (scores - scores.mean())).mean() / scores.std(),
    ) == pytest.approx((0, 0), abs=1e-8)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_calibration_fits_optimal_sigmoid_per_detector(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = pd.read_parquet(f"{data_dir}/detector_scores.parquet").drop_duplicates(
        "score_id"
    )
    scores = scores[np.isfinite(scores.score)]
    calibration_set = scores[
        (scores.split_name == "validation") & scores.true_label.isin([0, 1])
    ]
    calibration_set = calibration_set.groupby("model_id").filter(
        lambda group: group[["true_label", "score"]].nunique().min() > 1
    )
    test_set = scores[
        (scores.split_name == "test") & scores.model_id.isin(calibration_set.model_id)
    ].sort_values("score_id")

    actual = (
        evaluation.calibrate_detector_scores(spark, data_dir)
        .orderBy("score_id")
        .toPandas()
    )
    assert actual.score_id.tolist() == test_set.score_id.tolist()
    log_odds = actual.slope * test_set.score.values + actual.intercept
    np.testing.assert_allclose(actual.probability, 1 / (1 + np.exp(-log_odds)))
    for model_id, group in calibration_set.groupby("model_id"):
        fitted = actual[actual.model_id == model_id].iloc[0]
        assert_optimal_sigmoid(
            group.true_label, group.score, fitted.slope, fitted.intercept
        )


def test_tunes_single_model_without_grouping_keys(spark):
    validation_df = literal_table(
        spark, [(0, -1.0), (1, 2.0), (0, 3.0), (1, 4.0)], "label int, score double"
    )
    test_df = literal_table(
        spark, [(0, 1.0), (0, 2.0), (1, 2.0), (1, 5.0)], "label int, score double"
    )
    assert list(map(tuple, tune_and_evaluate(validation_df, test_df).collect())) == [
        (2.0, 0.8, 0.8, 0.875, 1, 1, 0, 2)
    ]
