"""Test saving models as MLlib pipelines and scoring unseen cycles with them."""

import numpy as np
import pytest
from cyclelens.operators.labels import URGENCY_LEVELS
from cyclelens.queries import models
from cyclelens.sources.tables import write_table
from tests.helpers import (
    MEASURES,
    to_pandas_by_cycle,
    f1_score,
    history,
    r_squared,
    report,
    roc_area,
)

ESTIMATE_COLUMNS = ["anomaly_probability", "waste_estimate", "maintenance_estimate"]


@pytest.fixture(scope="module")
def applied(spark, medium_dir, tmp_path_factory):
    """Return the saved baseline models' predictions and the query's scratch directory."""
    scratch_dir = tmp_path_factory.mktemp("baseline")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "scratch_folder", lambda *_: str(scratch_dir))
        return (
            to_pandas_by_cycle(models.apply_saved_baseline_models(spark, medium_dir)),
            scratch_dir,
        )


def test_reloaded_models_are_accurate_on_holdout_cycles(applied, medium_dir):
    scored = applied[0].join(history(medium_dir))
    assert scored.is_new.tolist() == [
        i >= len(scored) * 3 // 4 for i in range(len(scored))
    ]
    holdout = scored[scored.is_new]
    train = scored[~scored.is_new]
    labelled = holdout.dropna(subset="waste_label")
    assert (
        roc_area(holdout.anomaly_label.eq(1).astype(int), holdout.anomaly_probability)
        >= 0.75
    )
    assert r_squared(labelled.waste_label, labelled.waste_estimate) >= 0.75
    thresholds = np.unique(train.anomaly_probability)
    best = max(
        thresholds,
        key=lambda t: round(
            f1_score(train.anomaly_label == 1, train.anomaly_probability >= t), 12
        ),
    )
    assert (
        set(scored.threshold) == {best}
        and (scored.flagged == (scored.anomaly_probability >= best)).all()
    )


def test_maintenance_predictions_match_closed_form_ridge_fit_on_training_cycles(
    applied, medium_dir
):
    cycles = history(medium_dir)
    is_train = ~applied[0].is_new
    medians = (
        cycles[is_train][MEASURES]
        .dropna(axis=1, how="all")
        .median()
        .reindex(MEASURES, fill_value=0)
    )
    imputed = cycles[MEASURES].fillna(medians)
    scaled = (imputed - medians) / (
        imputed[is_train].quantile(0.75) - imputed[is_train].quantile(0.25)
    ).replace(0, 1)
    levels = {label: level for level, label in enumerate(URGENCY_LEVELS, 1)}
    target = cycles.urgency_label.str.lower().map(levels).fillna(0)[is_train]
    centred = scaled - scaled[is_train].mean()
    x_train = centred[is_train].to_numpy()
    weights = np.linalg.solve(
        x_train.T @ x_train + np.eye(len(MEASURES)), x_train.T @ target
    )
    np.testing.assert_allclose(
        applied[0].maintenance_estimate, centred @ weights + target.mean(), atol=1e-6
    )


def test_predictions_are_unchanged_after_save_and_reload(spark, applied):
    scored, scratch_dir = applied
    train_predictions = spark.read.parquet(
        f"{scratch_dir}/training/predictions"
    ).toPandas()
    train_predictions = train_predictions.pivot(
        index="cycle_id", columns="model_name", values="prediction"
    )
    expected = train_predictions[["anomaly_detection", "waste_severity", "maintenance"]]
    np.testing.assert_array_equal(expected, scored[~scored.is_new][ESTIMATE_COLUMNS])


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert models.apply_saved_baseline_models(spark, empty_dir).collect() == []
