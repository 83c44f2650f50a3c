"""Tests for training, saving, scoring with and diagnosing the anomaly detector."""

import json
import shutil
from functools import partial

import numpy as np
import pandas as pd
import pytest
from cyclelens.plans.detection import (
    check_input_drift,
    diagnose_detector,
    retrain_detector,
    score_cycles,
    train_detector,
)
from cyclelens.queries import labels, live, models, models_sql, telemetry
from cyclelens.session import run_concurrently
from cyclelens.sources.tables import history_path, load_history, table_path, write_table
from cyclelens.streaming.scoring import start_anomaly_scoring
from tests.helpers import (
    MEASURES,
    assert_matches_sql,
    assert_share_per_class,
    to_pandas_by_cycle,
    f1_score,
    history,
    inspected,
    report,
    roc_area,
)


@pytest.fixture(scope="module")
def training(spark, medium_dir, tmp_path_factory):
    output = tmp_path_factory.mktemp("training")
    return (
        to_pandas_by_cycle(
            train_detector(
                spark, history_path(medium_dir), str(output), validation_share=0.2
            )
        ),
        output,
    )


@pytest.fixture(scope="module")
def saved(training):
    return str(training[1] / "detector")


def test_detector_is_accurate_and_calibrated_on_test_split(training, medium_dir):
    test = training[0].query("split_name == 'test'")
    labelled = inspected(history(medium_dir))
    assert (
        test.label.value_counts().tolist()
        == (labelled.anomaly_label.value_counts() * 0.2).round().tolist()
    )
    assert roc_area(test.label, test.probability) >= 0.8
    assert test.probability.mean() == pytest.approx(test.label.mean(), abs=0.03)


def test_threshold_maximizes_out_of_fold_f1(training):
    scores = training[0]
    train = training[0].query("split_name == 'train'")
    thresholds = np.unique(train.probability)
    best = thresholds[
        np.argmax(
            [
                f1_score(train.label, train.probability >= threshold)
                for threshold in thresholds
            ]
        )
    ]
    assert (
        set(scores.threshold) == {best}
        and (scores.flagged == (scores.probability >= best)).all()
    )
    assert 0.85 <= roc_area(train.label, train.probability) < 0.995


def test_training_summary_records_metrics_and_metadata(training, medium_dir):
    test = training[0].query("split_name == 'test'")
    summary = json.loads((training[1] / "training_summary.json").read_text())
    assert (
        summary["final_confusion_matrix"]
        == pd.crosstab(test.label, test.flagged).values.tolist()
    )
    assert (
        summary["n_features"],
        summary["feature_sample"],
        summary["random_seed"],
    ) == (72, MEASURES[:20], 42)
    assert (summary["test_support"], summary["test_positive_support"]) == (
        len(test),
        test.label.sum(),
    )
    assert (
        summary["unlabelled_cycles"] == history(medium_dir).anomaly_label.isna().sum()
    )
    assert report(training[1], "per_class")[1]["f1"] == pytest.approx(
        f1_score(test.label, test.flagged)
    )


def test_reloaded_detector_reproduces_scores(
    spark, training, saved, medium_dir, tmp_path
):
    scored = to_pandas_by_cycle(
        score_cycles(spark, saved, history_path(medium_dir), str(tmp_path))
    )
    test = training[0].query("split_name == 'test'")
    assert scored.probability[test.index].equals(test.probability)
    assert (
        scored.filled_inputs == history(medium_dir)[MEASURES].isna().sum(axis=1)
    ).all()
    assert 0.01 <= scored.flagged[scored.anomaly_label.isna()].mean() <= 0.25


def test_diagnosis_evaluates_four_thresholds_on_held_out_cycles(
    spark, training, saved, medium_dir, tmp_path
):
    trials = diagnose_detector(
        spark, saved, history_path(medium_dir), str(tmp_path)
    ).toPandas()
    test = training[0].query("split_name == 'test'")
    assert (
        len(trials) == 8 and (trials.query("threshold_name == 'best'").f1 >= 0.5).all()
    )
    for trial in trials.query("split_name == 'test'").itertuples():
        assert trial.f1 == pytest.approx(
            f1_score(test.label, test.probability >= trial.threshold)
        )
    top_scores = [
        row["score"]
        for row in report(tmp_path, "test_extremes")
        if row["side"] == "highest"
    ]
    assert sorted(top_scores) == sorted(test.probability.nlargest(10))


def test_diagnosis_excludes_training_cycles_after_table_grows(
    spark, small_dir, tmp_path
):
    write_table(
        load_history(spark, small_dir).where("pmod(xxhash64(cycle_id), 3) > 0"),
        str(tmp_path / "earlier"),
    )
    splits = to_pandas_by_cycle(
        train_detector(
            spark, str(tmp_path / "earlier"), str(tmp_path), trees=5, folds=2
        )
    ).split_name
    diagnose_detector(
        spark, str(tmp_path / "detector"), history_path(small_dir), str(tmp_path)
    )
    eval_splits = pd.read_parquet(tmp_path / "scored").set_index("cycle_id").split_name
    assert set(eval_splits.index) == set(inspected(history(small_dir)).index) - set(
        splits.index[splits == "train"]
    )
    assert (
        set(eval_splits[splits.index[splits == "test"]]) == {"test"} < set(eval_splits)
    )


def test_retraining_uses_reviewed_labels_and_keeps_synthetic_rows_in_source_fold(
    spark, medium_dir, tmp_path
):
    reviews_path = table_path(medium_dir, "label_reviews")
    scored = to_pandas_by_cycle(
        retrain_detector(
            spark, history_path(medium_dir), reviews_path, str(tmp_path), trees=30
        )
    )
    assert (
        scored.label
        == inspected(
            to_pandas_by_cycle(labels.merge_label_reviews(spark, medium_dir))
        ).anomaly_label
    ).all()
    assert_share_per_class(scored, "label", "test", 0.2)
    train = scored[scored.split_name == "train"]
    synthetic = pd.read_parquet(tmp_path / "copies")
    assert (
        scored.copies.sum()
        == train.copies[train.label == 1].sum()
        == len(train) // 10
        == len(synthetic)
    )
    assert synthetic.is_synthetic.all() and synthetic.anomaly_label.all()
    assert (
        synthetic.groupby("source_cycle_id").fold_no.nunique() == 1
    ).all() and synthetic.fold_no.nunique() == 5
    assert all(
        0.7 <= roc_area(split.label, split.probability) <= 0.99
        for _, split in scored.groupby("split_name")
    )
    mean_by_oversampled = (
        train[train.label == 1].groupby(train.copies > 0).probability.mean()
    )
    assert mean_by_oversampled[True] == pytest.approx(
        mean_by_oversampled[False], abs=0.15
    )
    assert len(report(tmp_path, "label_checks")) == 4 and report(
        tmp_path, "ignored_reviews"
    )


@pytest.fixture(scope="module")
def answers(spark, medium_dir):
    """Concurrently run the queries that train their own detector and return the results by query name."""
    queries = (
        models.out_of_fold_scores,
        models.train_anomaly_detector,
        models.diagnose_saved_detector,
        models.score_cycles_with_saved_detector,
        models.score_new_telemetry,
        live.stream_anomaly_scoring,
    )
    results = run_concurrently(
        spark, *(partial(query, spark, medium_dir) for query in queries)
    )
    return {query.__name__: result for query, result in zip(queries, results)}


def test_out_of_fold_scores_cover_all_labelled_cycles(answers, medium_dir):
    scored = to_pandas_by_cycle(answers["out_of_fold_scores"])
    assert (scored.anomaly_label == inspected(history(medium_dir)).anomaly_label).all()
    counts = pd.crosstab(scored.fold_no, scored.anomaly_label)
    assert (
        len(counts) == 5
        and (counts.max() - counts.min() <= 1).all()
        and scored.iso_score.between(0, 1).all()
    )
    assert 0.85 <= roc_area(scored.anomaly_label, scored.probability) < 0.995


def test_streaming_flags_training_cycles_and_matches_batch_test_scores(
    answers, medium_dir
):
    batch, streamed = (
        to_pandas_by_cycle(answers[name])
        for name in ("train_anomaly_detector", "stream_anomaly_scoring")
    )
    assert_share_per_class(batch, "anomaly_label", "test", 0.2)
    test = batch[batch.split_name == "test"]
    assert (
        streamed.index.equals(history(medium_dir).index)
        and roc_area(test.anomaly_label, test.probability) >= 0.8
    )
    assert streamed.index[streamed.in_training].equals(
        batch.index.difference(test.index)
    )
    assert streamed.probability[test.index].values == pytest.approx(
        test.probability.values
    )


def test_diagnosis_query_covers_validation_and_test_splits(answers, medium_dir):
    best = (
        answers["diagnose_saved_detector"].where("threshold_name = 'best'").toPandas()
    )
    assert sorted(best.split_name) == ["test", "validation"] and (best.f1 >= 0.5).all()
    assert (abs(best.cycles - len(inspected(history(medium_dir))) / 5) <= 1).all()


def test_scoring_query_identifies_inspected_cycles(answers, medium_dir):
    scored = to_pandas_by_cycle(answers["score_cycles_with_saved_detector"])
    labelled = inspected(history(medium_dir))
    assert (
        scored.index[scored.inspected].equals(labelled.index)
        and 0.01 <= scored.flagged[~scored.inspected].mean() <= 0.25
    )
    assert roc_area(labelled.anomaly_label, scored.probability[labelled.index]) >= 0.85


def test_new_telemetry_with_high_gripper_load_variance_scores_higher(
    spark, answers, medium_dir
):
    scored = answers["score_new_telemetry"].toPandas()
    cycles = (
        telemetry.assign_reading_cycles(spark, medium_dir)
        .select("station_id", "cycle_no")
        .dropna()
        .distinct()
    )
    assert (
        sorted(zip(scored.station_id, scored.cycle_no)) == sorted(cycles.collect())
        and scored.filled_inputs.min() == 4
    )
    assert (
        roc_area((scored.highest_load_std > 40).astype(int), scored.probability) >= 0.65
    )
    assert (scored.flagged == (scored.probability >= scored.threshold)).all()


def test_detector_input_drift_matches_sql(spark, small_dir):
    assert_matches_sql(
        models.detector_input_drift(spark, small_dir),
        models_sql.DETECTOR_INPUT_DRIFT,
        small_dir,
    )


def test_drift_uses_saved_training_rows_as_baseline(
    spark, training, saved, awkward_dir, tmp_path
):
    drift = check_input_drift(
        spark, saved, table_path(awkward_dir, "telemetry_readings"), str(tmp_path)
    ).toPandas()
    assert (
        0.9 < drift.train_values.max() / (training[0].split_name == "train").sum() <= 1
    )
    missing_features = {row["feature"] for row in report(tmp_path, "absent_features")}
    assert missing_features == {
        "cnc_param_mean",
        "tool_wear",
        "vibration_level",
        "peak_operation_force",
    }
    assert drift[drift.measure.isin(missing_features)].ks_distance.isna().all()
    assert len(report(tmp_path, "drift")) == len(MEASURES) and len(
        pd.read_parquet(tmp_path / "quarantine")
    )


def test_training_requires_label_column(spark, small_dir, tmp_path):
    write_table(
        load_history(spark, small_dir).drop("anomaly_label"), str(tmp_path / "cycles")
    )
    with pytest.raises(ValueError, match="anomaly_label"):
        train_detector(spark, str(tmp_path / "cycles"), str(tmp_path))


@pytest.mark.parametrize(
    "query",
    [
        models.out_of_fold_scores,
        models.train_anomaly_detector,
        models.diagnose_saved_detector,
        models.score_cycles_with_saved_detector,
        models.retrain_with_curated_labels,
        models.score_new_telemetry,
        live.stream_anomaly_scoring,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
