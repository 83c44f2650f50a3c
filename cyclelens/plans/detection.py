"""Jobs that train, apply and diagnose the anomaly detector."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.functions.numeric import constant, rounded
from cyclelens.functions.rowwise import row_count
from cyclelens.ml.detector import (
    Detector,
    DetectorSettings,
    TrainingSet,
    fit_detector,
    labelled_examples,
    saved_examples,
)
from cyclelens.operators import metrics
from cyclelens.operators.augment import synthesize_anomalies
from cyclelens.operators.columns import (
    resolve_label_column,
    model_input_columns,
    existing_columns,
    require_columns,
)
from cyclelens.operators.cycles import CYCLE_KEY
from cyclelens.operators.drift import detect_input_drift, station_drift
from cyclelens.operators.reports import split_real_synthetic
from cyclelens.operators.reviews import (
    check_labels,
    get_latest_verdicts,
    validate_reviews,
)
from cyclelens.operators.rollups import ParsedReadings
from cyclelens.operators.skew import skew_aware_join
from cyclelens.session import run_concurrently
from cyclelens.sources.cycle_tables import read_cycles
from cyclelens.sources.schemas import CYCLE_MEASURES, SCHEMAS, STANDARD_SENSORS
from cyclelens.sources.storage import checkpoint, write_text
from cyclelens.sources.tables import (
    literal_table,
    read_table,
    store,
    write_report,
    write_table,
)

_SUMMARY_FEATURES = 20


def _build_summary(
    detector: Detector,
    test_counts: DataFrame,
    dataset: str,
    seed: int,
    unlabelled_count: int,
) -> dict:
    tn, fp, fn, tp = test_counts.select("tn", "fp", "fn", "tp").first() or (0, 0, 0, 0)
    return {
        "timestamp": datetime.now(UTC).isoformat(),
        "dataset": dataset,
        "random_seed": seed,
        "n_features": len(detector.features),
        "feature_sample": detector.features[:_SUMMARY_FEATURES],
        "best_threshold": detector.threshold,
        "test_support": tn + fp + fn + tp,
        "test_positive_support": fn + tp,
        "final_confusion_matrix": [[tn, fp], [fn, tp]],
        "unlabelled_cycles": unlabelled_count,
    }


def _filter_unlabelled(table: DataFrame, label_col: str) -> DataFrame:
    return table.filter(
        f"(try_cast({label_col} as double) in (0, 1)) is not true"
    ).select("cycle_id", label_col)


def _fit_and_save(
    data: TrainingSet,
    input_cols: Sequence[str],
    settings: DetectorSettings,
    unlabelled: DataFrame,
    dataset: str,
    output: str,
) -> DataFrame:
    spark = unlabelled.sparkSession
    detector, training_scores = fit_detector(data, input_cols, settings)
    training_scores = training_scores.withColumn("split_name", F.lit("train"))
    test_scores = detector.score(data.examples.filter("split_name = 'test'")).select(
        training_scores.columns
    )

    def write_scores() -> DataFrame:
        scores = store(training_scores.union(test_scores), f"{output}/scores")
        counts = metrics.confusion_counts(
            scores.filter("split_name = 'test'").withColumnRenamed(
                "probability", "score"
            )
        )
        write_report(
            {"confusion": counts, "per_class": metrics.classification_report(counts)},
            f"{output}/report",
        )
        summary = _build_summary(
            detector,
            counts,
            dataset,
            settings.seed,
            store(unlabelled, f"{output}/unlabelled").count(),
        )
        write_text(
            spark, f"{output}/training_summary.json", json.dumps(summary, indent=2)
        )
        return scores

    return run_concurrently(
        spark,
        write_scores,
        partial(detector.save, spark, f"{output}/detector", data.examples),
    )[0]


def train_detector(
    spark: SparkSession,
    cycles: str,
    output: str,
    test_share: float = 0.2,
    validation_share: float = 0.0,
    trees: int = DetectorSettings.trees,
    max_depth: int = DetectorSettings.max_depth,
    folds: int = DetectorSettings.folds,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train, calibrate and save the anomaly detector, and evaluate it on a held-out test set.

    Writes the ``detector`` with its split assignments, ``scores``, ``training_summary.json``, a ``report`` and the
    IDs of the ``unlabelled`` cycles. Validation rows are not used here; they are held out for ``diagnose_detector``.
    Returns the scores, which are out-of-fold for training rows.
    """
    table = read_cycles(spark, cycles)
    label_col = resolve_label_column(table)
    input_cols = model_input_columns(table)
    settings = DetectorSettings(trees, max_depth, folds, seed)
    # Assign the test split first so that it does not depend on the validation fraction.
    holdout_fractions = {"test": test_share, "validation": validation_share}
    data = TrainingSet.deal(
        labelled_examples(table, input_cols, label_col), holdout_fractions, settings
    )
    return _fit_and_save(
        data, input_cols, settings, _filter_unlabelled(table, label_col), cycles, output
    )


def retrain_detector(
    spark: SparkSession,
    cycles: str,
    reviews: str,
    output: str,
    test_share: float = 0.2,
    strength: float = 0.25,
    trees: int = DetectorSettings.trees,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Retrain the detector on reviewed labels, augmenting the training set with noisy copies of its anomalies.

    Each cycle uses its latest valid review verdict, falling back to its existing label. Synthetic rows number 10% of
    the training rows and stay in their source cycle's fold to prevent leakage. Writes the same outputs as
    ``train_detector``, plus the curated ``labels``, the ``ignored_reviews`` and the synthetic ``copies``. Returns the
    scores, with each cycle's number of ``copies``.
    """
    table = read_cycles(spark, cycles)
    settings = DetectorSettings(trees=trees, seed=seed)
    label_col = resolve_label_column(table)
    input_cols = model_input_columns(table)
    validated_reviews = checkpoint(
        validate_reviews(read_table(spark, reviews, SCHEMAS["label_reviews"]), table)
    )
    verdicts = get_latest_verdicts(validated_reviews).selectExpr(
        "cycle_id", "winner.verdict as _verdict"
    )
    curated = skew_aware_join(table, verdicts, ["cycle_id"], "left").withColumn(
        label_col, F.coalesce("_verdict", label_col)
    )
    labels, ignored, data = run_concurrently(
        spark,
        partial(store, curated.select("cycle_id", label_col), f"{output}/labels"),
        partial(
            store,
            validated_reviews.filter("reason is not null"),
            f"{output}/ignored_reviews",
        ),
        partial(
            TrainingSet.deal,
            labelled_examples(curated, input_cols, label_col),
            {"test": test_share},
            settings,
        ),
    )
    checks = {
        "label_checks": check_labels(labels, label_col),
        "ignored_reviews": ignored.groupBy("reason").count(),
    }
    write_report(checks, f"{output}/report")

    synthetic_count = max(10, sum(data.sizes) // 10) if data.sizes[1] else 0
    synthetic = synthesize_anomalies(
        data.training, "label", synthetic_count, strength=strength, seed=seed
    )
    copies = store(
        synthetic.withColumnRenamed("label", label_col), f"{output}/copies"
    ).withColumnRenamed(label_col, "label")
    scores = _fit_and_save(
        data.with_copies(copies),
        input_cols,
        settings,
        _filter_unlabelled(labels, label_col),
        cycles,
        output,
    )
    copy_counts = copies.groupBy(F.col("source_cycle_id").alias("cycle_id")).agg(
        F.count("*").alias("copies")
    )
    return scores.join(copy_counts, "cycle_id", "left").fillna({"copies": 0})


def _write_scored(
    model: Detector, table: DataFrame, output: str, always: Sequence[str] = ()
) -> DataFrame:
    imputed_count = len(model.scaler.columns) - row_count(
        existing_columns(table, model.scaler.columns)
    )
    extra_cols = {
        name: constant(None) for name in always if name not in table.columns
    } | {"filled_inputs": imputed_count}
    missing_features = literal_table(
        table.sparkSession, zip(model.absent_features(table)), "feature string"
    )
    scored = store(model.score(table).withColumns(extra_cols), f"{output}/scored")
    write_report({"absent_features": missing_features}, f"{output}/report")
    return scored


def score_cycles(
    spark: SparkSession, detector: str, cycles: str, output: str
) -> DataFrame:
    """Score all cycles with a saved detector, write them to ``scored`` and list missing features in the ``report``.

    ``filled_inputs`` counts the values imputed with their training median. Returns the scored cycles.
    """
    return _write_scored(
        Detector.load(spark, detector), read_cycles(spark, cycles), output
    )


def _build_new_cycles(
    spark: SparkSession, readings: str
) -> tuple[DataFrame, DataFrame]:
    """Aggregate new readings into cycles with the same measures as the cycle history.

    Returns the cycles and the readings without a valid timestamp.
    """
    parsed = ParsedReadings.of(
        read_table(spark, readings, SCHEMAS["telemetry_readings"]), STANDARD_SENSORS
    )
    rollups = parsed.rollup(STANDARD_SENSORS)
    return (
        rollups.select(
            *CYCLE_KEY,
            "started_at",
            "readings",
            *existing_columns(rollups, CYCLE_MEASURES),
        ),
        parsed.untimed(),
    )


def score_readings(
    spark: SparkSession, detector: str, readings: str, output: str
) -> DataFrame:
    """Aggregate new readings into the cycle history's measures and score them with a saved detector.

    Writes and returns the ``scored`` cycles. Readings without a valid timestamp go to ``quarantine``. The ``report``
    lists model inputs that readings can't supply, such as tool wear; these are imputed with their training medians.
    """
    model = Detector.load(spark, detector)
    cycles, invalid_readings = _build_new_cycles(spark, readings)
    write_quarantine = partial(write_table, invalid_readings, f"{output}/quarantine")
    return run_concurrently(
        spark,
        partial(_write_scored, model, cycles, output, CYCLE_MEASURES),
        write_quarantine,
    )[0]


def check_input_drift(
    spark: SparkSession,
    detector: str,
    readings: str,
    output: str,
    least_distance: float = 0.1,
) -> DataFrame:
    """Measure feature drift between new cycles and a saved detector's training data to decide when to retrain.

    Readings without a valid timestamp go to ``quarantine``. The ``report`` contains the ``drift`` of every model
    input and lists the inputs that readings can't supply. Returns the drift table.
    """
    training = saved_examples(spark, detector).filter("split_name = 'train'")
    input_cols = Detector.load(spark, detector).scaler.columns
    cycles, invalid_readings = _build_new_cycles(spark, readings)
    drift, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            detect_input_drift(training, cycles, input_cols, least_distance)
        ),
        partial(write_table, invalid_readings, f"{output}/quarantine"),
    )
    missing_features = literal_table(
        spark,
        [(name,) for name in input_cols if name not in cycles.columns],
        "feature string",
    )
    write_report(
        {"drift": drift, "absent_features": missing_features}, f"{output}/report"
    )
    return drift


def check_station_drift(
    spark: SparkSession,
    cycles: str,
    readings: str,
    output: str,
    least_distance: float = 0.1,
) -> DataFrame:
    """Compare each station's new readings with its non-synthetic history to detect faulty sensors before retraining.

    Writes and returns the ``drift`` of every measure present in both datasets. The ``report`` lists each station's
    ``drifted`` and ``silent`` measures. Readings without a valid timestamp go to ``quarantine``.
    """
    history, _ = split_real_synthetic(read_cycles(spark, cycles))
    require_columns(history, "station_id")
    rollups, invalid_readings = _build_new_cycles(spark, readings)
    measures = existing_columns(history, existing_columns(rollups, CYCLE_MEASURES))
    # The mean of a few readings can fall exactly on a rounding tie; summation order must not change the result.
    rounded_cycles = rollups.select(
        "station_id", *(rounded(F.col(name), 9).alias(name) for name in measures)
    )
    new_cycles, _ = run_concurrently(
        spark,
        partial(store, rounded_cycles),
        partial(write_table, invalid_readings, f"{output}/quarantine"),
    )
    drift = store(
        station_drift(history, new_cycles, measures, least_distance), f"{output}/drift"
    )
    agg_exprs = (
        F.expr(f"sort_array(collect_list(if({name}, measure, null))) as {name}")
        for name in ("drifted", "silent")
    )
    write_report(
        {"stations": drift.groupBy("station_id").agg(*agg_exprs)}, f"{output}/report"
    )
    return drift


def diagnose_detector(
    spark: SparkSession,
    detector: str,
    cycles: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate a saved detector at four thresholds on held-out validation and test cycles.

    Uses the split assignments saved with the detector. Cycles labelled since training are randomly assigned to
    validation or test. Writes the held-out cycles to ``scored``; the ``report`` also includes the most extreme test
    probabilities and the precision-recall curve. Returns the metrics for each threshold.
    """
    model = Detector.load(spark, detector)
    table = read_cycles(spark, cycles)
    examples = labelled_examples(
        table,
        existing_columns(table, model.scaler.columns),
        resolve_label_column(table),
    )
    fallback_split = F.when(
        RandomDraws(seed, ("cycle_id",)).uniform("diagnosis") < 0.5, "validation"
    ).otherwise("test")
    with_splits = skew_aware_join(
        examples,
        saved_examples(spark, detector).select("cycle_id", "split_name"),
        ["cycle_id"],
        "left",
    )
    holdout = with_splits.withColumn(
        "split_name", F.coalesce("split_name", fallback_split)
    ).filter("split_name != 'train'")
    scored = model.score(holdout).selectExpr(
        "cycle_id", "split_name", "label", "probability as score", "threshold"
    )
    scored = store(scored, f"{output}/scored")
    test_scores = scored.filter("split_name = 'test'").drop("threshold")
    sections = {
        "thresholds": metrics.score_diagnostics(scored, ["split_name"]),
        "test_extremes": metrics.score_extremes(
            test_scores, "cycle_id", ["split_name"]
        ),
        "test_precision_recall": metrics.precision_recall_curve(
            test_scores, ["split_name"]
        ),
    }
    write_report(sections, f"{output}/report")
    return sections["thresholds"]
