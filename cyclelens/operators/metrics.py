"""Exact evaluation metrics, computed for any number of models at once.

The classification metrics take rows with a 0/1 ``label`` and a finite ``score``, where a score at or
above the threshold is a positive prediction. ``keys`` are the grouping columns that identify a model or split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.numeric import constant, ratio_or_zero
from cyclelens.functions.sql_text import double_array
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.skew import skew_aware_join, top_n_per_group
from cyclelens.sources.storage import checkpoint

DEFAULT_THRESHOLD = 0.5
# Fixed thresholds that score_diagnostics evaluates in addition to the model's own.
_DIAGNOSTIC_THRESHOLDS = (0.5, 0.3, 0.1)


def _f1(true_positives: str, predicted_positives: str, positives: str) -> Column:
    return ratio_or_zero(
        F.expr(f"2 * ({true_positives})"),
        F.expr(f"({predicted_positives}) + ({positives})"),
    )


def filter_scored_rows(score_log: DataFrame, *splits: str) -> DataFrame:
    """Return distinct rows with a non-null score, restricted to ``splits`` if any are given."""
    split_df = (
        score_log.filter(F.col("split_name").isin(*splits)) if splits else score_log
    )
    return split_df.filter("score is not null").distinct()


def filter_labelled_rows(score_log: DataFrame, *splits: str) -> DataFrame:
    """Apply ``filter_scored_rows`` to rows whose ``true_label`` is 0 or 1, and rename that column to ``label``."""
    return filter_scored_rows(
        score_log.filter("true_label in (0, 1)"), *splits
    ).withColumnRenamed("true_label", "label")


def with_saved_thresholds(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Add each model's saved ``threshold``, or the default if it has none."""
    joined = skew_aware_join(
        scored, models.select("model_id", "threshold"), ["model_id"], "left"
    )
    return joined.fillna({"threshold": DEFAULT_THRESHOLD})


def confusion_counts(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix (``tn``, ``fp``, ``fn``, ``tp``) using each row's ``threshold``."""
    return scored.groupBy(*keys, "threshold").agg(
        F.expr("count_if(label = 0 and score < threshold) as tn"),
        F.expr("count_if(label = 0 and score >= threshold) as fp"),
        F.expr("count_if(label = 1 and score < threshold) as fn"),
        F.expr("count_if(label = 1 and score >= threshold) as tp"),
    )


def with_f1_and_accuracy(counts: DataFrame) -> DataFrame:
    """Add the anomaly class's ``f1`` and the ``accuracy`` to confusion counts."""
    accuracy = F.expr("try_divide(tn + tp, tn + fp + fn + tp)")
    return counts.withColumns(
        {"f1": _f1("tp", "tp + fp", "tp + fn"), "accuracy": accuracy}
    )


def classification_report(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from confusion counts, with macro and weighted averages."""

    def compute_class_metrics(
        correct: str, predicted: str, support: str
    ) -> list[Column]:
        precision, recall = (
            ratio_or_zero(F.col(correct), F.expr(total))
            for total in (predicted, support)
        )
        return [precision, recall, _f1(correct, predicted, support)]

    normal = compute_class_metrics("tn", "tn + fn", "tn + fp")
    anomalous = compute_class_metrics("tp", "tp + fp", "tp + fn")
    negatives = F.expr("tn + fp")
    positives = F.expr("tp + fn")
    total = F.expr("tn + fp + fn + tp")
    report_rows = {
        "0": (*normal, negatives),
        "1": (*anomalous, positives),
        "macro": (*((a + b) / 2 for a, b in zip(normal, anomalous)), total),
        "weighted": (
            *(
                (a * negatives + b * positives) / total
                for a, b in zip(normal, anomalous)
            ),
            total,
        ),
    }
    fields = ("class_name", "precision_value", "recall_value", "f1", "support")
    structs = (
        F.struct(
            *(
                value.alias(field)
                for field, value in zip(fields, (F.lit(name), *values))
            )
        )
        for name, values in report_rows.items()
    )
    return (
        with_f1_and_accuracy(counts)
        .drop("f1")
        .select(*keys, F.inline(F.array(*structs)), "accuracy")
    )


def threshold_sweep(
    scored: DataFrame,
    keys: Sequence[str] = (),
    low: float = 0.05,
    high: float = 0.2,
    steps: int = 30,
) -> DataFrame:
    """Compute predicted positives and F1 at evenly spaced thresholds.

    ``is_best`` marks the highest F1, with ties broken by the lowest step. Rows are pre-aggregated by the
    number of thresholds they meet, which avoids exploding the input once per step.
    """
    thresholds = double_array(
        [*(low + step * (high - low) / (steps - 1) for step in range(steps - 1)), high]
    )
    num_thresholds_met = F.array_size(
        F.filter(thresholds, lambda threshold: threshold <= F.col("score"))
    )
    histogram = scored.groupBy(*keys, num_thresholds_met.alias("reached")).agg(
        F.count("*").alias("row_count"), F.sum("label").alias("positives")
    )
    sweep = (
        histogram.select("*", F.posexplode(thresholds).alias("step_no", "threshold"))
        .groupBy(*keys, "step_no", "threshold")
        .agg(
            F.expr("sum(if(step_no < reached, row_count, 0)) as flagged"),
            F.expr("sum(if(step_no < reached, positives, 0)) as true_positives"),
            F.sum("positives").alias("positives"),
        )
        .withColumn("f1", _f1("true_positives", "flagged", "positives"))
    )
    f1_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("f1"), "step_no")
    )
    return sweep.withColumn("is_best", f1_rank == 1).drop("positives")


def count_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows (``tied``) and positives (``tied_positives``) per distinct score, and checkpoint the result."""
    counts = (F.count("*").alias("tied"), F.sum("label").alias("tied_positives"))
    return checkpoint(scored.groupBy(*keys, "score").agg(*counts))


def _cumulative_score_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return counts per distinct score, with running counts in descending score order and total positives."""
    return SeriesSpec(["score"], keys, descending=True).scan(
        count_by_score(scored, keys),
        running={
            "point_no": F.lit(1),
            "flagged": F.col("tied"),
            "true_positives": F.col("tied_positives"),
        },
        totals={"positives": F.col("tied_positives")},
    )


def precision_recall_curve(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 with each distinct score as the threshold, numbered from the highest."""
    return _cumulative_score_counts(scored, keys).select(
        *keys,
        "point_no",
        F.col("score").alias("threshold"),
        "flagged",
        "true_positives",
        F.try_divide("true_positives", "flagged").alias("precision_value"),
        ratio_or_zero(F.col("true_positives"), F.col("positives")).alias(
            "recall_value"
        ),
        _f1("true_positives", "flagged", "positives").alias("f1"),
    )


def best_f1_threshold(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``threshold`` that maximizes ``f1``, with ties broken by the lowest threshold."""
    curve = precision_recall_curve(scored, keys).select(*keys, "threshold", "f1")
    return top_n_per_group(curve, keys, [F.desc("f1"), "threshold"], 1, "place").drop(
        "place"
    )


def roc_area(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of concordant positive-negative pairs.

    Ties count as half. The result is null if only one class is present.
    """
    concordant_pairs = F.expr(
        "sum((tied - tied_positives) * (true_positives - tied_positives / 2))"
    )
    totals = (
        _cumulative_score_counts(scored, keys)
        .groupBy(*keys)
        .agg(
            F.sum("tied_positives").alias("positives"),
            F.expr("sum(tied - tied_positives)").alias("negatives"),
            concordant_pairs.alias("roc_area"),
        )
    )
    return totals.withColumn(
        "roc_area", F.expr("try_divide(roc_area, double(positives) * negatives)")
    )


def _with_model_metrics(
    df: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-model metrics on ``keys``. Without keys there is one model, so add its metrics as constants."""
    if keys:
        return skew_aware_join(df, metrics, keys, "left")
    metrics_row = metrics.first()
    return df.withColumns(
        {
            name: constant(metrics_row[name] if metrics_row else None)
            for name in metrics.columns
        }
    )


def tune_and_evaluate(
    validation: DataFrame, test: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the best-F1 threshold on the validation set and evaluate it on the test set.

    Models with no validation rows use the default threshold.
    """
    best_thresholds = best_f1_threshold(validation, keys).withColumnRenamed(
        "f1", "best_val_f1"
    )
    test_with_thresholds = _with_model_metrics(test, best_thresholds, keys).fillna(
        {"threshold": DEFAULT_THRESHOLD, "best_val_f1": 0.0}
    )
    counts = with_f1_and_accuracy(
        confusion_counts(test_with_thresholds, [*keys, "best_val_f1"])
    )
    return _with_model_metrics(
        counts, roc_area(test, keys).select(*keys, "roc_area"), keys
    ).selectExpr(
        *keys,
        "threshold as best_threshold",
        "best_val_f1",
        "f1 as test_f1",
        "roc_area as test_roc_area",
        "tn",
        "fp",
        "fn",
        "tp",
    )


def score_diagnostics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarize scores, with predicted positives and F1 at three fixed thresholds and each row's ``threshold``."""
    thresholds = {
        **{str(value): f"{value}D" for value in _DIAGNOSTIC_THRESHOLDS},
        "best": "threshold",
    }
    threshold_structs = (
        f"struct('{name}' as threshold_name, max({value}) as threshold, count_if(score >= {value}) as flagged, "
        f"count_if(score >= {value} and label = 1) as true_positives)"
        for name, value in thresholds.items()
    )
    summary = scored.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(label = 1) as positives"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.expr("least(greatest(avg(score), min(score)), max(score)) as mean_score"),
        F.expr(f"array({', '.join(threshold_structs)}) as trials"),
    )
    exploded = summary.selectExpr("* except (trials)", "inline(trials)")
    return exploded.withColumn("f1", _f1("true_positives", "flagged", "positives"))


def score_extremes(
    scored: DataFrame, id_col: str, keys: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Return the ``n`` lowest and highest scores with ``side`` and ``score_rank``; ties go to the lower ID."""
    lowest, highest = (
        top_n_per_group(scored, keys, [order, id_col], n, "score_rank").withColumn(
            "side", F.lit(side)
        )
        for side, order in (("lowest", F.asc("score")), ("highest", F.desc("score")))
    )
    return lowest.union(highest)


def regression_metrics(
    df: DataFrame, target: str, prediction: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE, RMSE, R-squared (null for a constant target) and the target's mean and standard deviation."""
    mse = F.avg((F.col(prediction) - F.col(target)) ** 2)
    return (
        df.filter(F.col(target).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("cycles"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.when(
                F.min(target) < F.max(target), 1 - F.try_divide(mse, F.var_pop(target))
            ).alias("r2"),
            F.avg(target).alias("target_mean"),
            F.stddev_samp(target).alias("target_std"),
        )
    )
