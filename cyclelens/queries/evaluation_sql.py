"""DuckDB SQL equivalents of the detector evaluation queries."""

from cyclelens.queries.shared_sql import finite_or_null

# scored: deduplicated rows with a finite score. judged: scored rows with a binary label, plus the model's threshold.
# curve: predicted and true positive counts at each distinct validation score. areas: rank-based ROC AUC.
_SCORE_LOG_CTES = f"""
scored AS (SELECT DISTINCT * FROM detector_scores WHERE isfinite(score)),
judged AS (
    SELECT scored.*, true_label = 1 AS positive, coalesce({finite_or_null("threshold")}, 0.5) AS saved
    FROM scored LEFT JOIN detector_models USING (model_id) WHERE true_label IN (0, 1)),
curve AS (
    SELECT DISTINCT model_id, dense_rank() OVER down AS point_no, score AS threshold, count(*) OVER down AS flagged,
        count(*) FILTER (positive) OVER down AS true_positives,
        count(*) FILTER (positive) OVER (PARTITION BY model_id) AS positives
    FROM judged WHERE split_name = 'validation' WINDOW down AS (PARTITION BY model_id ORDER BY score DESC)),
areas AS (
    SELECT model_id, split_name, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
        (sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
            AS roc_area
    FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
        FROM judged WINDOW up AS (PARTITION BY model_id, split_name ORDER BY score))
    GROUP BY model_id, split_name)"""


def _confusion_counts_sql(threshold: str) -> str:
    return f"""count(*) FILTER (NOT positive AND score < {threshold}) AS tn,
        count(*) FILTER (NOT positive AND score >= {threshold}) AS fp,
        count(*) FILTER (positive AND score < {threshold}) AS fn,
        count(*) FILTER (positive AND score >= {threshold}) AS tp"""


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


DETECTOR_CONFUSION_COUNTS = f"""
WITH {_SCORE_LOG_CTES} SELECT model_id, split_name, saved AS threshold, {_confusion_counts_sql("saved")} FROM judged GROUP BY ALL"""

PER_CLASS_METRICS = f"""
WITH {_SCORE_LOG_CTES},
counts AS (SELECT model_id, {_confusion_counts_sql("saved")} FROM judged WHERE split_name = 'test' GROUP BY model_id),
classes AS (
    SELECT model_id, class_name, {_ratio_sql("hits", "predicted")} AS precision_value,
        {_ratio_sql("hits", "support")} AS recall_value,
        {_ratio_sql("2 * precision_value * recall_value", "precision_value + recall_value")} AS f1, support, accuracy
    FROM (SELECT model_id, unnest(['0', '1']) AS class_name, unnest([tn, tp]) AS hits,
            unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support,
            (tn + tp) / (tn + fp + fn + tp) AS accuracy
        FROM counts))
FROM classes
UNION ALL
SELECT model_id, 'macro', avg(precision_value), avg(recall_value), avg(f1), CAST(sum(support) AS BIGINT), max(accuracy)
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted', weighted_avg(precision_value, support), weighted_avg(recall_value, support),
    weighted_avg(f1, support), CAST(sum(support) AS BIGINT), max(accuracy)
FROM classes GROUP BY model_id"""

THRESHOLD_SWEEP = f"""
WITH {_SCORE_LOG_CTES},
tried AS (
    SELECT *, CASE WHEN step_no = 29 THEN 2e-1 ELSE 5e-2 + step_no * 15e-2 / 29 END AS threshold
    FROM (SELECT *, CAST(unnest(range(30)) AS INT) AS step_no FROM judged WHERE split_name = 'validation')),
steps AS (
    SELECT model_id, step_no, threshold, count(*) FILTER (score >= threshold) AS flagged,
        count(*) FILTER (score >= threshold AND positive) AS true_positives,
        {_ratio_sql("2 * true_positives", "flagged + count(*) FILTER (positive)")} AS f1
    FROM tried GROUP BY model_id, step_no, threshold)
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, step_no) = 1 AS is_best FROM steps"""

PRECISION_RECALL_POINTS = f"""
WITH {_SCORE_LOG_CTES}
SELECT * EXCLUDE (positives), true_positives / flagged AS precision_value,
    {_ratio_sql("true_positives", "positives")} AS recall_value, 2 * true_positives / (flagged + positives) AS f1
FROM curve"""

DETECTOR_ROC_AREA = f"WITH {_SCORE_LOG_CTES} SELECT * FROM areas"

TUNE_AND_EVALUATE = f"""
WITH {_SCORE_LOG_CTES},
best AS (
    SELECT model_id, threshold, 2 * true_positives / (flagged + positives) AS f1 FROM curve
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold) = 1),
counts AS (
    SELECT model_id, split_name, coalesce(threshold, 0.5) AS best_threshold, coalesce(f1, 0) AS best_val_f1,
        {_confusion_counts_sql("coalesce(threshold, 0.5)")}
    FROM judged LEFT JOIN best USING (model_id) WHERE split_name = 'test' GROUP BY ALL)
SELECT model_id, best_threshold, best_val_f1, {_ratio_sql("2 * tp", "2 * tp + fp + fn")} AS test_f1,
    roc_area AS test_roc_area, tn, fp, fn, tp
FROM counts JOIN areas USING (model_id, split_name)"""

SCORE_DIAGNOSTICS = f"""
WITH {_SCORE_LOG_CTES},
tried AS (
    SELECT *, unnest(['0.5', '0.3', '0.1', 'best']) AS threshold_name, unnest([5e-1, 3e-1, 1e-1, saved]) AS threshold
    FROM judged WHERE split_name IN ('validation', 'test'))
SELECT model_id, split_name, threshold_name, threshold, count(*) FILTER (positive) AS positives,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
    count(*) FILTER (score >= threshold) AS flagged,
    {_ratio_sql("2 * count(*) FILTER (score >= threshold AND positive)", "flagged + positives")} AS f1
FROM tried GROUP BY model_id, split_name, threshold_name, threshold"""

SCORE_EXTREMES = f"""
WITH {_SCORE_LOG_CTES}
SELECT model_id, side,
    CAST(row_number() OVER (PARTITION BY model_id, side ORDER BY score * direction, score_id) AS INT) AS score_rank,
    score_id, score, true_label
FROM (SELECT *, unnest(['lowest', 'highest']) AS side, unnest([1, -1]) AS direction FROM scored)
WHERE split_name = 'test' QUALIFY score_rank <= 10"""
