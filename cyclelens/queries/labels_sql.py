"""DuckDB SQL equivalents of the labelling and label review queries."""

from cyclelens.queries.features_sql import STABILITY_FEATURES, WASTE_RISK_SCORES
from cyclelens.queries.shared_sql import (
    CYCLES,
    LEVELS,
    WASTE_CLASSES,
    binned,
    flag,
    sensor_group_columns,
    number,
)

_OPTIMIZATION_CLASSES = ((0, 0.5, 0.7, 0.9, 1), ("poor", "fair", "good", "excellent"))
_WASTE_SCORE = "(0.3 * tool_wear / 160 + 0.25 * vibration_level / 2 + 0.2 * (1 - e) + 0.25 * (1 - s))"
_REVIEWS = r"""
reviews AS (
    SELECT *, regexp_replace(is_anomaly, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS typed,
        lower(typed) AS spelling,
        CASE WHEN spelling IN ('true', 't', '1', '1.0', 'yes', 'y', 'anomaly', '-1', '-1.0') THEN 1
            WHEN spelling IN ('false', 'f', '0', '0.0', 'no', 'n', 'normal') THEN 0 END AS verdict
    FROM (SELECT DISTINCT * FROM label_reviews))"""


def _exceeds_p85(expr: str) -> str:
    return f"{expr} > quantile_cont({expr}, 0.85) OVER ()"


WASTE_SEVERITY_LABELS = f"""
WITH {CYCLES}
SELECT cycle_id, {_WASTE_SCORE} AS waste_prediction_score,
    {binned("waste_prediction_score", *WASTE_CLASSES)} AS waste_severity,
    {flag("waste_prediction_score > 0.5")} AS high_waste_binary
FROM cycles"""

EQUIPMENT_FAILURE_LABELS = f"""
WITH {CYCLES},
risks AS (
    SELECT cycle_id, ({flag(_exceeds_p85("list_max(temperatures)"))} + {flag(_exceeds_p85("vibration_level"))}
        + {flag(_exceeds_p85("tool_wear"))}) / 3 AS equipment_failure_risk
    FROM cycles)
SELECT *, {flag("equipment_failure_risk > 0.5")} AS maintenance_required,
    {binned("equipment_failure_risk", (0, 0.3, 0.6, 1), LEVELS)} AS maintenance_urgency
FROM risks"""

ENERGY_EFFICIENCY_LABELS = f"""
WITH {CYCLES},
rated AS (
    SELECT cycle_id, ((1 - t / nullif(max(t) OVER (), 0)) + r / nullif(max(r) OVER (), 0)) / 2 AS energy_efficiency
    FROM (SELECT cycle_id, avg_vfd_temperature_mean AS t,
            coalesce(list_sum(speeds), 0) / nullif(coalesce(list_sum(temperatures), 0) + 1e-6, 0) AS r
        FROM cycles))
SELECT *, {binned("energy_efficiency", (0, 0.4, 0.7, 1), LEVELS)} AS energy_efficiency_class,
    {flag("energy_efficiency < 0.5")} AS energy_waste
FROM rated"""

PROCESS_QUALITY_LABELS = f"""
WITH {CYCLES},
capable AS (
    SELECT *, (max(cycle_count_mean) OVER () - min(cycle_count_mean) OVER ())
        / nullif(6 * cycle_count_std + 1e-6, 0) AS process_capability
    FROM cycles)
SELECT cycle_id, s AS overall_process_stability,
    {binned("s", (0, 0.6, 0.8, 1), ("poor", "acceptable", "excellent"))} AS process_quality,
    {flag("s < 0.7")} AS quality_issue, process_capability,
    {binned("process_capability", (0, 1, 1.33, 2), ("incapable", "marginally_capable", "capable"))} AS capability_level
FROM capable"""

OPTIMIZATION_TARGETS = f"""
WITH {CYCLES},
scored AS (
    SELECT cycle_id, 0.3 * e + 0.4 * s + 0.3 * (1 - {_WASTE_SCORE}) AS optimization_score,
        {binned("optimization_score", *_OPTIMIZATION_CLASSES)} AS optimization_class,
        coalesce(avg(e) OVER () < 0.6, false) AS improve_energy,
        coalesce(avg(s) OVER () < 0.7, false) AS improve_stability,
        coalesce(avg({_WASTE_SCORE}) OVER () > 0.4, false) AS improve_waste
    FROM cycles)
SELECT *, NOT (improve_energy OR improve_stability OR improve_waste) AS balanced_improvement FROM scored"""

# Rule-based columns of the labelling job's output; model-derived columns are excluded.
DEFINED_RULE_LABELS = f"""
WITH {CYCLES},
scored AS (
    SELECT *, (0.3 * tool_wear / 160 + 0.25 * vibration_level / 2) / 0.55 AS waste,
        1 - avg_vfd_temperature_mean / nullif(max(avg_vfd_temperature_mean) OVER (), 0) AS efficiency
    FROM cycles)
SELECT cycle_id, {flag("waste > 0.5")} AS high_waste_binary, {flag("efficiency < 0.5")} AS energy_waste,
    {flag("s < 0.7")} AS quality_issue,
    {flag(_exceeds_p85("tool_wear") + " AND " + _exceeds_p85("vibration_level"))} AS maintenance_required,
    0.3 * efficiency + 0.4 * s + 0.3 * (1 - waste) AS optimization_score,
    {binned("optimization_score", *_OPTIMIZATION_CLASSES)} AS optimization_class
FROM scored"""

NORMALIZE_ANOMALY_LABELS = f"""
WITH {_REVIEWS}
SELECT review_id, cycle_id, spelling, verdict AS is_anomaly,
    coalesce(spelling, '') <> '' AND verdict IS NULL AS unmapped
FROM reviews"""

UNMAPPED_LABEL_SPELLINGS = f"""
SELECT spelling, count(*) AS reviews FROM ({NORMALIZE_ANOMALY_LABELS}) WHERE unmapped
GROUP BY spelling ORDER BY reviews DESC, spelling LIMIT 20"""

CHECK_CYCLE_LABELS = """
SELECT *, violations = 0 AS passed FROM (
    SELECT unnest(['not_null', 'numeric', 'binary', 'min_positives']) AS check_name,
        unnest([count(*) - count(anomaly_label), 0, count(*) FILTER (anomaly_label NOT IN (0, 1)),
            greatest(5 - count(*) FILTER (anomaly_label = 1), 0)]) AS violations
    FROM cycle_history)"""

CHECK_LABEL_BATCHES = f"""
WITH {_REVIEWS},
counts AS (
    SELECT batch_id, unnest(['not_null', 'numeric', 'binary', 'min_positives']) AS check_name,
        unnest([count(*) FILTER (coalesce(typed, '') = ''), count(*) FILTER (typed <> '' AND x IS NULL),
            count(*) FILTER (x NOT IN (0, 1)), greatest(5 - count(*) FILTER (x = 1), 0)]) AS violations
    FROM (SELECT *, {number("typed")} AS x FROM reviews) GROUP BY batch_id)
SELECT *, violations = 0 AS passed FROM counts"""

MERGE_LABEL_REVIEWS = f"""
WITH {_REVIEWS},
winners AS (
    SELECT * FROM reviews WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cycle_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1)
SELECT cycle_id, coalesce(verdict, own.anomaly_label) AS anomaly_label, review_id,
    coalesce(verdict, own.anomaly_label) IS DISTINCT FROM own.anomaly_label AS changed
FROM cycle_history AS own LEFT JOIN winners USING (cycle_id)"""

EXPORT_LABEL_REVIEW = f"""
WITH {CYCLES},
numbered AS (SELECT *, row_number() OVER (ORDER BY station_id, cycle_id) - 1 AS row_no FROM history)
SELECT cycle_id, row_no, station_id, started_at, anomaly_label, tool_wear, vibration_level FROM numbered
WHERE row_no IN (SELECT greatest(row_no + unnest([-3, -1, 0, 1, 3]), 0) FROM numbered WHERE anomaly_label = 1)"""

LIST_FIRST_ANOMALIES = f"""
WITH {CYCLES}
SELECT cycle_id, row_no, station_id, is_synthetic, started_at, {", ".join(sensor_group_columns("vfd", "temperature")[:8])}
FROM (SELECT *, row_number() OVER (ORDER BY cycle_id) - 1 AS row_no FROM history)
WHERE anomaly_label = 1 ORDER BY cycle_id LIMIT 20"""

ENGINEERED_CYCLE_LABELS = f"""
WITH {CYCLES},
scored AS (
    SELECT cycle_id, e, overall_process_stability,
        0.4 * material_waste_risk + 0.3 * (tool_wear_severity / 4) + 0.2 * (vibration_risk_score / 2 / 160)
            + 0.1 * maintenance_urgency AS score
    FROM cycles JOIN ({WASTE_RISK_SCORES}) USING (cycle_id) JOIN ({STABILITY_FEATURES}) USING (cycle_id))
SELECT cycle_id, score AS waste_prediction_score, {binned("score", *WASTE_CLASSES)} AS waste_severity,
    e AS energy_efficiency, overall_process_stability,
    0.3 * e + 0.4 * overall_process_stability + 0.3 * (1 - score) AS optimization_score,
    {binned("optimization_score", *_OPTIMIZATION_CLASSES)} AS optimization_class
FROM scored"""
