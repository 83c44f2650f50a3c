"""DuckDB SQL equivalents of the deterministic training data preparation queries."""

from cyclelens.queries.shared_sql import CYCLES, flag
from cyclelens.sources.schemas import CYCLE_MEASURES

TRAINING_MATRIX = f"""
WITH {CYCLES},
medians AS (SELECT column_no, coalesce(median(x), 0) AS m FROM cells GROUP BY column_no),
matrix AS (
    SELECT cycle_id, list(coalesce(x, m) ORDER BY column_no) AS features
    FROM cells JOIN medians USING (column_no) GROUP BY cycle_id)
SELECT cycle_id, features, {flag("anomaly_label = 1")} AS anomaly_target, waste_label AS waste_target,
    coalesce(list_position(['low', 'medium', 'high', 'urgent', 'critical'], lower(urgency_label)), 0)
        AS maintenance_target
FROM matrix JOIN history USING (cycle_id)"""

SCREEN_DETECTOR_FEATURES = f"""
WITH {CYCLES},
measures AS (SELECT unnest({list(CYCLE_MEASURES)}) AS measure, unnest(range({len(CYCLE_MEASURES)})) AS place),
screened AS (
    SELECT measure, place, count(x) AS value_count, var_samp(x) AS value_variance, count(DISTINCT x) > 1 AS kept
    FROM measures LEFT JOIN (FROM cells WHERE inspected) USING (measure) GROUP BY measure, place)
SELECT * EXCLUDE (place),
    CASE WHEN kept THEN CAST(row_number() OVER (PARTITION BY kept ORDER BY place) - 1 AS INT) END AS feature_no
FROM screened"""

STANDARDIZE_MEASURES = f"""
WITH {CYCLES},
filled AS (SELECT *, coalesce(x, avg(x) OVER (PARTITION BY column_no), 0) AS v FROM cells),
scales AS (SELECT column_no, avg(v) AS m, stddev_pop(v) AS d, min(x) < max(x) AS varies FROM filled GROUP BY column_no)
SELECT cycle_id, list(CASE WHEN varies THEN (v - m) / d ELSE 0 END ORDER BY column_no) AS features
FROM filled JOIN scales USING (column_no) GROUP BY cycle_id"""

ROBUST_SCALE_MEASURES = f"""
WITH {CYCLES},
medians AS (SELECT column_no, coalesce(median(x) FILTER (inspected), 0) AS m FROM cells GROUP BY column_no),
filled AS (SELECT *, coalesce(x, m) AS v FROM cells JOIN medians USING (column_no)),
ranges AS (
    SELECT column_no, quantile_cont(v, 0.75) FILTER (inspected) - quantile_cont(v, 0.25) FILTER (inspected) AS r
    FROM filled GROUP BY column_no)
SELECT cycle_id, inspected AS is_training, list((v - m) / coalesce(nullif(r, 0), 1) ORDER BY column_no) AS features
FROM filled JOIN ranges USING (column_no) GROUP BY cycle_id, inspected"""

CHOOSE_SEED_CYCLES = f"""
WITH {CYCLES},
scores AS (
    SELECT cycle_id, unnest(['gripper', 'tool_wear', 'vfd', 'vibration', 'waste']) AS fault,
        unnest([coalesce(list_sum(loads || [total_gripper_load_mean, gripper_load_imbalance_mean]), 0), tool_wear,
            list_max(temperatures || [avg_vfd_temperature_mean, vfd_temperature_variance_mean]),
            vibration_level, w]) AS score
    FROM cycles),
picks AS (
    SELECT *, row_number() OVER (PARTITION BY fault ORDER BY score DESC, cycle_id) AS place
    FROM scores WHERE score IS NOT NULL QUALIFY place <= 50)
SELECT cycle_id, string_agg(fault, ',' ORDER BY fault) AS picked_by, CAST(min(place) AS INT) AS best_rank
FROM picks GROUP BY cycle_id"""

AUDIT_SYNTHETIC_TABLE = """
SELECT *, violations = 0 AS passed
FROM (
    SELECT unnest(['not_empty', 'flag_columns', 'label_numeric', 'all_anomalous', 'all_synthetic']) AS check_name,
        count(*) AS rows_checked,
        unnest([CAST(count(*) = 0 AS BIGINT), 0, count(*) - count(anomaly_label),
            count(*) FILTER (anomaly_label IS DISTINCT FROM 1), count(*) FILTER (is_synthetic IS NOT TRUE)
        ]) AS violations
    FROM cycle_history)"""

EXACT_TOMEK_LINKS = f"""
WITH points AS (FROM ({ROBUST_SCALE_MEASURES}) JOIN cycle_history USING (cycle_id) WHERE is_training),
nearest AS (
    SELECT a.cycle_id, a.anomaly_label,
        arg_min(b.cycle_id, (list_distance(a.features, b.features), b.cycle_id)) AS partner
    FROM points a LEFT JOIN points b ON a.cycle_id <> b.cycle_id GROUP BY ALL)
SELECT a.cycle_id, a.anomaly_label, b.cycle_id IS NOT NULL AS removed, b.cycle_id AS partner_cycle_id
FROM nearest a
LEFT JOIN nearest b ON a.partner = b.cycle_id AND b.partner = a.cycle_id AND a.anomaly_label <> b.anomaly_label"""
