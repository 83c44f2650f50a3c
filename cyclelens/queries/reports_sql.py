"""DuckDB SQL equivalents of the reporting and data profiling queries."""

from cyclelens.queries.labels_sql import DEFINED_RULE_LABELS
from cyclelens.queries.shared_sql import CYCLES, WASTE_CLASSES, binned, flag
from cyclelens.sources.schemas import SCHEMAS

_COLUMN_TYPES = dict(field.split() for field in SCHEMAS["cycle_history"].split(", "))
_MISSING_CELLS = " + ".join(f"CAST({name} IS NULL AS INT)" for name in _COLUMN_TYPES)
_COHORTS = {
    "real": "is_synthetic IS NOT TRUE",
    "synthetic": "is_synthetic",
    "all": "true",
}
_METRICS = {
    "predicted_material_waste": "w",
    "process_stability": "1 - w",
    "energy_efficiency": "e",
    "overall_efficiency": "e * (1 - w)",
    "quality_score": "1 - 0.8 * w",
}

PRODUCTION_OVERVIEW = f"WITH {CYCLES}" + " UNION ALL ".join(f"""
    SELECT '{cohort}' AS cohort, count(*) AS cycles, count(DISTINCT station_id) AS stations,
        {len(_COLUMN_TYPES)} AS column_count, CAST(coalesce(sum({_MISSING_CELLS}), 0) AS BIGINT) AS missing_cells,
        1 - missing_cells / nullif(count(*) * column_count, 0) AS completeness
    FROM history WHERE {condition}""" for cohort, condition in _COHORTS.items())

KPI_SUMMARY = f"WITH {CYCLES}" + " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, count(*) AS cycles, avg({expr}) AS metric_mean, stddev_samp({expr}) AS metric_std
    FROM cycles""" for metric, expr in _METRICS.items())

HIGH_WASTE_COHORT = f"""
WITH {CYCLES}, quartile AS (SELECT quantile_cont(w, 0.75) FROM cycles)
SELECT (FROM quartile) AS waste_threshold, count(*) AS cycles, avg(tool_wear) AS mean_tool_wear,
    avg(e) AS mean_energy_efficiency
FROM cycles WHERE w > (FROM quartile)"""

WASTE_DRIVER_CORRELATIONS = f"""
WITH {CYCLES},
impacts AS (
    SELECT measure, count(x) AS pairs,
        CASE WHEN min(x) < max(x) AND count(DISTINCT w) FILTER (x IS NOT NULL) > 1 THEN abs(corr(x, w)) END AS impact
    FROM cells GROUP BY measure HAVING count(*) >= 10),
ranks AS (
    SELECT measure, CAST(row_number() OVER (ORDER BY impact DESC, measure) AS INT) AS driver_rank
    FROM impacts WHERE impact > 0.1 AND impact < 0.99 QUALIFY driver_rank <= 5)
SELECT * FROM impacts LEFT JOIN ranks USING (measure)"""

TOP_WASTE_CYCLES = f"""
WITH {CYCLES}
SELECT cycle_id, station_id,
    CAST(row_number() OVER (PARTITION BY station_id ORDER BY w DESC, cycle_id) AS INT) AS waste_rank,
    w AS predicted_material_waste, started_at, tool_wear, vibration_level
FROM cycles WHERE is_synthetic IS NOT TRUE QUALIFY waste_rank <= 10"""

SHIFT_WASTE_REPORT = f"""
WITH {CYCLES},
real_cycles AS (
    SELECT *, quantile_cont(w, 0.75) OVER () AS quartile FROM cycles
    WHERE is_synthetic IS NOT TRUE AND started_at IS NOT NULL)
SELECT station_id, shift_type, count(*) AS cycles, avg(w) AS mean_waste, avg(e * (1 - w)) AS mean_overall_efficiency,
    count(*) FILTER (w > quartile) AS high_waste_cycles, count(*) FILTER (tool_wear > 100) AS worn_tool_cycles
FROM real_cycles GROUP BY ALL"""

WASTE_ESTIMATE_ERRORS = f"""
WITH {CYCLES}
SELECT station_id, count(*) AS cycles, avg((w - waste_label) ^ 2) AS mse, sqrt(mse) AS rmse,
    CASE WHEN min(waste_label) < max(waste_label) THEN 1 - mse / var_pop(waste_label) END AS r2,
    avg(waste_label) AS target_mean, stddev_samp(waste_label) AS target_std
FROM cycles WHERE waste_label IS NOT NULL GROUP BY station_id"""

LABEL_DISTRIBUTION = f"""
WITH {CYCLES},
labels(label_name, names) AS (VALUES
    ('anomaly_label', ['0', '1', 'unclassified']),
    ('waste_label', ['very_low', 'low', 'medium', 'high', 'very_high', 'unclassified']),
    ('urgency_label', ['low', 'medium', 'high', 'urgent', 'critical', 'unclassified'])),
given AS (
    SELECT unnest(['anomaly_label', 'waste_label', 'urgency_label']) AS label_name,
        unnest([CAST(anomaly_label AS TEXT), {binned("waste_label", *WASTE_CLASSES)}, lower(urgency_label)]) AS name
    FROM history),
counts AS (
    SELECT label_name, coalesce(list_position(names, name), len(names)) AS class_order, count(*) AS n
    FROM given JOIN labels USING (label_name) GROUP BY ALL),
classes AS (
    SELECT label_name, unnest(names) AS class_name, CAST(generate_subscripts(names, 1) AS INT) AS class_order
    FROM labels)
SELECT classes.*, coalesce(n, 0) AS cycles, coalesce(n, 0) / sum(n) OVER (PARTITION BY label_name) AS cycle_share,
    n IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY label_name ORDER BY class_name = 'unclassified', n DESC NULLS LAST, class_order) AS is_mode
FROM classes LEFT JOIN counts USING (label_name, class_order)"""

STATION_FLAG_RATES = f"""
WITH flags AS (
    SELECT station_id,
        unnest(['high_waste_binary', 'maintenance_required', 'energy_waste', 'quality_issue', 'is_anomaly'])
            AS flag_name,
        unnest([high_waste_binary, maintenance_required, energy_waste, quality_issue,
            {flag("anomaly_label = 1")}]) AS raised
    FROM ({DEFINED_RULE_LABELS}) JOIN cycle_history USING (cycle_id))
SELECT station_id, flag_name, count(*) AS cycles, count(*) FILTER (raised = 1) AS positives,
    avg(raised) AS positive_share
FROM flags GROUP BY ALL"""

COLUMN_PROFILE = f"WITH {CYCLES}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{dtype}' AS dtype,
        CASE WHEN dtype IN ('int', 'bigint') AND count(DISTINCT {name}) = 2 THEN 'binary'
            WHEN dtype = 'string' THEN 'categorical' WHEN dtype = 'double' THEN 'continuous' ELSE 'other' END AS kind,
        count(*) - count({name}) AS n_missing, count(DISTINCT {name}) + least(n_missing, 1) AS n_unique
    FROM history""" for name, dtype in _COLUMN_TYPES.items())

DETECTOR_INPUT_AUDIT = f"""
WITH {CYCLES},
filled AS (
    SELECT measure AS feature, count(x) AS n FROM cells GROUP BY measure
    UNION ALL SELECT 'waste_label', count(waste_label) FROM history),
inputs AS (
    SELECT model_id, unnest(feature_columns) AS feature, generate_subscripts(feature_columns, 1) - 1 AS place
    FROM detector_models)
SELECT model_id, feature, CAST(min(place) AS INT) AS feature_no,
    feature IN {[name for name, dtype in _COLUMN_TYPES.items() if dtype == "double"]} AS available,
    (SELECT count(*) FROM history) - coalesce(max(n), 0) AS values_to_fill
FROM inputs LEFT JOIN filled USING (feature) WHERE feature <> 'iso_score' GROUP BY model_id, feature"""
