"""DuckDB SQL equivalents of the model queries that don't depend on a fitted model."""

from cyclelens.queries.shared_sql import CYCLES, READINGS
from cyclelens.sources.schemas import (
    CYCLE_MEASURES,
    EQUIPMENT_STATISTICS,
    STANDARD_SENSORS,
)

DETECTOR_INPUT_DRIFT = f"""
WITH {CYCLES}, {READINGS},
stems AS (SELECT unnest({list(STANDARD_SENSORS)}) AS sensor, unnest({list(STANDARD_SENSORS.values())}) AS stem),
sides AS (
    SELECT measure, x, true AS trained FROM cells WHERE inspected
    UNION ALL
    SELECT stem || unnest(['_mean', '_std', '_max']), unnest([avg(x), stddev_samp(x), max(x)]), false
    FROM placed JOIN entries USING (reading_id) JOIN stems USING (sensor) GROUP BY station_id, cycle_no, stem
    UNION ALL
    SELECT unnest({list(EQUIPMENT_STATISTICS)}) || '_mean',
        unnest([{", ".join(f"avg({name})" for name in EQUIPMENT_STATISTICS)}]), false
    FROM placed JOIN equipment USING (reading_id) GROUP BY station_id, cycle_no),
shares AS (
    SELECT *, count_if(trained) OVER upto / nullif(count_if(trained) OVER whole, 0)
        - count_if(NOT trained) OVER upto / nullif(count_if(NOT trained) OVER whole, 0) AS gap
    FROM (SELECT measure, trained, round(x, 6) AS v FROM sides WHERE isfinite(x))
    WINDOW whole AS (PARTITION BY measure), upto AS (PARTITION BY measure ORDER BY v)),
compared AS (
    SELECT measure, count(v) FILTER (trained) AS train_values, count(v) FILTER (NOT trained) AS new_values,
        median(v) FILTER (trained) AS train_median, median(v) FILTER (NOT trained) AS new_median,
        max(abs(gap)) AS ks_distance,
        round(ks_distance, 12) > greatest(0.1, 1.36 * sqrt(1 / train_values + 1 / new_values)) AS drifted
    FROM (SELECT unnest({list(CYCLE_MEASURES)}) AS measure) LEFT JOIN shares USING (measure) GROUP BY measure)
SELECT *, coalesce(bool_or(drifted) OVER (), false) AS retrain FROM compared"""


_TELEMETRY_MEASURES = [
    name
    for name in CYCLE_MEASURES
    if name.startswith((*STANDARD_SENSORS.values(), *EQUIPMENT_STATISTICS))
]

STATION_INPUT_DRIFT = f"""
WITH {CYCLES}, {READINGS},
stems AS (SELECT unnest({list(STANDARD_SENSORS)}) AS sensor, unnest({list(STANDARD_SENSORS.values())}) AS stem),
sides AS (
    SELECT station_id, unnest({_TELEMETRY_MEASURES}) AS measure, unnest([{", ".join(_TELEMETRY_MEASURES)}]) AS x, true AS past
    FROM cycles WHERE is_synthetic IS NOT TRUE AND station_id IN (SELECT station_id FROM placed)
    UNION ALL
    SELECT station_id, stem || unnest(['_mean', '_std', '_max']), unnest([avg(x), stddev_samp(x), max(x)]), false
    FROM placed JOIN (SELECT reading_id, sensor, x FROM entries) USING (reading_id) JOIN stems USING (sensor)
    GROUP BY station_id, cycle_no, stem
    UNION ALL
    SELECT station_id, unnest({list(EQUIPMENT_STATISTICS)}) || '_mean',
        unnest([{", ".join(f"avg({name})" for name in EQUIPMENT_STATISTICS)}]), false
    FROM placed JOIN equipment USING (reading_id) GROUP BY station_id, cycle_no),
shares AS (
    SELECT *, count_if(past) OVER upto / nullif(count_if(past) OVER whole, 0)
        - count_if(NOT past) OVER upto / nullif(count_if(NOT past) OVER whole, 0) AS gap
    FROM (
        SELECT *, if(past, round(x, 6), coalesce(round(try_cast(x AS DECIMAL(18, 9)), 6)::DOUBLE, round(x, 6))) AS v
        FROM sides WHERE isfinite(x))
    WINDOW whole AS (PARTITION BY station_id, measure), upto AS (PARTITION BY station_id, measure ORDER BY v))
SELECT station_id, measure, count(v) FILTER (past) AS train_values, count(v) FILTER (NOT past) AS new_values,
    median(v) FILTER (past) AS train_median, median(v) FILTER (NOT past) AS new_median, max(abs(gap)) AS ks_distance,
    round(ks_distance, 12)
        > greatest(0.1, sqrt(-ln(0.025 / {len(_TELEMETRY_MEASURES)}) / 2 * (1 / train_values + 1 / new_values))) AS drifted,
    new_values = 0 AS silent
FROM shares GROUP BY station_id, measure"""
