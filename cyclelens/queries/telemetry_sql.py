"""DuckDB SQL equivalents of the telemetry queries."""

from cyclelens.queries.shared_sql import READINGS, RUNS, efficiency, number, waste
from cyclelens.sources.schemas import STANDARD_SENSORS

SENSOR_CATALOG = f"""
WITH {READINGS}
SELECT sensor, CAST(row_number() OVER (ORDER BY min((reading_id, place))) - 1 AS INT) AS sensor_order,
    count(*) AS readings, count(DISTINCT station_id) AS stations,
    count(*) FILTER (is_missing) AS missing_values,
    count(*) FILTER (x IS NULL AND NOT is_missing) AS text_values,
    text_values = 0 AS is_numeric, is_numeric AND bool_or(is_key) AS is_key_sensor
FROM entries JOIN readings USING (reading_id) GROUP BY sensor"""

_SENSOR_COLUMNS = ", ".join(
    number(f"sensor_values['{sensor}']") + f" AS {sensor.lower()}"
    for sensor in STANDARD_SENSORS
)

FLATTEN_SENSOR_READINGS = f"""
WITH {READINGS}
SELECT reading_id, station_id, reading_at, {_SENSOR_COLUMNS}, len(images) > 0 AS has_images FROM readings"""

READING_EQUIPMENT_STATS = f"WITH {READINGS} SELECT * EXCLUDE (hottest) FROM equipment"

ASSIGN_READING_CYCLES = f"""
WITH {READINGS}
SELECT reading_id, readings.station_id, readings.reading_at, cycle_no
FROM readings LEFT JOIN placed USING (reading_id)"""

CYCLE_SENSOR_ROLLUP = f"""
WITH {READINGS},
dated AS (
    SELECT *, arg_min(reading_at, reading_id) OVER (PARTITION BY station_id, cycle_no) AS started_at FROM placed),
trusted AS (
    SELECT station_id, cycle_no, sensor, started_at, x FROM dated JOIN entries USING (reading_id) WHERE is_key
    QUALIFY bool_and(x IS NOT NULL OR is_missing) OVER (PARTITION BY station_id, sensor))
SELECT station_id, cycle_no, sensor, started_at, count(x) AS value_count, avg(x) AS value_mean,
    stddev_samp(x) AS value_std, max(x) AS value_max
FROM trusted WHERE x IS NOT NULL GROUP BY ALL"""

LEADING_READINGS = f"""
WITH {READINGS}
SELECT reading_id, CAST(row_number() OVER (ORDER BY reading_id) - 1 AS INT) AS record_no, station_id, reading_time,
    CAST(cardinality(sensor_values) AS INT) AS sensor_count
FROM readings ORDER BY reading_id LIMIT 1000"""

UPSERT_LATE_CYCLES = f"""
WITH {READINGS},
delivered AS (
    SELECT *, {number("sensor_values['Q_VFD1_Temperature']")} AS x,
        first_value(reading_at) OVER (PARTITION BY station_id ORDER BY received_at, reading_id) AS origin
    FROM readings WHERE reading_at IS NOT NULL)
SELECT station_id, CAST(floor((epoch_us(reading_at) - epoch_us(origin)) / 6e7) AS BIGINT) AS cycle_no,
    count(*) AS readings, avg(x) AS vfd1_mean, stddev_samp(x) AS vfd1_std, max(x) AS vfd1_max,
    CAST(min(received_at) AS DATE) AS first_batch, CAST(max(received_at) AS DATE) AS last_batch
FROM delivered GROUP BY ALL"""

MERGE_PRODUCTION_CYCLES = f"""
WITH {READINGS}, {RUNS},
rolled AS (
    SELECT station_id, cycle_no, count(*) AS readings, avg(avg_vfd_temperature) AS t,
        avg(gripper_load_imbalance) AS g, (SELECT nullif(count(*), 0) FROM runs) AS n
    FROM placed JOIN equipment USING (reading_id) GROUP BY station_id, cycle_no)
SELECT station_id, cycle_no, rolled.readings, tool_wear, vibration_level, {efficiency("t")} AS energy_efficiency,
    {waste("g")} AS predicted_material_waste
FROM rolled LEFT JOIN runs ON run_no = (cycle_no % n + n) % n"""

TELEMETRY_JOINT_HEALTH = f"""
WITH {READINGS},
joints AS (
    SELECT station_id, cycle_no, sensor, unnest([avg(x), stddev_samp(x), max(x)]) AS statistic
    FROM placed JOIN entries USING (reading_id) WHERE contains(sensor, 'JointAngle') AND x IS NOT NULL
    GROUP BY station_id, cycle_no, sensor),
spread AS (
    SELECT station_id, cycle_no, CAST(count(DISTINCT sensor) AS INT) AS joint_sensors, var_samp(statistic) AS v
    FROM (SELECT DISTINCT station_id, cycle_no FROM placed) LEFT JOIN joints USING (station_id, cycle_no) GROUP BY ALL)
SELECT station_id, cycle_no, joint_sensors, v AS joint_angle_variance, 1 / (1 + v) AS robot_stability,
    1 / (1 + sqrt(v)) AS angle_stability, 1 - v / nullif(max(v) OVER (), 0) AS angle_consistency
FROM spread"""
