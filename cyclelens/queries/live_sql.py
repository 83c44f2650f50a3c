"""DuckDB SQL batch queries that compute each streaming job's final state from its full input."""

from cyclelens.queries.shared_sql import CYCLES, DUMPS, READINGS, efficiency

STREAM_TELEMETRY_FILES = f"""
WITH {DUMPS}
SELECT file_path, file_id, CASE WHEN is_object THEN 'loaded' ELSE 'broken' END AS status,
    count(entry_no) AS readings, count(entry_no) - count(reading_at) AS bad_times,
    min(reading_at) AS earliest_at, max(reading_at) AS latest_at
FROM uploads LEFT JOIN members USING (file_id) GROUP BY ALL"""

STREAM_CYCLE_ROLLUP = f"""
WITH {READINGS}
SELECT station_id, date_trunc('minute', reading_at) AS minute_start, count(*) AS readings,
    avg(avg_vfd_temperature) AS temperature_mean, max(avg_vfd_temperature) AS temperature_max,
    avg(gripper_load_imbalance) AS imbalance_mean, {efficiency("temperature_mean")} AS energy_efficiency
FROM placed JOIN equipment USING (reading_id) GROUP BY station_id, minute_start"""

STREAM_LIMIT_ALERTS = f"""
WITH {READINGS},
measured AS (SELECT * FROM placed JOIN equipment USING (reading_id)),
breached AS (
    SELECT station_id, 'vfd_temperature' AS limit_name, reading_at, hottest AS x FROM measured WHERE hottest >= 60
    UNION ALL
    SELECT station_id, 'gripper_imbalance', reading_at, gripper_load_imbalance FROM measured
    WHERE gripper_load_imbalance > 15 + 1e-9),
paused AS (
    SELECT *, reading_at - lag(reading_at) OVER (PARTITION BY station_id, limit_name ORDER BY reading_at) AS pause
    FROM breached),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
        OVER (PARTITION BY station_id, limit_name ORDER BY reading_at) AS episode_no
    FROM paused)
SELECT station_id, limit_name, min(reading_at) AS started_at, max(reading_at) AS ended_at, count(*) AS breaches,
    max(x) AS peak_value
FROM numbered GROUP BY station_id, limit_name, episode_no"""

STREAM_WEAR_MONITOR = f"""
WITH {CYCLES},
stations AS (
    SELECT station_id, count(*) AS cycles, sum(tool_wear) AS cumulative_tool_wear,
        count(*) FILTER (vibration_level >= 1.5) AS high_vibration_cycles, max(cycle_id) AS latest_cycle_id,
        list(tool_wear ORDER BY cycle_id DESC) AS wear
    FROM history WHERE tool_wear IS NOT NULL AND is_synthetic IS NOT TRUE GROUP BY station_id)
SELECT * EXCLUDE (wear), wear[1] AS tool_wear, coalesce(wear[1] - wear[2], 0) AS tool_wear_rate,
    wear[1] > 100 AS replace_tool
FROM stations"""
