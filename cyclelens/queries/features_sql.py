"""DuckDB SQL equivalents of the cycle feature queries."""

from cyclelens.queries.shared_sql import (
    CYCLES,
    LEVELS,
    MEASURES,
    binned,
    flag,
    sensor_group_columns,
)

_STATION_WINDOW = "WINDOW station AS (PARTITION BY station_id ORDER BY cycle_id)"
_STABILITY_GROUPS = ("temperature", "speed", "load", "angle")

CYCLE_CSV_HANDOFF = f"""
WITH {CYCLES}
SELECT cycle_id, station_id, is_synthetic, started_at, {MEASURES} AS measures, anomaly_label, waste_label,
    nullif(urgency_label, '') AS urgency_label
FROM history"""

WASTE_INDICATORS = f"""
WITH {CYCLES}
SELECT cycle_id, e AS energy_efficiency, w AS predicted_material_waste, 1 - w AS process_stability,
    e * (1 - w) AS overall_efficiency, 1 - 0.8 * w AS quality_score, 1 - e * (1 - w) AS optimization_potential,
    {binned("optimization_potential", (0, 0.2, 0.5, 1), LEVELS)} AS improvement_priority
FROM cycles"""

CALENDAR_FEATURES = f"""
WITH {CYCLES}
SELECT cycle_id, CAST(hour(started_at) AS INT) AS hour_of_day, CAST(isodow(started_at) - 1 AS INT) AS day_of_week,
    CAST(isodow(started_at) >= 6 AS INT) AS is_weekend, shift_type
FROM cycles"""

_LOAD_MEANS = ", ".join(
    f"avg({col_name})" for col_name in sensor_group_columns("gripper", "load")
)

EQUIPMENT_HEALTH_FEATURES = f"""
WITH {CYCLES}
SELECT cycle_id, list_max(temperatures) AS max_vfd_temperature,
    list_max(temperatures) - list_min(temperatures) AS vfd_temperature_range,
    {flag("list_stddev_samp(temperatures) > avg(list_stddev_samp(temperatures)) OVER ()")} AS vfd_temperature_anomaly,
    list_var_samp(speeds) AS conv_speed_variance, list_stddev_samp(speeds) AS conv_speed_imbalance,
    coalesce(list_sum(speeds), 0) AS total_conveyor_power,
    list_max(loads) - list_min(loads) AS gripper_load_asymmetry,
    1 - gripper_load_asymmetry / nullif(max(list_max(loads)) OVER (), 0) AS gripper_health_score,
    {flag(f"list_max(loads) > (SELECT list_avg([{_LOAD_MEANS}]) FROM history)")} AS gripper_overload_flag,
    list_var_samp(angles) AS joint_angle_variance, 1 / (1 + list_var_samp(angles)) AS robot_stability
FROM cycles"""

ENERGY_FEATURES = f"""
WITH {CYCLES}
SELECT cycle_id, coalesce(list_sum(temperatures), 0) AS total_heat_generation,
    1 / nullif(1 + total_heat_generation, 0) AS heat_dissipation_efficiency,
    coalesce(list_sum(speeds), 0) AS total_kinetic_energy,
    total_kinetic_energy / nullif(total_heat_generation + 1e-6, 0) AS energy_efficiency_ratio,
    list_avg(loads) * list_avg(speeds) AS work_performance_index,
    work_performance_index / nullif(total_heat_generation + 1e-6, 0) AS operational_efficiency
FROM cycles"""

_GROUP_SCORES = ", ".join(
    f"""1 / (1 + list_stddev_samp({group}s)) AS {group}_stability,
    1 - list_var_samp({group}s) / nullif(max(list_var_samp({group}s)) OVER (), 0) AS {group}_consistency"""
    for group in _STABILITY_GROUPS
)

STABILITY_FEATURES = f"""
WITH {CYCLES}
SELECT cycle_id, {_GROUP_SCORES},
    list_avg([temperature_stability, speed_stability, load_stability, angle_stability,
        1 / (1 + list_var_samp(angles)), 1 - w]) AS overall_process_stability
FROM cycles"""

INTERACTION_FEATURES = f"""
WITH {CYCLES}
SELECT cycle_id, avg_vfd_temperature_mean * conv1_speed_mean AS temp_speed_interaction,
    conv1_speed_mean / nullif(avg_vfd_temperature_mean + 1e-6, 0) AS efficiency_temperature_ratio,
    gripper1_load_mean / nullif(coalesce(list_sum(temperatures), 0) + 1e-6, 0) AS load_energy_ratio,
    tool_wear * vibration_level AS wear_vibration_product, 1 / nullif(tool_wear + 1e-6, 0) AS stability_wear_index,
    vfd1_temperature_mean * conv1_speed_mean AS vfd_conv_correlation,
    gripper1_pot_mean * joint1_angle_mean AS gripper_joint_correlation,
    vfd1_temperature_mean * gripper1_load_mean AS temperature_load_correlation
FROM cycles"""

WEAR_PROGRESSION = f"""
WITH {CYCLES}
SELECT cycle_id, station_id, coalesce(tool_wear - lag(tool_wear) OVER station, 0) AS tool_wear_rate,
    CASE WHEN tool_wear IS NOT NULL THEN sum(tool_wear) OVER station END AS cumulative_tool_wear,
    row_number() OVER (ORDER BY cycle_id) - 1 AS row_no,
    CASE WHEN tool_wear IS NOT NULL THEN sum(tool_wear) OVER (ORDER BY cycle_id) END AS plant_cumulative_wear
FROM history {_STATION_WINDOW}"""

_ROLLING_COLUMNS = ", ".join(
    f"""avg({col_name}) OVER (station ROWS 2 PRECEDING) AS {col_name}_rolling_mean_3,
    stddev_samp({col_name}) OVER (station ROWS 2 PRECEDING) AS {col_name}_rolling_std_3,
    coalesce({col_name} - lag({col_name}) OVER station, 0) AS {col_name}_trend"""
    for col_name in sensor_group_columns("vfd", "temperature")[:9]
)

ROLLING_SENSOR_STATS = (
    f"WITH {CYCLES} SELECT cycle_id, {_ROLLING_COLUMNS} FROM history {_STATION_WINDOW}"
)

WASTE_RISK_SCORES = f"""
WITH {CYCLES},
graded AS (
    SELECT cycle_id, CAST({binned("tool_wear", (0, 30, 70, 120, 160), (1, 2, 3, 4))} AS DOUBLE) AS tool_wear_severity,
        CASE WHEN vibration_level < 0.5 THEN 'low' WHEN vibration_level < 1 THEN 'medium'
            WHEN vibration_level >= 1 THEN 'high' END AS vibration_severity,
        vibration_level * tool_wear AS vibration_risk_score,
        (tool_wear / 160 + vibration_level / 2) / 2 AS material_waste_risk,
        ({flag("vibration_level > quantile_cont(vibration_level, 0.8) OVER ()")}
            + {flag("list_max(temperatures) > quantile_cont(list_max(temperatures), 0.8) OVER ()")}
        ) / 2 AS maintenance_urgency
    FROM cycles)
SELECT *, 0.4 * material_waste_risk + 0.3 * tool_wear_severity / 4 + 0.2 * vibration_risk_score / 2
        + 0.1 * maintenance_urgency AS waste_prediction_score,
    {binned("material_waste_risk", (0, 0.3, 0.6, 1), LEVELS)} AS waste_risk_category,
    {binned("waste_prediction_score", (0, 0.3, 0.6, 1), LEVELS)} AS waste_risk_level
FROM graded"""


def _z_score_sql(col_name: str) -> str:
    return f"({col_name} - avg({col_name}) OVER ()) / (stddev_samp({col_name}) OVER () + 1e-6)"


ZSCORE_OUTLIER_FLAGS = f"""
WITH {CYCLES},
scores AS (
    SELECT cycle_id, {_z_score_sql("avg_vfd_temperature_mean")} AS temperature_z,
        {_z_score_sql("vibration_level")} AS vibration_z, {_z_score_sql("tool_wear")} AS wear_z
    FROM history)
SELECT *, {flag("abs(temperature_z) > 2")} AS temperature_anomaly,
    {flag("abs(vibration_z) > 2")} AS vibration_level_anomaly, {flag("abs(wear_z) > 2")} AS tool_wear_anomaly
FROM scores"""

# Formula-based columns of the feature job's output; model-derived columns are excluded.
ENGINEERED_FORMULA_FEATURES = f"""
WITH {CYCLES}
SELECT cycle_id, shift_type, list_max(temperatures) AS max_vfd_temperature,
    1 / (1 + list_stddev_samp(temperatures)) AS temperature_stability,
    coalesce(tool_wear - lag(tool_wear) OVER station, 0) AS tool_wear_rate,
    avg(vfd1_temperature_mean) OVER (station ROWS 2 PRECEDING) AS vfd1_rolling_mean,
    maintenance_urgency, material_waste_risk, waste_prediction_score
FROM cycles JOIN ({WASTE_RISK_SCORES}) USING (cycle_id) {_STATION_WINDOW}"""

# numbered: non-synthetic cycles with a per-station tool number that increments whenever wear drops.
_TOOL_CTES = f"""{CYCLES},
marked AS (
    SELECT *, {flag("tool_wear < lag(tool_wear IGNORE NULLS) OVER station")} AS changed
    FROM cycles WHERE is_synthetic IS NOT TRUE {_STATION_WINDOW}),
numbered AS (SELECT *, CAST(1 + sum(changed) OVER station AS BIGINT) AS tool_no FROM marked {_STATION_WINDOW})"""

TOOL_LIFE_SPANS = f"""
WITH {_TOOL_CTES}
SELECT station_id, tool_no, min(cycle_id) AS first_cycle_id, max(cycle_id) AS last_cycle_id, count(*) AS cycles,
    arg_max(tool_wear, cycle_id) AS final_wear, avg(w) AS mean_waste, avg(waste_label) AS mean_measured_waste,
    tool_no < max(tool_no) OVER (PARTITION BY station_id) AS replaced
FROM numbered GROUP BY station_id, tool_no"""

# Remaining tool life estimates. Requires a ``known`` CTE holding the rows of ``numbered`` to estimate from.
_REMAINING_LIFE_SQL = """lives AS (
    SELECT station_id, tool_no, tool_wear, tool_no = max(tool_no) OVER (PARTITION BY station_id) AS in_use,
        row_number() OVER (PARTITION BY station_id, tool_no ORDER BY cycle_id DESC) - 1 AS cycles_after
    FROM known),
stations AS (
    SELECT station_id AS asker, count(*) AS cycles_run, max(tool_wear) AS wear FROM lives WHERE in_use GROUP BY 1),
comparable AS (
    SELECT asker, station_id, tool_no, in_use, max(cycles_after) FILTER (tool_wear >= wear) AS remainder
    FROM stations, lives GROUP BY asker, wear, station_id, tool_no, in_use
    HAVING wear BETWEEN min(tool_wear) AND max(tool_wear)),
hazards AS (
    SELECT asker, t, count_if(remainder = t AND NOT in_use) / count_if(remainder >= t) AS hazard
    FROM (SELECT asker, unnest(range(max(remainder))) AS t FROM comparable GROUP BY asker)
    JOIN comparable USING (asker) GROUP BY asker, t),
areas AS (
    SELECT asker, sum(chance) AS area
    FROM (SELECT asker, product(1 - hazard) OVER (PARTITION BY asker ORDER BY t) AS chance FROM hazards) GROUP BY asker)
SELECT asker AS station_id, cycles_run, wear AS current_wear, count(remainder) AS plant_tools,
    CASE WHEN wear IS NOT NULL THEN coalesce(area, 0) END AS plant_cycles_left,
    count(remainder) FILTER (comparable.station_id = asker AND NOT in_use) AS own_tools,
    coalesce(avg(remainder) FILTER (comparable.station_id = asker AND NOT in_use), plant_cycles_left) AS cycles_left
FROM stations LEFT JOIN comparable USING (asker) LEFT JOIN areas USING (asker) GROUP BY asker, cycles_run, wear, area"""

REMAINING_TOOL_LIFE = (
    f"WITH {_TOOL_CTES}, known AS (FROM numbered), {_REMAINING_LIFE_SQL}"
)

TOOL_LIFE_BACKTEST = f"""
WITH {_TOOL_CTES},
known AS (FROM numbered WHERE cycle_id <= (SELECT floor(median(cycle_id::DOUBLE))::HUGEINT FROM numbered)),
in_use_then AS (SELECT station_id, max(tool_no) AS tool_no FROM known GROUP BY station_id),
finished AS (
    SELECT count(*) AS life FROM known ANTI JOIN in_use_then USING (station_id, tool_no) GROUP BY station_id, tool_no),
outcomes AS (
    SELECT station_id, tool_no, count(*) AS life, tool_no < max(tool_no) OVER (PARTITION BY station_id) AS replaced
    FROM numbered GROUP BY station_id, tool_no)
SELECT station_id, cycles_run, current_wear, cycles_left,
    CASE WHEN mean_life IS NOT NULL THEN greatest(mean_life - cycles_run, 0) END AS by_mean_life,
    life - cycles_run AS cycles_since, replaced
FROM (SELECT *, (SELECT avg(life) FROM finished) AS mean_life FROM (WITH {_REMAINING_LIFE_SQL}))
JOIN in_use_then USING (station_id) JOIN outcomes USING (station_id, tool_no)"""
