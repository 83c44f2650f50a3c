"""DuckDB SQL expression builders and CTEs shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from cyclelens.sources.schemas import CYCLE_MEASURES


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def number(expr: str) -> str:
    """Return SQL that parses a trimmed string as a double, yielding null unless it is a finite decimal."""
    decimal_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"(CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') THEN {finite_or_null(f'TRY_CAST({expr} AS DOUBLE)')} END)"


def utc_time(expr: str) -> str:
    """Return SQL that parses an ISO-8601 datetime string as a UTC timestamp, yielding null if it is invalid."""
    timestamp_pattern = (
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    )
    return rf"""(CASE WHEN regexp_full_match({expr}, '{timestamp_pattern}\d*(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            AND NOT starts_with({expr}, '0000')
        THEN TRY_CAST(regexp_extract({expr}, '{timestamp_pattern}') AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(regexp_extract({expr}, '([+-])\d\d:\d\d$', 1) || '1' AS BIGINT)
            * (60 * TRY_CAST(regexp_extract({expr}, '[+-](\d\d):\d\d$', 1) AS BIGINT)
                + TRY_CAST(right({expr}, 2) AS BIGINT)), 0)) END)"""


def binned(expr: str, edges: Iterable[float], labels: Iterable[str | float]) -> str:
    """Return SQL that maps a value to the label of its ``(low, high]`` bin."""
    edges = list(edges)
    when_clauses = (
        f"WHEN {expr} > {low} AND {expr} <= {high} THEN {label!r}"
        for low, high, label in zip(edges, edges[1:], labels)
    )
    return f"(CASE {' '.join(when_clauses)} END)"


def flag(condition: str) -> str:
    """Return SQL that evaluates to 1 when the condition is true and 0 otherwise."""
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def efficiency(temperature: str) -> str:
    """Return SQL that computes energy efficiency from a drive temperature."""
    normalized_temperature = (
        f"least(greatest((coalesce({temperature}, 25) - 20) / 60, 0), 1)"
    )
    return f"(CASE WHEN {temperature} <= 0 THEN 0.8 ELSE 1 - 0.3 * {normalized_temperature} END)"


def waste(imbalance: str) -> str:
    """Return SQL that estimates material waste from ``tool_wear``, ``vibration_level`` and gripper imbalance."""
    return f"""(0.6 * least(coalesce(tool_wear, 50) / 160, 1) + 0.25 * least(coalesce(vibration_level, 1) / 2, 1)
        + 0.15 * least(coalesce({imbalance}, 0) / 30, 1))"""


def sensor_group_columns(device: str, quantity: str) -> list[str]:
    """Return the mean, std and max column names for four sensors of the same type."""
    return [
        f"{device}{sensor_no}_{quantity}_{stat}"
        for sensor_no in (1, 2, 3, 4)
        for stat in ("mean", "std", "max")
    ]


def _sensor_group_array(device: str, quantity: str) -> str:
    return f"[{', '.join(sensor_group_columns(device, quantity))}]"


LEVELS = ("low", "medium", "high")
WASTE_CLASSES = (
    (0, 0.2, 0.4, 0.6, 0.8, 1),
    ("very_low", "low", "medium", "high", "very_high"),
)
MEASURES = f"[{', '.join(CYCLE_MEASURES)}]"

# history: the cycle history with non-finite values set to null. cycles: adds sensor group arrays and base scores.
# cells: unpivoted to one row per cycle and measure.
CYCLES = f"""
history AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in (*CYCLE_MEASURES, "waste_label"))})
    FROM cycle_history),
cycles AS (
    SELECT *,
        {_sensor_group_array("vfd", "temperature")} AS temperatures, {_sensor_group_array("conv", "speed")} AS speeds,
        {_sensor_group_array("gripper", "load")} AS loads, {_sensor_group_array("joint", "angle")} AS angles,
        {efficiency("avg_vfd_temperature_mean")} AS e, {waste("gripper_load_imbalance_mean")} AS w,
        (1 / nullif(1 + conv1_speed_std, 0) + 1 / nullif(1 + gripper1_load_std, 0)) / 2 AS s,
        CASE WHEN hour(started_at) BETWEEN 6 AND 13 THEN 'morning'
            WHEN hour(started_at) BETWEEN 14 AND 21 THEN 'afternoon'
            WHEN started_at IS NOT NULL THEN 'night' END AS shift_type
    FROM history),
cells AS (
    SELECT cycle_id, station_id, w, coalesce(anomaly_label IN (0, 1), false) AS inspected,
        unnest({list(CYCLE_MEASURES)}) AS measure, unnest(range({len(CYCLE_MEASURES)})) AS column_no,
        unnest({MEASURES}) AS x
    FROM cycles)"""

# readings: deduplicated readings with parsed timestamps. placed: readings with a valid timestamp, assigned to cycles.
# entries: one row per reading and sensor. equipment: equipment statistics aggregated per reading.
READINGS = f"""
readings AS (
    SELECT *, {utc_time("reading_time")} AS reading_at
    FROM (SELECT DISTINCT ON (reading_id) * FROM telemetry_readings)),
placed AS (
    SELECT *, CAST(floor((epoch_us(reading_at)
        - epoch_us(arg_min(reading_at, reading_id) OVER (PARTITION BY station_id))) / 6e7) AS BIGINT) AS cycle_no
    FROM readings WHERE reading_at IS NOT NULL),
entries AS (
    SELECT *, {number("sent")} AS x, coalesce(lower(trim(sent)) IN ('', 'nan'), true) AS is_missing,
        regexp_matches(sensor, 'VFD|Gripper|Conv|CycleCount|temperature|load|speed') AS is_key,
        CASE WHEN contains(sensor, 'VFD') AND contains(sensor, 'Temperature') THEN x END AS drive,
        CASE WHEN contains(sensor, 'Gripper_Load') THEN x END AS grip
    FROM (SELECT reading_id, unnest(map_keys(sensor_values)) AS sensor, unnest(map_values(sensor_values)) AS sent,
            generate_subscripts(map_keys(sensor_values), 1) AS place
        FROM readings)),
equipment AS (
    SELECT reading_id, avg(drive) AS avg_vfd_temperature, var_pop(drive) AS vfd_temperature_variance,
        max(drive) AS hottest, coalesce(sum(grip), 0) AS total_gripper_load,
        stddev_pop(grip) AS gripper_load_imbalance
    FROM readings LEFT JOIN entries USING (reading_id) GROUP BY reading_id)"""

# manifest: entries with run numbers. run_samples: samples of the manifest's CSV runs. runs: per-run aggregates.
RUNS = f"""
manifest AS (
    SELECT entry_id, filename, {finite_or_null("wear")} AS wear, row_number() OVER (ORDER BY entry_id) - 1 AS run_no
    FROM milling_manifest),
run_samples AS (
    SELECT run_no, filename, sample_id, wear,
        [{finite_or_null("vibration_x")}, {finite_or_null("vibration_y")}, {finite_or_null("force_z")}] AS channels,
        list_stddev_samp(channels) AS vibration_magnitude, list_max(channels) AS peak_vibration
    FROM manifest JOIN milling_samples USING (filename) WHERE ends_with(filename, '.csv')),
runs AS (
    SELECT run_no, filename, count(*) AS samples, wear AS tool_wear, avg(vibration_magnitude) AS vibration_level,
        avg(peak_vibration) AS peak_operation_force
    FROM run_samples GROUP BY run_no, filename, wear)"""

# uploads: the latest upload per file path. members: one row per top-level key of each valid JSON object.
DUMPS = f"""
uploads AS (
    SELECT *, coalesce(json_valid(json_text) AND regexp_matches(json_text, '^\\s*[{{]'), false) AS is_object
    FROM telemetry_files QUALIFY file_id = max(file_id) OVER (PARTITION BY file_path)),
members AS (
    SELECT *, {utc_time("time_key")} AS reading_at
    FROM (SELECT file_id, station_id, unnest(names) AS time_key, unnest(bodies) AS body,
            generate_subscripts(names, 1) - 1 AS entry_no
        FROM (SELECT *, json_keys(whole) AS names, json_extract(whole, '$.*') AS bodies
            FROM (SELECT *, CASE WHEN is_object THEN json_text END AS whole FROM uploads))))"""

# run_lines: the non-empty lines of each run file, as lists of fields.
RUN_FILES = r"""
run_lines AS (
    SELECT filename,
        [string_split(line, ',') FOR line IN string_split_regex(csv_text, '\r?\n') IF line <> ''] AS lines,
        len(lines) > 0 AND list_max([len(fields) FOR fields IN lines]) = len(lines[1]) AS readable
    FROM milling_files)"""
