"""DuckDB SQL equivalents of the CNC workbook and milling queries."""

from cyclelens.queries.shared_sql import (
    LEVELS,
    READINGS,
    RUN_FILES,
    RUNS,
    binned,
    number,
)

# kept: one row per cell of each station's largest sheet, limited to data rows and non-empty columns.
_SHEETS = f"""
largest AS (
    SELECT station_id, sheet_no FROM cnc_sheet_rows GROUP BY station_id, sheet_no
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, sheet_no) = 1),
grid AS (
    SELECT row_id, station_id, sheet_no, place, nullif(trim(cells[place + 1]), '') AS cell, {number("cell")} AS x
    FROM (SELECT *, unnest(range((SELECT max(len(cells)) FROM cnc_sheet_rows))) AS place
        FROM cnc_sheet_rows JOIN largest USING (station_id, sheet_no))),
filled AS (
    SELECT * FROM grid
    QUALIFY count(cell) OVER (PARTITION BY row_id) > 0 AND count(cell) OVER (PARTITION BY station_id, place) > 0),
kept AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY row_id ORDER BY place) - 1 AS INT) AS param_no FROM filled
    WINDOW same_row AS (PARTITION BY row_id)
    QUALIFY 2 * (count(cell) OVER same_row - count(x) OVER same_row) <= count(*) OVER same_row)"""

CLEAN_CNC_SHEETS = f"""
WITH {_SHEETS}
SELECT row_id, station_id, sheet_no, list(cell ORDER BY place) AS params,
    CAST(count(cell) - count(x) AS INT) AS text_cells
FROM kept GROUP BY ALL"""

CNC_PARAM_STATS = f"""
WITH {_SHEETS}
SELECT station_id, param_no, count(x) AS value_count, avg(x) AS param_mean, stddev_samp(x) AS param_std
FROM kept GROUP BY station_id, param_no HAVING count(cell) = count(x)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY param_no) <= 3"""

MILLING_MANIFEST_AUDIT = f"""
WITH {RUNS}, {RUN_FILES},
typed AS (SELECT filename, count(*) AS n FROM milling_samples GROUP BY filename)
SELECT entry_id, run_no,
    CASE WHEN n IS NULL AND lines IS NULL THEN 'missing' WHEN NOT ends_with(filename, '.csv') THEN 'not_csv'
        WHEN n IS NULL AND NOT readable THEN 'unreadable' ELSE 'loaded' END AS status,
    CASE WHEN status = 'loaded' THEN coalesce(n, len(lines) - 1) ELSE 0 END AS samples,
    filename IS NOT NULL AND entry_id > min(entry_id) OVER (PARTITION BY filename) AS listed_before
FROM manifest LEFT JOIN typed USING (filename) LEFT JOIN run_lines USING (filename)"""

MILLING_SAMPLE_FEATURES = f"""
WITH {RUNS}
SELECT run_no, sample_id, wear AS tool_wear_label, vibration_magnitude, peak_vibration,
    {binned("wear", (0, 50, 100, 160), LEVELS)} AS wear_severity
FROM run_samples"""

MILLING_RUN_SUMMARY = f"""
WITH {RUNS}
SELECT *, (SELECT avg(wear) FROM run_samples) AS global_tool_wear_mean,
    (SELECT stddev_samp(wear) FROM run_samples) AS global_tool_wear_std
FROM runs"""

MATCH_CYCLES_TO_RUNS = f"""
WITH {READINGS}, {RUNS},
wanted AS (
    SELECT DISTINCT station_id, cycle_no, (cycle_no % n + n) % n AS wanted_run_no
    FROM (SELECT *, (SELECT nullif(count(*), 0) FROM runs) AS n FROM placed))
SELECT wanted.*, run_no IS NOT NULL AS matched, filename, tool_wear
FROM wanted LEFT JOIN runs ON run_no = wanted_run_no"""
