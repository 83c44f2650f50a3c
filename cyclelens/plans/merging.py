"""Jobs that merge telemetry, machining sheets and milling runs into the cycle table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.rowwise import row_count
from cyclelens.functions.sql_text import quoted
from cyclelens.operators import features, milling, reports
from cyclelens.operators.columns import existing_columns
from cyclelens.operators.cycles import CYCLE_KEY
from cyclelens.operators.indicators import with_indicators
from cyclelens.operators.jitter import with_jittered_cycles
from cyclelens.operators.readings import JOINT_SENSOR_WORD, KEY_SENSOR_WORDS
from cyclelens.operators.rollups import ParsedReadings
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.sheets import station_parameters
from cyclelens.operators.skew import skew_aware_join
from cyclelens.plans.ingest import read_sheets
from cyclelens.session import run_concurrently
from cyclelens.sources.run_files import read_manifest
from cyclelens.sources.schemas import EQUIPMENT_STATISTICS, ROLLUP_STATISTICS, SCHEMAS
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import (
    literal_table,
    read_table,
    store,
    write_report,
    write_table,
)

_SENSOR_SCHEMA = "sensor string, stem string"


def _build_cycles_with_ids(
    readings: ParsedReadings, sensors: Mapping[str, str], variants: int
) -> DataFrame:
    """Aggregate readings into cycles, optionally add jittered copies, and assign a chronological ``cycle_id``."""
    cycles = store(readings.rollup(sensors))
    if variants:
        cycles = with_jittered_cycles(
            cycles, [*sensors.values(), *EQUIPMENT_STATISTICS], variants=variants
        )
    is_synthetic = F.col("variant") > 0 if variants else F.lit(False)
    time_order = SeriesSpec(
        ["started_at", *CYCLE_KEY, *existing_columns(cycles, ["variant"])]
    )
    return time_order.number(cycles, "cycle_id").select(
        "cycle_id", is_synthetic.alias("is_synthetic"), *cycles.columns
    )


def build_cycles(
    readings: ParsedReadings,
    sensors: Mapping[str, str],
    sheet_rows: DataFrame | None = None,
    runs: DataFrame | None = None,
    variants: int = 0,
) -> DataFrame:
    """Build the cycle table with sensor rollups, machining parameters, tool wear and the five indicators.

    Args:
        readings: parsed telemetry; readings without a valid timestamp are excluded.
        sensors: mapping from each sensor to aggregate to its column prefix.
        sheet_rows: optional rows from the stations' machining workbooks.
        runs: optional milling runs from ``summarize_runs``.
        variants: number of jittered copies to add per cycle for stations with fewer than ten cycles.
    """
    cycles, parameters, runs = run_concurrently(
        readings.rows.sparkSession,
        lambda: _build_cycles_with_ids(readings, sensors, variants),
        lambda: (
            None if sheet_rows is None else checkpoint(station_parameters(sheet_rows))
        ),
        lambda: None if runs is None else checkpoint(runs),
    )
    leading_cols = cycles.columns
    if parameters is not None:
        cycles = skew_aware_join(cycles, parameters, ["station_id"], "left")
    if runs is not None:
        matched = milling.match_runs(
            cycles, runs.select("run_no", *milling.RUN_MEASURES)
        )
        cycles = matched.drop("wanted_run_no", "matched").withColumns(
            milling.global_wear_stats(runs)
        )
    return with_indicators(
        cycles.selectExpr(*map(quoted, dict.fromkeys([*leading_cols, *cycles.columns])))
    )


def write_cycles(
    readings: DataFrame,
    sheet_rows: DataFrame | None,
    runs: DataFrame | None,
    output: str,
    variants: int = 0,
    sensors: Sequence[str] = (),
) -> DataFrame:
    """Write ``cycles``, their ``report`` and a ``quarantine`` table of readings without a valid timestamp.

    Columns are generated for every key sensor and every sensor whose name contains one of ``sensors``. The readings
    are scanned once.
    """
    spark = readings.sparkSession
    parsed = ParsedReadings.of(readings, [*KEY_SENSOR_WORDS, *sensors])
    prefixes, _ = run_concurrently(
        spark,
        parsed.sensors,
        partial(write_table, parsed.untimed(), f"{output}/quarantine"),
    )
    cycles = store(
        build_cycles(parsed, prefixes, sheet_rows, runs, variants), f"{output}/cycles"
    )
    sections = {
        "sensors": partial(literal_table, spark, prefixes.items(), _SENSOR_SCHEMA),
        "overview": partial(reports.production_overview, cycles),
        "indicators": partial(reports.kpi_summary, cycles),
        "high_waste_cohort": partial(reports.high_waste_cohort, cycles),
        "top_waste_drivers": lambda: reports.waste_correlations(cycles).filter(
            "driver_rank is not null"
        ),
    }
    write_report(
        dict(zip(sections, run_concurrently(spark, *sections.values()))),
        f"{output}/report",
    )
    return cycles


def _write_skipped_runs(manifest: DataFrame, samples: DataFrame, output: str) -> None:
    write_table(
        milling.skipped_entries(milling.audit_manifest(manifest, samples=samples)),
        f"{output}/skipped_runs",
    )


def merge_cycles(
    spark: SparkSession,
    readings: str,
    output: str,
    sheets: str | None = None,
    manifest: str | None = None,
    samples: str | None = None,
    variants: int = 0,
    sensors: Sequence[str] = (),
) -> DataFrame:
    """Merge readings, machining sheets and milling runs into one-minute cycles with waste indicators.

    Writes ``cycles``, ``report``, ``quarantine`` and, if milling data is provided, ``skipped_runs``. Sheets and
    milling data are optional. ``sensors`` selects sensors, by name or substring, to aggregate in addition to the
    key sensors. Returns the cycles.
    """
    if (manifest is None) != (samples is None):
        raise ValueError("milling data needs both a manifest and samples")
    runs, audit_tasks = None, []
    if manifest:
        entries = read_manifest(spark, manifest)
        signals = read_table(spark, samples)
        runs = milling.summarize_runs(milling.with_vibration(signals), entries)
        audit_tasks.append(partial(_write_skipped_runs, entries, signals, output))
    telemetry = read_table(spark, readings, SCHEMAS["telemetry_readings"])
    sheet_rows = read_sheets(spark, sheets, output) if sheets else None
    merge_task = partial(
        write_cycles, telemetry, sheet_rows, runs, output, variants, sensors
    )
    return run_concurrently(spark, merge_task, *audit_tasks)[0]


def rate_joint_health(
    spark: SparkSession,
    readings: str,
    output: str,
    sensors: Sequence[str] = (JOINT_SENSOR_WORD,),
) -> DataFrame:
    """Merge readings into ``cycles``, including robot joint sensors, and write each cycle's ``joint_health``.

    Joint sensors are those whose names contain one of ``sensors``. Returns the health table, with the number of
    reporting joints, the variance across their statistics and the derived stability metrics.
    """
    cycles = merge_cycles(spark, readings, output, sensors=sensors)
    prefixes = read_table(
        spark, f"{output}/report/sensors.json", _SENSOR_SCHEMA
    ).collect()
    joint_prefixes = sorted(
        prefix
        for sensor, prefix in prefixes
        if any(keyword in sensor for keyword in sensors)
    )
    joint_cols = [
        f"{prefix}_{statistic}"
        for prefix in joint_prefixes
        for statistic in ROLLUP_STATISTICS
    ]
    scored = features.stability_features(
        features.with_joint_spread(cycles, joint_cols), groups={"angle": joint_cols}
    )
    sensor_count = row_count([f"{prefix}_mean" for prefix in joint_prefixes]).alias(
        "joint_sensors"
    )
    health_cols = (
        "joint_angle_variance",
        "robot_stability",
        "angle_stability",
        "angle_consistency",
    )
    return store(
        scored.select(*CYCLE_KEY, sensor_count, *health_cols), f"{output}/joint_health"
    )
