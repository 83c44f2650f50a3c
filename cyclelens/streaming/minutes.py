"""Streaming rollup of drive temperature, gripper imbalance and energy efficiency per station and clock minute."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyclelens.functions.times import clock_minute
from cyclelens.operators.indicators import energy_efficiency
from cyclelens.operators.readings import (
    filter_valid_time_readings,
    filter_invalid_time_readings,
    with_equipment_stats,
)
from cyclelens.session import run_concurrently
from cyclelens.sources.schemas import SCHEMAS
from cyclelens.sources.stored_table import StoredTable
from cyclelens.streaming.runner import (
    record_new_readings,
    open_stream,
    start_foreach_batch,
)

_MINUTE_KEY = ("station_id", "minute_start")
_MINUTE_SCHEMA = (
    "station_id bigint, minute_start timestamp_ntz, readings bigint, temperatures bigint, temperature_sum double, "
    "imbalances bigint, imbalance_sum double, temperature_mean double, temperature_max double, "
    "imbalance_mean double, energy_efficiency double"
)
_LEDGER_SCHEMA = (
    "reading_id bigint, station_id bigint, reading_at timestamp_ntz, "
    "avg_vfd_temperature double, gripper_load_imbalance double"
)
_SUM_EXPRS = {
    "readings": "count(*)",
    "temperatures": "count(avg_vfd_temperature)",
    "temperature_sum": "coalesce(sum(avg_vfd_temperature), 0)",
    "imbalances": "count(gripper_load_imbalance)",
    "imbalance_sum": "coalesce(sum(gripper_load_imbalance), 0)",
}


def station_minutes(spark: SparkSession, output: str) -> StoredTable:
    """Return the rollup table, with one row per station and minute that has readings."""
    return StoredTable(
        spark, f"{output}/minutes", _MINUTE_SCHEMA, _MINUTE_KEY, "minute_start"
    )


def quarantined_readings(spark: SparkSession, output: str) -> StoredTable:
    """Return the quarantine table of readings without a valid timestamp."""
    schema = f"{SCHEMAS['telemetry_readings']}, reason string"
    return StoredTable(
        spark, f"{output}/quarantine", schema, ("reading_id",), "received_at"
    )


def _update_minutes(readings: DataFrame, batch_no: int, output: str) -> None:
    spark = readings.sparkSession
    minutes = station_minutes(spark, output)
    ledger = StoredTable(
        spark, f"{output}/counted", _LEDGER_SCHEMA, time_column="reading_at"
    )
    metrics = with_equipment_stats(filter_valid_time_readings(readings))
    new_readings = record_new_readings(metrics, ledger, batch_no)
    deltas = new_readings.groupBy(
        "station_id", clock_minute(F.col("reading_at")).alias("minute_start")
    ).agg(
        *(F.expr(f"{expr} as {name}") for name, expr in _SUM_EXPRS.items()),
        F.max("avg_vfd_temperature").alias("temperature_max"),
    )
    existing = minutes.matching(deltas, _MINUTE_KEY, batch_no)
    merged = (
        deltas.alias("new")
        .join(existing.alias("old"), list(_MINUTE_KEY), "left")
        .selectExpr(
            *_MINUTE_KEY,
            *(f"new.{name} + coalesce(old.{name}, 0) as {name}" for name in _SUM_EXPRS),
            "greatest(new.temperature_max, old.temperature_max) as temperature_max",
        )
        .withColumn("temperature_mean", F.try_divide("temperature_sum", "temperatures"))
        .withColumn("imbalance_mean", F.try_divide("imbalance_sum", "imbalances"))
    )
    minutes.write(
        batch_no,
        merged.withColumn(
            "energy_efficiency", energy_efficiency(merged, "temperature_mean")
        ),
    )


def roll_up_readings(readings: DataFrame, batch_no: int, output: str) -> None:
    """Merge unprocessed readings into the per-minute aggregates and quarantine those without a valid timestamp."""
    quarantine = quarantined_readings(readings.sparkSession, output)
    run_concurrently(
        readings.sparkSession,
        partial(_update_minutes, readings, batch_no, output),
        partial(quarantine.write, batch_no, filter_invalid_time_readings(readings)),
    )


def start_minute_rollup(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that aggregates streamed readings into ``minutes``. Late readings still update their minute."""
    readings = open_stream(spark, source, "telemetry_readings", files_per_batch)
    return start_foreach_batch(readings, roll_up_readings, output, interval)
