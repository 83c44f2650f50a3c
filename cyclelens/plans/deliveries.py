"""Incrementally update the stored cycle table from daily deliveries, including arbitrarily late readings.

Each cycle stores the count, mean and sum of squared deviations of its values. These aggregates merge exactly, so a
late reading updates its cycle without rereading earlier values. A ledger of applied readings makes ingestion
idempotent: a day may be delivered in any number of parts, and any part may be redelivered.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.times import time_literal
from cyclelens.operators.cycles import (
    CYCLE_KEY,
    CYCLE_SECONDS,
    assign_cycles,
    compute_cycle_origins,
)
from cyclelens.operators.readings import (
    once_per_reading,
    filter_valid_time_readings,
    filter_invalid_time_readings,
    with_sensor_columns,
)
from cyclelens.session import run_concurrently
from cyclelens.sources.schemas import SCHEMAS
from cyclelens.sources.storage import checkpoint, scratch_folder
from cyclelens.sources.stored_table import StoredTable
from cyclelens.sources.tables import read_table

_TRACKED_SENSOR = "Q_VFD1_Temperature"
_CYCLE_SCHEMA = (
    "station_id bigint, cycle_no bigint, cycle_start timestamp_ntz, readings bigint, vfd1_count bigint, "
    "vfd1_mean double, vfd1_squares double, vfd1_std double, vfd1_max double, first_batch date, last_batch date"
)
_LEDGER_SCHEMA = "reading_id bigint, day date, station_id bigint, cycle_no bigint, cycle_start timestamp_ntz, x double"


def open_cycle_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the cycle table. Each batch holds one run's updates for one delivery day."""
    return StoredTable(
        spark, f"{output}/cycles", _CYCLE_SCHEMA, CYCLE_KEY, "cycle_start"
    )


def open_quarantine_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the quarantine table of readings without a valid timestamp."""
    schema = f"{SCHEMAS['telemetry_readings']}, reason string"
    return StoredTable(
        spark, f"{output}/quarantine", schema, ("reading_id",), "received_at"
    )


def _get_or_create_origins(valid_readings: DataFrame, output: str) -> DataFrame:
    """Return all station origins. A new station's origin is permanently set to the time of its first received reading."""
    origins = StoredTable(
        valid_readings.sparkSession,
        f"{output}/origins",
        "station_id bigint, origin timestamp_ntz",
    )
    candidates = compute_cycle_origins(
        valid_readings, F.struct("received_at", "reading_id")
    )
    origins.write(
        len(origins.batches()),
        candidates.join(origins.read(), "station_id", "left_anti"),
    )
    return origins.read()


def _stage_new_readings(
    delivered: DataFrame, applied: DataFrame, output: str
) -> DataFrame:
    """Assign unapplied readings with valid timestamps to cycles and stage them as Parquet, partitioned by day."""
    valid_readings = filter_valid_time_readings(delivered)
    with_cycles = assign_cycles(
        valid_readings,
        _get_or_create_origins(valid_readings, output).withColumn(
            "cycle_start", F.col("origin")
        ),
    )
    cycle_start = F.expr(f"cycle_start + cycle_no * interval {CYCLE_SECONDS} seconds")
    ledger_rows = (
        with_sensor_columns(with_cycles, {_TRACKED_SENSOR: "x"})
        .withColumn("cycle_start", cycle_start)
        .select(applied.columns)
    )
    new_readings = once_per_reading(ledger_rows).join(
        applied, "reading_id", "left_anti"
    )
    staging_path = scratch_folder(delivered.sparkSession, "new-readings")
    new_readings.write.partitionBy("day").parquet(staging_path)
    return delivered.sparkSession.read.schema(new_readings.schema).parquet(staging_path)


def _partial_cycle_aggregates(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per delivery day and cycle."""
    return readings.groupBy("day", *CYCLE_KEY, "cycle_start").agg(
        F.count("*").alias("readings"),
        F.count("x").alias("vfd1_count"),
        F.avg("x").alias("vfd1_mean"),
        F.expr("coalesce(var_pop(x) * count(x), 0)").alias("vfd1_squares"),
        F.max("x").alias("vfd1_max"),
    )


def _merge_cycle_aggregates(
    partial_aggregates: DataFrame, stored_cycles: DataFrame
) -> DataFrame:
    """Merge one day's partial aggregates with the stored cycles using the pairwise update of Chan et al. (1979)."""
    joined = partial_aggregates.alias("new").join(
        stored_cycles.alias("old"), list(CYCLE_KEY), "left"
    )
    return joined.selectExpr(
        *CYCLE_KEY,
        "new.cycle_start",
        "new.readings + coalesce(old.readings, 0) as readings",
        "new.vfd1_count + coalesce(old.vfd1_count, 0) as total",
        "new.vfd1_mean - old.vfd1_mean as shift",
        "try_divide(new.vfd1_count, total) as share",
        "coalesce(old.vfd1_mean + shift * share, old.vfd1_mean, new.vfd1_mean) as vfd1_mean",
        "new.vfd1_squares + coalesce(old.vfd1_squares, 0)"
        " + coalesce(shift * shift * share * old.vfd1_count, 0) as squares",
        "total as vfd1_count",
        "squares as vfd1_squares",
        "if(total > 1, sqrt(squares / (total - 1)), null) as vfd1_std",
        "greatest(old.vfd1_max, new.vfd1_max) as vfd1_max",
        "least(old.first_batch, day) as first_batch",
        "greatest(old.last_batch, day) as last_batch",
    )


def _append_to_ledger(
    delivered: DataFrame, days: Collection[date], ledger: StoredTable, output: str
) -> None:
    """Append one ledger batch for each day that has new readings, oldest first."""
    new_readings = _stage_new_readings(delivered, ledger.read(days=days), output)
    for batch_no, (day,) in enumerate(
        sorted(new_readings.select("day").distinct().collect()), len(ledger.batches())
    ):
        ledger.write(batch_no, new_readings.filter(F.col("day") == day))


def _merge_pending_batches(cycles: StoredTable, ledger: StoredTable) -> None:
    """Merge each ledger batch that has not yet been applied to the cycle table."""
    for batch_no in ledger.batches()[len(cycles.batches()) :]:
        readings = ledger.batch(batch_no)
        cycles.write(
            batch_no,
            _merge_cycle_aggregates(
                _partial_cycle_aggregates(readings),
                cycles.matching(readings, CYCLE_KEY, batch_no),
            ),
        )


def received_on(days: Collection[date]) -> Column:
    """Build a filter for readings received on ``days``, using ``received_at`` ranges to allow predicate pushdown."""
    one_day = timedelta(days=1)
    range_starts, range_ends = (
        sorted(day for day in days if day + offset not in days)
        for offset in (-one_day, one_day)
    )
    return reduce(
        or_,
        (
            _received_since(start) & ~_received_since(end + one_day)
            for start, end in zip(range_starts, range_ends)
        ),
    )


def _received_since(day: date) -> Column:
    return F.col("received_at") >= time_literal(day)


def apply_deliveries(
    spark: SparkSession,
    readings: str,
    output: str,
    through: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Merge all unapplied readings into the ``cycles`` table, one day at a time and oldest first.

    ``readings`` may hold the full delivery history or only new deliveries. A day is reprocessed whenever its row count
    or ID checksum changes, so the job is safe to run at any time. ``through`` excludes later days, and ``since``
    skips change detection for earlier days. Readings without a valid timestamp are written to ``quarantine``.
    Returns the stored cycles.
    """
    cycles = open_cycle_table(spark, output)
    quarantine = open_quarantine_table(spark, output)
    ledger = StoredTable(spark, f"{output}/applied", _LEDGER_SCHEMA, time_column="day")
    processed_days = StoredTable(
        spark, f"{output}/days", "day date, rows bigint, checksum decimal(38, 0)"
    )
    delivered = read_table(spark, readings, SCHEMAS["telemetry_readings"]).withColumn(
        "day", F.to_date("received_at")
    )
    if since:
        delivered = delivered.filter(_received_since(date.fromisoformat(since)))
    if through:
        delivered = delivered.filter(
            ~_received_since(date.fromisoformat(through) + timedelta(days=1))
        )

    checksum = F.sum(F.xxhash64("reading_id").cast("decimal(28, 0)"))
    daily_checksums = delivered.groupBy("day").agg(
        F.count("*").alias("rows"), checksum.alias("checksum")
    )
    changed_days = checkpoint(
        daily_checksums.join(processed_days.read(), processed_days.columns, "left_anti")
    )
    if days := {row.day for row in changed_days.collect()}:
        delivered = delivered.filter(received_on(days))
        write_quarantine = partial(
            quarantine.write,
            len(quarantine.batches()),
            filter_invalid_time_readings(delivered),
        )
        run_concurrently(
            spark,
            partial(_append_to_ledger, delivered, days, ledger, output),
            write_quarantine,
        )
        processed_days.write(len(processed_days.batches()), changed_days)
    _merge_pending_batches(cycles, ledger)
    return cycles.read()
