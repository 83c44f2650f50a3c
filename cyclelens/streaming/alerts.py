"""Alert episodes for drive overheating and gripper load imbalance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyclelens.functions.times import clock_minute
from cyclelens.operators.readings import (
    filter_valid_time_readings,
    with_equipment_stats,
)
from cyclelens.sources.stored_table import StoredTable
from cyclelens.streaming.runner import (
    record_new_readings,
    open_stream,
    start_foreach_batch,
)

# Maps each limit name to its monitored metric and breach condition.
LIMITS = {
    "vfd_temperature": ("hottest_vfd_temperature", ">= 60"),
    "gripper_imbalance": ("gripper_load_imbalance", "> 15 + 1e-9"),
}
# Breaches at most this far apart belong to the same episode, as do all breaches within one clock minute.
_MAX_EPISODE_GAP = timedelta(seconds=60)
_ALERT_KEY = ("station_id", "limit_name")
_EPISODE_KEY = (*_ALERT_KEY, "started_at")
_EPISODE_SCHEMA = (
    "station_id bigint, limit_name string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "breaches bigint, peak_value double"
)
_LEDGER_SCHEMA = "reading_id bigint, station_id bigint, reading_at timestamp_ntz, limit_name string, value double"


def alert_episodes(spark: SparkSession, output: str) -> StoredTable:
    """Return the alert table, with one row per episode."""
    return StoredTable(
        spark,
        f"{output}/episodes",
        _EPISODE_SCHEMA,
        _EPISODE_KEY,
        "started_at",
        "ended_at",
    )


def find_breaches(readings: DataFrame) -> DataFrame:
    """Return one row per reading and breached limit, with the metric ``value``. Invalid timestamps are skipped."""
    limit_structs = ", ".join(
        f"struct('{name}' as limit_name, if({metric} {condition}, {metric}, null) as value)"
        for name, (metric, condition) in LIMITS.items()
    )
    metrics = with_equipment_stats(filter_valid_time_readings(readings))
    return metrics.selectExpr(
        "reading_id", "station_id", "reading_at", f"inline(array({limit_structs}))"
    ).dropna()


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are within ``_MAX_EPISODE_GAP``. ``is_fresh`` marks results with new data.

    A station has at most a few intervals per minute regardless of its reading rate, so the size of each window
    partition is bounded by the number of days the batch touches.
    """
    window = Window.partitionBy(*_ALERT_KEY).orderBy("started_at", "is_fresh")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_episode = F.coalesce(
        F.col("started_at") > prev_max_end + _MAX_EPISODE_GAP, F.lit(True)
    )
    numbered = intervals.withColumn("opens", starts_episode).withColumn(
        "episode_no", F.count_if("opens").over(window)
    )
    return numbered.groupBy(*_ALERT_KEY, "episode_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("breaches").alias("breaches"),
        F.max("peak_value").alias("peak_value"),
        F.bool_or("is_fresh").alias("is_fresh"),
    )


def update_episodes(readings: DataFrame, batch_no: int, output: str) -> None:
    """Create, extend or merge episodes from unprocessed breaches, and delete episodes superseded by a merge."""
    spark = readings.sparkSession
    episodes = alert_episodes(spark, output)
    ledger = StoredTable(
        spark, f"{output}/breaches", _LEDGER_SCHEMA, time_column="reading_at"
    )
    breaches = record_new_readings(
        find_breaches(readings), ledger, batch_no, ["limit_name"]
    )
    incoming = breaches.groupBy(
        *_ALERT_KEY, clock_minute(F.col("reading_at")).alias("minute")
    ).agg(
        F.min("reading_at").alias("started_at"),
        F.max("reading_at").alias("ended_at"),
        F.count("*").alias("breaches"),
        F.max("value").alias("peak_value"),
        F.lit(True).alias("is_fresh"),
    )
    day_sets = (
        F.collect_set(F.to_date(F.col("reading_at") + gap))
        for gap in (-_MAX_EPISODE_GAP, _MAX_EPISODE_GAP)
    )
    existing = episodes.matching(
        breaches,
        _ALERT_KEY,
        batch_no,
        breaches.agg(F.array_union(*day_sets)).first()[0],
    )
    merged = _merge_intervals(
        incoming.drop("minute").unionByName(
            existing.withColumn("is_fresh", F.lit(False))
        )
    ).persist()
    try:
        episodes.write(
            batch_no,
            merged.filter("is_fresh"),
            removed=existing.join(merged, list(_EPISODE_KEY), "left_anti"),
        )
    finally:
        merged.unpersist()


def start_limit_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that updates alert ``episodes`` from streamed readings. Late readings extend or merge episodes."""
    readings = open_stream(spark, source, "telemetry_readings", files_per_batch)
    return start_foreach_batch(readings, update_episodes, output, interval)
