"""Queries that run each streaming job over a stored table until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelens.plans.detection import train_detector
from cyclelens.sources.storage import scratch_folder
from cyclelens.sources.tables import history_path, table_path
from cyclelens.streaming.alerts import alert_episodes, start_limit_alerts
from cyclelens.streaming.dumps import file_ledger, start_dump_loader
from cyclelens.streaming.minutes import start_minute_rollup, station_minutes
from cyclelens.streaming.scoring import read_live_scores, start_anomaly_scoring
from cyclelens.streaming.wear import start_wear_monitor, station_wear


def stream_telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest telemetry dumps and return the file ledger, which summarizes the latest upload for each path."""
    output_dir = scratch_folder(spark, "dumps")
    start_dump_loader(
        spark, table_path(data_dir, "telemetry_files"), output_dir
    ).awaitTermination()
    return file_ledger(spark, output_dir).read().drop("received_at")


def stream_cycle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drive temperature, gripper imbalance and energy efficiency by station and minute."""
    output_dir = scratch_folder(spark, "minutes")
    start_minute_rollup(
        spark, table_path(data_dir, "telemetry_readings"), output_dir
    ).awaitTermination()
    return (
        station_minutes(spark, output_dir)
        .read()
        .drop("temperatures", "temperature_sum", "imbalances", "imbalance_sum")
    )


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's alert episodes for drive temperature and gripper imbalance threshold breaches."""
    output_dir = scratch_folder(spark, "alerts")
    start_limit_alerts(
        spark, table_path(data_dir, "telemetry_readings"), output_dir
    ).awaitTermination()
    return alert_episodes(spark, output_dir).read()


def stream_wear_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's current tool wear and whether the tool is due for replacement."""
    output_dir = scratch_folder(spark, "wear")
    start_wear_monitor(spark, history_path(data_dir), output_dir).awaitTermination()
    return station_wear(spark, output_dir).read().drop("newest")


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a detector, then use it to score each cycle in the stream."""
    cycles_path = history_path(data_dir)
    output_dir = scratch_folder(spark, "live-scoring")
    splits = train_detector(spark, cycles_path, f"{output_dir}/training").select(
        "cycle_id", "split_name"
    )
    start_anomaly_scoring(
        spark, f"{output_dir}/training/detector", cycles_path, output_dir
    ).awaitTermination()
    return (
        read_live_scores(spark, output_dir)
        .join(splits, "cycle_id", "left")
        .selectExpr(
            "cycle_id",
            "station_id",
            "split_name <=> 'train' as in_training",
            "probability",
            "threshold",
            "flagged",
        )
    )
