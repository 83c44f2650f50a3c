"""Queries over sensor readings and production cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.operators import cycles, jitter, readings, rollups
from cyclelens.operators.cycles import CYCLE_KEY
from cyclelens.plans.deliveries import apply_deliveries
from cyclelens.plans.ingest import flatten_readings
from cyclelens.plans.merging import merge_cycles, rate_joint_health
from cyclelens.sources.schemas import EQUIPMENT_STATISTICS, STANDARD_SENSORS
from cyclelens.sources.storage import scratch_folder
from cyclelens.sources.tables import load, table_path

_READINGS = "telemetry_readings"


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported sensors in first-seen order, flagging numeric sensors and the key sensors used in rollups."""
    return readings.build_sensor_catalog(load(spark, data_dir, _READINGS))


def flatten_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each reading into a row with its UTC timestamp and one typed column per standard sensor."""
    wide_df = flatten_readings(
        spark, table_path(data_dir, _READINGS), scratch_folder(spark, "flatten")
    )
    sensor_columns = (sensor.lower() for sensor in STANDARD_SENSORS)
    return wide_df.select(
        "reading_id", "station_id", "reading_at", *sensor_columns, "has_images"
    )


def reading_equipment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drive temperature and gripper load statistics for each reading."""
    stats_df = readings.with_equipment_stats(load(spark, data_dir, _READINGS))
    return readings.once_per_reading(
        stats_df.select("reading_id", *EQUIPMENT_STATISTICS)
    )


def assign_reading_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's UTC timestamp and cycle number, counted in minutes from its station's first record."""
    assigned_df = cycles.assign_cycles(
        readings.with_reading_time(load(spark, data_dir, _READINGS))
    )
    return readings.once_per_reading(
        assigned_df.select("reading_id", "station_id", "reading_at", "cycle_no")
    )


def cycle_sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and maximum of each key sensor per cycle."""
    return rollups.rollup_key_sensors(load(spark, data_dir, _READINGS))


def leading_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 readings as a sample extract."""
    return readings.limit_readings(load(spark, data_dir, _READINGS), 1000).select(
        "reading_id",
        "record_no",
        "station_id",
        "reading_time",
        F.array_size(F.map_keys("sensor_values")).alias("sensor_count"),
    )


def jitter_short_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cycles of stations with fewer than ten cycles, each augmented with five jittered copies."""
    return jitter.jitter_sparse_stations(load(spark, data_dir, _READINGS))


def upsert_late_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily batches in order, including late-arriving readings, and return the stored cycles."""
    cycles_df = apply_deliveries(
        spark, table_path(data_dir, _READINGS), scratch_folder(spark, "deliveries")
    )
    return cycles_df.select(
        *CYCLE_KEY,
        "readings",
        "vfd1_mean",
        "vfd1_std",
        "vfd1_max",
        "first_batch",
        "last_batch",
    )


def merge_production_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each production cycle with tool wear, vibration, energy efficiency and estimated waste."""
    merged_df = merge_cycles(
        spark,
        table_path(data_dir, _READINGS),
        scratch_folder(spark, "merge"),
        sheets=table_path(data_dir, "cnc_sheet_rows"),
        manifest=table_path(data_dir, "milling_manifest"),
        samples=table_path(data_dir, "milling_samples"),
    )
    return merged_df.select(
        *CYCLE_KEY,
        "readings",
        "tool_wear",
        "vibration_level",
        "energy_efficiency",
        "predicted_material_waste",
    )


def telemetry_joint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robot joint variance and stability per production cycle from the raw readings."""
    return rate_joint_health(
        spark, table_path(data_dir, _READINGS), scratch_folder(spark, "joints")
    )
