"""Sensor readings: timestamp parsing, sensor discovery and per-reading statistics.

A readings table has ``reading_id``, ``station_id``, ``reading_time`` (the station's timestamp, as a string),
``sensor_values`` (a map of sensor name to raw string) and ``images``. Rows with the same id are duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.rowwise import array_mean, array_sum, array_variance
from cyclelens.functions.text import (
    normalize_column_names,
    contains_all,
    contains_any,
    is_missing,
    parse_number,
    parse_numbers,
)
from cyclelens.functions.times import parse_time
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.skew import skew_aware_join, top_n_per_group
from cyclelens.operators.statistics import table_stats
from cyclelens.sources.schemas import STANDARD_SENSORS
from cyclelens.sources.storage import checkpoint

# Case-sensitive substrings used to match sensor names.
KEY_SENSOR_WORDS = (
    "VFD",
    "Gripper",
    "Conv",
    "CycleCount",
    "temperature",
    "load",
    "speed",
)
DRIVE_TEMPERATURE_WORDS = ("VFD", "Temperature")
GRIPPER_LOAD_WORDS = ("Gripper_Load",)
JOINT_SENSOR_WORD = "JointAngle"


def once_per_reading(readings: DataFrame) -> DataFrame:
    """Deduplicate by ``reading_id``. Select the needed columns first, because every remaining column is shuffled."""
    return readings.dropDuplicates(["reading_id"])


def split_duplicates(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into unique readings and all copies of duplicated ones. ``readings`` is scanned three times.

    Only ids are counted, so a wide table can be deduplicated without sorting the sensor values of every reading.
    """
    hashed = readings.withColumn("_id_hash", F.xxhash64("reading_id"))
    duplicate_hashes = checkpoint(
        hashed.groupBy("_id_hash").count().filter("count > 1").drop("count")
    )
    return tuple(
        skew_aware_join(hashed, duplicate_hashes, ["_id_hash"], how).drop("_id_hash")
        for how in ("left_anti", "left_semi")
    )


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Add ``reading_at``, the station's timestamp in UTC, or null if it can't be parsed."""
    return readings.withColumn("reading_at", parse_time(F.col("reading_time")))


def filter_valid_time_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a valid timestamp, which is added as ``reading_at``."""
    return with_reading_time(readings).filter("reading_at is not null")


def filter_invalid_time_readings(readings: DataFrame) -> DataFrame:
    """Return the readings without a valid timestamp, deduplicated and with a ``reason``, for quarantine."""
    rejected = once_per_reading(
        readings.filter(parse_time(F.col("reading_time")).isNull())
    )
    return rejected.withColumn(
        "reason", F.expr("if(reading_time is null, 'no_time', 'invalid_time')")
    )


def has_images() -> Column:
    """Return whether a reading has images; null for a station without a camera."""
    return F.array_size("images") > 0


def with_sensor_columns(
    readings: DataFrame, columns: Mapping[str, str], texts: Collection[str] = ()
) -> DataFrame:
    """Add one column per sensor, named by ``columns``. Values are parsed as numbers, except for sensors in ``texts``."""
    raw_columns = {
        name: F.try_element_at("sensor_values", F.lit(sensor))
        for sensor, name in columns.items()
    }
    numeric_columns = {
        name: parse_number(name)
        for sensor, name in columns.items()
        if sensor not in texts
    }
    return readings.withColumns(raw_columns).withColumns(numeric_columns)


def _matching_sensor_values(keywords: tuple[str, ...]) -> Column:
    return F.map_values(
        F.map_filter("sensor_values", lambda name, _: contains_all(name, keywords))
    )


def with_equipment_stats(readings: DataFrame) -> DataFrame:
    """Add drive temperature and gripper load statistics over the sensors present in each reading."""
    groups = {
        "_drives": _matching_sensor_values(DRIVE_TEMPERATURE_WORDS),
        "_loads": _matching_sensor_values(GRIPPER_LOAD_WORDS),
    }
    parsed = readings.withColumns(groups).withColumns(
        {name: F.array_compact(parse_numbers(name)) for name in groups}
    )
    return parsed.withColumns(
        {
            "avg_vfd_temperature": array_mean("_drives"),
            "vfd_temperature_variance": array_variance("_drives", ddof=0),
            "hottest_vfd_temperature": F.array_max("_drives"),
            "total_gripper_load": array_sum("_loads"),
            "gripper_load_imbalance": F.sqrt(array_variance("_loads", ddof=0)),
        }
    ).drop(*groups)


def with_parsed_values(values: DataFrame) -> DataFrame:
    """Parse ``text`` into ``number``, and add ``is_text`` to flag values that are neither numeric nor missing."""
    parsed = values.withColumn("number", parse_number("text"))
    return parsed.withColumn(
        "is_text", F.col("number").isNull() & ~is_missing(F.col("text"))
    )


def _explode_sensors(readings: DataFrame) -> DataFrame:
    entries = F.posexplode("sensor_values").alias("position", "sensor", "text")
    return with_parsed_values(readings.select("reading_id", "station_id", entries))


def _first_seen() -> tuple[Column, Column]:
    return F.min("reading_id").alias("reading_id"), F.min_by(
        "position", "reading_id"
    ).alias("position")


def build_sensor_catalog(readings: DataFrame) -> DataFrame:
    """Return one row per sensor with its first-seen order, its counts and whether it qualifies for rollups."""
    unique, duplicates = split_duplicates(
        readings.select("reading_id", "station_id", "sensor_values")
    )
    per_station = (
        _explode_sensors(unique.union(once_per_reading(duplicates)))
        .groupBy("sensor", "station_id")
        .agg(
            *_first_seen(),
            F.count("*").alias("readings"),
            F.count("number").alias("numbers"),
            F.count_if("is_text").alias("texts"),
        )
    )
    sensors = per_station.groupBy("sensor").agg(
        *_first_seen(),
        F.sum("readings").alias("readings"),
        F.count("*").alias("stations"),
        F.expr("sum(readings - numbers - texts)").alias("missing_values"),
        F.sum("texts").alias("text_values"),
    )
    is_numeric = F.col("text_values") == 0
    return (
        SeriesSpec(["reading_id", "position"])
        .number(checkpoint(sensors), "sensor_order")
        .select(
            "sensor",
            F.col("sensor_order").cast("int"),
            "readings",
            "stations",
            "missing_values",
            "text_values",
            is_numeric.alias("is_numeric"),
            (is_numeric & contains_any(F.col("sensor"), KEY_SENSOR_WORDS)).alias(
                "is_key_sensor"
            ),
        )
    )


def discover_sensors(readings: DataFrame, condition: Column) -> DataFrame:
    """Return the sensors that match a condition on ``sensor``, in first-seen order, with a ``sends_text`` flag."""
    by_sensor = _explode_sensors(readings).filter(condition).groupBy("sensor")
    sensors = by_sensor.agg(*_first_seen(), F.bool_or("is_text").alias("sends_text"))
    return sensors.orderBy("reading_id", "position").select("sensor", "sends_text")


def flatten_sensors(readings: DataFrame) -> DataFrame:
    """Return a wide table with one row per reading and one column per sensor, named after it in lower case.

    The standard sensors are always included, as doubles. Any other sensor is a double if all its values are numeric,
    and a string otherwise.
    """
    extras = discover_sensors(
        readings, ~F.col("sensor").isin(*STANDARD_SENSORS)
    ).collect()
    sensors = [*STANDARD_SENSORS, *(extra.sensor for extra in extras)]
    base_columns = ["reading_id", "station_id", "reading_at"]
    sensor_columns = normalize_column_names(
        sensors, taken=[*readings.columns, *base_columns, "has_images"]
    )
    wide = with_sensor_columns(
        readings,
        dict(zip(sensors, sensor_columns)),
        [extra.sensor for extra in extras if extra.sends_text],
    )
    flat = with_reading_time(wide).select(
        *base_columns, *sensor_columns, "images", has_images().alias("has_images")
    )
    return once_per_reading(flat)


def limit_readings(readings: DataFrame, count: int | None) -> DataFrame:
    """Return the first ``count`` distinct readings by id, with a zero-based ``record_no``; 0 or None means no limit."""
    if not count:
        return SeriesSpec(["reading_id"]).number(
            checkpoint(once_per_reading(readings)), "record_no"
        )
    # Finding the cutoff id first shuffles only ids, and lets the full-row scan skip most files.
    first_ids = (
        readings.select("reading_id").distinct().orderBy("reading_id").limit(count)
    )
    cutoff_id = table_stats(first_ids, last=F.max("reading_id")).last
    selected = once_per_reading(
        readings.filter(F.col("reading_id") <= F.lit(cutoff_id))
    )
    ranked = top_n_per_group(selected, [], ["reading_id"], count, "record_no")
    return ranked.withColumn("record_no", F.col("record_no") - 1)
