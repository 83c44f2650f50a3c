"""Aggregate readings by cycle, in long format (one row per sensor) or wide format (columns per sensor)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import quoted
from cyclelens.functions.text import normalize_column_names, contains_any, parse_numbers
from cyclelens.operators.cycles import CYCLE_KEY, CYCLE_SECONDS, assign_cycles
from cyclelens.operators.readings import (
    KEY_SENSOR_WORDS,
    once_per_reading,
    filter_valid_time_readings,
    filter_invalid_time_readings,
    with_equipment_stats,
    with_parsed_values,
    with_reading_time,
    with_sensor_columns,
)
from cyclelens.operators.skew import build_hot_key_filter, skew_aware_join
from cyclelens.sources.schemas import EQUIPMENT_STATISTICS, STANDARD_SENSORS
from cyclelens.sources.tables import store

_ROLLUP_FUNCTIONS = {"mean": "avg", "std": "stddev_samp", "max": "max"}


def _deduplicate_and_aggregate(
    cycle_readings: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate the readings and apply ``aggregate``, which must group by cycle.

    Duplicates share a cycle key, so one shuffle by cycle serves both steps. Only readings with a hot key
    (caused by a stuck clock, for example) are partitioned by id and then partially aggregated.
    """
    is_hot_key = build_hot_key_filter(cycle_readings, CYCLE_KEY)
    non_skewed = (
        cycle_readings if is_hot_key is None else cycle_readings.filter(~is_hot_key)
    )
    summary = aggregate(
        non_skewed.repartition(*CYCLE_KEY).dropDuplicates([*CYCLE_KEY, "reading_id"])
    )
    return (
        summary
        if is_hot_key is None
        else summary.unionByName(
            aggregate(once_per_reading(cycle_readings.filter(is_hot_key)))
        )
    )


def key_sensor_stats(cycle_readings: DataFrame) -> DataFrame:
    """Compute statistics per cycle and key sensor. Readings without key sensors are kept under a null sensor."""
    base_columns = ("reading_id", *CYCLE_KEY, "reading_at")

    def aggregate(deduplicated: DataFrame) -> DataFrame:
        values = with_parsed_values(
            deduplicated.select(
                *base_columns, F.explode_outer("key_values").alias("sensor", "text")
            )
        )
        stats = values.groupBy(*CYCLE_KEY, "sensor").agg(
            F.min("reading_id").alias("first_id"),
            F.min_by("reading_at", "reading_id").alias("first_at"),
            F.bool_or("is_text").alias("has_text"),
            F.count("number").alias("value_count"),
            F.avg("number").alias("value_mean"),
            F.stddev_samp("number").alias("value_std"),
            F.max("number").alias("value_max"),
        )
        started_at = F.min_by("first_at", "first_id").over(
            Window.partitionBy(*CYCLE_KEY)
        )
        return stats.withColumn("started_at", started_at).drop("first_id", "first_at")

    key_values = F.map_filter(
        "sensor_values", lambda name, _: contains_any(name, KEY_SENSOR_WORDS)
    )
    return _deduplicate_and_aggregate(
        cycle_readings.select(*base_columns, key_values.alias("key_values")), aggregate
    )


def rollup_key_sensors(readings: DataFrame) -> DataFrame:
    """Return one row per cycle and key sensor, with its count, mean, standard deviation and maximum.

    A sensor is excluded for a station if it has non-numeric text in any of that station's readings.
    """
    stats = store(key_sensor_stats(assign_cycles(filter_valid_time_readings(readings))))
    text_sensors = stats.filter("has_text").select("station_id", "sensor").distinct()
    return skew_aware_join(
        stats.filter("value_count > 0"),
        text_sensors,
        ["station_id", "sensor"],
        "left_anti",
    ).select(
        *CYCLE_KEY,
        "sensor",
        "started_at",
        "value_count",
        "value_mean",
        "value_std",
        "value_max",
    )


def _wide_rollup(
    cycle_readings: DataFrame, sensor_prefixes: Iterable[str]
) -> DataFrame:
    prefixes = [*sensor_prefixes, *EQUIPMENT_STATISTICS]
    agg_exprs = [
        F.min_by("reading_at", "reading_id").alias("started_at"),
        F.count("*").alias("readings"),
        *(
            F.expr(f"{function}({quoted(prefix)}) as {quoted(f'{prefix}_{statistic}')}")
            for prefix in prefixes
            for statistic, function in _ROLLUP_FUNCTIONS.items()
        ),
    ]
    values = cycle_readings.selectExpr(
        "reading_id", *CYCLE_KEY, "reading_at", *map(quoted, prefixes)
    )
    return _deduplicate_and_aggregate(
        values, lambda df: df.groupBy(*CYCLE_KEY).agg(*agg_exprs)
    )


def rollup_cycles(
    readings: DataFrame, sensors: Mapping[str, str], seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """Return one row per cycle with the mean, standard deviation and max of each given sensor and equipment statistic."""
    cycle_readings = with_equipment_stats(
        assign_cycles(filter_valid_time_readings(readings), seconds=seconds)
    )
    return _wide_rollup(with_sensor_columns(cycle_readings, sensors), sensors.values())


@dataclass(frozen=True)
class ParsedReadings:
    """Readings with timestamps and numbers parsed once and materialized, for jobs that scan them several times.

    Finding sensors, origins, hot cycle keys and rejected readings then reads only a few narrow columns. Standard
    sensors (``usual``) have one column each; the others are stored in arrays, which have to be searched by name.
    """

    rows: DataFrame
    usual: Mapping[str, str]

    @classmethod
    def of(
        cls, readings: DataFrame, keywords: Iterable[str] = KEY_SENSOR_WORDS
    ) -> ParsedReadings:
        """Parse and materialize the readings, keeping the sensors whose names contain any of the keywords."""
        keywords = list(keywords)
        standard_columns = {
            sensor: f"_{prefix}"
            for sensor, prefix in STANDARD_SENSORS.items()
            if any(word in sensor for word in keywords)
        }
        extra_values = F.map_filter(
            "sensor_values",
            lambda name, _: ~name.isin(*STANDARD_SENSORS)
            & contains_any(name, keywords),
        )
        enriched = with_sensor_columns(
            with_equipment_stats(with_reading_time(readings)), standard_columns
        ).withColumn("_chosen", extra_values)
        parsed = enriched.withColumn("_texts", F.map_values("_chosen")).select(
            "reading_id",
            "station_id",
            "reading_at",
            *EQUIPMENT_STATISTICS,
            *standard_columns.values(),
            F.map_keys("_chosen").alias("_sensors"),
            parse_numbers("_texts").alias("_numbers"),
            F.when(
                F.col("reading_at").isNull(), F.struct(*map(quoted, readings.columns))
            ).alias("_rejected"),
        )
        return cls(store(parsed), standard_columns)

    def untimed(self) -> DataFrame:
        """Return the raw readings without a valid timestamp, deduplicated and with a ``reason``."""
        return filter_invalid_time_readings(
            self.rows.filter("reading_at is null").select("_rejected.*")
        )

    def sensors(self) -> dict[str, str]:
        """Map each stored sensor with numeric values to its column prefix: standard sensors, then the rest by name."""
        values = self.rows.selectExpr("inline(arrays_zip(_sensors, _numbers))").filter(
            "_numbers is not null"
        )
        extras = sorted(
            sensor for (sensor,) in values.select("_sensors").distinct().collect()
        )
        counts = (
            self.rows.agg(*map(F.count, self.usual.values())).first()
            if self.usual
            else ()
        )
        populated = {sensor for sensor, count in zip(self.usual, counts) if count}
        prefixes = normalize_column_names(
            extras, [*STANDARD_SENSORS.values(), *CYCLE_KEY, *self.rows.columns]
        )
        return {
            sensor: prefix
            for sensor, prefix in STANDARD_SENSORS.items()
            if sensor in populated
        } | dict(zip(extras, prefixes))

    def rollup(self, sensors: Mapping[str, str]) -> DataFrame:
        """Aggregate by cycle like ``rollup_cycles``, using the stored sensors."""
        cycle_readings = assign_cycles(self.rows.filter("reading_at is not null"))
        sensor_columns = {
            prefix: self._number(sensor) for sensor, prefix in sensors.items()
        }
        return _wide_rollup(cycle_readings.withColumns(sensor_columns), sensor_columns)

    def _number(self, sensor: str) -> Column:
        if sensor in self.usual:
            return F.col(self.usual[sensor])
        return F.get("_numbers", F.array_position("_sensors", sensor).cast("int") - 1)
