"""Assign readings to production cycles: tumbling windows aligned to each station's first record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.times import periods_between
from cyclelens.operators.readings import filter_valid_time_readings
from cyclelens.operators.skew import skew_aware_join

CYCLE_SECONDS = 60
CYCLE_KEY = ("station_id", "cycle_no")


def compute_cycle_origins(
    readings: DataFrame, order_by: Column | str = "reading_id"
) -> DataFrame:
    """Return each station's ``origin``: its first non-null timestamp by ``order_by``, not necessarily the earliest."""
    timestamped_df = readings.filter("reading_at is not null")
    return timestamped_df.groupBy("station_id").agg(
        F.min_by("reading_at", order_by).alias("origin")
    )


def assign_cycles(
    readings: DataFrame, origins: DataFrame | None = None, seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """Add ``cycle_no``, the number of full cycles from the station's origin to ``reading_at`` (null if missing)."""
    joined_df = skew_aware_join(
        readings,
        compute_cycle_origins(readings) if origins is None else origins,
        ["station_id"],
        "left",
    )
    cycle_no = periods_between(F.col("origin"), F.col("reading_at"), seconds)
    return joined_df.withColumn("cycle_no", cycle_no).drop("origin")


def list_cycles(readings: DataFrame) -> DataFrame:
    """Return the distinct (``station_id``, ``cycle_no``) keys that have readings."""
    return (
        assign_cycles(filter_valid_time_readings(readings))
        .select(*CYCLE_KEY)
        .distinct()
    )
