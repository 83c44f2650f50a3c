"""Read cycle tables, including exports that use raw sensor names in their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.times import parse_time
from cyclelens.operators.columns import require_columns
from cyclelens.operators.profiling import coerce_numeric
from cyclelens.sources.schemas import CYCLE_MEASURES, STANDARD_SENSORS
from cyclelens.sources.tables import read_table

# Some exports add this prefix to sensor columns and name the cycle start column "timestamp".
_EXPORT_PREFIX = "ff_"


def _normalize_column_name(name: str) -> str:
    name = name.removeprefix(_EXPORT_PREFIX)
    for sensor, column_prefix in STANDARD_SENSORS.items():
        if name.startswith(f"{sensor}_"):
            return column_prefix + name.removeprefix(sensor)
    return "started_at" if name == "timestamp" else name


def read_cycles(spark: SparkSession, path: str) -> DataFrame:
    """Read a cycle table and normalize its column names. Only ``cycle_id`` is required.

    For example, ``ff_Q_VFD1_Temperature_mean`` is read as ``vfd1_temperature_mean``. Measures exported as
    strings are coerced to numbers, including padded values and entirely empty columns.
    """
    cycles = read_table(spark, path)
    require_columns(cycles, "cycle_id")
    normalized_names = [_normalize_column_name(name) for name in cycles.columns]
    if normalized_names != cycles.columns:
        cycles = cycles.toDF(*normalized_names)
    if ("started_at", "string") in cycles.dtypes:
        cycles = cycles.withColumn("started_at", parse_time(F.col("started_at")))
    return coerce_numeric(
        cycles, exclude=[name for name in cycles.columns if name not in CYCLE_MEASURES]
    )
