"""Data augmentation by jittering for stations with too few cycles to analyse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.operators.cycles import CYCLE_KEY, assign_cycles
from cyclelens.operators.readings import filter_valid_time_readings
from cyclelens.operators.rollups import key_sensor_stats
from cyclelens.operators.skew import skew_aware_join


def _filter_sparse_stations(df: DataFrame, min_cycles: int) -> DataFrame:
    cycle_counts = df.select(*CYCLE_KEY).distinct().groupBy("station_id").count()
    return skew_aware_join(
        df,
        cycle_counts.filter(F.col("count") < min_cycles).drop("count"),
        ["station_id"],
        "left_semi",
    )


def _jitter_offset(std_col: str, draws: RandomDraws, strength: float) -> Column:
    """Return a Gaussian offset per sensor and cycle, which shifts the mean and max but not the standard deviation."""
    return draws.normal("jitter") * F.coalesce(std_col, F.lit(0.0)) * strength


def jitter_sparse_stations(
    readings: DataFrame,
    min_cycles: int = 10,
    variants: int = 5,
    strength: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return key sensor statistics for sparse stations: the originals as variant 0, plus jittered copies."""
    sparse_readings = _filter_sparse_stations(
        assign_cycles(filter_valid_time_readings(readings)), min_cycles
    )
    stats = key_sensor_stats(sparse_readings).filter("value_count > 0")
    is_synthetic = F.col("variant") > 0
    offset = _jitter_offset(
        "value_std", RandomDraws(seed, (*CYCLE_KEY, "sensor", "variant")), strength
    )
    return (
        stats.withColumn("variant", F.expr(f"explode(sequence(0, {variants}))"))
        .withColumn("offset", F.when(is_synthetic, offset).otherwise(0.0))
        .select(
            *CYCLE_KEY,
            "sensor",
            "variant",
            is_synthetic.alias("is_synthetic"),
            (F.col("value_mean") + F.col("offset")).alias("value_mean"),
            "value_std",
            (F.col("value_max") + F.col("offset")).alias("value_max"),
        )
    )


def with_jittered_cycles(
    cycles: DataFrame,
    sensor_prefixes: list[str],
    min_cycles: int = 10,
    variants: int = 5,
    strength: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append jittered copies of sparse stations' cycles to a wide cycle table. Original rows are ``variant`` 0."""
    copies = _filter_sparse_stations(cycles, min_cycles).withColumn(
        "variant", F.expr(f"explode(sequence(1, {variants}))")
    )
    draws = RandomDraws(seed, (*CYCLE_KEY, "variant"))
    offsets = {
        prefix: _jitter_offset(f"{prefix}_std", draws.within(F.lit(prefix)), strength)
        for prefix in sensor_prefixes
    }
    jittered_cols = {
        f"{prefix}_{statistic}": F.col(f"{prefix}_{statistic}") + offset
        for prefix, offset in offsets.items()
        for statistic in ("mean", "max")
    }
    return cycles.withColumn("variant", F.lit(0)).unionByName(
        copies.withColumns(jittered_cols)
    )
