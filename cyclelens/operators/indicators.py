"""Rule-based waste and efficiency indicators for each cycle. Computed values are never null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDICATORS = (
    "predicted_material_waste",
    "process_stability",
    "energy_efficiency",
    "overall_efficiency",
    "quality_score",
)
DRIVE_TEMPERATURE = "avg_vfd_temperature_mean"
# Thresholds for a fully worn tool and for extreme vibration.
WEAR_LIMIT, VIBRATION_LIMIT = 160.0, 2.0
# Waste factors as (column, default when missing, saturation value, weight).
_WASTE_FACTORS = (
    ("tool_wear", 50.0, WEAR_LIMIT, 0.6),
    ("vibration_level", 1.0, VIBRATION_LIMIT, 0.25),
    ("gripper_load_imbalance_mean", 0.0, 30.0, 0.15),
)
# Drive efficiency drops linearly by up to 30% between 20 and 80 degrees. A reading of 0 or less indicates a
# failed sensor and gets an efficiency of 0.8; a missing reading defaults to 25 degrees.
_COOL = 20.0
_HEAT_RANGE = 60.0
_MAX_HEAT_LOSS = 0.3
_DEAD_SENSOR_EFFICIENCY = 0.8
_ASSUMED_TEMPERATURE = 25.0
_QUALITY_LOSS_PER_WASTE = 0.8


def _column_or_default(cycles: DataFrame, name: str, default: float) -> Column:
    return (
        F.coalesce(name, F.lit(default)) if name in cycles.columns else F.lit(default)
    )


def energy_efficiency(
    cycles: DataFrame, temperature_col: str = DRIVE_TEMPERATURE
) -> Column:
    """Return an efficiency between 0.7 and 1 that decreases as the drive temperature rises."""
    temperature = _column_or_default(cycles, temperature_col, _ASSUMED_TEMPERATURE)
    heat_fraction = F.least(
        F.greatest((temperature - _COOL) / _HEAT_RANGE, F.lit(0.0)), F.lit(1.0)
    )
    return F.when(temperature > 0, 1 - heat_fraction * _MAX_HEAT_LOSS).otherwise(
        _DEAD_SENSOR_EFFICIENCY
    )


def estimate_material_waste(cycles: DataFrame) -> Column:
    """Estimate the fraction of material wasted due to tool wear, vibration and gripper load imbalance."""
    wear, vibration, imbalance = (
        F.least(
            _column_or_default(cycles, name, default) / saturation_value, F.lit(1.0)
        )
        * weight
        for name, default, saturation_value, weight in _WASTE_FACTORS
    )
    return wear + vibration + imbalance


def with_indicators(cycles: DataFrame) -> DataFrame:
    """Add any of the five indicator columns that are not already present."""

    def add_missing_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return df.withColumns(
            {
                name: value
                for name, value in columns.items()
                if name not in cycles.columns
            }
        )

    base_df = add_missing_columns(
        cycles,
        {
            "energy_efficiency": energy_efficiency(cycles),
            "predicted_material_waste": estimate_material_waste(cycles),
        },
    )
    waste = F.col("predicted_material_waste")
    return add_missing_columns(
        base_df,
        {
            "process_stability": 1 - waste,
            "overall_efficiency": F.col("energy_efficiency") * (1 - waste),
            "quality_score": 1 - waste * _QUALITY_LOSS_PER_WASTE,
        },
    )
