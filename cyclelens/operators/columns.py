"""Name-based column selection for cycle tables, so that any set of sensors can be analysed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cyclelens.sources.schemas import (
    CYCLE_MEASURES,
    EQUIPMENT_STATISTICS,
    ROLLUP_STATISTICS,
)

ID_COLUMNS = ("cycle_id", "station_id", "cycle_no", "variant", "source_cycle_id")
# Maps each target type to its inspector label and the derived label used as a fallback.
TARGET_COLUMNS = {
    "anomaly": ("anomaly_label", "is_anomaly"),
    "waste": ("waste_label", "waste_prediction_score"),
    "urgency": ("urgency_label", "maintenance_urgency"),
}
INSPECTOR_LABELS = tuple(
    inspector_label for inspector_label, _ in TARGET_COLUMNS.values()
)
# Derived label columns, grouped by family.
LABEL_FAMILIES = {
    "waste": ("waste_severity", "high_waste_binary", "waste_prediction_score"),
    "maintenance": (
        "equipment_failure_risk",
        "maintenance_required",
        "maintenance_urgency",
    ),
    "energy": ("energy_efficiency_class", "energy_waste", "energy_efficiency"),
    "quality": (
        "process_quality",
        "quality_issue",
        "capability_level",
        "process_capability",
    ),
    "anomaly": ("is_anomaly", "anomaly_score", "anomaly_severity"),
    "regime": ("operational_regime", "operational_regime_name"),
    "optimization": (
        "optimization_score",
        "optimization_class",
        "optimization_priority",
    ),
}
# Column name keywords for each feature family; a column may belong to several families.
FEATURE_FAMILIES = {
    "temporal": ("hour", "day", "shift", "weekend"),
    "equipment_health": ("health", "wear", "maintenance", "anomaly", "stability"),
    "energy_efficiency": ("energy", "efficiency", "power", "heat"),
    "process_stability": ("stability", "consistency", "capability", "variance"),
    "waste_prediction": ("waste", "risk", "severity", "prediction"),
    "interaction": ("interaction", "ratio", "product", "correlation"),
    "statistical": ("rolling", "trend", "zscore"),
    "dimensionality_reduction": ("pca", "cluster"),
}
# Keywords for columns that are named like sensor rollups but aggregate something else.
_NON_SENSOR_KEYWORDS = (*EQUIPMENT_STATISTICS, "global_tool_wear", "cnc_param")
_MEASURE_ORDER = {name: index for index, name in enumerate(CYCLE_MEASURES)}


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(
            f"the table lacks the required column(s): {', '.join(missing)}"
        )


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that exist as columns in ``df``."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def resolve_label_column(df: DataFrame, target_type: str = "anomaly") -> str:
    """Return the label column for a target type, or raise ``ValueError`` if there is none."""
    if not (label_cols := existing_columns(df, TARGET_COLUMNS[target_type])):
        raise ValueError(
            f"the table lacks a label column: {' or '.join(TARGET_COLUMNS[target_type])}"
        )
    return label_cols[0]


def find_numeric_columns(
    df: DataFrame,
    all_of: Iterable[str] = (),
    any_of: Iterable[str] = (),
    none_of: Iterable[str] = (),
) -> list[str]:
    """Return the numeric columns whose lowercased names match the substring filters.

    Standard measures come first in canonical order, followed by the rest sorted by name, so results never
    depend on the input column order. ID columns and inspector labels are always excluded.
    """

    def matches(name: str) -> bool:
        return (
            all(keyword in name for keyword in all_of)
            and (not any_of or any(keyword in name for keyword in any_of))
            and not any(keyword in name for keyword in none_of)
        )

    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    matching_cols = (
        name
        for name in numeric_cols
        if name not in ID_COLUMNS + INSPECTOR_LABELS and matches(name.lower())
    )
    return sorted(
        matching_cols,
        key=lambda name: (_MEASURE_ORDER.get(name, len(_MEASURE_ORDER)), name),
    )


def sensor_columns(
    df: DataFrame, *keywords: str, statistics: Iterable[str] = ROLLUP_STATISTICS
) -> list[str]:
    """Return the sensor rollup columns (mean, std and max by default) whose names contain all the keywords."""
    suffixes = tuple(f"_{statistic}" for statistic in statistics)
    return [
        name
        for name in find_numeric_columns(
            df, all_of=keywords, none_of=_NON_SENSOR_KEYWORDS
        )
        if name.endswith(suffixes)
    ]


def model_input_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the model feature columns: all numeric columns except IDs, labels and those in ``exclude``."""
    excluded_cols = {
        *exclude,
        *(name for family in LABEL_FAMILIES.values() for name in family),
    }
    return [name for name in find_numeric_columns(df) if name not in excluded_cols]
