"""Rule-based labels for a cycle table.

Each label family uses its engineered score if present and otherwise derives a simpler score from the
available columns. A family is skipped if all of its input columns are missing.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.numeric import (
    EPSILON,
    Bins,
    stability_score,
    flag,
    simple_mean,
    ratio,
    weighted_mean,
)
from cyclelens.operators.columns import LABEL_FAMILIES, existing_columns
from cyclelens.operators.features import (
    first_sensor_stat,
    process_capability,
    share_above_quantile,
)
from cyclelens.operators.indicators import (
    DRIVE_TEMPERATURE,
    VIBRATION_LIMIT,
    WEAR_LIMIT,
)
from cyclelens.operators.statistics import table_stats

WASTE_SCORE = "waste_prediction_score"
EFFICIENCY = "energy_efficiency"
STABILITY = "overall_process_stability"

# Bin edges and class names for each binned label.
LABEL_BINS = {
    "waste_severity": Bins(
        (0, 0.2, 0.4, 0.6, 0.8, 1), ("very_low", "low", "medium", "high", "very_high")
    ),
    "maintenance_urgency": Bins((0, 0.3, 0.6, 1), ("low", "medium", "high")),
    "energy_efficiency_class": Bins((0, 0.4, 0.7, 1), ("low", "medium", "high")),
    "process_quality": Bins((0, 0.6, 0.8, 1), ("poor", "acceptable", "excellent")),
    "capability_level": Bins(
        (0, 1, 1.33, 2), ("incapable", "marginally_capable", "capable")
    ),
    "optimization_class": Bins(
        (0, 0.5, 0.7, 0.9, 1), ("poor", "fair", "good", "excellent")
    ),
}
FLAG_LABELS = (
    "high_waste_binary",
    "maintenance_required",
    "energy_waste",
    "quality_issue",
    "is_anomaly",
)
# Urgency levels used by inspectors, ordered from 1 to 5.
URGENCY_LEVELS = ("low", "medium", "high", "urgent", "critical")
_TEXT_LABELS = (
    *LABEL_BINS,
    "anomaly_severity",
    "operational_regime_name",
    "optimization_priority",
)
_FAILURE_SIGNALS = (
    "max_vfd_temperature",
    "vibration_level",
    "tool_wear",
    "gripper_load_imbalance",
)
# Score thresholds for flagging a cycle.
_HIGH_WASTE = 0.5
_FAILURE_RISK = 0.5
_LOW_EFFICIENCY = 0.5
_LOW_STABILITY = 0.7


def _bin_score(label: str, score_col: str) -> dict[str, Column]:
    return {label: LABEL_BINS[label](F.col(score_col))}


def _with_weighted_mean(
    df: DataFrame, output_col: str, terms: dict[str, tuple[Column, float]]
) -> DataFrame:
    """Add the weighted mean of ``terms``, which are keyed by input column, skipping any whose column is missing."""
    available_terms = [terms[column] for column in existing_columns(df, terms)]
    return (
        df.withColumn(output_col, weighted_mean(available_terms))
        if available_terms
        else df
    )


def derive_waste_score(df: DataFrame) -> DataFrame:
    """Derive a waste score from wear, vibration, inefficiency and instability, unless already present."""
    terms = {
        "tool_wear": (F.col("tool_wear") / WEAR_LIMIT, 0.3),
        "vibration_level": (F.col("vibration_level") / VIBRATION_LIMIT, 0.25),
        EFFICIENCY: (1 - F.col(EFFICIENCY), 0.2),
        STABILITY: (1 - F.col(STABILITY), 0.25),
    }
    return (
        df if WASTE_SCORE in df.columns else _with_weighted_mean(df, WASTE_SCORE, terms)
    )


def derive_efficiency(df: DataFrame) -> DataFrame:
    """Derive efficiency from max-normalized drive temperature and motion-to-heat ratio, unless already present."""
    has_temperature = DRIVE_TEMPERATURE in df.columns
    has_motion = {"total_kinetic_energy", "total_heat_generation"} <= set(df.columns)
    if EFFICIENCY in df.columns or not (has_temperature or has_motion):
        return df
    measures = {"heat": F.col(DRIVE_TEMPERATURE)} if has_temperature else {}
    if has_motion:
        measures["motion"] = ratio(
            F.col("total_kinetic_energy"), F.col("total_heat_generation") + EPSILON
        )
    max_values = table_stats(
        df, **{name: F.max(value) for name, value in measures.items()}
    )
    normalized = {
        name: ratio(value, max_values[name]) for name, value in measures.items()
    }
    terms = (
        1 - value if name == "heat" else value for name, value in normalized.items()
    )
    return df.withColumn(EFFICIENCY, simple_mean(terms))


def derive_stability(df: DataFrame) -> DataFrame:
    """Derive stability from the standard deviations of the first speed and load sensors, unless already present."""
    std_cols = (first_sensor_stat(df, "std", keyword) for keyword in ("speed", "load"))
    terms = [stability_score(std_col) for std_col in std_cols if std_col is not None]
    return (
        df
        if STABILITY in df.columns or not terms
        else df.withColumn(STABILITY, simple_mean(terms))
    )


def waste_labels(df: DataFrame) -> DataFrame:
    """Add a five-level waste severity class and a high-waste flag."""
    df = derive_waste_score(df)
    if WASTE_SCORE not in df.columns:
        return df
    high_waste_flag = flag(F.col(WASTE_SCORE) > _HIGH_WASTE)
    return df.withColumns(
        {
            **_bin_score("waste_severity", WASTE_SCORE),
            "high_waste_binary": high_waste_flag,
        }
    )


def failure_labels(df: DataFrame, quantile: float = 0.85) -> DataFrame:
    """Add failure risk (the fraction of failure signals above their ``quantile``) and maintenance labels.

    The categorical ``maintenance_urgency`` label overwrites the numeric feature of the same name.
    """
    signal_cols = existing_columns(df, _FAILURE_SIGNALS)
    if not signal_cols:
        return df
    risk_col = "equipment_failure_risk"
    return df.withColumn(
        risk_col, share_above_quantile(df, signal_cols, quantile)
    ).withColumns(
        {
            "maintenance_required": flag(F.col(risk_col) > _FAILURE_RISK),
            **_bin_score("maintenance_urgency", risk_col),
        }
    )


def energy_labels(df: DataFrame) -> DataFrame:
    """Add an efficiency class and an energy-waste flag."""
    df = derive_efficiency(df)
    if EFFICIENCY not in df.columns:
        return df
    low_efficiency_flag = flag(F.col(EFFICIENCY) < _LOW_EFFICIENCY)
    return df.withColumns(
        {
            **_bin_score("energy_efficiency_class", EFFICIENCY),
            "energy_waste": low_efficiency_flag,
        }
    )


def stability_labels(df: DataFrame) -> DataFrame:
    """Add a process quality class and a quality-issue flag."""
    df = derive_stability(df)
    if STABILITY not in df.columns:
        return df
    low_stability_flag = flag(F.col(STABILITY) < _LOW_STABILITY)
    return df.withColumns(
        {
            **_bin_score("process_quality", STABILITY),
            "quality_issue": low_stability_flag,
        }
    )


def quality_labels(df: DataFrame) -> DataFrame:
    """Add the stability labels and a process capability level."""
    df = stability_labels(
        df if "process_capability" in df.columns else process_capability(df)
    )
    if "process_capability" not in df.columns:
        return df
    return df.withColumns(_bin_score("capability_level", "process_capability"))


def find_improvement_areas(df: DataFrame) -> list[str]:
    """Return the areas whose plant-wide mean score misses its target."""
    rules = {
        EFFICIENCY: ("energy_efficiency", F.avg(EFFICIENCY) < 0.6),
        STABILITY: ("process_stability", F.avg(STABILITY) < 0.7),
        WASTE_SCORE: ("waste_reduction", F.avg(WASTE_SCORE) > 0.4),
    }
    checks = dict(rules[score_col] for score_col in existing_columns(df, rules))
    return (
        [
            area
            for area, misses_target in table_stats(df, **checks).asDict().items()
            if misses_target
        ]
        if checks
        else []
    )


def optimization_labels(df: DataFrame) -> DataFrame:
    """Add an optimization score and class per cycle, plus the plant-wide improvement priorities."""
    terms = {
        EFFICIENCY: (F.col(EFFICIENCY), 0.3),
        STABILITY: (F.col(STABILITY), 0.4),
        WASTE_SCORE: (1 - F.col(WASTE_SCORE), 0.3),
    }
    if not existing_columns(df, terms):
        return df
    priority = ", ".join(find_improvement_areas(df)) or "balanced_improvement"
    return _with_weighted_mean(df, "optimization_score", terms).withColumns(
        {
            **_bin_score("optimization_class", "optimization_score"),
            "optimization_priority": F.lit(priority),
        }
    )


def add_rule_based_labels(df: DataFrame) -> DataFrame:
    """Add the waste, maintenance, energy, quality and optimization labels."""
    return (
        df.transform(waste_labels)
        .transform(failure_labels)
        .transform(energy_labels)
        .transform(quality_labels)
        .transform(optimization_labels)
    )


def with_missing_label_columns(df: DataFrame) -> DataFrame:
    """Add missing label columns as typed nulls, with a warning, to keep the output schema stable."""

    def get_dtype(label: str) -> str:
        if label in _TEXT_LABELS:
            return "string"
        return "int" if label in (*FLAG_LABELS, "operational_regime") else "double"

    missing_labels = [
        label
        for family in LABEL_FAMILIES.values()
        for label in family
        if label not in df.columns
    ]
    if missing_labels:
        warnings.warn(
            f"labels left null for lack of input columns: {', '.join(missing_labels)}",
            stacklevel=2,
        )
    return df.withColumns(
        {label: F.lit(None).cast(get_dtype(label)) for label in missing_labels}
    )
