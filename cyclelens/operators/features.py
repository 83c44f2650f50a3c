"""Formula-based feature engineering for cycle tables.

Every transform adds columns and preserves all rows. Input columns are resolved by name, and features with
missing inputs are skipped. A sensor group consists of all its sensors' rollup columns: mean, std and max.
Global statistics are computed in one narrow scan and inlined as literals, so only the per-station window
features shuffle the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F

from cyclelens.functions.numeric import (
    EPSILON,
    Bins,
    constant,
    stability_score,
    flag,
    simple_mean,
    ratio,
    weighted_mean,
)
from cyclelens.functions.rowwise import (
    row_max,
    row_mean,
    row_min,
    row_sum,
    with_row_variances,
)
from cyclelens.functions.sql_text import quoted
from cyclelens.functions.times import work_shift
from cyclelens.operators.columns import (
    existing_columns,
    find_numeric_columns,
    sensor_columns,
)
from cyclelens.operators.indicators import (
    DRIVE_TEMPERATURE,
    VIBRATION_LIMIT,
    WEAR_LIMIT,
    with_indicators,
)
from cyclelens.operators.quantiles import exact_quantiles
from cyclelens.operators.series import LookbackWindow, SeriesSpec

_LEVELS = ("low", "medium", "high")
TOOL_WEAR_SEVERITY = Bins((0, 30, 70, 120, 160), (1.0, 2.0, 3.0, 4.0))
WASTE_RISK = Bins((0, 0.3, 0.6, 1), _LEVELS)
IMPROVEMENT_PRIORITY = Bins((0, 0.2, 0.5, 1), _LEVELS)
# Inclusive lower bounds for medium and high vibration severity.
_MEDIUM_VIBRATION, _HIGH_VIBRATION = 0.5, 1.0
_STABILITY_GROUPS = ("temperature", "speed", "load", "angle")
_EQUIPMENT_PAIRS = (("vfd", "conv"), ("gripper", "joint"), ("temperature", "load"))
# Maps each material waste risk input to the value that normalizes to a risk of 1.
_RISK_SCALES = {
    "tool_wear": WEAR_LIMIT,
    "vibration_level": VIBRATION_LIMIT,
    "gripper_load_imbalance": 50.0,
}
# Maps each waste prediction score input to its (scale, weight).
_SCORE_TERMS = {
    "material_waste_risk": (1.0, 0.4),
    "tool_wear_severity": (4.0, 0.3),
    "vibration_risk_score": (2.0, 0.2),
    "maintenance_urgency": (1.0, 0.1),
}
OUTLIER_MEASURES = (DRIVE_TEMPERATURE, "vibration_level", "tool_wear")


def _has_columns(df: DataFrame, *names: str) -> bool:
    return set(names) <= set(df.columns)


def _safe_divide(numerator: Column | float, denominator_col: str) -> Column:
    return ratio(numerator, F.col(denominator_col) + EPSILON)


def first_sensor_stat(df: DataFrame, statistic: str, *keywords: str) -> Column | None:
    """Return the ``statistic`` column of the first sensor whose name contains all the keywords, or None."""
    names = sensor_columns(df, *keywords, statistics=[statistic])
    return F.col(quoted(names[0])) if names else None


def _stability_groups(df: DataFrame) -> dict[str, list[str]]:
    return {
        group: columns
        for group in _STABILITY_GROUPS
        if (columns := sensor_columns(df, group))
    }


def _summary_sql(name: str) -> str:
    """Build the SQL for a column's mean (exact for constant columns) and sample standard deviation."""
    return f"struct(if(min({name}) = max({name}), min({name}), avg({name})), stddev_samp({name}))"


def compute_formula_stats(
    df: DataFrame, *stat_names: str, groups: Mapping[str, Sequence[str]] | None = None
) -> Row:
    """Compute the global statistics used by the formulas in one aggregation, limited to ``stat_names`` if given.

    Functions that accept ``stats`` run their own table scan when it is omitted.
    """
    groups = _stability_groups(df) if groups is None else groups
    variance_inputs = {f"_{group}": columns for group, columns in groups.items()}
    aggregates = {group: F.max(f"_{group}") for group in groups}
    if drive_cols := sensor_columns(df, "vfd", "temperature"):
        variance_inputs["_drives"] = drive_cols
        # Floating-point error can put the mean of equal values just below them; clamp to avoid flagging every row.
        aggregates["drive_deviation"] = F.expr(
            "greatest(avg(sqrt(_drives)), min(sqrt(_drives)))"
        )
    if load_cols := sensor_columns(df, "gripper", "load"):
        aggregates["peak_load"] = F.max(row_max(load_cols))
        aggregates["mean_loads"] = F.expr(
            f"array({', '.join(f'avg({quoted(name)})' for name in load_cols)})"
        )
    if _has_columns(df, "cycle_count_mean"):
        aggregates["counter_span"] = F.max("cycle_count_mean") - F.min(
            "cycle_count_mean"
        )
    aggregates |= {
        name: F.expr(_summary_sql(name))
        for name in existing_columns(df, OUTLIER_MEASURES)
    }
    selected_aggs = [
        value.alias(name)
        for name, value in aggregates.items()
        if name in stat_names or not stat_names
    ]
    return (
        with_row_variances(df, variance_inputs).agg(*selected_aggs).first()
        if selected_aggs
        else Row()
    )


def calendar_features(df: DataFrame) -> DataFrame:
    """Add the hour, weekday (Monday is 0), weekend flag and shift of each cycle's start time."""
    if not _has_columns(df, "started_at"):
        return df
    weekday = F.weekday("started_at")
    return df.withColumns(
        {
            "hour_of_day": F.hour("started_at"),
            "day_of_week": weekday,
            "is_weekend": (weekday >= 5).cast("int"),
            "shift_type": work_shift(F.col("started_at")),
        }
    )


def with_max_drive_temperature(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add the maximum drive temperature of each cycle."""
    columns = columns or sensor_columns(df, "vfd", "temperature")
    return df.withColumn("max_vfd_temperature", row_max(columns)) if columns else df


def with_drive_health(df: DataFrame, stats: Row | None = None) -> DataFrame:
    """Add the drive temperature maximum and range, and flag rows with an above-average standard deviation."""
    if not (columns := sensor_columns(df, "vfd", "temperature")):
        return df
    mean_std = constant(
        (stats or compute_formula_stats(df, "drive_deviation")).drive_deviation
    )
    features = {
        "vfd_temperature_range": F.col("max_vfd_temperature") - row_min(columns),
        "vfd_temperature_anomaly": flag(F.sqrt("_variance") > mean_std),
    }
    return (
        with_row_variances(
            with_max_drive_temperature(df, columns), {"_variance": columns}
        )
        .withColumns(features)
        .drop("_variance")
    )


def conveyor_health(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add conveyor speed variance and imbalance, and total speed as a proxy for power."""
    columns = columns or sensor_columns(df, "conv", "speed")
    if not columns:
        return df
    return with_row_variances(df, {"conv_speed_variance": columns}).withColumns(
        {
            "conv_speed_imbalance": F.sqrt("conv_speed_variance"),
            "total_conveyor_power": row_sum(columns),
        }
    )


def with_gripper_health(df: DataFrame, stats: Row | None = None) -> DataFrame:
    """Add gripper load asymmetry, a health score relative to the global peak, and a flag for above-average load."""
    if not (columns := sensor_columns(df, "gripper", "load")):
        return df
    stats = stats or compute_formula_stats(df, "peak_load", "mean_loads")
    means = [mean for mean in stats.mean_loads if mean is not None]
    max_load = row_max(columns)
    asymmetry = max_load - row_min(columns)
    return df.withColumns(
        {
            "gripper_load_asymmetry": asymmetry,
            "gripper_health_score": 1 - ratio(asymmetry, stats.peak_load),
            "gripper_overload_flag": flag(
                max_load > constant(sum(means) / len(means) if means else None)
            ),
        }
    )


def with_joint_spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the row-wise variance of the given joint angle columns and the derived robot stability score."""
    variance_df = with_row_variances(df, {"joint_angle_variance": columns})
    return variance_df.withColumn(
        "robot_stability", stability_score(F.col("joint_angle_variance"))
    )


def joint_health(df: DataFrame) -> DataFrame:
    """Apply ``with_joint_spread`` to all joint angle columns."""
    return (
        with_joint_spread(df, columns)
        if (columns := sensor_columns(df, "joint", "angle"))
        else df
    )


def equipment_health(df: DataFrame, stats: Row | None = None) -> DataFrame:
    """Add health features for drives, conveyors, grippers and joints."""
    stats = stats or compute_formula_stats(
        df, "drive_deviation", "peak_load", "mean_loads"
    )
    return joint_health(
        with_gripper_health(conveyor_health(with_drive_health(df, stats)), stats)
    )


def energy_features(df: DataFrame) -> DataFrame:
    """Add proxies for heat (temperature), kinetic energy (speed) and work (load times speed), and their ratios."""
    temperature_cols, speed_cols, load_cols = (
        sensor_columns(df, keyword) for keyword in ("temperature", "speed", "load")
    )
    totals, ratios = {}, {}
    if temperature_cols:
        totals["total_heat_generation"] = row_sum(temperature_cols)
        ratios["heat_dissipation_efficiency"] = stability_score(
            F.col("total_heat_generation")
        )
    if speed_cols:
        totals["total_kinetic_energy"] = row_sum(speed_cols)
        ratios["energy_efficiency_ratio"] = _safe_divide(
            F.col("total_kinetic_energy"), "total_heat_generation"
        )
    if speed_cols and load_cols:
        totals["work_performance_index"] = row_mean(load_cols) * row_mean(speed_cols)
        ratios["operational_efficiency"] = _safe_divide(
            F.col("work_performance_index"), "total_heat_generation"
        )
    return df.withColumns(totals).withColumns(ratios if temperature_cols else {})


def stability_features(
    df: DataFrame,
    stats: Row | None = None,
    groups: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add stability and consistency scores per sensor group, and the mean of all available stability columns."""
    groups = _stability_groups(df) if groups is None else groups
    if groups:
        max_variances = stats or compute_formula_stats(df, *groups, groups=groups)
        df = with_row_variances(
            df, {f"_{group}": columns for group, columns in groups.items()}
        )
        scores = {}
        for group in groups:
            scores[f"{group}_stability"] = stability_score(F.sqrt(f"_{group}"))
            scores[f"{group}_consistency"] = 1 - ratio(
                F.col(f"_{group}"), max_variances[group]
            )
        df = df.withColumns(scores).drop(*(f"_{group}" for group in groups))
    stability_cols = find_numeric_columns(
        df, all_of=["_stability"], none_of=["overall_process"]
    )
    return (
        df.withColumn("overall_process_stability", row_mean(stability_cols))
        if stability_cols
        else df
    )


def process_capability(df: DataFrame, stats: Row | None = None) -> DataFrame:
    """Add process capability: the part counter's global range divided by six times the cycle's standard deviation."""
    if not _has_columns(df, "cycle_count_mean", "cycle_count_std"):
        return df
    counter_range = (stats or compute_formula_stats(df, "counter_span")).counter_span
    return df.withColumn(
        "process_capability",
        ratio(constant(counter_range), F.col("cycle_count_std") * 6 + EPSILON),
    )


def wear_and_vibration_grades(df: DataFrame) -> DataFrame:
    """Add severity levels for tool wear and vibration, and the product of their raw values as a risk score."""
    features, vibration = {}, F.col("vibration_level")
    if _has_columns(df, "tool_wear"):
        features["tool_wear_severity"] = TOOL_WEAR_SEVERITY(F.col("tool_wear"))
    if _has_columns(df, "vibration_level"):
        features["vibration_severity"] = (
            F.when(vibration >= _HIGH_VIBRATION, "high")
            .when(vibration >= _MEDIUM_VIBRATION, "medium")
            .when(vibration.isNotNull(), "low")
        )
        features["vibration_risk_score"] = vibration * (
            F.col("tool_wear") if _has_columns(df, "tool_wear") else 1.0
        )
    return df.withColumns(features)


def material_waste_risk(df: DataFrame) -> DataFrame:
    """Add the mean of the available wear, vibration and gripper imbalance risks, and its category."""
    risks = [
        F.col(name) / _RISK_SCALES[name] for name in existing_columns(df, _RISK_SCALES)
    ]
    if not risks:
        return df
    scored_df = df.withColumn("material_waste_risk", simple_mean(risks))
    return scored_df.withColumn(
        "waste_risk_category", WASTE_RISK(F.col("material_waste_risk"))
    )


def share_above_quantile(
    df: DataFrame, signal_cols: Sequence[str], quantile: float
) -> Column:
    """Return the fraction of signals strictly above their column's exact quantile; nulls count as not above."""
    thresholds = exact_quantiles(df, signal_cols, [quantile])
    return simple_mean(
        flag(F.col(name) > constant(threshold))
        for name, (threshold,) in thresholds.items()
    )


def maintenance_signs(df: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Add numeric ``maintenance_urgency``: the fraction of drive temperature and vibration signals above ``quantile``."""
    signal_cols = existing_columns(df, ["max_vfd_temperature", "vibration_level"])
    return (
        df.withColumn(
            "maintenance_urgency", share_above_quantile(df, signal_cols, quantile)
        )
        if signal_cols
        else df
    )


def waste_prediction_score(df: DataFrame, normalize: bool = False) -> DataFrame:
    """Add the weighted mean of the available risk features, and its risk level.

    Vibration risk grows with unscaled wear, so the score often exceeds 1, which gives a null risk level.
    ``normalize`` divides that term by the wear limit.
    """
    terms = {
        name: (F.col(name) / _SCORE_TERMS[name][0], _SCORE_TERMS[name][1])
        for name in existing_columns(df, _SCORE_TERMS)
    }
    if not terms:
        return df
    if normalize and _has_columns(df, "vibration_risk_score", "tool_wear"):
        risk, weight = terms["vibration_risk_score"]
        terms["vibration_risk_score"] = (risk / WEAR_LIMIT, weight)
    scored_df = df.withColumn("waste_prediction_score", weighted_mean(terms.values()))
    return scored_df.withColumn(
        "waste_risk_level", WASTE_RISK(F.col("waste_prediction_score"))
    )


def risk_features(df: DataFrame, normalize: bool = False) -> DataFrame:
    """Add wear and vibration severity, waste risk, maintenance urgency and the combined waste prediction score."""
    risk_df = df.transform(wear_and_vibration_grades).transform(material_waste_risk)
    return risk_df.transform(maintenance_signs).transform(
        waste_prediction_score, normalize
    )


def optimization_potential(df: DataFrame) -> DataFrame:
    """Add the optimization potential (1 - efficiency * stability) and its priority."""
    if not _has_columns(df, "energy_efficiency", "process_stability"):
        return df
    scored_df = df.withColumn(
        "optimization_potential",
        1 - F.col("energy_efficiency") * F.col("process_stability"),
    )
    return scored_df.withColumn(
        "improvement_priority", IMPROVEMENT_PRIORITY(F.col("optimization_potential"))
    )


def interaction_features(df: DataFrame) -> DataFrame:
    """Add products and ratios across equipment. The ``_correlation`` columns are plain products of two means."""
    features = {}
    speed = first_sensor_stat(df, "mean", "conv1", "speed")
    load = first_sensor_stat(df, "mean", "gripper", "load")
    if speed is not None and _has_columns(df, DRIVE_TEMPERATURE):
        features["temp_speed_interaction"] = F.col(DRIVE_TEMPERATURE) * speed
        features["efficiency_temperature_ratio"] = _safe_divide(
            speed, DRIVE_TEMPERATURE
        )
    if load is not None and _has_columns(df, "total_heat_generation"):
        features["load_energy_ratio"] = _safe_divide(load, "total_heat_generation")
    if _has_columns(df, "tool_wear", "vibration_level"):
        stability = (
            F.col("overall_process_stability")
            if _has_columns(df, "overall_process_stability")
            else 1.0
        )
        features["wear_vibration_product"] = F.col("tool_wear") * F.col(
            "vibration_level"
        )
        features["stability_wear_index"] = _safe_divide(stability, "tool_wear")
    for pair in _EQUIPMENT_PAIRS:
        left, right = (first_sensor_stat(df, "mean", keyword) for keyword in pair)
        if left is not None and right is not None:
            features["_".join((*pair, "correlation"))] = left * right
    return df.withColumns(features)


def z_scores(
    df: DataFrame, columns: Sequence[str], stats: Row | None = None
) -> dict[str, Column]:
    """Return a z-score expression for each column, using its global mean and sample standard deviation."""
    if not columns:
        return {}
    stats = (
        stats
        or df.selectExpr(
            *(f"{_summary_sql(name)} as {name}" for name in map(quoted, columns))
        ).first()
    )
    summaries = ((name, *stats[name]) for name in columns)
    return {
        name: (F.col(quoted(name)) - constant(mean)) / (constant(std) + EPSILON)
        for name, mean, std in summaries
    }


def is_outlier(z_score: Column, threshold: float = 2.0) -> Column:
    """Flag z-scores whose absolute value exceeds ``threshold``."""
    return flag(F.abs(z_score) > threshold)


def outlier_flags(
    df: DataFrame, columns: Sequence[str] = OUTLIER_MEASURES, stats: Row | None = None
) -> DataFrame:
    """Add ``<column>_anomaly`` flags for values more than two standard deviations from the mean."""
    scores = z_scores(df, existing_columns(df, columns), stats)
    return df.withColumns(
        {f"{name}_anomaly": is_outlier(score) for name, score in scores.items()}
    )


def station_series(df: DataFrame) -> SeriesSpec:
    """Return a series spec that orders cycles chronologically, partitioned by ``station_id`` if present."""
    return SeriesSpec(["cycle_id"], existing_columns(df, ["station_id"]))


def _lag_diff(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(value - F.lag(value).over(window), F.lit(0.0))


def history_features(
    df: DataFrame,
    rolled: Sequence[str] | None = None,
    length: int = 3,
    wear: bool = True,
) -> DataFrame:
    """Add window features over each station's history in a single shuffle.

    Args:
        rolled: columns that get a rolling mean and standard deviation over ``length`` cycles, and a trend;
            defaults to all drive temperature columns, or all sensor columns if there are none.
        wear: whether to add the per-cycle change in tool wear and cumulative tool wear.
    """
    rolled = (
        (sensor_columns(df, "vfd", "temperature") or sensor_columns(df))
        if rolled is None
        else rolled
    )
    wear = wear and _has_columns(df, "tool_wear")
    if not _has_columns(df, "cycle_id") or not (rolled or wear):
        return df

    def build_window_features(window: WindowSpec) -> Mapping[str, Column]:
        rolling_window = window.rowsBetween(1 - length, 0)
        features = (
            {"tool_wear_rate": _lag_diff(F.col("tool_wear"), window)} if wear else {}
        )
        for name in rolled:
            value = F.col(quoted(name))
            features[f"{name}_rolling_mean_{length}"] = F.avg(value).over(
                rolling_window
            )
            features[f"{name}_rolling_std_{length}"] = F.stddev_samp(value).over(
                rolling_window
            )
            features[f"{name}_trend"] = _lag_diff(value, window)
        return features

    running_totals = {"cumulative_tool_wear": F.col("tool_wear")} if wear else {}
    lookback = LookbackWindow(
        build_window_features,
        max(1, length - 1) if rolled else 1,
        [*rolled, *existing_columns(df, ["tool_wear"])],
    )
    windowed_df = station_series(df).scan(df, running_totals, lookback=lookback)
    return windowed_df.withColumns(
        {name: _mask_missing_wear(name) for name in running_totals}
    )


def plant_cumulative_wear(df: DataFrame) -> DataFrame:
    """Add a zero-based ``row_no`` and the running total of tool wear, treating all stations as one series."""
    cumulative_df = SeriesSpec(["cycle_id"]).scan(
        df, {"row_no": F.lit(1), "plant_cumulative_wear": F.col("tool_wear")}
    )
    return cumulative_df.withColumns(
        {
            "row_no": F.col("row_no") - 1,
            "plant_cumulative_wear": _mask_missing_wear("plant_cumulative_wear"),
        }
    )


def _mask_missing_wear(total_col: str) -> Column:
    """Set the running total to null where ``tool_wear`` is null, without affecting later rows."""
    return F.when(F.col("tool_wear").isNotNull(), F.col(total_col))


def add_formula_features(cycles: DataFrame, normalize: bool = False) -> DataFrame:
    """Add the indicators and all formula features; ``normalize`` scales wear in the waste score.

    The only shuffle runs last, after the scans that compute global statistics.
    """
    stats = compute_formula_stats(cycles)
    return (
        with_indicators(cycles)
        .transform(calendar_features)
        .transform(equipment_health, stats)
        .transform(energy_features)
        .transform(stability_features, stats)
        .transform(process_capability, stats)
        .transform(risk_features, normalize)
        .transform(optimization_potential)
        .transform(interaction_features)
        .transform(outlier_flags, stats=stats)
        .transform(history_features)
    )
