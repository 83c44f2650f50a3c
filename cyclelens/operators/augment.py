"""Synthetic anomaly generation: resample real cycles, add noise and optionally inject faults."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.functions.numeric import at_most
from cyclelens.functions.rowwise import row_max, row_sum, with_row_variances
from cyclelens.functions.sql_text import to_double_array, quoted
from cyclelens.operators.columns import (
    existing_columns,
    find_numeric_columns,
    sensor_columns,
)
from cyclelens.operators.indicators import DRIVE_TEMPERATURE
from cyclelens.operators.sampling import sample_with_replacement, generate_unique_id
from cyclelens.operators.skew import skew_aware_join, top_n_per_group

FAULT_TYPES = ("tool_wear", "vibration", "vfd", "waste", "gripper")
# Maps accepted aliases to canonical fault names.
_FAULT_ALIASES = {
    "wear": "tool_wear",
    "vibration_level": "vibration",
    "vfd_temp": "vfd",
    "predicted_material_waste": "waste",
    "gripper_load": "gripper",
}
# Standard deviation of the baseline noise at strength 1, as a fraction of each value's magnitude.
_NOISE_AT_FULL_STRENGTH = 0.05


def normalize_fault_names(requested: Iterable[str]) -> list[str]:
    """Return the canonical names of the requested faults, in injection order."""
    names = {_FAULT_ALIASES.get(name, name) for name in requested}
    if unknown := sorted(names - set(FAULT_TYPES)):
        raise ValueError(f"unknown faults {unknown}; choose from {FAULT_TYPES}")
    return [name for name in FAULT_TYPES if name in names]


def select_extreme_cycles(
    cycles: DataFrame, faults: Iterable[str] = FAULT_TYPES, count: int = 50
) -> DataFrame:
    """Return the top ``count`` cycles per fault as ``cycle_id``, ``picked_by`` (fault names) and ``best_rank``.

    Faults with no matching columns in the table are skipped.
    """
    score_specs = {
        "tool_wear": (row_max, existing_columns(cycles, ["tool_wear"])),
        "vibration": (row_max, existing_columns(cycles, ["vibration_level"])),
        "vfd": (row_max, find_numeric_columns(cycles, all_of=["vfd", "temperature"])),
        "waste": (row_max, existing_columns(cycles, ["predicted_material_waste"])),
        "gripper": (row_sum, find_numeric_columns(cycles, all_of=["gripper", "load"])),
    }
    ranked_df = cycles.selectExpr(
        "cycle_id", "'' as fault", "0D as score", "0 as rank"
    ).limit(0)
    for fault in normalize_fault_names(faults):
        score_fn, columns = score_specs[fault]
        if columns:
            scored_df = cycles.select(
                "cycle_id",
                F.lit(fault).alias("fault"),
                score_fn(columns).alias("score"),
            ).dropna()
            ranked_df = ranked_df.union(
                top_n_per_group(
                    scored_df, [], [F.desc("score"), "cycle_id"], count, "rank"
                )
            )
    return ranked_df.groupBy("cycle_id").agg(
        F.array_join(F.sort_array(F.collect_list("fault")), ",").alias("picked_by"),
        F.min("rank").alias("best_rank"),
    )


def select_source_cycles(
    cycles: DataFrame,
    label_col: str | None,
    count: int,
    faults: Iterable[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the source cycles for synthetic anomalies: all rows where ``label_col`` is 1, if any exist.

    Otherwise fall back to the ``count`` most extreme cycles for each of ``faults``, then to the top ``count``
    by estimated waste or tool wear, and finally to a random sample.
    """
    if (
        label_col in cycles.columns
        and not (anomalies_df := cycles.filter(F.col(label_col) == 1)).isEmpty()
    ):
        return anomalies_df
    if not (extremes_df := select_extreme_cycles(cycles, faults, count)).isEmpty():
        return skew_aware_join(
            cycles, extremes_df.select("cycle_id"), ["cycle_id"], "left_semi"
        )
    severity_keys = [
        F.desc_nulls_last(name)
        for name in existing_columns(cycles, ["predicted_material_waste", "tool_wear"])
    ]
    sort_key = (
        severity_keys[0]
        if severity_keys
        else RandomDraws(seed, ("cycle_id",)).ticket("source")
    )
    return cycles.orderBy(sort_key, "cycle_id").limit(count)


def _transform_columns(
    df: DataFrame,
    columns: Sequence[str],
    draws: RandomDraws,
    transform_fn: Callable[[Column, RandomDraws], Column],
) -> DataFrame:
    """Replace each column with ``transform_fn(value, draws)``, using independent random draws per column."""
    transformed = F.transform(
        to_double_array(columns),
        lambda value, index: transform_fn(value, draws.within(index)),
    )
    replacements = {
        name: f"_changed[{index}] as {quoted(name)}"
        for index, name in enumerate(columns)
    }
    return df.withColumn("_changed", transformed).selectExpr(
        *(replacements.get(name, quoted(name)) for name in df.columns)
    )


def _gaussian_noise(
    value: Column, draws: RandomDraws, stream_name: str, relative_std: float
) -> Column:
    """Return Gaussian noise with standard deviation ``relative_std * max(abs(value), 1)``."""
    return (
        draws.normal(stream_name) * F.greatest(F.abs(value), F.lit(1.0)) * relative_std
    )


def perturb(df: DataFrame, draws: RandomDraws, strength: float = 0.25) -> DataFrame:
    """Add Gaussian noise to every double column. IDs, flags and cluster numbers are integers and are unchanged."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    relative_std = _NOISE_AT_FULL_STRENGTH * strength
    return _transform_columns(
        df,
        double_cols,
        draws,
        lambda x, rng: x + _gaussian_noise(x, rng, "noise", relative_std),
    )


def inject_wear(df: DataFrame, draws: RandomDraws) -> DataFrame:
    """Increase tool wear by 40% to 150% or by 10 to 40 units, whichever is greater."""

    def increase_wear(x: Column, rng: RandomDraws) -> Column:
        return F.greatest(
            x * (1 + rng.uniform("wear factor", 0.4, 1.5)),
            x + rng.uniform("wear step", 10, 40),
        )

    return _transform_columns(
        df, existing_columns(df, ["tool_wear"]), draws, increase_wear
    )


def inject_vibration(df: DataFrame, draws: RandomDraws) -> DataFrame:
    """Scale vibration by a factor of 2 to 4 and add noise."""

    def amplify_vibration(x: Column, rng: RandomDraws) -> Column:
        return (
            x * (1 + rng.uniform("vibration factor", 1, 3))
            + rng.normal("vibration noise") * 0.5
        )

    return _transform_columns(
        df, existing_columns(df, ["vibration_level"]), draws, amplify_vibration
    )


def inject_drive_heat(df: DataFrame, draws: RandomDraws) -> DataFrame:
    """Raise drive temperatures by 5 to 25 degrees plus noise, set the anomaly flag and recompute the maximum."""

    def increase_temperature(x: Column, rng: RandomDraws) -> Column:
        return (
            x
            + rng.uniform("heat step", 5, 25)
            + _gaussian_noise(x, rng, "heat noise", 0.2)
        )

    drive_cols = sensor_columns(df, "vfd", "temperature")
    overheated_df = _transform_columns(
        df,
        [*drive_cols, *existing_columns(df, [DRIVE_TEMPERATURE])],
        draws,
        increase_temperature,
    )
    return overheated_df.withColumns(
        {
            "vfd_temperature_anomaly": F.lit(1),
            "max_vfd_temperature": row_max(drive_cols),
        }
    )


def inject_waste(df: DataFrame, draws: RandomDraws) -> DataFrame:
    """Increase estimated and measured waste by 0.2 to 0.6, capped at 1."""
    waste_cols = existing_columns(df, ["predicted_material_waste", "waste_label"])
    return _transform_columns(
        df,
        waste_cols,
        draws,
        lambda x, rng: at_most(x + rng.uniform("waste step", 0.2, 0.6), 1.0),
    )


def inject_gripper_overload(df: DataFrame, draws: RandomDraws) -> DataFrame:
    """Increase gripper loads by 30% to 200% plus noise, and set the overload flag.

    Load asymmetry is recomputed as the population standard deviation of the first three robots' load columns.
    """

    def increase_load(x: Column, rng: RandomDraws) -> Column:
        return x * (1 + rng.uniform("load factor", 0.3, 2)) + _gaussian_noise(
            x, rng, "load noise", 0.1
        )

    load_cols = [
        *sensor_columns(df, "gripper", "load"),
        *existing_columns(df, ["total_gripper_load_mean"]),
    ]
    df = _transform_columns(df, load_cols, draws, increase_load).withColumn(
        "gripper_overload_flag", F.lit(1)
    )
    asymmetry_cols = [
        name
        for robot in (1, 2, 3)
        for name in sensor_columns(df, f"gripper{robot}_load")
    ]
    if len(asymmetry_cols) < 2:
        return df
    variance_df = with_row_variances(
        df, {"gripper_load_asymmetry": asymmetry_cols}, ddof=0
    )
    return variance_df.withColumn(
        "gripper_load_asymmetry", F.sqrt("gripper_load_asymmetry")
    )


_FAULT_INJECTORS = {
    "tool_wear": inject_wear,
    "vibration": inject_vibration,
    "vfd": inject_drive_heat,
    "waste": inject_waste,
    "gripper": inject_gripper_overload,
}


def _mark_synthetic(
    df: DataFrame, label_col: str, new_id: Column, draws: RandomDraws
) -> DataFrame:
    """Mark rows as synthetic anomalies and raise their anomaly score above the range of real cycles."""
    updates = {
        "synthetic_id": F.concat(F.lit(f"synth_{draws.seed}_"), "sample_no"),
        "source_cycle_id": F.col("cycle_id"),
        "cycle_id": new_id,
        "is_synthetic": F.lit(True),
        label_col: F.lit(1),
    }
    if "anomaly_score" in df.columns:
        updates["anomaly_score"] = at_most(
            F.col("anomaly_score") + draws.uniform("score step", 0.5, 1), 1.0
        )
    if "anomaly_severity" in df.columns:
        updates["anomaly_severity"] = F.expr(
            "coalesce(nullif(anomaly_severity, ''), 'synthetic_targeted')"
        )
    return df.withColumns(updates).drop("sample_no")


def synthesize_anomalies(
    cycles: DataFrame,
    label_col: str,
    count: int | None = None,
    faults: Iterable[str] = (),
    strength: float = 0.25,
    seed: int = DEFAULT_SEED,
    source_faults: Iterable[str] = (),
) -> DataFrame:
    """Generate anomalous rows with the input columns and new IDs, plus ``synthetic_id`` and ``source_cycle_id``.

    Args:
        label_col: name of the binary (0/1) anomaly label column.
        count: number of rows to generate; defaults to 10% of the cycles, with a minimum of 10.
        faults: faults to inject into every row after the baseline noise.
        strength: scale factor for the baseline noise.
        source_faults: if there are no labeled anomalies, sample from the most extreme cycles for these faults.
    """
    count = max(10, cycles.count() // 10) if count is None else count
    source_df = select_source_cycles(
        cycles, label_col, min(100, max(10, count)), source_faults, seed
    )
    draws = RandomDraws(seed, ("sample_no",))
    perturbed_df = perturb(
        sample_with_replacement(source_df, count, "cycle_id", seed), draws, strength
    )
    injected_df = reduce(
        lambda df, fault: _FAULT_INJECTORS[fault](df, draws),
        normalize_fault_names(faults),
        perturbed_df,
    )
    return _mark_synthetic(
        injected_df, label_col, generate_unique_id(cycles, "cycle_id"), draws
    )
