"""Data drift detection: compare the distributions of new data with a model's training data."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclelens.functions.numeric import constant, ratio, rounded
from cyclelens.functions.sql_text import to_double_array, quoted
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.skew import build_hot_key_filter, skew_aware_join
from cyclelens.operators.statistics import coalesce_partitions, melt, with_column_names
from cyclelens.session import register_module_by_value
from cyclelens.sources.storage import checkpoint

_SIDES = ("train", "new")
# Kolmogorov-Smirnov critical value at the 5% significance level.
_KS_CRITICAL_VALUE = 1.36
# Columns sorted per task, and maximum group size as a multiple of the hot key threshold: 128 MB per task by default.
_COLUMNS_PER_TASK, _SORTED_ROWS_SCALE = 8, 400
_COMPARISON_SCHEMA = "column_no int, train_values bigint, new_values bigint, train_median double, new_median double, ks_distance double"


def _median(side: str) -> Column:
    """Compute one side's exact median by averaging the values where its cumulative count reaches the middle ranks."""
    doubled_count = 2 * F.col(f"{side}_so_far")
    total = F.col(f"{side}_values")
    value = F.when(F.col(side) > 0, F.col("value"))
    return (
        F.min(F.when(doubled_count >= total, value)) / 2
        + F.min(F.when(doubled_count > total, value)) / 2
    )


def _compare_in_slices(
    df: DataFrame, columns: Sequence[str], decimals: int, keys: Sequence[str]
) -> DataFrame:
    """Compare groups of any size by pre-aggregating value counts before the shuffle and accumulating them in slices."""
    melted_df = melt(df, columns, [*keys, "is_new"]).where(F.abs("value") < math.inf)
    by_value = melted_df.withColumn("value", rounded(F.col("value"), decimals)).groupBy(
        *keys, "column_no", "value"
    )
    counts_df = checkpoint(
        by_value.agg(
            F.count_if(~F.col("is_new")).alias("train"),
            F.count_if("is_new").alias("new"),
        )
    )
    running_counts, totals = (
        {f"{side}_{suffix}": F.col(side) for side in _SIDES}
        for suffix in ("so_far", "values")
    )
    train_cdf, new_cdf = (
        ratio(F.col(running_col), F.col(total_col))
        for running_col, total_col in zip(running_counts, totals)
    )
    cumulative_df = SeriesSpec(["value"], [*keys, "column_no"]).scan(
        counts_df, running_counts, totals
    )
    return cumulative_df.groupBy(*keys, "column_no").agg(
        *(F.max(name).alias(name) for name in totals),
        *(_median(side).alias(f"{side}_median") for side in _SIDES),
        F.max(F.abs(train_cdf - new_cdf)).alias("ks_distance"),
    )


def _compare_sorted(train: np.ndarray, new: np.ndarray) -> dict:
    stats = {"train_values": len(train), "new_values": len(new)}
    for side, values in zip(_SIDES, (train, new)):
        if len(values):
            stats[f"{side}_median"] = (
                values[(len(values) - 1) // 2] / 2 + values[len(values) // 2] / 2
            )
    if len(train) and len(new):
        cdfs = (
            np.searchsorted(values, np.append(train, new), side="right") / len(values)
            for values in (train, new)
        )
        stats["ks_distance"] = np.abs(np.subtract(*cdfs)).max()
    return stats


def _compare_in_tasks(
    df: DataFrame, columns: Sequence[str], decimals: int, keys: Sequence[str]
) -> DataFrame:
    """Compare bounded-size groups in a single shuffle; each task sorts one batch of a group's columns."""
    packed_df = df.select(*keys, "is_new", to_double_array(columns).alias("cells"))
    batch_start = F.explode(
        F.lit(list(range(0, len(columns), _COLUMNS_PER_TASK)))
    ).alias("first")
    values = (
        rounded(F.get("cells", F.col("first") + i), decimals).alias(f"_{i}")
        for i in range(_COLUMNS_PER_TASK)
    )
    batched_df = (
        coalesce_partitions(packed_df)
        .select("*", batch_start)
        .select(*keys, "first", "is_new", *values)
    )
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(_COMPARISON_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compare_batch(batch: pa.Table) -> pa.Table:
        group_key = {key: batch[key][0].as_py() for key in keys}
        is_new = batch["is_new"].to_numpy()
        results = []
        for column_no, column in enumerate(
            batch.columns[-_COLUMNS_PER_TASK:], batch["first"][0].as_py()
        ):
            is_finite = np.isfinite(column_values := column.to_numpy())
            if is_finite.any():
                samples = (
                    np.sort(column_values[is_finite & side_mask])
                    for side_mask in (~is_new, is_new)
                )
                results.append(
                    {**group_key, "column_no": column_no, **_compare_sorted(*samples)}
                )
        return pa.Table.from_pylist(results, arrow_schema)

    return batched_df.groupBy(*keys, "first").applyInArrow(compare_batch, schema)


def compare_distributions(
    train_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    decimals: int = 6,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return both sample sizes, exact medians and the Kolmogorov-Smirnov statistic for each ``measure``.

    ``ks_distance`` is the maximum absolute difference between the empirical CDFs, or null if either sample is empty.
    Values are rounded so that floating-point error doesn't count as a difference. Missing columns are treated as empty.
    With ``keys``, each group is compared separately and gets a row for every measure with a value in either sample.
    Ungrouped tables and groups too large for a single task are compared in slices.
    """

    def align_schema(df: DataFrame, is_new: bool) -> DataFrame:
        value_exprs = (
            F.col(quoted(name)).cast("double") if name in df.columns else constant(None)
            for name in columns
        )
        return df.select(*keys, F.lit(is_new), *value_exprs).toDF(
            *keys, "is_new", *positional_cols
        )

    positional_cols = [f"_{i}" for i in range(len(columns))]
    combined_df = align_schema(train_df, False).union(align_schema(new_df, True))
    if not keys:
        summary_df = _compare_in_slices(combined_df, positional_cols, decimals, keys)
        return (
            with_column_names(summary_df, columns)
            .drop("column_no")
            .fillna(0, ["train_values", "new_values"])
        )
    if not columns:
        summary_df = _compare_in_slices(combined_df, positional_cols, decimals, keys)
    elif (
        is_hot_key := build_hot_key_filter(combined_df, keys, scale=_SORTED_ROWS_SCALE)
    ) is None:
        summary_df = _compare_in_tasks(combined_df, positional_cols, decimals, keys)
    else:
        summary_df = _compare_in_tasks(
            combined_df.where(~is_hot_key), positional_cols, decimals, keys
        )
        summary_df = summary_df.unionByName(
            _compare_in_slices(
                combined_df.where(is_hot_key), positional_cols, decimals, keys
            )
        )
    measure = F.get(F.lit(list(columns)), "column_no").cast("string").alias("measure")
    return summary_df.select(*keys, measure, *summary_df.columns[len(keys) + 1 :])


def _has_drifted(min_distance: float, critical_value: float) -> Column:
    # Round off floating-point error, which can push a CDF difference past an exact threshold such as 0.1.
    distance = F.round("ks_distance", 12)
    critical_distance = critical_value * F.sqrt(
        ratio(1, F.col("train_values")) + ratio(1, F.col("new_values"))
    )
    return (distance > min_distance) & (distance > critical_distance)


def detect_input_drift(
    train_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    min_distance: float = 0.1,
) -> DataFrame:
    """Compare distributions, adding a per-measure ``drifted`` flag and a global ``retrain`` flag.

    The KS distance must be both statistically significant and greater than ``min_distance``, because even
    negligible differences are significant in large samples.
    """
    comparison_df = compare_distributions(train_df, new_df, columns)
    flagged_df = comparison_df.withColumn(
        "drifted", _has_drifted(min_distance, _KS_CRITICAL_VALUE)
    )
    return flagged_df.withColumn(
        "retrain", F.count_if("drifted").over(Window.partitionBy()) > 0
    )


def station_drift(
    history_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    min_distance: float = 0.1,
    alpha: float = 0.05,
) -> DataFrame:
    """Compare each station's new cycles with its own history to detect faults that plant-wide data would mask.

    ``drifted`` is set as in ``detect_input_drift``, but ``alpha`` is the family-wise error rate: the probability of
    flagging any measure of an unchanged station, assuming independent cycles. ``silent`` flags measures with
    historical values but no new ones. Stations without new cycles and cycles with a null station are excluded.
    """
    if not 0 < alpha < 1:
        raise ValueError("the chance of a false alarm must lie between 0 and 1")
    valid_new_df = new_df.where("station_id is not null")
    baseline_df = skew_aware_join(
        history_df,
        valid_new_df.select("station_id").distinct(),
        ["station_id"],
        "left_semi",
    )
    critical_value = math.sqrt(math.log(2 * max(len(columns), 1) / alpha) / 2)
    flags = {
        "drifted": _has_drifted(min_distance, critical_value),
        "silent": F.col("new_values") == 0,
    }
    return compare_distributions(
        baseline_df, valid_new_df, columns, keys=["station_id"]
    ).withColumns(flags)


register_module_by_value(__name__)
