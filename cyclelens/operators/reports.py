"""Reports on waste, efficiency and labels. The waste reports expect the indicator columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.numeric import constant, ratio
from cyclelens.functions.rowwise import row_count
from cyclelens.functions.times import work_shift
from cyclelens.operators.columns import existing_columns, find_numeric_columns
from cyclelens.operators.indicators import INDICATORS
from cyclelens.operators.quantiles import exact_quantile
from cyclelens.operators.skew import top_n_per_group
from cyclelens.operators.statistics import melt, with_column_names
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import literal_table

MATERIAL_WASTE = "predicted_material_waste"
# The wear above which a tool is due for replacement.
WORN_TOOL_THRESHOLD = 100.0
# Weaker correlations are noise, and stronger ones indicate a column that duplicates the target.
_MEANINGFUL_CORRELATION_RANGE = (0.1, 0.99)
_MIN_CYCLES_TO_CORRELATE = 10


def is_synthetic(cycles: DataFrame) -> Column:
    """Return whether a cycle is synthetic. A null flag or a missing flag column is treated as real."""
    return (
        F.expr("is_synthetic is true")
        if "is_synthetic" in cycles.columns
        else F.lit(False)
    )


def split_real_synthetic(cycles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the cycles into ``(real, synthetic)``."""
    return cycles.filter(~is_synthetic(cycles)), cycles.filter(is_synthetic(cycles))


def production_overview(cycles: DataFrame) -> DataFrame:
    """Report cycle, station and missing-cell counts and completeness for real, synthetic and all cycles."""
    column_count = len(cycles.columns)
    station = F.col("station_id") if "station_id" in cycles.columns else F.lit(0)
    station_counts = cycles.groupBy(
        station.alias("station_id"), is_synthetic(cycles).alias("synthetic")
    ).agg(
        F.count("*").alias("cycles"),
        F.sum(column_count - row_count(cycles.columns)).alias("missing_cells"),
    )
    cohort_counts = (
        station_counts.withColumn(
            "cohort",
            F.expr("explode(array(if(synthetic, 'synthetic', 'real'), 'all'))"),
        )
        .groupBy("cohort")
        .agg(
            F.sum("cycles").alias("cycles"),
            F.count_distinct("station_id").alias("stations"),
            F.sum("missing_cells").alias("missing_cells"),
        )
    )
    all_cohorts = literal_table(
        cycles.sparkSession, [("real",), ("synthetic",), ("all",)], "cohort string"
    )
    return (
        all_cohorts.join(cohort_counts, "cohort", "left")
        .fillna(0)
        .select(
            "cohort",
            "cycles",
            "stations",
            F.lit(column_count).alias("column_count"),
            "missing_cells",
        )
        .withColumn(
            "completeness",
            1 - ratio(F.col("missing_cells"), F.col("cycles") * column_count),
        )
    )


def kpi_summary(cycles: DataFrame) -> DataFrame:
    """Return the count, mean and standard deviation of each indicator present in the table."""
    metric_exprs = (
        f"struct('{name}' as metric, count({name}) as cycles, "
        f"avg({name}) as metric_mean, stddev_samp({name}) as metric_std)"
        for name in existing_columns(cycles, INDICATORS)
    )
    return cycles.selectExpr(f"array({', '.join(metric_exprs)}) as metrics").selectExpr(
        "inline(metrics)"
    )


def high_waste_cohort(cycles: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Summarize the cycles strictly above the waste quantile in one row: count, mean wear and mean energy efficiency."""
    threshold = constant(exact_quantile(cycles, MATERIAL_WASTE, quantile))
    wear = F.col("tool_wear") if "tool_wear" in cycles.columns else constant(None)
    return cycles.filter(F.col(MATERIAL_WASTE) > threshold).agg(
        threshold.alias("waste_threshold"),
        F.count("*").alias("cycles"),
        F.avg(wear).alias("mean_tool_wear"),
        F.avg("energy_efficiency").alias("mean_energy_efficiency"),
    )


def target_correlations(
    cycles: DataFrame, columns: Sequence[str], target: str = MATERIAL_WASTE
) -> DataFrame:
    """Compute each column's absolute Pearson correlation with the target, over rows where both are non-null.

    The correlation is null if either side is constant. Returns no rows if there are fewer than ten cycles.
    """
    pairs = melt(cycles, columns, [F.col(target).alias("target")]).selectExpr(
        "column_no",
        "if(target is null, null, value) as x",
        "if(value is null, null, target) as y",
    )
    # Spark's corr fails on constant input, so compute it from the covariance and standard deviations.
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    summary = pairs.groupBy("column_no").agg(
        F.count("*").alias("cycles"),
        F.count("x").alias("pairs"),
        F.when(F.expr("min(x) < max(x) and min(y) < max(y)"), F.abs(pearson)).alias(
            "impact"
        ),
    )
    correlations = with_column_names(summary, columns).filter(
        F.col("cycles") >= _MIN_CYCLES_TO_CORRELATE
    )
    return correlations.select("measure", "pairs", "impact")


def waste_correlations(
    cycles: DataFrame, columns: Sequence[str] | None = None, top_n: int = 5
) -> DataFrame:
    """Return ``target_correlations`` for waste, with the ``top_n`` strongest meaningful ones ranked from 1."""
    columns = (
        find_numeric_columns(cycles, none_of=[MATERIAL_WASTE])
        if columns is None
        else columns
    )
    correlations = checkpoint(target_correlations(cycles, columns))
    min_corr, max_corr = _MEANINGFUL_CORRELATION_RANGE
    meaningful = correlations.filter(
        (F.col("impact") > min_corr) & (F.col("impact") < max_corr)
    )
    # Round so that duplicate columns still tie despite floating-point error in their sums.
    ranks = top_n_per_group(
        meaningful, [], [F.round("impact", 12).desc(), "measure"], top_n, "driver_rank"
    )
    return correlations.join(ranks.select("measure", "driver_rank"), "measure", "left")


def top_waste_cycles(cycles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each station's ``top_n`` real cycles with the highest waste, ranked in ``waste_rank``."""
    real_cycles, _ = split_real_synthetic(cycles)
    return top_n_per_group(
        real_cycles,
        ["station_id"],
        [F.desc(MATERIAL_WASTE), "cycle_id"],
        top_n,
        "waste_rank",
    )


def shift_waste_report(cycles: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Report waste, efficiency and worn-tool usage of the real cycles by station and shift."""
    real_cycles = split_real_synthetic(cycles)[0].filter("started_at is not null")
    waste_threshold = constant(exact_quantile(real_cycles, MATERIAL_WASTE, quantile))
    return real_cycles.groupBy(
        "station_id", work_shift(F.col("started_at")).alias("shift_type")
    ).agg(
        F.count("*").alias("cycles"),
        F.avg(MATERIAL_WASTE).alias("mean_waste"),
        F.avg("overall_efficiency").alias("mean_overall_efficiency"),
        F.count_if(F.col(MATERIAL_WASTE) > waste_threshold).alias("high_waste_cycles"),
        F.count_if(F.col("tool_wear") > WORN_TOOL_THRESHOLD).alias("worn_tool_cycles"),
    )


def class_distribution(
    df: DataFrame, labels: Mapping[str, tuple[Column, Sequence[str]]]
) -> DataFrame:
    """Count rows per class of each label in one scan, including empty classes and "unclassified", and flag the mode.

    ``labels`` maps each label name to its string column and its ordered classes.
    """
    default_class = "unclassified"
    classified = df.select(
        *(
            F.when(text.isin(*classes), text).otherwise(default_class).alias(name)
            for name, (text, classes) in labels.items()
        )
    )
    unpivoted = classified.unpivot([], list(labels), "label_name", "class_name")
    counts = unpivoted.groupBy("label_name", "class_name").count()
    all_classes = literal_table(
        df.sparkSession,
        [
            (name, value, idx)
            for name, (_, classes) in labels.items()
            for idx, value in enumerate((*classes, default_class), 1)
        ],
        "label_name string, class_name string, class_order int",
    )
    label_window = Window.partitionBy("label_name")
    cycle_count = F.coalesce("count", F.lit(0))
    sort_key = F.when(
        (F.col("class_name") != default_class) & (cycle_count > 0),
        F.struct(cycle_count, -F.col("class_order")),
    )
    return all_classes.join(counts, ["label_name", "class_name"], "left").select(
        *all_classes.columns,
        cycle_count.alias("cycles"),
        ratio(cycle_count, F.sum("count").over(label_window)).alias("cycle_share"),
        F.coalesce(sort_key == F.max(sort_key).over(label_window), F.lit(False)).alias(
            "is_mode"
        ),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the ``rows`` for each distinct ``value`` of a column, including null."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count("*").alias("rows")
    )


def flag_rates(
    df: DataFrame, flags: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the count and fraction of rows where each flag is 1, grouped by ``keys``."""
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("cycles"),
        *(F.count_if(F.col(name) == 1).alias(name) for name in flags),
    )
    return counts.unpivot(
        [*keys, "cycles"], list(flags), "flag_name", "positives"
    ).select(
        *keys,
        "flag_name",
        "cycles",
        "positives",
        F.try_divide("positives", "cycles").alias("positive_share"),
    )
