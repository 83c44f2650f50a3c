"""Cutting tool life analysis. Wear increases while a tool is in use, so a drop in wear marks a tool change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.numeric import constant, flag
from cyclelens.operators.features import station_series
from cyclelens.operators.indicators import estimate_material_waste
from cyclelens.operators.reports import split_real_synthetic
from cyclelens.operators.series import LookbackWindow
from cyclelens.operators.skew import skew_aware_join
from cyclelens.operators.survival import (
    kaplan_meier,
    count_lifetimes_by_level,
    restricted_mean_survival,
)
from cyclelens.sources.storage import checkpoint


def assign_tool_numbers(cycles: DataFrame) -> DataFrame:
    """Add ``tool_no`` and the cycle's row number ``place``, both 1-based per station, and a ``replaced`` flag.

    Cycles without a wear measurement are assigned to the preceding cycle's tool. Measured cycles also get the tool's
    ``previous_wear``, which is null for its first measurement.
    """
    series = station_series(cycles)
    wear = F.col("tool_wear")
    previous_wear = F.col("previous_wear")
    wear_lookback = LookbackWindow(
        lambda window: {"previous_wear": F.lag(wear).over(window)}, 1, ["tool_wear"]
    )
    measured = series.scan(cycles.filter(wear.isNotNull()), lookback=wear_lookback)
    all_cycles = checkpoint(
        measured.unionByName(cycles.filter(wear.isNull()), allowMissingColumns=True)
    )
    is_tool_change = flag(wear < previous_wear)
    with_counts = series.scan(
        all_cycles,
        running={"_so_far": is_tool_change, "place": F.lit(1)},
        totals={"_in_all": is_tool_change},
    )
    tool_cols = {
        "tool_no": F.col("_so_far") + 1,
        "replaced": F.col("_so_far") < F.col("_in_all"),
    }
    return with_counts.withColumns(
        {**tool_cols, "previous_wear": F.when(previous_wear <= wear, previous_wear)}
    ).drop("_so_far", "_in_all")


def tool_life_spans(cycles: DataFrame) -> DataFrame:
    """Aggregate real cycles by station and tool: cycle range, final wear, and estimated and measured waste."""
    real_cycles, _ = split_real_synthetic(cycles)
    projected = real_cycles.select(
        "station_id",
        "cycle_id",
        "tool_wear",
        "waste_label",
        estimate_material_waste(real_cycles).alias("waste"),
    )
    return (
        assign_tool_numbers(projected)
        .groupBy("station_id", "tool_no")
        .agg(
            F.min("cycle_id").alias("first_cycle_id"),
            F.max("cycle_id").alias("last_cycle_id"),
            F.count("*").alias("cycles"),
            F.max("tool_wear").alias("final_wear"),
            F.avg("waste").alias("mean_waste"),
            F.avg("waste_label").alias("mean_measured_waste"),
            F.bool_or("replaced").alias("replaced"),
        )
    )


@dataclass(frozen=True)
class ToolHistory:
    """Each station's ``current`` tool and the wear increments (``steps``) of all tools.

    A step is the cycle in which a tool first reached the wear levels in the interval ``(above, through]``. Its
    ``lifetime`` is the number of cycles the tool ran afterwards; ``is_censored`` is true if the tool is still in use.
    """

    current: DataFrame
    steps: DataFrame

    @classmethod
    def of(cls, cycles: DataFrame) -> ToolHistory:
        """Build the tool history from real (non-synthetic) cycles."""
        real_cycles, _ = split_real_synthetic(cycles)
        tool_keys = ["station_id", "tool_no", "replaced"]
        tool_cycles = checkpoint(
            assign_tool_numbers(
                real_cycles.select("station_id", "cycle_id", "tool_wear")
            )
        )
        agg_exprs = map(
            F.expr,
            (
                "max(place) as last_place",
                "count(*) as cycles_run",
                "max(tool_wear) as current_wear",
            ),
        )
        tools = checkpoint(tool_cycles.groupBy(*tool_keys).agg(*agg_exprs))
        wear_increases = tool_cycles.filter(
            "tool_wear is not null and previous_wear is distinct from tool_wear"
        )
        steps = skew_aware_join(wear_increases, tools, tool_keys).selectExpr(
            "station_id",
            "previous_wear as above",
            "tool_wear as through",
            "last_place - place as lifetime",
            "not replaced as is_censored",
        )
        return cls(
            tools.filter("not replaced").select(
                "station_id", "cycles_run", "current_wear"
            ),
            checkpoint(steps),
        )

    def survival_curves(self) -> DataFrame:
        """Compute a Kaplan-Meier curve of remaining cycles for each ``current_wear`` level.

        Each curve uses every tool in the plant whose measured wear range contains that level, including tools in use.
        """
        levels = self.current.selectExpr("current_wear as level").filter(
            "level is not null"
        )
        counts = count_lifetimes_by_level(self.steps, levels).withColumnRenamed(
            "level", "current_wear"
        )
        return kaplan_meier(counts, ["current_wear"])

    def remaining_life(self, curves: DataFrame) -> DataFrame:
        """Estimate remaining tool life per station from the plant-wide curve and the station's previous tools.

        ``cycles_left`` is the mean over the station's comparable tools (``own_tools``), falling back to the plant-wide
        estimate. A tool without a wear measurement has no comparable tools and gets null estimates.
        """
        plant_estimates = restricted_mean_survival(curves, ["current_wear"]).toDF(
            "current_wear", "plant_tools", "plant_cycles_left"
        )
        uncensored_steps = skew_aware_join(
            self.steps.filter("not is_censored"), self.current, ["station_id"]
        )
        comparable = uncensored_steps.filter(
            "current_wear = through or above < current_wear and current_wear < through"
        )
        station_estimates = comparable.groupBy("station_id").agg(
            F.count("*").alias("own_tools"), F.avg("lifetime").alias("own_mean")
        )
        stations = skew_aware_join(
            self.current, plant_estimates, ["current_wear"], "left"
        ).join(station_estimates, "station_id", "left")
        cycles_left = F.coalesce("own_mean", "plant_cycles_left").alias("cycles_left")
        estimates = stations.select(
            *self.current.columns,
            *plant_estimates.columns[1:],
            "own_tools",
            cycles_left,
        )
        return estimates.fillna(0, ["plant_tools", "own_tools"])


def backtest_remaining_life(cycles: DataFrame, cutoff_cycle_id: int) -> DataFrame:
    """Estimate remaining tool life as of ``cutoff_cycle_id`` and join the estimates to the actual outcomes.

    Returns one row per station with a real cycle by the cutoff; later cycles never leak into an estimate.
    ``by_mean_life`` is the baseline: the mean life of tools replaced by the cutoff minus ``cycles_run``, floored at 0,
    or null if none were replaced. ``cycles_since`` is the actual remaining life if ``replaced``, otherwise a lower bound.
    """
    real_cycles, _ = split_real_synthetic(cycles)
    is_known = F.col("cycle_id") <= cutoff_cycle_id
    history_at_cutoff = ToolHistory.of(real_cycles.filter(is_known))
    estimates = history_at_cutoff.remaining_life(history_at_cutoff.survival_curves())

    count_exprs = F.count_if(is_known).alias("known"), F.count_if(~is_known).alias(
        "cycles_since"
    )
    tool_cycles = assign_tool_numbers(
        real_cycles.select("station_id", "cycle_id", "tool_wear")
    )
    known_tools = (
        tool_cycles.groupBy("station_id", "tool_no", "replaced")
        .agg(*count_exprs)
        .filter("known > 0")
    )
    latest_tool = F.max(F.struct("tool_no", "known", "cycles_since", "replaced")).alias(
        "tool"
    )
    outcomes = checkpoint(
        known_tools.groupBy("station_id").agg(
            latest_tool, F.sum("known").alias("known")
        )
    )
    (mean_life,) = outcomes.selectExpr(
        "try_divide(sum(known - tool.known), sum(tool.tool_no - 1))"
    ).first()
    baseline = constant(mean_life) - F.col("cycles_run")
    return estimates.join(outcomes, "station_id").select(
        *history_at_cutoff.current.columns,
        "cycles_left",
        F.when(baseline < 0, 0.0).otherwise(baseline).alias("by_mean_life"),
        "tool.cycles_since",
        "tool.replaced",
    )


def backtest_errors(backtest: DataFrame) -> DataFrame:
    """Compute the mean absolute error and bias per ``estimate``, over replaced tools that have both estimates."""
    eval_df = backtest.filter(
        "replaced and cycles_left is not null and by_mean_life is not null"
    )
    estimates = eval_df.unpivot(
        "cycles_since", ["cycles_left", "by_mean_life"], "estimate", "value"
    )
    error = F.col("value") - F.col("cycles_since")
    metrics = (
        F.count("*").alias("tools"),
        F.avg(F.abs(error)).alias("mean_error"),
        F.avg(error).alias("bias"),
    )
    return estimates.groupBy("estimate").agg(*metrics)
