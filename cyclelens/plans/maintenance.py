"""Jobs that estimate remaining tool life for maintenance planning and backtest those estimates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from cyclelens.operators.columns import require_columns
from cyclelens.operators.quantiles import exact_quantiles
from cyclelens.operators.reports import split_real_synthetic
from cyclelens.operators.tools import (
    ToolHistory,
    backtest_errors,
    backtest_remaining_life,
)
from cyclelens.sources.cycle_tables import read_cycles
from cyclelens.sources.tables import store, write_report


def estimate_tool_life(spark: SparkSession, cycles: str, output: str) -> DataFrame:
    """Estimate the remaining useful life, in cycles, of each station's current tool; write and return ``tool_life``.

    Also writes plant-wide ``survival_curves``: the probability of surviving N more cycles given the current wear.
    """
    table = read_cycles(spark, cycles)
    require_columns(table, "station_id", "tool_wear")
    tool_history = ToolHistory.of(table)
    curves = store(tool_history.survival_curves(), f"{output}/survival_curves")
    return store(tool_history.remaining_life(curves), f"{output}/tool_life")


def backtest_tool_life(
    spark: SparkSession, cycles: str, output: str, known_share: float = 0.5
) -> DataFrame:
    """Estimate remaining tool life as of a historical cutoff and compare it with the actual outcomes.

    Estimates use the earliest ``known_share`` of the real cycles. Writes and returns the ``backtest``; the ``report``
    compares the error with a mean-life baseline. Tools that were never replaced are right-censored and can't be
    evaluated, so a ``known_share`` near 1 biases the evaluation towards short remaining lives.
    """
    if not 0 <= known_share <= 1:
        raise ValueError("the known share must lie between 0 and 1")
    real_cycles, _ = split_real_synthetic(read_cycles(spark, cycles))
    require_columns(real_cycles, "station_id", "tool_wear")
    (cutoff,) = exact_quantiles(real_cycles, ["cycle_id"], [known_share])["cycle_id"]
    backtest = store(
        backtest_remaining_life(real_cycles, math.floor(cutoff or 0)),
        f"{output}/backtest",
    )
    write_report({"errors": backtest_errors(backtest)}, f"{output}/report")
    return backtest
