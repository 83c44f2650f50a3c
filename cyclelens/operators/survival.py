"""Survival analysis of right-censored lifetimes, for many overlapping groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.operators.series import LookbackWindow, SeriesSpec
from cyclelens.operators.skew import skew_aware_join
from cyclelens.session import get_shuffle_partitions
from cyclelens.sources.storage import checkpoint

_COUNTS = ("ended", "censored")
# Order of sweep events at the same value: inclusive starts, then level queries, then ends and exclusive starts.
_BEFORE, _ASKED, _AFTER = 0, 1, 2
_LEVELS_PER_BLOCK = 1024


def count_lifetimes_by_level(intervals: DataFrame, levels: DataFrame) -> DataFrame:
    """Count the ``ended`` and ``censored`` intervals that contain each ``level``, grouped by ``lifetime``.

    An interval is ``(above, through]``, or the single point ``through`` if ``above`` is null, with a ``lifetime`` and
    ``is_censored``. To avoid a range join, a sweep-line pass converts the endpoints into count deltas per lifetime
    between consecutive levels, so the cost scales with the number of intervals plus the size of the output.
    """
    start_event_sql = (
        f"coalesce(above, through), if(above is null, {_BEFORE}, {_AFTER}), 1"
    )
    endpoints = intervals.selectExpr(
        "*",
        f"stack(2, {start_event_sql}, through, {_AFTER}, -1) as (level, turn, change)",
    )
    delta_exprs = F.expr("sum(if(is_censored, 0, change)) as ended"), F.expr(
        "sum(if(is_censored, change, 0)) as censored"
    )
    queries = levels.selectExpr(
        "level", f"{_ASKED} as turn", "-1L as lifetime"
    ).distinct()
    events = (
        endpoints.groupBy("level", "turn", "lifetime")
        .agg(*delta_exprs)
        .unionByName(queries, allowMissingColumns=True)
    )
    is_query = F.col("turn") == _ASKED
    indexed_events = checkpoint(
        SeriesSpec(["level", "turn", "lifetime"]).scan(
            checkpoint(events), {"passed": is_query.cast("int")}
        )
    )

    deltas = (
        indexed_events.filter(~is_query)
        .groupBy("lifetime", "passed")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    start_lookback = LookbackWindow(
        lambda window: {"since": F.lag("passed").over(window) + 1}, 1, []
    )
    running_sums = {f"{name}_after": F.col(name) for name in _COUNTS}
    cumulative = SeriesSpec(["passed"], ["lifetime"]).scan(
        checkpoint(deltas), running_sums, lookback=start_lookback
    )
    # The counts before each delta apply to the level indices from ``since`` through ``passed``.
    prior_counts = cumulative.withColumns(
        {name: F.expr(f"{name}_after - {name}") for name in _COUNTS}
    )
    block_starts = F.sequence("since", "passed", F.lit(_LEVELS_PER_BLOCK))
    blocks = prior_counts.filter("ended + censored > 0").withColumn(
        "since", F.explode(block_starts)
    )
    level_indices = F.sequence(
        "since", F.least("passed", F.col("since") + _LEVELS_PER_BLOCK - 1)
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(intervals.sparkSession), "since", "lifetime"
    )
    counts = repartitioned.select(
        F.explode(level_indices).alias("passed"), "lifetime", *_COUNTS
    )
    return skew_aware_join(
        counts, indexed_events.filter(is_query).select("passed", "level"), ["passed"]
    ).drop("passed")


def kaplan_meier(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``at_risk`` and ``survival`` to each group's ``ended`` and ``censored`` counts by ``lifetime``.

    ``survival`` estimates P(T > lifetime). Observations censored at a given lifetime still count as at risk there.
    """
    window = Window.partitionBy(*keys).orderBy("lifetime")
    removed = F.col("ended") + F.col("censored")
    at_risk = (
        F.sum(removed).over(Window.partitionBy(*keys))
        - F.sum(removed).over(window)
        + removed
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(window)
    return counts.withColumn("at_risk", at_risk).withColumn("survival", survival)


def restricted_mean_survival(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's number of ``lifetimes`` and its ``mean``, the area under the curve up to the longest lifetime."""
    step_width = F.lead("lifetime").over(
        Window.partitionBy(*keys).orderBy("lifetime")
    ) - F.col("lifetime")
    areas = curves.withColumn(
        "area", F.coalesce(step_width * F.col("survival"), F.lit(0.0))
    ).groupBy(*keys)
    return areas.agg(
        F.max("at_risk").alias("lifetimes"),
        (F.min("lifetime") + F.sum("area")).alias("mean"),
    )
