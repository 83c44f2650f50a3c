"""Per-station tool wear monitoring from a stream of completed cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyclelens.operators.reports import WORN_TOOL_THRESHOLD, split_real_synthetic
from cyclelens.operators.skew import top_n_per_group
from cyclelens.sources.stored_table import StoredTable
from cyclelens.streaming.runner import open_stream, start_foreach_batch

_HIGH_VIBRATION_THRESHOLD = 1.5
_STATION_SCHEMA = (
    "station_id bigint, cycles bigint, cumulative_tool_wear double, high_vibration_cycles bigint, "
    "latest_cycle_id bigint, tool_wear double, tool_wear_rate double, replace_tool boolean, "
    "newest array<struct<cycle_id: bigint, tool_wear: double>>"
)
_SUM_EXPRS = {
    "cycles": "count(*)",
    "cumulative_tool_wear": "sum(tool_wear)",
    "high_vibration_cycles": f"count_if(vibration_level >= {_HIGH_VIBRATION_THRESHOLD})",
}


def station_wear(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of each station's totals and two ``newest`` cycles, both independent of arrival order."""
    return StoredTable(spark, f"{output}/stations", _STATION_SCHEMA, ("station_id",))


def update_wear(cycles: DataFrame, batch_no: int, output: str) -> None:
    """Merge non-synthetic cycles that have a wear measurement into the per-station state."""
    stations = station_wear(cycles.sparkSession, output)
    valid_cycles = split_real_synthetic(cycles)[0].filter("tool_wear is not null")
    deltas = valid_cycles.groupBy("station_id").agg(
        *(F.expr(f"{expr} as {name}") for name, expr in _SUM_EXPRS.items())
    )
    latest_cycles = (
        top_n_per_group(valid_cycles, ["station_id"], [F.desc("cycle_id")], 2, "age")
        .groupBy("station_id")
        .agg(F.collect_list(F.struct("cycle_id", "tool_wear")).alias("newest"))
    )
    merged = (
        deltas.join(latest_cycles, "station_id")
        .alias("new")
        .join(
            stations.matching(deltas, ["station_id"], batch_no).alias("old"),
            "station_id",
            "left",
        )
        .selectExpr(
            "station_id",
            *(f"new.{name} + coalesce(old.{name}, 0) as {name}" for name in _SUM_EXPRS),
            "slice(sort_array(concat(new.newest, coalesce(old.newest, array())), false), 1, 2) as newest",
        )
    )
    latest = F.get("newest", 0)
    previous = F.get("newest", 1)
    wear_cols = {
        "latest_cycle_id": latest["cycle_id"],
        "tool_wear": latest["tool_wear"],
        "tool_wear_rate": F.coalesce(
            latest["tool_wear"] - previous["tool_wear"], F.lit(0.0)
        ),
        "replace_tool": latest["tool_wear"] > WORN_TOOL_THRESHOLD,
    }
    stations.write(batch_no, merged.withColumns(wear_cols))


def start_wear_monitor(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that updates ``stations`` from streamed cycles and flags tools due for replacement."""
    cycles = open_stream(spark, source, "cycle_history", files_per_batch)
    wear_inputs = cycles.select(
        "cycle_id", "station_id", "is_synthetic", "tool_wear", "vibration_level"
    )
    return start_foreach_batch(wear_inputs, update_wear, output, interval)
