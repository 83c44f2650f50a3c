"""Telemetry logs: JSON Lines, each ``{"<time>": {"station_id": ..., "Sensor_values": {...}, "Images": [...]}}``.

A log of any size is read with one task per file block. Each task numbers its own lines, and global offsets come from
a prefix sum of the block counts, so lines are parsed once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.lines import read_lines
from cyclelens.sources.storage import checkpoint, is_file
from cyclelens.sources.tables import store
from cyclelens.sources.telemetry_dumps import parse_dumps

_INDEX_COLUMNS = ("line_no", "reading_no")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Parse each log line into ``line_no, reading_no, station_id, time_key, reading_at, sensor_values, images``.

    Both indexes are zero-based and follow file order. A line that isn't a single complete JSON object has only
    ``line_no``, ``reason`` and its raw ``text``. An object yields one reading per entry, or one null reading if it is
    empty. Gzip-compressed logs aren't splittable and are streamed by a single task.
    """
    if not is_file(spark, path):
        raise FileNotFoundError(f"there is no file {path}")
    lines = read_lines(spark, path)
    if not lines.inputFiles():
        raise ValueError(
            f"Spark passes over {path}; give it a name that begins with neither an underscore nor a dot"
        )
    numbered = lines.selectExpr(
        "block", "text", "text as json_text", "monotonically_increasing_id() as line_no"
    )
    is_valid = F.col("reason").isNull()
    # monotonically_increasing_id advances only when evaluated, so both indexes are contiguous within a block.
    exprs = {
        "reading_no": F.when(is_valid, F.monotonically_increasing_id()),
        "text": F.when(~is_valid, F.col("text")),
    }
    parsed = store(parse_dumps(numbered, with_station=True).withColumns(exprs))

    max_exprs = (F.max(name).alias(f"last_{name}") for name in _INDEX_COLUMNS)
    blocks = parsed.groupBy("block").agg(
        *max_exprs, *(F.min(name).alias(f"first_{name}") for name in _INDEX_COLUMNS)
    )
    block_counts = {
        f"end_{name}": F.expr(f"last_{name} - first_{name} + 1")
        for name in _INDEX_COLUMNS
    }
    totals = SeriesSpec(["block"]).scan(checkpoint(blocks), block_counts)
    offsets = totals.selectExpr(
        "block",
        *(f"end_{name} - 1 - last_{name} as shift_{name}" for name in _INDEX_COLUMNS),
    )
    index_exprs = (f"{name} + shift_{name} as {name}" for name in _INDEX_COLUMNS)
    reason = "replace(reason, 'empty_file', 'empty_line') as reason"
    fields = (
        "station_id",
        "time_key",
        "reading_at",
        "sensor_values",
        "images",
        reason,
        "text",
    )
    return skew_aware_join(parsed, offsets, ["block"]).selectExpr(*index_exprs, *fields)
