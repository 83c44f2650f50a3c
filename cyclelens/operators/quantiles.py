"""Exact quantiles of many columns, in two scans and without sorting the table.

Spark's exact ``percentile`` collects every distinct value of a column in one task. Here, the first scan builds
a sketch with a bounded rank error, which gives a candidate interval for each target rank. The second scan counts
each distinct value inside the intervals (about 1% of the column per rank) and counts the values between intervals
in bulk. The ranks are then looked up in a cumulative count. Both scans pre-aggregate their batches with NumPy.
The same two scans can serve several overlapping subsets of the rows, such as cross-validation splits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import double_array, quoted
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.statistics import coalesce_partitions
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import literal_table

_SKETCH_ACCURACY = 1000
_GRID_STEPS = 500
# Downsampling stride: only every Nth sorted value of a batch is added to the sketch.
_STRIDE = 32
# Arrow batches are concatenated until they hold this many values. Fewer batches give narrower candidate intervals.
_BATCH_VALUES = 4_000_000
_CANDIDATES_PER_TASK = 2_000_000
# Config key and default for the number of sketches a task can hold before Spark falls back to sorting every value.
_SKETCHES_PER_TASK = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold",
    "128",
)


@dataclass(frozen=True)
class ColumnOrderStats:
    """A column's non-null values at selected zero-based ranks, in ascending order."""

    rows: int
    value_count: int
    at_rank: Mapping[int, float]


@dataclass(frozen=True)
class _QuantileSketch:
    """A column's exact row, value and batch counts, and its approximate quantiles in ascending order."""

    rows: int
    value_count: int
    batches: int
    grid: list[float] | None

    def brackets(self, ranks: Sequence[int]) -> np.ndarray:
        """Return disjoint grid intervals, one per row, guaranteed to contain the values at the sorted ``ranks``."""
        rank_error = (
            2 / _SKETCH_ACCURACY + 2 * _STRIDE * (self.batches + 1) / self.value_count
        )
        intervals: list[list[int]] = []
        for rank in ranks:
            start = max(
                0, math.floor((rank / self.value_count - rank_error) * _GRID_STEPS)
            )
            end = min(
                _GRID_STEPS,
                math.ceil((rank / self.value_count + rank_error) * _GRID_STEPS),
            )
            if intervals and start <= intervals[-1][1]:
                intervals[-1][1] = end
            else:
                intervals.append([start, end])
        return np.array(intervals)


def quantile_ranks(count: int, quantile: float) -> tuple[int, int]:
    """Return the lower and upper ranks that bound a quantile of ``count`` values."""
    position = Fraction(str(quantile)) * (count - 1)
    return math.floor(position), math.ceil(position)


def interpolate(value_at: Callable[[int], float], count: int, quantile: float) -> float:
    """Return the linearly interpolated quantile of ``count`` values, looked up by rank with ``value_at``."""
    lower, upper = map(value_at, quantile_ranks(count, quantile))
    return lower + (upper - lower) * float(Fraction(str(quantile)) * (count - 1) % 1)


@dataclass(frozen=True)
class _Scan:
    """A table of ``width`` double columns followed by one flag per subset. Column indices run across all subsets."""

    table: DataFrame
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], subsets: Sequence[Column]
    ) -> _Scan:
        flags = {f"_in_subset_{idx}": subset for idx, subset in enumerate(subsets)}
        cast_exprs = (
            f"double({quoted(name)}) as _{idx}" for idx, name in enumerate(columns)
        )
        return cls(df.withColumns(flags).selectExpr(*cast_exprs, *flags), len(columns))

    @property
    def column_count(self) -> int:
        return self.width * (len(self.table.columns) - self.width)

    def reduced(
        self, reducer: Callable[[int, np.ndarray], dict], fields: str
    ) -> DataFrame:
        """Return one row per batch and column, with ``column_no``, ``rows`` and the output of ``reducer``."""
        width = self.width

        def concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            buffer, value_count = [], 0
            for batch in batches:
                buffer.append(batch)
                if (value_count := value_count + len(batch) * width) >= _BATCH_VALUES:
                    yield pa.Table.from_batches(buffer)
                    buffer, value_count = [], 0
            if buffer:
                yield pa.Table.from_batches(buffer)

        def reduce_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in concat_batches(batches):
                records = [
                    {
                        "column_no": idx,
                        "rows": len(subset),
                        **reducer(idx, column.drop_null().to_numpy()),
                    }
                    for subset_idx, subset in enumerate(
                        map(batch.filter, batch.columns[width:])
                    )
                    if len(subset)
                    for idx, column in enumerate(
                        subset.columns[:width], subset_idx * width
                    )
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)

        return coalesce_partitions(
            self.table.mapInArrow(
                reduce_batches, f"column_no bigint, rows bigint, {fields}"
            )
        )


def _repartition_by_column(samples: DataFrame, column_count: int) -> DataFrame:
    """Repartition by ``column_no`` if there are too many columns for one task to hold all their sketches."""
    spark = samples.sparkSession
    max_sketches = int(spark.conf.get(*_SKETCHES_PER_TASK))
    if column_count < max_sketches:
        return samples
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(2 * column_count / max(max_sketches, 2)),
    )
    return samples.repartition(num_partitions, "column_no")


def _sketch_columns(scan: _Scan) -> dict[int, _QuantileSketch]:
    def downsample(_: int, values: np.ndarray) -> dict:
        sorted_values = np.sort(values)
        return {
            "value_count": len(values),
            "kept": np.concatenate([sorted_values[:-1:_STRIDE], sorted_values[-1:]]),
        }

    probabilities = double_array(step / _GRID_STEPS for step in range(_GRID_STEPS + 1))
    sketches = (
        _repartition_by_column(
            scan.reduced(downsample, "value_count bigint, kept array<double>"),
            scan.column_count,
        )
        .select(
            "column_no",
            "rows",
            "value_count",
            F.posexplode_outer("kept").alias("place", "value"),
        )
        .groupBy("column_no")
        .agg(
            F.expr("sum(if(place > 0, 0, rows)) as rows"),
            F.expr("sum(if(place > 0, 0, value_count)) as value_count"),
            F.expr("count_if(place = 0) as batches"),
            F.percentile_approx("value", probabilities, _SKETCH_ACCURACY).alias("grid"),
        )
    )
    return {
        column_no: _QuantileSketch(*fields) for column_no, *fields in sketches.collect()
    }


def _values_at_ranks(
    scan: _Scan,
    sketches: Mapping[int, _QuantileSketch],
    ranks: Mapping[int, Sequence[int]],
) -> list[tuple[int, int, float]]:
    """Return ``(column_no, rank, value)`` for every target rank."""
    intervals = {
        idx: sketches[idx].brackets(column_ranks) for idx, column_ranks in ranks.items()
    }
    bounds = {
        idx: np.array(sketches[idx].grid)[spans] for idx, spans in intervals.items()
    }

    def count_values(column_no: int, values: np.ndarray) -> dict:
        # Clamp values between intervals to the upper bound of the previous interval. This shifts no target rank.
        lower_bounds, upper_bounds = bounds.get(column_no, np.empty((0, 2))).T
        caps = np.concatenate([[-np.inf], upper_bounds])[
            np.searchsorted(lower_bounds, values, side="right")
        ]
        distinct_values, counts = np.unique(
            np.minimum(values, caps), return_counts=True
        )
        return {"value": distinct_values, "copies": counts}

    value_counts = (
        scan.reduced(count_values, "value array<double>, copies array<bigint>")
        .select("column_no", F.inline(F.arrays_zip("value", "copies")))
        .groupBy("column_no", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    max_candidates = max(
        sketches[idx].value_count * (np.diff(spans) + 1).sum() / _GRID_STEPS
        for idx, spans in intervals.items()
    )
    num_slices = math.ceil(max_candidates / _CANDIDATES_PER_TASK)
    if num_slices > 1:
        value_counts = checkpoint(value_counts)
        num_slices = num_slices * len(ranks)
    ranked = SeriesSpec(["value"], ["column_no"], slices=num_slices).scan(
        value_counts, {"through": F.col("copies")}
    )
    pairs = [
        (idx, rank) for idx, column_ranks in ranks.items() for rank in column_ranks
    ]
    target_ranks = literal_table(
        value_counts.sparkSession, pairs, "column_no bigint, rank bigint"
    )
    matches = ranked.join(F.broadcast(target_ranks), "column_no").filter(
        "through - copies <= rank and rank < through"
    )
    return matches.select("column_no", "rank", "value").collect()


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int, int], Iterable[int]],
    subsets: Sequence[Column],
) -> list[dict[str, ColumnOrderStats]]:
    """For each row subset, return each column's exact values at the ranks from ``get_ranks(rows, value_count)``."""
    scan = _Scan.of(df, columns, subsets)
    sketches = _sketch_columns(scan) if columns and subsets else {}
    sizes = {idx: (sketch.rows, sketch.value_count) for idx, sketch in sketches.items()}
    ranks = {
        idx: sorted(set(get_ranks(rows, count)))
        for idx, (rows, count) in sizes.items()
        if count
    }
    rank_values: list[dict[int, float]] = [
        {} for _ in range(len(subsets) * len(columns))
    ]
    for column_no, rank, value in (
        _values_at_ranks(scan, sketches, ranks) if ranks else ()
    ):
        rank_values[column_no][rank] = value
    order_stats = [
        ColumnOrderStats(*sizes.get(idx, (0, 0)), values)
        for idx, values in enumerate(rank_values)
    ]
    return [
        dict(zip(columns, order_stats[subset_idx * len(columns) :]))
        for subset_idx in range(len(subsets))
    ]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact, linearly interpolated quantiles of each column's non-null values; None if it has none."""
    (order_stats,) = order_statistics(
        df,
        columns,
        lambda _, count: (rank for q in shares for rank in quantile_ranks(count, q)),
        [F.lit(True)],
    )
    return {
        name: [
            (
                interpolate(stats.at_rank.__getitem__, stats.value_count, q)
                if stats.value_count
                else None
            )
            for q in shares
        ]
        for name, stats in order_stats.items()
    }


def exact_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Compute an exact, linearly interpolated quantile of a single column."""
    return exact_quantiles(df, [column], [quantile])[column][0]
