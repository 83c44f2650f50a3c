"""Running totals, row numbers and lookback windows over series of any length.

A plain window sorts a whole series in one task, so this module range-partitions long series into slices.
Each slice receives the state it needs from earlier slices as extra rows: an offset row for running
totals, and overlap rows for lookback frames. A window partitioned by slice then gives exactly the same
results as a window over the whole series, with a single shuffle of the data.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import double_array, quoted
from cyclelens.functions.times import epoch_micros
from cyclelens.operators.skew import (
    build_hot_key_filter,
    skew_aware_join,
    top_n_per_group,
)
from cyclelens.session import get_shuffle_partitions
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import literal_table

# Sort order within a slice: the offset row, then overlap rows, then the slice's own rows.
_OPENING, _BORROWED, _OWN = 0, 1, 2
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class LookbackWindow:
    """Window expressions (``columns``) that read the ``reads`` columns from up to ``rows`` preceding rows.

    The window functions must ignore nulls, like ``avg``, or treat them as missing rows, like ``lag``.
    """

    columns: Callable[[WindowSpec], Mapping[str, Column]]
    rows: int
    reads: Sequence[str]


@dataclass(frozen=True)
class SeriesSpec:
    """Defines series of rows, partitioned by ``keys`` and sorted by ``order_by``.

    ``order_by`` must be unique within a series and start with a non-null numeric or timestamp column.
    ``slices`` defaults to the shuffle partition count; no slice holds much more than ``1 / slices`` of all rows.
    """

    order_by: Sequence[str]
    keys: Sequence[str] = ()
    descending: bool = False
    slices: int | None = None

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a consecutive 0-based row number within each series."""
        return self.scan(df, running={output_col: F.lit(1)}).withColumn(
            output_col, F.col(output_col) - 1
        )

    def scan(
        self,
        df: DataFrame,
        running: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        lookback: LookbackWindow | None = None,
    ) -> DataFrame:
        """Add window columns computed over each series. ``df`` is read more than once.

        Args:
            running: values to sum up to and including each row, by output name.
            totals: values to sum over the row's whole series, by output name.
            lookback: columns that depend on a fixed number of preceding rows.
        """
        running, totals = dict(running or {}), dict(totals or {})
        sliced = self._with_slices(df)
        rows = df.withColumn("_slice", F.lit(0)) if sliced is None else sliced
        rows = rows.withColumns({"_role": F.lit(_OWN), **running, **totals})
        long_series_rows = rows.filter(F.col("_slice").isNotNull())
        if sliced is not None and (running or totals):
            offsets = self._openings(long_series_rows, list(running), list(totals))
            rows = rows.unionByName(offsets, allowMissingColumns=True)
        if sliced is not None and lookback:
            rows = rows.unionByName(
                self._borrowed(long_series_rows, lookback), allowMissingColumns=True
            )

        window = Window.partitionBy(*self.keys, "_slice").orderBy(
            "_role", *self._order()
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            **(lookback.columns(window) if lookback else {}),
            **{name: F.sum(name).over(running_window) for name in running},
            **{name: F.sum(name).over(full_window) for name in totals},
        }
        passthrough_cols = [name for name in df.columns if name not in window_cols]
        return (
            rows.withColumns(window_cols)
            .filter(f"_role = {_OWN}")
            .selectExpr(*map(quoted, [*passthrough_cols, *window_cols]))
        )

    def _order(self, reverse: bool = False) -> list[Column]:
        return [
            F.desc(name) if self.descending != reverse else F.asc(name)
            for name in self.order_by
        ]

    def _with_slices(self, df: DataFrame) -> DataFrame | None:
        """Add ``_slice``, increasing along long series and null for short ones. Return None if no slicing is needed."""
        num_slices = self.slices or get_shuffle_partitions(df.sparkSession)
        if num_slices == 1:
            return None
        is_long = (
            build_hot_key_filter(df, self.keys, num_slices)
            if self.keys
            else F.lit(True)
        )
        if is_long is None:
            return None
        leading_col = F.col(self.order_by[0])
        sort_value = (
            epoch_micros(leading_col)
            if (self.order_by[0], "timestamp_ntz") in df.dtypes
            else leading_col
        ).cast("double")
        with_sort_value = df.withColumn(
            "_at", F.when(is_long, -sort_value if self.descending else sort_value)
        )
        percentiles = double_array(i / num_slices for i in range(1, num_slices))
        boundaries = with_sort_value.agg(
            F.percentile_approx("_at", percentiles, 10 * num_slices)
        ).first()[0]
        if len(self.order_by) > 1 and len(set(boundaries or ())) < len(
            boundaries or ()
        ):
            return df.withColumn(
                "_slice",
                F.when(
                    is_long, self._slice_by_whole_key(df.filter(is_long), num_slices)
                ),
            )
        splits = sorted({-math.inf, *(boundaries or ()), sys.float_info.max, math.inf})
        bucketed = Bucketizer(
            splits=splits, inputCol="_at", outputCol="_slice"
        ).transform(with_sort_value)
        return bucketed.withColumn("_slice", F.col("_slice").cast("int")).drop("_at")

    def _slice_by_whole_key(self, df: DataFrame, num_slices: int) -> Column:
        """Slice on sampled quantiles of the full sort key, for series where one leading value spans whole slices."""
        keys = df.select(F.struct(*self.order_by).alias("key"))
        sample = keys.orderBy(F.xxhash64("key")).limit(_SAMPLES_PER_SLICE * num_slices)
        sample = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
        stride = F.ceil(F.array_size("keys") / num_slices)
        boundaries_json = sample.select(
            F.to_json(F.filter("keys", lambda _, index: index % stride == 0))
        ).first()[0]
        boundaries = F.from_json(F.lit(boundaries_json), sample.schema["keys"].dataType)
        key = F.struct(*self.order_by)
        return F.array_size(
            F.filter(
                boundaries,
                lambda bound: bound > key if self.descending else bound <= key,
            )
        )

    def _openings(
        self, sliced: DataFrame, running: list[str], totals: list[str]
    ) -> DataFrame:
        """Return one offset row per slice, summing earlier slices for ``running`` and all other slices for ``totals``."""
        slice_sums = sliced.groupBy(*self.keys, "_slice").agg(
            *(F.sum(name).alias(name) for name in running + totals)
        )
        if not self.keys:
            return _single_series_offsets(slice_sums, running, totals).withColumn(
                "_role", F.lit(_OPENING)
            )
        series_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return slice_sums.withColumns(
            {
                **{name: F.sum(name).over(preceding_window) for name in running},
                **{
                    name: F.sum(name).over(full_window) - F.coalesce(name, F.lit(0))
                    for name in totals
                },
                "_role": F.lit(_OPENING),
            }
        )

    def _borrowed(self, sliced: DataFrame, lookback: LookbackWindow) -> DataFrame:
        """Return overlap rows: each slice's last rows, copied to the later slices whose lookback frames need them."""
        projected = sliced.selectExpr(
            *map(
                quoted,
                dict.fromkeys([*self.keys, *self.order_by, "_slice", *lookback.reads]),
            )
        )
        tail_rows = top_n_per_group(
            projected,
            [*self.keys, "_slice"],
            self._order(reverse=True),
            lookback.rows,
            "_from_end",
        )
        following_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self._order())
            .rowsBetween(1, lookback.rows)
        )
        return (
            tail_rows.withColumn(
                "_reached", F.collect_set("_slice").over(following_window)
            )
            .withColumn(
                "_slice", F.explode(F.array_remove("_reached", F.col("_slice")))
            )
            .withColumn("_role", F.lit(_BORROWED))
            .drop("_from_end", "_reached")
        )


def _single_series_offsets(
    slice_sums: DataFrame, running: list[str], totals: list[str]
) -> DataFrame:
    """Compute slice offsets on the driver for a single-series table; ``slice_sums`` has only one row per slice."""

    def null_safe_add(acc: float | None, value: float | None) -> float | None:
        return acc if value is None else value + (acc or 0)

    slices = sorted(slice_sums.collect(), key=lambda row: row["_slice"])
    prefix_sums = {
        name: list(accumulate([None, *(row[name] for row in slices)], null_safe_add))
        for name in running + totals
    }
    offsets = [
        (
            row["_slice"],
            *(prefix_sums[name][i] for name in running),
            *(
                null_safe_add(prefix_sums[name][-1], row[name] and -row[name])
                for name in totals
            ),
        )
        for i, row in enumerate(slices)
    ]
    return literal_table(slice_sums.sparkSession, offsets, slice_sums.schema)


def assign_global_positions(
    df: DataFrame, partition_cols: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Convert row positions within partitions, such as files, to global positions ordered by ``partition_cols``.

    Only the per-partition counts are sorted; rows get their partition's start offset through a join.
    """
    sizes = checkpoint(df.groupBy(*partition_cols).count())
    offsets = (
        SeriesSpec(partition_cols)
        .scan(sizes, {"_end": F.col("count")})
        .select(*partition_cols, F.expr("_end - count as _start"))
    )
    return (
        skew_aware_join(df, offsets, partition_cols)
        .withColumn(output_col, F.col(position_col) + F.col("_start"))
        .drop("_start")
    )
