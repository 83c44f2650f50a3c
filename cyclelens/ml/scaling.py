"""Null imputation and feature scaling with exact statistics.

MLlib's built-in stages are unsuitable here: their quantiles are approximate, an all-null column raises an
error, and a column with zero interquartile range is zeroed out, which loses rare spikes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import double_literal, quoted
from cyclelens.operators.quantiles import (
    ColumnOrderStats,
    exact_quantiles,
    interpolate,
    order_statistics,
    quantile_ranks,
)
from cyclelens.operators.statistics import column_moments

_QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Scaler:
    """A centre and a scale for each column. Nulls are imputed with the centre."""

    columns: Sequence[str]
    centres: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the means and population standard deviations of the mean-imputed columns, falling back to 0 and 1."""
        return Moments.of(df, columns).scaler

    @classmethod
    def robust(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit the medians and interquartile ranges of the median-imputed columns, falling back to 0 and 1."""
        return cls.robust_per_subset(df, columns, [F.lit(True)])[0]

    @classmethod
    def robust_per_subset(
        cls, df: DataFrame, columns: Sequence[str], conditions: Sequence[Column]
    ) -> list[Scaler]:
        """Fit a ``robust`` scaler on the rows matching each condition, using two scans in total."""

        def build_scaler(order_stats: dict[str, ColumnOrderStats]) -> Scaler:
            fitted = [
                _median_and_iqr(stats) if stats.value_count else (0.0, 0.0)
                for stats in order_stats.values()
            ]
            return cls(
                columns,
                [median for median, _ in fitted],
                [iqr or 1.0 for _, iqr in fitted],
            )

        return [
            build_scaler(stats)
            for stats in order_statistics(df, columns, _robust_scaler_ranks, conditions)
        ]

    @classmethod
    def medians(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit medians for imputation only, using 0 for an all-null column."""
        medians = exact_quantiles(df, columns, [0.5])
        return cls(
            columns,
            [median or 0.0 for (median,) in medians.values()],
            [1.0] * len(columns),
        )

    def filled(self) -> Column:
        """Return the columns as an array, with nulls imputed and no scaling applied."""
        return self._array("coalesce({x}, {centre})")

    def scaled(self) -> Column:
        """Return the columns as an array of ``(value - centre) / scale``, with nulls mapped to 0."""
        return self._array("coalesce(({x} - {centre}) / {scale}, 0D)")

    def _array(self, template: str) -> Column:
        elements = (
            template.format(
                x=quoted(name),
                centre=double_literal(centre),
                scale=double_literal(scale),
            )
            for name, centre, scale in zip(self.columns, self.centres, self.scales)
        )
        return F.expr(f"cast(array({', '.join(elements)}) as array<double>)")


@dataclass(frozen=True)
class Moments:
    """A table's row count (``rows``) and standard ``scaler``, computed in one scan and reusable across models."""

    rows: int
    scaler: Scaler

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments of the given columns in a single scan."""
        rows = 0
        centres = [0.0] * len(columns)
        scales = [1.0] * len(columns)
        for stats in column_moments(df, columns).collect():
            rows = stats.rows
            if stats.value_count:
                centres[stats.column_no] = stats.mean
                scales[stats.column_no] = math.sqrt(stats.squares / rows) or 1.0
        return cls(rows, Scaler(columns, centres, scales))

    def only(self, columns: Sequence[str]) -> Moments:
        """Return the moments for a subset of the columns."""
        indices = [self.scaler.columns.index(name) for name in columns]
        selected_stats = (
            [values[i] for i in indices]
            for values in (self.scaler.centres, self.scaler.scales)
        )
        return Moments(self.rows, Scaler(columns, *selected_stats))


def _rank_before_imputation(rank: int, rows: int, value_count: int) -> int | None:
    """Map a rank in the imputed column to its rank among the non-null values.

    Imputation inserts a run of medians in the middle of the sorted values; return None for a rank in that run.
    """
    middle = value_count // 2
    null_count = rows - value_count
    if rank < middle:
        return rank
    return rank - null_count if rank >= middle + null_count else None


def _robust_scaler_ranks(rows: int, value_count: int) -> list[int]:
    """Return the ranks of the median and the imputed column's quartiles, so a single search finds all three."""
    imputed_ranks = (
        rank for quantile in _QUARTILES for rank in quantile_ranks(rows, quantile)
    )
    original_ranks = (
        _rank_before_imputation(rank, rows, value_count) for rank in imputed_ranks
    )
    return [
        *quantile_ranks(value_count, 0.5),
        *(rank for rank in original_ranks if rank is not None),
    ]


def _median_and_iqr(stats: ColumnOrderStats) -> tuple[float, float]:
    median = interpolate(stats.at_rank.__getitem__, stats.value_count, 0.5)

    def get_imputed_value(rank: int) -> float:
        original_rank = _rank_before_imputation(rank, stats.rows, stats.value_count)
        return median if original_rank is None else stats.at_rank[original_rank]

    lower, upper = (
        interpolate(get_imputed_value, stats.rows, quantile) for quantile in _QUARTILES
    )
    return median, upper - lower
