"""Null-aware arithmetic, flags, bins and weighted scores."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to divisors that are often exactly zero, such as the heat of an idle station.
EPSILON = 1e-6


def constant(value: float | None) -> Column:
    """Return a double literal, typed as double even when the value is None."""
    return F.lit(value).cast("double")


def rounded(value: Column, decimals: int) -> Column:
    """Round a double like Spark's ``round``, using its slow decimal arithmetic only near ties and for huge values."""
    if not 0 <= decimals <= 22:
        return F.round(value, decimals)
    scaled = value * 10.0**decimals
    use_fast_path = (F.abs(scaled) < 2.0**44) & (F.abs(scaled - F.rint(scaled)) < 0.49)
    return F.when(use_fast_path, F.rint(scaled) / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def ratio(numerator: Column | float, divisor: Column | float | None) -> Column:
    """Return the quotient, or null if the divisor is zero or null."""
    return F.try_divide(
        F.lit(numerator), divisor if isinstance(divisor, Column) else constant(divisor)
    )


def ratio_or_zero(numerator: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if it is undefined (e.g. 0/0), as is conventional for classification metrics."""
    return F.coalesce(ratio(numerator, divisor), F.lit(0.0))


def stability_score(spread: Column) -> Column:
    """Return ``1 / (1 + spread)``: 1 for a constant signal, approaching 0 as variability grows."""
    return ratio(1.0, 1 + spread)


def at_most(value: Column, limit: float) -> Column:
    """Cap the value at ``limit``. Unlike ``least``, this preserves nulls."""
    return F.when(value > limit, limit).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def weighted_mean(terms: Iterable[tuple[Column, float]]) -> Column:
    """Return the weighted mean of ``(value, weight)`` terms, or null if any value is null or there are no terms."""
    terms = list(terms)
    if not terms:
        return constant(None)
    total = reduce(operator.add, (value * weight for value, weight in terms))
    return total / math.fsum(weight for _, weight in terms)


def simple_mean(values: Iterable[Column]) -> Column:
    """Return the unweighted mean, or null if any value is null or there are no values."""
    return weighted_mean((value, 1.0) for value in values)


@dataclass(frozen=True)
class Bins:
    """Labelled intervals ``(edges[i], edges[i + 1]]``. Out-of-range values map to null."""

    edges: tuple[float, ...]
    labels: tuple[str | float, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("bins need rising edges, one more than there are labels")

    def __call__(self, value: Column, include_lowest: bool = False) -> Column:
        """Return the label of the value's bin; ``include_lowest`` makes the first bin left-inclusive."""
        label = F.when(
            value < self.edges[0] if include_lowest else value <= self.edges[0], None
        )
        for upper, name in zip(self.edges[1:], self.labels):
            label = label.when(value <= upper, name)
        return label
