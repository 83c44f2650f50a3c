"""Row-wise statistics across named columns or across the elements of an array."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import quoted

_IS_NOT_NULL_SQL = "int({x} is not null)"


def _added(template: str, columns: Sequence[str]) -> str:
    """Build SQL that sums ``template`` over the columns, as a balanced tree to limit nesting depth on wide tables."""
    if len(columns) <= 1:
        return template.format(x=quoted(columns[0])) if columns else "0"
    mid = len(columns) // 2
    return f"({_added(template, columns[:mid])} + {_added(template, columns[mid:])})"


def _apply_across_columns(function_name: str, columns: Sequence[str]) -> Column:
    operands = ", ".join(map(quoted, columns)) or "null"
    return F.expr(f"{function_name}({operands}, double(null))")


def row_count(columns: Sequence[str]) -> Column:
    """Count the non-null columns in each row."""
    return F.expr(_added(_IS_NOT_NULL_SQL, columns))


def row_sum(columns: Sequence[str]) -> Column:
    """Return the sum of the non-null columns, or 0 if there are none."""
    return F.expr(f"double({_added('coalesce({x}, 0D)', columns)})")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean of the non-null columns, or null if there are none."""
    return F.try_divide(row_sum(columns), row_count(columns))


def row_min(columns: Sequence[str]) -> Column:
    """Return the minimum of the non-null columns."""
    return _apply_across_columns("least", columns)


def row_max(columns: Sequence[str]) -> Column:
    """Return the maximum of the non-null columns."""
    return _apply_across_columns("greatest", columns)


def with_row_variances(
    df: DataFrame, groups: Mapping[str, Sequence[str]], ddof: int = 1
) -> DataFrame:
    """Add the variance of each group's non-null columns under the group's name; null for ``ddof`` or fewer values.

    Values are shifted by the row's first non-null value, so squaring keeps precision and equal values give exactly 0.
    """

    def build_variance(shift_col: str, columns: Sequence[str]) -> Column:
        shifted = f"{{x}} - {quoted(shift_col)}"
        count = _added(_IS_NOT_NULL_SQL, columns)
        total = _added(f"coalesce({shifted}, 0D)", columns)
        sum_sq = _added(f"coalesce(pow({shifted}, 2), 0D)", columns)
        return F.expr(
            f"try_divide({sum_sq} - try_divide(pow({total}, 2), {count}), greatest({count} - {ddof}, 0))"
        )

    shift_df = df.withColumns(
        {
            name: _apply_across_columns("coalesce", columns)
            for name, columns in groups.items()
        }
    )
    return shift_df.withColumns(
        {name: build_variance(name, columns) for name, columns in groups.items()}
    )


def array_sum(array_col: str) -> Column:
    """Return the sum of an array column with no null elements, or 0 if the array is empty or null."""
    return F.expr(
        f"coalesce(aggregate({quoted(array_col)}, 0D, (total, x) -> total + x), 0D)"
    )


def array_mean(array_col: str) -> Column:
    """Return the mean of an array column with no null elements, or null if the array is empty or null."""
    return F.try_divide(array_sum(array_col), F.array_size(array_col))


def array_variance(array_col: str, ddof: int = 1) -> Column:
    """Return the variance of a null-free array: null for ``ddof`` or fewer values, exactly 0 if all are equal."""
    array = quoted(array_col)
    size = f"array_size({quoted(array_col)})"
    sum_sq = f"aggregate({array}, 0D, (_squares, _x) -> _squares + pow(_x - _total / {size}, 2))"
    return F.expr(
        f"""case when {size} <= {ddof} then null when array_min({array}) = array_max({array}) then 0D
            else aggregate({array}, 0D, (_total, _x) -> _total + _x, _total -> {sum_sq}) / ({size} - {ddof}) end"""
    )
