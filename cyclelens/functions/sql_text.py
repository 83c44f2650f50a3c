"""SQL snippets for expressions that repeat over many columns.

Every ``Column`` method is a call into the JVM. On a table with 150 columns those calls add up to
seconds, so this library builds wide expressions as SQL strings and parses them in one call.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a full-precision SQL double literal; a bare ``0.3`` would be parsed as a decimal."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def finite_sql(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"if(abs({value}) < double('inf'), {value}, null)"


def double_array(values: Iterable[float]) -> Column:
    """Return a literal array of doubles."""
    return F.expr(
        f"cast(array({', '.join(map(double_literal, values))}) as array<double>)"
    )


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the named numeric columns into one array of doubles."""
    return F.expr(f"cast(array({', '.join(map(quoted, columns))}) as array<double>)")
