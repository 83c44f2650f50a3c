"""Table-level statistics computed over many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import to_double_array
from cyclelens.session import get_shuffle_partitions
from cyclelens.sources.tables import literal_table


def table_stats(df: DataFrame, **aggregates: Column) -> Row:
    """Collect one row of table-level aggregates, for use as constants in later expressions."""
    return df.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count to limit how many partial aggregates each column's reducer has to merge."""
    return df.coalesce(4 * get_shuffle_partitions(df.sparkSession))


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_no`` and ``value`` rows, so one small aggregation covers all columns."""
    # Coalescing also ends the codegen stage for the wide rows, so the narrow stage after it still compiles.
    packed = coalesce_partitions(
        df.select(*id_cols, to_double_array(columns).alias("_cells"))
    )
    return packed.select(
        "*", F.posexplode_outer("_cells").alias("column_no", "value")
    ).drop("_cells")


def with_column_names(
    summary: DataFrame, columns: Sequence[str], output_col: str = "measure"
) -> DataFrame:
    """Add column names to a per-column summary of melted data. Columns missing from the summary get a row of nulls."""
    names_df = literal_table(
        summary.sparkSession, enumerate(columns), f"column_no int, {output_col} string"
    )
    return names_df.join(summary, "column_no", "left")


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, non-null count, min, max, mean and sum of squared deviations per ``column_no``.

    For a constant column, ``mean`` is exactly its value and ``squares`` is exactly 0.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    value_count = F.count("value")
    return (
        melt(df, columns)
        .groupBy("column_no")
        .agg(
            F.count("*").alias("rows"),
            value_count.alias("value_count"),
            min_value.alias("low"),
            max_value.alias("high"),
            F.when(min_value == max_value, min_value)
            .otherwise(F.avg("value"))
            .alias("mean"),
            F.when(min_value < max_value, F.var_pop("value") * value_count)
            .otherwise(0.0)
            .alias("squares"),
        )
    )
