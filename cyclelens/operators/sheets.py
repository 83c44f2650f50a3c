"""Extract data from manually maintained machining workbooks that have no declared header.

A sheet table has one row per spreadsheet row: ``row_id``, ``station_id``, ``sheet_no`` and ``cells``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.text import blank_to_null, parse_number, parse_numbers
from cyclelens.operators.skew import skew_aware_join, top_n_per_group
from cyclelens.operators.statistics import table_stats

_SHEET_KEY = ["station_id", "sheet_no"]


def select_largest_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return each station's sheet with the most rows (the first on ties) and its non-empty column positions."""
    cells = sheet_rows.select(
        *_SHEET_KEY, F.posexplode_outer("cells").alias("position", "cell")
    )
    column_stats = cells.groupBy(
        *_SHEET_KEY, F.coalesce("position", F.lit(0)).alias("position")
    ).agg(
        F.count("*").alias("cell_count"),
        F.bool_or(blank_to_null(F.col("cell")).isNotNull()).alias("is_used"),
    )
    # Every row, even one without cells, is counted at position 0, so the maximum count is the sheet's row count.
    sheets = column_stats.groupBy(*_SHEET_KEY).agg(
        F.max("cell_count").alias("row_count"),
        F.expr("sort_array(collect_list(position) filter (where is_used))").alias(
            "used_positions"
        ),
    )
    return top_n_per_group(
        sheets, ["station_id"], [F.desc("row_count"), "sheet_no"], 1, "place"
    ).drop("place")


def clean_sheets(sheet_rows: DataFrame, min_numeric_fraction: float = 0.5) -> DataFrame:
    """Return the data rows of each station's largest sheet as trimmed ``params``, excluding empty columns.

    Drops empty rows and header rows. A row counts as a header if too few of its cells are numeric or blank.
    """
    largest_sheet_rows = skew_aware_join(
        sheet_rows, select_largest_sheets(sheet_rows), _SHEET_KEY
    )
    params = F.transform(
        "used_positions", lambda position: blank_to_null(F.get("cells", position))
    )
    with_counts = largest_sheet_rows.select(
        "row_id", *_SHEET_KEY, params.alias("params")
    ).withColumns(
        {
            "filled_cells": F.array_size(F.array_compact("params")),
            "number_cells": F.array_size(F.array_compact(parse_numbers("params"))),
        }
    )
    text_cells = F.col("filled_cells") - F.col("number_cells")
    width = F.array_size("params")
    is_data_row = (F.col("filled_cells") > 0) & (
        width - text_cells >= width * min_numeric_fraction
    )
    return with_counts.filter(is_data_row).select(
        "row_id", *_SHEET_KEY, "params", text_cells.alias("text_cells")
    )


def with_parameter_columns(cleaned_df: DataFrame) -> DataFrame:
    """Expand ``params`` into 0-based ``cnc_param_<i>`` columns, one per column of the widest sheet."""
    width = table_stats(cleaned_df, width=F.max(F.array_size("params"))).width or 0
    return cleaned_df.selectExpr(
        "*", *(f"get(params, {i}) as cnc_param_{i}" for i in range(width))
    )


def parameter_stats(sheet_rows: DataFrame, num_params: int = 3) -> DataFrame:
    """Compute count, mean and standard deviation for each station's first ``num_params`` cleaned numeric columns."""
    cells = clean_sheets(sheet_rows).select(
        "station_id", F.posexplode("params").alias("param_no", "cell")
    )
    column_stats = (
        cells.withColumn("number", parse_number("cell"))
        .groupBy("station_id", "param_no")
        .agg(
            F.count("cell").alias("filled_cells"),
            F.count("number").alias("value_count"),
            F.avg("number").alias("param_mean"),
            F.stddev_samp("number").alias("param_std"),
        )
    )
    numeric_stats = column_stats.filter("filled_cells = value_count").drop(
        "filled_cells"
    )
    return top_n_per_group(
        numeric_stats, ["station_id"], ["param_no"], num_params, "place"
    ).drop("place")


def station_parameters(sheet_rows: DataFrame, num_params: int = 3) -> DataFrame:
    """Pivot ``parameter_stats`` to one row per station: ``cnc_param_<i>_mean`` and ``_std`` of its i-th numeric column."""
    param_index = (
        F.row_number().over(Window.partitionBy("station_id").orderBy("param_no")) - 1
    )
    agg_exprs = (
        F.expr(
            f"max(param_{statistic}) filter (where slot = {i}) as cnc_param_{i}_{statistic}"
        )
        for i in range(num_params)
        for statistic in ("mean", "std")
    )
    return (
        parameter_stats(sheet_rows, num_params)
        .withColumn("slot", param_index)
        .groupBy("station_id")
        .agg(*agg_exprs)
    )
