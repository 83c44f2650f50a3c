"""Read workbook sheets exported as headerless CSV files named ``<station_id>/<sheet_no>_<name>.csv``.

A sheet may also be a ``<sheet_no>_<name>`` folder of CSV part files, which are ordered by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.operators.series import assign_global_positions
from cyclelens.sources.csv_records import join_records, split_cells
from cyclelens.sources.files import has_suffix, list_files, read_texts
from cyclelens.sources.storage import checkpoint

_SHEET_PATH_PATTERN = r"\A(-?\d+)/(-?\d+)_([^/]*?)(?:\.(?i:csv)\z|/)"


def read_sheet_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the variable-width rows of the folder's sheets, and the ``path`` and ``reason`` of each skipped file.

    Spark's CSV reader is unsuitable: it needs a fixed column count and drops blank lines, which count towards sheet size.
    """
    station_id, sheet_no, sheet_name = (
        F.regexp_extract("path", _SHEET_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    sheet_columns = {
        "station_id": station_id.try_cast("bigint"),
        "sheet_no": sheet_no.try_cast("int"),
        "sheet_name": sheet_name,
    }
    is_misnamed = (
        sheet_columns["station_id"].isNull() | sheet_columns["sheet_no"].isNull()
    )
    is_empty = F.col("bytes") == 0
    skip_reason = (
        F.when(~has_suffix(".csv"), "not_csv")
        .when(is_misnamed, "misnamed")
        .when(is_empty, "empty_file")
    )
    files = list_files(spark, folder)
    records = join_records(
        read_texts(files, folder, ".csv", whole_files=False).filter(~is_misnamed)
    )
    sheet_rows = checkpoint(
        records.withColumns(
            {**sheet_columns, "cells": split_cells(F.col("text"))}
        ).drop("text")
    )
    numbered_df = assign_global_positions(
        sheet_rows, ["station_id", "sheet_no", "path"], "record_no", "row_id"
    )
    skipped_files = files.select("path", skip_reason.alias("reason")).filter(
        "reason is not null"
    )
    return numbered_df.select("row_id", *sheet_columns, "cells"), skipped_files
