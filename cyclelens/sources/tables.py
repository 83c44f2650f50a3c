"""Reading and writing whole tables as Parquet, CSV or JSON Lines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cyclelens.functions.sql_text import finite_sql, quoted
from cyclelens.functions.times import parse_time
from cyclelens.session import configure_codegen_limit, run_concurrently
from cyclelens.sources.csv_records import CsvLines, CsvRecords, has_unclosed_quote
from cyclelens.sources.schemas import SCHEMAS
from cyclelens.sources.storage import (
    absolute_path,
    exists,
    contains_only_table_files,
    scratch_folder,
)

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# RFC 4180 quoting, preserving surrounding whitespace and line breaks.
_CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _infer_format(path: str) -> str:
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    return {"csv": "csv", "json": "json", "jsonl": "json"}.get(suffix, "parquet")


def is_csv(path: str) -> bool:
    """Return whether the path has a CSV extension."""
    return _infer_format(path) == "csv"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, the library's only representation of a missing value."""
    columns = (
        (quoted(name), dtype in ("double", "float")) for name, dtype in df.dtypes
    )
    return df.selectExpr(
        *(
            f"{finite_sql(name)} as {name}" if is_float else name
            for name, is_float in columns
        )
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    line_breaks: bool | None,
    in_order: bool,
) -> DataFrame:
    if line_breaks is None:
        line_breaks = (
            not spark.read.text(path)
            .where(has_unclosed_quote(F.col("value")))
            .isEmpty()
        )
    reader = (
        CsvRecords.read(spark, path, in_order) if line_breaks else CsvLines(spark, path)
    )
    if schema is not None:
        return reader.rows(schema)
    # Read timestamps as strings and parse them as UTC; Spark would otherwise use the session time zone.
    dtypes = reader.inferred_types()
    time_cols = {
        name: F.col(quoted(name)) for name, dtype in dtypes if dtype == "timestamp"
    }
    schema_ddl = ", ".join(
        f"{quoted(name)} {'string' if name in time_cols else dtype}"
        for name, dtype in dtypes
    )
    parsed = {
        name: F.coalesce(parse_time(col), col.try_cast("timestamp_ntz"))
        for name, col in time_cols.items()
    }
    return reader.rows(_as_struct(schema_ddl)).withColumns(parsed)


def _as_struct(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_breaks: bool | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Read a file or directory as CSV or JSON Lines based on its extension, defaulting to Parquet.

    Types are inferred unless a schema is given. Empty CSV fields and non-finite numbers become null. Large CSV files
    are read in parallel even if they have multiline quoted fields; setting ``line_breaks`` skips the scan that detects
    these. Row order is lost only for large multiline CSV files; set ``in_order`` to preserve it.
    """
    configure_codegen_limit(spark)
    if is_csv(path):
        return nullify_non_finite(
            _read_csv(spark, path, _as_struct(schema), line_breaks, in_order)
        )
    return nullify_non_finite(spark.read.load(path, _infer_format(path), schema))


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether the table would have multiline fields as CSV. Only string columns are scanned."""
    string_cols = [
        F.lit("".join(df.columns)),
        *(quoted(name) for name, dtype in df.dtypes if dtype == "string"),
    ]
    return not df.where(F.concat_ws("", *string_cols).rlike(r"[\r\n]")).isEmpty()


def _resolve_save_mode(df: DataFrame, path: str) -> str:
    """Choose a save mode that overwrites previous output, raising if the path holds the input or unrelated files."""
    spark = df.sparkSession
    if not exists(spark, path):
        return "errorifexists"
    if not contains_only_table_files(spark, path):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    folder = absolute_path(spark, path)
    if any(
        unquote(urlsplit(file).path).startswith(f"{folder}/")
        for file in df.inputFiles()
    ):
        raise FileExistsError(f"{path} is the input of what would replace it")
    return "overwrite"


def write_table(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a directory in the format given by its extension, overwriting previous output."""
    mode = _resolve_save_mode(df, path)
    if is_csv(path):
        nullify_non_finite(df).write.save(
            path,
            "csv",
            mode,
            timestampNTZFormat=_TIMESTAMP_FORMAT,
            **_CSV_WRITE_OPTIONS,
        )
    else:
        df.write.save(
            path, _infer_format(path), mode, timestampNTZFormat=_TIMESTAMP_FORMAT
        )


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet, by default in a scratch directory, and read it back.

    For a wide table that is scanned repeatedly, column pruning makes this faster than a checkpoint.
    """
    path = path or scratch_folder(df.sparkSession, "table")
    df.write.parquet(path, _resolve_save_mode(df, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(sections: Mapping[str, DataFrame], folder: str) -> None:
    """Write each section of a report as JSON Lines to ``<folder>/<section>.json``."""
    writes = [
        partial(write_table, df, f"{folder}/{name}.json")
        for name, df in sections.items()
    ]
    run_concurrently(next(iter(sections.values())).sparkSession, *writes)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plant table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plant table from the data directory using its declared schema."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def history_path(data_dir: str) -> str:
    """Return the path of the cycle history in the data directory."""
    return table_path(data_dir, "cycle_history")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cycle history, inferring its schema so that missing columns aren't silently read as null."""
    return read_table(spark, history_path(data_dir))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or fitted values via Arrow, so reading it needs no Python worker."""
    struct_type = _as_struct(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
