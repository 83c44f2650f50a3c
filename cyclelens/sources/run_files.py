"""Read milling runs from unquoted CSV files, each with its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.text import parse_number
from cyclelens.operators.columns import require_columns
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.files import read_texts
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import read_table


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the run manifest (``filename``, ``wear``), generating ``entry_id`` from row order if the column is absent."""
    manifest = read_table(spark, path, in_order=True)
    require_columns(manifest, "filename", "wear")
    if "entry_id" not in manifest.columns:
        manifest = checkpoint(
            manifest.withColumn("entry_id", F.monotonically_increasing_id())
        )
    typed_df = manifest.selectExpr(
        "bigint(entry_id) as entry_id",
        "string(filename) as filename",
        "string(wear) as wear",
    )
    return typed_df.withColumn("wear", parse_number("wear"))


def run_name(encoded_names: bool) -> Column:
    """Derive a run's ``filename`` from the ``path`` column.

    Set ``encoded_names`` for stores that percent-encode file names and split long names across folders.
    """
    return (
        F.try_url_decode(F.replace("path", F.lit("/")))
        if encoded_names
        else F.col("path")
    ).alias("filename")


def read_run_lines(
    files: DataFrame, folder: str, encoded_names: bool = False
) -> DataFrame:
    """Read the non-empty lines of the CSVs in ``files`` as ``filename, line, line_no``, with the header at line -1.

    Large files are read in parallel blocks. Numbering sorts only the per-block line counts, not the lines.
    """
    text_df = read_texts(files, folder, ".csv", whole_files=False).select(
        run_name(encoded_names),
        F.regexp_replace("text", r"\r\z", "").alias("line"),
        "block",
    )
    # Each block is read sequentially by one task, so its line IDs are consecutive.
    lines = checkpoint(
        text_df.filter("line != ''").withColumn(
            "line_id", F.monotonically_increasing_id()
        )
    )
    blocks = lines.groupBy("filename", "block").agg(
        F.max("line_id").alias("last_id"), F.count("*").alias("lines")
    )
    cumulative_counts = SeriesSpec(["block"], ["filename"]).scan(
        checkpoint(blocks), {"lines_so_far": F.col("lines")}
    )
    return skew_aware_join(lines, cumulative_counts, ["filename", "block"]).selectExpr(
        "filename", "line", "lines_so_far - (last_id - line_id) - 2 as line_no"
    )
