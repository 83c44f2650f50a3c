"""Read text files as lines with source file metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_lines(
    spark: SparkSession, path: str, only: Column | None = None, **options
) -> DataFrame:
    """Read each line's ``text``, along with its file ``path`` and the starting byte offset of its ``block``.

    ``only`` is a predicate on the file's ``_metadata``; files that do not match are not opened.
    """
    lines = (
        spark.read.schema("text string")
        .option("lineSep", "\n")
        .options(**options)
        .format("text")
        .load(path)
    )
    if only is not None:
        lines = lines.filter(only)
    return lines.selectExpr(
        "_metadata.file_path as path", "_metadata.file_block_start as block", "text"
    )
