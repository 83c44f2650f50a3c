"""Read multiline CSV records in parallel across file blocks.

Spark reads a multiline CSV file in a single task because a block may start inside a quoted field. However, each line
can only preserve, toggle or set the quote state. Each block therefore numbers its records for both initial states,
and the same prefix scan over the block-level transitions determines which one applies. As in common CSV readers,
a quote opens a quoted field only at the start of the field, and an unclosed quote consumes the rest of the file.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.lines import read_lines
from cyclelens.sources.storage import checkpoint

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_QUOTE_STATES = ("outside", "inside")
# Use RFC 4180 quoting and validate the header against the schema.
_QUOTE_OPTIONS = {"escape": '"'}
_READ_OPTIONS = {"header": True, "enforceSchema": False, **_QUOTE_OPTIONS}


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_cells(record: Column) -> Column:
    """Split a record into a variable-length array of unquoted cells. An empty record yields an empty array."""

    def unquote(cell: Column) -> Column:
        content, suffix = (
            F.regexp_extract(cell, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(cell)

    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf'(?s)\G,({_FIELD_PATTERN}|".*)'), 1
    )
    return (
        F.when(record == "", F.array())
        .when(record.contains('"'), F.transform(cells, unquote))
        .otherwise(F.split(record, ","))
    )


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over ``window``.

    The ``outside`` and ``inside`` columns indicate whether a quote is left open, given that initial state.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = F.col("outside")
    inside = F.col("inside")
    toggle_count = F.col("swaps")
    last_reset = F.last(
        F.when(outside == inside, outside.cast("int") + toggle_count), ignorenulls=True
    ).over(running_window)
    counts_df = transitions.withColumn(
        "swaps", F.count_if(outside & ~inside).over(running_window)
    ).withColumn("last_set", last_reset)
    states = {
        name: (F.coalesce("last_set", F.lit(initial)) + toggle_count) % 2 == 1
        for initial, name in enumerate(_QUOTE_STATES)
    }
    return counts_df.withColumns(states).drop("swaps", "last_set")


def join_records(lines: DataFrame) -> DataFrame:
    """Assemble lines (``path, block, text``) into records (``path, record_no, text``), numbered from 0 per file.

    Line breaks inside quotes are preserved, and the terminating LF or CRLF is dropped. Blank lines count as records.
    """
    text = F.col("text")
    block_window = Window.partitionBy("path", "block").orderBy("line_id")
    transitions = {
        "outside": has_unclosed_quote(text),
        "inside": ~text.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), text)),
    }
    states_df = _accumulate_quote_states(
        lines.withColumns({"line_id": F.monotonically_increasing_id(), **transitions}),
        block_window,
    )
    state_structs = {
        name: F.struct(
            F.lag(name, 1, name == "inside").over(block_window).alias("continues"),
            F.col(name).alias("is_open"),
            F.count_if(~F.col(name)).over(block_window).alias("closed"),
        )
        for name in _QUOTE_STATES
    }
    line_states = checkpoint(states_df.withColumns(state_structs))

    end_states = (
        F.expr(f"max_by({name}.is_open, line_id) as {name}") for name in _QUOTE_STATES
    )
    closed_counts = (
        F.expr(f"max({name}.closed) as {name}_closed") for name in _QUOTE_STATES
    )
    file_window = Window.partitionBy("path").orderBy("block")
    blocks = _accumulate_quote_states(
        line_states.groupBy("path", "block").agg(*end_states, *closed_counts),
        file_window,
    )
    blocks = blocks.withColumn(
        "begins_open", F.lag("outside", 1, False).over(file_window)
    )
    record_count = F.expr("if(begins_open, inside_closed, outside_closed)")
    block_offsets = blocks.select(
        "path",
        "block",
        "begins_open",
        (F.sum(record_count).over(file_window) - record_count).alias("earlier"),
    )

    resolved_df = skew_aware_join(
        line_states, block_offsets, ["path", "block"]
    ).withColumn("line", F.expr("if(begins_open, inside, outside)"))
    numbered_df = resolved_df.withColumn(
        "record_no", F.expr("earlier + line.closed - if(line.is_open, 0, 1)")
    )
    is_multiline = F.expr("line.continues or line.is_open")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line_id", "text")))["text"], "\n"
    )
    multiline_df = (
        numbered_df.filter(is_multiline)
        .groupBy("path", "record_no")
        .agg(record_text.alias("text"))
    )
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return (
        numbered_df.filter(~is_multiline)
        .select(multiline_df.columns)
        .union(multiline_df)
        .withColumn("text", text_without_cr)
    )


@dataclass(frozen=True)
class CsvLines:
    """CSV files with a header and one record per line, read with Spark's built-in CSV reader."""

    spark: SparkSession
    path: str

    def inferred_types(self) -> list[tuple[str, str]]:
        """Return the name and inferred type of each column."""
        return self.spark.read.csv(self.path, inferSchema=True, **_READ_OPTIONS).dtypes

    def rows(self, schema: StructType) -> DataFrame:
        """Read the rows using ``schema``."""
        return self.spark.read.csv(self.path, schema, **_READ_OPTIONS)


@dataclass(frozen=True)
class CsvRecords:
    """Multiline CSV files, split into per-file headers and non-blank data records."""

    headers: DataFrame
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str, in_order: bool = False) -> CsvRecords:
        """Scan the files once. Setting ``in_order`` preserves record order at the cost of a sort."""
        records = join_records(read_lines(spark, path)).filter(F.trim("text") != "")
        header_aggs = F.min("record_no").alias("header_no"), F.min_by(
            "text", "record_no"
        ).alias("text")
        headers = checkpoint(records.groupBy("path").agg(*header_aggs))
        data_records = skew_aware_join(records, headers.drop("text"), ["path"]).filter(
            "record_no > header_no"
        )
        return cls(
            headers,
            (
                data_records.orderBy("path", "record_no") if in_order else data_records
            ).select("text"),
        )

    def inferred_types(self) -> list[tuple[str, str]]:
        """Return each column's name and type using Spark's schema inference, which requires the records as an RDD."""
        records_rdd = (
            self.headers.select("text")
            .limit(1)
            .union(self.records)
            .rdd.map(itemgetter(0))
        )
        return self.records.sparkSession.read.csv(
            records_rdd, inferSchema=True, **_READ_OPTIONS
        ).dtypes

    def rows(self, schema: StructType) -> DataFrame:
        """Parse the records using ``schema``. Raise ``ValueError`` if any file's header does not match it."""
        header_names = F.transform(
            split_cells(F.lower("text")), lambda name: F.when(name != "", name)
        )
        mismatches = F.zip_with(
            header_names,
            F.lit([name.lower() for name in schema.names]),
            lambda actual, expected: actual != expected,
        )
        if invalid_header := self.headers.filter(
            (F.array_size(header_names) != len(schema))
            | F.array_contains(mismatches, True)
        ).first():
            raise ValueError(
                f"the header of {invalid_header.path} doesn't match the schema: {invalid_header.text}"
            )
        return self.records.select(
            F.inline(F.array(F.from_csv("text", schema.toDDL(), _QUOTE_OPTIONS)))
        )
