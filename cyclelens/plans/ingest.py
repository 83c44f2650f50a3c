"""Jobs that ingest raw files into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cyclelens.operators import milling
from cyclelens.operators.cycles import assign_cycles, compute_cycle_origins
from cyclelens.operators.readings import flatten_sensors
from cyclelens.operators.sheets import clean_sheets, with_parameter_columns
from cyclelens.session import run_concurrently
from cyclelens.sources.files import list_files
from cyclelens.sources.run_files import read_manifest, read_run_lines, run_name
from cyclelens.sources.schemas import SCHEMAS
from cyclelens.sources.sheet_files import read_sheet_files
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.tables import (
    has_line_breaks,
    is_csv,
    read_table,
    store,
    write_table,
)
from cyclelens.sources.telemetry_dumps import (
    MAX_WHOLE_FILE_BYTES,
    current_uploads,
    read_uploads,
)
from cyclelens.sources.telemetry_log import read_log


def read_ingested_readings(spark: SparkSession, output: str) -> DataFrame:
    """Load the readings written by ``ingest_dumps``, including all sensor values and image paths."""
    return (
        read_table(spark, f"{output}/entries")
        .filter("entry_no is not null")
        .drop("stored_as", "reason")
    )


def ingest_dumps(
    spark: SparkSession,
    folder: str,
    output: str,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Ingest a directory of JSON dumps into ``entries``, and list every unusable file in ``quarantine``.

    Only the latest upload of each path is used. ``entries`` has one row per reading, plus a placeholder row for each
    dump with no readings, so that every dump is read and parsed only once. Dumps larger than ``whole_bytes`` are split
    across tasks, even if they consist of a single line. Returns the readings.
    """
    files = list_files(spark, folder)
    uploads = current_uploads(files, folder)
    entries = store(
        read_uploads(files, uploads, folder, whole_bytes), f"{output}/entries"
    )
    write_table(
        uploads.union(entries.select(uploads.columns)).filter("reason is not null"),
        f"{output}/quarantine",
    )
    return read_ingested_readings(spark, output)


def ingest_log(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Ingest a JSON Lines log of any size into ``readings``, and write malformed lines to ``quarantine``.

    Readings are numbered in file order and assigned to cycles relative to their station's first valid timestamp
    in that order. A rerun overwrites both tables. Returns the readings.
    """
    lines = read_log(spark, log)
    readings = lines.filter("reason is null").drop("reason", "text")
    malformed_lines = lines.filter("reason is not null").select(
        "line_no", "reason", "text"
    )
    return run_concurrently(
        spark,
        lambda: store(
            assign_cycles(readings, compute_cycle_origins(readings, "reading_no")),
            f"{output}/readings",
        ),
        partial(write_table, malformed_lines, f"{output}/quarantine"),
    )[0]


def flatten_readings(spark: SparkSession, readings: str, output: str) -> DataFrame:
    """Write the readings to ``wide_readings``, with one typed column per sensor, and return them."""
    wide_readings = flatten_sensors(
        read_table(spark, readings, SCHEMAS["telemetry_readings"])
    )
    return store(wide_readings, f"{output}/wide_readings")


def read_sheets(spark: SparkSession, sheets: str, output: str) -> DataFrame:
    """Read sheet rows from a ``.parquet`` table or a CSV directory, listing skipped files in ``skipped_sheets``."""
    if sheets.rstrip("/").endswith(".parquet"):
        return read_table(spark, sheets, SCHEMAS["cnc_sheet_rows"])
    rows, skipped = read_sheet_files(spark, sheets)
    write_table(skipped, f"{output}/skipped_sheets")
    return rows


def clean_workbooks(spark: SparkSession, sheets: str, output: str) -> DataFrame:
    """Write the data rows of each station's largest sheet to ``machining_rows``, and return them."""
    cleaned = checkpoint(clean_sheets(read_sheets(spark, sheets, output)))
    return store(with_parameter_columns(cleaned), f"{output}/machining_rows")


def load_run_files(
    spark: SparkSession,
    folder: str,
    manifest: str,
    output: str,
    encoded_names: bool = False,
) -> DataFrame:
    """Load the CSV runs listed in the manifest into ``samples``, and record skipped entries in ``skipped_runs``.

    Each file is parsed using its own header. Malformed or empty files are skipped entirely. Returns the samples.
    """
    entries = read_manifest(spark, manifest)
    all_files = list_files(spark, folder)
    lines = read_run_lines(all_files, folder, encoded_names)
    matched_files = all_files.select(run_name(encoded_names)).join(
        entries.select("filename").distinct(), "filename"
    )
    files = checkpoint(
        matched_files.join(
            milling.describe_run_files(lines), "filename", "left"
        ).fillna({"readable": False})
    )

    def write_samples() -> DataFrame:
        samples = milling.label_samples(milling.parse_run_lines(lines, files), entries)
        return store(
            milling.align_signals(samples, files.filter("readable")),
            f"{output}/samples",
        )

    def write_skipped_runs() -> None:
        write_table(
            milling.skipped_entries(milling.audit_manifest(entries, files)),
            f"{output}/skipped_runs",
        )

    return run_concurrently(spark, write_samples, write_skipped_runs)[0]


def convert_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert a table to the format inferred from the target path, then read it back and return it."""
    table = read_table(spark, source)
    write_table(table, target)
    return read_table(
        spark, target, table.schema, is_csv(target) and has_line_breaks(table)
    )
