"""Streaming ingestion of uploaded JSON dumps. A newer upload of a path supersedes earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cyclelens.operators.skew import skew_aware_join, top_n_per_group
from cyclelens.session import get_shuffle_partitions
from cyclelens.sources.stored_table import StoredTable
from cyclelens.sources.tables import write_table
from cyclelens.sources.telemetry_dumps import parse_dumps
from cyclelens.streaming.runner import open_stream, start_foreach_batch

_UPLOAD_FIELDS = (
    "file_id bigint, station_id bigint, file_path string, received_at timestamp_ntz"
)
_LEDGER_SCHEMA = (
    "file_path string, file_id bigint, status string, readings bigint, bad_times bigint, "
    "earliest_at timestamp_ntz, latest_at timestamp_ntz, received_at timestamp_ntz"
)
_ENTRY_SCHEMA = (
    f"{_UPLOAD_FIELDS}, entry_no int, time_key string, reading_at timestamp_ntz, "
    "sensor_values map<string,string>, images array<string>, reason string"
)


def file_ledger(spark: SparkSession, output: str) -> StoredTable:
    """Return the ledger table, which tracks the latest upload of each path."""
    return StoredTable(spark, f"{output}/ledger", _LEDGER_SCHEMA, ("file_path",))


def broken_files(spark: SparkSession, output: str) -> StoredTable:
    """Return the quarantine table of uploads that failed to parse, with their error reasons."""
    return StoredTable(
        spark, f"{output}/quarantine", f"{_UPLOAD_FIELDS}, reason string"
    )


def stored_entries(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of parsed entries from all uploads, including superseded ones, partitioned by arrival day."""
    return StoredTable(
        spark, f"{output}/readings", _ENTRY_SCHEMA, time_column="received_at"
    )


def compact_readings(spark: SparkSession, output: str, target: str) -> None:
    """Compact the dump loader's readings into one table sorted by arrival time, excluding superseded uploads."""
    write_table(
        current_readings(spark, output).orderBy("received_at", "file_id", "entry_no"),
        target,
    )


def current_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return the readings from each path's latest upload. Filtering by the ledger makes replacement atomic."""
    latest_ids = file_ledger(spark, output).read().select("file_id")
    readings = (
        stored_entries(spark, output)
        .read()
        .filter("entry_no is not null")
        .drop("reason")
    )
    return skew_aware_join(readings, latest_ids, ["file_id"], "left_semi")


def load_uploads(uploads: DataFrame, batch_no: int, output: str) -> None:
    """Parse and store the uploads, reading each only once, and upsert each path's latest upload into the ledger."""
    spark = uploads.sparkSession
    ledger = file_ledger(spark, output)
    entries = stored_entries(spark, output)
    # Repartition first: parsing costs far more than a shuffle, and a micro-batch may come from a single file.
    entries.write(
        batch_no,
        parse_dumps(uploads.repartition(get_shuffle_partitions(spark), "file_id")),
    )

    parsed = entries.batch(batch_no)
    broken_files(spark, output).write(batch_no, parsed.filter("reason is not null"))
    summaries = parsed.groupBy("file_path", "file_id", "received_at").agg(
        F.expr("if(count(reason) > 0, 'broken', 'loaded') as status"),
        F.count("entry_no").alias("readings"),
        F.expr("count(entry_no) - count(reading_at) as bad_times"),
        F.min("reading_at").alias("earliest_at"),
        F.max("reading_at").alias("latest_at"),
    )
    latest = top_n_per_group(summaries, ["file_path"], [F.desc("file_id")], 1, "place")
    existing = ledger.matching(parsed, ["file_path"], batch_no).selectExpr(
        "file_path", "file_id as known_id"
    )
    ledger.write(
        batch_no,
        latest.join(existing, "file_path", "left").filter(
            "known_id is null or known_id < file_id"
        ),
    )


def start_dump_loader(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that loads uploaded dumps into ``readings`` and maintains a file ``ledger`` and ``quarantine``."""
    uploads = open_stream(spark, source, "telemetry_files", files_per_batch)
    return start_foreach_batch(uploads, load_uploads, output, interval)
