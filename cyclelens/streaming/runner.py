"""Helpers for reading a table as a stream and processing it in micro-batches.

The jobs keep their state in stored tables instead of Spark's state store. A state store either drops
readings older than its watermark or grows without bound; a table accepts arbitrarily late data, and a micro-batch
scans only the day partitions it touches. Each micro-batch reads the snapshot that precedes it and writes
under its own batch number, so replaying it after a restart neither loses nor duplicates input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cyclelens.functions.times import time_literal
from cyclelens.session import configure_codegen_limit
from cyclelens.sources.schemas import SCHEMAS
from cyclelens.sources.storage import is_file
from cyclelens.sources.stored_table import StoredTable
from cyclelens.sources.tables import nullify_non_finite


def open_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of ``table``."""
    configure_codegen_limit(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, source):
        # The file stream source requires a directory or glob, so use a glob that matches only this file.
        source = f"{source[:-1]}[{source[-1]}]"
    return nullify_non_finite(reader.parquet(source))


def build_checkpointed_writer(
    stream: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that resumes from its checkpoint and triggers every ``interval`` (``availableNow`` if unset)."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{output}/progress"
    ).trigger(**trigger)


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int, str], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn(df, batch_no, output)`` for every micro-batch."""
    return (
        build_checkpointed_writer(stream, output, interval)
        .foreachBatch(lambda df, batch_no: batch_fn(df, batch_no, output))
        .start()
    )


def record_new_readings(
    readings: DataFrame,
    ledger: StoredTable,
    batch_no: int,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Append unseen readings to the ledger and return them, deduplicated by ``reading_id`` and ``extra_keys``.

    Readings must have valid timestamps. A redelivered reading keeps its original timestamp, so the ledger scan is
    limited to the batch's day partitions and its range of timestamps and IDs.
    """
    dedup_keys = ["reading_id", *extra_keys]
    deduped = readings.select(ledger.columns).dropDuplicates(dedup_keys).persist()
    try:
        bounds = (
            agg_fn(name)
            for name in ("reading_at", "reading_id")
            for agg_fn in (F.min, F.max)
        )
        days, min_ts, max_ts, *id_range = deduped.agg(
            F.collect_set(F.to_date("reading_at")), *bounds
        ).first()
        in_range = None
        if days:
            in_range = F.col("reading_at").between(
                *map(time_literal, (min_ts, max_ts))
            ) & F.col("reading_id").between(*id_range)
        ledger.write(
            batch_no,
            deduped.join(
                ledger.read(batch_no, in_range, days), dedup_keys, "left_anti"
            ),
        )
    finally:
        deduped.unpersist()
    return ledger.batch(batch_no)
