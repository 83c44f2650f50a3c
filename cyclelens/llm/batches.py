"""Utilities for passing text and packed arrays to Python tasks in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from cyclelens.session import get_shuffle_partitions
from cyclelens.sources.tables import store

Batches = Iterable[pa.RecordBatch]

_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 2048
_MAX_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pieces(
    batches: Batches, text_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``text_bytes`` of ``text`` each."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_indices = (
            np.flatnonzero(
                np.diff((np.cumsum(lengths, dtype=np.int64) - lengths) // text_bytes)
            )
            + 1
        )
        for start, stop in pairwise([0, *split_indices.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: pa.Schema,
    leading_fields: Iterable[StructField] = (),
) -> DataFrame:
    """Apply ``func`` to each partition's batches. Its output must have ``leading_fields`` followed by ``schema``.

    Batches are capped at a few megabytes unless the session already sets a limit, as both the JVM and Python
    hold several copies of each. Python workers are reused across tasks, so each task releases unused Arrow memory.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF[0], None) is None:
        df.sparkSession.conf.set(*_MAX_BATCH_BYTES_CONF)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # PySpark resolves input columns by name and would parse dots and backticks as syntax.
    safe_names = [
        name if name.isidentifier() else f"column {index}"
        for index, name in enumerate(df.columns)
    ]
    return df.toDF(*safe_names).mapInArrow(
        process_partition, StructType([*leading_fields, *from_arrow_schema(schema)])
    )


def with_text_columns(
    docs: DataFrame,
    transform_factory: Callable[[], Callable[..., Sequence]],
    added_schema: pa.Schema,
    extra_cols: Sequence[str] = (),
    text_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add columns computed from ``text`` by a batch transform. Null texts are passed to it as empty strings.

    ``transform_factory`` creates the transform once per task. It receives the texts, followed by ``extra_cols``,
    in chunks of about ``text_bytes``; longer texts are not split. Columns named in ``added_schema`` are overwritten.
    """
    input_df = docs.drop(*added_schema.names)

    def append_columns(batches: Batches) -> Batches:
        transform = transform_factory()
        for chunk in pieces(batches, text_bytes):
            results = pa.record_batch(
                list(
                    transform(
                        chunk["text"].fill_null(""),
                        *(chunk[name] for name in extra_cols),
                    )
                ),
                added_schema,
            )
            yield pa.record_batch(
                chunk.columns + results.columns, chunk.schema.names + added_schema.names
            )

    return map_arrow_batches(input_df, append_columns, added_schema, input_df.schema)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group row tuples into Arrow record batches."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [
                pa.array(column, field.type)
                for column, field in zip(zip(*chunk), schema)
            ],
            schema,
        )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack the slices of ``values`` between ``bounds`` into binary values, which Spark transfers without decoding."""
    offsets = (np.asarray(bounds) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def bucket_count(spark: SparkSession, n_items: int, items_per_bucket: int) -> int:
    """Return the number of buckets needed to use all cores with at most about ``items_per_bucket`` items each."""
    return max(get_shuffle_partitions(spark), -(-n_items // items_per_bucket))


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, so sorted hashes are also sorted by bucket."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for the actions run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and let Spark clean up its upstream shuffle files immediately."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return store(df)
