"""Telemetry dumps: JSON objects mapping timestamps to ``{"Sensor_values": {...}, "Images": [...]}``.

A small dump is parsed by one task, without a shuffle. A large dump is first split into small chunks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.times import parse_time
from cyclelens.operators.series import SeriesSpec, assign_global_positions
from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.files import has_suffix, read_texts
from cyclelens.sources.json_chunks import FRAGMENT_DELIMITER, split_json_objects
from cyclelens.sources.storage import checkpoint, exists
from cyclelens.sources.tables import read_table, store

# Maximum size of a dump parsed by a single task. Parsing needs many times the file size in memory.
MAX_WHOLE_FILE_BYTES = 16 << 20
UPLOAD_LOG = "uploads.parquet"
UPLOAD_SCHEMA = "file_id bigint, station_id bigint, file_path string, stored_as string"
_ENTRY_SCHEMA = "Sensor_values map<string,string>, Images array<string>"
# Matches a colon followed by a string value that starts like a JSON object, with any whitespace or escaping.
_OBJECT_IN_STRING_PATTERN = (
    r':\s*+"(?:\s|\\[nrt]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB])'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_dump_texts(
    files: DataFrame, folder: str, max_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return ``stored_as`` and ``json_text`` for each non-empty dump in ``files`` of at most ``max_bytes``."""
    small_files = files.filter(F.col("bytes") <= max_bytes)
    size_filter = F.col("_metadata.file_size") <= max_bytes
    texts = read_texts(small_files, folder, ".json", whole_files=True, only=size_filter)
    return texts.selectExpr("path as stored_as", "text as json_text")


def read_large_dumps(
    files: DataFrame, folder: str, max_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse dumps larger than ``max_bytes`` like ``parse_dumps``, but in chunks so that no task holds a whole file.

    A dump that is corrupt at any point yields only a single row with the error ``reason``.
    """
    large_files = files.filter(F.col("bytes") > max_bytes)
    size_filter = F.col("_metadata.file_size") > max_bytes
    parts = read_texts(
        large_files,
        folder,
        ".json",
        whole_files=False,
        only=size_filter,
        lineSep=FRAGMENT_DELIMITER,
    )
    parsed = store(
        parse_dumps(split_json_objects(parts, large_files)).filter(
            "chunk = 0 or entry_no is distinct from 0"
        )
    )
    agg_exprs = map(
        F.expr,
        (
            "count(entry_no) as members",
            "max(entry_no) as last",
            "max(reason) as reason",
        ),
    )
    chunks = checkpoint(parsed.groupBy("path", "chunk").agg(*agg_exprs))
    errors = (
        chunks.filter("reason is not null")
        .groupBy("path")
        .agg(F.min_by("reason", "chunk").alias("reason"))
    )
    error_flag = {"damaged": F.col("reason").isNotNull().cast("int")}
    running_totals = SeriesSpec(["chunk"], ["path"]).scan(
        chunks, {"through": F.col("members")}, error_flag
    )
    offsets = running_totals.filter("damaged = 0").selectExpr(
        "path", "chunk", "through - 1 - last as shift"
    )
    entries = skew_aware_join(parsed, offsets, ["path", "chunk"]).withColumn(
        "entry_no", F.expr("int(entry_no + shift)")
    )
    result = entries.drop("chunk", "shift").unionByName(
        errors, allowMissingColumns=True
    )
    return result.withColumnRenamed("path", "stored_as")


def read_uploads(
    files: DataFrame,
    uploads: DataFrame,
    folder: str,
    max_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse the entries of readable ``uploads``. Dumps over ``max_bytes`` are read in chunks, with the same result."""

    def join_uploads(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, valid_uploads, ["stored_as"])

    valid_uploads = checkpoint(uploads.filter("reason is null").drop("reason"))
    entries = parse_dumps(join_uploads(read_dump_texts(files, folder, max_bytes)))
    if files.filter(has_suffix(".json") & (F.col("bytes") > max_bytes)).isEmpty():
        return entries
    return entries.unionByName(join_uploads(read_large_dumps(files, folder, max_bytes)))


def current_uploads(files: DataFrame, folder: str) -> DataFrame:
    """Return the current uploads, with an error ``reason`` for those that can't be read.

    The directory's upload log records each stored dump's ID, station and original path, and only the latest upload
    of each path is kept. Without a log, every file is treated as a separate upload. Its station ID is then the number
    after ``station_`` in its path (0 if absent), and file IDs are assigned in order of station and path.
    """
    spark = files.sparkSession
    dump_files = files.filter(
        F.substring_index("path", "/", 1) != UPLOAD_LOG
    ).withColumnRenamed("path", "stored_as")
    if exists(spark, f"{folder}/{UPLOAD_LOG}"):
        log = read_table(spark, f"{folder}/{UPLOAD_LOG}", UPLOAD_SCHEMA)
        latest_expr = F.max_by(F.struct(*log.columns), "file_id").alias("upload")
        latest = (
            log.groupBy("file_path")
            .agg(latest_expr)
            .select("upload.*")
            .join(dump_files, "stored_as", "left")
        )
        uploads = latest.unionByName(
            dump_files.join(log, "stored_as", "left_anti"), allowMissingColumns=True
        )
    else:
        station_id = F.coalesce(
            F.regexp_extract("stored_as", r"station_(\d+)", 1).try_cast("bigint"),
            F.lit(0),
        )
        inferred_uploads = dump_files.withColumns(
            {"station_id": station_id, "file_path": F.col("stored_as")}
        )
        uploads = SeriesSpec(["station_id", "file_path"]).number(
            inferred_uploads, "file_id"
        )
    reason = (
        F.when(F.col("file_id").isNull(), "not_in_log")
        .when(F.col("bytes").isNull(), "missing_file")
        .when(~has_suffix(".json", "stored_as"), "not_json")
        .when(F.col("bytes") == 0, "empty_file")
    )
    return checkpoint(
        uploads.select(
            "file_id", "station_id", "file_path", "stored_as", reason.alias("reason")
        )
    )


def parse_dumps(dumps: DataFrame, with_station: bool = False) -> DataFrame:
    """Explode ``json_text`` into one row per top-level entry, preserving file order and duplicate keys.

    The new columns are ``entry_no, time_key, reading_at, sensor_values, images`` and ``reason``. An empty or invalid
    dump yields one row with a null ``entry_no``; if it is invalid, ``reason`` gives the error. ``with_station``
    also reads each entry's own ``station_id``.
    """
    text = F.col("json_text")
    # from_json ignores anything after the first value. Wrap the dump in an array ending in a sentinel that the
    # dump can't predict, so that truncation or trailing text fails the whole parse.
    sentinel = F.xxhash64(text).cast("string")
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"'), sentinel, F.lit('":0}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    is_complete = (F.array_size("_listed") == 2) & F.map_contains_key(
        F.get("_listed", 1), sentinel
    )
    reason = (
        F.when(is_complete & F.get("_listed", 0).isNotNull(), None)
        .when(text.rlike(r"\A\s*\{"), "malformed_json")
        .when(text.rlike(r"\S"), "not_an_object")
        .otherwise("empty_file")
    )
    other_cols = [name for name in dumps.columns if name != "json_text"]
    entries = F.when(F.col("reason").isNull(), F.get("_listed", 0))
    # When parsed as a string, a string-encoded object is indistinguishable from a real one. If a dump may contain
    # any, find their positions by parsing a copy in which such strings are prefixed with "?".
    marked_text = F.regexp_replace(
        text, rf'(?={_OBJECT_IN_STRING_PATTERN})(:\s*")', "$1?"
    )
    marked_values = F.map_values(
        F.from_json(marked_text, "map<string,string>", _STRICT_JSON_OPTIONS)
    )
    positions = F.transform(
        marked_values, lambda value, pos: F.when(value.startswith("?"), pos)
    )
    quoted_positions = F.when(
        text.rlike(_OBJECT_IN_STRING_PATTERN), F.array_compact(positions)
    )
    entry_json = F.when(
        F.array_contains("_quoting", F.col("entry_no")), None
    ).otherwise(F.col("_body"))
    schema = f"{_ENTRY_SCHEMA}, station_id string" if with_station else _ENTRY_SCHEMA
    station_cols = (
        [F.col("_entry.station_id").try_cast("bigint").alias("station_id")]
        if with_station
        else []
    )
    return (
        dumps.withColumns({"_listed": parsed_array, "_quoting": quoted_positions})
        .withColumn("reason", reason)
        .select(
            *other_cols,
            "reason",
            "_quoting",
            F.posexplode_outer(entries).alias("entry_no", "time_key", "_body"),
        )
        .withColumn("_entry", F.from_json(entry_json, schema, _STRICT_JSON_OPTIONS))
        .select(
            *other_cols,
            *station_cols,
            "entry_no",
            "time_key",
            parse_time(F.col("time_key")).alias("reading_at"),
            F.col("_entry.Sensor_values").alias("sensor_values"),
            F.col("_entry.Images").alias("images"),
            "reason",
        )
    )


def as_readings(entries: DataFrame) -> DataFrame:
    """Convert dump entries to a readings table, assigning IDs in order of ``file_id`` and ``entry_no``."""
    numbered = assign_global_positions(entries, ["file_id"], "entry_no", "reading_id")
    return numbered.selectExpr(
        "reading_id",
        "station_id",
        "time_key as reading_time",
        "sensor_values",
        "images",
    )
