"""Write and read WARC 1.1 archives with one gzip member per record.

These files have no index but are still splittable. Each task scans its byte range for the gzip magic bytes and
accepts a match as a record only if it decompresses to a WARC header. A task owns the records that start in its
range, plus any unparseable bytes that follow them, and reads past the end of the range to finish them.

Directories are listed through the Spark session's file systems, but tasks need byte-range reads and open files with
``pyarrow.fs``. It supports local paths, HDFS and the common object stores, but has no access to the session's
credentials. Pass a ``file_system`` if credentials are required.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from posixpath import dirname
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclelens.llm.batches import (
    Batches,
    rows_to_batches,
    iter_rows,
    bucket_count,
    map_arrow_batches,
    materialize,
)
from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.files import has_suffix, list_files
from cyclelens.sources.storage import (
    create_folder,
    list_entries,
    exists,
    is_file,
    resolved_path,
)
from cyclelens.sources.tables import literal_table

PAGE_ID_PREFIX = "urn:page:"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_RECORD = "these bytes form no record"
_NO_ARCHIVE = "the file is not named *.warc.gz"
_MANDATORY = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
_LONGEST_HEADER = 1 << 20
_BATCH_BYTES = 4 << 20
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_RANGES = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "stop": pa.int64(), "reach": pa.int64()}
)


class _ArchiveDirectory(NamedTuple):
    """The PyArrow file system and path that tasks use to access a directory."""

    files: FileSystem
    location: str

    @classmethod
    def find(
        cls, spark: SparkSession, path: str, file_system: FileSystem | None
    ) -> _ArchiveDirectory:
        """Resolve the directory on the driver, so an inaccessible path fails once instead of in every task."""
        uri = quote(re.sub("^s3[an]:", "s3:", resolved_path(spark, path)), safe="/:@")
        try:
            if file_system is None:
                return cls(*FileSystem.from_uri(uri))
            _, bucket, location, *_ = urlsplit(uri)
            return cls(
                file_system,
                unquote(
                    location if file_system.type_name == "hdfs" else bucket + location
                ),
            )
        except (OSError, pa.ArrowException) as error:
            raise ValueError(
                f"tasks can't open {path}; pass a pyarrow file_system that can"
            ) from error


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<{PAGE_ID_PREFIX}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_ID_PREFIX}{refers_to}>",
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_archive(
    folder: _ArchiveDirectory, date: str, level: int, batches: Batches
) -> Batches:
    """Write a partition to a hidden temporary file, then commit it with a rename."""
    rows = iter_rows(batches)
    task_context = TaskContext.get()
    if (first_row := next(rows, None)) is None:
        return
    fs, location = folder
    filename = f"part-{task_context.partitionId():05d}.warc.gz"
    count = 0
    temp_path = f"{location}/.{filename}.attempt-{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BYTES
    ) as archive:
        for count, row in enumerate(chain([first_row], rows), 1):
            archive.write(
                zlib.compress(_serialize_record(*row, date), level, _GZIP_FORMAT)
            )
    fs.move(temp_path, f"{location}/{filename}")
    yield pa.record_batch({"records": [count]})


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    level: int = 3,
    file_system: FileSystem | None = None,
) -> int:
    """Write pages (``page_id``, ``url``, ``html``) to a new directory and return the record count.

    Each non-empty partition becomes one archive. Payloads of at least ``min_revisit_bytes`` bytes are deduplicated:
    the page with the largest ID is stored as a response record, and the others as revisit records that refer to it.

    Record IDs are ``urn:page:<page_id>``, and the record date is ``date`` (default: now). Null HTML becomes an empty
    payload and a null URL becomes ``about:blank``; spaces and control characters in URLs are percent-encoded. A page
    with a null ID is always written as a response with a random record ID. Duplicate rows produce duplicate records,
    and extra columns are ignored.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    can_deduplicate = (F.octet_length(payload) >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    digest = F.when(can_deduplicate, F.unhex(F.sha2(payload, 256)))
    hashed = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        digest.alias("digest"),
    )
    groups = hashed.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("earliest")
    )
    dupes = groups.filter(
        F.when(F.col("original") > F.col("earliest"), F.col("digest")).isNotNull()
    ).drop("earliest")
    joined = skew_aware_join(hashed, dupes, ["digest"], "left")
    records = joined.select(
        "page_id", "url", "payload", F.nullif("original", "page_id")
    )

    create_folder(spark, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        _ArchiveDirectory.find(spark, folder, file_system),
        timestamp,
        level,
    )
    return (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


class _GzipMember(NamedTuple):
    """A gzip member with a WARC header. Corrupt members have no ``block``; unparseable bytes also lack ``fields``."""

    offset: int
    length: int | None
    fields: dict[str, str]
    block: bytes | None
    error: str | None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class _ArchiveReader:
    """Reader for a single open archive, backed by a bounded buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.size = file.size()
        self._buffer = b""
        self._base = 0

    def _read(self, offset: int) -> bytes:
        """Read ``_FEED_BYTES`` bytes from ``offset``, or fewer at the end of the file."""
        if offset < self._base or min(
            offset + _FEED_BYTES, self.size
        ) > self._base + len(self._buffer):
            self._buffer, self._base = (
                self._file.read_at(min(_READ_BYTES, self.size - offset), offset),
                offset,
            )
        return self._buffer[offset - self._base : offset - self._base + _FEED_BYTES]

    def _member_at(self, offset: int) -> _GzipMember | None:
        """Decompress the member at a candidate offset, or return None if it is not a WARC record."""
        inflater = zlib.decompressobj(_GZIP_FORMAT)
        data = bytearray()
        position = offset
        fields = None
        record_size = 0
        error = None
        while not inflater.eof and not error:
            # Use small chunks until the header is parsed, so it isn't lost to corruption later in the member.
            chunk = self._read(position)[: _FEED_BYTES if fields else 512]
            position += len(chunk)
            try:
                data += inflater.decompress(chunk)
                error = None if chunk else "the file ends inside the record"
            except zlib.error:
                error = "the compressed data is damaged"
                data = data if fields else self._salvage(offset, position)
            if fields is None:
                if not b"WARC/1.".startswith(data[:7]):
                    return None
                if (header_end := data.find(_BLANK_LINE)) >= 0:
                    fields = _parse_header_fields(data[:header_end])
                    if not _MANDATORY <= fields.keys() or not re.fullmatch(
                        "[0-9]{1,18}", fields["content-length"]
                    ):
                        return None
                    record_size = (
                        header_end
                        + int(fields["content-length"])
                        + 2 * len(_BLANK_LINE)
                    )
                elif len(data) > _LONGEST_HEADER:
                    return None
            if fields and len(data) > record_size:
                error = "the gzip member holds more than one record"
        if fields is None:
            return None
        if error or len(data) < record_size - len(_BLANK_LINE):
            return _GzipMember(
                offset,
                None,
                fields,
                None,
                error or "the record is shorter than it declares",
            )
        block = bytes(
            data[header_end + len(_BLANK_LINE) : record_size - len(_BLANK_LINE)]
        )
        return _GzipMember(
            offset, position - len(inflater.unused_data) - offset, fields, block, None
        )

    def _salvage(self, start: int, stop: int) -> bytearray:
        """Decompress a corrupt member byte by byte and return the output up to the first error."""
        inflater = zlib.decompressobj(_GZIP_FORMAT)
        data = bytearray()
        for byte in self._file.read_at(stop - start, start):
            try:
                data += inflater.decompress(bytes([byte]))
            except zlib.error:
                break
        return data

    def _first_member(self, start: int, stop: int) -> _GzipMember | None:
        while start < min(stop, self.size):
            chunk = self._read(start)
            if (magic_index := chunk.find(_GZIP_MAGIC)) < 0:
                start += max(len(chunk) - len(_GZIP_MAGIC) + 1, 1)
            elif start + magic_index < stop and (
                member := self._member_at(start + magic_index)
            ):
                return member
            else:
                start += magic_index + 1
        return None

    def members(self, start: int, stop: int) -> Iterator[_GzipMember]:
        """Yield the records that start in the range, plus any unparseable bytes that follow them.

        A corrupt record extends to the start of the next record.
        """
        member = self._first_member(start, stop if start else 1)
        if member is None and not start:
            member = _GzipMember(0, None, {}, None, _NO_RECORD)
        while member and member.offset < stop:
            end = member.offset + (member.length or 1)
            next_member = self._first_member(end, self.size)
            next_offset = next_member.offset if next_member else self.size
            yield member._replace(length=member.length or next_offset - member.offset)
            if member.length and next_offset > end:
                yield _GzipMember(end, next_offset - end, {}, None, _NO_RECORD)
            member = next_member


def _read_members(
    folder: _ArchiveDirectory, path: str, start: int, stop: int
) -> Iterator[_GzipMember]:
    with folder.files.open_input_file(f"{folder.location}/{path}") as file:
        yield from _ArchiveReader(file).members(start, stop)


def _parse_sha1_digest(digest: str) -> str | None:
    """Convert a labelled Base32 or Base16 SHA-1 digest to hex, or return None for any other format."""
    if re.fullmatch("(?ai)sha-?1:[a-z2-7]{32}", digest):
        return base64.b32decode(digest[-32:], casefold=True).hex()
    return (
        digest[-40:].lower()
        if re.fullmatch("(?ai)sha-?1:[0-9a-f]{40}", digest)
        else None
    )


def _record_row(path: str, member: _GzipMember) -> tuple:
    fields = member.fields
    payload = member.block
    http = None
    error = member.error
    size = None
    digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    if payload is not None and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        header, _, payload = payload.partition(_BLANK_LINE)
        http = header.decode(errors="replace")
    if fields.get("warc-type") == "revisit":
        length_match = re.search(
            r"(?im)^content-length: *([0-9]{1,18})\s*$", http or ""
        )
        payload = None
        size = length_match and int(length_match[1])
    elif payload is not None:
        actual = hashlib.sha1(payload).hexdigest()
        size, digest, error = (
            len(payload),
            actual,
            None if digest in (None, actual) else "the payload digest differs",
        )
    field_names = (
        "warc-type",
        "warc-record-id",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    values = (fields.get(name) for name in field_names)
    stripped_values = (
        value[1:-1] if value and value[0] + value[-1] == "<>" else value
        for value in values
    )
    return (
        path,
        member.offset,
        member.length,
        *stripped_values,
        http,
        payload,
        size,
        digest,
        error,
    )


def _read_ranges(folder: _ArchiveDirectory, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for path, start, stop in iter_rows(batches):
        for member in _read_members(folder, path, start, stop):
            rows.append(_record_row(path, member))
            buffered_bytes += len(member.block or b"") + 500
            if buffered_bytes >= _BATCH_BYTES:
                yield from rows_to_batches(rows, _RECORDS)
                rows, buffered_bytes = [], 0
    yield from rows_to_batches(rows, _RECORDS)


def _find_range_ends(folder: _ArchiveDirectory, batches: Batches) -> Batches:
    """Find the end offset of the last record that starts in each range, skipping each file's final range."""

    def find_end_offset(path: str, start: int, stop: int, file_size: int) -> int:
        members = _read_members(folder, path, start, stop) if stop < file_size else ()
        return max((member.offset + member.length for member in members), default=0)

    return rows_to_batches(
        ((*row[:3], find_end_offset(*row)) for row in iter_rows(batches)), _RANGES
    )


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 << 20,
    nested_archives: bool = True,
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a path in splits of ``split_bytes``, returning one row per record.

    Columns: ``path``, ``offset`` and ``length`` of the gzip member; ``record_type``, ``record_id``,
    ``target_uri``, ``date`` and ``refers_to``; ``http_headers`` and ``payload``; ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1), which describe the referenced payload for revisit records; and ``error``.
    Every input byte is covered by exactly one row: corrupt records, unparseable bytes and files of other types
    each produce a row with ``error`` set. Hidden files are included; empty files and directories produce no rows.

    A payload may itself be an archive, and a task that starts inside it would mistake its members for top-level
    records. To prevent this, a first pass finds where each range's last record ends. Set ``nested_archives=False``
    to skip that pass.
    """
    if is_file(spark, path):
        listed, path = (
            literal_table(spark, list_entries(spark, path), "path string, bytes long"),
            dirname(path) or ".",
        )
    else:
        listed = list_files(spark, path)
    folder, listed = _ArchiveDirectory.find(spark, path, file_system), listed.toDF(
        "path", "length"
    ).filter("length > 0")
    archives, skipped = (
        listed.filter(has_suffix(".warc.gz") == is_archive)
        for is_archive in (True, False)
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    stops = (F.col("start") + split_bytes).alias("stop")
    ranges = archives.select("path", starts, "length").select(
        "path", "start", stops, "length"
    )
    num_ranges, num_mid_file_ranges = ranges.agg(
        F.count("*"), F.count_if(F.col("start") > 0)
    ).first()
    num_tasks = max(
        1, min(num_ranges, bucket_count(spark, num_ranges * split_bytes, 32 << 20))
    )
    ranges = ranges.repartition(num_tasks)
    if nested_archives and num_mid_file_ranges:
        window = (
            Window.partitionBy("path")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        range_ends = materialize(
            map_arrow_batches(ranges, partial(_find_range_ends, folder), _RANGES)
        )
        ranges = range_ends.withColumn(
            "start", F.greatest("start", F.max("reach").over(window))
        ).repartition(num_tasks)
    records = map_arrow_batches(
        ranges.select("path", "start", "stop"), partial(_read_ranges, folder), _RECORDS
    )
    skipped = skipped.withColumns({"offset": F.lit(0), "error": F.lit(_NO_ARCHIVE)})
    result = records.unionByName(skipped, allowMissingColumns=True)
    return result.withColumn("path", F.concat(F.lit(path.rstrip("/") + "/"), "path"))
