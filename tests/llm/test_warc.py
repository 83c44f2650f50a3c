"""Tests for lossless WARC round trips across split sizes. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from pyarrow.fs import LocalFileSystem

from cyclelens.llm import queries, queries_sql, warc
from cyclelens.llm.warc import read_warc, write_warc
from cyclelens.sources.tables import literal_table
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import random_prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def member(record_id, block, level=9, extra=""):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n{extra}"
        f"WARC-Date: 2025-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def test_round_trip_deduplicates_payloads(spark, tmp_path, as_if_huge):
    large = "é" * 500
    small = "é" * 499 + "x"
    long = random_prose(random.Random(17), 30_000)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, large),
        (9, large),
        (9, large),
        (-3, large),
        (None, large),
        (2, small),
        (3, small),
        (4, None),
        (5, ""),
    ]
    rows += [(6, long), (7, fake_header)]
    url = "http://a.example/ü x\r\n"
    pages = literal_table(
        spark,
        [(key, None if key == 4 else url, html) for key, html in rows],
        PAGE_SCHEMA,
    )
    output_dir = str(tmp_path / "my archives")
    date = datetime(2025, 3, 9, tzinfo=UTC)
    assert write_warc(
        with_clashing_columns(pages, "payload", "digest", "original"),
        output_dir,
        date=date,
    ) == len(rows)

    records = read_warc(spark, output_dir, split_bytes=100_000).collect()
    expected = []
    for key, html in rows:
        payload, record_id = (html or "").encode(), (
            "urn:uuid:" if key is None else f"urn:page:{key}"
        )
        stored = (
            ("revisit", "urn:page:9", None)
            if key in (1, -3)
            else ("response", None, payload)
        )
        expected.append(
            (record_id, *stored, len(payload), hashlib.sha1(payload).hexdigest(), None)
        )
    fields = (
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
        "error",
    )
    ids = [
        "urn:uuid:" if row.record_id.startswith("urn:uuid:") else row.record_id
        for row in records
    ]
    assert_same_rows(
        [
            (record_id, *(row[field] for field in fields))
            for record_id, row in zip(ids, records)
        ],
        expected,
    )
    assert {row.target_uri for row in records} == {
        "about:blank",
        "http://a.example/ü%20x%0D%0A",
    }
    assert {row.date for row in records} == {"2025-03-09T00:00:00Z"}
    for file in (tmp_path / "my archives").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir)


@pytest.mark.parametrize("split_bytes", [1, 97, 10**6])
def test_reads_each_record_once_despite_false_magic_bytes_and_nested_archives(
    spark, tmp_path, split_bytes
):
    blocks = [
        b"first",
        b"\x1f\x8b\x08" * 20 + gzip.compress(b"no record"),
        member("inner", b"a") * 3,
        b"",
        b"last",
    ]
    members = [member(i, block, level=0) for i, block in enumerate(blocks)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records = read_warc(spark, str(tmp_path), split_bytes).collect()
    assert sorted(
        (row.record_id, row.offset, row.length, row.payload) for row in records
    ) == [
        (f"urn:x:{i}", sum(map(len, members[:i])), len(members[i]), block)
        for i, block in enumerate(blocks)
    ]


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    random_bytes = random.Random(18).randbytes(30_000)
    members = [
        member("good", random_bytes),
        b"stray bytes",
        member("checksum", b"abc")[:-8] + b"\0" * 8 + b"more of them",
        member("digest", b"abc", extra=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"),
        gzip.compress(gzip.decompress(member("double", b"abc")) * 2),
        member("after", b"abc"),
        member("cut", random_bytes)[:5000],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path), 10_000).orderBy("offset").collect()
    assert [row.length for row in records] == list(map(len, members))
    assert [(row.record_id, row.error) for row in records] == [
        ("urn:x:good", None),
        (None, "these bytes form no record"),
        ("urn:x:checksum", "the compressed data is damaged"),
        ("urn:x:digest", "the payload digest differs"),
        ("urn:x:double", "the gzip member holds more than one record"),
        ("urn:x:after", None),
        ("urn:x:cut", "the file ends inside the record"),
    ]


@pytest.mark.parametrize("nested_archives", [True, False])
def test_emits_rows_for_corrupt_headers_hidden_archives_and_unsupported_files(
    spark, tmp_path, nested_archives
):
    valid = member("good", b"abc")
    corrupt = gzip.compress(b"WARD" + gzip.decompress(member("bad", b"x" * 99))[4:])
    (tmp_path / "_b.warc.gz").write_bytes(corrupt + valid + corrupt)
    (tmp_path / "c.warc").write_bytes(b"WARC/1.1")
    records = (
        read_warc(spark, str(tmp_path), 50, nested_archives)
        .orderBy("path", "offset")
        .collect()
    )
    assert [(row.path, row.offset, row.length, row.error) for row in records] == [
        (f"{tmp_path}/_b.warc.gz", 0, len(corrupt), "these bytes form no record"),
        (f"{tmp_path}/_b.warc.gz", len(corrupt), len(valid), None),
        (
            f"{tmp_path}/_b.warc.gz",
            len(corrupt + valid),
            len(corrupt),
            "these bytes form no record",
        ),
        (f"{tmp_path}/c.warc", 0, 8, "the file is not named *.warc.gz"),
    ]


def test_resolves_mounts_and_fails_fast_on_unsupported_file_system(
    spark, mount, monkeypatch
):
    assert (
        write_warc(
            literal_table(spark, [(1, None, "a")], PAGE_SCHEMA).coalesce(1),
            f"{mount}/out",
        )
        == 1
    )
    archive = read_warc(
        spark, f"{mount}/out/part-00000.warc.gz", file_system=LocalFileSystem()
    )
    assert [row.payload for row in archive.collect()] == [b"a"]
    monkeypatch.setattr(warc, "resolved_path", lambda *_: "tape://library/out")
    with pytest.raises(ValueError, match="file_system"):
        read_warc(spark, f"{mount}/out")


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(literal_table(spark, [], PAGE_SCHEMA), str(tmp_path / "none")) == 0
    )
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_archived_pages_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archived_pages(spark, medium_dir),
        queries_sql.ARCHIVED_PAGES,
        medium_dir,
    )
