"""Tests for files split across tasks and folders accessible only via Spark's file systems. All data is synthetic."""

import csv
import io
import json
import random
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cyclelens.plans.ingest import ingest_dumps, ingest_log, load_run_files
from cyclelens.sources.csv_records import join_records, split_cells
from cyclelens.sources.lines import read_lines
from cyclelens.sources.run_files import read_manifest
from cyclelens.sources.sheet_files import read_sheet_files
from cyclelens.sources.tables import read_table
from cyclelens.sources.telemetry_log import read_log
from tests.helpers import physical_plan


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_files(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def test_csv_records_match_sequential_reader_regardless_of_block_boundaries(
    spark, tmp_path, small_blocks
):
    rng = random.Random(8)
    tokens = ["a", "é ", ",", ",", '"', '""', ',"', '",', "\n", "\r\n"]
    contents = {
        f"{i}.csv": "".join(rng.choices(tokens, k=4000)) + "x" for i in range(3)
    }
    contents["long.csv"] = (
        'a,"' + "a cell over many blocks\n" * 300 + '",5" disc\n\nlast\n'
    )
    write_files(tmp_path, contents)
    lines = read_lines(spark, str(tmp_path))
    assert lines.select("path", "block").distinct().count() > 15
    records = join_records(lines).select(
        F.substring_index("path", "/", -1), "record_no", split_cells(F.col("text"))
    )
    expected = [
        (name, *row)
        for name, text in contents.items()
        for row in enumerate(csv.reader(io.StringIO(text, "")))
    ]
    assert sorted(map(tuple, records.collect())) == expected


def test_multiline_csv_read_infers_schema_and_can_preserve_row_order(
    spark, tmp_path, small_blocks
):
    rows = [
        (f'run {i}\n"second", line\r\n' * (i % 3) + "x.csv", i / 4) for i in range(400)
    ]
    with open(path := str(tmp_path / "list.csv"), "w", newline="") as file:
        csv.writer(file).writerows([("filename", "wear"), *rows])
    assert read_table(spark, path).dtypes == [
        ("filename", "string"),
        ("wear", "double"),
    ]
    assert [row[1:] for row in sorted(read_manifest(spark, path).collect())] == rows
    with pytest.raises(ValueError, match="header"):
        read_table(spark, path, "wear double, filename string", line_breaks=True)


def test_read_table_is_lazy_with_explicit_schema_and_no_line_breaks(spark, tmp_path):
    write_files(tmp_path, {"plain.csv": "a,b\n1,x\n"})
    spark.sparkContext.setJobGroup(job_group := uuid.uuid4().hex, "declared layout")
    df = read_table(
        spark, str(tmp_path / "plain.csv"), "a int, b string", line_breaks=False
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(
        job_group
    ) and df.collect() == [(1, "x")]


def test_log_lines_are_numbered_in_file_order_across_blocks(
    spark, tmp_path, small_blocks
):
    start, lines, expected, expected_reasons = datetime(2025, 3, 3, 8), [], [], {}
    reason_by_text = {
        '{"2025": {"Sens': "malformed_json",
        "{} {}": "malformed_json",
        "": "empty_line",
        "[1]": "not_an_object",
    }
    for i in range(500):
        # Include a run of malformed lines long enough to fill entire blocks.
        if i % 7 == 0 or 200 < i < 260:
            lines.append(list(reason_by_text)[i % 4] + " " * 90)
            expected_reasons[i] = reason_by_text[lines[-1].strip()]
        else:
            timestamp = start + timedelta(seconds=i * 37 % 600)
            station = i % 3
            key = "soon" if i % 11 == 1 else timestamp.isoformat()
            payload = {
                "station_id": station,
                "Sensor_values": {"é": i},
                "Images": [None],
            }
            lines.append(json.dumps({key: payload}) + "\r")
            expected.append(
                [
                    i,
                    len(expected),
                    station,
                    None if key == "soon" else timestamp,
                    {"é": str(i)},
                    [None],
                ]
            )
    origins = {row[2]: row[3] for row in reversed(expected) if row[3]}
    expected = [
        [*row, row[3] and (row[3] - origins[row[2]]) // timedelta(minutes=1)]
        for row in expected
    ]
    write_files(tmp_path, {"log.jsonl": "\n".join(lines)})
    log_path = str(tmp_path / "log.jsonl")
    output = str(tmp_path / "out")
    assert read_lines(spark, log_path).rdd.getNumPartitions() > 20
    assert "Exchange hash" not in physical_plan(read_log(spark, log_path))

    for _ in range(2):
        readings = ingest_log(spark, log_path, output)
    columns = (
        "line_no",
        "reading_no",
        "station_id",
        "reading_at",
        "sensor_values",
        "images",
        "cycle_no",
    )
    assert sorted(map(list, readings.select(*columns).collect())) == expected
    quarantine = spark.read.parquet(f"{output}/quarantine").collect()
    assert sorted(map(tuple, quarantine)) == [
        (i, reason, lines[i]) for i, reason in expected_reasons.items()
    ]


def test_handles_irregular_empty_and_missing_logs(spark, tmp_path, mount):
    write_files(
        tmp_path,
        {
            "a.jsonl": '{}\n{"a": {"station_id": "x"}, "b": 1}\n{"c": {"station_id": 4}}\n',
            "none": "",
        },
    )
    rows = (
        read_log(spark, f"{mount}/a.jsonl")
        .select("line_no", "reading_no", "time_key", "station_id")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (0, 0, None, None),
        (1, 1, "a", None),
        (1, 2, "b", None),
        (2, 3, "c", 4),
    ]
    assert ingest_log(spark, f"{mount}/none", f"{mount}/out").collect() == []
    with pytest.raises(FileNotFoundError):
        read_log(spark, f"{mount}/absent")


def test_all_dumps_on_mount_are_ingested_or_quarantined(spark, tmp_path, mount):
    dump = '{"2025-03-03T08:00:00": {}}'
    names = ["a b.json", "_hidden.json", ".dot.json", "_old/deep/c.JSON"]
    write_files(
        tmp_path / "in",
        dict.fromkeys(names, dump)
        | {"empty.json": "", "_notes.txt": "x", "_SUCCESS": ""},
    )
    readings = ingest_dumps(spark, f"{mount}/in", f"{mount}/out")
    assert sorted(row.file_path for row in readings.collect()) == sorted(names)
    quarantine = (
        spark.read.parquet(f"{mount}/out/quarantine")
        .select("file_path", "reason")
        .collect()
    )
    assert dict(quarantine) == {"empty.json": "empty_file", "_notes.txt": "not_json"}


def test_all_runs_and_sheets_on_mount_are_loaded_or_reported_as_skipped(
    spark, tmp_path, mount
):
    runs = {"a.csv": "force\n1\n2\n", "_b.csv": "force\n3\n", "c.csv": ""}
    write_files(tmp_path / "runs", runs)
    write_files(
        tmp_path,
        {"list.csv": "filename,wear\n" + "".join(f"{name},1\n" for name in runs)},
    )
    samples = load_run_files(
        spark, f"{mount}/runs", f"{mount}/list.csv", f"{mount}/out"
    )
    assert sorted(samples.select("filename", "peak_vibration").collect()) == [
        ("_b.csv", 3),
        ("a.csv", 1),
        ("a.csv", 2),
    ]
    assert [
        row.filename
        for row in spark.read.parquet(f"{mount}/out/skipped_runs").collect()
    ] == ["c.csv"]

    sheets = {
        "7/0_a/_1.csv": '1,"x\ny"\n\n',
        "7/0_a/b.csv": "2",
        "7/1_b.csv": "",
        "x.csv": "3",
    }
    write_files(tmp_path / "sheets", sheets)
    rows, skipped = read_sheet_files(spark, f"{mount}/sheets")
    assert [row.cells for row in sorted(rows.collect())] == [["1", "x\ny"], [], ["2"]]
    assert dict(skipped.collect()) == {"7/1_b.csv": "empty_file", "x.csv": "misnamed"}
