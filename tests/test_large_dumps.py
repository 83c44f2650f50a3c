"""Tests that parallel and single-task reads of JSON dumps match. All data and corruption is synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cyclelens.plans.ingest import ingest_dumps
from cyclelens.sources.files import list_files, read_texts
from cyclelens.sources.json_chunks import FRAGMENT_DELIMITER, split_json_objects
from cyclelens.sources.telemetry_dumps import (
    parse_dumps,
    read_dump_texts,
    read_large_dumps,
)
from tests.helpers import assert_same_rows


@pytest.fixture(autouse=True)
def small_blocks(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.files.openCostInBytes": "1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_adversarial_dump(rng, num_members):
    """Build a dump with JSON syntax inside strings, mixed member types and a string spanning multiple blocks."""

    def random_text(length=6):
        return "".join(
            rng.choices(["}", "{", '"', "\\", "[", "]", '},"k":{', "é", "\n"], k=length)
        )

    def random_value(index):
        reading = {
            "Sensor_values": {"no": index, "note": random_text()},
            "Images": [random_text()],
        }
        return rng.choice(
            [reading] * 6 + [{}, None, index, random_text(), [{"a": {}}, {}]]
        )

    dump = {f"{i}{random_text()}": random_value(i) for i in range(num_members)}
    return dump | {
        "long": {"Images": [random_text(2000)]},
        "last": random_value(num_members),
    }


def write_dumps(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.json").write_bytes(text.encode())
    return str(folder)


def test_chunked_read_matches_whole_file_read_for_valid_and_malformed_dumps(
    spark, tmp_path
):
    rng = random.Random(4)
    valid_json = json.dumps(make_adversarial_dump(rng, 60), ensure_ascii=False)
    short_json = '{"a": {"Images": ["}\\"{"]}, "a": {}\n, "b": 1}\n'
    texts = [
        valid_json,
        json.dumps(make_adversarial_dump(rng, 40), indent=1) + "\r\n",
        valid_json[:-1],
        valid_json + "}",
        f"[{valid_json}]",
    ]
    texts += [short_json[:length] for length in range(1, len(short_json) + 1)]
    texts += [
        short_json[:offset] + short_json[offset + 1 :]
        for offset in range(len(short_json))
    ]
    texts += [
        "{}",
        " \n",
        "}",
        "null",
        '{"a":{},}',
        '{"a":{}.5}',
        '{"a":{}}{"b":{}}',
        "\ufeff" + short_json,
        "\ufeff{}",
    ]
    folder = write_dumps(tmp_path, dict(enumerate(texts)))
    files = list_files(spark, folder)
    chunked_df = read_large_dumps(files, folder, 0)
    whole_file_df = parse_dumps(read_dump_texts(files, folder))
    assert chunked_df.dtypes == whole_file_df.dtypes
    rows = chunked_df.collect()
    assert_same_rows(rows, whole_file_df.collect())
    keys = sorted(
        (row.entry_no, row.time_key) for row in rows if row.stored_as == "0.json"
    )
    assert keys == list(enumerate(json.loads(valid_json)))
    assert [row.reason for row in rows if row.stored_as == "2.json"] == [
        "malformed_json"
    ]


def test_single_line_dump_is_read_in_parallel_in_bounded_chunks(
    spark, tmp_path, as_if_huge
):
    dump = {str(i): {"Sensor_values": {"note": "}" * (i % 5)}} for i in range(700)}
    # Every closing brace in these members is a split point, so every block ends on one.
    dump |= {f"flat {i}": {} for i in range(700)}
    folder = write_dumps(tmp_path, {"line": json.dumps(dump)})
    files = list_files(spark, folder)
    fragments = read_texts(
        files, folder, ".json", whole_files=False, lineSep=FRAGMENT_DELIMITER
    )
    assert fragments.select(F.spark_partition_id()).distinct().count() > 15
    chunks = [
        list(json.loads(row.json_text).items())
        for row in sorted(split_json_objects(fragments, files, 8).collect())
    ]
    assert max(map(len, chunks)) == 1 + 8
    assert chunks[0] + [member for chunk in chunks[1:] for member in chunk[1:]] == list(
        dump.items()
    )


def test_each_dump_is_ingested_once_regardless_of_size(spark, tmp_path, mount):
    large = json.dumps(
        {f"2025-03-03T08:00:{i:02d}": {"Sensor_values": {"no": i}} for i in range(60)}
    )
    small = '{"2025-03-03T08:00:00": {"Sensor_values": {"no": 0}}}'
    write_dumps(
        tmp_path / "in",
        {
            "large": large,
            "_hidden": large,
            "cut": large[:-2],
            "small": small,
            "empty": "",
        },
    )
    readings = ingest_dumps(
        spark, f"{mount}/in", f"{mount}/out", whole_bytes=len(small)
    )
    actual = readings.selectExpr(
        "file_path", "entry_no", "second(reading_at)", "int(sensor_values.no)"
    ).collect()
    expected = [
        (f"{name}.json", i, i, i) for name in ("large", "_hidden") for i in range(60)
    ]
    assert_same_rows(actual, [*expected, ("small.json", 0, 0, 0)])
    quarantine = (
        spark.read.parquet(f"{mount}/out/quarantine")
        .select("file_path", "reason")
        .collect()
    )
    assert sorted(map(tuple, quarantine)) == [
        ("cut.json", "malformed_json"),
        ("empty.json", "empty_file"),
    ]
