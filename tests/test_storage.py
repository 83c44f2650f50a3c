"""Test table storage: file formats, upserts and the shared directory."""

import re
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cyclelens.operators.profiling import coerce_numeric
from cyclelens.sources.cycle_tables import read_cycles
from cyclelens.sources.storage import (
    LOCAL_SCRATCH,
    checkpoint,
    scratch_folder,
    shared_folder,
)
from cyclelens.sources.stored_table import StoredTable
from cyclelens.sources.tables import literal_table, read_table, write_table
from tests.helpers import physical_plan


@pytest.mark.parametrize("name", ["table.csv", "table.json", "table"])
def test_table_round_trips_after_overwrite(spark, tmp_path, name):
    schema = "id bigint, x double, at timestamp_ntz, note string, ok boolean"
    rows = [
        (
            2**62 + 1,
            0.1 + 0.2,
            datetime(2025, 3, 9, 2, 30, 0, 7),
            ' a,"b"\r\n点検\\ ',
            True,
        ),
        (2, None, None, "none", None),
    ]
    path = str(tmp_path / name)
    write_table(literal_table(spark, [(9, 9.0, None, "old", False)], schema), path)
    write_table(literal_table(spark, rows, schema), path)
    assert (
        sorted(map(tuple, read_table(spark, path, schema).collect()), reverse=True)
        == rows
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a,"\\\r\n\t #', repeat=length)
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    schema = "first string, no int, last string"
    write_table(literal_table(spark, rows, schema), str(tmp_path / "texts.csv"))
    assert (
        read_table(spark, str(tmp_path / "texts.csv"), schema).orderBy("no").collect()
        == rows
    )


def test_write_refuses_to_overwrite_unrelated_files_or_its_input(spark, tmp_path):
    table_path = str(tmp_path / "my table")
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    write_table(spark.range(3), table_path)
    for target in (tmp_path, notes_path, table_path):
        with pytest.raises(FileExistsError):
            write_table(read_table(spark, table_path), str(target))
    assert (
        notes_path.read_text() == "keep" and read_table(spark, table_path).count() == 3
    )


def test_read_cycles_parses_types_and_normalizes_column_names(spark, tmp_path):
    path = tmp_path / "cycles.csv"
    path.write_text(
        "cycle_id,is_synthetic,timestamp,ff_Q_VFD1_Temperature_mean,ff_avg_vfd_temperature_mean,tool_wear\r\n"
        "0,False,2025-03-09 02:30:00.250000,90.5,NaN,61\r\n"
        "1,True,,,88.5,68\r\n"
    )
    cycles = read_cycles(spark, str(path))
    assert cycles.columns[2:5] == [
        "started_at",
        "vfd1_temperature_mean",
        "avg_vfd_temperature_mean",
    ]
    assert list(map(tuple, cycles.collect())) == [
        (0, False, datetime(2025, 3, 9, 2, 30, 0, 250000), 90.5, None, 61),
        (1, True, None, None, 88.5, 68),
    ]


def test_coerces_only_fully_numeric_string_columns(spark):
    rows = [("1", "1", "1"), (" 2e0", "x", "2"), ("", None, "3")]
    df = literal_table(spark, rows, "a string, b string, id string")
    assert list(map(tuple, coerce_numeric(df, exclude=["id"]).collect())) == [
        (1.0, "1", "1"),
        (2.0, "x", "2"),
        (None, None, "3"),
    ]


@pytest.fixture
def stock(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "stock"), "part string, amount int", ("part",)
    )


def make_amounts_df(table, **amounts_by_part):
    return literal_table(table.spark, amounts_by_part.items(), table.schema)


def test_read_returns_latest_version_per_key(stock):
    assert stock.read().collect() == []
    stock.write(0, make_amounts_df(stock, a=1, b=2, c=3))
    stock.write(
        1, make_amounts_df(stock, a=None, d=4), removed=make_amounts_df(stock, b=2)
    )
    assert dict(stock.read().collect()) == {"a": None, "c": 3, "d": 4}
    assert dict(stock.read(before=1).collect()) == {"a": 1, "b": 2, "c": 3}
    assert dict(stock.read(where=F.col("part") < "d").collect()) == {"a": None, "c": 3}


def test_committed_batch_is_immutable_and_uncommitted_batch_is_ignored(stock):
    stock.write(0, make_amounts_df(stock, a=1))
    stock.write(0, make_amounts_df(stock, a=99))
    make_amounts_df(stock, a=98).write.parquet(f"{stock.path}/batch_no=1")
    assert dict(stock.read().collect()) == {"a": 1}
    stock.write(1, make_amounts_df(stock, b=2))
    assert dict(stock.read().collect()) == {"a": 1, "b": 2}


def test_stored_table_is_plain_parquet_with_partition_pruning_by_batch_and_day(
    spark, tmp_path
):
    log = StoredTable(spark, str(tmp_path), "at timestamp_ntz", time_column="at")
    for batch_no, times in enumerate(
        [[(1, 5), (2, 9)], [], [(1, 3), (1, 4)], [(2, 0)]]
    ):
        log.write(
            batch_no,
            literal_table(
                spark, [(datetime(2025, 1, *time),) for time in times], log.schema
            ),
        )
    first_day_df = log.read(days=[date(2025, 1, 1)])
    assert log.batches() == range(4) and sorted(
        row.at.hour for row in first_day_df.collect()
    ) == [3, 4, 5]
    assert re.search(
        r"PartitionFilters: \[[^]]*batch_no[^]]*stored_day", physical_plan(first_day_df)
    )
    assert (
        spark.read.parquet(str(tmp_path))
        .filter("stored_day = '2025-01-02' and batch_no = 3")
        .count()
        == 1
    )


def test_large_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "no,note\n" + "".join(f'{i},"a,""b"""\n' for i in range(500))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = (
            read_table(spark, str(tmp_path / "long.csv"))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(row[:2] for row in rows) == [(i, 'a,"b"') for i in range(500)]
    assert len({row.task for row in rows}) > 5


def test_checkpoints_and_scratch_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        checkpointed_df.count() == 3 and checkpoint(checkpointed_df) is checkpointed_df
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert scratch_folder(spark, "trial").startswith(checkpoint_dir)


@pytest.mark.parametrize(
    ("master", "local_folder"), [("yarn", "/scratch"), ("local[2]", "")]
)
def test_shared_folder_raises_when_not_configured_for_session(
    monkeypatch, master, local_folder
):
    monkeypatch.setenv(LOCAL_SCRATCH, local_folder)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
