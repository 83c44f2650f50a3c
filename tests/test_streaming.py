"""Test that streaming jobs reach the same state regardless of batching, restarts and replays."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cyclelens.queries import live_sql
from cyclelens.sources import stored_table
from cyclelens.streaming import alerts, dumps, minutes, wear
from tests import awkward_tables
from tests.awkward_tables import START, write_rows, write_tables
from tests.helpers import assert_matches_sql

JOBS = {
    "ledger": (
        dumps.start_dump_loader,
        dumps.file_ledger,
        "telemetry_files",
        live_sql.STREAM_TELEMETRY_FILES,
    ),
    "minutes": (
        minutes.start_minute_rollup,
        minutes.station_minutes,
        "telemetry_readings",
        live_sql.STREAM_CYCLE_ROLLUP,
    ),
    "episodes": (
        alerts.start_limit_alerts,
        alerts.alert_episodes,
        "telemetry_readings",
        live_sql.STREAM_LIMIT_ALERTS,
    ),
    "stations": (
        wear.start_wear_monitor,
        wear.station_wear,
        "cycle_history",
        live_sql.STREAM_WEAR_MONITOR,
    ),
}
ROW_GENERATORS = {
    "telemetry_files": awkward_tables.dumps,
    "telemetry_readings": awkward_tables.readings,
    "cycle_history": awkward_tables.cycles,
}
INTERNAL_COLUMNS = (
    "temperatures",
    "temperature_sum",
    "imbalances",
    "imbalance_sum",
    "newest",
    "received_at",
)


@pytest.mark.parametrize("result", JOBS)
def test_output_matches_sql_after_out_of_order_input_and_mid_batch_failure(
    spark, tmp_path, monkeypatch, result
):
    start_job, get_output_table, table, sql = JOBS[result]
    rng = random.Random(11)
    rows = ROW_GENERATORS[table](rng)
    rng.shuffle(rows)
    for part in range(3):
        write_rows(tmp_path / "arrivals" / f"{part}.parquet", table, rows[part::3])
    job_args = (spark, str(tmp_path / "arrivals"), str(tmp_path / "output"))

    def fail_before_second_commit(session, folder, commit=stored_table.mark_finished):
        if Path(folder).parts[-2:] == (result, "batch_no=1"):
            raise OSError("stopped for the test")
        commit(session, folder)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(stored_table, "mark_finished", fail_before_second_commit)
        start_job(*job_args, files_per_batch=1).awaitTermination()
    start_job(*job_args, files_per_batch=1).awaitTermination()

    output = get_output_table(spark, job_args[2])
    assert output.batches() == range(3)
    assert_matches_sql(
        output.read().drop(*INTERNAL_COLUMNS),
        sql,
        write_tables(tmp_path / "whole", **{table: rows}),
    )


def append_and_process(spark, start_job, base_dir, table, rows):
    """Add one file to the streaming source and run the job until all available input is processed."""
    source_dir = base_dir / "arrivals"
    write_rows(source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table, rows)
    start_job(spark, str(source_dir), str(base_dir)).awaitTermination()


def test_late_reading_merges_two_episodes(spark, tmp_path):
    def ingest_and_get_episodes(*seconds):
        times = [(START + timedelta(seconds=second)).isoformat() for second in seconds]
        rows = [
            (second, 1, time, START, [("Q_VFD1_Temperature", "60")], None)
            for second, time in zip(seconds, times)
        ]
        append_and_process(
            spark, alerts.start_limit_alerts, tmp_path, "telemetry_readings", rows
        )
        episodes = alerts.alert_episodes(spark, str(tmp_path)).read().collect()
        return sorted(
            ((start - START).seconds, (end - START).seconds, count)
            for _, _, start, end, count, _ in episodes
        )

    assert ingest_and_get_episodes(100, 160, 280, 1000) == [
        (100, 160, 2),
        (280, 280, 1),
        (1000, 1000, 1),
    ]
    assert ingest_and_get_episodes(220, 280) == [(100, 280, 4), (1000, 1000, 1)]
    assert ingest_and_get_episodes(40, 341) == [
        (40, 280, 5),
        (341, 341, 1),
        (1000, 1000, 1),
    ]


def test_newer_upload_replaces_readings_for_same_path(spark, tmp_path):
    def ingest_and_get_keys(*uploads):
        rows = [
            (file_id, 1, path, START + timedelta(days=file_id), text)
            for file_id, path, text in uploads
        ]
        append_and_process(
            spark, dumps.start_dump_loader, tmp_path, "telemetry_files", rows
        )
        return sorted(
            row.time_key
            for row in dumps.current_readings(spark, str(tmp_path)).collect()
        )

    assert ingest_and_get_keys((2, "a", '{"a2": {}}'), (3, "b", '{"b3": {}}')) == [
        "a2",
        "b3",
    ]
    assert ingest_and_get_keys(
        (1, "a", '{"a1": {}}'), (4, "b", '{"b4": {}, "b4": {}}')
    ) == ["a2", "b4", "b4"]
    # This upload's JSON is intentionally truncated.
    assert ingest_and_get_keys((5, "a", '{"a5": {}, "')) == ["b4", "b4"]
    assert [
        (row.file_id, row.reason)
        for row in dumps.broken_files(spark, str(tmp_path)).read().collect()
    ] == [(5, "malformed_json")]
    dumps.compact_readings(spark, str(tmp_path), str(tmp_path / "compact"))
    assert [
        row.file_id for row in spark.read.parquet(str(tmp_path / "compact")).collect()
    ] == [4, 4]


@pytest.mark.parametrize("result", ["minutes", "episodes"])
def test_batch_with_late_reading_scans_only_affected_day_partitions(
    spark, tmp_path, monkeypatch, result
):
    start_job, get_output_table, table, _ = JOBS[result]

    def make_reading(reading_id, day):
        return (
            reading_id,
            1,
            (START + timedelta(days=day)).isoformat(),
            START,
            [("Q_VFD1_Temperature", "70")],
            None,
        )

    append_and_process(
        spark, start_job, tmp_path, table, [make_reading(day, day) for day in range(6)]
    )
    # Corrupt the intervening day partitions so the batch fails if it reads any of them.
    files_by_day = (
        tmp_path.glob(f"*/*/stored_day={START.date() + timedelta(day)}/*.parquet")
        for day in (1, 2, 3, 4)
    )
    original_contents = {
        file: file.read_bytes() for files in files_by_day for file in files
    }
    assert len(original_contents) >= 6
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    append_and_process(
        spark,
        start_job,
        tmp_path,
        table,
        [make_reading(10, 0), make_reading(5, 5), make_reading(11, 5)],
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert get_output_table(spark, str(tmp_path)).read().count() == 6


def test_episode_extends_across_midnight_in_both_directions(spark, tmp_path):
    midnight = datetime(2025, 3, 10)
    for seconds in ([-50, 0, 50], [100], [-100]):
        times = {
            second: (midnight + timedelta(seconds=second)).isoformat()
            for second in seconds
        }
        rows = [
            (second, 1, time, START, [("Q_VFD1_Temperature", "60")], None)
            for second, time in times.items()
        ]
        append_and_process(
            spark, alerts.start_limit_alerts, tmp_path, "telemetry_readings", rows
        )
    (episode,) = alerts.alert_episodes(spark, str(tmp_path)).read().collect()
    assert (episode.ended_at - episode.started_at, episode.breaches) == (
        timedelta(seconds=200),
        5,
    )


def test_reading_with_invalid_timestamp_is_quarantined_once(spark, tmp_path):
    for _ in range(2):
        append_and_process(
            spark,
            minutes.start_minute_rollup,
            tmp_path,
            "telemetry_readings",
            [(1, 1, "noon", START, [], None)],
        )
    quarantine_df = minutes.quarantined_readings(spark, str(tmp_path)).read()
    assert [row.reason for row in quarantine_df.collect()] == ["invalid_time"]
    assert minutes.station_minutes(spark, str(tmp_path)).read().isEmpty()
