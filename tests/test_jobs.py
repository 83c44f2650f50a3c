"""Tests for batch job side outputs and rerun behavior."""

import json
import random
import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cyclelens.__main__ import JOBS, build_parser
from cyclelens.operators.indicators import INDICATORS
from cyclelens.operators.milling import match_runs
from cyclelens.operators.readings import (
    flatten_sensors,
    limit_readings,
    filter_invalid_time_readings,
)
from cyclelens.plans import curation, end_to_end, ingest
from cyclelens.plans.deliveries import (
    apply_deliveries,
    open_cycle_table,
    received_on,
    open_quarantine_table,
)
from cyclelens.plans.merging import merge_cycles
from cyclelens.queries import telemetry
from cyclelens.queries.labels import check_label_batches
from cyclelens.queries.labels_sql import MERGE_LABEL_REVIEWS
from cyclelens.queries.machining import cnc_param_stats
from cyclelens.queries.telemetry_sql import UPSERT_LATE_CYCLES
from cyclelens.sources import stored_table
from cyclelens.sources.tables import history_path, load, table_path, write_table
from tests.awkward_tables import START, write_rows, write_tables
from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan, report


def write_files(folder, contents):
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_merge_cycles_writes_side_outputs_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    readings_path, *other_paths = (
        table_path(awkward_dir, name)
        for name in (
            "telemetry_readings",
            "cnc_sheet_rows",
            "milling_manifest",
            "milling_samples",
        )
    )
    cycles = (
        merge_cycles(spark, readings_path, str(tmp_path), *other_paths)
        .orderBy("cycle_id")
        .toPandas()
    )
    assert (
        cycles.cycle_id.tolist() == list(range(len(cycles)))
        and cycles.started_at.is_monotonic_increasing
    )
    assert {
        "vfd1_temperature_std",
        "oil_load_x_max",
        "global_tool_wear_std",
        *INDICATORS,
    } <= set(cycles)
    param_stats = (
        cnc_param_stats(spark, awkward_dir)
        .where("station_id = 1")
        .orderBy("param_no")
        .toPandas()
    )
    joined_means = (
        cycles[cycles.station_id == 1]
        .filter(regex=r"cnc_param_\d_mean")
        .drop_duplicates()
    )
    np.testing.assert_allclose(joined_means, [param_stats.param_mean])

    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert (
        len(quarantine) + cycles.readings.sum()
        == pd.read_parquet(readings_path).reading_id.nunique()
    )
    assert set(pd.read_parquet(tmp_path / "skipped_runs").reason) == {
        "missing",
        "not_csv",
    }
    sections = ("overview", "indicators", "high_waste_cohort", "top_waste_drivers")
    assert [len(report(tmp_path, section)) for section in sections] == [3, 5, 1, 5]
    rerun = merge_cycles(spark, readings_path, str(tmp_path), *other_paths)
    pd.testing.assert_frame_equal(rerun.orderBy("cycle_id").toPandas(), cycles)


def test_merge_cycles_telemetry_only_with_variants_and_extra_sensors(
    spark, awkward_dir, tmp_path
):
    readings_path = table_path(awkward_dir, "telemetry_readings")
    cycles = merge_cycles(
        spark, readings_path, str(tmp_path), variants=2, sensors=["_SJoint"]
    ).toPandas()
    assert (
        list(cycles.filter(regex="joint.*_max")) == ["joint1_angle_max"]
        and len(report(tmp_path, "sensors")) == 21
    )
    assert (
        "tool_wear" not in cycles
        and cycles[list(INDICATORS)].notna().all(axis=None)
        and cycles.cycle_id.is_unique
    )
    real, synthetic = (
        counts
        for _, counts in pd.crosstab(cycles.station_id, cycles.is_synthetic).items()
    )
    assert (
        set(real < 10) == {True, False} and (synthetic == 2 * real * (real < 10)).all()
    )
    cycle_variants = cycles.query("station_id == 3 and cycle_no == 0")
    assert cycle_variants[
        ["vfd1_temperature_mean", "vfd1_temperature_std"]
    ].nunique().tolist() == [3, 1]


def test_match_runs_uses_explicit_join_key(spark):
    cycles = spark.range(3).toDF("own_run")
    runs = spark.range(1, 5).selectExpr("id as run_no", "id * 10 as tool_wear")
    assert dict(
        match_runs(cycles, runs, "own_run").select("own_run", "tool_wear").collect()
    ) == {0: None, 1: 10, 2: 20}


def test_deliveries_resume_and_apply_each_day_once(spark, awkward_dir, tmp_path):
    readings_path = table_path(awkward_dir, "telemetry_readings")
    output = str(tmp_path)
    first_day = apply_deliveries(
        spark, readings_path, output, through=START.date().isoformat()
    )
    assert {row.last_batch for row in first_day.collect()} == {START.date()}
    for _ in range(2):
        cycles = apply_deliveries(spark, readings_path, output)
    assert len(open_cycle_table(spark, output).batches()) == 3
    assert_matches_sql(
        cycles.drop("cycle_start", "vfd1_count", "vfd1_squares"),
        UPSERT_LATE_CYCLES,
        awkward_dir,
    )
    quarantine = open_quarantine_table(spark, output).read()
    assert (
        quarantine.count()
        == filter_invalid_time_readings(spark.read.parquet(readings_path)).count()
    )


def test_received_on_pushes_down_timestamp_range_filters(spark, small_dir):
    readings = spark.read.parquet(table_path(small_dir, "telemetry_readings"))
    days = {date(2025, 3, day) for day in (3, 4, 7)}
    filtered_df = readings.where(received_on(days))
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(received_at,2025-03-03"
        in physical_plan(filtered_df)
    )
    assert (
        0
        < filtered_df.count()
        == readings.where(readings.received_at.cast("date").isin(days)).count()
    )


def test_joint_health_matches_hand_computed_values(spark, tmp_path):
    def make_reading(reading_id, *angles):
        sensors = [
            (f"M_R01_{joint}JointAngle_Degree", angle)
            for joint, angle in zip("SL", angles)
        ]
        return reading_id, 1, START.isoformat(), START, sensors, None

    # Per-joint (mean, stddev, max) is (2, 1, 3) and (6, null, 6); the variance of these values is 5.3.
    folder = write_tables(
        tmp_path,
        telemetry_readings=[
            make_reading(1, "1", "6"),
            make_reading(2, "2", "ERR"),
            make_reading(3, "3"),
        ],
    )
    expected = (1, 0, 2, 5.3, 1 / 6.3, 1 / (1 + 5.3**0.5), 0)
    assert telemetry.telemetry_joint_health(spark, folder).first() == pytest.approx(
        expected
    )


def test_partial_day_deliveries_resume_after_failure_without_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch
):
    readings_path = table_path(awkward_dir, "telemetry_readings")
    output = str(tmp_path / "output")
    part_paths = [str(tmp_path / name) for name in ("morning", "evening")]
    for parity, part_path in enumerate(part_paths):
        write_table(
            spark.read.parquet(readings_path).where(
                f"int(minute(received_at) != 58) = {parity}"
            ),
            part_path,
        )

    def fail_on_second_batch(session, folder, mark_finished=stored_table.mark_finished):
        if Path(folder).parts[-2:] == ("cycles", "batch_no=1"):
            raise OSError("stopped for the test")
        mark_finished(session, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(stored_table, "mark_finished", fail_on_second_batch)
        apply_deliveries(spark, part_paths[0], output)
    for source in (part_paths[1], readings_path):
        cycles = apply_deliveries(spark, source, output).drop(
            "cycle_start", "vfd1_count", "vfd1_squares"
        )
        assert_matches_sql(cycles, UPSERT_LATE_CYCLES, awkward_dir)


def test_flatten_sensors_infers_types_for_nonstandard_sensors(spark, small_dir):
    readings = load(spark, small_dir, "telemetry_readings")
    dtypes = dict(flatten_sensors(readings).dtypes)
    assert (dtypes["ambient_temperature"], dtypes["i_r01_gripper_state"]) == (
        "double",
        "string",
    )


def test_wide_inputs_produce_a_column_per_sensor_and_signal(spark, tmp_path):
    values = [(f"{'load' if i < 250 else 'extra'}{i}", str(i)) for i in range(600)]
    reading = (1, 1, START.isoformat(), START, values, None)
    readings_path = write_rows(
        tmp_path / "readings.parquet", "telemetry_readings", [reading]
    )
    flattened = flatten_sensors(spark.read.parquet(readings_path)).first()
    assert [flattened[name] for name, _ in values] == list(range(600))
    cycle = merge_cycles(spark, readings_path, str(tmp_path / "merged")).first()
    assert [cycle[f"load{i}_mean"] for i in range(250)] == list(range(250))
    run_csv = "\n".join(map(",".join, zip(*values)))
    folder = write_files(
        tmp_path / "runs",
        {"filelist.csv": "filename,wear\na.csv,1\n", "a.csv": run_csv},
    )
    sample = ingest.load_run_files(
        spark, folder, f"{folder}/filelist.csv", str(tmp_path / "loaded")
    ).first()
    assert [sample[name] for name, _ in values] == list(range(600))


def test_limit_readings_numbers_all_rows_when_limit_is_none(spark, awkward_dir):
    numbered = (
        limit_readings(load(spark, awkward_dir, "telemetry_readings"), None)
        .orderBy("reading_id")
        .toPandas()
    )
    assert numbered.reading_id.is_unique and numbered.record_no.tolist() == list(
        range(len(numbered))
    )


def test_ingest_dumps_without_upload_log_is_idempotent(spark, tmp_path):
    # The malformed dumps are synthetic test data.
    contents = {
        "station_7/b.json": '{"2025-01-01T00:01:00": {"Sensor_values": {"a": 1.50, "b": "on"}, "Images": ["x.png"]}}',
        "station_7/a dump.json": '{"2025-01-01T00:00:00": {}}',
        "cut.json": '{"2025-01-01T00:00:00": {}, "2025',
        "list.json": "[]",
        "notes.txt": "{}",
        "empty.json": "",
        "station_8/.late/_c.json": json.dumps(
            {"a": json.dumps({"Sensor_values": {"a": 1}}), "b": {"Images": ["{"]}}
        ),
        "station_9/D.JSON": json.dumps({"a": {"Sensor_values": {"note": ' {"x": 1}'}}}),
    }
    for _ in range(2):
        readings = ingest.ingest_dumps(
            spark, write_files(tmp_path / "raw", contents), str(tmp_path)
        )
    sorted_df = readings.orderBy("file_id", "entry_no")
    assert sorted_df.select(
        "station_id", "file_path", "sensor_values", "images"
    ).collect() == [
        (7, "station_7/a dump.json", None, None),
        (7, "station_7/b.json", {"a": "1.5", "b": "on"}, ["x.png"]),
        (8, "station_8/.late/_c.json", None, None),
        (8, "station_8/.late/_c.json", None, ["{"]),
        (9, "station_9/D.JSON", {"note": ' {"x": 1}'}, None),
    ]
    quarantine = (
        pd.read_parquet(tmp_path / "quarantine").set_index("file_path").reason.to_dict()
    )
    assert quarantine == {
        "cut.json": "malformed_json",
        "list.json": "not_an_object",
        "notes.txt": "not_json",
        "empty.json": "empty_file",
    }


def test_ingest_dumps_reconciles_upload_log_with_folder(spark, tmp_path):
    folder = write_files(
        tmp_path / "raw", dict.fromkeys(["1.json", "2.json", "stray.json"], '{"a": {}}')
    )
    log = pd.DataFrame(
        {"file_id": [1, 2, 3], "station_id": 7, "file_path": list("aab")}
    )
    log.assign(stored_as=[f"{file_id}.json" for file_id in log.file_id]).to_parquet(
        f"{folder}/uploads.parquet"
    )
    assert [
        row.file_id
        for row in ingest.ingest_dumps(spark, folder, str(tmp_path)).collect()
    ] == [2]
    quarantine = (
        pd.read_parquet(tmp_path / "quarantine").set_index("stored_as").reason.to_dict()
    )
    assert quarantine == {"3.json": "missing_file", "stray.json": "not_in_log"}


def test_clean_workbooks_handles_varying_column_counts(spark, tmp_path):
    contents = {
        "4/0_short.csv": "9,9\n9,9\n9,9\n",
        "4/1_blank lines count.csv": 'rpm,,feed,note\r\n\r\n100,,2,"a, b\nc"\r\n200,, 3\r\n',
        "5/0_parts/part-2.csv": "2\n",
        "5/0_parts/_part-1.CSV": "1\n",
        "5/Sheet1.csv": "7\n8\n9\n",
        "5/1_empty.csv": "",
        "5/2_book.xlsx": "?",
    }
    cleaned = ingest.clean_workbooks(
        spark, write_files(tmp_path / "sheets", contents), str(tmp_path)
    )
    assert cleaned.orderBy("row_id").select(
        "station_id", "cnc_param_0", "cnc_param_1", "cnc_param_2"
    ).collect() == [
        (4, "100", "2", "a, b\nc"),
        (4, "200", "3", None),
        (5, "1", None, None),
        (5, "2", None, None),
    ]
    skipped = (
        pd.read_parquet(tmp_path / "skipped_sheets").set_index("path").reason.to_dict()
    )
    assert skipped == {
        "5/Sheet1.csv": "misnamed",
        "5/1_empty.csv": "empty_file",
        "5/2_book.xlsx": "not_csv",
    }


def test_load_run_files_aligns_columns_by_name_and_preserves_row_order(spark, tmp_path):
    contents = {
        "filelist.csv": "filename,wear\nlost.csv,1\na/long.csv,2\nb.csv,n/a\nbad.csv,4\nc.h5,5\n_d.csv,6\ne.csv,7\n",
        "a/long.csv": "time,vib\n" + "".join(f"{i},1\n" for i in range(2000)),
        "b.csv": "Force,TIME\r\n3,0\r\n",
        "bad.csv": "time\n1,2\n",
        "c.h5": "?",
        "_d.csv": "time,vib\r\n0,8\r\n1,8",
        "e.csv": "",
    }
    folder = write_files(tmp_path / "runs", contents)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        samples = ingest.load_run_files(
            spark, folder, f"{folder}/filelist.csv", str(tmp_path)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples.count() == samples.where("line_no = time").count() == 2003
    runs = samples.select("run_no", "tool_wear_label", "vib", "force").distinct()
    assert_same_rows(
        runs.collect(), [(1, 2.0, 1.0, None), (2, None, None, 3.0), (5, 6.0, 8.0, None)]
    )
    skipped = (
        pd.read_parquet(tmp_path / "skipped_runs").set_index("run_no").reason.to_dict()
    )
    assert skipped == {0: "missing", 3: "unreadable", 4: "not_csv", 6: "unreadable"}


def test_normalize_verdicts_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    reviews_path = table_path(awkward_dir, "label_reviews")
    normalized_df = curation.normalize_verdicts(spark, reviews_path, str(tmp_path))
    expected_df = spark.read.parquet(reviews_path).drop("is_anomaly").distinct()
    assert_same_rows(
        normalized_df.select(expected_df.columns).collect(), expected_df.collect()
    )
    for section in ("counts_before", "counts_after"):
        assert (
            sum(row["rows"] for row in report(tmp_path, section))
            == normalized_df.count()
        )
    assert "y e s" in {
        row["spelling"] for row in report(tmp_path, "unmapped_spellings")
    }
    renormalized_df = curation.normalize_verdicts(
        spark, str(tmp_path / "normalized"), str(tmp_path / "again")
    )
    assert_same_rows(
        *(
            df.select("review_id", "is_anomaly").collect()
            for df in (normalized_df, renormalized_df)
        )
    )


def test_label_jobs_raise_on_missing_label_column(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="is_anomaly"):
        curation.normalize_verdicts(spark, history_path(small_dir), str(tmp_path))
    write_table(
        load(spark, small_dir, "label_reviews").drop("is_anomaly"),
        table_path(tmp_path, "label_reviews"),
    )
    with pytest.raises(ValueError, match="is_anomaly"):
        check_label_batches(spark, str(tmp_path))


def test_export_review_sorts_rows_and_overwrites_previous_export(
    spark, small_dir, medium_dir, tmp_path
):
    for data_dir in (medium_dir, small_dir):
        exported = curation.export_review(spark, history_path(data_dir), str(tmp_path))
    sheet = pd.concat(
        pd.read_csv(part)
        for part in sorted((tmp_path / "label_review.csv").glob("part-*"))
    )
    assert (
        sheet.row_no.is_monotonic_increasing
        and sheet.shape == (exported.count(), 79)
        and sheet.row_no.max() < 200
    )


def test_merge_reviews_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    reviews = load(spark, awkward_dir, "label_reviews")
    output = str(tmp_path / "output")
    for batch in (2, 0, 1):
        write_table(reviews.where(f"review_id % 3 = {batch}"), str(tmp_path / "part"))
        curation.merge_reviews(
            spark, history_path(awkward_dir), str(tmp_path / "part"), output
        )
    merged = curation.merge_reviews(
        spark,
        history_path(awkward_dir),
        table_path(awkward_dir, "label_reviews"),
        output,
    )
    assert_matches_sql(
        merged.drop("own_label", "winner"), MERGE_LABEL_REVIEWS, awkward_dir
    )
    assert curation.open_label_table(spark, output).batches() == range(3)
    ignored = curation.ignored_reviews(spark, output).read().toPandas()
    assert ignored.review_id.is_unique and set(ignored.reason) == {
        "no_cycle",
        "unknown_cycle",
        "unreadable_verdict",
    }


def test_end_to_end_pipeline_resumes_after_failure(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    sensors = (
        "Q_VFD1_Temperature",
        "Q_VFD2_Temperature",
        "M_Conv1_Speed_mmps",
        "Q_Cell_CycleCount",
    )
    dump = {
        (START + timedelta(seconds=second)).isoformat(): {
            "Sensor_values": {name: rng.gauss(60, 3) for name in sensors}
        }
        for second in range(0, 6000, 20)
    }
    contents = {
        "telemetry/station_1/dump.json": json.dumps(dump),
        "sheets/1/0_log.csv": "rpm,feed\n100,2\n300,4\n",
        "milling/run.csv": "vib_x,vib_y\n1,3\n",
        "filelist.csv": "filename,wear\nrun.csv,80\n",
    }
    args = (spark, write_files(tmp_path / "raw", contents), str(tmp_path))

    def fail_after_partial_write(session, features, folder, seed):
        write_table(session.range(1), f"{folder}/labelled")
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(end_to_end, "define_labels", fail_after_partial_write)
        end_to_end.raw_to_detector(*args, trees=10)
    files_before_resume = set((tmp_path / "engineering").rglob("*"))
    cycles = end_to_end.raw_to_detector(*args, trees=10).toPandas()

    assert files_before_resume == set((tmp_path / "engineering").rglob("*"))
    assert cycles[
        ["readings", "tool_wear", "cnc_param_0_mean"]
    ].drop_duplicates().values.tolist() == [[3, 80, 200]]
    assert pd.crosstab(cycles.is_anomaly, cycles.split_name).values.tolist() == [
        [18, 72],
        [2, 8],
    ]
    assert cycles.probability.between(0, 1).all()
    assert all(
        check["passed"] for check in report(tmp_path / "training", "label_checks")
    )


def test_cli_exposes_every_job():
    parser = build_parser()
    assert all(job.__name__.replace("_", "-") in parser.format_help() for job in JOBS)
    options = parser.parse_args(
        "add-anomalies --cycles a --output b --count 3 --faults vfd wear --append".split()
    )
    assert (options.count, options.faults, options.append, options.strength) == (
        3,
        ["vfd", "wear"],
        True,
        0.25,
    )


def test_job_runs_as_first_query_in_new_process(tmp_path):
    folder = write_files(
        tmp_path / "runs",
        {"filelist.csv": "filename,wear\na.csv,7\n", "a.csv": "vib\n1\n2\n"},
    )
    options = [
        "--folder",
        folder,
        "--manifest",
        f"{folder}/filelist.csv",
        "--output",
        str(tmp_path),
    ]
    options += ["--shared-folder", str(tmp_path / "shared")]
    command = [sys.executable, "-m", "cyclelens", "load-run-files", *options]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert sorted(pd.read_parquet(tmp_path / "samples").peak_vibration) == [1, 2]
