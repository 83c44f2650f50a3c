"""Queries over the machining workbooks and milling runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelens.operators import milling
from cyclelens.operators.cycles import CYCLE_KEY, list_cycles
from cyclelens.operators.sheets import parameter_stats
from cyclelens.plans.ingest import clean_workbooks
from cyclelens.sources.storage import checkpoint, scratch_folder
from cyclelens.sources.tables import load, table_path


def _load_samples_and_manifest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return milling.with_vibration(load(spark, data_dir, "milling_samples")), load(
        spark, data_dir, "milling_manifest"
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        milling.summarize_runs(*_load_samples_and_manifest(spark, data_dir))
    )


def clean_cnc_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's largest sheet with empty rows, empty columns and header rows removed."""
    cleaned = clean_workbooks(
        spark, table_path(data_dir, "cnc_sheet_rows"), scratch_folder(spark, "sheets")
    )
    return cleaned.select("row_id", "station_id", "sheet_no", "params", "text_cells")


def cnc_param_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the first three numeric machining parameters per station."""
    return parameter_stats(load(spark, data_dir, "cnc_sheet_rows"))


def milling_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manifest entry's run can be loaded, with the reason for any failure."""
    files = milling.describe_run_texts(load(spark, data_dir, "milling_files"))
    samples = load(spark, data_dir, "milling_samples")
    manifest = load(spark, data_dir, "milling_manifest")
    return milling.audit_manifest(manifest, files, samples).drop("filename")


def milling_sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vibration features and run-level wear labels for each sample whose run is in the manifest."""
    return milling.label_samples(*_load_samples_and_manifest(spark, data_dir)).select(
        "run_no",
        "sample_id",
        "tool_wear_label",
        "vibration_magnitude",
        "peak_vibration",
        "wear_severity",
    )


def milling_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wear, vibration and peak force per run, with global wear statistics across all samples."""
    runs = _runs(spark, data_dir)
    return runs.withColumns(milling.global_wear_stats(runs))


def match_cycles_to_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign milling runs to cycles round-robin, keeping unmatched cycles."""
    runs = _runs(spark, data_dir).select("run_no", "filename", "tool_wear")
    matches = milling.match_runs(
        list_cycles(load(spark, data_dir, "telemetry_readings")), runs
    )
    return matches.select(
        *CYCLE_KEY, "wanted_run_no", "matched", "filename", "tool_wear"
    )
