"""End-to-end pipeline from raw files to a saved detector."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED
from cyclelens.ml.detector import DetectorSettings
from cyclelens.operators.reviews import check_labels
from cyclelens.plans.detection import train_detector
from cyclelens.plans.engineering import define_labels, engineer_features
from cyclelens.plans.ingest import (
    ingest_dumps,
    read_ingested_readings,
    load_run_files,
    read_sheets,
)
from cyclelens.plans.merging import write_cycles
from cyclelens.session import run_concurrently
from cyclelens.sources.storage import exists, is_committed, mark_finished
from cyclelens.sources.tables import read_table, write_report
from cyclelens.sources.telemetry_dumps import as_readings


def _runs(samples: DataFrame) -> DataFrame:
    return samples.groupBy("run_no").agg(
        F.count("*").alias("samples"),
        F.max("tool_wear_label").alias("tool_wear"),
        F.avg("vibration_magnitude").alias("vibration_level"),
        F.avg("peak_vibration").alias("peak_operation_force"),
    )


def _merge(
    spark: SparkSession, raw: str, output: str, sensors: Sequence[str], folder: str
) -> None:
    readings = as_readings(read_ingested_readings(spark, f"{output}/telemetry"))
    sheet_rows = (
        read_sheets(spark, f"{raw}/sheets", folder)
        if exists(spark, f"{raw}/sheets")
        else None
    )
    runs = (
        _runs(read_table(spark, f"{output}/milling/samples"))
        if is_committed(spark, f"{output}/milling")
        else None
    )
    write_cycles(readings, sheet_rows, runs, folder, sensors=sensors)


def _train(
    spark: SparkSession, labelled: str, trees: int, seed: int, folder: str
) -> None:
    write_report(
        {"label_checks": check_labels(read_table(spark, labelled))}, f"{folder}/report"
    )
    train_detector(spark, labelled, folder, trees=trees, seed=seed)


def raw_to_detector(
    spark: SparkSession,
    raw: str,
    output: str,
    encoded_names: bool = False,
    trees: int = DetectorSettings.trees,
    seed: int = DEFAULT_SEED,
    sensors: Sequence[str] = (),
    normalize: bool = False,
) -> DataFrame:
    """Run the pipeline from raw files to a saved detector, skipping stages completed by a previous run.

    ``raw`` contains ``telemetry`` with JSON dumps and, optionally, ``sheets`` with exported workbooks and
    ``milling`` with the runs listed in ``filelist.csv``. Each stage writes a subdirectory of ``output`` that
    the next stage reads. See ``merge_cycles`` for ``sensors`` and ``engineer_features`` for ``normalize``.
    Returns the labelled cycles with their ``split_name`` and ``probability``.
    """

    def run_stage(name: str, stage_fn: Callable[[str], object]) -> None:
        folder = f"{output}/{name}"
        if not is_committed(spark, folder):
            stage_fn(folder)
            mark_finished(spark, folder)

    ingest_stages = {"telemetry": partial(ingest_dumps, spark, f"{raw}/telemetry")}
    if exists(spark, f"{raw}/milling") and exists(spark, f"{raw}/filelist.csv"):
        ingest_stages["milling"] = partial(
            load_run_files,
            spark,
            f"{raw}/milling",
            f"{raw}/filelist.csv",
            encoded_names=encoded_names,
        )
    labelled_path = f"{output}/labelling/labelled"
    run_concurrently(
        spark,
        *(
            partial(run_stage, name, stage_fn)
            for name, stage_fn in ingest_stages.items()
        ),
    )
    run_stage("merging", partial(_merge, spark, raw, output, sensors))
    run_stage(
        "engineering",
        partial(
            engineer_features,
            spark,
            f"{output}/merging/cycles",
            seed=seed,
            normalize=normalize,
        ),
    )
    run_stage(
        "labelling",
        partial(define_labels, spark, f"{output}/engineering/features", seed=seed),
    )
    run_stage("training", partial(_train, spark, labelled_path, trees, seed))
    scores = read_table(spark, f"{output}/training/scores").select(
        "cycle_id", "split_name", "probability"
    )
    return read_table(spark, labelled_path).join(scores, "cycle_id", "left")
