"""Command-line entry point: ``python -m cyclelens <job> --option value ...``."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql.streaming import StreamingQuery

from cyclelens.plans import (
    augmentation,
    curation,
    deliveries,
    detection,
    end_to_end,
    engineering,
    ingest,
    maintenance,
    merging,
    training,
)
from cyclelens.session import build_session
from cyclelens.streaming import alerts, dumps, minutes, scoring, wear

JOBS = (
    ingest.ingest_dumps,
    ingest.ingest_log,
    ingest.flatten_readings,
    ingest.clean_workbooks,
    ingest.load_run_files,
    ingest.convert_table,
    merging.merge_cycles,
    merging.rate_joint_health,
    deliveries.apply_deliveries,
    engineering.engineer_features,
    engineering.choose_features,
    engineering.extract_components,
    engineering.define_labels,
    engineering.engineer_and_label,
    curation.export_review,
    curation.normalize_verdicts,
    curation.merge_reviews,
    augmentation.add_anomalies,
    augmentation.audit_synthetic,
    augmentation.clean_class_border,
    augmentation.rebalance_cycles,
    maintenance.estimate_tool_life,
    maintenance.backtest_tool_life,
    training.train_models,
    training.apply_models,
    detection.train_detector,
    detection.retrain_detector,
    detection.score_cycles,
    detection.score_readings,
    detection.check_input_drift,
    detection.check_station_drift,
    detection.diagnose_detector,
    end_to_end.raw_to_detector,
    dumps.start_dump_loader,
    dumps.compact_readings,
    minutes.start_minute_rollup,
    alerts.start_limit_alerts,
    wear.start_wear_monitor,
    scoring.start_anomaly_scoring,
)


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter after the Spark session."""
    hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        hint = hints[parameter.name]
        if hint is bool:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
            continue
        required = parameter.default is parameter.empty
        subparser.add_argument(
            option,
            type=(typing.get_args(hint) or (hint,))[0],
            nargs="*" if typing.get_origin(hint) is Sequence else None,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="cyclelens", description="Manufacturing analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--shared-folder",
            help="for intermediate tables; default: spark.checkpoint.dir",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job to completion."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    shared_folder = options.pop("shared_folder")
    spark = build_session(
        f"cyclelens {job.__name__}",
        {"spark.checkpoint.dir": shared_folder} if shared_folder else {},
    )
    result = job(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


if __name__ == "__main__":
    main()
