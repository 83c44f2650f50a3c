"""Scoring cycles for anomalies as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cyclelens.ml.detector import Detector
from cyclelens.streaming.runner import open_stream, build_checkpointed_writer

_SCORE_SCHEMA = (
    "cycle_id bigint, station_id bigint, started_at timestamp_ntz, "
    "iso_score double, probability double, threshold double, flagged int"
)


def read_live_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the cycles scored so far."""
    return spark.read.schema(_SCORE_SCHEMA).parquet(f"{output}/scores")


def start_anomaly_scoring(
    spark: SparkSession,
    detector: str,
    source: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that scores incoming cycles with a saved detector and appends them to ``scores``.

    Scoring is stateless, and Spark's file sink commits every micro-batch exactly once.
    """
    model = Detector.load(spark, detector)
    scored = model.score(open_stream(spark, source, "cycle_history", files_per_batch))
    result = scored.select(StructType.fromDDL(_SCORE_SCHEMA).names)
    return build_checkpointed_writer(result, output, interval).start(
        f"{output}/scores", format="parquet"
    )
