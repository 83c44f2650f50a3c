"""Unsupervised anomaly labelling of cycles with an isolation forest."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED
from cyclelens.functions.numeric import Bins, constant, flag
from cyclelens.ml.isolation import IsolationForest
from cyclelens.ml.scaling import Moments
from cyclelens.operators.columns import find_numeric_columns, sensor_columns
from cyclelens.operators.quantiles import exact_quantile
from cyclelens.sources.tables import store

ANOMALY_SEVERITY = Bins(
    (-math.inf, -0.1, 0.1, math.inf), ("severe", "moderate", "normal")
)
_INPUT_KEYWORDS = ("temperature", "vibration", "wear", "load", "speed")
_INPUT_GROUPS = (("vfd", "temperature"), ("conv", "speed"))
_MIN_INPUTS = 3


def select_outlier_features(df: DataFrame) -> list[str]:
    """Return the mean and standard deviation columns for all drive temperatures and belt speeds.

    If there are too few, fall back to those for all temperature, vibration, wear, load and speed measurements.
    """
    preferred = [
        name
        for group in _INPUT_GROUPS
        for name in sensor_columns(df, *group, statistics=("mean", "std"))
    ]
    if len(preferred) >= _MIN_INPUTS:
        return preferred
    return [
        name
        for name in find_numeric_columns(df, any_of=_INPUT_KEYWORDS)
        if name.endswith(("_mean", "_std"))
    ]


def add_anomaly_labels(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    contamination: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``iso_score``, ``anomaly_score``, ``is_anomaly`` and ``anomaly_severity``.

    ``anomaly_score`` is the threshold minus ``iso_score``, so lower is more anomalous and the ``contamination``
    fraction of cycles scores below zero. With fewer than three feature columns, ``df`` is returned unchanged.
    """
    columns = select_outlier_features(df) if columns is None else columns
    if len(columns) < _MIN_INPUTS:
        return df
    moments = Moments.of(df, columns)
    features = moments.scaler.scaled()
    points = df.select(F.col("cycle_id").alias("id"), features.alias("features"))
    forest = IsolationForest.fit(points, seed=seed, row_count=moments.rows)
    scored_df = store(df.withColumn("iso_score", forest.score(features)))
    threshold = exact_quantile(scored_df, "iso_score", round(1 - contamination, 12))
    score = F.col("anomaly_score")
    return scored_df.withColumn(
        "anomaly_score", constant(threshold) - F.col("iso_score")
    ).withColumns(
        {"is_anomaly": flag(score < 0), "anomaly_severity": ANOMALY_SEVERITY(score)}
    )
