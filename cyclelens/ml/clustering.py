"""K-means clustering of cycles into equipment states and operating regimes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED
from cyclelens.functions.sql_text import double_array
from cyclelens.ml.kmeans import fit_centres, nearest_centre, squared_distance
from cyclelens.ml.scaling import Moments
from cyclelens.operators.columns import find_numeric_columns, sensor_columns
from cyclelens.operators.labels import EFFICIENCY, STABILITY, WASTE_SCORE

_EQUIPMENT_KEYWORDS = ("vfd", "conv", "gripper", "joint")
_REGIME_KEYWORDS = ("efficiency", "stability", "wear", "vibration", "temperature")
_MIN_EQUIPMENT_INPUTS, _MIN_REGIME_INPUTS = 4, 3
# K-means converges when no centroid moves by more than this fraction of a typical column's standard deviation.
_TOLERANCE = 0.01


def with_clusters(
    df: DataFrame,
    features: Column,
    count: int,
    out_col: str,
    tolerance: float = _TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each cycle to a cluster using the best of several k-means runs. Cluster IDs follow centroid order."""
    points = df.select(F.col("cycle_id").alias("id"), features.alias("features"))
    return df.withColumn(
        out_col, nearest_centre(features, fit_centres(points, count, tolerance, seed))
    )


def _distance_to_cluster_mean(
    df: DataFrame, features: Column, cluster_col: str
) -> Column:
    exploded = df.select(
        cluster_col, F.posexplode(features).alias("column_no", "value")
    )
    means: dict[int, list[float]] = {}
    for cluster_id, _, mean in sorted(
        exploded.groupBy(cluster_col, "column_no").agg(F.avg("value")).collect()
    ):
        means.setdefault(cluster_id, []).append(mean)
    centroid = F.get(
        F.array(
            *(double_array(means.get(i, ())) for i in range(max(means, default=0) + 1))
        ),
        cluster_col,
    )
    return F.sqrt(squared_distance(features, centroid))


def equipment_clusters(
    df: DataFrame,
    count: int = 3,
    with_distance: bool = False,
    seed: int = DEFAULT_SEED,
    moments: Moments | None = None,
) -> DataFrame:
    """Add ``equipment_cluster`` by clustering the mean-imputed, unscaled drive, conveyor, gripper and joint features.

    ``with_distance`` also adds ``centre_distance``, the Euclidean distance to the cluster mean. Pass precomputed
    ``moments`` that cover these features to avoid a scan.
    """
    columns = [
        name
        for name in sensor_columns(df)
        if any(keyword in name.lower() for keyword in _EQUIPMENT_KEYWORDS)
    ]
    if len(columns) < _MIN_EQUIPMENT_INPUTS:
        return df
    moments = moments.only(columns) if moments else Moments.of(df, columns)
    scaler = moments.scaler
    tolerance = _TOLERANCE * math.sqrt(fmean(scale**2 for scale in scaler.scales))
    clustered = with_clusters(
        df, scaler.filled(), count, "equipment_cluster", tolerance, seed
    )
    if not with_distance:
        return clustered
    distance = _distance_to_cluster_mean(
        clustered, scaler.filled(), "equipment_cluster"
    )
    return clustered.withColumn("centre_distance", distance)


def select_regime_features(df: DataFrame) -> list[str]:
    """Select efficiency, stability and cycle-level temperature, wear and vibration means, excluding sensor columns."""
    sensor_cols = sensor_columns(df)
    return [
        name
        for name in find_numeric_columns(df, any_of=_REGIME_KEYWORDS)
        if name in (EFFICIENCY, "process_stability")
        or (name.endswith("_mean") and name not in sensor_cols)
    ]


def with_regime_names(
    df: DataFrame, stability: str = STABILITY, waste: str = WASTE_SCORE
) -> DataFrame:
    """Add ``operational_regime_name`` based on each regime's mean scores. Missing score columns default to 0.5."""
    avg_efficiency, avg_stability, avg_waste = (
        F.avg(score_col) if score_col in df.columns else F.lit(0.5)
        for score_col in (EFFICIENCY, stability, waste)
    )
    regime_name = (
        F.when((avg_efficiency > 0.7) & (avg_stability > 0.7), "optimal")
        .when(avg_waste > 0.6, "high_waste")
        .when(avg_efficiency < 0.4, "inefficient")
        .otherwise("normal")
    )
    names = dict(df.groupBy("operational_regime").agg(regime_name).collect())
    name_lookup = F.lit(
        [
            names.get(regime_id, "normal")
            for regime_id in range(max(names, default=0) + 1)
        ]
    )
    return df.withColumn(
        "operational_regime_name", F.get(name_lookup, "operational_regime")
    )


def with_operating_regimes(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    count: int = 4,
    stability: str = STABILITY,
    waste: str = WASTE_SCORE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster the standardized features and add ``operational_regime`` and its name.

    Returns ``df`` unchanged if there are fewer than three features.
    """
    columns = select_regime_features(df) if columns is None else columns
    if len(columns) < _MIN_REGIME_INPUTS:
        return df
    clustered = with_clusters(
        df,
        Moments.of(df, columns).scaler.scaled(),
        count,
        "operational_regime",
        seed=seed,
    )
    return with_regime_names(clustered, stability, waste)
