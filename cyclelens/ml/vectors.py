"""Feature vector preparation for reproducible MLlib training."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR_COL = "_vector"
_SMALL_TASK_ROWS = 8_000
_LARGE_TASK_ROWS = 200_000
_SMALL_TASKS = 8


def with_vector(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add the feature array as an MLlib vector column."""
    return df.withColumn(VECTOR_COL, array_to_vector(F.col(features_col)))


@contextmanager
def training_vectors(points: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Yield the points with ``features`` converted to a vector, cached until the context exits.

    MLlib's random sampling depends on partition and row position. Partitioning and sorting by ``id`` alone
    makes a fit independent of input order and cluster configuration, and lets a lost partition be recomputed
    deterministically.
    """
    num_partitions = max(
        1,
        min(math.ceil(row_count / _SMALL_TASK_ROWS), _SMALL_TASKS),
        math.ceil(row_count / _LARGE_TASK_ROWS),
    )
    vectors = with_vector(
        points.repartition(num_partitions, "id").sortWithinPartitions("id")
    ).drop("features")
    try:
        yield vectors.persist()
    finally:
        vectors.unpersist()
