"""Detect hot-key shingles, which occur in so many documents that they would overload a single task.

They only affect partitioning and the order in which shingles are probed. Results do not depend on which are detected.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import run_bounds

# At 16 bytes per entry, this caps the broadcast at 4 MiB.
_MAX_COMMON_SHINGLES = 1 << 18
_MIN_COUNT_PER_CHUNK = 4


def find_common_in_chunk(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent hashes in one corpus chunk, as signed integers, and their counts."""
    sorted_hashes = np.sort(hashes)
    frequent = sorted_hashes[_MIN_COUNT_PER_CHUNK - 1 :]
    frequent = frequent[frequent == sorted_hashes[: len(frequent)]]
    bounds = run_bounds(frequent)
    return (
        frequent[bounds[:-1]].view(np.int64),
        np.diff(bounds) + _MIN_COUNT_PER_CHUNK - 1,
    )


def broadcast_common(chunk_counts: DataFrame, min_count: int) -> Broadcast:
    """Sum ``occurrences`` per ``common`` hash and broadcast the most frequent as (hashes, counts), sorted by hash."""
    entries = chunk_counts.select(F.inline(F.arrays_zip("common", "occurrences")))
    totals = (
        entries.groupBy("common")
        .agg(F.sum("occurrences").alias("total"))
        .filter(F.col("total") >= min_count)
    )
    top = (
        totals.orderBy(F.desc("total"), "common").limit(_MAX_COMMON_SHINGLES).toArrow()
    )
    hashes = top["common"].to_numpy().view(np.uint64)
    counts = top["total"].to_numpy()
    order = np.argsort(hashes)
    return chunk_counts.sparkSession.sparkContext.broadcast(
        (hashes[order], counts[order])
    )
