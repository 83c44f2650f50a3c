"""Pair each document with the next one by id, avoiding a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.session import get_shuffle_partitions


def _find_range_index(lower_bounds: list[int], offset: int = 0) -> Column:
    """Build a binary search expression for the index of the last sorted lower bound that is at most ``doc_id``."""
    if len(lower_bounds) <= 1:
        return F.lit(offset)
    mid = len(lower_bounds) // 2
    left = _find_range_index(lower_bounds[:mid], offset)
    right = _find_range_index(lower_bounds[mid:], offset + mid)
    return F.when(F.col("doc_id") < lower_bounds[mid], left).otherwise(right)


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition by id, copying each partition's first document to the previous partition with wraparound."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    probabilities = [i / num_partitions for i in range(num_partitions)]
    min_id, quantiles = docs.agg(
        F.min("doc_id"),
        F.percentile_approx("doc_id", probabilities, 10 * num_partitions),
    ).first()
    # Quantiles are computed as doubles and may lose precision, so look up each partition's actual minimum id.
    approx_bounds = sorted({min_id or 0, *(quantiles or ())})
    min_ids = (
        docs.withColumn("slice", _find_range_index(approx_bounds))
        .groupBy("slice")
        .agg(F.min("doc_id"))
        .collect()
    )
    lower_bounds = sorted(bound for _, bound in min_ids if bound is not None)
    primary = F.struct(
        _find_range_index(lower_bounds).alias("slice"), F.lit(False).alias("lent")
    )
    replica = F.struct(
        F.pmod(primary["slice"] - 1, max(len(lower_bounds), 1)).alias("slice"),
        F.lit(True).alias("lent"),
    )
    assignments = F.when(
        F.col("doc_id").isin(lower_bounds), F.array(primary, replica)
    ).otherwise(F.array(primary))
    return docs.select("*", F.inline(assignments)).repartitionById(
        max(len(lower_bounds), 1), "slice"
    )


def with_successors(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<name>`` for each of ``columns`` from the next document by id, wrapping from the last to the first.

    ``transform`` runs after repartitioning, so the columns it adds are not shuffled. Null ids sort last.
    """
    window_spec = Window.partitionBy("slice").orderBy(
        "lent", F.asc_nulls_last("doc_id")
    )
    paired = transform(_partition_by_id_range(docs)).withColumns(
        {f"next_{name}": F.lead(name).over(window_spec) for name in columns}
    )
    return paired.filter("not lent").drop("slice", "lent")
