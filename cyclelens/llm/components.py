"""Connected components of a document graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.sources.tables import store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest id reachable through the edges in ``pairs``.

    The smallest id in a component is omitted from the output. Each iteration makes a node's smallest neighbour its
    parent, rewires its other edges to that parent, and halves all paths, so a chain converges in O(log n) iterations
    and the edge count never grows. Minima are aggregated map-side and Spark splits skewed joins, so no task collects
    an entire component. Each iteration is materialized, so losing an executor only recomputes the current one.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("lower")
    )
    edges = store(edges.filter("node != lower"))
    while True:
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        neighbour_parents = parents.select(
            F.col("node").alias("lower"), F.col("parent").alias("above")
        )
        joined = edges.join(parents, "node").join(neighbour_parents, "lower", "left")
        src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "lower")
        is_rewired = (F.col("lower") != F.col("parent")) | F.col("above").isNotNull()
        grouped = joined.groupBy(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
        )
        updated_edges = store(grouped.agg(F.max(is_rewired).alias("moved")))
        edges = updated_edges.filter("node != lower").drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges.toDF("doc_id", "component_id")
