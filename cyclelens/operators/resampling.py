"""Binary class balancing: minority oversampling (SMOTE) and class boundary cleaning (Tomek links).

Points have a unique ``id``, a 0/1 ``label`` and scaled ``features``. They are read several times, so
pass a checkpoint or a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.operators.neighbours import NeighbourIndex, nearest_neighbours
from cyclelens.operators.sampling import (
    class_counts,
    sample_with_replacement,
    generate_unique_id,
)
from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.storage import checkpoint

_MIN_ANOMALIES_TO_CLEAN = 6
# An exact query is replicated to many cells, so fewer, larger cells keep the shuffle small.
_EXACT_CELL_SIZE = 512


def generate_smote_points(
    points: DataFrame, num_samples: int, k: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate points, each between a random point and one of its ``k`` nearest neighbours (Chawla et al. 2002).

    If there is only one input point, it is its own neighbour and is replicated.
    Returns ``num_samples`` rows of ``sample_no, source_id, neighbour_id, gap, features``.
    """
    points = points.select("id", "features")
    k = min(k, points.count() - 1) if num_samples else 0
    if k > 0:
        neighbours = nearest_neighbours(points, k).drop("distance")
    else:
        neighbours = points.selectExpr("id", "1 as rank", "id as neighbour_id")
    draws = RandomDraws(seed, ("sample_no",))
    sources = sample_with_replacement(points, num_samples, "id", seed).withColumns(
        {
            "rank": (draws.index("neighbour", max(k, 1)) + 1).cast("int"),
            "gap": draws.uniform("gap"),
        }
    )
    neighbour_features = points.selectExpr("id as neighbour_id", "features as far_end")
    return skew_aware_join(
        skew_aware_join(sources, neighbours, ["id", "rank"]),
        neighbour_features,
        ["neighbour_id"],
    ).selectExpr(
        "sample_no",
        "id as source_id",
        "neighbour_id",
        "gap",
        "zip_with(features, far_end, (near, far) -> near + gap * (far - near)) as features",
    )


def oversample_minority(
    points: DataFrame, k: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled synthetic points that balance the classes; none if the minority has fewer than two points."""
    normal_count, anomaly_count = class_counts(points)
    minority_label = int(anomaly_count <= normal_count)
    num_samples = (
        abs(normal_count - anomaly_count)
        if min(normal_count, anomaly_count) >= 2
        else 0
    )
    synthetic = generate_smote_points(
        points.filter(F.col("label") == minority_label), num_samples, k, seed
    )
    return synthetic.withColumn("label", F.lit(minority_label))


def append_synthetic_points(points: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Assign unique ids to the synthetic points and append them to ``points``."""
    return points.unionByName(
        synthetic.withColumn("id", generate_unique_id(points, "id")),
        allowMissingColumns=True,
    )


def find_tomek_links(points: DataFrame, exact: bool = False) -> DataFrame:
    """Return each pair of differently labelled mutual nearest neighbours as ``id, partner_id``, in both directions.

    Every link includes a minority point, so only the minority class is queried in full. A majority point is queried
    only if it is a minority point's nearest neighbour. The default approximate search has 99% recall at a
    fixed cost per query; the ``exact`` search has full recall, but may have to compare a query with most points.
    """
    normal_count, anomaly_count = class_counts(points)
    if not (normal_count and anomaly_count):
        return points.selectExpr("id", "id as partner_id").limit(0)
    is_minority = F.col("label") == int(anomaly_count <= normal_count)
    index = (
        NeighbourIndex.build(points, 1, _EXACT_CELL_SIZE)
        if exact
        else NeighbourIndex.build(points, 1)
    )
    search = index.search_exactly if exact else index.search
    candidates = checkpoint(
        search(points.filter(is_minority)).selectExpr(
            "neighbour_id as id", "id as partner_id"
        )
    )
    majority_queries = checkpoint(
        skew_aware_join(
            points.filter(~is_minority),
            candidates.select("id").distinct(),
            ["id"],
            "left_semi",
        )
    )
    reverse_matches = search(majority_queries).selectExpr(
        "id", "neighbour_id as partner_id"
    )
    return reverse_matches.join(
        candidates, ["id", "partner_id"], "left_semi"
    ).selectExpr(
        "inline(array(struct(id, partner_id), struct(partner_id as id, id as partner_id)))"
    )


def mark_tomek_links(points: DataFrame, exact: bool = False) -> DataFrame:
    """Add ``partner_id`` and a ``removed`` flag for the points in a Tomek link (Tomek 1976)."""
    linked = skew_aware_join(points, find_tomek_links(points, exact), ["id"], "left")
    return linked.withColumn("removed", F.col("partner_id").isNotNull())


def rebalance(
    points: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, exact: bool = False
) -> DataFrame:
    """Append synthetic anomalies to match the size of the normal class, and flag Tomek links as ``removed``.

    A single anomaly is replicated; two or more are interpolated. Tomek links are flagged only with six or more.
    """
    normal_count, anomaly_count = class_counts(points)
    if not anomaly_count:
        raise ValueError("a training set without anomalies can't be rebalanced")
    synthetic = generate_smote_points(
        points.filter("label = 1"), max(normal_count - anomaly_count, 0), k, seed
    )
    balanced = checkpoint(
        append_synthetic_points(points, synthetic.withColumn("label", F.lit(1)))
    )
    if anomaly_count < _MIN_ANOMALIES_TO_CLEAN:
        return balanced.withColumn("removed", F.lit(False))
    return mark_tomek_links(balanced, exact).drop("partner_id")
