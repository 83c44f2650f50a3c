"""Tests for exact distinct counts on columns whose values span many buckets."""

from cyclelens.operators import profiling
from tests.helpers import physical_plan


def test_counts_distinct_doubles_exactly_without_explode(spark, monkeypatch):
    monkeypatch.setattr(profiling, "_VALUES_PER_BUCKET", 100)
    edge_case_expr = "array(0D, double('-0.0'), double('nan'), -double('nan'), double('inf'), null)[int(id % 6)] as odd"
    df = spark.range(1200, numPartitions=3).selectExpr(
        "id % 700 / 3 as many", edge_case_expr, "double(null) as empty"
    )
    profile = profiling.profile_columns(df)
    assert "Generate" not in physical_plan(profile)
    counts = {
        row.column_name: (row.n_missing, row.n_unique) for row in profile.collect()
    }
    assert counts == {"many": (0, 700), "odd": (200, 4), "empty": (1200, 1)}
