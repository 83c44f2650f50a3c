"""Tests for the sample pool shared by the isolation forests of all folds."""

from pyspark.sql import functions as F

from cyclelens.functions.draws import RandomDraws
from cyclelens.ml import isolation
from tests.helpers import physical_plan


def test_samples_rows_per_tree_without_higher_order_functions(spark):
    points = spark.range(300).selectExpr("id", "array(double(id)) as features")
    draws = RandomDraws(7, ("id",))
    assigned_trees = F.filter(
        F.expr("sequence(0, 9)"), lambda tree: draws.within(tree).uniform("tree") < 0.2
    )
    expected = (
        points.filter(draws.uniform("pool") < 0.5)
        .select(F.explode(assigned_trees), "features")
        .collect()
    )
    sampled_df = isolation._sample_rows_per_tree(points, 10, 0.5, 0.2, 7)
    assert "lambdafunction" not in physical_plan(sampled_df)
    assert expected and sorted(
        sampled_df.select("tree", "features").collect()
    ) == sorted(expected)
