"""Test exact quantiles when a task receives its rows in multiple batches."""

import numpy as np
from pyspark.sql import functions as F

from cyclelens.operators import quantiles


def test_batches_are_merged_up_to_size_limit_and_ranks_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_BATCH_VALUES", 80_000)
    df = spark.range(0, 95_000, 1, 1).selectExpr(
        "id", "double(id * 7919 % 100003) as a", "double(null) as b"
    )
    subsets = [F.lit(True), F.col("id") >= 90_000]
    values = np.arange(95_000) * 7919 % 100_003
    assert (
        quantiles._sketch_columns(quantiles._Scan.of(df, ["a", "b"], subsets))[
            0
        ].batches
        == 3
    )
    actual = quantiles.order_statistics(
        df, ["a", "b"], lambda _, count: (0, count // 3, count - 1), subsets
    )
    for stats, ordered in zip(actual, (np.sort(values), np.sort(values[90_000:]))):
        assert stats["a"].at_rank == {
            rank: ordered[rank] for rank in (0, len(ordered) // 3, len(ordered) - 1)
        }
        assert stats["b"] == quantiles.ColumnOrderStats(len(ordered), 0, {})


def test_columns_per_task_stay_below_sort_based_aggregation_threshold(spark):
    columns = [f"m{i}" for i in range(40)]
    df = spark.range(0, 200, 1, 2).selectExpr(
        "id", *(f"double(id + {i}) as m{i}" for i in range(40))
    )
    subsets = [F.col("id") >= min_id for min_id in range(7)]
    sampled_df = spark.range(2 * 280).selectExpr("id % 280 as column_no")
    partitioned_df = quantiles._repartition_by_column(
        sampled_df, quantiles._Scan.of(df, columns, subsets).column_count
    )
    per_task = (
        partitioned_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("column_no"))
        .collect()
    )
    assert (
        sum(count for _, count in per_task) == 280
        and max(count for _, count in per_task) < 128
    )
    actual = quantiles.order_statistics(df, columns, lambda _, count: (0, 50), subsets)
    for min_id, stats in enumerate(actual):
        expected = [{0: min_id + i, 50: min_id + i + 50} for i in range(40)]
        assert [column_stats.at_rank for column_stats in stats.values()] == expected
