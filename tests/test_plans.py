"""Test that query plans scale: pruned scans, few shuffles and no dependence on executor-local state."""

import re

import pytest

from cyclelens.operators import readings
from cyclelens.operators.rollups import rollup_cycles
from cyclelens.queries import (
    evaluation,
    features,
    labels,
    machining,
    reports,
    telemetry,
)
from cyclelens.sources.tables import load
from tests.helpers import assert_same_rows, physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize(
    "query",
    [
        features.waste_indicators,
        features.equipment_health_features,
        features.waste_risk_scores,
        features.zscore_outlier_flags,
        labels.optimization_targets,
        machining.milling_sample_features,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    result = query(spark, small_dir)
    assert count_shuffles(result) == 0 and not re.search(
        "Python|InArrow|Window|NestedLoop|Cartesian", physical_plan(result)
    )


@pytest.mark.parametrize(
    "query",
    [
        features.rolling_sensor_stats,
        reports.top_waste_cycles,
        telemetry.reading_equipment_stats,
    ],
)
def test_query_uses_one_shuffle(spark, small_dir, query):
    assert count_shuffles(query(spark, small_dir)) == 1


def test_deduplication_and_rollup_share_one_shuffle(spark, small_dir):
    assert (
        count_shuffles(
            rollup_cycles(
                load(spark, small_dir, "telemetry_readings"),
                {"Q_Cell_CycleCount": "pieces"},
            )
        )
        == 1
    )


def test_sensor_catalog_sorts_only_duplicate_readings(spark, monkeypatch):
    ids = (
        spark.range(100)
        .union(spark.range(3))
        .union(spark.range(2).selectExpr("bigint(null)"))
    )
    input_df = ids.selectExpr(
        "id as reading_id", "1L as station_id", "map('load', '1') as sensor_values"
    )
    row_counts = []
    deduplicate = readings.once_per_reading
    monkeypatch.setattr(
        readings,
        "once_per_reading",
        lambda df: row_counts.append(df.count()) or deduplicate(df),
    )
    assert readings.build_sensor_catalog(
        input_df
    ).first().readings == 101 and row_counts == [8]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    calendar_plan = physical_plan(features.calendar_features(spark, small_dir))
    assert (
        "ReadSchema: struct<cycle_id:bigint,started_at:timestamp_ntz>" in calendar_plan
    )
    assert "EqualTo(split_name,test)" in physical_plan(
        evaluation.score_extremes(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query", [machining.milling_run_summary, evaluation.precision_recall_points]
)
def test_results_survive_executor_loss(spark, small_dir, query):
    expected = query(spark, small_dir).collect()
    result = query(spark, small_dir)
    jsc = spark.sparkContext._jsc
    block_manager = jsc.sc().env().blockManager()
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in list(jsc.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, True)
    assert_same_rows(result.collect(), expected)
