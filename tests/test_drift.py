"""Tests for Kolmogorov-Smirnov drift detection between training data and new data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclelens.functions.numeric import rounded
from cyclelens.operators.drift import (
    compare_distributions,
    detect_input_drift,
    station_drift,
)
from cyclelens.queries import models, models_sql
from cyclelens.sources.tables import literal_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    paths_for_large_data,
    physical_plan,
)


def test_drift_handles_ties_missing_values_and_floating_point_error(spark):
    schema = "a double, b double, c double, d double"
    nan = float("nan")
    train = literal_table(
        spark,
        [(1, 0.3, 5, None), (2, 0.3, 6, None), (2, nan, 8, None), (4, None, 9, None)],
        schema,
    )
    new = literal_table(
        spark,
        [(2, 0.1 + 0.2, 1), (3, float("inf"), 1), (5, None, 1)],
        "a double, b double, d double",
    )
    expected = [
        ("a", 4, 3, 2.0, 3.0, 3 / 4 - 1 / 3, False, False),
        ("b", 2, 1, 0.3, 0.3, 0.0, False, False),
        ("c", 4, 0, 7.0, None, None, None, False),
        ("d", 0, 3, None, 1.0, None, None, False),
        ("e", 0, 0, None, None, None, None, False),
    ]
    assert_same_rows(detect_input_drift(train, new, list("abcde")).collect(), expected)


def test_detects_injected_drift_without_false_positives(spark, as_if_huge):
    rng = np.random.default_rng(3)

    def sample(size):
        values = {
            name: rng.normal(size=size).round(4)
            for name in ("steady", "shifted", "spread", "nudged")
        }
        return pd.DataFrame(
            values
            | {"mostly zero": rng.random(size).round(2) * (rng.random(size) < 0.3)}
        )

    train, new = sample(9000), sample(4001).eval(
        "shifted = shifted + 0.4\nspread = 2 * spread\nnudged = nudged + 0.15"
    )
    new = new.round(4)
    drift = (
        detect_input_drift(*map(spark.createDataFrame, (train, new)), list(train))
        .toPandas()
        .set_index("measure")
    )
    for name in train:
        grid = np.union1d(train[name], new[name])
        ecdfs = [
            np.searchsorted(np.sort(pdf[name]), grid, side="right") / len(pdf)
            for pdf in (train, new)
        ]
        expected = (
            train[name].median(),
            new[name].median(),
            np.abs(ecdfs[0] - ecdfs[1]).max(),
        )
        assert drift.loc[
            name, ["train_median", "new_median", "ks_distance"]
        ].tolist() == pytest.approx(expected)
    assert (
        set(drift.index[drift.drifted]) == {"shifted", "spread"} and drift.retrain.all()
    )


def test_detects_faults_at_low_volume_stations_without_false_positives(
    spark, as_if_huge
):
    rng = np.random.default_rng(4)

    def sample(rows_per_station):
        stations = np.repeat(list(rows_per_station), list(rows_per_station.values()))
        readings = {
            name: (stations + rng.normal(size=len(stations))).round(2)
            for name in ("heat", "load")
        }
        return pd.DataFrame({"station_id": stations, **readings})

    train = sample({1: 3000, 2: 200, 3: 200, 4: 50})
    new = sample({1: 1500, 2: 80, 3: 80, 5: 10})
    new.loc[new.station_id == 2, "heat"] = 2.0
    new.loc[new.station_id == 3, "load"] = np.nan
    drift = station_drift(
        *map(spark.createDataFrame, (train, new)), ["heat", "load"]
    ).collect()
    assert sorted(row.station_id for row in drift) == [1, 1, 2, 2, 3, 3, 5, 5]
    assert [row[:2] for row in drift if row.drifted] == [(2, "heat")]
    assert [row[:2] for row in drift if row.silent] == [(3, "load")]
    for row in drift:
        samples = [
            np.sort(pdf[pdf.station_id == row.station_id][row.measure].dropna())
            for pdf in (train, new)
        ]
        assert [row.train_values, row.new_values] == list(map(len, samples))
        ecdfs = [
            np.searchsorted(vals, np.union1d(*samples), side="right") / len(vals)
            for vals in samples
            if len(vals)
        ]
        assert row.ks_distance == (
            pytest.approx(np.ptp(ecdfs, axis=0).max()) if len(ecdfs) == 2 else None
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_station_input_drift_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        models.station_input_drift(spark, data_dir),
        models_sql.STATION_INPUT_DRIFT,
        data_dir,
    )


def test_small_group_path_avoids_windows_and_matches_large_group_path(spark):
    columns = [f"m{i}" for i in range(10)]
    exprs = (
        f"if(id % 11 = {i}, null, pmod(xxhash64(id, {i}), 40) / 7D) as m{i}"
        for i in range(9)
    )
    df = spark.range(400).selectExpr(
        "id", "nullif(id % 4, 3) as station_id", *exprs, "double('inf') as m9"
    )
    train = df.where("id < 250")
    new = df.where("id >= 250 and id % 4 > 0").drop("m2")
    small_result = compare_distributions(train, new, columns, keys=["station_id"])
    assert "Window" not in physical_plan(small_result)
    with paths_for_large_data(spark):
        large_result = compare_distributions(
            train, new, columns, keys=["station_id"]
        ).collect()
    assert len(large_result) == 4 * 9 and sorted(
        small_result.collect(), key=str
    ) == sorted(large_result, key=str)


@pytest.mark.parametrize("decimals", [6, 9])
def test_fast_rounding_matches_spark_round(spark, decimals):
    midpoints = f"(id - 9999.5D) / 1e{decimals}"
    mixed_scale = "xxhash64(id) / pow(10, id % 32)"
    df = spark.range(20_000).selectExpr(
        f"explode(array({midpoints}, {mixed_scale}, 1e308, double('nan'), null)) as x"
    )
    actual, expected = (
        round_fn(F.col("x"), decimals).cast("string") for round_fn in (rounded, F.round)
    )
    assert df.where(~actual.eqNullSafe(expected)).isEmpty()
