"""Edge-case tests for column expressions."""

import math
import re
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclelens.functions.draws import RandomDraws
from cyclelens.functions.numeric import Bins, at_most, weighted_mean
from cyclelens.functions.rowwise import (
    array_variance,
    row_max,
    row_mean,
    row_sum,
    with_row_variances,
)
from cyclelens.functions.text import normalize_column_names, parse_number, trim_unicode
from cyclelens.functions.times import (
    clock_minute,
    parse_time,
    periods_between,
    time_literal,
)
from cyclelens.sources.tables import literal_table
from tests.helpers import assert_same_rows


def apply_column_function(spark, function, values, dtype):
    return [
        row[0]
        for row in literal_table(spark, zip(values), f"x {dtype}")
        .select(function(F.col("x")))
        .collect()
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E+3": 1000.0,
        "\t3\n": 3.0,
    }
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "12,5",
        "1 2",
        "１",
        ".",
        "e5",
        "1e",
    ]
    parsed = apply_column_function(
        spark, lambda _: parse_number("x"), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_matches_decimal_grammar_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07.+-eEdfx N", repeat=length)
    ]
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    expected = [
        float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    ]
    assert (
        apply_column_function(spark, lambda _: parse_number("x"), texts, "string")
        == expected
    )


def test_parse_time_normalizes_to_utc(spark):
    same_instant = ["2025-03-09T02:30:00", "2025-03-09 02:30:00Z"]
    same_instant += ["2025-03-09T04:30:00+02:00", "2025-03-08T23:00:00-03:30"]
    assert (
        apply_column_function(spark, parse_time, same_instant, "string")
        == [datetime(2025, 3, 9, 2, 30)] * 4
    )
    assert apply_column_function(
        spark, parse_time, ["2024-02-29T00:00:00.1234567-00:30"], "string"
    ) == [datetime(2024, 2, 29, 0, 30, 0, 123456)]


def test_parse_time_returns_null_for_invalid_or_partial_timestamps(spark):
    texts = [
        "2025-02-29T00:00:00",
        "2025-03-04T24:00:00",
        "2025-03-04T10:00:60",
        "0000-01-01 00:00:00",
        "2025-03-04",
    ]
    texts += [
        "2025-03-04T10:00",
        "2025-03-04T10:00:00\n",
        "2025-03-04T10:00:00+25:00",
        "2025-3-4T10:00:00",
        "",
        None,
    ]
    assert apply_column_function(spark, parse_time, texts, "string") == [None] * len(
        texts
    )


def test_periods_are_floored_with_microsecond_precision(spark):
    origin = time_literal(datetime(1969, 12, 31, 23, 59, 30))
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 29, 999999),
        datetime(1970, 1, 1, 0, 0, 30),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 29))
    assert apply_column_function(
        spark, lambda x: periods_between(origin, x, 60), timestamps, "timestamp_ntz"
    ) == [0, 1, -1]
    assert apply_column_function(
        spark, clock_minute, timestamps[2:], "timestamp_ntz"
    ) == [datetime(1969, 12, 31, 23, 59)]


def test_bins_are_left_open(spark):
    bins = Bins((0, 1, 2), ("low", "high"))
    values = [-1.0, 0.0, 1e-12, 1.0, 1 + 1e-12, 2.0, 2.1, None]
    assert apply_column_function(spark, bins, values, "double") == [
        None,
        None,
        "low",
        "low",
        "high",
        "high",
        None,
        None,
    ]
    assert apply_column_function(
        spark, lambda x: bins(x, include_lowest=True), values[:2], "double"
    ) == [None, "low"]
    with pytest.raises(ValueError, match="rising edges"):
        Bins((0, 2, 1), ("a", "b"))


def test_at_most_and_weighted_mean_propagate_nulls(spark):
    assert apply_column_function(
        spark, lambda x: at_most(x, 1.0), [0.5, 3.0, None], "double"
    ) == [0.5, 1.0, None]
    assert apply_column_function(
        spark,
        lambda x: weighted_mean([(x, 0.5), (F.lit(1), 1.5)]),
        [3.0, None],
        "double",
    ) == [1.5, None]


def test_row_statistics_skip_nulls(spark):
    columns = ["a", "b.c", "d"]
    rows = [
        (1.0, 2.0, 6.0),
        (0.1, 0.1, 0.1),
        (1e9 + 1, None, 1e9 + 3),
        (-4.0, None, None),
        (None, None, None),
    ]
    df = with_row_variances(
        literal_table(spark, rows, "a double, `b.c` double, d double"),
        {"variance": columns},
    )
    result = df.select(
        row_sum(columns), row_mean(columns), row_max(columns), "variance"
    ).collect()
    assert [tuple(row) for row in result] == [
        (9.0, 3.0, 6.0, 7.0),
        (pytest.approx(0.3), pytest.approx(0.1), 0.1, 0.0),
        (2e9 + 4, 1e9 + 2, 1e9 + 3, 2.0),
        (-4.0, -4.0, -4.0, None),
        (0.0, None, None, None),
    ]


def test_array_variance_is_null_with_too_few_values(spark):
    arrays = [[1.0, 2.0, 6.0], [0.1, 0.1, 0.1], [5.0], [], None]
    assert apply_column_function(
        spark, lambda _: array_variance("x"), arrays, "array<double>"
    ) == [7.0, 0.0, None, None, None]
    assert apply_column_function(
        spark, lambda _: array_variance("x", ddof=0), arrays[2:], "array<double>"
    ) == [0.0, None, None]


def test_trim_unicode_strips_only_leading_and_trailing_whitespace(spark):
    assert apply_column_function(
        spark, trim_unicode, ["\N{EM SPACE}\ty e\xa0\n"], "string"
    ) == ["y e"]


def test_normalize_column_names_avoids_collisions():
    names = normalize_column_names(["Oil Load", "oil.load", "", "Time"], taken=["time"])
    assert names == ["oil_load", "oil_load_2", "unnamed", "time_2"]


def test_random_draws_match_distribution_and_are_independent_of_partitioning(spark):
    draws = RandomDraws(42, ("id",))
    columns = [
        draws.uniform("a", 2, 4),
        draws.normal("a"),
        draws.normal("b"),
        RandomDraws(43, ("id",)).normal("a"),
    ]
    values = spark.range(20_000).select(*columns).toPandas().to_numpy()
    assert values.mean(axis=0) == pytest.approx([3, 0, 0, 0], abs=0.03)
    assert values.std(axis=0) == pytest.approx([2 / math.sqrt(12), 1, 1, 1], abs=0.03)
    assert np.corrcoef(values.T) == pytest.approx(np.eye(4), abs=0.03)
    assert (
        spark.range(20_000)
        .repartition(3)
        .orderBy("id")
        .select(*columns)
        .toPandas()
        .to_numpy()
        == values
    ).all()


@pytest.mark.parametrize(
    "other",
    [[(1, 2.001)], [(1, None)], [(2, 2.0)], [(1, 2.0), (1, 2.0)], [(1, math.nan)]],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
