"""Column profiling: data types, null counts, cardinality, quantiles and column families."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import double_array, quoted
from cyclelens.functions.text import is_missing, parse_number
from cyclelens.operators.columns import FEATURE_FAMILIES, LABEL_FAMILIES
from cyclelens.operators.statistics import column_moments, melt, with_column_names
from cyclelens.sources.tables import literal_table

# Percentiles used for scaling, the high-waste cohort and the maintenance limits.
ALARM_PERCENTILES = (25, 50, 75, 80, 85)
_FLOATS = ("double", "float")
_INTEGERS = ("bigint", "int", "smallint", "tinyint")
_VALUES_PER_BUCKET = 500_000
# Fibonacci hashing multiplier (2 ** 64 over the golden ratio): an odd constant that spreads values evenly.
_MIXER = 0x9E3779B97F4A7C15


def _infer_column_kind() -> Column:
    dtype = F.col("dtype")
    return (
        F.when(dtype.isin(*_INTEGERS) & (F.col("n_values") == 2), "binary")
        .when(dtype == "string", "categorical")
        .when(dtype.isin(*_FLOATS), "continuous")
        .otherwise("other")
    )


def _profile_doubles(df: DataFrame, cells: dict[int, str]) -> DataFrame:
    """Count rows, nulls and distinct values of high-cardinality columns, shuffling values as hash-bucketed arrays."""
    n_buckets = max(1, math.ceil(df.count() / _VALUES_PER_BUCKET))

    def bucket_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_first_bucket = np.arange(n_buckets) == 0
        for batch in batches:
            for idx, column in zip(cells, batch.columns):
                # Normalize signed zeros and NaNs to match Spark's grouping semantics.
                values = np.unique(column.drop_null().to_numpy() + 0.0)
                values[np.isnan(values)] = np.nan
                bucket_ids = (
                    (values.view(np.uint64) * _MIXER >> 32) % n_buckets
                ).astype(np.min_scalar_type(n_buckets))
                offsets = np.append(
                    0, np.bincount(bucket_ids, minlength=n_buckets).cumsum()
                ).astype(np.int32)
                arrays = {
                    "column_no": np.full(n_buckets, idx, np.int32),
                    "bucket": np.arange(n_buckets),
                }
                arrays |= {
                    "n_rows": is_first_bucket * len(column),
                    "n_missing": is_first_bucket * column.null_count,
                }
                arrays["cells"] = pa.ListArray.from_arrays(
                    offsets, values[np.argsort(bucket_ids, kind="stable")]
                )
                yield pa.record_batch(arrays)

    def count_bucket(group: pa.Table) -> pa.Table:
        sums = {name: [pc.sum(group[name]).as_py()] for name in ("n_rows", "n_missing")}
        n_distinct = len(np.unique(pc.list_flatten(group["cells"]).to_numpy()))
        return pa.table(
            {"column_no": group["column_no"][:1], **sums, "n_values": [n_distinct]}
        )

    count_ddl = "n_rows bigint, n_missing bigint"
    doubles = df.selectExpr(*(f"{expr} as _{idx}" for idx, expr in cells.items()))
    bucketed = doubles.mapInArrow(
        bucket_values, f"column_no int, bucket bigint, {count_ddl}, cells array<double>"
    )
    counts = bucketed.groupBy("column_no", "bucket").applyInArrow(
        count_bucket, f"column_no int, {count_ddl}, n_values bigint"
    )
    totals = counts.groupBy("column_no").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    return totals.withColumn("n_unique", F.expr("n_values + int(n_missing > 0)"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, kind, null count, completeness and exact distinct count (null counts as a value).

    Counts are pre-aggregated by column and value, so a column of any cardinality is distributed across all tasks.
    """

    def profile_strings(cells: dict[int, str]) -> DataFrame:
        structs = ", ".join(
            f"struct({idx} as column_no, {expr} as value)"
            for idx, expr in cells.items()
        )
        value_counts = (
            df.selectExpr(f"inline(array({structs}))")
            .groupBy("column_no", "value")
            .count()
        )
        return value_counts.groupBy("column_no").agg(
            F.sum("count").alias("n_rows"),
            F.expr("sum(if(value is null, count, 0))").alias("n_missing"),
            F.count("*").alias("n_unique"),
            F.count("value").alias("n_values"),
        )

    doubles, strings = {}, {}
    for idx, (name, dtype) in enumerate(df.dtypes):
        if dtype in _FLOATS:
            doubles[idx] = f"double({quoted(name)})"
        else:
            strings[idx] = f"string({quoted(name)})"
    profiles = ([_profile_doubles(df, doubles)] if doubles else []) + (
        [profile_strings(strings)] if strings else []
    )
    counts = reduce(DataFrame.unionByName, profiles)
    schema_df = literal_table(
        df.sparkSession,
        [(idx, name, dtype) for idx, (name, dtype) in enumerate(df.dtypes)],
        "column_no int, column_name string, dtype string",
    )
    return (
        schema_df.join(counts, "column_no", "left")
        .fillna(0)
        .withColumns(
            {
                "kind": _infer_column_kind(),
                "completeness": 1 - F.try_divide("n_missing", "n_rows"),
            }
        )
        .select("column_name", "dtype", "kind", "n_missing", "n_unique", "completeness")
    )


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """Infer each column's ``kind``. Only integer columns are profiled, as the schema determines the rest."""
    int_cols = [name for name, dtype in df.dtypes if dtype in _INTEGERS]
    non_int_rows = [
        (name, dtype, None) for name, dtype in df.dtypes if dtype not in _INTEGERS
    ]
    schema_df = literal_table(
        df.sparkSession,
        non_int_rows,
        "column_name string, dtype string, n_values bigint",
    )
    kinds = schema_df.select("column_name", _infer_column_kind().alias("kind"))
    return (
        kinds.union(
            profile_columns(df.select(*map(quoted, int_cols))).select(kinds.columns)
        )
        if int_cols
        else kinds
    )


def column_families(df: DataFrame) -> DataFrame:
    """Return one row per column and matching feature or label family. Unmatched columns get the ``input`` role."""
    rows = []
    for name in df.columns:
        features = [
            family
            for family, keywords in FEATURE_FAMILIES.items()
            if any(kw in name for kw in keywords)
        ]
        labels = [family for family, names in LABEL_FAMILIES.items() if name in names]
        families = [
            *(("feature", family) for family in features),
            *(("label", family) for family in labels),
        ]
        rows += [
            (role, family, name) for role, family in families or [("input", "other")]
        ]
    return literal_table(
        df.sparkSession, rows, "role string, family string, column_name string"
    )


def family_catalog(df: DataFrame) -> DataFrame:
    """Join each column's profile to the families it belongs to."""
    catalog = column_families(df).join(profile_columns(df), "column_name")
    return catalog.select(
        "role",
        "family",
        "column_name",
        "dtype",
        "kind",
        "n_missing",
        "n_unique",
        "completeness",
    )


def coerce_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Cast string columns to double when every value is numeric or missing. Other columns are unchanged."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    if not string_cols:
        return df
    error_counts = (
        F.count_if(~is_missing(F.col(quoted(name))) & parse_number(name).isNull())
        for name in string_cols
    )
    numeric_cols = [
        name
        for name, count in zip(string_cols, df.agg(*error_counts).first())
        if not count
    ]
    return df.withColumns({name: parse_number(name) for name in numeric_cols})


def screen_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flag columns with at least two distinct values as usable model features, and index them in ``feature_no``."""
    moments = {row.column_no: row for row in column_moments(df, columns).collect()}
    rows, n_selected = [], 0
    for idx, name in enumerate(columns):
        count = moments[idx].value_count if idx in moments else 0
        has_variance = count > 1 and moments[idx].low < moments[idx].high
        variance = moments[idx].squares / (count - 1) if count > 1 else None
        rows.append(
            (name, count, variance, has_variance, n_selected if has_variance else None)
        )
        n_selected += has_variance
    schema = "measure string, value_count bigint, value_variance double, kept boolean, feature_no int"
    return literal_table(df.sparkSession, rows, schema)


def audit_model_inputs(models: DataFrame, cycles: DataFrame) -> DataFrame:
    """Report whether each saved detector's input features exist in ``cycles``, and how many values need imputing."""
    double_cols = [name for name, dtype in cycles.dtypes if dtype == "double"]
    n_rows, *value_counts = cycles.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in double_cols)
    ).first()
    null_counts = literal_table(
        cycles.sparkSession,
        [(name, n_rows - count) for name, count in zip(double_cols, value_counts)],
        "feature string, gaps bigint",
    )
    inputs = (
        models.select(
            "model_id", F.posexplode("feature_columns").alias("feature_no", "feature")
        )
        .filter("feature != 'iso_score'")
        .groupBy("model_id", "feature")
        .agg(F.min("feature_no").alias("feature_no"))
    )
    return inputs.join(F.broadcast(null_counts), "feature", "left").select(
        "model_id",
        "feature",
        "feature_no",
        F.col("gaps").isNotNull().alias("available"),
        F.coalesce("gaps", F.lit(n_rows)).alias("values_to_fill"),
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = ALARM_PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each column's quantiles in a single scan, with a relative rank error of at most ``1 / accuracy``."""
    probs = double_array(percent / 100 for percent in percentiles)
    quantiles = (
        melt(df, columns)
        .groupBy("column_no")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", probs, accuracy).alias("estimates"),
        )
    )
    return (
        with_column_names(quantiles, columns)
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "quantile_pct")
        )
        .selectExpr(
            "measure", "quantile_pct", "value_count", "estimates[place] as estimate"
        )
        .fillna({"value_count": 0})
    )


def approx_cardinality(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], precision: int = 13
) -> DataFrame:
    """Return exact counts, a HyperLogLog distinct count and a constant-value flag (``stuck``) per group and column.

    The HyperLogLog estimate's standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    summary_exprs = (
        f"""struct(
            count({name}) as value_count,
            count(*) - count({name}) as n_missing,
            hll_sketch_estimate(hll_sketch_agg(if({name} is null, null, xxhash64({name} + 0D)), {precision}))
                as distinct_estimate,
            count({name}) > 1 and min({name}) = max({name}) as stuck)"""
        for name in map(quoted, columns)
    )
    per_group = df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(summary_exprs)})").alias("summaries")
    )
    name_lookup = literal_table(
        df.sparkSession, enumerate(columns), "column_no int, measure string"
    )
    per_column = per_group.select(
        *keys, F.posexplode("summaries").alias("column_no", "summary")
    )
    return per_column.join(F.broadcast(name_lookup), "column_no").select(
        *keys, "measure", "summary.*"
    )
