"""Joins and rankings that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cyclelens.functions.sql_text import quoted
from cyclelens.session import get_shuffle_partitions
from cyclelens.sources.storage import checkpoint

# Spark config keys and defaults for the broadcast and hot key thresholds.
_BROADCAST_LIMIT = ("spark.cyclelens.maxBroadcastBytes", str(64 << 20))
_HOT_KEY_ROWS = ("spark.cyclelens.heavyKeyRows", "5000")
_CELL_BYTES = 16


def build_hot_key_filter(
    df: DataFrame, keys: Sequence[str], max_keys: int | None = None, scale: int = 1
) -> Column | None:
    """Return a predicate matching hot keys (those with too many rows for one task), or None if there are none.

    Selects at most ``max_keys`` keys, by default the shuffle partition count. Any key excluded by this cap has at most
    ``1 / max_keys`` of the rows, which is no more than one task's share. ``scale`` multiplies the configured
    threshold, for operations that are cheap per row.
    """
    spark = df.sparkSession
    key_hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    key_counts = df.groupBy(F.expr(key_hash_sql).alias("key")).count()
    hot_keys = key_counts.filter(
        F.col("count") > scale * int(spark.conf.get(*_HOT_KEY_ROWS))
    ).orderBy(F.desc("count"), "key")
    in_list = ", ".join(
        f"{row.key}L"
        for row in hot_keys.limit(max_keys or get_shuffle_partitions(spark)).collect()
    )
    return F.expr(f"{key_hash_sql} in ({in_list})") if in_list else None


def _variable_size_sql(field: StructField) -> str | None:
    name, dtype = quoted(field.name), field.dataType
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"coalesce(8L * array_size({name}), 0)"
    if isinstance(dtype, (StringType, ArrayType, MapType, StructType)):
        return f"coalesce(2L * octet_length(string({name})), 0)"
    return None


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it fits within the configured broadcast limit."""
    max_bytes = int(df.sparkSession.conf.get(*_BROADCAST_LIMIT))
    size_exprs = [
        f"{_CELL_BYTES * (len(df.columns) + 1)}L",
        *filter(None, map(_variable_size_sql, df.schema)),
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= max_bytes
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    The lookup table is broadcast if its estimated size is small enough. Otherwise only its hot key rows
    are broadcast, provided they fit, and the evenly distributed remainder uses a shuffle join. This avoids sending
    all rows of a hot key to one task. ``how`` is inner, left, left_semi or left_anti; join key types must match.
    """
    join_keys = list(join_keys)
    lookup_df = checkpoint(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    is_hot_key = build_hot_key_filter(df, join_keys)
    if is_hot_key is None:
        return df.join(lookup_df, join_keys, how)
    hot_lookup_df = lookup_df.filter(is_hot_key)
    if can_broadcast(hot_lookup_df):
        hot_lookup_df = F.broadcast(hot_lookup_df)
    non_skewed_df = df.filter(~is_hot_key).join(
        lookup_df.filter(~is_hot_key), join_keys, how
    )
    return non_skewed_df.unionByName(
        df.filter(is_hot_key).join(hot_lookup_df, join_keys, how)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ``keys`` is empty, with a 1-based rank in ``rank_col``.

    Each task keeps only ``n`` rows per group before the shuffle, so a skewed group is
    never sent to a single task in full.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
