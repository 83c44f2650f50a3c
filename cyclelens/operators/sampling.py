"""Exact-size splits, folds and samples that don't depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.skew import skew_aware_join
from cyclelens.operators.statistics import table_stats
from cyclelens.sources.storage import checkpoint

_MAX_SAFE_ID = 2**63 - 2**40


def class_counts(df: DataFrame, label_col: str = "label") -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.agg(
            F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
        ).first()
    )


def _with_random_rank(
    df: DataFrame, stratify_by: str | None, key: str, seed: int, purpose: str
) -> DataFrame:
    """Add each row's 1-based random rank within its class as ``_place``, and the class size as ``_size``."""
    with_sort_key = df.withColumn("_ticket", RandomDraws(seed, (key,)).ticket(purpose))
    class_series = SeriesSpec(["_ticket", key], [stratify_by] if stratify_by else [])
    return class_series.scan(
        with_sort_key, running={"_place": F.lit(1)}, totals={"_size": F.lit(1)}
    ).drop("_ticket")


def split(
    df: DataFrame,
    holdout_fractions: Mapping[str, float],
    stratify_by: str | None = None,
    key: str = "cycle_id",
    seed: int = DEFAULT_SEED,
    train_rank_col: str | None = None,
) -> DataFrame:
    """Add a stratified ``split_name``: each holdout split gets its fraction of every class, and the rest is train.

    Unlike ``randomSplit``, sizes are exact to the nearest row. ``key`` must be unique.
    ``train_rank_col`` names an optional column for each training row's 0-based random rank within its class.
    """
    cutoff, split_cases = F.lit(0), []
    for name, fraction in holdout_fractions.items():
        cutoff += F.floor(F.col("_size") * fraction + 0.5)
        split_cases.append(F.when(F.col("_place") <= cutoff, name))
    split_df = _with_random_rank(df, stratify_by, key, seed, "split").withColumn(
        "split_name", F.coalesce(*split_cases, F.lit("train"))
    )
    if train_rank_col:
        split_df = split_df.withColumn(
            train_rank_col,
            F.when(F.col("_place") > cutoff, F.col("_place") - cutoff - 1),
        )
    return split_df.drop("_place", "_size")


def assign_stratified_folds(
    df: DataFrame,
    num_folds: int,
    stratify_by: str | None = None,
    key: str = "cycle_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign ``fold_no`` round-robin in random order, so each class's fold sizes differ by at most one row."""
    fold_no = ((F.col("_place") - 1) % num_folds).cast("int")
    return (
        _with_random_rank(df, stratify_by, key, seed, "fold")
        .withColumn("fold_no", fold_no)
        .drop("_place", "_size")
    )


def split_with_folds(
    df: DataFrame,
    holdout_fractions: Mapping[str, float],
    stratify_by: str,
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply ``split`` and assign non-test rows to folds, capping the fold count at the minority class size (minimum 2)."""
    split_df = checkpoint(split(df, holdout_fractions, stratify_by, seed=seed))
    non_test_df = split_df.filter("split_name != 'test'")
    num_folds = max(2, min(num_folds, *class_counts(non_test_df, stratify_by)))
    folds_df = assign_stratified_folds(non_test_df, num_folds, stratify_by, seed=seed)
    return folds_df.unionByName(
        split_df.filter("split_name = 'test'"), allowMissingColumns=True
    )


def sample_with_replacement(
    df: DataFrame, num_samples: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows uniformly with replacement and add a 0-based ``sample_no``. Empty input yields no rows."""
    row_count = df.count()
    samples = df.sparkSession.range(num_samples if row_count else 0).toDF("sample_no")
    samples = samples.withColumn(
        "_position",
        RandomDraws(seed, ("sample_no",)).index("source", max(row_count, 1)),
    )
    return skew_aware_join(
        samples, SeriesSpec([key]).number(df, "_position"), ["_position"]
    ).drop("_position")


def generate_unique_id(df: DataFrame, key: str) -> Column:
    """Generate an unused ID per ``sample_no``: above the maximum in ``df``, or below the minimum to avoid overflow."""
    min_id, max_id = (
        bound or 0 for bound in table_stats(df, lowest=F.min(key), highest=F.max(key))
    )
    return (
        max_id + 1 + F.col("sample_no")
        if max_id < _MAX_SAFE_ID
        else min_id - 1 - F.col("sample_no")
    )
