"""Feature selection by mutual information with a target."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import double_array, double_literal, quoted
from cyclelens.operators.quantiles import exact_quantiles
from cyclelens.operators.statistics import melt
from cyclelens.sources.tables import literal_table

# A histogram bucket spans 1/256 of an octave, so its values differ by less than 0.3%.
_BUCKETS_PER_OCTAVE = 256


def _compute_bin_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, Row]:
    """Compute each column's ``mean`` and the quantile bin ``edges`` of its mean-imputed values in a single scan.

    An edge is the maximum value in the histogram bucket containing the quantile. A column is flagged ``coarse`` if a
    bucket with multiple distinct values holds more than half a bin's rows. Empty input returns an empty dict.
    """
    value, row_count = F.col("value"), F.col("rows")
    bucket_key = F.signum(value).alias("sign"), F.floor(
        F.log2(F.abs(value)) * _BUCKETS_PER_OCTAVE
    ).alias("step")
    aggs = map(
        F.expr,
        (
            "count(*) as rows",
            "sum(value) as sum",
            "min(value) as low",
            "max(value) as high",
        ),
    )
    buckets = melt(df, columns).groupBy("column_no", *bucket_key).agg(*aggs)
    window = Window.partitionBy("column_no")
    mean = F.try_divide(
        F.sum("sum").over(window),
        F.sum(F.when(F.col("low").isNotNull(), row_count)).over(window),
    )
    clamped = F.least(
        F.greatest(mean, F.min("low").over(window)), F.max("high").over(window)
    )
    buckets = buckets.withColumns(
        {
            "mean": F.coalesce(clamped, F.lit(0.0)),
            "total": F.sum(row_count).over(window),
        }
    )
    buckets = buckets.withColumn("top", F.coalesce("high", "mean"))
    buckets = buckets.withColumn(
        "through", F.sum(row_count).over(window.orderBy("top"))
    )
    edges = (
        F.expr(f"min(if(through * {bins} > (total - 1) * {i}, top, null))")
        for i in range(1, bins)
    )
    is_coarse = F.expr(
        f"count_if(low < high and rows * {2 * bins} > total) > 0 as coarse"
    )
    edges_df = buckets.groupBy("column_no").agg(
        F.max("mean").alias("mean"), F.array(*edges).alias("edges"), is_coarse
    )
    return {columns[row.column_no]: row for row in edges_df.collect()}


def mutual_information(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    bins: int = 10,
    exact: bool = False,
) -> list[float]:
    """Estimate each mean-imputed column's mutual information with the target, in nats, over all labelled rows.

    Features and target are binned by quantile, so equal values share a bin and the result is deterministic. Bin edges
    come from a fine-grained histogram; the extra scans for exact quantiles run only for columns it can't resolve, or
    for all columns if ``exact`` is set. Partial aggregation leaves at most ``bins`` squared counts per column before
    the shuffle.
    """
    labelled_df = df.filter(F.col(target).isNotNull())
    if not (histograms := _compute_bin_edges(labelled_df, [*columns, target], bins)):
        return [0.0] * len(columns)
    means = (
        (quoted(name), double_literal(histogram.mean))
        for name, histogram in histograms.items()
    )
    imputed_df = labelled_df.selectExpr(
        *(f"coalesce({name}, {mean}) as {name}" for name, mean in means)
    )
    edges = {name: histogram.edges for name, histogram in histograms.items()}
    exact_columns = [
        name for name, histogram in histograms.items() if exact or histogram.coarse
    ]
    edges |= exact_quantiles(
        imputed_df, exact_columns, [i / bins for i in range(1, bins)]
    )

    def build_bin_sql(value: str) -> str:
        return " + ".join(f"int({value} > edges[{i}])" for i in range(bins - 1))

    edges_df = literal_table(
        df.sparkSession,
        enumerate(edges[name] for name in columns),
        "column_no int, edges array<double>",
    )
    binned_df = imputed_df.withColumn("edges", double_array(edges[target])).withColumn(
        "_y", F.expr(build_bin_sql(quoted(target)))
    )
    counts_df = (
        melt(binned_df, columns, ["_y"])
        .join(F.broadcast(edges_df), "column_no")
        .groupBy("column_no", F.expr(build_bin_sql("value")).alias("_x"), "_y")
        .agg(F.count("*").cast("double").alias("joint"))
    )
    joint = F.col("joint")
    total, n_x, n_y = (
        F.sum(joint).over(Window.partitionBy("column_no", *axis))
        for axis in ([], ["_x"], ["_y"])
    )
    terms_df = counts_df.select(
        "column_no", (joint / total * F.log(joint * total / (n_x * n_y))).alias("term")
    )
    sums = dict(terms_df.groupBy("column_no").agg(F.sum("term")).collect())
    return [max(0.0, round(sums[i], 12)) for i in range(len(columns))]


def rank_features(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    count: int = 20,
    exclude: Iterable[str] = (),
    estimate: Callable[
        [DataFrame, Sequence[str], str], list[float]
    ] = mutual_information,
) -> DataFrame:
    """Rank columns by mutual information, skipping the target and ``exclude``. Ties are broken by column order.

    ``list_no`` numbers the top ``count`` features in column order and is null for the rest.
    """
    excluded = {target, *exclude}
    columns = [name for name in columns if name not in excluded]
    scores = estimate(df, columns, target)
    ranking = sorted(range(len(columns)), key=lambda i: -scores[i])
    positions = {i: position for position, i in enumerate(sorted(ranking[:count]), 1)}
    rows = [
        (name, scores[i], ranking.index(i) + 1, positions.get(i))
        for i, name in enumerate(columns)
    ]
    schema = (
        "measure string, mutual_information double, information_rank int, list_no int"
    )
    return literal_table(df.sparkSession, rows, schema)


def select_features(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    count: int = 20,
    exact: bool = False,
) -> DataFrame:
    """Return the top ``count`` features by quantile-binned mutual information, ranked and numbered in column order."""
    ranked_df = rank_features(
        df, columns, target, count, estimate=partial(mutual_information, exact=exact)
    )
    return ranked_df.filter("list_no is not null")
