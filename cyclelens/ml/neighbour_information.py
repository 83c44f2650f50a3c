"""Exact k-nearest-neighbour mutual information over all rows (the KSG estimator, Kraskov et al. 2004).

Each row is a point made of a feature ``x`` and the target ``y``. Its radius is the Chebyshev distance to its k-th
nearest neighbour, and the estimate uses the marginal counts: the number of points within that radius along each axis.
Both axes are range-partitioned into strips of roughly equal size, and a task processes one strip of one column:

- Each point is first queried against its own ``y`` strip, then only against the strips that this initial radius
  overlaps.
- A range count searches only the strips that contain the interval's endpoints. The strips in between contribute their
  precomputed sizes, so a heavily skewed value costs no more than any other.

Points and intervals are packed into binary chunks, many per row. The points are shuffled once and nothing is persisted.

Coordinates are fixed-point integers, so strict distance comparisons are not affected by rounding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cyclelens.functions.draws import DEFAULT_SEED, RandomDraws
from cyclelens.functions.planar import MAX_DISTANCE, KDTree2D
from cyclelens.functions.sql_text import double_array, quoted
from cyclelens.operators.statistics import melt
from cyclelens.session import register_module_by_value, get_shuffle_partitions

# Scale of the tie-breaking jitter, relative to a column's mean absolute value in standard deviations.
_NOISE = 1e-10
# This cap limits the broadcast strip edges and offsets to half a megabyte per column.
_MAX_STRIPS = 1 << 14
_SAMPLES_PER_STRIP = 32
_POINTS_AT_ONCE = 2_000_000
_TASK_POINTS = 4_000_000
_STRIP_KEYS = ("axis", "strip")
_CHUNK_SCHEMA = pa.schema(
    {
        "axis": "int64",
        "strip": "int64",
        "kind": "string",
        "size": "int64",
        "cells": "binary",
    }
)


def digamma(number: Column) -> Column:
    """Compute the digamma function of a positive integer: a harmonic sum up to 64, the asymptotic series above."""
    lookup = double_array(
        accumulate((1 / term for term in range(1, 64)), initial=-np.euler_gamma)
    )
    x = number.cast("double")
    return F.when(x <= 64, F.get(lookup, number.cast("int") - 1)).otherwise(
        F.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4)
    )


@dataclass(frozen=True)
class JointSamples:
    """Long-format ``points`` (``column_no, id, x, y``) for the non-constant ``columns``, with ``rows`` points each."""

    points: DataFrame
    columns: Sequence[str]
    rows: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], target: str, key: str, seed: int
    ) -> JointSamples | None:
        """Mean-impute and standardize the features and target, and add jitter to break ties.

        Return None if the target or every feature is constant.
        """
        names, value = [*columns, target], F.col("value")
        labelled_df = df.where(F.col(quoted(target)).isNotNull())
        non_null_ratio = F.count(value) / F.count("*")
        stddev = F.sqrt(F.var_pop(value) * non_null_ratio)
        magnitude = F.avg(F.abs(value)) * non_null_ratio + F.abs(F.avg(value)) * (
            1 - non_null_ratio
        )
        aggregates = (
            F.count("*"),
            F.avg(value),
            stddev,
            magnitude,
            F.max(value) - F.min(value),
        )
        summary = (
            melt(labelled_df, names)
            .groupBy("column_no")
            .agg(*aggregates)
            .orderBy("column_no")
            .collect()
        )
        non_constant = [row for row in summary if row[3] and row[5]]
        if len(non_constant) < 2 or non_constant[-1][0] != len(columns):
            return None
        column_nos, row_counts, means, stddevs, magnitudes, ranges = map(
            np.array, zip(*non_constant)
        )
        noise_scales = _NOISE * np.maximum(1, magnitudes / stddevs)
        unit = MAX_DISTANCE / 4 / (ranges / stddevs + 8 * noise_scales).max()

        def to_coordinate(value: Column, index: Column) -> Column:
            mean, scale, noise_scale, column_no = (
                F.get(double_array(part), index)
                for part in (means, unit / stddevs, unit * noise_scales, column_nos)
            )
            jitter = RandomDraws(seed, ("id", column_no)).normal("tie") * noise_scale
            return F.coalesce((value - mean) * scale, F.lit(0.0)).cast(
                "long"
            ) + jitter.cast("long")

        features = [names[column_no] for column_no in column_nos[:-1]]
        long_df = melt(
            labelled_df,
            features,
            [F.col(key).cast("long").alias("id"), F.col(quoted(target)).alias("y")],
        )
        x = to_coordinate(value, F.col("column_no"))
        y = to_coordinate(F.col("y"), F.lit(len(features)))
        return cls(
            long_df.select("column_no", "id", x.alias("x"), y.alias("y")),
            features,
            int(row_counts[0]),
        )


def _compute_strip_edges(samples: JointSamples, num_strips: int) -> np.ndarray:
    """Estimate ascending strip edges from a sample. Column ``c`` uses axis ``2c`` for x and ``2c + 1`` for y."""
    edges = np.zeros((len(samples.columns), 2, num_strips - 1), np.int64)
    if num_strips > 1:
        sampled = samples.points.where(
            F.pmod(F.xxhash64("id"), F.lit(samples.rows))
            < _SAMPLES_PER_STRIP * num_strips
        )
        grouped = sampled.groupBy("column_no").agg(
            *(F.sort_array(F.collect_list(name)).alias(name) for name in "xy")
        )
        exprs = (
            f"transform(sequence(1L, {num_strips - 1}), i -> {name}[int(i * size(x) div {num_strips})])"
            for name in "xy"
        )
        for column_no, *xy_edges in grouped.selectExpr("column_no", *exprs).collect():
            edges[column_no] = xy_edges
    return edges.reshape(2 * len(samples.columns), num_strips - 1)


def _encode_chunk(axis: int, strip: int, kind: str, fields: np.ndarray) -> dict:
    """Serialize one strip's records, given as one row per field. Bytes are grouped by significance for compression."""
    payload = (
        np.ascontiguousarray(fields, np.int64)
        .view(np.uint8)
        .reshape(*fields.shape, 8)
        .transpose(0, 2, 1)
    )
    return {
        "axis": axis,
        "strip": strip,
        "kind": kind,
        "size": fields.shape[1],
        "cells": payload.tobytes(),
    }


def _partition_by_strip(
    axis: int, strips: np.ndarray, kind: str, fields: Sequence[np.ndarray]
) -> list[dict]:
    """Group records by destination strip and encode one chunk per strip."""
    order = np.argsort(strips.astype(np.uint16), kind="stable")
    starts = np.flatnonzero(np.diff(strips[order], prepend=-1))
    parts = np.split(np.take(fields, order, axis=1), starts[1:], axis=1)
    return [
        _encode_chunk(axis, strip, kind, part)
        for strip, part in zip(strips[order[starts]].tolist(), parts)
    ]


def _as_table(chunks: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(chunks, _CHUNK_SCHEMA)


def _decode_records(chunks: pa.Table, kind: str, num_fields: int) -> np.ndarray:
    """Deserialize the records of the given kind into an array with one row per field."""
    payloads = chunks["cells"].filter(pc.equal(chunks["kind"], kind)).to_pylist()
    parts = [
        np.frombuffer(payload, np.uint8).reshape(num_fields, 8, -1)
        for payload in payloads or [b""]
    ]
    return np.frombuffer(
        np.dstack(parts).transpose(0, 2, 1).tobytes(), np.int64
    ).reshape(num_fields, -1)


def _get_strip_key(chunks: pa.Table) -> tuple[int, int]:
    return chunks["axis"][0].as_py(), chunks["strip"][0].as_py()


def _has_points(strip_data: pa.Table) -> bool:
    return strip_data["kind"][0].as_py() == "points"


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into larger tables to avoid small per-strip chunks."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _POINTS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _build_count_histogram(axis: int, strip: int, counts: np.ndarray) -> dict:
    return _encode_chunk(
        axis, strip, "tally", np.stack(np.unique(counts, return_counts=True))
    )


def _sorted_values(strip_data: pa.Table) -> np.ndarray:
    """Return a strip's sorted coordinates along its own axis."""
    return np.sort(
        np.append(
            _decode_records(strip_data, "values", 1),
            _decode_records(strip_data, "points", 2)[1],
        )
    )


@dataclass(frozen=True)
class _StripEstimator:
    """The per-strip steps of the estimator, in execution order.

    Each cogrouped step receives the chunks that the previous step routed to a strip, along with the strip's own data.
    """

    k: int
    cuts: Broadcast
    below: Broadcast | None = None

    def of(self, axis: int, values: np.ndarray) -> np.ndarray:
        """Return the strip index of each value."""
        return np.searchsorted(self.cuts.value[axis], values, side="right")

    def index(self, strip_data: pa.Table) -> KDTree2D:
        """Build a k-d tree over a strip's points, sorted first so that point indices don't depend on input order."""
        points = _decode_records(strip_data, "points", 2)
        return KDTree2D(points.take(np.lexsort(points), axis=1), self.k + 1)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition the points into strips: ``x`` strips get only the ``x`` values, ``y`` strips both coordinates."""
        for table in _coalesce_batches(batches):
            column_nos = table["column_no"].to_numpy()
            points = np.stack([table[name].to_numpy() for name in "xy"])
            for column_no in np.flatnonzero(np.bincount(column_nos)).tolist():
                axis, (x, y) = 2 * column_no, points.compress(
                    column_nos == column_no, axis=1
                )
                chunks = _partition_by_strip(axis, self.of(axis, x), "values", [x])
                chunks += _partition_by_strip(
                    axis + 1, self.of(axis + 1, y), "points", [x, y]
                )
                yield from _as_table(chunks).to_batches()

    def send_visitors(self, strip_data: pa.Table) -> pa.Table:
        """Route a neighbour query for each point to the other strips that its local k-NN radius overlaps."""
        if not _has_points(strip_data):
            return _as_table([])
        (axis, strip), tree = _get_strip_key(strip_data), self.index(strip_data)
        first, last = (
            self.of(axis, tree.points[1] + sign * tree.ceilings()) for sign in (-1, 1)
        )
        if not len(indices := np.flatnonzero(first < last)):
            return _as_table([])
        points = tree.points[:, indices]
        radii = tree.distances(points, np.full(len(indices), MAX_DISTANCE))[:, -1]
        first, last = (self.of(axis, points[1] + sign * radii) for sign in (-1, 1))
        rows = np.arange(len(indices)).repeat(last - first)
        strips = first[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)
        queries = np.stack([np.full(len(indices), strip), indices, radii, *points])
        return _as_table(
            _partition_by_strip(
                axis, strips + (strips >= strip), "visitors", queries[:, rows]
            )
        )

    def search_abroad(self, chunks: pa.Table, strip_data: pa.Table) -> pa.Table:
        """Answer queries from other strips, returning up to ``k`` neighbour distances below each query's radius."""
        if not (len(chunks) and len(strip_data)):
            return _as_table([])
        source_strips, indices, radii, *points = _decode_records(chunks, "visitors", 5)
        nearest = KDTree2D(_decode_records(strip_data, "points", 2), self.k).distances(
            np.stack(points), radii
        )
        rows, ranks = np.nonzero(nearest < radii[:, None])
        return _as_table(
            _partition_by_strip(
                _get_strip_key(chunks)[0],
                source_strips[rows],
                "closer",
                [indices[rows], nearest[rows, ranks]],
            )
        )

    def send_intervals(self, chunks: pa.Table, strip_data: pa.Table) -> pa.Table:
        """Merge local and remote distances into final radii, and route each interval to the strip where it starts.

        Intervals that lie entirely within this strip are counted locally.
        """
        if not _has_points(strip_data):
            return _as_table([])
        (axis, strip), tree = _get_strip_key(strip_data), self.index(strip_data)
        nearest = tree.distances(
            tree.points, np.full(tree.points.shape[1], MAX_DISTANCE)
        )[:, 1:]
        indices, remote_distances = _decode_records(chunks, "closer", 2)
        radii = nearest[:, -1].copy()
        updated = np.unique(indices)
        point_ids = np.append(updated.repeat(self.k), indices)
        distances = np.append(nearest[updated], remote_distances)
        order = np.lexsort((distances, point_ids))
        radii[updated] = distances[
            order[np.searchsorted(point_ids[order], updated) + self.k - 1]
        ]

        (x_starts, y_starts), lengths = tree.points - radii + 1, (2 * radii - 1).clip(
            min=0
        )
        y_bounds = np.stack([y_starts, y_starts + lengths])
        strips = self.of(axis, y_bounds)
        is_remote = (strips != strip).any(axis=0)
        start_ranks, end_ranks = np.searchsorted(
            np.sort(tree.points[1]), y_bounds[:, ~is_remote]
        )
        output = _partition_by_strip(
            axis - 1, self.of(axis - 1, x_starts), "intervals", [x_starts, lengths]
        )
        output += _partition_by_strip(
            axis,
            strips[0, is_remote],
            "intervals",
            [y_starts[is_remote], lengths[is_remote]],
        )
        return _as_table(
            [*output, _build_count_histogram(axis, strip, end_ranks - start_ranks)]
        )

    def open_intervals(self, chunks: pa.Table, strip_data: pa.Table) -> pa.Table:
        """Count points in intervals that end in this strip; route the rest to their end strip with their start rank."""
        if not len(chunks):
            return _as_table([])
        (axis, strip), values = _get_strip_key(chunks), _sorted_values(strip_data)
        starts, lengths = _decode_records(chunks, "intervals", 2)
        ends = starts + lengths
        start_ranks = np.searchsorted(values, starts)
        is_remote = (strips := self.of(axis, ends)) != strip
        output = _partition_by_strip(
            axis,
            strips[is_remote],
            "ends",
            [ends[is_remote], start_ranks[is_remote] + self.below.value[axis, strip]],
        )
        output.append(
            _build_count_histogram(
                axis,
                strip,
                np.searchsorted(values, ends[~is_remote]) - start_ranks[~is_remote],
            )
        )
        return _as_table(
            [
                *output,
                _encode_chunk(
                    axis, strip, "tally", _decode_records(chunks, "tally", 2)
                ),
            ]
        )

    def close_intervals(self, chunks: pa.Table, strip_data: pa.Table) -> pa.Table:
        """Count points in the remaining intervals, and return all marginal counts with their frequency (``times``)."""
        axis, strip = _get_strip_key(chunks or strip_data)
        ends, start_ranks = _decode_records(chunks, "ends", 2)
        counts = (
            np.searchsorted(_sorted_values(strip_data), ends)
            + self.below.value[axis, strip]
            - start_ranks
        )
        marginals, frequencies = np.hstack(
            [np.unique(counts, return_counts=True), _decode_records(chunks, "tally", 2)]
        )
        return pa.table(
            {
                "axis": np.full(len(marginals), axis),
                "within": marginals,
                "times": frequencies,
            }
        )


def _apply_cogrouped_step(
    chunks_df: DataFrame, strips_df: DataFrame, step: Callable, schema: StructType | str
) -> DataFrame:
    # Both sides share a lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
    grouped = strips_df.toDF(*strips_df.columns).groupBy(*_STRIP_KEYS)
    return (
        chunks_df.groupBy(*_STRIP_KEYS)
        .cogroup(grouped)
        .applyInArrow(lambda left, right: step(left, right), schema)
    )


def _sum_digammas(samples: JointSamples, k: int, num_strips: int) -> dict[int, float]:
    """For each column, sum ``digamma(n + 1)`` over all points and both axes; ``n`` is the marginal neighbour count."""
    spark = samples.points.sparkSession
    chunk_schema = from_arrow_schema(_CHUNK_SCHEMA)
    estimator = _StripEstimator(
        k, spark.sparkContext.broadcast(_compute_strip_edges(samples, num_strips))
    )
    encoded_df = samples.points.drop("id").mapInArrow(estimator.place, chunk_schema)
    sizes = np.zeros((2 * len(samples.columns), num_strips + 1), np.int64)
    axes, strips, totals = (
        part.to_numpy()
        for part in encoded_df.groupBy(*_STRIP_KEYS).sum("size").toArrow().columns
    )
    sizes[axes, strips + 1] = totals
    estimator = replace(
        estimator, below=spark.sparkContext.broadcast(sizes.cumsum(axis=1))
    )

    # All steps run in a single query, so Spark writes this shuffle once and reuses it for each step.
    strips_df = encoded_df.repartition(
        max(get_shuffle_partitions(spark), int(sizes[::2].sum()) // _TASK_POINTS),
        *_STRIP_KEYS,
    )
    chunks_df = strips_df.groupBy(*_STRIP_KEYS).applyInArrow(
        lambda table: estimator.send_visitors(table), chunk_schema
    )
    for step in (
        estimator.search_abroad,
        estimator.send_intervals,
        estimator.open_intervals,
    ):
        chunks_df = _apply_cogrouped_step(chunks_df, strips_df, step, chunk_schema)
    counts_df = _apply_cogrouped_step(
        chunks_df,
        strips_df,
        estimator.close_intervals,
        "axis bigint, within bigint, times bigint",
    )
    # The count already includes the point itself, unless its radius is 0.
    term = digamma(F.greatest("within", F.lit(1))) * F.col("times")
    # Sum as decimals so that the result doesn't depend on aggregation order.
    sums_df = counts_df.groupBy(F.expr("axis div 2")).agg(
        F.sum(term.cast("decimal(28, 12)"))
    )
    return {column_no: float(total) for column_no, total in sums_df.collect()}


def neighbour_information(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    k: int = 3,
    key: str = "cycle_id",
    seed: int = DEFAULT_SEED,
    strip_rows: int = 100_000,
) -> list[float]:
    """Estimate each mean-imputed column's mutual information with the target, in nats, over all labelled rows.

    The result is 0 with ``k`` rows or fewer, or if the column or target is constant or all null. Tie-breaking jitter is
    determined by ``seed`` and the unique ``key``. ``strip_rows`` controls task size and never affects the result.
    """
    samples = JointSamples.of(df, columns, target, key, seed)
    if samples is None or samples.rows <= k:
        return [0.0] * len(columns)
    sums = _sum_digammas(
        samples, k, min(math.ceil(samples.rows / strip_rows), _MAX_STRIPS)
    )
    (offset,) = (
        df.sparkSession.range(1)
        .select(digamma(F.lit(samples.rows)) + digamma(F.lit(k)))
        .first()
    )
    scores = {
        name: max(0.0, round(offset - sums[i] / samples.rows, 10))
        for i, name in enumerate(samples.columns)
    }
    return [scores.get(name, 0.0) for name in columns]


register_module_by_value(__name__)
