"""Remove repeated byte sequences from a corpus using suffix arrays and longest previous factors (LPF).

A suffix whose LPF reaches ``min_bytes`` starts a duplicate, and the factor points to an earlier occurrence. Only the
first ``min_bytes`` bytes of a suffix (its window) matter, so the suffix array can be built in independent shards as
long as identical windows end up in the same shard:

- A window's anchor is the position with the smallest hash, and its shuffle key is a hash of the bytes at the anchor.
  Adjacent windows usually share an anchor, so each run of them is shuffled as a single text segment.
- Keys are counted first. A run with a unique key cannot match anything and is filtered out before the shuffle.
- Identical segments have identical suffixes, so only the earliest is added to the suffix array.
- A hot key (one with too many windows) is salted across several shards. Each shard deduplicates its own suffixes, and
  only its first occurrences are reshuffled in the next round, with longer keys. Once the key covers the whole window,
  each further round leaves one suffix per shard.

Hashes are used only for partitioning. Every match is verified against the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import quoted
from cyclelens.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_arrow_batches,
    pieces,
    run_bounds,
    materialize,
)
from cyclelens.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from cyclelens.llm.words import sliding_uint64, extend_hashes, sliding_min
from cyclelens.operators.skew import skew_aware_join
from cyclelens.session import get_shuffle_partitions

# Rows are keyed by id plus text hash, since ids may repeat. A segment's key also includes its start offset.
_ROW = ["row_id", "row_hash"]
_PLACE = ["row_id", "row_hash", "start"]
_STRETCH_WINDOWS = 1 << 15
_HASHED_AT_ONCE = 1 << 18
# Fraction of the window covered by the key in the first rounds. Later rounds use the whole window.
_KEY_SHARES = (1 / 3, 3 / 4)
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(0xFFFFFFFF)

_AT = [(name, pa.int64()) for name in _PLACE]
_RUNS = pa.schema(
    [
        *_AT,
        ("key", pa.int64()),
        ("run", pa.int32()),
        ("anchors", pa.int32()),
        ("windows", pa.int32()),
    ]
)
_PIECES = pa.schema([*_AT, ("key", pa.int64()), ("text", pa.binary())])
# Rows with text are first occurrences still to be compared across their key's shards. The rest are spans to remove.
_FINDINGS = pa.schema([*_AT, ("stop", pa.int64()), ("text", pa.binary())])
_BYTE_RANGES = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_OUTCOME = pa.schema(
    {
        "kept_bytes": pa.binary(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _BYTE_RANGES,
    }
)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + lengths, lengths
    )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    return to_binary_array(
        data[_concat_ranges(starts, lengths)], np.concatenate([[0], np.cumsum(lengths)])
    )


def _places(
    rows: pa.RecordBatch, row_indices: np.ndarray, shifts: np.ndarray | int = 0
) -> list[np.ndarray]:
    row_ids, row_hashes, starts = (
        rows[name].to_numpy()[row_indices] for name in _PLACE
    )
    return [row_ids, row_hashes, starts + shifts]


class _WindowRuns(NamedTuple):
    """Run ``i`` covers ``windows[i]`` windows of text ``owners[i]``, from offset ``starts[i]`` in the flat buffer."""

    keys: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class _SuffixShuffleRound:
    """One round of shuffling text segments (``row_id, row_hash, start, text``) into shards to find duplicates."""

    number: int
    min_bytes: int
    shard_suffixes: int
    keep_first: bool

    def findings(self, segments: DataFrame) -> DataFrame:
        unique_runs, hot_keys = self._census(segments)
        candidates = map_arrow_batches(
            skew_aware_join(segments, unique_runs, _PLACE, "left"),
            self._shared_pieces,
            _PIECES,
        )
        salted = skew_aware_join(candidates, hot_keys, ["key"], "left").select(
            F.xxhash64("key", F.pmod(F.xxhash64(*_PLACE), F.col("shards"))).alias(
                "shard"
            ),
            F.col("shards").isNotNull().alias("salted"),
            *_PLACE,
            "text",
        )
        partitioned = salted.repartition(
            get_shuffle_partitions(segments.sparkSession), "shard"
        ).sortWithinPartitions("shard")
        return materialize(
            map_arrow_batches(partitioned, self._judge_shards, _FINDINGS)
        )

    def _census(self, segments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return bitmasks of the unique-key runs in each segment, and the shard count for each hot key.

        The aggregation carries the run location of each unique key, which avoids joining back on frequent keys.
        """
        location_aggs = (F.min(name).alias(name) for name in (*_PLACE, "run"))
        runs = map_arrow_batches(segments, self._list_runs, _RUNS)
        key_stats = runs.groupBy("key").agg(
            *location_aggs,
            *(F.sum(name).alias(name) for name in ("anchors", "windows")),
        )
        is_unique = F.col("anchors") == 1
        unique_or_hot = key_stats.filter(
            is_unique | (F.col("windows") > self.shard_suffixes)
        )
        hot_key = F.when(~is_unique, F.col("key")).alias("key")
        summary = materialize(
            unique_or_hot.groupBy(
                *_PLACE, F.shiftright("run", 6).alias("word"), hot_key
            ).agg(
                F.expr("bit_or(shiftleft(1L, run)) as mask"),
                F.max(F.when(~is_unique, F.col("windows"))).alias("windows"),
            )
        )
        unique_runs = (
            summary.filter("key is null")
            .groupBy(*_PLACE)
            .agg(F.collect_list(F.struct("word", "mask")).alias("lone"))
        )
        num_shards = F.ceil(F.col("windows") / self.shard_suffixes).alias("shards")
        return unique_runs, summary.filter("key is not null").select("key", num_shards)

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> _WindowRuns:
        """Split each text into runs, independently of the other texts. Each must contain at least one window."""
        key_bytes = max(
            1,
            int(self.min_bytes * (*_KEY_SHARES, 1)[min(self.number, len(_KEY_SHARES))]),
        )
        byte_ngrams = sliding_uint64(data)
        if key_bytes < 8:
            byte_ngrams = byte_ngrams & np.uint64((1 << 8 * key_bytes) - 1)
        ranks = byte_ngrams * _SCRAMBLE & ~_LOW_HALF | np.arange(
            len(data), dtype=np.uint64
        )
        min_ranks = sliding_min(ranks, self.min_bytes - key_bytes + 1)
        ends = offsets[1:] - self.min_bytes + 1
        is_boundary = np.ones(len(min_ranks) + 1, bool)
        np.not_equal(min_ranks[1:], min_ranks[:-1], out=is_boundary[1:-1])
        is_boundary[offsets[:-1]] = is_boundary[ends] = True
        splits = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, splits[:-1], side="right") - 1
        valid = np.flatnonzero(splits[:-1] < ends[row_indices])
        row_indices = row_indices[valid]
        starts = splits[valid]
        stops = splits[valid + 1]

        anchors = (min_ranks[starts] & _LOW_HALF).view(np.int64)
        keys = np.full(len(starts), self.number, np.uint64)
        for step in range(0, key_bytes, 8):
            keys = extend_hashes(
                keys, byte_ngrams[anchors + min(step, max(key_bytes - 8, 0))]
            )
        # Merge adjacent runs with the same key: in periodic text the anchor advances but the key does not change.
        bounds = np.flatnonzero(
            np.concatenate(
                [[True], (np.diff(keys) != 0) | (np.diff(row_indices) != 0), [True]]
            )
        )
        first = bounds[:-1]
        window_counts = stops[bounds[1:] - 1] - starts[bounds[:-1]]
        return _WindowRuns(
            keys[first].view(np.int64),
            row_indices[first],
            starts[first],
            window_counts,
            np.diff(bounds),
        )

    def _list_runs(self, batches: Batches) -> Batches:
        for rows in pieces(batches, _HASHED_AT_ONCE):
            runs = self._runs(*flatten_bytes(rows["text"]))
            run_indices = np.arange(len(runs.owners)) - np.searchsorted(
                runs.owners, runs.owners
            )
            counts = (
                values.astype(np.int32)
                for values in (run_indices, runs.anchors, runs.windows)
            )
            yield pa.record_batch(
                [*_places(rows, runs.owners), runs.keys, *counts], _RUNS
            )

    def _shared_pieces(self, batches: Batches) -> Batches:
        for rows in pieces(batches, _HASHED_AT_ONCE):
            data, offsets = flatten_bytes(rows["text"])
            runs, masks = self._runs(data, offsets), rows["lone"].flatten()
            mask_rows = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows["lone"]).fill_null(0)
            )
            first_runs = (
                np.searchsorted(runs.owners, mask_rows)
                + 64 * masks.field("word").to_numpy()
            )
            set_bits = np.flatnonzero(
                np.unpackbits(
                    masks.field("mask").to_numpy().view(np.uint8), bitorder="little"
                )
            )
            unique_runs = first_runs[set_bits // 64] + set_bits % 64
            keys, row_indices, starts, window_counts, _ = (
                np.delete(values, unique_runs) for values in runs
            )
            texts = _extract_byte_ranges(
                data, starts, window_counts + self.min_bytes - 1
            )
            yield pa.record_batch(
                [
                    *_places(rows, row_indices, starts - offsets[row_indices]),
                    keys,
                    texts,
                ],
                _PIECES,
            )

    def _whole_shards(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Rebatch segments sorted by shard so that small shards share a suffix array and no shard is split."""
        buffer = []
        for rows in pieces(batches, 2 * self.shard_suffixes):
            last_shard_start = int(run_bounds(rows["shard"].to_numpy())[-2])
            if (
                last_shard_start
                or buffer
                and buffer[-1]["shard"][-1] != rows["shard"][0]
            ):
                yield pa.concat_batches([*buffer, rows.slice(0, last_shard_start)])
                buffer = []
            buffer.append(rows.slice(last_shard_start))
        if buffer:
            yield pa.concat_batches(buffer)

    def _judge_shards(self, batches: Batches) -> Batches:
        for rows in self._whole_shards(batches):
            row_ids, row_hashes, starts = (rows[name].to_numpy() for name in _PLACE)
            _, row_ranks = np.unique(
                np.rec.fromarrays([row_ids, row_hashes]), return_inverse=True
            )
            positions = (row_ranks << 32) + starts
            text_ids = rows["text"].dictionary_encode().indices.to_numpy()
            order = np.lexsort([positions, text_ids])
            earliest = order[run_bounds(text_ids[order])[:-1]]
            duplicates = np.flatnonzero(positions > positions[earliest][text_ids])
            if not self.keep_first:
                duplicates = np.flatnonzero(np.isin(text_ids, text_ids[duplicates]))
            stops = (starts + pc.binary_length(rows["text"]).to_numpy())[duplicates]
            duplicate_spans = pa.record_batch(
                [
                    *_places(rows, duplicates),
                    stops,
                    pa.nulls(len(duplicates), pa.binary()),
                ],
                _FINDINGS,
            )
            yield pa.concat_batches(
                [
                    duplicate_spans,
                    *self._judge_suffixes(rows.take(earliest), positions[earliest]),
                ]
            )

    def _judge_suffixes(
        self, rows: pa.RecordBatch, positions: np.ndarray
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the spans to remove and the next round's segments, given each row's start position in the corpus."""
        data, offsets = flatten_bytes(rows["text"])
        window_counts = np.diff(offsets) - self.min_bytes + 1
        starts = _concat_ranges(offsets[:-1], window_counts)
        row_indices = np.repeat(np.arange(len(rows)), window_counts)
        order, lcp = sort_suffixes(data, starts, self.min_bytes)
        lpf, match_indices = longest_previous_factors(
            _concat_ranges(positions, window_counts)[order], lcp
        )

        is_duplicate, is_removed = np.zeros((2, len(starts)), bool)
        is_duplicate[order] = is_removed[order] = has_match = lpf == self.min_bytes
        if not self.keep_first:
            is_removed[order[match_indices[has_match]]] = True
        is_pending = (
            ~is_duplicate & rows["salted"].to_numpy(zero_copy_only=False)[row_indices]
        )

        def build_result_batch(selected: np.ndarray, with_text: bool) -> pa.RecordBatch:
            # Adding the row index leaves a gap between segments, so no span crosses a segment boundary.
            bounds = run_bounds(
                starts[selected] + row_indices[selected] - np.arange(len(selected))
            )
            first = selected[bounds[:-1]]
            lengths = np.diff(bounds) + self.min_bytes - 1
            *row_key, span_starts = _places(
                rows, row_indices[first], starts[first] - offsets[row_indices[first]]
            )
            texts = (
                _extract_byte_ranges(data, starts[first], lengths)
                if with_text
                else pa.nulls(len(first), pa.binary())
            )
            return pa.record_batch(
                [*row_key, span_starts, span_starts + lengths, texts], _FINDINGS
            )

        return build_result_batch(
            np.flatnonzero(is_removed), False
        ), build_result_batch(np.flatnonzero(is_pending), True)


def _spans_by_row(
    texts: DataFrame, min_bytes: int, shard_suffixes: int, keep_first: bool
) -> DataFrame:
    """Return the byte ranges to remove from each affected row as sorted, packed pairs. Ranges may overlap."""
    eligible_texts = texts.filter(F.length("text") >= min_bytes)
    starts = F.sequence(
        F.lit(0).cast("long"), F.length("text") - min_bytes, F.lit(_STRETCH_WINDOWS)
    )
    segment_text = F.substring(
        "text", F.col("start").cast("int") + 1, _STRETCH_WINDOWS + min_bytes - 1
    )
    segments = eligible_texts.withColumn("start", F.explode(starts)).withColumn(
        "text", segment_text
    )
    spans = []
    for round_number in count():
        results = _SuffixShuffleRound(
            round_number, min_bytes, shard_suffixes, keep_first
        ).findings(segments)
        spans.append(results.filter("text is null"))
        segments = results.filter("text is not null").drop("stop")
        if segments.isEmpty():
            break
    packed = F.sort_array(F.collect_set(F.shiftleft("start", 32) + F.col("stop")))
    return (
        reduce(DataFrame.union, spans)
        .repartition(*_ROW)
        .groupBy(*_ROW)
        .agg(packed.alias("spans"))
    )


def _unpack_and_merge_ranges(packed: np.ndarray) -> list[tuple[int, int]]:
    """Unpack sorted ranges and merge those that overlap or are adjacent."""
    starts = packed >> 32
    stops = np.maximum.accumulate(packed & 0xFFFFFFFF)
    gaps = starts[1:] > stops[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(),
            stops[np.append(gaps, True)].tolist(),
        )
    )


def _remove_spans(batches: Batches) -> Batches:
    for rows in pieces(batches):
        texts = rows["text"].cast(pa.binary()).to_pylist()
        sizes, kept_bytes, spans = (
            [len(text or b"") for text in texts],
            [None] * len(rows),
            [[]] * len(rows),
        )
        for row in np.flatnonzero(rows["spans"].is_valid()):
            spans[row] = _unpack_and_merge_ranges(rows["spans"][row].values.to_numpy())
            gaps = pairwise([(0, 0), *spans[row], (None, None)])
            parts = [
                texts[row][prev_stop:next_start]
                for (_, prev_stop), (next_start, _) in gaps
            ]
            kept_bytes[row], texts[row] = (
                b"".join(parts),
                "".join(part.decode(errors="ignore") for part in parts).encode(),
            )
        n_removed = [
            sum(stop - start for start, stop in row_spans) for row_spans in spans
        ]
        text = pa.array(texts, pa.binary()).cast(rows["text"].type, safe=False)
        result = pa.record_batch([kept_bytes, sizes, n_removed, spans], _OUTCOME)
        yield pa.record_batch(
            [rows["others"], text, *result.columns], ["others", "text", *_OUTCOME.names]
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    shard_suffixes: int = 1 << 15,
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also starts earlier in the text or under a smaller id.

    If ``keep_first`` is false, the first occurrence is removed too. Matches are computed on the original input, may
    overlap, and never cross documents. Adds ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal
    half-open byte ranges). ``text`` is replaced by the remaining text, minus any partially removed characters. Null
    text is treated as empty and stays null.

    Rows with the same id and text count as one document and all get its result. Other rows that share an id are
    ordered by text hash, and null ids sort last. Each text is loaded whole into a task's memory for reading and span
    removal. Shards are limited to roughly ``shard_suffixes`` suffixes; this setting does not affect the result.
    """
    if min_bytes < 1 or shard_suffixes < 2:
        raise ValueError(
            "min_bytes must be positive, and a shard must hold at least two suffixes"
        )
    column_names = [name for name in docs.columns if name.lower() not in _OUTCOME.names]
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("row_id"),
        F.xxhash64("text", F.col("doc_id").isNull()).alias("row_hash"),
        F.struct(*(quoted(name) for name in column_names if name != "text")).alias(
            "others"
        ),
        "text",
    )
    texts = rows.select(*_ROW, F.col("text").cast("binary"))
    with_spans = skew_aware_join(
        rows, _spans_by_row(texts, min_bytes, shard_suffixes, keep_first), _ROW, "left"
    )
    deduplicated = map_arrow_batches(
        with_spans.select("others", "text", "spans"),
        _remove_spans,
        _OUTCOME,
        rows.select("others", "text").schema,
    )
    kept_bytes = F.coalesce("kept_bytes", F.col("text").cast("binary"), F.lit(b""))
    input_columns = (
        F.col("text") if name == "text" else F.col("others")[name].alias(name)
        for name in column_names
    )
    return deduplicated.withColumn("kept_bytes", kept_bytes).select(
        *input_columns, *_OUTCOME.names
    )
