"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

The minimiser of a window of words is its smallest shingle hash, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser, and each run of them is shuffled to that minimiser's bucket as one
string. Within a bucket, windows are sorted by their actual words to find the exact first occurrence of each.

Three optimisations reduce shuffle size and skew:

- Runs whose minimiser occurs in only one document are filtered out before the shuffle.
- Common shingles rank last, so a line shared by millions of documents does not pull the differing text around it
  into one bucket. Only runs made up of common text get a common minimiser, and each task emits their text once.
- Buckets that may still be skewed, as in logs with a small vocabulary, are split: their runs are emitted as
  individual windows, each partitioned by its own hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import quoted
from cyclelens.llm.batches import (
    Batches,
    rows_to_batches,
    iter_rows,
    flatten_bytes,
    map_arrow_batches,
    pieces,
    materialize,
)
from cyclelens.llm.common_shingles import broadcast_common, find_common_in_chunk
from cyclelens.llm.words import HashIndex, Words, sliding_min
from cyclelens.operators.skew import skew_aware_join
from cyclelens.session import get_shuffle_partitions

_SHINGLE_WORDS = 5
_LAST_RANK = np.uint64(1 << 63)
_REMEMBERED_BYTES = 32 << 20
# The text hash distinguishes rows that share an id.
_ROW_KEY = ["doc_id", "text_hash"]
_MINIMISERS = pa.schema(
    {"minimiser": pa.int64(), "doc_id": pa.int64(), "windows": pa.int64()}
)
_SPANS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_RUNS = pa.schema([("minimiser", pa.int64()), ("packed", pa.binary()), *_SPANS])
_WORD_RANGES = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_OUTCOME = pa.schema(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "removed_spans": _WORD_RANGES}
)


class _MinimiserRuns(NamedTuple):
    """Run ``i`` covers words ``starts[i]`` to ``stops[i]`` of text ``owners[i]``. Common minimisers are negative."""

    minimisers: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def _runs(words: Words, window: int, common: HashIndex) -> _MinimiserRuns:
    shingle_size = min(_SHINGLE_WORDS, window)
    hashes, bounds = words.shingles(shingle_size)
    ranks = hashes >> 1
    ranks[common.find(hashes)[0]] |= _LAST_RANK
    minimisers = sliding_min(ranks, window - shingle_size + 1)
    offsets = bounds[:-1]
    ends = offsets + np.maximum(words.counts - window + 1, 0)
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1 : len(minimisers)] = minimisers[1:] != minimisers[:-1]
    is_boundary[offsets] = is_boundary[ends] = True
    splits = np.flatnonzero(is_boundary)
    row_indices = np.searchsorted(bounds, splits[:-1], side="right") - 1
    valid = np.flatnonzero(splits[:-1] < ends[row_indices])
    row_indices = row_indices[valid]
    starts = splits[valid]
    stops = splits[valid + 1] + window - 1
    return _MinimiserRuns(
        minimisers[starts].view(np.int64),
        row_indices,
        starts - offsets[row_indices],
        stops - offsets[row_indices],
    )


def _common_shingles(texts: DataFrame, window: int, min_count: int) -> Broadcast:
    schema = pa.schema(
        {"common": pa.list_(pa.int64()), "occurrences": pa.list_(pa.int64())}
    )

    def count_shingles(batches: Batches) -> Batches:
        for batch in pieces(batches):
            hashes, _ = Words.of(batch["text"]).shingles(min(_SHINGLE_WORDS, window))
            yield from rows_to_batches([find_common_in_chunk(hashes)], schema)

    return broadcast_common(
        map_arrow_batches(texts.select("text"), count_shingles, schema), min_count
    )


def _shared_minimisers(
    texts: DataFrame, window: int, common: Broadcast, bucket_windows: int
) -> DataFrame:
    """Return each document's common or cross-document minimisers (``shared``) and the skewed subset (``crowded``)."""

    def list_minimisers(batches: Batches) -> Batches:
        common_index = HashIndex(common.value[0])
        for batch in pieces(batches):
            runs = _runs(Words.of(batch["text"]), window, common_index)
            columns = [
                runs.minimisers,
                batch["doc_id"].take(runs.owners),
                runs.stops - runs.starts - window + 1,
            ]
            pairs = pa.table(columns, schema=_MINIMISERS).group_by(
                ["minimiser", "doc_id"], use_threads=False
            )
            yield from pairs.aggregate([("windows", "sum")]).rename_columns(
                _MINIMISERS.names
            ).to_batches()

    pairs = map_arrow_batches(
        texts.select("doc_id", "text"), list_minimisers, _MINIMISERS
    )
    is_common = F.col("minimiser") < 0
    bucket_spec = Window.partitionBy("minimiser", F.when(is_common, F.col("doc_id")))
    is_skewed = is_common | (F.sum("windows").over(bucket_spec) > bucket_windows)
    with_counts = pairs.withColumns(
        {
            "holders": F.count("*").over(bucket_spec),
            "crowded": F.when(is_skewed, pairs.minimiser),
        }
    )
    shared = (
        with_counts.filter(is_common | (F.col("holders") > 1))
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    return shared.agg(
        F.collect_set("minimiser").alias("shared"),
        F.collect_set("crowded").alias("crowded"),
    )


def _split_run_into_windows(
    words: list[bytes], start: int, window: int
) -> Iterator[tuple]:
    """Split a run into single-window runs, each keyed by its window hash instead of the minimiser."""
    for offset in range(len(words) - window + 1):
        packed = b" ".join(words[offset : offset + window])
        yield xxhash.xxh3_64_intdigest(packed) - (
            1 << 63
        ), packed, start + offset, start + offset + window


def _emit_shared_runs(
    window: int, common: Broadcast, batches: Batches
) -> Iterator[tuple]:
    """Yield runs with shared minimisers, omitting any text this task already emitted for an earlier document."""
    common_index = HashIndex(common.value[0])
    first_doc_ids = {}
    cached_bytes = 0
    for batch in pieces(batches):
        if cached_bytes > _REMEMBERED_BYTES:
            first_doc_ids, cached_bytes = {}, 0
        batch = batch.sort_by("doc_id")
        words = Words.of(batch["text"])
        runs = _runs(words, window, common_index)
        shared_index = HashIndex(
            np.unique(batch["shared"].flatten().to_numpy().view(np.uint64))
        )
        selected, _ = shared_index.find(runs.minimisers.view(np.uint64))
        minimisers, row_indices, starts, stops = (values[selected] for values in runs)
        byte_starts, byte_ends = (
            words.starts[words.bounds[row_indices] + starts],
            words.ends[words.bounds[row_indices] + stops - 1],
        )
        row_keys = (batch[name].to_numpy()[row_indices] for name in _ROW_KEY)
        data = words.data.tobytes()
        skewed_mask = np.isin(minimisers, batch["crowded"].flatten().to_numpy())
        columns = (
            values.tolist()
            for values in (
                minimisers,
                skewed_mask,
                byte_starts,
                byte_ends,
                *row_keys,
                starts,
                stops,
            )
        )
        for (
            minimiser,
            is_skewed,
            byte_start,
            byte_end,
            doc_id,
            text_hash,
            start,
            stop,
        ) in zip(*columns):
            run_words = data[byte_start:byte_end].split()
            parts = [(minimiser, run_text := b" ".join(run_words), start, stop)]
            if is_skewed and first_doc_ids.get(run_text, doc_id) >= doc_id:
                parts, first_doc_ids[run_text] = (
                    _split_run_into_windows(run_words, start, window),
                    doc_id,
                )
                cached_bytes += len(run_text) + 100
            for key, packed, *span in parts:
                if first_doc_ids.get(packed, doc_id) < doc_id:
                    yield doc_id, None, doc_id, text_hash, *span
                else:
                    first_doc_ids[packed] = doc_id
                    cached_bytes += len(packed) + 100
                    yield key, packed, doc_id, text_hash, *span


def _judge_bucket(window: int, runs: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the duplicate spans in one minimiser's runs, which must be sorted by text and then by document id."""
    distinct_runs = []
    for packed, occurrences in groupby(runs, key=itemgetter(1)):
        earliest = {}
        for _, _, doc_id, *location in occurrences:
            if packed is None or earliest and doc_id > next(iter(earliest))[0]:
                yield doc_id, *location
            else:
                earliest[doc_id, *location] = None
        if earliest:
            distinct_runs.append((packed, list(earliest)))
    if len(distinct_runs) < 2:
        return

    windows = []
    for run_index, (packed, locations) in enumerate(distinct_runs):
        word_offsets = list(
            accumulate((len(word) + 1 for word in packed.split(b" ")), initial=0)
        )
        ranges, doc_id = (
            enumerate(zip(word_offsets, word_offsets[window:])),
            locations[0][0],
        )
        windows += [
            (packed[begin : end - 1], doc_id, run_index, offset)
            for offset, (begin, end) in ranges
        ]
    windows.sort()
    duplicates, prev_text, first_id = [], None, None
    for text, doc_id, run_index, offset in windows:
        if text != prev_text:
            prev_text, first_id = text, doc_id
        elif doc_id > first_id:
            duplicates.append((run_index, offset))
    for run_index, matches in groupby(sorted(duplicates), key=itemgetter(0)):
        for begin, end in _merge_ranges(
            (offset, offset + window) for _, offset in matches
        ):
            yield from (
                (*key, start + begin, start + end)
                for *key, start, _ in distinct_runs[run_index][1]
            )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges that overlap or are adjacent."""
    merged = []
    for start, stop in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _repeated_spans(
    docs: DataFrame, window: int, common_from: int, bucket_windows: int
) -> DataFrame:
    """Return the word ranges to remove from each affected row as packed pairs. Ranges may overlap."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text_hash", "text"
    )
    common = _common_shingles(texts, window, common_from)
    candidates = skew_aware_join(
        texts, _shared_minimisers(texts, window, common, bucket_windows), ["doc_id"]
    )
    runs = map_arrow_batches(
        candidates,
        lambda batches: rows_to_batches(
            _emit_shared_runs(window, common, batches), _RUNS
        ),
        _RUNS,
    )
    partitioned = runs.repartition(
        get_shuffle_partitions(docs.sparkSession), "minimiser"
    )

    def find_duplicate_spans(batches: Batches) -> Batches:
        buckets = groupby(iter_rows(batches), key=itemgetter(0))
        return rows_to_batches(
            (span for _, bucket in buckets for span in _judge_bucket(window, bucket)),
            _SPANS,
        )

    spans = map_arrow_batches(
        partitioned.sortWithinPartitions("minimiser", "packed", "doc_id"),
        find_duplicate_spans,
        _SPANS,
    )
    by_row = spans.withColumn(
        "doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    ).repartition(*_ROW_KEY)
    packed = F.shiftleft("start", 32) + F.col("stop")
    return materialize(
        by_row.groupBy(*_ROW_KEY).agg(
            F.sort_array(F.collect_set(packed)).alias("removed_spans")
        )
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in pieces(batches):
        words, (_, offsets) = Words.of(batch["text"]), flatten_bytes(batch["text"])
        texts, spans = batch["text"].cast(pa.binary()).to_pylist(), [[]] * len(batch)
        for row, packed in enumerate(batch["removed_spans"].to_pylist()):
            if packed:
                spans[row] = _merge_ranges(divmod(pair, 1 << 32) for pair in packed)
                word_starts = np.append(
                    words.starts[words.bounds[row] : words.bounds[row + 1]],
                    offsets[row + 1],
                )
                bounds = [
                    0,
                    *(word_starts[np.ravel(spans[row])] - offsets[row]).tolist(),
                    None,
                ]
                texts[row] = b"".join(
                    texts[row][start:stop]
                    for start, stop in zip(bounds[::2], bounds[1::2])
                ).strip()
        n_removed = [
            sum(stop - start for start, stop in row_spans) for row_spans in spans
        ]
        deduplicated_text = pa.array(texts, pa.binary()).cast(
            batch["text"].type, safe=False
        )
        column_names = batch.schema.names[:-1]
        columns = [
            deduplicated_text if name == "text" else batch[name]
            for name in column_names
        ]
        result = pa.record_batch([words.counts, n_removed, spans], _OUTCOME)
        yield pa.record_batch(columns + result.columns, column_names + _OUTCOME.names)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    common_from: int = 500,
    bucket_windows: int = 50_000,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are compared without normalisation, always against the original input. ``text`` is replaced by the remaining
    text with its spacing preserved; null text and text with nothing to remove are unchanged. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (half-open ranges of word positions) and ``text_hash`` (of the input text).

    Duplicates within a document, or between rows that share an id, are kept. Rows with a null id are excluded from
    matching. Shingles that occur at least ``common_from`` times are avoided as minimisers, and each bucket sorts at
    most ``bucket_windows`` windows; neither setting affects the result. Each text, however long, is loaded whole
    into a task's memory.
    """
    if window < 1:
        raise ValueError("window must be positive")
    keyed = docs.drop(*_OUTCOME.names).withColumn("text_hash", F.xxhash64("text"))
    with_spans = skew_aware_join(
        keyed,
        _repeated_spans(keyed, window, common_from, bucket_windows),
        _ROW_KEY,
        "left",
    )
    return map_arrow_batches(
        with_spans.select(*map(quoted, keyed.columns), "removed_spans"),
        _remove_spans,
        _OUTCOME,
        keyed.schema,
    )
