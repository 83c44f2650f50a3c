"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of all orders.
The weights depend on the frequency of the token's context, and are fitted by expectation-maximisation
on leave-one-out counts, which exclude each training document in turn.

The model has about as many entries as the corpus has tokens, so it is never collected or pruned. The corpus
is stored as dictionary-encoded blocks. Each block sends its distinct n-grams, as 64-bit hashes with their counts, to
the reducers for their hash ranges, and receives the corpus-wide counts in the same order. Each n-gram is shuffled
once per block, regardless of its frequency. When the number of reducers exceeds the fan-out limit, relays merge and
forward the requests of many blocks for a range of reducers, so that shuffle rows stay large at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import (
    Batches,
    rows_to_batches,
    bucket_count,
    hash_to_bucket,
    map_arrow_batches,
    pieces,
    run_bounds,
    materialize,
)
from cyclelens.llm.words import Words, extend_hashes

_START, _END = np.uint64(1), np.uint64(2)
_KEYS_PER_TASK = 1_500_000
_TOKEN_BATCH_SIZE = 1 << 15
# Context counts are bucketed by bit length; the last bucket holds all larger counts.
_FREQUENCY_BUCKETS = 24
# Held-out estimates are quantised to one byte each on a logarithmic grid; the last step represents zero. Higher-order
# models use a coarser grid, so that the histogram stays within a few million cells for any corpus.
_STEPS_PER_BIT = {1: 2, 2: 2, 3: 2, 4: 0.5, 5: 0.25}
_ZERO_STEP = 255
MAX_ORDER = max(_STEPS_PER_BIT)
_BLOCKS_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "held_out": pa.list_(pa.bool_()),
        "lengths": pa.binary(),
        "vocabulary": pa.binary(),
        "tokens": pa.binary(),
        "n_tokens": pa.int64(),
        "train_tokens": pa.int64(),
        "train_docs": pa.int64(),
    }
)
_REQUESTS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int64(),
        "key_steps": pa.binary(),
        "counts": pa.binary(),
    }
)
_REPLIES_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int64(),
        "counts": pa.binary(),
        "n_seen": pa.int64(),
    }
)
_HELD_OUT_COUNTS_SCHEMA = pa.schema({"cell": pa.int64(), "n_tokens": pa.int64()})
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "train_tokens": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
        "leave_one_out_score": pa.float64(),
    }
)


def _pack(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _argsort_with_run_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of the hashes and the bounds of each run of equal hashes in sorted order."""
    bits = len(keys).bit_length()
    # Sorting the high bits packed with the index is several times faster than argsort, and nearly always sufficient.
    order = (
        np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
        & (1 << bits) - 1
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        order = order[correction]
        sorted_keys = sorted_keys[correction]
    return order, run_bounds(sorted_keys)


def _scatter_run_values(
    values: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Scatter each sorted run's value back to the original positions of its elements."""
    scattered = np.empty(len(order), values.dtype)
    scattered[order] = np.repeat(values, np.diff(bounds))
    return scattered


@dataclass(frozen=True)
class _CorpusStats:
    """Token, document and distinct token counts of the training set."""

    tokens: int
    documents: int
    distinct: int


def _lag_tokens(
    values: np.ndarray, doc_starts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
    previous = np.roll(values, 1)
    previous[doc_starts] = fill_value
    return previous


class _Block:
    """A group of documents stored as one sequence of token hashes; each document ends with the end token."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.lengths = _unpack(row["lengths"][0].as_py())
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.held_out = row["held_out"][0].values.to_numpy(zero_copy_only=False)
        self.in_training = np.repeat(~self.held_out, self.lengths)
        self._tokens = _unpack(row["vocabulary"][0].as_py()).view(np.uint64)[
            _unpack(row["tokens"][0].as_py())
        ]

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram of the given length ending at each token."""
        keys = self._tokens
        for _ in range(1, length):
            keys = extend_hashes(_lag_tokens(keys, self.firsts, _START), self._tokens)
        return keys

    def _counts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the full and leave-one-out training counts of each token's n-gram, in the smallest dtype."""
        sort_indices, bounds = _argsort_with_run_bounds(self.ngrams(length))
        replies = (
            reply
            for reply in self.row["replies"][0]
            if reply["length"].as_py() == length
        )
        totals = np.concatenate([_unpack(reply["counts"].as_py()) for reply in replies])
        totals = totals.astype(np.min_scalar_type(totals.max()))
        counts = _scatter_run_values(totals, sort_indices, bounds)
        doc_indices = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )[sort_indices]
        is_boundary = np.concatenate(
            [[True], doc_indices[1:] != doc_indices[:-1], [True]]
        )
        is_boundary[bounds] = True
        bounds = np.flatnonzero(is_boundary)
        # Only a held-out document's own count can overflow the dtype, and that count is never subtracted.
        return (
            counts,
            counts
            - _scatter_run_values(
                np.diff(bounds).astype(counts.dtype), sort_indices, bounds
            )
            * self.in_training,
        )

    def counted(self, order: int) -> Iterator[_NgramCounts]:
        """Yield documents with their counts in small chunks, since estimates need far more memory than counts."""
        full_counts, leave_one_out_counts = zip(
            *(self._counts(length) for length in range(1, order + 1))
        )
        offsets = np.append(self.firsts, len(self._tokens))
        doc_ids = self.row["doc_ids"][0].values
        for a, b in pairwise(run_bounds(self.firsts // _TOKEN_BATCH_SIZE).tolist()):
            counts = (
                [column[offsets[a] : offsets[b]].astype(np.int64) for column in columns]
                for columns in (full_counts, leave_one_out_counts)
            )
            yield _NgramCounts(
                doc_ids[a:b],
                self.held_out[a:b],
                self.lengths[a:b],
                offsets[a:b] - offsets[a],
                *counts,
            )


@dataclass(frozen=True)
class _NgramCounts:
    """Full (``whole``) and leave-one-out (``deleted``) counts per n-gram length and token, for complete documents."""

    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    whole: list[np.ndarray]
    deleted: list[np.ndarray]

    def estimates(
        self, corpus: _CorpusStats, left_out: bool
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket (by longest observed context and its count) and estimate per n-gram length."""
        counts = self.deleted if left_out else self.whole
        train_tokens = np.repeat(corpus.tokens - left_out * self.lengths, self.lengths)
        context_counts = [
            train_tokens,
            *(
                _lag_tokens(lower_order, self.firsts, corpus.documents - left_out)
                for lower_order in counts[:-1]
            ),
        ]
        seen_orders = np.zeros(len(train_tokens), np.int16)
        frequency = np.ones(len(train_tokens))
        for context_count in context_counts:
            seen_orders += context_count > 0
            np.copyto(frequency, context_count, where=context_count > 0)
        buckets = (
            seen_orders * _FREQUENCY_BUCKETS
            + np.minimum(np.frexp(frequency)[1], _FREQUENCY_BUCKETS)
            - 1
        )
        return buckets, [
            count / np.maximum(context_count, 1)
            for count, context_count in zip(counts, context_counts)
        ]


def _iter_blocks(batches: Batches) -> Iterator[_Block]:
    return (
        _Block(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _iter_ngram_counts(order: int, batches: Batches) -> Iterator[_NgramCounts]:
    return (chunk for block in _iter_blocks(batches) for chunk in block.counted(order))


def _encode_blocks(block_bytes: int, batches: Batches) -> Batches:
    for batch in pieces(batches, block_bytes):
        word_chunks = [Words.of(chunk["text"], lower=True) for chunk in pieces([batch])]
        tokens = np.concatenate(
            [np.insert(words.hashes(), words.bounds[1:], _END) for words in word_chunks]
        )
        lengths = np.concatenate([words.counts for words in word_chunks]) + 1
        encoded = pa.array(tokens).dictionary_encode()
        train_lengths = lengths[~batch["held_out"].to_numpy(zero_copy_only=False)]
        packed = map(
            _pack, (lengths, encoded.dictionary.to_numpy(), encoded.indices.to_numpy())
        )
        totals = len(tokens), train_lengths.sum(), len(train_lengths)
        row = (
            batch["doc_id"].to_pylist(),
            batch["held_out"].to_pylist(),
            *packed,
            *totals,
        )
        yield from rows_to_batches([row], _BLOCKS_SCHEMA)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys' sort indices, the bounds of each run of equal keys, and the total count per key."""
    sort_indices, bounds = _argsort_with_run_bounds(keys)
    return (
        sort_indices,
        bounds,
        np.diff(np.cumsum(counts[sort_indices])[bounds[1:] - 1], prepend=0),
    )


def _unpack_requests(
    requests: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    keys = [np.cumsum(_unpack(deltas.as_py())) for deltas in requests["key_steps"]]
    counts = np.concatenate([_unpack(packed.as_py()) for packed in requests["counts"]])
    return (
        np.concatenate(keys).view(np.uint64),
        counts,
        np.cumsum([0, *map(len, keys)]).tolist(),
    )


def _build_replies(
    requests: pa.Table | pa.RecordBatch,
    offsets: list[int],
    totals: np.ndarray,
    n_seen: int,
) -> Batches:
    """Build one reply per request. Only the first carries ``n_seen``, the distinct training n-grams across requests."""
    senders = zip(requests["bucket"].to_pylist(), requests["block"].to_pylist())
    rows = (
        (*sender, _pack(totals[a:b]), 0 if a else n_seen)
        for sender, (a, b) in zip(senders, pairwise(offsets))
    )
    return rows_to_batches(rows, _REPLIES_SCHEMA)


def _aggregate_requests(batches: Batches) -> Batches:
    """Sum the n-gram counts for one hash range."""
    if batches := list(filter(len, batches)):
        keys, counts, offsets = _unpack_requests(
            requests := pa.Table.from_batches(batches)
        )
        # Hashes in the same range share their high bits, so byte-swap to sort by the low bytes first.
        sort_indices, bounds, totals = _sum_counts_by_key(
            keys.byteswap(inplace=True), counts
        )
        yield from _build_replies(
            requests,
            offsets,
            _scatter_run_values(totals, sort_indices, bounds),
            np.count_nonzero(totals),
        )


def _iter_relays(batches: Batches) -> Iterator[tuple[pa.StructScalar, pa.RecordBatch]]:
    relays = (relay for batch in batches for relay in batch.to_struct_array())
    return (
        (relay, pa.RecordBatch.from_struct_array(relay["requests"].values))
        for relay in relays
    )


def _fan_out_replies(batches: Batches) -> Batches:
    for relay, requests in _iter_relays(batches):
        keys, _, offsets = _unpack_requests(requests)
        totals = np.concatenate(
            [_unpack(packed) for packed in relay["replies"].as_py()]
        )
        yield from _build_replies(
            requests,
            offsets,
            _scatter_run_values(totals, *_argsort_with_run_bounds(keys)),
            relay["n_seen"].as_py(),
        )


@dataclass(frozen=True)
class _RoutingHop:
    """One shuffle hop towards the hash-range reducers (``owners``). Each request covers ``span`` adjacent reducers."""

    owners: int
    span: int
    fan_out: int

    def ask(self, length: int, batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            yield from self._requests(
                block.row["block"][0].as_py(), block.ngrams(length), block.in_training
            )

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Return the replies to this hop's requests, directly from the reducers or through as many relays."""
        if self.span == 1:
            return materialize(
                map_arrow_batches(
                    requests.repartitionById(self.owners, "bucket"),
                    _aggregate_requests,
                    _REPLIES_SCHEMA,
                )
            )
        relay_id = F.col("bucket").cast("long") * self.span + F.pmod(
            F.xxhash64("block"), self.span
        )
        keyed_requests = requests.select(
            relay_id.alias("block"), F.struct("*").alias("request")
        )
        by_relay = keyed_requests.repartition(self.owners, "block").groupBy("block")
        relays = materialize(by_relay.agg(F.collect_list("request").alias("requests")))
        next_hop = replace(self, span=self.span // self.fan_out)
        replies = next_hop.resolve(
            map_arrow_batches(relays, next_hop._forward, _REQUESTS_SCHEMA)
        ).repartition(self.owners, "block")
        ordered_counts = F.sort_array(F.collect_list(F.struct("bucket", "counts")))[
            "counts"
        ]
        relay_replies = replies.groupBy("block").agg(
            ordered_counts.alias("replies"), F.sum("n_seen").alias("n_seen")
        )
        relays_with_replies = relays.repartition(self.owners, "block").join(
            relay_replies.hint("merge"), "block"
        )
        return materialize(
            map_arrow_batches(relays_with_replies, _fan_out_replies, _REPLIES_SCHEMA)
        )

    def _forward(self, batches: Batches) -> Batches:
        for relay, requests in _iter_relays(batches):
            yield from self._requests(
                relay["block"].as_py(), *_unpack_requests(requests)[:2]
            )

    def _requests(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> Batches:
        sort_indices, bounds, counts = _sum_counts_by_key(keys, counts)
        distinct_keys = keys[sort_indices[bounds[:-1]]]
        buckets = hash_to_bucket(distinct_keys, self.owners) // self.span
        offsets = run_bounds(buckets)
        deltas = np.diff(distinct_keys, prepend=np.uint64(0))
        deltas[offsets[:-1]] = distinct_keys[offsets[:-1]]
        rows = (
            (int(buckets[a]), sender_id, _pack(deltas[a:b]), _pack(counts[a:b]))
            for a, b in pairwise(offsets.tolist())
        )
        return rows_to_batches(rows, _REQUESTS_SCHEMA)


def _count_held_out(order: int, corpus: _CorpusStats, batches: Batches) -> Batches:
    """Count training tokens by bucket and quantised leave-one-out estimates."""

    def encode_cells(chunk: _NgramCounts) -> np.ndarray:
        buckets, estimates = chunk.estimates(corpus, left_out=True)
        in_training = np.repeat(~chunk.held_out, chunk.lengths)
        cells = buckets[in_training].astype(np.int64)
        for estimate in estimates:
            with np.errstate(divide="ignore"):
                steps = np.rint(
                    -_STEPS_PER_BIT[order]
                    * np.log2(estimate[in_training].astype(np.float32))
                )
            cells = cells << 8 | np.minimum(steps, _ZERO_STEP).astype(np.uint8)
        return cells

    for block in _iter_blocks(batches):
        histogram = np.unique(
            np.concatenate([encode_cells(chunk) for chunk in block.counted(order)]),
            return_counts=True,
        )
        yield pa.record_batch(list(histogram), _HELD_OUT_COUNTS_SCHEMA)


def fit_mixture_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    active: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Fit per-bucket mixture weights that maximise held-out likelihood, using expectation-maximisation.

    Sample ``i`` represents ``token_counts[i]`` tokens in bucket ``buckets[i]``, to which component ``k`` assigns
    probability ``estimates[k, i]``. ``active[k, b]`` indicates whether that component is used in bucket ``b``.
    Each active component gets a pseudocount of one, so that no weight reaches zero and empty buckets stay uniform.
    Iteration stops when the log-likelihood per token improves by less than ``tolerance``.
    """
    weights = active / active.sum(axis=0)
    prev_objective = -np.inf
    while True:
        joint = weights[:, buckets] * estimates
        marginal = joint.sum(axis=0)
        objective = (
            token_counts @ np.log(marginal) + np.log(weights[active]).sum()
        ) / max(token_counts.sum(), 1)
        if objective - prev_objective < tolerance:
            return weights
        expected_counts = active + np.array(
            [
                np.bincount(buckets, component, active.shape[1])
                for component in joint * (token_counts / marginal)
            ]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
        prev_objective = objective


def _learn_weights(
    blocks_with_counts: DataFrame, order: int, corpus: _CorpusStats
) -> np.ndarray:
    """Fit each component's weight per bucket. The collected histogram's size depends on the grid, not the corpus."""
    block_histograms = map_arrow_batches(
        blocks_with_counts,
        partial(_count_held_out, order, corpus),
        _HELD_OUT_COUNTS_SCHEMA,
    )
    histogram = (
        block_histograms.groupBy("cell")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("cell")
    )
    cells = histogram["cell"].to_numpy()
    steps = cells >> 8 * np.arange(order)[::-1, None] & 255
    estimates = np.where(
        steps == _ZERO_STEP, 0, 2.0 ** (-steps / _STEPS_PER_BIT[order])
    )
    uniform = np.full((1, len(cells)), 1 / (corpus.distinct + 1))
    active = (
        np.arange(order + 1)[:, None]
        <= np.arange((order + 1) * _FREQUENCY_BUCKETS) // _FREQUENCY_BUCKETS
    )
    buckets = cells >> 8 * order
    token_counts = histogram["n_tokens"].to_numpy()
    return fit_mixture_weights(
        buckets, np.vstack([uniform, estimates]), token_counts, active
    )


def _score(weights: np.ndarray, corpus: _CorpusStats, batches: Batches) -> Batches:
    def log_probability(chunk: _NgramCounts, left_out: bool) -> np.ndarray:
        buckets, estimates = chunk.estimates(corpus, left_out)
        token_probs = sum(
            weight[buckets] * estimate
            for weight, estimate in zip(
                weights, [1 / (corpus.distinct + 1), *estimates]
            )
        )
        return np.add.reduceat(np.log10(token_probs), chunk.firsts)

    for chunk in _iter_ngram_counts(len(weights) - 1, batches):
        score = log_probability(chunk, left_out=False)
        unigram_counts = chunk.whole[0]
        laplace_probs = (unigram_counts + 1) / (corpus.tokens + corpus.distinct + 1)
        yield pa.record_batch(
            [
                chunk.doc_ids,
                chunk.held_out,
                chunk.lengths,
                np.add.reduceat(unigram_counts > 0, chunk.firsts, dtype=np.int64),
                np.full(len(chunk.lengths), corpus.tokens),
                np.add.reduceat(np.log10(laplace_probs), chunk.firsts),
                score,
                np.where(chunk.held_out, score, log_probability(chunk, left_out=True)),
            ],
            _SCORES_SCHEMA,
        )


def _with_replies(
    blocks: DataFrame, replies: DataFrame, n_partitions: int
) -> DataFrame:
    """Attach sorted ``replies`` to each block. Uses one aggregation because a join would sort these large rows."""
    block_rows = blocks.select("block", F.struct(*_BLOCKS_SCHEMA.names).alias("own"))
    reply_rows = replies.select(
        "block", F.struct("length", "bucket", "counts").alias("reply")
    )
    by_block = (
        block_rows.unionByName(reply_rows, allowMissingColumns=True)
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    # A single-element ``collect_list`` copies the block once, whereas ``first`` would copy it for every reply.
    aggregated = by_block.agg(
        F.collect_list("own")[0].alias("own"),
        F.sort_array(F.collect_list("reply")).alias("replies"),
    )
    return aggregated.select("own.*", "replies")


@dataclass(frozen=True)
class ScoredCorpus:
    """Document ``scores`` and the fitted ``weights[component, seen orders, context count bit length - 1]``.

    Component 0 is the uniform distribution over the training vocabulary plus one unknown token; component ``n`` is the
    maximum-likelihood estimate from n-grams.
    """

    scores: DataFrame
    weights: np.ndarray


def score_by_deleted_interpolation(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = 4 << 20,
    fan_out: int = 1024,
) -> ScoredCorpus:
    """Train on the rows where ``held_out`` is false or null, and score all rows.

    Tokens are the ASCII-lowercased words plus one end token; a null or blank text has only the end token.
    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams), ``score`` (under the model),
    ``leave_one_out_score`` and ``perplexity``. The model contains every n-gram of a training document, so the last two
    exclude the document's own counts. Use these to rank documents.

    Rows are not deduplicated, and ids may be null. Without training rows the vocabulary holds only the unknown
    token, so all scores are 0. ``block_bytes`` of text bounds a task's memory, but a longer text is loaded in full.
    Each block or relay sends at most ``fan_out`` rows per n-gram length.
    """
    if not 1 <= order <= MAX_ORDER or fan_out < 2:
        raise ValueError(
            f"order must be between 1 and {MAX_ORDER}, and fan_out at least 2"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    blocks = map_arrow_batches(
        texts, partial(_encode_blocks, block_bytes), _BLOCKS_SCHEMA
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    sums = (
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("n_tokens", "train_tokens", "train_docs")
    )
    block_count, n_tokens, train_tokens, train_docs = blocks.agg(
        F.count("*"), *sums
    ).first()
    first_hop = _RoutingHop(
        bucket_count(docs.sparkSession, n_tokens, _KEYS_PER_TASK), 1, fan_out
    )
    while first_hop.span * fan_out < first_hop.owners:
        first_hop = replace(first_hop, span=first_hop.span * fan_out)

    def count_ngrams(length: int) -> DataFrame:
        requests = map_arrow_batches(
            blocks, partial(first_hop.ask, length), _REQUESTS_SCHEMA
        )
        return first_hop.resolve(requests).withColumn("length", F.lit(length))

    replies = [count_ngrams(length) for length in range(1, order + 1)]
    corpus = _CorpusStats(
        train_tokens, train_docs, replies[0].agg(F.sum("n_seen")).first()[0] or 0
    )
    n_partitions = bucket_count(docs.sparkSession, block_count, 4)
    blocks_with_counts = materialize(
        _with_replies(blocks, reduce(DataFrame.unionByName, replies), n_partitions)
    )

    weights = _learn_weights(blocks_with_counts, order, corpus)
    scores = map_arrow_batches(
        blocks_with_counts, partial(_score, weights, corpus), _SCORES_SCHEMA
    )
    scores = scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("leave_one_out_score") / F.col("n_tokens"))
    )
    return ScoredCorpus(
        scores, weights.reshape(order + 1, order + 1, _FREQUENCY_BUCKETS)
    )
