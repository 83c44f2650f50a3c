"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Each shingle's document frequency is counted. A shingle unique to one document only adds to its set size, so
   documents with too few shared shingles are pruned. The rest keep only their shared shingles, rarest first.
3. Each remaining document is indexed in one shard of bounded size, and routed as a query to the shards that hold
   one of its rarest shingles (prefix filtering). There a T-occurrence search finds documents with enough overlap.

A large near-duplicate cluster has quadratically many links but needs only linearly many to be connected. So one
seed document per index group is queried first, and the full search skips pairs that are already connected.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import (
    Batches,
    rows_to_batches,
    iter_rows,
    to_binary_array,
    bucket_count,
    hash_to_bucket,
    flatten_bytes,
    map_arrow_batches,
    pieces,
    run_bounds,
    materialize,
)
from cyclelens.llm.common_shingles import broadcast_common, find_common_in_chunk
from cyclelens.llm.components import connected_components
from cyclelens.llm.divide_skip import divide_skip
from cyclelens.llm.words import HashIndex, Words, mix64
from cyclelens.operators.skew import skew_aware_join
from cyclelens.session import get_shuffle_partitions

_POSTINGS_PER_TASK = 2_000_000
_POSTING_CHUNK_BYTES = 2 << 20
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "doc_id": _INT64_LIST_TYPE,
        "text_key": _INT64_LIST_TYPE,
        "n_shingles": _INT64_LIST_TYPE,
        "digest": pa.list_(pa.binary()),
        "common": _INT64_LIST_TYPE,
        "occurrences": _INT64_LIST_TYPE,
    }
)
_POSTINGS_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "shingles": pa.binary(), "id_steps": pa.binary()}
)
_SHARED_SHINGLES_SCHEMA = pa.schema({"bucket": pa.int32(), "triples": pa.binary()})
_SHINGLE_SETS_SCHEMA = pa.schema({"doc_id": pa.int64(), "shingles": _INT64_LIST_TYPE})
_LINKS_SCHEMA = pa.schema({"doc_id": pa.int64(), "component_id": pa.int64()})
_LINK_COUNTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_links": pa.int64()})
_SEARCH_KEYS = ("home", "shard", "lane")
# Size of a query partition (lane) in shards, which amortizes the cost of rebuilding a shard's index for each lane.
_SHARDS_PER_LANE = 4


class _Document(NamedTuple):
    size: int
    doc_id: int
    copies: int
    label: int
    shingles: list[int]


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets that delimit the texts."""
    hashes, bounds = Words.of(texts, lower=True).shingles(width)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    return hashes[is_new[:-1]], bounds - np.searchsorted(
        np.flatnonzero(~is_new), bounds
    )


def _compute_shingle_stats(width: int, batches: Batches) -> Batches:
    """Yield one row per corpus chunk, with each shingle set's size and digest and the chunk's common shingles."""
    for chunk in pieces(batches):
        hashes, bounds = _shingle_sets(chunk["text"], width)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(bounds.tolist())
        ]
        row = (
            chunk["doc_id"].to_pylist(),
            chunk["text_key"].to_numpy(),
            np.diff(bounds),
            digests,
        )
        yield from rows_to_batches(
            [(*row, *find_common_in_chunk(hashes))], _SHINGLE_STATS_SCHEMA
        )


def _emit_postings(
    width: int, buckets: int, common: Broadcast, batches: Batches
) -> Batches:
    """Hash-partition (shingle, document) postings by shingle, or by document for common shingles to avoid skew."""
    common_index = HashIndex(common.value[0])
    for chunk in pieces(batches, _POSTING_CHUNK_BYTES):
        hashes, bounds = _shingle_sets(chunk["text"], width)
        ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(bounds))
        bucket_ids = hash_to_bucket(hashes, buckets)
        salted, _ = common_index.find(hashes)
        bucket_ids[salted] = hash_to_bucket(mix64(ids[salted].view(np.uint64)), buckets)
        order = np.argsort(bucket_ids, kind="stable")
        ids = ids[order]
        bucket_bounds = run_bounds(bucket_ids[order])
        # Delta-encode the ids for much better compression. Each row's last delta resets the running sum to zero.
        deltas = np.diff(np.insert(ids, bucket_bounds[1:], 0), prepend=0)
        columns = [
            to_binary_array(hashes[order], bucket_bounds),
            to_binary_array(deltas, bucket_bounds + np.arange(len(bucket_bounds))),
        ]
        yield pa.record_batch(
            [bucket_ids[order[bucket_bounds[:-1]]].astype(np.int32), *columns],
            _POSTINGS_SCHEMA,
        )


def _filter_shared_shingles(
    buckets: int, common: Broadcast, batches: Batches
) -> Batches:
    """Emit (document, document frequency, shingle) for shingles in multiple documents, bucketed by document."""
    shingle_parts = [np.zeros(0, np.uint64)]
    id_parts = [np.zeros(0, np.int64)]
    for batch in batches:
        deltas, offsets = flatten_bytes(batch["id_steps"])
        id_parts.append(
            np.delete(np.cumsum(deltas.view(np.int64)), offsets[1:] // 8 - 1)
        )
        shingle_parts.append(flatten_bytes(batch["shingles"])[0].view(np.uint64))
    hashes = np.concatenate(shingle_parts)
    ids = np.concatenate(id_parts)
    del shingle_parts, id_parts
    sorted_hashes = np.sort(hashes)
    repeated, repeat_counts = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], return_counts=True
    )
    shared, first_indices = np.unique(
        np.concatenate([common.value[0], repeated]), return_index=True
    )
    hits, shared_indices = HashIndex(shared).find(hashes)
    doc_freqs = np.concatenate([common.value[1], repeat_counts + 1])[
        first_indices[shared_indices]
    ]
    bucket_ids = hash_to_bucket(mix64(ids[hits].view(np.uint64)), buckets)
    order = np.argsort(bucket_ids, kind="stable")
    triples = np.column_stack([ids[hits], doc_freqs, hashes[hits].view(np.int64)])
    bucket_bounds = run_bounds(bucket_ids[order])
    packed = to_binary_array(triples[order].ravel(), 3 * bucket_bounds)
    yield pa.record_batch(
        [bucket_ids[order[bucket_bounds[:-1]]].astype(np.int32), packed],
        _SHARED_SHINGLES_SCHEMA,
    )


def _sort_shingles_by_frequency(batches: Batches) -> Batches:
    """Yield each document's distinct shared shingles, sorted by document frequency and then by hash."""
    parts = [flatten_bytes(batch["triples"])[0].view(np.int64) for batch in batches]
    if not parts:
        return
    ids, doc_freqs, shingles = np.concatenate(parts).reshape(-1, 3).T
    del parts
    order = np.argsort(shingles)
    order = order[np.lexsort((doc_freqs[order], ids[order]))]
    order = order[
        np.append(True, (np.diff(ids[order]) != 0) | (np.diff(shingles[order]) != 0))
    ]
    bounds = run_bounds(ids[order]).astype(np.int32)
    yield pa.record_batch(
        [ids[order[bounds[:-1]]], pa.ListArray.from_arrays(bounds, shingles[order])],
        _SHINGLE_SETS_SCHEMA,
    )


class _Shard:
    """An inverted index over a bounded number of documents, numbered in ascending order of size."""

    def __init__(self, documents: Iterable[_Document], percent: int):
        self.documents = sorted(documents)
        self.percent = percent
        self._keys = [document[:2] for document in self.documents]
        self._sizes = [document.size for document in self.documents]
        self._lists = defaultdict(list)
        for doc_idx, document in enumerate(self.documents):
            for shingle in document.shingles:
                self._lists[shingle].append(doc_idx)

    def partners(
        self, query: _Document, earlier: bool, should_skip: Callable[[_Document], bool]
    ) -> Iterator[_Document]:
        """Yield the query's near-duplicates; if ``earlier``, only those that sort before it by size and id."""
        start = bisect_left(self._sizes, -(-self.percent * query.size // 100))
        max_size = 100 * query.size // self.percent
        stop = (
            bisect_left(self._keys, query[:2])
            if earlier
            else bisect_right(self._sizes, max_size)
        )

        def next_eligible(doc_idx: int) -> int | None:
            return next(
                (
                    i
                    for i in range(max(doc_idx, start), stop)
                    if not should_skip(self.documents[i])
                ),
                None,
            )

        def min_overlap(doc_idx: int) -> int:
            return -(
                -self.percent
                * (query.size + self._sizes[doc_idx])
                // (100 + self.percent)
            )

        if (first_idx := next_eligible(start)) is None:
            return
        posting_lists = list(filter(None, map(self._lists.get, query.shingles)))
        for doc_idx, overlap in divide_skip(
            posting_lists, min_overlap(first_idx), next_eligible
        ):
            if overlap >= min_overlap(doc_idx):
                yield self.documents[doc_idx]


def _iter_shard_queries(
    percent: int, batches: Batches
) -> Iterator[tuple[_Shard, Iterator[_Document]]]:
    """Yield each shard in a task with a lazy iterator over one partition of its queries."""
    for _, rows in groupby(iter_rows(batches), key=lambda row: row[:3]):
        shard = _Shard((), percent)
        for is_query, group in groupby(rows, key=lambda row: row[3]):
            documents = (_Document(*row[4:]) for row in group)
            if is_query:
                yield shard, documents
            else:
                shard = _Shard(documents, percent)


def _spanning_links(
    shard: _Shard, queries: Iterable[_Document], earlier: bool
) -> Iterator[tuple[int, int]]:
    """Merge linked labels with union-find, skipping pairs already connected, and return (label, root) edges."""
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        root = label
        while root in parents:
            root = parents[root]
        while label != root:
            parents[label], label = root, parents[label]
        return root

    def is_connected(left: _Document, right: _Document) -> bool:
        return find_root(left.label) == find_root(right.label)

    for query in queries:
        for neighbour in shard.partners(query, earlier, partial(is_connected, query)):
            min_root, max_root = sorted(
                (find_root(query.label), find_root(neighbour.label))
            )
            parents[max_root] = min_root
    return ((label, find_root(label)) for label in list(parents))


def _link_counts(
    shard: _Shard, queries: Iterable[_Document]
) -> Iterable[tuple[int, int]]:
    counts = Counter()
    for query in queries:
        neighbours = list(shard.partners(query, True, lambda _: False))
        counts.update({neighbour.doc_id: query.copies for neighbour in neighbours})
        yield query.doc_id, sum(neighbour.copies for neighbour in neighbours)
    yield from counts.items()


def _assign_partitions(count_col: str, replicate: Column) -> Column:
    """Assign a row to all ``count_col`` partitions where ``replicate`` is true, otherwise to its hash partition."""
    hash_partition = F.array(F.pmod(F.xxhash64("doc_id"), count_col))
    return F.explode(
        F.when(replicate, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
            hash_partition
        )
    )


class _ShardedIndex:
    """A sharded index of shingle sets, with a routing table that maps queries to index groups.

    Sets with the same ``home`` key form an index group, which is split into shards according to its size. The
    queries routed to a group are likewise split into partitions (``lane``), so every search is of bounded size,
    and a group with no queries is never indexed. Any choice of ``home`` gives the same links; a good one
    co-locates near-duplicates to reduce query fan-out.
    """

    def __init__(self, shingle_sets: DataFrame, percent: int, shard_shingles: int):
        self.percent = percent
        total_shingles = F.sum(F.array_size("shingles"))
        self._homes = shingle_sets.groupBy("home").agg(
            F.ceil(total_shingles / shard_shingles).alias("shards")
        )
        self._sets = shingle_sets
        self._lane_shingles = _SHARDS_PER_LANE * shard_shingles

    def _rarest(self, min_overlap_expr: str) -> Column:
        """Explode each set's prefix of rarest shingles. Two sets with enough overlap share a prefix shingle."""
        max_misses = F.array_size("shingles") - F.expr(min_overlap_expr)
        return F.explode(
            F.slice("shingles", 1, F.greatest(max_misses + 1, F.lit(0)).cast("int"))
        ).alias("shingle")

    def _visits(self, queries: DataFrame, earlier: bool) -> DataFrame:
        min_overlap_any = f"(size * {self.percent} + 99) div 100"
        min_overlap_larger = f"(size * {2 * self.percent} + {99 + self.percent}) div {100 + self.percent}"
        prefixes = self._sets.select(
            "home",
            "label",
            "size",
            self._rarest(min_overlap_larger if earlier else min_overlap_any),
        )
        routing_table = prefixes.groupBy("shingle", "home").agg(
            F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                "only_label"
            ),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        probes = queries.select(
            "doc_id", "label", "size", self._rarest(min_overlap_any)
        ).join(routing_table, "shingle")
        small_enough = (
            F.col("smallest") * (100 if earlier else self.percent)
            <= F.col("size") * 100
        )
        large_enough = F.col("largest") * 100 >= F.col("size") * self.percent
        is_candidate = (
            small_enough
            & large_enough
            & ~F.col("only_label").eqNullSafe(F.col("label"))
        )
        return materialize(
            probes.filter(is_candidate).select("doc_id", "size", "home").distinct()
        )

    def search(
        self, queries: DataFrame, earlier: bool, search_fn: Callable, schema: pa.Schema
    ) -> DataFrame:
        """Apply ``search_fn`` to each shard and the queries that may match in it, and return the resulting rows."""
        routes = self._visits(queries, earlier)
        lane_counts = routes.groupBy("home").agg(
            F.ceil(F.sum("size") / self._lane_shingles).alias("lanes")
        )
        routed_queries = routes.drop("size").join(queries.drop("home"), "doc_id")
        combined = self._sets.withColumn("is_query", F.lit(False)).unionByName(
            routed_queries.withColumn("is_query", F.lit(True))
        )
        replicated = (
            skew_aware_join(combined, self._homes.join(lane_counts, "home"), ["home"])
            .withColumn("shard", _assign_partitions("shards", F.col("is_query")))
            .withColumn("lane", _assign_partitions("lanes", ~F.col("is_query")))
            .select(*_SEARCH_KEYS, "is_query", *_Document._fields)
        )
        partitioned = replicated.repartition(
            get_shuffle_partitions(replicated.sparkSession), *_SEARCH_KEYS
        ).sortWithinPartitions(*_SEARCH_KEYS, "is_query")
        percent = self.percent

        def search_partition(batches: Batches) -> Batches:
            return rows_to_batches(
                (
                    row
                    for shard_queries in _iter_shard_queries(percent, batches)
                    for row in search_fn(*shard_queries)
                ),
                schema,
            )

        return map_arrow_batches(partitioned, search_partition, schema)


def _assign_representatives(shingle_stats: DataFrame) -> DataFrame:
    """Return each document's set size, plus the min id (``first_id``) and count (``copies``) of identical sets."""
    doc_stats = shingle_stats.select(
        F.inline(F.arrays_zip("doc_id", "n_shingles", "digest", "text_key"))
    )
    largest_set = F.max(F.struct("n_shingles", "digest", "text_key")).alias("set")
    documents = doc_stats.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    # Give documents that can't link a unique digest so they aren't grouped as duplicates.
    unique_digest = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    can_link = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    documents = documents.withColumn(
        "digest", F.when(can_link, F.col("digest")).otherwise(unique_digest)
    )
    digest_groups = documents.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    members = (
        skew_aware_join(
            documents, digest_groups.filter("copies > 1"), ["digest"], "left"
        )
        .drop("digest")
        .fillna({"copies": 1})
    )
    return materialize(members.withColumn("first_id", F.coalesce("first_id", "doc_id")))


def _build_candidate_sets(
    texts: DataFrame,
    representatives: DataFrame,
    common: Broadcast,
    width: int,
    percent: int,
) -> DataFrame:
    """Return the representatives with enough shared shingles to link, with those shingles sorted rarest first."""
    total_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = bucket_count(texts.sparkSession, total_shingles, _POSTINGS_PER_TASK)
    postings = map_arrow_batches(
        texts, partial(_emit_postings, width, buckets, common), _POSTINGS_SCHEMA
    ).repartitionById(buckets, "bucket")
    shared = map_arrow_batches(
        postings,
        partial(_filter_shared_shingles, buckets, common),
        _SHARED_SHINGLES_SCHEMA,
    ).repartitionById(buckets, "bucket")
    shingle_sets = map_arrow_batches(
        shared, _sort_shingles_by_frequency, _SHINGLE_SETS_SCHEMA
    ).join(representatives, "doc_id")
    candidates = shingle_sets.filter(
        F.array_size("shingles").cast("long") * 100 >= F.col("n_shingles") * percent
    )
    group_key = F.array_min("shingles").alias("home")
    return materialize(
        candidates.select(
            F.col("n_shingles").alias("size"), "doc_id", "copies", "shingles", group_key
        )
    )


def _find_components(
    shingle_sets: DataFrame, percent: int, shard_shingles: int
) -> DataFrame:
    """Return the ``doc_id`` and ``component_id`` of every shingle set."""
    singletons = shingle_sets.withColumn("label", F.col("doc_id"))
    seed_rank = F.struct(F.array_size("shingles") / F.col("size"), "doc_id")
    seeds = (
        shingle_sets.groupBy("home")
        .agg(F.max(seed_rank)["doc_id"].alias("doc_id"))
        .drop("home")
    )
    index = _ShardedIndex(singletons, percent, shard_shingles)
    seed_links = index.search(
        singletons.join(seeds, "doc_id"),
        False,
        partial(_spanning_links, earlier=False),
        _LINKS_SCHEMA,
    )

    seed_labels = connected_components(seed_links).toDF("doc_id", "label")
    seed_labels = seed_labels.unionByName(
        seed_labels.select(F.col("label").alias("doc_id"), "label").distinct()
    )
    column_updates = {
        "home": F.coalesce("label", "home"),
        "label": F.coalesce("label", "doc_id"),
    }
    labelled = materialize(
        shingle_sets.join(seed_labels, "doc_id", "left").withColumns(column_updates)
    )
    index = _ShardedIndex(labelled, percent, shard_shingles)
    remaining_links = index.search(
        labelled, True, partial(_spanning_links, earlier=True), _LINKS_SCHEMA
    )
    merged = labelled.join(
        connected_components(remaining_links).toDF("label", "component_id"),
        "label",
        "left",
    )
    return merged.select(
        "doc_id", F.coalesce("component_id", "label").alias("component_id")
    )


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = False,
    shard_shingles: int = 200_000,
    common_from: int = 500,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component. ASCII letters
    are lowercased, and shingles are compared by 64-bit hashes. A text with fewer than ``width`` words is one shingle;
    a null or blank text has none and never matches. Rows that share an id are treated as one document, using their
    largest set. Rows with a null id form one document that never matches. Other columns are ignored.

    Args:
        count_links: also return ``n_links``, the number of other documents that each one matches. This
            enumerates every link, so the cost is quadratic in the size of a cluster of distinct near-duplicates.
        shard_shingles: number of shingles per index shard, which bounds a task's memory.
        common_from: shingles in at least this many documents are salted across all tasks for counting.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")
    )
    shingle_stats = materialize(
        map_arrow_batches(
            texts, partial(_compute_shingle_stats, width), _SHINGLE_STATS_SCHEMA
        )
    )
    members = _assign_representatives(shingle_stats)
    representatives = members.filter("doc_id = first_id and n_shingles > 0")
    join_keys = ["doc_id", "text_key"]
    excluded = shingle_stats.select(F.inline(F.arrays_zip(*join_keys))).join(
        representatives, join_keys, "left_anti"
    )
    deduplicated = skew_aware_join(
        texts.filter(F.col("doc_id").isNotNull()), excluded, join_keys, "left_anti"
    )
    shingle_sets = _build_candidate_sets(
        deduplicated,
        representatives,
        broadcast_common(shingle_stats, common_from),
        width,
        percent,
    )

    components = _find_components(shingle_sets, percent, shard_shingles)
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "first_id").alias("component_id"),
    ]
    if count_links:
        singletons = shingle_sets.withColumn("label", F.col("doc_id"))
        counts = _ShardedIndex(singletons, percent, shard_shingles).search(
            singletons, True, _link_counts, _LINK_COUNTS_SCHEMA
        )
        components = components.join(
            counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        columns.append(
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    return members.join(
        materialize(components.withColumnRenamed("doc_id", "first_id")),
        "first_id",
        "left",
    ).select(*columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Drop near-duplicates, keeping all rows with each component's smallest id and all rows with a null id."""
    duplicates = jaccard_components(docs, width, percent).filter(
        "doc_id != component_id"
    )
    return skew_aware_join(
        docs,
        duplicates.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)),
        ["doc_id"],
        "left_anti",
    )
