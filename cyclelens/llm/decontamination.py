"""Detect benchmark contamination in documents with approximate substring matching.

If an item occurs with at most ``k`` edits and is split into ``k + 1`` seeds, at least one seed matches exactly. An
Aho-Corasick automaton finds all seeds in one pass over a document. Most hits are false positives, so each is first
prefiltered on a group of adjacent seeds that fits a machine word, by the same pigeonhole argument, and then verified
against the whole item. Both checks use Myers' bit-parallel edit distance (JACM 1999) and have no false negatives.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import materialize, with_text_columns
from cyclelens.operators.skew import skew_aware_join

_WORD_BITS = 64
_HIT_BATCH_SIZE = 8192
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# With multiple item blocks, each block's automaton is rebuilt for every text chunk of this size and then discarded.
_BUILD_CHUNK_SIZE = 16 << 20
_SEARCH_CHUNK_SIZE = 1 << 20
_MATCH_TYPE = pa.struct(
    {"item_id": pa.int64(), "edits": pa.int32(), "item_chars": pa.int32()}
)
_MATCHES_SCHEMA = pa.schema({"matches": pa.list_(_MATCH_TYPE)})


def normalize(text: str) -> str:
    """Lowercase the text and collapse each run of ASCII punctuation and whitespace into one space."""
    return b" ".join(
        text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    ).decode()


def _myers_step(match_mask, v_pos, v_neg):
    """Advance Myers' algorithm by one column. Accepts Python integers or arrays of machine words.

    Returns the new vertical deltas and the horizontal deltas, each as a pair of bitmasks for +1 and -1.
    """
    vertical = match_mask | v_neg
    horizontal = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos = v_neg | ~(horizontal | v_pos)
    h_neg = v_pos & horizontal
    shifted = h_pos << 1
    return h_neg << 1 | ~(vertical | shifted), shifted & vertical, h_pos, h_neg


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text."""
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for pos, char in enumerate(pattern):
        char_masks[char] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    edits = len(pattern)
    min_edits = len(pattern)
    for char in text:
        v_pos, v_neg, h_pos, h_neg = _myers_step(
            char_masks.get(char, 0), v_pos & full_mask, v_neg
        )
        edits += (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
        min_edits = min(min_edits, edits)
    return min_edits


def _to_low_bytes(text: str) -> np.ndarray:
    """Return the low byte of each code point. Collisions can only lower the computed edit distance."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4].copy()


class _BenchmarkMatcher:
    """Matches one block of benchmark items against texts."""

    def __init__(self, items: Sequence[tuple[int | None, str]], error_rate: float):
        self._items = [
            (item_id, text, int(error_rate * len(text) + 1e-9))
            for item_id, text in items
        ]
        postings, groups = defaultdict(list), []
        for idx, (_, text, max_edits) in enumerate(self._items):
            bounds = [len(text) * i // (max_edits + 1) for i in range(max_edits + 2)]
            seeds_per_group = max(1, _WORD_BITS // -(-len(text) // (max_edits + 1)))
            n_groups = -(-(max_edits + 1) // seeds_per_group)
            for first, last in pairwise(
                (max_edits + 1) * i // n_groups for i in range(n_groups + 1)
            ):
                # By the pigeonhole principle, at least one group has fewer edits than it has seeds.
                for start, end in pairwise(bounds[first : last + 1]):
                    postings[text[start:end]].append(
                        (idx, end, len(groups), end - bounds[first], last - first - 1)
                    )
                groups.append(text[bounds[first] : bounds[last]][:_WORD_BITS])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, seed in enumerate(postings):
            self._automaton.add_word(seed, idx)
        self._automaton.make_automaton()
        self._use_bounds = np.cumsum([0, *map(len, postings.values())])
        self._uses = np.array(
            list(chain.from_iterable(postings.values())), np.int64
        ).reshape(-1, 5)
        self._group_lengths = np.array([len(group) for group in groups], np.uint64)
        self._places = np.zeros((len(groups), 256), np.uint64)
        for idx, group in enumerate(groups):
            np.bitwise_or.at(
                self._places[idx],
                _to_low_bytes(group),
                1 << np.arange(len(group), dtype=np.uint64),
            )

    def _group_fits(
        self, chars: np.ndarray, ends: np.ndarray, posting_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the hits whose seed group matches the surrounding text within the group's edit limit."""
        _, _, groups, seed_ends, max_edits = self._uses[posting_ids].T
        edits = self._group_lengths[groups]
        row_offsets = groups * 256
        top_bit = edits - np.uint64(1)
        min_edits = edits.copy()
        starts = ends - seed_ends - max_edits
        v_pos = np.full(len(posting_ids), ~np.uint64(0))
        v_neg = np.zeros(len(posting_ids), np.uint64)
        char_masks = self._places.ravel()
        for step in range(int((edits.view(np.int64) + 2 * max_edits).max())):
            match_mask = char_masks.take(
                row_offsets + chars.take(starts + step, mode="clip")
            )
            v_pos, v_neg, h_pos, h_neg = _myers_step(match_mask, v_pos, v_neg)
            edits = edits + (h_pos >> top_bit & 1) - (h_neg >> top_bit & 1)
            np.minimum(min_edits, edits, out=min_edits)
        return min_edits.view(np.int64) <= max_edits

    def _promising_hits(self, text: str) -> list[tuple[int, int, int]]:
        """Return (seed end in text, item index, seed end in item) for each hit that passes the group prefilter."""
        ends, seed_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        counts = np.diff(self._use_bounds)[seed_ids]
        cum_counts = np.cumsum(counts)
        chars = _to_low_bytes(text)
        candidates = []
        for start in range(0, int(counts.sum()), _HIT_BATCH_SIZE):
            indices = np.arange(start, min(start + _HIT_BATCH_SIZE, cum_counts[-1]))
            hits = np.searchsorted(cum_counts, indices, side="right")
            posting_ids = self._use_bounds[seed_ids[hits] + 1] - (
                cum_counts[hits] - indices
            )
            is_candidate = self._group_fits(chars, ends[hits] + 1, posting_ids)
            candidates += zip(
                (ends[hits[is_candidate]] + 1).tolist(),
                *self._uses[posting_ids[is_candidate], :2].T.tolist(),
            )
        return candidates

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the matches in each normalized text as (item id, minimum edit distance, item length) tuples."""
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        alignments = defaultdict(set)
        for end, item_idx, seed_end in (
            self._promising_hits("\n".join(texts)) if self._items else ()
        ):
            row = int(np.searchsorted(offsets, end)) - 1
            alignments[row, item_idx].add(end - seed_end - int(offsets[row]))
        matches = [[] for _ in texts]
        for (row, item_idx), starts in alignments.items():
            item_id, pattern, max_edits = self._items[item_idx]
            windows = {
                texts[row][max(start - max_edits, 0) : start + len(pattern) + max_edits]
                for start in starts
            }
            edits = (
                0
                if pattern in texts[row]
                else min(substring_edit_distance(pattern, window) for window in windows)
            )
            if edits <= max_edits:
                matches[row].append((item_id, edits, len(pattern)))
        return matches


def _chunk_by_length(
    values: Sequence, lengths: Sequence[int], chunk_size: int
) -> list[Sequence]:
    """Split a list into consecutive chunks, each with a total length of about ``chunk_size``."""
    bounds = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_size)) + 1
    return [
        values[start:stop]
        for start, stop in pairwise([0, *bounds.tolist(), len(values)])
    ]


def _make_search_fn(
    blocks: Broadcast, error_rate: float
) -> Callable[[pa.StringArray], list]:
    get_matcher = lru_cache(1)(
        lambda block_idx: _BenchmarkMatcher(blocks.value[block_idx], error_rate)
    )

    def search(texts: pa.StringArray) -> list:
        normalized = [normalize(text) for text in texts.to_pylist()]
        chunks = _chunk_by_length(
            normalized, list(map(len, normalized)), _SEARCH_CHUNK_SIZE
        )
        matches = [[] for _ in normalized]
        for block_idx in range(len(blocks.value)):
            for row_matches, block_matches in zip(
                matches, chain.from_iterable(map(get_matcher(block_idx).search, chunks))
            ):
                row_matches += block_matches
        return [matches]

    return search


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 1_000_000,
    broadcast_chars: int = 128_000_000,
) -> DataFrame:
    """Add ``matches`` (``item_id``, minimum ``edits`` and ``item_chars`` per matched item) and ``contaminated``.

    Texts and items (``item_id``, ``text``) are compared in lowercase, ignoring ASCII punctuation and spacing.
    An item matches if some substring of the text is within ``error_rate`` edits per character of it. Very short items
    can match by chance; callers can filter them on ``item_chars``. Null and blank items never match, duplicate items
    count once, and ids may be null. Texts are never split, so even a very long one must fit in a task's memory.

    The documents are scanned once, and a task holds one automaton of about ``block_chars`` characters at a time.
    A benchmark larger than ``broadcast_chars`` is broadcast in parts, with one scan per part.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("error_rate must be at least 0 and below 0.5")
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    n_scans = max(
        1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // broadcast_chars)
    )

    def add_matches(df: DataFrame, scan_idx: int) -> DataFrame:
        scan_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_scans) == scan_idx
        ).collect()
        normalized = [
            (item_id, pattern)
            for item_id, text in scan_items
            if (pattern := normalize(text))
        ]
        blocks = _chunk_by_length(
            normalized, [len(pattern) for _, pattern in normalized], block_chars
        )
        search_factory = partial(
            _make_search_fn,
            docs.sparkSession.sparkContext.broadcast(blocks),
            error_rate,
        )
        return with_text_columns(
            df,
            search_factory,
            _MATCHES_SCHEMA,
            text_bytes=_BUILD_CHUNK_SIZE if blocks[1:] else _SEARCH_CHUNK_SIZE,
        )

    if n_scans == 1:
        flagged = add_matches(docs, 0)
    else:
        # Use the text digest as the join key, stored in a column that is overwritten later anyway.
        keyed = docs.drop("matches").withColumn("contaminated", F.sha2("text", 256))
        all_matches = None
        for scan_idx in range(n_scans):
            scanned = add_matches(keyed.select("contaminated", "text"), scan_idx)
            scan_matches = materialize(
                scanned.select("contaminated", F.explode("matches"))
            )
            all_matches = (
                scan_matches if all_matches is None else all_matches.union(scan_matches)
            )
        matches_by_digest = all_matches.groupBy("contaminated").agg(
            F.collect_set("col").alias("matches")
        )
        flagged = skew_aware_join(keyed, matches_by_digest, ["contaminated"], "left")
    matches = F.sort_array(F.array_distinct(F.coalesce("matches", F.array())))
    return flagged.drop("contaminated").withColumns(
        {"matches": matches, "contaminated": F.array_size(matches) > 0}
    )
