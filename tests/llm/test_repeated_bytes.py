"""Tests for suffix arrays and byte-level deduplication against a brute-force reference. All texts are synthetic."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclelens.llm import repeated_bytes
from cyclelens.llm.queries import repeated_byte_removal
from cyclelens.llm.repeated_bytes import remove_repeated_bytes
from cyclelens.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.corpora import documents, random_prose, with_clashing_columns


def brute_force(texts, size, keep_first):
    """Return the retained bytes and removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + size] for text in texts for pos in range(len(text) - size + 1)
    )
    seen, results = set(), []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - size + 1):
            if counts[window := text[pos : pos + size]] > 1:
                removed_mask[pos : pos + size] |= window in seen or not keep_first
                seen.add(window)
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
                list(zip(bounds[::2], bounds[1::2])),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, size, keep_first, **options):
    rows = remove_repeated_bytes(
        documents(spark, texts), size, keep_first, **options
    ).collect()
    rows.sort(key=lambda row: row.doc_id)
    assert [
        (row.kept_bytes, [*map(tuple, row.removed_spans)]) for row in rows
    ] == brute_force(texts, size, keep_first)
    assert all(row.n_bytes == row.n_removed + len(row.kept_bytes) for row in rows)


@settings(deadline=None)
@given(st.text("ab\0é", min_size=6, max_size=70), st.integers(1, 6), st.randoms())
def test_longest_previous_factors_match_brute_force(text, depth, rng):
    data = text.encode()
    starts = np.array(rng.sample(range(len(data) - depth + 1), len(data) - depth + 1))
    order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    positions = starts[order]

    def common_prefix_length(left, right):
        return len(
            os.path.commonprefix(
                [data[left : left + depth], data[right : right + depth]]
            )
        )

    assert [data[pos : pos + depth] for pos in positions] == sorted(
        data[pos : pos + depth] for pos in starts
    )
    for pos, length, match in zip(positions, *longest_previous_factors(positions, lcp)):
        assert length == max(
            (common_prefix_length(pos, prev_pos) for prev_pos in range(pos)), default=0
        )
        assert (
            not length
            or positions[match] < pos
            and common_prefix_length(pos, positions[match]) == length
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_deduplicates_documents_passages_and_periodic_text(spark, keep_first):
    rng = random.Random(2)
    base_text = random_prose(rng, 12)
    passage = random_prose(rng, 6)
    long_text = random_prose(rng, 1200)
    texts = [
        *(
            base_text,
            base_text,
            base_text[:400] + "#" + base_text[401:],
            None,
            "",
            "short",
            "short",
        ),
        *(
            f"{random_prose(rng, 2)}<{passage[:size]}{suffix}"
            for size, suffix in ((198, "1"), (199, "2"), (200, "3"), (300, "4"))
        ),
        *(
            "a" * 200,
            "b" * 201,
            "xyz" * 400,
            "é" * 99 + "ü",
            passage[:150],
            passage[150:],
        ),
        # The repeated span crosses a chunk boundary within the text and occurs again at the very end.
        long_text + long_text[32_700:32_950],
    ]
    assert_matches_brute_force(spark, texts, 200, keep_first)


@pytest.mark.parametrize(("size", "keep_first"), [(1, True), (9, False), (24, True)])
def test_key_salting_preserves_all_matches(spark, size, keep_first):
    rng = random.Random(size)
    shared_line = "a line that every text has"
    texts = [
        "".join(rng.choices("abc", k=30))
        + shared_line
        + "".join(rng.choices("ab", k=30))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, texts + texts[:1] * 30, size, keep_first, shard_suffixes=100
    )


def test_frequent_passage_is_split_across_suffix_array_shards(
    spark, as_if_huge, monkeypatch
):
    def sort_with_size_check(data, starts, depth):
        assert len(starts) < 2500
        return sort_suffixes(data, starts, depth)

    monkeypatch.setattr(repeated_bytes, "sort_suffixes", sort_with_size_check)
    rng = random.Random(3)
    passage = random_prose(rng, 2)
    texts = [
        f"{random_prose(rng, 1)} {passage} {random_prose(rng, 1)}" for _ in range(400)
    ]
    assert_matches_brute_force(spark, texts, 60, True, shard_suffixes=800)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "ééé-one"),
        (1, "ééé-one"),
        (2, "Ωaéééb"),
        (None, "-one!"),
        (3, None),
        (4, "ĩéé"),
        (None, None),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "n_removed", "others", "start", "row_id", "a.b"
    )
    deduped = remove_repeated_bytes(docs, 5)
    assert deduped.columns[:6] == ["doc_id", "text", "others", "start", "row_id", "a.b"]
    assert Counter(
        (row.doc_id, row.text, row.kept_bytes, row.n_removed, row["a.b"])
        for row in deduped.collect()
    ) == {
        (1, "ééé-one", "ééé-one".encode(), 0, "mine"): 2,
        (2, "Ωab", "Ωab".encode(), 6, "mine"): 1,
        (3, None, b"", 0, "mine"): 1,
        (4, "", b"\xc4", 5, "mine"): 1,
        (None, "-one!", b"-one!", 0, "mine"): 1,
        (None, None, b"", 0, "mine"): 1,
    }
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (kept_bytes, spans) in zip(
            docs.doc_id, docs.text, brute_force(docs.text, 200, False)
        )
    ]
    assert (
        sorted(map(tuple, repeated_byte_removal(spark, small_dir).collect()))
        == expected
    )
    assert 10 < sum(n_removed > 0 for _, _, n_removed, _, _ in expected) < len(expected)
