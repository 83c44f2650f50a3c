"""Test word hashing, T-occurrence search and connected components against pure Python references."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclelens.llm.batches import pieces
from cyclelens.llm.common_shingles import find_common_in_chunk
from cyclelens.llm.components import connected_components
from cyclelens.llm.divide_skip import divide_skip
from cyclelens.llm.words import HashIndex, Words, sliding_min
from cyclelens.sources.tables import literal_table
from tests.llm.corpora import reference_connected_components, split_words

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
fragments = st.sampled_from(
    ["a", "B", "é", "\0", "12345678", " ", "\n", "\x0b", "\xa0", "\x1c"]
)
texts = st.lists(
    st.none() | st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=6
)
id_lists = st.sets(st.integers(0, 25), min_size=1).map(sorted)


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@deterministic_settings
@given(texts, st.booleans(), st.integers(1, 4))
def test_word_and_shingle_hashes_are_one_to_one(docs, lower, width):
    words = Words.of(pa.array(["cut off", *docs], pa.string())[1:], lower)
    expected = [split_words(t, lower) for t in docs]
    assert words.counts.tolist() == list(map(len, expected))
    assert_one_to_one(words.hashes().tolist(), sum(expected, []))
    shingles = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in expected
    ]
    hashes, offsets = words.shingles(width)
    assert np.diff(offsets).tolist() == list(map(len, shingles))
    assert_one_to_one(hashes.tolist(), sum(shingles, []))


@deterministic_settings
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_sliding_min_common_hashes_and_index_lookup(values, width):
    hashes = np.array(values, np.uint64) << 61
    windows = [hashes[i : i + width] for i in range(len(values) - width + 1)]
    assert sliding_min(hashes, width).tolist() == list(map(min, windows))
    common_hashes, counts = find_common_in_chunk(hashes)
    expected = {
        value: count for value, count in Counter(hashes.tolist()).items() if count >= 4
    }
    assert (
        dict(zip(common_hashes.view(np.uint64).tolist(), counts.tolist())) == expected
    )
    match_indices, _ = HashIndex(common_hashes.view(np.uint64)).find(hashes)
    assert match_indices.tolist() == [
        i for i, value in enumerate(hashes.tolist()) if value in expected
    ]


def test_batch_splitting_preserves_rows_and_limits_chunk_size():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 500, "", *["c" * 40] * 10]})
    chunks = list(pieces([batch.slice(0, 0), batch], 100))
    assert pa.Table.from_batches(chunks).equals(pa.Table.from_batches([batch]))
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[:-1]) < 100
        for chunk in chunks
    )


@deterministic_settings
@given(st.lists(id_lists, max_size=60), st.integers(1, 40), st.integers(1, 3))
def test_divide_skip_finds_ids_meeting_occurrence_threshold(
    posting_lists, threshold, stride
):
    counts = sorted(Counter(doc_id for ids in posting_lists for doc_id in ids).items())
    expected = [
        (doc_id, count)
        for doc_id, count in counts
        if count >= threshold and doc_id % stride == 0
    ]
    assert (
        list(
            divide_skip(
                posting_lists, threshold, lambda doc_id: doc_id + -doc_id % stride
            )
        )
        == expected
    )


def test_divide_skip_merges_many_long_posting_lists():
    rng = random.Random(1)
    probabilities = [rng.choice([0.05, 0.5, 0.75, 0.95]) for _ in range(400)]
    posting_lists = [
        [doc_id for doc_id, p in enumerate(probabilities) if rng.random() < p]
        for _ in range(200)
    ]
    counts = sorted(Counter(doc_id for ids in posting_lists for doc_id in ids).items())
    assert list(divide_skip(posting_lists, 150)) == [
        (doc_id, count) for doc_id, count in counts if count >= 150
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(-20, 20), 40)),
        *((100, leaf) for leaf in range(50, 90)),
        (7, 7),
        (200, 200),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        literal_table(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
