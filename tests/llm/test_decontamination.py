"""Test approximate substring matching against the standard dynamic programming edit distance."""

import random

import numpy as np
import pandas as pd
import pytest

from cyclelens.llm import queries
from cyclelens.llm.decontamination import (
    substring_edit_distance,
    flag_contamination,
    normalize,
)
from cyclelens.sources.tables import literal_table
from tests.helpers import physical_plan
from tests.llm.corpora import documents, edited, random_prose, with_clashing_columns


def reference_edit_distance(pattern, text):
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.r_[i, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def benchmark(spark, items):
    return literal_table(spark, items, "item_id bigint, text string")


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(10)
    for _ in range(300):
        pattern, text = (
            "".join(rng.choices("abé", k=rng.randint(min_length, 100)))
            for min_length in (1, 0)
        )
        assert substring_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


@pytest.mark.parametrize(("percent", "limits"), [(10, ()), (25, (100, 300)), (0, ())])
def test_finds_exactly_the_items_within_edit_distance_threshold(spark, percent, limits):
    # The code points of a and š have the same low byte.
    rng = random.Random(percent)
    alphabet = "abšé 語"
    items = list(
        enumerate(
            "".join(rng.choices(alphabet, k=size))
            for size in (24, 40, 66, 71, 130, 300)
        )
    )

    def embed_edited_item():
        _, item = rng.choice(items)
        edited_item = edited(
            rng, item, rng.randint(0, 1 + len(item) * percent // 40), alphabet
        )
        prefix, suffix = (
            rng.choices(alphabet, k=rng.choice([0, 60])) for _ in range(2)
        )
        return "".join(prefix + edited_item + suffix)

    texts = [embed_edited_item() for _ in range(160)] + [
        items[5][1][:150],
        items[5][1][150:],
        embed_edited_item() + embed_edited_item(),
    ]
    docs_df = documents(spark, texts, partitions=1)
    result_df = flag_contamination(
        docs_df, benchmark(spark, items), percent / 100, *limits
    )
    rows = result_df.collect()
    for row in rows:
        patterns = ((item_id, normalize(item)) for item_id, item in items)
        distances = [
            (item_id, reference_edit_distance(item, normalize(row.text)), len(item))
            for item_id, item in patterns
        ]
        assert row.matches == [
            match for match in distances if match[1] <= match[2] * percent // 100
        ]
        assert row.contaminated == bool(row.matches)
    assert len(rows) == len(texts) and 40 < sum(row.contaminated for row in rows) < 150


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = "Which river flows through the old town?"
    long_text = (
        random_prose(random.Random(11), 20_000)
        + " WHICH river flows -- through the\nolde town"
    )
    rows = [
        (None, question),
        (None, question),
        (1, None),
        (2, ""),
        (3, "Yes"),
        (4, long_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "matches", "contaminated", "item_id"
    )
    items_df = benchmark(
        spark,
        [
            (7, question),
            (7, question),
            (None, question),
            (8, None),
            (9, ""),
            (10, "Yes"),
        ],
    )
    actual = flag_contamination(docs_df, items_df).orderBy("doc_id").collect()
    exact_matches, fuzzy_matches = (
        [(None, distance, 38), (7, distance, 38)] for distance in (0, 1)
    )
    assert [row.matches for row in actual] == [
        exact_matches,
        exact_matches,
        [],
        [],
        [(10, 0, 3)],
        fuzzy_matches,
    ]
    assert {row.item_id for row in actual} == {"mine"}
    assert [
        row.contaminated
        for row in flag_contamination(docs_df, items_df.limit(0)).collect()
    ] == [False] * 6
    assert flag_contamination(docs_df.limit(0), items_df).collect() == []


def test_finds_short_items_across_multiple_blocks_in_one_scan(spark):
    questions = ["Who wrote Hamlet?", "请问哪一条河流穿过这座古老的城市中心", "?!"]
    docs_df = documents(spark, [f"Quiz: {question}" for question in questions])
    result_df = flag_contamination(
        docs_df, benchmark(spark, enumerate(questions)), block_chars=10
    )
    assert physical_plan(result_df).count("MapInArrow") == 1
    assert [row.matches for row in sorted(result_df.collect())] == [
        [(0, 0, 16)],
        [(1, 0, 18)],
        [],
    ]


def test_benchmark_contamination_query_matches_brute_force(spark, small_dir):
    docs_pdf, items_pdf = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    patterns = sorted(zip(items_pdf.item_id, map(normalize, items_pdf.text)))

    def find_matches(text):
        # Each edit changes at most six 6-grams, so an item cannot match if more than 6 * max_edits are missing.
        ngrams = {text[i : i + 6] for i in range(len(text))}
        for item_id, pattern in patterns:
            max_edits = len(pattern) // 10
            if (
                sum(pattern[i : i + 6] not in ngrams for i in range(len(pattern) - 5))
                <= 6 * max_edits
            ):
                if (distance := reference_edit_distance(pattern, text)) <= max_edits:
                    yield item_id, distance, len(pattern)

    expected = {
        doc_id: list(find_matches(normalize(text)))
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
    }
    rows = queries.benchmark_contamination(spark, small_dir).collect()
    assert (
        any(expected.values()) and {row.doc_id: row.matches for row in rows} == expected
    )
