"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cyclelens.llm import queries, queries_sql
from cyclelens.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    edited,
    random_words,
    reference_connected_components,
    with_clashing_columns,
    split_words,
)


def brute_force_jaccard_join(texts, width, threshold_percent):
    tokenized = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= threshold_percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), component_ids[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicates(seed):
    """Generate near-threshold clusters, a transitive chain, a large cluster, shared passages and edge cases."""
    rng = random.Random(seed)
    replacements, shared_passage, texts = (
        random_words(rng, 30),
        random_words(rng, 40),
        [],
    )
    for size in (6, 20, 60, 61, 150, 400):
        base = random_words(rng, size)
        texts += [
            edited(rng, base, rng.randint(0, 1 + size // 18), replacements)
            for _ in range(10)
        ]
    chain_words = random_words(rng, 300)
    texts += [chain_words[start : start + 74] for start in (0, 10, 20, 30, 41, 51, 61)]
    large_cluster_base = random_words(rng, 80)
    texts += [
        edited(rng, large_cluster_base, rng.choice([0, 1, 2, 5]), replacements)
        for _ in range(90)
    ]
    texts += [shared_passage + random_words(rng, rng.randint(0, 25)) for _ in range(30)]
    texts = [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " ",
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
        "x " * 3000,
        "x " * 7,
        texts[30].upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "layout"),
    [(5, 75, {"shard_shingles": 700, "common_from": 20}), (2, 90, {})],
)
def test_components_and_edge_counts_match_brute_force(spark, width, percent, layout):
    texts = make_near_duplicates(width)
    result_df = jaccard_components(
        documents(spark, texts), width, percent, count_links=True, **layout
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_join(
        texts, width, percent
    )


def test_sharding_a_skewed_partition_preserves_all_edges(spark):
    rng = random.Random(11)
    replacements = random_words(rng, 30)
    base = random_words(rng, 70)
    texts = [
        " ".join(edited(rng, base, rng.randint(1, 3), replacements)) for _ in range(80)
    ]
    result_df = jaccard_components(
        documents(spark, texts), count_links=True, shard_shingles=100
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_join(texts, 5, 75)


def test_handles_edge_case_rows_and_long_texts_without_broadcast(spark, as_if_huge):
    long_doc_words = random_words(random.Random(3), 200_000)
    rows = [
        (-5, " ".join(long_doc_words)),
        (2**62, " ".join(long_doc_words[9:])),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (None, "a b"),
    ]
    rows += [
        (3, "a b"),
        (3, "u v w x y z"),
        (4, "U V W X Y Z"),
        (6, "alone"),
        (6, "alone"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), "component_id", "text_key", "digest", "home"
    )
    expected = [
        (-5, 199_996, -5),
        (2**62, 199_987, -5),
        (1, 1, 1),
        (2, 1, 1),
        (None, 1, None),
        (3, 2, 3),
        (4, 2, 3),
    ]
    assert_same_rows(jaccard_components(docs_df).collect(), [*expected, (6, 1, 6)])


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_components_query_matches_sql(spark, medium_dir):
    result_df = queries.near_duplicate_components(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, medium_dir)
