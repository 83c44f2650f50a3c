"""Tests for spot signature extraction and matching against a pure-Python reference implementation."""

import random
import re
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclelens.llm import spot_signatures as spots
from cyclelens.llm.queries import spot_signature_groups
from cyclelens.llm.stop_words import STOP_WORDS
from cyclelens.sources.tables import literal_table
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import (
    documents,
    edited,
    random_prose,
    random_words,
    reference_connected_components,
    with_clashing_columns,
)


def signatures(text, chain=2, distance=1):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word not in STOP_WORDS
    ]
    signature_set = {
        (
            words[pos - 1],
            *(
                words[i]
                for i in content_positions[rank : rank + chain * distance : distance]
            ),
        )
        for rank, pos in enumerate(content_positions)
        if pos and words[pos - 1] in STOP_WORDS
    }
    return signature_set or {
        tuple(words[i : i + (chain + 1) * distance : distance])
        for i in range(len(words))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    edit_vocabulary = random_words(rng, 20)
    variants = []
    for n_sentences, n_copies in ((1, 8), (4, 10), (10, 50), (30, 12)):
        base_words = random_prose(rng, n_sentences).split()
        variants += [
            " ".join(
                edited(
                    rng, base_words, rng.randint(0, n_sentences + 1), edit_vocabulary
                )
            )
            for _ in range(n_copies)
        ]
    return [
        *variants,
        None,
        "",
        "?!",
        "red green blue pink",
        "Red, green; blue - PINK",
        "of the",
        random_prose(rng, 8000),
    ]


@pytest.mark.parametrize(("chain", "distance"), [(2, 1), (3, 2)])
def test_signatures_and_similarity_match_reference(spark, texts, chain, distance):
    pairs = list(zip(texts, texts[1:] + texts[-1:]))
    left, right = (
        spots.spot_signatures(F.col(name), chain=chain, distance=distance).alias(name)
        for name in "ab"
    )
    signatures_df = (
        literal_table(spark, pairs, "a string, b string")
        .coalesce(1)
        .select(left, right)
    )
    left, right = F.col("a"), F.col("b")
    round_trips = spots.parse_signatures(spots.fingerprint(left)) == left
    actual = signatures_df.select(
        F.array_size(left),
        spots.jaccard_similarity(left, right),
        spots.are_similar(left, right),
        round_trips,
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(actual))
    signature_sets = [
        [signatures(text, chain, distance) for text in pair] for pair in pairs
    ]
    assert actual.collect() == [
        (len(a), jaccard(a, b), jaccard(a, b) >= 0.75, True) for a, b in signature_sets
    ]


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = "The mayor opened a bridge over the river Ahr today"
    pages = documents(
        spark, [article, f"Home | Sports | Weather\n{article}\nContact | Imprint"]
    )
    assert (
        pages.select(spots.fingerprint(spots.spot_signatures(F.col("text"))))
        .distinct()
        .count()
        == 1
    )


def brute_force_duplicate_groups(texts):
    sigs = list(map(signatures, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sigs)), 2)
        if sigs[a] and jaccard(sigs[a], sigs[b]) >= 0.75
    ]
    return [
        (doc_id, len(sigs[doc_id]), group_id)
        for doc_id, group_id in reference_connected_components(
            range(len(sigs)), edges
        ).items()
    ]


def test_groups_match_brute_force(spark, texts):
    expected = brute_force_duplicate_groups(texts)
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])]),
        "id",
        "digest",
    )
    actual = spots.group_by_spot_signatures(docs).collect()
    assert_same_rows(actual, [*expected, (None, expected[0][1], None)])


def test_empty_table_has_no_groups(spark):
    assert spots.group_by_spot_signatures(documents(spark, [])).collect() == []


def test_shared_boilerplate_does_not_cause_quadratic_candidate_pairs(
    spark, monkeypatch
):
    def count_and_verify(pairs, *args, original=spots._verified):
        pair_counts.append(pairs.count())
        return original(pairs, *args)

    monkeypatch.setattr(spots, "_verified", count_and_verify)
    rng, pair_counts = random.Random(7), []
    boilerplate = random_prose(rng, 32)
    pages = [f"{boilerplate} {random_prose(rng, 8)}" for _ in range(600)]
    assert_same_rows(
        spots.group_by_spot_signatures(documents(spark, pages)).collect(),
        brute_force_duplicate_groups(pages),
    )
    assert sum(pair_counts) < 3 * len(pages)


def test_query_matches_brute_force(spark, small_dir):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id").text
    assert_same_rows(
        spot_signature_groups(spark, small_dir).collect(),
        brute_force_duplicate_groups(texts),
    )
