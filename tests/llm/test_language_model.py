"""Tests for the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclelens.llm import queries
from cyclelens.llm.language_model import (
    fit_mixture_weights,
    score_by_deleted_interpolation,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    random_words,
    with_clashing_columns,
    split_words,
)

START, END = 0, 1


def ngrams(text, order):
    """Return the n-grams ending at each token, from shortest to longest."""
    tokens = [START] * order + split_words(text, lower=True) + [END]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order + 1, len(tokens) + 1)
    ]


class NgramCounts:
    def __init__(self, texts, order):
        grams = [
            gram
            for text in texts
            for token_grams in ngrams(text, order)
            for gram in token_grams
        ]
        self.grams = Counter(grams)
        self.contexts = Counter(gram[:-1] for gram in grams)
        self.tokens, self.distinct = self.contexts[()], sum(
            len(gram) == 1 for gram in self.grams
        )

    def estimates(self, token_grams, excluded):
        """Return the token's bucket and its probability under the uniform distribution and each n-gram order."""
        context_counts = [
            self.contexts[gram[:-1]] - excluded.contexts[gram[:-1]]
            for gram in token_grams
        ]
        nonzero_counts = [count for count in context_counts if count]
        probs = [
            (self.grams[gram] - excluded.grams[gram]) / max(count, 1)
            for gram, count in zip(token_grams, context_counts)
        ]
        return (len(nonzero_counts), (nonzero_counts or [1])[-1].bit_length() - 1), [
            1 / (self.distinct + 1),
            *probs,
        ]

    def summary(self, text, weights, is_held_out=True):
        tokens = ngrams(text, len(weights) - 1)
        unigram_counts = [self.grams[token_grams[0]] for token_grams in tokens]
        base_score = sum(
            math.log10((count + 1) / (self.tokens + self.distinct + 1))
            for count in unigram_counts
        )

        def score(excluded):
            samples = (self.estimates(token_grams, excluded) for token_grams in tokens)
            return sum(
                math.log10(weights[:, *bucket] @ estimates)
                for bucket, estimates in samples
            )

        doc_counts = (
            EMPTY_COUNTS if is_held_out else NgramCounts([text], len(weights) - 1)
        )
        return (
            len(tokens),
            np.count_nonzero(unigram_counts),
            self.tokens,
            base_score,
            score(EMPTY_COUNTS),
            score(doc_counts),
        )


EMPTY_COUNTS = NgramCounts([], 1)


@pytest.fixture(scope="module")
def chain_texts():
    """Generate texts from a noisy second-order Markov chain."""
    rng = random.Random(4)
    vocabulary = random_words(rng, 14)
    successors = {}
    texts = []
    for _ in range(140):
        words = rng.choices(vocabulary, k=2)
        for _ in range(rng.randint(0, 80)):
            successor = successors.setdefault(tuple(words[-2:]), rng.choice(vocabulary))
            words.append(
                rng.choices(
                    [successor, rng.choice(vocabulary), *random_words(rng, 1)],
                    [80, 17, 3],
                )[0]
            )
        texts.append(" ".join(words).capitalize())
    return texts


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (2, 3), (3, 1024)])
def test_scores_and_weights_match_reference(spark, chain_texts, order, fan_out):
    rows = [
        *enumerate(chain_texts),
        (1, chain_texts[1]),
        (201, None),
        (205, " "),
        (None, "É é"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "held_out", "block", "score")
    scored = score_by_deleted_interpolation(
        docs, F.col("doc_id") % 5 == 0, order, block_bytes=4000, fan_out=fan_out
    )
    held_out = {doc_id: doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows}
    train_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    counts = NgramCounts(train_texts, order)
    scores = scored.scores.drop("perplexity").collect()
    expected = [
        (key, held_out[key], *counts.summary(text, scored.weights, held_out[key]))
        for key, text in rows
    ]
    assert_same_rows(scores, expected)

    leave_one_out = (
        (ngrams(text, order), NgramCounts([text], order)) for text in train_texts
    )
    samples = [
        counts.estimates(token_grams, doc_counts)
        for tokens, doc_counts in leave_one_out
        for token_grams in tokens
    ]
    buckets = np.ravel_multi_index(
        np.transpose([bucket for bucket, _ in samples]), scored.weights.shape[1:]
    )
    estimates = np.transpose([probs for _, probs in samples])
    learned_weights = scored.weights.reshape(order + 1, -1)
    optimal_weights = fit_mixture_weights(
        buckets, estimates, np.ones(len(samples)), learned_weights > 0
    )
    actual, optimum = (
        np.log((weights[:, buckets] * estimates).sum(axis=0)).mean()
        for weights in (learned_weights, optimal_weights)
    )
    assert actual == pytest.approx(optimum, abs=2e-3)
    np.testing.assert_allclose(learned_weights.sum(axis=0), 1)
    assert not any(scored.weights[length, :length].any() for length in range(order + 1))
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_rows) > (
        0.7 if order == 3 else 1.01
    ) * sum(row.base_score for row in held_out_rows)


def test_expectation_maximisation_recovers_per_bucket_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    true_weights = np.array([[0.25, 0.9], [0.75, 0.1]])
    token_counts = (true_weights.T @ components).ravel() * 1e6
    actual = fit_mixture_weights(
        np.repeat([0, 1], 3),
        np.tile(components, 2),
        token_counts,
        np.ones((2, 2), bool),
        1e-12,
    )
    np.testing.assert_allclose(actual, true_weights, atol=1e-4)


@pytest.mark.parametrize(
    "texts", [[], ["word " * 400_000, None]], ids=["empty", "long"]
)
def test_scores_are_zero_without_training_rows(spark, texts):
    scores = score_by_deleted_interpolation(
        documents(spark, texts), F.lit(True), order=2
    ).scores
    expected = [
        (doc_id, True, len(split_words(text)) + 1, 0, 0, 0, 0, 0, 1)
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(scores.collect()) == expected


def test_query_counts_all_training_documents_and_beats_baseline_on_held_out_set(
    spark, small_dir
):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts.index
    }
    counts = NgramCounts(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 1
    )
    scores = queries.language_model_scores(spark, small_dir).collect()
    expected = [
        (key, held_out[key], *counts.summary(text, np.ones((2, 2, 64)))[:4])
        for key, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_perplexity_is_lower_for_duplicates_and_comparable_across_splits(
    spark, chain_texts
):
    texts = [*(text for text in chain_texts if len(text) > 200), "word " * 400_000]
    docs = documents(spark, [*texts, texts[1]])
    scores = score_by_deleted_interpolation(
        docs, F.expr(f"doc_id % 5 = 0 and doc_id < {len(texts) - 1}")
    ).scores
    scores = scores.toPandas().set_index("doc_id")
    medians = scores.groupby("held_out").perplexity.median()
    assert (
        medians[False] == pytest.approx(medians[True], rel=0.2)
        and scores.perplexity[1] < medians[False]
    )
    assert (
        scores.n_known[len(texts) - 1] == 400_001
        and scores.perplexity.idxmax() == len(texts) - 1
    )


def test_scores_are_independent_of_block_size(spark, chain_texts):
    # The first text is held out and repeats a bigram far more often than any bigram occurs in the training set.
    texts = ["p q " * 70_000, *chain_texts, "r s t " * 15_000, *chain_texts]
    docs = documents(spark, texts).coalesce(1)
    held_out = F.col("doc_id") % 5 == 0
    large_blocks, small_blocks = (
        score_by_deleted_interpolation(docs, held_out, block_bytes=size)
        for size in (4 << 20, 4000)
    )
    assert_same_rows(large_blocks.scores.collect(), small_blocks.scores.collect())
