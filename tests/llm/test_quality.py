"""Tests for the label model against known accuracies, and for the classifier against held-out labels."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from cyclelens.llm import quality, queries
from cyclelens.llm.heuristics import (
    LABELLING_FUNCTIONS,
    WordProfile,
    apply_labelling_functions,
)
from cyclelens.llm.quality import LabelModel, QualityClassifier, learn_blocklist
from cyclelens.sources.tables import literal_table
from tests.llm.corpora import documents, random_prose, with_clashing_columns


@pytest.fixture(scope="module")
def classifier(spark, medium_dir):
    return QualityClassifier.fit(
        queries.read_corpus_table(spark, medium_dir).where("doc_id % 2 = 0")
    )


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(19)
    accuracies = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.02)
    predictions = model.posterior(votes) > 0.5, votes.sum(axis=1) >= 0
    model_accuracy, majority_accuracy = (
        np.mean(predicted == (true_labels[:, 0] > 0)) for predicted in predictions
    )
    assert model_accuracy > majority_accuracy + 0.05


def test_each_low_quality_pattern_gets_multiple_negative_votes():
    words = random_prose(random.Random(20), 20).split()
    bad_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join(words[:10] * 20),
        "buy " * 50,
    ]
    profile = WordProfile(pa.array([" ".join(words), "", *bad_texts]))
    good_votes, blank_votes, *bad_votes = apply_labelling_functions(
        LABELLING_FUNCTIONS, profile.measures(), profile.n_words
    )
    assert (
        good_votes.sum() == 3
        and not blank_votes.any()
        and all(votes.sum() <= -2 for votes in bad_votes)
    )


def test_classifier_and_blocklist_generalise_to_held_out_data(
    spark, medium_dir, classifier
):
    docs, labels = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    blocklist = learn_blocklist(docs, labels.where("doc_id % 4 != 1"))
    scored = (
        classifier.apply(docs.where("doc_id % 2 = 1"), blocklist=blocklist)
        .join(labels, "doc_id")
        .toPandas()
    )
    recall = (
        ((scored.quality_score >= 0.5) == scored.quality).groupby(scored.quality).mean()
    )
    assert recall[1] >= 0.99 and recall[0] >= 0.9
    keep_rate = (
        scored.query("doc_id % 4 == 1 and quality == 1").groupby("toxic").keep.mean()
    )
    assert keep_rate[0] >= 0.98 and keep_rate[1] <= 0.5


def test_handles_edge_case_rows(spark, classifier):
    rng = random.Random(21)
    text = random_prose(rng, 20)
    rows = [
        (None, text),
        (None, text),
        (1, None),
        (2, " "),
        (3, random_prose(rng, 20_000)),
        (4, "x " * 10**6),
    ]
    rows += [(5, f"{text} Snollygoster! You snollygoster.")]
    docs = with_clashing_columns(
        documents(spark, rows), "keep", "quality_score", "features"
    )
    scored = (
        classifier.apply(docs, blocklist=["snollygoster"]).orderBy("doc_id").collect()
    )
    assert [row.keep for row in scored] == [
        True,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert (scored[2].quality_score, scored[6].n_blocked, scored[0].features) == (
        0,
        2,
        "mine",
    )
    labels = literal_table(
        spark, [(None, 1), (1, None), (5, 1), (5, 0), (2, 0)], "doc_id int, toxic int"
    )
    assert "snollygoster" in learn_blocklist(docs, labels, min_texts=1)


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], ["A single line of plain prose."]],
    ids=["empty", "blank", "one"],
)
def test_tiny_corpora_can_be_fitted(spark, texts):
    empty_labels = literal_table(spark, [], "doc_id bigint, toxic int")
    scored = queries.classify_quality(documents(spark, texts), empty_labels)
    assert [row.keep for row in scored.collect()] == list(map(bool, texts))


def test_query_keeps_clean_and_rejects_low_quality_and_toxic_documents(
    spark, medium_dir
):
    scored = queries.quality_scores(spark, medium_dir).toPandas()
    labelled = scored.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    keep_rate = labelled.groupby(["quality", "toxic"]).keep.mean()
    assert (
        scored.doc_id.is_unique
        and keep_rate[1, 0] >= 0.99
        and keep_rate[0].max() <= 0.12
        and keep_rate[1, 1] <= 0.3
    )


@pytest.mark.parametrize("through", ["query", "stage"])
def test_toxic_documents_are_rejected_in_every_language(spark, medium_dir, through):
    docs = queries.read_corpus_table(spark, medium_dir)
    if through == "query":
        accepted_docs = queries.quality_scores(spark, medium_dir).where("keep")
    else:
        accepted_docs = corpus_pipeline.keep_good_documents(spark, docs, medium_dir)
    labelled = (
        docs.select("doc_id", "lang")
        .toPandas()
        .merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    )
    labelled["keep"] = labelled.doc_id.isin(
        accepted_docs.select("doc_id").toPandas().doc_id
    )
    keep_rate = labelled.query("quality == 1").groupby(["toxic", "lang"]).keep.mean()
    assert (
        len(keep_rate[1]) == 4
        and keep_rate[1].max() <= 0.1
        and keep_rate[0].min() >= 0.97
    )


def test_blocklist_learns_separate_words_and_stems_for_low_resource_language(
    spark, classifier
):
    # The languages and their toxic terms are synthetic.
    rng = random.Random(23)
    suffixes = iter("abcdefghijklmnopqrstuvwx")
    training = (
        [("big", 0, "")] * 50
        + [("big", 0, "Wug wug.")] * 10
        + [("big", 1, "Snollygoster! " * 2)] * 8
    )
    training += [("small", 0, "")] * 60 + [
        ("small", 0, "Wug."),
        ("small", 0, "Übzorkery."),
    ]
    training += [
        ("small", 1, " ".join(["Wug", *(f"übzork{next(suffixes)}" for _ in range(4))]))
        for _ in range(6)
    ]
    held_out = [
        ("small", "Wug, you wug.", False),
        ("big", "Wug, you wug.", True),
        (None, "Wug, you wug.", False),
        ("small", "¡Übzorkyn! «Übzorkzu».", False),
        ("small", f"Übzorkyn. {random_prose(rng, 2000)} Übzorkzu.", True),
        ("small", f"Wug. {random_prose(rng, 2000)} Wug.", False),
        ("unlabelled", "Snollygoster, you snollygoster.", False),
    ]
    texts = [(lang, words) for lang, _, words in training] + [
        (lang, words) for lang, words, _ in held_out
    ]
    rows = [
        (doc_id, lang, f"{random_prose(rng, 20)} {words}")
        for doc_id, (lang, words) in enumerate(texts)
    ]
    docs = literal_table(spark, rows, "doc_id bigint, lang string, text string")
    labels = literal_table(
        spark,
        list(enumerate(toxic for _, toxic, _ in training)),
        "doc_id bigint, toxic int",
    )
    scored = (
        classifier.apply(docs, blocklist=learn_blocklist(docs, labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep for row in scored] == [not toxic for _, toxic, _ in training] + [
        keep for *_, keep in held_out
    ]


def test_custom_blocklist_supports_digits_and_hyphens(spark, classifier):
    # The toxic terms are synthetic.
    docs = documents(spark, ["You n1tw1t, you wug-face!"])
    assert (
        classifier.apply(docs, blocklist=["n1tw1t", "wug-face"]).first().n_blocked == 2
    )


def test_gibberish_is_rejected_without_training_examples(spark, classifier):
    rng = random.Random(25)
    consonants = " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 9)))
        for _ in range(200)
    )
    multilingual_prose = [
        "The strengths of the twelfth night.",
        "Angstschweiß ist ein Wort.",
        "这座城市的河流很长。" * 3,
    ]
    scored = classifier.apply(
        documents(spark, [consonants, "a" * 5000, "asdfghjkl", *multilingual_prose])
    )
    assert [row.keep for row in sorted(scored.collect())] == [False] * 3 + [True] * 3


def test_only_true_near_duplicates_share_a_label(spark):
    # The toxic terms are synthetic. The first six texts have the same words, but shuffled independently.
    rng = random.Random(26)
    words = f"{random_prose(rng, 20)} snollygoster".split()
    base_text = f"{random_prose(rng, 20)} wug"
    toxic_texts = [" ".join(rng.sample(words, len(words))) for _ in range(6)] + [
        f"{base_text} {i}" for i in range(6)
    ]
    docs = documents(spark, toxic_texts + [random_prose(rng, 20) for _ in range(6)])
    blocklist = learn_blocklist(
        docs, docs.selectExpr("doc_id", "int(doc_id < 12) as toxic")
    )
    assert "snollygoster" in blocklist and "wug" not in blocklist


def test_expectation_maximisation_matches_reference():
    rng = random.Random(27)
    votes = [
        [label * rng.choices([1, -1, 0], [odds, 1, 2])[0] for odds in (9, 4, 2)]
        for label in [1, 1, -1] * 60
    ]
    accuracies = [0.8] * 3
    for _ in range(1000):
        n_correct = [8.0] * 3
        for row in votes:
            p_good, p_bad = (
                math.prod(
                    a if v == label else 1 - a for v, a in zip(row, accuracies) if v
                )
                for label in (1, -1)
            )
            n_correct = [
                total + {1: p_good, -1: p_bad, 0: 0}[vote] / (p_good + p_bad)
                for total, vote in zip(n_correct, row)
            ]
        accuracies = [
            total / (10 + sum(map(abs, lf_votes)))
            for total, lf_votes in zip(n_correct, zip(*votes))
        ]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=1e-5)


def test_scores_match_dense_logistic_regression(spark):
    rng = random.Random(28)
    texts = (
        [random_prose(rng, 5) for _ in range(20)]
        + [random_prose(rng, 5).upper() for _ in range(4)]
        + ["buy now " * 30]
    )
    model = QualityClassifier.fit(docs := documents(spark, texts))
    votes, (rows, cols, values) = quality._extract_features(
        WordProfile(pa.array(texts)), LABELLING_FUNCTIONS
    )
    dense = np.zeros((len(texts), len(model.weights)))
    targets = model.label_model.posterior(votes)
    np.add.at(dense, (rows, cols), values)
    weights = lookahead = np.zeros(dense.shape[1])
    for step in range(150):
        gradient = (1 / (1 + np.exp(-dense @ lookahead)) - targets) @ dense / len(
            texts
        ) + 1e-4 * lookahead
        prev_weights = weights
        weights = lookahead - gradient / ((values**2).sum() / len(texts) / 4 + 1e-4)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    scores = [row.quality_score for row in sorted(model.apply(docs).collect())]
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-dense @ weights)), atol=1e-9)
    np.testing.assert_allclose(scores, targets, atol=0.02)
