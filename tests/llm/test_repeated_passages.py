"""Tests for passage deduplication against a reference that indexes every sliding window in a dictionary."""

import random

import pytest

from cyclelens.llm import queries, queries_sql, repeated_passages
from cyclelens.llm.repeated_passages import remove_repeated_passages
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    documents,
    edited,
    random_words,
    with_clashing_columns,
    split_words,
)


def reference_passage_dedup(rows, window):
    def extract_windows(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for passage in extract_windows(doc_id, text):
            min_doc_ids[passage] = min(min_doc_ids.get(passage, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            pos
            for pos, passage in enumerate(extract_windows(doc_id, text))
            if min_doc_ids[passage] < doc_id
        ]
        removed, words = {
            pos for start in starts for pos in range(start, start + window)
        }, split_words(text)
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def assert_matches_reference(docs, rows, window, **options):
    actual = remove_repeated_passages(docs, window, **options).collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in actual
    ]
    assert_same_rows(summary, list(reference_passage_dedup(rows, window)))
    return actual


@pytest.mark.parametrize(
    ("window", "common_from"), [(50, 10), (50, 10**9), (8, 4), (3, 10)]
)
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, window, common_from
):
    rng = random.Random(window)
    passages = [
        random_words(rng, size) for size in (window - 1, window, window + 1, 180)
    ]
    line = random_words(rng, 9)

    def sample_fragment():
        passage = rng.choice(passages)
        excerpt = passage[rng.randrange(len(passage)) :][: rng.randint(1, 120)]
        repeated_words = rng.choices("xy", [20, 1], k=rng.randint(1, 90))
        return rng.choice(
            [
                passage,
                passage,
                excerpt,
                edited(rng, passage, 1, line),
                line,
                repeated_words,
                random_words(rng, 30),
            ]
        )

    texts = [
        [word for _ in range(rng.randint(1, 4)) for word in sample_fragment()]
        for _ in range(150)
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)
        for words in texts
    ]
    rows = list(
        zip(
            rng.sample(range(-300, 300), 154),
            [*texts, texts[0], texts[1].upper(), "", None],
        )
    )
    actual = assert_matches_reference(
        documents(spark, rows), rows, window, common_from=common_from
    )
    assert any(0 < row.n_removed < row.n_words for row in actual)


def test_preserves_remaining_whitespace_and_other_columns(spark):
    texts = ["a b c d", " x\n\na  b c y\tz ", " untouched\n", None, "b c d"]
    docs = with_clashing_columns(
        documents(spark, texts), "shared", "start", "n_removed", "removed_spans"
    )
    deduped = (
        remove_repeated_passages(docs, 3)
        .orderBy("doc_id")
        .select("text", "removed_spans", "shared")
        .collect()
    )
    assert [row.text for row in deduped] == [
        "a b c d",
        "x\n\ny\tz",
        " untouched\n",
        None,
        "",
    ]
    assert [row.removed_spans for row in deduped] == [[], [(1, 4)], [], [], [(0, 3)]]
    assert {row.shared for row in deduped} == {"mine"}


def test_handles_edge_case_rows_and_long_texts_without_broadcasts(spark, as_if_huge):
    long_text = " ".join(random_words(random.Random(3), 150_000))
    rows = [(1, "a b c d e f g")] * 2 + [
        (1, "b c d e f g h"),
        (2, "x a b c d e f"),
        (2, "q r s t u v w"),
    ]
    rows += [
        (2, "x a b c d e f"),
        (None, "a b c d e f g"),
        (2**62, "new " + long_text),
        (7, long_text),
        (8, "y" * 2_000_000),
    ]
    assert_matches_reference(documents(spark, rows), rows, 6)


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.repeated_passage_removal(spark, small_dir)
    assert_matches_sql(result, queries_sql.REPEATED_PASSAGE_REMOVAL, small_dir)


@pytest.mark.parametrize("common_from", [500, 10**9])
def test_two_word_vocabulary_does_not_cause_bucket_skew(
    spark, monkeypatch, common_from
):
    def process_with_size_check(window, runs, original=repeated_passages._judge_bucket):
        runs = list(runs)
        assert (
            sum(
                stop - start - window + 1
                for _, packed, *_, start, stop in runs
                if packed
            )
            <= 400
        )
        return original(window, runs)

    monkeypatch.setattr(repeated_passages, "_judge_bucket", process_with_size_check)
    rng = random.Random(9)
    logs = [rng.choices(["ok", "fail"], k=300) for _ in range(60)]
    rows = list(enumerate(map(" ".join, [*logs, logs[0][:120] + logs[1][100:]])))
    actual = assert_matches_reference(
        documents(spark, rows), rows, 50, common_from=common_from, bucket_windows=400
    )
    assert sum(row.n_removed for row in actual) == 320
