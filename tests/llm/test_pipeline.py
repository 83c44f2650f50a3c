"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random

import pytest

import corpus_pipeline
from cyclelens.sources.tables import literal_table, store, table_path
from tests.llm.corpora import documents, random_prose, with_clashing_columns


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(22)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = dict(enumerate(random_prose(rng, 15) for _ in range(60)))
    passage = random_prose(rng, 10)
    question = random_prose(rng, 3)
    texts |= {doc_id: f"{random_prose(rng, 1)} " * 30 for doc_id in range(100, 110)} | {
        110: None,
        111: "",
    }
    texts |= {200: texts[0], 201: texts[1] + " Addendum."}
    texts |= {
        300: f"{random_prose(rng, 15)} {passage}",
        301: f"{passage} {random_prose(rng, 15)}",
        302: passage,
    }
    texts |= {
        400: f"{random_prose(rng, 9)} {question}",
        500: random_prose(rng, 15_000),
        None: random_prose(rng, 15),
    }
    docs = documents(spark, [*texts.items(), (5, texts[5])]).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    )
    docs = with_clashing_columns(docs, "keep", "others", "n_removed", "n_tokens", "a.b")
    store(docs, table_path(data_dir, "documents"))
    store(
        literal_table(spark, [(0, question)], "item_id bigint, text string"),
        table_path(data_dir, "benchmark"),
    )
    store(
        literal_table(spark, [], "doc_id bigint, quality int, toxic int"),
        table_path(data_dir, "labels"),
    )
    return data_dir, texts, passage


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, planted):
    data_dir, texts, passage = planted
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(100, 112)), {200, 201}, {302}, {400}]
    ):
        docs, remaining_ids = (
            store(stage(spark, docs, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs.dtypes == dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert len(encoded) == len(remaining_ids) + 1
    for row in encoded:
        assert row.text == texts[row.doc_id].removeprefix(
            f"{passage} "
        ) and row.n_chars == len(row.text)
        assert row.decoded.replace(" ", "").replace(
            "</w>", ""
        ) == row.text.lower().replace(" ", "")
        assert (
            row.n_tokens == len(row.token_ids)
            and row.keep == row.others == row.n_removed == row["a.b"] == "mine"
        )


def test_pipeline_handles_empty_corpus(spark, planted, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        store(
            spark.read.parquet(table_path(planted[0], name)).limit(0),
            table_path(tmp_path, name),
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
