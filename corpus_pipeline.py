"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables.
All stages but the last preserve the input columns. Null ids and duplicate rows are handled as each operator
defines, and empty input gives empty output. In every stage, a task loads each text in full, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.sql_text import quoted
from cyclelens.llm.batches import materialize
from cyclelens.llm.bpe import BytePairCodec
from cyclelens.llm.decontamination import flag_contamination
from cyclelens.llm.jaccard_join import drop_near_duplicates
from cyclelens.llm.quality import language_column
from cyclelens.llm.queries import TOKENIZER_FILE, read_corpus_table, classify_quality
from cyclelens.llm.repeated_passages import remove_repeated_passages


def _apply_preserving_columns(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply a transform with the passthrough columns packed into a struct, so its output cannot overwrite them."""
    input_cols = ("doc_id", "text", *extra_cols)
    passthrough = F.struct(
        "doc_id", *(quoted(name) for name in docs.columns if name not in input_cols)
    )
    result = transform(docs.select(*input_cols, passthrough.alias("others")))
    return result.select(
        *(
            F.col(name) if name in input_cols else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: junk, abusive, null or blank texts."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return _apply_preserving_columns(
        docs,
        lambda df: classify_quality(df, labels).filter("keep"),
        language_column(docs),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return _apply_preserving_columns(docs, drop_near_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents this leaves empty, and update ``n_chars``."""
    has_text_left = "n_removed = 0 or n_removed < n_words"
    deduped_df = _apply_preserving_columns(
        docs, lambda df: remove_repeated_passages(df).filter(has_text_left)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).filter("not contaminated")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``, the text as the model will see it.

    Unlike the other stages, this one overwrites existing columns with those names.
    """
    return BytePairCodec.load(spark, TOKENIZER_FILE).encode(docs, decode=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
