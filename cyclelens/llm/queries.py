"""Queries that apply the corpus operators to the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.llm.bpe import BytePairCodec
from cyclelens.llm.centroids import cluster_embeddings
from cyclelens.llm.chat import format_conversations, parse_turns, trained_text
from cyclelens.llm.decontamination import flag_contamination
from cyclelens.llm.jaccard_join import jaccard_components
from cyclelens.llm.language_model import score_by_deleted_interpolation
from cyclelens.llm.licenses import is_restricted, scan_licenses
from cyclelens.llm.merkle import MerkleManifest, proof_digest
from cyclelens.llm.quality import QualityClassifier, language_column, learn_blocklist
from cyclelens.llm.repeated_bytes import remove_repeated_bytes
from cyclelens.llm.repeated_passages import remove_repeated_passages
from cyclelens.llm.spot_signatures import (
    are_similar,
    fingerprint,
    group_by_spot_signatures,
    length_partition,
    jaccard_similarity,
    spot_signatures,
)
from cyclelens.llm.successors import with_successors
from cyclelens.llm.warc import PAGE_ID_PREFIX, read_warc, write_warc
from cyclelens.llm.words import normalize_whitespace
from cyclelens.sources.storage import scratch_folder
from cyclelens.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit and apply the quality classifier, using a blocklist learned from the documents labelled toxic."""
    return QualityClassifier.fit(docs).apply(
        docs, blocklist=learn_blocklist(docs, labels)
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss-span text parsed from the formatted output."""
    segments = format_conversations(turns)
    parsed = parse_turns(F.col("formatted"))
    newline = F.lit("\n")
    turn_texts = F.transform(
        parsed, lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    decoded_segment = F.struct(
        "segment",
        F.array_join(turn_texts, "").alias("said"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sum(F.array_size(parsed)).alias("n_turns"),
        F.sort_array(F.collect_list(decoded_segment)).alias("segments"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    loss_text = F.array_join("segments.trained", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("segments.said", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def measure_edit_robustness(
    docs: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Measure each document's fingerprint similarity to ``edit_fn(text, next_text)`` and to the next document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    feature_cols = {"n_chars": F.length("text"), "own": spot_signatures(F.col("text"))}
    paired = with_successors(
        texts, lambda df: df.withColumns(feature_cols), ["text", "own"]
    )
    edited = paired.withColumn(
        "edited_text", edit_fn(F.col("text"), F.col("next_text"))
    )
    edited = edited.withColumn("edited", spot_signatures(F.col("edited_text")))
    return edited.select(
        "doc_id",
        F.col("n_chars").cast("long"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        jaccard_similarity(F.col("own"), F.col("edited")).alias("near_edited"),
        jaccard_similarity(F.col("own"), F.col("next_own")).alias("near_next"),
        F.array_size("own").alias("n_signatures"),
        length_partition(F.array_size("own"), 0.75).alias("length_partition"),
        are_similar(F.col("own"), F.col("next_own")).alias("duplicates_next"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one seventh of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_by_deleted_interpolation(
        read_corpus_table(spark, data_dir), held_out
    ).scores


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group based on its spot signatures."""
    return group_by_spot_signatures(read_corpus_table(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    encoded = BytePairCodec.load(spark, TOKENIZER_FILE).encode(
        docs, packed=True, decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and flag whether any of them restricts reuse."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    return scanned.select(
        "doc_id", "licenses", is_restricted(F.col("licenses")).alias("restricted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and list the matched items with their edit distances."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    flagged = flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "matches")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents. Return word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read the records back."""
    folder = scratch_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    id_cols = ("record_id", "refers_to")
    page_id, refers_to = (
        F.substring_index(name, PAGE_ID_PREFIX, -1).try_cast("long") for name in id_cols
    )
    # The gzip magic bytes are not valid UTF-8, so no payload can be a nested archive.
    return read_warc(spark, folder, split_bytes=4 << 20, nested_archives=False).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return classify_quality(
        docs.select("doc_id", "text", *language_column(docs)), labels
    ).drop("text", "lang")


def audit_copy(docs: DataFrame, docs_copy: DataFrame) -> DataFrame:
    """Build a Merkle manifest for ``docs`` and verify each document's row in ``docs_copy`` against its root."""
    results = (
        MerkleManifest.build(docs)
        .verify(docs_copy)
        .withColumn("proof_sha256", proof_digest(F.col("proof")))
    )
    return results.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings. Return removal counts and a digest of the kept bytes."""
    deduped = remove_repeated_bytes(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), keep_first=False
    )
    n_spans = F.array_size("removed_spans").cast("long")
    digest = F.sha2("kept_bytes", 256)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings (16 clusters, 3 iterations) and return the assignments, distances and inertia."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings")).report()
