"""Jobs for manual label review: export review sheets, normalize verdicts and merge them into the labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.operators.columns import resolve_label_column
from cyclelens.operators.reports import value_counts
from cyclelens.operators.reviews import (
    get_latest_verdicts,
    normalize_labels,
    deduplicate_reviews,
    build_review_sheet,
    validate_reviews,
    unmapped_spellings,
)
from cyclelens.session import run_concurrently
from cyclelens.sources.cycle_tables import read_cycles
from cyclelens.sources.schemas import SCHEMAS
from cyclelens.sources.storage import checkpoint
from cyclelens.sources.stored_table import StoredTable
from cyclelens.sources.tables import read_table, store, write_report, write_table

_LABEL_SCHEMA = (
    "cycle_id bigint, own_label int, anomaly_label int, review_id bigint, changed boolean, "
    "winner struct<reviewed_at: timestamp_ntz, review_id: bigint, verdict: int>"
)


def normalize_verdicts(
    spark: SparkSession, table: str, output: str, label: str = "is_anomaly"
) -> DataFrame:
    """Normalize labels to 0, 1 or null, write ``normalized`` and a ``report``, and return the normalized table."""
    original = deduplicate_reviews(read_table(spark, table))
    normalized = store(normalize_labels(original, label), f"{output}/normalized")
    sections = {
        "counts_before": value_counts(original, label),
        "counts_after": value_counts(normalized, label),
        "unmapped_spellings": unmapped_spellings(normalized),
    }
    write_report(sections, f"{output}/report")
    return normalized


def export_review(spark: SparkSession, cycles: str, output: str) -> DataFrame:
    """Write every anomaly with its neighbouring cycles as ``label_review.csv``, in order; return the sheet."""
    cycles_df = read_cycles(spark, cycles)
    sheet = checkpoint(build_review_sheet(cycles_df, resolve_label_column(cycles_df)))
    path = f"{output}/label_review.csv"
    write_table(sheet.orderBy("row_no"), path)
    return read_table(spark, path, sheet.schema)


def open_label_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the table that holds each cycle's current label and its source review."""
    return StoredTable(spark, f"{output}/labels", _LABEL_SCHEMA, ("cycle_id",))


def ignored_reviews(spark: SparkSession, output: str) -> StoredTable:
    """Open the quarantine table of rejected reviews and their rejection reasons."""
    return StoredTable(
        spark, f"{output}/quarantine", f"{SCHEMAS['label_reviews']}, reason string"
    )


def _append_batch(table: StoredTable, rows: DataFrame) -> None:
    rows = checkpoint(rows.select(table.columns))
    if not rows.isEmpty():
        table.write(len(table.batches()), rows)


def merge_reviews(
    spark: SparkSession, cycles: str, reviews: str, output: str
) -> DataFrame:
    """Upsert the latest verdict per cycle into ``labels``, a stored copy of the cycle labels.

    Only changed rows are written, so the merge is idempotent. Reviews that can't be parsed or
    don't reference a known cycle are written to ``quarantine``. Returns the stored labels.
    """
    cycles_df = read_cycles(spark, cycles)
    labels = open_label_table(spark, output)
    quarantine = ignored_reviews(spark, output)
    source_labels = cycles_df.selectExpr(
        "bigint(cycle_id) as cycle_id",
        f"int({resolve_label_column(cycles_df)}) as own_label",
    )
    validated = checkpoint(
        validate_reviews(
            read_table(spark, reviews, SCHEMAS["label_reviews"]), source_labels
        )
    )
    stored_labels = labels.read().select(
        "cycle_id", F.struct("own_label", "winner").alias("stored")
    )
    changes = (
        source_labels.join(get_latest_verdicts(validated), "cycle_id", "left")
        .join(stored_labels, "cycle_id", "left")
        .withColumn("winner", F.greatest("winner", "stored.winner"))
        .filter("not stored <=> struct(own_label, winner)")
        .selectExpr(
            "*",
            "coalesce(winner.verdict, own_label) as anomaly_label",
            "winner.review_id",
        )
        .withColumn("changed", F.expr("not anomaly_label <=> own_label"))
    )
    rejected = validated.filter("reason is not null").join(
        quarantine.read(), "review_id", "left_anti"
    )
    run_concurrently(
        spark,
        partial(_append_batch, labels, changes),
        partial(_append_batch, quarantine, rejected),
    )
    return labels.read()
