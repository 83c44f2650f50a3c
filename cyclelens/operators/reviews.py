"""Label review: build review sheets for inspectors and validate their manually entered verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.text import parse_number, trim_unicode
from cyclelens.operators.columns import existing_columns, require_columns
from cyclelens.operators.series import SeriesSpec, assign_global_positions
from cyclelens.operators.skew import skew_aware_join
from cyclelens.operators.statistics import table_stats
from cyclelens.sources.storage import checkpoint

# The accepted spellings of a verdict, after trimming and lower-casing.
ANOMALY_LABEL_ALIASES = ("true", "t", "1", "1.0", "yes", "y", "anomaly", "-1", "-1.0")
NORMAL_LABEL_ALIASES = ("false", "f", "0", "0.0", "no", "n", "normal")
# Offsets, relative to each anomaly, of the rows included in a review sheet.
REVIEW_OFFSETS = (-3, -1, 0, 1, 3)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by ``review_id``; a table without that column is returned unchanged."""
    return (
        reviews.dropDuplicates(["review_id"])
        if "review_id" in reviews.columns
        else reviews
    )


def normalize_labels(df: DataFrame, label: str = "is_anomaly") -> DataFrame:
    """Normalize the label to 1, 0 or null, adding its cleaned ``spelling`` and an ``unmapped`` flag."""
    require_columns(df, label)
    spelling = F.col("spelling")
    verdict = F.when(spelling.isin(*ANOMALY_LABEL_ALIASES), 1).when(
        spelling.isin(*NORMAL_LABEL_ALIASES), 0
    )
    return (
        df.withColumn("spelling", F.lower(trim_unicode(F.col(label).cast("string"))))
        .withColumn(label, verdict)
        .withColumn(
            "unmapped", F.col(label).isNull() & spelling.isNotNull() & (spelling != "")
        )
    )


def unmapped_spellings(normalized: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent unmapped spellings, with their counts in ``rows``."""
    counts = (
        normalized.filter("unmapped")
        .groupBy("spelling")
        .agg(F.count("*").alias("rows"))
    )
    return counts.orderBy(F.desc("rows"), "spelling").limit(top_n)


def _build_check_results(
    df: DataFrame, keys: Sequence[str], violations: dict[str, Column], **context: Column
) -> DataFrame:
    counts = (
        count.cast("bigint").alias(name)
        for name, count in (context | violations).items()
    )
    checks = (
        df.groupBy(*keys)
        .agg(*counts)
        .unpivot([*keys, *context], list(violations), "check_name", "violations")
    )
    return checks.select(
        *keys,
        "check_name",
        *context,
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def check_labels(
    df: DataFrame,
    label: str = "is_anomaly",
    keys: Sequence[str] = (),
    min_positives: int = 5,
) -> DataFrame:
    """Check that labels are present, numeric and binary, with enough anomalies. Count violations by ``keys``."""
    require_columns(df, label)
    text = F.coalesce(trim_unicode(F.col(label).cast("string")), F.lit(""))
    parsed = df.select(*keys, text.alias("text")).withColumn(
        "number", parse_number("text")
    )
    violations = {
        "not_null": F.expr("count_if(text = '')"),
        "numeric": F.expr("count_if(text != '' and number is null)"),
        "binary": F.expr("count_if(number != 0 and number != 1)"),
        "min_positives": F.expr(f"greatest({min_positives} - count_if(number = 1), 0)"),
    }
    return _build_check_results(parsed, keys, violations)


def check_synthetic(df: DataFrame, label: str = "is_anomaly") -> DataFrame:
    """Check that the table is non-empty, has both flag columns and holds only synthetic rows with a numeric label of 1.

    A missing flag column is treated as all null. Each check reports its ``violations`` and ``rows_checked``.
    """
    label_text, synthetic_flag = (
        (F.col(name) if name in df.columns else F.lit(None)).cast("string")
        for name in (label, "is_synthetic")
    )
    parsed = df.select(
        label_text.alias("text"), F.lower(synthetic_flag).alias("mark")
    ).withColumn("number", parse_number("text"))
    violations = {
        "not_empty": F.expr("count(*) = 0"),
        "flag_columns": F.lit(2 - len(existing_columns(df, [label, "is_synthetic"]))),
        "label_numeric": F.expr("count(*) - count(number)"),
        "all_anomalous": F.expr("count(*) - count_if(number = 1)"),
        "all_synthetic": F.expr("count(*) - count_if(mark in ('true', '1'))"),
    }
    return _build_check_results(parsed, (), violations, rows_checked=F.count("*"))


def first_anomalies(
    cycles: DataFrame, label: str, limit: int = 20, max_columns: int = 12
) -> DataFrame:
    """Return the first ``limit`` anomalies by ``cycle_id``, with ``row_no`` and the first ``max_columns`` columns."""
    first_ids = (
        cycles.filter(F.col(label) == 1)
        .select("cycle_id")
        .orderBy("cycle_id")
        .limit(limit)
    )
    cutoff_id = table_stats(first_ids, last=F.max("cycle_id")).last
    # Cycles after the cutoff can't affect these row numbers.
    numbered = SeriesSpec(["cycle_id"]).number(
        cycles.filter(F.col("cycle_id") <= F.lit(cutoff_id)), "row_no"
    )
    preview_columns = [
        name for name in cycles.columns[:max_columns] if name != "cycle_id"
    ]
    return numbered.filter(F.col(label) == 1).select(
        "cycle_id", "row_no", *preview_columns
    )


def build_review_sheet(
    cycles: DataFrame, label: str, offsets: Sequence[int] = REVIEW_OFFSETS
) -> DataFrame:
    """Return the rows at ``offsets`` from each anomaly in station and time order, deduplicated and with ``row_no``.

    Offsets before the first row are clamped to it. Only ids are sorted; the wide rows are joined last.
    """
    station_keys = existing_columns(cycles, ["station_id"])
    numbered = checkpoint(
        SeriesSpec(["cycle_id"], station_keys).number(
            cycles.select(*station_keys, "cycle_id", label), "row_no"
        )
    )
    if station_keys:
        numbered = assign_global_positions(numbered, station_keys, "row_no", "row_no")
    offset_row_no = F.explode(
        F.array(*(F.greatest(F.col("row_no") + offset, F.lit(0)) for offset in offsets))
    )
    target_rows = numbered.filter(F.col(label) == 1).select(
        offset_row_no.alias("row_no")
    )
    selected = numbered.join(target_rows, "row_no", "left_semi").select(
        "cycle_id", "row_no"
    )
    return skew_aware_join(cycles, selected, ["cycle_id"]).select(
        "row_no", *cycles.columns
    )


def validate_reviews(reviews: DataFrame, cycles: DataFrame) -> DataFrame:
    """Deduplicate reviews, adding the normalized ``verdict`` and a rejection ``reason`` (null if valid)."""
    verdicts = normalize_labels(
        deduplicate_reviews(reviews).withColumn("verdict", F.col("is_anomaly")),
        "verdict",
    )
    known_cycles = cycles.select("cycle_id", F.lit(True).alias("is_known"))
    reason = (
        F.when(F.col("cycle_id").isNull(), "no_cycle")
        .when(F.col("is_known").isNull(), "unknown_cycle")
        .when(F.col("verdict").isNull(), "unreadable_verdict")
    )
    return skew_aware_join(verdicts, known_cycles, ["cycle_id"], "left").select(
        *reviews.columns, "verdict", reason.alias("reason")
    )


def get_latest_verdicts(validated_reviews: DataFrame) -> DataFrame:
    """Return each cycle's latest valid review as ``winner``, a (time, id, verdict) struct that sorts chronologically."""
    latest_review = F.max(F.struct("reviewed_at", "review_id", "verdict"))
    return (
        validated_reviews.filter("reason is null")
        .groupBy("cycle_id")
        .agg(latest_review.alias("winner"))
    )
