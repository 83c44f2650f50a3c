"""Milling run features: tool wear from a manually maintained manifest and vibration from run samples.

The manifest has ``entry_id``, ``filename`` and ``wear`` columns. Samples join to it on ``filename``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.numeric import Bins, constant, ratio
from cyclelens.functions.rowwise import array_variance, row_max, with_row_variances
from cyclelens.functions.text import normalize_column_names, contains_any, parse_numbers
from cyclelens.operators.columns import find_numeric_columns
from cyclelens.operators.series import SeriesSpec
from cyclelens.operators.skew import skew_aware_join
from cyclelens.operators.statistics import table_stats

# A signal is a vibration channel if its lower-cased name contains one of these.
CHANNEL_KEYWORDS = ("vib", "accel", "force")
WEAR_SEVERITY = Bins((0, 50, 100, 160), ("low", "medium", "high"))
RUN_MEASURES = ("tool_wear", "vibration_level", "peak_operation_force")


def _is_csv() -> Column:
    return F.col("filename").endswith(".csv")


def assign_run_numbers(manifest: DataFrame) -> DataFrame:
    """Add ``run_no``, each entry's position in the manifest. Entries that can't be loaded are still numbered."""
    return SeriesSpec(["entry_id"]).number(manifest, "run_no")


def with_vibration(samples: DataFrame) -> DataFrame:
    """Add each sample's ``vibration_magnitude`` (standard deviation across channels) and signed ``peak_vibration``."""
    channels = find_numeric_columns(samples, any_of=CHANNEL_KEYWORDS)
    return with_row_variances(samples, {"vibration_magnitude": channels}).withColumns(
        {
            "vibration_magnitude": F.sqrt("vibration_magnitude"),
            "peak_vibration": row_max(channels),
        }
    )


def label_samples(samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Label samples with run number, wear and wear severity, emitting one row per matching CSV manifest entry."""
    entries = assign_run_numbers(manifest).filter(_is_csv())
    labels = entries.select(
        "filename", "run_no", F.col("wear").alias("tool_wear_label")
    )
    return skew_aware_join(samples, labels, ["filename"]).withColumn(
        "wear_severity", WEAR_SEVERITY(F.col("tool_wear_label"))
    )


def summarize_runs(samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return one summary row per CSV manifest entry that has samples.

    ``samples`` must already have ``vibration_magnitude`` and ``peak_vibration``. They are aggregated per
    file before the manifest join to avoid shuffling the raw samples of long runs.
    """
    file_stats = samples.groupBy("filename").agg(
        F.count("*").alias("samples"),
        F.avg("vibration_magnitude").alias("vibration_level"),
        F.avg("peak_vibration").alias("peak_operation_force"),
    )
    entries = (
        assign_run_numbers(manifest)
        .filter(_is_csv())
        .withColumnRenamed("wear", "tool_wear")
    )
    return skew_aware_join(entries, file_stats, ["filename"]).select(
        "run_no", "filename", "samples", *RUN_MEASURES
    )


def global_wear_stats(runs: DataFrame) -> dict[str, Column]:
    """Return the mean and standard deviation of wear as constant columns, weighting runs by sample count."""
    runs_with_wear = runs.filter("tool_wear is not null")
    wear = F.col("tool_wear")
    weight = F.col("samples")
    # If wear is constant, use it directly as the mean so that the standard deviation is exactly 0.
    weighted_mean = F.when(
        F.min(wear) < F.max(wear), F.sum(wear * weight) / F.sum(weight)
    ).otherwise(F.min(wear))
    mean = constant(table_stats(runs_with_wear, mean=weighted_mean).mean)
    variance = ratio(F.sum((wear - mean) ** 2 * weight), F.sum(weight) - 1)
    std = constant(table_stats(runs_with_wear, deviation=F.sqrt(variance)).deviation)
    return {"global_tool_wear_mean": mean, "global_tool_wear_std": std}


def match_runs(
    cycles: DataFrame, runs: DataFrame, run_key: str | None = None
) -> DataFrame:
    """Left join cycles to runs, adding the join key ``wanted_run_no`` and a ``matched`` flag.

    The join key comes from the ``run_key`` column if given. Otherwise runs are assigned round-robin, by
    ``cycle_no`` modulo the run count. Run numbers of skipped manifest entries remain unmatched.
    """
    join_key = (
        F.col(run_key) if run_key else F.pmod("cycle_no", F.lit(runs.count() or None))
    )
    run_lookup = runs.withColumnRenamed("run_no", "wanted_run_no").withColumn(
        "matched", F.lit(True)
    )
    joined = skew_aware_join(
        cycles.withColumn("wanted_run_no", join_key.cast("bigint")),
        run_lookup,
        ["wanted_run_no"],
        "left",
    )
    return joined.fillna({"matched": False})


def describe_run_files(lines: DataFrame) -> DataFrame:
    """Return each run file's lower-cased ``header``, ``samples`` count and ``readable`` flag.

    ``lines`` holds the files' non-empty lines, numbered so that the header is -1. A line with more fields
    than the header makes its whole file unreadable.
    """
    file_stats = lines.groupBy("filename").agg(
        F.expr("split(lower(max(line) filter (where line_no < 0)), ',')").alias(
            "header"
        ),
        F.expr("max(length(line) - length(replace(line, ',')) + 1)").alias(
            "most_fields"
        ),
        (F.count("*") - 1).alias("samples"),
    )
    return file_stats.selectExpr(
        "filename", "header", "samples", "most_fields <= size(header) as readable"
    )


def parse_run_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse readable files into samples with ``signals``, the file's ``header``, and vibration magnitude and peak."""
    headers = files.filter("readable").select("filename", "header")
    split_lines = skew_aware_join(
        lines.filter("line_no >= 0"), headers, ["filename"]
    ).withColumn("fields", F.split("line", ","))
    samples = split_lines.select(
        "filename", "line_no", "header", parse_numbers("fields").alias("signals")
    )
    channels = F.zip_with(
        "header",
        "signals",
        lambda name, value: F.when(contains_any(name, CHANNEL_KEYWORDS), value),
    )
    return (
        samples.withColumn("_channels", F.array_compact(channels))
        .withColumn("vibration_magnitude", F.sqrt(array_variance("_channels")))
        .withColumn("peak_vibration", F.array_max("_channels"))
        .drop("_channels")
    )


def align_signals(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Expand ``signals`` into one column per header name, most frequent first; null where a run lacks the signal."""
    signal_counts = (
        files.select(F.explode("header").alias("title")).groupBy("title").count()
    )
    signal_names = [
        row.title for row in signal_counts.orderBy(F.desc("count"), "title").collect()
    ]
    signal_cols = {
        col_name: F.get(
            "signals", (F.array_position("header", signal_name) - 1).cast("int")
        )
        for col_name, signal_name in zip(
            normalize_column_names(signal_names, taken=samples.columns), signal_names
        )
    }
    return samples.withColumns(signal_cols).drop("header", "signals")


def _file_metadata_by_name(
    manifest: DataFrame, files: DataFrame | None, samples: DataFrame | None
) -> DataFrame:
    """Return one row per filename with its first manifest entry ID, row counts and readability, where available."""
    metadata = manifest.groupBy("filename").agg(
        F.min("entry_id").alias("first_entry_id"),
        F.expr("bigint(null) as sample_rows"),
        F.expr("bigint(null) as data_lines"),
        F.expr("boolean(null) as readable"),
    )
    if samples is not None:
        sample_counts = samples.groupBy("filename").agg(
            F.count("*").alias("sample_rows")
        )
        metadata = metadata.unionByName(sample_counts, allowMissingColumns=True)
    if files is not None:
        file_stats = files.selectExpr("filename", "samples as data_lines", "readable")
        metadata = metadata.unionByName(file_stats, allowMissingColumns=True)
    return metadata.groupBy("filename").agg(
        *(F.max(name).alias(name) for name in metadata.columns[1:])
    )


def audit_manifest(
    manifest: DataFrame,
    files: DataFrame | None = None,
    samples: DataFrame | None = None,
) -> DataFrame:
    """Return the load status of each manifest entry: loaded, missing, not_csv or unreadable.

    Each run is looked up in the typed ``samples`` first, then in the ``files`` metadata.
    """
    no_typed_samples = F.col("sample_rows").isNull()
    status = (
        F.when(no_typed_samples & F.col("readable").isNull(), "missing")
        .when(~_is_csv(), "not_csv")
        .when(no_typed_samples & ~F.col("readable"), "unreadable")
        .otherwise("loaded")
    )
    return (
        skew_aware_join(
            assign_run_numbers(manifest),
            _file_metadata_by_name(manifest, files, samples),
            ["filename"],
            "left",
        )
        .withColumn("status", status)
        .selectExpr(
            "entry_id",
            "run_no",
            "filename",
            "status",
            "if(status = 'loaded', coalesce(sample_rows, data_lines), 0) as samples",
            "coalesce(first_entry_id < entry_id, false) as listed_before",
        )
    )


def skipped_entries(audit: DataFrame) -> DataFrame:
    """Return the audited entries that were not loaded, with their status as ``reason``."""
    return audit.filter("status != 'loaded'").selectExpr(
        "entry_id", "run_no", "filename", "status as reason"
    )


def describe_run_texts(files: DataFrame) -> DataFrame:
    """Return the same metadata as ``describe_run_files`` from whole-file ``csv_text``, without a shuffle."""
    lines = F.array_remove(F.split("csv_text", r"\r?\n"), "")
    return (
        files.select("filename", lines.alias("lines"))
        .withColumn("header", F.expr("split(lower(get(lines, 0)), ',')"))
        .selectExpr(
            "filename",
            "header",
            "bigint(greatest(size(lines) - 1, 0)) as samples",
            "header is not null and forall(lines, line -> size(split(line, ',')) <= size(header)) as readable",
        )
    )
