"""Split a JSON object that is too large for one task into smaller objects, in parallel across file blocks.

Spark's text reader emits a fragment at every closing brace, so the file needs no line breaks. Any such brace that
closes a top-level member is a valid split point. A block's initial quote state and nesting depth are unknown, so its
depth delta is computed for both quote states, and a prefix scan over the blocks determines which one applies.

No JSON is parsed here. Each chunk is wrapped to form an object, and all chunks are valid if and only if the file is.
The text is shuffled once, and only members that span a block boundary are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cyclelens.operators.skew import skew_aware_join
from cyclelens.sources.tables import store

FRAGMENT_DELIMITER = "}"
# Every chunk except a file's first starts with a placeholder member that replaces all preceding members.
_PLACEHOLDER_PREFIX = '{"":{}'
_BYTE_ORDER_MARK = "\ufeff"


def _so_far(partition_by: list[str], *order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _with_depth_deltas(fragments: DataFrame) -> DataFrame:
    """Add each fragment's unescaped quote count and its depth delta if it starts ``outside`` or ``inside`` a string."""

    def compute_depth_delta(tokens: Column) -> Column:
        brackets = F.regexp_replace(
            F.concat(tokens, F.lit(FRAGMENT_DELIMITER)), '"[^"]*+"?', ""
        )
        return _count(brackets, "{[") - _count(brackets, "]}")

    tokens = F.col("marks")
    return fragments.withColumn(
        "marks", F.regexp_replace("text", r'(?s)\\.|[^"{\[\]\\]++', "")
    ).select(
        "path",
        "block",
        "text",
        F.monotonically_increasing_id().alias("piece"),
        (F.octet_length("text") + 1).alias("size"),
        _count(tokens, '"').alias("quotes"),
        compute_depth_delta(tokens).alias("outside"),
        compute_depth_delta(F.concat(F.lit('"'), tokens)).alias("inside"),
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


def _depth_delta(preceding_quotes: Column) -> Column:
    """Select the depth delta of a fragment or block based on the parity of the preceding quote count."""
    return F.when(preceding_quotes % 2 == 0, F.col("outside")).otherwise(
        F.col("inside")
    )


def _compute_block_start_states(fragments: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the quote count and nesting depth at the start of each block, plus file boundary metadata.

    The text reader strips the byte order mark and does not report whether the last fragment ended with a brace.
    Both are inferred from the file size.
    """
    preceding_quotes = F.col("earlier")
    running_window = _so_far(["path"], "block")
    file_window = Window.partitionBy("path")
    quote_counts_df = fragments.withColumn(
        "earlier",
        _exclusive_prefix_sum(F.col("quotes"), _so_far(["path", "block"], "piece")),
    )
    blocks = quote_counts_df.groupBy("path", "block").agg(
        *(F.sum(name).alias(name) for name in ("size", "quotes")),
        F.sum(_depth_delta(preceding_quotes)).alias("outside"),
        F.sum(_depth_delta(preceding_quotes + 1)).alias("inside"),
        F.min("piece").alias("first_piece"),
        F.max("piece").alias("last_piece"),
    )
    window_columns = {
        "start_quotes": _exclusive_prefix_sum(F.col("quotes"), running_window),
        "unread": F.col("bytes") - F.sum("size").over(file_window),
    }
    return (
        blocks.join(files, "path")
        .withColumns(window_columns)
        .select(
            "path",
            "block",
            "start_quotes",
            _exclusive_prefix_sum(
                _depth_delta(F.col("start_quotes")), running_window
            ).alias("start_depth"),
            F.expr("if(block = 0 and unread > 0, first_piece, -1) as marked_piece"),
            F.when(
                F.col("block") == F.max("block").over(file_window), F.col("last_piece")
            )
            .otherwise(-1)
            .alias("last_piece"),
            (F.col("unread") % len(_BYTE_ORDER_MARK.encode()) == 0).alias(
                "ends_with_brace"
            ),
        )
    )


def _concat_text_aggs(order_by: str) -> tuple[Column, Column]:
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"], ""
    )
    return text.alias("text"), F.bool_or("is_last").alias("is_last")


def _merge_block_fragments(fragments: DataFrame, max_members: int) -> DataFrame:
    """Merge fragments within each block, given its start state. Flag its first and last members with ``is_edge``."""
    block_window = _so_far(["path", "block"], "piece")
    is_last = F.col("piece") == F.col("last_piece")
    quote_counts_df = fragments.withColumn(
        "earlier",
        F.col("start_quotes") + _exclusive_prefix_sum(F.col("quotes"), block_window),
    )
    depth = F.col("start_depth") + F.sum(_depth_delta(F.col("earlier"))).over(
        block_window
    )
    split_flags_df = quote_counts_df.withColumn(
        "cut",
        ((depth == 1) & F.expr("(earlier + quotes) % 2 = 0") & ~is_last).cast("int"),
    )
    split_counts_df = split_flags_df.withColumn(
        "cuts", _exclusive_prefix_sum(F.col("cut"), block_window)
    )
    split_count = F.col("cuts")
    is_edge = (split_count == 0) | (
        split_count == F.max(split_count).over(Window.partitionBy("path", "block"))
    )
    bom = F.when(F.col("piece") == F.col("marked_piece"), _BYTE_ORDER_MARK)
    assigned_df = split_counts_df.select(
        "path",
        "block",
        "piece",
        F.when(is_edge, split_count)
        .otherwise(split_count - (split_count - 1) % max_members)
        .alias("part"),
        is_edge.alias("is_edge"),
        is_last.alias("is_last"),
        F.concat_ws(
            "",
            bom,
            "text",
            F.when(~is_last | F.col("ends_with_brace"), FRAGMENT_DELIMITER),
        ).alias("text"),
    )
    return assigned_df.groupBy("path", "block", "part", "is_edge").agg(
        *_concat_text_aggs("piece")
    )


def split_json_objects(
    fragments: DataFrame, files: DataFrame, max_members: int = 256
) -> DataFrame:
    """Split each file's JSON object into smaller objects, returned as ``path, chunk, json_text``.

    ``fragments`` (``path, block, text``) is a text scan of ``files`` (``path, bytes``) split on ``FRAGMENT_DELIMITER``.

    ``chunk`` starts at 0 in each file and increases, with gaps. Every later chunk starts with a placeholder member.
    A chunk holds at most ``max_members`` object-valued members, plus any other members between them. This bound
    applies when ``max_members`` is at least 2 and members are smaller than a block.
    """
    deltas_df = store(_with_depth_deltas(fragments))
    parts = store(
        _merge_block_fragments(
            skew_aware_join(
                deltas_df,
                _compute_block_start_states(deltas_df, files),
                ["path", "block"],
            ),
            max_members,
        )
    )
    # A block has fewer split points than bytes, so these IDs preserve file order. Part 0 continues an earlier chunk.
    part_id = F.when(F.col("part") > 0, F.col("block") + F.col("part"))
    chunk_id = F.coalesce(
        F.max(part_id).over(_so_far(["path"], "block", "part")), F.lit(0)
    )
    boundary_chunks = (
        parts.filter("is_edge")
        .withColumn("chunk", chunk_id)
        .groupBy("path", "chunk")
        .agg(*_concat_text_aggs("block"))
    )
    chunks = (
        parts.filter("not is_edge")
        .withColumn("chunk", part_id)
        .select(boundary_chunks.columns)
        .union(boundary_chunks)
    )
    json_text = F.concat_ws(
        "",
        F.when(F.col("chunk") > 0, _PLACEHOLDER_PREFIX),
        "text",
        F.when(~F.col("is_last"), FRAGMENT_DELIMITER),
    )
    return chunks.select("path", "chunk", json_text.alias("json_text"))
