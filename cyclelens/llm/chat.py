"""Format multimodal conversations for training, using only built-in Spark functions.

A turn is rendered as ``<|im_start|>role\\n`` + its content parts + ``<|im_end|>\\n``. Text is copied, and every other
part is replaced by a numbered placeholder such as ``<|image_2|>``. All markers start with ``<|``, which is escaped
in message text so that a message cannot inject a turn or an attachment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cyclelens.operators.series import SeriesSpec

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
_LINE_BREAK_IN_ROLE = "<|newline|>"
_LAST_TURN = 2**63 - 1
_ATTACHMENT_TYPES = ("image", "audio", "document", "file")
_MAX_FRAMES = 2**31


def escape(text: Column) -> Column:
    """Insert a backslash after every ``<`` followed by ``|``, a backslash or the end of the string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """Computes the model's token count for each content part type. Subclass it to support another model.

    The count is null if a required size field is missing or the duration is out of range.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit_image(self, part: Column) -> Column:
        """Count one token per image patch, including partial patches."""
        return F.ceil(part["width"] / self.patch_pixels) * F.ceil(
            part["height"] / self.patch_pixels
        )

    def visit_audio(self, part: Column) -> Column:
        """Count one token per audio frame, rounding up."""
        frames = part["seconds"] * self.audio_tokens_per_second
        return F.when(frames.between(0, _MAX_FRAMES), F.ceil(frames))

    def visit_document(self, part: Column) -> Column:
        """Count a fixed number of tokens per page."""
        return part["pages"].cast("long") * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """Convert a part to a fragment struct. A null type is treated as text, and an unknown type as ``file``."""
        kind = F.coalesce(F.lower(part["type"]), F.lit("text"))
        fragment = F.when(kind == "text", _build_fragment("text", escape(part["text"])))
        token_counters = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        for name, count_tokens in token_counters.items():
            fragment = fragment.when(
                kind == name,
                _build_fragment(name, uri=part["uri"], n_tokens=count_tokens(part)),
            )
        return fragment.otherwise(_build_fragment("file", uri=part["uri"]))


def _build_fragment(
    kind: str,
    text: Column | None = None,
    uri: Column | None = None,
    n_tokens: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(n_tokens).cast("long").alias("n_tokens"),
    )


def _get_part_converter(element_type: DataType) -> Callable[[Column], Column] | None:
    """Return a function that converts an element of ``parts`` to ``PART_TYPE``, or None for an unsupported type."""
    if isinstance(element_type, StringType):
        return lambda text: F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(
            PART_TYPE
        )
    schema = StructType.fromDDL(PART_TYPE)
    if isinstance(element_type, MapType):
        input_types = dict.fromkeys(schema.names, element_type.valueType)
    elif isinstance(element_type, StructType):
        input_types = {
            field.name.lower(): field.dataType
            for field in element_type
            if field.name.lower() in schema.names
        }
    else:
        return None
    nested_types = (ArrayType, MapType, StructType)
    if not input_types.keys() & {"text", "uri"} or any(
        isinstance(dtype, nested_types) for dtype in input_types.values()
    ):
        raise ValueError(
            f"parts of {element_type.simpleString()} can't be read as {PART_TYPE}"
        )

    def cast_field(part: Column, field: StructField) -> Column:
        return (
            (part[field.name] if field.name in input_types else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
        )

    return lambda part: F.struct(*(cast_field(part, field) for field in schema))


def _normalize_parts(turns: DataFrame) -> Column:
    text_fallback = F.array(
        _get_part_converter(StringType())(
            F.col("text") if "text" in turns.columns else F.lit("")
        )
    )
    parts_type = turns.schema["parts"].dataType if "parts" in turns.columns else None
    convert_part = (
        _get_part_converter(parts_type.elementType)
        if isinstance(parts_type, ArrayType)
        else None
    )
    if convert_part is None and "text" not in turns.columns:
        raise ValueError(
            f"turns need a column text, or a column parts like array<{PART_TYPE}>"
        )
    return (
        F.coalesce(F.transform("parts", convert_part), text_fallback)
        if convert_part
        else text_fallback
    )


def _explode_fragments(
    turns: DataFrame, visitor: PartVisitor, turns_per_segment: int
) -> DataFrame:
    """Explode turns into one row per marker, text or attachment, with its segment and position.

    ``earlier`` counts the attachments of the same kind in the conversation's preceding turns.
    """
    normalized = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_LAST_TURN)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(_normalize_parts(turns), visitor.visit).alias("body"),
    )
    counts = {
        kind: F.array_size("body") - F.array_size(F.array_remove("body.kind", kind))
        for kind in _ATTACHMENT_TYPES
    }
    numbered = SeriesSpec(["turn", "role", "body"], ["conv_id"]).scan(
        normalized, {"position": F.lit(1), **counts}
    )
    numbered = numbered.withColumns(
        {kind: F.col(kind) - count_in_turn for kind, count_in_turn in counts.items()}
    )
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_LINE_BREAK_IN_ROLE))
    start_marker = _build_fragment(
        "marker", F.concat(F.lit(TURN_START), role, F.lit("\n"))
    )
    fragments = F.concat(
        F.array(start_marker),
        "body",
        F.array(_build_fragment("marker", F.lit(TURN_END + "\n"))),
    )
    segment = F.expr(f"(position - 1) div {turns_per_segment}").alias("segment")
    exploded = numbered.select("*", F.posexplode(fragments).alias("index", "piece"))
    prior_count = F.coalesce(
        *(
            F.when(F.col("piece.kind") == kind, F.col(kind))
            for kind in _ATTACHMENT_TYPES
        )
    )
    return exploded.select(
        "conv_id",
        segment,
        "position",
        "index",
        "role",
        "piece.*",
        prior_count.alias("earlier"),
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    turns_per_segment: int = 128,
) -> DataFrame:
    """Flatten turns (``conv_id``, ``turn``, ``role``, and ``parts`` or ``text``) into training texts.

    Conversations longer than ``turns_per_segment`` turns are split across rows, so no task has to hold an entire
    conversation. Each row has ``conv_id``, ``segment`` (zero-based), ``n_turns``, ``formatted``, ``loss_spans`` (the
    text spans of ``target_role``), ``attachments`` (in placeholder order) and ``attachment_tokens``.
    Offsets are zero-based and measured in code points. Placeholder numbering continues across segments, so
    concatenating the segments reproduces the full text.

    ``parts`` is an array of strings, or of structs or maps with any ``PART_TYPE`` fields, which are matched by name and
    cast. Structs with neither ``text`` nor ``uri`` raise an error. If ``parts`` is null or has an unsupported type, the
    ``text`` column is used instead. Null texts and roles become empty strings, null turn numbers sort last, ties are
    broken by role and content, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be positive")
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(
        "position", "index"
    )
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kind = F.col("kind")

    def number_attachments(matches_kind: Column) -> Column:
        segment_offset = F.min(F.when(matches_kind, F.col("earlier"))).over(
            running_window
        )
        return F.when(
            matches_kind, segment_offset + F.count_if(matches_kind).over(running_window)
        )

    attachment_number = F.coalesce(
        *(number_attachments(kind == name) for name in _ATTACHMENT_TYPES)
    )
    fragments = _explode_fragments(turns, visitor, turns_per_segment)
    fragments = fragments.withColumn(
        "text",
        F.coalesce("text", F.format_string("<|%s_%d|>", kind, attachment_number)),
    )
    fragments = fragments.withColumn("length", F.length("text"))
    fragments = fragments.withColumn(
        "start", (F.sum("length").over(running_window) - F.col("length")).cast("int")
    )

    def collect_sorted(condition: Column, *fields: str | Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", *fields)))
        )

    has_text = F.col("length") > 0
    return fragments.groupBy("conv_id", "segment").agg(
        F.count_if(F.col("index") == 0).alias("n_turns"),
        F.array_join(collect_sorted(has_text, "text")["text"], "").alias("formatted"),
        collect_sorted(
            has_text & (kind == "text") & (F.col("role") == target_role), "length"
        ).alias("loss_spans"),
        collect_sorted(
            kind.isin(*_ATTACHMENT_TYPES),
            F.expr("text as placeholder"),
            "kind",
            "uri",
            "n_tokens",
        ).alias("attachments"),
        F.try_sum(F.coalesce("n_tokens", F.lit(0))).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, leaving placeholders in place."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = unescape(
            F.replace(role_and_text[0], F.lit(_LINE_BREAK_IN_ROLE), F.lit("\n"))
        )
        return F.struct(role.alias("role"), unescape(role_and_text[1]).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_END}\E\n"), lambda turn: turn != ""),
        parse_turn,
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text spans covered by the loss mask, with no separator."""
    spans = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(spans, "")
