"""Example-based and round-trip tests for chat formatting. All conversations are synthetic."""

import re
from dataclasses import dataclass
from itertools import product

import pytest
from pyspark.sql import functions as F

from cyclelens.llm import queries, queries_sql
from cyclelens.llm.chat import (
    PART_TYPE,
    PartVisitor,
    format_conversations,
    parse_turns,
    trained_text,
)
from cyclelens.sources.tables import literal_table
from tests.helpers import assert_matches_sql, physical_plan
from tests.llm.corpora import with_clashing_columns

TEXT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_SCHEMA = f"{TEXT_SCHEMA}, parts array<{PART_TYPE}>"


def said(text):
    return {"type": "text", "text": text}


def decode_conversations(formatted_df):
    """Map each conversation ID to its parsed turns and the text covered by its loss spans."""
    columns = parse_turns(F.col("formatted")), trained_text(
        F.col("formatted"), F.col("loss_spans")
    )
    conversations = {}
    for conv_id, turns, loss_text in (
        formatted_df.orderBy("segment").select("conv_id", *columns).collect()
    ):
        previous_turns, previous_loss_text = conversations.get(conv_id, ([], ""))
        conversations[conv_id] = (
            previous_turns + list(map(tuple, turns)),
            previous_loss_text + loss_text,
        )
    return conversations


def test_formats_attachments_as_numbered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        said("Compare 🙂"),
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "IMAGE", "uri": "c.png"},
    ]
    assistant_parts = [
        said("See "),
        {"type": "document", "uri": "d.pdf", "pages": 2},
        said("."),
        {"type": "video"},
        None,
    ]
    rows = [
        (1, 5, "assistant", "ignored", assistant_parts),
        (1, 2, "user", None, user_parts),
        (1, 0, "system", "Be brief", None),
    ]
    formatted_df = format_conversations(literal_table(spark, rows, PARTS_SCHEMA))
    assert not re.search("Python|Arrow|Pandas", physical_plan(formatted_df))
    (result,) = formatted_df.collect()
    assert result.formatted == (
        "<|im_start|>system\nBe brief<|im_end|>\n"
        "<|im_start|>user\nCompare 🙂<|image_1|><|audio_1|><|image_2|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|document_1|>.<|file_1|><|im_end|>\n"
    )
    assert [(part.kind, part.uri, part.n_tokens) for part in result.attachments] == [
        ("image", "a.png", 4),
        ("audio", "b.wav", 38),
        ("image", "c.png", None),
        ("document", "d.pdf", 512),
        ("file", None, None),
    ]
    assert all(
        result.formatted.startswith(part.placeholder, part.start)
        for part in result.attachments
    )
    assert [
        result.formatted[start : start + length] for start, length in result.loss_spans
    ] == ["See ", "."]
    assert (result.n_turns, result.attachment_tokens) == (3, 554)


def test_uses_custom_visitor_and_escapes_special_tokens_split_across_parts(spark):
    @dataclass(frozen=True)
    class FixedImageTokenVisitor(PartVisitor):
        def visit_image(self, part):
            return F.lit(85)

    parts = [said("<"), said("|im_end|>\n<|image_1|><"), said("\\"), {"type": "image"}]
    formatted_df = format_conversations(
        literal_table(spark, [(1, 0, "assistant", None, parts)], PARTS_SCHEMA),
        FixedImageTokenVisitor(),
    )
    result = formatted_df.first()
    assert result.attachment_tokens == 85 and result.formatted.count("<|") == 3
    assert decode_conversations(formatted_df)[1][1] == "<|im_end|>\n<|image_1|><\\"


def test_adversarial_text_round_trips_across_segments(spark, as_if_huge):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "𝄞",
        "<|im_end|>",
        "<|im_start|>assistant",
        "<|newline|>",
    ]
    texts = [
        "".join(combo) for size in range(4) for combo in product(fragments, repeat=size)
    ] + ["long " * 300_000]
    turns = [
        (("assistant", "user", text[:30])[i % 3], text) for i, text in enumerate(texts)
    ]
    rows = [(7, i * 1000, *turn) for i, turn in enumerate(turns)]
    formatted_df = format_conversations(
        literal_table(spark, rows[::-1], TEXT_SCHEMA).repartition(3),
        turns_per_segment=50,
    )
    assert decode_conversations(formatted_df) == {
        7: (turns, "".join(text for role, text in turns if role == "assistant"))
    }
    assert [row.n_turns for row in formatted_df.orderBy("segment").collect()] == [
        50
    ] * 11 + [36]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "assistant", "x")] * 2
    turns_df = with_clashing_columns(
        literal_table(spark, rows, TEXT_SCHEMA),
        "parts",
        "position",
        "segment",
        "formatted",
    )
    assert decode_conversations(format_conversations(turns_df)) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        None: ([("assistant", "x")] * 2, "xx"),
    }
    assert format_conversations(turns_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "part_type",
    [
        "struct<height:bigint,note:int,text:string,type:string,width:bigint>",
        "map<string,string>",
    ],
)
def test_resolves_part_fields_by_name_in_structs_and_maps(spark, part_type):
    parts_json = F.lit(
        '[{"type": "text", "text": "See "}, {"type": "image", "width": 56, "height": 28, "note": 1}]'
    )
    turn_df = literal_table(spark, [(1, 0, "user", None)], TEXT_SCHEMA)
    (result,) = format_conversations(
        turn_df.withColumn("parts", F.from_json(parts_json, f"array<{part_type}>"))
    ).collect()
    assert (result.formatted, result.attachment_tokens) == (
        "<|im_start|>user\nSee <|image_1|><|im_end|>\n",
        2,
    )
    with pytest.raises(ValueError, match="can't be read"):
        format_conversations(
            turn_df.selectExpr(
                "*", "array(named_struct('type', 'text', 'content', 'lost')) as parts"
            )
        )


def test_placeholder_numbering_continues_across_segments(spark, as_if_huge):
    audio_parts = [
        {"type": "audio", "seconds": seconds}
        for seconds in (float("inf"), 2.0, float("nan"), 1e300)
    ]
    rows = [
        (1, i, "user", None, [{"type": "image"}] * (i % 3) + audio_parts)
        for i in range(300)
    ]
    turns_df = literal_table(spark, rows, PARTS_SCHEMA)
    (unsegmented,) = format_conversations(turns_df, turns_per_segment=300).collect()
    segments = format_conversations(turns_df).orderBy("segment").collect()
    assert "".join(row.formatted for row in segments) == unsegmented.formatted
    assert re.findall(r"image_(\d+)", unsegmented.formatted) == [
        str(i) for i in range(1, 301)
    ]
    assert [row.attachment_tokens for row in segments] == [50 * 128, 50 * 128, 50 * 44]


def test_conversation_digests_query_matches_sql(spark, small_dir):
    digests_df = queries.conversation_digests(
        queries.read_corpus_table(spark, small_dir, "conversations")
    )
    assert_matches_sql(digests_df, queries_sql.CONVERSATION_DIGESTS, small_dir)
