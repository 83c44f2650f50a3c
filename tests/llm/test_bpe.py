"""Test that BPE encoding and decoding exactly match the tokenizers library."""

import hashlib
import json
import os
import random
import struct
from itertools import product
from pathlib import Path

import pandas as pd
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cyclelens.llm import queries
from cyclelens.llm.bpe import BytePairCodec
from cyclelens.sources.tables import literal_table
from tests.llm.corpora import documents, random_prose, with_clashing_columns


def load_tokenizer_definition(name):
    return json.loads((Path(os.environ["TOKENIZER_DIR"]) / name).read_text())


def assert_matches_reference_tokenizer(spark, definition, texts):
    codec = BytePairCodec(spark, definition)
    reference = Tokenizer.from_str(json.dumps(definition))
    rows = codec.decode(codec.encode(documents(spark, texts, partitions=1))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        ), row.text
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            reference.decode(row.token_ids, False),
        )
    return rows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rng = random.Random(8)
    fragments = [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
        "don't",
        "e\u0301",
        "\u0323",
        "ΟΔΟΣ",
    ]
    fragments += [
        *" \t\n\x1c\x85\xa0\u2003\u200b\0İßẞ.!0½²'",
        "  ",
        "the",
        "aaaa",
        "2024",
    ]
    extra_unicode = [*"漢字😀ﬁ\u0558\u1ac1\ua7cb", "한국어", "مرحبا"]
    texts = [
        "".join(
            rng.choices(fragments + extra_unicode * (i % 4 == 0), k=rng.randint(1, 12))
        )
        for i in range(1500)
    ]
    texts += [
        f"a{char}\u0323b {char}.{char}"
        for char in map(chr, [*range(0x600), *range(0x2000, 0x2100)])
    ]
    texts += [
        None,
        "",
        " ",
        "a" * 20_001,
        "-" * 999,
        "ab" * 3000,
        random_prose(rng, 3000),
    ]
    rows = assert_matches_reference_tokenizer(
        spark, load_tokenizer_definition(name), texts
    )
    assert name.startswith("word") or all(
        row.decoded == (row.text or "") for row in rows
    )


def test_random_merge_table_with_unreachable_tokens(spark):
    rng = random.Random(9)
    tokens = list("abc")
    merges = []
    while len(merges) < 150:
        pair = rng.choices(tokens, [len(token) ** -3 for token in tokens], k=2)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    definition = {**load_tokenizer_definition("byte_bpe_50k.json"), "added_tokens": []}
    vocab = sorted(ByteLevel.alphabet()) + rng.sample(tokens[3:], 150)
    definition["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(vocab)},
        "merges": merges,
    }
    texts = [
        *map("".join, product("abc", repeat=6)),
        *("".join(rng.choices("abc", k=60)) for _ in range(300)),
    ]
    assert_matches_reference_tokenizer(spark, definition, texts)

    definition["model"]["merges"] = merges[::-1]
    with pytest.raises(ValueError, match="earlier ones"):
        BytePairCodec(spark, definition)


def test_handles_edge_case_rows_packed_ids_and_unknown_ids(spark):
    codec = BytePairCodec.load(spark, "byte_bpe_50k.json")
    docs_df = with_clashing_columns(
        documents(spark, [(None, "Hi"), (None, "Hi")], 1),
        "token_ids",
        "decoded",
        "lang",
    )
    rows = (
        codec.decode(codec.encode(docs_df, packed=True))
        .select("lang", "token_ids", "decoded")
        .collect()
    )
    assert rows == [("mine", struct.pack("<I", 17250), "Hi")] * 2
    assert codec.encode(docs_df.limit(0)).collect() == []
    ids_df = literal_table(
        spark, [([17250, -1, None, 10**9, 127],), (None,)], "token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in codec.decode(ids_df).collect()] == [
        "Hi\N{REPLACEMENT CHARACTER}",
        "",
    ]


def test_token_digests_query_hashes_ids_and_decoded_text(spark, small_dir):
    reference = Tokenizer.from_str(
        json.dumps(load_tokenizer_definition(queries.TOKENIZER_FILE))
    )
    expected = []
    for doc in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.token_digests(spark, small_dir).collect()) == sorted(expected)
