"""Byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is a valid BPE encoding if and only if every adjacent token pair is the encoding of its own text.
Each prefix of a word therefore has a unique last token: of the tokens ending at that position, found with an
Aho-Corasick automaton, the one compatible with the last token of the preceding prefix. Backtracking from the end
of the word gives the same ids as merging by rank, in time linear in the word length. Uncached words are encoded in
sorted order, so each reuses the results for the prefix it shares with the previous word.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cyclelens.llm.batches import (
    Batches,
    flatten_bytes,
    map_arrow_batches,
    with_text_columns,
)
from cyclelens.sources.storage import read_text

# Symbols are bytes. If the vocabulary has an end-of-word suffix, a word's last byte is offset by 256.
_WORD_END = 256
_NO_MERGE_RANK = 1 << 31
# Integer pairs are packed into one dict key. Prime bases cause far fewer hash collisions than powers of two.
_SYMBOLS, _IDS = 521, 15_485_863
_CACHED_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130
_CACHED_PAIRS = 400_000
# Bytes that byte-level vocabularies map to themselves; the rest map to code points starting at 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside Latin, Greek, Cyrillic and punctuation, character classes, casing and composition vary by Unicode version.
_VERSION_DEPENDENT = r"[^\x00-\u052f\u2000-\u206f]"


class _BoundedCache(dict):
    """Memoization cache that is cleared once it reaches ``max_size`` entries."""

    def __init__(self, function: Callable, max_size: int):
        self._function, self._limit = function, max_size

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        return self.setdefault(key, self._function(key))


def _is_valid_token_pair(
    merges: dict,
    ranks: list,
    parts: list,
    left: int,
    right: int,
    rank_limit: int = _NO_MERGE_RANK,
) -> bool:
    """Check that merges ranked below ``rank_limit`` produce both tokens without merging across their boundary.

    Merges are undone in reverse order. At each step, the two tokens at the boundary must not have a merge that
    would be applied before the next merge involving either of them.
    """
    while merges.get(left * _IDS + right, _NO_MERGE_RANK) >= rank_limit:
        if ranks[left] > ranks[right]:
            rank_limit, left = ranks[left], parts[left] % _IDS
        elif ranks[right] >= 0:
            rank_limit = ranks[right] + 1
            right = parts[right] // _IDS
        else:
            return True
    return False


def _automaton(token_symbols: dict[int, tuple[int, ...]]) -> dict:
    """Build an Aho-Corasick automaton; ``endings`` lists the tokens matched at each state, longest first."""
    transitions = {}
    edges_by_depth = {}
    terminal_tokens = {}
    for token, symbols in token_symbols.items():
        state = 0
        for depth, symbol in enumerate(symbols):
            if (edge := state * _SYMBOLS + symbol) not in transitions:
                transitions[edge] = len(transitions) + 1
                edges_by_depth.setdefault(depth, []).append(edge)
            state = transitions[edge]
        terminal_tokens[state] = (token,)
    suffix_links = [0] * (len(transitions) + 1)
    outputs = [()] * (len(transitions) + 1)
    for depth in sorted(edges_by_depth):
        for edge in edges_by_depth[depth]:
            state = transitions[edge]
            suffix_state = suffix_links[edge // _SYMBOLS]
            while (
                suffix_state
                and suffix_state * _SYMBOLS + edge % _SYMBOLS not in transitions
            ):
                suffix_state = suffix_links[suffix_state]
            suffix_links[state] = (
                transitions[suffix_state * _SYMBOLS + edge % _SYMBOLS] if depth else 0
            )
            outputs[state] = (
                terminal_tokens.get(state, ()) + outputs[suffix_links[state]]
            )
    return {"moves": transitions, "fallbacks": suffix_links, "endings": outputs}


def _compile_model(model: dict) -> dict:
    """Build the lookup tables for encoding words. Tokens unreachable by merging are excluded from the automaton."""
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("only plain byte-level BPE models are supported")
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = _CHAR_TO_BYTE | {
        char + suffix: byte + _WORD_END
        for char, byte in _CHAR_TO_BYTE.items()
        if suffix
    }
    if not alphabet.keys() <= vocab.keys():
        raise ValueError("the vocabulary must have a token for every byte")
    symbols = {vocab[token_text]: (symbol,) for token_text, symbol in alphabet.items()}
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = {
        vocab[left] * _IDS + vocab[right]: rank
        for rank, (left, right) in enumerate(pairs)
    }
    ranks = [-1] * (max(vocab.values()) + 1)
    parts = [0] * (max(vocab.values()) + 1)
    seen_tokens = set(symbols)
    for rank, pair in enumerate(pairs):
        left, right, token = vocab[pair[0]], vocab[pair[1]], vocab["".join(pair)]
        if token in seen_tokens or not {left, right} <= seen_tokens:
            raise ValueError("every merge must make a new token from earlier ones")
        seen_tokens.add(token)
        if (
            left in symbols
            and right in symbols
            and _is_valid_token_pair(merges, ranks, parts, left, right, rank)
        ):
            symbols[token], ranks[token], parts[token] = (
                symbols[left] + symbols[right],
                rank,
                left * _IDS + right,
            )
    lengths = [len(symbols.get(token, ())) for token in range(len(ranks))]
    tables = {
        "merges": merges,
        "ranks": ranks,
        "parts": parts,
        "lengths": lengths,
        "marks_ends": bool(suffix),
    }
    return tables | _automaton(symbols)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return (
        []
        if stage is None
        else stage[steps_key] if stage["type"] == "Sequence" else [stage]
    )


def _expand_unicode_classes(pattern: str) -> str:
    """Expand Unicode classes into explicit character sets so the pattern can use the faster ``re`` module.

    The sets cover every result of composing and lowercasing characters that are stable across Unicode versions.
    """
    chars = "".join(map(chr, range(0x3000)))
    named_class = r"\\[pP]\{\w+\}|\\[sS]"

    def expand_escape(match: re.Match) -> str:
        return (
            re.escape("".join(regex.findall(match[0], chars))) if match[1] else match[0]
        )

    def expand_class(match: re.Match) -> str:
        expanded = re.sub(rf"({named_class})|\\.", expand_escape, match[0])
        return f"[{expanded}]" if match[1] else expanded

    return re.sub(rf"({named_class})|\\.|\[(?:\\.|[^]])+]", expand_class, pattern)


def _compile_pre_tokenizer(definition: dict) -> dict:
    """Build the pre-tokenizer config: a regex ``pattern`` where supported, with ``tokenizers`` as the fallback."""
    normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
    *splits, byte_level = _get_stage_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    added_tokens = definition["added_tokens"]
    has_match_options = any(
        token["single_word"] or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    )
    if byte_level["type"] != "ByteLevel" or has_match_options:
        raise ValueError(
            "only byte-level tokenizers with plain added tokens are supported"
        )
    if normalizers and any(token["normalized"] for token in added_tokens):
        raise ValueError(
            "added tokens that are matched after normalization are not supported"
        )
    pattern = None
    if not splits and byte_level.get("use_regex", True):
        pattern = _BYTE_LEVEL_PATTERN
    elif [(step.get("behavior"), step.get("invert")) for step in splits] == [
        ("Removed", True)
    ]:
        pattern = (
            None
            if byte_level.get("use_regex", True)
            else splits[0]["pattern"].get("Regex")
        )
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    supported_normalizers = (
        {"type": "NFC"},
        {"type": "Lowercase"},
        collapse_whitespace,
    )
    if byte_level["add_prefix_space"] or any(
        step not in supported_normalizers for step in normalizers
    ):
        pattern = None
    fallback_definition = {**definition, "added_tokens": [], "post_processor": None}
    fallback_definition["model"] = {"type": "BPE", "vocab": {}, "merges": []}
    return {
        "normalizers": [step["type"] for step in normalizers],
        "pattern": pattern and _expand_unicode_classes(pattern),
        "uneven_space": _expand_unicode_classes(r"\s(?:(?<! )\s*|\s+)"),
        "front_end": json.dumps(fallback_definition),
        "added": {token["content"]: token["id"] for token in added_tokens},
    }


def _compile_decoder(definition: dict) -> dict:
    decoder_type = (definition["decoder"] or {}).get("type")
    if decoder_type not in (None, "ByteLevel"):
        raise ValueError(f"the decoder {decoder_type} is not supported")
    id_to_text = {token: text for text, token in definition["model"]["vocab"].items()}
    id_to_text |= {
        token["id"]: token["content"] for token in definition["added_tokens"]
    }

    def token_to_bytes(text: str) -> bytes:
        return (
            bytes(map(_CHAR_TO_BYTE.get, text))
            if decoder_type and set(text) <= _CHAR_TO_BYTE.keys()
            else text.encode()
        )

    texts = [
        token_to_bytes(id_to_text[token]) if token in id_to_text else None
        for token in range(max(id_to_text) + 2)
    ]
    return {
        "texts": pa.array(texts, pa.binary()),
        "separator": b"" if decoder_type else b" ",
    }


class _Encoder:
    """Per-task encoder that converts texts to packed token ids."""

    def __init__(self, model: dict, pre_tokenizer_config: dict):
        self._model = model
        self._normalizers = pre_tokenizer_config["normalizers"]
        self._pattern = pre_tokenizer_config["pattern"] and re.compile(
            pre_tokenizer_config["pattern"]
        )
        self._front_end = Tokenizer.from_str(pre_tokenizer_config["front_end"])
        self._version_dependent = re.compile(_VERSION_DEPENDENT)
        self._uneven_space = re.compile(pre_tokenizer_config["uneven_space"])
        self._added = {
            text: struct.pack("<I", token)
            for text, token in pre_tokenizer_config["added"].items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        merge_tables = model["merges"], model["ranks"], model["parts"]
        self._pairs = _BoundedCache(
            lambda pair: _is_valid_token_pair(*merge_tables, *divmod(pair, _IDS)),
            _CACHED_PAIRS,
        )
        self._words, self._cached_bytes = {}, 0

    def _encode_words(self, words: Iterable[bytes]) -> Iterator[bytes]:
        """Yield the packed token ids of each word. ``states`` and ``last_tokens`` are indexed by prefix length."""
        model, is_valid_pair = self._model, self._pairs
        transitions = model["moves"]
        suffix_links = model["fallbacks"]
        outputs = model["endings"]
        lengths = model["lengths"]
        prev_word = b"\0"
        states = [0]
        last_tokens = [None]
        word_end_offset = _WORD_END * model["marks_ends"]
        for word in words:
            limit = min(len(word), len(prev_word)) - 1
            prefix_len = limit - (
                (
                    int.from_bytes(word[:limit]) ^ int.from_bytes(prev_word[:limit])
                ).bit_length()
                + 7
                >> 3
            )
            del states[prefix_len + 1 :], last_tokens[prefix_len + 1 :]
            prev_word, state = word, states[prefix_len]
            for symbol in (*word[prefix_len:-1], word[-1] + word_end_offset):
                while (
                    next_state := transitions.get(state * _SYMBOLS + symbol)
                ) is None:
                    state = suffix_links[state]
                states.append(state := next_state)
                for token in outputs[state]:
                    prev_token = last_tokens[-lengths[token]]
                    if prev_token is None or is_valid_pair[prev_token * _IDS + token]:
                        last_tokens.append(token)
                        break
            tokens, end = [], len(word)
            while end:
                tokens.append(token := last_tokens[end])
                end -= lengths[token]
            yield struct.pack(f"<{len(tokens)}I", *reversed(tokens))

    def _learn(self, words: set[str | bytes]) -> None:
        """Encode and cache any words that are not already cached."""
        if self._cached_bytes > _CACHED_BYTES:
            self._words, self._cached_bytes = {}, 0
        uncached = sorted(words.difference(self._words), key=_as_bytes)
        encoded = list(self._encode_words(map(_as_bytes, uncached)))
        self._words.update(zip(uncached, encoded))
        self._cached_bytes += _BYTES_PER_ENTRY * len(uncached) + sum(
            map(len, chain(uncached, encoded))
        )

    def _split(self, text: str) -> Sequence[str | bytes]:
        if (
            not self._pattern
            or not text.isascii()
            and self._version_dependent.search(text)
        ):
            normalizer = self._front_end.normalizer
            pre_tokenizer = self._front_end.pre_tokenizer
            words = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            return [bytes(map(_CHAR_TO_BYTE.get, word)) for word, _ in words]
        for step in self._normalizers:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step == "Lowercase":
                # The tokenizers library lowercases per character, without Python's final-sigma rule.
                text = text.replace("Σ", "σ").lower()
            else:
                text = self._uneven_space.sub(" ", text)
        return self._pattern.findall(text)

    def _stretches(self, text: str) -> list:
        """Split text on added tokens, returning word lists that alternate with the added tokens' packed ids."""
        parts = (
            self._around_added.split(text)
            if any(token in text for token in self._added)
            else [text]
        )
        return [
            self._added[part] if i % 2 else self._split(part)
            for i, part in enumerate(parts)
        ]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian 32-bit integers."""
        pre_tokenized = list(map(self._stretches, texts))
        self._learn(
            set().union(
                *(words for segments in pre_tokenized for words in segments[::2])
            )
        )
        for segments in pre_tokenized:
            segments[::2] = [
                b"".join(map(self._words.__getitem__, words)) for words in segments[::2]
            ]
        return list(map(b"".join, pre_tokenized))


def _as_bytes(word: str | bytes) -> bytes:
    return word.encode() if isinstance(word, str) else word


def _unpack_token_ids(packed: pa.BinaryArray) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    return pa.ListArray.from_arrays((offsets // 4).astype(np.int32), data.view("<i4"))


def _decode(decoder: dict, ids: pa.ListArray) -> pa.StringArray:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decoder["texts"]) - 1
    texts = decoder["texts"].take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
    )
    if texts.null_count:
        offsets -= np.searchsorted(
            np.flatnonzero(texts.is_null().to_numpy(zero_copy_only=False)), offsets
        )
        texts = texts.drop_null()
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), texts), decoder["separator"]
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


class BytePairCodec:
    """A pretrained byte-level BPE tokenizer, built from a JSON definition saved by the ``tokenizers`` library.

    Output matches that library when special tokens are neither added on encode nor skipped on decode. The lookup
    tables are broadcast; their size depends only on the vocabulary.
    """

    def __init__(self, spark: SparkSession, definition: dict):
        tables = _compile_model(definition["model"]), _compile_pre_tokenizer(definition)
        self._encoding = spark.sparkContext.broadcast(tables)
        self._decoding = spark.sparkContext.broadcast(_compile_decoder(definition))

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, directory: str | None = None
    ) -> BytePairCodec:
        """Load a tokenizer definition from a local directory or URI, defaulting to ``$TOKENIZER_DIR``."""
        directory = directory or os.environ["TOKENIZER_DIR"]
        base_uri = (
            directory if "://" in directory else f"file://{os.path.abspath(directory)}"
        )
        return cls(spark, json.loads(read_text(spark, f"{base_uri}/{filename}")))

    def encode(
        self, docs: DataFrame, packed: bool = False, decode: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens``. Null text yields no tokens; each text must fit in a task's memory.

        Args:
            packed: return the ids as one binary value of little-endian 32-bit integers instead of an array.
                This is the layout that training data loaders memory-map.
            decode: also add a ``decoded`` column with the round-tripped text, in the same pass.
        """
        encoder_broadcast = self._encoding
        decoder_broadcast = self._decoding

        def make_batch_encoder() -> Callable:
            encoder = _Encoder(*encoder_broadcast.value)

            def encode_batch(texts: pa.StringArray) -> Iterator[pa.Array]:
                encoded = pa.array(encoder.encode(texts.to_pylist()), pa.binary())
                ids = _unpack_token_ids(encoded)
                yield encoded if packed else ids
                yield pc.list_value_length(ids).cast(pa.int64())
                if decode:
                    yield _decode(decoder_broadcast.value, ids)

            return encode_batch

        fields = {
            "token_ids": pa.binary() if packed else pa.list_(pa.int32()),
            "n_tokens": pa.int64(),
        }
        return with_text_columns(
            docs,
            make_batch_encoder,
            pa.schema(fields | ({"decoded": pa.string()} if decode else {})),
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``decoded`` from packed or array ``token_ids``. Null yields an empty string; unknown ids are skipped."""
        decoder_broadcast = self._decoding
        input_df = encoded_df.drop("decoded")

        def decode_batches(batches: Batches) -> Batches:
            for batch in batches:
                for start, stop in pairwise([*range(0, len(batch), 512), len(batch)]):
                    chunk = batch.slice(start, stop - start)
                    ids = chunk["token_ids"]
                    ids = ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids)
                    yield chunk.append_column(
                        "decoded", _decode(decoder_broadcast.value, ids)
                    )

        return map_arrow_batches(
            input_df,
            decode_batches,
            pa.schema({"decoded": pa.string()}),
            input_df.schema,
        )
