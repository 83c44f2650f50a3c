"""Text quality metrics for identifying prose, and the heuristic labelling functions that use them."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cyclelens.llm.batches import run_bounds
from cyclelens.llm.stop_words import STOP_WORDS
from cyclelens.llm.words import (
    ALPHANUMERIC,
    HashIndex,
    Words,
    byte_class,
    sliding_uint64,
    extend_hashes,
    mix64,
    sliding_min,
)

GOOD, BAD = 1, -1
_LETTER = byte_class(ALPHANUMERIC)
_CAPITAL = byte_class(string.ascii_uppercase)
_OPENING = byte_class("\"'([")
_CLOSING = byte_class(".,;:!?\"')]")
_FULL_STOP = byte_class(".!?")
_CONSONANT = byte_class("bcdfghjklmnpqrstvwxz")
# A word that exceeds these limits is implausible in any Latin-script language.
_MOST_CONSONANTS = 6
_MOST_WITHOUT_VOWEL = 3
_MOST_EQUAL_LETTERS = 3
_MOST_LETTERS = 40
_TO_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class LabellingFunction(NamedTuple):
    """Emits ``vote`` for texts of at least ``min_words`` words with ``measure`` within bounds; otherwise abstains."""

    name: str
    vote: int
    measure: str
    at_least: float = -math.inf
    at_most: float = math.inf
    min_words: int = 8

    def votes(
        self, metrics: Mapping[str, np.ndarray], n_words: np.ndarray
    ) -> np.ndarray:
        """Return this function's vote for each text, or 0 where it abstains."""
        value = metrics[self.measure]
        return self.vote * (
            (n_words >= self.min_words)
            & (self.at_least <= value)
            & (value <= self.at_most)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("few_plain_words", BAD, "plain_words", at_most=0.7),
    LabellingFunction("many_symbols", BAD, "symbol_words", at_least=0.25),
    LabellingFunction("shouting", BAD, "capital_words", at_least=0.4),
    LabellingFunction("no_stop_words", BAD, "stop_words", at_most=0.08, min_words=30),
    LabellingFunction(
        "one_word_dominates", BAD, "top_word", at_least=0.3, min_words=20
    ),
    LabellingFunction("stutters", BAD, "doubled_words", at_least=0.25),
    LabellingFunction("repeats_phrases", BAD, "distinct_triples", at_most=0.5),
    LabellingFunction(
        "small_vocabulary", BAD, "vocabulary_growth", at_most=0.78, min_words=20
    ),
    LabellingFunction(
        "unlikely_spelling", BAD, "unlikely_letters", at_least=0.7, min_words=1
    ),
    LabellingFunction(
        "overlong_words", BAD, "overlong_letters", at_least=0.7, min_words=1
    ),
    LabellingFunction(
        "varied_plain_words", GOOD, "distinct_plain_pairs", at_least=0.65, min_words=1
    ),
    LabellingFunction(
        "stop_words_in_many_contexts",
        GOOD,
        "stop_word_contexts",
        at_least=0.15,
        min_words=1,
    ),
    LabellingFunction(
        "has_sentences", GOOD, "sentence_breaks", at_least=0.035, at_most=0.35
    ),
)


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of lowercase words, comparable with ``WordProfile.bare``."""
    return np.unique(Words.of(pa.array([" ".join(words)])).hashes())


class WordProfile:
    """Per-word shape features and normalized word hashes for a batch of texts.

    Normalization lowercases a word and strips at most one opening and one closing punctuation mark.
    """

    def __init__(self, texts: pa.StringArray):
        words = Words.of(texts)
        self.n_words = words.counts
        self.owners = words.owners()
        self._bounds = words.bounds
        first = words.data[words.starts]
        raw_last = words.data[words.ends - 1]
        starts = words.starts + (_OPENING[first] & (words.ends - words.starts > 1))
        ends = words.ends - (_CLOSING[raw_last] & (words.ends - starts > 1))
        self.bare_words = Words(_TO_LOWER.take(words.data), starts, ends, words.bounds)
        self.bare = self.bare_words.hashes()
        first, middle, last = (
            words.data[pos] for pos in (starts, (starts + ends) >> 1, ends - 1)
        )
        self.symbolic = ~(_LETTER[first] & _LETTER[last])
        self.capitalised = _CAPITAL[first] | (first > 127)
        self.shouted = (_CAPITAL[middle] | _CAPITAL[last]) & (ends - starts > 1)
        self.ends_sentence = _FULL_STOP[raw_last] & ~self.symbolic
        self.lengths = ends - starts
        # Scripts written without spaces naturally produce long tokens, so the length limit only applies to ASCII words.
        self.overlong = (self.lengths > _MOST_LETTERS) & ((first | middle | last) < 128)
        self.unlikely = self._unlikely_words() | self.overlong

    def _unlikely_words(self) -> np.ndarray:
        """Flag words that exceed the limits on consecutive consonants, repeated letters or length without a vowel."""
        data = self.bare_words.data
        starts = self.bare_words.starts
        ends = self.bare_words.ends

        def count_runs(
            flags: np.ndarray, run_length: int, chars_per_flag: int = 1
        ) -> np.ndarray:
            run_starts = np.flatnonzero(
                sliding_min(flags, run_length - chars_per_flag + 1)
            )
            word_indices = np.searchsorted(starts, run_starts, side="right") - 1
            return np.bincount(
                word_indices[run_starts + run_length <= ends[word_indices]],
                minlength=len(starts),
            )

        is_consonant = _CONSONANT.take(data)
        is_repeat = (data[1:] == data[:-1]) & (data[1:] - np.uint8(ord("a")) < 26)
        without_vowel = count_runs(is_consonant, _MOST_WITHOUT_VOWEL + 1) == (
            self.lengths - _MOST_WITHOUT_VOWEL
        ).clip(1)
        return without_vowel | (
            count_runs(is_consonant, _MOST_CONSONANTS + 1)
            + count_runs(is_repeat, _MOST_EQUAL_LETTERS + 1, 2)
            > 0
        )

    def edges(self) -> list[np.ndarray]:
        """Return hashes of the three-byte prefix and suffix of each normalized word."""
        sizes = np.minimum(self.lengths, 3)
        windows = sliding_uint64(self.bare_words.data)
        masks = ((1 << 8 * sizes) - 1).view(np.uint64)
        offsets = (self.bare_words.starts, self.bare_words.ends - sizes)
        return [
            mix64(windows[pos] & masks | np.uint64(side + 1 << 32))
            for side, pos in enumerate(offsets)
        ]

    def _count(self, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), self._bounds))

    def tally(
        self, hashes: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, upper 32 bits and frequency of each distinct hash among a text's selected words."""
        keys = np.sort(
            self.owners[selection].view(np.uint64) << 32 | hashes[selection] >> 32
        )
        bounds = run_bounds(keys)
        distinct = keys[bounds[:-1]].view(np.int64)
        return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(bounds)

    def _distinct(
        self, hashes: np.ndarray, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.bincount(
            self.tally(hashes, selection)[0], minlength=len(self.n_words)
        )

    def _next(self, values: np.ndarray, fill_value) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[self._bounds[1:][self.n_words > 0] - 1] = fill_value
        return shifted

    def measures(self) -> dict[str, np.ndarray]:
        """Compute each text's quality metrics, all between 0 and 1. Most are counts divided by the word count."""
        is_plain = ~(self.symbolic | self.shouted | self.unlikely)
        is_plain_bigram = is_plain & self._next(is_plain, True)
        is_stop = np.zeros(len(is_plain), bool)
        is_stop[HashIndex(hash_words(STOP_WORDS)).find(self.bare)[0]] = True
        next_hashes = self._next(self.bare, 0)
        is_repeat = self.bare == next_hashes
        bigrams = extend_hashes(self.bare, next_hashes)
        text_indices, _, frequencies = self.tally(self.bare)
        max_frequency = np.zeros(len(self.n_words), np.int64)
        np.maximum.at(max_frequency, text_indices, frequencies)
        is_sentence_break = self.ends_sentence & self._next(self.capitalised, True)
        counts = {
            "plain_words": self._count(is_plain),
            "symbol_words": self._count(self.symbolic),
            "capital_words": self._count(self.shouted),
            "stop_words": self._count(is_stop & is_plain),
            "doubled_words": self._count(is_repeat),
            "top_word": max_frequency,
            "distinct_triples": self._distinct(
                extend_hashes(bigrams, self._next(next_hashes, 0))
            ),
            "distinct_plain_pairs": self._distinct(
                bigrams, is_plain_bigram & ~is_repeat
            ),
            "stop_word_contexts": self._distinct(
                bigrams, is_plain_bigram & is_stop & ~is_repeat
            ),
            "sentence_breaks": self._distinct(
                bigrams, is_plain_bigram & is_sentence_break
            ),
        }
        vocab_size = np.bincount(text_indices, minlength=len(self.n_words))
        vocab_growth = np.log1p(vocab_size) / np.log1p(np.maximum(self.n_words, 1))
        word_ratios = {
            name: count / np.maximum(self.n_words, 1) for name, count in counts.items()
        }
        total_bytes, unlikely_bytes, overlong_bytes = (
            np.bincount(
                self.owners[selection], self.lengths[selection], len(self.n_words)
            )
            for selection in (slice(None), self.unlikely, self.overlong)
        )
        spelling_ratios = {
            "unlikely_letters": unlikely_bytes / total_bytes.clip(1),
            "overlong_letters": overlong_bytes / total_bytes.clip(1),
        }
        return word_ratios | spelling_ratios | {"vocabulary_growth": vocab_growth}


def apply_labelling_functions(
    labelling_functions: Sequence[LabellingFunction],
    metrics: Mapping[str, np.ndarray],
    n_words: np.ndarray,
) -> np.ndarray:
    """Return the label matrix, with a row per text and a column per function: 1 is good, -1 is bad, 0 is abstain."""
    return np.column_stack(
        [lf.votes(metrics, n_words) for lf in labelling_functions]
    ).astype(np.int8)
