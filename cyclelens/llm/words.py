"""Vectorized word tokenization and n-gram hashing, using byte ranges and 64-bit hashes.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclelens.llm.batches import flatten_bytes

# Odd constants of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to a single space and trim the text. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " "
        )
    )


def byte_class(chars: str | bytes) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in ``chars``."""
    return np.isin(
        np.arange(256), list(chars.encode() if isinstance(chars, str) else chars)
    )


# Letter and digit bytes; all non-ASCII bytes are treated as letters.
ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one word."""
    return mix64(prefix_hashes * _STEP + word_hashes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by doubling the span until it reaches ``window_size``."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split the texts on whitespace, lowercasing ASCII letters if ``lower`` is set."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts) if lower else texts)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        same_word = np.zeros(len(data) + 1, bool)
        same_word[1:-1] = in_word[1:] & in_word[:-1]
        same_word[offsets] = False
        starts = np.flatnonzero(in_word & ~same_word[:-1])
        ends = np.flatnonzero(in_word & ~same_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            tail_counts = (lengths[long_words] - 1) >> 3
            tail_starts = np.cumsum(tail_counts) - tail_counts
            word = np.repeat(long_words, tail_counts)
            offsets = (
                np.arange(len(word)) - np.repeat(tail_starts, tail_counts) + 1
            ) << 3
            tail = mix64(
                chunks[self.starts[word] + offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                extend_hashes(offsets.view(np.uint64), tail), tail_starts
            )
        return extend_hashes(lengths.view(np.uint64), hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and the offsets that delimit each text's hashes.

        A text with fewer than ``width`` words produces a single shingle; a text with no words produces none.
        """
        hashes, counts = self.hashes(), self.counts
        padded = np.insert(hashes, np.repeat(self.bounds[1:], width - 1), 0)
        combined = padded[: len(padded) - width + 1].copy()
        for offset in range(1, width):
            combined *= _STEP
            combined += padded[offset : offset + len(combined)]
        shingle_counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        bounds = np.concatenate([[0], np.cumsum(shingle_counts)])
        shifts = self.bounds[:-1] + (width - 1) * np.arange(len(counts)) - bounds[:-1]
        return (
            mix64(combined[np.arange(bounds[-1]) + np.repeat(shifts, shingle_counts)]),
            bounds,
        )


class HashIndex:
    """Lookup index over a sorted hash array. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.known = sorted_hashes
        self._shift = 64 - min(max(len(sorted_hashes), 1).bit_length() + 6, 24)
        self._maybe = np.zeros(1 << 64 - self._shift, bool)
        self._maybe[(sorted_hashes >> self._shift).view(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their corresponding indices in ``known``."""
        candidates = np.flatnonzero(self._maybe[(hashes >> self._shift).view(np.int64)])
        positions = np.searchsorted(self.known, hashes[candidates]).clip(
            max=len(self.known) - 1
        )
        is_match = self.known[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
