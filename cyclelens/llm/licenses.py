"""Detect licence text in documents.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) keeps the minimum hash in each sliding window of
character 8-grams, so any 15-character substring shared by a document and a template yields a common fingerprint. An
inverted index of template fingerprints gives candidate templates and positions, and a banded word alignment
around each candidate measures its coverage. Notices too short to fingerprint, such as a bare
abbreviation, are found by exact substring search.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.llm.batches import run_bounds, with_text_columns
from cyclelens.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    QUALIFIERS,
    TEMPLATES,
    LicenseTemplate,
)
from cyclelens.llm.words import (
    ALPHANUMERIC,
    HashIndex,
    sliding_uint64,
    mix64,
    sliding_min,
)

_WINDOW = 8
_SCATTER = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64(0xFFFFFFFF)
# A candidate needs this fraction of a template's fingerprints, on diagonals at most this many characters apart.
_CANDIDATE_SHARE, _DIAGONAL_GAP = 0.2, 48
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATORS = bytes(set(range(256)) - set(ALPHANUMERIC))
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
    }
)


def winnow(chars: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a string's fingerprints and their positions. Ties within a window go to the leftmost hash."""
    shingles = sliding_uint64(np.frombuffer(chars, np.uint8))[: max(len(chars) - 7, 0)]
    hashes_with_positions = shingles * _SCATTER & ~_POSITION | np.arange(
        len(shingles), dtype=np.uint64
    )
    window_minima = sliding_min(hashes_with_positions, _WINDOW)
    selected = window_minima[run_bounds(window_minima)[:-1]]
    return mix64(selected >> 32), (selected & _POSITION).view(np.int64)


class Alignment(NamedTuple):
    """A local alignment's score and the (template position, text position) pairs of its matching words."""

    score: int
    pairs: list[tuple[int, int]]


def align_in_band(
    template: Sequence, words: Sequence, min_diagonal: int, max_diagonal: int
) -> Alignment:
    """Return the best local alignment whose diagonal (text position minus template position) stays within bounds."""
    width = max_diagonal - min_diagonal + 1
    # Each cell holds a score and a linked list of matched pairs; the extra cell is an out-of-band sentinel.
    empty_cell = (0, None)
    prev_cells = [empty_cell] * (width + 1)
    best = empty_cell
    for row, template_word in enumerate(template):
        cells = [empty_cell] * (width + 1)
        for band_index in range(
            max(0, -row - min_diagonal), min(width, len(words) - row - min_diagonal)
        ):
            score, path = prev_cells[band_index]
            if words[column := row + min_diagonal + band_index] == template_word:
                score, path = score + _MATCH, (row, column, path)
            else:
                score += _MISMATCH
            for other_score, other_path in (
                prev_cells[band_index + 1],
                cells[band_index - 1],
            ):
                if other_score + _GAP > score:
                    score, path = other_score + _GAP, other_path
            if score > 0:
                cells[band_index] = (score, path)
                best = cells[band_index] if score > best[0] else best
        prev_cells = cells
    pairs, path = [], best[1]
    while path:
        pairs.append(path[:2])
        path = path[2]
    return Alignment(best[0], pairs[::-1])


def alignment_coverage(
    pairs: Sequence[tuple[int, int]],
    template: Sequence,
    words: Sequence,
    key_words: set,
) -> float:
    """Return the matched fraction of the template or the aligned text span, whichever is longer.

    Return 0 if the meaning changed: a keyword is missing, a word separates adjacent keywords, or a qualifier was added.
    """
    if not pairs or not key_words <= {template[row] for row, _ in pairs}:
        return 0.0
    for (row, column), (next_row, next_column) in pairwise(pairs):
        inserted = set(words[column + 1 : next_column])
        between_key_words = (
            next_row == row + 1 and {template[row], template[next_row]} <= key_words
        )
        if inserted & QUALIFIERS or inserted and between_key_words:
            return 0.0
    return len(pairs) / max(len(template), pairs[-1][1] - pairs[0][1] + 1)


class _TokenizedText:
    """The words of a lowercase text and their start offsets with separators removed."""

    def __init__(self, text: bytes):
        self.words = _WORD.findall(text)
        self._starts = list(accumulate(map(len, self.words), initial=0))

    def word_at(self, offset: int) -> int:
        return bisect_right(self._starts, offset) - 1


class _Scanner:
    """Per-task licence scanner backed by an inverted index of template fingerprints."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, band: int
    ):
        self._templates = templates
        self._min_coverage = min_coverage
        self._band = band
        self._wordings = [
            _TokenizedText(template.text.encode().lower()) for template in templates
        ]
        self._key_words = [
            set(_WORD.findall(template.key_words.encode().lower()))
            for template in templates
        ]
        fingerprints = [
            winnow(b"".join(tokenized.words)) for tokenized in self._wordings
        ]
        self._needed = np.array(
            [max(1, _CANDIDATE_SHARE * len(hashes)) for hashes, _ in fingerprints]
        )
        hashes, positions = map(np.concatenate, zip(*fingerprints))
        template_ids = np.repeat(
            np.arange(len(fingerprints)),
            [len(template_hashes) for template_hashes, _ in fingerprints],
        )
        order = np.argsort(hashes)
        self._bounds = run_bounds(hashes[order])
        self._owners = template_ids[order]
        self._places = positions[order]
        self._index = HashIndex(hashes[order][self._bounds[:-1]])
        # Cap the gap so that consecutive copies of a short notice are not merged into one candidate.
        self._gaps = np.array(
            [
                min(_DIAGONAL_GAP, len(b"".join(tokenized.words)) // 2)
                for tokenized in self._wordings
            ]
        )
        self._short = defaultdict(list)
        for template_id in np.flatnonzero(
            [not len(template_hashes) for template_hashes, _ in fingerprints]
        ).tolist():
            self._short[b"".join(self._wordings[template_id].words)].append(template_id)

    def _short_candidates(
        self, chars: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        pattern = b"|".join(map(re.escape, sorted(self._short, key=len, reverse=True)))
        for match in re.finditer(pattern, chars) if pattern else ():
            row = bisect_right(starts, match.start()) - 1
            yield from (
                (row, template_id, [(match.start() - starts[row], 0)])
                for template_id in self._short[match[0]]
            )

    def _candidates(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Yield the row, template id and (text, template) offsets for each cluster of hits on nearby diagonals."""
        stripped_texts = [text.translate(None, _SEPARATORS) for text in texts]
        starts = np.cumsum([0, *(len(chars) + 1 for chars in stripped_texts)])
        yield from self._short_candidates(joined := b" ".join(stripped_texts), starts)
        hashes, positions = winnow(joined)
        hits, entries = self._index.find(hashes)
        counts = np.diff(self._bounds)[entries]
        postings = np.arange(counts.sum()) + np.repeat(
            self._bounds[entries] - np.cumsum(counts) + counts, counts
        )
        template_offsets = self._places[postings]
        template_ids = self._owners[postings]
        text_offsets = np.repeat(positions[hits], counts)
        rows = np.searchsorted(starts, text_offsets, side="right") - 1
        text_offsets -= starts[rows]
        diagonals = text_offsets - template_offsets
        pair_keys = rows * len(self._templates) + template_ids
        order = np.lexsort((diagonals, pair_keys))
        is_boundary = (np.diff(pair_keys[order]) != 0) | (
            np.diff(diagonals[order]) > self._gaps[template_ids[order[1:]]]
        )
        bounds = (
            np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
            if len(order)
            else np.zeros(1, int)
        )
        for cluster in np.flatnonzero(
            np.diff(bounds) >= self._needed[template_ids[order[bounds[:-1]]]]
        ).tolist():
            members = order[bounds[cluster] : bounds[cluster + 1]]
            cluster_hits = list(
                zip(text_offsets[members].tolist(), template_offsets[members].tolist())
            )
            if (
                len({offset for _, offset in cluster_hits})
                >= self._needed[template_ids[members[0]]]
            ):
                yield int(rows[members[0]]), int(template_ids[members[0]]), cluster_hits

    def _alignments(
        self, text: _TokenizedText, template_id: int, hits: list[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Yield (score, pairs, coverage) for alignments near the hits' diagonals that meet the minimum coverage."""
        template = self._wordings[template_id]
        diagonals = [
            text.word_at(text_offset) - template.word_at(template_offset)
            for text_offset, template_offset in hits
        ]
        min_diagonal = min(diagonals)
        max_diagonal = max(diagonals)
        # Keep each band narrower than the template length so that it cannot contain two copies.
        margin = min(self._band, len(template.words) // 4)
        band_edges = [
            *range(min_diagonal, max_diagonal + 1, max(len(template.words) // 2, 1)),
            max_diagonal + 1,
        ]
        for low, high in pairwise(band_edges):
            alignment = align_in_band(
                template.words, text.words, low - margin, high - 1 + margin
            )
            coverage = alignment_coverage(
                alignment.pairs,
                template.words,
                text.words,
                self._key_words[template_id],
            )
            if coverage >= self._min_coverage:
                yield *alignment, coverage

    def _findings(self, text: bytes, candidates: list[tuple[int, list]]) -> list[tuple]:
        tokenized = _TokenizedText(text)
        vocabulary = set(tokenized.words)
        matches = [
            (-score, -coverage, template_id, pairs[0][1], pairs[-1][1])
            for template_id, hits in candidates
            if self._key_words[template_id] <= vocabulary
            for score, pairs, coverage in self._alignments(tokenized, template_id, hits)
        ]
        if not matches:
            return []
        spans = [word.span() for word in _WORD.finditer(text)]
        code_points = np.concatenate(
            [[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)]
        )
        is_covered = np.zeros(len(spans), bool)
        findings = []
        for _, coverage, template_id, first, last in sorted(matches):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                span = code_points[[spans[first][0], spans[last][1]]].tolist()
                findings.append((*span, *self._templates[template_id][:2], -coverage))
        return sorted(findings)

    def scan(self, texts: pa.StringArray) -> list[list[list]]:
        """Return a single column containing the findings for each text."""
        lowercased = [text.lower() for text in texts.cast(pa.binary()).to_pylist()]
        candidates_by_row = defaultdict(list)
        for row, template_id, hits in self._candidates(lowercased):
            candidates_by_row[row].append((template_id, hits))
        return [
            [
                (
                    self._findings(text, candidates_by_row[row])
                    if row in candidates_by_row
                    else []
                )
                for row, text in enumerate(lowercased)
            ]
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 6,
) -> DataFrame:
    """Add a ``licenses`` column with each match's ``start``, ``stop``, ``license``, ``category`` and ``coverage``.

    Spans are half-open code point ranges in ascending order. Matching ignores ASCII case and punctuation. Both missing
    and inserted words lower the coverage, and the alignment may deviate up to ``band`` words from the fingerprints.
    Overlapping matches are resolved by highest score, then highest coverage, then template order. Null and
    empty texts have no findings, and very long texts are loaded into task memory in full. No shuffle is required.
    """
    templates = tuple(templates)
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError(
            "there must be a template, and min_coverage must be above 0 and at most 1"
        )
    for template in templates:
        if not template.text.encode().translate(None, _SEPARATORS):
            raise ValueError(f"a template of {template.license} has no words")
    licenses_schema = pa.schema({"licenses": pa.list_(_FINDING_TYPE)})
    return with_text_columns(
        docs, lambda: _Scanner(templates, min_coverage, band).scan, licenses_schema
    )


def is_restricted(licenses: Column, max_distance: int = 500) -> Column:
    """Return whether any finding restricts reuse.

    "All rights reserved" is ignored within ``max_distance`` characters of a licence grant.
    """

    def restricts_reuse(notice: Column) -> Column:
        def is_nearby_grant(other: Column) -> Column:
            gap = F.greatest(
                other["start"] - notice["stop"], notice["start"] - other["stop"]
            )
            return (other["category"] != "restricted") & (gap <= max_distance)

        is_overridden = (notice["license"] == ALL_RIGHTS_RESERVED) & F.exists(
            licenses, is_nearby_grant
        )
        return (notice["category"] == "restricted") & ~is_overridden

    return F.exists(licenses, restricts_reuse)
