"""Tests that the licence scan finds injected licence texts and their spans, with no false positives in plain prose."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclelens.llm import queries
from cyclelens.llm.license_templates import TEMPLATES, LicenseTemplate
from cyclelens.llm.licenses import (
    align_in_band,
    alignment_coverage,
    is_restricted,
    scan_licenses,
    winnow,
)
from tests.helpers import physical_plan
from tests.llm.corpora import documents, edited, random_prose, with_clashing_columns


def findings(spark, texts, **options):
    return [
        row.licenses
        for row in scan_licenses(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    ]


def test_any_fifteen_byte_overlap_yields_a_shared_fingerprint():
    rng = random.Random(12)
    for _ in range(300):
        shared = rng.randbytes(15)
        (fingerprint,), _ = winnow(shared)
        assert (
            fingerprint
            in winnow(
                rng.randbytes(rng.randrange(20))
                + shared
                + rng.randbytes(rng.randrange(20))
            )[0]
        )
    assert len(winnow(rng.randbytes(9000))[0]) == pytest.approx(2000, rel=0.1)


def test_wide_band_matches_smith_waterman_and_narrow_band_stays_in_bounds():
    rng = random.Random(13)
    for _ in range(100):
        template = rng.choices("abcd", k=20)
        words = rng.choices("abcd", k=5) + edited(rng, template, 6, "abcd")
        scores = np.zeros((len(template) + 1, len(words) + 1), int)
        for row, column in np.ndindex(len(template), len(words)):
            diagonal = scores[row, column] + (
                2 if template[row] == words[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
        assert align_in_band(template, words, -40, 40).score == scores.max()
        pairs = align_in_band(template, words, 4, 6).pairs
        assert all(
            4 <= column - row <= 6 and template[row] == words[column]
            for row, column in pairs
        )


def test_every_template_is_uniquely_identified_with_correct_span(spark):
    rng = random.Random(14)
    notices = [
        template.text.strip().rstrip("./").upper().replace(" ", "\n# ")
        for template in TEMPLATES
    ]
    texts = [
        f"Grüße 🙂 {random_prose(rng, 3)}\n{notice}\n{random_prose(rng, 3)}"
        for notice in notices
    ] + notices
    for template, notice, text, hits in zip(
        TEMPLATES * 2, notices * 2, texts, findings(spark, texts)
    ):
        (hit,) = hits
        assert (hit.license, hit.coverage, text[hit.start : hit.stop]) == (
            template.license,
            1,
            notice,
        )


def test_coverage_reflects_edits_and_near_misses_are_ignored(spark):
    mit_words = re.findall(r"\w+", TEMPLATES[0].text)
    modified = " ".join(
        [
            *mit_words[:20],
            *"and its many other fine parts".split(),
            *mit_words[20:50],
            *mit_words[58:],
        ]
    )
    near_misses = [
        " ".join(mit_words[:40]),
        "Released under the Foo License",
        "Licensed under the Apache License, Version 1.0",
    ]
    (hit,), *other_hits = findings(
        spark, [modified, *near_misses, random_prose(random.Random(15), 500)]
    )
    assert (hit.license, hit.start, hit.stop) == ("MIT", 0, len(modified))
    assert hit.coverage == pytest.approx(1 - 8 / len(mit_words))
    assert other_hits == [[]] * 4
    assert findings(spark, near_misses[:1], min_coverage=0.4)[0][
        0
    ].coverage == pytest.approx(40 / len(mit_words))


def test_handles_edge_case_rows_repeated_notices_and_custom_templates(spark):
    long_text = random_prose(random.Random(16), 20_000) + " All rights reserved." * 300
    rows = [
        (None, "all rights reserved"),
        (None, "all rights reserved"),
        (1, None),
        (2, ""),
        (3, long_text),
    ]
    docs = with_clashing_columns(documents(spark, rows), "licenses", "coverage")
    actual = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(len(row.licenses), row.coverage) for row in actual] == [
        (count, "mine") for count in (1, 1, 0, 0, 300)
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
    custom_templates = [
        LicenseTemplate("House", "restricted", "For use on the shop floor only")
    ]
    assert findings(
        spark, ["(for use on the shop floor only)"], templates=custom_templates
    ) == [[(1, 31, "House", "restricted", 1)]]
    short_templates = [LicenseTemplate("Tiny", "permissive", "Do as you like")]
    assert findings(
        spark, ["Do as you like!", "Undo as you like"], templates=short_templates
    ) == [[(0, 14, *short_templates[0][:2], 1)], []]
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [LicenseTemplate("Blank", "permissive", " - ")])


def test_query_matches_substring_search_without_a_shuffle(spark, medium_dir):
    notices = {
        "MIT": "released under the mit license",
        "Apache-2.0": "licensed under the apache license version 2 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "All-Rights-Reserved": "all rights reserved",
    }
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    result = queries.license_findings(spark, medium_dir)
    normalised = {
        doc.doc_id: " ".join(re.findall(r"\w+", doc.text.lower()))
        for doc in docs.itertuples()
    }
    expected = {
        (doc_id, name)
        for doc_id, text in normalised.items()
        for name, notice in notices.items()
        if notice in text
    }
    assert (
        expected
        and {
            (row.doc_id, hit.license)
            for row in result.collect()
            for hit in row.licenses
        }
        == expected
    )
    assert "Exchange" not in physical_plan(result)


def test_notices_map_to_expected_license_and_restricted_flag(spark):
    bsd = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    cc_notice = (
        "licensed under a Creative Commons Attribution-{} 4.0 International License"
    )
    reserved = "All rights reserved."
    notices = {
        cc_notice.format("Non-Commercial"): (["CC-BY-NC-4.0"], True),
        cc_notice.format("NoDerivs"): (["CC-BY-ND-4.0"], True),
        cc_notice.format("Educational"): ([], False),
        "Photo: CC BY-NC 3.0": (["CC-BY-NC-3.0"], True),
        "https://creativecommons.org/licenses/by-sa/2.5/": (["CC-BY-SA-2.5"], False),
        "// SPDX-License-Identifier: GPL-3.0-only": (["GPL-3.0"], False),
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": (["GPL-3.0"], False),
        "the GNU General Public License version 2 as published by the Free Software Foundation": (
            ["GPL-2.0"],
            False,
        ),
        TEMPLATES[0].text.replace("to deal in", "for non-commercial use, to deal in"): (
            [],
            False,
        ),
        f"Copyright (c) 2020. {reserved}{bsd}": (
            ["All-Rights-Reserved", "BSD-3-Clause"],
            False,
        ),
        f"{reserved} {random_prose(random.Random(1), 20)}{bsd}": (
            ["All-Rights-Reserved", "BSD-3-Clause"],
            True,
        ),
        "Licensed under the MIT License; pictures CC BY-ND 4.0": (
            ["MIT", "CC-BY-ND-4.0"],
            True,
        ),
    }
    scanned = scan_licenses(documents(spark, notices))
    rows = scanned.select(
        "text", "licenses.license", is_restricted(F.col("licenses"))
    ).collect()
    assert {text: tuple(actual) for text, *actual in rows} == notices


def test_scan_matches_brute_force_alignment(spark):
    def tokenize(text):
        return re.findall(rb"\w+", text.lower().encode())

    def find_best_license(text):
        words, candidates = tokenize(text), []
        for index, (name, _, template_text, keywords) in enumerate(TEMPLATES):
            score, pairs = align_in_band(
                template := tokenize(template_text), words, -len(template), len(words)
            )
            if (
                coverage := alignment_coverage(
                    pairs, template, words, set(tokenize(keywords))
                )
            ) >= 0.8:
                candidates.append((score, coverage, -index, name))
        return max(candidates)[3::-2] if candidates else None

    rng, texts = random.Random(24), []
    for template in [*TEMPLATES[:31], *rng.sample(TEMPLATES[31:], 20)]:
        words = re.findall(r"\w+", template.text)
        modified = edited(
            rng, words, rng.randint(0, 1 + len(words) // 8), ["also", "this", "free"]
        )
        texts.append(" ".join([random_prose(rng, 1), *modified, random_prose(rng, 1)]))
    expected = list(map(find_best_license, texts))
    assert [
        (hits[0].license, hits[0].coverage) if hits else None
        for hits in findings(spark, texts)
    ] == expected
    assert 30 < sum(map(bool, expected)) < len(texts)
