"""Test license detection against brute-force template matching."""

import random
import re

import numpy as np
import pytest

from kickabout.llm.license_templates import TEMPLATES, LicenseTemplate
from kickabout.llm.licenses import WindowSize, bands_needed, find_licenses
from kickabout.llm.queries import license_findings
from tests.llm.support import documents, edge_case_documents, prose, read_rows
from tests.support.tables import multiset, rows_of

NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "under the GNU General Public License, version 3": "GPL-3.0",
}


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def detected_licenses(spark, texts, *options):
    findings = find_licenses(documents(spark, list(enumerate(texts))), *options)
    return [
        names for _, names in sorted(rows_of(findings.select("doc_id", "licenses")))
    ]


def test_detects_each_template_at_any_offset_without_matching_similar_licenses(spark):
    texts = [
        f"{prose(n, n)}\n{t.text.upper()} {prose(n, n % 3)}"
        for n, t in enumerate(TEMPLATES)
    ]
    assert detected_licenses(spark, texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_detects_edited_templates_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"made-up-{n}", prose(f"terms {n}", n))
        for n in (9, 30, 55, 107, 400)
    ]
    texts, expected = [], []
    for n in range(300):
        template = templates[n % len(templates)]
        words = template.text.split()
        for _ in range(rng.randrange(2 + len(words) // 12)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        texts.append(
            " ".join(
                [prose(n, rng.randrange(900)), *words, prose(-n, rng.randrange(50))]
            )
        )
        template_shingles = set(shingles(template.text))
        meets_threshold = len(
            template_shingles & set(shingles(texts[-1]))
        ) >= 0.8 * len(template_shingles)
        expected.append([template.license] * meets_threshold)
    assert 100 < sum(map(len, expected)) < 280
    assert detected_licenses(spark, texts, templates) == expected


def test_matches_report_offsets_and_do_not_span_documents(spark):
    dual_license_text = (
        "Under the GNU General Public License, version 2, or under the MIT License."
    )
    rows = list(
        enumerate(
            [
                dual_license_text,
                "all",
                "rights reserved",
                "all rights reserved " * 3000,
            ],
            100,
        )
    )
    findings = rows_of(
        find_licenses(documents(spark, rows + edge_case_documents()).coalesce(1))
    )
    assert len(findings) == len(rows + edge_case_documents())
    assert {
        row[0]: [tuple(m.values()) for m in row[2]] for row in findings if row[1]
    } == {
        100: [(0, 8, "GPL-2.0", 1.0), (9, 13, "MIT", 1.0)],
        103: [
            (n, n + 3, "LicenseRef-All-Rights-Reserved", 1.0) for n in range(0, 9000, 3)
        ],
    }


def test_detects_license_alongside_its_superset_license(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause"]
    bsd2, bsd3 = (
        max((t.text for t in TEMPLATES if t.license == n), key=len) for n in names
    )
    orders = [(bsd3, bsd2), (bsd2, bsd3), (bsd3, bsd2, bsd3)]
    texts = [
        f" {prose(gap, gap)} ".join(order)
        for order in orders
        for gap in (0, 40, 300, 2000)
    ]
    assert detected_licenses(spark, texts) == [names] * len(texts)


def test_lsh_false_negative_rate_is_bounded_at_minimum_similarity():
    rng = np.random.default_rng(0)
    window_size = WindowSize.covering(
        5, 16, [np.arange(10)], containment=0.8, miss=0.05
    )
    assert window_size.bands == bands_needed(8 / 34, 0.05)
    misses = 0
    for _ in range(3000):
        hashes = rng.integers(-(2**63), 2**63, 34)
        misses += not (
            window_size.band_keys(hashes[:10]) == window_size.band_keys(hashes[2:])
        ).any()
    assert 0.03 < misses / 3000 < 0.06


def test_query_detects_notices_in_sample_corpus(spark, medium_folder):
    def expected_licenses(text):
        normalized = " ".join(re.findall(r"\w+", text.lower()))
        licenses = (
            NOTICES[notice]
            for notice in NOTICES
            if re.sub(r"\W+", " ", notice.lower()) in normalized
        )
        return ",".join(sorted(licenses))

    docs = read_rows(medium_folder, "documents", "doc_id", "text")
    expected = [(doc_id, expected_licenses(text)) for doc_id, text in docs]
    assert len({names for _, names in expected}) > 5
    assert multiset(
        license_findings(spark, medium_folder).select("doc_id", "licenses")
    ) == multiset(expected)


def test_rejects_template_catalog_without_words(spark):
    with pytest.raises(ValueError, match="templates"):
        detected_licenses(spark, ["text"], [LicenseTemplate("blank", "...")])
