"""Tests for PII detection against reference regexes, and for redacting identifying terms.

All names, addresses and numbers are synthetic.
"""

import hashlib
import math
import random
import re

import pytest

from kickabout.llm import sanitisation
from kickabout.llm.identifiers import IDENTIFIERS, EntityType
from kickabout.llm.queries import personal_data
from kickabout.llm.sanitisation import SanitisationPolicy, compute_disclosures, sanitise
from tests.llm.support import documents, edge_case_documents, read_rows
from tests.support.tables import multiset, rows_of


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(product // 10 + product % 10 for product in weighted) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+- ()\n_%aé😀1209",
    *(
        "a@b.c",
        "x.y@mail.test",
        "1.2.3.4",
        "255",
        "256",
        "0000255",
        "10.0.",
        "+1 (555) 010-0000",
    ),
    *("4111 1111 1111 1111", "4111-1111-1111-1112", "000000000000", "+000000000000"),
]


def reference_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def make_filler_documents(first_id=1000):
    """Return PII-free documents that make the test cases' non-sensitive words frequent."""
    text = "Please write to us at the office or call today about the form from Kowloon"
    return [(first_id + n, f"{text} {n}x") for n in range(60)]


def sanitise_texts(spark, rows, policy=SanitisationPolicy()):
    sanitised_df = sanitise(documents(spark, rows + make_filler_documents()), policy)
    text_by_id = dict(rows_of(sanitised_df.select("doc_id", "text")))
    assert all(text_by_id[doc_id] == text for doc_id, text in make_filler_documents())
    return [text_by_id[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_detected_identifiers_match_reference_regexes(
    spark, medium_folder, make_corpus, tables
):
    rng = random.Random(0)
    fuzzed_docs = [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 40))) for n in range(100, 1500)
    ]
    folder = (
        make_corpus(documents=edge_case_documents() + fuzzed_docs)
        if tables == "odd"
        else medium_folder
    )
    expected = []
    for doc_id, text in read_rows(folder, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind in PII_PATTERNS)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, *spans))

    actual = rows_of(personal_data(spark, folder))
    pii_spans = (re.findall(r"(?:email|ip|card|phone)[:\d]+", row[6]) for row in actual)
    assert multiset(
        (*row[:6], *spans) for row, spans in zip(actual, pii_spans)
    ) == multiset(expected)
    assert any("term:" in row[6] for row in actual)
    assert tables == "odd" or all(any(row[1:5]) for row in actual if row[6])


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = [
        "red a@b.test",
        "red a@b.test",
        "A@b.test red blue",
        "red green",
        "blue " * 9,
    ]
    distinct_df = sanitisation.deduplicate_texts(
        documents(spark, list(enumerate(texts)))
    )
    contexts_df = sanitisation.extract_entity_contexts(distinct_df)
    disclosures = dict(
        rows_of(
            compute_disclosures(distinct_df, contexts_df).select("term", "disclosure")
        )
    )
    prior = (4 + 5) / 12
    assert disclosures["red"] == pytest.approx(
        math.log(1.5 / 2.5 / prior) / -math.log(prior)
    )
    assert disclosures["blue"] == pytest.approx(
        math.log(0.5 / 1.5 / prior) / -math.log(prior)
    )
    assert "green" not in disclosures


@pytest.mark.parametrize("copies", [1, 3])
def test_detects_name_far_from_its_email_address(spark, copies):
    padding = "please call the office today " * 40
    texts = [
        f"Kowalski {padding}kowalski@mail.test",
        f"zed@mail.test {padding}Kownacki",
    ]
    sanitised = sanitise_texts(spark, list(enumerate(texts * copies)))
    assert sanitised == [f"kow* {padding}[EMAIL]", f"[EMAIL] {padding}kow*"] * copies


def test_email_in_every_document_causes_no_term_redaction(spark):
    rows = [(1, "Kick-off at six. club@mail.test"), (2, "Bring a ball. club@mail.test")]
    sanitised_df = sanitise(documents(spark, rows)).select("text")
    assert multiset(sanitised_df) == multiset(
        [("Kick-off at six. [EMAIL]",), ("Bring a ball. [EMAIL]",)]
    )


def test_generalises_identifying_term_unless_stem_is_also_identifying(spark):
    rows = [(1, "😀 Please write to Zbigniew KOWALSKI at kowalski@mail.test today.")]
    assert sanitise_texts(spark, rows) == ["😀 Please write to  kow* at [EMAIL] today."]


def test_corpus_wide_redaction_requires_support_from_distinct_texts(spark):
    prefixes = [
        "Please call",
        "Call",
        "Or call us",
        "Today call",
        "About the form call",
    ]
    suffixes = ["+1 555 010 0000", "+1 (555) 010-0000 today"]
    distinct_rows = list(
        enumerate(f"{a} Kowalski {b}" for a in prefixes for b in suffixes)
    )
    duplicate_rows = [(n, "Call Kownacki +1 555 010 9999") for n in range(10, 30)]
    sanitised = sanitise_texts(
        spark, [(99, "Kowalski or Kownacki"), *distinct_rows, *duplicate_rows]
    )
    assert sanitised[0] == "kow* or Kownacki"
    assert sanitised[1] == "Please call kow* [PHONE]"


def test_higher_support_raises_term_above_corpus_wide_redaction_threshold(spark):
    texts = [f"{prefix} Kowalski +1 555 010 0000" for prefix in ("Call", "Please call")]
    texts += ["Call Kownacki +1 555 010 9999", "Kowalski or Kownacki", "Kowalski"]
    sanitised = sanitise_texts(
        spark, list(enumerate(texts)), SanitisationPolicy(threshold=0.79)
    )
    assert sanitised[-2:] == ["kow* or Kownacki", "kow*"]


def test_redacts_custom_entity_types(spark):
    policy = SanitisationPolicy(
        kinds=(*IDENTIFIERS, EntityType("illness", r"(?i)\bdragon pox\b"))
    )
    assert sanitise_texts(spark, [(1, "Zorbex, about Dragon Pox")], policy) == [
        ", about [ILLNESS]"
    ]


def test_replaces_overlapping_spans_once_and_updates_text_length(spark):
    rows = [
        (1, "to +000000000000 to 1.2.3.4", "en", "a", 27),
        (2, "to to to", None, None, 5),
        (3,),
    ]
    assert multiset(sanitise(documents(spark, rows))) == multiset(
        [(1, "to [PHONE] to [IP]", "en", "a", 18), rows[1], (3, None, None, None, None)]
    )


def test_handles_long_character_runs_and_many_matches_without_truncation(spark):
    rows = [
        (1, "a" * 300_000 + " @ " + "1" * 300_000 + " .1 + to a@b.test"),
        (2, "é to a@b.test " * 10_000),
        (3, "a@b" + ".c" * 100_000),
    ]
    sanitised = sanitise_texts(spark, rows, SanitisationPolicy(threshold=1.1))
    assert sanitised == [
        text.replace("a@b.test", "[EMAIL]") for _, text in rows[:2]
    ] + ["[EMAIL]"]
