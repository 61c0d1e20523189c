"""Tests for patience alignment against brute force, and for license scans of synthetic documents."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from bankmart.llm.alignment import longest_increasing_subsequence, patience_align
from bankmart.llm.license_templates import TEMPLATES
from bankmart.llm.licenses import LicenseScanner
from bankmart.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    generate_text,
    load_sample_documents,
    write_documents,
)

STATEMENTS = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(TEMPLATES, 0.8)
    return lambda text: scanner.scan(pa.array(["", text])).to_pylist()[1]


def ascends(pairs):
    return all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(1)
    for size in [*range(9)] * 20:
        pairs = list(enumerate(rng.sample(range(size), size)))
        max_length = max(
            n for n in range(size + 1) if any(map(ascends, combinations(pairs, n)))
        )
        subsequence = longest_increasing_subsequence(pairs)
        assert (
            len(subsequence) == max_length
            and ascends(subsequence)
            and set(subsequence) <= set(pairs)
        )


def test_alignments_are_common_subsequences():
    rng = random.Random(2)
    for _ in range(500):
        left, right = (rng.choices("abcdefgh", k=rng.randrange(15)) for _ in range(2))
        pairs = patience_align(left, right)
        assert ascends(pairs) and all(left[a] == right[b] for a, b in pairs)
        assert patience_align(left, left) == [(n, n) for n in range(len(left))]


def test_aligns_words_unique_only_within_a_gap():
    assert patience_align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_consecutive_template_copies_match_only_their_own_license(scan, template):
    matches = scan(
        f"{generate_text(1, 50)} {template.text} {template.text} {template.text} {generate_text(2, 50)}"
    )
    assert [(match["license"], match["coverage"]) for match in matches] == [
        (template.license, 1)
    ] * 3


def test_reports_coverage_and_span_for_edited_license_in_comment(scan):
    edited = (
        TEMPLATES[0]
        .text.replace("merge, ", "")
        .replace("any person", "any good person")
    )
    comment = (
        "\n * ".join(edited.split())
        .upper()
        .replace('"', "\N{LEFT DOUBLE QUOTATION MARK}")
    )
    text = f"é\N{GRINNING FACE} /* {comment} */"
    (match,) = scan(text)
    assert match["license"] == "MIT" and 0.98 < match["coverage"] < 1
    assert text[match["start"] : match["end"]] == comment.rstrip(".")


def test_no_false_positives_on_similar_text(scan):
    words = TEMPLATES[0].text.split()
    assert scan(" ".join(random.Random(1).sample(words, len(words)))) == []
    assert scan(" filler filler ".join(words)) == []
    assert scan("Licensed under the Other License. All wrongs reserved.") == []
    assert scan("Licensed under the GNU General Public License, version 1") == []


def test_detects_licenses_declared_in_documents(spark, sample_dir, tmp_path):
    def normalize(text):
        words = " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )
        return f" {words} "

    texts = [*EDGE_CASE_TEXTS, f"{generate_text(1, 200_000)} {'. '.join(STATEMENTS)}"]
    texts += ["All rights reserved " * 5000]
    rows = [row[:2] for row in load_sample_documents(sample_dir)] + list(
        enumerate(texts, 2000)
    )
    rows += [(None, "all rights reserved"), rows[0]]
    actual = license_scan(spark, write_documents(tmp_path, rows)).collect()
    license_ids = {
        normalize(statement): license_id for statement, license_id in STATEMENTS.items()
    }
    normalized = ((doc_id, normalize(text or "")) for doc_id, text in rows)
    expected = [
        (n, ",".join(license_ids[s] for s in license_ids if s in text))
        for n, text in normalized
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.license_ids) for row in actual
    ) == to_sorted_tuples(expected)
    summary = {row.doc_id: (row.n_matches, row.strictest) for row in actual}
    assert summary[2000] == (0, None)
    assert (summary[2010], summary[2011]) == ((5, "proprietary"), (5000, "proprietary"))


def test_empty_input(spark, tmp_path):
    assert license_scan(spark, write_documents(tmp_path, [])).collect() == []
