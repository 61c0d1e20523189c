"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

from bankmart.llm.credentials import SCOPE_BREAK, SECRET, WEAK_DETECTORS, scan_secrets
from bankmart.llm.queries import secret_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    write_documents,
)

# Fake credentials for these tests; none of them grants access to anything.
ACCESS_ID = "AKIA" + "MADEUP00" * 2
BLOB = "Made/Up+" * 5
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(ACCESS_ID, "AKIASHORT", BLOB, HEX, HEX[:23], HEX.upper(), f'Token = "{HEX}"'),
    *("password: madeup", "PASSWD=abc", "token=token:madeup1", "'api_key':'made.up=='"),
    *(
        "to\N{KELVIN SIGN}en=madeup",
        "user=nobody",
        "pwd: x1y2",
        "host = db.example.invalid",
    ),
    *(
        "https://example.invalid/a",
        "\N{GRINNING FACE}",
        "\n",
        "\n\n",
        "\n[section]\n",
        "-" * 150,
    ),
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_strong_matches(text):
    detectors = [
        ("assign", SECRET, ASSIGNMENT_PATTERN, 2, 6),
        ("access", "identifier", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", SECRET, "[0-9a-f]+", 0, 24),
    ]
    return [
        (match.start(), detector_index, match.end(), kind, role)
        for detector_index, (kind, role, pattern, group, min_length) in enumerate(
            detectors
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def expected_row(doc_id, text):
    strong = find_strong_matches(text)
    weak = [
        (match.start(), detector_index, match.end(), detector.kind, detector.role)
        for detector_index, detector in enumerate(WEAK_DETECTORS, 3)
        for match in re.finditer(detector.pattern, text, re.ASCII)
    ]
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK, text)]

    def are_linked(left, right):
        first, second = sorted([left, right])
        crosses_scope = any(first[0] < offset <= second[0] for offset in scope_breaks)
        is_near = 0 <= second[0] - first[2] <= 200
        return (
            is_near
            and not crosses_scope
            and (left[4] == SECRET) != (right[4] == SECRET)
        )

    def format_findings(findings):
        return ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind, _ in sorted(findings)
        )

    linked = [
        finding
        for finding in weak
        if any(are_linked(finding, other) for other in strong + weak)
    ]
    counts = (
        sum(finding[1] == detector_index for finding in strong)
        for detector_index in range(3)
    )
    digest = hashlib.sha256(format_findings(strong).encode()).hexdigest()
    return doc_id, *counts, digest, format_findings(strong + linked)


def test_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        ("", " ", " é ")[n % 3].join(rng.choices(FRAGMENTS, k=n % 14))
        for n in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 150_000)} secret={HEX}",
        f"{HEX} " * 3000,
        "a" * 500_000,
    ]
    rows = [
        *enumerate(texts),
        (None, HEX),
        (None, ACCESS_ID),
        (5, texts[5]),
        (5, texts[13]),
    ]
    actual = secret_scan(spark, write_documents(tmp_path, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark, tmp_path):
    cases = {
        BLOB: [],
        f"{ACCESS_ID} {BLOB}": [("access", [21]), ("blob", [0])],
        f"{ACCESS_ID}{' ' * 200}{BLOB}": [("access", [220]), ("blob", [0])],
        f"{ACCESS_ID}{' ' * 201}{BLOB}": [("access", [])],
        f"{ACCESS_ID}\n\n{BLOB}": [("access", [])],
        "user=nobody\n[other]\npwd=x1y2": [],
        "user=nobody host=db": [],
        "user=nobody pwd=x1y2 host=db": [
            ("account", [12]),
            ("passcode", [0, 21]),
            ("host", [12]),
        ],
    }
    scanned_df = scan_secrets(documents(spark, tmp_path, list(enumerate(cases))))
    actual = {
        row.doc_id: [(f.kind, f.linked_to) for f in row.findings]
        for row in scanned_df.collect()
    }
    assert actual == dict(enumerate(cases.values()))


def test_empty_input(spark, tmp_path):
    assert secret_scan(spark, write_documents(tmp_path, [])).collect() == []
