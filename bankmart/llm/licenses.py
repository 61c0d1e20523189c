"""Detect license texts and statements by patience alignment against templates.

Texts are tokenized into runs of letters and digits with ASCII lowercasing, so punctuation, line
breaks and comment markers are ignored. A vectorized word-count prefilter eliminates most
text-template pairs. For the remaining candidates, the template's rarest words act as anchors that
vote for start positions, and the window around each position is aligned with the template.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.alignment import patience_align
from bankmart.llm.arrays import Texts, Words, get_parent_indices
from bankmart.llm.columns import make_batch_udf, text_or_empty
from bankmart.llm.license_templates import CATEGORIES, TEMPLATES, Template

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
# Replace non-ASCII punctuation found in license texts (no-break spaces, dashes, curly quotes etc.)
# with one space per UTF-8 byte to preserve byte offsets.
_PUNCTUATION_REPLACEMENTS = {r"[\x{A0}-\x{BF}]": "  ", r"[\x{2000}-\x{206F}]": "   "}
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES_TYPE = "array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``licenses`` detected in each full text and the ``strictest`` of their categories.

    Each match has a ``license``, ``category``, ``coverage`` (the fraction of template words that
    are aligned), and ``start`` and exclusive ``end`` offsets in code points. Matches are sorted by
    position and don't overlap. Overlaps are resolved by highest score (aligned words minus missing
    words), then shortest span, then template order. A match may be up to 1.5 times the length of
    its template.

    Null or empty texts have no matches, and ``strictest`` is null when there are none. Rows are
    scanned independently, so no shuffle is needed.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scanner = LicenseScanner(templates, min_coverage)
    scan_udf = make_batch_udf(lambda: scanner.scan, _MATCHES_TYPE)
    categories = F.col("licenses")["category"]
    by_strictness = (
        F.when(F.array_contains(categories, name), name)
        for name in reversed(CATEGORIES)
    )
    scanned = docs.withColumn(
        "licenses", scan_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )
    return scanned.withColumn("strictest", F.coalesce(*by_strictness))


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template with its words encoded as IDs in the scanner's vocabulary."""

    template: Template
    words: list[int]
    counts: np.ndarray
    essential: frozenset[int]
    least_aligned: int

    def likely_starts(self, word_ids: np.ndarray) -> list[int]:
        """Return candidate start positions, ranked by votes from the template's rarest words."""
        anchor_offsets = np.full(len(self.counts), -1)
        anchor_offsets[self.words[::-1]] = range(len(self.words))[::-1]
        anchor_offsets[self.counts > self.counts[self.words].min()] = -1
        anchors = np.flatnonzero(anchor_offsets[word_ids] >= 0)
        starts, votes = np.unique(
            anchors - anchor_offsets[word_ids[anchors]], return_counts=True
        )
        return starts[np.argsort(-votes, kind="stable")].tolist()

    def matches(self, word_ids: np.ndarray) -> Iterator["_Match"]:
        """Yield the matches in a text that meet the coverage threshold. Matches may overlap."""
        margin = len(self.words) // 4
        matched_starts = set()
        for start in self.likely_starts(word_ids):
            offset = max(start - margin, 0)
            window = word_ids[offset : start + len(self.words) + margin]
            if (
                start in matched_starts
                or np.count_nonzero(self.counts[window]) < self.least_aligned
            ):
                continue
            pairs = patience_align(window.tolist(), self.words)
            aligned_ids = {self.words[template_pos] for _, template_pos in pairs}
            if len(pairs) >= self.least_aligned and self.essential <= aligned_ids:
                matched_starts.update(
                    offset + pos - template_pos for pos, template_pos in pairs
                )
                yield _Match(
                    self, len(pairs), offset + pairs[0][0], offset + pairs[-1][0]
                )


@dataclass(frozen=True)
class _Match:
    """A template match: its aligned word count and first and last aligned positions in the text."""

    pattern: _EncodedTemplate
    aligned: int
    first: int
    last: int

    @property
    def merit(self) -> int:
        return 2 * self.aligned - len(self.pattern.words)


class LicenseScanner:
    """Scans batches of texts against pre-encoded license templates."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        words = _tokenize_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._vocabulary = words.spellings.numbered()[1]
        self._patterns = [
            self._prepare(template, min_coverage) for template in templates
        ]

    def scan(self, strings: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        texts = Texts.of(strings)
        words = _tokenize_words(strings)
        word_ids = self._numbers(words)
        results = [[] for _ in range(len(texts))]
        for row, patterns in self._hopeful_patterns(word_ids, words.offsets).items():
            start, end = words.offsets[row : row + 2]
            candidates = [
                match
                for pattern in patterns
                for match in pattern.matches(word_ids[start:end])
            ]
            if matches := _select_non_overlapping_matches(candidates, end - start):
                starts, ends = words.starts[start:end], words.ends[start:end]
                byte_spans = np.array(
                    [(starts[match.first], ends[match.last]) for match in matches]
                )
                row_text = Texts.of(strings[row : row + 1])
                spans = row_text.code_points_before(byte_spans - texts.offsets[row])
                results[row] = [
                    _match_to_tuple(match, *span) for match, span in zip(matches, spans)
                ]
        return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))

    def _prepare(self, template: Template, min_coverage: float) -> _EncodedTemplate:
        word_ids, essential_ids = (
            self._numbers(_tokenize_words(pa.array([text]))).tolist()
            for text in (template.text, template.essential)
        )
        if not word_ids or not set(essential_ids) <= set(word_ids):
            raise ValueError(
                f"a template of {template.license} lacks words, or its essential ones"
            )
        counts = np.bincount(word_ids, minlength=len(self._vocabulary) + 1)
        min_aligned = math.ceil(round(min_coverage * len(word_ids), 9))
        return _EncodedTemplate(
            template, word_ids, counts, frozenset(essential_ids), min_aligned
        )

    def _numbers(self, words: Words) -> np.ndarray:
        """Encode words as vocabulary IDs. Out-of-vocabulary words map to the vocabulary size."""
        word_ids = pc.index_in(words.spellings.to_arrow(), self._vocabulary)
        return word_ids.fill_null(len(self._vocabulary)).to_numpy()

    def _hopeful_patterns(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[int, list]:
        """Map row indices to the candidate patterns with enough bag-of-words overlap to match."""
        in_vocab = word_ids < len(self._vocabulary)
        keys, counts = np.unique(
            (get_parent_indices(offsets) << 32 | word_ids)[in_vocab], return_counts=True
        )
        row_indices = keys >> 32
        vocab_ids = keys & 0xFFFFFFFF
        candidates = {}
        for pattern in self._patterns:
            overlap = np.bincount(
                row_indices, np.minimum(counts, pattern.counts[vocab_ids])
            )
            for row in np.flatnonzero(overlap >= pattern.least_aligned).tolist():
                candidates.setdefault(row, []).append(pattern)
        return candidates


def _tokenize_words(strings: pa.Array) -> Words:
    for regex, replacement in _PUNCTUATION_REPLACEMENTS.items():
        strings = pc.replace_substring_regex(strings, regex, replacement)
    return Texts.of(strings).lower().words(_WORD_BYTES)


def _select_non_overlapping_matches(
    matches: list[_Match], word_count: int
) -> list[_Match]:
    selected = []
    is_covered = np.zeros(word_count, bool)
    for match in sorted(
        matches, key=lambda match: (-match.merit, match.last - match.first)
    ):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _match_to_tuple(match: _Match, start: int, end: int) -> tuple:
    template = match.pattern.template
    return (
        template.license,
        template.category,
        match.aligned / len(match.pattern.words),
        start,
        end,
    )
