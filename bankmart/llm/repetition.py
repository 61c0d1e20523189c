"""Quality rules that measure repetition within a text using a word-level suffix array.

Suffixes that share a prefix form an interval of the suffix array. The depth of the innermost
interval around a suffix, which is the larger of its longest common prefixes (LCP) with its two
neighbours, is the length of the longest repeat that starts there. Repeats that also cannot be
extended to the left are maximal, and their union covers all repeated text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.arrays import (
    Texts,
    Words,
    get_parent_indices,
    reduce_lists,
    mark_run_starts,
    build_span_lists,
    merge_spans_by_group,
)
from bankmart.llm.columns import (
    SPANS_TYPE,
    make_batch_udf,
    build_struct_array,
    text_or_empty,
    with_fields,
)

# Characters that are typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"

_NOT_LINE_END = bytes(byte for byte in range(256) if byte != ord("\n"))
_METRICS_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    f"n_repeat_words bigint, longest_repeat bigint, n_passage_words bigint, passages {SPANS_TYPE}"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter. Lengths are in words.

    Attributes:
        min_words: Shorter texts fail as ``too_short``.
        phrase_words: Minimum length for a repeat to count as a phrase.
        max_phrase_percent: Texts with higher phrase coverage fail as ``repeated_phrases``.
        passage_words: Minimum length of a passage, a repeat too long to occur by chance.
        max_passage_percent: Texts with higher passage coverage fail as ``repeated_passages``.
        max_repeat_words: Texts with any longer repeat fail as ``long_repeat``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: float = 50
    passage_words: int = 10
    max_passage_percent: float = 30
    max_repeat_words: int = 250


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text, its ``failed_rules``, and a ``kept`` flag.

    The metrics are ``n_words``; ``word_chars``, the code points in those words; ``n_symbols``;
    ``n_dup_lines``, the lines with a word that duplicate an earlier line; ``n_repeat_words`` and
    ``n_passage_words``, the words in repeated phrases and passages; ``longest_repeat``; and
    ``passages``, the merged spans of repeated passages in code points. All occurrences of a repeat
    are counted, including the first and any that overlap.

    A null or empty text scores 0 on every metric and fails as ``too_short``. Rows are evaluated
    independently, with no shuffle.
    """
    metrics_udf = make_batch_udf(
        lambda: partial(_compute_quality_metrics, rules=rules), _METRICS_TYPE, 1 << 18
    )
    n_words = F.col("n_words")
    fail_conditions = {
        "too_short": n_words < rules.min_words,
        "repeated_phrases": 100 * F.col("n_repeat_words")
        > rules.max_phrase_percent * n_words,
        "repeated_passages": 100 * F.col("n_passage_words")
        > rules.max_passage_percent * n_words,
        "long_repeat": F.col("longest_repeat") > rules.max_repeat_words,
    }
    failed_rules = F.array(
        *(F.when(cond, rule) for rule, cond in fail_conditions.items())
    )
    return (
        with_fields(docs, metrics_udf(text_or_empty(text_col).cast("binary")))
        .withColumn("failed_rules", F.array_compact(failed_rules))
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    The last symbol must be a unique sentinel. Prefix doubling sorts only the suffixes that are
    still tied, and the ranks from each pass are then used to compute the LCPs bit by bit.
    """
    order = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int32)
    tied, keys, passes = order.copy(), symbols, []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_run_start = mark_run_starts(keys[key_order])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        passes.append((ranks.copy(), tied[~is_run_start]))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length = 1 << (len(passes) - 1)
        keys = (
            ranks[order[tied]].astype(np.int64) << 32
            | ranks[order[tied] + prefix_length]
        )
    lcp = np.zeros(len(symbols), np.int64)
    for bit, (ranks, indices) in reversed(list(enumerate(passes))):
        is_match = (
            ranks[order[indices] + lcp[indices]]
            == ranks[order[indices - 1] + lcp[indices]]
        )
        lcp[indices[is_match]] += 1 << bit
    return order, lcp


def repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest repeat within the same text that starts at each word.

    The whole batch shares one suffix array: each text has a disjoint alphabet and its own sentinel.
    """
    word_ids, unique_words = words.spellings.numbered()
    text_indices = get_parent_indices(words.offsets)
    positions = np.arange(len(word_ids)) + text_indices
    symbols = get_parent_indices(words.offsets + np.arange(len(words.offsets))) * (
        len(unique_words) + 1
    )
    symbols[positions] += word_ids + 1
    order, lcp = suffix_array(symbols)
    depths = np.empty_like(lcp)
    depths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return depths[positions]


def _compute_quality_metrics(strings: pa.Array, rules: QualityRules) -> pa.Array:
    texts = Texts.of(strings)
    words = texts.words()
    lengths = repeat_lengths(words)
    passages = _find_repeat_spans(lengths, words, rules.passage_words)
    symbol_positions = np.flatnonzero(texts.among(SYMBOLS))
    return build_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=np.diff(
            words.spellings.code_points_before(words.spellings.offsets[words.offsets])
        ),
        n_symbols=np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        n_dup_lines=_count_repeated_lines(texts, words),
        n_repeat_words=_sum_span_lengths(
            *_find_repeat_spans(lengths, words, rules.phrase_words), len(texts)
        ),
        longest_repeat=reduce_lists(np.maximum, lengths, words.offsets),
        n_passage_words=_sum_span_lengths(*passages, len(texts)),
        passages=_to_code_point_spans(*passages, texts, words),
    )


def _find_repeat_spans(
    lengths: np.ndarray, words: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge maximal repeats of ``min_words`` or more into word spans: (text index, start, end)."""
    is_maximal = np.append(0, lengths)[:-1] <= lengths
    starts = np.flatnonzero(is_maximal & (lengths >= max(min_words, 1)))
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    return merge_spans_by_group(text_indices, starts, starts + lengths[starts])


def _sum_span_lengths(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(text_indices, ends - starts, n_texts).astype(np.int64)


def _to_code_point_spans(
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: Texts,
    words: Words,
) -> pa.Array:
    positions = np.stack(
        [texts.offsets[text_indices], words.starts[starts], words.ends[ends - 1]]
    )
    text_starts, starts, ends = texts.code_points_before(positions)
    return build_span_lists(
        text_indices, starts - text_starts, ends - text_starts, len(texts)
    )


def _count_repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(_NOT_LINE_END)
    has_word = (
        np.diff(np.searchsorted(words.starts, [lines.starts, lines.ends]), axis=0)[0]
        > 0
    )
    keys = np.sort(
        (get_parent_indices(lines.offsets) << 32 | lines.spellings.numbered()[0])[
            has_word
        ]
    )
    return np.bincount(keys[~mark_run_starts(keys)] >> 32, minlength=len(texts))
