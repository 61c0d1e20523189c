"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def patience_align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching items, in increasing order in both sequences.

    Items that occur exactly once in each sequence are candidate anchors, and their longest common
    subsequence is kept. Each gap between anchors is then aligned in the same way, since items that
    repeat in the full sequence may be unique within a gap. Gaps without anchors fall back to
    matching their common prefix and suffix.
    """
    pairs = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        right_unique = _find_unique_positions(right, right_range)
        left_unique = _find_unique_positions(left, left_range).items()
        anchors = longest_increasing_subsequence(
            [(i, right_unique[item]) for item, i in left_unique if item in right_unique]
        )
        anchors = anchors or _match_prefix_and_suffix(
            left, right, left_range, right_range
        )
        if not anchors:
            continue
        pairs += anchors
        bounds = [
            (left_range.start - 1, right_range.start - 1),
            *anchors,
            (left_range.stop, right_range.stop),
        ]
        for (left_low, right_low), (left_high, right_high) in zip(bounds, bounds[1:]):
            if left_high - left_low > 1 and right_high - right_low > 1:
                gaps.append(
                    (range(left_low + 1, left_high), range(right_low + 1, right_high))
                )
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with an increasing second index, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, node = [], chains[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_unique_positions(
    items: Sequence[Hashable], indices: range
) -> dict[Hashable, int]:
    counts = Counter(items[indices.start : indices.stop])
    return {items[i]: i for i in indices if counts[items[i]] == 1}


def _match_prefix_and_suffix(
    left: Sequence, right: Sequence, left_range: range, right_range: range
) -> list[Pair]:
    def match_prefix(left_indices: range, right_indices: range) -> list[Pair]:
        pairs = list(zip(left_indices, right_indices))
        return pairs[
            : next((n for n, (i, j) in enumerate(pairs) if left[i] != right[j]), None)
        ]

    prefix = match_prefix(left_range, right_range)
    return (
        prefix
        + match_prefix(
            left_range[len(prefix) :][::-1], right_range[len(prefix) :][::-1]
        )[::-1]
    )
