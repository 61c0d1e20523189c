"""Front coding and LCP-aware k-way merging of sorted runs of byte strings.

Strings are stored as the rows of a byte matrix. Each run has an LCP array: the length of each
string's longest common prefix (LCP) with its predecessor. The merge uses the LCP loser tree of
Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). To vectorize it in
NumPy, the keys are range-partitioned into lanes with one tree each, and all trees run in lockstep.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bankmart.llm.arrays import lengths_to_offsets, get_parent_indices, mark_run_starts

_MAX_LANES = 1024
_SAMPLES_PER_LANE = 16
# Sentinel LCP for an exhausted run. It is below any real LCP, so it loses against every string.
_EXHAUSTED = -1


def to_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Return the rows as fixed-width keys that NumPy sorts and searches in byte order."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def compute_lcp_array(strings: np.ndarray) -> np.ndarray:
    """Return each string's LCP with its predecessor, or 0 for the first string."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_coding_mask(lcps: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the bytes that front coding stores: those after each string's LCP."""
    return (np.arange(width) >= np.arange(width + 1)[:, None]).take(lcps, axis=0)


def restore_prefixes(strings: np.ndarray, lcps: np.ndarray) -> None:
    """Decode front coding in place, copying each omitted byte from the last row that stored it."""
    rows = np.arange(len(strings))
    for column in range(lcps.max(initial=0)):
        rows = rows[lcps[rows] > column]
        follows_source = mark_run_starts(rows - np.arange(len(rows)))
        source_rows = np.maximum.accumulate(np.where(follows_source, rows - 1, 0))
        strings[rows, column] = strings[source_rows, column]


def merge_runs(
    strings: np.ndarray, lcps: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs and return the sort indices and the merged LCP array."""
    trees = _LoserTrees(
        strings, lcps, run_offsets, _partition_into_lanes(strings, run_offsets)
    )
    order = np.empty(len(strings), np.intp)
    merged_lcps = np.empty(len(strings), np.intp)
    lane_starts = lengths_to_offsets(trees.lane_sizes)[:-1]
    for step in range(trees.lane_sizes.max(initial=0)):
        active_lanes = np.flatnonzero(trees.lane_sizes > step)
        positions = lane_starts[active_lanes] + step
        order[positions], merged_lcps[positions] = trees.pop(active_lanes)
    boundaries = lane_starts[(lane_starts > 0) & (trees.lane_sizes > 0)]
    merged_lcps[boundaries] = trees.compare(
        order[boundaries - 1], order[boundaries], 0
    )[0]
    return order, merged_lcps


def _partition_into_lanes(strings: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Return the lane boundary offsets for each run. Equal strings go to the same lane."""
    keys = to_sort_keys(strings)
    num_runs = len(run_offsets) - 1
    num_lanes = min(_MAX_LANES, 1 + len(keys) // max(num_runs, _SAMPLES_PER_LANE))
    sample_rows = np.random.default_rng(0).integers(
        max(len(keys), 1), size=num_lanes * _SAMPLES_PER_LANE
    )
    splitters = np.sort(keys[sample_rows[: len(keys)]])[
        _SAMPLES_PER_LANE::_SAMPLES_PER_LANE
    ]
    lane_offsets = np.empty((num_runs, len(splitters) + 2), np.intp)
    lane_offsets[:, 0], lane_offsets[:, -1] = run_offsets[:-1], run_offsets[1:]
    for offsets in lane_offsets:
        offsets[1:-1] = offsets[0] + np.searchsorted(
            keys[offsets[0] : offsets[-1]], splitters
        )
    return lane_offsets


class _LoserTrees:
    """One tournament tree per lane, with a leaf for each run.

    Each node stores the loser of its comparison and the loser's LCP with the winner. When a winner
    is popped, its successor is compared with exactly the strings that lost to it, so all LCPs on
    the path to the root are relative to the same string. The longer LCP then wins without a byte
    comparison, and equal LCPs give the offset at which to start comparing.
    """

    def __init__(
        self,
        strings: np.ndarray,
        lcps: np.ndarray,
        run_offsets: np.ndarray,
        lane_offsets: np.ndarray,
    ):
        self._width = strings.shape[1]
        self._bytes = np.append(strings, np.zeros(self._width + 1, np.uint8))
        self._stretches = sliding_window_view(self._bytes, self._width + 1)
        self._run_of = get_parent_indices(run_offsets)
        self._successor_lcps = np.append(lcps, 0).astype(np.int16)
        self._successor_lcps[lane_offsets] = _EXHAUSTED

        sizes = np.diff(lane_offsets, axis=1)
        self.lane_sizes = sizes.sum(axis=0)
        num_runs, self._lanes = sizes.shape
        self._leaves = 1 << (num_runs - 1).bit_length()
        candidates = np.zeros((self._leaves, self._lanes), np.intp)
        candidate_lcps = np.full(candidates.shape, _EXHAUSTED, np.int16)
        candidates[:num_runs], candidate_lcps[:num_runs] = lane_offsets[
            :, :-1
        ], np.where(sizes, 0, _EXHAUSTED)
        self._losers = np.empty(candidates.size, np.intp)
        self._loser_lcps = np.empty(candidates.size, np.int16)
        while len(candidates) > 1:
            nodes = np.arange(candidates.size // 2, candidates.size)
            self._losers[nodes] = candidates[1::2].ravel()
            self._loser_lcps[nodes] = candidate_lcps[1::2].ravel()
            winners = self._play(
                nodes, candidates[::2].ravel(), candidate_lcps[::2].ravel()
            )
            candidates, candidate_lcps = (
                values.reshape(-1, self._lanes) for values in winners
            )
        self._winners = candidates[0]
        self._winner_lcps = candidate_lcps[0]

    def pop(self, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop each lane's smallest string and return its index and LCP with the previous one."""
        popped = self._winners[lanes]
        popped_lcps = self._winner_lcps[lanes]
        candidates = popped + 1
        lcps = self._successor_lcps[popped + 1]
        leaves = self._run_of[popped] + self._leaves
        for height in range(1, self._leaves.bit_length()):
            candidates, lcps = self._play(
                (leaves >> height) * self._lanes + lanes, candidates, lcps
            )
        self._winners[lanes], self._winner_lcps[lanes] = candidates, lcps
        return popped, popped_lcps

    def compare(
        self, left: np.ndarray, right: np.ndarray, prefix_len: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP and whether ``right`` sorts first, given a known common prefix."""
        left = left * self._width
        right = right * self._width
        mismatches = (
            self._stretches[left + prefix_len] != self._stretches[right + prefix_len]
        )
        mismatches[:, -1] = True
        lcps = np.minimum(prefix_len + mismatches.argmax(axis=1), self._width)
        return lcps, (lcps < self._width) & (
            self._bytes[right + lcps] < self._bytes[left + lcps]
        )

    def _play(
        self, nodes: np.ndarray, candidates: np.ndarray, lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare candidates with the nodes' strings, store the losers and return the winners."""
        stored = self._losers[nodes]
        stored_lcps = self._loser_lcps[nodes]
        stored_wins = stored_lcps > lcps
        loser_lcps = np.minimum(stored_lcps, lcps)
        tied = np.flatnonzero((stored_lcps == lcps) & (lcps != _EXHAUSTED))
        loser_lcps[tied], stored_wins[tied] = self.compare(
            candidates[tied], stored[tied], lcps[tied]
        )
        winners = np.where(stored_wins, stored, candidates)
        self._losers[nodes], self._loser_lcps[nodes] = (
            candidates + stored - winners,
            loser_lcps,
        )
        return winners, np.maximum(stored_lcps, lcps)
