"""Suffix extraction, serialization and comparison for substring deduplication.

A window is a substring of the minimum duplicate length. Emitting a suffix for every window would
shuffle dozens of bytes per input byte. Instead, each window selects an anchor, or minimizer: the
position of its k-gram with the lowest hash (Roberts et al., "Reducing Storage Requirements for
Biological Sequence Comparison", 2004). Equal windows select the same anchor, and adjacent windows
usually share one. Sorting only the suffixes at anchors, each with the preceding bytes that its
windows cover, is therefore enough to find every duplicate and verify it byte by byte.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from bankmart.llm.arrays import (
    Texts,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    splitmix64,
)
from bankmart.llm.string_merge import (
    to_sort_keys,
    front_coding_mask,
    compute_lcp_array,
    merge_runs,
    restore_prefixes,
)

# A suffix's location in a document. The variant distinguishes the texts of rows that share an id.
LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i4"), ("position", "<i4")])
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("end", "<i4")]
)

# Texts are scanned in chunks that fit in the CPU cache.
_CHUNK_BYTES = 1 << 16
# Trailing metadata bytes of a suffix string: forward length, backward length, single-window flag.
_AHEAD, _BEHIND, _IS_SINGLE = -3, -2, -1


@dataclass(frozen=True)
class Suffixes:
    """Suffix strings, their occurrence counts, and a flattened array of their locations."""

    strings: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate one or more suffix batches in order."""
        return cls(
            *(
                np.concatenate(arrays)
                for arrays in zip(*(vars(p).values() for p in parts))
            )
        )

    def take(self, rows: np.ndarray) -> "Suffixes":
        """Return the suffixes at the given row indices, in that order."""
        counts = self.counts[rows]
        locations = self.places.take(
            concat_ranges(lengths_to_offsets(self.counts)[rows], counts)
        )
        return Suffixes(self.strings.take(rows, axis=0), counts, locations)


@dataclass(frozen=True)
class SuffixScheme:
    """Suffix layout and operations for windows of ``window`` bytes and anchors of ``anchor`` bytes.

    A suffix string holds the bytes from its anchor onward, then the preceding bytes in reverse,
    each part padded to its maximum length, followed by three metadata bytes.

    Anchors are hash-partitioned into ``shares`` shards, and only shard ``share`` produces suffixes.
    Equal windows have the same anchor, so each shard can be sorted independently.
    """

    window: int
    anchor: int
    shares: int = 1
    share: int = 0

    def __post_init__(self):
        if not 8 <= self.anchor < self.window <= 128:
            raise ValueError("need 8 <= anchor bytes < window bytes <= 128")

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.window - self.anchor

    @property
    def width(self) -> int:
        """The length of a suffix string in bytes."""
        return self.window + self.reach + 3

    def extract(
        self,
        texts: Texts,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        hot_anchors: np.ndarray,
    ) -> Iterator[Suffixes]:
        """Yield the suffixes of complete texts, one chunk at a time.

        A window whose anchor hash is in the sorted ``hot_anchors`` array gets its own suffix. It is
        bucketed by all its bytes, which avoids skew by spreading a frequent phrase across buckets.
        """
        padded = np.pad(texts.data, self.window)
        for chunk_start in range(0, len(texts.data) - self.window + 1, _CHUNK_BYTES):
            first, last, anchors = self._anchor_windows(texts, chunk_start, hot_anchors)
            strings = np.empty((len(first), self.width), np.uint8)
            strings[:, _IS_SINGLE] = anchors < 0
            anchors = np.maximum(anchors, first)
            context = sliding_window_view(padded, 2 * self.window)[anchors]
            strings[:, : self.window] = context[:, self.window :]
            strings[:, self.window : _AHEAD] = context[
                :, self.window - 1 : self.anchor - 1 : -1
            ]
            strings[:, _AHEAD], strings[:, _BEHIND] = (
                last + self.window - anchors,
                anchors - first,
            )
            strings *= self._filled(
                strings[:, _AHEAD], strings[:, _BEHIND], described=True
            )
            text_indices = np.searchsorted(texts.offsets, first, side="right") - 1
            locations = _build_structured_array(
                LOCATION_DTYPE,
                doc_ids[text_indices],
                variants[text_indices],
                anchors - texts.offsets[text_indices],
            )
            yield Suffixes(strings, np.ones(len(strings), np.int64), locations)

    def bucket_hashes(self, strings: np.ndarray) -> np.ndarray:
        """Hash each suffix's leading bytes. Suffixes that share a window get the same hash."""
        hashes = _hash_windows(strings, len(strings), self.width, self.anchor)
        single_rows = np.flatnonzero(strings[:, _IS_SINGLE])
        hashes[single_rows] = _hash_windows(
            strings[single_rows], len(single_rows), self.width, self.window
        )
        return hashes

    def sort(self, suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
        """Return the suffixes in ascending order, with their LCP array."""
        sorted_suffixes = suffixes.take(np.argsort(to_sort_keys(suffixes.strings)))
        return sorted_suffixes, compute_lcp_array(sorted_suffixes.strings)

    def encode_runs(
        self, sorted_suffixes: Suffixes, run_ids: np.ndarray
    ) -> dict[int, bytes]:
        """Partition sorted suffixes by run id, then front-code and compress each run."""
        run_order = np.argsort(run_ids.astype(np.uint16), kind="stable")
        partitioned = sorted_suffixes.take(run_order)
        run_ids = run_ids[run_order]
        run_offsets = np.append(np.flatnonzero(mark_run_starts(run_ids)), len(run_ids))
        strings = partitioned.strings
        lcps = compute_lcp_array(partitioned.strings)
        lcps[run_offsets[:-1]] = 0
        metadata = np.column_stack([lcps.astype(np.uint8), strings[:, _AHEAD:]])
        is_stored = self._spelled(metadata)
        counts = partitioned.counts.astype("<i4")
        loc_offsets = lengths_to_offsets(counts)[run_offsets]
        compress = zstandard.ZstdCompressor(level=1).compress
        runs = {}
        for start, end, loc_start, loc_end in zip(
            run_offsets, run_offsets[1:], loc_offsets, loc_offsets[1:]
        ):
            tables = (
                metadata[start:end],
                counts[start:end],
                partitioned.places[loc_start:loc_end],
            )
            index = compress(b"".join(map(_to_byte_planes, tables)))
            tails = compress(
                strings[start:end].ravel()[is_stored[start:end].ravel()].tobytes()
            )
            header = np.array([end - start, len(index)], "<i4").tobytes()
            runs[int(run_ids[start])] = header + index + tails
        return runs

    def merge(self, runs: Sequence[bytes]) -> tuple[Suffixes, np.ndarray]:
        """Decode and merge one or more runs, returning the sorted suffixes and their LCP array."""
        decompress = zstandard.ZstdDecompressor().decompress
        metadata, counts, locations, tails = [], [], [], []
        for run in runs:
            num_rows, index_length = np.frombuffer(run, "<i4", 2).tolist()
            index = decompress(run[8 : 8 + index_length])
            metadata.append(_from_byte_planes(index[: 4 * num_rows], 4))
            counts.append(_from_byte_planes(index[4 * num_rows : 8 * num_rows], 4))
            locations.append(
                _from_byte_planes(index[8 * num_rows :], LOCATION_DTYPE.itemsize)
            )
            tails.append(decompress(run[8 + index_length :]))
        run_offsets = lengths_to_offsets(np.array([len(run) for run in metadata]))
        metadata, counts, locations = map(np.concatenate, (metadata, counts, locations))
        strings = np.zeros((len(metadata), self.width), np.uint8)
        strings.ravel()[self._spelled(metadata).ravel()] = np.frombuffer(
            b"".join(tails), np.uint8
        )
        strings[:, _AHEAD:] = metadata[:, 1:]
        restore_prefixes(strings, metadata[:, 0])
        order, lcps = merge_runs(strings, metadata[:, 0], run_offsets)
        decoded = Suffixes(
            strings, counts.view("<i4").ravel(), locations.view(LOCATION_DTYPE).ravel()
        )
        return decoded.take(order), lcps

    def settle_equals(
        self, sorted_suffixes: Suffixes, lcps: np.ndarray
    ) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        """Deduplicate suffix strings, keeping each one's locations in its earliest document.

        Returns the distinct suffixes, their LCPs, and the duplicate spans in later documents.
        """
        group_starts = np.flatnonzero(lcps < self.width)
        offsets = lengths_to_offsets(sorted_suffixes.counts)[
            np.append(group_starts, len(lcps))
        ]
        group_ids = get_parent_indices(offsets)
        doc_ids = sorted_suffixes.places["doc_id"]
        is_duplicate = doc_ids > np.minimum.reduceat(doc_ids, offsets[:-1])[group_ids]
        strings = sorted_suffixes.strings.take(group_starts, axis=0)
        duplicate_rows = group_ids[is_duplicate]
        spans = _build_spans(
            sorted_suffixes.places[is_duplicate],
            strings[duplicate_rows, _BEHIND],
            strings[duplicate_rows, _AHEAD],
        )
        counts = np.bincount(group_ids[~is_duplicate], minlength=len(group_starts))
        return (
            Suffixes(strings, counts, sorted_suffixes.places.compress(~is_duplicate)),
            lcps[group_starts],
            spans,
        )

    def settle_overlaps(self, distinct: Suffixes, lcps: np.ndarray) -> np.ndarray:
        """Return the spans of windows that also occur in a different suffix of an earlier document.

        Two suffixes share the window starting n bytes before their anchors if they match for n
        bytes backward and for the rest of the window forward. Matching suffixes lie in the same LCP
        interval: in suffix order for the forward bytes, and in a second order for the backward ones.
        """
        rows = np.flatnonzero(_max_neighbour_lcp(lcps) >= self.anchor)
        suffixes, lcps = distinct.take(rows), lcps[rows]
        strings = suffixes.strings
        back_strings = np.hstack(
            [strings[:, : self.anchor], strings[:, self.window : _AHEAD]]
        )
        back_order = np.argsort(to_sort_keys(back_strings))
        back_lcps = compute_lcp_array(back_strings[back_order])
        back_rank = np.argsort(back_order)
        min_offsets = self.window - np.minimum(
            _max_neighbour_lcp(lcps), strings[:, _AHEAD]
        )
        max_offsets = np.minimum(
            _max_neighbour_lcp(back_lcps)[back_rank] - self.anchor, strings[:, _BEHIND]
        )
        doc_ids = suffixes.places["doc_id"][lengths_to_offsets(suffixes.counts)[:-1]]
        back_lengths, forward_lengths = np.zeros((2, len(rows)), np.int64)
        for offset in range(self.reach + 1):
            candidates = np.flatnonzero(
                (min_offsets <= offset) & (offset <= max_offsets)
            )
            interval = np.cumsum(lcps < self.window - offset)[candidates]
            back_interval = np.cumsum(back_lcps < self.anchor + offset)[
                back_rank[candidates]
            ]
            matched = candidates[
                _exceeds_group_min_id(
                    interval << 32 | back_interval, doc_ids[candidates]
                )
            ]
            back_lengths[matched], forward_lengths[matched] = offset, np.maximum(
                forward_lengths[matched], self.window - offset
            )
        duplicate_rows = np.flatnonzero(forward_lengths)
        duplicates = suffixes.take(duplicate_rows)
        parent_rows = np.repeat(duplicate_rows, duplicates.counts)
        return _build_spans(
            duplicates.places, back_lengths[parent_rows], forward_lengths[parent_rows]
        )

    def _anchor_windows(
        self, texts: Texts, chunk_start: int, hot_anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group a chunk's windows by anchor.

        Returns each group's first window start, last window start and anchor position. A window
        with a hot anchor forms its own group, with position -1.
        """
        chunk = texts.data[chunk_start : chunk_start + _CHUNK_BYTES + self.window - 1]
        hashes = _hash_windows(chunk, len(chunk) - self.anchor + 1, 1, self.anchor)
        window_anchors = _sliding_argmin(hashes, self.reach + 1)
        is_group_start = mark_run_starts(window_anchors)
        texts_in_chunk = slice(
            *np.searchsorted(
                texts.offsets, [chunk_start, chunk_start + len(window_anchors)]
            )
        )
        is_group_start[texts.offsets[texts_in_chunk] - chunk_start] = True
        first = np.flatnonzero(is_group_start)
        text_end = (
            texts.offsets[
                np.searchsorted(texts.offsets, first + chunk_start, side="right")
            ]
            - chunk_start
        )
        last = np.minimum(
            np.append(first[1:], len(window_anchors)) - 1, text_end - self.window
        )
        # Complement the hash so that an anchor's shard is independent of its bucket.
        is_selected = (first <= last) & (
            splitmix64(~hashes[window_anchors[first]]) % self.shares == self.share
        )
        first = first[is_selected]
        last = last[is_selected]
        anchors = window_anchors[first].astype(np.int64)
        is_hot = hot_anchors.searchsorted(
            hashes[anchors], "right"
        ) > hot_anchors.searchsorted(hashes[anchors])
        hot_window_starts = concat_ranges(first[is_hot], (last - first + 1)[is_hot])
        return (
            np.append(first[~is_hot], hot_window_starts) + chunk_start,
            np.append(last[~is_hot], hot_window_starts) + chunk_start,
            np.append(
                anchors[~is_hot] + chunk_start, np.full(len(hot_window_starts), -1)
            ),
        )

    def _filled(
        self, forward_lengths: np.ndarray, back_lengths: np.ndarray, described: bool
    ) -> np.ndarray:
        """Return a mask of each string's text bytes, plus its metadata bytes if ``described``."""
        column = np.arange(self.width)
        length = np.arange(self.window + 1)[:, None]
        forward_masks = (column < length) | (
            described & (column >= self.width + _AHEAD)
        )
        back_masks = (column >= self.window) & (column < self.window + length)
        return forward_masks.take(forward_lengths, axis=0) | back_masks.take(
            back_lengths, axis=0
        )

    def _spelled(self, metadata: np.ndarray) -> np.ndarray:
        """Return a mask of the text bytes a run stores, given each string's LCP and two lengths."""
        mask = self._filled(metadata[:, 1], metadata[:, 2], described=False)
        mask &= front_coding_mask(metadata[:, 0], self.width)
        return mask


def _hash_windows(data: np.ndarray, count: int, stride: int, length: int) -> np.ndarray:
    """Hash ``count`` windows of ``length`` bytes (at least 8), starting ``stride`` bytes apart."""
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8) if count else ():
        hashes ^= np.ndarray(count, "<u8", data, offset, stride)
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _max_neighbour_lcp(lcps: np.ndarray) -> np.ndarray:
    """Return each sorted string's maximum LCP with any other string."""
    return np.maximum(lcps, np.append(lcps, 0)[1:])


def _exceeds_group_min_id(group_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the document ids that are greater than their group's minimum."""
    unique_keys, group_ids = np.unique(group_keys, return_inverse=True)
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _build_spans(
    locations: np.ndarray, back_lengths: np.ndarray, forward_lengths: np.ndarray
) -> np.ndarray:
    anchors = locations["position"]
    return _build_structured_array(
        SPAN_DTYPE,
        locations["doc_id"],
        locations["variant"],
        anchors - back_lengths,
        anchors + forward_lengths,
    )


def _build_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns):
        records[name] = values
    return records


def _to_byte_planes(table: np.ndarray) -> bytes:
    """Serialize every row's first byte, then every second byte, etc., to improve compression."""
    return table.view(np.uint8).reshape(len(table), -1).T.tobytes()


def _from_byte_planes(planes: bytes, row_bytes: int) -> np.ndarray:
    return np.ascontiguousarray(
        np.frombuffer(planes, np.uint8).reshape(row_bytes, -1).T
    )
