"""Shingling, MinHash LSH keys, and exact Jaccard comparison of shingle sets within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from bankmart.llm.arrays import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    mark_run_starts,
    splitmix64,
)


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding: each pair of small minhash collections keys one hash table.

    The number of minhashes grows only with the square root of the number of tables. By default,
    60 minhashes give 190 tables with 6 per key, where standard banding would need 1,140. See Andoni
    and Indyk, "Efficient Algorithms for Substring Near Neighbor Problem" (2006).
    """

    collections: int = 20
    hashes_per_collection: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.collections < 2 or self.hashes_per_collection < 1:
            raise ValueError("need at least two collections of at least one hash")

    def miss_probability(self, similarity: float) -> float:
        """Return the false negative rate at this Jaccard similarity; 0.000013 at 0.8 by default."""
        p_match = similarity**self.hashes_per_collection
        n = self.collections
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, stored as sorted 64-bit hashes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build ASCII-lowercased word shingles. Texts shorter than a shingle form a single one."""
        words = Texts.of(texts).lower().words()
        word_ids, vocabulary = words.spellings.numbered()
        unique_words = vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64
        )
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so short texts fill a shingle and no shingle crosses a text boundary.
        starts = lengths_to_offsets(word_counts + shingle_size)
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[word_ids]
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(shingle_size):
            hashes = splitmix64(hashes ^ padded[shift : shift + len(hashes)])
        counts = np.where(word_counts, np.maximum(word_counts - shingle_size + 1, 1), 0)
        values = hashes[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        is_first = mark_run_starts(values)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(values[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert each set to an Arrow list of signed 64-bit integers."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        sets = np.split(self.values, self.offsets[1:-1])
        return pa.array(
            [xxhash.xxh3_128_digest(values.tobytes()) for values in sets], pa.binary()
        )

    def collection_keys(self, banding: Banding) -> pa.Array:
        """Return one hash key per minhash collection for each set."""
        shape = banding.collections, banding.hashes_per_collection
        hash_ids = np.arange(1, shape[0] * shape[1] + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the 64-bit integers.
        multipliers = (
            splitmix64(splitmix64(hash_ids) + np.uint64(banding.seed)).reshape(shape)
            | 1
        )
        keys = np.tile(multipliers[:, 0], (len(self.sizes), 1))
        for collection, collection_multipliers in enumerate(multipliers):
            for multiplier in collection_multipliers:
                minhashes = reduce_lists(
                    np.minimum, self.values * multiplier, self.offsets
                )
                keys[:, collection] = splitmix64(keys[:, collection] ^ minhashes)
        offsets = np.arange(0, keys.size + 1, banding.collections, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    def spanning_links(
        self, labels: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges linking sets with Jaccard similarity >= ``threshold_pct``.

        Each edge is a pair of component labels. Sets with the same label are already connected and
        are not compared. Sets with too many shingles found in no other set in the batch are pruned.
        """
        _, shingle_ids, doc_freq = np.unique(
            self.values, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        offsets = lengths_to_offsets(is_shared)[self.offsets]
        sizes = self.sizes
        shared_sizes = np.diff(offsets)
        labels = labels.copy()
        candidates = np.flatnonzero(
            (100 * shared_sizes >= threshold_pct * sizes) & (sizes > 0)
        )
        in_query = np.zeros(len(doc_freq), bool)
        for next_pos, query in enumerate(candidates[:-1], 1):
            others = candidates[next_pos:][
                labels[candidates[next_pos:]] != labels[query]
            ]
            if not len(others):
                continue
            query_shingles = shingle_ids[offsets[query] : offsets[query + 1]]
            in_query[query_shingles] = True
            hits = in_query[
                shingle_ids[concat_ranges(offsets[others], shared_sizes[others])]
            ]
            in_query[query_shingles] = False
            overlap = reduce_lists(
                np.add, hits, lengths_to_offsets(shared_sizes[others])
            )
            neighbors = others[
                100 * overlap
                >= threshold_pct * (sizes[query] + sizes[others] - overlap)
            ]
            for label in set(labels[neighbors].tolist()):
                yield int(labels[query]), label
                labels[labels == label] = labels[query]
