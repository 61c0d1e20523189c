"""Text batches as flat NumPy arrays, for vectorized processing of words and characters.

Nested lists are stored as a flat array of values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
NOT_WHITE_SPACE = bytes(byte for byte in range(256) if byte not in WHITE_SPACE)


@dataclass(frozen=True)
class Texts:
    """A batch of byte strings, stored as a contiguous buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build a batch from the UTF-8 bytes of an Arrow array. Nulls become empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self, data_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return the batch as an Arrow ``large_binary`` or ``large_string`` array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(data_type, len(self), buffers)

    def lower(self) -> "Texts":
        """Return a new batch with ASCII letters converted to lowercase."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def words(self, word_chars: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenize each text into maximal runs of ``word_chars``."""
        in_word = self.among(word_chars)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        tokens = Texts(self.data[in_word], lengths_to_offsets(ends - starts))
        return Words(tokens, starts, ends, np.searchsorted(starts, self.offsets))

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the batch to code point offsets."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the texts and return the indices and the distinct values."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the batch into a flat array of code points and per-text offsets."""
        utf32_bytes = self.data.tobytes().decode().encode("utf-32-le")
        return np.frombuffer(utf32_bytes, np.uint32), self.code_points_before(
            self.offsets
        )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Attributes:
        spellings: The bytes of each word.
        starts, ends: The byte offsets of each word in the original batch.
        offsets: List offsets that group the words by source text.
    """

    spellings: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, such as add or minimum. Empty lists return 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def merge_spans_by_group(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``merge_spans`` within each group. Positions must be below 2**31."""
    base = group_ids.astype(np.int64) << 32
    starts, ends = merge_spans(base + starts, base + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def build_span_lists(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_groups: int
) -> pa.Array:
    """Build one Arrow list of ``(start, end)`` per group. Group IDs must be sorted and zero-based."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``target_size`` by at most their last item."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
