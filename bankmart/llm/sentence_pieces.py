"""Encoding and decoding with a SentencePiece BPE model, in vectorised merge rounds.

The symbols of all distinct words in a batch are stored in one flat array. Each round finds the
lowest-ranked adjacent pair in every word (leftmost on ties), merges all of those pairs at once,
and compacts the array. Token ids match those of the sentencepiece library, which is used here only
to parse the model file.
"""

import codecs
import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from bankmart.llm.arrays import Texts, lengths_to_offsets, concat_ranges, reduce_lists
from bankmart.llm.columns import (
    make_batch_udf,
    named,
    build_struct_array,
    text_or_empty,
    with_fields,
)

# The character SentencePiece uses to escape a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_NO_MERGE = np.int64(2**31 - 1)
_NUM_CODE_POINTS = 0x110000
# Vectorised merging takes one round per merge, so it is quadratic in word length. Longer words use
# a heap, which applies the same merges in the same order.
_MAX_VECTORIZED_WORD_LENGTH = 128


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE vocabulary.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its
    code point.

    Attributes:
        character_symbols: The symbol of each code point.
        pair_keys: A hash index of ``left << 32 | right`` for mergeable symbol pairs.
        pair_ranks, pair_results: The merge rank and merged symbol for each key. A trailing
            sentinel entry covers all other pairs.
        bonds: Code point pairs that are adjacent in some piece, packed like ``pair_keys``.
        byte_ids: The piece id of each byte, used for byte fallback.
        surface_bytes, surface_offsets: The decoded text of each piece.
        opens_word, is_control, is_byte: Masks for word-initial, control and byte pieces.
        adds_space: Whether a space is prepended to each text (``add_dummy_prefix``).
    """

    character_symbols: np.ndarray
    pair_keys: pd.Index
    pair_ranks: np.ndarray
    pair_results: np.ndarray
    bonds: pd.Index
    byte_ids: np.ndarray
    surface_bytes: np.ndarray
    surface_offsets: np.ndarray
    opens_word: np.ndarray
    is_control: np.ndarray
    is_byte: np.ndarray
    adds_space: bool

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, text_offsets = self._split_words(texts)
        word_ids, unique_words = words.numbered()
        ids, offsets = self._encode_words(Texts.of(unique_words))
        lengths = np.diff(offsets)[word_ids]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[text_offsets].astype(np.int32),
            ids.astype(np.int32)[concat_ranges(offsets[word_ids], lengths)],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.intp)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.is_byte):
            raise ValueError("an id is null or outside the vocabulary")
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        pieces = Texts.of(
            Texts(self.surface_bytes, self.surface_offsets).to_arrow().take(ids)
        )
        buffer = pieces.data.tobytes()
        # A UTF-8 sequence cannot span a control piece, so split there before decoding.
        control_positions = np.flatnonzero(self.is_control[ids])
        control_offsets = np.searchsorted(control_positions, offsets)
        visible_positions = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        texts = []
        for row, first in enumerate(first_visible):
            row_controls = control_positions[
                control_offsets[row] : control_offsets[row + 1]
            ]
            boundaries = pieces.offsets[[offsets[row], *row_controls, offsets[row + 1]]]
            text = "".join(
                _decode_utf8(buffer[a:b]) for a, b in zip(boundaries, boundaries[1:])
            )
            has_prefix = (
                self.adds_space
                and first < offsets[row + 1]
                and self.opens_word[ids[first]]
            )
            texts.append(text[1:] if has_prefix else text)
        return pa.array(texts, pa.string())

    def _split_words(self, texts: pa.Array) -> tuple[Texts, np.ndarray]:
        """Split before each run of spaces. Return the words and each text's offset into them."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        flat_texts = Texts.of(texts)
        is_space = flat_texts.data == ord(" ")
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[flat_texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(flat_texts.data, boundaries), np.searchsorted(
            boundaries, flat_texts.offsets
        )

    def _encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words into a flat array of token ids and per-word offsets."""
        code_points, offsets = words.code_points()
        code_points = code_points.astype(np.int64)
        # Split between characters that are not adjacent in any piece, as no merge can span them.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (
            self.bonds.get_indexer(code_points[:-1] << 32 | code_points[1:]) < 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        symbols = self.character_symbols[code_points].astype(np.int64)
        is_long = lengths > _MAX_VECTORIZED_WORD_LENGTH
        self._merge_in_rounds(symbols, starts[~is_long], lengths[~is_long])
        if is_long.any():
            self._merge_from_heap(symbols, starts[is_long], lengths[is_long])
        keep_mask = symbols >= 0
        return self._spell_unknown(
            symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        )

    def _merge_in_rounds(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place to the given words of ``result``; vacated slots become -1."""
        positions = concat_ranges(starts, lengths)
        symbols = result[positions]
        result[positions] = -1
        ranks, merged = self._merges(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = reduce_lists(
                np.minimum, ranks << 32 | np.arange(len(ranks)), offsets
            )
            is_active = best_pairs >> 32 != _NO_MERGE
            keep_mask = np.repeat(is_active, lengths)
            result[positions[~keep_mask]] = symbols[~keep_mask]

            left = best_pairs[is_active] & 0xFFFFFFFF
            symbols[left] = merged[left]
            next_symbols = symbols[(left + 2) % len(symbols)]
            ranks[left], merged[left] = self._merges(symbols[left], next_symbols)
            ranks[left - 1], merged[left - 1] = self._merges(
                symbols[left - 1], symbols[left]
            )

            keep_mask[left + 1] = False
            keep = np.flatnonzero(keep_mask)
            symbols = symbols[keep]
            positions = positions[keep]
            ranks = ranks[keep]
            merged = merged[keep]
            lengths = lengths[is_active] - 1

    def _merge_from_heap(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply the same merges as ``_merge_in_rounds``, in O(n log n) for a word of n symbols."""
        ranks_and_results = zip(self.pair_ranks.tolist(), self.pair_results.tolist())
        merges = dict(zip(self.pair_keys.tolist(), ranks_and_results))
        for start, end in zip(starts, starts + lengths):
            result[start:end] = _apply_bpe_merges(result[start:end].tolist(), merges)

    def _merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = self.pair_keys.get_indexer(left << 32 | right)
        return self.pair_ranks[indices], self.pair_results[indices]

    def _spell_unknown(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace out-of-vocabulary characters with UTF-8 byte pieces."""
        code_points = symbols - len(self.is_byte)
        is_unknown = code_points >= 0
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        utf8_bytes = (
            code_points[is_unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(symbols, widths)
        ids[np.repeat(is_unknown, widths)] = self.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids, lengths_to_offsets(widths)[offsets]


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file, raising ``ValueError`` if it is unsupported.

    The model must be BPE with byte fallback, and not normalise characters or collapse whitespace.
    """
    with open(path, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    _validate_model(proto)
    piece_types = np.array([piece.type for piece in proto.pieces])
    type_enum = proto.SentencePiece
    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
    vocab = {texts[i]: int(i) for i in np.flatnonzero(piece_types == type_enum.NORMAL)}
    piece_ranks = np.unique(
        [-piece.score for piece in proto.pieces], return_inverse=True
    )[1]
    pairs = [
        (
            vocab[text[:split]] << 32 | vocab[text[split:]],
            piece_ranks[piece_id],
            piece_id,
        )
        for text, piece_id in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    ]
    bigrams = {
        ord(left) << 32 | ord(right)
        for text in vocab
        for left, right in zip(text, text[1:])
    }
    character_symbols = np.arange(
        len(texts), len(texts) + _NUM_CODE_POINTS, dtype=np.int32
    )
    for character in {character for text in vocab for character in text}:
        if character not in vocab:
            raise ValueError(
                f"{character!r} is part of a piece, but has no piece of its own"
            )
        character_symbols[ord(character)] = vocab[character]

    byte_ids = np.zeros(256, np.int64)
    surfaces = [text.encode() for text in texts]
    for piece_id in np.flatnonzero(piece_types != type_enum.NORMAL):
        if piece_types[piece_id] == type_enum.BYTE:
            surfaces[piece_id] = bytes.fromhex(texts[piece_id][3:5])
            byte_ids[ord(surfaces[piece_id])] = piece_id
        else:
            is_unknown = piece_types[piece_id] == type_enum.UNKNOWN
            surfaces[piece_id] = (
                proto.trainer_spec.unk_surface.encode() if is_unknown else b""
            )
    flat_surfaces = Texts.of(pa.array(surfaces))
    keys, ranks, results = np.array([*pairs, (0, _NO_MERGE, 0)], np.int64).T.copy()
    return PieceModel(
        character_symbols=character_symbols,
        pair_keys=pd.Index(keys[:-1]),
        pair_ranks=ranks,
        pair_results=results,
        bonds=pd.Index(sorted(bigrams), np.int64),
        byte_ids=byte_ids,
        surface_bytes=flat_surfaces.data,
        surface_offsets=flat_surfaces.offsets,
        opens_word=np.array([text.startswith(" ") for text in texts]),
        is_control=piece_types == type_enum.CONTROL,
        is_byte=piece_types == type_enum.BYTE,
        adds_space=proto.normalizer_spec.add_dummy_prefix,
    )


def encode_texts(
    docs: DataFrame, model: PieceModel, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text, without BOS or EOS tokens. Requires no shuffle.

    A null or empty text produces an empty list. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    encode_udf = make_batch_udf(
        lambda: PieceModel(**broadcast_model.value).encode, "array<int>"
    )
    return docs.withColumn(
        output_col, encode_udf(F.make_valid_utf8(text_or_empty(text_col)))
    )


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Add the decoded text of each list of token ids. Requires no shuffle.

    A null or empty list decodes to an empty string, control pieces are skipped, and each invalid
    UTF-8 byte becomes U+FFFD. A null or out-of-vocabulary id raises an error.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))
    decode_udf = make_batch_udf(
        lambda: PieceModel(**broadcast_model.value).decode, "string", 1 << 18
    )
    return df.withColumn(output_col, decode_udf(named(ids_col).cast("array<int>")))


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` in a single UDF, so each task uses only one Python worker.

    Equivalent to ``encode_texts`` followed by ``decode_ids``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def round_trip(texts: pa.Array) -> pa.Array:
        local_model = PieceModel(**broadcast_model.value)
        ids = local_model.encode(texts)
        return build_struct_array(ids=ids, decoded=local_model.decode(ids))

    round_trip_udf = make_batch_udf(
        lambda: round_trip, "ids array<int>, decoded string"
    )
    return with_fields(docs, round_trip_udf(F.make_valid_utf8(text_or_empty(text_col))))


def _validate_model(proto: sentencepiece_model_pb2.ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    type_enum = proto.SentencePiece
    fail_conditions = {
        "is not BPE": trainer.model_type != trainer.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or proto.denormalizer_spec.precompiled_charsmap,
        "squeezes white space": normalizer.remove_extra_whitespaces,
        "does not mark spaces": not normalizer.escape_whitespaces,
        "has pieces that reach past a word's end": trainer.treat_whitespace_as_suffix
        or any(SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in proto.pieces),
        "has user-defined or unused pieces": any(
            piece.type in (type_enum.USER_DEFINED, type_enum.UNUSED)
            for piece in proto.pieces
        ),
    }
    for reason, is_unsupported in fail_conditions.items():
        if is_unsupported:
            raise ValueError(f"unsupported SentencePiece model: it {reason}")


def _apply_bpe_merges(
    symbols: list[int], merges: dict[int, tuple[int, int]]
) -> list[int]:
    n_symbols = len(symbols)
    prev_pos = list(range(-1, n_symbols))
    next_pos = list(range(1, n_symbols + 1))

    def get_merge(left: int) -> tuple[int, int] | None:
        has_pair = left >= 0 and symbols[left] >= 0 and next_pos[left] < n_symbols
        return (
            merges.get(symbols[left] << 32 | symbols[next_pos[left]])
            if has_pair
            else None
        )

    # Pack rank and position into one integer to keep the heap small for very long words.
    heap = [
        merge[0] << 32 | left for left in range(n_symbols) if (merge := get_merge(left))
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        merge = get_merge(left)
        if not merge or merge[0] != rank:
            continue
        right = next_pos[left]
        symbols[left], symbols[right] = merge[1], -1
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (prev_pos[left], left):
            if merge := get_merge(position):
                heapq.heappush(heap, merge[0] << 32 | position)
    return symbols


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte, where Python would emit one per sequence."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        codecs.register_error(
            "each_byte", lambda error: (_REPLACEMENT, error.start + 1)
        )
        return data.decode(errors="each_byte")
