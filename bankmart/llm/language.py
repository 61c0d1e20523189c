"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each task. Feature
hashing fixes the model size, so the data collected and broadcast does not depend on corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.arrays import Texts, bounded_slices, reduce_lists
from bankmart.llm.columns import (
    make_batch_udf,
    named,
    configure_arrow_batch_size,
    build_struct_array,
    text_or_empty,
    with_fields,
)

UNDETERMINED = "und"

# The log-probability matrix is broadcast, so its size is capped at this many 4-byte cells.
MAX_MATRIX_CELLS = 1 << 25

_LETTER = r"\p{L}"
_TRAINING_SLICE_BYTES = 1 << 20
# An odd multiplier close to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and whitespace to spaces, as they carry little language signal.
_BLANK_NON_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes language classifier.

    Attributes:
        languages: Language labels in ascending order.
        log_priors: Log of each language's fraction of the training texts.
        log_probabilities: Matrix with one row per language and one column per hash bucket.
        max_order: Maximum n-gram length, in characters.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language of each text and its posterior probability."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            logits = self._log_likelihoods(texts.filter(has_letter)) + self.log_priors
            label_ids[has_letter] = logits.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return build_struct_array(lang_pred=labels, score=scores)

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Multiply the texts' sparse row-wise n-gram count matrix by the log-probabilities."""
        totals = np.zeros((len(texts), len(self.languages)))
        bits = self.log_probabilities.shape[1].bit_length() - 1
        for buckets, offsets in hashed_ngrams(texts, self.max_order, bits):
            for label_id, weights in enumerate(self.log_probabilities):
                totals[:, label_id] += reduce_lists(
                    np.add, weights.take(buckets), offsets
                )
        # Each character contributes once per n-gram order, so average to avoid overcounting.
        return totals / self.max_order


def hashed_ngrams(
    texts: pa.Array, max_order: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the bucket of the n-gram ending at each character, and text offsets.

    N-grams are truncated at the start of their text, so they never cross text boundaries.
    """
    lowered = Texts.of(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        lowered.data.tobytes().translate(_BLANK_NON_LETTERS), np.uint8
    )
    code_points, offsets = Texts(normalized, lowered.offsets).code_points()
    prefix_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for _ in range(max_order):
        hashes = (prefix_hashes[:-1] ^ code_points) * _HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - bits)).astype(np.intp), offsets
        prefix_hashes[1:] = hashes ^ (hashes >> np.uint32(15))
        prefix_hashes[offsets] = 0


def train_language_model(
    docs: DataFrame,
    max_order: int = 4,
    bits: int = 17,
    smoothing: float = 0.1,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on all labelled rows whose text contains a letter. Rows are not deduplicated.

    If no rows qualify, the model has no languages. If the labels do not fit in ``MAX_MATRIX_CELLS``
    (256 labels at the default ``bits``), ``ValueError`` is raised before n-grams are counted.

    Args:
        bits: N-grams are hashed into ``2**bits`` buckets.
        smoothing: Pseudocount added to every bucket (additive smoothing).
    """
    if max_order < 1 or smoothing <= 0 or not 1 < 2**bits <= MAX_MATRIX_CELLS:
        raise ValueError(
            "max_order, bits and smoothing must be positive, and the buckets must fit"
        )
    examples = docs.select(
        named(label_col).cast("string").alias("label"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    ).filter(F.isnotnull("label") & F.col("text").rlike(_LETTER))
    max_labels = MAX_MATRIX_CELLS >> bits
    label_counts = dict(
        examples.groupBy("label").count().orderBy("label").take(max_labels + 1)
    )
    if len(label_counts) > max_labels:
        raise ValueError(
            f"more than {max_labels} labels don't fit the model; lower bits"
        )
    languages = list(label_counts)
    configure_arrow_batch_size(docs.sparkSession)
    cell_counts = (
        examples.mapInArrow(
            lambda batches: _count_ngrams(batches, languages, max_order, bits),
            "cell bigint, count bigint",
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    ngram_counts = np.full((len(languages), 1 << bits), float(smoothing))
    ngram_counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    doc_counts = np.array(list(label_counts.values()), float)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        max_order,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its posterior probability as ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the label that sorts first. Each full text is classified
    independently, so no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = make_batch_udf(
        lambda: LanguageModel(**broadcast_model.value).predict,
        "lang_pred string, score double",
        1 << 18,
    )
    return with_fields(docs, predict_udf(F.make_valid_utf8(text_or_empty(text_col))))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], max_order: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's n-gram counts, keyed by cell index in the flattened matrix."""
    counts_by_label = defaultdict(lambda: np.zeros(1 << bits, np.int64))
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            counts = counts_by_label[languages.index(label.as_py())]
            for chunk in bounded_slices(
                pc.binary_length(texts).to_numpy(), _TRAINING_SLICE_BYTES
            ):
                for buckets, _ in hashed_ngrams(texts[chunk], max_order, bits):
                    counts += np.bincount(buckets, minlength=len(counts))
    for label_id, counts in counts_by_label.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": (label_id << bits) + nonzero, "count": counts[nonzero]}
        )
