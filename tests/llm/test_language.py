"""Tests for language identification on holdout documents and on texts with no language signal."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from bankmart.llm.language import hashed_ngrams, train_language_model
from bankmart.llm.queries import language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_documents,
    write_documents,
)

NORTH = ("sk", "øy", "ng", "ar", "th")
SOUTH = ("la", "ci", "ón", "mo", "que")


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_holdout_accuracy(spark, sample_dir):
    labels = {doc_id: lang for doc_id, _, lang, _ in load_sample_documents(sample_dir)}
    predictions = language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: is_held_out(n) for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_handles_edge_cases_without_leaking_holdout_labels(spark, tmp_path):
    syllables = {"north": NORTH, "south": SOUTH}
    labels = {n: "north" if n % 2 else "south" for n in range(60)}
    rows = [
        (n, generate_text(n, 40, syllables[lang]), "leaked" if is_held_out(n) else lang)
        for n, lang in labels.items()
    ]
    rows += [(None, generate_text(0, 30, NORTH), None), rows[0]]
    rows += [
        (
            99,
            f"{generate_text(1, 5000, NORTH)} {generate_text(1, 200_000, SOUTH)}",
            None,
        )
    ]
    rows += [(100 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    labels |= {None: "north", 99: "south"}
    predictions = language_id(spark, write_documents(tmp_path, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if row.doc_id in labels:
            assert row.lang_pred == labels[row.doc_id] and row.score > 0.99
        elif any(map(str.isalpha, EDGE_CASE_TEXTS[row.doc_id - 100] or "")):
            assert row.lang_pred in syllables and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_model_uses_smoothed_counts_and_breaks_ties_by_lowest_label(spark, tmp_path):
    docs = documents(
        spark, tmp_path, [(1, "aab", "y"), (2, "AAB", "x"), (3, "12", "z")]
    )
    model = train_language_model(docs, max_order=1, bits=8, smoothing=1)
    assert model.languages == ["x", "y"]
    top_probabilities = np.sort(np.exp(model.log_probabilities))[:, -3:]
    assert top_probabilities == pytest.approx(np.array([[1, 2, 3]] * 2) / (256 + 3))
    assert model.predict(pa.array(["ba"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]
    with pytest.raises(ValueError, match="labels"):
        train_language_model(docs, bits=25)


def test_ngrams_do_not_cross_document_boundaries():
    batch_ngrams = hashed_ngrams(pa.array(["first", "", "second é"]), 4, 17)
    for (hashes, offsets), (expected, _) in zip(
        batch_ngrams, hashed_ngrams(pa.array(["second é"]), 4, 17)
    ):
        assert hashes[offsets[2] :].tolist() == expected.tolist()


@pytest.mark.parametrize("rows", [[], [(1, "no label to learn from")]])
def test_predicts_undetermined_without_training_labels(spark, tmp_path, rows):
    predictions = language_id(spark, write_documents(tmp_path, rows)).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * len(
        rows
    )
