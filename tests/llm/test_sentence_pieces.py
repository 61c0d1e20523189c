"""Compare encoding and decoding with the sentencepiece library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from bankmart.llm.queries import TOKENIZER_MODEL_FILE, sentence_pieces
from bankmart.llm.sentence_pieces import (
    SPACE_MARK,
    decode_ids,
    encode_texts,
    load_piece_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    load_sample_documents,
    write_documents,
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return load_piece_model(path)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_tokenization_matches_sentencepiece(
    spark, library, sample_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 250_000),
        " " * 100_000,
        "ab" * 50_000,
        "<s> </s> <0x41>",
    ]
    rows = [row[:2] for row in load_sample_documents(sample_dir)]
    rows += [*enumerate(texts), (None, "no id"), rows[0]]
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert to_sorted_tuples(
        sentence_pieces(spark, write_documents(tmp_path, rows)).collect()
    ) == to_sorted_tuples(expected)


def test_encoding_and_decoding_as_separate_steps(spark, model, library, tmp_path):
    docs = documents(spark, tmp_path, list(enumerate(EDGE_CASE_TEXTS)))
    rows = decode_ids(encode_texts(docs, model), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or ""),
            row.text or "",
        )


def test_random_texts_and_merge_ties_match_sentencepiece(model, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(rng.randrange(259, 32000)) for _ in range(3000)]
    pieces += ["  ", SPACE_MARK, chr(0x7FF), *" \n\0=a\U000e0001\x7f\x80"] * 200
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(3000)]
    patterns = " ", "a", "=", "th", "* "
    texts += [
        pattern * n + suffix
        for pattern in patterns
        for n in range(140)
        for suffix in ("", "x")
    ]
    texts += ["".join(rng.choices("etaoin", k=size)) for size in (127, 128, 129, 5000)]
    expected = library.encode(texts)
    assert model.encode(pa.array(texts)).to_pylist() == expected
    assert model.decode(pa.array(expected)).to_pylist() == [
        library.decode(ids) for ids in expected
    ]


def test_decoding_arbitrary_token_sequences(model, library):
    rng = random.Random(2)
    ids = [0, 1, 2, 259, 264, 28705, 28708]
    ids += [3 + byte for byte in b" A\xe2\x96\x81\xc3\xa9\xf0\xff"]
    sequences = [rng.choices(ids, k=rng.randrange(7)) for _ in range(3000)]
    assert model.decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]
    assert model.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        "",
        "",
    ]
    assert model.encode(pa.array(["", ""])).to_pylist() == [[], []]
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(pa.array([[32000]]))


def test_rejects_non_bpe_models(library, tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(
        library.serialized_model_proto()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="not BPE"):
        load_piece_model(str(tmp_path / "other.model"))


def test_empty_input(spark, tmp_path):
    assert sentence_pieces(spark, write_documents(tmp_path, [])).collect() == []
