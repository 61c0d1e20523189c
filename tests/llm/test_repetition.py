"""Compare suffix arrays and quality rules with pure Python reference implementations."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from bankmart.llm.queries import quality_rules
from bankmart.llm.repetition import evaluate_quality, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    load_sample_documents,
    write_documents,
)


def count_repeated_ngram_words(words, ngram_size):
    ngrams = [
        tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return len({start + n for start in starts for n in range(ngram_size)})


def expected_row(doc_id, text):
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    n_repeated = count_repeated_ngram_words(words, 3)
    return (
        *(
            doc_id,
            len(words),
            len(b"".join(words).decode()),
            sum(map(text.count, "#*$%&|<>")),
        ),
        *(
            len(lines) - len(set(lines)),
            n_repeated,
            len(words) < 50 or 2 * n_repeated > len(words),
        ),
        count_repeated_ngram_words(words, 10),
    )


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(300):
        symbols = [*rng.choices(range(1, rng.randint(2, 4)), k=rng.randrange(70)), 0]
        order, lcps = suffix_array(np.array(symbols))
        suffixes = sorted(symbols[n:] for n in range(len(symbols)))
        assert [symbols[n:] for n in order] == suffixes
        pairs = zip([[], *suffixes], suffixes)
        assert lcps.tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


def test_metrics_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(2)
    parts = ["a ", "b ", "A ", "é#", "\n", "\r\n", " \n", "<|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 150_000),
        "again " * 100_000,
        generate_text(2, 49),
        generate_text(2, 50),
    ]
    rows = [row[:2] for row in load_sample_documents(sample_dir)] + list(
        enumerate(texts, 2000)
    )
    rows += [(None, texts[0]), rows[0]]
    actual = quality_rules(spark, write_documents(tmp_path, rows)).collect()
    metrics = ((*row[:7], row.n_passage_words) for row in actual)
    assert to_sorted_tuples(metrics) == to_sorted_tuples(
        expected_row(doc_id, text or "") for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    assert (
        np.mean(
            [
                row.kept
                for row in actual
                if row.doc_id in high_quality_ids and not row.base_failed
            ]
        )
        > 0.98
    )


def test_rule_thresholds_and_passage_spans(spark, tmp_path):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    def make_repeated_text(repeat_length, gap_length):
        return f"{make_words('é', repeat_length)} {make_words('x', gap_length)}\n{make_words('é', repeat_length)}"

    cases = {
        make_repeated_text(9, 40): (9, []),
        make_repeated_text(15, 70): (15, []),
        make_repeated_text(15, 69): (15, ["repeated_passages"]),
        make_repeated_text(250, 3000): (250, []),
        make_repeated_text(251, 3000): (251, ["long_repeat"]),
        "la " * 20: (19, ["too_short", "repeated_phrases", "repeated_passages"]),
    }
    actual = sorted(
        evaluate_quality(documents(spark, tmp_path, list(enumerate(cases)))).collect()
    )
    assert [(row.longest_repeat, row.failed_rules) for row in actual] == list(
        cases.values()
    )
    assert [row.kept for row in actual] == [not rules for _, rules in cases.values()]
    assert actual[0].passages == []
    assert [actual[1].text[start:end] for start, end in actual[1].passages] == [
        make_words("é", 15)
    ] * 2


def test_empty_input(spark, tmp_path):
    assert quality_rules(spark, write_documents(tmp_path, [])).collect() == []
