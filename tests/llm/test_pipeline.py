"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    write_documents,
)

CLEAN_ROWS = [
    (n, generate_text(n, 100), "xx", ("a", "b", None)[n % 3]) for n in range(90)
]
RETAINED_ROWS = [
    (100, CLEAN_ROWS[0][1].replace("ka", "KA"), None, "a"),
    (101, generate_text(101, 100_000), None, "b"),
    (None, generate_text(102, 100), None, "a"),
]
DROPPED_ROWS = [
    (200, CLEAN_ROWS[1][1] + " and more", "xx", "b"),
    *(
        (300 + n, text, "xx", "a")
        for n, text in enumerate(EDGE_CASE_TEXTS[:4] + ["12 34 !!"])
    ),
]
TEXT = generate_text(7, 100)
EDGE_CASE_ROWS = [
    *[(1, TEXT, "xx")] * 2,
    (2, TEXT),
    (None, TEXT),
    (3, None),
    (4, "", None, "a"),
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return (dtypes, rows) for the pipeline input, followed by each stage's output."""
    rows = [*CLEAN_ROWS, *RETAINED_ROWS, *DROPPED_ROWS, CLEAN_ROWS[5], CLEAN_ROWS[5]]
    stage_inputs = []

    def capture_input(stage):
        def run(session, docs, data_dir):
            stage_inputs.append((docs.dtypes, docs.collect()))
            return stage(session, docs, data_dir)

        return run

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        data_dir = write_documents(tmp_path_factory.mktemp("corpus"), rows)
        result = corpus_pipeline.run(spark, data_dir)
    return [*stage_inputs, (result.dtypes, result.collect())]


def test_documents_pass_through_unchanged(outputs):
    input_dtypes, input_rows = outputs[0]
    for stage_dtypes, stage_rows in outputs[1:-1]:
        assert stage_dtypes == input_dtypes and set(stage_rows) <= set(input_rows)


def test_each_filter_drops_only_expected_rows(outputs):
    id_counts = [Counter(row.doc_id for row in rows) for _, rows in outputs[:4]]
    dropped = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert dropped == [dict.fromkeys(range(300, 305), 1), {0: 1, 5: 2}, {200: 1}]


def test_source_mix_upsamples_small_sources_and_all_rows_are_encoded(outputs):
    (_, deduplicated), (_, mixed), (_, encoded) = outputs[3:]
    id_counts = Counter(row.doc_id for row in mixed)
    assert {id_counts[row.doc_id] for row in deduplicated if row.source != "b"} == {3}
    assert {id_counts[row.doc_id] for row in deduplicated if row.source == "b"} == {
        0,
        1,
    }
    assert Counter(row.doc_id for row in encoded) == id_counts
    assert all(row.n_tokens == len(row.ids) > 100 for row in encoded)


def test_near_dedup_uses_five_word_shingles(spark, tmp_path):
    # Changing one word gives a Jaccard similarity of 40/50 for 49 words and 39/49 for 48 words.
    texts = [
        " ".join(
            f"{prefix}{n}" if n != changed_index else "changed" for n in range(length)
        )
        for prefix, length in (("a", 49), ("b", 48))
        for changed_index in (None, 20)
    ]
    docs = documents(spark, tmp_path, enumerate(texts))
    deduplicated_df = corpus_pipeline.keep_one_near_copy(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [1, 1, 2, None]),
        ("exact_dedup", [2, 4]),
        ("near_dedup", [1, 1, 3, 4]),
        ("source_mix", [1, 1, 2, None, 3]),
        ("sentence_pieces", [1, 1, 2, None, 3, 4]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, tmp_path, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    actual = stage(
        spark, documents(spark, tmp_path, EDGE_CASE_ROWS), str(tmp_path)
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(kept_ids)


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(session, docs, data_dir):
            calls.append(doc_id)
            fail_once = F.assert_true(
                F.lit(calls != [0, 1]) | F.isnull("doc_id"), "stopped"
            )
            return docs.filter(fail_once.isNull() & (F.col("doc_id") != doc_id))

        return f"without_{doc_id}", stage

    def run_and_collect_ids(output):
        corpus_pipeline.main(
            [input_dir, str(tmp_path / output), "--work", str(tmp_path / "work")]
        )
        return to_sorted_tuples(
            spark.read.parquet(str(tmp_path / output)).select("doc_id").collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    input_dir = write_documents(tmp_path, [(0, "a"), (1, "b"), (2, "c")])
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids("stopped")
    assert run_and_collect_ids("continued") == run_and_collect_ids("repeated") == [(2,)]
    assert calls == [0, 1, 1]
    assert "without_0: 2 rows\nwithout_1: 1 rows" in capsys.readouterr().out

    new_docs = documents(spark, tmp_path / "later", [(3, "d")])
    new_docs.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    assert run_and_collect_ids("changed") == [(2,), (3,)]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
