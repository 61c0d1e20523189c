"""Tests for exact deduplication against a SQL reference, and for balanced range partitioning."""

import duckdb
import pytest
from pyspark.sql import functions as F

from bankmart.crosscheck import load_sql
from bankmart.llm.exact_dedup import (
    assign_ranges,
    choose_range_bounds,
    drop_exact_duplicates,
)
from bankmart.llm.queries import exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    documents,
    generate_text,
    load_sample_documents,
    write_documents,
)


def test_duplicate_groups_match_sql(spark, sample_dir, tmp_path):
    long_text = generate_text(1, 200_000)
    prefix = "the same opening " * 5
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\0",
        "Éa",
        "éA",
        "éa",
        "k",
        "\N{KELVIN SIGN}",
    ]
    texts += [long_text, long_text, long_text + "."]
    texts += ["Hot", "hOT"] * 800 + [f"{prefix}{n % 700}" for n in range(1500)]
    rows = [row[:2] for row in load_sample_documents(sample_dir)] + list(
        enumerate(texts, 2000)
    )
    rows += [
        *[(7, "repeated row")] * 300,
        (None, "hot"),
        *[(None, "no id")] * 2,
        (7, "other text"),
    ]
    data_dir = write_documents(tmp_path, rows)
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(load_sql("exact_duplicates")).fetchall()
    assert to_sorted_tuples(
        exact_duplicates(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)


def test_dedup_keeps_one_full_row_with_smallest_id(spark, tmp_path):
    rows = [(3, "ab"), (2, "AB"), (2, "AB"), (None, "Ab"), (5, None), (6, "")]
    docs = documents(spark, tmp_path, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduped_df.collect()) == to_sorted_tuples(
        {row for row in docs.collect() if row.doc_id in (2, 5)}
    )


@pytest.mark.parametrize("crowd", ["'copy'", "concat(repeat('same opening ', 9), id)"])
def test_range_partitions_stay_balanced_under_skew(spark, crowd):
    content_col = F.expr(f"binary(if(id % 3 = 0, {crowd}, md5(string(id))))").alias(
        "content"
    )
    skewed_df = spark.range(30_000).select(F.col("id").alias("doc_id"), content_col)
    bounds = choose_range_bounds(skewed_df.sample(fraction=0.05, seed=1), 30)
    sizes = assign_ranges(skewed_df, bounds).groupBy("range").count().collect()
    assert len(sizes) == 30 and max(size for _, size in sizes) < 1600


def test_empty_input(spark, tmp_path):
    assert exact_duplicates(spark, write_documents(tmp_path, [])).collect() == []
