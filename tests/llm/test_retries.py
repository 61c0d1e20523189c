"""Check that operators that number rows or write files are idempotent under task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from bankmart.llm import queries, warc
from tests.llm.corpora import (
    PAGE_SCHEMA,
    to_sorted_tuples,
    generate_text,
    write_documents,
    write_rows,
)


def fail_first_attempt(df):
    """Wrap a DataFrame so each task that reads its rows fails partway through its first attempt."""

    def inject_failure(batches):
        for batch in batches:
            midpoint = (len(batch) + 1) // 2
            yield batch.slice(0, midpoint)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that is made up for the test")
            yield batch.slice(midpoint)

    packed_df = df.select(F.struct("*").alias("packed"))
    return packed_df.mapInArrow(inject_failure, packed_df.schema).select("packed.*")


@pytest.mark.parametrize(
    "name", ["secret_scan", "exact_duplicates", "near_duplicates", "substring_dedup"]
)
def test_task_retries_do_not_change_reports(spark, tmp_path, monkeypatch, name):
    # These are fake credentials for testing.
    rows = [
        (n, f"{generate_text(n % 5, 80)} user={n % 2} password=invented")
        for n in range(30)
    ]
    data_dir = write_documents(tmp_path, rows)
    report = getattr(queries, name)
    expected = to_sorted_tuples(report(spark, data_dir).collect())
    docs = fail_first_attempt(queries.read_documents(spark, data_dir))
    monkeypatch.setattr(queries, "read_documents", lambda *_: docs)
    assert to_sorted_tuples(report(spark, data_dir).collect()) == expected


def test_each_page_is_archived_exactly_once(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", generate_text(n % 5, 2000)) for n in range(30)
    ]
    pages = spark.read.parquet(
        f"{write_rows(tmp_path, 'pages', PAGE_SCHEMA, rows)}/pages.parquet"
    )
    crawl_dir = str(tmp_path / "crawl")
    written_archives = warc.write_archives(
        fail_first_attempt(pages), crawl_dir, archive_bytes=40_000
    )
    for archives in (written_archives, warc.list_archives(spark, crawl_dir)):
        captures = warc.read_captures(archives, with_payloads=True).collect()
        assert to_sorted_tuples(
            (row.page_id, row.url, row.payload.decode()) for row in captures
        ) == to_sorted_tuples(rows)
