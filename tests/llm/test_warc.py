"""Round-trip tests for writing and deduplicating WARC files. All pages are synthetic."""

import base64
import gzip
import hashlib

import pytest

from bankmart.llm import warc
from bankmart.llm.queries import warc_revisits
from bankmart.llm.warc_format import read_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    PAGE_SCHEMA,
    to_sorted_tuples,
    generate_text,
    write_rows,
)

RECORD_LIKE_PAYLOAD = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_only_largest_page_id_per_payload_remains_a_response(spark, tmp_path):
    payloads = (
        [*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD, generate_text(1, 300_000)] * 2
        + ["hot"] * 200
        + ["once"]
    )
    urls = [None, "", "http://example.invalid/é b\r\nWARC-Type: revisit"]
    rows = [((n * 37) % 229 - 9, urls[n % 3], html) for n, html in enumerate(payloads)]
    rows += [(None, None, "hot"), (None, None, "alone"), *[(500, None, "twice")] * 2]
    ids_by_payload = {}
    for page_id, _, html in rows:
        ids_by_payload.setdefault((html or "").encode(), []).append(page_id)
    expected = []
    for payload, ids in ids_by_payload.items():
        response_id, *revisit_ids = sorted(ids, key=lambda n: (n is None, -(n or 0)))
        expected.append((response_id, len(payload), digest(payload), "response", None))
        expected += [
            (n, len(payload), digest(payload), "revisit", response_id)
            for n in revisit_ids
        ]
    actual_df = warc_revisits(spark, write_rows(tmp_path, "pages", PAGE_SCHEMA, rows))
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


def test_deduplicating_twice_preserves_payloads_and_references(spark, tmp_path):
    payloads = [
        ("tiny", generate_text(1, 90), generate_text(n, 90))[n % 3] for n in range(18)
    ]
    rows = [(n, f"http://example.invalid/{n}", html) for n, html in enumerate(payloads)]
    pages = spark.read.parquet(
        f"{write_rows(tmp_path, 'pages', PAGE_SCHEMA, rows)}/pages.parquet"
    )
    crawl_dir, first_dir, second_dir = (
        str(tmp_path / name) for name in ("a crawl", "once", "twice")
    )
    assert warc.write_archives(pages, crawl_dir, archive_bytes=3000).count() > 3
    first_pass = warc.deduplicate_archives(
        warc.list_archives(spark, crawl_dir), first_dir, "largest", 5
    )
    second_pass = warc.deduplicate_archives(first_pass, second_dir, min_payload_bytes=5)
    actual = warc.resolve_revisits(
        warc.read_captures(second_pass, with_payloads=True)
    ).collect()
    assert to_sorted_tuples(
        (row.page_id, row.url, bytes(row.payload).decode()) for row in actual
    ) == to_sorted_tuples(rows)
    revisits = {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys((1, 4, 7, 10, 13), 16)

    files = [list(read_file(str(file))) for file in (tmp_path / "twice").iterdir()]
    records = {
        record.get("WARC-Record-ID"): record for file in files for record in file
    }
    assert len(records) == sum(map(len, files))
    assert {file[0].get("WARC-Type") for file in files} == {"warcinfo"}
    for record in (record for file in files for record in file[1:]):
        assert record.get("WARC-Block-Digest") == f"sha1:{digest(record.block)}"
        if record.get("WARC-Type") == "revisit":
            assert record.split_block()[1] == b""
            assert records[record.get("WARC-Refers-To")].get("WARC-Page-ID") == "16"
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, crawl_dir)


def test_reads_uncompressed_files_and_rejects_truncated_records(tmp_path):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\ncontent-length: 3\r\n"
    )
    raw_record = header + b"\r\nabc\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(raw_record * 2)
    records = read_file(f"{tmp_path}/plain.warc")
    actual = [
        (record.get("WARC-Type"), record.get("Note"), record.block)
        for record in records
    ]
    assert actual == [("resource", "one two", b"abc")] * 2
    # Deliberately truncate the record.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(raw_record[:-5]))
    with pytest.raises(ValueError, match="not as long"):
        list(read_file(f"{tmp_path}/cut.warc.gz"))


def test_empty_input(spark, tmp_path):
    assert (
        warc_revisits(spark, write_rows(tmp_path, "pages", PAGE_SCHEMA, [])).collect()
        == []
    )
