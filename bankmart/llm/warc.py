"""Write, deduplicate and read WARC archives.

Deduplication shuffles only record headers, keyed by payload digest. Each archive is then rewritten
by a single task, which replaces duplicates with revisit records. Payloads are never shuffled.

A set of archives is represented as a DataFrame with paths in the ``file`` column. Writers
materialize this DataFrame, so it lists exactly the files written by successful task attempts.
"""

import posixpath
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bankmart.llm.columns import named, configure_arrow_batch_size, text_or_empty
from bankmart.llm.warc_format import (
    RESPONSE,
    REVISIT,
    WARCINFO,
    Record,
    read_file,
    record_id,
    sanitise_uri,
    sha1_base32,
    write_file,
)
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.skew import get_shuffle_partitions
from bankmart.sources.storage import list_child_names, materialize, qualify_path

# Standard WARC profile for a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_PAGE_ID_HEADER = "WARC-Page-ID"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FILE_TYPE = "file string, records bigint"
_BATCH_BYTES = 1 << 23
_CAPTURE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "number": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    level: int = 6,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one response record per row to an empty directory and return the archive list.

    The payload is the UTF-8 encoded page, or empty if the page is null. Null IDs are omitted from
    the header, missing URLs become ``about:blank``, and duplicate rows are all written. Empty input
    produces no files.

    Args:
        captured_at: Capture timestamp for the records. Defaults to the current time.
        archive_bytes: Approximate uncompressed size at which a task rolls over to a new file.
        level: The gzip compression level.
    """
    output_dir, date = _ensure_empty_folder(
        pages.sparkSession, output_dir
    ), _format_warc_date(captured_at)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (row for batch in batches for row in zip(*batch.columns))
        records = (
            _build_response_record(*(cell.as_py() for cell in row), date)
            for row in rows
        )
        for chunk_index, chunk in _parts(records, archive_bytes):
            path = f"{output_dir}/pages-{partition_id:06}-{chunk_index:04}.warc.gz"
            yield _write_with_new_headers(path, chunk, date, level)

    configure_arrow_batch_size(pages.sparkSession)
    columns = (
        named(id_col).cast("long"),
        named(url_col),
        text_or_empty(html_col).cast("binary"),
    )
    payloads = pages.select(*columns).toDF("page_id", "url", "html")
    return materialize(payloads.mapInArrow(write_partition, _FILE_TYPE))


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in a directory."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    paths = spark.read.format("binaryFile").load(input_dir, **options)
    return paths.select(F.col("path").alias("file"))


def read_captures(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Return one row per response or revisit record, with its ``file`` and index (``number``).

    For responses, the digest and length are computed from the payload. For revisits, the digest
    comes from the header, and the length and ``payload`` are null until ``resolve_revisits`` runs.
    """
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else _CAPTURE_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            offset = 0
            for _, chunk in _parts(read_file(path), _BATCH_BYTES):
                rows = [
                    _build_capture_row(path, index, record)
                    for index, record in enumerate(chunk, offset)
                ]
                offset += len(rows)
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.select("file").repartition(get_shuffle_partitions(archives))
    records = files.mapInArrow(read_partition, from_arrow_schema(schema))
    return records.where(F.col("record_type").isin(RESPONSE, REVISIT))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join revisits to responses to populate ``payload_bytes``, ``refers_to`` and any ``payload``.

    Among responses with a matching digest, prefer the one referenced by the revisit's header and
    fall back to the one with the largest page ID. ``refers_to`` is that response's page ID.
    Unmatched revisits keep their nulls.
    """
    captures = materialize(captures)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in captures.columns
    ]
    responses = captures.where(F.col("record_type") == RESPONSE)
    original = F.max(F.struct("page_id", *payload_cols))
    refers_to_id = F.col("record_id").alias("refers_to_id")
    by_record_id = responses.groupBy("payload_digest", refers_to_id).agg(
        original.alias("named")
    )
    revisits = captures.where(F.col("record_type") == REVISIT)
    revisits = skew_aware_join(
        revisits, by_record_id, ["payload_digest", "refers_to_id"]
    )
    by_digest = responses.groupBy("payload_digest").agg(original.alias("equal"))
    matched = F.coalesce("named", "equal")
    resolved = (
        skew_aware_join(revisits, by_digest, ["payload_digest"])
        .withColumns(
            {"refers_to": matched["page_id"]}
            | {name: matched[name] for name in payload_cols}
        )
        .drop("named", "equal")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    archives: DataFrame,
    output_dir: str,
    keep: str = "smallest",
    min_payload_bytes: int = 0,
    level: int = 6,
) -> DataFrame:
    """Copy archives to an empty directory with payloads deduplicated, and return the new archives.

    For each distinct payload of at least ``min_payload_bytes``, keep only the response with the
    ``"smallest"`` or ``"largest"`` page ID (nulls last, ties broken by file and record index).
    Duplicates become revisits of that response, and existing revisits are updated to reference it.
    Every record gets a new ID and block digest, and every file a new warcinfo record. Empty input
    produces no files.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    output_dir, date = _ensure_empty_folder(
        archives.sparkSession, output_dir
    ), _format_warc_date(None)
    archives = archives.select("file").distinct()

    def get_output_path(path: str) -> str:
        stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".warc")
        return f"{output_dir}/{stem}-{sha1_base32(path.encode())[:16].lower()}.warc.gz"

    def rewrite_archive(duplicates: pa.Table) -> pa.Table:
        path = duplicates["file"][0].as_py()
        originals = dict(
            zip(duplicates["number"].to_pylist(), duplicates["original"].to_pylist())
        )
        records = (
            (
                _build_revisit_record(
                    record, original, get_output_path(original["file"])
                )
                if (original := originals.get(index))
                else record
            )
            for index, record in enumerate(read_file(path))
        )
        return pa.table(
            _write_with_new_headers(get_output_path(path), records, date, level)
        )

    duplicates = _find_duplicate_payloads(
        materialize(read_captures(archives)), keep, min_payload_bytes
    )
    return materialize(
        archives.unionByName(duplicates, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(archives), "file")
        .groupBy("file")
        .applyInArrow(rewrite_archive, _FILE_TYPE)
    )


def _find_duplicate_payloads(
    headers: DataFrame, keep: str, min_payload_bytes: int
) -> DataFrame:
    """Return the ``file``, ``number`` and ``original`` of each record to write as a revisit."""
    rank = F.col("page_id") if keep == "smallest" else F.bitwise_not("page_id")
    sort_keys = (
        F.isnull("page_id").alias("has_no_id"),
        rank.alias("rank"),
        "file",
        "number",
    )
    originals = (
        headers.where(F.col("payload_bytes") >= min_payload_bytes)
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct(*sort_keys, "url", "date", "payload_digest")).alias(
                "original"
            )
        )
    )
    is_original = (F.col("file") == F.col("original.file")) & (
        F.col("number") == F.col("original.number")
    )
    joined = skew_aware_join(headers, originals, ["payload_digest"], "inner")
    return joined.where(~is_original).select("file", "number", "original")


def _build_response_record(
    page_id: int | None, url: str | None, html: bytes, date: str
) -> Record:
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Target-URI": sanitise_uri(url),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(html)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[_PAGE_ID_HEADER] = str(page_id)
    return Record(fields, _HTTP_HEADER % len(html) + html)


def _build_revisit_record(
    record: Record, original: Mapping, original_output_path: str
) -> Record:
    fields = {
        "WARC-Type": REVISIT,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": f"sha1:{original['payload_digest']}",
        # Offset by one because the output file starts with a new warcinfo record.
        "WARC-Refers-To": record_id(original_output_path, original["number"] + 1),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return record.with_fields(fields, record.split_block()[0])


def _build_capture_row(path: str, index: int, record: Record) -> dict:
    record_type = record.get("WARC-Type")
    page_id = record.get(_PAGE_ID_HEADER)
    row = {
        "file": path,
        "number": index,
        "record_id": record.get("WARC-Record-ID"),
        "record_type": record_type,
        "page_id": int(page_id) if page_id else None,
        "url": record.get("WARC-Target-URI"),
        "date": record.get("WARC-Date"),
    }
    if record_type != RESPONSE:
        header_digest = (record.get("WARC-Payload-Digest") or "").rpartition(":")[
            2
        ].upper() or None
        return row | {
            "payload_digest": header_digest,
            "refers_to_id": record.get("WARC-Refers-To"),
        }
    payload = record.split_block()[1]
    digest = sha1_base32(payload)
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _write_with_new_headers(
    path: str, records: Iterable[Record], date: str, level: int
) -> pa.RecordBatch:
    """Write a warcinfo record, then ``records`` with index-based IDs. Return the path and count."""
    warcinfo_id = record_id(path, 0)
    warcinfo_fields = {
        "WARC-Record-ID": warcinfo_id,
        "WARC-Type": WARCINFO,
        "WARC-Date": date,
        "WARC-Filename": posixpath.basename(path),
        "Content-Type": "application/warc-fields",
    }
    warcinfo = Record(
        warcinfo_fields, b"software: bankmart\r\nformat: WARC File Format 1.1\r\n"
    )
    # Drop WARC-Concurrent-To, since it would reference record IDs that no longer exist.
    overrides = {"WARC-Warcinfo-ID": warcinfo_id, "WARC-Concurrent-To": None}
    updated_records = (
        record.with_fields(
            {"WARC-Record-ID": record_id(path, index), **overrides}, record.block
        )
        for index, record in enumerate(records, 1)
    )
    record_count = write_file(path, chain([warcinfo], updated_records), level)
    return pa.record_batch({"file": [path], "records": [record_count]})


def _parts(
    records: Iterable[Record], target_bytes: int
) -> Iterator[tuple[int, Iterator[Record]]]:
    """Split a record stream into indexed chunks of about ``target_bytes``, including headers."""
    total_bytes = 0

    def assign_chunk(record: Record) -> int:
        nonlocal total_bytes
        index, total_bytes = total_bytes // target_bytes, total_bytes + len(
            record.block
        ) + 50 * len(record.fields)
        return index

    return groupby(records, assign_chunk)


def _ensure_empty_folder(spark: SparkSession, path: str) -> str:
    if list_child_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return qualify_path(spark, path)


def _format_warc_date(timestamp: datetime | None) -> str:
    return (
        f"{(timestamp or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
