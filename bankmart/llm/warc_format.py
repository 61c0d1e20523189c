"""Read and write WARC 1.1 (ISO 28500) records on any filesystem supported by Arrow."""

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow.fs

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"

_VERSION = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields (excluding Content-Length) and a content block."""

    fields: Mapping[str, str]
    block: bytes

    def get(self, name: str) -> str | None:
        """Look up a header field by case-insensitive name."""
        if name in self.fields:
            return self.fields[name]
        lower_name = name.lower()
        return next(
            (value for key, value in self.fields.items() if key.lower() == lower_name),
            None,
        )

    def with_fields(self, updates: Mapping[str, str | None], block: bytes) -> "Record":
        """Return a copy with the given block, its digest and field updates (None drops a field)."""
        updates = {**updates, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
        updated_names = {name.lower() for name in updates}
        fields = {name: value for name, value in updates.items() if value is not None}
        fields |= {
            name: value
            for name, value in self.fields.items()
            if name.lower() not in updated_names
        }
        return Record(fields, block)

    def split_block(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP header (empty for non-HTTP content) and payload."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        separator = _BLANK_LINE.search(self.block)
        header_end = separator.end() if separator else len(self.block)
        return self.block[:header_end], self.block[header_end:]

    def to_bytes(self) -> bytes:
        """Serialise the record to uncompressed WARC bytes."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"".join([_VERSION, lines.encode(), b"\r\n", self.block, _RECORD_END])


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def record_id(path: str, index: int) -> str:
    """Derive a record ID from the file path and record index, so it is stable across retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{index}').urn}>"


def sanitise_uri(url: str | None) -> str:
    """Percent-encode characters that could break a header line; default to ``about:blank``."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def write_file(uri: str, records: Iterable[Record], level: int) -> int:
    """Write each record as a separate gzip member and return the record count.

    Output goes to a temporary file that is renamed on completion, so a failed task does not leave
    a partial archive.
    """
    fs, path = _resolve(uri)
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.open"
    record_count = 0
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        for record_count, record in enumerate(records, 1):
            out.write(gzip.compress(record.to_bytes(), level, mtime=0))
    fs.move(temp_path, path)
    return record_count


def read_file(uri: str) -> Iterator[Record]:
    """Stream records from a plain or gzipped archive, raising an error if it is corrupt."""
    fs, path = _resolve(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as raw:
        is_gzipped = raw.peek(2).startswith(_GZIP_MAGIC)
        stream = io.BufferedReader(gzip.open(raw), _BUFFER_BYTES) if is_gzipped else raw
        while version := stream.readline(_BUFFER_BYTES):
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{uri}: expected a WARC record, found {version[:40]!r}"
                )
            fields = _read_fields(stream)
            length = fields.pop(
                next((n for n in fields if n.lower() == "content-length"), ""), ""
            )
            block = stream.read(int(length)) if length.isdigit() else None
            if block is None or stream.read(len(_RECORD_END)) != _RECORD_END:
                raise ValueError(f"{uri}: a record is not as long as its header says")
            yield Record(fields, block)


def _read_fields(stream: io.BufferedReader) -> dict[str, str]:
    """Parse headers up to the blank line, unfolding lines and comma-joining repeated fields."""
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            value, separator = line, " "
        else:
            (name, _, value), separator = line.partition(":"), ", "
        value = value.strip(" \t")
        fields[name] = fields[name] + separator + value if name in fields else value
    return fields


def _resolve(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve an unescaped Hadoop URI to an Arrow filesystem and path, mapping s3a/s3n to s3."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
    )
