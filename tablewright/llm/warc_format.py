"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_head string,
    payload binary, payload_bytes long, payload_digest string
"""

_GZIP_WINDOW_BITS = 31
_GZIP_LEVEL = 3
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def build_compressed_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    field_lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(header + block + b"\r\n\r\n", _GZIP_LEVEL, _GZIP_WINDOW_BITS)


def format_digest(hex_digest: str) -> str:
    """Convert a hex SHA-1 digest to the ``sha1:<base32>`` form conventional in WARC headers."""
    return f"sha1:{base64.b32encode(bytes.fromhex(hex_digest)).decode()}"


def parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """Lazily parse an uncompressed WARC stream into rows of `RECORD_SCHEMA`.

    The payload is the raw body for HTTP messages, and the entire content block for other records.
    Its length and hex SHA-1 are computed from the bytes read.
    """
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version_line[:20]!r}")
        field_pairs = _read_fields(stream)
        fields = dict(field_pairs)
        length = fields.get("content-length", "")
        if not length.isdecimal() or "warc-record-id" not in fields:
            raise CorruptArchiveError("a record lacks its id or its length")
        payload = stream.read(int(length))
        http_header = None
        if len(payload) < int(length):
            raise CorruptArchiveError("the last record is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            separator = _HTTP_HEADER_END.search(payload)
            http_header = payload[: separator.start()].decode("latin-1")
            payload = payload[separator.end() :]
        yield (
            fields["warc-record-id"],
            fields.get("warc-type"),
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            [value for name, value in field_pairs if name == "warc-concurrent-to"],
            fields.get("warc-refers-to"),
            http_header,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read (lowercase name, value) header pairs up to the next blank line, joining folded lines."""
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.lstrip()}".lstrip()))
        else:
            name, _, value = line.partition(":")
            fields.append((name.lower(), value.lstrip()))
    return fields
