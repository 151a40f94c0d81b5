"""Tests for reading and writing WARC files. All archives, valid and corrupt, are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime
from email import message_from_bytes
from pathlib import Path

import pytest

from tablewright.llm import sql
from tablewright.llm.queries import archive_pages
from tablewright.llm.staging import stage
from tablewright.llm.warc import (
    archived_pages,
    assemble_captures,
    read_warc,
    write_warc,
)
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, to_multiset, settings


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )


def make_warc_record(record_type, record_id, *concurrent_to):
    links = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}"
    return f"{header}Content-Length: 2\r\n\r\nhi\r\n\r\n".encode()


def test_independent_parser_reads_all_written_pages(spark, sample, output):
    archive_pages(spark, sample, output)
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output).glob("*.warc.gz")
    )
    records = {}
    while remaining:
        raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
        version, _, fields = raw_header.partition(b"\r\n")
        header = message_from_bytes(fields)
        size = int(header["Content-Length"])
        assert version == b"WARC/1.1" and remaining[size : size + 4] == b"\r\n\r\n"
        records[header["WARC-Record-ID"]], remaining = (
            header,
            remaining[:size],
        ), remaining[size + 4 :]

    actual = []
    for record_id, (header, _) in records.items():
        assert set(header.get_all("WARC-Concurrent-To", [])) <= records.keys()
        if header["WARC-Type"] in ("response", "revisit"):
            _, response = records[header.get("WARC-Refers-To", record_id)]
            actual.append(
                (header["WARC-Target-URI"], response.partition(b"\r\n\r\n")[2].decode())
            )
    assert to_multiset(actual) == to_multiset(
        [(row["url"], row["html"]) for row in read_sample_rows(sample, "pages")]
    )


def test_edge_case_pages_round_trip_with_revisits(spark, output):
    large_html = "é" * 500
    small_html = "x" * 999
    long_text = generate_text(1, 300_000)
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    cases = [
        (1, "http://a.example/", large_html, "revisit", 9),
        (9, "http://b.example/x?y=1", large_html, "response", None),
        (None, "http://c.example/", large_html, "revisit", 9),
        (2, "http://a.example/", small_html, "response", None),
        (3, "http://a.example/", small_html, "response", None),
        (-4, None, None, "response", None),
        (5, "http://a.example/é \r\nX: 1", embedded_header, "response", None),
        (6, "http://a.example/long", long_text, "response", None),
    ]
    normalized_urls = {
        None: "about:blank",
        cases[6][1]: "http://a.example/%C3%A9%20%0D%0AX:%201",
    }
    pages_df = make_pages_df(spark, [case[:3] for case in cases + cases[:2]])
    with settings(spark, NO_BROADCAST_CONF):
        files_df = write_warc(pages_df, output, datetime(2025, 1, 2, tzinfo=UTC))
        actual = to_multiset(
            archived_pages(assemble_captures(stage(read_warc(spark, output))))
        )
    expected = []
    for page_id, url, html, *record_fields in cases:
        payload = (html or "").encode()
        payload_fields = payload, len(payload), hashlib.sha1(payload).hexdigest()
        expected.append(
            (page_id, normalized_urls.get(url, url), *record_fields, *payload_fields)
        )
    assert actual == to_multiset(expected)

    raw = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output).glob("*.warc.gz")
    )
    assert sum(row.captures for row in files_df.collect()) == len(cases)
    assert raw.count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") == 3 * len(cases)
    assert raw.count(large_html.encode()) == 1
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output)


def test_links_resolve_bidirectionally_and_transitively_across_files(spark, tmp_path):
    plain_records = [
        make_warc_record("metadata", "m2", "m1"),
        make_warc_record("response", "a", "q1"),
        make_warc_record("warcinfo", "i"),
    ]
    plain_records += [
        make_warc_record("request", "q2", "b"),
        make_warc_record("request", "lost", "gone"),
    ]
    plain_records += [make_warc_record("resource", "c")]
    gzip_records = [
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("revisit", "b", "c"),
    ]
    gzip_records += [
        make_warc_record("metadata", "m3", "gone"),
        make_warc_record("metadata", "m4", "c"),
        plain_records[1],
        plain_records[3],
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "the other.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(stage(read_warc(spark, str(tmp_path)))).collect()
    assert len(captures) == 4
    assert {
        row.capture_id: (
            row.response and row.response.record_type,
            [request.record_id for request in row.requests],
            [metadata.record_id for metadata in row.metadata],
        )
        for row in captures
    } == {
        "<a>": ("response", ["<q1>"], ["<m1>", "<m2>"]),
        "<b>": ("revisit", ["<q2>"], []),
        "<c>": ("resource", [], ["<m4>"]),
        "<gone>": (None, ["<lost>"], ["<m3>"]),
    }


def test_corrupt_files_yield_valid_records_and_a_damaged_marker(spark, tmp_path):
    valid_record = make_warc_record("response", "a")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-5])
    (tmp_path / "noise.warc").write_bytes(valid_record + b"no record")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    record_types_df = read_warc(spark, str(tmp_path)).select("record_type")
    assert to_multiset(record_types_df) == to_multiset(
        [("response",), ("damaged",)] * 3
    )


def test_empty_table(spark, output):
    assert write_warc(make_pages_df(spark, []), output).count() == 0
    assert archived_pages(assemble_captures(read_warc(spark, output))).count() == 0


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(archive_pages(spark, sample), sample, sql.ARCHIVED_PAGES)
