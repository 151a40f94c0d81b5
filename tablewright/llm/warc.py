"""Write pages to WARC archives, and read archives back as one nested row per capture.

A capture consists of a response or revisit record and its associated request and metadata records,
linked only by their ``WARC-Concurrent-To`` fields. The records may appear in any order and in any
file, so captures are assembled with joins rather than by position.
"""

import gzip
import io
import math
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import map_rows
from tablewright.llm.files import create_file, create_output_folder, open_file
from tablewright.llm.staging import stage, stage_with_count, stage_with_metrics
from tablewright.llm.warc_format import (
    RECORD_SCHEMA,
    CorruptArchiveError,
    build_compressed_record,
    format_digest,
    parse_records,
)
from tablewright.operators.combine import join_grouped
from tablewright.sources.folder import Folder
from tablewright.sources.reading import list_data_files

MIN_REVISIT_BYTES = 1000
FILE_PAYLOAD_BYTES = 512 << 20
DAMAGED = "damaged"

_RESPONSE_TYPES = ("response", "revisit", "resource")
_AUXILIARY_TYPES = ("request", "metadata")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_GZIP_MAGIC = b"\x1f\x8b"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_payload_bytes: int = FILE_PAYLOAD_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows and return a ``captures`` count per ``file``.

    Each page becomes a response whose payload is the full HTML in UTF-8, a GET request for its URL,
    and a metadata record with its id. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest id is stored, and the others become revisits of it.

    Null HTML is written as empty, a null URL as ``about:blank``, and invalid URL characters are
    percent-encoded. A null id sorts lowest and reads back as null. Rows that match on all three
    columns become one capture. Other columns are ignored, and empty input produces no files.
    ``path`` must be new or empty.
    """
    spark = pages.sparkSession
    root = create_output_folder(spark, path).path()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", F.sha1(payload).alias("digest"), payload.alias("payload")
    ).select(
        F.md5(F.to_json(F.struct("page_id", "url", "digest"))).alias("capture"), "*"
    )

    capture_sizes, metrics = stage_with_metrics(
        captures.withColumn("size", F.length("payload")).drop("payload"),
        size=F.sum("size"),
    )
    if not capture_sizes.groupBy("capture").count().filter("count > 1").isEmpty():
        # Deduplicate map-side; otherwise all copies of a row would be shuffled to one task.
        captures = captures.dropDuplicates(["capture"])
    large_captures = capture_sizes.filter(F.col("size") >= min_revisit_bytes)
    latest = F.max(F.struct("page_id", "capture", "url")).alias("original")
    originals = large_captures.groupBy("digest").agg(
        latest, F.count("*").alias("copies")
    )
    revisits = stage(
        join_grouped(large_captures, originals.filter("copies > 1"), "digest")
        .filter("capture != original.capture")
        .select("capture", "original")
    ).distinct()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        file_path = f"{root}/{TaskContext.get().partitionId():07d}.warc.gz"
        num_captures = 0
        with create_file(file_path) as file:
            for row in chain([first_row], rows):
                file.write(b"".join(_build_capture_records(date, *row)))
                num_captures += 1
        yield file_path, num_captures

    num_files = math.ceil((metrics["size"] or 0) / file_payload_bytes)
    partitioned = captures.repartition(
        max(num_files, spark.sparkContext.defaultParallelism), "capture"
    )
    sorted_captures = partitioned.join(
        revisits, "capture", "left"
    ).sortWithinPartitions("capture")
    return stage(
        map_rows(sorted_captures, write_partition, "file string, captures long")
    )


def _build_capture_records(
    date: str,
    capture_hash: str,
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    original: dict | None,
) -> Iterator[bytes]:
    uri = _as_uri(url)
    response_id = _record_id(capture_hash, 0)

    def build_record(
        record_type: str, index: int, content_type: str, fields: dict, block: bytes
    ) -> bytes:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(capture_hash, index),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return build_compressed_record(common_fields | fields, block)

    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    record_type, fields = "response", {"WARC-Payload-Digest": format_digest(digest)}
    if original:
        record_type, payload = "revisit", b""
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original["capture"], 0)
        fields["WARC-Refers-To-Target-URI"] = _as_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    yield build_record(
        record_type,
        0,
        "application/http;msgtype=response",
        fields,
        http_header + payload,
    )

    link_fields = {"WARC-Concurrent-To": response_id}
    host, _, target = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request", 1, "application/http;msgtype=request", link_fields, request
    )
    metadata = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    yield build_record("metadata", 2, "application/warc-fields", link_fields, metadata)


def _as_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _record_id(capture_hash: str, index: int) -> str:
    """Derive a deterministic UUID from the capture hash, so task retries write the same records."""
    parts = (
        capture_hash[:8],
        capture_hash[8:12],
        f"8{capture_hash[12:15]}",
        f"{8 + index:x}{capture_hash[15:18]}",
    )
    return f"<urn:uuid:{'-'.join(parts)}-{capture_hash[18:30]}>"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``.warc`` and ``.warc.gz`` record at or under ``path``, with its source ``file``.

    Files are streamed, so only one record needs to fit in memory. A corrupt file yields its records
    up to the error, then one row of type `DAMAGED` with the error message as its payload. An empty
    or missing directory produces no rows.
    """
    schema = f"{RECORD_SCHEMA}, file string"
    if not Folder(spark, path).exists():
        return spark.createDataFrame([], schema)

    def read_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (file_path,) in rows:
            with open_file(file_path) as file:
                is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
                file.seek(0)
                buffered = io.BufferedReader(file, 1 << 20)
                try:
                    for record in parse_records(
                        gzip.open(buffered) if is_compressed else buffered
                    ):
                        yield *record, file_path
                except (
                    CorruptArchiveError,
                    EOFError,
                    gzip.BadGzipFile,
                    zlib.error,
                ) as error:
                    reason = str(error).encode()
                    yield None, DAMAGED, None, None, [], None, None, reason, None, None, file_path

    archives = list_data_files(spark, [path]).filter(
        F.col("path").rlike(r"\.warc(\.gz)?\z")
    )
    file_paths, num_files = stage_with_count(archives.select("path"))
    return map_rows(
        file_paths.repartitionByRange(max(num_files, 1), "path"), read_files, schema
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``records`` is the output of `read_warc`. It is scanned several times; stage it if that is costly.
    ``response`` is a response, revisit or resource record whose id identifies the capture. Request
    and metadata records are assigned to the nearest response by following concurrent-to links
    transitively in either direction; ties go to the smallest id. Unmatched records form captures
    with a null response. Records are deduplicated by id; those of other types or with no id are
    dropped.
    """
    records = records.dropna(subset="record_id").select(F.struct("*").alias("record"))
    record_type = F.col("record.record_type")
    record_id = F.col("record.record_id")
    response_records = records.filter(record_type.isin(*_RESPONSE_TYPES))
    auxiliary_records = records.filter(record_type.isin(*_AUXILIARY_TYPES)).withColumn(
        "record_id", record_id
    )

    with_capture_ids = auxiliary_records.dropDuplicates(["record_id"]).join(
        _resolve_capture_ids(response_records, auxiliary_records), "record_id", "left"
    )
    capture_id = F.coalesce(
        "capture_id", F.array_min("record.concurrent_to"), record_id
    )

    def collect_records(target_type: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(record_type == target_type, F.col("record")))
        )

    grouped = with_capture_ids.groupBy(capture_id.alias("capture_id")).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    responses = response_records.select(
        record_id.alias("capture_id"), F.col("record").alias("response")
    )
    return (
        responses.dropDuplicates(["capture_id"])
        .join(grouped, "capture_id", "full")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        )
    )


def _resolve_capture_ids(
    response_records: DataFrame, auxiliary_records: DataFrame
) -> DataFrame:
    """Map auxiliary ``record_id`` to ``capture_id`` by breadth-first search from the responses."""
    record_id = F.col("record.record_id")
    linked_ids = F.array_append(
        F.coalesce("record.concurrent_to", F.array()), record_id
    ).alias("names")
    frontier = response_records.select(record_id.alias("capture_id"), linked_ids)
    unresolved = auxiliary_records.select("record_id", linked_ids)
    resolved_by_hop = []
    while True:
        # A response's id always maps to its own capture, even if another response references it.
        priority = F.struct(F.col("name") != F.col("capture_id"), "capture_id")
        capture_lookup = (
            frontier.select("capture_id", F.explode("names").alias("name"))
            .groupBy("name")
            .agg(F.min(priority)["capture_id"].alias("capture_id"))
        )
        edges = unresolved.select("record_id", F.explode("names").alias("name"))
        assignments, metrics = stage_with_metrics(
            join_grouped(edges, capture_lookup, "name", "left")
            .groupBy("record_id")
            .agg(
                F.min("capture_id").alias("capture_id"),
                F.collect_set("name").alias("names"),
            ),
            reached=F.count("capture_id"),
            judged=F.count("*"),
        )
        frontier = assignments.filter(F.col("capture_id").isNotNull())
        resolved_by_hop.append(frontier.select("record_id", "capture_id"))
        if metrics["reached"] in (0, metrics["judged"]):
            return reduce(DataFrame.union, resolved_by_hop)
        unresolved = assignments.filter(F.col("capture_id").isNull())


def archived_pages(captures: DataFrame) -> DataFrame:
    """Extract pages from `assemble_captures` output, resolving each revisit to its full payload.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page's id),
    ``payload``, ``payload_bytes`` and ``payload_digest``. The last four are null for a revisit
    whose original record is missing from ``captures``. Captures without a response are dropped.
    """
    metadata_text = F.array_join(F.col("metadata.payload").cast("array<string>"), "\n")
    page_id = F.regexp_extract(metadata_text, r"(?m)^page-id: *(-?\d+)", 1).try_cast(
        "long"
    )
    payload_columns = ["payload", "payload_bytes", "payload_digest"]
    page_columns = ["page_id", F.col("target_uri").alias("url"), "record_type"]
    pages = stage(
        captures.dropna(subset="response")
        .select(page_id.alias("page_id"), "response.*")
        .select(
            "page_id",
            "target_uri",
            "record_type",
            "record_id",
            "refers_to",
            *payload_columns,
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = pages.filter(~is_revisit)
    targets = originals.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_columns
    )
    revisits = pages.filter(is_revisit).select(
        *page_columns, F.col("refers_to").alias("record_id")
    )
    resolved = revisits.join(targets, "record_id", "left").drop("record_id")
    return resolved.unionByName(
        originals.select(*page_columns, *payload_columns), allowMissingColumns=True
    )
