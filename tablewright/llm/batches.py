"""Moving between Arrow batches and Python rows inside a task, in bounded memory."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_UNPACK_CHUNK_ROWS = 512
_BATCH_ROWS = 8192
_BATCH_BYTES = 8 << 20
_TEXT_CHUNK_BYTES = 2 << 20


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``work`` as tuples, with Arrow carrying them both ways."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)
    return rows.mapInArrow(
        lambda batches: _pack(work(_iter_rows(batches)), arrow_schema), fields
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """A batch of texts in slices of a few megabytes. No text is cut."""
    numbers = np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_CHUNK_BYTES
    firsts = np.unique(numbers, return_index=True)[1]
    for first, end in pairwise([*firsts, len(texts)]):
        yield texts[first:end].cast(pa.string())


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the edges between them, from 0."""
    edges = value_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2], np.uint8)[edges[0] : edges[-1]],
        edges - edges[0],
    )


def value_offsets(values: pa.Array) -> np.ndarray:
    """Where each text or byte string starts in its array's data, and where the last one ends."""
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


def release_freed_memory() -> None:
    """Give back to the system what Arrow and the C library hold on to after it was freed."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, len(batch), _UNPACK_CHUNK_ROWS):
            columns = batch.slice(first, _UNPACK_CHUNK_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _pack(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if hasattr(value, "__len__"))
        if len(held) >= _BATCH_ROWS or size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*held)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema=schema)
