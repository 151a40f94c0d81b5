"""Read and write whole files from Spark tasks on any filesystem that Arrow supports.

Paths must be absolute and include a URI scheme, as returned by `Folder.path`.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tablewright.sources.folder import Folder

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Return an output folder for a dataset. Raise if it is not empty rather than overwrite it."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _locate(path)
    return fs.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically by moving a temporary file into place on success.

    A failed task leaves only a hidden temporary file. Writes must be idempotent: every task attempt
    has to produce the same bytes, so it does not matter which attempt's file is kept.
    """
    fs, fs_path = _locate(path)
    fs.create_dir(dirname(fs_path))
    temp_path = f"{dirname(fs_path)}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _locate(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
