"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from posixpath import basename

from pyspark.sql import SparkSession

# Larger JVM responses span two packets, and the second waits 40 ms for a delayed ACK.
_BYTES_PER_CALL = 6000


class Folder:
    """A directory whose files are accessed by relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(root))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root_path).toString()

    def path(self, name: str = "") -> str:
        """Return the fully qualified path, including the scheme."""
        return f"{self._root}/{name}" if name else self._root

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_folder(self, name: str = "") -> bool:
        return self._fs.getFileStatus(self._locate(name)).isDirectory()

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, skipping those Spark treats as hidden."""
        if not self.exists(name):
            return []
        statuses = self._fs.listStatus(self._locate(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch all paths as one string; a JVM call per entry takes minutes for a large table.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        entries = map(basename, listing.split("\n"))
        return sorted(
            entry for entry in entries if entry and not entry.startswith(("_", "."))
        )

    def total_bytes(self, name: str = "") -> int:
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def modified_at(self, name: str = "") -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._locate(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str = "") -> bytes:
        stream = self._fs.open(self._locate(name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(_BYTES_PER_CALL), b""))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))


class TemporaryFolder(Folder):
    """A new, unique directory under ``parent``, deleted on application exit at the latest.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/intermediate-{uuid.uuid4().hex}")
        self._made = self._locate("")
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def remove(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
