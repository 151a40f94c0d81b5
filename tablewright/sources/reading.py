"""Input sources: Parquet tables with a declared schema, inline tables and integer series."""

from collections.abc import Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources.catalog import CATALOG
from tablewright.sources.folder import Folder
from tablewright.sources.spec import TableSpec
from tablewright.sources.warehouse import Snapshot, Warehouse

SERIES_ROWS_PER_TASK = 5_000_000


class TableProvider(Protocol):
    """Table lookup by name, as provided by an `InputFolder`, a `Warehouse` or a dictionary."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


class InputFolder:
    """Reader for the catalog tables in an input directory.

    Each table is stored as ``<name>.parquet``, either a single file or a directory of files.
    Another job's output directory also works as input, so jobs can be chained.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stored = Warehouse(spark, root)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.stored:
            return self.stored[name]
        return scan_table(self.spark, CATALOG[name], *self.paths(name))

    def __contains__(self, name: str) -> bool:
        is_plain_parquet = name in CATALOG and self.stored.folder.exists(
            f"{name}.parquet"
        )
        return is_plain_parquet or name in self.stored

    def names(self) -> list[str]:
        """Return the sorted names of the available tables."""
        return sorted(name for name in {*CATALOG, *self.stored.tables} if name in self)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data files or directories."""
        if name in self.stored:
            return self.stored.paths(name)
        return [self.stored.folder.path(f"{name}.parquet")]


def get_table_size_bytes(source: InputFolder | Snapshot, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return sum(Folder(source.spark, path).total_bytes() for path in source.paths(name))


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each path from the JVM."""
    return len(df._jdf.inputFiles())


def scan_table(spark: SparkSession, spec: TableSpec, *paths: str) -> DataFrame:
    """Read a table using its declared schema. Columns missing from a file are read as null."""
    return spark.read.schema(spec.schema).parquet(*paths)


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``path``, ``length`` and ``modificationTime`` for data files at or under ``paths``.

    No files are opened. Files whose names start with an underscore or a dot are excluded.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return (
        reader.load(list(paths))
        .select("path", "length", "modificationTime")
        .filter(~F.col("path").rlike(r"/[_.][^/]*\z"))
    )


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def generate_series(spark: SparkSession, start: int, end: int, name: str) -> DataFrame:
    """Generate the integers from ``start`` to ``end`` inclusive, in partitions of bounded size."""
    num_tasks = max(
        spark.sparkContext.defaultParallelism, (end - start) // SERIES_ROWS_PER_TASK + 1
    )
    return spark.range(start, end + 1, numPartitions=num_tasks).toDF(name)
