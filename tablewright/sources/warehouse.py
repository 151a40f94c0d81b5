"""An output directory of Parquet tables with atomic multi-table commits.

Spark always writes to a new subdirectory. A commit then publishes a small JSON manifest listing
the directories of every table. Nothing is overwritten or deleted, so a job that fails partway
leaves the previous version readable, and a job can safely read the table it is replacing.

A warehouse supports a single writer at a time and any number of readers.
"""

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tablewright.concurrency import run_concurrently
from tablewright.scratch import new_scratch_path
from tablewright.sources.folder import Folder
from tablewright.sources.ranges import (
    KEY_RANGE,
    MOST_RANGE_BYTES,
    choose_range_starts,
    get_range_start,
)

log = logging.getLogger(__name__)

WRITE_ID = "write_id"

_COMMITS_DIR = "_commits"
_ROUTING_COLUMN = "table"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema and the data directories, relative to the warehouse root.

    A table is partitioned by the values of ``partition_by``, or by ranges of it if ``in_ranges``
    is set. For a generated partition column, ``derived_as`` holds its SQL expression. The Parquet
    ``options`` apply to every write. The table is invalidated when any table in ``tied_to`` changes.
    """

    schema: dict
    paths: list[str]
    partition_by: str | None = None
    in_ranges: bool = False
    derived_as: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None
    options: dict[str, str] = field(default_factory=dict)
    tied_to: list[str] = field(default_factory=list)


class Snapshot:
    """A point-in-time view of a warehouse's tables and progress markers."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        tables: Mapping[str, StoredTable],
        marks: Mapping[str, Any],
    ):
        self.spark = spark
        self.folder = folder
        self.tables = dict(tables)
        self.marks = dict(marks)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"There is no table {name} in {self.folder.path()}")
        return self._read(name, self.tables[name].paths)

    def get(self, name: str) -> DataFrame | None:
        return self[name] if name in self else None

    def paths(self, name: str) -> list[str]:
        """Return the fully qualified paths of a table's data directories."""
        return [self.folder.path(path) for path in self.tables[name].paths]

    def read_partitions(
        self, name: str, partition_by: str, values: Collection[object]
    ) -> DataFrame:
        """Read the given partitions, pruning the others without listing their directories."""
        return self._read(name, self._partition_paths(name, partition_by, values))

    def appended_since(self, name: str, previous: "Snapshot") -> DataFrame | None:
        """Return rows appended since ``previous``, or `None` if existing rows were rewritten."""
        paths = self.tables[name].paths
        previous_paths = set(previous.tables[name].paths)
        if not previous_paths.issubset(paths):
            return None
        return self._read(name, [path for path in paths if path not in previous_paths])

    def partitions_of(self, name: str, keys: DataFrame) -> list:
        """Return the partition values for the keys in a single-column DataFrame.

        If the key is the partition column, they are computed from the keys alone. Otherwise the
        table's key column is scanned.
        """
        table, (key,) = self.tables[name], keys.columns
        if key != table.partition_by:
            keys = self[name].join(keys, key, "left_semi")
        return [
            row[0]
            for row in keys.select(_get_partition_column(table)).distinct().collect()
        ]

    def read_stream(self, name: str, **options: object) -> DataFrame:
        """Read the table as a file stream that a query can resume after an append."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        columns = schema.fieldNames()
        reader = self.spark.readStream.options(**options)
        if table.paths and table.partition_by and not table.in_ranges:
            schema.add(WRITE_ID, StringType())
            reader = reader.option("basePath", self.folder.path(name))
        # Use a glob even for one directory, so paths can be added under the same checkpoint.
        root, *data_dirs = map(
            _escape_glob, [self.folder.path(), *(table.paths or [WRITE_ID])]
        )
        return (
            reader.schema(schema)
            .parquet(f"{root}/{{{','.join(data_dirs)}}}")
            .select(columns)
        )

    def _partition_paths(
        self, name: str, column: str, values: Collection[object]
    ) -> list[str]:
        table = self.tables[name]
        if table.partition_by != column:
            raise ValueError(f"{name} is not partitioned by {column}")
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        return [
            path
            for path in table.paths
            if _parse_partition_value(path) in partition_values
        ]

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        full_paths = [self.folder.path(path) for path in paths]
        if table.in_ranges or not table.partition_by:
            return self.spark.read.schema(schema).parquet(*full_paths)
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add(WRITE_ID, StringType()))
        return (
            reader.option("basePath", self.folder.path(name))
            .parquet(*full_paths)
            .select(columns)
        )


class Transaction(Snapshot):
    """Staged changes that are written and readable within the transaction, but not yet committed.

    Entries added to ``marks`` are committed atomically with the tables, which lets a job record
    the completion of a stage or an incremental batch exactly once.
    """

    newly_tied: frozenset[str] = frozenset()

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return it, read back from storage."""
        schema = rows.schema.jsonValue()
        options = dict(options or {})
        paths = self._write(name, rows, partition_by, **options)
        self.tables[name] = StoredTable(schema, paths, partition_by, options=options)
        return self[name]

    def replace_in_ranges(self, name: str, rows: DataFrame, key: str) -> None:
        """Overwrite the table, range-partitioned by ``key``. Scans ``rows`` three times."""
        paths = self._write_ranges(name, rows, key, choose_range_starts(rows, key))
        self.tables[name] = StoredTable(
            rows.schema.jsonValue(), paths, key, in_ranges=True
        )

    def keep_in_ranges(self, name: str, schema: StructType, key: str) -> None:
        """Ensure a table is partitioned: create it empty, or rewrite it once if unpartitioned."""
        if name not in self:
            self.tables[name] = StoredTable(schema.jsonValue(), [], key, in_ranges=True)
        elif not self.tables[name].partition_by:
            self.replace_in_ranges(name, self[name], key)

    def derive_partition(self, name: str, sql: str) -> None:
        """Set the SQL expression that recomputes the partition column on subsequent writes."""
        self.tables[name] = replace(self.tables[name], derived_as=sql)

    def tie_to(self, name: str, *sources: str) -> None:
        """Mark a table as up to date with its sources until a later commit changes one of them."""
        self.tables[name] = replace(self.tables[name], tied_to=list(sources))
        self.newly_tied |= {name}

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def replace_routed(
        self,
        name: str,
        rows: DataFrame,
        route: Column,
        columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named by ``route``.

        Files are written under the directory ``name``. Tables in ``columns`` are projected to the
        listed columns and are created even if they receive no rows. Other tables keep all columns.
        """
        new_paths = self._write(
            name, rows.withColumn(_ROUTING_COLUMN, route), _ROUTING_COLUMN
        )
        paths_by_table = {_parse_partition_value(path): [path] for path in new_paths}
        for table in {*columns, *paths_by_table}:
            schema = rows.select(*columns.get(table, rows.columns)).schema
            self.tables[table] = StoredTable(
                schema.jsonValue(), paths_by_table.get(table, [])
            )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows without rewriting existing data and return them, read back from storage."""
        if name not in self:
            return self.replace(name, rows)
        return self._read(name, self._extend(name, self.tables[name].paths, rows))

    def merge_appends(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact data fragmented by appends, applying ``transform`` before rewriting it.

        This covers every partition with multiple directories or, for an unpartitioned table,
        every write except the first.
        """
        table = self.tables[name]
        if table.partition_by:
            dir_counts = Counter(map(_parse_partition_value, table.paths))
            to_compact = {
                path
                for path in table.paths
                if dir_counts[_parse_partition_value(path)] > 1
            }
        else:
            to_compact = {
                path
                for path in table.paths
                if _get_write_dir(path) != _get_write_dir(table.paths[0])
            }
        if len(set(map(_get_write_dir, to_compact))) > 1:
            retained_paths = [path for path in table.paths if path not in to_compact]
            self._extend(
                name, retained_paths, transform(self._read(name, sorted(to_compact)))
            )

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, values: Collection[object]
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, dropping any left empty."""
        if name not in self:
            self.replace(name, rows, partition_by)
            return
        old_paths = set(self._partition_paths(name, partition_by, values))
        self._extend(
            name,
            [path for path in self.tables[name].paths if path not in old_paths],
            rows,
        )

    def rewrite_partitions(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the partitions for ``keys`` (see `partitions_of`) using ``transform``."""
        column = self.tables[name].partition_by
        affected_partitions = self.partitions_of(name, keys)
        if affected_partitions or keys.columns != [column]:
            updated_df = transform(
                self.read_partitions(name, column, affected_partitions)
            )
            self.replace_partitions(name, updated_df, column, affected_partitions)

    def add_column(self, name: str, column: str, data_type: DataType) -> None:
        """Add a column to the schema without rewriting data. It is null for existing rows."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if column not in schema.names:
            self.tables[name] = replace(
                table, schema=schema.add(column, data_type).jsonValue()
            )

    def drop(self, *names: str) -> None:
        """Remove the tables from the manifest, if present. Their data files are not deleted."""
        for name in names:
            self.tables.pop(name, None)

    def new_path(self, name: str) -> str:
        """Return a unique write path for the table, relative to the warehouse root."""
        return f"{name}/{WRITE_ID}={uuid.uuid4().hex}"

    def _extend(
        self, name: str, retained_paths: list[str], rows: DataFrame
    ) -> list[str]:
        """Write ``rows`` to the table, keeping only ``retained_paths``. Return the new paths."""
        table = self.tables[name]
        if table.derived_as:
            rows = rows.withColumn(table.partition_by, F.expr(table.derived_as))
        rows = rows.to(StructType.fromJson(table.schema).toNullable())
        if table.in_ranges:
            new_paths = self._write_ranges(
                name, rows, table.partition_by, _parse_range_starts(table.paths)
            )
            new_paths = self._split_grown(
                name, new_paths, shared=_parse_range_starts(retained_paths)
            )
        elif table.partition_by:
            new_paths = self._write(name, rows, table.partition_by, **table.options)
        elif table.bucket_by:
            new_paths = self._write_buckets(name, rows, table.bucket_by, table.buckets)
        else:
            observation = Observation()
            observed_df = rows.observe(observation, F.count("*").alias("rows"))
            paths = self._write(name, observed_df, None, **table.options)
            new_paths = paths if observation.get["rows"] else []
        self.tables[name] = replace(table, paths=retained_paths + new_paths)
        return new_paths

    def _split_grown(
        self, name: str, paths: list[str], shared: Collection[int]
    ) -> list[str]:
        """Split oversized range partitions, unless they also have rows in another directory."""
        key = self.tables[name].partition_by
        result_paths = []
        for path in paths:
            start = int(_parse_partition_value(path))
            if start in shared or self.folder.total_bytes(path) < MOST_RANGE_BYTES:
                result_paths.append(path)
            else:
                rows = self._read(name, [path])
                starts = {start, *choose_range_starts(rows, key)}
                result_paths += self._write_ranges(name, rows, key, starts)
        return result_paths

    def _write_ranges(
        self, name: str, rows: DataFrame, key: str, starts: set[int]
    ) -> list[str]:
        # Rebalance so that small ranges produce one file and large ranges are split across tasks.
        rebalanced_df = rows.withColumn(KEY_RANGE, get_range_start(key, starts)).hint(
            "rebalance", KEY_RANGE
        )
        return self._write(name, rebalanced_df, KEY_RANGE)

    def _write_buckets(
        self, name: str, rows: DataFrame, key: str, num_buckets: int
    ) -> list[str]:
        # Rebalance so that small buckets produce one file and skewed ones are split across tasks.
        bucketed_df = rows.withColumn(
            "_bucket", F.pmod(F.hash(key), F.lit(num_buckets))
        )
        writer = (
            bucketed_df.hint("rebalance", "_bucket")
            .drop("_bucket")
            .write.format("parquet")
        )
        path = self.new_path(name)
        temp_table = f"writing_{uuid.uuid4().hex}"
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
            temp_table, path=self.folder.path(path)
        )
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        self.spark.sql(f"DROP TABLE {temp_table}")
        return [path] if self.folder.names(path) else []

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None, **options: str
    ) -> list[str]:
        path = self.new_path(name)
        rows.write.options(**options).parquet(
            self.folder.path(path), partitionBy=partition_by
        )
        if partition_by:
            return [f"{path}/{partition}" for partition in self.folder.names(path)]
        return [path]


class Warehouse(Snapshot):
    """The latest committed snapshot under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        folder = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        commits = folder.names(_COMMITS_DIR)
        manifest = (
            json.loads(folder.read_text(f"{_COMMITS_DIR}/{commits[-1]}"))
            if commits
            else {}
        )
        tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        super().__init__(spark, folder, tables, manifest.get("marks", {}))
        self.version = manifest.get("version", 0)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it atomically if the block exits without an error.

        Raises `FileExistsError` if another writer has committed since this warehouse was opened.
        """
        txn = Transaction(self.spark, self.folder, self.tables, self.marks)
        yield txn
        if (txn.tables, txn.marks) == (self.tables, self.marks):
            return
        changed = [
            name for name, table in txn.tables.items() if table != self.tables.get(name)
        ]
        unchanged = txn.tables.keys() - changed
        stale = {
            name for name in unchanged if set(self.tables[name].tied_to) - unchanged
        }
        txn.drop(*(stale - txn.newly_tied))
        version = self.version + 1
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        manifest = {"version": version, "tables": tables, "marks": txn.marks}
        self.folder.publish_text(
            f"{_COMMITS_DIR}/{version:012d}.json", json.dumps(manifest)
        )
        log.info(
            "Published version %d of %s: %s",
            version,
            self.folder.path(),
            ", ".join(changed),
        )
        self.version, self.tables, self.marks = (
            version,
            dict(txn.tables),
            dict(txn.marks),
        )

    def store(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table in its own commit and return it, read back from storage."""
        with self.commit() as txn:
            return txn.replace(name, rows, partition_by)

    def store_once(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and return the stored table."""
        return self[name] if name in self else self.store(name, rows, partition_by)

    def unused_folders(self) -> list[str]:
        """List orphaned directories from overwritten tables and incomplete writes, for cleanup.

        They are safe to delete once no job is writing and no reader is using an older version.
        """
        referenced_dirs = {
            _get_write_dir(path)
            for table in self.tables.values()
            for path in table.paths
        }
        write_dirs = (
            f"{name}/{entry}"
            for name in self.folder.names()
            for entry in self.folder.names(name)
            if entry.startswith(f"{WRITE_ID}=")
        )
        return [
            self.folder.path(path) for path in write_dirs if path not in referenced_dirs
        ]


def _get_write_dir(path: str) -> str:
    return "/".join(path.split("/")[:2])


def _parse_partition_value(path: str) -> str:
    return unquote(path.rpartition("=")[2])


def _parse_range_starts(paths: Sequence[str]) -> set[int]:
    return {int(_parse_partition_value(path)) for path in paths}


def _get_partition_column(table: StoredTable) -> Column:
    if table.in_ranges:
        return get_range_start(table.partition_by, _parse_range_starts(table.paths))
    return F.col(table.partition_by)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
