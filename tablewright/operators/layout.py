"""File layout for data skipping, which Parquet uses in place of indexes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.combine import union_with_source_label
from tablewright.operators.hilbert import add_hilbert_index
from tablewright.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_FILES = 8
# Spark's default bucket limit. Beyond this, range partitioning also has too few samples per range.
MAX_FILES = 100_000
ROW_GROUPS_PER_FILE = 32
FEWEST_GROUP_ROWS, MOST_GROUP_ROWS = 20, 250_000
BLOOM_FILTER_FPP = 0.001


def compute_file_count(size_bytes: int) -> int:
    """Return the number of files or buckets to write for a table of the given size."""
    return min(max(math.ceil(size_bytes / TARGET_FILE_BYTES), MIN_FILES), MAX_FILES)


def cluster_by_columns(
    rows: DataFrame, columns: Sequence[str], files: int
) -> DataFrame:
    """Range-partition and sort rows into ``files`` partitions to enable min/max file pruning.

    List equality filter columns before range filter columns, and end with the table's key so that
    even a heavily skewed value is split across files.
    """
    return rows.repartitionByRange(files, *columns).sortWithinPartitions(*columns)


def cluster_along_curve(
    rows: DataFrame, columns: Sequence[str], files: int, key: str
) -> DataFrame:
    """Cluster rows into ``files`` Hilbert index ranges, enabling pruning on any one of ``columns``.

    The table's ``key`` breaks ties, so rows equal in all the columns can be split across files.
    """
    indexed_df = add_hilbert_index(rows, columns, "_position")
    return cluster_by_columns(indexed_df, ["_position", key], files).drop("_position")


def build_data_skipping_options(
    rows_per_file: int, bloom_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Build Parquet write options for small row groups and Bloom filters on the given columns.

    Min/max statistics prune row groups only on the sort columns. A Bloom filter supports point
    lookups on any column, at a cost of two to four bytes per row.
    """
    rows_per_group = min(
        max(rows_per_file // ROW_GROUPS_PER_FILE, FEWEST_GROUP_ROWS), MOST_GROUP_ROWS
    )
    options = {"parquet.block.row.count.limit": str(rows_per_group)}
    for column in bloom_columns:
        options |= {
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.bloom.filter.expected.ndv#{column}": str(rows_per_group),
            f"parquet.bloom.filter.fpp#{column}": str(BLOOM_FILTER_FPP),
            # With dictionary encoding, Parquet omits the filter and readers load the dictionary.
            f"parquet.enable.dictionary#{column}": "false",
        }
    return options


def partition_by_column(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows for a partitioned write: one task per small partition, several per large one."""
    return rows.hint("rebalance", column)


def measure_file_overlap(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure, per column, how many of a table's ``files`` min/max statistics cannot prune.

    ``most_files_opened`` is the exact worst case, and ``mean_files_opened`` is averaged over each
    file's minimum value. Files containing only nulls are excluded. The table is scanned once, and
    only two values per file are sorted.
    """
    min_max_cols = (F.array(F.min(name), F.max(name)).alias(name) for name in columns)
    ranges_df = materialize(
        stored.groupBy(F.input_file_name()).agg(*min_max_cols).select(*columns)
    )
    is_range_start = F.col("pos") == 0
    depth = F.sum(F.when(is_range_start, 1).otherwise(-1)).over(
        Window.orderBy("col", "pos")
    )

    def compute_overlap(name: str) -> DataFrame:
        endpoints_df = (
            ranges_df.select(F.posexplode(name)).dropna().withColumn("depth", depth)
        )
        return endpoints_df.filter(is_range_start).agg(
            F.count("*").alias("files"),
            F.zeroifnull(F.avg("depth")).alias("mean_files_opened"),
            F.zeroifnull(F.max("depth")).alias("most_files_opened"),
        )

    return union_with_source_label(
        {name: compute_overlap(name) for name in columns}, "column_name"
    )
