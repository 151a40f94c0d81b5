"""Helpers for measuring queries using executed plan metrics and warehouse file sizes."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.warehouse import Snapshot


def run_and_get_plan_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return the nodes of its final adaptive (AQE) physical plan."""

    def walk_plan(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


@contextmanager
def written_steps() -> Iterator[list]:
    """Collect the executed plan nodes of every DataFrame written to Parquet within the block."""
    nodes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_plan(writer, *args, **kwargs):
        original_write(writer, *args, **kwargs)
        nodes.extend(run_and_get_plan_nodes(writer._df))

    with patch.object(DataFrameWriter, "parquet", write_and_record_plan):
        yield nodes


def sum_scan_metric(nodes: list, table: str, metric: str = "numOutputRows") -> int:
    """Sum a metric over a table's Parquet scans. Row counts reflect data skipping."""
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith("Scan parquet")
        and re.search(
            rf"/{table}(/|\.parquet)", node.relation().location().rootPaths().toString()
        )
    )


def get_max_shuffled_rows(nodes: list, column: str) -> int:
    """Return the maximum number of rows written by any shuffle that includes the column."""
    row_counts = (
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )
    return max(row_counts, default=0)


def get_metric_values(nodes: list, node_name: str, metric: str) -> list[int]:
    """Return the metric's value for each plan node with the given name."""
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


def get_max_sorted_rows(spark: SparkSession, nodes: list, columns: str) -> int:
    """Return the maximum number of rows sorted by a single task.

    Only considers sorts that output exactly ``columns``, ignoring ``_``-prefixed helper columns.
    """

    def get_max_partition_rows(node) -> int:
        jdf = spark._jsparkSession.internalCreateDataFrame(
            node.execute(), node.schema(), False
        )
        partition_ids = (
            DataFrame(jdf, spark)
            .select(F.spark_partition_id())
            .toArrow()[0]
            .to_pylist()
        )
        return max(Counter(partition_ids).values(), default=0)

    return max(
        get_max_partition_rows(node)
        for node in nodes
        if node.nodeName() == "Sort"
        and {name for name in node.schema().fieldNames() if name[0] != "_"}
        == set(columns.split())
    )


def get_added_bytes(before: Snapshot, after: Snapshot) -> Counter:
    """Return the total size of the Parquet files added to each table between two snapshots."""
    sizes = Counter()
    for name in after.tables:
        for path in set(after.paths(name)) - set(
            before.paths(name) if name in before else []
        ):
            files = Path(path.removeprefix("file:")).rglob("*.parquet")
            sizes[name] += sum(file.stat().st_size for file in files)
    return sizes


def is_append_only(before: Snapshot, after: Snapshot, *tables: str) -> bool:
    """Return whether the tables retain all their data directories from the earlier snapshot."""
    return all(set(before.paths(name)) <= set(after.paths(name)) for name in tables)
