"""Copy-on-write merge into a clustered table, rewriting only files that contain a changed key.

A single scan of the key column, filtered to the changed keys, identifies those files. Their
unchanged rows are reclustered with the new rows, so the table stays clustered and readers do not
have to merge a change log.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from posixpath import basename

from pyspark.sql import DataFrame

from tablewright.operators.changes import merge_changes
from tablewright.operators.reduction import Selection
from tablewright.sources.warehouse import Transaction


@dataclass(frozen=True)
class Revision:
    """The rows for the changed keys ``before`` and ``after`` a merge."""

    before: DataFrame
    after: DataFrame


def merge_into_files(
    txn: Transaction,
    name: str,
    latest: Selection,
    key: str,
    apply_layout: Callable[[DataFrame, int], DataFrame],
) -> Revision:
    """Merge changes with one row per key into an unpartitioned table, using `merge_changes`.

    ``apply_layout`` receives the rows to write and the number of files they replace. Keys spread
    across the whole table cause a full rewrite; prefer a `change_log` for such feeds.
    """
    old_paths = _remove_files_from_table(
        txn, name, find_files_with_keys(txn[name], latest, key)
    )
    reader = txn.spark.read.schema(txn[name].schema)
    existing_df = reader.parquet(*map(txn.folder.path, old_paths))
    merged_df = txn.append(
        name, apply_layout(merge_changes(existing_df, latest.rows, key), len(old_paths))
    )
    return Revision(latest.matching(existing_df, key), latest.matching(merged_df, key))


def find_files_with_keys(df: DataFrame, selection: Selection, key: str) -> set[str]:
    """Return the names of files containing a selected key. Spark generates unique file names."""
    matched_df = selection.matching(df.select(key, "_metadata.file_name"), key)
    return {name for (name,) in matched_df.select("file_name").distinct().collect()}


def _remove_files_from_table(
    txn: Transaction, name: str, file_names: set[str]
) -> list[str]:
    """Remove files from the table metadata and return their paths.

    The files remain in storage for readers of older versions.
    """
    table = txn.tables[name]
    retained_paths = []
    removed_paths = []
    if table.partition_by or table.bucket_by:
        raise ValueError(
            f"{name} is partitioned or bucketed, so its folders must stay whole"
        )
    for path in table.paths:
        is_file = path.endswith(".parquet")
        files = (
            [path]
            if is_file
            else [f"{path}/{entry}" for entry in txn.folder.names(path)]
        )
        retained_files = [file for file in files if basename(file) not in file_names]
        retained_paths += [path] if retained_files == files else retained_files
        removed_paths += [file for file in files if basename(file) in file_names]
    txn.tables[name] = replace(table, paths=retained_paths)
    return removed_paths
