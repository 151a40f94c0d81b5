"""Append-only (merge-on-read) tables, where a batch of updates and deletes writes only its changes.

A log starts as a snapshot of the table. Each applied change appends an entry with its
``last_change_id``; a delete appends a tombstone (``is_deleted``). Readers take the latest entry
per key.

A log may be clustered by a ``home`` column other than its key, such as order lines by order. When a
row's ``home`` changes, a tombstone is written under the old value. The entries for one ``home``
value therefore determine its current rows, and can be read or joined by bucket independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.conditions import null_as_false
from tablewright.operators.changes import IS_DELETED, PREVIOUS, VERSION
from tablewright.operators.reduction import Selection
from tablewright.sources.warehouse import Transaction


def log_changes(
    transaction: Transaction,
    table_name: str,
    latest: DataFrame,
    key: str,
    home: str | None = None,
) -> DataFrame:
    """Append the changes (one per key) newer than the logged version and return the new entries.

    The log is only scanned, and only in the changed key ranges. Columns missing from the changes
    keep their last value. Duplicate and stale changes are ignored.
    """
    log, home = transaction[table_name], home or key
    preserved_columns = [
        column for column in log.columns if column not in latest.columns
    ]
    changes = Selection.of(
        latest.select([c for c in log.columns if c not in preserved_columns]), key
    )
    if not changes.count:
        return log.limit(0)
    lookup_columns = dict.fromkeys([key, home, VERSION, IS_DELETED, *preserved_columns])
    existing_df = compact_log(changes.matching(log.select(*lookup_columns), key), key)
    previous = F.col(PREVIOUS)
    new_changes = changes.rows.join(
        existing_df.select(key, F.struct("*").alias(PREVIOUS)), key, "left"
    ).filter(~null_as_false(previous[VERSION] >= F.col(VERSION)))

    def build_entry(**values: Column) -> Column:
        return F.struct(
            *(values.get(name, F.lit(None)).alias(name) for name in log.columns)
        )

    change_values = {column: F.col(column) for column in changes.rows.columns}
    upsert = build_entry(
        **change_values, **{column: previous[column] for column in preserved_columns}
    )
    tombstone = build_entry(
        **{
            home: previous[home],
            key: F.col(key),
            VERSION: F.col(VERSION),
            IS_DELETED: F.lit(True),
        }
    )
    needs_tombstone = F.col(IS_DELETED) | (
        ~previous[IS_DELETED] & (previous[home] != F.col(home))
    )
    entries = F.array(
        F.when(needs_tombstone, tombstone), F.when(~F.col(IS_DELETED), upsert)
    )
    return transaction.append(
        table_name, new_changes.select(F.inline(F.array_compact(entries)))
    )


def current_rows(log: DataFrame, *key: str) -> DataFrame:
    """Return the current rows of a log, which may be filtered to a subset of ``home`` values.

    If the log is read bucketed by its ``home`` column, add that to ``key`` to avoid a shuffle.
    """
    return compact_log(log, *key).filter(~F.col(IS_DELETED)).drop(IS_DELETED)


def compact_log(log: DataFrame, *key: str) -> DataFrame:
    """Deduplicate the log to the latest entry per key, keeping tombstones for deleted keys."""
    latest_first = Window.partitionBy(*key).orderBy(F.desc(VERSION), IS_DELETED)
    ranked_df = log.withColumn("_age", F.row_number().over(latest_first))
    return ranked_df.filter(F.col("_age") == 1).drop("_age")
