"""Apply a CDC feed of inserts, updates and deletes that may arrive late or more than once.

For each key, the change with the highest ``change_id`` takes precedence. A ledger table stores the
latest change per key, including deletes, so late-arriving older changes have no effect. It is
range-partitioned by key, and a batch reads and rewrites only the partitions it affects.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.combine import get_max_row_per_key
from tablewright.operators.selective import prefilter_by_batch_keys
from tablewright.scratch import materialize_counted
from tablewright.sources.reading import TableProvider
from tablewright.sources.warehouse import Transaction

VERSION = "last_change_id"
IS_DELETED = "is_deleted"
PREVIOUS = "previous"


@dataclass(frozen=True)
class ChangeTarget:
    """The target table, key and value columns for one ``entity`` in a change feed."""

    entity: str
    table: str
    key: str
    values: tuple[str, ...]

    def ledger(self, table_name: str) -> str:
        """Return the name of the ledger that tracks the changes applied to ``table_name``."""
        return f"{table_name}_{self.entity}_changes"

    def rows(self, tables: TableProvider) -> DataFrame:
        """Select the key and value columns from the target table."""
        return tables[self.table].select(self.key, *self.values)


def latest_changes(changes: DataFrame, target: ChangeTarget) -> DataFrame:
    """Return the latest change per key: key, values, ``last_change_id`` and ``is_deleted``."""
    entity_changes = changes.filter(F.col("entity") == target.entity).select(
        target.key,
        *target.values,
        F.col("change_id").alias(VERSION),
        (F.col("change_op") == "delete").alias(IS_DELETED),
    )
    return get_max_row_per_key(entity_changes, [target.key], [VERSION])


def with_initial_change_metadata(df: DataFrame) -> DataFrame:
    """Add the initial ledger metadata: a null ``last_change_id`` and a false ``is_deleted``."""
    return df.withColumns(
        {VERSION: F.lit(None).cast("bigint"), IS_DELETED: F.lit(False)}
    )


def record_changes(
    draft: Transaction, ledger: str, changes: DataFrame, target: ChangeTarget
) -> DataFrame:
    """Upsert each key's latest change into the ledger if it is newer than the stored version.

    Return the applied changes, each with its ``previous`` ledger row (null for a new key).
    """
    key = target.key
    entity_changes = changes.filter(F.col("entity") == target.entity)
    affected_partitions = draft.partitions_of(ledger, entity_changes.select(key))
    existing_df = draft.read_partitions(ledger, key, affected_partitions)
    previous_df = prefilter_by_batch_keys(existing_df, entity_changes, key).select(
        key, F.struct("*").alias(PREVIOUS)
    )
    is_newer = F.coalesce(F.col(VERSION) > F.col(PREVIOUS)[VERSION], F.lit(True))
    latest = latest_changes(entity_changes, target).join(previous_df, key, "left")
    new_changes, count = materialize_counted(latest.filter(is_newer))
    if count:
        merged_df = existing_df.join(new_changes, key, "left_anti").unionByName(
            new_changes.select(existing_df.columns)
        )
        draft.replace_partitions(ledger, merged_df, key, affected_partitions)
    return new_changes


def merge_changes(table: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Return the table with the upserts and deletes in ``latest`` (one row per key) applied.

    Columns missing from the changes keep their existing value, and are null for inserted rows.
    """
    upserts = latest.filter(~F.col(IS_DELETED))
    preserved_columns = [
        column for column in table.columns if column not in latest.columns
    ]
    if preserved_columns:
        existing_df = table.select(key, *preserved_columns).join(
            upserts, key, "left_semi"
        )
        upserts = upserts.join(existing_df, key, "left")
    unchanged_df = table.join(latest, key, "left_anti")
    return unchanged_df.select(table.columns).unionByName(upserts.select(table.columns))
