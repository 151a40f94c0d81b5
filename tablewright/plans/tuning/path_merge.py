"""Maintain the shop's access paths on updates and deletes.

Only the order and line files that contain a changed row are rewritten. In the month-partitioned
copy, only the partitions that a line is removed from are rewritten. Updating an order's status,
total or customer does not affect that copy.
"""

import math
from functools import partial

from pyspark.sql import DataFrame

from tablewright.operators.changes import ChangeTarget
from tablewright.operators.file_merge import merge_into_files
from tablewright.operators.layout import MAX_FILES
from tablewright.operators.reduction import Selection
from tablewright.plans.sales.order_lines import merge_lines_by_month
from tablewright.plans.tuning.access_paths import TABLE_LAYOUTS
from tablewright.scratch import materialize_counted
from tablewright.sources.warehouse import Transaction

BATCH_ROWS_PER_FILE = 8_000_000


def merge_with_access_paths(
    txn: Transaction, target: ChangeTarget, latest: DataFrame
) -> None:
    """Merge changes, one per key, into clustered orders or lines, and update all access paths."""
    changes = Selection.of(latest, target.key)
    if changes.count:
        apply_layout = partial(arrange_batch, target.table)
        merge_result = merge_into_files(
            txn, target.table, changes, target.key, apply_layout
        )
        merge_lines_by_month(txn, target, merge_result)


def arrange_batch(name: str, rows: DataFrame, fewest_files: int = 1) -> DataFrame:
    """Cluster a batch using its table's layout, into as few files as its row count allows."""
    batch_df, row_count = materialize_counted(rows)
    num_files = min(
        max(math.ceil(row_count / BATCH_ROWS_PER_FILE), fewest_files), MAX_FILES
    )
    return TABLE_LAYOUTS[name](batch_df, files=num_files) if row_count else batch_df
