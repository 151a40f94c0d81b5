"""Join selected orders to their lines using the best access path the storage layout supports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.operators.changes import ChangeTarget
from tablewright.operators.combine import union_with_source_label
from tablewright.operators.file_merge import Revision
from tablewright.operators.layout import partition_by_column
from tablewright.operators.reduction import (
    Selection,
    join_incremental,
    join_with_prefilter,
)
from tablewright.scratch import materialize
from tablewright.sources.reading import TableProvider
from tablewright.sources.warehouse import Transaction, Snapshot

# A copy of the lines that have a matching order, partitioned by order month and sorted by product.
LINES_BY_MONTH = "order_lines_by_month"
LINE_MONTH = "order_month"


def join_lines_by_order_id(shop: TableProvider, orders: DataFrame) -> DataFrame:
    """Join lines to orders that may span any date range, such as one customer's orders.

    With the optimized layout, order ids are pushed down to the scan, where min/max statistics and
    Bloom filters skip row groups with no match. For many ids, a bitmap reduces the shuffle instead.
    """
    if LINES_BY_MONTH not in shop:
        return join_with_prefilter(shop["shop_order_items"], orders, "order_id")
    selection = Selection.of_few(orders, "order_id")
    return selection.sift(shop["shop_order_items"], "order_id").join(
        selection.rows, "order_id"
    )


def join_lines_for_period(shop: TableProvider, orders: DataFrame) -> DataFrame:
    """Join lines to orders whose ``order_date`` values cover only a few months.

    With the optimized layout, dynamic partition pruning limits the scan to those months.
    """
    if LINES_BY_MONTH not in shop:
        return join_with_prefilter(shop["shop_order_items"], orders, "order_id")
    # Pruning requires a broadcast. The orders may be too large, but their months always fit.
    months = F.broadcast(
        orders.select(month_start("order_date").alias(LINE_MONTH)).distinct()
    )
    lines = shop[LINES_BY_MONTH].join(months, LINE_MONTH, "left_semi").drop(LINE_MONTH)
    return join_with_prefilter(lines, orders, "order_id")


def get_order_months(orders: DataFrame) -> DataFrame:
    """Return each ``order_id`` with the month partition that its lines belong to."""
    return orders.select("order_id", month_start("order_date").alias(LINE_MONTH))


def by_month_and_product(dated_lines: DataFrame) -> DataFrame:
    """Partition and sort lines joined to `get_order_months` to match ``LINES_BY_MONTH``."""
    partitioned = partition_by_column(dated_lines, LINE_MONTH)
    return partitioned.sortWithinPartitions(LINE_MONTH, "product_id")


def append_lines_by_month(txn: Transaction, base_snapshot: Snapshot) -> None:
    """Propagate a transaction's appended orders and lines to ``LINES_BY_MONTH``, if it exists.

    Call once, after the transaction's last change to either table. New lines, and existing lines
    with a late-arriving order, are appended to their order's month partition. If the transaction
    also rewrote orders or lines, the partitioned copy is left for the commit to drop.
    """
    if LINES_BY_MONTH not in txn:
        return
    lines_table, orders_table = source_tables = "shop_order_items", "shop_orders"
    new_lines, new_orders = (
        txn.appended_since(name, base_snapshot) for name in source_tables
    )
    if new_lines is None or new_orders is None:
        return
    if any(
        txn.tables[name].paths != base_snapshot.tables[name].paths
        for name in source_tables
    ):
        order_months = get_order_months(base_snapshot[orders_table]), get_order_months(
            new_orders
        )
        added_lines = join_incremental(
            base_snapshot[lines_table], new_lines, *order_months, "order_id"
        )
        txn.append(LINES_BY_MONTH, by_month_and_product(added_lines))
    txn.tie_to(LINES_BY_MONTH, orders_table, lines_table)


def merge_lines_by_month(
    txn: Transaction, target: ChangeTarget, revision: Revision
) -> None:
    """Propagate a merge on the orders or lines table to ``LINES_BY_MONTH``.

    Call after each merge, before the other table changes. Before and after images that match on
    all copied columns cancel out. The remaining rows are joined to the other table, prefiltered by
    their order ids, to find the lines removed from and added to each month. Partitions with only
    additions are appended to rather than rewritten.
    """
    lines_table = "shop_order_items"
    orders_table = "shop_orders"
    copied_columns = txn[LINES_BY_MONTH].columns
    key = target.key
    # Materialize: this is read twice, and Spark infers the wrong partitioning for a union of
    # shuffled joins.
    signed_rows = materialize(
        union_with_source_label({-1: revision.before, 1: revision.after}, "_sign")
    )
    if target.table == orders_table:
        signed_rows = signed_rows.select(
            "_sign", key, month_start("order_date").alias(LINE_MONTH)
        )
        other_side = txn[lines_table]
    else:
        signed_rows = signed_rows.select(
            "_sign", *(name for name in copied_columns if name != LINE_MONTH)
        )
        other_side = get_order_months(txn[orders_table])
    net_changes = signed_rows.groupBy(signed_rows.columns[1:]).agg(
        F.sum("_sign").alias("_sign")
    )
    changed = Selection.of(
        signed_rows.join(net_changes.filter("_sign <> 0"), key, "left_semi"), "order_id"
    )
    if changed.count:
        delta = materialize(
            changed.sift(other_side, "order_id").join(changed.rows, "order_id")
        )
        removed_lines = delta.filter("_sign < 0")
        added_lines = delta.filter("_sign > 0").select(copied_columns)
        months = [
            month for (month,) in removed_lines.select(LINE_MONTH).distinct().collect()
        ]
        existing_lines = txn.read_partitions(LINES_BY_MONTH, LINE_MONTH, months)
        merged_lines = existing_lines.join(changed.rows, key, "left_anti").unionByName(
            added_lines
        )
        txn.replace_partitions(
            LINES_BY_MONTH, by_month_and_product(merged_lines), LINE_MONTH, months
        )
    txn.tie_to(LINES_BY_MONTH, orders_table, lines_table)
