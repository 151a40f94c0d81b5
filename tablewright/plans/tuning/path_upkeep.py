"""Maintain the shop's access paths incrementally, like index maintenance in a database.

Each insert batch is clustered separately and appended as new files, so write cost is proportional
to batch size. Its keys are validated using the same access paths. Updates and deletes rewrite the
affected files. Every batch may add a few files that a lookup has to open: the audit reports how
many, and compaction merges them.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.operators.combine import union_with_source_label
from tablewright.operators.inserts import validate_and_append
from tablewright.operators.layout import measure_file_overlap
from tablewright.operators.parent_chains import ROW_ID
from tablewright.plans.sales import reports
from tablewright.plans.sales.order_lines import (
    LINE_MONTH,
    LINES_BY_MONTH,
    by_month_and_product,
    append_lines_by_month,
)
from tablewright.plans.shop.changes import (
    LINES,
    ORDERS,
    apply_changes_to_table,
    get_feed_inserts,
    initialize_merge_target,
)
from tablewright.plans.tuning.access_paths import (
    TABLE_LAYOUTS,
    PRODUCT_ID,
    PRODUCTS,
    serve_line_lookups,
    initialize_access_paths,
)
from tablewright.plans.tuning.path_merge import arrange_batch
from tablewright.sources.catalog import CATALOG
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Snapshot, Warehouse

RECENT_FIRST = date(2025, 12, 1)
RECENT_LAST = date(2026, 1, 31)
LOOKUP_COLUMNS = {
    ORDERS.table: ["customer_id", "order_date", "order_id"],
    LINES.table: ["order_id", "order_item_id"],
    LINES_BY_MONTH: [LINE_MONTH],
}


def append_along_access_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_name: str = "order_changes",
    customer_id: int = reports.CUSTOMER_ID,
    since: date = reports.HISTORY_SINCE,
    first: date = RECENT_FIRST,
    last: date = RECENT_LAST,
    product_id: int = PRODUCT_ID,
) -> DataFrame:
    """Insert the feed's new orders and lines into the clustered tables, then run the line lookups.

    The first run builds the access paths. Inserts are validated as in ``append_checked_rows``, and
    the lookups are those of ``serve_line_lookups``. Replaying a feed appends nothing.
    """
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    initialize_access_paths(warehouse, data_dir)
    changes = shop["order_changes"].withColumn(ROW_ID, F.col("change_id"))
    orders, lines = (
        get_feed_inserts(changes, target).select(ROW_ID, target.key, *target.values)
        for target in (ORDERS, LINES)
    )
    insert_with_access_paths(
        warehouse, feed_name, orders, lines, shop["shop_customers"]
    )
    lookup_args = customer_id, since, first, last, product_id
    return serve_line_lookups(spark, data_dir, warehouse.folder.path(), *lookup_args)


def change_along_access_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: int = reports.CUSTOMER_ID,
    since: date = reports.HISTORY_SINCE,
    first: date = RECENT_FIRST,
    last: date = RECENT_LAST,
    product_id: int = PRODUCT_ID,
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the clustered tables, then look up lines.

    The first run builds the access paths. Changes are validated as in ``merge_order_changes``, so a
    stale or duplicate change is a no-op. Orders, lines and access paths are updated in one commit,
    and the lookups are those of ``serve_line_lookups``.
    """
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    initialize_access_paths(warehouse, data_dir)
    for target in (ORDERS, LINES):
        initialize_merge_target(warehouse, target, warehouse[target.table])
    with warehouse.commit() as txn:
        for target in (ORDERS, LINES):
            apply_changes_to_table(txn, target, shop["order_changes"])
    lookup_args = customer_id, since, first, last, product_id
    return serve_line_lookups(spark, data_dir, warehouse.folder.path(), *lookup_args)


def audit_access_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the files that a lookup must open, for each lookup column of the clustered tables.

    The access paths are built first if ``output_dir`` has none. Run ``compact_access_paths`` when
    appends have increased these counts.
    """
    warehouse = Warehouse(spark, output_dir)
    initialize_access_paths(warehouse, data_dir)
    return _compute_file_overlaps(warehouse)


def compact_access_paths(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the batches appended to the clustered tables, and rerun the access path audit.

    The data is unchanged. The initial order and line files are not rewritten, nor are the monthly
    partitions of the copy that no batch has appended to.
    """
    with Warehouse(spark, output_dir).commit() as txn:
        sources = ORDERS.table, LINES.table
        txn.tie_to(LINES_BY_MONTH, *sources)
        layouts = {name: partial(arrange_batch, name) for name in sources}
        layouts[LINES_BY_MONTH] = by_month_and_product
        run_concurrently(
            spark, *(partial(txn.merge_appends, *item) for item in layouts.items())
        )
    return _compute_file_overlaps(txn)


def insert_with_access_paths(
    warehouse: Warehouse,
    load_name: str,
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
) -> None:
    """Insert orders, then lines, via `validate_and_append`, and update access paths atomically."""
    with warehouse.commit() as txn:
        for name, inserts in ((ORDERS.table, orders), (LINES.table, lines)):
            parents = {parent: txn[parent] for parent in (ORDERS.table, PRODUCTS)}
            parents["shop_customers"] = customers
            apply_layout = partial(arrange_batch, name)
            validate_and_append(
                txn, CATALOG[name], load_name, inserts, parents, arrange=apply_layout
            )
        append_lines_by_month(txn, warehouse)


def _compute_file_overlaps(shop: Snapshot) -> DataFrame:
    scans = (
        partial(measure_file_overlap, shop[name], columns)
        for name, columns in LOOKUP_COLUMNS.items()
    )
    overlaps = dict(zip(LOOKUP_COLUMNS, run_concurrently(shop.spark, *scans)))
    return union_with_source_label(overlaps, "table_name")
