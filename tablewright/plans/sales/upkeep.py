"""Incremental maintenance of the materialized monthly summary as orders and lines change.

Order counts are additive across whole orders, but not across lines or categories. The summary is
therefore the sum of signed contributions, one per order and category. A refresh logs the changes,
recomputes the contributions of the affected orders, and appends the delta from their previous
contributions. Only the summary partitions of changed months are rewritten, so the bytes written
scale with the batch size, regardless of its key distribution.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.dates import format_year_month
from tablewright.operators.change_log import current_rows, compact_log, log_changes
from tablewright.operators.changes import (
    ChangeTarget,
    latest_changes,
    merge_changes,
    with_initial_change_metadata,
)
from tablewright.operators.combine import is_broadcastable, union_distinct
from tablewright.operators.reduction import Selection
from tablewright.operators.summaries import apply_group_deltas, audit_summary_drift
from tablewright.operators.validation import (
    get_accepted_rows,
    quarantine_new,
    get_rejected_rows,
)
from tablewright.plans.sales.reports import (
    compute_monthly_sales,
    aggregate_sales_by_order_and_category,
    sum_by_month,
)
from tablewright.plans.sales.summary import SUMMARY, SUMMARY_KEY
from tablewright.plans.shop.changes import LINES, ORDERS, validate_changes
from tablewright.scratch import materialize_with_metrics
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.warehouse import Transaction, Warehouse

ORDER_DATES_LOG = ORDERS.ledger(SUMMARY)
ORDER_LINES_LOG = LINES.ledger(SUMMARY)
CONTRIBUTIONS = f"{SUMMARY}_contributions"
IS_CORRECTION = "is_correction"


def refresh_sales_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly summary from ``order_changes``.

    Only months whose totals change are rewritten. The first run also snapshots the required order
    and line data, and each run appends its changes to that, so a refresh is idempotent and safe to
    retry. To rebuild from a different export, run ``materialize_sales_summary``.
    """
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    initialize_summary(warehouse, shop)
    with warehouse.commit() as txn:
        apply_changes_to_summary(txn, shop, shop["order_changes"])
    return warehouse[SUMMARY]


def audit_sales_summary_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the groups in the stored summary that are stale given ``order_changes``."""
    shop = InputFolder(spark, data_dir)
    stored = Warehouse(spark, output_dir).store_once(
        SUMMARY, compute_monthly_sales(shop)
    )
    changes = get_accepted_rows(validate_changes(shop["order_changes"]))
    orders, lines = (
        merge_changes(target.rows(shop), latest_changes(changes, target), target.key)
        for target in (ORDERS, LINES)
    )
    dimensions = {name: shop[name] for name in ("shop_products", "shop_categories")}
    recomputed = compute_monthly_sales(
        {**dimensions, ORDERS.table: orders, LINES.table: lines}
    )
    labels = {"total_sales": "sales", "order_count": "orders"}
    return audit_summary_drift(stored, recomputed, SUMMARY_KEY, labels)


def sales_summary_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the summary and return per-order corrections since the last build or compaction.

    An order moved to another month appears twice: subtracted from the old and added to the new.
    """
    output_dir = Warehouse(spark, output_dir).folder.path()
    refresh_sales_summary(spark, data_dir, output_dir)
    return _compute_net_contributions(
        Warehouse(spark, output_dir)[CONTRIBUTIONS].filter(IS_CORRECTION)
    ).select(
        "order_id",
        format_year_month("month").alias("year_month"),
        "category_name",
        F.col("sales").alias("sales_change"),
        F.col("orders").alias("order_change"),
    )


def compact_sales_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the change logs and contributions, sorted by order ID, and rebuild the summary.

    Totals are unchanged. Run periodically so that later refreshes have fewer files to open.
    """
    with Warehouse(spark, output_dir).commit() as txn:
        logs = {
            ORDER_DATES_LOG: compact_log(txn[ORDER_DATES_LOG], ORDERS.key),
            ORDER_LINES_LOG: compact_log(txn[ORDER_LINES_LOG], LINES.key),
            CONTRIBUTIONS: _compute_net_contributions(txn[CONTRIBUTIONS]),
        }
        _store_summary(txn, {name: df.orderBy("order_id") for name, df in logs.items()})
    return txn[SUMMARY]


def initialize_summary(warehouse: Warehouse, shop: TableProvider) -> None:
    """Write the month-partitioned summary and its logs, unless they already exist."""
    if CONTRIBUTIONS in warehouse and warehouse.tables[SUMMARY].partition_by:
        return
    logs = {
        ORDER_DATES_LOG: with_initial_change_metadata(
            shop[ORDERS.table].select(ORDERS.key, "order_date")
        ),
        ORDER_LINES_LOG: with_initial_change_metadata(LINES.rows(shop)),
        CONTRIBUTIONS: _compute_contributions(shop),
    }
    with warehouse.commit() as txn:
        # Sorting within partitions avoids a shuffle and lets order ID lookups skip most pages.
        _store_summary(
            txn, {name: logs[name].sortWithinPartitions("order_id") for name in logs}
        )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Aggregate signed ``sales`` and ``orders`` into summary rows, dropping all-zero groups."""
    totals = sum_by_month(contributions, F.sum("orders").alias("order_count"))
    return totals.filter("total_sales <> 0 OR order_count <> 0")


def apply_summary_deltas(txn: Transaction, table_name: str, deltas: DataFrame) -> None:
    """Apply signed deltas to a stored summary, overwriting only the affected month partitions."""
    deltas, metrics = materialize_with_metrics(
        deltas, months=F.collect_set("year_month")
    )
    if months := list(metrics["months"]):
        stored = txn.read_partitions(table_name, "year_month", months)
        updated = apply_group_deltas(stored, deltas, SUMMARY_KEY, "order_count")
        txn.replace_partitions(
            table_name, _repartition_by_month(updated), "year_month", months
        )


def apply_changes_to_summary(
    txn: Transaction, shop: TableProvider, changes: DataFrame
) -> None:
    """Apply one batch of changes. Only products and categories are read from ``shop``."""
    validated = validate_changes(changes)

    def append_to_log(log_name: str, target: ChangeTarget) -> DataFrame:
        latest = latest_changes(get_accepted_rows(validated), target)
        return log_changes(txn, log_name, latest, target.key, home="order_id").select(
            "order_id"
        )

    *changed_order_ids, _ = run_concurrently(
        txn.spark,
        partial(append_to_log, ORDER_DATES_LOG, ORDERS),
        partial(append_to_log, ORDER_LINES_LOG, LINES),
        partial(
            quarantine_new,
            txn,
            "order_changes",
            get_rejected_rows(validated),
            "change_id",
        ),
    )
    affected_orders = Selection.of(union_distinct(changed_order_ids), "order_id")
    if affected_orders.count:
        corrections = _compute_corrections(txn, shop, affected_orders).withColumn(
            IS_CORRECTION, F.lit(True)
        )
        apply_summary_deltas(
            txn, SUMMARY, sum_contributions(txn.append(CONTRIBUTIONS, corrections))
        )


def _compute_corrections(
    txn: Transaction, shop: TableProvider, affected_orders: Selection
) -> DataFrame:
    """Return the affected orders' current contributions minus their stored contributions."""
    dates, lines, stored_contributions = (
        affected_orders.matching(txn[name], "order_id")
        for name in (ORDER_DATES_LOG, ORDER_LINES_LOG, CONTRIBUTIONS)
    )
    lines = current_rows(lines, LINES.key)
    products = shop["shop_products"]
    if not is_broadcastable(products):
        line_selection = Selection.of(lines, "product_id")
        lines = line_selection.rows
        products = line_selection.matching(products, "product_id")
    tables = {ORDERS.table: current_rows(dates, ORDERS.key), LINES.table: lines}
    tables |= {"shop_products": products, "shop_categories": shop["shop_categories"]}
    retractions = stored_contributions.withColumns(
        {name: -F.col(name) for name in ("sales", "orders")}
    )
    return _compute_net_contributions(
        _compute_contributions(tables).unionByName(retractions.drop(IS_CORRECTION))
    )


def _compute_contributions(shop: TableProvider) -> DataFrame:
    return aggregate_sales_by_order_and_category(shop).withColumn(
        "orders", F.lit(1).cast("bigint")
    )


def _compute_net_contributions(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("sales", "orders"))
    totals = contributions.groupBy("order_id", "category_name", "month").agg(*sums)
    return totals.filter("sales <> 0 OR orders <> 0")


def _store_summary(txn: Transaction, logs: dict[str, DataFrame]) -> None:
    def write_contributions_and_summary() -> None:
        baseline = logs[CONTRIBUTIONS].withColumn(IS_CORRECTION, F.lit(False))
        totals = sum_contributions(txn.replace(CONTRIBUTIONS, baseline))
        txn.replace(SUMMARY, _repartition_by_month(totals), "year_month")

    log_writes = (
        partial(txn.replace, name, logs[name])
        for name in (ORDER_DATES_LOG, ORDER_LINES_LOG)
    )
    run_concurrently(txn.spark, write_contributions_and_summary, *log_writes)


def _repartition_by_month(summary: DataFrame) -> DataFrame:
    """Repartition to write one file per month, using one task per core."""
    return summary.repartition(
        summary.sparkSession.sparkContext.defaultParallelism, "year_month"
    )
