"""Bucket orders and their lines by ``order_id``, and keep them colocated as they change.

Joining orders to lines then needs no shuffle. The exception is a skewed order, large enough to make
its bucket's task a straggler: these are listed in ``bulk_orders`` and aggregated separately.
"""

from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import null_as_false
from tablewright.functions.dates import format_year_month, local_timestamp, month_start
from tablewright.operators.balance import hot_keys, split_by_hot_keys
from tablewright.operators.change_log import current_rows, compact_log, log_changes
from tablewright.operators.changes import (
    ChangeTarget,
    latest_changes,
    with_initial_change_metadata,
)
from tablewright.operators.combine import union_by_name
from tablewright.operators.layout import compute_file_count
from tablewright.operators.validation import (
    get_accepted_rows,
    quarantine_new,
    get_rejected_rows,
)
from tablewright.plans.sales.reports import compute_line_totals
from tablewright.plans.shop.changes import LINES, ORDERS, validate_changes
from tablewright.sources.buckets import bucket_by_key, read_bucketed
from tablewright.sources.reading import InputFolder, get_table_size_bytes
from tablewright.sources.warehouse import Transaction, Snapshot, Warehouse

SKEWED_ORDERS = "bulk_orders"
ORDER_LOG = "shop_orders_log"
LINE_LOG = "shop_order_items_log"
MATCHED_MONTHS = "matched_months"
SECOND_INCREMENT = datetime(2026, 1, 11)
THIRD_INCREMENT = datetime(2026, 1, 21)

_LOGS = {ORDER_LOG: ORDERS, LINE_LOG: LINES}
_LAST_INCREMENT = "layout_increment"


def colocate_orders_and_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders and lines bucketed by ``order_id``, and return line totals per order.

    Rows that other jobs append to the two tables go into the same buckets.
    """
    shop = InputFolder(spark, data_dir)
    with Warehouse(spark, output_dir).commit() as txn:
        tables = {name: shop[name] for name in (ORDERS.table, LINES.table)}
        _store_bucketed(txn, tables, get_table_size_bytes(shop, LINES.table))
    return compute_colocated_order_totals(txn)


def compute_colocated_order_totals(warehouse: Snapshot) -> DataFrame:
    """Return the line count and total of each stored order that has lines, via a bucketed join."""
    return _with_totals(
        read_bucketed(warehouse, ORDERS.table),
        _split_skewed_lines(warehouse, LINES.table),
    )


def maintain_shop_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_from: datetime = SECOND_INCREMENT,
    third_from: datetime = THIRD_INCREMENT,
) -> DataFrame:
    """Colocate orders and lines, apply ``order_changes`` in three increments, and report on each.

    The report summarizes matched orders and lines per month, before the changes and after each
    increment. Each increment is committed together with its report rows, and reruns are idempotent.
    Late-arriving changes first seen in a rerun are applied and appear in the latest state.
    """
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    _initialize_logs(warehouse, shop)
    cutoff_filters = [_is_before(cutoff) for cutoff in (second_from, third_from)]
    periods = pairwise([F.lit(False), F.lit(False), *cutoff_filters, F.lit(True)])
    for increment_no, (before_start, before_end) in enumerate(periods):
        with warehouse.commit() as txn:
            if increment_no:
                apply_changes_in_buckets(
                    txn, shop["order_changes"].filter(before_end & ~before_start)
                )
            last_recorded = txn.marks.get(_LAST_INCREMENT, -1)
            if increment_no > last_recorded or txn.tables != warehouse.tables:
                _record_state(txn, max(increment_no, last_recorded))
    return warehouse[MATCHED_MONTHS]


def add_layout_increment(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Apply one batch of ``order_changes`` to colocated orders and lines, and return order totals.

    The first run also loads the two base tables; later runs read only the changes.
    """
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    _initialize_logs(warehouse, shop)
    with warehouse.commit() as txn:
        apply_changes_in_buckets(txn, shop["order_changes"])
    return compute_current_order_totals(warehouse)


def compact_shop_layout(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the order and line change logs into one folder each, and return order totals.

    The current rows are unchanged. The bucket count and the list of skewed orders are recomputed.
    """
    with Warehouse(spark, output_dir).commit() as txn:
        logs = {
            name: compact_log(txn[name], target.key) for name, target in _LOGS.items()
        }
        _store_bucketed(txn, logs, get_table_size_bytes(txn, LINE_LOG))
    return compute_current_order_totals(txn)


def apply_changes_in_buckets(txn: Transaction, changes: DataFrame) -> None:
    """Append the latest valid change per key to the bucketed logs, and quarantine invalid ones."""
    validated_df = validate_changes(changes)

    def append_to_log(name: str, target: ChangeTarget) -> None:
        latest = latest_changes(get_accepted_rows(validated_df), target)
        entries = log_changes(txn, name, latest, target.key, home="order_id")
        if target == LINES:
            new_skewed_keys = hot_keys(entries, "order_id").join(
                txn[SKEWED_ORDERS], "order_id", "left_anti"
            )
            txn.append(SKEWED_ORDERS, new_skewed_keys)

    run_concurrently(
        txn.spark,
        *(partial(append_to_log, name, target) for name, target in _LOGS.items()),
        partial(
            quarantine_new,
            txn,
            "order_changes",
            get_rejected_rows(validated_df),
            "change_id",
        ),
    )


def read_current_orders(warehouse: Snapshot) -> DataFrame:
    """Read the orders with all increments applied, still partitioned by ``order_id``."""
    return current_rows(read_bucketed(warehouse, ORDER_LOG), ORDERS.key)


def read_current_lines(warehouse: Snapshot) -> DataFrame:
    """Read the lines with all increments applied, partitioned like `read_current_orders`."""
    return current_rows(read_bucketed(warehouse, LINE_LOG), "order_id", LINES.key)


def compute_current_order_totals(warehouse: Snapshot) -> DataFrame:
    """Return the line count and total of each order in `read_current_orders` that has lines."""
    non_skewed, *skewed = _split_skewed_lines(warehouse, LINE_LOG)
    lines = [current_rows(non_skewed, "order_id", LINES.key)]
    lines += [current_rows(entries, LINES.key) for entries in skewed]
    return _with_totals(read_current_orders(warehouse), lines)


def _is_before(cutoff: datetime) -> Column:
    return null_as_false(F.col("changed_at") < local_timestamp(cutoff))


def _initialize_logs(warehouse: Warehouse, shop: InputFolder) -> None:
    if LINE_LOG not in warehouse:
        with warehouse.commit() as txn:
            logs = {
                name: with_initial_change_metadata(shop[target.table])
                for name, target in _LOGS.items()
            }
            _store_bucketed(txn, logs, get_table_size_bytes(shop, LINES.table))


def _store_bucketed(
    txn: Transaction, tables: dict[str, DataFrame], line_bytes: int
) -> None:
    """Write ``tables`` (orders first, lines second) bucketed, and record the skewed orders."""
    (_, lines), num_buckets = tables.values(), compute_file_count(line_bytes)
    run_concurrently(
        txn.spark,
        *(
            partial(bucket_by_key, txn, *table, "order_id", num_buckets)
            for table in tables.items()
        ),
        lambda: txn.replace(SKEWED_ORDERS, hot_keys(lines, "order_id")),
    )


def _split_skewed_lines(warehouse: Snapshot, lines: str) -> list[DataFrame]:
    """Return the bucketed lines of non-skewed orders, then the lines of skewed orders, if any."""
    skewed_keys = warehouse[SKEWED_ORDERS]
    if skewed_keys.isEmpty():
        return [read_bucketed(warehouse, lines)]
    non_skewed, _ = split_by_hot_keys(read_bucketed(warehouse, lines), skewed_keys)
    # Read skewed orders without bucketing, so that their files are split across many tasks.
    _, skewed = split_by_hot_keys(warehouse[lines], skewed_keys)
    return [non_skewed, skewed]


def _with_totals(headers: DataFrame, lines: list[DataFrame]) -> DataFrame:
    orders = headers.select("order_id", "customer_id", "order_date").hint("merge")
    return union_by_name(
        orders.join(compute_line_totals(df), "order_id") for df in lines
    )


def _record_state(txn: Transaction, number: int) -> None:
    sums = (F.sum(column).alias(column) for column in ("line_count", "line_total"))
    monthly = compute_current_order_totals(txn).groupBy(
        month_start("order_date").alias("month")
    )
    monthly = monthly.agg(F.count("*").alias("order_count"), *sums)
    report_df = monthly.select(
        F.lit(number).alias("increment_no"),
        format_year_month("month").alias("year_month"),
        *monthly.columns[1:],
    )
    txn.replace_partitions(MATCHED_MONTHS, report_df, "increment_no", [number])
    txn.marks[_LAST_INCREMENT] = number
