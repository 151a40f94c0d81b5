"""Merge and append the change feed into the stored order and order line tables.

A job's first run copies its source table into the warehouse; later runs update that copy.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import first_matching_label
from tablewright.functions.money import yen_amount
from tablewright.operators.changes import (
    VERSION,
    ChangeTarget,
    merge_changes,
    record_changes,
    with_initial_change_metadata,
)
from tablewright.operators.combine import get_min_row_per_key
from tablewright.operators.edits import apply_defaults
from tablewright.operators.keys import get_max_id, add_row_numbers
from tablewright.operators.selective import prefilter_by_batch_keys
from tablewright.operators.validation import (
    REJECT_REASON,
    get_accepted_rows,
    judge_rows,
    quarantine_new,
    get_rejected_rows,
)
from tablewright.plans.sales.order_lines import LINES_BY_MONTH, append_lines_by_month
from tablewright.plans.tuning.path_merge import merge_with_access_paths
from tablewright.sources.catalog import ORDER_CHANGES, SHOP_ORDERS
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Transaction, Warehouse

ORDERS = ChangeTarget(
    entity="order",
    table="shop_orders",
    key="order_id",
    values=("customer_id", "order_date", "order_status", "total_amount"),
)
LINES = ChangeTarget(
    entity="line",
    table="shop_order_items",
    key="order_item_id",
    values=("order_id", "product_id", "quantity", "unit_price"),
)

FEED_CLOSED_AT = datetime(2026, 2, 1)


def merge_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's order inserts, updates and deletes into the stored orders."""
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    initialize_merge_target(warehouse, ORDERS, shop[ORDERS.table])
    with warehouse.commit() as txn:
        apply_changes_to_table(txn, ORDERS, shop["order_changes"])
    return warehouse[ORDERS.table].select(ORDERS.key, *ORDERS.values, VERSION)


def append_priced_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new order lines with generated IDs and current product prices.

    Each appended line stores its ``change_id``, so retries are idempotent.
    """
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    inserts = get_feed_inserts(shop["order_changes"], LINES).distinct()
    max_id = get_max_id(warehouse.store_once(LINES.table, shop[LINES.table]), LINES.key)
    with warehouse.commit() as txn:
        txn.add_column(LINES.table, "change_id", LongType())
        already_appended = txn[LINES.table].dropna(subset="change_id")
        validated = _with_unit_prices(
            inserts.join(already_appended, "change_id", "left_anti"),
            shop["shop_products"],
        )
        priced_lines = get_accepted_rows(validated).select("change_id", *LINES.values)
        lines_with_ids = add_row_numbers(
            priced_lines, ["change_id"], LINES.key, after=max_id
        )
        run_concurrently(
            spark,
            partial(txn.append, LINES.table, lines_with_ids),
            partial(
                quarantine_new,
                txn,
                "line_inserts",
                get_rejected_rows(validated),
                "change_id",
            ),
        )
        append_lines_by_month(txn, warehouse)
    return (
        warehouse[LINES.table]
        .join(inserts, "change_id", "left_semi")
        .select(
            "change_id",
            LINES.key,
            "order_id",
            "product_id",
            "quantity",
            yen_amount("unit_price"),
        )
    )


def append_orders_with_defaults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append the feed's first insert for each new order, filling omitted columns with defaults.

    The feed omits ``created_at``, so it is set to ``load_time`` (the current time by default).
    """
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stored = warehouse.store_once(ORDERS.table, shop[ORDERS.table])
    inserts = get_feed_inserts(shop["order_changes"], ORDERS).dropna(subset=ORDERS.key)
    first_inserts = get_min_row_per_key(inserts, [ORDERS.key], ["change_id"]).select(
        ORDERS.key, *ORDERS.values
    )
    existing_keys = prefilter_by_batch_keys(
        stored.select(ORDERS.key), inserts, ORDERS.key
    )
    new_orders = first_inserts.join(existing_keys, ORDERS.key, "left_anti")
    with warehouse.commit() as txn:
        txn.append(
            ORDERS.table,
            apply_defaults(new_orders, SHOP_ORDERS, load_time or datetime.now()),
        )
        append_lines_by_month(txn, warehouse)
    return warehouse[ORDERS.table]


def month_end_order_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new orders, using its month-end close as the load time."""
    return append_orders_with_defaults(spark, data_dir, output_dir, FEED_CLOSED_AT)


def validate_changes(changes: DataFrame) -> DataFrame:
    """Set ``reject_reason`` on changes with a missing key or, except for deletes, a missing value."""
    return judge_rows(changes, ORDER_CHANGES.constraints)


def initialize_merge_target(
    warehouse: Warehouse, target: ChangeTarget, df: DataFrame
) -> None:
    """Store a table range-partitioned by key, unless it already has partitions or access paths."""
    with warehouse.commit() as txn:
        if target.table not in txn:
            txn.replace_in_ranges(target.table, df, target.key)
        if LINES_BY_MONTH in txn:
            txn.tie_to(LINES_BY_MONTH, ORDERS.table, LINES.table)
        else:
            txn.keep_in_ranges(target.table, df.schema, target.key)
        txn.add_column(target.table, VERSION, LongType())
        versions = with_initial_change_metadata(df.select(target.key))
        txn.keep_in_ranges(target.ledger(target.table), versions.schema, target.key)


def apply_changes_to_table(
    txn: Transaction, target: ChangeTarget, changes: DataFrame
) -> None:
    """Merge one batch into a stored table, rewriting only the partitions with changed rows.

    If the warehouse has access paths, rewrite only the affected files and maintain the paths.
    """
    validated = validate_changes(changes.filter(F.col("entity") == target.entity))
    latest, _ = run_concurrently(
        txn.spark,
        partial(
            record_changes,
            txn,
            target.ledger(target.table),
            get_accepted_rows(validated),
            target,
        ),
        partial(
            quarantine_new,
            txn,
            "order_changes",
            get_rejected_rows(validated),
            "change_id",
        ),
    )
    if LINES_BY_MONTH in txn:
        merge_with_access_paths(txn, target, latest)
    else:
        merge = partial(merge_changes, latest=latest, key=target.key)
        txn.rewrite_partitions(target.table, latest.select(target.key), merge)


def _with_unit_prices(inserts: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each new line's product ``unit_price`` and set ``reject_reason`` on invalid lines."""
    prices = products.select("product_id", "unit_price")
    reason = first_matching_label(
        {
            "order_id is missing": F.col("order_id").isNull(),
            "quantity is missing": F.col("quantity").isNull(),
            "product_id is not in shop_products": F.col("unit_price").isNull(),
        }
    )
    renamed_inserts = inserts.withColumnRenamed("unit_price", "offered_price")
    return renamed_inserts.join(prices, "product_id", "left").withColumn(
        REJECT_REASON, reason
    )


def get_feed_inserts(changes: DataFrame, target: ChangeTarget) -> DataFrame:
    """Return the change feed's inserts for the target table."""
    return changes.filter(
        (F.col("entity") == target.entity) & (F.col("change_op") == "insert")
    )
