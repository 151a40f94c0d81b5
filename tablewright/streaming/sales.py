"""Streaming jobs that incrementally maintain the monthly sales summary and order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.dates import month_start
from tablewright.functions.money import line_amount, yen_amount
from tablewright.operators.balance import find_frequent_keys, join_salted
from tablewright.operators.changes import VERSION
from tablewright.operators.combine import is_broadcastable, union_by_name
from tablewright.operators.reduction import Selection
from tablewright.plans.sales.summary import SUMMARY
from tablewright.plans.sales.upkeep import (
    apply_summary_deltas,
    apply_changes_to_summary,
    initialize_summary,
    sum_contributions,
)
from tablewright.plans.shop.changes import (
    LINES,
    apply_changes_to_table,
    initialize_merge_target,
)
from tablewright.scratch import materialize
from tablewright.sources.reading import InputFolder, TableProvider, create_inline_table
from tablewright.sources.warehouse import Transaction, Warehouse
from tablewright.streaming.increments import (
    DEFAULT_MICRO_BATCHES,
    start_micro_batch_query,
    deduplicate_stream,
    stream_table,
)

SUMMARY_SCHEMA = (
    "year_month string, category_name string, total_sales bigint, order_count bigint"
)
ARRIVED_SALES = "arrived_monthly_sales"

_HOT_PRODUCTS = "best_sellers"


def stream_sales_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Incrementally build the monthly sales summary from a stream of order lines."""
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    lines = stream_table(shop, "shop_order_items", warehouse, increments)
    if _HOT_PRODUCTS not in warehouse.marks and not is_broadcastable(
        shop["shop_products"]
    ):
        with warehouse.commit() as draft:
            draft.marks[_HOT_PRODUCTS] = find_frequent_keys(
                shop["shop_order_items"], "product_id"
            )
    hot_keys = warehouse.marks.get(_HOT_PRODUCTS, ())
    maintain_summary_from_lines(
        warehouse, shop, lines, best_sellers=hot_keys
    ).awaitTermination()
    return warehouse[ARRIVED_SALES]


def stream_sales_summary_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Update the monthly sales summary from a CDC stream of order and line changes."""
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    changes = stream_table(shop, "order_changes", warehouse, increments)
    maintain_summary_from_changes(warehouse, shop, changes).awaitTermination()
    return warehouse[SUMMARY]


def stream_line_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Update the stored order lines from a CDC stream."""
    shop = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    changes = stream_table(shop, "order_changes", warehouse, increments)
    maintain_lines(warehouse, shop, changes).awaitTermination()
    lines = warehouse[LINES.table].select(LINES.key, *LINES.values, VERSION)
    return lines.withColumn("unit_price", yen_amount("unit_price"))


def maintain_summary_from_lines(
    warehouse: Warehouse,
    shop: TableProvider,
    lines: DataFrame,
    interval: str | None = None,
    best_sellers: Sequence[int] = (),
) -> StreamingQuery:
    """Aggregate incoming order lines into ``arrived_monthly_sales``; the other tables are static.

    A stream-static join adds each line's category. Spark's state store tracks the orders already
    counted per category, so an order whose lines arrive months apart still counts once, and a
    late line costs one lookup. Each micro-batch rewrites only the affected month partitions.
    ``best_sellers`` lists the hot product IDs to salt in that join to reduce skew.
    """
    empty_summary = create_inline_table(warehouse.spark, [], SUMMARY_SCHEMA)
    warehouse.store_once(ARRIVED_SALES, empty_summary, "year_month")
    key = ["order_id", "category_name"]
    enriched_lines = _with_category_names(lines, shop, best_sellers)
    amounts = enriched_lines.select(*key, line_amount().alias("sales"))
    distinct_orders = deduplicate_stream(enriched_lines.select(key)).withColumn(
        "orders", F.lit(1)
    )
    order_months = shop["shop_orders"].select(
        "order_id", month_start("order_date").alias("month")
    )

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        aggregates = F.sum("sales").alias("sales"), F.count("orders").alias("orders")
        sales = Selection.of(batch_df.groupBy(key).agg(*aggregates), "order_id")
        sales_with_month = sales.rows.join(
            sales.sift(order_months, "order_id"), "order_id"
        )
        apply_summary_deltas(draft, ARRIVED_SALES, sum_contributions(sales_with_month))

    events = union_by_name([amounts, distinct_orders])
    return start_micro_batch_query(
        events, warehouse, "summary_from_lines", process_batch, interval
    )


def maintain_summary_from_changes(
    warehouse: Warehouse,
    shop: TableProvider,
    changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize the summary from ``shop`` and apply changes, which may arrive out of order."""
    initialize_summary(warehouse, shop)

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        apply_changes_to_summary(draft, shop, batch_df)

    return start_micro_batch_query(
        changes, warehouse, "summary_from_changes", process_batch, interval
    )


def maintain_lines(
    warehouse: Warehouse,
    shop: TableProvider,
    changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge changes, which may arrive out of order, into a copy of the shop's order lines."""
    initialize_merge_target(warehouse, LINES, shop[LINES.table])

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        apply_changes_to_table(draft, LINES, batch_df)

    return start_micro_batch_query(
        changes, warehouse, "line_changes", process_batch, interval
    )


def _with_category_names(
    lines: DataFrame, shop: TableProvider, best_sellers: Sequence[int]
) -> DataFrame:
    products = shop["shop_products"].select("product_id", "category_id")
    categories = shop["shop_categories"].select("category_id", "category_name")
    if is_broadcastable(products) and is_broadcastable(categories):
        return lines.join(products, "product_id").join(categories, "category_id")
    product_categories = materialize(
        products.join(categories, "category_id").drop("category_id")
    )
    return join_salted(
        lines, product_categories, "product_id", best_sellers, salt="order_item_id"
    )
