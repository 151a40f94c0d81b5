"""Sales reports. All order statuses are included, and revenue uses the price on each order line.

Selective reports use each filtered table to prefilter the next, so few irrelevant lines are
shuffled. When the shop tables have optimized access paths, few irrelevant lines are scanned either.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import format_year_month, month_start
from tablewright.functions.money import line_amount, yen_amount
from tablewright.operators.balance import join_evenly
from tablewright.operators.combine import join_snowflake, is_broadcastable
from tablewright.operators.reduction import join_with_prefilter
from tablewright.plans.sales.order_lines import (
    join_lines_by_order_id,
    join_lines_for_period,
)
from tablewright.sources.reading import InputFolder, TableProvider

# Default report parameters.
CUSTOMER_ID = 42
HISTORY_SINCE = date(2025, 1, 1)
QUARTER_FIRST = date(2025, 4, 1)
QUARTER_LAST = date(2025, 6, 30)
PREFECTURE = "Torvane"


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct orders per month and category name, top category first."""
    return sort_monthly_report(compute_monthly_sales(InputFolder(spark, data_dir)))


def customer_order_history(
    spark: SparkSession,
    data_dir: str,
    customer_id: int = CUSTOMER_ID,
    since: date = HISTORY_SINCE,
) -> DataFrame:
    """Return a customer's order lines on or after ``since``, newest first."""
    return get_order_history(InputFolder(spark, data_dir), customer_id, since)


def period_category_sales(
    spark: SparkSession,
    data_dir: str,
    first: date = QUARTER_FIRST,
    last: date = QUARTER_LAST,
) -> DataFrame:
    """Return revenue and distinct orders per category name for an inclusive date range."""
    return compute_period_sales(InputFolder(spark, data_dir), first, last)


def prefecture_customer_sales(
    spark: SparkSession,
    data_dir: str,
    prefecture: str = PREFECTURE,
    distinct_orders: bool = False,
) -> DataFrame:
    """Return purchase count and revenue per customer in a prefecture, highest revenue first.

    ``order_count`` counts order lines, unless ``distinct_orders`` is set.
    """
    return compute_prefecture_sales(
        InputFolder(spark, data_dir), prefecture, distinct_orders
    )


def order_line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per line whose order, customer, product and category exist."""
    shop = InputFolder(spark, data_dir)
    orders = shop["shop_orders"].select("order_id", "order_date", "customer_id")
    customers = shop["shop_customers"].select(
        "customer_id", "customer_name", "prefecture"
    )
    current_price = F.col("unit_price").alias("current_price")
    lines = _join_categories(
        shop["shop_order_items"], shop, "product_name", current_price
    )
    return join_snowflake(lines, "order_id", orders, "customer_id", customers).select(
        "order_item_id",
        "order_id",
        "order_date",
        "customer_name",
        "prefecture",
        "product_name",
        "category_name",
        "quantity",
        yen_amount("unit_price"),
        yen_amount("current_price"),
        line_amount().alias("subtotal"),
    )


def aggregate_sales_by_order_and_category(shop: TableProvider) -> DataFrame:
    """Return ``sales`` per order and ``category_name``, with the order's ``month``.

    Counting a category's rows gives its distinct order count. Lines are pre-aggregated before the
    join to orders, so even a very large order contributes only a few rows to that join.
    """
    sales = (
        _join_categories(shop["shop_order_items"], shop)
        .groupBy("order_id", "category_name")
        .agg(F.sum(line_amount()).alias("sales"))
    )
    order_months = shop["shop_orders"].select(
        "order_id", month_start("order_date").alias("month")
    )
    return sales.join(order_months, "order_id")


def sum_by_month(order_sales: DataFrame, *measures: Column) -> DataFrame:
    """Roll up order sales to ``total_sales`` and ``measures`` per month and category.

    ``order_sales`` is the output of `aggregate_sales_by_order_and_category`.
    """
    totals = order_sales.groupBy("month", "category_name").agg(
        F.sum("sales").alias("total_sales"), *measures
    )
    return totals.select(
        format_year_month("month").alias("year_month"), *totals.columns[1:]
    )


def compute_monthly_sales(shop: TableProvider) -> DataFrame:
    """Compute the unsorted rows of the monthly report."""
    return sum_by_month(
        aggregate_sales_by_order_and_category(shop), F.count("*").alias("order_count")
    )


def sort_monthly_report(monthly_sales: DataFrame) -> DataFrame:
    return monthly_sales.orderBy("year_month", F.desc("total_sales"))


def get_customer_orders(
    shop: TableProvider, customer_id: int, since: date
) -> DataFrame:
    predicate = (F.col("customer_id") == customer_id) & (F.col("order_date") >= since)
    return shop["shop_orders"].filter(predicate).select("order_id", "order_date")


def get_orders_between(shop: TableProvider, first: date, last: date) -> DataFrame:
    predicate = F.col("order_date").between(first, last)
    return shop["shop_orders"].filter(predicate).select("order_id", "order_date")


def with_product_names(lines: DataFrame, shop: TableProvider) -> DataFrame:
    """Inner join a small set of lines to product names without shuffling the product table."""
    product_names = shop["shop_products"].select("product_id", "product_name")
    if is_broadcastable(product_names):
        return lines.join(product_names, "product_id")
    return join_with_prefilter(product_names, lines, "product_id")


def get_order_history(shop: TableProvider, customer_id: int, since: date) -> DataFrame:
    customer_lines = join_lines_by_order_id(
        shop, get_customer_orders(shop, customer_id, since)
    )
    history = with_product_names(customer_lines, shop).select(
        "order_id",
        "order_date",
        "product_name",
        "quantity",
        yen_amount("unit_price"),
        line_amount().alias("subtotal"),
    )
    # A global sort reads its input twice, first to sample range boundaries. Rebalancing avoids
    # rescanning the lines.
    return history.hint("rebalance").orderBy(F.desc("order_date"), "order_id")


def compute_period_sales(shop: TableProvider, first: date, last: date) -> DataFrame:
    lines = join_lines_for_period(shop, get_orders_between(shop, first, last))
    # A distinct count on the join key would reuse the join's partitioning and stop Spark from
    # splitting a large order's skewed partition. The bitwise complement has the same cardinality.
    order_count = F.count_distinct(F.bitwise_not("order_id"))
    return (
        _join_categories(lines, shop)
        .groupBy("category_name")
        .agg(
            F.sum(line_amount()).alias("total_sales"), order_count.alias("order_count")
        )
        .orderBy(F.desc("total_sales"))
    )


def compute_prefecture_sales(
    shop: TableProvider, prefecture: str, distinct_orders: bool = False
) -> DataFrame:
    customers = (
        shop["shop_customers"]
        .filter(F.col("prefecture") == prefecture)
        .select("customer_id", "customer_name")
    )
    all_orders = shop["shop_orders"].select("order_id", "customer_id")
    orders = join_with_prefilter(
        all_orders, customers.select("customer_id"), "customer_id", "left_semi"
    )
    order_count = F.count_distinct("order_id") if distinct_orders else F.count("*")
    totals = (
        join_with_prefilter(shop["shop_order_items"], orders, "order_id")
        .groupBy("customer_id")
        .agg(
            order_count.alias("order_count"), F.sum(line_amount()).alias("total_sales")
        )
    )
    return customers.join(totals, "customer_id").orderBy(F.desc("total_sales"))


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``line_total`` per ``order_id``."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(line_amount()).alias("line_total")
    )


def _join_categories(
    lines: DataFrame, shop: TableProvider, *product_columns: str | Column
) -> DataFrame:
    """Inner join products and categories to add ``category_name`` and ``product_columns``."""
    products = shop["shop_products"].select(
        "product_id", "category_id", *product_columns
    )
    categories = shop["shop_categories"].select("category_id", "category_name")
    salted_join = partial(join_evenly, salt="order_item_id")
    return join_snowflake(
        lines, "product_id", products, "category_id", categories, salted_join
    )
