"""Queries and aggregations over order headers, and orders with their lines nested as JSON."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import in_month, month_start
from tablewright.functions.money import yen_amount
from tablewright.operators.lists import nest_as_json
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse

NESTED_LINES_TYPE = "array<struct<order_item_id: bigint, product_id: bigint, quantity: int, unit_price: bigint>>"


def latest_orders(
    spark: SparkSession, data_dir: str, customer_id: int = 123
) -> DataFrame:
    """Return all orders for a customer, newest first."""
    orders = InputFolder(spark, data_dir)["shop_orders"]
    return orders.filter(F.col("customer_id") == customer_id).orderBy(
        F.desc("order_date")
    )


def orders_of_month(
    spark: SparkSession, data_dir: str, year_month: str = "2024-03"
) -> DataFrame:
    """Return the orders in a ``yyyy-MM`` month, filtering by date range to allow data skipping."""
    orders = InputFolder(spark, data_dir)["shop_orders"]
    return orders.filter(in_month(F.col("order_date"), year_month))


def quarter_or_pending_orders(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2024, 3, 31),
) -> DataFrame:
    """Return orders dated from ``first`` to ``last`` or still pending, once even if both apply."""
    return InputFolder(spark, data_dir)["shop_orders"].filter(
        F.col("order_date").between(first, last) | (F.col("order_status") == "pending")
    )


def sales_by_period(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2025, 12, 31),
) -> DataFrame:
    """Return daily order counts and ``total_amount`` sums, along with their monthly rollups."""
    daily_totals = (
        InputFolder(spark, data_dir)["shop_orders"]
        .filter(F.col("order_date").between(first, last))
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("sales"))
    )
    periods = F.create_map(
        F.lit("day"), "order_date", F.lit("month"), month_start("order_date")
    )
    return (
        daily_totals.select(
            F.explode(periods).alias("grain", "period_start"), "orders", "sales"
        )
        .groupBy("grain", "period_start")
        .agg(F.sum("orders").alias("order_count"), F.sum("sales").alias("total_sales"))
    )


def nest_order_lines_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each order with its lines as a JSON array, and total the lines from the stored JSON."""
    shop = InputFolder(spark, data_dir)
    lines = shop["shop_order_items"].withColumn("unit_price", yen_amount("unit_price"))
    nested = nest_as_json(
        shop["shop_orders"], lines, "order_id", "order_item_id", "lines_json"
    )
    stored = Warehouse(spark, output_dir).store("nested_orders", nested)
    total = F.aggregate(
        "lines",
        F.lit(0).cast("bigint"),
        lambda acc, line: acc + line.quantity * line.unit_price,
    )
    return stored.withColumn(
        "lines", F.from_json("lines_json", NESTED_LINES_TYPE, {"mode": "FAILFAST"})
    ).select(
        "order_id",
        "order_date",
        "lines_json",
        F.size("lines").cast("bigint").alias("line_count"),
        total.alias("line_total"),
    )
