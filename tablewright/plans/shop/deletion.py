"""Delete shop rows with ON DELETE CASCADE or RESTRICT semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.edits import (
    delete_where,
    on_delete_cascade,
    on_delete_restrict,
)
from tablewright.plans.sales.reports import compute_line_totals
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse


def delete_cancelled_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete cancelled orders, cascade to their lines, and return line totals per remaining order."""
    shop = InputFolder(spark, data_dir)
    orders = shop["shop_orders"]
    is_cancelled = F.col("order_status") == "cancelled"
    deleted_keys = orders.filter(is_cancelled).select("order_id")
    updated_tables = {
        "shop_orders": delete_where(orders, is_cancelled),
        "shop_order_items": on_delete_cascade(
            shop["shop_order_items"], "order_id", deleted_keys
        ),
    }
    with Warehouse(spark, output_dir).commit() as txn:
        txn.replace_all(updated_tables)
    headers = txn["shop_orders"].select("order_id", F.lit(True).alias("has_header"))
    return headers.join(
        compute_line_totals(txn["shop_order_items"]), "order_id", "full"
    ).fillna({"has_header": False, "line_count": 0, "line_total": 0})


def delete_unpublished_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete unpublished products unless an order line references them, and return each outcome."""
    shop = InputFolder(spark, data_dir)
    products = shop["shop_products"]
    unpublished = products.filter(~F.col("is_published"))
    deletion_results = on_delete_restrict(
        unpublished, shop["shop_order_items"], "product_id"
    ).select(
        "product_id",
        F.when(F.col("blocking_rows") > 0, "refused")
        .otherwise("deleted")
        .alias("outcome"),
        F.col("blocking_rows").alias("blocking_lines"),
    )
    with Warehouse(spark, output_dir).commit() as txn:
        outcomes = txn.replace("product_deletions", deletion_results)
        deleted = outcomes.filter(F.col("outcome") == "deleted")
        txn.replace("shop_products", products.join(deleted, "product_id", "left_anti"))
    return outcomes
