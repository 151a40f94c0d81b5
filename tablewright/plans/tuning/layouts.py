"""Rewrite shop tables so that frequent queries scan less data. Query results are unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import in_month
from tablewright.functions.money import yen_amount
from tablewright.operators.combine import union_with_source_label
from tablewright.operators.layout import (
    cluster_by_columns,
    compute_file_count,
    partition_by_column,
)
from tablewright.operators.selective import filter_by_keys
from tablewright.plans.sales import reports
from tablewright.plans.shop.orders import latest_orders
from tablewright.plans.shop.products import CATEGORY, MAX_PRICE, MIN_PRICE
from tablewright.plans.tuning.access_paths import store_access_paths
from tablewright.sources.reading import InputFolder, get_table_size_bytes
from tablewright.sources.warehouse import Warehouse

ORDER_MONTH = "order_month"
MONTH_OF_ORDER = "date_format(order_date, 'yyyy-MM')"


def relayout_shop_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the shop tables, write the four sales reports, and return row counts and totals."""
    with Warehouse(spark, output_dir).commit() as txn:
        store_access_paths(txn, InputFolder(spark, data_dir))
        results = {
            "monthly": reports.sort_monthly_report(reports.compute_monthly_sales(txn)),
            "history": reports.get_order_history(
                txn, reports.CUSTOMER_ID, reports.HISTORY_SINCE
            ),
            "period": reports.compute_period_sales(
                txn, reports.QUARTER_FIRST, reports.QUARTER_LAST
            ),
            "prefecture": reports.compute_prefecture_sales(txn, reports.PREFECTURE),
        }
        txn.replace_all({f"{name}_report": df for name, df in results.items()})

    def summarize_report(name: str) -> DataFrame:
        sales = F.zeroifnull(F.sum("subtotal" if name == "history" else "total_sales"))
        return txn[f"{name}_report"].agg(
            F.count("*").alias("row_count"), sales.alias("total_sales")
        )

    return union_with_source_label(
        {name: summarize_report(name) for name in results}, "report_name"
    )


def cluster_product_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: str = CATEGORY,
    min_price: int = MIN_PRICE,
    max_price: int = MAX_PRICE,
) -> DataFrame:
    """Cluster products by category, price and name, and query them by category and price range."""
    shop = InputFolder(spark, data_dir)
    cluster_columns = ["category_id", "unit_price", "product_name", "product_id"]
    products = _store_clustered(
        Warehouse(spark, output_dir), shop, "shop_products", cluster_columns
    )
    matching_categories = shop["shop_categories"].filter(
        F.col("category_name") == category
    )
    return (
        filter_by_keys(products, matching_categories, "category_id")
        .filter(F.col("unit_price").between(min_price, max_price))
        .select(
            "product_id",
            "product_name",
            "category_id",
            yen_amount("unit_price"),
            "stock_qty",
            "is_published",
        )
    )


def cluster_orders_by_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: int = 123,
) -> DataFrame:
    """Cluster orders by customer and date, and return one customer's orders, newest first."""
    warehouse = Warehouse(spark, output_dir)
    cluster_columns = ["customer_id", "order_date", "order_id"]
    _store_clustered(
        warehouse, InputFolder(spark, data_dir), "shop_orders", cluster_columns
    )
    return latest_orders(spark, warehouse.folder.path(), customer_id)


def partition_orders_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year_month: str = "2024-03",
    only_that_month: bool = False,
) -> DataFrame:
    """Write orders partitioned by month, and read only the ``year_month`` (``yyyy-MM``) partition.

    With ``only_that_month``, only that partition is overwritten and the others are left untouched.
    """
    orders = InputFolder(spark, data_dir)["shop_orders"]
    if only_that_month:
        orders = orders.filter(in_month(F.col("order_date"), year_month))
    orders_with_month = orders.withColumn(ORDER_MONTH, F.expr(MONTH_OF_ORDER))
    partitioned_df = partition_by_column(orders_with_month, ORDER_MONTH)
    with Warehouse(spark, output_dir).commit() as txn:
        if only_that_month:
            txn.replace_partitions(
                "shop_orders", partitioned_df, ORDER_MONTH, [year_month]
            )
        else:
            txn.replace("shop_orders", partitioned_df, ORDER_MONTH)
        txn.derive_partition("shop_orders", MONTH_OF_ORDER)
    return txn.read_partitions("shop_orders", ORDER_MONTH, [year_month]).drop(
        ORDER_MONTH
    )


def _store_clustered(
    warehouse: Warehouse, shop: InputFolder, name: str, cluster_columns: list[str]
) -> DataFrame:
    clustered_df = cluster_by_columns(
        shop[name],
        cluster_columns,
        compute_file_count(get_table_size_bytes(shop, name)),
    )
    return warehouse.store(name, clustered_df)
