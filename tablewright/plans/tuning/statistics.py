"""Statistics for the shop tables: row counts, value distributions and storage size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import in_month
from tablewright.functions.text import concat_label
from tablewright.operators import profile
from tablewright.operators.combine import union_by_name, union_with_source_label
from tablewright.plans.sales import reports
from tablewright.plans.shop.products import (
    LOW_STOCK_THRESHOLD,
    MAX_PRICE,
    MIN_PRICE,
    is_low_stock,
)
from tablewright.sources.catalog import SHOP
from tablewright.sources.reading import InputFolder, TableProvider, list_data_files
from tablewright.sources.warehouse import Warehouse

LOOKUP_COLUMNS = {
    "shop_order_items": ["product_id", "order_id"],
    "shop_orders": ["customer_id", "order_status"],
    "shop_customers": ["prefecture"],
    "shop_products": ["category_id"],
}
RANGE_COLUMNS = {
    "shop_order_items": ["unit_price"],
    "shop_orders": ["total_amount", "unix_date(order_date) AS order_date"],
    "shop_products": ["unit_price", "stock_qty"],
}


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each shop table."""
    shop = InputFolder(spark, data_dir)
    counts = profile.table_row_counts({spec.name: shop[spec.name] for spec in SHOP})
    return counts.orderBy("table_name")


def table_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop table's file count, bytes and human-readable size, largest first."""
    shop = InputFolder(spark, data_dir)
    files = {spec.name: list_data_files(spark, shop.paths(spec.name)) for spec in SHOP}
    return profile.table_sizes(files)


def profile_shop_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store exact row, null and distinct counts and min/max values for every shop column."""
    shop = InputFolder(spark, data_dir)
    profiles = {spec.name: profile.profile_columns(shop[spec.name]) for spec in SHOP}
    statistics = union_with_source_label(profiles, "table_name")
    return Warehouse(spark, output_dir).store("column_statistics", statistics)


def estimate_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every shop column without shuffling its values."""
    return estimate_shop_cardinalities(InputFolder(spark, data_dir))


def estimate_shop_cardinalities(shop: TableProvider) -> DataFrame:
    estimates = {spec.name: profile.estimate_distinct(shop[spec.name]) for spec in SHOP}
    return union_with_source_label(estimates, "table_name")


def estimate_common_values(
    spark: SparkSession, data_dir: str, least_share: float = 0.0075
) -> DataFrame:
    """Estimate the most frequent values of the shop's filter columns and join keys.

    At the default threshold, a value in 1% of the rows is always reported, and a value in less than
    0.5% never is.
    """
    shop = InputFolder(spark, data_dir)
    return _qualify_columns(
        {
            name: profile.estimate_frequent(shop[name].select(columns), least_share)
            for name, columns in LOOKUP_COLUMNS.items()
        }
    )


def estimate_histogram_bounds(
    spark: SparkSession, data_dir: str, buckets: int = 100
) -> DataFrame:
    """Estimate equi-depth histograms of the range columns. Dates are days since the Unix epoch."""
    shop = InputFolder(spark, data_dir)
    return _qualify_columns(
        {
            name: profile.estimate_quantiles(shop[name].selectExpr(*columns), buckets)
            for name, columns in RANGE_COLUMNS.items()
        }
    )


def profile_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of its table's rows that each common filter predicate matches.

    A small fraction favors a data-skipping layout; a large one favors a summary table.
    """
    shop = InputFolder(spark, data_dir)
    order_date = F.col("order_date")
    matches_customer = F.col("customer_id") == reports.CUSTOMER_ID
    predicates = {
        "shop_orders": {
            "customer_since": matches_customer & (order_date >= reports.HISTORY_SINCE),
            "quarter": order_date.between(reports.QUARTER_FIRST, reports.QUARTER_LAST),
            "month": in_month(order_date, "2024-03"),
            "pending": F.col("order_status") == "pending",
        },
        "shop_customers": {"prefecture": F.col("prefecture") == reports.PREFECTURE},
        "shop_products": {
            "published": F.col("is_published"),
            "low_stock": is_low_stock(LOW_STOCK_THRESHOLD),
            "price_band": F.col("unit_price").between(MIN_PRICE, MAX_PRICE),
        },
    }
    return union_by_name(
        profile.profile_selectivity(shop[name], conditions)
        for name, conditions in predicates.items()
    )


def _qualify_columns(stats_by_table: dict[str, DataFrame]) -> DataFrame:
    qualified_name = concat_label(F.col("table_name"), ".", F.col("column_name"))
    combined_df = union_with_source_label(stats_by_table, "table_name")
    return combined_df.withColumn("column_name", qualified_name).drop("table_name")
