"""Materialized summary tables that serve sales reports without scanning order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.profile import (
    DISTINCT_SKETCH_BITS,
    table_row_counts,
    table_sizes,
)
from tablewright.plans.sales.reports import (
    sort_monthly_report,
    compute_monthly_sales,
    aggregate_sales_by_order_and_category,
    sum_by_month,
)
from tablewright.sources.reading import InputFolder, list_data_files
from tablewright.sources.warehouse import Warehouse

SUMMARY = "monthly_category_sales"
SUMMARY_KEY = ("year_month", "category_name")
DETAIL_TABLES = ("shop_order_items", "shop_orders", "shop_products", "shop_categories")


def materialize_sales_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize monthly category sales and return the report from that table alone.

    ``summary_footprint`` records the row counts and byte sizes of the summary and detail tables.
    """
    shop = InputFolder(spark, data_dir)
    with Warehouse(spark, output_dir).commit() as txn:
        summary = txn.replace(SUMMARY, compute_monthly_sales(shop))
        providers = {SUMMARY: txn, **dict.fromkeys(DETAIL_TABLES, shop)}
        row_counts = table_row_counts(
            {name: provider[name] for name, provider in providers.items()}
        )
        files = {
            name: list_data_files(spark, provider.paths(name))
            for name, provider in providers.items()
        }
        txn.replace(
            "summary_footprint", row_counts.join(table_sizes(files), "table_name")
        )
    return sort_monthly_report(summary)


def estimate_sales_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return exact sales and approximate distinct orders by month, year, category and overall.

    Distinct counts are not additive because an order can span categories. The summary therefore
    stores a HyperLogLog sketch of order ids per month and category, and the rollup merges them.
    """
    order_sketch = F.hll_sketch_agg("order_id", DISTINCT_SKETCH_BITS).alias(
        "order_sketch"
    )
    monthly_sketches = sum_by_month(
        aggregate_sales_by_order_and_category(InputFolder(spark, data_dir)),
        order_sketch,
    )
    summary = Warehouse(spark, output_dir).store(
        "monthly_sales_sketches", monthly_sketches
    )
    labels_by_grain = {
        "month": F.col("year_month"),
        "year": F.substring_index("year_month", "-", 1),
        "category": F.col("category_name"),
        "all": F.lit("all"),
    }
    groups = F.map_from_arrays(
        F.lit(list(labels_by_grain)), F.array(*labels_by_grain.values())
    )
    return (
        summary.select(F.explode(groups).alias("grain", "group_label"), "*")
        .groupBy("grain", "group_label")
        .agg(
            F.sum("total_sales").alias("total_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias(
                "order_estimate"
            ),
        )
    )
