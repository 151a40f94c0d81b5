"""Test plan properties not visible in results: predicate pushdown, column pruning and skew handling."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright.operators.balance import hot_keys
from tablewright.operators.combine import join_grouped
from tablewright.plans.categories import closure
from tablewright.plans.categories.sql import SUBTREE_SALES
from tablewright.plans.courses.reports import first_courses_wide
from tablewright.plans.sales import reports
from tablewright.plans.shop import orders, products
from tablewright.sources.reading import InputFolder
from tests.measuring import run_and_get_plan_nodes, get_max_shuffled_rows
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, executed_plan, settings

# Default adaptive query execution behavior, with size thresholds scaled down for the test data.
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (reports.customer_order_history, "EqualTo(customer_id,42)"),
        (reports.period_category_sales, "GreaterThanOrEqual(order_date,2025-04-01)"),
        (reports.prefecture_customer_sales, "EqualTo(prefecture,Torvane)"),
        (products.low_stock_products, "LessThanOrEqual(stock_qty,5)"),
        (products.search_products, "StringStartsWith(product_name,Folding)"),
        (orders.quarter_or_pending_orders, "EqualTo(order_status,pending)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample, job, pushed):
    assert pushed in executed_plan(job(spark, sample))


def test_monthly_report_prunes_columns_and_keeps_lines_on_probe_side(
    spark, larger_sample
):
    plan = executed_plan(reports.monthly_category_sales(spark, larger_sample))
    assert {
        re.sub(r":[^,]+|,0\)", "", read_schema)
        for read_schema in re.findall(r"struct<(.*)>", plan)
    } == {
        "order_id,product_id,quantity,unit_price",
        "order_id,order_date",
        "product_id,category_id",
        "category_id,category_name",
    }
    assert "BuildLeft" not in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.customer_order_history,
        reports.period_category_sales,
        reports.prefecture_customer_sales,
    ],
)
def test_selective_report_is_lazy_with_broadcast_and_shuffles_few_lines_without(
    spark, sample, job
):
    assert all("/shop_" in file for file in job(spark, sample).inputFiles())
    line_count = InputFolder(spark, sample)["shop_order_items"].count()
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            get_max_shuffled_rows(
                run_and_get_plan_nodes(job(spark, sample)), "quantity"
            )
            < line_count / 5
        )


def test_quarterly_report_uses_skew_join_for_hot_order_with_default_aqe(spark):
    lines_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) order_id",
        "hash(id) quantity",
        "id % 5 product_id",
        "1 unit_price",
    )
    tables = {
        "shop_order_items": lines_df,
        "shop_orders": spark.range(60_000).selectExpr(
            "id order_id", "DATE '2025-05' order_date"
        ),
        "shop_products": spark.range(5).selectExpr("id product_id", "id category_id"),
        "shop_categories": spark.range(5).selectExpr(
            "id category_id", "string(id) category_name"
        ),
    }
    with settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        report_df = reports.compute_period_sales(
            tables, reports.QUARTER_FIRST, reports.QUARTER_LAST
        )
        assert "skew=true" in executed_plan(report_df)


@pytest.mark.parametrize("hot_from", [2, 50_000])
def test_subtree_rollup_scans_lines_once_and_groups_by_integer_ids(
    spark, sample, monkeypatch, hot_from
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(closure, "hot_keys", partial(hot_keys, least_rows=hot_from))
    with settings(spark, NO_BROADCAST_CONF):
        rollup_df = closure.subtree_sales_rollup(spark, sample)
        plans.append(executed_plan(rollup_df))
        assert_matches_sql(rollup_df, sample, SUBTREE_SALES)
    (line_scan_plan,) = (plan for plan in plans if "shop_order_items" in plan)
    assert line_scan_plan.count("shop_order_items") == 1
    assert re.search(
        r"HashAggregate\(keys=\[order_id#\d+L, node#\d+L\]", line_scan_plan
    )


def test_first_courses_applies_window_group_limit_before_shuffle(spark, sample):
    plan = executed_plan(first_courses_wide(spark, sample))
    assert re.search(r"WindowGroupLimit.*3, Partial", plan)


def test_join_to_aggregate_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id"),
    )
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" not in executed_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in executed_plan(join_grouped(skewed_df, counts_df, "key"))
