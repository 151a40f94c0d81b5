"""Check that rows per task stay bounded under skew, with half of all order lines on one product."""

import pytest

from tablewright.operators import balance
from tablewright.plans.categories.closure import subtree_sales_rollup
from tablewright.plans.categories.sql import SUBTREE_SALES
from tablewright.plans.quality.references import discover_references
from tablewright.plans.sales import reports, summary
from tablewright.plans.sales import sql as sales_sql
from tablewright.plans.sales.upkeep import audit_sales_summary_drift
from tablewright.plans.shop.build import build_shop_warehouse
from tablewright.plans.shop.sql import LOADED_MONTHLY_SALES
from tablewright.plans.tuning.layouts import relayout_shop_reports
from tablewright.plans.tuning.sql import REPORT_TOTALS
from tests.measuring import run_and_get_plan_nodes, get_max_sorted_rows, written_steps
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    make_records,
    settings,
    write_tables,
)

TASK_ROWS = 500
LINE_COLUMNS = "order_id product_id quantity unit_price"


@pytest.fixture
def shop(spark, tmp_path, monkeypatch):
    lines = ((n, n // 3, n // 2 % 300 if n % 2 else 17) for n in range(6000))
    categories = ((n, f"c{n}", n // 4 or None) for n in range(1, 201))
    products = ((n, n % 3 + 1, n % 200 + 1) for n in range(295))
    data_dir = write_tables(
        tmp_path,
        shop_categories=make_records(
            "category_id category_name parent_id", *categories
        ),
        shop_customers=make_records("customer_id prefecture", (42, "Torvane")),
        shop_products=make_records("product_id category_id subcategory_id", *products),
        shop_orders=make_records(
            "order_id customer_id", *((n, 42) for n in range(1990))
        ),
        shop_order_items=make_records("order_item_id order_id product_id", *lines),
        order_changes=make_records(
            "entity change_op order_item_id", ("line", "delete", 4)
        ),
    )
    monkeypatch.setattr(balance, "ROWS_PER_TASK", TASK_ROWS, raising=False)
    with settings(spark, NO_BROADCAST_CONF):
        yield data_dir


def run(spark, job, shop, **options):
    """Run a job and return its result and all executed plan nodes, including those of its writes."""
    with written_steps() as plan_nodes:
        result_df = job(spark, shop, **options)
    return result_df, plan_nodes + run_and_get_plan_nodes(result_df)


def assert_lines_evenly_distributed(spark, job, shop, expected_sql):
    result_df, plan_nodes = run(spark, job, shop)
    assert get_max_sorted_rows(spark, plan_nodes, LINE_COLUMNS) < 2 * TASK_ROWS
    assert_matches_sql(result_df, shop, expected_sql)


def test_relayout_reports_task_size_is_bounded(spark, shop):
    assert_lines_evenly_distributed(spark, relayout_shop_reports, shop, REPORT_TOTALS)


def test_drift_audit_task_size_is_bounded(spark, shop):
    expected_sql = sales_sql.SALES_SUMMARY_DRIFT
    assert_lines_evenly_distributed(
        spark, audit_sales_summary_drift, shop, expected_sql
    )


def test_subtree_rollup_task_size_is_bounded(spark, shop):
    result_df, plan_nodes = run(spark, subtree_sales_rollup, shop)
    for columns in (LINE_COLUMNS, "order_id sales path"):
        assert get_max_sorted_rows(spark, plan_nodes, columns) < 2 * TASK_ROWS
    assert_matches_sql(result_df, shop, SUBTREE_SALES)


def test_warehouse_build_task_size_is_bounded(spark, shop):
    assert_lines_evenly_distributed(
        spark, build_shop_warehouse, shop, LOADED_MONTHLY_SALES
    )


def test_approximate_rollup_task_size_is_bounded(spark, shop):
    result_df, plan_nodes = run(spark, summary.estimate_sales_rollup, shop)
    assert get_max_sorted_rows(spark, plan_nodes, LINE_COLUMNS) < 2 * TASK_ROWS
    expected_sql = f"SELECT sum(total_sales)::BIGINT total_sales FROM ({sales_sql.MONTHLY_CATEGORY_SALES})"
    assert_matches_sql(
        result_df.filter("grain = 'all'").select("total_sales"), shop, expected_sql
    )


def test_materialized_summary_task_size_is_bounded(spark, shop):
    expected_sql = sales_sql.MONTHLY_CATEGORY_SALES
    assert_lines_evenly_distributed(
        spark, summary.materialize_sales_summary, shop, expected_sql
    )


def test_monthly_report_task_size_is_bounded(spark, shop):
    expected_sql = sales_sql.MONTHLY_CATEGORY_SALES
    assert_lines_evenly_distributed(
        spark, reports.monthly_category_sales, shop, expected_sql
    )


def test_reference_discovery_task_size_is_bounded(spark, shop):
    options = {"tables": ["shop_order_items"], "targets": ["shop_orders.order_id"]}
    result_df, plan_nodes = run(spark, discover_references, shop, **options)
    assert (
        get_max_sorted_rows(spark, plan_nodes, "source_name value count")
        < 2 * TASK_ROWS
    )
    assert sorted(result_df.collect()) == [
        ("shop_order_items.order_id", "shop_orders.order_id", 6000, 30, 1990, 1990),
        ("shop_order_items.product_id", "shop_orders.order_id", 6000, 0, 1990, 300),
    ]
