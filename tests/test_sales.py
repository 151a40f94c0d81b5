from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tablewright.plans.sales import reports, sql, summary, upkeep
from tablewright.plans.shop.changes import merge_order_changes
from tablewright.sources.folder import Folder
from tablewright.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_CONF,
    Stop,
    assert_matches_sql,
    to_multiset,
    make_records,
    run_sql,
    settings,
    inject_failure_at_call,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def small_shop(tmp_path):
    """Write three orders in three months, plus a change that moves February's only order to April."""
    return write_tables(
        tmp_path,
        shop_categories=make_records(
            "category_id category_name", (1, "Toys"), (2, "Toys")
        ),
        shop_customers=make_records("customer_id prefecture", (1, "North")),
        shop_products=make_records("product_id category_id", (1, 1), (2, 2)),
        shop_orders=make_records(
            "order_id order_date", *((n, date(2025, n, 9)) for n in (1, 2, 3))
        ),
        shop_order_items=make_records(
            "order_item_id order_id product_id unit_price",
            (1, 1, 1, Decimal(10)),
            (2, 1, 2, Decimal(20)),
            (3, 2, 1, Decimal(40)),
            (4, 3, 1, Decimal(80)),
        ),
        order_changes=make_records(
            "entity change_op order_id order_date",
            ("order", "update", 2, date(2025, 4, 1)),
        ),
    )


@pytest.mark.parametrize(
    ("job", "sort_key"),
    [
        (
            reports.monthly_category_sales,
            lambda row: (row.year_month, -row.total_sales),
        ),
        (
            summary.materialize_sales_summary,
            lambda row: (row.year_month, -row.total_sales),
        ),
        (
            reports.customer_order_history,
            lambda row: (-row.order_date.toordinal(), row.order_id),
        ),
        (reports.period_category_sales, lambda row: -row.total_sales),
        (reports.prefecture_customer_sales, lambda row: -row.total_sales),
    ],
)
def test_reports_are_sorted(spark, sample, job, sort_key):
    keys = [sort_key(row) for row in job(spark, sample).collect()]
    assert len(set(keys)) > 1
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (reports.monthly_category_sales, sql.MONTHLY_CATEGORY_SALES),
        (reports.customer_order_history, sql.CUSTOMER_ORDER_HISTORY),
        (reports.period_category_sales, sql.PERIOD_CATEGORY_SALES),
        (reports.prefecture_customer_sales, sql.PREFECTURE_CUSTOMER_SALES),
        (reports.order_line_details, sql.ORDER_LINE_DETAILS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_sql_with_broadcast_disabled(spark, sample, job, expected):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(job(spark, sample), sample, expected)


def test_prefecture_report_counts_lines_unless_distinct_orders_is_set(
    spark, small_shop
):
    for distinct_orders, expected_count in ((False, 4), (True, 3)):
        report_df = reports.prefecture_customer_sales(
            spark, small_shop, "North", distinct_orders
        )
        assert collect_tuples(report_df) == [(1, "x", expected_count, 150)]


def test_summary_rebuild_is_idempotent_and_report_reads_only_summary(
    spark, small_shop, output
):
    summary.materialize_sales_summary(spark, small_shop, output)
    report_df = summary.materialize_sales_summary(spark, small_shop, output)
    size_rows = Warehouse(spark, output)["summary_footprint"].collect()
    sizes_by_table = {row.table_name: row for row in size_rows}
    assert to_multiset(report_df) == to_multiset(
        reports.monthly_category_sales(spark, small_shop)
    )
    assert all(
        f"{output}/{summary.SUMMARY}/" in file for file in report_df.inputFiles()
    )
    assert (
        sizes_by_table[summary.SUMMARY].row_count,
        sizes_by_table["shop_order_items"].row_count,
    ) == (3, 4)
    assert all(row.total_bytes > 0 for row in sizes_by_table.values())


def test_refresh_rewrites_only_affected_months_and_recovers_from_failure(
    spark, small_shop, output, monkeypatch
):
    inject_failure_at_call(monkeypatch, Folder, "publish_text", call=2)
    with pytest.raises(Stop):
        upkeep.refresh_sales_summary(spark, small_shop, output)
    january_path, _, march_path = Warehouse(spark, output).paths(summary.SUMMARY)

    expected = [
        ("2025-01", "Toys", 30, 1),
        ("2025-03", "Toys", 80, 1),
        ("2025-04", "Toys", 40, 1),
    ]
    assert to_multiset(
        upkeep.refresh_sales_summary(spark, small_shop, output)
    ) == to_multiset(expected)
    partition_paths = Warehouse(spark, output).paths(summary.SUMMARY)
    assert partition_paths[:2] == [january_path, march_path]

    assert to_multiset(
        upkeep.refresh_sales_summary(spark, small_shop, output)
    ) == to_multiset(expected)
    assert Warehouse(spark, output).paths(summary.SUMMARY) == partition_paths


def test_single_order_merge_reads_and_rewrites_one_key_range(
    spark, tmp_path, output, monkeypatch
):
    dimension_tables = {"shop_products": [{}], "shop_categories": [{}]}
    initial_dir = write_tables(
        tmp_path / "start",
        **dimension_tables,
        shop_orders=make_records("order_id", *zip(range(80))),
        shop_order_items=make_records(
            "order_item_id order_id", *((n, n // 2) for n in range(160))
        ),
        order_changes=[],
    )
    merge_order_changes(spark, initial_dir, output)
    before = Warehouse(spark, output)
    changes = make_records(
        "change_id entity change_op order_id order_item_id quantity",
        (1, "order", "update", 35, None, None),
        (2, "line", "update", 35, 70, 3),
    )
    read_paths = set()
    original_write = DataFrameWriter.parquet

    def capture_inputs_and_write(writer, *args, **kwargs):
        read_paths.update(
            "/".join(file.split("/")[-4:-1]) for file in writer._df.inputFiles()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_inputs_and_write)
    empty_tables = {"shop_orders": [], "shop_order_items": []}
    batch_dir = write_tables(
        tmp_path / "batch", **dimension_tables, **empty_tables, order_changes=changes
    )
    merge_order_changes(spark, batch_dir, output)
    range_paths = set(before.tables["shop_orders"].paths)
    after = Warehouse(spark, output)
    assert len(range_paths) == 8
    assert (
        len(range_paths & read_paths)
        == len(range_paths - set(after.tables["shop_orders"].paths))
        == 1
    )


def test_drift_audit_leaves_summary_stale_until_refreshed(spark, small_shop, output):
    expected_drift = [
        ("2025-02", "Toys", 40, None, 1, None),
        ("2025-04", "Toys", None, 40, None, 1),
    ]
    assert to_multiset(
        upkeep.audit_sales_summary_drift(spark, small_shop, output)
    ) == to_multiset(expected_drift)
    assert Warehouse(spark, output).version == 1
    upkeep.refresh_sales_summary(spark, small_shop, output)
    assert upkeep.audit_sales_summary_drift(spark, small_shop, output).isEmpty()


def test_refresh_is_correct_after_other_jobs_write_to_same_warehouse(
    spark, small_shop, output
):
    for other_job in (merge_order_changes, summary.materialize_sales_summary):
        other_job(spark, small_shop, output)
        refreshed_df = upkeep.refresh_sales_summary(spark, small_shop, output)
        assert_matches_sql(refreshed_df, small_shop, sql.MONTHLY_SALES_AFTER_CHANGES)


def test_rollup_has_exact_sales_and_approximate_order_counts(
    spark, larger_sample, odd, empty
):
    for data_dir in (larger_sample, odd, empty):
        exact_rollup = {
            row[:2]: row[2:]
            for row in collect_tuples(run_sql(data_dir, sql.EXACT_SALES_ROLLUP))
        }
        estimates_df = summary.estimate_sales_rollup(spark, data_dir)
        estimated_rollup = {row[:2]: row[2:] for row in collect_tuples(estimates_df)}
        assert estimated_rollup.keys() == exact_rollup.keys()
        for group, (sales, order_count) in exact_rollup.items():
            assert estimated_rollup[group] == (
                sales,
                pytest.approx(order_count, rel=0.05, abs=2),
            )
