"""Test that updates and deletes preserve access paths and rewrite only the affected files."""

from datetime import date

import pytest

from tablewright.plans.sales import reports
from tablewright.plans.sales.order_lines import LINES_BY_MONTH
from tablewright.plans.shop.changes import merge_order_changes
from tablewright.plans.tuning.access_paths import LINES, ORDERS, initialize_access_paths
from tablewright.plans.tuning.path_upkeep import (
    append_along_access_paths,
    change_along_access_paths,
    compact_access_paths,
)
from tablewright.sources.folder import Folder
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.sales import stream_line_changes
from tests.measuring import run_and_get_plan_nodes, sum_scan_metric
from tests.support import (
    Stop,
    to_multiset,
    append_table_file,
    make_records,
    inject_failure_at_call,
    collect_tuples,
    write_tables,
)
from tests.test_path_upkeep import assert_copy_is_current

CHANGE_COLUMNS = "change_id entity change_op order_id order_item_id order_date"


@pytest.fixture
def year(spark, tmp_path, output):
    """Create a shop with access paths, 100 orders per month of 2025 and two lines per order."""
    orders = [
        (order_id, order_id % 50, date(2025, order_id // 100 + 1, 5))
        for order_id in range(1200)
    ]
    data_dir = write_tables(
        tmp_path,
        shop_categories=[{}],
        shop_customers=[{}],
        shop_products=[{}],
        shop_orders=make_records("order_id customer_id order_date", *orders),
        shop_order_items=make_records(
            "order_item_id order_id", *((n, n // 2) for n in range(2400))
        ),
    )
    initialize_access_paths(Warehouse(spark, output), data_dir)
    return data_dir


def get_replaced_files(before, after, table_name) -> set[str]:
    return set(before[table_name].inputFiles()) - set(after[table_name].inputFiles())


def test_changes_rewrite_only_affected_files_and_month_partitions(
    spark, year, tmp_path, output
):
    baseline = Warehouse(spark, output)
    same_month_update = (1, "order", "update", 205, None, date(2025, 3, 9))
    append_table_file(
        tmp_path, "order_changes", make_records(CHANGE_COLUMNS, same_month_update)
    )
    merge_order_changes(spark, year, output)
    warehouse = Warehouse(spark, output)
    assert (
        len(get_replaced_files(baseline, warehouse, ORDERS))
        == 1
        < len(warehouse[ORDERS].inputFiles())
    )
    assert warehouse.paths(LINES_BY_MONTH) == baseline.paths(LINES_BY_MONTH)

    march_line_changes = (2, "line", "update", 1100, 410, None), (
        3,
        "line",
        "delete",
        None,
        412,
        None,
    )
    append_table_file(
        tmp_path, "order_changes", make_records(CHANGE_COLUMNS, *march_line_changes)
    )
    stream_line_changes(spark, year, output)
    warehouse = Warehouse(spark, output)
    assert len(get_replaced_files(baseline, warehouse, LINES)) == 1
    (month_file,) = get_replaced_files(baseline, warehouse, LINES_BY_MONTH)
    assert "2025-03-01" in month_file and warehouse[LINES].count() == 2399
    assert_copy_is_current(warehouse)

    warehouse.store(
        "shop_categories", spark.read.parquet(f"{year}/shop_categories.parquet")
    )
    december = date(2025, 12, 1), date(2025, 12, 31)
    plan_nodes = run_and_get_plan_nodes(
        reports.period_category_sales(spark, output, *december)
    )
    assert sum_scan_metric(plan_nodes, LINES_BY_MONTH) == 201 and not sum_scan_metric(
        plan_nodes, LINES
    )
    assert (
        0
        < sum_scan_metric(
            run_and_get_plan_nodes(warehouse[LINES].filter("order_id = 1100")), LINES
        )
        <= 60
    )
    assert (
        0
        < sum_scan_metric(
            run_and_get_plan_nodes(warehouse[ORDERS].filter("customer_id = 1")), ORDERS
        )
        < 400
    )

    compact_access_paths(spark, output)
    compacted = Warehouse(spark, output)
    assert compacted.paths(LINES) == warehouse.paths(LINES)
    assert to_multiset(compacted[LINES_BY_MONTH]) == to_multiset(
        warehouse[LINES_BY_MONTH]
    )


def test_order_changes_propagate_to_lines_after_failure(
    spark, year, tmp_path, output, monkeypatch
):
    start_date = date(2026, 1, 5)
    end_date = date(2026, 1, 20)

    def merge_and_get_january_lines() -> list:
        lookups_df = change_along_access_paths(
            spark, year, output, first=start_date, last=end_date
        )
        period_df = lookups_df.filter("lookup_name = 'period'")
        return sorted(collect_tuples(period_df.select("order_item_id", "order_date")))

    changes = make_records(
        CHANGE_COLUMNS,
        (10, "order", "update", 1, None, start_date),
        (11, "order", "delete", 2, None, None),
        (12, "line", "update", 1, 4, None),
        (13, "line", "delete", None, 3, None),
        (14, "line", "insert", 5000, 9000, None),
    )
    append_table_file(tmp_path, "order_changes", changes)
    inject_failure_at_call(monkeypatch, Folder, "publish_text", call=3)
    with pytest.raises(Stop):
        merge_and_get_january_lines()
    after_failure = Warehouse(spark, output)
    assert (after_failure[ORDERS].count(), after_failure[LINES_BY_MONTH].count()) == (
        1200,
        2400,
    )
    assert merge_and_get_january_lines() == [(2, start_date), (4, start_date)]

    stale_update = (9, "order", "update", 2, None, start_date)
    late_arriving_order = (15, "order", "insert", 5000, None, end_date)
    append_table_file(
        tmp_path,
        "order_changes",
        make_records(CHANGE_COLUMNS, stale_update, late_arriving_order),
    )
    assert merge_and_get_january_lines() == [
        (2, start_date),
        (4, start_date),
        (9000, end_date),
    ]
    warehouse = Warehouse(spark, output)
    assert_copy_is_current(warehouse)
    merge_and_get_january_lines()
    assert Warehouse(spark, output).version == warehouse.version


def test_inserts_are_validated_against_merged_state(spark, year, tmp_path, output):
    append_table_file(
        tmp_path,
        "order_changes",
        make_records(CHANGE_COLUMNS, (1, "order", "delete", 7, None, None)),
    )
    merge_order_changes(spark, year, output)
    assert Warehouse(spark, output)[LINES_BY_MONTH].count() == 2398

    order_date = date(2026, 1, 5)
    reinsert = (2, "order", "insert", 7, None, order_date)
    duplicate = (3, "order", "insert", 8, None, order_date)
    append_table_file(
        tmp_path, "order_changes", make_records(CHANGE_COLUMNS, reinsert, duplicate)
    )
    lookups_df = append_along_access_paths(spark, year, output, first=order_date)
    period_df = lookups_df.filter("lookup_name = 'period'").select(
        "order_item_id", "order_id"
    )
    assert sorted(collect_tuples(period_df)) == [(14, 7), (15, 7)]
    assert_copy_is_current(Warehouse(spark, output))
