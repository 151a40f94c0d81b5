"""Check that I/O for incremental summary and layout updates scales with batch size, not table size."""

from datetime import date, datetime
from random import Random

import pytest

from tablewright.plans.sales import upkeep
from tablewright.plans.sales.reports import compute_line_totals
from tablewright.plans.sales.sql import (
    MONTHLY_SALES_AFTER_CHANGES,
    MONTHLY_CATEGORY_SALES,
)
from tablewright.plans.sales.summary import SUMMARY
from tablewright.plans.shop.changes import append_priced_lines, month_end_order_append
from tablewright.plans.tuning import colocation
from tablewright.plans.tuning.sql import MATCHED_MONTHS_BY_INCREMENT
from tablewright.sources.folder import Folder
from tablewright.sources.reading import get_table_size_bytes
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import sales
from tests.measuring import (
    get_added_bytes,
    is_append_only,
    sum_scan_metric,
    get_max_shuffled_rows,
    written_steps,
)
from tests.support import (
    NO_BROADCAST_CONF,
    Stop,
    assert_matches_sql,
    to_multiset,
    append_table_file,
    executed_plan,
    make_records,
    settings,
    inject_failure_at_call,
    write_tables,
)

ORDERS, LINES = 30_000, 90_000
SUMMARY_LOGS = upkeep.ORDER_DATES_LOG, upkeep.ORDER_LINES_LOG, upkeep.CONTRIBUTIONS
LAYOUT_LOGS = colocation.ORDER_LOG, colocation.LINE_LOG


@pytest.fixture
def shop(tmp_path):
    """Write shop tables with three lines per order and a change feed directory with no rows yet."""
    rng = Random(0)
    order_dates = (
        date(2025, rng.randint(1, 4), rng.randint(1, 28)) for _ in range(ORDERS)
    )
    lines = ((n, n // 3, rng.randrange(9), rng.randrange(99)) for n in range(LINES))
    append_table_file(tmp_path, "order_changes", [])
    columns = "order_item_id order_id product_id quantity"
    append_table_file(tmp_path, "shop_order_items", make_records(columns, *lines))
    return write_tables(
        tmp_path,
        shop_categories=make_records(
            "category_id category_name", *zip(range(3), "abc")
        ),
        shop_products=make_records(
            "product_id category_id", *((n, n % 3) for n in range(9))
        ),
        shop_orders=make_records("order_id order_date", *enumerate(order_dates)),
    )


def make_random_changes(seed: int, count: int = 120) -> list[dict]:
    """Generate change records spread across the order and line key ranges.

    Multiple changes often share a key, and updates move lines between orders.
    """
    rng = Random(seed)
    return [
        {
            "change_id": 10 * i + seed,
            "changed_at": datetime(2026, 1, rng.randint(1, 31)),
            "entity": rng.choice(["order", "line", "line"]),
            "change_op": rng.choice(["insert", "update", "delete"]),
            "order_id": rng.randrange(0, ORDERS + 4000, 1000),
            "order_date": date(2025, rng.randint(1, 6), 1),
            "order_item_id": rng.randrange(0, LINES + 9000, 3000),
            "product_id": rng.randrange(10),
            "quantity": rng.choice([None, *range(-1, 20)]),
        }
        for i in range(count)
    ]


def test_refresh_of_scattered_keys_is_append_only_and_matches_full_rebuild(
    spark, shop, tmp_path, output
):
    upkeep.refresh_sales_summary(spark, shop, output)
    for seed in (1, 2):
        before = Warehouse(spark, output)
        append_table_file(tmp_path, "order_changes", make_random_changes(seed))
        with settings(spark, NO_BROADCAST_CONF if seed == 2 else {}):
            refreshed_df = upkeep.refresh_sales_summary(spark, shop, output)
        assert_matches_sql(refreshed_df, shop, MONTHLY_SALES_AFTER_CHANGES)
        after = Warehouse(spark, output)
        assert is_append_only(before, after, *SUMMARY_LOGS, "order_changes_rejected")
        for name in SUMMARY_LOGS:
            assert (
                0
                < get_added_bytes(before, after)[name]
                < get_table_size_bytes(before, name) / 20
            )
        assert to_multiset(
            upkeep.sum_contributions(after[upkeep.CONTRIBUTIONS])
        ) == to_multiset(after[SUMMARY])
        if seed == 1:
            assert to_multiset(
                upkeep.compact_sales_summary(spark, output)
            ) == to_multiset(refreshed_df)
            assert {
                len(Warehouse(spark, output).paths(name)) for name in SUMMARY_LOGS
            } == {1}


def test_single_order_refresh_prunes_scans_and_shuffles_only_affected_rows(
    spark, shop, tmp_path, output
):
    with settings(spark, {"parquet.page.row.count.limit": "500"}):
        upkeep.refresh_sales_summary(spark, shop, output)
    changes = (1, "order", "update", 9000, None), (2, "line", "update", 9000, 27_000)
    columns = "change_id entity change_op order_id order_item_id"
    append_table_file(tmp_path, "order_changes", make_records(columns, *changes))
    with settings(spark, NO_BROADCAST_CONF), written_steps() as plan_nodes:
        upkeep.refresh_sales_summary(spark, shop, output)
    warehouse = Warehouse(spark, output)
    assert all(
        0 < sum_scan_metric(plan_nodes, name) < warehouse[name].count() / 8
        for name in SUMMARY_LOGS
    )
    assert not sum_scan_metric(plan_nodes, "shop_orders") and not sum_scan_metric(
        plan_nodes, "shop_order_items"
    )
    assert get_max_shuffled_rows(plan_nodes, "order_id") < 10


def test_scattered_late_lines_rewrite_only_summary_table(spark, shop, tmp_path, output):
    with settings(spark, NO_BROADCAST_CONF):
        sales.stream_sales_summary(spark, shop, output)
        before = Warehouse(spark, output)
        late_lines = ((LINES + n, n * 500, n % 10) for n in range(70))
        append_table_file(
            tmp_path,
            "shop_order_items",
            make_records("order_item_id order_id product_id", *late_lines),
        )
        summary_df = sales.stream_sales_summary(spark, shop, output)
    assert_matches_sql(summary_df, shop, MONTHLY_CATEGORY_SALES)
    assert before.marks["best_sellers"] == list(range(9))
    assert list(Warehouse(spark, output).tables) == [sales.ARRIVED_SALES]
    first_changelog_bytes, second_changelog_bytes = (
        sum(
            file.stat().st_size
            for file in tmp_path.rglob(f"state/**/{version}.changelog")
        )
        for version in (1, 2)
    )
    assert 0 < second_changelog_bytes < first_changelog_bytes / 20


def test_appends_by_other_jobs_preserve_bucketing(spark, odd, output):
    initial_totals = to_multiset(
        colocation.colocate_orders_and_lines(spark, odd, output)
    )
    append_priced_lines(spark, odd, output)
    month_end_order_append(spark, odd, output)
    warehouse = Warehouse(spark, output)
    with warehouse.commit() as txn:
        txn.append("shop_order_items", txn["shop_order_items"])
    assert (
        len(warehouse.paths("shop_order_items")) == 3
        and len(warehouse.paths("shop_orders")) == 2
    )
    with settings(spark, NO_BROADCAST_CONF):
        totals_df = colocation.compute_colocated_order_totals(warehouse)
        assert "Exchange" not in executed_plan(totals_df)
    expected_df = warehouse["shop_orders"].join(
        compute_line_totals(warehouse["shop_order_items"]), "order_id"
    )
    assert (
        initial_totals
        != to_multiset(totals_df)
        == to_multiset(expected_df.select(totals_df.columns))
    )


def test_incremental_loads_append_to_buckets_and_recover_from_failure(
    spark, shop, tmp_path, output, monkeypatch
):
    append_table_file(tmp_path, "order_changes", make_random_changes(1, count=300) * 2)
    inject_failure_at_call(monkeypatch, Folder, "publish_text", call=3)
    with pytest.raises(Stop):
        colocation.maintain_shop_layout(spark, shop, output)
    before = Warehouse(spark, output)
    result_df = colocation.maintain_shop_layout(spark, shop, output)
    assert_matches_sql(result_df, shop, MATCHED_MONTHS_BY_INCREMENT)
    after = Warehouse(spark, output)
    assert after.version == 5 and is_append_only(before, after, *before.tables)
    for name in LAYOUT_LOGS:
        assert 0 < after[name].count() - before[name].count() < 300
        assert (
            get_added_bytes(before, after)[name]
            < get_table_size_bytes(before, name) / 3
        )
    rejected_df = after["order_changes_rejected"]
    assert 0 < rejected_df.count() == rejected_df.select("change_id").distinct().count()

    with settings(spark, NO_BROADCAST_CONF):
        totals_df = colocation.compute_current_order_totals(after)
        joined_df = colocation.read_current_orders(after).join(
            colocation.read_current_lines(after), "order_id"
        )
        assert "Exchange" not in executed_plan(totals_df)
        assert "Exchange" not in executed_plan(joined_df.filter("quantity < 2"))
    assert to_multiset(colocation.compact_shop_layout(spark, output)) == to_multiset(
        totals_df
    )
    assert to_multiset(
        colocation.add_layout_increment(spark, shop, output)
    ) == to_multiset(totals_df)
    assert Warehouse(spark, output).version == 6


def test_order_is_aggregated_separately_once_it_becomes_skewed(
    spark, odd, tmp_path, output
):
    colocation.add_layout_increment(spark, odd, output)
    columns = "change_id entity change_op order_id order_item_id"
    lines = ((n, "line", "insert", 7, n) for n in range(10**6, 10**6 + 50_000))
    changes = make_records(columns, (10**7, "order", "insert", 7, None), *lines)
    feed_dir = write_tables(tmp_path, order_changes=changes)
    totals_df = colocation.add_layout_increment(spark, feed_dir, output)
    warehouse = Warehouse(spark, output)
    assert to_multiset(warehouse[colocation.SKEWED_ORDERS]) == to_multiset([(7,)])
    assert "hashpartitioning(order_item_id" in executed_plan(totals_df)
    bucketed_totals_df = compute_line_totals(colocation.read_current_lines(warehouse))
    expected_df = colocation.read_current_orders(warehouse).join(
        bucketed_totals_df, "order_id"
    )
    assert to_multiset(totals_df) == to_multiset(expected_df.select(totals_df.columns))
