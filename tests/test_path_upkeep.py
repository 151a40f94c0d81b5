"""Test that access paths are maintained across appends and match a full rebuild."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.layout import measure_file_overlap
from tablewright.operators.reduction import join_incremental
from tablewright.plans.quality.inserts import append_checked_rows
from tablewright.plans.sales import reports
from tablewright.plans.sales.order_lines import (
    LINES_BY_MONTH,
    append_lines_by_month,
    get_order_months,
)
from tablewright.plans.shop.changes import (
    append_orders_with_defaults,
    append_priced_lines,
)
from tablewright.plans.shop.generator import generate_shop
from tablewright.plans.tuning.access_paths import LINES, ORDERS, initialize_access_paths
from tablewright.plans.tuning.path_upkeep import (
    append_along_access_paths,
    audit_access_paths,
    compact_access_paths,
    insert_with_access_paths,
)
from tablewright.sources.folder import Folder
from tablewright.sources.reading import (
    InputFolder,
    create_inline_table,
    get_table_size_bytes,
)
from tablewright.sources.warehouse import Warehouse
from tests.measuring import (
    get_added_bytes,
    run_and_get_plan_nodes,
    is_append_only,
    sum_scan_metric,
)
from tests.support import (
    Stop,
    to_multiset,
    append_table_file,
    make_records,
    inject_failure_at_call,
    collect_tuples,
    write_tables,
)


def assert_copy_is_current(warehouse):
    lines_by_month_df = warehouse[LINES_BY_MONTH]
    rebuilt_df = warehouse[LINES].join(get_order_months(warehouse[ORDERS]), "order_id")
    assert to_multiset(lines_by_month_df) == to_multiset(
        rebuilt_df.select(lines_by_month_df.columns)
    )


def test_incremental_join_returns_exactly_the_pairs_with_a_new_row(spark):
    rng = Random(0)
    batches = [
        [(rng.choice([None, *range(9)]), n) for n in range(20)] for _ in range(4)
    ]
    input_dfs = (
        create_inline_table(spark, rows, f"key long, {n} long")
        for rows, n in zip(batches, "aabb")
    )

    def inner_join(left, right):
        return to_multiset(
            [
                (k, a, b)
                for k, a in left
                for key, b in right
                if k == key and k is not None
            ]
        )

    expected = inner_join(
        batches[0] + batches[1], batches[2] + batches[3]
    ) - inner_join(batches[0], batches[2])
    assert to_multiset(join_incremental(*input_dfs, "key")) == expected


def test_orphan_line_appears_once_its_order_is_inserted(
    spark, tmp_path, output, monkeypatch
):
    order_date = date(2026, 1, 5)
    data_dir = write_tables(
        tmp_path,
        shop_customers=[{}],
        shop_products=[{}],
        shop_orders=[{}],
        shop_order_items=make_records("order_item_id order_id", (1, 1), (2, 2)),
        order_changes=make_records(
            "change_id entity change_op order_id order_item_id order_date",
            (1, "order", "insert", 2, None, order_date),
            (2, "line", "insert", 2, 3, None),
            (3, "line", "insert", 2, 1, None),
            (4, "line", "insert", 9, 4, None),
        ),
    )
    initialize_access_paths(Warehouse(spark, output), data_dir)
    inject_failure_at_call(monkeypatch, Folder, "publish_text")
    with pytest.raises(Stop):
        append_along_access_paths(spark, data_dir, output)
    assert Warehouse(spark, output)[LINES_BY_MONTH].count() == 1
    for _ in range(2):
        period_df = append_along_access_paths(spark, data_dir, output).filter(
            "lookup_name = 'period'"
        )
        assert sorted(
            collect_tuples(period_df.select("order_item_id", "order_date"))
        ) == [(2, order_date), (3, order_date)]
        assert Warehouse(spark, output).version == 2


def test_append_jobs_maintain_lines_by_month_and_overwrite_drops_it(spark, odd, output):
    initialize_access_paths(Warehouse(spark, output), odd)
    for job in (append_priced_lines, append_checked_rows, append_orders_with_defaults):
        job(spark, odd, output)
        assert_copy_is_current(Warehouse(spark, output))
    warehouse = Warehouse(spark, output)
    with warehouse.commit() as txn:
        txn.replace(LINES, txn[LINES].filter("quantity > 1"))
        append_lines_by_month(txn, warehouse)
    assert LINES_BY_MONTH not in warehouse


def test_batch_insert_limits_bytes_written_and_preserves_data_skipping(spark, output):
    generate_shop(spark, output, orders=30_000, lines=60_000)
    warehouse = Warehouse(spark, output)
    initialize_access_paths(warehouse, output)
    before = Warehouse(spark, output)
    ids_df = spark.range(600).toDF("row_id")
    orders_df = ids_df.filter("row_id < 200").selectExpr(
        "row_id",
        "row_id + 50000 AS order_id",
        "row_id + 1 AS customer_id",
        "1 AS total_amount",
    )
    lines_df = ids_df.selectExpr(
        "row_id",
        "row_id + 90000 AS order_item_id",
        "if(row_id < 3, row_id + 1, row_id % 200 + 50000) AS order_id",
        "row_id + 1 AS product_id",
        "1 AS quantity",
        "100 AS unit_price",
    )
    dated_orders_df = orders_df.withColumn("order_date", F.lit(date(2026, 2, 3)))
    insert_with_access_paths(
        warehouse, "february", dated_orders_df, lines_df, warehouse["shop_customers"]
    )

    appended_tables = (ORDERS, LINES, LINES_BY_MONTH)
    added_bytes = get_added_bytes(before, warehouse)
    assert is_append_only(before, warehouse, *appended_tables)
    assert all(
        0 < added_bytes[name] < 0.05 * get_table_size_bytes(before, name)
        for name in appended_tables
    )
    assert_copy_is_current(warehouse)
    ids_in_file_order = collect_tuples(
        warehouse.appended_since(LINES, before).select("order_id")
    )
    assert (
        ids_in_file_order == sorted(ids_in_file_order) and len(ids_in_file_order) == 600
    )
    plan_nodes = run_and_get_plan_nodes(
        reports.compute_period_sales(warehouse, date(2026, 2, 1), date(2026, 2, 28))
    )
    assert sum_scan_metric(plan_nodes, LINES_BY_MONTH) == 597 and not sum_scan_metric(
        plan_nodes, LINES
    )
    assert (
        0
        < sum_scan_metric(
            run_and_get_plan_nodes(warehouse[LINES].filter("order_id = 50100")), LINES
        )
        < 600
    )


def test_file_overlap_matches_brute_force(spark, tmp_path):
    rng = Random(1)
    files = [
        [low + rng.randrange(6) for _ in range(3)]
        for low in rng.choices(range(20), k=9)
    ]
    for scores in [*files, [7], [None]]:
        append_table_file(
            tmp_path, "enrollments", make_records("score", *zip([*scores, None]))
        )
    files.append([7])
    files_opened = [
        sum(min(file) <= value <= max(file) for file in files) for value in range(30)
    ]
    mean_files_opened = sum(files_opened[min(file)] for file in files) / len(files)
    enrollments_df = InputFolder(spark, str(tmp_path))["enrollments"]
    assert to_multiset(
        measure_file_overlap(enrollments_df, ["score", "enrolled_at"])
    ) == to_multiset(
        [
            ("score", 10, mean_files_opened, max(files_opened)),
            ("enrolled_at", 11, 11.0, 11),
        ]
    )


def test_audit_of_empty_shop_reports_zero_files(spark, empty):
    assert {row[2:] for row in collect_tuples(audit_access_paths(spark, empty))} == {
        (0, 0, 0)
    }


def test_compaction_merges_appended_batches_and_preserves_other_files(
    spark, sample, output
):
    def get_max_files_opened(audit_df) -> dict:
        return {
            (row.table_name, row.column_name): row.most_files_opened
            for row in audit_df.collect()
        }

    by_order = (LINES, "order_id")
    by_month = (LINES_BY_MONTH, "order_month")
    initial_stats = get_max_files_opened(audit_access_paths(spark, sample, output))
    warehouse = Warehouse(spark, output)
    baseline = Warehouse(spark, output)
    march_lines_df = (
        baseline[LINES_BY_MONTH]
        .filter("order_month = '2024-03-01'")
        .drop("order_month")
    )
    for batch in (1, 2, 3):
        with warehouse.commit() as txn:
            new_item_id = F.col("order_item_id") + (batch << 50)
            txn.append(LINES, march_lines_df.withColumn("order_item_id", new_item_id))
            append_lines_by_month(txn, warehouse)
    fragmented_stats = get_max_files_opened(audit_access_paths(spark, sample, output))
    compacted_stats = get_max_files_opened(compact_access_paths(spark, output))
    assert [
        stats[by_month] for stats in (initial_stats, fragmented_stats, compacted_stats)
    ] == [1, 4, 1]
    assert compacted_stats[by_order] == fragmented_stats[by_order] - 2

    compacted = Warehouse(spark, output)
    assert to_multiset(compacted[LINES]) == to_multiset(warehouse[LINES])
    assert_copy_is_current(compacted)
    assert is_append_only(baseline, compacted, ORDERS, LINES)
    assert (
        len(set(baseline.paths(LINES_BY_MONTH)) - set(compacted.paths(LINES_BY_MONTH)))
        == 1
    )
    compact_access_paths(spark, output)
    assert Warehouse(spark, output).version == compacted.version
