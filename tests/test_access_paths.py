"""Test data skipping and shuffle volume of selective reads using executed plan metrics."""

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tablewright.operators import hilbert, reduction
from tablewright.operators.hilbert import add_hilbert_index
from tablewright.operators.layout import cluster_along_curve, cluster_by_columns
from tablewright.operators.reduction import Selection, merge_ranges
from tablewright.plans.sales import reports
from tablewright.plans.sales.order_lines import LINES_BY_MONTH
from tablewright.plans.shop.changes import merge_order_changes
from tablewright.plans.shop.generator import generate_shop
from tablewright.plans.tuning import access_paths
from tablewright.sources.warehouse import Warehouse
from tests.measuring import (
    run_and_get_plan_nodes,
    sum_scan_metric,
    get_max_shuffled_rows,
    written_steps,
)
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    executed_plan,
    settings,
    collect_tuples,
)

ORDERS, LINES = 120_000, 240_000
# Simulate large tables: disable automatic broadcast joins and Spark's runtime Bloom filters,
# which by default do not apply at scale.
LARGE_TABLE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false"
}


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("plain"))
    generate_shop(spark, warehouse_dir, orders=ORDERS, lines=LINES)
    return Warehouse(spark, warehouse_dir)


@pytest.fixture(scope="module")
def arranged(spark, plain):
    with Warehouse(spark).commit() as transaction:
        access_paths.store_access_paths(transaction, plain)
    return transaction


@pytest.mark.parametrize(
    ("key", "most_bits", "most_strays"),
    [
        ("id - 70000", 2**30, 0),
        ("xxhash64(id)", 2**30, 0.03),
        ("xxhash64(id)", 16_000, 0.3),
        ("xxhash64(id)", 64, 1),
    ],
)
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, key, most_bits, most_strays
):
    monkeypatch.setattr(reduction, "MOST_BITMAP_BITS", most_bits)
    df = spark.range(150_000).selectExpr("id", f"if(id < 2, NULL, {key}) AS key")
    selection = Selection.of(df.filter("id % 50 = 0"), "key")
    with settings(spark, NO_BROADCAST_CONF):
        prefiltered_df = selection.sift(df, "key")
        has_bitmap = "bitmap_construct_agg" in executed_plan(
            prefiltered_df.groupBy().count()
        )
        assert has_bitmap == (most_bits > 64)
        assert prefiltered_df.filter("id % 50 = 0 AND id > 0").count() == 2999
        assert prefiltered_df.filter("id % 50 > 0").count() <= most_strays * 147_000
        assert selection.matching(df, "key").count() == 2999


def test_selection_matches_long_boundary_keys_and_string_keys(spark):
    key_expr = f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN {2**63 - 1} ELSE id END"
    df = spark.range(6000).selectExpr("id", f"{key_expr} AS key", "string(id) AS name")
    with settings(spark, NO_BROADCAST_CONF):
        for count in (0, 3, 3000):
            selection = Selection.of(df.filter(F.col("id") < count), "key", "name")
            for key in ("key", "name"):
                assert to_multiset(
                    selection.matching(df, key).select("id")
                ) == to_multiset([*zip(range(count))])


def test_merge_ranges_preserves_widest_gaps():
    ranges = [(1, 2), (3, 4), (7, 7), (100, 120), (130, 131)]
    assert merge_ranges(ranges, 9) == [(1, 4), (7, 7), (100, 120), (130, 131)]
    assert merge_ranges(ranges, 2) == [(1, 7), (100, 131)]
    assert merge_ranges(ranges, 1) == [(1, 131)]


def test_prefecture_report_shuffles_only_matching_orders_and_lines(
    spark, plain, monkeypatch
):
    monkeypatch.setattr(reduction, "MOST_PUSHED_KEYS", 10)
    expected_df = reports.compute_prefecture_sales(plain, "東京都")
    matching_line_count = expected_df.agg(F.sum("order_count")).first()[0]
    with settings(spark, LARGE_TABLE_CONF):
        report_df = reports.compute_prefecture_sales(plain, "東京都")
        assert (
            get_max_shuffled_rows(run_and_get_plan_nodes(report_df), "quantity")
            == matching_line_count
            < 0.03 * LINES
        )
        assert to_multiset(report_df) == to_multiset(expected_df)
        customers_df = plain["shop_customers"].filter("prefecture = '東京都'")
        orders_df = reduction.join_with_prefilter(
            plain["shop_orders"], customers_df, "customer_id", "left_semi"
        )
        assert (
            get_max_shuffled_rows(run_and_get_plan_nodes(orders_df), "order_date")
            == orders_df.count()
        )


@pytest.mark.parametrize("session", [{}, LARGE_TABLE_CONF])
def test_customer_order_history_skips_most_lines(
    spark, plain, arranged, monkeypatch, session
):
    def measure_scan_fraction() -> float:
        with written_steps() as nodes:
            history_df = reports.get_order_history(arranged, 42, date(2023, 1, 1))
        nodes += run_and_get_plan_nodes(history_df)
        fraction = sum_scan_metric(nodes, "shop_order_items") / LINES
        assert to_multiset(history_df) == expected
        return fraction

    expected = to_multiset(reports.get_order_history(plain, 42, date(2023, 1, 1)))
    with settings(spark, session):
        assert 0 < measure_scan_fraction() < 0.1
        # With more orders than pushed-down ranges, data skipping relies on Parquet Bloom filters.
        monkeypatch.setattr(reduction, "MOST_PUSHED_RANGES", 1)
        assert 0 < measure_scan_fraction() < 0.1
        with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
            assert measure_scan_fraction() > 0.5
        # The result is still complete when the customer's orders exceed the key pushdown limit.
        monkeypatch.setattr(reduction, "MOST_PUSHED_KEYS", 2)
        assert measure_scan_fraction() > 0.5


@pytest.mark.parametrize("session", [{}, LARGE_TABLE_CONF])
def test_quarterly_report_prunes_lines_to_three_monthly_partitions(
    spark, plain, arranged, session
):
    quarter = reports.QUARTER_FIRST, reports.QUARTER_LAST
    with settings(spark, session):
        report_df = reports.compute_period_sales(arranged, *quarter)
        nodes = run_and_get_plan_nodes(report_df)
        assert sum_scan_metric(nodes, LINES_BY_MONTH, "numPartitions") == 3
        assert sum_scan_metric(nodes, LINES_BY_MONTH) < 0.1 * LINES
        assert not sum_scan_metric(nodes, "shop_order_items")
        assert "dynamicpruningexpression(order_month" in executed_plan(report_df)
        assert to_multiset(report_df) == to_multiset(
            reports.compute_period_sales(plain, *quarter)
        )


@pytest.mark.parametrize(
    ("table", "condition"),
    [
        ("shop_orders", "customer_id = 5000"),
        ("shop_orders", "customer_id BETWEEN 5000 AND 5050"),
        ("shop_orders", "order_date = '2024-03-05'"),
        ("shop_order_items", "order_id = 12345"),
        (LINES_BY_MONTH, "product_id = 500"),
    ],
)
def test_clustered_table_scans_skip_most_rows_on_either_key(
    spark, plain, arranged, table, condition
):
    def measure_scan_fraction(warehouse) -> float:
        table_name = table if table in warehouse else "shop_order_items"
        return (
            sum_scan_metric(
                run_and_get_plan_nodes(warehouse[table_name].filter(condition)),
                table_name,
            )
            / warehouse[table_name].count()
        )

    # Disable dictionary filtering: large files have no dictionary that could rule out all rows.
    with settings(spark, {"parquet.filter.dictionary.enabled": "false"}):
        assert measure_scan_fraction(plain) > 0.9
        assert measure_scan_fraction(arranged) < 0.25


def test_hilbert_clustering_enables_file_skipping_on_either_column_despite_skew(
    spark, plain
):
    skewed_key = F.when(F.col("order_id") % 3 == 0, 7).otherwise(F.col("customer_id"))
    orders_df = plain["shop_orders"].withColumn(
        "customer", F.format_string("c%05d", skewed_key)
    )
    lookup_values = {"customer": F.lit("c06000"), "order_date": F.lit(date(2024, 3, 5))}

    def get_file_skipping_stats(df) -> tuple:
        range_checks = (
            lookup_values[name].between(F.min(name), F.max(name)).alias(name)
            for name in lookup_values
        )
        file_stats_df = df.groupBy(F.spark_partition_id()).agg(
            *range_checks, F.count("*").alias("rows")
        )
        return file_stats_df.agg(*map(F.count_if, lookup_values), F.max("rows")).first()

    *candidate_file_counts, max_file_rows = get_file_skipping_stats(
        cluster_along_curve(orders_df, list(lookup_values), 64, "order_id")
    )
    assert max(candidate_file_counts) <= 18 and max_file_rows < 2 * ORDERS / 64
    assert (
        get_file_skipping_stats(
            cluster_by_columns(orders_df, [*lookup_values, "order_id"], 64)
        )[1]
        > 40
    )


@pytest.mark.parametrize("axes", [1, 2, 3])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, monkeypatch, axes):
    monkeypatch.setattr(hilbert, "_SAMPLES_PER_RANK", 8**axes)
    grid_df = spark.range(8**axes).selectExpr(
        *(f"id div {8**n} % 8 AS x{n}" for n in range(axes))
    )
    path = collect_tuples(
        add_hilbert_index(grid_df, grid_df.columns, "at", rank_bits=3).orderBy("at")
    )
    assert [cell[-1] for cell in path] == list(range(8**axes))
    assert {sum(abs(a - b) for a, b in zip(*step)) - 1 for step in pairwise(path)} == {
        1
    }
