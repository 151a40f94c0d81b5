import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import pytest

from tablewright.operators.layout import compute_file_count
from tablewright.plans.tuning import colocation, layouts, sql, statistics
from tablewright.sources.catalog import SHOP
from tablewright.sources.reading import InputFolder, create_inline_table
from tablewright.sources.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    to_multiset,
    executed_plan,
    run_sql,
    settings,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["larger_sample", "odd", "empty"])
def any_tables(request):
    return request.getfixturevalue(request.param)


def assert_files_are_sorted_ranges(df, *columns: str) -> None:
    keys_by_file = defaultdict(list)
    for file, *key in collect_tuples(df.select("_metadata.file_name", *columns)):
        keys_by_file[file].append(key)
    assert len(keys_by_file) > 1
    assert all(keys == sorted(keys) for keys in keys_by_file.values())
    assert all(
        lower[-1] < upper[0] for lower, upper in pairwise(sorted(keys_by_file.values()))
    )


def test_bucket_count_stays_within_spark_limit_for_large_tables(spark):
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    assert (
        compute_file_count(0)
        < compute_file_count(10**12)
        < compute_file_count(10**14)
        <= max_buckets
    )


def test_clustered_catalog_has_disjoint_ranges_and_uses_predicate_pushdown(
    spark, sample, output
):
    result_df = layouts.cluster_product_catalog(spark, sample, output)
    stored_df = Warehouse(spark, output)["shop_products"]
    assert to_multiset(stored_df) == to_multiset(
        InputFolder(spark, sample)["shop_products"]
    )
    assert_files_are_sorted_ranges(
        stored_df, "category_id", "unit_price", "product_name", "product_id"
    )
    pushed_filters = executed_plan(result_df).partition("PushedFilters")[2]
    assert (
        "(category_id," in pushed_filters
        and "GreaterThanOrEqual(unit_price,1000)" in pushed_filters
    )


def test_customer_orders_are_range_clustered_and_returned_newest_first(
    spark, odd, output
):
    result_df = layouts.cluster_orders_by_customer(spark, odd, output, customer_id=42)
    order_dates = [order.order_date for order in result_df.collect()]
    assert len(order_dates) > 1 and order_dates == sorted(order_dates, reverse=True)
    assert "EqualTo(customer_id,42)" in executed_plan(result_df)
    stored_df = Warehouse(spark, output)["shop_orders"]
    assert_files_are_sorted_ranges(stored_df, "customer_id", "order_date", "order_id")


def test_reads_and_overwrites_only_target_month_partition(spark, odd, output):
    march_df = layouts.partition_orders_by_month(spark, odd, output)
    assert {Path(file).parent.name for file in march_df.inputFiles()} == {
        "order_month=2024-03"
    }
    original_paths = set(Warehouse(spark, output).paths("shop_orders"))
    layouts.partition_orders_by_month(spark, odd, output, only_that_month=True)
    warehouse = Warehouse(spark, output)
    replaced_paths = original_paths - set(warehouse.paths("shop_orders"))
    assert [Path(path).name for path in replaced_paths] == ["order_month=2024-03"]
    orders_df = InputFolder(spark, odd)["shop_orders"]
    assert to_multiset(
        warehouse["shop_orders"].select(orders_df.columns)
    ) == to_multiset(orders_df)


def test_relayout_preserves_all_rows_and_columns(spark, odd, output):
    layouts.relayout_shop_reports(spark, odd, output)
    warehouse = Warehouse(spark, output)
    source = InputFolder(spark, odd)
    assert all(
        to_multiset(warehouse[spec.name]) == to_multiset(source[spec.name])
        for spec in SHOP
    )


def test_colocated_tables_join_without_shuffle_in_fresh_catalog(spark, odd, output):
    colocation.colocate_orders_and_lines(spark, odd, output)
    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    for conf in ({}, NO_BROADCAST_CONF):
        with settings(spark, conf):
            totals_df = colocation.compute_colocated_order_totals(
                Warehouse(spark, output)
            )
            assert "Exchange" not in executed_plan(totals_df)
            assert_matches_sql(totals_df, odd, sql.ORDERS_WITH_LINE_TOTALS)


def test_skewed_orders_are_aggregated_separately_with_same_result(
    spark, odd, output, monkeypatch
):
    hot_keys_df = create_inline_table(spark, [(7,), (500,)], "order_id bigint")
    monkeypatch.setattr(colocation, "hot_keys", lambda df, key: hot_keys_df)
    totals_df = colocation.colocate_orders_and_lines(spark, odd, output)
    assert_matches_sql(totals_df, odd, sql.ORDERS_WITH_LINE_TOTALS)
    # In the plan string, all nodes in a Union's first branch start with a colon at the same indent.
    non_skewed_plan = re.search(r"Union\n( *:).*\n(\1.*\n)*", executed_plan(totals_df))[
        0
    ]
    assert (
        "SortMergeJoin" in non_skewed_plan
        and "Exchange hashpartitioning" not in non_skewed_plan
    )
    lines_table = "shop_order_items"
    assert to_multiset(Warehouse(spark, output)[lines_table]) == to_multiset(
        InputFolder(spark, odd)[lines_table]
    )


def test_cardinality_estimates_are_within_five_percent(spark, any_tables):
    estimates_df = statistics.estimate_column_cardinality(spark, any_tables)
    estimates_by_column = {row[:2]: row[2:] for row in collect_tuples(estimates_df)}
    exact_stats = collect_tuples(run_sql(any_tables, sql.COLUMN_STATISTICS))
    assert len(estimates_by_column) == len(exact_stats)
    for table, column, row_count, null_count, distinct_count, *_ in exact_stats:
        non_null_count, estimate = estimates_by_column[table, column]
        assert estimate <= non_null_count == row_count - null_count
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_reports_all_common_values_and_excludes_rare_values(spark, any_tables):
    estimates_by_column = defaultdict(dict)
    for column, value, *stats in collect_tuples(
        statistics.estimate_common_values(spark, any_tables)
    ):
        estimates_by_column[column][value] = stats
    for table, columns in statistics.LOOKUP_COLUMNS.items():
        for column in columns:
            values = collect_tuples(
                run_sql(any_tables, f"SELECT {column}::VARCHAR FROM {table}")
            )
            counts = Counter(value for (value,) in values if value is not None)
            common_values, total = (
                estimates_by_column.pop(f"{table}.{column}", {}),
                counts.total(),
            )
            assert {value for value in counts if counts[value] >= 0.01 * total} <= set(
                common_values
            )
            for value, (estimate, non_null_count) in common_values.items():
                assert non_null_count == total and counts[value] >= 0.005 * total
                assert estimate == pytest.approx(counts[value], abs=0.005 * total)
    assert not estimates_by_column


def test_histogram_bounds_are_column_values_within_rank_tolerance(spark, any_tables):
    bounds_by_column = defaultdict(list)
    for column, _, bound in sorted(
        collect_tuples(statistics.estimate_histogram_bounds(spark, any_tables))
    ):
        bounds_by_column[column].append(bound)
    for table, expressions in statistics.RANGE_COLUMNS.items():
        arrow_table = (
            InputFolder(spark, any_tables)[table].selectExpr(*expressions).toArrow()
        )
        for column in arrow_table.column_names:
            values = sorted(arrow_table[column].to_pylist())
            bounds = bounds_by_column.pop(f"{table}.{column}", [])
            assert len(bounds) == (101 if values else 0)
            assert bounds == sorted(bounds) and set(bounds) <= set(values)
            assert (bounds[:1], bounds[-1:]) == (values[:1], values[-1:])
            for percentile, bound in enumerate(bounds):
                assert (
                    bisect_left(values, bound)
                    <= (percentile / 100 + 0.005) * len(values) + 1
                )
                assert (
                    bisect_right(values, bound)
                    >= (percentile / 100 - 0.005) * len(values) - 1
                )
    assert not bounds_by_column


def test_storage_report_counts_nested_data_files_and_skips_hidden_files(
    spark, tmp_path
):
    write_tables(
        tmp_path, **{spec.name: [] for spec in SHOP if spec.name != "shop_orders"}
    )
    # Only the sizes of these dummy files matter; their contents are never read.
    data_file_sizes = {"a.parquet": 20_000, "year=1/b.parquet": 17_000}
    hidden_file_sizes = dict.fromkeys(["_SUCCESS", "_metadata", ".c"], 5)
    for name, size in (data_file_sizes | hidden_file_sizes).items():
        file = tmp_path / "shop_orders.parquet" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(bytes(size))
    largest, *others = collect_tuples(
        statistics.table_storage_report(spark, str(tmp_path))
    )
    assert largest == ("shop_orders", 2, 37_000, "36 kB")
    assert len(others) == 4 and others == sorted(others, key=lambda row: -row[2])
    for name, *stats in others:
        size = (tmp_path / f"{name}.parquet").stat().st_size
        assert stats == [1, size, f"{size} bytes"]
