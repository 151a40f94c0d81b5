"""Test row numbering, updates and deletes, list aggregation, reshaping and selective joins."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.operators.balance import hot_keys
from tablewright.operators.combine import join_snowflake
from tablewright.operators.edits import apply_defaults, delete_where, update_where
from tablewright.operators.keys import assign_surrogate_key, add_row_numbers
from tablewright.operators.lists import concat_ordered_by_key, nest_as_json
from tablewright.operators.reshape import long_to_wide, wide_to_long
from tablewright.operators.selective import (
    MAX_LITERAL_KEYS,
    filter_by_keys,
    prefilter_by_batch_keys,
    filter_by_key_range,
)
from tablewright.sources.catalog import SHOP_PRODUCTS
from tablewright.sources.reading import generate_series, create_inline_table
from tests.support import NO_BROADCAST_CONF, to_multiset, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_series_bounds_are_inclusive(spark):
    assert collect_tuples(generate_series(spark, 3, 5, "n")) == [(3,), (4,), (5,)]
    assert generate_series(spark, 1, 0, "n").count() == 0


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).withColumn("tie", F.least(F.col("id") % 7, F.lit(3)))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(df, ["tie", F.desc("id")], "number", after=2**40)
    assert len(numbered_df.inputFiles()) > 1
    sorted_rows = sorted(collect_tuples(numbered_df), key=lambda row: (row[1], -row[0]))
    assert [row[2] - 2**40 for row in sorted_rows] == list(range(1, 1001))


def test_surrogate_keys_are_assigned_only_to_new_natural_keys(spark):
    existing_keys_df = create_inline_table(
        spark, [("m", 1), ("gone", 7)], "code string, id bigint"
    )
    df = create_inline_table(spark, [["z"], ["a"], ["m"], ["a"], [None]], "code string")
    assert to_multiset(
        assign_surrogate_key(df, "code", "id", existing_keys_df)
    ) == to_multiset([("a", 8), ("z", 9)])


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    batch_df = create_inline_table(
        spark, [(1, None)], "product_id bigint, stock_qty int"
    )
    product = apply_defaults(
        batch_df, SHOP_PRODUCTS, datetime(2030, 1, 2, 3, 4)
    ).first()
    assert (product.stock_qty, product.is_published, product.product_name) == (
        None,
        True,
        None,
    )
    assert product.created_at == datetime(2030, 1, 2, 3, 4)


def test_null_condition_neither_updates_nor_deletes(spark):
    df = create_inline_table(spark, [(1, 2), (None, 3), (5, 6)], "a int, b int")
    is_small = F.col("a") < 3
    swapped_df = update_where(df, is_small, {"a": F.col("b"), "b": F.col("a")})
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (None, 3), (5, 6)])
    assert to_multiset(delete_where(df, is_small)) == to_multiset([(None, 3), (5, 6)])


def test_unpivot_then_pivot_round_trips(spark):
    rows = [(1, "x", "x", ""), (2, None, "y", None)]
    wide_df = create_inline_table(spark, rows, "id int, a string, b string, c string")
    reshape_args = ("id", ["a", "b", "c"], "slot", "value")
    long_df = wide_to_long(wide_df, *reshape_args)
    assert long_df.count() == 4
    assert to_multiset(long_to_wide(long_df, *reshape_args)) == to_multiset(rows)


def test_hot_key_values_are_concatenated_in_order_across_range_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 10, F.col("id") % 50 + 1)
    df = spark.range(3000).withColumn("key", key)
    assert collect_tuples(hot_keys(df, "key", least_rows=500)) == [(0,)]
    expected = {}
    for row_id, group in sorted(collect_tuples(df)):
        expected.setdefault(group, []).append(str(row_id))
    with settings(spark, NO_COALESCE_CONF):
        concatenated_df = concat_ordered_by_key(
            df, "key", "id", F.col("id").cast("string"), "ids", 500
        )
        assert dict(collect_tuples(concatenated_df)) == {
            group: ",".join(ids) for group, ids in expected.items()
        }


def test_hot_key_detection_does_not_cap_number_of_keys(spark):
    df = spark.range(10_001).withColumn("key", F.floor(F.col("id") / 2))
    assert hot_keys(df, "key", least_rows=2).count() == 5000


def test_nested_json_deserializes_to_child_rows(spark):
    notes = [(1, 10, 'a,"b"\n'), (1, 9, ""), (5, 1, "orphan")]
    children_df = create_inline_table(spark, notes, "id bigint, place int, note string")
    json_by_id = dict(
        collect_tuples(
            nest_as_json(spark.range(2), children_df, "id", "place", "notes")
        )
    )
    assert json_by_id.keys() == {0, 1}
    assert json_by_id[0] == "[]"
    assert json.loads(json_by_id[1]) == [
        {"place": 9, "note": ""},
        {"place": 10, "note": 'a,"b"\n'},
    ]


@pytest.mark.parametrize("selected", [0, 3, MAX_LITERAL_KEYS + 50])
def test_key_filters_keep_all_matching_rows_for_any_key_count(spark, selected):
    df = spark.range(3000).withColumn("key", F.col("id") % 1000)
    keys_df = spark.range(10, 10 + 2 * selected, 2).toDF("key")
    expected = to_multiset(df.join(keys_df, "key").select("id"))
    with settings(spark, NO_BROADCAST_CONF):
        in_range_df = filter_by_key_range(df, keys_df, "key")
        assert to_multiset(in_range_df.join(keys_df, "key").select("id")) == expected
        assert to_multiset(filter_by_keys(df, keys_df, "key").select("id")) == expected
        assert (
            to_multiset(prefilter_by_batch_keys(df, keys_df, "key").select("id"))
            == expected
        )


def test_snowflake_join_returns_same_rows_with_and_without_broadcast(spark):
    facts_df = create_inline_table(
        spark, [(1, 10), (2, 11), (3, 12)], "fact int, item int"
    )
    items_df = create_inline_table(spark, [(10, 100), (11, 101)], "item int, kind int")
    kinds_df = create_inline_table(spark, [(100, "known")], "kind int, label string")

    def run_join():
        return collect_tuples(
            join_snowflake(facts_df, "item", items_df, "kind", kinds_df).select(
                "fact", "label"
            )
        )

    assert run_join() == [(1, "known")]
    with settings(spark, NO_BROADCAST_CONF):
        assert run_join() == [(1, "known")]
