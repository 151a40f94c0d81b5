"""Explode comma-separated lists into rows, and aggregate rows into one string per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import any_of
from tablewright.functions.text import (
    IDEOGRAPHIC_SPACE,
    SPACE,
    concat_label,
    list_length,
    split_trimmed,
)
from tablewright.operators.balance import HOT_KEY_ROWS, hot_keys, split_by_hot_keys


def has_length_mismatch(list_cols: Sequence[str]) -> Column:
    """Return whether parallel comma-separated list columns differ in length."""
    first_length, *other_lengths = (list_length(F.col(column)) for column in list_cols)
    return any_of(length != first_length for length in other_lengths)


def explode_parallel_lists(
    df: DataFrame, list_cols: Mapping[str, str], position_col: str
) -> DataFrame:
    """Explode parallel lists into one row per position.

    ``list_cols`` maps each list column to its output column. Positions are 1-based, duplicate
    elements are preserved, and shorter lists are padded with nulls.
    """
    other_cols = [column for column in df.columns if column not in list_cols]
    arrays = (
        split_trimmed(F.col(column)).alias(alias) for column, alias in list_cols.items()
    )
    exploded_df = df.select(*other_cols, *arrays).select(
        *other_cols,
        F.posexplode(F.arrays_zip(*list_cols.values())).alias("_index", "_elements")
    )
    return exploded_df.select(
        *other_cols, (F.col("_index") + 1).alias(position_col), "_elements.*"
    )


def explode_tags(df: DataFrame, key: str, tag_list_col: str, tag_col: str) -> DataFrame:
    """Build a bridge table with one row per key and distinct non-empty tag."""
    tags = split_trimmed(F.col(tag_list_col), SPACE + IDEOGRAPHIC_SPACE)
    return df.select(
        key, F.explode(F.array_distinct(F.array_remove(tags, ""))).alias(tag_col)
    )


def concat_ordered_by_key(
    df: DataFrame,
    key: str,
    order_by: str,
    text_expr: Column,
    output_col: str,
    hot_key_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Concatenate ``text_expr`` into one comma-separated string per key, sorted by ``order_by``.

    To limit skew, rows of hot keys are range-partitioned and pre-aggregated in parallel. The final
    task only concatenates the partial results, which is unavoidable for a single output value.
    """
    values_df = df.select(
        key, F.col(order_by).alias("_position"), text_expr.alias(output_col)
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("_position", output_col)))
    concat_expr = F.array_join(sorted_values[output_col], ",").alias(output_col)
    regular_df, skewed_df = split_by_hot_keys(
        values_df, hot_keys(df, key, hot_key_threshold)
    )
    partial_df = (
        skewed_df.repartitionByRange(key, "_position")
        .groupBy(key, F.spark_partition_id().alias("_range"))
        .agg(F.min("_position").alias("_position"), concat_expr)
    )
    return (
        regular_df.unionByName(partial_df.drop("_range")).groupBy(key).agg(concat_expr)
    )


def nest_as_json(
    parent_df: DataFrame, child_df: DataFrame, key: str, order_by: str, output_col: str
) -> DataFrame:
    """Add an ordered JSON array of child rows to each parent, or ``[]`` if it has none."""
    child_json = F.to_json(
        F.struct(*(column for column in child_df.columns if column != key))
    )
    nested_df = parent_df.join(
        concat_ordered_by_key(child_df, key, order_by, child_json, output_col),
        key,
        "left",
    )
    return nested_df.withColumn(
        output_col, concat_label("[", F.coalesce(output_col, F.lit("")), "]")
    )
