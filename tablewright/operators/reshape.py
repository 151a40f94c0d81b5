"""Reshape tables: pivot, unpivot, split overloaded columns and merge vertical partitions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wide_to_long(
    df: DataFrame, key: str, columns: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``columns`` into one row per non-null value.

    ``position_col`` holds the source column's 1-based position in ``columns``.
    """
    long_df = df.select(
        key, F.posexplode(F.array(*columns)).alias(position_col, value_col)
    )
    return long_df.dropna(subset=value_col).withColumn(
        position_col, F.col(position_col) + 1
    )


def long_to_wide(
    df: DataFrame, key: str, columns: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Pivot to one row per key, with nulls for missing positions. Inverse of `wide_to_long`."""
    pivot_exprs = (
        F.max(F.when(F.col(position_col) == position, F.col(value_col))).alias(column)
        for position, column in enumerate(columns, start=1)
    )
    return df.groupBy(key).agg(*pivot_exprs)


def split_overloaded_column(
    df: DataFrame, column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Replace ``column`` with one column per named condition, null where it does not hold."""
    split_cols = {
        name: F.when(condition, F.col(column)) for name, condition in conditions.items()
    }
    split_df = df.withColumns(split_cols)
    return split_df if column in conditions else split_df.drop(column)


def merge_vertical_splits(dfs: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge vertically partitioned tables with a full outer join on ``key``."""
    return reduce(lambda left, right: left.join(right, list(key), "full"), dfs)
