"""Skew-tolerant joins, unions and per-key row selection.

Nothing here forces a broadcast: Spark broadcasts a side when its size is under the session's
threshold, and otherwise shuffles and lets adaptive query execution (AQE) split skewed partitions.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    dfs: Mapping[object, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name and deduplicate the result."""
    return union_by_name(dfs).distinct()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without reading any rows."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_snowflake(
    facts: DataFrame,
    key: str,
    dimension: DataFrame,
    parent_key: str,
    parent: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame] = DataFrame.join,
) -> DataFrame:
    """Join facts to a dimension and to that dimension's parent, shuffling the facts at most once.

    A large parent is joined to the dimension first. A small one is joined last, because Spark
    overestimates the size of any join result and would no longer broadcast a small dimension.
    ``join_fn`` joins the facts to the dimension.
    """
    if is_broadcastable(parent):
        return join_fn(facts, dimension, key).join(parent, parent_key)
    return join_fn(facts, dimension.join(parent, parent_key), key)


def join_grouped(
    df: DataFrame,
    grouped_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was just grouped or joined on the join key.

    The join would normally run in the same stage as that step, where AQE cannot split a skewed
    partition. Rebalancing the smaller, grouped side moves the join to its own stage.
    """
    return df.join(grouped_df.hint("rebalance"), on, how)


def join_preaggregated(
    parent: DataFrame, key: str, *child_aggs: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Left join child aggregates that have one row per key, avoiding fan-out between child tables.

    A parent without children gets 0 in the ``zero`` columns and null in the others.
    """
    for child_agg in child_aggs:
        parent = parent.join(child_agg, key, "left")
    return parent.fillna(0, list(zero)) if zero else parent


def get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Unlike a ranking window this is an aggregate, so a hot key is reduced before the shuffle.
    """
    return _select_row_per_key(df, key, order_by, F.max_by)


def get_min_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[str, Column], Column],
) -> DataFrame:
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    value_columns = [column for column in df.columns if column not in key]
    return df.groupBy(*key).agg(
        *(agg_fn(column, sort_key).alias(column) for column in value_columns)
    )
