"""Global sorting, consecutive row numbering, surrogate keys and key remapping."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.scratch import materialize

# monotonically_increasing_id stores the row offset in the low 33 bits and the partition id above.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add unique, consecutive row numbers in the given order, starting at ``after + 1``.

    An unpartitioned window would run in a single task. Instead, each sorted partition numbers its
    own rows and is offset by the sizes of the preceding ones, which takes one count per partition.
    The sorted data is materialized first, so task retries cannot see different range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col("_slot").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    start_numbers = array_literal(
        list(accumulate(preceding_counts, initial=after + 1)), "bigint"
    )
    return sorted_df.withColumn(
        output_col, start_numbers[partition_id] + row_offset
    ).drop("_slot")


def sort_rows(df: DataFrame, sort_keys: Sequence[str], position_col: str) -> DataFrame:
    """Sort rows and add a 1-based ``position_col``. A key written as ``-name`` sorts descending.

    As in most databases, nulls sort last in ascending order and first in descending order.
    Spark's default is the opposite.
    """
    order_by = [
        F.desc_nulls_first(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in sort_keys
    ]
    return add_row_numbers(df, order_by, position_col).orderBy(position_col)


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def assign_surrogate_key(
    df: DataFrame,
    natural_key: str,
    surrogate_key: str,
    key_map_df: DataFrame | None = None,
) -> DataFrame:
    """Assign ids to natural keys missing from ``key_map_df``, continuing from its maximum id.

    Append the result to the key map to keep assigned ids stable.
    """
    keys_df = df.select(natural_key).dropna().distinct()
    if key_map_df is None:
        return add_row_numbers(keys_df, [natural_key], surrogate_key)
    new_keys_df = keys_df.join(key_map_df, natural_key, "left_anti")
    return add_row_numbers(
        new_keys_df,
        [natural_key],
        surrogate_key,
        after=get_max_id(key_map_df, surrogate_key),
    )


def replace_natural_key(
    df: DataFrame, master_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Replace the natural key with the surrogate key from ``master_df``, keeping column order."""
    columns = [
        surrogate_key if column == natural_key else column for column in df.columns
    ]
    return df.join(
        master_df.select(natural_key, surrogate_key), natural_key, "left"
    ).select(columns)


def remap_keys(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Remap ``column`` using a two-column (old, new) mapping. Unmapped values are unchanged."""
    joined_df = df.join(mapping_df.toDF(column, "_new"), column, "left")
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(df.columns)
