"""Insert defaults, updates and deletes, each returning the resulting table."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import null_as_false
from tablewright.functions.dates import local_timestamp
from tablewright.operators.combine import join_preaggregated
from tablewright.sources.spec import LOAD_TIME, TableSpec


def apply_defaults(
    batch_df: DataFrame,
    spec: TableSpec,
    load_time: datetime,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Conform a batch to the table schema, preceded by the passthrough columns in ``beside``.

    Defaults apply only to missing columns; explicit nulls are preserved.
    """

    def resolve(column: str) -> Column:
        if column in batch_df.columns:
            return F.col(column)
        default = spec.defaults.get(column)
        return local_timestamp(load_time) if default is LOAD_TIME else F.lit(default)

    typed_cols = (
        resolve(name).cast(data_type).alias(name)
        for name, data_type in spec.columns.items()
    )
    return batch_df.select(*beside, *typed_cols)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows matching the condition. All assignments read the pre-update values."""
    return df.withColumns(
        {
            column: F.when(condition, value).otherwise(F.col(column))
            for column, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows matching the condition, keeping those where it evaluates to null."""
    return df.filter(~null_as_false(condition))


def on_delete_restrict(
    deletes_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """Count the child rows (``blocking_rows``) that still reference each parent to be deleted."""
    child_counts_df = child_df.groupBy(key).agg(F.count("*").alias("blocking_rows"))
    return join_preaggregated(
        deletes_df.select(key), key, child_counts_df, zero=["blocking_rows"]
    )


def on_delete_cascade(
    child_df: DataFrame, column: str, deleted_keys_df: DataFrame
) -> DataFrame:
    """Delete child rows that reference a deleted parent. Existing orphan rows are kept."""
    return child_df.join(deleted_keys_df.toDF(column), column, "left_anti").select(
        child_df.columns
    )


def on_delete_set_null(
    child_df: DataFrame, column: str, deleted_keys_df: DataFrame
) -> DataFrame:
    """Set ``column`` to null where it references a deleted parent. Existing orphans are unchanged."""
    deleted_df = deleted_keys_df.toDF(column).withColumn("_deleted", F.lit(True))
    flagged_df = child_df.join(deleted_df, column, "left")
    return update_where(flagged_df, F.col("_deleted"), {column: F.lit(None)}).select(
        child_df.columns
    )
