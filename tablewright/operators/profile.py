"""Exact and approximate table statistics, each computed in a single scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tablewright.functions.dates import timestamp_text
from tablewright.functions.text import format_size
from tablewright.operators.balance import merge_bucket
from tablewright.operators.combine import union_with_source_label

# 2**14 registers: 8 kB per sketch and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Count error is at most 0.1% of the row count.
FREQUENT_SKETCH_ITEMS = 3_072
# Rank error is below 0.1% of the row count.
QUANTILE_SKETCH_SIZE = 4_096


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_source_label(counts, "table_name")


def table_sizes(file_listings: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's file count and total size from its file listing, largest first."""
    sizes = {
        name: listing_df.agg(
            F.count("*").alias("file_count"),
            F.zeroifnull(F.sum("length")).alias("total_bytes"),
        )
        for name, listing_df in file_listings.items()
    }
    return (
        union_with_source_label(sizes, "table_name")
        .withColumn("size_text", format_size(F.col("total_bytes")))
        .orderBy(F.desc("total_bytes"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its min and max as strings."""
    value_counts_df = df.groupingSets(
        [[column] for column in df.columns], *df.columns
    ).agg(F.count("*").alias("_rows"))
    row_count = F.zeroifnull(F.expr(f"sum(_rows) div {len(df.columns)}"))

    def build_stats(column: str) -> dict[str, Column]:
        is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
        to_string = (
            timestamp_text if is_timestamp else lambda value: value.cast("string")
        )
        non_null_count = F.zeroifnull(
            F.sum(F.when(F.col(column).isNotNull(), F.col("_rows")))
        )
        return {
            "row_count": row_count,
            "null_count": row_count - non_null_count,
            "distinct_count": F.count(column),
            "min_value": to_string(F.min(column)),
            "max_value": to_string(F.max(column)),
        }

    return _aggregate_per_name(value_counts_df, df.columns, build_stats)


def profile_selectivity(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Return the count and fraction of rows that match each named predicate."""

    def build_counts(name: str) -> dict[str, Column]:
        return {"row_count": F.count("*"), "matched_rows": F.count_if(predicates[name])}

    counts_df = _aggregate_per_name(
        df, list(predicates), build_counts, label="predicate_name"
    )
    return counts_df.withColumn(
        "matched_share", F.try_divide("matched_rows", "row_count")
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""

    def build_sketch(column: str) -> Column:
        # Hash first so that the sketch supports any data type and counts empty strings.
        hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        sketch = F.hll_sketch_agg(hashed_value, DISTINCT_SKETCH_BITS)
        return F.struct(F.count(column).alias("filled"), sketch.alias("sketch")).alias(
            column
        )

    def merge_sketches(column: str) -> dict[str, Column]:
        non_null_count = F.zeroifnull(F.sum(F.col(column)["filled"]))
        estimate = F.hll_sketch_estimate(F.hll_union_agg(F.col(column)["sketch"]))
        return {
            "filled_rows": non_null_count,
            "distinct_estimate": F.least(estimate, non_null_count),
        }

    sketches_df = df.groupBy(merge_bucket()).agg(*map(build_sketch, df.columns))
    return _aggregate_per_name(sketches_df, df.columns, merge_sketches)


def estimate_frequent(df: DataFrame, min_support: float) -> DataFrame:
    """Return values whose estimated share of a column's non-null rows is at least ``min_support``."""
    sketch_size = F.lit(FREQUENT_SKETCH_ITEMS)
    sketches_df = _build_column_sketches(
        df,
        "string",
        F.call_function("approx_top_k_accumulate", F.col("value"), sketch_size),
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("filled").alias("filled_rows"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), sketch_size)
    return merged_df.select(
        "column_name",
        F.inline(top_k).alias("value_text", "row_estimate"),
        "filled_rows",
    ).filter(F.col("row_estimate") >= min_support * F.col("filled_rows"))


def estimate_quantiles(df: DataFrame, num_buckets: int) -> DataFrame:
    """Return the ``num_buckets + 1`` bounds of an equi-depth histogram for each integer column.

    The outer bounds are the exact min and max. The inner bounds come from a randomized KLL sketch
    and can vary slightly between runs. Columns with no non-null values are omitted.
    """
    sketches_df = _build_column_sketches(
        df,
        "bigint",
        F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    ranks = F.lit([i / num_buckets for i in range(1, num_buckets)]).cast(
        "array<double>"
    )
    inner_bounds = F.kll_sketch_get_quantile_bigint(merged_sketch, ranks)
    bounds = F.concat(F.array(F.min("least")), inner_bounds, F.array(F.max("greatest")))
    return (
        sketches_df.groupBy("column_name")
        .agg(bounds.alias("bounds"))
        .select("column_name", F.posexplode("bounds").alias("bound_no", "bound_value"))
    )


def _aggregate_per_name(
    df: DataFrame,
    names: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    label: str = "column_name",
) -> DataFrame:
    """Compute the aggregates for all names in one pass, returning one row per name."""
    result_structs = [
        F.struct(
            F.lit(name).alias(label),
            *(agg_expr.alias(alias) for alias, agg_expr in build_aggs(name).items()),
        )
        for name in names
    ]
    return df.agg(F.array(*result_structs).alias("results")).select(F.inline("results"))


def _build_column_sketches(
    df: DataFrame, value_type: str, sketch_agg: Column, *extra_aggs: Column
) -> DataFrame:
    """Build a partial sketch and a count of the non-null values per column and merge bucket."""
    typed_df = df.select(*(F.col(column).cast(value_type) for column in df.columns))
    long_df = typed_df.unpivot([], df.columns, "column_name", "value").dropna(
        subset="value"
    )
    return long_df.groupBy("column_name", merge_bucket()).agg(
        sketch_agg.alias("sketch"), F.count("*").alias("filled"), *extra_aggs
    )
