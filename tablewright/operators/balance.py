"""Skew handling for cases that partial aggregation and adaptive query execution (AQE) miss."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.combine import estimate_size_in_bytes, is_broadcastable
from tablewright.scratch import materialize_counted
from tablewright.sources.reading import count_input_files

HOT_KEY_ROWS = 50_000
MERGE_BUCKETS = 256
FREQUENT_SHARE, SALT_LANES = 0.005, 128
# AQE sizes tasks by compressed bytes. A narrow row compresses to a few bytes but takes about a
# hundred in a sort or hash table, so stages that buffer their rows are sized by row count instead.
ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 500


def hot_keys(rows: DataFrame, key: str, least_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return a materialized table of the ``key`` values with at least ``least_rows`` rows.

    Callers spread these keys over many tasks and process all others normally, so they affect only
    partitioning, never the result. If there are none, ``limit(0)`` lets the optimizer eliminate
    joins against the result.
    """
    key_counts = (
        rows.dropna(subset=key)
        .groupBy(key)
        .count()
        .filter(F.col("count") >= least_rows)
    )
    hot_keys_df, count = materialize_counted(key_counts.select(key))
    return hot_keys_df if count else hot_keys_df.limit(0)


def split_by_hot_keys(
    rows: DataFrame, hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(regular, skewed)`` DataFrames using the output of `hot_keys`."""
    regular_df, skewed_df = (
        rows.join(hot_keys_df, hot_keys_df.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.select(rows.columns), skewed_df.select(rows.columns)


def find_frequent_keys(rows: DataFrame, key: str) -> list:
    """Return all keys above `FREQUENT_SHARE` frequency; at most 200, including false positives."""
    return sorted(rows.dropna(subset=key).freqItems([key], FREQUENT_SHARE).first()[0])


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    frequent_keys: Sequence,
    salt: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Inner join on ``key``, salting ``frequent_keys`` with a hash of the ``salt`` column.

    Stateful streaming queries need this because Spark does not split their skewed partitions. If
    ``num_partitions`` is set, the join runs in at least that many tasks.
    """
    num_salts = F.when(F.col(key).isin(list(frequent_keys)), SALT_LANES).otherwise(1)
    salted_df = rows.withColumn("_lane", F.pmod(F.hash(salt), num_salts))
    replicated_lookup = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if num_partitions:
        salted_df = salted_df.repartition(num_partitions, key, "_lane")
        replicated_lookup = replicated_lookup.repartition(
            num_partitions, key, "_lane"
        ).hint("merge")
    return salted_df.join(replicated_lookup, [key, "_lane"]).drop("_lane")


def task_count(rows: DataFrame, row_count: int) -> int:
    """Return the task count for ``row_count`` rows at `ROWS_PER_TASK`, at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // ROWS_PER_TASK + 1,
    )


def join_evenly(rows: DataFrame, lookup: DataFrame, key: str, salt: str) -> DataFrame:
    """Inner join with about `ROWS_PER_TASK` rows shuffled to each task, regardless of key skew.

    Unless the lookup is broadcastable or the input is small, the join keys are scanned once up
    front to plan the partitioning. ``salt`` is a column that distinguishes rows with the same key.
    """
    num_partitions, frequent_keys = (
        (None, []) if is_broadcastable(lookup) else _plan_partitions(rows, F.col(key))
    )
    if not num_partitions:
        return rows.join(lookup, key)
    return join_salted(rows, lookup, key, frequent_keys, salt, num_partitions)


def aggregate_balanced(
    rows: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by ``key``, in tasks of about `ROWS_PER_TASK` rows.

    This suits high-cardinality keys, where partial aggregation would buffer a whole scan task and
    reduce little. Keys too frequent for one task are aggregated separately, without repartitioning.
    """
    key_hash = F.xxhash64(key)
    num_partitions, frequent_hashes = _plan_partitions(rows, key_hash)
    if not num_partitions:
        return aggregate(rows)
    is_frequent = key_hash.isin(frequent_hashes)
    regular_agg = aggregate(rows.filter(~is_frequent).repartition(num_partitions, key))
    return (
        regular_agg.union(aggregate(rows.filter(is_frequent)))
        if frequent_hashes
        else regular_agg
    )


def _plan_partitions(rows: DataFrame, key: Column) -> tuple[int | None, list]:
    """Return the partition count (None if one suffices) and keys that fill a quarter of a task.

    Both are estimated from a sample. They affect only partitioning, never the result.
    """
    if estimate_size_in_bytes(rows) <= ROWS_PER_TASK:
        return None, []
    fraction = min(_SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    sample = rows.select(key.alias("key")).sample(fraction, seed=0)
    key_counts = sample.groupBy("key").agg(
        (F.count("*") / fraction).cast("bigint").alias("rows")
    )
    frequent_keys_expr = F.collect_list(
        F.when(F.col("rows") >= ROWS_PER_TASK / 4, F.col("key"))
    )
    row_count, frequent_keys = key_counts.agg(
        F.zeroifnull(F.sum("rows")), frequent_keys_expr
    ).first()
    return (
        task_count(rows, row_count) if row_count > ROWS_PER_TASK else None
    ), frequent_keys


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Spread a stored table across all cores before an operation that fans out its rows.

    Spark sizes scan tasks by the bytes they read, not by the downstream work.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism) if count_input_files(rows) < parallelism else rows
    )


def merge_bucket() -> Column:
    """Return a bucket ID for a two-level merge, so no task receives every scan task's sketch."""
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("_lane")
