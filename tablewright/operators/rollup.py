"""Sums and exact distinct counts for every subtree of a hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.balance import split_by_hot_keys


def roll_up(
    facts_df: DataFrame,
    member_col: str,
    amount_col: str,
    hot_keys_df: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the ``total`` amount and distinct ``members`` count for each ``ancestor``'s subtree.

    ``facts_df`` has one row per member and node, with the ``path`` from the root to that node.

    Exploding each fact by its ancestors would multiply the shuffle size by the tree depth. Instead,
    each member's nodes are sorted by path, and a node adds to the distinct count only for ancestors
    it does not share with the previous node. Facts can then be pre-aggregated to a few rows per
    node before being exploded.

    This requires all of a member's nodes in one partition, so members in ``hot_keys_df`` use a
    plain explode and distinct count to avoid skew. The rest are sorted in ``num_partitions``
    partitions, if given.
    """
    regular_df, skewed_df = split_by_hot_keys(facts_df, hot_keys_df)
    if num_partitions:
        regular_df = regular_df.repartition(num_partitions, member_col)
    member_window = Window.partitionBy(member_col).orderBy("path")
    shared_depth = F.array_size(
        F.array_intersect("path", F.lag("path").over(member_window))
    )
    partial_df = (
        regular_df.withColumn("shared", F.zeroifnull(shared_depth))
        .groupBy("path", "shared")
        .agg(F.sum(amount_col).alias("total"), F.count("*").alias("members"))
        .select(
            F.posexplode("path").alias("level", "ancestor"),
            "shared",
            "total",
            "members",
        )
        .selectExpr("ancestor", "total", "if(level >= shared, members, 0) AS members")
    )
    exploded_df = skewed_df.withColumn("ancestor", F.explode("path"))
    partial_df = partial_df.union(
        exploded_df.groupBy("ancestor").agg(
            F.sum(amount_col), F.count_distinct(member_col)
        )
    )
    return partial_df.groupBy("ancestor").agg(
        F.sum("total").alias("total"), F.sum("members").alias("members")
    )
