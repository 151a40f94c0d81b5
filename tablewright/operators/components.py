"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.combine import join_grouped
from tablewright.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same type. No step adds edges or collects a node's neighbours,
    so components can be of any size. A chain of n nodes converges in about log n iterations.
    """
    high = F.greatest("one", "other").alias("high")
    low = F.least("one", "other").alias("low")
    oriented_edges = (
        edges.toDF("one", "other").select(high, low).filter("high != low").distinct()
    )
    current_edges, metrics = materialize_with_metrics(
        oriented_edges, moved=F.count("*")
    )
    while metrics["moved"]:
        contracted_edges = _small_star(_large_star(current_edges))
        current_edges, metrics = materialize_with_metrics(
            contracted_edges, moved=F.count_if("moved")
        )
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return join_grouped(
        edges, _get_min_neighbours(edges).toDF("low", "least"), "low", "left"
    ).select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    needs_rewiring = F.col("low") != F.col("least")
    rewired_edges = join_grouped(edges, _get_min_neighbours(edges), "high").select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
