"""Discover approximate inclusion dependencies: columns whose values nearly all exist in a key.

Testing each column against each key would take one join per pair. Instead, all columns are joined
to a single inverted index from key values to the targets containing them (De Marchi et al., 2009).
Values with the same target list are then aggregated, so the pairs are derived from only a few rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.operators.balance import aggregate_balanced
from tablewright.operators.combine import union_by_name
from tablewright.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Target:
    """A column that others may reference, optionally split into one target per ``listed_by`` value."""

    table: str
    column: str
    listed_by: str | None = None

    @classmethod
    def parse(cls, text: str) -> "Target":
        """Parse ``table.column`` or ``table.column/listed_by``."""
        qualified_name, _, listed_by = text.partition("/")
        return cls(*qualified_name.split(".", 1), listed_by or None)

    def values(self, df: DataFrame) -> DataFrame:
        """Return ``target_name`` and ``value`` for each row where both are non-null."""
        suffix = (
            F.col(self.listed_by).cast("string")
            if self.listed_by
            else F.lit(self.column)
        )
        name = F.concat(F.lit(f"{self.table}."), suffix)
        return df.select(
            name.alias("target_name"), F.col(self.column).alias("value")
        ).dropna()


def find_inclusion_dependencies(
    sources: Mapping[str, DataFrame], targets: Sequence[DataFrame], tolerance: float
) -> DataFrame:
    """Pair each source column with the same-typed targets that contain nearly all its values.

    ``targets`` are outputs of `Target.values`. ``tolerance`` is the maximum ratio of
    ``orphan_rows`` to ``value_rows``, the column's non-null row count. ``used_keys`` is how many of
    the ``target_keys`` occur in the column. Counts are exact, and no column is paired with itself.
    """
    if not 0 <= tolerance < 1:
        raise ValueError("The tolerance must be at least 0 and less than 1")
    targets_by_type: dict[str, list[DataFrame]] = {}
    for target_df in targets:
        targets_by_type.setdefault(dict(target_df.dtypes)["value"], []).append(
            target_df
        )
    source_types = {data_type for df in sources.values() for _, data_type in df.dtypes}
    if not source_types & targets_by_type.keys():
        raise ValueError("No source column has the type of a target")
    tasks = (
        partial(_count_overlaps, sources, union_by_name(targets_by_type[dtype]))
        for dtype in targets_by_type
        if dtype in source_types
    )
    overlaps_df = union_by_name(run_concurrently(targets[0].sparkSession, *tasks))
    within_tolerance = F.col("orphan_rows") <= F.col("value_rows") * F.lit(
        Decimal(str(tolerance))
    )
    return overlaps_df.filter(
        within_tolerance & (F.col("source_name") != F.col("target_name"))
    )


def _count_overlaps(sources: Mapping[str, DataFrame], targets: DataFrame) -> DataFrame:
    """Compute overlap counts for each source-target pair of one data type that shares a value."""
    data_type = dict(targets.dtypes)["value"]
    length = F.length(F.col("value").cast("string"))
    target_names = F.sort_array(F.collect_set("target_name")).alias("in")
    index_df = aggregate_balanced(
        targets, "value", lambda df: df.groupBy("value").agg(target_names)
    )
    index_df, metrics = materialize_with_metrics(index_df, longest=F.max(length))

    def count_by_target_list(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("source_name", "value")
            .count()
            .join(index_df, "value", "left")
            .groupBy("source_name", "in")
            .agg(F.sum("count").alias("rows"), F.count("*").alias("values"))
        )

    values_df = union_by_name(_iter_column_values(sources, data_type))
    if data_type == "string":
        # Null out text longer than every key, so it is counted without being shuffled.
        values_df = values_df.withColumn(
            "value", F.when(length <= (metrics["longest"] or 0), F.col("value"))
        )
    counts_df = materialize(
        aggregate_balanced(values_df, "value", count_by_target_list)
    )
    exploded_targets = F.explode("in").alias("target_name")
    overlaps = counts_df.select("*", exploded_targets).groupBy(
        "source_name", "target_name"
    )
    overlaps = overlaps.agg(
        F.sum("rows").alias("matched"), F.sum("values").alias("used_keys")
    )
    source_sizes_df = counts_df.groupBy("source_name").agg(
        F.sum("rows").alias("value_rows")
    )
    target_sizes_df = index_df.select(exploded_targets).groupBy("target_name").count()
    return (
        overlaps.join(source_sizes_df, "source_name")
        .join(target_sizes_df, "target_name")
        .select(
            "source_name",
            "target_name",
            "value_rows",
            (F.col("value_rows") - F.col("matched")).alias("orphan_rows"),
            F.col("count").alias("target_keys"),
            "used_keys",
        )
    )


def _iter_column_values(
    sources: Mapping[str, DataFrame], data_type: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``source_name`` and non-null ``value`` per column of ``data_type``.

    Each column is scanned separately, so the rows per task do not grow with the table's width.
    """
    for table, df in sources.items():
        for column in (
            name for name, column_type in df.dtypes if column_type == data_type
        ):
            name = F.lit(f"{table}.{column}").alias("source_name")
            yield df.select(name, F.col(column).alias("value")).filter(
                "value IS NOT NULL"
            )
