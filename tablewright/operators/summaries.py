"""Incrementally maintain stored aggregates without rescanning the source rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_summary_deltas(
    parent_df: DataFrame, deltas_df: DataFrame, key: str
) -> DataFrame:
    """Add signed deltas, one row per key, to the columns of the same name in ``parent_df``.

    Deltas with no matching parent are ignored.
    """
    measures = [column for column in deltas_df.columns if column != key]
    packed_df = deltas_df.select(key, F.struct(*measures).alias("_delta"))
    updates = {
        name: F.col(name) + F.zeroifnull(F.col("_delta")[name]) for name in measures
    }
    return (
        parent_df.join(packed_df, key, "left")
        .withColumns(updates)
        .select(parent_df.columns)
    )


def apply_group_deltas(
    summary_df: DataFrame, deltas_df: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Add signed deltas to a grouped summary.

    New groups are inserted, and groups whose ``count_col`` reaches zero are removed.
    """
    sums = [
        F.sum(column).alias(column)
        for column in summary_df.columns
        if column not in key
    ]
    return (
        summary_df.unionByName(deltas_df)
        .groupBy(*key)
        .agg(*sums)
        .filter(F.col(count_col) != 0)
    )


def audit_summary_drift(
    stored_df: DataFrame,
    fresh_df: DataFrame,
    key: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Return the groups that are missing from either summary or whose measures differ.

    ``measures`` maps each column to a label. Values are reported as ``stored_<label>`` and
    ``fresh_<label>``, and are null on the side where the group is missing.
    """

    def pack_measures(summary_df: DataFrame, side: str) -> DataFrame:
        return summary_df.select(*key, F.struct(*measures).alias(side))

    joined_df = pack_measures(stored_df, "stored").join(
        pack_measures(fresh_df, "fresh"), list(key), "full"
    )
    return joined_df.filter(~F.col("stored").eqNullSafe(F.col("fresh"))).select(
        *key,
        *(
            F.col(side)[column].alias(f"{side}_{label}")
            for column, label in measures.items()
            for side in ("stored", "fresh")
        ),
    )
