"""Validate inserts into a self-referencing table in bulk, with row-by-row insert semantics.

Each row points to the earlier row that would be its parent. Pointer jumping then finds the root of
each parent chain, so a rejection propagates through n levels in about log n steps.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import null_as_false
from tablewright.operators.combine import (
    join_grouped,
    get_min_row_per_key,
    union_by_name,
)
from tablewright.operators.reduction import Selection
from tablewright.operators.trees import ROOT, traverse_parent_links
from tablewright.scratch import materialize
from tablewright.sources.spec import ForeignKey

LOAD = "load"
ROW_ID = "row_id"
OUTCOME = "outcome"
CAUSE = "cause"
REFUSED_PARENT = "refused_parent"
REPEATED_KEY = "repeated_key"


def build_self_cause() -> Column:
    """Build the ``cause`` struct for a rejection that originates in the row itself."""
    return F.struct(LOAD, ROW_ID)


def propagate_rejections(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    existing_df: DataFrame,
    prior_rejects_df: DataFrame | None,
    reject_duplicates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reject rows whose parent does not exist at insert time, and add a ``cause`` to every row.

    Rows in ``df`` have a null ``outcome`` unless already rejected. A reference is valid if it is
    null or points to the row itself, an existing row, or an accepted row with a lower ``row_id``.
    If the parent is missing because it was rejected, the row is marked ``refused_parent`` and
    inherits the cause of the parent's first rejection in this load, falling back to its minimum
    cause in ``prior_rejects_df``. Any other missing parent is treated as unknown.

    ``reject_duplicates`` resolves key conflicts among the remaining rows, and must return the same
    DataFrame object if there are none. Rows it rejects cannot be parents, which in turn frees their
    children's keys. Rows depend only on earlier rows, so repeating both steps until the pointers
    converge gives the unique correct result. One pass is enough unless a parent is rejected as a
    duplicate.
    """
    df = materialize(df)
    required_parents = [
        _find_required_parents(df, fk, existing_df, prior_rejects_df)
        for fk in foreign_keys
    ]
    pointers_df = materialize(
        _build_parent_pointers(df, foreign_keys, required_parents)
    )
    while True:
        resolved_df = materialize(_resolve_parent_pointers(df, pointers_df))
        validated_df = reject_duplicates(resolved_df)
        if validated_df is resolved_df and len(foreign_keys) == 1:
            return validated_df
        previous_df = pointers_df
        pointers_df = materialize(
            _build_parent_pointers(validated_df, foreign_keys, required_parents)
        )
        if pointers_df.exceptAll(previous_df).isEmpty():
            return validated_df


def _find_required_parents(
    df: DataFrame,
    fk: ForeignKey,
    existing_df: DataFrame,
    prior_rejects_df: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return each child's parent key (``wanted``), and the keys missing from ``existing_df``.

    For each missing key, ``earlier`` holds the cause of any prior rejection.
    """
    fk_col = F.col(fk.column)
    needs_check = F.col(OUTCOME).isNull() & ~fk_col.eqNullSafe(F.col(fk.parent_column))
    children = df.filter(needs_check & fk_col.isNotNull()).select(
        LOAD, ROW_ID, fk_col.alias("wanted")
    )
    children = Selection.of(children, "wanted")
    parent_key = F.col(fk.parent_column).alias("wanted")
    matched_df = children.matching(
        existing_df.filter(fk.parent_where or "true").select(parent_key), "wanted"
    )
    missing_df = (
        children.rows.select("wanted")
        .distinct()
        .join(matched_df, "wanted", "left_anti")
    )
    if prior_rejects_df is None:
        return children.rows, missing_df.withColumn("earlier", F.lit(None))
    rejected_df = children.matching(
        prior_rejects_df.select(parent_key, CAUSE), "wanted"
    )
    causes_df = rejected_df.groupBy("wanted").agg(F.min(CAUSE).alias("earlier"))
    return children.rows, missing_df.join(causes_df, "wanted", "left")


def _build_parent_pointers(
    validated_df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    required_parents: Sequence[tuple],
) -> DataFrame:
    """Map each unresolved row to the ``parent`` row it depends on, or to its outcome and cause.

    ``validated_df`` holds the outcomes from the latest iteration. With multiple foreign keys, the
    first one violated takes precedence.
    """
    is_accepted = F.col(OUTCOME).isNull()
    row_id = F.col(ROW_ID)

    def build_fk_pointers(fk_index: int, fk: ForeignKey) -> DataFrame:
        candidates_df = validated_df.filter(fk.parent_where or "true")
        candidates_df = candidates_df.groupBy(
            F.col(fk.parent_column).alias("wanted")
        ).agg(
            F.min(F.when(is_accepted, row_id)).alias("holder"),
            F.min(row_id).alias("first"),
            F.min_by(null_as_false(F.col(OUTCOME) == REPEATED_KEY), row_id).alias(
                "first_lost_key"
            ),
        )
        parent_accepted = null_as_false(F.col("holder") < row_id)
        parent_seen = null_as_false(F.col("first") < row_id)
        parent_is_duplicate = ~parent_accepted & parent_seen & F.col("first_lost_key")
        inherited_cause = F.when(
            parent_is_duplicate, F.struct(LOAD, F.col("first").alias(ROW_ID))
        )
        inherited_cause = inherited_cause.when(~parent_seen, F.col("earlier"))
        parent_row_id = F.when(parent_accepted, F.col("holder")).when(
            parent_seen & ~parent_is_duplicate, F.col("first")
        )
        outcome = F.when(inherited_cause.isNotNull(), REFUSED_PARENT).when(
            ~parent_seen, fk.refusal
        )
        children_df, missing_df = required_parents[fk_index]
        return join_grouped(
            children_df, missing_df.join(candidates_df, "wanted", "left"), "wanted"
        ).select(
            ROW_ID,
            F.struct(
                parent_accepted.alias("is_held"), F.lit(fk_index).alias("number")
            ).alias("precedence"),
            parent_row_id.alias("parent"),
            outcome.alias(OUTCOME),
            F.coalesce(inherited_cause, build_self_cause()).alias(CAUSE),
        )

    pointers_df = union_by_name(
        build_fk_pointers(*indexed_fk) for indexed_fk in enumerate(foreign_keys)
    )
    selected_df = (
        get_min_row_per_key(pointers_df, [ROW_ID], ["precedence"])
        if len(foreign_keys) > 1
        else pointers_df
    )
    return selected_df.drop("precedence")


def _resolve_parent_pointers(df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    """Follow parent pointers to set each row's outcome and cause.

    Rejected rows are the roots. A chain that leaves the pointer graph has reached a row with no
    unresolved parent, so its rows are not rejected.
    """
    rejected_df = df.dropna(subset=OUTCOME).select(
        ROW_ID, OUTCOME, build_self_cause().alias(CAUSE)
    )
    nodes_df = union_by_name([pointers_df, rejected_df])
    traversal_df = traverse_parent_links(
        nodes_df.select(F.col(ROW_ID).alias("node"), "parent")
    )
    roots_df = nodes_df.filter("parent IS NULL").select(ROW_ID, OUTCOME, CAUSE)
    outcome = F.when(F.col("steps") > 0, REFUSED_PARENT).otherwise(
        F.col("root_outcome")
    )
    propagated_df = (
        traversal_df.filter(F.col("outcome") == ROOT)
        .join(roots_df.toDF("reached", "root_outcome", "_cause"), "reached")
        .select(F.col("node").alias(ROW_ID), outcome.alias("_outcome"), "_cause")
    )
    resolved_cols = {
        OUTCOME: F.col("_outcome"),
        CAUSE: F.coalesce("_cause", build_self_cause()),
    }
    return (
        df.join(propagated_df, ROW_ID, "left")
        .withColumns(resolved_cols)
        .drop("_outcome", "_cause")
    )
