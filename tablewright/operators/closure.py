"""Hierarchies stored as a closure table: ``ancestor``, ``descendant`` and their relative ``depth``.

Every node is its own ancestor at depth 0. Roots are hot keys in ``ancestor``, but a descendant has
only one row per level above it, so the updates here are keyed by descendant.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label
from tablewright.operators.combine import (
    get_max_row_per_key,
    join_grouped,
    get_min_row_per_key,
    union_by_name,
)
from tablewright.operators.summaries import audit_summary_drift
from tablewright.operators.trees import build_root_paths
from tablewright.operators.validation import REJECT_REASON

PAIR_COLUMNS = ("ancestor", "descendant", "depth")


def build_closure(edges: DataFrame) -> DataFrame:
    """Build a closure table from an adjacency list, excluding nodes with no path to a root."""
    return _paths_to_closure(build_root_paths(edges))


def closure_nodes(closure: DataFrame) -> DataFrame:
    return closure.filter(F.col("depth") == 0).select(F.col("descendant").alias("node"))


def closure_descendants(closure: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the subtree pairs for ``start_nodes``, a single column of IDs, using one join."""
    return closure.join(start_nodes.toDF("ancestor"), "ancestor", "left_semi")


def closure_depths(closure: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, ``depth`` below that root and ``subtree_size``."""
    root_pairs = get_max_row_per_key(
        closure.select(*PAIR_COLUMNS), ["descendant"], ["depth"]
    )
    subtree_sizes = closure.groupBy("ancestor").count()
    return root_pairs.toDF("node", "root", "depth").join(
        subtree_sizes.toDF("node", "subtree_size"), "node"
    )


def subtree_items(
    closure: DataFrame,
    start_nodes: DataFrame,
    nodes: DataFrame,
    items: DataFrame,
    key: str,
) -> DataFrame:
    """Return the items in each start node's subtree, with ``ancestor``, ``depth`` and node columns.

    ``key`` is the primary key of ``nodes`` and the foreign key in ``items``.
    """
    descendants = closure_descendants(closure, start_nodes).withColumnRenamed(
        "descendant", key
    )
    return join_grouped(items, descendants.join(nodes, key), key)


def audit_closure(closure: DataFrame, edges: DataFrame) -> DataFrame:
    """Return closure pairs that are unexpected, missing or stored with the wrong depth."""
    key = ["ancestor", "descendant"]
    return audit_summary_drift(closure, build_closure(edges), key, {"depth": "depth"})


def closure_insert(closure: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the pairs to append for new nodes, which may be descendants of one another.

    Only the new nodes are traversed, up to their nearest existing ancestor. Higher ancestors are
    read from the closure table.
    """
    existing_nodes = closure_nodes(closure)
    new_edges = edges.join(existing_nodes, "node", "left_anti")
    existing_parents = (
        new_edges.select(F.col("parent").alias("node"))
        .distinct()
        .join(existing_nodes, "node", "left_semi")
    )
    paths = build_root_paths(union_by_name([new_edges, existing_parents])).join(
        existing_parents, "node", "left_anti"
    )
    path_ends = paths.select(
        "node",
        F.element_at("path", -1).alias("descendant"),
        (F.size("path") - 1).alias("below"),
    )
    ancestors = path_ends.join(closure.filter(F.col("depth") > 0), "descendant")
    return _paths_to_closure(paths).union(
        ancestors.select("ancestor", "node", F.col("depth") + F.col("below"))
    )


def closure_delete_subtrees(closure: DataFrame, deleted: DataFrame) -> DataFrame:
    """Remove the ``deleted`` nodes and all of their descendants from the closure."""
    nodes_to_delete = closure_descendants(closure, deleted).select("descendant")
    return closure.join(nodes_to_delete, "descendant", "left_anti").select(
        *PAIR_COLUMNS
    )


def closure_delete_nodes(closure: DataFrame, deleted: DataFrame) -> DataFrame:
    """Remove the ``deleted`` nodes from the closure and shorten the paths through them."""
    remaining_pairs = closure.join(
        deleted.toDF("ancestor"), "ancestor", "left_anti"
    ).join(deleted.toDF("descendant"), "descendant", "left_anti")
    depth_window = Window.partitionBy("descendant").orderBy("depth")
    return remaining_pairs.withColumn(
        "depth", F.row_number().over(depth_window) - 1
    ).select(*PAIR_COLUMNS)


def validate_moves(closure: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate requests to move a ``node`` to a new ``parent``, adding a ``reject_reason``.

    A move is accepted only if the new parent is outside every subtree requested to move. This
    guarantees that applying any number of moves at once cannot create a cycle.
    """

    def add_flag(nodes: DataFrame, key_column: str, flag_column: str) -> DataFrame:
        return nodes.toDF(key_column).withColumn(flag_column, F.lit(True))

    nodes = closure_nodes(closure)
    affected_nodes = closure_descendants(closure, requests.select("node")).select(
        "descendant"
    )
    parent_flags = add_flag(nodes, "parent", "parent_found").join(
        add_flag(affected_nodes.distinct(), "parent", "parent_moves"), "parent", "left"
    )
    reason = first_matching_label(
        {
            "the node reaches no root": F.col("node_found").isNull(),
            "the new parent is missing or reaches no root": F.col(
                "parent_found"
            ).isNull(),
            "the new parent is at or below a node that asks to move": F.col(
                "parent_moves"
            ),
        }
    )
    flagged_requests = requests.join(
        add_flag(nodes, "node", "node_found"), "node", "left"
    )
    joined_df = join_grouped(flagged_requests, parent_flags, "parent", "left")
    return joined_df.select("node", "parent", reason.alias(REJECT_REASON))


def closure_move(closure: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply moves accepted by `validate_moves` to the closure, moving each node with its subtree.

    Each node keeps its ancestors up to the nearest moved one, then inherits that ancestor's new
    ancestors.
    """
    moved_nodes = moves.select(F.col("node").alias("ancestor"), "parent")
    moved_descendants = closure.join(moved_nodes, "ancestor").select(
        "descendant", F.col("depth").alias("cut"), "parent"
    )
    nearest_moves = get_min_row_per_key(moved_descendants, ["descendant"], ["cut"])
    unchanged_pairs = closure.join(nearest_moves, "descendant", "left").filter(
        "cut IS NULL OR depth <= cut"
    )
    parent_ancestors = closure.withColumnRenamed("descendant", "parent")
    new_pairs = nearest_moves.join(parent_ancestors, "parent").withColumn(
        "depth", F.col("depth") + F.col("cut") + 1
    )
    return unchanged_pairs.select(*PAIR_COLUMNS).union(new_pairs.select(*PAIR_COLUMNS))


def _paths_to_closure(paths: DataFrame) -> DataFrame:
    return paths.select(
        F.col("node").alias("descendant"),
        F.posexplode("path").alias("depth", "ancestor"),
    ).select(*PAIR_COLUMNS)
