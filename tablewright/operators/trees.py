"""Operators for hierarchies stored as a (``node``, ``parent``) adjacency list; roots have a null parent.

Nodes are unique, but edges may form cycles or reference a missing parent. Traversals use pointer
jumping (Wyllie, 1979): each node skips ahead to the ancestor that its current ancestor has reached,
so the number of iterations is logarithmic in the depth and no depth limit is needed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.combine import union_by_name
from tablewright.operators.lists import concat_ordered_by_key
from tablewright.scratch import materialize_with_metrics

ROOT, MISSING, CYCLE = "root", "missing", "cycle"

# Each iteration multiplies the distance covered by this value plus one.
_JUMPS_PER_PASS = 4
# Paths longer than this are only built for nodes that are known to reach a root.
_MAX_UNCHECKED_PATH_LENGTH = 25


def to_parent_links(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    return df.select(F.col(node_col).alias("node"), F.col(parent_col).alias("parent"))


def add_parent_columns(
    df: DataFrame, node_col: str, parent_col: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Self-join to add columns from each row's direct parent, renamed according to ``aliases``."""
    parents = df.select(node_col, *aliases).toDF(parent_col, *aliases.values())
    return df.join(parents, parent_col, "left").select(*df.columns, *aliases.values())


def aggregate_children(edges: DataFrame) -> DataFrame:
    """Return each parent ``node`` with its ``child_count`` and its ordered ``children`` as a string."""
    children = edges.dropna().toDF("child", "node")
    counts = children.groupBy("node").agg(F.count("*").alias("child_count"))
    child_lists = concat_ordered_by_key(
        children, "node", "child", F.col("child").cast("string"), "children"
    )
    return counts.join(child_lists, "node")


def traverse_parent_links(edges: DataFrame) -> DataFrame:
    """Traverse upward from each ``node`` and return its ``outcome``, ``reached`` and ``steps``.

    The outcome is `ROOT` (``reached`` is the root), `MISSING` (``reached`` is the dangling parent id)
    or `CYCLE` (the traversal never terminates). All cyclic traversals stop at the same step count.
    """
    return _complete_walks(_init_walks(edges))


def build_root_paths(edges: DataFrame) -> DataFrame:
    """Return the ``path`` of ids from each ``node`` up to its root, omitting unrooted nodes."""
    walks = _init_walks(edges).withColumn(
        "passed", F.when(F.col("steps") > 0, F.array("node")).otherwise(F.array())
    )
    rooted = _complete_walks(walks).filter(F.col("outcome") == ROOT)
    return rooted.select("node", F.concat("passed", F.array("reached")).alias("path"))


def find_descendants(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` at or below a start node, with its nearest ``start`` and ``depth``.

    Also handles nodes on or below a cycle. ``start_nodes`` must be a single column of distinct ids.
    """
    start_nodes = start_nodes.toDF("node")
    non_start_edges = edges.dropna(subset="parent").join(
        start_nodes, "node", "left_anti"
    )
    walks = traverse_parent_links(union_by_name([non_start_edges, start_nodes])).filter(
        F.col("outcome") == ROOT
    )
    return walks.select(
        "node", F.col("reached").alias("start"), F.col("steps").alias("depth")
    )


def find_surviving_ancestors(deleted_edges: DataFrame) -> DataFrame:
    """Return each deleted ``node`` with the id of its nearest non-deleted ancestor as ``heir``.

    ``heir`` is null if the traversal ends at a deleted root or enters a cycle of deleted nodes.
    """
    surviving_ancestor = F.when(F.col("outcome") == MISSING, F.col("reached"))
    return traverse_parent_links(deleted_edges).select(
        "node", surviving_ancestor.alias("heir")
    )


def find_unrooted_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has no path to a root, with the cause in ``problem``."""
    walks = traverse_parent_links(edges)
    orphaned = walks.filter(F.col("outcome") == MISSING)
    cyclic = walks.filter(F.col("outcome") == CYCLE)
    cycle_nodes = _find_cycle_nodes(cyclic.select("node", "reached")).withColumn(
        "on_cycle", F.lit(True)
    )
    orphan_reason = F.when(F.col("steps") == 1, "missing_parent").otherwise(
        "below_missing_parent"
    )
    cycle_reason = F.when(F.col("on_cycle"), "on_cycle").otherwise("below_cycle")
    return orphaned.select("node", orphan_reason.alias("problem")).union(
        cyclic.join(cycle_nodes, "node", "left").select("node", cycle_reason)
    )


def _init_walks(edges: DataFrame) -> DataFrame:
    is_root = F.col("parent").isNull()
    return edges.select(
        "node",
        F.when(is_root, ROOT).alias("outcome"),
        F.coalesce("parent", "node").alias("reached"),
        (~is_root).cast("bigint").alias("steps"),
    )


def _complete_walks(walks: DataFrame, distance: int = 1) -> DataFrame:
    """Advance active walks, each ``distance`` steps long, until all terminate or prove cyclic."""
    is_active = F.col("outcome").isNull()
    has_paths = "passed" in walks.columns
    completed: list[DataFrame] = []

    def union_with_completed(current: DataFrame) -> DataFrame:
        known = union_by_name([*completed, current])
        # Force a sort-merge join: long paths compress so well that small files may be unsafe to broadcast.
        return (
            known.hint("merge")
            if has_paths and distance > _MAX_UNCHECKED_PATH_LENGTH
            else known
        )

    while True:
        walks = _jump_pointers(walks, known=union_with_completed(walks))
        distance *= _JUMPS_PER_PASS + 1
        walks, metrics = materialize_with_metrics(
            walks,
            open=F.count_if(is_active),
            longest=F.max(F.when(~is_active, F.col("steps"))),
        )
        # A terminating walk visits a node at every shorter distance from its end. If none terminated
        # at this iteration's maximum distance, no longer one exists and all active walks are cyclic.
        if not metrics["open"] or (metrics["longest"] or 0) < distance - 1:
            return union_with_completed(walks.fillna({"outcome": CYCLE}))
        completed.append(walks.filter(~is_active))
        walks = walks.filter(is_active)
        if has_paths and distance == _MAX_UNCHECKED_PATH_LENGTH:
            outcomes = _complete_walks(
                union_with_completed(walks).drop("passed"), distance
            )
            walks = walks.join(
                outcomes.filter(F.col("outcome") == ROOT), "node", "left_semi"
            )


def _jump_pointers(walks: DataFrame, known: DataFrame) -> DataFrame:
    """Repeatedly extend each active walk with the ``known`` walk of the node it has reached."""
    state_columns = [column for column in walks.columns if column != "node"]
    lookup = known.select(
        F.col("node").alias("via"), F.struct(*state_columns).alias("next")
    )
    is_active = F.col("outcome").isNull()
    # Completed walks join on their own node; joining on the root would cause partition skew.
    join_condition = F.when(is_active, F.col("reached")).otherwise(
        F.col("node")
    ) == F.col("via")
    can_advance = is_active & F.col("via").isNotNull()
    transitions = {
        "outcome": (F.col("next.outcome"), F.coalesce("outcome", F.lit(MISSING))),
        "reached": (F.col("next.reached"), F.col("reached")),
        "steps": (F.col("steps") + F.col("next.steps"), F.col("steps")),
        "passed": (F.concat("passed", "next.passed"), F.col("passed")),
    }
    updated_columns = [
        F.when(can_advance, next_value).otherwise(fallback).alias(column)
        for column, (next_value, fallback) in transitions.items()
        if column in state_columns
    ]
    for _ in range(_JUMPS_PER_PASS):
        walks = walks.join(lookup, join_condition, "left").select(
            "node", *updated_columns
        )
    return walks


def _find_cycle_nodes(jumps: DataFrame) -> DataFrame:
    """Return the nodes on a cycle, given the targets of equal-length jumps for all cyclic walks.

    Jumps permute the nodes of each cycle, while nodes below a cycle eventually stop being targets.
    Each iteration keeps only the targets and doubles the jump length, until the node count converges.
    """
    previous_count = None
    while True:
        targets = jumps.select(F.col("reached").alias("node")).distinct()
        doubled = (
            jumps.join(targets, "node", "left_semi")
            .join(jumps.toDF("reached", "further"), "reached")
            .select("node", F.col("further").alias("reached"))
        )
        jumps, metrics = materialize_with_metrics(doubled, nodes=F.count("*"))
        if metrics["nodes"] in (0, previous_count):
            return jumps.select("node")
        previous_count = metrics["nodes"]
