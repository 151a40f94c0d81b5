"""Check tree traversals and closure table updates against a Python reference implementation."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.operators import closure, trees
from tablewright.operators.components import connected_components
from tablewright.operators.rollup import roll_up
from tablewright.operators.validation import get_accepted_rows
from tablewright.sources.reading import create_inline_table
from tests.support import to_multiset, collect_tuples

# Nine nodes on three levels.
SMALL_TREE = {1: None, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 3, 8: 3, 9: 4}

# A node's parent can be any other node, the node itself, null or a nonexistent ID.
PARENT_MAP_STRATEGY = st.lists(
    st.none() | st.integers(0, 26), min_size=25, max_size=25
).map(lambda parents: dict(enumerate(parents)))


def make_chain(start_id: int, length: int, top: int | None) -> dict:
    return {start_id: top} | {
        node: node - 1 for node in range(start_id + 1, start_id + length)
    }


def walk_ancestors(parents: dict, node: int) -> tuple[list[int], str]:
    path = [node]
    while (parent := parents[path[-1]]) is not None:
        if parent not in parents:
            return path, "missing_parent" if len(path) == 1 else "below_missing_parent"
        if parent in path:
            return path, "on_cycle" if parent == node else "below_cycle"
        path.append(parent)
    return path, "rooted"


def reference_closure_pairs(parents: dict) -> list[tuple]:
    traversals = (walk_ancestors(parents, node) for node in parents)
    paths = (path for path, outcome in traversals if outcome == "rooted")
    return [
        (ancestor, path[0], depth)
        for path in paths
        for depth, ancestor in enumerate(path)
    ]


def make_edges_df(spark, parents: dict):
    return create_inline_table(
        spark, list(parents.items()), "node bigint, parent bigint"
    )


def make_closure_df(spark, parents: dict):
    return create_inline_table(
        spark,
        reference_closure_pairs(parents),
        "ancestor bigint, descendant bigint, depth int",
    )


def ids(spark, *nodes: int):
    return create_inline_table(spark, [[node] for node in nodes], "id bigint")


def assert_traversal_matches_reference(spark, parents: dict) -> None:
    outcomes = [(node, walk_ancestors(parents, node)[1]) for node in parents]
    assert to_multiset(
        closure.build_closure(make_edges_df(spark, parents))
    ) == to_multiset(reference_closure_pairs(parents))
    assert to_multiset(
        trees.find_unrooted_nodes(make_edges_df(spark, parents))
    ) == to_multiset([row for row in outcomes if row[1] != "rooted"])


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(parents=PARENT_MAP_STRATEGY)
def test_traversal_matches_reference_for_arbitrary_parent_links(spark, parents):
    assert_traversal_matches_reference(spark, parents)


@pytest.mark.parametrize("length", [4, 5, 6, 24, 25, 26])
def test_chains_ending_near_iteration_boundary_are_not_flagged_as_cycles(spark, length):
    parents = make_chain(0, length, None) | make_chain(100, length, -1) | {200: 200}
    traversals = trees.traverse_parent_links(make_edges_df(spark, parents)).collect()
    results_by_node = {row.node: (row.outcome, row.steps) for row in traversals}
    assert results_by_node[length - 1] == (trees.ROOT, length - 1)
    assert results_by_node[99 + length] == (trees.MISSING, length)
    assert results_by_node[200][0] == trees.CYCLE


def test_traversal_handles_deep_trees_and_long_cycles(spark):
    cycle_with_tail = make_chain(1000, 400, top=1149)
    assert_traversal_matches_reference(
        spark, make_chain(0, 140, None) | make_chain(500, 200, -1) | cycle_with_tail
    )


def test_finds_descendants_on_and_below_cycle(spark):
    parents = {1: 3, 2: 1, 3: 2, 4: 3, 5: None, 6: 5}
    descendants_df = trees.find_descendants(
        make_edges_df(spark, parents), ids(spark, 2)
    )
    assert to_multiset(descendants_df) == to_multiset(
        [(2, 2, 0), (3, 2, 1), (1, 2, 2), (4, 2, 2)]
    )


def test_surviving_ancestor_lookup_skips_all_deleted_nodes(spark):
    deleted_edges = make_chain(10, 30, top=1) | {50: None, 51: 50, 60: 61, 61: 60}
    surviving_ancestors = dict(
        collect_tuples(
            trees.find_surviving_ancestors(make_edges_df(spark, deleted_edges))
        )
    )
    assert surviving_ancestors == {
        node: 1 if node < 50 else None for node in deleted_edges
    }


@pytest.mark.parametrize("hot", [[], [0, 3]])
def test_rollup_counts_distinct_members_per_subtree(spark, hot):
    forest = SMALL_TREE | make_chain(20, 4, None) | {0: 9}
    rng = Random(0)
    facts = [
        (member, walk_ancestors(forest, node)[0][::-1], rng.randint(-5, 9))
        for member in range(12)
        for node in rng.sample(list(forest), rng.randint(1, 8))
    ]
    expected = []
    for node in forest:
        if subtree_facts := [fact for fact in facts if node in fact[1]]:
            members, _, amounts = zip(*subtree_facts)
            expected.append((node, sum(amounts), len(set(members))))
    facts_df = create_inline_table(
        spark, facts, "member bigint, path array<bigint>, amount bigint"
    )
    hot_members_df = create_inline_table(spark, [*zip(hot)], "member bigint")
    assert to_multiset(
        roll_up(facts_df, "member", "amount", hot_members_df)
    ) == to_multiset(expected)


def test_closure_insert_matches_full_rebuild(spark):
    extended_tree = SMALL_TREE | {
        10: 5,
        11: 10,
        12: None,
        13: 12,
        14: 99,
        15: 16,
        16: 15,
    }
    new_pairs_df = closure.closure_insert(
        make_closure_df(spark, SMALL_TREE), make_edges_df(spark, extended_tree)
    )
    assert to_multiset(new_pairs_df) + to_multiset(
        reference_closure_pairs(SMALL_TREE)
    ) == to_multiset(reference_closure_pairs(extended_tree))


def test_closure_node_and_subtree_deletes_match_full_rebuild(spark):
    closure_df = make_closure_df(spark, SMALL_TREE)
    deleted_ids_df = ids(spark, 2)
    pruned = {
        node: parent for node, parent in SMALL_TREE.items() if 2 not in (node, parent)
    }
    reparented = pruned | {5: 1, 6: 1}
    assert [
        len(reference_closure_pairs(tree)) for tree in (SMALL_TREE, reparented, pruned)
    ] == [22, 18, 14]
    assert to_multiset(
        closure.closure_delete_nodes(closure_df, deleted_ids_df)
    ) == to_multiset(reference_closure_pairs(reparented))
    assert to_multiset(
        closure.closure_delete_subtrees(closure_df, deleted_ids_df)
    ) == to_multiset(reference_closure_pairs(pruned))


def test_applies_nested_moves_in_one_batch_and_rejects_unsafe_moves(spark):
    closure_df = make_closure_df(spark, SMALL_TREE)
    valid_moves = {2: 9, 5: 4}
    into_own_subtree = {3: 7}
    into_moved_subtree = {8: 6}
    to_missing_parent = {7: 99}
    requested_moves = (
        valid_moves | into_own_subtree | into_moved_subtree | to_missing_parent
    )
    accepted_df = get_accepted_rows(
        closure.validate_moves(closure_df, make_edges_df(spark, requested_moves))
    )
    assert dict(collect_tuples(accepted_df)) == valid_moves
    assert to_multiset(closure.closure_move(closure_df, accepted_df)) == to_multiset(
        reference_closure_pairs(SMALL_TREE | valid_moves)
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 560)),
        (7000, 7000),
    ]
    component_by_node = dict(
        collect_tuples(
            connected_components(
                create_inline_table(spark, edges, "a bigint, b bigint")
            )
        )
    )
    assert component_by_node == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 560), 900], 500
    )
