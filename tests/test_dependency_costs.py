"""Tests for the shuffle cost and exactness of dependency discovery, scoring and enforcement."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tablewright.operators import dependencies, discovery
from tablewright.operators.design import Relation
from tablewright.operators.normalize import validate_by_majority
from tests.measuring import run_and_get_plan_nodes, get_max_shuffled_rows
from tests.support import to_multiset, settings
from tests.test_dependencies import COLUMNS, make_df, make_correlated_rows


def reference_scores(rows: list[tuple]) -> list[tuple]:
    scores = []
    for lhs, rhs in permutations(range(len(COLUMNS)), 2):
        groups = defaultdict(Counter)
        for row in rows:
            groups[row[lhs]][row[rhs]] += 1
        conflicts = len(rows) - sum(max(group.values()) for group in groups.values())
        scores.append((COLUMNS[lhs], COLUMNS[rhs], conflicts, len(rows), len(groups)))
    return scores


def test_majority_validation_rejects_outliers_without_shuffling_input_rows(spark):
    df = spark.range(9000).selectExpr(
        "id", "nullif(id DIV 3, 0) AS key", "if(id IN (1, 7), NULL, id DIV 3) AS label"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        validated_df = validate_by_majority(
            df, [Relation("labels", ("key",), ("label",))]
        )
        assert get_max_shuffled_rows(run_and_get_plan_nodes(validated_df), "id") == 0
    assert to_multiset(
        validated_df.dropna(subset="reject_reason").select("id")
    ) == to_multiset([(1,), (7,)])


def test_approximate_discovery_prunes_candidates_before_full_scoring(
    spark, monkeypatch
):
    rows = [
        (
            n // 4,
            n // 8 if n % 50 else None,
            n % 251,
            n % 241,
            n % 239,
            n % 233,
            n % 233 // 2,
        )
        for n in range(2000)
    ]
    scored_pairs = []
    original_score = dependencies.score_dependencies
    monkeypatch.setattr(
        dependencies,
        "score_dependencies",
        lambda *args: scored_pairs.extend(args[1]) or original_score(*args),
    )
    discovered = dependencies.find_approximate_dependencies(
        make_df(spark, rows), tolerance=0.05
    )
    assert {
        (*dependency.determinant, dependency.dependent) for dependency in discovered
    } == {
        (lhs, rhs)
        for lhs, rhs, conflicts, row_count, distinct_count in reference_scores(rows)
        if conflicts <= 0.05 * (row_count - distinct_count)
    }
    assert scored_pairs == [("a", "b"), ("f", "g")]


def test_larger_determinants_are_checked_only_on_violating_groups(spark, monkeypatch):
    rows_per_slice = []
    original_agree_sets = discovery._agree_sets

    def spy_agree_sets(strings_df, candidates, num_slices, seed):
        rows_per_slice.append(strings_df.count() // num_slices)
        return original_agree_sets(strings_df, candidates, num_slices, seed)

    monkeypatch.setattr(discovery, "PROBED_ROWS", 200)
    monkeypatch.setattr(discovery, "_agree_sets", spy_agree_sets)
    df = spark.range(5000).selectExpr(
        "id DIV 2 AS pair", "id % 2 AS side", "if(id = 4001, NULL, id DIV 4) AS label"
    )
    assert discovery.discover_dependencies(df) == [
        dependencies.Dependency(("pair", "side"), "label")
    ]
    assert max(rows_per_slice) <= 200


@pytest.mark.parametrize("hot_rows", [100, 50_000])
def test_scoring_is_exact_and_shuffles_at_most_one_row_per_cell(
    spark, monkeypatch, hot_rows
):
    rows = [
        (*row[:-1], n // 2)
        for n, row in enumerate(make_correlated_rows(seed=5, count=400))
    ]
    rows += [(n,) * len(COLUMNS) for n in range(1000, 1600)]
    df, collected_dfs = make_df(spark, rows), []
    original_collect = type(df).collect
    monkeypatch.setattr(dependencies, "HOT_KEY_ROWS", hot_rows, raising=False)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(df),
            "collect",
            lambda self: collected_dfs.append(self) or original_collect(self),
        )
        scores = dependencies.score_dependencies(
            df, list(combinations(COLUMNS, 2))
        ).collect()
    assert to_multiset(scores) == to_multiset(reference_scores(rows))
    plan_nodes = [
        node
        for result_df in collected_dfs
        for node in run_and_get_plan_nodes(result_df)
    ]
    assert 0 < get_max_shuffled_rows(plan_nodes, "value") <= len(rows) * len(COLUMNS)
