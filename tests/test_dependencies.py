"""Tests that dependency discovery matches brute force and that designs rejoin losslessly."""

from functools import cache
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.operators import discovery
from tablewright.operators.dependencies import (
    Dependency,
    check_dependencies,
    compute_attribute_closure,
    find_approximate_dependencies,
)
from tablewright.operators.design import (
    Relation,
    get_declared_dependencies,
    synthesize_design,
)
from tablewright.operators.discovery import discover_dependencies
from tablewright.operators.normalize import audit_design, derive_design, rejoin_tables
from tablewright.plans.bookshop.dependencies import discover_all_book_dependencies
from tablewright.plans.bookshop.sql import DISTINCT_BOOK_LINES
from tablewright.sources.reading import create_inline_table
from tests.support import to_multiset, run_sql, collect_tuples

COLUMNS = tuple("abcdefg")


def brute_force_dependencies(
    rows: list[tuple], max_determinant_size: int
) -> set[Dependency]:
    def determines(determinant: tuple[str, ...], dependent: str) -> bool:
        def select_distinct(columns):
            return {
                tuple(row[COLUMNS.index(column)] for column in columns) for row in rows
            }

        return len(select_distinct(determinant)) == len(
            select_distinct((*determinant, dependent))
        )

    return {
        Dependency(determinant, dependent)
        for size in range(1, max_determinant_size + 1)
        for determinant in combinations(COLUMNS, size)
        for dependent in COLUMNS
        if dependent not in determinant and determines(determinant, dependent)
        if not any(
            subset and determines(subset, dependent)
            for subset in combinations(determinant, size - 1)
        )
    }


def make_correlated_rows(seed: int, count: int) -> list[tuple]:
    """Generate rows with a 1:1 column pair, a constant, nulls, and 2- and 3-column dependencies."""
    rng = Random(seed)
    base_rows = ([rng.randrange(4) for _ in range(3)] for _ in range(count))
    return [
        (a, b or None, c, -a, (a + b) % 3, (a + b + c) % 2 or None, 7)
        for a, b, c in base_rows
    ]


def make_df(spark, rows: list[tuple]):
    return create_inline_table(
        spark, rows, ", ".join(f"{column} int" for column in COLUMNS)
    )


@pytest.mark.parametrize("count", [9, 200])
def test_discovery_matches_brute_force(spark, count):
    rows = make_correlated_rows(seed=count, count=count)
    assert set(
        discover_dependencies(make_df(spark, rows), 3)
    ) == brute_force_dependencies(rows, 3)


@pytest.mark.parametrize("probed_rows", [20, 1000])
def test_discovery_matches_brute_force_for_any_determinant_size(
    spark, monkeypatch, probed_rows
):
    monkeypatch.setattr(discovery, "PROBED_ROWS", probed_rows)
    rng = Random(probed_rows)
    base_rows = ([rng.randrange(3) for _ in range(5)] for _ in range(100))
    rows = [
        (*values, sum(values) % 3 or None, rng.randrange(90)) for values in base_rows
    ]
    discovered = discover_dependencies(make_df(spark, rows * 2))
    assert Dependency(tuple("abcde"), "f") in discovered
    assert set(discovered) == brute_force_dependencies(rows, len(COLUMNS))


def test_bookshop_dependencies_match_brute_force_distinct_counts(spark, sample):
    lines = run_sql(sample, DISTINCT_BOOK_LINES).to_pydict()
    count_distinct = cache(lambda columns: len(set(zip(*map(lines.get, columns)))))

    def determines(determinant: tuple[str, ...], dependent: str) -> bool:
        return count_distinct(frozenset(determinant)) == count_distinct(
            frozenset((*determinant, dependent))
        )

    expected = {
        (",".join(determinant), dependent)
        for size in range(1, len(lines))
        for determinant in combinations(sorted(lines), size)
        for dependent in lines.keys() - determinant
        if determines(determinant, dependent)
        if not any(
            determines(subset, dependent)
            for subset in combinations(determinant, size - 1)
        )
    }
    assert max(determinant.count(",") for determinant, _ in expected) > 1
    assert (
        set(collect_tuples(discover_all_book_dependencies(spark, sample))) == expected
    )


def test_exact_check_detects_violations_hidden_by_hash_collisions(spark, monkeypatch):
    original_agree_sets = discovery._agree_sets
    rows = make_correlated_rows(seed=9, count=9)
    monkeypatch.setattr(
        discovery,
        "_agree_sets",
        lambda *args: original_agree_sets(*args) if args[-1] else [],
    )
    assert set(
        discover_dependencies(make_df(spark, rows), 1)
    ) == brute_force_dependencies(rows, 1)


def test_three_column_dependency_is_extracted_to_separate_table(spark):
    digit_exprs = (
        f"id DIV {5**position} % 5 AS {name}" for position, name in enumerate("abcd")
    )
    keys_df = spark.range(625).selectExpr(*digit_exprs)
    design, _ = derive_design(
        keys_df.selectExpr("*", "(a + b + c) % 2 AS e"), tolerance=0
    )
    assert {(table.key, table.attributes) for table in design} == {
        (("a", "b", "c", "d"), ()),
        (("a", "b", "c"), ("e",)),
    }


def test_discovery_detects_single_violation_among_many_rows(spark, monkeypatch):
    monkeypatch.setattr(discovery, "PROBED_ROWS", 50)
    df = spark.range(5000).selectExpr(
        "id div 2 AS pair", "nullif(id div 2, id - 2001) AS label"
    )
    assert Dependency(("pair",), "label") not in discover_dependencies(df, 1)


def test_discovery_handles_a_wide_table(spark):
    df = spark.range(300).selectExpr(*(f"id % {n} AS mod_{n}" for n in range(2, 72)))
    assert set(discover_dependencies(df, 1)) == {
        Dependency((f"mod_{n}",), f"mod_{divisor}")
        for n in range(2, 72)
        for divisor in range(2, n)
        if n % divisor == 0
    }


def test_dependency_check_is_null_safe_on_both_sides(spark):
    rows = [(None, 1, "x"), (None, 1, None), (2, 1, None), (2, 1, None)]
    df = create_inline_table(spark, rows, "a int, b int, c string")
    declared = [
        Dependency(("a", "b"), "c"),
        Dependency(("c",), "a"),
        Dependency(("a",), "b"),
    ]
    assert to_multiset(check_dependencies(df, declared)) == to_multiset(
        [("a,b", "c", "NULL,1", 2), ("c", "a", "NULL", 2)]
    )


def test_approximate_dependencies_exclude_nearly_unique_determinant(spark):
    df = spark.range(400).selectExpr(
        "greatest(id, 3) AS serial", "id % 20 AS town", "if(id = 7, 9, id % 4) AS area"
    )
    assert find_approximate_dependencies(df, tolerance=0.05) == [
        Dependency(("town",), "area")
    ]


def test_two_column_dependency_is_extracted_to_separate_table_despite_dirty_row(spark):
    keys_df = spark.range(600).selectExpr(
        "id % 10 AS a", "id DIV 10 % 10 AS b", "id DIV 100 AS c"
    )
    df = keys_df.selectExpr("*", "a * b % 4 AS d", "if(a + b + c = 0, 7, c % 2) AS e")
    design, validated_df = derive_design(df, tolerance=0.05)
    assert {(table.key, table.attributes) for table in design} == {
        (("a", "b", "c"), ()),
        (("a", "b"), ("d",)),
        (("c",), ("e",)),
    }
    assert validated_df.dropna().count() == 1


def test_transitive_dependency_is_extracted_to_separate_table():
    discovered = [
        Dependency((d,), column)
        for d, column in ("ab", "ac", "ad", "bc", "bd", "cb", "cd")
    ]
    design = synthesize_design(list("abcde"), discovered)
    assert [(table.key, table.attributes) for table in design] == [
        (("a", "e"), ()),
        (("a",), ("b",)),
        (("b",), ("c", "d")),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(st.tuples(*[st.integers(0, 2)] * len(COLUMNS)), max_size=9))
def test_first_synthesized_table_determines_all_columns(rows):
    discovered = brute_force_dependencies(rows, 2)
    design = synthesize_design(COLUMNS, list(discovered))
    declared = get_declared_dependencies(design)
    assert compute_attribute_closure(design[0].columns, declared) == set(COLUMNS)
    assert all(
        d.dependent in compute_attribute_closure(d.determinant, discovered)
        for d in declared
    )
    assert len({table.name for table in design}) == len(design)


def test_synthesized_tables_rejoin_losslessly(spark):
    rows = set(make_correlated_rows(seed=3, count=30))
    design = synthesize_design(COLUMNS, list(brute_force_dependencies(list(rows), 2)))
    wide_df = make_df(spark, list(rows))
    tables = {table.name: wide_df.select(*table.columns).distinct() for table in design}
    assert len(design) > 1
    assert to_multiset(rejoin_tables(tables, design).select(*COLUMNS)) == to_multiset(
        list(rows)
    )


def test_design_audit_detects_duplicate_keys_and_orphans(spark):
    design = [Relation("pets", ("pet",), ("owner",)), Relation("owners", ("owner",))]
    tables = {
        "pets": create_inline_table(spark, [(1, 5), (1, 6)], "pet int, owner int"),
        "owners": create_inline_table(spark, [[5]], "owner int"),
    }
    assert to_multiset(audit_design(tables, design)) == to_multiset(
        [("key of pets", "1", 2), ("pets to owners", "6", 1)]
    )
