"""Discover all minimal functional dependencies, with determinants of any width.

The columns on which two rows match form an agree set, and no subset of it determines a column
outside it. A column's candidate determinants are therefore the minimal hitting sets of the
difference sets of all such pairs (Flach and Savnik, 1999). Spark searches for pairs that violate
the current candidates, which are then minimally extended until no violations remain. As in HyFD
(Papenbrock and Naumann, 2016), this tests only the column sets on the boundary between invalid and
valid dependencies, rather than entire lattice levels.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.operators.balance import repartition_for_parallelism
from tablewright.operators.dependencies import (
    Columns,
    Dependency,
    compute_attribute_closure,
    find_conflicting_rows,
)
from tablewright.scratch import materialize, materialize_counted

# Approximate number of rows the initial passes sample from each candidate's groups.
PROBED_ROWS = 50_000
PAIRS_PER_DETERMINANT = 64

_DETERMINES, _DEPENDS = 1, 2
# Size of the row-level sample, as a fraction of `PROBED_ROWS`.
_SAMPLE_FRACTION = 0.1


def discover_dependencies(
    rows: DataFrame, most_columns: int | None = None, known: Sequence[Dependency] = ()
) -> list[Dependency]:
    """Return all minimal dependencies, narrowest first, optionally up to ``most_columns`` wide.

    Null is treated as a value, and a constant column depends on every other column. Candidates are
    pruned by comparing hashes in a sample of groups, then validated against the values of all rows.
    Later candidates are implied by those already tested, so only rows in violating groups can
    invalidate them. The search repeats on those rows until no violations remain, so the result is
    exact. ``known`` dependencies skip validation. Pass materialized rows, as they are scanned
    several times.
    """
    slices = rows.count() // PROBED_ROWS + 1
    candidates = _CandidateDeterminants(rows.columns, most_columns)
    texts = rows.select(
        [F.col(name).cast("string").alias(name) for name in rows.columns]
    )
    if slices > 1:
        # Group sampling can miss a low-cardinality determinant entirely; row sampling cannot.
        sample_df = materialize(texts.sample(_SAMPLE_FRACTION / slices, seed=0))
        _prune_candidates(sample_df, candidates, 1, seed=0)
    _prune_candidates(repartition_for_parallelism(texts), candidates, slices, seed=0)
    for seed in count(1):
        tested = _group_by_determinant(_compute_basis(candidates.listed(), known))
        texts, conflict_count = materialize_counted(
            find_conflicting_rows(texts, tested, seed)
        )
        if not conflict_count:
            return candidates.listed()
        # Violations masked by a hash collision in this pass are caught with the next seed.
        _prune_candidates(
            texts, candidates, 1, seed, only_basis=conflict_count > PROBED_ROWS
        )


class _CandidateDeterminants:
    """Tracks each column's minimal determinants that no row pair has violated so far."""

    def __init__(self, columns: Sequence[str], most_columns: int | None):
        self._columns = list(columns)
        self._most_columns = most_columns or len(columns)
        self._determinants = {
            name: {frozenset([other]) for other in columns if other != name}
            for name in columns
        }

    def refute(self, agree_set: frozenset[str]) -> None:
        """Update the candidates with a row pair's agree set (one step of Berge's algorithm)."""
        difference_set = self._determinants.keys() - agree_set
        for dependent in difference_set:
            violated = {
                lhs for lhs in self._determinants[dependent] if lhs <= agree_set
            }
            retained = self._determinants[dependent] - violated
            extended = (
                lhs | {column}
                for lhs in violated
                if len(lhs) < self._most_columns
                for column in difference_set - {dependent}
            )
            minimal = {
                lhs for lhs in extended if not any(map(lhs.issuperset, retained))
            }
            self._determinants[dependent] = retained | minimal

    def listed(self) -> list[Dependency]:
        sort_keys = sorted(
            (
                len(lhs),
                sorted(map(self._columns.index, lhs)),
                self._columns.index(dependent),
            )
            for dependent, determinants in self._determinants.items()
            for lhs in determinants
        )
        get_name = self._columns.__getitem__
        return [
            Dependency(tuple(map(get_name, lhs)), get_name(rhs))
            for _, lhs, rhs in sort_keys
        ]


def _prune_candidates(
    texts: DataFrame,
    candidates: _CandidateDeterminants,
    slices: int,
    seed: int,
    only_basis: bool = False,
) -> None:
    """Prune candidates against ``1 / slices`` of the groups until no violations are found."""
    passed: set[Dependency] = set()
    while True:
        dependencies = (
            _compute_basis(candidates.listed()) if only_basis else candidates.listed()
        )
        tested = _group_by_determinant(d for d in dependencies if d not in passed)
        if not tested:
            return
        for agree_set in sorted(
            _agree_sets(texts, tested, slices, seed), key=len, reverse=True
        ):
            candidates.refute(agree_set)
        remaining = set(candidates.listed())
        for determinant, dependents in tested.items():
            # Pairs are capped per determinant, so one dependent's violations can mask another's.
            if (
                group := {Dependency(determinant, name) for name in dependents}
            ) <= remaining:
                passed |= group


def _agree_sets(
    texts: DataFrame, tested: Mapping[Columns, Sequence[str]], slices: int, seed: int
) -> list[frozenset[str]]:
    """Return the agree sets of a bounded number of violating row pairs per determinant."""
    columns = texts.columns
    roles = [
        [
            _DETERMINES if name in key else _DEPENDS * (name in tested[key])
            for name in columns
        ]
        for key in tested
    ]
    hashes = [
        F.xxhash64(F.lit(seed), F.lit(index), name)
        for index, name in enumerate(columns)
    ]
    hashed_df = texts.select(
        F.array(*hashes).alias("codes"), F.array(*columns).alias("values")
    )
    hashed_df = hashed_df.withColumn("row", F.xxhash64("codes"))

    def combine_hashes(role: int) -> Column:
        role_hashes = (
            F.when(F.col("roles")[index] == role, F.col("codes")[index]).otherwise(0)
            for index in range(len(columns))
        )
        return reduce(Column.bitwiseXOR, role_hashes)

    exploded_roles = F.posexplode(array_literal(roles, "array<tinyint>"))
    candidate_window = Window.partitionBy("candidate").orderBy("group")
    pairs_df = (
        hashed_df.select("row", "codes", exploded_roles.alias("candidate", "roles"))
        .withColumn("group", F.xxhash64("candidate", combine_hashes(_DETERMINES)))
        .filter(F.col("group") % slices == 0)
        .withColumn("value", combine_hashes(_DEPENDS))
        .groupBy("candidate", "group")
        .agg(
            F.min_by("row", "value").alias("one"),
            F.max_by("row", "value").alias("other"),
        )
        .filter("one != other")
        .withColumn("place", F.row_number().over(candidate_window))
        .filter(F.col("place") <= PAIRS_PER_DETERMINANT)
        .select("group", F.explode(F.array("one", "other")).alias("row"))
    )
    pair = F.min_by("values", "row"), F.max_by("values", "row")
    grouped = hashed_df.join(F.broadcast(pairs_df), "row").groupBy("group")
    matches_df = grouped.agg(
        F.zip_with(*pair, lambda a, b: a.eqNullSafe(b)).alias("agrees")
    )
    return [
        frozenset(name for name, is_equal in zip(columns, flags) if is_equal)
        for (flags,) in matches_df.select("agrees").distinct().collect()
    ]


def _compute_basis(
    dependencies: Iterable[Dependency], known: Sequence[Dependency] = ()
) -> list[Dependency]:
    """Return the dependencies not implied by ``known`` and earlier ones. If these hold, all do."""
    basis = list(known)
    for dependency in dependencies:
        if dependency.dependent not in compute_attribute_closure(
            dependency.determinant, basis
        ):
            basis.append(dependency)
    return basis[len(known) :]


def _group_by_determinant(
    dependencies: Iterable[Dependency],
) -> dict[Columns, list[str]]:
    grouped = defaultdict(list)
    for dependency in dependencies:
        grouped[dependency.determinant].append(dependency.dependent)
    return grouped
