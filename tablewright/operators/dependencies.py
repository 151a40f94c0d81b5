"""Validate and score functional dependencies. Null is treated as a regular value.

Candidates are validated together: each row is exploded once per candidate and grouped with partial
aggregation, so frequent values are reduced before the shuffle. Scoring has too many candidates for
that approach, so it replicates each row only once per column.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.functions.text import format_key
from tablewright.operators.balance import (
    HOT_KEY_ROWS,
    hot_keys,
    split_by_hot_keys,
    task_count,
)
from tablewright.operators.combine import union_by_name, union_with_source_label
from tablewright.scratch import materialize_counted
from tablewright.sources.reading import create_inline_table

Columns = tuple[str, ...]

_SAMPLES_PER_HOT_VALUE = 100
# Column pairs are screened on a fraction of the groups equal to this factor times the tolerance.
_SCREENING_TOLERANCE_FACTOR = 3
_SCORES_SCHEMA = (
    "determinant string, dependent string, "
    "conflict_rows bigint, row_count bigint, determinant_values bigint"
)


@dataclass(frozen=True)
class Dependency:
    """A functional dependency: the ``determinant`` columns determine the ``dependent`` column."""

    determinant: Columns
    dependent: str


def compute_attribute_closure(
    columns: Iterable[str], dependencies: Collection[Dependency]
) -> frozenset[str]:
    """Return the given columns and all columns they determine, directly or transitively."""
    closure = set(columns)
    while (
        implied := {
            d.dependent for d in dependencies if closure.issuperset(d.determinant)
        }
        - closure
    ):
        closure |= implied
    return frozenset(closure)


def check_dependencies(
    rows: DataFrame, dependencies: Sequence[Dependency]
) -> DataFrame:
    """Return each ``determinant_value`` that violates a dependency, with its ``value_count``."""
    exploded_df = _explode_by_candidate(
        rows, [(d.dependent, *d.determinant) for d in dependencies]
    ).distinct()
    determinant = exploded_df.columns[2:]
    violations = (
        exploded_df.groupBy("candidate", *determinant)
        .count()
        .filter(F.col("count") > 1)
    )
    values = [format_key(determinant[: len(d.determinant)]) for d in dependencies]
    return violations.select(
        _lookup_by_candidate([",".join(d.determinant) for d in dependencies]).alias(
            "determinant"
        ),
        _lookup_by_candidate([d.dependent for d in dependencies]).alias("dependent"),
        _lookup_by_candidate(values).alias("determinant_value"),
        F.col("count").alias("value_count"),
    )


def score_dependencies(rows: DataFrame, pairs: Sequence[Columns]) -> DataFrame:
    """Score the functional dependency error of each column pair, in both directions.

    ``conflict_rows`` is the minimum number of rows to remove for the dependency to hold, the g3
    error of Kivinen and Mannila (1995). The result also includes ``row_count`` and
    ``determinant_values``. Empty input produces an empty result.
    """
    row_count, columns = _order_anchor_columns(rows, list(dict.fromkeys(chain(*pairs))))
    if not row_count or not pairs:
        return create_inline_table(rows.sparkSession, [], _SCORES_SCHEMA)
    directed_pairs = [pair for lhs, rhs in pairs for pair in ((lhs, rhs), (rhs, lhs))]
    # One count of value pairs covers both directions, so assign each pair to its earlier column.
    paired_columns = {
        anchor: [
            other for other in columns[index + 1 :] if (anchor, other) in directed_pairs
        ]
        for index, anchor in enumerate(columns)
    }
    string_exprs = {name: F.col(name).cast("string") for name in columns}
    agreement_counts = _count_agreeing_rows(
        _explode_by_anchor(rows, paired_columns, string_exprs),
        paired_columns,
        row_count,
        both_ways=True,
    )
    max_conflicts = {name: agreement_counts[name, name] for name in columns}
    scores = [
        (
            lhs,
            rhs,
            max_conflicts[lhs] - agreement_counts[lhs, rhs],
            row_count,
            row_count - max_conflicts[lhs],
        )
        for lhs, rhs in directed_pairs
    ]
    return create_inline_table(rows.sparkSession, scores, _SCORES_SCHEMA)


def find_approximate_dependencies(
    rows: DataFrame, tolerance: float
) -> list[Dependency]:
    """Return the single-column dependencies whose violation rate is at most ``tolerance``.

    The first row for each determinant value cannot conflict. Excluding those rows from the rate
    prevents a nearly unique column from appearing to determine every other column.
    """
    pairs = _prune_column_pairs(rows, tolerance)
    max_conflicts = F.col("row_count") - F.col("determinant_values")
    passing_scores = score_dependencies(rows, pairs).filter(
        F.col("conflict_rows") <= tolerance * max_conflicts
    )
    return [
        Dependency((score.determinant,), score.dependent)
        for score in passing_scores.collect()
    ]


def profile_candidate_keys(rows: DataFrame, candidates: Sequence[Columns]) -> DataFrame:
    """Return ``row_count``, ``distinct_count`` and ``largest_group`` for each ``candidate`` key.

    Empty input produces an empty result.
    """
    exploded_df = _explode_by_candidate(rows, candidates)
    metrics = (
        exploded_df.groupBy(exploded_df.columns)
        .count()
        .groupBy("candidate")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_count"),
            F.max("count").alias("largest_group"),
        )
    )
    return metrics.withColumn(
        "candidate", _lookup_by_candidate([",".join(key) for key in candidates])
    )


def find_conflicting_rows(
    rows: DataFrame, dependents: Mapping[Columns, Sequence[str]], seed: int = 0
) -> DataFrame:
    """Return the distinct rows of every determinant group with conflicting dependent values.

    An empty result means all the dependencies hold exactly: dependents are compared by value, and
    although determinants are hashed with ``seed``, a collision can only cause false positives.
    """
    if not dependents:
        return rows.limit(0)

    def cast_to_strings(columns: Sequence[str]) -> list[Column]:
        return [
            F.col(name).cast("string").alias(f"cell_{index}")
            for index, name in enumerate(columns)
        ]

    # xxhash64 skips nulls, so include null indicators in the hash.
    group_hashes = {
        key: F.xxhash64(
            F.lit(seed), F.lit(key_index), *map(F.isnull, key), *cast_to_strings(key)
        )
        for key_index, key in enumerate(dependents)
    }
    projections = (
        rows.select(group_hashes[key].alias("group"), *cast_to_strings(dependents[key]))
        for key in group_hashes
    )
    distinct_counts = union_by_name(projections).distinct().groupBy("group").count()
    conflicting_groups, count = materialize_counted(
        distinct_counts.filter("count > 1").select("group")
    )
    if not count:
        return rows.limit(0)
    group_expr = F.explode(F.array(*group_hashes.values())).alias("group")
    exploded_df = rows.select(F.struct("*").alias("row"), group_expr)
    return (
        exploded_df.join(conflicting_groups, "group", "left_semi")
        .select("row.*")
        .distinct()
    )


def _prune_column_pairs(rows: DataFrame, tolerance: float) -> list[Columns]:
    """Return all column pairs except those proven to exceed ``tolerance`` in both directions.

    Conflicts are counted on a sample of each column's groups, using one-byte hashes of the other
    columns. Sampling and hashing can only undercount, so no pair within the tolerance is pruned.
    """
    pairs = list(combinations(rows.columns, 2))
    fraction = _SCREENING_TOLERANCE_FACTOR * tolerance
    # Each direction is screened separately, so full scoring is cheaper at a fraction of 0.5 or more.
    if not pairs or fraction >= 0.5:
        return pairs
    row_count = rows.count()
    paired_columns = {
        name: [other for other in rows.columns if other != name]
        for name in rows.columns
    }
    hash_exprs = {
        name: (F.hash(F.col(name).cast("string")) % 128).cast("byte")
        for name in paired_columns
    }
    is_sampled = F.pmod(F.xxhash64("value"), 2**16) < fraction * 2**16
    sampled_df = _explode_by_anchor(rows, paired_columns, hash_exprs).filter(is_sampled)
    agreement_counts = _count_agreeing_rows(
        sampled_df, paired_columns, int(fraction * row_count), both_ways=False
    )

    def may_hold(lhs: str, rhs: str) -> bool:
        return (
            agreement_counts[lhs, lhs] - agreement_counts[lhs, rhs]
            <= tolerance * row_count
        )

    return [
        (lhs, rhs) for lhs, rhs in pairs if may_hold(lhs, rhs) or may_hold(rhs, lhs)
    ]


def _order_anchor_columns(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[int, list[str]]:
    """Return the row count and the columns by descending byte size, with low-cardinality ones last.

    Each column is shuffled with every earlier one, and a low-cardinality anchor yields few groups.
    """
    string_exprs = [F.col(name).cast("string") for name in columns]
    agg_exprs = (
        F.array(
            F.approx_count_distinct(expr, 0.25),
            F.zeroifnull(F.sum(F.octet_length(expr))),
        )
        for expr in string_exprs
    )
    row_count, *column_stats = rows.agg(F.count("*"), *agg_exprs).first()
    sort_keys = {
        name: (cardinality**2 < row_count, -size)
        for name, (cardinality, size) in zip(columns, column_stats)
    }
    return row_count, sorted(columns, key=sort_keys.get)


def _explode_by_anchor(
    rows: DataFrame,
    paired_columns: Mapping[str, Sequence[str]],
    column_exprs: Mapping[str, Column],
) -> DataFrame:
    """Emit each row once per ``anchor`` index, with that column's ``value`` and its paired values.

    The first element of the ``partners`` array is a null placeholder for the anchor itself.
    """

    def project_anchor(anchor: str) -> DataFrame:
        paired_values = F.array(
            F.lit(None), *(column_exprs[name] for name in paired_columns[anchor])
        )
        return rows.select(
            F.col(anchor).cast("string").alias("value"), paired_values.alias("partners")
        )

    return union_with_source_label(
        dict(enumerate(map(project_anchor, paired_columns))), "anchor"
    )


def _count_agreeing_rows(
    anchor_df: DataFrame,
    paired_columns: Mapping[str, Sequence[str]],
    row_count: int,
    both_ways: bool,
) -> Counter:
    """For each (determinant, dependent), count repeats of each group's most common dependent value.

    ``anchor_df`` is the `_explode_by_anchor` output for ``row_count`` rows. It is shuffled by value
    before being exploded into pairs, and pairs that occur once are dropped. Values too frequent for
    one task are exploded before the shuffle. Anchors are the determinants; with ``both_ways``,
    their paired columns are too.
    """
    column_names = [(anchor, *others) for anchor, others in paired_columns.items()]
    keyed_df = anchor_df.withColumn("group", F.xxhash64("anchor", "value"))
    sample = keyed_df.select("group").sample(
        _SAMPLES_PER_HOT_VALUE / HOT_KEY_ROWS, seed=0
    )
    regular_df, skewed_df = split_by_hot_keys(
        keyed_df, hot_keys(sample, "group", _SAMPLES_PER_HOT_VALUE)
    )
    num_partitions = task_count(anchor_df, row_count * sum(map(len, column_names)))
    pair_key = ("anchor", "place", "is_reverse")
    is_reverse = F.col("is_reverse")

    def count_repeats(df: DataFrame) -> DataFrame:
        return (
            df.select(
                "anchor", "value", F.posexplode("partners").alias("place", "partner")
            )
            .groupBy("anchor", "value", "place", "partner")
            .count()
            .filter("count > 1")
            .withColumn("is_reverse", F.explode(F.lit([False, True][: 1 + both_ways])))
            .groupBy(
                *pair_key,
                "value",
                F.when(is_reverse, F.col("partner")).alias("partner"),
            )
            .agg((F.max("count") - 1).alias("repeats"))
            .drop("value")
        )

    # Anchor groups are fully aggregated and can be summed. Reverse groups still need a global max.
    totals = (
        count_repeats(regular_df.repartition(num_partitions, "anchor", "value"))
        .union(count_repeats(skewed_df))
        .filter(~is_reverse | (F.col("place") > 0))
        .groupBy(*pair_key, "partner")
        .agg(
            F.when(is_reverse, F.max("repeats"))
            .otherwise(F.sum("repeats"))
            .alias("repeats")
        )
        .groupBy(*pair_key)
        .sum("repeats")
    )
    agreement_counts = Counter()
    for anchor, position, reverse, total in totals.collect():
        lhs = column_names[anchor][0]
        rhs = column_names[anchor][position]
        agreement_counts[(rhs, lhs) if reverse else (lhs, rhs)] = total
    return agreement_counts


def _explode_by_candidate(rows: DataFrame, candidates: Sequence[Columns]) -> DataFrame:
    """Emit each row once per ``candidate`` index, with that candidate's columns cast to string.

    Output columns are named ``cell_0`` onward; shorter candidates are padded with trailing nulls.
    """
    used_columns = [
        column for column in rows.columns if any(column in c for c in candidates)
    ]
    width = max(map(len, candidates))
    # Pad with the index after the last column, which always holds null.
    column_indices = [
        [*map(used_columns.index, c), *[len(used_columns)] * (width - len(c))]
        for c in candidates
    ]
    values = F.array(
        *(F.col(column).cast("string") for column in used_columns), F.lit(None)
    )
    exploded_df = rows.select(values.alias("values")).select(
        "values",
        F.posexplode(array_literal(column_indices, "array<int>")).alias(
            "candidate", "at"
        ),
    )
    cell_exprs = (
        F.col("values")[F.col("at")[index]].alias(f"cell_{index}")
        for index in range(width)
    )
    return exploded_df.select("candidate", *cell_exprs)


def _lookup_by_candidate(values: Sequence[str | Column]) -> Column:
    return F.array(*map(F.lit, values))[F.col("candidate")]
