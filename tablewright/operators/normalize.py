"""Normalize a wide table according to a design, and check that the decomposition is lossless."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import first_matching_label
from tablewright.operators.audits import audit_foreign_key, audit_primary_key
from tablewright.operators.combine import join_grouped, union_by_name
from tablewright.operators.dependencies import find_approximate_dependencies
from tablewright.operators.design import (
    Design,
    Relation,
    get_declared_dependencies,
    get_parent_tables,
    synthesize_design,
    remove_redundant_tables,
)
from tablewright.operators.discovery import discover_dependencies
from tablewright.operators.validation import REJECT_REASON, get_accepted_rows
from tablewright.scratch import materialize, materialize_counted
from tablewright.sources.reading import TableProvider


def extract_entity(df: DataFrame, entity: Relation) -> DataFrame:
    """Return one row per key, counting its distinct attribute combinations in ``variant_count``.

    Attributes are null for keys with multiple variants, as extracting them would lose data.
    """
    variants_df = df.select(*entity.columns).distinct()
    has_one_variant = F.count("*") == 1
    attribute_exprs = (
        F.when(has_one_variant, F.first(column)).alias(column)
        for column in entity.attributes
    )
    return variants_df.groupBy(*entity.key).agg(
        *attribute_exprs, F.count("*").alias("variant_count")
    )


def normalize_3nf(df: DataFrame, design: Design, recency: str) -> dict[str, DataFrame]:
    """Split ``df`` into the design's tables, each with one row per key.

    Conflicting attributes take the latest value by the ``recency`` column. Ties are broken per
    attribute by taking the maximum value.
    """

    def build_table(relation: Relation) -> DataFrame:
        if not relation.attributes:
            return df.select(*relation.key).distinct()
        latest_values = (
            F.max(F.struct(recency, F.col(column).alias("value")))["value"].alias(
                column
            )
            for column in relation.attributes
        )
        return df.groupBy(*relation.key).agg(*latest_values)

    return {relation.name: build_table(relation) for relation in design}


def derive_design(df: DataFrame, tolerance: float) -> tuple[Design, DataFrame]:
    """Return a 3NF design for a materialized DataFrame, and its rows with a ``reject_reason``.

    Rows violating a functional dependency that holds within ``tolerance`` are rejected first. The
    design uses every exact dependency in the remaining rows, with no limit on determinant size.
    """
    approx_deps = find_approximate_dependencies(df, tolerance) if tolerance else []
    enforced_design = synthesize_design(df.columns, approx_deps)
    validated_df = materialize(validate_by_majority(df, enforced_design))
    exact_deps = discover_dependencies(
        get_accepted_rows(validated_df),
        known=get_declared_dependencies(enforced_design),
    )
    return (
        remove_redundant_tables(synthesize_design(df.columns, exact_deps)),
        validated_df,
    )


def validate_by_majority(df: DataFrame, design: Design) -> DataFrame:
    """Add a ``reject_reason`` to rows that differ from their key's most frequent attributes.

    The remaining rows satisfy every dependency in the design. Only keys with multiple variants are
    joined, so the input needs no shuffle as long as there are few of them.
    """
    relations = [relation for relation in design if relation.attributes]
    jobs = (
        partial(materialize_counted, _find_inconsistent_keys(df, relation))
        for relation in relations
    )
    joined_df, violations = df, {}
    for relation, (conflicts_df, count) in zip(
        relations, run_concurrently(df.sparkSession, *jobs)
    ):
        key = F.struct(*relation.key)
        variant = F.struct(*relation.attributes)
        mode_col = f"_usual_{relation.name}"
        mode_df = (conflicts_df if count else conflicts_df.limit(0)).toDF(
            "_key", mode_col
        )
        joined_df = joined_df.withColumn("_key", key).join(mode_df, "_key", "left")
        violations[f"disagrees with most rows of its {', '.join(relation.key)}"] = (
            variant != F.col(mode_col)
        )
    return joined_df.select(
        *df.columns, first_matching_label(violations).alias(REJECT_REASON)
    )


def _find_inconsistent_keys(df: DataFrame, relation: Relation) -> DataFrame:
    """Return each ``key`` with conflicting attributes and its most frequent variant as ``usual``.

    Ties are broken by taking the maximum variant.
    """
    variants_df = df.groupBy(*relation.columns).agg(F.count("*").alias("_rows"))
    mode = F.max(F.struct("_rows", F.struct(*relation.attributes).alias("variant")))[
        "variant"
    ]
    keys_df = variants_df.groupBy(*relation.key).agg(
        mode.alias("_usual"), F.count("*").alias("_variants")
    )
    return (
        keys_df.filter("_variants > 1")
        .select(F.struct(*relation.key), "_usual")
        .toDF("key", "usual")
    )


def rejoin_tables(tables: TableProvider, design: Design) -> DataFrame:
    """Denormalize by joining the design's first table to each of the others on that table's key."""
    root, *remaining = design
    wide_df = tables[root.name]
    while joinable := [
        relation for relation in remaining if set(relation.key) <= set(wide_df.columns)
    ]:
        relation = joinable[0]
        remaining.remove(relation)
        new_cols = [
            column for column in relation.attributes if column not in wide_df.columns
        ]
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct(*relation.key)
        lookup_df = tables[relation.name].select(join_key.alias("_key"), *new_cols)
        wide_df = (
            wide_df.withColumn("_key", join_key).join(lookup_df, "_key").drop("_key")
        )
    return wide_df


def count_rejoined(df: DataFrame, design: Design, group_col: str) -> DataFrame:
    """Count the rows that splitting and rejoining yields per ``group_col``, as ``rejoined_count``.

    The full join can be far larger than the input, so it is never built. Instead, each table
    propagates its per-key join cardinality. The design must form a tree rooted at its first table,
    which must contain ``group_col``.
    """

    def count_per_key(relation: Relation, key: tuple[str, ...]) -> DataFrame:
        distinct_df = df.select(*relation.columns).distinct()
        fanout = F.lit(1)
        for parent in get_parent_tables(relation, design):
            distinct_df = join_grouped(
                distinct_df, count_per_key(parent, parent.key), list(parent.key)
            )
            fanout *= F.col(f"_{parent.name}")
        return distinct_df.groupBy(*key).agg(F.sum(fanout).alias(f"_{relation.name}"))

    return count_per_key(design[0], (group_col,)).toDF(group_col, "rejoined_count")


def audit_design(tables: TableProvider, design: Design) -> DataFrame:
    """Return the primary key and foreign key violations in a design's tables."""
    audits = []
    for relation in design:
        df = tables[relation.name]
        audits.append(audit_primary_key(df, relation.key, f"key of {relation.name}"))
        for parent in get_parent_tables(relation, design):
            parent_keys_df = tables[parent.name].select(*parent.key)
            audits.append(
                audit_foreign_key(
                    df, parent_keys_df, f"{relation.name} to {parent.name}"
                )
            )
    return union_by_name(audits)
