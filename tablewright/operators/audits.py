"""Table-level audits of the constraints that a database would enforce row by row.

Each audit returns one row per violation, starting with ``rule_name`` and the violating
``key_value`` as a string, so results from different tables can be unioned. Rows are aggregated
before any shuffle or join, so a key with a billion duplicates costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import any_of
from tablewright.functions.text import format_key
from tablewright.sources.spec import RowRule


def audit_primary_key(
    df: DataFrame, columns: Sequence[str], rule_name: str
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``n_rows``."""
    has_null = any_of(F.col(column).isNull() for column in columns)
    violations = _count_keys(df, columns).filter((F.col("n_rows") > 1) | has_null)
    return _format_violations(violations, rule_name, columns, "n_rows")


def audit_unique(df: DataFrame, columns: Sequence[str], rule_name: str) -> DataFrame:
    """Return duplicate alternate keys, with ``n_rows``. Keys containing a null are ignored."""
    return audit_primary_key(df.dropna(subset=list(columns)), columns, rule_name)


def audit_foreign_key(
    df: DataFrame, parent_keys: DataFrame, rule_name: str
) -> DataFrame:
    """Return foreign key values missing from ``parent_keys``, with ``n_rows``.

    The columns of ``parent_keys`` form the join key. Keys containing a null are ignored.
    """
    columns = parent_keys.columns
    key_counts = _count_keys(df.dropna(subset=columns), columns)
    return _format_violations(
        key_counts.join(parent_keys, columns, "left_anti"), rule_name, columns, "n_rows"
    )


def audit_required_child(
    parents: DataFrame, children: DataFrame, key: str, rule_name: str
) -> DataFrame:
    """Return parents that no child row references. ``parents`` must be unique on ``key``."""
    unmatched_parents = parents.select(key).join(
        children.select(key).distinct(), key, "left_anti"
    )
    return _format_violations(unmatched_parents, rule_name, [key])


def audit_not_null(
    df: DataFrame, key: Sequence[str], rules: Mapping[str, RowRule]
) -> DataFrame:
    """For each rule, return the keys of rows missing a required value, with ``n_rows``."""
    return _audit_rows(df, key, rules)


def audit_check(
    df: DataFrame, key: Sequence[str], rules: Mapping[str, RowRule]
) -> DataFrame:
    """For each rule, return keys whose value is out of range, with ``bad_value`` and ``n_rows``."""
    return _audit_rows(
        df, key, rules, F.max(F.col("value").cast("int")).alias("bad_value")
    )


def audit_type_fit(
    df: DataFrame, key: Sequence[str], rules: Mapping[str, RowRule]
) -> DataFrame:
    """For each rule, return keys whose string does not fit, with ``longest`` and ``n_rows``."""
    return _audit_rows(df, key, rules, F.max(F.length("value")).alias("longest"))


def _audit_rows(
    df: DataFrame, key: Sequence[str], rules: Mapping[str, RowRule], *agg_exprs: Column
) -> DataFrame:
    """Evaluate all rules in one scan. ``agg_exprs`` aggregate the violating ``value`` string."""
    rule_results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            rule.is_broken().alias("is_broken"),
            F.col(rule.column).cast("string").alias("value"),
        )
        for name, rule in rules.items()
    ]
    return (
        df.filter(any_of(rule.is_broken() for rule in rules.values()))
        .select(format_key(key).alias("key_value"), F.inline(F.array(*rule_results)))
        .filter("is_broken")
        .groupBy("rule_name", "key_value")
        .agg(*agg_exprs, F.count("*").alias("n_rows"))
    )


def _count_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n_rows"))


def _format_violations(
    df: DataFrame, rule_name: str, key: Sequence[str], *detail_columns: str
) -> DataFrame:
    return df.select(
        F.lit(rule_name).alias("rule_name"),
        format_key(key).alias("key_value"),
        *detail_columns
    )
