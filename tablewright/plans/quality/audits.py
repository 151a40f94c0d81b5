"""Audits of the input tables against the rules declared in `tablewright.sources.catalog`.

Each audit returns one row per violation, so an empty result means it passed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.money import yen_amount
from tablewright.operators import audits
from tablewright.operators.combine import (
    join_preaggregated,
    union_by_name,
    union_with_source_label,
)
from tablewright.operators.trees import to_parent_links, find_unrooted_nodes
from tablewright.operators.validation import get_parent_keys
from tablewright.plans.personnel.transfers import CHOICE_COLUMNS
from tablewright.plans.sales.reports import compute_line_totals
from tablewright.sources.catalog import CATALOG
from tablewright.sources.reading import InputFolder
from tablewright.sources.spec import (
    Between,
    ForeignKey,
    MaxLength,
    Required,
    RowRule,
    Unique,
    IntegerList,
)

# The primary keys that the tables should have once they are repaired.
INTENDED_KEYS = (
    ("shop_order_items", ("order_id", "product_id")),
    ("book_orders_raw", ("order_id",)),
    ("enrollments", ("enrollment_id",)),
    ("reviews", ("review_id",)),
    ("reviews", ("user_id", "course_id")),
)
# Tables whose exports may be missing required values.
INCOMPLETE_TABLES = ("reviews", "shop_customers", "order_changes")
# Tables whose rows may be delivered more than once.
REDELIVERED_TABLES = ("reviews", "order_changes")


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intended primary key values that are duplicated or contain a null."""
    tables = InputFolder(spark, data_dir)
    return union_by_name(
        audits.audit_primary_key(tables[name], key, _rule_name(name, *key))
        for name, key in INTENDED_KEYS
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate alternate key values. Redelivered rows do not count as duplicates."""
    tables = InputFolder(spark, data_dir)

    def audit_key(name: str, columns: Sequence[str]) -> DataFrame:
        df = tables[name]
        if name in REDELIVERED_TABLES:
            df = df.select(*CATALOG[name].key, *columns).distinct()
        return audits.audit_unique(df, columns, _rule_name(name, *columns))

    return union_by_name(
        audit_key(name, rule.columns)
        for name, spec in CATALOG.items()
        for rule in spec.rules(Unique)
    )


def audit_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with missing required values, reported per column."""
    tables = InputFolder(spark, data_dir)
    return union_by_name(
        audits.audit_not_null(
            tables[name], CATALOG[name].key, _get_rules_by_column(name, Required)
        )
        for name in INCOMPLETE_TABLES
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values, including those of self-referencing keys."""
    tables = InputFolder(spark, data_dir)
    return union_by_name(
        audits.audit_foreign_key(
            tables[name], get_parent_keys(rule, tables), _rule_name(name, rule.column)
        )
        for name, spec in CATALOG.items()
        for rule in spec.rules(ForeignKey)
    )


def audit_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range rating, progress, score, satisfaction and quantity values."""
    tables = InputFolder(spark, data_dir)
    return union_by_name(
        audits.audit_check(tables[name], spec.key, rules)
        for name, spec in CATALOG.items()
        if (rules := {rule.meaning: rule for rule in spec.rules(Between)})
    )


def audit_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate their declared types: overlong strings and non-numeric prices."""
    tables = InputFolder(spark, data_dir)
    violations = union_by_name(
        audits.audit_type_fit(tables[name], spec.key, rules)
        for name, spec in CATALOG.items()
        if (rules := _get_rules_by_column(name, MaxLength, IntegerList))
    )
    return violations.select("rule_name", "key_value", "n_rows", "longest")


def audit_required_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer requests without a first choice and orders without line items."""
    tables = InputFolder(spark, data_dir)
    missing_first_choice = (
        tables["employees"]
        .filter(
            F.coalesce(*CHOICE_COLUMNS).isNotNull() & F.col("first_choice").isNull()
        )
        .select(
            F.lit("first_choice").alias("rule_name"), F.col("emp_id").alias("key_value")
        )
    )
    missing_line_items = audits.audit_required_child(
        tables["shop_orders"], tables["shop_order_items"], "order_id", "order_line"
    )
    return union_by_name([missing_first_choice, missing_line_items])


def audit_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and employees with no path to a root, and report the reason for each."""
    tables = InputFolder(spark, data_dir)
    hierarchies = {
        name: to_parent_links(tables[name], rule.parent_column, rule.column)
        for name, spec in CATALOG.items()
        for rule in spec.rules(ForeignKey)
        if rule.parent == name
    }

    def audit_hierarchy(links: DataFrame) -> DataFrame:
        node_id = F.col("node").cast("string").alias("node_id")
        return find_unrooted_nodes(links).select(node_id, "problem")

    violations = run_concurrently(
        spark, *(partial(audit_hierarchy, links) for links in hierarchies.values())
    )
    return union_with_source_label(dict(zip(hierarchies, violations)), "table_name")


def audit_order_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored total differs from the sum of their line items."""
    shop = InputFolder(spark, data_dir)
    orders = join_preaggregated(
        shop["shop_orders"].select("order_id", yen_amount("total_amount")),
        "order_id",
        compute_line_totals(shop["shop_order_items"]),
        zero=["line_count", "line_total"],
    )
    difference = F.col("total_amount") - F.col("line_total")
    return orders.withColumn("difference", difference).filter(difference != 0)


def _rule_name(table: str, *columns: str) -> str:
    return f"{table}.{','.join(columns)}"


def _get_rules_by_column(table: str, *rule_types: type[RowRule]) -> dict[str, RowRule]:
    return {
        _rule_name(table, rule.column): rule
        for rule in CATALOG[table].rules(*rule_types)
    }
