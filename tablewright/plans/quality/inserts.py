"""Validated inserts of new orders and order lines, yearly enrollments, and hierarchy nodes."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import null_as_false
from tablewright.functions.dates import local_timestamp
from tablewright.operators.audits import audit_foreign_key
from tablewright.operators.combine import union_with_source_label
from tablewright.operators.inserts import read_load_outcomes, validate_and_append
from tablewright.operators.parent_chains import CAUSE, OUTCOME, ROW_ID
from tablewright.operators.validation import get_parent_keys, require_no_violations
from tablewright.plans.sales.order_lines import append_lines_by_month
from tablewright.plans.shop.changes import LINES, ORDERS, get_feed_inserts
from tablewright.sources.catalog import (
    CATALOG,
    EMPLOYEES,
    ENROLLMENT_REGISTER,
    ENROLLMENTS,
    SHOP_CATEGORIES,
)
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.spec import ForeignKey, TableSpec
from tablewright.sources.warehouse import Transaction, Snapshot, Warehouse

SECOND_CATEGORY_LOAD = datetime(2025, 7, 1)


def append_checked_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_year: int = 2025,
    feed_name: str = "order_changes",
) -> DataFrame:
    """Insert the feed's new orders and lines and one year's enrollments; return per-row outcomes.

    The first run initializes the three tables, excluding ``new_year`` from the enrollments. Each
    year and each ``feed_name`` is a separate load, so use a new name if a feed's change ids reset.
    """
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    initial_tables = {
        ORDERS.table: tables[ORDERS.table],
        LINES.table: tables[LINES.table],
        ENROLLMENTS.name: tables[ENROLLMENTS.name].filter(
            F.col("shard_year") != new_year
        ),
    }
    with warehouse.commit() as txn:
        txn.replace_all(
            {name: df for name, df in initial_tables.items() if name not in txn}
        )
    with warehouse.commit() as txn:
        run_concurrently(
            spark,
            partial(_insert_orders_then_lines, txn, tables, feed_name),
            partial(_insert_enrollments_for_year, txn, ENROLLMENTS, tables, new_year),
        )
        append_lines_by_month(txn, warehouse)
    loads = zip(initial_tables, (feed_name, feed_name, str(new_year)))
    outcomes = {
        table: read_load_outcomes(warehouse, table, load) for table, load in loads
    }
    return union_with_source_label(outcomes, "table_name").select(
        "table_name", ROW_ID, OUTCOME
    )


def load_enrollment_year(
    spark: SparkSession, data_dir: str, output_dir: str, year: int
) -> DataFrame:
    """Load one yearly table into ``enrollment_register`` and return each row's outcome and id.

    A row is rejected if its progress or score is out of range, its course is unknown, or its user
    is already enrolled in the course. Reloading a year appends only previously unseen ids, and
    fails without writing if a known id has different values.
    """
    with Warehouse(spark, output_dir).commit() as txn:
        _insert_enrollments_for_year(
            txn, ENROLLMENT_REGISTER, InputFolder(spark, data_dir), year
        )
    return _read_enrollment_outcomes(txn, [year])


def load_enrollment_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every yearly table, oldest first, into a single table with surrogate keys.

    Each year is committed separately, so an interrupted run resumes at the next uncommitted year.
    """
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    years = (
        tables[ENROLLMENTS.name]
        .agg(F.sort_array(F.collect_set("shard_year")))
        .first()[0]
    )
    # If there are no years, run one empty load so that the register table is still created.
    for year in years or [0]:
        with warehouse.commit() as txn:
            _insert_enrollments_for_year(txn, ENROLLMENT_REGISTER, tables, year)
    return _read_enrollment_outcomes(warehouse, years)


def append_hierarchy_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_load_from: datetime = SECOND_CATEGORY_LOAD,
) -> DataFrame:
    """Insert categories and employees in id order, enforcing their declared foreign keys.

    Categories are split into two loads by ``created_at``. Rejections cascade to descendants, and
    ``cause_id`` identifies the originally rejected node. Only keys and foreign keys are enforced.
    """
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    categories = tables[SHOP_CATEGORIES.name]
    employees = tables[EMPLOYEES.name]
    is_first_load = null_as_false(
        F.col("created_at") < local_timestamp(second_load_from)
    )
    category_loads = {
        f"before {second_load_from}": categories.filter(is_first_load),
        f"from {second_load_from}": categories.filter(~is_first_load),
    }
    loads = {SHOP_CATEGORIES.name: category_loads, EMPLOYEES.name: {"all": employees}}
    with warehouse.commit() as txn:
        tasks = (
            partial(_insert_nodes, txn, name, loads[name], tables) for name in loads
        )
        run_concurrently(spark, *tasks)
    outcomes = {
        table: read_load_outcomes(warehouse, table, *table_loads)
        for table, table_loads in loads.items()
    }
    return union_with_source_label(
        {name: _to_node_outcomes(df) for name, df in outcomes.items()}, "table_name"
    )


def _insert_orders_then_lines(
    draft: Transaction, shop: TableProvider, load: str
) -> None:
    dimensions = {name: shop[name] for name in ("shop_customers", "shop_products")}
    for target in (ORDERS, LINES):
        incoming = get_feed_inserts(shop["order_changes"], target).select(
            F.col("change_id").alias(ROW_ID), target.key, *target.values
        )
        parents = dimensions | {ORDERS.table: draft[ORDERS.table]}
        validate_and_append(draft, CATALOG[target.table], load, incoming, parents)


def _insert_enrollments_for_year(
    draft: Transaction, spec: TableSpec, tables: TableProvider, year: int
) -> None:
    df = tables[ENROLLMENTS.name].filter(F.col("shard_year") == year)
    validate_and_append(
        draft, spec, str(year), df.withColumn(ROW_ID, df.enrollment_id), tables
    )


def _read_enrollment_outcomes(snapshot: Snapshot, years: list[int]) -> DataFrame:
    return read_load_outcomes(
        snapshot, ENROLLMENT_REGISTER.name, *map(str, years)
    ).select(
        F.col("load").cast("int").alias("shard_year"),
        F.col(ROW_ID).alias("enrollment_id"),
        OUTCOME,
        ENROLLMENT_REGISTER.serial,
    )


def _insert_nodes(
    draft: Transaction, table: str, loads: dict[str, DataFrame], parents: TableProvider
) -> None:
    spec = replace(CATALOG[table], constraints=())
    for load, df in loads.items():
        validate_and_append(
            draft, spec, load, df.withColumn(ROW_ID, F.col(*spec.key)), parents
        )
    for rule in spec.rules(ForeignKey):
        parent_keys = get_parent_keys(rule, draft if rule.parent == table else parents)
        orphans = audit_foreign_key(draft[table], parent_keys, rule.column)
        require_no_violations(orphans, f"A stored row of {table} names no parent")


def _to_node_outcomes(outcomes: DataFrame) -> DataFrame:
    node_id, cause_id = (
        id_col.cast("string") for id_col in (F.col(ROW_ID), F.col(CAUSE)[ROW_ID])
    )
    return outcomes.select(
        node_id.alias("node_id"), OUTCOME, cause_id.alias("cause_id")
    )
