"""Jobs that migrate the denormalized bookshop orders to normalized tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.combine import union_with_source_label
from tablewright.operators.dependencies import check_dependencies
from tablewright.operators.design import Relation, get_declared_dependencies
from tablewright.operators.keys import assign_surrogate_key
from tablewright.operators.normalize import (
    audit_design,
    derive_design,
    extract_entity,
    normalize_3nf,
    rejoin_tables,
)
from tablewright.operators.profile import table_row_counts
from tablewright.operators.validation import (
    REJECT_REASON,
    get_accepted_rows,
    get_quarantine_table_name,
    get_rejected_rows,
    require_no_violations,
)
from tablewright.plans.bookshop.dependencies import read_distinct_lines
from tablewright.plans.bookshop.unpacking import (
    DESIGN,
    RAW_ORDERS,
    extract_book_lines,
    validate_raw_orders,
    read_raw_orders,
)
from tablewright.scratch import materialize
from tablewright.sources.reading import create_inline_table
from tablewright.sources.warehouse import Warehouse

CUSTOMERS = Relation(
    "customers",
    ("customer_id",),
    ("customer_name", "customer_email", "pref_code", "pref_name"),
)
ORDER_KEYS = "order_keys"
EXCEPTIONS = "exceptions"


def normalize_book_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the raw orders to six normalized tables and return their union.

    Conflicting values for a key are resolved using the latest order and recorded in ``conflicts``.
    Nothing is committed unless all primary and foreign key constraints hold.
    """
    warehouse = Warehouse(spark, output_dir)
    columns = write_normalized_tables(warehouse, read_raw_orders(spark, data_dir))
    tables = {table.name: warehouse[table.name] for table in DESIGN}
    return union_with_source_label(tables, "table_name").select("table_name", *columns)


def rejoin_book_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the raw orders and join the six tables back into one row per order and book."""
    warehouse = Warehouse(spark, output_dir)
    columns = write_normalized_tables(warehouse, read_raw_orders(spark, data_dir))
    return rejoin_tables(warehouse, DESIGN).select(columns)


def write_normalized_tables(warehouse: Warehouse, packed: DataFrame) -> list[str]:
    """Overwrite the normalized tables and return their combined column names."""
    lines = materialize(extract_book_lines(packed))
    with warehouse.commit() as txn:
        txn.replace_all(
            {
                **normalize_3nf(lines, DESIGN, recency="order_date"),
                "conflicts": check_dependencies(
                    lines, get_declared_dependencies(DESIGN)
                ),
                get_quarantine_table_name(RAW_ORDERS): get_rejected_rows(
                    validate_raw_orders(packed)
                ),
            }
        )
        require_no_violations(
            audit_design(txn, DESIGN), "The normalized tables break a key"
        )
    return lines.columns


def extract_book_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract customers with consistent attributes from the orders into their own table.

    Rows of customers with conflicting attributes are quarantined intact, as picking one would lose data.
    """
    raw_orders = read_raw_orders(spark, data_dir)
    customers = materialize(extract_entity(raw_orders, CUSTOMERS))
    is_consistent = F.col("variant_count") == 1
    reject_reasons = customers.select(
        "customer_id",
        F.when(~is_consistent, "the customer has several variants").alias(
            REJECT_REASON
        ),
    )
    validated_df = raw_orders.join(reject_reasons, "customer_id").select(
        *raw_orders.columns, REJECT_REASON
    )
    with Warehouse(spark, output_dir).commit() as txn:
        txn.replace_all(
            {
                "customers": customers.filter(is_consistent).drop("variant_count"),
                "orders": get_accepted_rows(validated_df).drop(*CUSTOMERS.attributes),
                get_quarantine_table_name(RAW_ORDERS): get_rejected_rows(validated_df),
            }
        )
    order_counts = raw_orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count")
    )
    return customers.join(order_counts, "customer_id").select(
        *CUSTOMERS.columns, "order_count", "variant_count"
    )


def synthesize_normal_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Infer a 3NF schema from the data, write its tables and return a summary of them.

    A few dirty rows can mask a real dependency, so one is accepted if its violation rate among rows
    that could violate it is at most ``tolerance``. Violating rows are stored intact in ``exceptions``;
    their union with the rejoined tables equals the distinct order lines. The schema is derived from
    all exact dependencies, of any size, in the remaining rows. A tolerance of 0 excludes no rows.
    """
    lines = materialize(read_distinct_lines(spark, data_dir))
    design, validated_df = derive_design(lines, tolerance)
    tables = {
        table.name: get_accepted_rows(validated_df).select(*table.columns).distinct()
        for table in design
    }
    malformed_orders = get_rejected_rows(
        validate_raw_orders(read_raw_orders(spark, data_dir))
    )
    with Warehouse(spark, output_dir).commit() as txn:
        txn.drop(*txn.marks.get("synthesized_tables", []))
        txn.marks["synthesized_tables"] = list(tables)
        txn.replace_all(
            {
                **tables,
                EXCEPTIONS: get_rejected_rows(validated_df),
                get_quarantine_table_name(RAW_ORDERS): malformed_orders,
            }
        )
        require_no_violations(
            audit_design(txn, design), "The synthesized tables break a key"
        )

    output_tables = [*design, Relation(EXCEPTIONS, tuple(lines.columns))]
    table_metadata = create_inline_table(
        spark,
        [
            (table_no, table.name, ",".join(table.key), ",".join(table.attributes))
            for table_no, table in enumerate(output_tables, start=1)
        ],
        "table_no int, table_name string, key_columns string, other_columns string",
    )
    row_counts = table_row_counts(
        {table.name: txn[table.name] for table in output_tables}
    )
    summary = table_metadata.join(row_counts, "table_name").select(
        *table_metadata.columns, "row_count"
    )
    return summary.orderBy("table_no")


def assign_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Assign surrogate keys in two loads (earlier orders, then all), preserving existing keys."""
    raw_orders = read_raw_orders(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load_order_keys(
        warehouse, raw_orders.filter(F.col("order_date") < first_load_before), load=1
    )
    load_order_keys(warehouse, raw_orders, load=2)
    return warehouse[ORDER_KEYS]


def load_order_keys(warehouse: Warehouse, orders: DataFrame, load: int) -> None:
    """Append new order ids to the surrogate key mapping table, tagged with the load number."""
    new_keys = assign_surrogate_key(
        orders, "order_id", "order_key", warehouse.get(ORDER_KEYS)
    )
    with warehouse.commit() as txn:
        txn.append(ORDER_KEYS, new_keys.withColumn("first_load", F.lit(load)))
