"""Infer the foreign keys of a legacy schema from its data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.inclusion import Target, find_inclusion_dependencies
from tablewright.sources.reading import InputFolder

KEYS = (
    "shop_categories.category_id",
    "shop_customers.customer_id",
    "shop_products.product_id",
    "shop_orders.order_id",
    "shop_order_items.order_item_id",
    "courses.course_id",
    "employees.emp_id",
)
CODE_LISTS = "shared_codes.code_value/code_type"
SEARCHED_TABLES = (*(Target.parse(key).table for key in KEYS), "enrollments", "reviews")


def discover_references(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = SEARCHED_TABLES,
    targets: Sequence[str] = (*KEYS, CODE_LISTS),
    tolerance: float = 0.05,
) -> DataFrame:
    """Find the columns of ``tables`` whose values nearly all match a key or a single code list.

    A target is ``table.column``, or ``table.column/type`` for one list per value of a type column.
    Declared foreign keys are ignored, and the tables need not be in the catalog. Results can
    include false positives; compare ``used_keys`` with ``target_keys`` to help identify them.
    """
    folder = InputFolder(spark, data_dir)

    def read_table(name: str) -> DataFrame:
        return (
            folder[name] if name in folder else spark.read.parquet(*folder.paths(name))
        )

    target_keys = [
        target.values(read_table(target.table)) for target in map(Target.parse, targets)
    ]
    return find_inclusion_dependencies(
        {name: read_table(name) for name in tables}, target_keys, tolerance
    )
