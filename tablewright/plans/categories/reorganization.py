"""Apply pending category moves and deletions across the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.audits import audit_foreign_key
from tablewright.operators.closure import (
    closure_delete_nodes,
    closure_move,
    closure_nodes,
    validate_moves,
)
from tablewright.operators.combine import join_grouped, union_by_name
from tablewright.operators.trees import to_parent_links
from tablewright.operators.validation import (
    REJECT_REASON,
    get_quarantine_table_name,
    require_no_violations,
    write_with_quarantine,
)
from tablewright.plans.categories.adjacency import CATEGORIES
from tablewright.plans.categories.closure import CLOSURE, category_closure
from tablewright.scratch import materialize
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.warehouse import Warehouse

PRODUCTS = "shop_products"
# Foreign key columns that reference a category, by output table.
REFERENCES = {
    CATEGORIES: ("parent_id", "move_to_id"),
    CLOSURE: ("ancestor", "descendant"),
    PRODUCTS: ("category_id", "subcategory_id"),
}


def reorganize_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending moves, delete retired categories and return each product's new categories.

    Children and products of a deleted category are reassigned to its nearest remaining ancestor.
    The adjacency list, closure table and products are committed atomically. Rejected moves and
    categories with no path to a root are quarantined. Products left without a category are listed
    in ``uncategorized_products``.
    """
    tables = InputFolder(spark, data_dir)
    categories = tables[CATEGORIES]
    products = tables[PRODUCTS]
    retired_ids = categories.filter("is_retired").select("category_id")
    original_closure = materialize(category_closure(categories))
    move_requests = to_parent_links(categories, "category_id", "move_to_id").dropna()
    unrooted = categories.join(
        closure_nodes(original_closure).toDF("category_id"), "category_id", "left_anti"
    )
    with Warehouse(spark, output_dir).commit() as txn:
        write_with_quarantine(
            txn, "category_moves", validate_moves(original_closure, move_requests)
        )
        moved_closure = materialize(
            closure_move(original_closure, txn["category_moves"])
        )
        txn.replace_all(
            {
                CLOSURE: closure_delete_nodes(moved_closure, retired_ids),
                PRODUCTS: _reassign_products(products, moved_closure, retired_ids),
                get_quarantine_table_name(CATEGORIES): unrooted.withColumn(
                    REJECT_REASON, F.lit("it reaches no root")
                ),
            }
        )
        uncategorized = txn[PRODUCTS].filter(F.col("subcategory_id").isNull())
        txn.replace_all(
            {
                CATEGORIES: _reparent_categories(categories, txn[CLOSURE]),
                "uncategorized_products": products.join(
                    uncategorized, "product_id", "left_semi"
                ),
            }
        )
        require_no_violations(
            _find_dangling_references(txn), "A row refers to a category that is gone"
        )
    return txn[PRODUCTS].select("product_id", "subcategory_id", "category_id", "depth")


def _reassign_products(
    products: DataFrame, closure: DataFrame, deleted_ids: DataFrame
) -> DataFrame:
    """Reassign each product to the nearest and topmost remaining ancestors of its subcategory.

    A subcategory counts as its own ancestor.
    """
    remaining_paths = closure.join(
        deleted_ids.toDF("ancestor"), "ancestor", "left_anti"
    )
    assignments = remaining_paths.groupBy("descendant").agg(
        F.min_by("ancestor", "depth").alias("subcategory_id"),
        F.max_by("ancestor", "depth").alias("category_id"),
        (F.count("*") - 1).cast("int").alias("depth"),
    )
    keyed_products = products.drop("category_id", "depth").withColumnRenamed(
        "subcategory_id", "descendant"
    )
    reassigned = join_grouped(keyed_products, assignments, "descendant", "left")
    return reassigned.select(*products.drop("depth").columns, "depth")


def _reparent_categories(categories: DataFrame, closure: DataFrame) -> DataFrame:
    """Return the categories in ``closure``, with parents derived from it and moves cleared."""
    parent_id = F.max(F.when(F.col("depth") == 1, F.col("ancestor")))
    parent_links = closure.filter("depth <= 1").groupBy("descendant").agg(parent_id)
    cleared = categories.drop("parent_id").withColumn(
        "move_to_id", F.lit(None).cast("bigint")
    )
    reparented = cleared.join(
        parent_links.toDF("category_id", "parent_id"), "category_id"
    )
    return reparented.select(categories.columns)


def _find_dangling_references(tables: TableProvider) -> DataFrame:
    category_ids = tables[CATEGORIES].select("category_id")
    return union_by_name(
        audit_foreign_key(tables[name], category_ids.toDF(column), f"{name}.{column}")
        for name, columns in REFERENCES.items()
        for column in columns
    )
