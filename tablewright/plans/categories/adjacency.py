"""Query and delete categories directly in the adjacency list, which may contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.combine import union_with_source_label
from tablewright.operators.edits import (
    delete_where,
    on_delete_restrict,
    on_delete_set_null,
)
from tablewright.operators.trees import find_surviving_ancestors, find_descendants
from tablewright.plans.categories.closure import get_category_links
from tablewright.plans.shop.products import CATEGORY
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse

CATEGORIES = "shop_categories"


def category_descendants(
    spark: SparkSession, data_dir: str, category: str = CATEGORY
) -> DataFrame:
    """Return categories named ``category`` and their descendants, with the nearest start id and depth."""
    categories = InputFolder(spark, data_dir)[CATEGORIES]
    start_nodes = categories.filter(F.col("category_name") == category).select(
        "category_id"
    )
    descendants = find_descendants(get_category_links(categories), start_nodes)
    names = categories.select("category_id", "category_name")
    return names.join(
        descendants.toDF("category_id", "start_id", "depth"), "category_id"
    )


def delete_categories_restrict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete retired categories that no other category or product references (ON DELETE RESTRICT).

    References are checked against the input tables, so a child that is deleted in the same run
    still blocks the deletion of its parent.
    """
    tables = InputFolder(spark, data_dir)
    categories = tables[CATEGORIES]
    key = "category_id"
    retired = categories.filter("is_retired")
    referenced_id = F.explode(
        F.array_distinct(F.array("category_id", "subcategory_id"))
    )
    references = {
        "blocking_children": categories.filter("parent_id <> category_id").select(
            "parent_id"
        ),
        "blocking_products": tables["shop_products"].select(referenced_id),
    }
    child_counts, product_counts = (
        on_delete_restrict(retired, ids.toDF(key), key).toDF(key, name)
        for name, ids in references.items()
    )
    is_unreferenced = F.col("blocking_children") + F.col("blocking_products") == 0
    outcome = F.when(is_unreferenced, "deleted").otherwise("refused").alias("outcome")
    deletion_results = child_counts.join(product_counts, key).select(
        key, outcome, *references
    )
    with Warehouse(spark, output_dir).commit() as txn:
        outcomes = txn.replace("category_deletions", deletion_results)
        deleted = outcomes.filter(is_unreferenced)
        txn.replace(CATEGORIES, categories.join(deleted, key, "left_anti"))
    return outcomes


def delete_categories_reparent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete retired categories and reparent their children to the nearest surviving ancestor."""
    categories = InputFolder(spark, data_dir)[CATEGORIES]
    surviving_ancestors = find_surviving_ancestors(
        get_category_links(categories.filter("is_retired"))
    )
    new_parent = F.when(F.col("node").isNotNull(), F.col("heir")).otherwise(
        F.col("parent_id")
    )
    remaining = (
        delete_where(categories, F.col("is_retired"))
        .join(surviving_ancestors, F.col("parent_id") == F.col("node"), "left")
        .withColumns({"old_parent_id": F.col("parent_id"), "parent_id": new_parent})
        .drop("node", "heir")
    )
    stored_df = Warehouse(spark, output_dir).store(CATEGORIES, remaining)
    return stored_df.select(
        "category_id", "category_name", "old_parent_id", "parent_id"
    )


def delete_category_subtrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete retired categories and all their descendants (ON DELETE CASCADE)."""
    categories = InputFolder(spark, data_dir)[CATEGORIES]
    retired = categories.filter("is_retired").select("category_id")
    nodes_to_delete = find_descendants(get_category_links(categories), retired)
    remaining = categories.join(
        nodes_to_delete, F.col("category_id") == F.col("node"), "left_anti"
    )
    stored_df = Warehouse(spark, output_dir).store(CATEGORIES, remaining)
    return stored_df.select("category_id", "category_name", "parent_id")


def delete_categories_set_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete retired categories, applying ON DELETE SET NULL to referencing categories and products."""
    tables = InputFolder(spark, data_dir)
    retired = tables[CATEGORIES].filter("is_retired").select("category_id")
    remaining = delete_where(tables[CATEGORIES], F.col("is_retired"))
    categories = on_delete_set_null(remaining, "parent_id", retired)
    products = tables["shop_products"]
    for foreign_key in ("category_id", "subcategory_id"):
        products = on_delete_set_null(products, foreign_key, retired)
    with Warehouse(spark, output_dir).commit() as txn:
        txn.replace_all({CATEGORIES: categories, "shop_products": products})
    references = {
        CATEGORIES: txn[CATEGORIES].select(
            F.col("category_id").alias("row_id"), "parent_id"
        ),
        "shop_products": txn["shop_products"].select(
            F.col("product_id").alias("row_id"), "category_id", "subcategory_id"
        ),
    }
    return union_with_source_label(references, "table_name")
