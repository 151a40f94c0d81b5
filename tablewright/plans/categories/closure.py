"""Build, query and update the closure table of the category tree.

The closure only includes categories that reach a root. `build_category_closure` always rebuilds it;
the other jobs reuse the table in their output directory and build it only if it is missing.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tablewright.functions.dates import local_timestamp
from tablewright.functions.money import line_amount
from tablewright.operators.balance import hot_keys, join_evenly, task_count
from tablewright.operators.closure import (
    PAIR_COLUMNS,
    audit_closure,
    build_closure,
    closure_delete_nodes,
    closure_delete_subtrees,
    closure_depths,
    closure_insert,
    closure_move,
    closure_nodes,
    validate_moves,
    subtree_items,
)
from tablewright.operators.combine import join_preaggregated, union_with_source_label
from tablewright.operators.rollup import roll_up
from tablewright.operators.trees import to_parent_links, build_root_paths
from tablewright.operators.validation import (
    REJECT_REASON,
    get_quarantine_table_name,
    write_with_quarantine,
)
from tablewright.plans.shop.products import CATEGORY
from tablewright.scratch import materialize, materialize_counted
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse

CLOSURE = "category_closure"


def build_category_closure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tree as a closure table and a node table, quarantining unrooted categories."""
    categories = InputFolder(spark, data_dir)["shop_categories"]
    with Warehouse(spark, output_dir).commit() as txn:
        closure = txn.replace(CLOSURE, category_closure(categories))
        rooted_ids = closure_nodes(closure).toDF("category_id")
        nodes = categories.join(rooted_ids, "category_id", "left_semi").drop(
            "parent_id"
        )
        unrooted = categories.join(rooted_ids, "category_id", "left_anti")
        rejected_df = unrooted.withColumn(
            REJECT_REASON, F.lit("the category reaches no root")
        )
        txn.replace_all(
            {
                "category_nodes": nodes,
                get_quarantine_table_name("category_nodes"): rejected_df,
            }
        )
    return closure


def category_depths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each category's root, level and subtree size from the closure table."""
    categories = InputFolder(spark, data_dir)["shop_categories"]
    closure = get_or_create_closure(Warehouse(spark, output_dir), categories)
    depths = closure_depths(closure).withColumnsRenamed(
        {"node": "category_id", "root": "root_id"}
    )
    return _select_category_names(categories).join(depths, "category_id")


def subtree_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: str = CATEGORY,
) -> DataFrame:
    """Return the products in the subtree of each category named ``category``, using the closure table."""
    tables = InputFolder(spark, data_dir)
    categories = tables["shop_categories"]
    closure = get_or_create_closure(Warehouse(spark, output_dir), categories)
    start_nodes = categories.filter(F.col("category_name") == category).select(
        "category_id"
    )
    names = _select_category_names(categories).toDF(
        "subcategory_id", "subcategory_name"
    )
    return subtree_items(
        closure, start_nodes, names, tables["shop_products"], "subcategory_id"
    ).select(
        F.col("ancestor").alias("start_id"),
        "product_id",
        "product_name",
        "subcategory_id",
        "subcategory_name",
        "depth",
    )


def subtree_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product count, revenue and distinct order count over each category's subtree."""
    tables = InputFolder(spark, data_dir)
    categories = tables["shop_categories"]
    lines = tables["shop_order_items"]
    paths = build_root_paths(get_category_links(categories)).withColumn(
        "path", F.reverse("path")
    )
    product_nodes = tables["shop_products"].select(
        "product_id", F.col("subcategory_id").alias("node")
    )
    products = product_nodes.join(paths, "node")
    products_by_category = products.select(
        F.explode("path").alias("category_id")
    ).groupBy("category_id")
    node_sales, row_count = materialize_counted(
        aggregate_sales_by_order_and_node(lines, product_nodes).join(
            tables["shop_orders"], "order_id", "left_semi"
        )
    )
    facts = join_evenly(node_sales, paths, "node", salt="order_id")
    hot_order_ids = hot_keys(node_sales, "order_id")
    subtree_sales = roll_up(
        facts, "order_id", "sales", hot_order_ids, task_count(facts, row_count)
    )
    return join_preaggregated(
        _select_category_names(categories).join(
            paths, F.col("category_id") == F.col("node"), "left_semi"
        ),
        "category_id",
        products_by_category.agg(F.count("*").alias("product_count")),
        subtree_sales.toDF("category_id", "total_sales", "order_count"),
        zero=["product_count", "total_sales", "order_count"],
    )


def aggregate_sales_by_order_and_node(
    lines: DataFrame, product_nodes: DataFrame
) -> DataFrame:
    """Sum sales by order and node in one pass, so paths are joined to fewer, narrower rows."""
    sales = F.sum(line_amount()).alias("sales")
    lines_with_nodes = join_evenly(
        lines, product_nodes, "product_id", salt="order_item_id"
    )
    return lines_with_nodes.groupBy("order_id", "node").agg(sales)


def audit_closure_drift(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return the pairs where the closure table in ``output_dir`` differs from the adjacency list."""
    edges = get_category_links(InputFolder(spark, data_dir)["shop_categories"])
    return audit_closure(Warehouse(spark, output_dir)[CLOSURE], edges)


def closure_insert_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_built_before: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Append pairs for new categories to the closure table, flagged with ``is_added``.

    If the table is missing, it is first built from categories created before ``first_built_before``.
    """
    categories = InputFolder(spark, data_dir)["shop_categories"]
    warehouse = Warehouse(spark, output_dir)
    initial_categories = categories.filter(
        F.col("created_at") < local_timestamp(first_built_before)
    )
    new_pairs = closure_insert(
        get_or_create_closure(warehouse, initial_categories),
        get_category_links(categories),
    )
    with warehouse.commit() as txn:
        txn.add_column(CLOSURE, "is_added", BooleanType())
        txn.append(CLOSURE, new_pairs.withColumn("is_added", F.lit(True)))
    return warehouse[CLOSURE].fillna({"is_added": False})


def closure_delete_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete retired categories from the closure, writing one table per mode: subtree and reparent."""
    categories = InputFolder(spark, data_dir)["shop_categories"]
    warehouse = Warehouse(spark, output_dir)
    closure = get_or_create_closure(warehouse, categories)
    retired = categories.filter("is_retired").select("category_id")
    delete_modes = {
        "subtree": closure_delete_subtrees,
        "reparent": closure_delete_nodes,
    }
    with warehouse.commit() as txn:
        txn.replace_all(
            {
                f"{CLOSURE}_{mode}": delete_fn(closure, retired)
                for mode, delete_fn in delete_modes.items()
            }
        )
    return union_with_source_label(
        {mode: warehouse[f"{CLOSURE}_{mode}"] for mode in delete_modes}, "delete_mode"
    )


def closure_move_subtrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the requested subtree moves to the closure table, rejecting any that could create a cycle."""
    categories = InputFolder(spark, data_dir)["shop_categories"]
    warehouse = Warehouse(spark, output_dir)
    closure = get_or_create_closure(warehouse, categories)
    move_requests = to_parent_links(categories, "category_id", "move_to_id").dropna()
    with warehouse.commit() as txn:
        write_with_quarantine(
            txn, "category_moves", validate_moves(closure, move_requests)
        )
        return txn.replace(CLOSURE, closure_move(closure, txn["category_moves"]))


def get_or_create_closure(warehouse: Warehouse, categories: DataFrame) -> DataFrame:
    """Return the warehouse's closure table, building it from ``categories`` if it is missing."""
    if CLOSURE not in warehouse:
        warehouse.store(CLOSURE, category_closure(categories))
    return warehouse[CLOSURE].select(*PAIR_COLUMNS)


def get_category_links(categories: DataFrame) -> DataFrame:
    return to_parent_links(categories, "category_id", "parent_id")


def category_closure(categories: DataFrame) -> DataFrame:
    return build_closure(get_category_links(categories))


def _select_category_names(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name")
