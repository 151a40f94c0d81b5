from tablewright.plans.categories import adjacency, closure, reorganization, sql
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_records,
    collect_tuples,
    write_tables,
)


def test_every_category_is_either_a_node_or_quarantined(spark, odd, output):
    closure_df = closure.build_category_closure(spark, odd, output)
    warehouse = Warehouse(spark, output)
    categories_df = InputFolder(spark, odd)["shop_categories"]
    nodes_df = warehouse["category_nodes"]
    rejected_df = warehouse["category_nodes_rejected"]
    assert "parent_id" not in nodes_df.columns and rejected_df.count() == 9
    assert to_multiset(nodes_df.select("category_id")) == to_multiset(
        closure_df.filter("depth = 0").select("ancestor")
    )
    assert to_multiset(nodes_df) + to_multiset(
        rejected_df.select(nodes_df.columns)
    ) == to_multiset(categories_df.select(nodes_df.columns))


def test_closure_insert_appends_separate_files_and_is_idempotent(spark, sample, output):
    first_df = closure.closure_insert_categories(spark, sample, output)
    closure_df = Warehouse(spark, output)[closure.CLOSURE]
    files = collect_tuples(
        closure_df.select("_metadata.file_name", "is_added").distinct()
    )
    assert len(files) == len(dict(files)) and len(set(dict(files).values())) == 2
    rerun_df = closure.closure_insert_categories(spark, sample, output)
    assert_matches_sql(rerun_df, sample, sql.CLOSURE_AFTER_INSERTS)
    assert set(first_df.inputFiles()) == set(rerun_df.inputFiles())


def test_closure_audit_detects_extra_missing_and_wrong_depth_pairs(
    spark, tmp_path, output
):
    def write_tree(name: str, *edges: tuple) -> str:
        categories = make_records("category_id parent_id", *edges)
        return write_tables(tmp_path / name, shop_categories=categories)

    original_dir = write_tree("built", (1, None), (2, 1), (3, 2))
    closure.build_category_closure(spark, original_dir, output)
    assert closure.audit_closure_drift(spark, original_dir, output).isEmpty()
    edited_dir = write_tree("edited", (1, None), (2, 1), (3, 1), (4, None))
    drift_df = closure.audit_closure_drift(spark, edited_dir, output)
    assert to_multiset(drift_df) == to_multiset(
        [(2, 3, 1, None), (4, 4, None, 0), (1, 3, 2, 1)]
    )


def test_invalid_moves_are_quarantined_with_reject_reason(spark, tmp_path, output):
    categories = make_records(
        "category_id parent_id move_to_id",
        *((1, None, None), (2, 1, 3), (3, 2, None), (4, 1, 99), (5, 5, 1), (6, 3, 1)),
    )
    closure.closure_move_subtrees(
        spark, write_tables(tmp_path, shop_categories=categories), output
    )
    warehouse = Warehouse(spark, output)
    assert collect_tuples(warehouse["category_moves"]) == [(6, 1)]
    assert sorted(collect_tuples(warehouse["category_moves_rejected"])) == [
        (2, 3, "the new parent is at or below a node that asks to move"),
        (4, 99, "the new parent is missing or reaches no root"),
        (5, 1, "the node reaches no root"),
    ]


def test_subtree_deletion_is_idempotent(spark, odd, output):
    remaining = to_multiset(adjacency.delete_category_subtrees(spark, odd, output))
    assert (
        to_multiset(adjacency.delete_category_subtrees(spark, output, output))
        == remaining
    )


def test_delete_set_null_commits_both_tables_atomically(spark, odd, output):
    adjacency.delete_categories_set_null(spark, odd, output)
    warehouse = Warehouse(spark, output)
    source = InputFolder(spark, odd)
    assert warehouse.version == 1
    assert warehouse.tables.keys() == {"shop_categories", "shop_products"}
    assert all(
        warehouse[name].dtypes == source[name].dtypes for name in warehouse.tables
    )


def test_reorganization_applies_moves_first_and_keeps_tables_consistent(
    spark, tmp_path, output
):
    categories = make_records(
        "category_id parent_id move_to_id is_retired",
        (1, None, None, True),
        (2, 1, 5, True),
        (3, 2, None, False),
        (4, None, 3, False),
        (5, 1, None, False),
        (6, 6, None, False),
    )
    products = make_records("product_id subcategory_id", (1, 1), (2, 2), (3, 3), (6, 6))
    data_dir = write_tables(
        tmp_path, shop_categories=categories, shop_products=products
    )
    assert to_multiset(
        reorganization.reorganize_catalog(spark, data_dir, output)
    ) == to_multiset(
        [(1, None, None, None), (2, 5, 5, 0), (3, 3, 5, 1), (6, None, None, None)]
    )
    warehouse = Warehouse(spark, output)
    edges_df = warehouse["shop_categories"].select("category_id", "parent_id")
    assert to_multiset(edges_df) == to_multiset([(3, 5), (4, None), (5, None)])
    assert to_multiset(warehouse[closure.CLOSURE]) == to_multiset(
        [(3, 3, 0), (4, 4, 0), (5, 5, 0), (5, 3, 1)]
    )
    report_tables = (
        "category_moves_rejected",
        "shop_categories_rejected",
        "uncategorized_products",
    )
    assert [
        {row[0] for row in collect_tuples(warehouse[name])} for name in report_tables
    ] == [{4}, {6}, {1, 6}]
