"""DuckDB reference queries that compute the category jobs' expected results from the inputs.

The expected result of a closure table update is rebuilt from scratch from the modified tree.
"""


def closure_sql(tree: str) -> str:
    """Build the transitive closure query for the rooted nodes of ``tree``, a table or subquery."""
    return f"""
        WITH RECURSIVE tree AS (SELECT * FROM {tree}),
        lineage AS (
            SELECT category_id, [category_id] AS upward FROM tree WHERE parent_id IS NULL
            UNION ALL
            SELECT tree.category_id, list_prepend(tree.category_id, upward)
            FROM tree JOIN lineage ON tree.parent_id = lineage.category_id
        )
        SELECT unnest(upward) AS ancestor, category_id AS descendant,
               generate_subscripts(upward, 1)::INT - 1 AS depth
        FROM lineage
    """


def _subtree_sql(condition: str) -> str:
    """Build a subquery for the rooted categories matching ``condition`` and their descendants."""
    return f"""(
        SELECT descendant FROM ({CATEGORY_CLOSURE}) JOIN shop_categories ON category_id = ancestor
        WHERE {condition}
    )"""


CATEGORY_CLOSURE = closure_sql("shop_categories")
_ROOTED = _subtree_sql("parent_id IS NULL")

CATEGORY_DEPTHS = f"""
    WITH pairs AS ({CATEGORY_CLOSURE})
    SELECT category_id, category_name, arg_max(ancestor, depth) AS root_id, max(depth) AS depth,
           (SELECT count(*) FROM pairs below WHERE below.ancestor = category_id) AS subtree_size
    FROM shop_categories JOIN pairs ON descendant = category_id
    GROUP BY category_id, category_name
"""

SUBTREE_PRODUCTS = f"""
    SELECT ancestor AS start_id, product_id, product_name, subcategory_id,
           node.category_name AS subcategory_name, depth
    FROM ({CATEGORY_CLOSURE})
    JOIN shop_categories top ON top.category_id = ancestor AND top.category_name = 'Voltware'
    JOIN shop_categories node ON node.category_id = descendant
    JOIN shop_products ON subcategory_id = descendant
"""

SUBTREE_SALES = f"""
    SELECT c.category_id, category_name, count(DISTINCT product_id) AS product_count,
           coalesce(sum(quantity * l.unit_price::BIGINT), 0)::BIGINT AS total_sales,
           count(DISTINCT order_id) AS order_count
    FROM shop_categories c
    JOIN ({CATEGORY_CLOSURE}) ON ancestor = c.category_id
    LEFT JOIN shop_products ON subcategory_id = descendant
    LEFT JOIN (SELECT * FROM shop_order_items SEMI JOIN shop_orders USING (order_id)) l
        USING (product_id)
    GROUP BY ALL
"""

CATEGORY_DESCENDANTS = """
    WITH RECURSIVE below AS (
        SELECT category_id, category_name, category_id AS start_id, 0::BIGINT AS depth
        FROM shop_categories WHERE category_name = 'Voltware'
        UNION ALL
        SELECT c.category_id, c.category_name, start_id, depth + 1
        FROM shop_categories c JOIN below ON c.parent_id = below.category_id
        WHERE c.category_name <> 'Voltware'
    )
    SELECT * FROM below
"""

TREE_AFTER_REPARENTING = """
    WITH RECURSIVE retired AS (SELECT * FROM shop_categories WHERE is_retired),
    passed AS (
        SELECT category_id, parent_id FROM shop_categories WHERE NOT is_retired
        UNION
        SELECT passed.category_id, retired.parent_id
        FROM passed JOIN retired ON retired.category_id = passed.parent_id
    )
    SELECT category_id, category_name, c.parent_id AS old_parent_id, heir.parent_id
    FROM shop_categories c
    LEFT JOIN (SELECT * FROM passed WHERE parent_id NOT IN (SELECT category_id FROM retired)) heir
        USING (category_id)
    WHERE NOT is_retired
"""

TREE_WITHOUT_RETIRED_SUBTREES = """
    WITH RECURSIVE doomed AS (
        SELECT category_id FROM shop_categories WHERE is_retired
        UNION
        SELECT c.category_id FROM shop_categories c JOIN doomed ON c.parent_id = doomed.category_id
    )
    SELECT category_id, category_name, parent_id
    FROM shop_categories ANTI JOIN doomed USING (category_id)
"""


def _null_if_retired_sql(column: str) -> str:
    retired_ids_sql = "SELECT category_id FROM shop_categories WHERE is_retired"
    return f"if({column} IN ({retired_ids_sql}), NULL, {column})"


LINKS_AFTER_CLEARING = f"""
    SELECT 'shop_categories' AS table_name, c.category_id AS row_id,
           {_null_if_retired_sql("c.parent_id")} AS parent_id,
           NULL::BIGINT AS category_id, NULL::BIGINT AS subcategory_id
    FROM shop_categories c WHERE NOT is_retired
    UNION ALL
    SELECT 'shop_products', product_id, NULL,
           {_null_if_retired_sql("category_id")}, {_null_if_retired_sql("subcategory_id")}
    FROM shop_products
"""

CLOSURE_AFTER_INSERTS = f"""
    SELECT *, descendant IN {_subtree_sql("created_at >= '2025-07-01'")} AS is_added
    FROM ({CATEGORY_CLOSURE})
"""

CLOSURES_AFTER_DELETES = " UNION ALL ".join(
    f"""
    SELECT '{mode}' AS delete_mode, * FROM ({closure_sql(f"({tree})")}) WHERE descendant IN {_ROOTED}
    """
    for mode, tree in (
        ("subtree", TREE_WITHOUT_RETIRED_SUBTREES),
        ("reparent", TREE_AFTER_REPARENTING),
    )
)

CLOSURE_AFTER_MOVES = closure_sql(f"""(
    SELECT category_id,
           if(move_to_id IN {_ROOTED}
              AND move_to_id NOT IN {_subtree_sql("move_to_id IS NOT NULL")},
              move_to_id, parent_id) AS parent_id
    FROM shop_categories WHERE category_id IN {_ROOTED}
)""")

CATEGORY_DELETION_OUTCOMES = """
    WITH blocked AS (
        SELECT category_id,
               (SELECT count(*) FROM shop_categories child
                WHERE child.parent_id = c.category_id AND child.category_id <> c.category_id
               ) AS blocking_children,
               (SELECT count(*) FROM shop_products p
                WHERE c.category_id IN (p.category_id, p.subcategory_id)) AS blocking_products
        FROM shop_categories c WHERE is_retired
    )
    SELECT category_id,
           if(blocking_children + blocking_products = 0, 'deleted', 'refused') AS outcome,
           blocking_children, blocking_products
    FROM blocked
"""

PRODUCTS_AFTER_REORGANIZING = f"""
    WITH survivors AS (
        SELECT descendant, list(ancestor ORDER BY depth) AS upward
        FROM ({CLOSURE_AFTER_MOVES}) JOIN shop_categories ON category_id = ancestor
        WHERE NOT is_retired GROUP BY descendant
    )
    SELECT product_id, upward[1] AS subcategory_id, upward[-1] AS category_id,
           len(upward)::INT - 1 AS depth
    FROM shop_products p LEFT JOIN survivors ON descendant = p.subcategory_id
"""
