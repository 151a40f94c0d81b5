"""DuckDB reference queries over the input tables for the sales jobs."""


def build_sales_lines_sql(
    orders: str = "shop_orders", lines: str = "shop_order_items"
) -> str:
    """Build a query for the lines that have a matching order, product and category."""
    return f"""
        SELECT o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS year_month,
               c.category_name, l.quantity * l.unit_price::BIGINT AS amount
        FROM {lines} l
        JOIN {orders} o ON o.order_id = l.order_id
        JOIN shop_products p ON p.product_id = l.product_id
        JOIN shop_categories c ON c.category_id = p.category_id
    """


def build_summary_sql(sales_lines_sql: str) -> str:
    return f"""
        SELECT year_month, category_name, sum(amount)::BIGINT AS total_sales,
               count(DISTINCT order_id) AS order_count
        FROM ({sales_lines_sql}) GROUP BY year_month, category_name
    """


def build_apply_changes_sql(
    table: str, entity: str, key: str, *value_columns: str
) -> str:
    """Build a query that applies the latest valid ``entity`` change per key to ``table``."""
    columns = ", ".join((key, *value_columns))
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in value_columns)
    return f"""
        WITH winning AS (
            SELECT * FROM order_changes
            WHERE entity = '{entity}' AND {key} IS NOT NULL
              AND (change_op = 'delete' OR ({all_not_null}))
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_id DESC) = 1
        )
        SELECT {columns}, NULL::BIGINT AS last_change_id
        FROM {table} ANTI JOIN winning USING ({key})
        UNION ALL
        SELECT {columns}, change_id FROM winning WHERE change_op <> 'delete'
    """


ORDERS_AFTER_CHANGES = build_apply_changes_sql(
    "shop_orders",
    "order",
    "order_id",
    "customer_id",
    "order_date",
    "order_status",
    "total_amount",
)
LINES_AFTER_CHANGES = build_apply_changes_sql(
    "shop_order_items",
    "line",
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
)

LINE_TOTALS = """
    SELECT order_id, count(*) AS line_count,
           sum(quantity * unit_price::BIGINT)::BIGINT AS line_total
    FROM shop_order_items GROUP BY order_id
"""

MONTHLY_CATEGORY_SALES = build_summary_sql(build_sales_lines_sql())

MONTHLY_SALES_AFTER_CHANGES = build_summary_sql(
    build_sales_lines_sql(f"({ORDERS_AFTER_CHANGES})", f"({LINES_AFTER_CHANGES})")
)

SUMMARY_CORRECTIONS = f"""
    SELECT order_id, year_month, category_name, sum(sign * amount)::BIGINT AS sales_change,
           sum(DISTINCT sign)::BIGINT AS order_change
    FROM (
        SELECT *, 1 AS sign FROM ({build_sales_lines_sql(f"({ORDERS_AFTER_CHANGES})", f"({LINES_AFTER_CHANGES})")})
        UNION ALL SELECT *, -1 FROM ({build_sales_lines_sql()})
    )
    GROUP BY ALL HAVING sales_change <> 0 OR order_change <> 0
"""

CUSTOMER_ORDER_HISTORY = """
    SELECT order_id, order_date, product_name, quantity, l.unit_price::BIGINT AS unit_price,
           quantity * l.unit_price::BIGINT AS subtotal
    FROM shop_orders JOIN shop_order_items l USING (order_id) JOIN shop_products USING (product_id)
    WHERE customer_id = 42 AND order_date >= DATE '2025-01-01'
"""

PERIOD_CATEGORY_SALES = f"""
    SELECT category_name, sum(amount)::BIGINT AS total_sales,
           count(DISTINCT order_id) AS order_count
    FROM ({build_sales_lines_sql()})
    WHERE order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
    GROUP BY category_name
"""

PREFECTURE_CUSTOMER_SALES = """
    SELECT customer_id, customer_name, count(*) AS order_count,
           sum(quantity * unit_price::BIGINT)::BIGINT AS total_sales
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE prefecture = 'Torvane'
    GROUP BY customer_id, customer_name
"""

ORDER_LINE_DETAILS = """
    SELECT order_item_id, order_id, order_date, customer_name, prefecture, product_name,
           category_name, quantity, l.unit_price::BIGINT AS unit_price,
           p.unit_price::BIGINT AS current_price, quantity * l.unit_price::BIGINT AS subtotal
    FROM shop_order_items l
    JOIN shop_orders USING (order_id)
    JOIN shop_customers USING (customer_id)
    JOIN shop_products p USING (product_id)
    JOIN shop_categories USING (category_id)
"""

SALES_SUMMARY_DRIFT = f"""
    SELECT year_month, category_name, s.total_sales AS stored_sales, f.total_sales AS fresh_sales,
           s.order_count AS stored_orders, f.order_count AS fresh_orders
    FROM ({MONTHLY_CATEGORY_SALES}) s
    FULL JOIN ({MONTHLY_SALES_AFTER_CHANGES}) f USING (year_month, category_name)
    WHERE s.total_sales IS DISTINCT FROM f.total_sales
       OR s.order_count IS DISTINCT FROM f.order_count
"""

# The exact values that the sketch-based rollup approximates.
EXACT_SALES_ROLLUP = f"""
    SELECT grain, group_label, sum(amount)::BIGINT AS total_sales,
           count(DISTINCT order_id) AS order_count
    FROM (
        SELECT unnest(['month', 'year', 'category', 'all']) AS grain,
               unnest([year_month, strftime(order_date, '%Y'), category_name, 'all'])
                   AS group_label,
               order_id, amount
        FROM ({build_sales_lines_sql()})
    )
    GROUP BY grain, group_label
"""
