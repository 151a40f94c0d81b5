"""DuckDB reference queries that compute the shop jobs' expected results from the input tables."""

from tablewright.plans.sales.sql import LINE_TOTALS

_LOADED_CTES = """
    WITH loaded_categories AS (
        SELECT * FROM shop_categories WHERE length(category_name) <= 50
    ), loaded_customers AS (
        SELECT * FROM shop_customers
        WHERE length(customer_name) <= 100 AND length(email) <= 200 AND length(prefecture) <= 10
    ), loaded_products AS (
        SELECT * FROM shop_products SEMI JOIN loaded_categories USING (category_id)
        WHERE length(product_name) <= 200
    ), loaded_orders AS (
        SELECT * FROM shop_orders SEMI JOIN loaded_customers USING (customer_id)
    ), loaded_order_items AS (
        SELECT * FROM shop_order_items
        SEMI JOIN loaded_orders USING (order_id) SEMI JOIN loaded_products USING (product_id)
    )
"""

LOADED_ROW_COUNTS = _LOADED_CTES + " UNION ALL ".join(f"""
    SELECT 'shop_{table}' AS table_name, count(*) AS loaded_rows,
           (SELECT count(*) FROM shop_{table}) - count(*) AS rejected_rows
    FROM loaded_{table}
    """ for table in ("categories", "customers", "products", "orders", "order_items"))

LOADED_MONTHLY_SALES = f"""{_LOADED_CTES}
    SELECT strftime(order_date, '%Y-%m') AS year_month, category_name,
           sum(quantity * l.unit_price::BIGINT)::BIGINT AS total_sales,
           count(DISTINCT order_id) AS order_count
    FROM loaded_order_items l
    JOIN loaded_orders USING (order_id)
    JOIN loaded_products USING (product_id)
    JOIN loaded_categories USING (category_id)
    GROUP BY ALL
"""

_IN_CATEGORY = "category_id IN (SELECT category_id FROM shop_categories WHERE category_name = 'Voltware')"
_IN_PRICE_BAND = "unit_price BETWEEN 1000 AND 5000"
_HAS_PREFIX = "starts_with(product_name, 'Folding')"

PRODUCT_SEARCH_HITS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS search_name, product_id, product_name, unit_price::BIGINT AS unit_price,
           is_published
    FROM shop_products WHERE {" AND ".join(criteria)}
    """
    for name, criteria in {
        "category_published": (_IN_CATEGORY, "is_published"),
        "category_price": (_IN_CATEGORY, _IN_PRICE_BAND),
        "price": (_IN_PRICE_BAND,),
        "category_prefix": (_IN_CATEGORY, _HAS_PREFIX),
        "category_price_prefix": (_IN_CATEGORY, _IN_PRICE_BAND, _HAS_PREFIX),
    }.items()
)

PRODUCT_NAME_MATCHES = """
    SELECT product_id, product_name, contains(product_name, 'Lamp') AS contains_word,
           product_name = 'Folding Lamp Mk2' AS equals_exactly,
           upper(product_name) = 'FOLDING LAMP MK2' AS equals_any_case
    FROM shop_products WHERE contains_word OR equals_exactly OR equals_any_case
"""

LOW_STOCK_PRODUCTS = """
    SELECT product_id, product_name, category_id, unit_price::BIGINT AS unit_price, stock_qty
    FROM shop_products WHERE is_published AND stock_qty <= 5
"""

CATALOG_BY_PRICE = """
    SELECT product_id, product_name, unit_price::BIGINT AS unit_price,
           row_number() OVER (ORDER BY unit_price, product_id) AS list_position
    FROM shop_products
"""

ORDERS_OF_CUSTOMER = "SELECT * FROM shop_orders WHERE customer_id = 123"

ORDERS_OF_MONTH = (
    "SELECT * FROM shop_orders WHERE strftime(order_date, '%Y-%m') = '2024-03'"
)

QUARTER_OR_PENDING_ORDERS = """
    SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    UNION
    SELECT * FROM shop_orders WHERE order_status = 'pending'
"""

SALES_BY_PERIOD = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', order_date)::DATE AS period_start,
           count(*) AS order_count, sum(total_amount)::BIGINT AS total_sales
    FROM shop_orders WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
    GROUP BY period_start
    """ for grain in ("day", "month"))

NESTED_ORDER_LINES = f"""
    WITH nested AS (
        SELECT order_id,
               string_agg(
                   printf('{{"order_item_id":%d,"product_id":%d,"quantity":%d,"unit_price":%d}}',
                          order_item_id, product_id, quantity, unit_price::BIGINT),
                   ',' ORDER BY order_item_id) AS objects
        FROM shop_order_items GROUP BY order_id
    )
    SELECT order_id, order_date, '[' || coalesce(objects, '') || ']' AS lines_json,
           coalesce(line_count, 0) AS line_count, coalesce(line_total, 0) AS line_total
    FROM shop_orders LEFT JOIN nested USING (order_id) LEFT JOIN ({LINE_TOTALS}) USING (order_id)
"""

APPENDED_PRICED_LINES = """
    SELECT change_id,
           (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items)
               + row_number() OVER (ORDER BY change_id) AS order_item_id,
           order_id, product_id, quantity, p.unit_price::BIGINT AS unit_price
    FROM (SELECT DISTINCT * FROM order_changes) JOIN shop_products p USING (product_id)
    WHERE entity = 'line' AND change_op = 'insert' AND order_id IS NOT NULL AND quantity IS NOT NULL
"""

ORDERS_AFTER_APPEND = """
    SELECT * FROM shop_orders
    UNION ALL (
        SELECT order_id, customer_id, order_date, order_status, total_amount, TIMESTAMP '2026-02-01'
        FROM order_changes ANTI JOIN shop_orders USING (order_id)
        WHERE entity = 'order' AND change_op = 'insert' AND order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1
    )
"""

ORDERS_AFTER_CANCELLATIONS = f"""
    SELECT order_id, order_status IS NOT NULL AS has_header,
           coalesce(line_count, 0) AS line_count, coalesce(line_total, 0) AS line_total
    FROM shop_orders FULL JOIN ({LINE_TOTALS}) USING (order_id)
    WHERE order_status IS DISTINCT FROM 'cancelled'
"""

PRODUCT_DELETION_OUTCOMES = """
    SELECT product_id, if(count(order_item_id) > 0, 'refused', 'deleted') AS outcome,
           count(order_item_id) AS blocking_lines
    FROM shop_products LEFT JOIN shop_order_items USING (product_id)
    WHERE NOT is_published GROUP BY product_id
"""
