"""Expected results of the layout and statistics jobs, as DuckDB SQL over the input tables."""

from tablewright.plans.quality.sql import SHOP_AFTER_INSERTS
from tablewright.plans.sales import sql as sales
from tablewright.sources.catalog import SHOP

REPORT_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report_name, count(*) AS row_count,
           coalesce(sum({amount_column}), 0)::BIGINT AS total_sales
    FROM ({report_sql})
    """
    for name, amount_column, report_sql in (
        ("monthly", "total_sales", sales.MONTHLY_CATEGORY_SALES),
        ("history", "subtotal", sales.CUSTOMER_ORDER_HISTORY),
        ("period", "total_sales", sales.PERIOD_CATEGORY_SALES),
        ("prefecture", "total_sales", sales.PREFECTURE_CUSTOMER_SALES),
    )
)

ORDERS_WITH_LINE_TOTALS = f"""
    SELECT order_id, customer_id, order_date, line_count, line_total
    FROM shop_orders JOIN ({sales.LINE_TOTALS}) USING (order_id)
"""

CATEGORY_PRICE_BAND = """
    SELECT product_id, product_name, category_id, unit_price::BIGINT AS unit_price, stock_qty,
           is_published
    FROM shop_products JOIN shop_categories USING (category_id)
    WHERE category_name = 'Voltware' AND unit_price BETWEEN 1000 AND 5000
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, count(*) AS row_count FROM {spec.name}"
    for spec in SHOP
)


def _cast_to_varchar(value: str, data_type: str) -> str:
    if data_type == "timestamp_ntz":
        return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"{value}::VARCHAR"


COLUMN_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           {_cast_to_varchar(f"min({column})", data_type)} AS min_value,
           {_cast_to_varchar(f"max({column})", data_type)} AS max_value
    FROM {spec.name}
    """ for spec in SHOP for column, data_type in spec.columns.items())

PREDICATE_SELECTIVITY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS predicate_name, count(*) AS row_count,
           count(*) FILTER ({condition}) AS matched_rows,
           matched_rows / nullif(row_count, 0) AS matched_share
    FROM {table}
    """
    for name, table, condition in (
        (
            "customer_since",
            "shop_orders",
            "customer_id = 42 AND order_date >= '2025-01-01'",
        ),
        ("quarter", "shop_orders", "order_date BETWEEN '2025-04-01' AND '2025-06-30'"),
        ("month", "shop_orders", "strftime(order_date, '%Y-%m') = '2024-03'"),
        ("pending", "shop_orders", "order_status = 'pending'"),
        ("prefecture", "shop_customers", "prefecture = 'Torvane'"),
        ("published", "shop_products", "is_published"),
        ("low_stock", "shop_products", "is_published AND stock_qty <= 5"),
        ("price_band", "shop_products", "unit_price BETWEEN 1000 AND 5000"),
    )
)

MATCHED_MONTHS_BY_INCREMENT = " UNION ALL ".join(
    f"""(
        WITH order_changes AS (SELECT * FROM main.order_changes WHERE {cutoff_filter})
        SELECT {increment_no} AS increment_no, strftime(order_date, '%Y-%m') AS year_month,
               count(DISTINCT order_id) AS order_count, count(*) AS line_count,
               sum(quantity * unit_price::BIGINT)::BIGINT AS line_total
        FROM ({sales.ORDERS_AFTER_CHANGES}) JOIN ({sales.LINES_AFTER_CHANGES}) USING (order_id)
        GROUP BY year_month
    )"""
    for increment_no, cutoff_filter in enumerate(
        [
            "false",
            "changed_at < DATE '2026-01-11'",
            "changed_at < DATE '2026-01-21'",
            "true",
        ]
    )
)


def _build_line_lookup_sql(
    lines: str, orders: str, start_date: str, end_date: str
) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS lookup_name, order_item_id, order_id, order_date, product_name, quantity,
               l.unit_price::BIGINT AS unit_price, quantity * l.unit_price::BIGINT AS subtotal
        FROM {lines} l JOIN {orders} USING (order_id) JOIN shop_products USING (product_id)
        WHERE {condition}
        """
        for name, condition in (
            ("customer", "customer_id = 42 AND order_date >= DATE '2025-01-01'"),
            ("period", f"order_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"),
            ("product", "product_id = 1"),
        )
    )


LOOKED_UP_LINES = _build_line_lookup_sql(
    "shop_order_items", "shop_orders", "2025-04-01", "2025-06-30"
)

LOOKED_UP_LINES_AFTER_INSERTS = f"""
    WITH {SHOP_AFTER_INSERTS}
    {_build_line_lookup_sql("all_lines", "all_orders", "2025-12-01", "2026-01-31")}
"""

LOOKED_UP_LINES_AFTER_CHANGES = _build_line_lookup_sql(
    f"({sales.LINES_AFTER_CHANGES})",
    f"({sales.ORDERS_AFTER_CHANGES})",
    "2025-12-01",
    "2026-01-31",
)
