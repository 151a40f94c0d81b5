"""DuckDB reference queries over the input tables for the audit and cleansing jobs."""

from tablewright.plans.quality.references import KEYS, SEARCHED_TABLES
from tablewright.plans.sales.sql import LINE_TOTALS
from tablewright.sources.catalog import CATALOG


def _key_text_sql(key: str) -> str:
    return " || ',' || ".join(
        f"coalesce({column}::VARCHAR, 'NULL')" for column in key.split(",")
    )


def _trim_to_null_sql(column: str) -> str:
    return f"nullif(trim({column}, ' ' || chr(9) || chr(12288)), '')"


def _code_values_sql(code_type: str) -> str:
    return f"code_value FROM shared_codes WHERE code_type = '{code_type}'"


PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{key}' AS rule_name, {_key_text_sql(key)} AS key_value, count(*) AS n_rows
    FROM {table} GROUP BY {key}
    HAVING n_rows > 1 OR {" OR ".join(f"{column} IS NULL" for column in key.split(","))}
    """
    for table, key in (
        ("shop_order_items", "order_id,product_id"),
        ("book_orders_raw", "order_id"),
        ("enrollments", "enrollment_id"),
        ("reviews", "review_id"),
        ("reviews", "user_id,course_id"),
    )
)

UNIQUE_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, {key} AS key_value, count(*) AS n_rows
    FROM {source} WHERE key_value IS NOT NULL GROUP BY key_value HAVING n_rows > 1
    """
    for rule, key, source in (
        ("shop_customers.email", "email", "shop_customers"),
        ("enrollments.user_id,course_id", "user_id || ',' || course_id", "enrollments"),
        (
            "reviews.user_id,course_id",
            "user_id || ',' || course_id",
            "(SELECT DISTINCT * FROM reviews)",
        ),
    )
)

MISSING_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS rule_name, {key}::VARCHAR AS key_value, count(*) AS n_rows
    FROM {table} WHERE {column} IS NULL AND {condition} GROUP BY {key}
    """
    for table, key, condition, columns in (
        ("reviews", "review_id", "true", "user_id course_id rating created_at"),
        ("shop_customers", "customer_id", "true", "prefecture"),
        ("order_changes", "change_id", "entity = 'order'", "order_id"),
        ("order_changes", "change_id", "entity = 'line'", "order_item_id"),
        (
            "order_changes",
            "change_id",
            "entity = 'order' AND change_op <> 'delete'",
            "customer_id order_date order_status total_amount",
        ),
        (
            "order_changes",
            "change_id",
            "entity = 'line' AND change_op <> 'delete'",
            "order_id product_id quantity unit_price",
        ),
    )
    for column in columns.split()
)

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS rule_name, {column}::VARCHAR AS key_value, count(*) AS n_rows
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys}) GROUP BY {column}
    """
    for table, column, parent_keys in (
        ("shop_order_items", "order_id", "order_id FROM shop_orders"),
        ("shop_order_items", "product_id", "product_id FROM shop_products"),
        ("shop_orders", "customer_id", "customer_id FROM shop_customers"),
        ("shop_products", "category_id", "category_id FROM shop_categories"),
        ("shop_products", "subcategory_id", "category_id FROM shop_categories"),
        ("shop_categories", "parent_id", "category_id FROM shop_categories"),
        ("enrollments", "course_id", "course_id FROM courses"),
        ("reviews", "course_id", "course_id FROM courses"),
        ("employees", "manager_id", "emp_id FROM employees"),
        ("courses", "level_code", _code_values_sql("course_level")),
        ("courses", "category_code", _code_values_sql("course_category")),
        ("employees", "dept_code", _code_values_sql("department")),
    )
)

RANGE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, {_key_text_sql(key)} AS key_value, {value} AS bad_value,
           count(*) AS n_rows
    FROM {table} WHERE bad_value NOT BETWEEN {bounds} GROUP BY key_value, bad_value
    """
    for table, key, rules in (
        ("reviews", "review_id", [("rating", "rating", "1 AND 5")]),
        ("shop_order_items", "order_item_id", [("quantity", "quantity", "1 AND 5")]),
        (
            "enrollments",
            "shard_year,enrollment_id",
            [
                ("progress", "progress_pct", "0 AND 100"),
                ("mark", "if(shard_year < 2025, score, NULL)", "0 AND 100"),
                ("satisfaction", "if(shard_year >= 2025, score, NULL)", "1 AND 5"),
            ],
        ),
    )
    for rule, value, bounds in rules
)


def _type_violations_sql(table: str, key: str, column: str, condition: str) -> str:
    return f"""
        SELECT '{table}.{column}' AS rule_name, {key}::VARCHAR AS key_value, count(*) AS n_rows,
               max(length({column}))::INT AS longest
        FROM {table} WHERE {condition} GROUP BY {key}
    """


_OVERLONG_TEXTS = " UNION ALL ".join(
    _type_violations_sql(table, key, column, f"length({column}) > {max_length}")
    for table, key, column, max_length in (
        ("shop_customers", "customer_id", "customer_name", 100),
        ("shop_customers", "customer_id", "email", 200),
        ("shop_customers", "customer_id", "prefecture", 10),
        ("shop_products", "product_id", "product_name", 200),
        ("shop_categories", "category_id", "category_name", 50),
        ("courses", "course_id", "title", 200),
        ("courses", "course_id", "tag_list", 500),
    )
)
_HAS_INVALID_PRICES = (
    "NOT regexp_full_match(book_prices, ' *[0-9]{1,10} *(, *[0-9]{1,10} *)*')"
)

TYPE_MISFITS = f"""
    {_OVERLONG_TEXTS}
    UNION ALL {_type_violations_sql("book_orders_raw", "order_id", "book_prices", _HAS_INVALID_PRICES)}
"""

CHILDLESS_PARENTS = """
    SELECT 'first_choice' AS rule_name, emp_id AS key_value FROM employees
    WHERE first_choice IS NULL AND (second_choice IS NOT NULL OR third_choice IS NOT NULL)
    UNION ALL
    SELECT 'order_line', order_id::VARCHAR
    FROM shop_orders ANTI JOIN shop_order_items USING (order_id)
"""

UNROOTED_NODES = " UNION ALL ".join(
    f"""(
    WITH RECURSIVE links AS (SELECT {id_column} AS node, {parent_column} AS parent FROM {table}),
    above AS (
        SELECT node, parent AS own_parent, parent AS ancestor FROM links
        UNION
        SELECT above.node, own_parent, links.parent FROM above JOIN links ON links.node = ancestor
    )
    SELECT '{table}' AS table_name, above.node::VARCHAR AS node_id,
           CASE WHEN bool_or(ancestor = above.node) THEN 'on_cycle'
                WHEN bool_or(links.node IS NULL AND ancestor = own_parent) THEN 'missing_parent'
                WHEN bool_or(links.node IS NULL) THEN 'below_missing_parent'
                ELSE 'below_cycle' END AS problem
    FROM above LEFT JOIN links ON links.node = ancestor
    GROUP BY above.node HAVING count(ancestor) = count(*)
    )"""
    for table, id_column, parent_column in (
        ("shop_categories", "category_id", "parent_id"),
        ("employees", "emp_id", "manager_id"),
    )
)

ORDER_TOTAL_DRIFT = f"""
    SELECT order_id, total_amount::BIGINT AS total_amount, coalesce(t.line_count, 0) AS line_count,
           coalesce(t.line_total, 0) AS line_total,
           total_amount - coalesce(t.line_total, 0) AS difference
    FROM shop_orders LEFT JOIN ({LINE_TOTALS}) t USING (order_id) WHERE difference <> 0
"""

CLEANSED_CUSTOMERS = f"""
    WITH tidied AS (
        SELECT customer_id, {_trim_to_null_sql("customer_name")} AS customer_name,
               lower({_trim_to_null_sql("email")}) AS email, {_trim_to_null_sql("prefecture")} AS prefecture
        FROM shop_customers
    )
    SELECT min(customer_id) AS customer_id, customer_name, email, prefecture,
           count(*) AS merged_rows
    FROM tidied WHERE email IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT *, 1 FROM tidied WHERE email IS NULL
"""

MERGED_CUSTOMERS = f"""
    WITH shop AS (
        SELECT lower({_trim_to_null_sql("email")}) AS email_key, count(*) AS accounts,
               first([customer_name, prefecture] ORDER BY customer_id) AS person
        FROM shop_customers GROUP BY email_key
    ), bookshop AS (
        SELECT lower({_trim_to_null_sql("customer_email")}) AS email_key,
               count(DISTINCT customer_id) AS accounts,
               last([customer_name, pref_name] ORDER BY order_date, customer_name, pref_name)
                   AS person
        FROM book_orders_raw GROUP BY email_key
    )
    SELECT email_key, if(shop.accounts IS NULL, 'bookshop', 'shop') AS source_name,
           coalesce(shop.person, bookshop.person)[1] AS customer_name,
           coalesce(shop.person, bookshop.person)[2] AS prefecture,
           coalesce(shop.accounts, 0) AS shop_accounts,
           coalesce(bookshop.accounts, 0) AS bookshop_accounts
    FROM shop FULL JOIN bookshop USING (email_key) WHERE email_key IS NOT NULL
"""

CONSOLIDATED_ORDERS = f"""
    WITH RECURSIVE emails AS (
        SELECT 'shop' AS source_name, customer_id::VARCHAR AS customer_id,
               lower({_trim_to_null_sql("email")}) AS email
        FROM shop_customers
        UNION SELECT 'bookshop', customer_id, lower({_trim_to_null_sql("customer_email")}) FROM book_orders_raw
    ), reached AS (
        SELECT source_name, customer_id, source_name AS master_source, customer_id AS master_id
        FROM emails
        UNION
        SELECT r.source_name, r.customer_id, other.source_name, other.customer_id
        FROM reached r
        JOIN emails own ON own.source_name = master_source AND own.customer_id = master_id
        JOIN emails other ON other.email = own.email
    ), masters AS (
        SELECT * FROM reached
        QUALIFY row_number() OVER (
            PARTITION BY source_name, customer_id
            ORDER BY if(master_source = 'shop', TRY_CAST(master_id AS BIGINT), NULL), master_id
        ) = 1
    ), orders AS (
        SELECT 'shop' AS source_name, order_id::VARCHAR AS order_id,
               customer_id::VARCHAR AS customer_id
        FROM shop_orders
        UNION SELECT 'bookshop', order_id, customer_id FROM book_orders_raw
    )
    SELECT * FROM orders LEFT JOIN masters USING (source_name, customer_id)
"""


def _insert_outcomes_sql(
    incoming_sql: str, required: str, has_parents: str, key: str, stored: str
) -> str:
    """Build a query for each incoming row's insert outcome, for a table with one unique key."""
    return f"""
        SELECT *, coalesce(fault, if(
            [{key}] IN (SELECT [{key}] FROM {stored})
            OR row_id > min(row_id) OVER (PARTITION BY fault, {key}), 'repeated_key', 'appended'
        )) AS outcome
        FROM (
            SELECT *, CASE WHEN {required.replace(",", " IS NULL OR")} IS NULL THEN 'missing_value'
                           WHEN NOT ({has_parents}) THEN 'unknown_parent' END AS fault
            FROM ({incoming_sql})
        )
    """


_FEED_INSERTS = """
    SELECT DISTINCT change_id AS row_id, * FROM order_changes WHERE change_op = 'insert'
"""
_ORDER_INSERTS = _insert_outcomes_sql(
    f"{_FEED_INSERTS} AND entity = 'order'",
    required="order_id, customer_id, order_date, order_status, total_amount",
    has_parents="customer_id IN (SELECT customer_id FROM shop_customers)",
    key="order_id",
    stored="shop_orders",
)
_LINE_INSERTS = _insert_outcomes_sql(
    f"{_FEED_INSERTS} AND entity = 'line'",
    required="order_item_id, order_id, product_id, quantity, unit_price",
    has_parents="""
        product_id IN (SELECT product_id FROM shop_products)
        AND order_id IN (SELECT order_id FROM shop_orders
                         UNION SELECT order_id FROM new_orders WHERE outcome = 'appended')
    """,
    key="order_item_id",
    stored="shop_order_items",
)
_ENROLLMENT_INSERTS = _insert_outcomes_sql(
    "SELECT enrollment_id AS row_id, * FROM enrollments WHERE shard_year = 2025",
    required="user_id, course_id",
    has_parents="course_id IN (SELECT course_id FROM courses)",
    key="user_id, course_id",
    stored="enrollments WHERE shard_year <> 2025",
)

INSERT_OUTCOMES = f"""
    WITH new_orders AS ({_ORDER_INSERTS})
    SELECT 'shop_orders' AS table_name, row_id, outcome FROM new_orders
    UNION ALL SELECT 'shop_order_items', row_id, outcome FROM ({_LINE_INSERTS})
    UNION ALL SELECT 'enrollments', row_id, outcome FROM ({_ENROLLMENT_INSERTS})
"""

SHOP_AFTER_INSERTS = f"""
    new_orders AS ({_ORDER_INSERTS}),
    all_orders AS (
        SELECT order_id, customer_id, order_date FROM shop_orders UNION ALL
        SELECT order_id, customer_id, order_date FROM new_orders WHERE outcome = 'appended'
    ),
    all_lines AS (
        SELECT order_item_id, order_id, product_id, quantity, unit_price FROM shop_order_items
        UNION ALL SELECT order_item_id, order_id, product_id, quantity, unit_price
        FROM ({_LINE_INSERTS}) WHERE outcome = 'appended'
    )
"""

REGISTERED_ENROLLMENTS = """
    WITH checked AS (
        SELECT *, CASE
            WHEN progress_pct NOT BETWEEN 0 AND 100
              OR if(shard_year < 2025, score NOT BETWEEN 0 AND 100, score NOT BETWEEN 1 AND 5)
                THEN 'out_of_range'
            WHEN course_id NOT IN (SELECT course_id FROM courses) THEN 'unknown_parent'
        END AS fault
        FROM enrollments
    ), judged AS (
        SELECT shard_year, enrollment_id,
               coalesce(fault, if(row_number() OVER rivals > 1, 'repeated_key', 'appended'))
                   AS outcome
        FROM checked
        WINDOW rivals AS (PARTITION BY fault, user_id, course_id ORDER BY shard_year, enrollment_id)
    )
    SELECT *, if(outcome = 'appended', row_number() OVER alike, NULL) AS stored_id
    FROM judged WINDOW alike AS (PARTITION BY outcome ORDER BY shard_year, enrollment_id)
"""


def _node_outcomes_sql(
    table: str, id_column: str, parent_column: str, load: str, fault: str
) -> str:
    """Build a query for each hierarchy node's insert outcome.

    A node is rejected if it fails validation or its parent does not precede it in load order
    (self-references are allowed). Rejections cascade to descendants.
    """
    return f"""(
        WITH RECURSIVE nodes AS (
            SELECT {id_column} AS id, {parent_column} AS parent, {load} AS load, {fault} AS fault FROM {table}
        ), linked AS (
            SELECT n.*, p.id IS NOT NULL AS follows_parent
            FROM nodes n LEFT JOIN nodes p ON p.id = n.parent AND (p.load, p.id) < (n.load, n.id)
        ), refused AS (
            SELECT id, coalesce(fault, 'unknown_parent') AS outcome, id AS cause FROM linked
            WHERE fault IS NOT NULL OR (parent <> id AND NOT follows_parent)
            UNION ALL
            SELECT n.id, 'refused_parent', cause FROM linked n JOIN refused r ON r.id = n.parent
            WHERE n.fault IS NULL AND n.follows_parent
        )
        SELECT '{table}' AS table_name, id::VARCHAR AS node_id,
               coalesce(outcome, 'appended') AS outcome, cause::VARCHAR AS cause_id
        FROM nodes LEFT JOIN refused USING (id)
    )"""


_HAS_UNKNOWN_DEPARTMENT = f"dept_code NOT IN (SELECT {_code_values_sql('department')})"

HIERARCHY_OUTCOMES = " UNION ALL ".join(
    [
        _node_outcomes_sql(
            "shop_categories",
            "category_id",
            "parent_id",
            load="created_at >= TIMESTAMP '2025-07-01'",
            fault="NULL::VARCHAR",
        ),
        _node_outcomes_sql(
            "employees",
            "emp_id",
            "manager_id",
            load="false",
            fault=f"if({_HAS_UNKNOWN_DEPARTMENT}, 'unknown_department', NULL)",
        ),
    ]
)


def _column_values_sql(table: str, column: str) -> str:
    return f"""
        SELECT '{table}.{column}' AS name, typeof({column}) AS type, {column}::VARCHAR AS value
        FROM {table} WHERE {column} IS NOT NULL
    """


_KEY_COLUMN_VALUES = " UNION ".join(_column_values_sql(*key.split(".")) for key in KEYS)
_ALL_COLUMN_VALUES = " UNION ALL ".join(
    _column_values_sql(table, column)
    for table in SEARCHED_TABLES
    for column in CATALOG[table].columns
)

UNDECLARED_REFERENCES = f"""
    WITH keys AS (
        {_KEY_COLUMN_VALUES}
        UNION SELECT 'shared_codes.' || code_type, 'VARCHAR', code_value FROM shared_codes
    ), targets AS (
        SELECT name, type, count(*) AS target_keys FROM keys GROUP BY ALL
    ), uses AS (
        SELECT *, count(*) AS n FROM ({_ALL_COLUMN_VALUES}) GROUP BY ALL
    )
    SELECT s.name AS source_name, t.name AS target_name, sum(n)::BIGINT AS value_rows,
           sum(if(k.value IS NULL, n, 0))::BIGINT AS orphan_rows, target_keys,
           count(k.value) AS used_keys
    FROM uses s
    JOIN targets t ON t.type = s.type AND t.name <> s.name
    LEFT JOIN keys k ON k.name = t.name AND k.value = s.value
    GROUP BY ALL HAVING 20 * orphan_rows <= value_rows
"""
