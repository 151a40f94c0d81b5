"""DuckDB reference queries that compute the bookshop jobs' expected results from the input tables."""

from itertools import combinations, permutations

_HEADER = "order_id, order_date, customer_id, customer_name, customer_email, pref_code, pref_name"
_BOOK = "book_id, book_title, book_price, publisher_code, publisher_name"
_COLUMNS = f"{_HEADER}, {_BOOK}".split(", ")

_ENTITIES = {
    "orders": ("order_id", "order_date", "customer_id"),
    "customers": ("customer_id", "customer_name", "customer_email", "pref_code"),
    "prefectures": ("pref_code", "pref_name"),
    "books": ("book_id", "book_title", "book_price", "publisher_code"),
    "publishers": ("publisher_code", "publisher_name"),
}


def _split_list_sql(column: str) -> str:
    return f"[trim(element, ' ') FOR element IN string_split({column}, ',')]"


_LINES = f"""
    WITH split AS (
        SELECT {_HEADER}, {_split_list_sql("book_ids")} AS ids, {_split_list_sql("book_titles")} AS titles,
               {_split_list_sql("book_prices")} AS prices, {_split_list_sql("publisher_codes")} AS codes,
               {_split_list_sql("publisher_names")} AS publishers
        FROM (SELECT DISTINCT * FROM book_orders_raw)
    ), unpacked AS (
        SELECT {_HEADER}, generate_subscripts(ids, 1)::INT AS line_no, unnest(ids) AS book_id,
               unnest(titles) AS book_title, unnest(prices)::INT AS book_price,
               unnest(codes) AS publisher_code, unnest(publishers) AS publisher_name
        FROM split
        WHERE list_unique([len(ids), len(titles), len(prices), len(codes), len(publishers)]) = 1
          AND NOT list_contains(ids, '')
          AND list_bool_and([regexp_full_match(price, '[0-9]{{1,9}}') FOR price IN prices])
    ), lines AS MATERIALIZED (
        SELECT DISTINCT {_HEADER}, {_BOOK} FROM unpacked
    )
"""

DISTINCT_BOOK_LINES = f"{_LINES} SELECT * FROM lines"

EXPLODED_BOOK_ORDERS = f"""{_LINES}
    SELECT order_id, line_no, * EXCLUDE (order_id, line_no) FROM unpacked
"""


def _latest_attributes_sql(key: str, *attributes: str) -> str:
    return f"""
        SELECT {key}, {", ".join(f"max({column}) AS {column}" for column in attributes)}
        FROM (SELECT * FROM lines QUALIFY order_date = max(order_date) OVER (PARTITION BY {key}))
        GROUP BY {key}
    """


_UNIONED_ENTITIES = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * FROM ({_latest_attributes_sql(*columns)})"
    for name, columns in _ENTITIES.items()
)

NORMALIZED_BOOK_ORDERS = f"""{_LINES}
    SELECT table_name, {_HEADER}, {_BOOK}
    FROM (
        SELECT DISTINCT 'order_lines' AS table_name, order_id, book_id FROM lines
        UNION ALL BY NAME {_UNIONED_ENTITIES}
    )
"""

REJOINED_BOOK_ORDERS = f"""{_LINES}
    SELECT {_HEADER}, {_BOOK}
    FROM (SELECT DISTINCT order_id, book_id FROM lines)
    {" ".join(f"JOIN ({_latest_attributes_sql(*columns)}) USING ({columns[0]})" for columns in _ENTITIES.values())}
"""

BROKEN_DEPENDENCIES = _LINES + " UNION ALL ".join(f"""
    SELECT '{key}' AS determinant, '{column}' AS dependent, {key} AS determinant_value,
           count(DISTINCT {column}) AS value_count
    FROM lines GROUP BY {key} HAVING value_count > 1
    """ for key, *attributes in _ENTITIES.values() for column in attributes)


def _determined_columns_sql(*determinant: str) -> str:
    candidates = [column for column in _COLUMNS if column not in determinant]
    violation_checks = ", ".join(
        f"if(min({name}) <> max({name}), '{name}', NULL)" for name in candidates
    )
    return f"""
        SELECT {sorted(determinant)} AS members, dependent
        FROM (
            SELECT unnest({candidates}) AS dependent
            EXCEPT SELECT unnest([{violation_checks}]) FROM lines GROUP BY {", ".join(determinant)}
        )
    """


_SATISFIED_DEPENDENCIES = " UNION ALL ".join(
    _determined_columns_sql(*columns)
    for size in (1, 2)
    for columns in combinations(_COLUMNS, size)
)

MINIMAL_DEPENDENCIES = f"""{_LINES}, holding AS MATERIALIZED ({_SATISFIED_DEPENDENCIES})
    SELECT array_to_string(members, ',') AS determinant, dependent
    FROM holding h
    WHERE NOT EXISTS (
        SELECT 1 FROM holding smaller
        WHERE smaller.dependent = h.dependent AND len(smaller.members) < len(h.members)
          AND list_has_all(h.members, smaller.members)
    )
"""

DEPENDENCY_SCORES = _LINES + " UNION ALL ".join(f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
           coalesce(sum(total - kept), 0)::BIGINT AS conflict_lines,
           conflict_lines / sum(total) AS conflict_share
    FROM (
        SELECT sum(n) AS total, max(n) AS kept
        FROM (SELECT {determinant}, count(*) AS n FROM lines GROUP BY {determinant}, {dependent})
        GROUP BY {determinant}
    )
    """ for determinant, dependent in permutations(_COLUMNS, 2))

CANDIDATE_KEYS = _LINES + " UNION ALL ".join(
    f"""
    SELECT '{candidate}' AS candidate, coalesce(sum(n), 0)::BIGINT AS line_count,
           count(*) AS distinct_count, coalesce(max(n), 0) AS largest_group,
           distinct_count = line_count AS is_key
    FROM (SELECT count(*) AS n FROM lines GROUP BY {candidate})
    """
    for candidate in (
        "order_id",
        "book_id",
        "order_id,book_id",
        "customer_id,book_id",
        "customer_id,order_date,book_id",
    )
)

_PROJECTIONS = " ".join(
    f"JOIN (SELECT DISTINCT {', '.join(columns)} FROM lines) USING ({columns[0]})"
    for columns in _ENTITIES.values()
)

LOSSY_SPLITS = f"""{_LINES}
    SELECT order_id, line_count, rejoined_count
    FROM (SELECT order_id, count(*) AS line_count FROM lines GROUP BY order_id)
    JOIN (
        SELECT order_id, count(*) AS rejoined_count
        FROM (SELECT DISTINCT order_id, book_id FROM lines) {_PROJECTIONS}
        GROUP BY order_id
    ) USING (order_id)
    WHERE line_count <> rejoined_count
"""

EXTRACTED_CUSTOMERS = """
    SELECT customer_id, unnest(if(variant_count = 1, sole, NULL)), order_count, variant_count
    FROM (
        SELECT customer_id, any_value(details) AS sole, count(DISTINCT order_id) AS order_count,
               count(DISTINCT details) AS variant_count
        FROM (
            SELECT *, struct_pack(customer_name, customer_email, pref_code, pref_name) AS details
            FROM book_orders_raw
        )
        GROUP BY customer_id
    )
"""

SURROGATE_ORDER_KEYS = """
    SELECT order_id, row_number() OVER (ORDER BY first_load, order_id) AS order_key, first_load
    FROM (
        SELECT order_id, if(min(order_date) < DATE '2025-07-01', 1, 2) AS first_load
        FROM book_orders_raw GROUP BY order_id
    )
"""
