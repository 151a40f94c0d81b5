"""Access paths for the shop tables, analogous to indexes on customer, order date and product.

- Orders are clustered along a Hilbert curve of customer and date, so a filter on either column
  skips most row groups.
- Order lines are sorted by ``order_id``, with a Bloom filter on it in every row group.
- A second copy of the lines is partitioned by order month, each file sorted by product. Jobs that
  append or merge orders or lines update it in the same commit. Any other change to those tables
  drops it, so reports never read a stale copy.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.money import line_amount, yen_amount
from tablewright.operators.combine import union_with_source_label
from tablewright.operators.layout import (
    cluster_along_curve,
    cluster_by_columns,
    compute_file_count,
    build_data_skipping_options,
)
from tablewright.operators.reduction import Selection
from tablewright.plans.sales import reports
from tablewright.plans.sales.order_lines import (
    LINE_MONTH,
    LINES_BY_MONTH,
    by_month_and_product,
    join_lines_by_order_id,
    join_lines_for_period,
    get_order_months,
)
from tablewright.sources.reading import (
    InputFolder,
    TableProvider,
    create_inline_table,
    get_table_size_bytes,
)
from tablewright.sources.warehouse import Transaction, Snapshot, Warehouse

ORDERS, LINES, PRODUCTS = LOOKUP_TABLES = (
    "shop_orders",
    "shop_order_items",
    "shop_products",
)
STORAGE = "access_path_storage"
PRODUCT_ID = 1

# Clustering function per table: distributes rows across files and sorts within each file.
TABLE_LAYOUTS = {
    "shop_categories": partial(cluster_by_columns, columns=["category_id"]),
    "shop_customers": partial(
        cluster_by_columns, columns=["prefecture", "customer_id"]
    ),
    PRODUCTS: partial(cluster_by_columns, columns=["category_id", "product_id"]),
    ORDERS: partial(
        cluster_along_curve, columns=["customer_id", "order_date"], key="order_id"
    ),
    LINES: partial(cluster_by_columns, columns=["order_id", "order_item_id"]),
}
BLOOM_FILTERS = {ORDERS: ["customer_id"], LINES: ["order_id"]}


def serve_line_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    customer_id: int = reports.CUSTOMER_ID,
    since: date = reports.HISTORY_SINCE,
    first: date = reports.QUARTER_FIRST,
    last: date = reports.QUARTER_LAST,
    product_id: int = PRODUCT_ID,
) -> DataFrame:
    """Look up order lines by customer since a date, by period and by product, using access paths.

    The tables are clustered and written only if ``output_dir`` has no access paths yet; later runs
    only read. ``access_path_storage`` records each table's size with and without access paths.
    """
    warehouse = Warehouse(spark, output_dir)
    initialize_access_paths(warehouse, data_dir)
    results = run_concurrently(
        spark,
        partial(lines_by_customer, warehouse, customer_id, since),
        partial(lines_by_period, warehouse, first, last),
        partial(lines_by_product, warehouse, product_id),
    )
    return union_with_source_label(
        dict(zip(("customer", "period", "product"), results)), "lookup_name"
    )


def initialize_access_paths(warehouse: Warehouse, data_dir: str) -> None:
    """Build access paths for orders, lines and products if they do not exist yet.

    Uses the warehouse's tables if it has all three, and those in ``data_dir`` otherwise.
    """
    if LINES_BY_MONTH not in warehouse:
        has_tables = all(name in warehouse for name in LOOKUP_TABLES)
        source = warehouse if has_tables else InputFolder(warehouse.spark, data_dir)
        with warehouse.commit() as txn:
            store_access_paths(txn, source, LOOKUP_TABLES)


def store_access_paths(
    draft: Transaction,
    shop: InputFolder | Snapshot,
    tables: tuple[str, ...] = tuple(TABLE_LAYOUTS),
) -> None:
    """Write full, clustered copies of ``tables``, which must include orders and lines."""
    source_dfs = {name: shop[name] for name in tables}
    source_bytes = {name: get_table_size_bytes(shop, name) for name in tables}

    def write_clustered(name: str) -> None:
        num_files = compute_file_count(source_bytes[name])
        options = {}
        if name in BLOOM_FILTERS:
            options = build_data_skipping_options(
                source_dfs[name].count() // num_files, BLOOM_FILTERS[name]
            )
        draft.replace(
            name,
            TABLE_LAYOUTS[name](source_dfs[name], files=num_files),
            options=options,
        )

    run_concurrently(
        draft.spark,
        *(partial(write_clustered, name) for name in tables),
        partial(
            _store_lines_by_month,
            draft,
            source_dfs,
            compute_file_count(source_bytes[LINES]),
        ),
    )
    sizes = [
        (n, source_bytes.get(n, 0), get_table_size_bytes(draft, n))
        for n in (*tables, LINES_BY_MONTH)
    ]
    schema = "table_name string, bytes_without_paths bigint, bytes_with_paths bigint"
    draft.replace(STORAGE, create_inline_table(draft.spark, sizes, schema).coalesce(1))
    draft.tie_to(LINES_BY_MONTH, ORDERS, LINES)


def lines_by_customer(shop: TableProvider, customer_id: int, since: date) -> DataFrame:
    """Return a customer's order lines since the given date."""
    orders = reports.get_customer_orders(shop, customer_id, since)
    return _select_line_details(
        reports.with_product_names(join_lines_by_order_id(shop, orders), shop)
    )


def lines_by_period(shop: TableProvider, first: date, last: date) -> DataFrame:
    """Return the lines of orders placed between two dates, inclusive."""
    orders = reports.get_orders_between(shop, first, last)
    product_names = shop[PRODUCTS].select("product_id", "product_name")
    return _select_line_details(
        join_lines_for_period(shop, orders).join(product_names, "product_id")
    )


def lines_by_product(shop: TableProvider, product_id: int) -> DataFrame:
    """Return a product's order lines, using their keys to pre-filter orders before the join."""
    matches_product = F.col("product_id") == product_id
    all_lines = shop[LINES_BY_MONTH if LINES_BY_MONTH in shop else LINES]
    lines = Selection.of(all_lines.filter(matches_product), "order_id")
    order_dates = lines.sift(shop[ORDERS].select("order_id", "order_date"), "order_id")
    product_names = (
        shop[PRODUCTS].filter(matches_product).select("product_id", "product_name")
    )
    return _select_line_details(
        lines.rows.join(order_dates, "order_id").join(product_names, "product_id")
    )


def _store_lines_by_month(
    draft: Transaction, shop: TableProvider, least_files: int
) -> None:
    order_months = get_order_months(shop[ORDERS])
    lines_with_month = (
        shop[LINES]
        .join(order_months, "order_id")
        .select(*shop[LINES].columns, LINE_MONTH)
    )
    clustered_df = by_month_and_product(lines_with_month)
    num_files = max(order_months.select(LINE_MONTH).distinct().count(), least_files)
    draft.replace(
        LINES_BY_MONTH,
        clustered_df,
        LINE_MONTH,
        build_data_skipping_options(shop[LINES].count() // num_files),
    )


def _select_line_details(lines: DataFrame) -> DataFrame:
    columns = "order_item_id", "order_id", "order_date", "product_name", "quantity"
    return lines.select(
        *columns, yen_amount("unit_price"), line_amount().alias("subtotal")
    )
