"""Synthetic shop data of any size for benchmarks. Each row is determined by its ID and the seed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.draws import RowRandom
from tablewright.functions.money import yen_amount
from tablewright.functions.text import concat_label
from tablewright.operators.profile import table_row_counts
from tablewright.sources.catalog import YEN
from tablewright.sources.reading import (
    InputFolder,
    generate_series,
    create_inline_table,
)
from tablewright.sources.warehouse import Warehouse

# The twenty product categories of a generated shop.
CATEGORIES = """
    Appliances Audio Bags Books Cameras Clothing Computers Crafts Drinks Food
    Footwear Furniture Games Garden Health Jewellery Lighting Pets Sports Toys
""".split()

# Japan's 47 prefectures, in the order of their JIS codes.
PREFECTURES = """
    北海道 青森県 岩手県 宮城県 秋田県 山形県 福島県 茨城県 栃木県 群馬県
    埼玉県 千葉県 東京都 神奈川県 新潟県 富山県 石川県 福井県 山梨県 長野県
    岐阜県 静岡県 愛知県 三重県 滋賀県 京都府 大阪府 兵庫県 奈良県 和歌山県
    鳥取県 島根県 岡山県 広島県 山口県 徳島県 香川県 愛媛県 高知県 福岡県
    佐賀県 長崎県 熊本県 大分県 宮崎県 鹿児島県 沖縄県
""".split()

# Inclusive ranges for randomly generated values.
PRICE_RANGE = (100, 10_000)
QUANTITY_RANGE = (1, 5)
ORDER_DATE_RANGE = (date(2023, 1, 1), date(2025, 12, 31))


@dataclass(frozen=True)
class ShopSizes:
    """Row counts per table. A table with an empty parent is empty regardless of its count."""

    customers: int
    products: int
    orders: int
    lines: int


def generate_shop(
    spark: SparkSession,
    output_dir: str,
    customers: int = 10_000,
    products: int = 1_000,
    orders: int = 1_000_000,
    lines: int = 3_000_000,
    seed: int = 0,
) -> DataFrame:
    """Write synthetic shop tables that the sales reports can read, and return their row counts."""
    warehouse = Warehouse(spark, output_dir)
    store_generated_shop(warehouse, ShopSizes(customers, products, orders, lines), seed)
    return warehouse["row_counts"].orderBy("table_name")


def generate_benchmark_shop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a synthetic shop of the input's size; return its lines joined to orders and products."""
    source = InputFolder(spark, data_dir)
    shop = Warehouse(spark, output_dir)
    table_names = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
    counts = dict(
        table_row_counts({name: source[name] for name in table_names}).collect()
    )
    store_generated_shop(shop, ShopSizes(*(counts[name] for name in table_names)), seed)
    products = shop["shop_products"].select("product_id", "category_id")
    lines = shop["shop_order_items"].join(shop["shop_orders"], "order_id")
    return lines.join(products, "product_id").select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "category_id",
        "quantity",
        yen_amount("unit_price"),
    )


def store_generated_shop(warehouse: Warehouse, sizes: ShopSizes, seed: int) -> None:
    """Overwrite the five shop tables with synthetic data, and store their ``row_counts``."""
    spark = warehouse.spark
    tables = generate_dimensions(spark, sizes, seed) | generate_facts(
        spark, sizes, seed
    )
    with warehouse.commit() as txn:
        txn.replace_all(tables)
        txn.replace(
            "row_counts", table_row_counts({name: txn[name] for name in tables})
        )


def generate_dimensions(
    spark: SparkSession, sizes: ShopSizes, seed: int
) -> dict[str, DataFrame]:
    customer_id = F.col("customer_id")
    product_id = F.col("product_id")
    return {
        "shop_categories": create_inline_table(
            spark,
            list(enumerate(CATEGORIES, start=1)),
            "category_id bigint, category_name string",
        ),
        "shop_customers": generate_series(
            spark, 1, sizes.customers, "customer_id"
        ).select(
            customer_id,
            concat_label("Customer ", customer_id).alias("customer_name"),
            concat_label("customer", customer_id, "@shop.example").alias("email"),
            RowRandom(seed, customer_id)
            .choice("prefecture", PREFECTURES)
            .alias("prefecture"),
        ),
        "shop_products": generate_series(spark, 1, sizes.products, "product_id").select(
            product_id,
            concat_label("Product ", product_id).alias("product_name"),
            RowRandom(seed, product_id)
            .integer("category", 1, len(CATEGORIES))
            .alias("category_id"),
            _generate_price(seed).alias("unit_price"),
        ),
    }


def generate_facts(
    spark: SparkSession, sizes: ShopSizes, seed: int
) -> dict[str, DataFrame]:
    """Generate orders and lines. Lines are assigned to random orders, so some orders have none."""
    num_orders = sizes.orders if sizes.customers else 0
    num_lines = sizes.lines if num_orders and sizes.products else 0
    order_rng = RowRandom(seed, F.col("order_id"))
    line_rng = RowRandom(seed, F.col("order_item_id"))
    unpriced_lines = generate_series(spark, 1, num_lines, "order_item_id").select(
        "order_item_id",
        line_rng.integer("order", 1, num_orders).alias("order_id"),
        line_rng.integer("product", 1, sizes.products).alias("product_id"),
        line_rng.integer("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
    )
    return {
        "shop_orders": generate_series(spark, 1, num_orders, "order_id").select(
            "order_id",
            order_rng.integer("customer", 1, sizes.customers).alias("customer_id"),
            order_rng.day("date", *ORDER_DATE_RANGE).alias("order_date"),
        ),
        "shop_order_items": unpriced_lines.withColumn(
            "unit_price", _generate_price(seed)
        ),
    }


def _generate_price(seed: int) -> Column:
    """Generate a deterministic price from ``product_id``, so lines need no join to products."""
    return RowRandom(seed, F.col("product_id")).integer("price", *PRICE_RANGE).cast(YEN)
