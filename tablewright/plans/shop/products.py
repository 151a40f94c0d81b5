"""Product catalogue searches and listings. String matching is case-sensitive unless noted."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.conditions import all_of, any_of
from tablewright.functions.money import yen_amount
from tablewright.operators.keys import add_row_numbers
from tablewright.sources.reading import InputFolder, TableProvider

# Default search criteria.
CATEGORY = "Voltware"
MIN_PRICE, MAX_PRICE = 1_000, 5_000
LOW_STOCK_THRESHOLD = 5


@dataclass(frozen=True)
class ProductSearch:
    """Product search criteria. Criteria set to ``None`` are ignored."""

    category: str | None = None
    published: bool | None = None
    min_price: int | None = None
    max_price: int | None = None
    prefix: str | None = None

    def product_condition(self) -> Column:
        """Build the predicate on product columns only, which can be pushed down to the scan."""
        criteria = (
            (self.published, lambda published: F.col("is_published") == published),
            (self.min_price, lambda price: F.col("unit_price") >= price),
            (self.max_price, lambda price: F.col("unit_price") <= price),
            (self.prefix, F.col("product_name").startswith),
        )
        return all_of(
            predicate(value) for value, predicate in criteria if value is not None
        )

    def condition(self) -> Column:
        """Build the predicate for all criteria, for products joined with ``category_name``."""
        if self.category is None:
            return self.product_condition()
        return self.product_condition() & (F.col("category_name") == self.category)


def find_products(
    spark: SparkSession,
    data_dir: str,
    category: str | None = None,
    published: bool | None = None,
    min_price: int | None = None,
    max_price: int | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Return the products that match all given criteria."""
    search = ProductSearch(category, published, min_price, max_price, prefix)
    return run_searches(InputFolder(spark, data_dir), {"": search}).drop("search_name")


def search_products(
    spark: SparkSession,
    data_dir: str,
    category: str | None = CATEGORY,
    published: bool | None = True,
    min_price: int | None = MIN_PRICE,
    max_price: int | None = MAX_PRICE,
    prefix: str | None = "Folding",
) -> DataFrame:
    """Return the matches for each of the storefront's five filter combinations."""
    price_range = {"min_price": min_price, "max_price": max_price}
    searches = {
        "category_published": ProductSearch(category, published),
        "category_price": ProductSearch(category, **price_range),
        "price": ProductSearch(**price_range),
        "category_prefix": ProductSearch(category, prefix=prefix),
        "category_price_prefix": ProductSearch(category, prefix=prefix, **price_range),
    }
    return run_searches(InputFolder(spark, data_dir), searches)


def run_searches(
    shop: TableProvider, searches: Mapping[str, ProductSearch]
) -> DataFrame:
    """Return one row per named search and matching product, scanning the catalogue once."""
    products = shop["shop_products"].filter(
        any_of(search.product_condition() for search in searches.values())
    )
    if category_names := {search.category for search in searches.values()} - {None}:
        categories = shop["shop_categories"].filter(
            F.col("category_name").isin(sorted(category_names))
        )
        products = products.join(categories, "category_id", "left")
    matched_searches = F.array(
        *(F.when(search.condition(), name) for name, search in searches.items())
    )
    hits = products.withColumn("search_name", F.explode(matched_searches)).dropna(
        subset="search_name"
    )
    return hits.select(
        "search_name",
        "product_id",
        "product_name",
        yen_amount("unit_price"),
        "is_published",
    )


def match_product_names(
    spark: SparkSession,
    data_dir: str,
    word: str = "Lamp",
    name: str = "Folding Lamp Mk2",
) -> DataFrame:
    """Return products whose name contains ``word``, or equals ``name`` exactly or ignoring case."""
    product_name = F.col("product_name")
    match_conditions = {
        "contains_word": product_name.contains(word),
        "equals_exactly": product_name == name,
        "equals_any_case": F.upper(product_name) == F.upper(F.lit(name)),
    }
    products = InputFolder(spark, data_dir)["shop_products"].select(
        "product_id", "product_name"
    )
    return products.filter(any_of(match_conditions.values())).withColumns(
        match_conditions
    )


def low_stock_products(
    spark: SparkSession, data_dir: str, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return published products to restock: those with at most ``threshold`` units in stock."""
    return (
        InputFolder(spark, data_dir)["shop_products"]
        .filter(is_low_stock(threshold))
        .select(
            "product_id",
            "product_name",
            "category_id",
            yen_amount("unit_price"),
            "stock_qty",
        )
    )


def catalog_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products sorted by ascending price, each with its ``list_position``."""
    products = InputFolder(spark, data_dir)["shop_products"]
    listing = products.select("product_id", "product_name", yen_amount("unit_price"))
    numbered = add_row_numbers(listing, ["unit_price", "product_id"], "list_position")
    return numbered.orderBy("list_position")


def is_low_stock(threshold: int) -> Column:
    return F.col("is_published") & (F.col("stock_qty") <= threshold)
