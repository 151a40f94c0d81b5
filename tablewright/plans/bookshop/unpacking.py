"""First normal form: explode five parallel comma-separated lists into one row per ordered book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label
from tablewright.functions.text import has_empty_element
from tablewright.operators.design import Relation
from tablewright.operators.lists import explode_parallel_lists, has_length_mismatch
from tablewright.operators.validation import (
    REJECT_REASON,
    get_accepted_rows,
    get_quarantine_table_name,
    get_rejected_rows,
)
from tablewright.sources.reading import InputFolder
from tablewright.sources.spec import IntegerList
from tablewright.sources.warehouse import Warehouse

RAW_ORDERS = "book_orders_raw"

# Maps each list column to its exploded column name.
LIST_COLUMNS = {
    "book_ids": "book_id",
    "book_titles": "book_title",
    "book_prices": "book_price",
    "publisher_codes": "publisher_code",
    "publisher_names": "publisher_name",
}

# The bookshop's 3NF schema, which also defines the functional dependencies the data should satisfy.
DESIGN = (
    Relation("order_lines", ("order_id", "book_id")),
    Relation("orders", ("order_id",), ("order_date", "customer_id")),
    Relation(
        "customers", ("customer_id",), ("customer_name", "customer_email", "pref_code")
    ),
    Relation("prefectures", ("pref_code",), ("pref_name",)),
    Relation("books", ("book_id",), ("book_title", "book_price", "publisher_code")),
    Relation("publishers", ("publisher_code",), ("publisher_name",)),
)

# Nine digits always fit in a 32-bit int.
PRICE_FORMAT_RULE = IntegerList("book_prices", 9)


def explode_book_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the raw orders into one typed row per ordered book, quarantining malformed rows."""
    validated_df = validate_raw_orders(read_raw_orders(spark, data_dir).distinct())
    Warehouse(spark, output_dir).store(
        get_quarantine_table_name(RAW_ORDERS), get_rejected_rows(validated_df)
    )
    lines = _explode_order_lines(get_accepted_rows(validated_df))
    return lines.select(
        "order_id", "line_no", *lines.drop("order_id", "line_no").columns
    )


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir)[RAW_ORDERS]


def validate_raw_orders(raw_orders: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` for mismatched list lengths, empty book ids or invalid prices."""
    reason = first_matching_label(
        {
            "the lists differ in length": has_length_mismatch(list(LIST_COLUMNS)),
            "a book id is empty": has_empty_element(F.col("book_ids")),
            PRICE_FORMAT_RULE.reason: PRICE_FORMAT_RULE.is_broken(),
        }
    )
    return raw_orders.withColumn(REJECT_REASON, reason)


def extract_book_lines(raw_orders: DataFrame) -> DataFrame:
    """Explode valid raw orders into twelve-column order lines, without deduplicating."""
    return _explode_order_lines(
        get_accepted_rows(validate_raw_orders(raw_orders))
    ).drop("line_no")


def _explode_order_lines(raw_orders: DataFrame) -> DataFrame:
    lines = explode_parallel_lists(raw_orders, LIST_COLUMNS, "line_no")
    return lines.withColumn("book_price", F.col("book_price").cast("int"))
