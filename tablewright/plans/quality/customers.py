"""Cleanse and deduplicate customers, within the shop and across the shop and the bookshop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import email_key, trim_to_null
from tablewright.operators.combine import (
    get_max_row_per_key,
    get_min_row_per_key,
    union_with_source_label,
)
from tablewright.operators.masters import (
    deduplicate_records,
    map_duplicates_to_survivors,
    merge_masters,
)
from tablewright.operators.validation import (
    get_accepted_rows,
    judge_rows,
    get_quarantine_table_name,
    get_rejected_rows,
)
from tablewright.sources.reading import InputFolder
from tablewright.sources.spec import Required
from tablewright.sources.warehouse import Warehouse


def cleanse_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shop customers with trimmed strings and lowercase emails, deduplicated by email.

    ``customer_id_map`` maps each dropped id to its surviving id. Customers without an email are
    never treated as duplicates.
    """
    normalized = InputFolder(spark, data_dir)["shop_customers"].select(
        "customer_id",
        trim_to_null(F.col("customer_name")).alias("customer_name"),
        email_key(F.col("email")).alias("email"),
        trim_to_null(F.col("prefecture")).alias("prefecture"),
    )
    with Warehouse(spark, output_dir).commit() as txn:
        master = txn.replace(
            "shop_customers", deduplicate_records(normalized, "customer_id", "email")
        )
        txn.replace(
            "customer_id_map",
            map_duplicates_to_survivors(
                normalized, master, "customer_id", "surviving_id"
            ),
        )
    return master


def merge_customer_masters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one customer per email across the shop and the bookshop, and count their accounts.

    Name and prefecture come from the oldest shop account, falling back to the latest bookshop
    order. ``customer_accounts`` maps each source's ids to the merged customer.
    """
    tables = InputFolder(spark, data_dir)
    shop = _with_email_key(tables["shop_customers"], "email")
    bookshop = _with_email_key(tables["book_orders_raw"], "customer_email")
    oldest_accounts = get_min_row_per_key(
        get_accepted_rows(shop), ["email_key"], ["customer_id"]
    )
    latest_orders = get_max_row_per_key(
        get_accepted_rows(bookshop),
        ["email_key"],
        ["order_date", "customer_name", "pref_name"],
    ).withColumnRenamed("pref_name", "prefecture")
    masters = {
        source: df.select("email_key", "customer_name", "prefecture")
        for source, df in {"shop": oldest_accounts, "bookshop": latest_orders}.items()
    }
    ids_by_source = {
        source: get_accepted_rows(df).select(
            F.col("customer_id").cast("string"), "email_key"
        )
        for source, df in {"shop": shop, "bookshop": bookshop}.items()
    }
    with Warehouse(spark, output_dir).commit() as txn:
        txn.replace_all(
            {
                "customers": merge_masters(masters, "email_key", "source_name"),
                "customer_accounts": union_with_source_label(
                    ids_by_source, "source_name"
                ).distinct(),
                get_quarantine_table_name("shop_customers"): get_rejected_rows(shop),
                get_quarantine_table_name("book_orders_raw"): get_rejected_rows(
                    bookshop
                ),
            }
        )
    count_exprs = (
        F.count_if(F.col("source_name") == name).alias(f"{name}_accounts")
        for name in ids_by_source
    )
    account_counts = txn["customer_accounts"].groupBy("email_key").agg(*count_exprs)
    return txn["customers"].join(account_counts, "email_key")


def _with_email_key(df: DataFrame, email_column: str) -> DataFrame:
    with_key = df.withColumn("email_key", email_key(F.col(email_column)))
    return judge_rows(with_key, [Required("email_key")])
