"""Consolidate each customer's shop and bookshop orders under a single master account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import email_key
from tablewright.operators.combine import join_grouped, union_with_source_label
from tablewright.operators.components import connected_components
from tablewright.operators.validation import IntegrityError
from tablewright.scratch import materialize
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.warehouse import Warehouse

ACCOUNT_MASTERS = "account_masters"
ORDER_TABLES = {"shop": "shop_orders", "bookshop": "book_orders_raw"}
MASTER_KEY_COLUMNS = ["master_source", "master_id"]


def consolidate_customer_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both order tables with master account keys and return the order-to-master mapping.

    Orders from unknown customers are retained with null master keys.
    """
    tables = InputFolder(spark, data_dir)
    with Warehouse(spark, output_dir).commit() as txn:
        masters = txn.replace(ACCOUNT_MASTERS, resolve_master_accounts(tables))
        txn.replace_all(
            {
                name: _add_master_keys(
                    tables[name], masters.filter(F.col("source_name") == source)
                )
                for source, name in ORDER_TABLES.items()
            }
        )
        for name in ORDER_TABLES.values():
            if _compute_checksum(txn[name]) != _compute_checksum(tables[name]):
                raise IntegrityError(f"Rewriting {name} lost or multiplied orders")
    id_columns = [
        F.col(column).cast("string") for column in ("order_id", "customer_id")
    ]
    orders_by_source = {
        source: txn[name].select(*id_columns, *MASTER_KEY_COLUMNS)
        for source, name in ORDER_TABLES.items()
    }
    return union_with_source_label(orders_by_source, "source_name").distinct()


def resolve_master_accounts(tables: TableProvider) -> DataFrame:
    """Map each account's ``source_name`` and ``customer_id`` to those of its master account.

    Accounts linked by shared emails, directly or transitively, belong to the same customer. The
    master is the shop account with the lowest id, falling back to the lowest bookshop id.
    """
    shop = tables["shop_customers"].select(
        _build_account_struct(shop_id="customer_id"), _normalize_email("email")
    )
    bookshop = tables["book_orders_raw"].select(
        _build_account_struct(bookshop_id="customer_id"),
        _normalize_email("customer_email"),
    )
    emails = materialize(shop.union(bookshop).distinct())
    # Link each account to one representative per email to avoid generating all pairwise edges.
    non_null_emails = emails.dropna(subset="email")
    representatives = non_null_emails.groupBy("email").agg(
        F.min("account").alias("holder")
    )
    edges = join_grouped(non_null_emails, representatives, "email").select(
        "account", "holder"
    )
    components = connected_components(edges).toDF("account", "master")
    accounts = emails.select("account").distinct().join(components, "account", "left")
    return accounts.select(
        *_unpack_account_struct(F.col("account")),
        *_unpack_account_struct(F.coalesce("master", "account")),
    ).toDF("source_name", "customer_id", *MASTER_KEY_COLUMNS)


def _build_account_struct(
    shop_id: str | None = None, bookshop_id: str | None = None
) -> Column:
    """Build an account struct for either source. Nulls sort first, so shop accounts sort lowest."""
    field_specs = {"bookshop": (bookshop_id, "string"), "shop": (shop_id, "bigint")}
    fields = (
        (F.col(column) if column else F.lit(None)).cast(data_type).alias(source)
        for source, (column, data_type) in field_specs.items()
    )
    return F.struct(*fields).alias("account")


def _unpack_account_struct(account: Column) -> tuple[Column, Column]:
    source = F.when(account["shop"].isNotNull(), "shop").otherwise("bookshop")
    return source, F.coalesce(account["shop"].cast("string"), account["bookshop"])


def _normalize_email(column: str) -> Column:
    return email_key(F.col(column)).alias("email")


def _add_master_keys(orders: DataFrame, masters: DataFrame) -> DataFrame:
    lookup = masters.select(F.col("customer_id").alias("_account"), *MASTER_KEY_COLUMNS)
    join_condition = F.col("customer_id").cast("string") == F.col("_account")
    return (
        orders.drop(*MASTER_KEY_COLUMNS)
        .join(lookup, join_condition, "left")
        .drop("_account")
    )


def _compute_checksum(orders: DataFrame) -> tuple:
    return orders.agg(
        F.count("*"), F.bit_xor(F.xxhash64("order_id", "customer_id"))
    ).first()
