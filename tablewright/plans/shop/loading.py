"""Load the shop tables and enforce their declared constraints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.operators.combine import union_by_name, union_with_source_label
from tablewright.operators.validation import (
    REJECT_REASON,
    judge_rows,
    get_quarantine_table_name,
    write_with_quarantine,
)
from tablewright.sources import catalog
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.spec import TableSpec
from tablewright.sources.warehouse import Transaction, Warehouse

# Tables in a stage reference only tables from earlier stages, so they load concurrently.
LOAD_STAGES = (
    (catalog.SHOP_CATEGORIES, catalog.SHOP_CUSTOMERS),
    (catalog.SHOP_PRODUCTS, catalog.SHOP_ORDERS),
    (catalog.SHOP_ORDER_ITEMS,),
)


def load_shop_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five shop tables and return the loaded and rejected row counts for each.

    Foreign keys are checked against loaded parent rows, so rejecting a customer also rejects their
    orders and order lines. Rejected rows are quarantined in ``<table>_rejected`` with the reason.
    """
    with Warehouse(spark, output_dir).commit() as txn:
        load_shop(txn, InputFolder(spark, data_dir))
    counts = {
        spec.name: union_by_name(
            [txn[spec.name], txn[get_quarantine_table_name(spec.name)]]
        ).agg(
            F.count_if(F.col(REJECT_REASON).isNull()).alias("loaded_rows"),
            F.count(REJECT_REASON).alias("rejected_rows"),
        )
        for spec in catalog.SHOP
    }
    return union_with_source_label(counts, "table_name")


def load_shop(draft: Transaction, source: TableProvider) -> None:
    """Overwrite the shop tables and their quarantine tables from ``source`` in the transaction."""

    def load_table(spec: TableSpec) -> None:
        write_with_quarantine(
            draft, spec.name, judge_rows(source[spec.name], spec.constraints, draft)
        )

    for stage in LOAD_STAGES:
        run_concurrently(draft.spark, *(partial(load_table, spec) for spec in stage))
