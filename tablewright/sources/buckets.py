"""Bucketed warehouse tables, which Spark joins and groups on the bucket key without a shuffle.

Each append writes to a new folder using the same buckets. Spark reads bucketing metadata only from
its catalog, so the table is registered there with those folders as its partitions, and
re-registered in any session whose catalog lacks it.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources.warehouse import WRITE_ID, Transaction, Snapshot, StoredTable


def bucket_by_key(
    draft: Transaction, name: str, rows: DataFrame, key: str, buckets: int
) -> None:
    """Replace a table with bucketed files, each sorted by the key."""
    draft.tables[name] = StoredTable(
        rows.schema.jsonValue(), [], bucket_by=key, buckets=buckets
    )
    draft.append(name, rows)


def read_bucketed(warehouse: Snapshot, name: str) -> DataFrame:
    """Read a table created by `bucket_by_key`, including all appends, with one task per bucket."""
    table = warehouse.tables[name]
    spark = warehouse.spark
    if not table.bucket_by:
        raise ValueError(f"{name} is not bucketed")
    columns_ddl = StructType.fromJson(table.schema).toNullable().toDDL()
    location = warehouse.folder.path(name).replace("\\", "\\\\").replace("'", "\\'")
    table_ddl = (
        f"({columns_ddl}, {WRITE_ID} string) USING parquet PARTITIONED BY ({WRITE_ID}) "
        f"CLUSTERED BY (`{table.bucket_by}`) SORTED BY (`{table.bucket_by}`) "
        f"INTO {table.buckets} BUCKETS LOCATION '{location}'"
    )
    catalog_table = f"bucketed_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog_table} {table_ddl}")
    write_ids = [path.rpartition("=")[2] for path in table.paths]
    if write_ids:
        partition_specs = " ".join(
            f"PARTITION ({WRITE_ID} = '{write_id}')" for write_id in write_ids
        )
        spark.sql(f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {partition_specs}")
    return (
        spark.table(catalog_table)
        .filter(F.col(WRITE_ID).isin(write_ids))
        .drop(WRITE_ID)
    )
