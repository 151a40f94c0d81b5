"""Cascade certification code revisions to the tables that reference them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.keys import remap_keys
from tablewright.operators.masters import get_codes_by_type
from tablewright.operators.trees import CYCLE, to_parent_links, traverse_parent_links
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse


def remap_certification_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap each employee's certification to the last code in its ``replaced_by`` chain.

    Superseded codes are removed from the stored master table. A code whose chain leads to a cycle
    is left unchanged and recorded in ``certification_loops``.
    """
    tables = InputFolder(spark, data_dir)
    employees = tables["employees"]
    master = get_codes_by_type(
        tables["shared_codes"], "certification", "cert_code", "cert_name", "replaced_by"
    )
    has_cycle = F.col("outcome") == CYCLE
    code_mapping = traverse_parent_links(
        to_parent_links(master, "cert_code", "replaced_by")
    ).select(
        F.col("node").alias("cert_code"),
        F.when(has_cycle, F.col("node")).otherwise(F.col("reached")).alias("new_code"),
        F.when(has_cycle, 0).otherwise(F.col("steps")).cast("int").alias("revisions"),
        has_cycle.alias("loops"),
    )
    superseded = code_mapping.filter("revisions > 0").select("cert_code", "new_code")
    with Warehouse(spark, output_dir).commit() as txn:
        txn.replace_all(
            {
                "certifications": master.join(superseded, "cert_code", "left_anti"),
                "certification_loops": master.join(
                    code_mapping.filter("loops"), "cert_code", "semi"
                ),
                "employees": remap_keys(employees, "cert_code", superseded),
            }
        )
    cert_names = master.select(F.col("cert_code").alias("new_code"), "cert_name")
    has_code = F.col("cert_code").isNotNull()
    return employees.join(
        code_mapping.join(cert_names, "new_code", "left"), "cert_code", "left"
    ).select(
        "emp_id",
        F.col("cert_code").alias("old_code"),
        F.coalesce("new_code", "cert_code").alias("new_code"),
        F.when(has_code, F.zeroifnull("revisions")).alias("revisions"),
        "cert_name",
    )
