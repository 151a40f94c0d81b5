"""Map departments to divisions using a master table, a read-time mapping or a backfilled column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.functions.conditions import case_mapping
from tablewright.operators.combine import join_preaggregated
from tablewright.operators.edits import update_where
from tablewright.operators.masters import get_codes_by_type
from tablewright.plans.personnel.views import get_departments
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse

# Department codes by division, for the two approaches that do not use a master table.
DIVISION_DEPARTMENTS = {
    "01": ("D01", "D02"),
    "02": ("D03", "D04"),
    "03": ("D05", "D06"),
}


def division_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up department headcounts to every division in the master table."""
    tables = InputFolder(spark, data_dir)
    headcounts = (
        count_employees_by_department(tables["employees"])
        .join(get_departments(tables), "dept_code")
        .groupBy("division_code")
        .agg(F.sum("headcount").alias("headcount"))
    )
    divisions = get_codes_by_type(
        tables["shared_codes"], "division", "division_code", "division_name"
    )
    return join_preaggregated(
        divisions, "division_code", headcounts, zero=["headcount"]
    )


def adhoc_division_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by a division derived at read time; unmapped departments group under null."""
    division = case_mapping(F.col("dept_code"), DIVISION_DEPARTMENTS)
    return (
        count_employees_by_department(InputFolder(spark, data_dir)["employees"])
        .groupBy(division.alias("division_code"))
        .agg(
            F.sum("headcount").alias("headcount"),
            F.count("*").alias("department_count"),
        )
    )


def backfill_division_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add ``division_code`` to the stored employees table and backfill it in a single rewrite."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.store_once("employees", InputFolder(spark, data_dir)["employees"])
    with warehouse.commit() as txn:
        txn.add_column("employees", "division_code", StringType())
    employees = warehouse["employees"]
    for division, dept_codes in DIVISION_DEPARTMENTS.items():
        in_division = F.col("dept_code").isin(*dept_codes)
        employees = update_where(
            employees, in_division, {"division_code": F.lit(division)}
        )
    return warehouse.store("employees", employees).select(
        "emp_id", "emp_name", "dept_code", "hire_date", "salary", "division_code"
    )


def count_employees_by_department(employees: DataFrame) -> DataFrame:
    return employees.groupBy("dept_code").agg(F.count("*").alias("headcount"))
