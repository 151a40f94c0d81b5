"""Unpivot the three transfer preference columns into rows for aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.combine import join_preaggregated
from tablewright.operators.reshape import wide_to_long
from tablewright.plans.personnel.divisions import count_employees_by_department
from tablewright.plans.personnel.views import get_departments
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse

CHOICE_COLUMNS = ("first_choice", "second_choice", "third_choice")
PREFERENCE_COUNT_COLUMNS = ("first_wishes", "second_wishes", "third_wishes")


def transfer_requests_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per employee and transfer preference, with its priority."""
    preferences = transfer_wishes(InputFolder(spark, data_dir)["employees"])
    return Warehouse(spark, output_dir).store("transfer_requests", preferences)


def transfer_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount and its first, second and third choice counts."""
    tables = InputFolder(spark, data_dir)
    employees = tables["employees"]
    count_exprs = (
        F.count_if(F.col("priority") == priority).alias(name)
        for priority, name in enumerate(PREFERENCE_COUNT_COLUMNS, start=1)
    )
    return join_preaggregated(
        get_departments(tables).select("dept_code", "dept_name"),
        "dept_code",
        count_employees_by_department(employees),
        transfer_wishes(employees)
        .groupBy(F.col("wished_dept").alias("dept_code"))
        .agg(*count_exprs),
        zero=["headcount", *PREFERENCE_COUNT_COLUMNS],
    )


def transfer_wishes(employees: DataFrame) -> DataFrame:
    return wide_to_long(employees, "emp_id", CHOICE_COLUMNS, "priority", "wished_dept")
