"""The three employee views: tenure, detail and department summary.

Views are composed as DataFrames rather than referenced by name. Each registered view therefore
depends only on the base tables, so replacing or dropping one cannot break another.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import completed_years
from tablewright.operators.masters import get_codes_by_type
from tablewright.sources.reading import InputFolder, TableProvider

FISCAL_YEAR_END = date(2026, 2, 28)


def employee_tenure(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Register ``employee_tenure``: completed years of service on ``as_of`` (default: today)."""
    as_of_date = F.lit(as_of) if as_of else F.current_date()
    tenure = InputFolder(spark, data_dir)["employees"].select(
        "emp_id",
        "emp_name",
        "dept_code",
        "hire_date",
        "salary",
        completed_years(F.col("hire_date"), as_of_date).alias("tenure_years"),
    )
    return _register_view("employee_tenure", tenure)


def employee_detail(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Register ``employee_detail``: tenure and department name, excluding unknown departments."""
    detail = (
        employee_tenure(spark, data_dir, as_of)
        .join(get_departments(InputFolder(spark, data_dir)), "dept_code")
        .select(
            "emp_id", "emp_name", "dept_name", "hire_date", "salary", "tenure_years"
        )
    )
    return _register_view("employee_detail", detail)


def department_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """The view ``department_summary``: headcount, mean salary and tenure per department name."""
    dept_totals = (
        employee_tenure(spark, data_dir, as_of)
        .groupBy("dept_code")
        .agg(
            F.count("*").alias("staff"),
            F.sum("salary").alias("salaries"),
            F.sum("tenure_years").alias("years"),
        )
    )
    summary = (
        dept_totals.join(get_departments(InputFolder(spark, data_dir)), "dept_code")
        .groupBy("dept_name")
        .agg(
            F.sum("staff").alias("emp_count"),
            (F.sum("salaries") / F.sum("staff")).alias("avg_salary"),
            (F.sum("years") / F.sum("staff")).alias("avg_tenure"),
        )
    )
    return _register_view("department_summary", summary)


def year_end_employee_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee tenure as of the fiscal year end."""
    return employee_tenure(spark, data_dir, FISCAL_YEAR_END)


def year_end_employee_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee detail as of the fiscal year end."""
    return employee_detail(spark, data_dir, FISCAL_YEAR_END)


def year_end_department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department summary as of the fiscal year end."""
    return department_summary(spark, data_dir, FISCAL_YEAR_END)


def get_departments(tables: TableProvider) -> DataFrame:
    """Return ``dept_code``, ``dept_name`` and ``division_code`` for every known department."""
    codes = tables["shared_codes"]
    departments = get_codes_by_type(
        codes, "department", "dept_code", "dept_name", "parent_value"
    )
    return departments.withColumnRenamed("parent_value", "division_code")


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
