"""Build the org chart from the employee-to-manager adjacency list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.combine import join_preaggregated
from tablewright.operators.trees import (
    to_parent_links,
    build_root_paths,
    aggregate_children,
    add_parent_columns,
)
from tablewright.sources.reading import InputFolder


def employee_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee with their manager's name and all their direct reports."""
    employees = InputFolder(spark, data_dir)["employees"].select(
        "emp_id", "emp_name", "manager_id"
    )
    with_manager = add_parent_columns(
        employees, "emp_id", "manager_id", {"emp_name": "manager_name"}
    )
    children = aggregate_children(to_parent_links(employees, "emp_id", "manager_id"))
    direct_reports = children.toDF("emp_id", "report_count", "report_ids")
    return join_preaggregated(
        with_manager, "emp_id", direct_reports, zero=["report_count"]
    )


def org_chart_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth and reporting chain of every employee connected to a hierarchy root."""
    links = to_parent_links(
        InputFolder(spark, data_dir)["employees"], "emp_id", "manager_id"
    )
    return build_root_paths(links).select(
        F.col("node").alias("emp_id"),
        F.element_at("path", -1).alias("top_id"),
        (F.size("path") - 1).alias("depth"),
        F.array_join(F.reverse("path"), "/").alias("command_chain"),
    )
