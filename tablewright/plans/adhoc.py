"""Ad hoc Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.reading import InputFolder


def query_tables(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query that references the tables in ``data_dir`` by name."""
    register_views(spark, data_dir)
    return spark.sql(statement)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in an input or output directory as a temporary view."""
    tables = InputFolder(spark, data_dir)
    for name in tables.names():
        escaped_name = name.replace("`", "``")
        tables[name].createOrReplaceTempView(f"`{escaped_name}`")
