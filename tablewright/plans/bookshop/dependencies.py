"""Functional dependency analysis of the bookshop orders, as the basis for normalization."""

from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dependencies import (
    check_dependencies,
    profile_candidate_keys,
    score_dependencies,
)
from tablewright.operators.design import get_declared_dependencies
from tablewright.operators.discovery import discover_dependencies
from tablewright.operators.normalize import count_rejoined
from tablewright.plans.bookshop.unpacking import (
    DESIGN,
    extract_book_lines,
    read_raw_orders,
)
from tablewright.scratch import materialize
from tablewright.sources.reading import create_inline_table

CANDIDATE_KEYS = (
    ("order_id",),
    ("book_id",),
    ("order_id", "book_id"),
    ("customer_id", "book_id"),
    ("customer_id", "order_date", "book_id"),
)


def check_book_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate the bookshop's declared functional dependencies."""
    lines = extract_book_lines(read_raw_orders(spark, data_dir))
    return check_dependencies(lines, get_declared_dependencies(DESIGN))


def discover_book_dependencies(
    spark: SparkSession, data_dir: str, most_columns: int | None = 2
) -> DataFrame:
    """Find all minimal dependencies with up to ``most_columns`` determinant columns, even spurious ones."""
    dependencies = discover_dependencies(
        materialize(read_distinct_lines(spark, data_dir)), most_columns
    )
    rows = [(",".join(sorted(d.determinant)), d.dependent) for d in dependencies]
    return create_inline_table(spark, rows, "determinant string, dependent string")


def discover_all_book_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal dependencies in the data, with no limit on determinant size."""
    return discover_book_dependencies(spark, data_dir, most_columns=None)


def score_near_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column pair (A, B), count the order lines that must be removed for A -> B to hold."""
    lines = materialize(read_distinct_lines(spark, data_dir))
    pairs = create_inline_table(
        spark,
        list(permutations(lines.columns, 2)),
        "determinant string, dependent string",
    )
    scores = score_dependencies(lines, list(combinations(lines.columns, 2)))
    return pairs.join(scores, pairs.columns, "left").select(
        *pairs.columns,
        F.zeroifnull("conflict_rows").alias("conflict_lines"),
        (F.col("conflict_rows") / F.col("row_count")).alias("conflict_share"),
    )


def find_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uniqueness of each candidate key over the distinct order lines."""
    names = [[",".join(key)] for key in CANDIDATE_KEYS]
    candidates = create_inline_table(spark, names, "candidate string")
    key_stats = profile_candidate_keys(
        read_distinct_lines(spark, data_dir), CANDIDATE_KEYS
    )
    return (
        candidates.join(key_stats, "candidate", "left")
        .fillna(0)
        .withColumnRenamed("row_count", "line_count")
        .withColumn("is_key", F.col("distinct_count") == F.col("line_count"))
    )


def audit_lossless_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that would gain spurious rows if the table were decomposed as is and rejoined."""
    lines = materialize(read_distinct_lines(spark, data_dir))
    line_counts = lines.groupBy("order_id").agg(F.count("*").alias("line_count"))
    comparison = line_counts.join(count_rejoined(lines, DESIGN, "order_id"), "order_id")
    return comparison.filter(F.col("line_count") != F.col("rejoined_count"))


def read_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_book_lines(read_raw_orders(spark, data_dir)).distinct()
