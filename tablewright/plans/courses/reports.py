"""Course reports, computed from the detail tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.combine import join_preaggregated, join_snowflake
from tablewright.operators.keys import sort_rows
from tablewright.operators.masters import get_codes_by_type
from tablewright.operators.reshape import long_to_wide
from tablewright.plans.courses.activity import (
    add_summary_columns,
    compute_category_totals,
    compute_course_totals,
)
from tablewright.plans.courses.repair import (
    course_tags,
    build_enrollment_aggregates,
    split_scores,
)
from tablewright.sources.reading import InputFolder, TableProvider

FIRST_COURSES = ("first_course_id", "second_course_id", "third_course_id")


def course_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every course with its enrollment count and average rating."""
    tables = InputFolder(spark, data_dir)
    totals = compute_course_totals(tables["enrollments"], tables["reviews"])
    return add_summary_columns(tables["courses"], totals).select(
        "course_id", "title", "enrollment_count", "avg_rating"
    )


def enrollment_history(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return each enrollment's category, course title and progress, optionally for one user."""
    tables = InputFolder(spark, data_dir)
    enrollments = tables["enrollments"]
    if user_id is not None:
        enrollments = enrollments.filter(F.col("user_id") == user_id)
    courses = tables["courses"]
    categories = get_course_categories(tables)
    return join_snowflake(
        enrollments, "course_id", courses, "category_code", categories
    ).select(
        "shard_year",
        "enrollment_id",
        "user_id",
        "category_name",
        "title",
        "progress_pct",
    )


def course_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total enrollments and revenue per category, at current course prices."""
    tables = InputFolder(spark, data_dir)
    counts = (
        tables["enrollments"]
        .groupBy("course_id")
        .agg(F.count("*").alias("enrollment_count"))
    )
    return summarize_categories(tables, tables["courses"].join(counts, "course_id"))


def tag_enrollment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tag across all years.

    Includes course, enrollment and distinct learner counts, plus average grade and satisfaction.
    """
    tables = InputFolder(spark, data_dir)
    tags = course_tags(tables["courses"])
    enrollment_count, *averages = build_enrollment_aggregates()
    enrollment_metrics = (
        split_scores(tables["enrollments"])
        .join(tags, "course_id")
        .groupBy("tag_name")
        .agg(
            enrollment_count, F.count_distinct("user_id").alias("user_count"), *averages
        )
    )
    course_counts = tags.groupBy("tag_name").agg(F.count("*").alias("course_count"))
    return join_preaggregated(
        course_counts,
        "tag_name",
        enrollment_metrics,
        zero=["enrollment_count", "user_count"],
    )


def first_courses_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each learner's first three courses into columns and count the remaining enrollments."""
    enrollments = InputFolder(spark, data_dir)["enrollments"]
    max_courses = len(FIRST_COURSES)
    user_window = Window.partitionBy("user_id").orderBy(
        "enrolled_at", "shard_year", "enrollment_id"
    )
    # Spark also applies the rank limit before the shuffle, so even skewed users shuffle few rows.
    first_enrollments = enrollments.withColumn(
        "rank", F.row_number().over(user_window)
    ).filter(F.col("rank") <= max_courses)
    overflow_counts = enrollments.groupBy("user_id").agg(
        F.greatest(F.count("*") - max_courses, F.lit(0)).alias("overflow_count")
    )
    pivoted = long_to_wide(
        first_enrollments, "user_id", FIRST_COURSES, "rank", "course_id"
    )
    return pivoted.join(overflow_counts, "user_id")


def get_course_categories(tables: TableProvider) -> DataFrame:
    return get_codes_by_type(
        tables["shared_codes"], "course_category", "category_code", "category_name"
    )


def sort_review_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, sort and number reviews by course, then highest rating, then most recent.

    Null course IDs sort last; null ratings and timestamps sort first within their group.
    """
    reviews = InputFolder(spark, data_dir)["reviews"]
    deduplicated = reviews.select(
        "review_id", "course_id", "user_id", "rating", "created_at"
    ).distinct()
    return sort_rows(
        deduplicated,
        ["course_id", "-rating", "-created_at", "review_id"],
        "list_position",
    )


def summarize_categories(tables: TableProvider, courses: DataFrame) -> DataFrame:
    """Return totals for every category in the lookup. ``courses`` needs ``enrollment_count``."""
    return join_preaggregated(
        get_course_categories(tables),
        "category_code",
        compute_category_totals(courses),
        zero=["total_enrollments", "total_revenue"],
    )
