"""Aggregate enrollments and ratings into additive measures per course.

An average cannot be updated incrementally on its own, so its count and sum are always stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.combine import join_preaggregated, union_by_name

MEASURES = ("enrollment_count", "rating_count", "rating_sum")


def filter_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Keep ratings from 1 to 5, regardless of reviewer. Redelivered rows are not deduplicated."""
    return reviews.filter(F.col("rating").between(1, 5)).select(
        "review_id", "course_id", "rating"
    )


def build_course_events(enrollments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union both inputs into ``(course_id, rating)`` events. Enrollments have a null rating."""
    return union_by_name(
        [enrollments.select("course_id"), ratings.select("course_id", "rating")]
    )


def aggregate_course_events(events: DataFrame) -> DataFrame:
    """Compute `MEASURES` per course. Events are unioned rather than joined to avoid fan-out."""
    return events.groupBy("course_id").agg(
        F.count_if(F.col("rating").isNull()).alias("enrollment_count"),
        F.count("rating").alias("rating_count"),
        F.zeroifnull(F.sum("rating")).alias("rating_sum"),
    )


def compute_course_totals(enrollments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute `MEASURES` per course after deduplicating reviews."""
    return aggregate_course_events(
        build_course_events(enrollments, filter_valid_ratings(reviews).distinct())
    )


def add_summary_columns(courses: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns and ``avg_rating`` to each course."""
    summarized = join_preaggregated(courses, "course_id", totals, zero=MEASURES)
    return summarized.withColumn("avg_rating", mean_rating())


def compute_category_totals(
    courses: DataFrame, count_col: str = "enrollment_count"
) -> DataFrame:
    """Sum the enrollments in ``count_col`` and their revenue at current prices by category code."""
    return courses.groupBy("category_code").agg(
        F.sum(count_col).alias("total_enrollments"),
        F.sum(F.col(count_col) * F.col("price")).alias("total_revenue"),
    )


def mean_rating() -> Column:
    return F.try_divide("rating_sum", "rating_count")
