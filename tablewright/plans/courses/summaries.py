"""Denormalized course and category summaries, so list pages avoid scanning the detail tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.conditions import null_as_false
from tablewright.functions.dates import local_timestamp
from tablewright.operators.summaries import audit_summary_drift
from tablewright.plans.courses.activity import (
    add_summary_columns,
    compute_course_totals,
)
from tablewright.plans.courses.increments import (
    COURSE_SUMMARY,
    Increment,
    apply_increment,
    current_summary,
)
from tablewright.plans.courses.reports import summarize_categories
from tablewright.sources.catalog import CATALOG
from tablewright.sources.reading import InputFolder, TableProvider, create_inline_table
from tablewright.sources.warehouse import Warehouse

HISTORY = "course_summary_history"

_SUMMARIZED_BEFORE = "courses_summarized_before"
_STATES_RECORDED = "course_states_recorded"
_COURSE_TABLES = ("courses", "enrollments", "reviews")


def denormalize_course_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write courses and categories with their totals, then join them into a course listing."""
    tables = InputFolder(spark, data_dir)
    totals = compute_course_totals(tables["enrollments"], tables["reviews"])
    with Warehouse(spark, output_dir).commit() as txn:
        courses = txn.replace("courses", add_summary_columns(tables["courses"], totals))
        categories = txn.replace(
            "course_categories", summarize_categories(tables, courses)
        )
    return courses.join(categories, "category_code", "left").select(
        "course_id",
        "enrollment_count",
        "avg_rating",
        "category_name",
        F.col("total_enrollments").alias("category_enrollments"),
        F.col("total_revenue").alias("category_revenue"),
    )


def apply_course_summary_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Initialize the summaries from rows before ``since``, then apply the rest incrementally.

    Later runs pick up new rows starting at the first run's cutoff, or at ``since`` if earlier.
    """
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    initialize_course_summaries(warehouse, tables, since)
    since = min(since, datetime.fromisoformat(warehouse.marks[_SUMMARIZED_BEFORE]))
    enrollments = tables["enrollments"].filter(_is_at_or_after(since, "enrolled_at"))
    reviews = tables["reviews"].filter(_is_at_or_after(since, "created_at"))
    with warehouse.commit() as txn:
        apply_increment(txn, Increment(tables["courses"], enrollments, reviews))
    return current_summary(warehouse).select(
        "course_id",
        "enrollment_count",
        "avg_rating",
        "added_enrollments",
        "added_ratings",
        "category_revenue",
    )


def add_course_increment(
    spark: SparkSession, data_dir: str, output_dir: str, withdraw: bool = False
) -> DataFrame:
    """Idempotently apply a folder of courses, enrollments or reviews to the stored summaries.

    If ``withdraw`` is set, the enrollments and reviews are retracted instead.
    """
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    input_dfs = (
        (
            tables[name]
            if name in tables.names()
            else create_inline_table(spark, [], CATALOG[name].schema)
        )
        for name in _COURSE_TABLES
    )
    with warehouse.commit() as txn:
        apply_increment(txn, Increment(*input_dfs, withdraws=withdraw))
    return current_summary(warehouse)


def maintain_course_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_courses_before: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Apply a catalog cleanup in increments and return a summary snapshot for each one.

    The increments load courses created before ``first_courses_before``, load the remaining courses,
    retract enrollments with no progress, and finally retract reviews with no remaining enrollment.
    """
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    history_cols = [
        "course_id",
        "enrollment_count",
        "rating_count",
        "avg_rating",
        "category_revenue",
    ]
    for increment_no, increment in enumerate(
        _build_cleanup_increments(tables, first_courses_before)
    ):
        if increment_no < warehouse.marks.get(_STATES_RECORDED, 0):
            continue
        with warehouse.commit() as txn:
            apply_increment(txn, increment)
            summary = current_summary(txn).select(
                F.lit(increment_no).alias("increment_no"), *history_cols
            )
            txn.append(HISTORY, summary)
            txn.marks[_STATES_RECORDED] = increment_no + 1
    return warehouse[HISTORY]


def audit_course_summary_drift(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Find courses whose stored enrollment count or average rating differs from the detail rows."""
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    totals = compute_course_totals(tables["enrollments"], tables["reviews"])
    recomputed = add_summary_columns(tables["courses"], totals)
    labels = {"enrollment_count": "enrollments", "avg_rating": "rating"}
    return audit_summary_drift(
        warehouse[COURSE_SUMMARY], recomputed, ["course_id"], labels
    )


def initialize_course_summaries(
    warehouse: Warehouse, tables: TableProvider, before: datetime
) -> None:
    """Initialize both summaries from rows whose timestamp is null or earlier than ``before``.

    Does nothing if the initial load has already run.
    """
    if _SUMMARIZED_BEFORE in warehouse.marks:
        return
    enrollments = tables["enrollments"].filter(~_is_at_or_after(before, "enrolled_at"))
    reviews = tables["reviews"].filter(~_is_at_or_after(before, "created_at"))
    with warehouse.commit() as txn:
        apply_increment(txn, Increment(tables["courses"], enrollments, reviews))
        txn.marks[_SUMMARIZED_BEFORE] = before.isoformat()


def _build_cleanup_increments(
    tables: TableProvider, first_courses_before: datetime
) -> list[Increment]:
    courses, enrollments, reviews = (tables[name] for name in _COURSE_TABLES)

    def build_insert_increment(course_batch: DataFrame) -> Increment:
        related_dfs = (
            df.join(course_batch, "course_id", "left_semi")
            for df in (enrollments, reviews)
        )
        return Increment(course_batch, *related_dfs)

    is_recent = _is_at_or_after(first_courses_before, "created_at")
    has_no_progress = F.col("progress_pct") <= 0
    orphaned_reviews = reviews.join(
        enrollments.filter(~has_no_progress), ["user_id", "course_id"], "left_anti"
    )
    return [
        build_insert_increment(courses.filter(~is_recent)),
        build_insert_increment(courses.filter(is_recent)),
        Increment(
            courses.limit(0),
            enrollments.filter(has_no_progress),
            reviews.limit(0),
            withdraws=True,
        ),
        Increment(
            courses.limit(0), enrollments.limit(0), orphaned_reviews, withdraws=True
        ),
    ]


def _is_at_or_after(cutoff: datetime, column: str) -> Column:
    return null_as_false(F.col(column) >= local_timestamp(cutoff))
