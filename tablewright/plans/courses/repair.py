"""Repair the legacy course schema, either step by step or in a single migration.

The repairs address a delimited list column, a shared lookup table for all code types, tables
sharded by year, an overloaded column, a name used as a natural key and a vertically split record.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.text import format_prefixed_id
from tablewright.operators.combine import (
    get_max_row_per_key,
    join_preaggregated,
    get_min_row_per_key,
)
from tablewright.operators.keys import assign_surrogate_key, replace_natural_key
from tablewright.operators.lists import explode_tags
from tablewright.operators.masters import (
    get_code_table_name,
    decode_codes,
    store_code_tables,
)
from tablewright.operators.reshape import merge_vertical_splits, split_overloaded_column
from tablewright.operators.validation import IntegrityError
from tablewright.sources.catalog import (
    ENROLLMENTS,
    SCORE_IS_GRADE,
    SCORE_IS_SATISFACTION,
)
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.warehouse import Transaction, Warehouse

# Maps each code type used by courses to its (code column, label column).
COURSE_CODES = {
    "course_level": ("level_code", "level_name"),
    "course_category": ("category_code", "category_name"),
}


def repair_legacy_courses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the whole legacy schema atomically and summarize each course from the new tables."""
    legacy = InputFolder(spark, data_dir)
    with Warehouse(spark, output_dir).commit() as txn:
        # The steps below update these tables incrementally, so drop them for a full rebuild.
        txn.drop("enrollments", "instructor_keys")
        run_concurrently(
            spark,
            partial(store_instructors, txn, legacy["courses"].drop("tag_list")),
            partial(txn.replace, "course_tags", course_tags(legacy["courses"])),
            partial(store_code_tables, txn, legacy["shared_codes"], list(COURSE_CODES)),
            partial(store_enrollment_years, txn, legacy["enrollments"]),
        )
    courses = _decode_course_codes(txn["courses"], txn, "course_level").join(
        txn["instructors"], "instructor_id"
    )
    return join_preaggregated(
        courses.select("course_id", "instructor_id", "instructor_name", "level_name"),
        "course_id",
        txn["course_tags"].groupBy("course_id").agg(F.count("*").alias("tag_count")),
        txn["enrollments"].groupBy("course_id").agg(*build_enrollment_aggregates()),
        zero=["tag_count", "enrollment_count"],
    )


def explode_course_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the tag list and write a bridge table with one row per course and tag."""
    bridge = course_tags(InputFolder(spark, data_dir)["courses"])
    return Warehouse(spark, output_dir).store("course_tags", bridge)


def split_code_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one lookup table per code type, then decode each course's level and category."""
    legacy = InputFolder(spark, data_dir)
    with Warehouse(spark, output_dir).commit() as txn:
        store_code_tables(txn, legacy["shared_codes"], list(COURSE_CODES))
    courses = legacy["courses"]
    for code_type in COURSE_CODES:
        courses = _decode_course_codes(courses, txn, code_type)
    return courses.select(
        "course_id",
        "title",
        "level_code",
        "level_name",
        "category_code",
        "category_name",
    )


def merge_enrollment_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Merge the yearly enrollment shards into one table, optionally loading only one ``year``."""
    shards = InputFolder(spark, data_dir)["enrollments"]
    if year is not None:
        shards = shards.filter(F.col("shard_year") == year)
    with Warehouse(spark, output_dir).commit() as txn:
        store_enrollment_years(txn, shards, also=[] if year is None else [year])
    return txn["enrollments"]


def replace_instructor_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the instructor name with a surrogate key and return each course's instructor."""
    with Warehouse(spark, output_dir).commit() as txn:
        store_instructors(txn, InputFolder(spark, data_dir)["courses"])
    return (
        txn["courses"]
        .join(txn["instructors"], "instructor_id")
        .select("course_id", "instructor_id", "instructor_name", "instructor_email")
    )


def merge_learner_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per user and course, combining the latest enrollment and first review."""
    tables = InputFolder(spark, data_dir)
    join_keys = ["user_id", "course_id"]
    enrollments = get_max_row_per_key(tables["enrollments"], join_keys, ENROLLMENTS.key)
    reviews = get_min_row_per_key(
        tables["reviews"].dropna(subset=join_keys), join_keys, ["review_id"]
    )
    splits = [
        enrollments.select(*join_keys, "enrolled_at", "progress_pct"),
        reviews.select(*join_keys, "review_id", "rating"),
    ]
    return Warehouse(spark, output_dir).store(
        "learner_records", merge_vertical_splits(splits, join_keys)
    )


def course_tags(courses: DataFrame) -> DataFrame:
    return explode_tags(courses, "course_id", "tag_list", "tag_name")


def split_scores(enrollments: DataFrame) -> DataFrame:
    """Keep grades in ``score`` and move satisfaction ratings to ``satisfaction``."""
    column_conditions = {
        "score": F.expr(SCORE_IS_GRADE),
        "satisfaction": F.expr(SCORE_IS_SATISFACTION),
    }
    return split_overloaded_column(enrollments, "score", column_conditions)


def build_enrollment_aggregates() -> list[Column]:
    """Build aggregates for the enrollment count and the average of each `split_scores` column."""
    return [
        F.count("*").alias("enrollment_count"),
        F.avg("score").alias("avg_score"),
        F.avg("satisfaction").alias("avg_satisfaction"),
    ]


def store_enrollment_years(
    draft: Transaction, shards: DataFrame, also: Sequence[int] = ()
) -> None:
    """Overwrite the year partitions present in ``shards`` and verify their row counts.

    Years in ``also`` are always overwritten, so they are deleted if ``shards`` has no rows for them.
    """
    expected_counts = _count_rows_per_year(shards)
    years = [*expected_counts, *also]
    merged = split_scores(shards)
    merged = merged.select(*ENROLLMENTS.key, *merged.drop(*ENROLLMENTS.key).columns)
    draft.replace_partitions("enrollments", merged, "shard_year", years)
    actual_counts = _count_rows_per_year(
        draft.read_partitions("enrollments", "shard_year", years)
    )
    if actual_counts != expected_counts:
        raise IntegrityError(
            f"Enrollments per year should be {expected_counts} but are {actual_counts}"
        )


def store_instructors(draft: Transaction, courses: DataFrame) -> None:
    """Overwrite the instructor and course tables and verify that every course has an instructor.

    The surrogate key mapping is append-only, so IDs are never changed or reused. Each instructor's
    email is taken from their latest course.
    """
    name_col = "instructor_name"
    number_col = "instructor_no"
    draft.append(
        "instructor_keys",
        assign_surrogate_key(
            courses, name_col, number_col, draft.get("instructor_keys")
        ),
    )
    instructor_master = (
        get_max_row_per_key(courses, [name_col], ["course_id"])
        .join(draft["instructor_keys"], name_col)
        .select(
            format_prefixed_id("INST", F.col(number_col), 4).alias("instructor_id"),
            name_col,
            "instructor_email",
        )
    )
    instructors = draft.replace("instructors", instructor_master)
    rekeyed_courses = replace_natural_key(
        courses, instructors, name_col, "instructor_id"
    )
    stored_courses = draft.replace("courses", rekeyed_courses.drop("instructor_email"))
    expected_count = courses.count()
    actual_count = stored_courses.dropna(subset="instructor_id").count()
    if actual_count != expected_count:
        raise IntegrityError(
            f"Only {actual_count} of {expected_count} courses were given an instructor"
        )


def _decode_course_codes(
    courses: DataFrame, tables: TableProvider, code_type: str
) -> DataFrame:
    codes = tables[get_code_table_name(code_type)]
    return decode_codes(courses, codes, code_type, *COURSE_CODES[code_type])


def _count_rows_per_year(enrollments: DataFrame) -> dict[int, int]:
    return dict(enrollments.groupBy("shard_year").count().collect())
