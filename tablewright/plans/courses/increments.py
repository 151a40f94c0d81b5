"""Incrementally maintain the course and category summaries as rows are added and retracted.

A ledger records every enrollment and rating that has been counted or retracted. This makes updates
idempotent: increments can overlap or be replayed, and a retracted row is ignored if redelivered.
The ledger and the courses are range-partitioned by ID, and only affected partitions are read.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.operators.combine import union_by_name
from tablewright.operators.selective import prefilter_by_batch_keys
from tablewright.operators.summaries import apply_summary_deltas
from tablewright.plans.courses.activity import (
    MEASURES,
    compute_category_totals,
    aggregate_course_events,
    mean_rating,
    filter_valid_ratings,
)
from tablewright.scratch import materialize, materialize_counted
from tablewright.sources.warehouse import Transaction, Snapshot

COURSE_SUMMARY = "course_summary"
CATEGORY_SUMMARY = "category_summary"
EVENTS = "course_events"
UNLISTED_COURSE_TOTALS = "unlisted_course_totals"

_INCREMENTS_APPLIED = "course_increments"
_EVENT_KEY = ["event_id", "origin"]


@dataclass(frozen=True)
class Increment:
    """A batch of new courses, plus enrollments and reviews to add (or retract if ``withdraws``)."""

    courses: DataFrame
    enrollments: DataFrame
    reviews: DataFrame
    withdraws: bool = False


def apply_increment(txn: Transaction, increment: Increment) -> None:
    """Apply an increment to the course and category summaries, initializing them if needed.

    Existing courses keep their stored attributes. Totals for unknown courses are buffered in
    ``unlisted_course_totals`` until the course arrives.
    """
    deltas, delta_count = materialize_counted(_record_events(txn, increment))
    zeroed_courses = increment.courses.withColumns(
        dict.fromkeys(MEASURES, F.lit(0).cast("bigint"))
    )
    increment_no = txn.marks.get(_INCREMENTS_APPLIED, 0) + 1
    if COURSE_SUMMARY not in txn:
        empty_totals = deltas.limit(0)
        txn.replace_in_ranges(
            COURSE_SUMMARY, _add_totals(zeroed_courses, empty_totals, 0), "course_id"
        )
        txn.replace_all(
            {
                CATEGORY_SUMMARY: compute_category_totals(zeroed_courses),
                UNLISTED_COURSE_TOTALS: empty_totals,
            }
        )

    course_ids = deltas.select("course_id").union(zeroed_courses.select("course_id"))
    affected_partitions = txn.partitions_of(COURSE_SUMMARY, course_ids)
    stored_courses = txn.read_partitions(
        COURSE_SUMMARY, "course_id", affected_partitions
    )
    new_courses = zeroed_courses.join(stored_courses, "course_id", "left_anti")
    if not delta_count and new_courses.isEmpty():
        return
    courses = union_by_name([stored_courses, new_courses])
    pending_deltas = materialize(
        _sum_by("course_id", deltas, txn[UNLISTED_COURSE_TOTALS])
    )
    updated = materialize(_add_totals(courses, pending_deltas, increment_no))
    category_deltas = compute_category_totals(updated, "added_enrollments")
    categories = _sum_by("category_code", txn[CATEGORY_SUMMARY], category_deltas)
    run_concurrently(
        txn.spark,
        partial(
            txn.replace_partitions,
            COURSE_SUMMARY,
            updated,
            "course_id",
            affected_partitions,
        ),
        partial(
            txn.replace,
            UNLISTED_COURSE_TOTALS,
            pending_deltas.join(updated, "course_id", "left_anti"),
        ),
        partial(txn.replace, CATEGORY_SUMMARY, categories),
    )
    txn.marks[_INCREMENTS_APPLIED] = increment_no


def current_summary(snapshot: Snapshot) -> DataFrame:
    """Return each course's totals, ``category_revenue`` and deltas from the latest increment."""
    is_latest = F.col("increment") == snapshot.marks.get(_INCREMENTS_APPLIED, 0)
    delta_cols = ("added_enrollments", "added_ratings")
    revenues = snapshot[CATEGORY_SUMMARY].withColumnRenamed(
        "total_revenue", "category_revenue"
    )
    return (
        snapshot[COURSE_SUMMARY]
        .join(revenues, "category_code")
        .withColumns(
            {name: F.when(is_latest, F.col(name)).otherwise(0) for name in delta_cols}
        )
    )


def _record_events(txn: Transaction, increment: Increment) -> DataFrame:
    """Merge the increment into the ledger and return the signed `MEASURES` deltas per course."""
    enrollments = increment.enrollments.select(
        F.col("enrollment_id").alias("event_id"),
        F.col("shard_year").cast("string").alias("origin"),
        "course_id",
    )
    ratings = filter_valid_ratings(increment.reviews).withColumnRenamed(
        "review_id", "event_id"
    )
    events = union_by_name(
        [enrollments, ratings.withColumn("origin", F.lit("reviews"))]
    )
    events = events.dropna(subset="course_id").withColumn(
        "counts", F.lit(not increment.withdraws)
    )
    events = materialize(events.dropDuplicates(_EVENT_KEY))
    if EVENTS not in txn:
        txn.replace_in_ranges(EVENTS, events, "event_id")
        return _compute_signed_totals(txn[EVENTS].filter("counts"), 1)

    affected_partitions = txn.partitions_of(EVENTS, events.select("event_id"))
    stored_events = txn.read_partitions(EVENTS, "event_id", affected_partitions)
    candidate_matches = prefilter_by_batch_keys(stored_events, events, *_EVENT_KEY)
    if increment.withdraws:
        changed_events = candidate_matches.filter("counts").join(
            events, _EVENT_KEY, "left_semi"
        )
        merged_events = stored_events.join(events, _EVENT_KEY, "left_anti").unionByName(
            events
        )
    else:
        changed_events = materialize(
            events.join(candidate_matches, _EVENT_KEY, "left_anti")
        )
        merged_events = stored_events.unionByName(changed_events)
    txn.replace_partitions(EVENTS, merged_events, "event_id", affected_partitions)
    return _compute_signed_totals(changed_events, -1 if increment.withdraws else 1)


def _compute_signed_totals(events: DataFrame, sign: int) -> DataFrame:
    return aggregate_course_events(events).withColumns(
        {name: sign * F.col(name) for name in MEASURES}
    )


def _add_totals(courses: DataFrame, deltas: DataFrame, increment_no: int) -> DataFrame:
    delta_cols = {
        "added_enrollments": F.col("enrollment_count"),
        "added_ratings": F.col("rating_count"),
    }
    cleared = courses.withColumns(dict.fromkeys(delta_cols, F.lit(0)))
    updated = apply_summary_deltas(cleared, deltas.withColumns(delta_cols), "course_id")
    return updated.withColumns(
        {"avg_rating": mean_rating(), "increment": F.lit(increment_no)}
    )


def _sum_by(key: str, *dfs: DataFrame) -> DataFrame:
    combined = union_by_name(dfs)
    return combined.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in combined.drop(key).columns)
    )
