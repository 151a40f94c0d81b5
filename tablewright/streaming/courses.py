"""Streaming jobs that incrementally maintain course totals and a clean review table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import any_of, null_as_false
from tablewright.operators.combine import get_min_row_per_key, union_by_name
from tablewright.operators.reduction import Selection
from tablewright.operators.summaries import apply_summary_deltas
from tablewright.operators.validation import (
    get_accepted_rows,
    judge_rows,
    quarantine_new,
    get_quarantine_table_name,
    get_rejected_rows,
)
from tablewright.plans.courses.activity import (
    MEASURES,
    build_course_events,
    aggregate_course_events,
    mean_rating,
    filter_valid_ratings,
)
from tablewright.plans.courses.uploads import REVIEW_UNIQUE_KEY
from tablewright.scratch import materialize, materialize_with_metrics
from tablewright.sources.catalog import REVIEWS
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.spec import RowRule
from tablewright.sources.warehouse import Transaction, Warehouse
from tablewright.streaming.increments import (
    DEFAULT_MICRO_BATCHES,
    start_micro_batch_query,
    deduplicate_stream,
    find_recurring_keys,
    stream_table,
)

COURSE_TOTALS = "course_totals"
CLEAN_REVIEWS = "clean_reviews"


def stream_course_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Update each course's enrollment count, revenue and rating from two streams."""
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    enrollments = stream_table(tables, "enrollments", warehouse, increments)
    reviews = stream_table(tables, "reviews", warehouse, increments)
    maintain_course_totals(
        warehouse, tables["courses"], enrollments, reviews
    ).awaitTermination()
    return warehouse[COURSE_TOTALS].select(
        "course_id", "enrollment_count", "revenue", "rating_count", "avg_rating"
    )


def stream_review_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Validate a stream of reviews and keep the first valid review per user and course."""
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    reviews = stream_table(tables, "reviews", warehouse, increments)
    maintain_clean_reviews(warehouse, tables, reviews).awaitTermination()
    return warehouse[CLEAN_REVIEWS].select(
        *REVIEW_UNIQUE_KEY, "review_id", "rating", "comment_text", "created_at"
    )


def maintain_course_totals(
    warehouse: Warehouse,
    courses: DataFrame,
    enrollments: DataFrame,
    reviews: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Add incoming enrollments and ratings to the stored per-course totals.

    Both streams run in one query, so neither can overwrite the other's update. Reviews are
    deduplicated in the query's state, so a redelivered review counts once however late it arrives.
    Each micro-batch rewrites only the range partitions that contain its courses.
    """
    derived_columns = {
        "revenue": F.col("enrollment_count") * F.col("price"),
        "avg_rating": mean_rating(),
    }
    zero_measures = dict.fromkeys(MEASURES, F.lit(0).cast("bigint"))
    initial_totals = courses.select("course_id", "price").withColumns(zero_measures)
    if COURSE_TOTALS not in warehouse:
        with warehouse.commit() as draft:
            draft.replace_in_ranges(
                COURSE_TOTALS, initial_totals.withColumns(derived_columns), "course_id"
            )

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        deltas = materialize(aggregate_course_events(batch_df))
        draft.rewrite_partitions(
            COURSE_TOTALS,
            deltas.select("course_id"),
            lambda stored: apply_summary_deltas(
                stored, deltas, "course_id"
            ).withColumns(derived_columns),
        )

    events = build_course_events(
        enrollments, deduplicate_stream(filter_valid_ratings(reviews))
    )
    return start_micro_batch_query(
        events, warehouse, COURSE_TOTALS, process_batch, interval
    )


def maintain_clean_reviews(
    warehouse: Warehouse,
    parents: TableProvider,
    reviews: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the valid review with the lowest ID per user and course, and quarantine invalid ones.

    Spark's state store tracks the review IDs seen for each user and course, so first, subsequent
    and redelivered reviews are resolved without reading the table. A superseded review is looked
    up by ID. The table is range-partitioned by review ID, and each micro-batch rewrites only the
    partitions in which it inserts or removes reviews. This query must be the table's only writer.
    """
    with warehouse.commit() as draft:
        draft.keep_in_ranges(CLEAN_REVIEWS, reviews.schema, "review_id")
    is_invalid = any_of(
        rule.is_broken() for rule in REVIEWS.constraints if isinstance(rule, RowRule)
    )
    key_history = find_recurring_keys(
        reviews.filter(~null_as_false(is_invalid)), REVIEW_UNIQUE_KEY, "review_id"
    )

    def process_batch(draft: Transaction, batch_df: DataFrame) -> None:
        events = materialize(batch_df)
        incoming_reviews = events.filter("least_id IS NULL").select(reviews.columns)
        recurring_keys = events.filter("least_id IS NOT NULL").select(
            key_history.columns
        )
        validated = judge_rows(incoming_reviews, REVIEWS.constraints, parents)
        quarantined = draft.get(get_quarantine_table_name(CLEAN_REVIEWS))
        run_concurrently(
            draft.spark,
            partial(
                _upsert_earliest_reviews,
                draft,
                get_accepted_rows(validated),
                recurring_keys,
                quarantined,
            ),
            partial(
                quarantine_new,
                draft,
                CLEAN_REVIEWS,
                get_rejected_rows(validated),
                "review_id",
            ),
        )

    return start_micro_batch_query(
        union_by_name([reviews, key_history]),
        warehouse,
        CLEAN_REVIEWS,
        process_batch,
        interval,
    )


def _upsert_earliest_reviews(
    draft: Transaction,
    reviews: DataFrame,
    returning: DataFrame,
    refused: DataFrame | None,
) -> None:
    unchanged_keys = returning.filter("NOT has_just_come")
    if refused is not None:
        # The state also includes reviews quarantined because their course did not exist yet.
        unchanged_keys = unchanged_keys.join(
            refused, F.col("least_id") == refused["review_id"], "left_anti"
        )
    earliest = get_min_row_per_key(reviews, REVIEW_UNIQUE_KEY, ["review_id"])
    candidates, metrics = materialize_with_metrics(
        earliest.join(unchanged_keys, REVIEW_UNIQUE_KEY, "left_anti").join(
            returning, REVIEW_UNIQUE_KEY, "left"
        ),
        rivals=F.count("least_id"),
    )
    upserts = candidates.withColumn("held_id", F.lit(None).cast("bigint"))
    if metrics["rivals"]:
        conflicting_keys = candidates.filter("least_id IS NOT NULL").select(
            returning.columns
        )
        with_stored_ids = candidates.join(
            _held_ids(draft[CLEAN_REVIEWS], conflicting_keys), REVIEW_UNIQUE_KEY, "left"
        )
        upserts = materialize(
            with_stored_ids.filter("held_id IS NULL OR review_id < held_id")
        )
    superseded_ids = upserts.select(F.col("held_id").alias("review_id")).dropna()

    def apply_upserts(stored: DataFrame) -> DataFrame:
        unchanged_rows = stored.join(superseded_ids, "review_id", "left_anti")
        return unchanged_rows.unionByName(upserts.select(reviews.columns))

    draft.rewrite_partitions(
        CLEAN_REVIEWS, superseded_ids.union(upserts.select("review_id")), apply_upserts
    )


def _held_ids(clean: DataFrame, rivals: DataFrame) -> DataFrame:
    """Look up the stored review ID (``held_id``), if any, for each `find_recurring_keys` row.

    For a key with two IDs, the stored one is the greater, so that is tried first. Only unmatched
    keys fall back to a scan of the ID range.
    """
    stored_ids = clean.select(*REVIEW_UNIQUE_KEY, F.col("review_id").alias("held_id"))
    max_id_lookup = Selection.of(
        rivals.withColumnRenamed("greatest_id", "held_id"), "held_id"
    )
    matched = materialize(
        max_id_lookup.matching(stored_ids, "held_id", *REVIEW_UNIQUE_KEY)
    )
    unmatched, id_bounds = materialize_with_metrics(
        rivals.join(matched, REVIEW_UNIQUE_KEY, "left_anti"),
        least=F.min("least_id"),
        greatest=F.max("greatest_id"),
    )
    if id_bounds["least"] is None:
        return matched
    ids_in_range = stored_ids.filter(
        F.col("held_id").between(id_bounds["least"], id_bounds["greatest"])
    )
    return matched.unionByName(
        ids_in_range.join(unmatched, REVIEW_UNIQUE_KEY, "left_semi")
    )
