"""Append uploaded review batches, accepting or rejecting each batch atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import first_matching_label
from tablewright.operators.claims import find_rejected_batches
from tablewright.operators.combine import join_preaggregated
from tablewright.operators.selective import prefilter_by_batch_keys
from tablewright.operators.validation import (
    REJECT_REASON,
    judge_rows,
    get_quarantine_table_name,
)
from tablewright.scratch import materialize
from tablewright.sources.catalog import REVIEWS
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.warehouse import Warehouse

BATCHES = "review_batches"
REVIEW_UNIQUE_KEY = ["user_id", "course_id"]


def append_review_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid review batches and return each batch's outcome and appended row count."""
    tables = InputFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    append_batches(warehouse, tables["reviews"], tables)
    row_counts = (
        warehouse["reviews"]
        .groupBy("batch_id")
        .agg(F.count("*").alias("appended_rows"))
    )
    return join_preaggregated(
        warehouse[BATCHES], "batch_id", row_counts, zero=["appended_rows"]
    )


def append_batches(
    warehouse: Warehouse, uploads: DataFrame, parent_tables: TableProvider
) -> None:
    """Validate unprocessed batches in order, append accepted ones and quarantine the rest."""
    uploads = uploads.distinct()
    if BATCHES in warehouse:
        uploads = uploads.join(warehouse[BATCHES], "batch_id", "left_anti").select(
            uploads.columns
        )
    reviews = materialize(judge_rows(uploads, REVIEWS.constraints, parent_tables))
    with warehouse.commit() as txn:
        outcomes = txn.append(BATCHES, validate_batches(reviews, txn.get("reviews")))
        with_outcome = reviews.join(outcomes, "batch_id")
        is_accepted = F.col("outcome") == "accepted"
        rejected = with_outcome.filter(~is_accepted).select(*reviews.columns, "outcome")
        run_concurrently(
            warehouse.spark,
            partial(
                txn.append,
                "reviews",
                with_outcome.filter(is_accepted).select(uploads.columns),
            ),
            partial(txn.append, get_quarantine_table_name("reviews"), rejected),
        )


def validate_batches(reviews: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return ``outcome`` and ``review_count`` per batch of deduplicated, validated reviews.

    The outcome is ``invalid`` if a review violates a constraint, ``repeat`` if a (user, course) key
    is duplicated within the batch, and ``conflict`` if a key already exists in the stored reviews
    or an earlier accepted batch.
    """
    reject_reason = first_matching_label(
        {
            "invalid": F.count(REJECT_REASON) > 0,
            "repeat": F.count_distinct(*REVIEW_UNIQUE_KEY) < F.count("*"),
        }
    )
    batches = materialize(
        reviews.groupBy("batch_id").agg(
            reject_reason.alias("fault"), F.count("*").alias("review_count")
        )
    )
    valid_batches = batches.filter(F.col("fault").isNull())
    batch_keys = reviews.join(valid_batches, "batch_id", "left_semi").select(
        "batch_id", *REVIEW_UNIQUE_KEY
    )
    existing_keys = (
        None
        if existing is None
        else prefilter_by_batch_keys(existing, batch_keys, *REVIEW_UNIQUE_KEY)
    )
    conflicts = find_rejected_batches(
        batch_keys, "batch_id", REVIEW_UNIQUE_KEY, existing_keys
    )
    outcome = F.coalesce("fault", "conflict", F.lit("accepted"))
    return batches.join(
        conflicts.withColumn("conflict", F.lit("conflict")), "batch_id", "left"
    ).select("batch_id", outcome.alias("outcome"), "review_count")
