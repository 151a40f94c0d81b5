"""Streams end where the batch result is, whatever the arrival order and wherever they stop."""

import os
from datetime import date
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.plans.sales.reports import monthly_category_sales
from tablewright.plans.shop.changes import append_priced_lines
from tablewright.plans.shop.loading import load_shop_tables
from tablewright.sources.catalog import CATALOG
from tablewright.sources.folder import Folder
from tablewright.sources.reading import InputFolder
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import courses, sales
from tablewright.streaming.increments import RewrittenInputError, stream_table
from tests.measuring import sum_scan_metric, written_steps
from tests.odd_rows import make_edge_case_tables
from tests.stated_results import EXPECTED_SQL_BY_JOB
from tests.support import (
    NO_BROADCAST_CONF,
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    append_table_file,
    make_records,
    settings,
    inject_failure_at_call,
    collect_tuples,
    write_tables,
)

STREAMED_TABLES = {
    sales.stream_sales_summary: ["shop_order_items"],
    sales.stream_sales_summary_changes: ["order_changes"],
    sales.stream_line_changes: ["order_changes"],
    courses.stream_course_summary: ["enrollments", "reviews"],
    courses.stream_review_intake: ["reviews"],
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_stream_resumes_after_stops_before_and_after_a_commit(
    spark, tmp_path, output, monkeypatch, job
):
    tables = make_edge_case_tables(seed=2)
    feeds = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data_dir = write_tables(tmp_path, **tables)
    for rows in feeds.values():
        Random(0).shuffle(rows)

    def deliver_third(third: int) -> None:
        for name, rows in feeds.items():
            append_table_file(tmp_path, name, rows[third::3])

    deliver_third(0)
    assert_matches_sql(job(spark, data_dir, output), data_dir, EXPECTED_SQL_BY_JOB[job])

    deliver_third(1)
    deliver_third(2)
    for after in (False, True):
        inject_failure_at_call(monkeypatch, Folder, "publish_text", after=after)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(spark, data_dir, output)
    assert_matches_sql(job(spark, data_dir, output), data_dir, EXPECTED_SQL_BY_JOB[job])


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_stream_takes_in_every_append_to_another_jobs_output(
    spark, tmp_path, output, job
):
    tables = make_edge_case_tables(seed=3)
    feeds = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data_dir, plain_copy = (
        write_tables(tmp_path / name, **tables) for name in ("in, put", "copy")
    )
    source = Warehouse(spark, data_dir)
    for third in range(3):
        with source.commit() as draft:
            for name, rows in feeds.items():
                append_table_file(tmp_path / "copy", name, rows[third::3])
                arrived = make_arrow_table(name, rows[third::3])
                added = spark.createDataFrame(arrived, CATALOG[name].schema)
                if name == "enrollments" and not third:
                    draft.replace(name, added, partition_by="shard_year")
                else:
                    draft.append(name, added)
        result = job(spark, data_dir, output, increments=1)
        assert_matches_sql(result, plain_copy, EXPECTED_SQL_BY_JOB[job])

    source.store(name, source[name])
    with pytest.raises(RewrittenInputError, match=f"{name} no longer holds"):
        job(spark, data_dir, output)


def test_a_loaded_shop_is_followed_through_two_appends_of_lines(
    spark, odd, tmp_path, output
):
    shop = str(tmp_path / "shop")
    load_shop_tables(spark, odd, shop)
    summaries = [to_multiset(sales.stream_sales_summary(spark, shop, output))]
    sold = Warehouse(spark, shop)["shop_order_items"].first()
    columns = "change_id entity change_op order_id product_id"
    for change_id in (1, 2):
        feed = write_tables(
            tmp_path / f"feed{change_id}",
            order_changes=make_records(
                columns, (change_id, "line", "insert", *sold[1:3])
            ),
            shop_products=make_records("product_id", (sold.product_id,)),
            shop_order_items=[],
        )
        append_priced_lines(spark, feed, shop)
        summaries.append(to_multiset(sales.stream_sales_summary(spark, shop, output)))
        assert (
            summaries[-2]
            != summaries[-1]
            == to_multiset(monthly_category_sales(spark, shop))
        )


def test_a_replaced_file_is_refused(spark, tmp_path, output):
    courses.stream_review_intake(
        spark, write_tables(tmp_path, courses=[], reviews=[]), output
    )
    with pytest.raises(RewrittenInputError):
        courses.stream_review_intake(
            spark, write_tables(tmp_path, reviews=[{}]), output
        )


def test_a_file_that_was_written_long_ago_is_still_taken_in(spark, tmp_path, output):
    tables = write_tables(tmp_path, courses=[{}])
    append_table_file(tmp_path, "reviews", [{}])
    courses.stream_review_intake(spark, tables, output)
    append_table_file(tmp_path, "reviews", make_records("review_id user_id", (2, 2)))
    os.utime(tmp_path / "reviews.parquet" / "0001.parquet", (10**9, 10**9))
    assert courses.stream_review_intake(spark, tables, output).count() == 2


def test_a_single_file_arrives_in_several_increments_and_only_once(spark, odd, output):
    first = to_multiset(courses.stream_review_intake(spark, odd, output, increments=2))
    stored = Warehouse(spark, output)
    assert stored.marks["streams/clean_reviews"] == 1
    refused = collect_tuples(
        stored["clean_reviews_rejected"].select("review_id", "reject_reason")
    )
    assert len(refused) == len(dict(refused))
    assert {"rating is outside 1 to 5", "course_id is not in courses"} < set(
        dict(refused).values()
    )
    assert to_multiset(courses.stream_review_intake(spark, odd, output)) == first
    assert Warehouse(spark, output).version == stored.version


def test_a_late_change_does_not_revive_a_deleted_line(spark, tmp_path, output):
    tables = write_tables(
        tmp_path, shop_order_items=make_records("order_item_id", (1,), (2,))
    )
    columns = "change_id entity change_op order_item_id"
    for change in ((9, "line", "delete", 1), (8, "line", "update", 1)):
        append_table_file(tmp_path, "order_changes", make_records(columns, change))
        lines = sales.stream_line_changes(spark, tables, output)
        assert collect_tuples(lines.select("order_item_id", "last_change_id")) == [
            (2, None)
        ]


def test_a_line_counts_once_its_order_has_arrived(spark, tmp_path, output):
    tables = write_tables(
        tmp_path,
        shop_order_items=[],
        shop_orders=[],
        shop_products=[{}],
        shop_categories=[{}],
    )
    columns = "change_id entity change_op order_date"
    append_table_file(
        tmp_path, "order_changes", make_records(columns, (2, "line", "insert", None))
    )
    assert sales.stream_sales_summary_changes(spark, tables, output).isEmpty()
    append_table_file(
        tmp_path,
        "order_changes",
        make_records(columns, (1, "order", "insert", date(2026, 1, 5))),
    )
    summary = sales.stream_sales_summary_changes(spark, tables, output)
    assert collect_tuples(summary) == [("2026-01", "x", 100, 1)]


def test_a_running_query_lets_an_earlier_review_displace_a_stored_one(
    spark, tmp_path, output
):
    source = InputFolder(spark, write_tables(tmp_path, courses=[{}]))
    append_table_file(tmp_path, "reviews", make_records("review_id rating", (7, 3)))
    warehouse = Warehouse(spark, output)
    reviews = stream_table(source, "reviews", warehouse)
    query = courses.maintain_clean_reviews(
        warehouse, source, reviews, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_table_file(
            tmp_path,
            "reviews",
            make_records("review_id rating", (1, 9), (5, 4), (8, 2)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        warehouse[courses.CLEAN_REVIEWS].select("review_id", "rating")
    ) == [(5, 4)]


def test_stored_reviews_are_searched_only_for_a_displaced_one(spark, tmp_path, output):
    def take_in(*rows, known=(1,)):
        tables = write_tables(tmp_path, courses=make_records("course_id", *zip(known)))
        append_table_file(
            tmp_path, "reviews", make_records("review_id user_id course_id", *rows)
        )
        with patch.object(courses, "_held_ids", wraps=courses._held_ids) as search:
            clean = courses.stream_review_intake(spark, tables, output)
        return sorted(review.review_id for review in clean.collect()), search.called

    assert take_in((50, 1, 1), (60, 2, 1), (5, 1, 2)) == ([50, 60], False)
    assert take_in((50, 1, 1), (70, 2, 1), (80, 3, 1)) == ([50, 60, 80], False)
    # Review 60 is neither the least nor the greatest of its user, and review 5 was never stored.
    late = take_in((40, 1, 1), (55, 2, 1), (90, 1, 2), known=(1, 2))
    assert late == ([40, 55, 80, 90], True)
    assert take_in((95, 1, 2), (30, 1, 1), known=(1, 2)) == ([30, 55, 80, 90], True)


def test_an_increment_reads_only_the_ranges_of_reviews_that_it_changes(
    spark, tmp_path, output
):
    tables = write_tables(tmp_path, courses=[{}])
    columns = "review_id user_id"
    append_table_file(
        tmp_path, "reviews", make_records(columns, *((2 * n, n) for n in range(8000)))
    )
    courses.stream_review_intake(spark, tables, output)
    with Warehouse(spark, output).commit() as draft:
        draft.replace_in_ranges(
            courses.CLEAN_REVIEWS, draft[courses.CLEAN_REVIEWS], "review_id"
        )
    second_reviews = ((20_000 + n, n) for n in range(0, 8000, 100))
    append_table_file(
        tmp_path,
        "reviews",
        make_records(columns, *second_reviews, (2, 1), (15_997, 7999)),
    )
    with settings(spark, NO_BROADCAST_CONF), written_steps() as steps:
        clean = courses.stream_review_intake(spark, tables, output)
    assert 0 < sum_scan_metric(steps, courses.CLEAN_REVIEWS) < 8000 / 3
    assert_matches_sql(clean, tables, EXPECTED_SQL_BY_JOB[courses.stream_review_intake])
