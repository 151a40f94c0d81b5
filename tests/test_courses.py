from collections import defaultdict
from datetime import datetime
from random import Random

import pytest

from tablewright.operators import claims
from tablewright.operators.combine import union_with_source_label
from tablewright.plans.courses import repair, reports, sql, summaries, uploads
from tablewright.sources.reading import InputFolder, create_inline_table
from tablewright.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    assert_matches_sql,
    to_multiset,
    make_records,
    inject_failure_at_call,
    collect_tuples,
    write_tables,
)


def validate_reviews_sequentially(reviews: list, course_ids: set[int]) -> list[tuple]:
    def is_valid(review) -> bool:
        is_complete = None not in (review.user_id, review.created_at)
        return (
            is_complete
            and review.rating in range(1, 6)
            and review.course_id in course_ids
        )

    batches = defaultdict(list)
    accepted_keys = set()
    outcomes = []
    for review in set(reviews):
        batches[review.batch_id].append(review)
    for batch_id, batch in sorted(batches.items()):
        batch_keys = {(review.user_id, review.course_id) for review in batch}
        if not all(map(is_valid, batch)):
            outcome = "invalid"
        elif len(batch_keys) < len(batch):
            outcome = "repeat"
        elif batch_keys & accepted_keys:
            outcome = "conflict"
        else:
            outcome = "accepted"
            accepted_keys |= batch_keys
        outcomes.append(
            (batch_id, outcome, len(batch), len(batch) * (outcome == "accepted"))
        )
    return outcomes


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_batch_outcomes_match_sequential_validation(spark, request, tables, output):
    data_dir = request.getfixturevalue(tables)
    source = InputFolder(spark, data_dir)
    course_ids = {course.course_id for course in source["courses"].collect()}
    expected = validate_reviews_sequentially(source["reviews"].collect(), course_ids)
    assert to_multiset(
        uploads.append_review_batches(spark, data_dir, output)
    ) == to_multiset(expected)
    warehouse = Warehouse(spark, output)
    columns = source["reviews"].columns
    stored_rows = to_multiset(warehouse["reviews"].select(columns)) + to_multiset(
        warehouse["reviews_rejected"].select(columns)
    )
    assert stored_rows == to_multiset(source["reviews"].distinct())


def test_later_uploads_are_validated_against_stored_reviews(spark, tmp_path, output):
    def upload(dir_name: str, *reviews: tuple):
        rows = make_records("review_id batch_id user_id", *reviews)
        data_dir = write_tables(
            tmp_path / dir_name, reviews=rows, courses=make_records("course_id", (1,))
        )
        return to_multiset(uploads.append_review_batches(spark, data_dir, output))

    upload("first", (1, 1, 7))
    outcomes = upload("second", (1, 1, 7), (2, 2, 7), (3, 2, 8), (4, 3, 8))
    assert outcomes == to_multiset(
        [(1, "accepted", 1, 1), (2, "conflict", 2, 0), (3, "accepted", 1, 1)]
    )


@pytest.mark.parametrize(
    ("length", "claims_per_task"),
    [(400, claims.CLAIMS_PER_TASK), (5000, 4000), (16, 3)],
)
def test_conflict_chain_rejects_every_other_batch(
    spark, monkeypatch, length, claims_per_task
):
    monkeypatch.setattr(claims, "CLAIMS_PER_TASK", claims_per_task)
    rows = [
        (2**60 + batch, batch + offset) for batch in range(length) for offset in (0, 1)
    ]
    Random(0).shuffle(rows)
    claims_df = create_inline_table(spark, rows, "batch bigint, seat bigint")
    rejected_df = claims.find_rejected_batches(claims_df, "batch", ["seat"])
    assert to_multiset(rejected_df) == to_multiset(
        [(2**60 + batch,) for batch in range(1, length, 2)]
    )


def test_overlapping_batch_conflicts_are_resolved_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(claims, "CLAIMS_PER_TASK", 25)
    rng = Random(1)
    rows = []
    claimed_seats = set()
    expected_rejections = []
    for batch in range(600):
        seats = {(batch % 6, batch // 6 + rng.randint(0, 3)) for _ in range(3)}
        rows += [(batch, *seat) for seat in seats]
        if seats & claimed_seats:
            expected_rejections.append((batch,))
        else:
            claimed_seats |= seats
    claims_df = create_inline_table(spark, rows, "batch bigint, hall int, seat int")
    assert to_multiset(
        claims.find_rejected_batches(claims_df, "batch", ["hall", "seat"])
    ) == to_multiset(expected_rejections)


def test_enrollment_history_filters_by_user_id(spark, odd):
    expected_sql = f"SELECT * FROM ({sql.ENROLLMENT_HISTORY}) WHERE user_id = 3"
    assert_matches_sql(
        reports.enrollment_history(spark, odd, user_id=3), odd, expected_sql
    )


def test_denormalized_summaries_read_only_from_warehouse_tables(spark, odd, output):
    courses_df = summaries.denormalize_course_summaries(spark, odd, output)
    assert all(output in file for file in courses_df.inputFiles())
    assert "tag_list" in Warehouse(spark, output)["courses"].columns


def test_summary_deltas_are_idempotent_and_resolve_drift(spark, odd, output):
    warehouse = Warehouse(spark, output)
    source = InputFolder(spark, odd)
    summaries.initialize_course_summaries(
        warehouse, source, before=datetime(2025, 12, 1)
    )
    assert not summaries.audit_course_summary_drift(spark, odd, output).isEmpty()
    for _ in range(2):
        updated_df = summaries.apply_course_summary_deltas(spark, odd, output)
        assert_matches_sql(updated_df, odd, sql.COURSES_AFTER_INCREMENT)
    assert summaries.audit_course_summary_drift(spark, odd, output).isEmpty()


def test_second_run_adds_records_that_arrived_after_first_run(spark, tmp_path, output):
    enrollments = make_records("enrollment_id enrolled_at", (1, datetime(2025, 12, 9)))
    for rows, since in (
        ([], datetime(2025, 12, 1)),
        (enrollments, datetime(2026, 1, 1)),
    ):
        data_dir = write_tables(
            tmp_path / f"{since:%Y}", courses=[{}], enrollments=rows, reviews=[]
        )
        summary_df = summaries.apply_course_summary_deltas(
            spark, data_dir, output, since
        )
        assert collect_tuples(
            summary_df.select("enrollment_count", "added_enrollments")
        ) == [(len(rows),) * 2]


def test_redeliveries_retractions_and_new_courses_match_full_rebuild(
    spark, tmp_path, output
):
    def state_after(dir_name: str, retract: bool = False, **tables):
        data_dir = write_tables(tmp_path / dir_name, **tables)
        summary_df = summaries.add_course_increment(spark, data_dir, output, retract)
        metrics_df = summary_df.select(
            "course_id", "enrollment_count", "avg_rating", "category_revenue"
        )
        return sorted(collect_tuples(metrics_df))

    courses = make_records("course_id price", (1, 300), (2, 50))
    enrollments = make_records("enrollment_id course_id", (1, 1), (2, 2), (3, 1))
    reviews = make_records("review_id rating", (1, 5), (2, 1), (2, 1))
    initial_state = state_after(
        "a", courses=courses[:1], enrollments=enrollments[:2], reviews=reviews[:1]
    )
    assert initial_state == [(1, 1, 5.0, 300)]
    assert state_after("b", enrollments=enrollments, reviews=reviews) == [
        (1, 2, 3.0, 600)
    ]
    for dir_name in "cd":
        retracted_state = state_after(
            dir_name, True, enrollments=enrollments[:1], reviews=reviews[1:]
        )
        assert retracted_state == [(1, 1, 5.0, 300)]
    final_state = state_after("e", courses=courses, reviews=reviews)
    assert final_state == [(1, 1, 5.0, 350), (2, 1, None, 350)]


def test_interrupted_maintenance_resumes_without_duplicating_history(
    spark, odd, output, monkeypatch
):
    inject_failure_at_call(monkeypatch, summaries, "current_summary", call=3)
    with pytest.raises(Stop):
        summaries.maintain_course_summaries(spark, odd, output)
    for _ in range(2):
        history_df = summaries.maintain_course_summaries(spark, odd, output)
        assert_matches_sql(history_df, odd, sql.COURSE_SUMMARY_HISTORY)


def test_split_code_table_routes_rows_unchanged_by_type(spark, sample, odd, output):
    repair.split_code_table(spark, sample, output)
    repair.split_code_table(spark, odd, output)
    expected = defaultdict(list)
    warehouse = Warehouse(spark, output)
    for code in collect_tuples(InputFolder(spark, odd)["shared_codes"]):
        expected[f"codes_{code[0]}"].append(code)
    assert warehouse.tables.keys() == expected.keys()
    assert all(
        to_multiset(warehouse[table_name]) == to_multiset(codes)
        for table_name, codes in expected.items()
    )


def test_reloading_a_year_overwrites_only_its_partition(spark, tmp_path, output):
    def load(dir_name: str, year: int | None, *rows: tuple):
        enrollments = make_records("shard_year enrollment_id", *rows)
        data_dir = write_tables(tmp_path / dir_name, enrollments=enrollments)
        return repair.merge_enrollment_shards(spark, data_dir, output, year)

    first_df = load("first", None, (2024, 1), (2025, 1), (2025, 2))
    second_df = load("second", 2025, (2024, 9), (2025, 3))
    assert to_multiset(second_df.select("shard_year", "enrollment_id")) == to_multiset(
        [(2024, 1), (2025, 3)]
    )
    (shared_file,) = set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert "shard_year=2024" in shared_file
    third_df = load("third", 2025, (2024, 9))
    assert collect_tuples(third_df.select("shard_year", "enrollment_id")) == [(2024, 1)]


def test_yearly_shards_merge_despite_id_collisions(spark, output):
    schema = "enrollment_id bigint, score int"
    shards = {
        year: create_inline_table(spark, [(1, 5)], schema) for year in (2024, 2025)
    }
    with Warehouse(spark, output).commit() as transaction:
        repair.store_enrollment_years(
            transaction, union_with_source_label(shards, "shard_year")
        )
    assert to_multiset(transaction["enrollments"]) == to_multiset(
        [(2024, 1, 5, None), (2025, 1, None, 5)]
    )


def test_instructor_ids_are_stable_and_never_reused(spark, tmp_path, output):
    def assign_ids_by_name(*names: str) -> dict[str, str]:
        courses = make_records("course_id instructor_name", *enumerate(names))
        data_dir = write_tables(tmp_path / "-".join(names), courses=courses)
        keyed_df = repair.replace_instructor_key(spark, data_dir, output)
        return dict(collect_tuples(keyed_df.select("instructor_name", "instructor_id")))

    assert assign_ids_by_name("Mo", "Zed") == {"Mo": "INST0001", "Zed": "INST0002"}
    assert assign_ids_by_name("Abe", "Mo") == {"Mo": "INST0001", "Abe": "INST0003"}


def test_second_migration_fully_overwrites_the_first(spark, odd, sample, output):
    repair.repair_legacy_courses(spark, odd, output)
    repaired_df = repair.repair_legacy_courses(spark, sample, output)
    warehouse = Warehouse(spark, output)
    legacy = InputFolder(spark, sample)
    assert_matches_sql(repaired_df, sample, sql.REPAIRED_COURSES)
    assert warehouse["enrollments"].count() == legacy["enrollments"].count()
    assert set(legacy["courses"].columns) ^ set(warehouse["courses"].columns) == {
        *("instructor_id", "instructor_name", "instructor_email", "tag_list")
    }
