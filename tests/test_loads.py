"""Test named loads into constrained tables against sequential row-by-row inserts."""

from datetime import datetime
from random import Random

import pytest

from tablewright.operators import inserts as checked
from tablewright.operators.inserts import (
    ConflictingLoadError,
    read_load_outcomes,
    validate_and_append,
)
from tablewright.operators.validation import IntegrityError
from tablewright.plans.quality import sql
from tablewright.plans.quality.inserts import (
    append_checked_rows,
    append_hierarchy_nodes,
    load_enrollment_year,
    load_enrollment_years,
)
from tablewright.sources.folder import Folder
from tablewright.sources.reading import create_inline_table
from tablewright.sources.spec import ForeignKey, Required, TableSpec, Unique
from tablewright.sources.warehouse import Warehouse
from tests.measuring import is_append_only, get_max_shuffled_rows, written_steps
from tests.support import (
    NO_BROADCAST_CONF,
    Stop,
    assert_matches_sql,
    to_multiset,
    make_records,
    settings,
    inject_failure_at_call,
    collect_tuples,
    write_tables,
)

PEOPLE = TableSpec(
    name="people",
    columns={"id": "bigint", "badge": "int", "boss": "bigint", "mentor": "bigint"},
    key=("id",),
    constraints=(Required("badge"), ForeignKey("boss", "people", "id")),
    expectations=(
        Unique(("badge",)),
        ForeignKey("mentor", "people", "id", refusal="no_mentor"),
    ),
)
ENROLLMENT_COLUMNS = "shard_year enrollment_id user_id course_id score"


def simulate_sequential_inserts(loads: dict[str, list[tuple]]) -> tuple[list, list]:
    """Return the expected people table and outcome ledger after inserting rows one at a time."""
    table, ledger, prior_causes = [], [], {}
    for load_name, rows in loads.items():
        rejections = []
        for row_id, *row in sorted(rows):
            person_id, badge, *parent_ids = row
            valid_ids = {None, person_id, *(stored[0] for stored in table)}
            missing_indexes = [
                index
                for index, parent_id in enumerate(parent_ids)
                if parent_id not in valid_ids
            ]
            causes = prior_causes | dict(reversed(rejections))
            cause = (load_name, row_id)
            if badge is None:
                outcome = "missing_value"
            elif missing_indexes and parent_ids[missing_indexes[0]] in causes:
                outcome = "refused_parent"
                cause = causes[parent_ids[missing_indexes[0]]]
            elif missing_indexes:
                outcome = ("unknown_parent", "no_mentor")[missing_indexes[0]]
            elif any(person_id == stored[0] or badge == stored[1] for stored in table):
                outcome = "repeated_key"
            else:
                outcome, cause = "appended", (None, None)
                table.append(tuple(row))
            rejections += [(person_id, cause)] * (outcome != "appended")
            ledger.append((load_name, row_id, outcome, *cause))
        prior_causes = dict(sorted([*prior_causes.items(), *rejections], reverse=True))
    return table, ledger


def test_loads_with_two_self_references_and_duplicate_keys_match_sequential_inserts(
    spark,
):
    rng = Random(1)

    def make_person(row_number: int, base_id: int) -> tuple:
        boss, mentor = (base_id - rng.randrange(-1, 9) for _ in range(2))
        return (
            f"row {row_number:03}",
            base_id + rng.randrange(2),
            rng.choice([None, *range(base_id, base_id + 12)]),
            rng.choice([None, boss, boss]),
            rng.choice([None, None, None, mentor]),
        )

    loads = {
        "first": [make_person(row_number, row_number) for row_number in range(90)],
        "second": [
            make_person(row_number, 70 + row_number) for row_number in range(50)
        ],
    }
    expected_rows, expected_ledger = simulate_sequential_inserts(loads)
    assert len({outcome for _, _, outcome, *_ in expected_ledger}) == 6
    assert any(
        (load_name, cause_load) == ("second", "first")
        for load_name, _, _, cause_load, _ in expected_ledger
    )
    with Warehouse(spark).commit() as txn:
        for load_name, rows in loads.items():
            batch_df = create_inline_table(
                spark, rows, f"row_id string, {PEOPLE.schema}"
            )
            validate_and_append(txn, PEOPLE, load_name, batch_df, {})
    outcomes_df = read_load_outcomes(txn, "people", *loads).select(
        "load", "row_id", "outcome", "cause.*"
    )
    assert to_multiset(list(map(tuple, outcomes_df.collect()))) == to_multiset(
        expected_ledger
    )
    assert to_multiset(txn["people"]) == to_multiset(expected_rows)
    assert txn["people_inserts_rejected"].count() == len(expected_ledger) - len(
        expected_rows
    )


def test_rejection_cascades_through_long_chain_and_into_next_load(
    spark, tmp_path, output
):
    early = datetime(2025, 6, 30)
    late = datetime(2025, 7, 1)
    chain = [(n, n - 1, early if n < 400 else late) for n in range(10, 700)]
    other_nodes = [
        (1, None, late),
        (2, 1, early),
        (3, 1, late),
        (4, 4, early),
        (5, 6, early),
    ]
    data_dir = write_tables(
        tmp_path,
        shop_categories=make_records(
            "category_id parent_id created_at", *chain, *other_nodes, (6, 5, early)
        ),
        employees=make_records(
            "emp_id manager_id dept_code",
            *[
                ("E1", None, "x"),
                ("E10", "E1", "?"),
                ("E2", "E10", "x"),
                ("E3", "E2", "?"),
            ],
            *[("ａ", "\U00020bb7", "x"), ("\U00020bb7", "E1", "x")],
        ),
        shared_codes=make_records("code_type", ("department",)),
    )
    outcomes_df = append_hierarchy_nodes(spark, data_dir, output)
    assert {node: tuple(rest) for _, node, *rest in collect_tuples(outcomes_df)} == {
        **dict.fromkeys(["1", "3", "4", "E1", "\U00020bb7"], ("appended", None)),
        **{node: ("unknown_parent", node) for node in ("2", "5", "10", "ａ")},
        **{node: ("unknown_department", node) for node in ("E10", "E3")},
        **{str(node): ("refused_parent", "10") for node in range(11, 700)},
        "6": ("refused_parent", "5"),
        "E2": ("refused_parent", "E10"),
    }
    version = Warehouse(spark, output).version
    rerun_df = append_hierarchy_nodes(spark, data_dir, output)
    assert_matches_sql(rerun_df, data_dir, sql.HIERARCHY_OUTCOMES)
    assert Warehouse(spark, output).version == version


def test_later_year_reusing_ids_is_validated_and_stored(spark, tmp_path, output):
    empty_tables = "shop_orders shop_order_items shop_customers shop_products order_changes".split()
    for year, users in ((2025, (1, 2)), (2026, (3, 1))):
        enrollments = make_records(
            ENROLLMENT_COLUMNS,
            *((year, n, user, 1, 1) for n, user in enumerate(users, 1)),
        )
        data_dir = write_tables(
            tmp_path / str(year),
            **dict.fromkeys(empty_tables, []),
            courses=[{}],
            enrollments=enrollments,
        )
        outcomes_df = append_checked_rows(spark, data_dir, output, year).select(
            "row_id", "outcome"
        )
    assert to_multiset(outcomes_df) == to_multiset(
        [(1, "appended"), (2, "repeated_key")]
    )
    assert Warehouse(spark, output)["enrollments"].count() == 3


def test_yearly_loads_are_resumable_idempotent_and_reject_modified_rows(
    spark, tmp_path, output, monkeypatch
):
    def write_enrollments(name: str, *rows: tuple) -> str:
        return write_tables(
            tmp_path / name,
            courses=[{}],
            enrollments=make_records(ENROLLMENT_COLUMNS, *rows),
        )

    rows_2024 = [(2024, 1, 1, 1, 101), (2024, 2, 1, 1, 80), (2024, 3, 2, 9, 80)]
    data_dir = write_enrollments(
        "given",
        *rows_2024,
        (2025, 1, 1, 1, 5),
        (2025, 2, 2, 1, 80),
        (2025, 3, 2, 1, None),
    )
    inject_failure_at_call(monkeypatch, Folder, "publish_text", call=2)
    with pytest.raises(Stop):
        load_enrollment_years(spark, data_dir, output)
    after_failure = Warehouse(spark, output)
    assert sorted(collect_tuples(load_enrollment_years(spark, data_dir, output))) == [
        (2024, 1, "out_of_range", None),
        (2024, 2, "appended", 1),
        (2024, 3, "unknown_parent", None),
        (2025, 1, "repeated_key", None),
        (2025, 2, "out_of_range", None),
        (2025, 3, "appended", 2),
    ]
    after_resume = Warehouse(spark, output)
    assert is_append_only(after_failure, after_resume, *after_failure.tables)

    load_enrollment_year(spark, data_dir, output, 2024)
    modified_dir = write_enrollments(
        "altered", (2024, 1, 1, 1, None), (2024, 4, 7, 1, 1)
    )
    with pytest.raises(
        ConflictingLoadError, match="Load 2024 .* different rows of id 1"
    ):
        load_enrollment_year(spark, modified_dir, output, 2024)
    assert Warehouse(spark, output).version == after_resume.version

    extended_df = load_enrollment_year(
        spark, write_enrollments("longer", *rows_2024, (2024, 4, 7, 1, 1)), output, 2024
    )
    assert sorted(collect_tuples(extended_df))[3:] == [(2024, 4, "appended", 3)]


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(1, None, 5), (1, 5, None)], "different rows of id 1"),
        ([(None, 1, 1)], "without an id"),
    ],
)
def test_load_with_conflicting_or_null_row_ids_is_rejected(spark, rows, problem):
    batch_df = create_inline_table(spark, rows, "row_id int, id bigint, boss bigint")
    with pytest.raises(ConflictingLoadError, match=problem), Warehouse(
        spark
    ).commit() as txn:
        validate_and_append(txn, PEOPLE, "only", batch_df, {})
    assert not txn.tables


def test_load_with_sparse_keys_avoids_full_shuffle_of_parent_and_target_tables(spark):
    owner_fk = ForeignKey("owner", "owners", "id")
    spec = TableSpec("pets", {"id": "bigint", "owner": "bigint"}, ("id",), (owner_fk,))
    batch_df = spark.range(3000).selectExpr(
        "id AS row_id", "101 * id AS id", "110 * id AS owner"
    )
    with Warehouse(spark).commit() as txn:
        txn.replace("owners", spark.range(300_000))
        txn.replace("pets", spark.range(0, 600_000, 2).selectExpr("id", "0L AS owner"))
        with settings(spark, NO_BROADCAST_CONF), written_steps() as plan_nodes:
            validate_and_append(txn, spec, "only", batch_df, txn)
    # In addition to true matches, the hashed bitmap passes about 1 in 64 rows as false positives.
    assert (
        max(
            get_max_shuffled_rows(plan_nodes, "id"),
            get_max_shuffled_rows(plan_nodes, "owner"),
        )
        < 3000 + 300_000 / 50
    )
    outcome_counts_df = (
        read_load_outcomes(txn, "pets", "only").groupBy("outcome").count()
    )
    assert dict(collect_tuples(outcome_counts_df)) == {
        "appended": 1364,
        "repeated_key": 1364,
        "unknown_parent": 272,
    }


def test_load_that_drops_a_row_is_not_committed(spark, monkeypatch):
    spec = TableSpec("plain", {"id": "bigint"}, ("id",))
    original_validate = checked._judge
    monkeypatch.setattr(
        checked, "_judge", lambda *args: original_validate(*args).filter("id > 0")
    )
    with pytest.raises(IntegrityError, match="Of 3 new"), Warehouse(
        spark
    ).commit() as txn:
        validate_and_append(
            txn, spec, "only", spark.range(3).selectExpr("id", "id row_id"), {}
        )
