from datetime import UTC, date, datetime, timedelta

import pytest

from tablewright.plans.personnel import certifications, divisions, migration, sql, views
from tablewright.sources.folder import Folder
from tablewright.sources.reading import InputFolder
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


def test_tenure_as_of_date_defaults_to_today(spark, tmp_path):
    hire_date = datetime.now(UTC).date() - timedelta(days=3 * 365 + 100)
    data_dir = write_tables(tmp_path, employees=make_records("hire_date", (hire_date,)))
    assert views.employee_tenure(spark, data_dir).first().tenure_years == 3
    as_of_date = date(hire_date.year + 9, 12, 31)
    assert views.employee_tenure(spark, data_dir, as_of_date).first().tenure_years == 9


def test_summary_view_is_queryable_after_upstream_views_are_dropped(spark, odd):
    views.year_end_employee_detail(spark, odd)
    views.year_end_department_summary(spark, odd)
    assert_matches_sql(spark.table("employee_tenure"), odd, sql.EMPLOYEE_TENURE)
    assert_matches_sql(spark.table("employee_detail"), odd, sql.EMPLOYEE_DETAIL)
    spark.catalog.dropTempView("employee_tenure")
    spark.catalog.dropTempView("employee_detail")
    assert_matches_sql(
        spark.sql("SELECT * FROM department_summary"), odd, sql.DEPARTMENT_SUMMARY
    )


def test_interrupted_backfill_leaves_table_readable_with_new_column(
    spark, odd, output, monkeypatch
):
    employees = collect_tuples(InputFolder(spark, odd)["employees"])
    inject_failure_at_call(monkeypatch, Folder, "publish_text", call=3)
    with pytest.raises(Stop):
        divisions.backfill_division_code(spark, odd, output)
    assert to_multiset(Warehouse(spark, output)["employees"]) == to_multiset(
        [(*row, None) for row in employees]
    )
    for _ in range(2):
        backfilled_df = divisions.backfill_division_code(spark, odd, output)
        assert_matches_sql(backfilled_df, odd, sql.EMPLOYEES_WITH_DIVISION)
    assert to_multiset(
        Warehouse(spark, output)["employees"].drop("division_code")
    ) == to_multiset(employees)


def test_remap_removes_superseded_certifications_and_reports_cycles(spark, odd, output):
    remapped_df = certifications.remap_certification_codes(spark, odd, output)
    warehouse = Warehouse(spark, output)
    assert {row.cert_code for row in warehouse["certifications"].collect()} == set(
        "CFGHI"
    )
    assert {row.cert_code for row in warehouse["certification_loops"].collect()} == set(
        "FGHI"
    )
    assert to_multiset(
        warehouse["employees"].select("emp_id", "cert_code")
    ) == to_multiset(remapped_df.select("emp_id", "new_code"))


def test_certification_keeps_surrogate_key_when_code_is_revised(
    spark, tmp_path, output
):
    employees = make_records(
        "emp_id dept_code cert_code first_choice second_choice",
        ("a", "D", "old", "", ""),
        ("b", "D", "ring", None, "D"),
        ("c", "gone", "m", None, None),
    )

    def run_migration(name: str, *revisions: tuple):
        codes = make_records(
            "code_value replaced_by", ("old", "m"), ("ring", "ring"), *revisions
        )
        codes = [code | {"code_type": "certification"} for code in codes]
        codes += make_records(
            "code_type code_value parent_value", ("department", "D", "unlisted")
        )
        data_dir = write_tables(
            tmp_path / name, employees=employees, shared_codes=codes
        )
        return to_multiset(migration.migrate_personnel_schema(spark, data_dir, output))

    uncertified_row = ("b", "x", None, None, None, 0)
    assert run_migration("first", ("m", None), ("z", None)) == to_multiset(
        [("a", "x", None, 1, "m", 2), uncertified_row]
    )
    revised_rows = run_migration(
        "second", ("m", "zz"), ("zz", None), ("z", None), ("a", None)
    )
    assert revised_rows == to_multiset([("a", "x", None, 1, "zz", 2), uncertified_row])
    warehouse = Warehouse(spark, output)
    assert to_multiset(warehouse["certifications"].drop("cert_name")) == to_multiset(
        [(1, "zz"), (2, "z"), (3, "a")]
    )
    for name, emp_id in (
        ("employees", "c"),
        ("transfer_wishes", "b"),
        ("certifications", "b"),
    ):
        assert to_multiset(
            warehouse[f"{name}_rejected"].select("emp_id")
        ) == to_multiset([(emp_id,)])
