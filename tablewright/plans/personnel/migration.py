"""Migrate the personnel data to the target schema in a single transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.conditions import first_matching_label
from tablewright.operators.audits import audit_foreign_key, audit_primary_key
from tablewright.operators.combine import (
    join_preaggregated,
    get_min_row_per_key,
    union_by_name,
)
from tablewright.operators.keys import get_max_id, add_row_numbers
from tablewright.operators.masters import get_codes_by_type
from tablewright.operators.trees import (
    CYCLE,
    MISSING,
    ROOT,
    to_parent_links,
    traverse_parent_links,
)
from tablewright.operators.validation import (
    REJECT_REASON,
    get_accepted_rows,
    judge_rows,
    get_quarantine_table_name,
    get_rejected_rows,
    require_no_violations,
)
from tablewright.plans.personnel.transfers import CHOICE_COLUMNS, transfer_wishes
from tablewright.plans.personnel.views import get_departments
from tablewright.scratch import materialize
from tablewright.sources.reading import InputFolder, TableProvider
from tablewright.sources.spec import ForeignKey, Required
from tablewright.sources.warehouse import Transaction, Warehouse

CERTIFICATION_IDS = "certification_ids"
# The target schema's primary keys by table, and its foreign keys as (child, column, parent).
KEYS = {
    "divisions": ["division_code"],
    "departments": ["dept_code"],
    "certifications": ["cert_id"],
    "employees": ["emp_id"],
    "transfer_wishes": ["emp_id", "priority"],
}
REFERENCES = (
    ("departments", "division_code", "divisions"),
    ("employees", "dept_code", "departments"),
    ("employees", "cert_id", "certifications"),
    ("transfer_wishes", "emp_id", "employees"),
)


def migrate_personnel_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write divisions, departments, id-keyed certifications, employees and transfer preferences.

    Employees in unknown departments, requests without a first choice and certification codes that
    do not resolve to a current code are quarantined. Nothing is committed unless all primary and
    foreign key checks pass. Returns one row per employee, read back from the new tables.
    """
    legacy = InputFolder(spark, data_dir)
    with Warehouse(spark, output_dir).commit() as txn:
        _write_organization(txn, legacy)
        cert_mapping = _write_certifications(txn, legacy["shared_codes"])
        _write_employees(txn, legacy["employees"], cert_mapping)
        require_no_violations(
            _audit_constraints(txn), "The migrated personnel tables break a key"
        )

    preference_counts = (
        txn["transfer_wishes"].groupBy("emp_id").agg(F.count("*").alias("wish_count"))
    )
    departments = txn["departments"].join(txn["divisions"], "division_code", "left")
    certifications = txn["certifications"].withColumnRenamed(
        "cert_code", "current_code"
    )
    return (
        join_preaggregated(
            txn["employees"], "emp_id", preference_counts, zero=["wish_count"]
        )
        .join(departments, "dept_code")
        .join(certifications, "cert_id", "left")
        .select(
            "emp_id",
            "dept_name",
            "division_name",
            "cert_id",
            "current_code",
            "wish_count",
        )
    )


def _write_organization(txn: Transaction, legacy: TableProvider) -> None:
    """Write divisions and departments, setting references to unknown divisions to null."""
    divisions = get_codes_by_type(
        legacy["shared_codes"], "division", "division_code", "division_name"
    )
    legacy_departments = get_departments(legacy).withColumnRenamed(
        "division_code", "named"
    )
    joined = legacy_departments.join(
        divisions, F.col("named") == F.col("division_code"), "left"
    )
    departments = joined.select("dept_code", "dept_name", "division_code")
    txn.replace_all({"divisions": divisions, "departments": departments})


def _write_certifications(txn: Transaction, shared_codes: DataFrame) -> DataFrame:
    """Write current certifications and map each known code to its ``cert_id`` or failure outcome.

    ``certification_ids`` retains every surrogate key ever assigned. A replacement code inherits its
    predecessor's id unless it already has one; new ids are generated only when none is inherited.
    """
    master = get_codes_by_type(
        shared_codes, "certification", "cert_code", "cert_name", "replaced_by"
    )
    traversals = traverse_parent_links(
        to_parent_links(master, "cert_code", "replaced_by")
    )
    successors = traversals.filter(F.col("outcome") == ROOT).select("node", "reached")
    current = master.filter(F.col("replaced_by").isNull()).drop("replaced_by")

    codes_without_id = current.select("cert_code")
    max_id = 0
    if CERTIFICATION_IDS in txn:
        existing_ids = txn[CERTIFICATION_IDS]
        predecessor_ids = successors.join(
            existing_ids.withColumnRenamed("cert_code", "node"), "node"
        )
        inherited_ids = predecessor_ids.select(
            F.col("reached").alias("cert_code"), "cert_id"
        )
        inherited_ids = get_min_row_per_key(
            inherited_ids.join(existing_ids, "cert_code", "left_anti"),
            ["cert_code"],
            ["cert_id"],
        )
        txn.append(CERTIFICATION_IDS, inherited_ids)
        codes_without_id = codes_without_id.join(
            txn[CERTIFICATION_IDS], "cert_code", "left_anti"
        )
        max_id = get_max_id(existing_ids, "cert_id")
    txn.append(
        CERTIFICATION_IDS,
        add_row_numbers(codes_without_id, ["cert_code"], "cert_id", max_id),
    )

    with_ids = current.join(txn[CERTIFICATION_IDS], "cert_code").select(
        "cert_id", *current.columns
    )
    ids = txn.replace("certifications", with_ids).selectExpr(
        "cert_code AS reached", "cert_id"
    )
    return traversals.join(ids, "reached", "left").selectExpr(
        "node AS cert_code", "outcome", "cert_id"
    )


def _write_employees(
    txn: Transaction, employees: DataFrame, cert_mapping: DataFrame
) -> None:
    department_fk = ForeignKey("dept_code", "departments", "dept_code")
    validated = judge_rows(employees, [department_fk], txn)
    validated = materialize(validated.join(cert_mapping, "cert_code", "left"))
    accepted = get_accepted_rows(validated)
    raw_requests = accepted.filter(F.coalesce(*CHOICE_COLUMNS).isNotNull()).select(
        "emp_id", *CHOICE_COLUMNS
    )
    requests = judge_rows(raw_requests, [Required("first_choice")])
    reject_reason = first_matching_label(
        {
            "cert_code is not listed": F.col("outcome").isNull(),
            "cert_code is replaced by an unlisted code": F.col("outcome") == MISSING,
            "the revisions of cert_code never end": F.col("outcome") == CYCLE,
        }
    )
    employee_certs = accepted.dropna(subset="cert_code").select(
        "emp_id", "cert_code", reject_reason.alias(REJECT_REASON)
    )
    txn.replace_all(
        {
            "employees": accepted.select(
                *employees.drop("cert_code", *CHOICE_COLUMNS).columns, "cert_id"
            ),
            "transfer_wishes": transfer_wishes(get_accepted_rows(requests)),
            get_quarantine_table_name("employees"): get_rejected_rows(validated).select(
                *employees.columns, REJECT_REASON
            ),
            get_quarantine_table_name("transfer_wishes"): get_rejected_rows(requests),
            get_quarantine_table_name("certifications"): get_rejected_rows(
                employee_certs
            ),
        }
    )


def _audit_constraints(tables: TableProvider) -> DataFrame:
    pk_violations = [
        audit_primary_key(tables[name], key, f"key of {name}")
        for name, key in KEYS.items()
    ]
    fk_violations = [
        audit_foreign_key(
            tables[child], tables[parent].select(column), f"{child} to {parent}"
        )
        for child, column, parent in REFERENCES
    ]
    return union_by_name(pk_violations + fk_violations)
