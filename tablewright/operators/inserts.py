"""Append named loads to any declared table, enforcing constraints as a database would.

A load is validated as if its rows were inserted one at a time in ``row_id`` order. A ledger records
each row's outcome and a fingerprint of its values, keyed by load and id. Ids can therefore restart
in each load, loads can be retried or resumed, and no row is validated twice.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import first_matching_label
from tablewright.operators.claims import find_rejected_batches
from tablewright.operators.combine import union_by_name
from tablewright.operators.edits import apply_defaults
from tablewright.operators.keys import get_max_id, add_row_numbers
from tablewright.operators.parent_chains import (
    CAUSE,
    LOAD,
    OUTCOME,
    REPEATED_KEY,
    ROW_ID,
    build_self_cause,
    propagate_rejections,
)
from tablewright.operators.reduction import Selection
from tablewright.operators.selective import filter_by_key_range
from tablewright.operators.validation import (
    REJECT_REASON,
    IntegrityError,
    judge_rows,
    get_quarantine_table_name,
)
from tablewright.scratch import materialize, materialize_counted
from tablewright.sources.reading import TableProvider
from tablewright.sources.spec import ForeignKey, Required, RowRule, TableSpec, Unique
from tablewright.sources.warehouse import Transaction, Snapshot

APPENDED = "appended"
FINGERPRINT = "fingerprint"


class ConflictingLoadError(Exception):
    """Raised before any write if a load has a null row id or reuses an id for different rows."""


def get_ledger_table_name(table: str) -> str:
    """Return the name of the ledger recording the outcome of each attempted insert into ``table``."""
    return f"{table}_inserts"


def read_load_outcomes(snapshot: Snapshot, table: str, *loads: str) -> DataFrame:
    """Read the ledger for ``loads``: ``load``, ``row_id``, ``outcome``, ``cause`` and any serial."""
    return (
        snapshot[get_ledger_table_name(table)]
        .filter(F.col(LOAD).isin(*loads))
        .drop(FINGERPRINT)
    )


def validate_and_append(
    txn: Transaction,
    spec: TableSpec,
    load: str,
    inserts_df: DataFrame,
    parents: TableProvider,
    load_time: datetime | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append the rows of a load that pass `validate_inserts`, and quarantine the rest.

    ``inserts_df`` has a ``row_id`` of any orderable type plus the table's columns; missing columns
    get their defaults. If the table declares a ``serial``, appended rows get ids continuing from
    the current maximum. The table is created if needed, and existing rows are never rewritten.
    ``arrange`` repartitions and sorts the appended rows to preserve the table's file layout.

    Duplicate rows are processed once, including those from earlier attempts of the same load.
    Raises `ConflictingLoadError` if an id reappears with different values.
    """
    if reserved := spec.columns.keys() & {
        LOAD,
        ROW_ID,
        FINGERPRINT,
        OUTCOME,
        CAUSE,
        REJECT_REASON,
    }:
        raise ValueError(
            f"Checked inserts need the column name {min(reserved)} for themselves"
        )
    ledger = get_ledger_table_name(spec.name)
    quarantine = get_quarantine_table_name(get_ledger_table_name(spec.name))
    loads, known = txn.marks.get(ledger, []), None
    if load in loads:
        known = filter_by_key_range(
            txn[ledger].filter(F.col(LOAD) == load), inserts_df, ROW_ID
        )
    offered = _get_unprocessed_rows(
        inserts_df, spec, load, known, load_time or datetime.now()
    )
    if known is None:
        txn.marks[ledger] = [*loads, load]
    elif not offered.count:
        return
    if spec.name not in txn:
        txn.replace(spec.name, offered.rows.select(*spec.columns).limit(0))

    outcomes_df = _judge(offered, spec, txn[spec.name], parents, txn.get(quarantine))
    is_valid = F.col(OUTCOME) == APPENDED
    valid_df, rejected_df = outcomes_df.filter(is_valid), outcomes_df.filter(~is_valid)
    if spec.serial:
        max_id = get_max_id(txn[spec.name], spec.serial)
        valid_df = add_row_numbers(valid_df, [ROW_ID], spec.serial, after=max_id)
        outcomes_df = valid_df.unionByName(rejected_df)
    ledger_df = outcomes_df.select(
        LOAD, ROW_ID, FINGERPRINT, OUTCOME, CAUSE, *filter(None, [spec.serial])
    )
    appended_count, quarantined_count, ledger_count = run_concurrently(
        txn.spark,
        lambda: txn.append(spec.name, arrange(valid_df.select(*spec.columns))).count(),
        lambda: txn.append(quarantine, rejected_df.drop(FINGERPRINT)).count(),
        lambda: txn.append(ledger, ledger_df).count(),
    )
    if not appended_count + quarantined_count == ledger_count == offered.count:
        raise IntegrityError(
            f"Of {offered.count} new rows in load {load} of {spec.name}, {appended_count} were "
            f"appended, {quarantined_count} quarantined and {ledger_count} entered in the ledger"
        )


def validate_inserts(
    inserts_df: DataFrame, spec: TableSpec, stored: DataFrame, parents: TableProvider
) -> DataFrame:
    """Add the ``outcome`` of inserting each row individually, ordered by a unique ``row_id``.

    The first check that a row fails determines its outcome:

    1. row-level constraints, required columns first, which also set a ``reject_reason``;
    2. foreign keys to other tables, which also set a ``reject_reason``;
    3. self-referencing foreign keys, as described in `propagate_rejections`;
    4. ``repeated_key``, if an existing or earlier appended row has the same primary or unique key.

    Rejected rows do not reserve their keys, and keys containing a null are never duplicates. A
    rejected row's ``cause`` is the load and id of the row where the rejection originated: its own,
    unless its parent was rejected.
    """
    offered = Selection.of(
        inserts_df.withColumn(LOAD, F.lit("")), *_get_lookup_columns(spec)
    )
    return _judge(offered, spec, stored, parents, refused_before=None).drop(LOAD)


def _get_unprocessed_rows(
    inserts_df: DataFrame,
    spec: TableSpec,
    load: str,
    known: DataFrame | None,
    load_time: datetime,
) -> Selection:
    """Deduplicate a load and exclude rows already recorded in the ``known`` ledger entries."""
    # Exclude defaults from the fingerprint, since the load time differs between attempts.
    input_cols = [F.col(name) for name in spec.columns if name in inserts_df.columns]
    fingerprint = F.xxhash64(*input_cols, *(column.isNull() for column in input_cols))
    is_consistent = F.min(fingerprint) == F.max(fingerprint)
    df = (
        apply_defaults(inserts_df, spec, load_time, beside=[ROW_ID])
        .groupBy(F.lit(load).alias(LOAD), ROW_ID)
        .agg(
            *(F.first(name).alias(name) for name in spec.columns),
            F.when(is_consistent & F.col(ROW_ID).isNotNull(), F.min(fingerprint)).alias(
                FINGERPRINT
            ),
        )
    )
    if known is not None:
        is_unchanged = F.col("_known").eqNullSafe(F.col(FINGERPRINT))
        is_processed = F.col("_known").isNotNull()
        df = df.join(
            known.select(ROW_ID, F.col(FINGERPRINT).alias("_known")), ROW_ID, "left"
        )
        fingerprint_if_new = F.when(~is_processed, F.col(FINGERPRINT))
        df = (
            df.filter(~(is_processed & is_unchanged))
            .withColumn(FINGERPRINT, fingerprint_if_new)
            .drop("_known")
        )
    flagged_df = df.withColumn("_conflicts", F.col(FINGERPRINT).isNull().cast("int"))
    offered = Selection.of(flagged_df, "_conflicts", *_get_lookup_columns(spec))
    if offered.count and any(offered.spans["_conflicts"]):
        row_id = offered.rows.filter("_conflicts = 1").first()[ROW_ID]
        reason = (
            "a row without an id"
            if row_id is None
            else f"different rows of id {row_id}"
        )
        raise ConflictingLoadError(f"Load {load} of {spec.name} has {reason}")
    return Selection(offered.rows.drop("_conflicts"), offered.count, offered.spans)


def _judge(
    offered: Selection,
    spec: TableSpec,
    stored: DataFrame,
    parents: TableProvider,
    refused_before: DataFrame | None,
) -> DataFrame:
    self_fks = [rule for rule in spec.rules(ForeignKey) if rule.parent == spec.name]
    external_fks = [rule for rule in spec.rules(ForeignKey) if rule not in self_fks]
    row_rules = [rule for rule in spec.constraints if isinstance(rule, RowRule)]
    rules = [
        *sorted(row_rules, key=lambda rule: not isinstance(rule, Required)),
        *external_fks,
    ]
    checked_df, conflicts_df = run_concurrently(
        stored.sparkSession,
        partial(judge_rows, offered.rows, rules, parents, narrow=offered.matching),
        partial(_find_conflicting_keys, offered, stored, _get_enforced_keys(spec)),
    )
    rejections = (
        first_matching_label({rule.refusal: F.col(REJECT_REASON) == rule.reason})
        for rule in rules
    )
    checked_df = checked_df.withColumn(
        OUTCOME, F.coalesce(*rejections, first_matching_label({}))
    )

    def enforce_uniqueness(rows: DataFrame) -> DataFrame:
        return (
            rows
            if conflicts_df is None
            else _reject_duplicates(rows, _get_enforced_keys(spec), conflicts_df)
        )

    if self_fks:
        outcomes_df = propagate_rejections(
            checked_df, self_fks, stored, refused_before, enforce_uniqueness
        )
    else:
        outcomes_df = enforce_uniqueness(
            checked_df.withColumn(CAUSE, build_self_cause())
        )
    cause = F.when(F.col(OUTCOME).isNotNull(), F.col(CAUSE))
    return outcomes_df.withColumns(
        {CAUSE: cause, OUTCOME: F.coalesce(OUTCOME, F.lit(APPENDED))}
    )


def _get_enforced_keys(spec: TableSpec) -> list[tuple[str, ...]]:
    keys = [spec.key, *(rule.columns for rule in spec.rules(Unique))]
    return [key for key in keys if spec.serial not in key]


def _get_lookup_columns(spec: TableSpec) -> list[str]:
    fk_columns = (rule.column for rule in spec.rules(ForeignKey))
    return [*(key[0] for key in _get_enforced_keys(spec)), *fk_columns]


def _build_key_claims(rows: DataFrame, key: Sequence[str], *beside: str) -> DataFrame:
    """Serialize each non-null key value into a ``claim`` that cannot collide with another key's."""
    claim = F.to_json(
        F.struct(*(F.col(name).cast("string").alias(name) for name in key))
    )
    return rows.dropna(subset=list(key)).select(*beside, claim.alias("claim"))


def _find_conflicting_keys(
    offered: Selection, stored: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame | None:
    """Return each ``claim`` duplicated in the input or already stored (``is_taken``), or None."""

    def find_conflicts(key: Sequence[str]) -> DataFrame:
        existing_df = offered.matching(stored.select(*key), *key).withColumn(
            "_held", F.lit(True)
        )
        grouped = union_by_name([offered.rows.select(*key), existing_df]).groupBy(*key)
        counts_df = grouped.agg(
            F.count("*").alias("_uses"), (F.count("_held") > 0).alias("is_taken")
        )
        return _build_key_claims(counts_df.filter("_uses > 1"), key, "is_taken")

    claims_df, count = (
        materialize_counted(union_by_name(map(find_conflicts, keys)))
        if keys
        else (None, 0)
    )
    return claims_df if count else None


def _reject_duplicates(
    rows: DataFrame, keys: Sequence[Sequence[str]], conflicts_df: DataFrame
) -> DataFrame:
    """Reject duplicate keys, treating each row without an outcome as a batch claiming its keys."""
    claims_df = union_by_name(
        _build_key_claims(rows.filter(F.col(OUTCOME).isNull()), key, ROW_ID)
        for key in keys
    )
    claims_df = claims_df.join(conflicts_df, "claim", "left_semi")
    existing_df = conflicts_df.filter("is_taken")
    if isinstance(rows.schema[ROW_ID].dataType, IntegralType):
        duplicates_df = find_rejected_batches(claims_df, ROW_ID, ["claim"], existing_df)
    else:
        insert_order_df = add_row_numbers(
            claims_df.select(ROW_ID).distinct(), [ROW_ID], "turn"
        )
        rejected_df = find_rejected_batches(
            claims_df.join(insert_order_df, ROW_ID), "turn", ["claim"], existing_df
        )
        duplicates_df = insert_order_df.join(rejected_df, "turn").select(ROW_ID)
    flagged_df = rows.join(
        duplicates_df.withColumn("_repeats", F.lit(REPEATED_KEY)), ROW_ID, "left"
    )
    return materialize(
        flagged_df.withColumn(OUTCOME, F.coalesce(OUTCOME, "_repeats")).drop("_repeats")
    )
