"""Validate rows against table constraints and quarantine rejected rows with a reason."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.concurrency import run_concurrently
from tablewright.functions.conditions import first_matching_label
from tablewright.operators.reduction import Selection
from tablewright.scratch import materialize_counted
from tablewright.sources.reading import TableProvider
from tablewright.sources.spec import ForeignKey, RowRule
from tablewright.sources.warehouse import Transaction

REJECT_REASON = "reject_reason"


class IntegrityError(Exception):
    """Raised when a job's output fails an integrity check and is not committed."""


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores rejected rows for ``table``."""
    return f"{table}_rejected"


def get_parent_keys(foreign_key: ForeignKey, parents: TableProvider) -> DataFrame:
    """Return the valid values of a foreign key, aliased to the referencing column's name."""
    parent_df = parents[foreign_key.parent]
    if foreign_key.parent_where:
        parent_df = parent_df.filter(foreign_key.parent_where)
    return parent_df.select(F.col(foreign_key.parent_column).alias(foreign_key.column))


def judge_rows(
    rows: DataFrame,
    rules: Sequence[RowRule | ForeignKey],
    parents: TableProvider | None = None,
    narrow: Callable[[DataFrame, str], DataFrame] = lambda keys, column: keys,
) -> DataFrame:
    """Add ``reject_reason`` with the first rule each row violates, or null if the row is valid.

    ``parents`` provides the tables referenced by foreign keys. Orphan keys are computed eagerly
    from the key columns alone. There are usually few, in which case ``rows`` needs no shuffle.
    For a small batch, ``narrow`` filters the parent keys to those the batch references.
    """

    def find_orphan_keys(rule: ForeignKey) -> DataFrame:
        child_keys = rows.select(rule.column).dropna().distinct()
        parent_keys = narrow(get_parent_keys(rule, parents), rule.column)
        orphans, count = materialize_counted(
            child_keys.join(parent_keys, rule.column, "left_anti")
        )
        return orphans if count else orphans.limit(0)

    foreign_keys = [rule for rule in rules if isinstance(rule, ForeignKey)]
    tasks = (partial(find_orphan_keys, rule) for rule in foreign_keys)
    orphan_keys = dict(zip(foreign_keys, run_concurrently(rows.sparkSession, *tasks)))
    flagged_df, conditions = rows, {}
    for index, rule in enumerate(rules):
        if isinstance(rule, ForeignKey):
            flag_col = f"_unknown_{index}"
            flagged_df = flagged_df.join(
                orphan_keys[rule].withColumn(flag_col, F.lit(True)), rule.column, "left"
            )
            condition = F.col(flag_col)
        else:
            condition = rule.is_broken()
        conditions[rule.reason] = conditions.get(rule.reason, F.lit(False)) | condition
    return flagged_df.select(
        *rows.columns, first_matching_label(conditions).alias(REJECT_REASON)
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REJECT_REASON).isNotNull())


def write_with_quarantine(
    draft: Transaction, table: str, validated_df: DataFrame
) -> None:
    """Overwrite a table with accepted rows and its quarantine table with rejected rows, in one pass."""
    quarantine_table = get_quarantine_table_name(table)
    target_table = F.when(F.col(REJECT_REASON).isNull(), table).otherwise(
        quarantine_table
    )
    columns = {
        table: validated_df.drop(REJECT_REASON).columns,
        quarantine_table: validated_df.columns,
    }
    draft.replace_routed(table, validated_df, target_table, columns)


def quarantine_new(
    draft: Transaction, table: str, refused: DataFrame, key: str
) -> None:
    """Append rejected rows to the quarantine table, deduplicating by ``key`` within and across batches."""
    quarantine_table = get_quarantine_table_name(table)
    refused = refused.dropDuplicates([key])
    if quarantine_table not in draft:
        draft.replace(quarantine_table, refused)
    elif (batch := Selection.of(refused, key)).count:
        existing_keys = batch.matching(draft[quarantine_table].select(key), key)
        draft.append(quarantine_table, batch.rows.join(existing_keys, key, "left_anti"))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `IntegrityError` with an example row if ``violations`` is not empty."""
    example = violations.first()
    if example is not None:
        raise IntegrityError(f"{message}, for example {example.asDict()}")
