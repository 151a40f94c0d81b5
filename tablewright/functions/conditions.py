"""Helpers for combining predicates and building CASE WHEN labels."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def null_as_false(condition: Column) -> Column:
    """Treat a null condition as false, so that filtering on its negation keeps those rows."""
    return condition.eqNullSafe(True)


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    labels = (F.when(condition, label) for label, condition in cases.items())
    return F.coalesce(*labels, F.lit(None).cast("string"))


def case_mapping(value: Column, groups: Mapping[str, Sequence[object]]) -> Column:
    """Return the label of the first group containing ``value``, or null if there is none."""
    return first_matching_label(
        {label: value.isin(*members) for label, members in groups.items()}
    )
