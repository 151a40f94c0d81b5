"""Table specs: columns, primary key, defaults and data quality rules.

Parquet enforces none of these, so loads and audits validate the data against the specs.
Conditions are SQL strings, so specs can be defined before a Spark session exists.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import is_number_list

# Sentinel for columns that default to the batch load timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class RowRule(ABC):
    """A row-level validation rule on one column, applied to rows matching ``where``.

    ``refusal`` is the rejection code for an insert that violates the rule.
    """

    column: str
    where: str | None = field(default=None, kw_only=True)
    refusal: str = field(default="invalid_value", kw_only=True)

    @property
    @abstractmethod
    def reason(self) -> str:
        """The error message for a row that violates the rule."""

    @abstractmethod
    def _offends(self, value: Column) -> Column: ...

    def is_broken(self) -> Column:
        """Return a predicate that is true for violating rows and false or null otherwise."""
        is_invalid = self._offends(F.col(self.column))
        return F.expr(self.where) & is_invalid if self.where else is_invalid


@dataclass(frozen=True)
class Required(RowRule):
    """The column must not be null. Empty strings are allowed."""

    refusal: str = field(default="missing_value", kw_only=True)

    @property
    def reason(self) -> str:
        return f"{self.column} is missing"

    def _offends(self, value: Column) -> Column:
        return value.isNull()


@dataclass(frozen=True)
class MaxLength(RowRule):
    """The string must have at most ``limit`` code points."""

    limit: int

    @property
    def reason(self) -> str:
        return f"{self.column} is longer than {self.limit}"

    def _offends(self, value: Column) -> Column:
        return F.length(value) > self.limit


@dataclass(frozen=True)
class IntegerList(RowRule):
    """The string must be a comma-separated list of numbers of up to ``precision`` digits each."""

    precision: int

    @property
    def reason(self) -> str:
        return (
            f"{self.column} is not a list of numbers of up to {self.precision} digits"
        )

    def _offends(self, value: Column) -> Column:
        return ~is_number_list(value, self.precision)


@dataclass(frozen=True)
class Between(RowRule):
    """The value must be from ``low`` to ``high`` inclusive. ``meaning`` labels it in messages."""

    low: int
    high: int
    meaning: str

    @property
    def reason(self) -> str:
        return f"{self.meaning} is outside {self.low} to {self.high}"

    def _offends(self, value: Column) -> Column:
        return ~value.between(self.low, self.high)


@dataclass(frozen=True)
class OneOf(RowRule):
    """The value must be one of ``allowed``."""

    allowed: tuple[str, ...]

    @property
    def reason(self) -> str:
        return f"{self.column} is not one of {', '.join(self.allowed)}"

    def _offends(self, value: Column) -> Column:
        return ~value.isin(*self.allowed)


@dataclass(frozen=True)
class ForeignKey:
    """Non-null values must reference a row in ``parent`` that matches ``parent_where``."""

    column: str
    parent: str
    parent_column: str
    parent_where: str | None = None
    refusal: str = "unknown_parent"

    @property
    def reason(self) -> str:
        return f"{self.column} is not in {self.parent}"


@dataclass(frozen=True)
class Unique:
    """Rows must be unique on ``columns``. Rows with a null in any of them are exempt."""

    columns: tuple[str, ...]


Rule = RowRule | ForeignKey | Unique
R = TypeVar("R", bound=Rule)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, defaults and data quality rules.

    Loads reject rows that violate ``constraints``. ``expectations`` are soft rules: audits report
    violations, but loads accept the rows. Validated inserts also enforce foreign key and unique
    expectations, and assign sequential IDs to appended rows in the ``serial`` column, if set.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    constraints: tuple[RowRule | ForeignKey, ...] = ()
    expectations: tuple[Rule, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    serial: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def rules(self, *rule_types: type[R]) -> list[R]:
        """Return the constraints and expectations of the given types."""
        return [
            rule
            for rule in self.constraints + self.expectations
            if isinstance(rule, rule_types)
        ]
