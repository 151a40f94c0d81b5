"""Normalized schema design: assign columns to tables based on functional dependencies."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from tablewright.operators.dependencies import (
    Columns,
    Dependency,
    compute_attribute_closure,
)


@dataclass(frozen=True)
class Relation:
    """A table in a design, whose ``key`` functionally determines its ``attributes``."""

    name: str
    key: Columns
    attributes: Columns = ()

    @property
    def columns(self) -> Columns:
        return self.key + self.attributes


Design = Sequence[Relation]


def get_declared_dependencies(design: Design) -> list[Dependency]:
    return [
        Dependency(table.key, column) for table in design for column in table.attributes
    ]


def get_parent_tables(table: Relation, design: Design) -> Iterator[Relation]:
    """Yield the other tables whose key columns are all present in ``table``."""
    return (
        other
        for other in design
        if other != table and set(other.key) <= set(table.columns)
    )


def synthesize_design(
    columns: Sequence[str], dependencies: Sequence[Dependency]
) -> list[Relation]:
    """Synthesize a lossless third normal form design from minimal dependencies (Bernstein, 1976).

    The first table contains a candidate key of the input, and every column is reachable from it
    through foreign keys. If columns determine each other, the first in ``columns`` is the key.
    """
    cover = _minimal_cover(columns, dependencies)
    design: list[Relation] = []
    for key in dict.fromkeys(d.determinant for d in cover):
        attributes = tuple(d.dependent for d in cover if d.determinant == key)
        design.append(Relation(_table_name(key), key, attributes))
    for table in reversed(list(design)):
        if any(
            other != table and set(table.columns) <= set(other.columns)
            for other in design
        ):
            design.remove(table)

    declared_dependencies = get_declared_dependencies(design)
    key = tuple(columns)
    for column in reversed(columns):
        reduced_key = tuple(other for other in key if other != column)
        if column in compute_attribute_closure(reduced_key, declared_dependencies):
            key = reduced_key
    root = next((table for table in design if set(key) <= set(table.columns)), None)
    root = root or Relation(_table_name(key), key)
    return [root, *(table for table in design if table != root)]


def remove_redundant_tables(design: Design) -> list[Relation]:
    """Remove tables that are not needed for a lossless join, widest key first.

    Such a table only records a dependency spanning several other tables, which is typical of
    spurious dependencies. It eliminates no redundancy, and the rest stay in third normal form.
    """
    root, *retained = design
    columns = compute_attribute_closure(root.columns, get_declared_dependencies(design))
    for table in reversed(sorted(retained, key=lambda table: len(table.key))):
        others = [other for other in retained if other != table]
        if (
            compute_attribute_closure(root.columns, get_declared_dependencies(others))
            == columns
        ):
            retained = others
    return [root, *retained]


def _minimal_cover(
    columns: Sequence[str], dependencies: Sequence[Dependency]
) -> list[Dependency]:
    """Drop dependencies implied by the others, widest first, then in reverse column order."""

    def sort_key(d: Dependency) -> tuple:
        return (
            len(d.determinant),
            *map(columns.index, d.determinant),
            columns.index(d.dependent),
        )

    cover = sorted(set(dependencies), key=sort_key)
    for candidate in reversed(list(cover)):
        others = [d for d in cover if d != candidate]
        if candidate.dependent in compute_attribute_closure(
            candidate.determinant, others
        ):
            cover = others
    return cover


def _table_name(key: Columns) -> str:
    return "by_" + "_and_".join(key)
