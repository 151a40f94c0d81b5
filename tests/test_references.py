import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.cli import main
from tablewright.plans.quality.references import discover_references
from tablewright.sources.catalog import CATALOG
from tablewright.sources.spec import ForeignKey
from tests.support import to_multiset, collect_tuples


def test_declared_foreign_keys_are_discovered_from_data(spark, larger_sample):
    discovered = {
        row[:2] for row in collect_tuples(discover_references(spark, larger_sample))
    }
    assert ("employees.dept_code", "shared_codes.department") in discovered
    for spec in CATALOG.values():
        for foreign_key in spec.rules(ForeignKey):
            declared = (
                f"{spec.name}.{foreign_key.column}",
                f"{foreign_key.parent}.{foreign_key.parent_column}",
            )
            assert foreign_key.parent_where or declared in discovered


def test_discovers_references_in_undeclared_tables_with_orphan_rate_at_tolerance(
    spark, tmp_path, output
):
    tables = {
        "pets": {
            "value": [1] * 7 + [2, 2, 9, None],
            "stray": [1] * 9 + [8, 9],
            "kind": [""] * 9 + ["a long remark", None],
            "unused": pa.nulls(11, pa.int64()),
        },
        "codes": {
            "number": [1, 2, 3, 3],
            "code": ["", "a", "", None],
            "list": list("xxyy"),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    options = "--tables pets codes --targets codes.number codes.code/list --tolerance 0.1".split()
    main(
        [
            "discover_references",
            "--data-dir",
            str(tmp_path),
            "--save-to",
            output,
            *options,
        ]
    )
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        [
            ("pets.value", "codes.number", 10, 1, 3, 2),
            ("pets.kind", "codes.x", 10, 1, 2, 1),
            ("pets.kind", "codes.y", 10, 1, 1, 1),
            ("codes.code", "codes.x", 3, 0, 2, 2),
        ]
    )


def test_tolerance_of_one_is_rejected(spark, empty):
    with pytest.raises(ValueError, match="tolerance"):
        discover_references(spark, empty, tolerance=1)
