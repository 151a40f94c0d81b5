"""Helpers for building small input datasets and comparing results against DuckDB."""

import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.catalog import CATALOG, YEN

# Maps each catalog type to its Arrow type and the default for columns omitted from a test row.
TYPES = {
    "bigint": (pa.int64(), 1),
    "int": (pa.int32(), 1),
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), False),
    "date": (pa.date32(), date(2025, 5, 1)),
    "timestamp_ntz": (pa.timestamp("us"), datetime(2025, 5, 1)),
    YEN: (pa.decimal128(10, 0), Decimal(100)),
}
DEFAULT_NULL_COLUMNS = {
    *(
        "parent_id",
        "move_to_id",
        "manager_id",
        "cert_code",
        "parent_value",
        "replaced_by",
    ),
    *(
        "first_choice",
        "second_choice",
        "third_choice",
        "tag_list",
        "comment_text",
        "score",
    ),
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the catalog schema, filling omitted columns with defaults."""
    columns = {}
    for column, data_type in CATALOG[table_name].columns.items():
        arrow_type, default = TYPES[data_type]
        default = None if column in DEFAULT_NULL_COLUMNS else default
        columns[column] = pa.array(
            [row.get(column, default) for row in rows], arrow_type
        )
    assert all(
        set(row) <= set(columns) for row in rows
    ), f"unknown column in {table_name}"
    return pa.table(columns)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write each table as a single Parquet file and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append the rows as a new Parquet file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(file)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(result: DataFrame | pa.Table | Sequence[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to 12 significant digits."""
    rows = (
        collect_tuples(result) if isinstance(result, DataFrame | pa.Table) else result
    )
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the reference query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:3]}, lacking {list(missing)[:3]}"


def executed_plan(result: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive (AQE) physical plan as a string."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def inject_failure_at_call(
    monkeypatch, target: object, name: str, call: int = 1, after: bool = False
) -> None:
    """Patch a function to raise `Stop` on its ``call``-th call, before or ``after`` it runs."""
    original = getattr(target, name)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, name, call_or_fail)
