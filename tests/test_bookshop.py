import pytest

from tablewright.operators.design import Relation
from tablewright.operators.normalize import rejoin_tables
from tablewright.operators.validation import IntegrityError
from tablewright.plans.bookshop import normalization, sql, unpacking
from tablewright.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_records,
    run_sql,
    collect_tuples,
    write_tables,
)


def get_described_relations(description_df) -> list[Relation]:
    """Return a relation per stored table except `exceptions`, with the line-grain table first."""
    tables = (
        description_df.filter("table_name <> 'exceptions'")
        .orderBy("table_no")
        .collect()
    )
    return [
        Relation(
            table.table_name,
            tuple(table.key_columns.split(",")),
            tuple(filter(None, table.other_columns.split(","))),
        )
        for table in tables
    ]


def test_malformed_orders_are_quarantined_with_reject_reason(spark, tmp_path, output):
    # The malformed lists are synthetic test data.
    raw_orders = make_records(
        "order_id book_ids book_prices",
        ("sound", "T1", " 05"),
        ("ragged", "T1,T2", "5,6"),
        ("nameless", " ", "5"),
        ("priceless", "T1", "５"),
    )
    data_dir = write_tables(tmp_path, book_orders_raw=raw_orders)
    lines_df = unpacking.explode_book_orders(spark, data_dir, output)
    rejected_df = Warehouse(spark, output)["book_orders_raw_rejected"]
    assert collect_tuples(lines_df.select("order_id", "book_price")) == [("sound", 5)]
    assert dict(collect_tuples(rejected_df.select("order_id", "reject_reason"))) == {
        "ragged": "the lists differ in length",
        "nameless": "a book id is empty",
        "priceless": "book_prices is not a list of numbers of up to 9 digits",
    }


def test_normalization_rerun_overwrites_tables_and_reports_conflicts(
    spark, sample, odd, output
):
    normalization.normalize_book_orders(spark, sample, output)
    normalized_df = normalization.normalize_book_orders(spark, odd, output)
    assert_matches_sql(normalized_df, odd, sql.NORMALIZED_BOOK_ORDERS)
    assert_matches_sql(
        Warehouse(spark, output)["conflicts"], odd, sql.BROKEN_DEPENDENCIES
    )


def test_tables_with_key_violations_are_not_published(spark, odd, output, monkeypatch):
    def normalize_keeping_conflicts(lines_df, design, recency):
        return {
            table.name: lines_df.select(*table.columns).distinct() for table in design
        }

    monkeypatch.setattr(normalization, "normalize_3nf", normalize_keeping_conflicts)
    with pytest.raises(IntegrityError):
        normalization.normalize_book_orders(spark, odd, output)
    assert not Warehouse(spark, output).tables


def test_customer_extraction_preserves_all_rows(spark, odd, output):
    normalization.extract_book_customers(spark, odd, output)
    warehouse = Warehouse(spark, output)
    raw_df = unpacking.read_raw_orders(spark, odd)
    rejoined = to_multiset(
        warehouse["orders"]
        .join(warehouse["customers"], "customer_id")
        .select(raw_df.columns)
    )
    quarantined = to_multiset(
        warehouse["book_orders_raw_rejected"].select(raw_df.columns)
    )
    assert rejoined and quarantined
    assert rejoined + quarantined == to_multiset(raw_df)


@pytest.mark.parametrize(
    ("tables", "tolerance"),
    [("sample", 0.05), ("sample", 0), ("odd", 0.2), ("empty", 0.05)],
)
def test_synthesized_tables_and_exceptions_reconstruct_order_lines(
    spark, request, output, tables, tolerance
):
    data_dir = request.getfixturevalue(tables)
    description_df = normalization.synthesize_normal_form(
        spark, data_dir, output, tolerance
    )
    design = get_described_relations(description_df)
    warehouse = Warehouse(spark, output)
    lines = run_sql(data_dir, sql.DISTINCT_BOOK_LINES)
    exceptions = to_multiset(warehouse["exceptions"].select(lines.column_names))
    assert to_multiset(
        rejoin_tables(warehouse, design).select(lines.column_names)
    ) + exceptions == to_multiset(lines)
    if not tolerance:
        assert not exceptions
    elif tables == "sample":
        assert {t.columns for t in design} == {t.columns for t in unpacking.DESIGN}


def test_surrogate_keys_are_stable_across_reruns(spark, odd, output):
    first_run = to_multiset(normalization.assign_surrogate_keys(spark, odd, output))
    assert (
        to_multiset(normalization.assign_surrogate_keys(spark, odd, output))
        == first_run
    )
