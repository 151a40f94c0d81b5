from random import Random

from tablewright.operators.inserts import validate_inserts
from tablewright.plans.quality import sql
from tablewright.plans.quality.inserts import append_checked_rows
from tablewright.sources.reading import create_inline_table
from tablewright.sources.spec import Between, ForeignKey, Required, TableSpec, Unique
from tablewright.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_records,
    collect_tuples,
    write_tables,
)

SEATS = TableSpec(
    name="seats",
    columns={"ticket": "bigint", "seat": "bigint", "hall": "bigint"},
    key=("ticket",),
    constraints=(
        ForeignKey("hall", "halls", "hall"),
        Between("seat", 0, 60, "seat"),
        Required("ticket"),
    ),
    expectations=(Unique(("seat", "hall")),),
)


def test_inserts_with_two_unique_keys_match_sequential_validation(spark):
    rng = Random(0)
    existing_rows = [(1, 1, 1), (2, None, 1)]
    values = [None, *range(64)]
    inserts = [
        (n, *rng.choices(values, k=2), rng.choice([1] * 9 + [2])) for n in range(150)
    ]
    table_rows, expected = list(existing_rows), []
    for row_id, ticket, seat, hall in inserts:
        if ticket is None:
            outcome = "missing_value"
        elif (seat or 0) > 60:
            outcome = "invalid_value"
        elif hall != 1:
            outcome = "unknown_parent"
        elif any(
            ticket == row[0] or (seat is not None and seat == row[1])
            for row in table_rows
        ):
            outcome = "repeated_key"
        else:
            outcome = "appended"
            table_rows.append((ticket, seat, hall))
        expected.append((row_id, outcome))
    validated_df = validate_inserts(
        create_inline_table(spark, inserts, f"row_id bigint, {SEATS.schema}"),
        SEATS,
        create_inline_table(spark, existing_rows, SEATS.schema),
        {"halls": create_inline_table(spark, [(1,), (1,)], "hall bigint")},
    )
    assert len(set(dict(expected).values())) == 5
    assert to_multiset(validated_df.select("row_id", "outcome")) == to_multiset(
        expected
    )


def test_appended_order_satisfies_foreign_key_and_rerun_is_idempotent(
    spark, tmp_path, output
):
    change_feed = make_records(
        "change_id entity change_op order_id customer_id order_item_id",
        (1, "line", "insert", 2, 1, 5),
        (2, "order", "insert", 2, 9, None),
        *[(3, "order", "insert", 2, 1, None)] * 2,
        (4, "order", "insert", 1, 1, None),
        (5, "line", "insert", 3, 1, None),
        (6, "line", "insert", 1, 1, 5),
    )
    data_dir = write_tables(
        tmp_path,
        **dict.fromkeys(["shop_orders", "shop_order_items", "shop_customers"], [{}]),
        **dict.fromkeys(["shop_products", "courses"], [{}]),
        enrollments=make_records(
            "shard_year enrollment_id user_id", (2024, 1, 1), (2025, 1, 1), (2025, 2, 2)
        ),
        order_changes=change_feed,
    )
    outcomes_df = append_checked_rows(spark, data_dir, output)
    assert sorted(collect_tuples(outcomes_df)) == [
        ("enrollments", 1, "repeated_key"),
        ("enrollments", 2, "appended"),
        ("shop_order_items", 1, "appended"),
        ("shop_order_items", 5, "missing_value"),
        ("shop_order_items", 6, "repeated_key"),
        ("shop_orders", 2, "unknown_parent"),
        ("shop_orders", 3, "appended"),
        ("shop_orders", 4, "repeated_key"),
    ]
    warehouse = Warehouse(spark, output)
    lines_df = warehouse["shop_order_items"].select("order_item_id", "order_id")
    assert to_multiset(lines_df) == to_multiset([(1, 1), (5, 2)])
    assert warehouse["shop_orders_inserts_rejected"].count() == 2
    assert_matches_sql(
        append_checked_rows(spark, data_dir, output), data_dir, sql.INSERT_OUTCOMES
    )
    assert Warehouse(spark, output).version == warehouse.version
