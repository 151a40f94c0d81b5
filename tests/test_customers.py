"""Tests for cleansing and merging customer master data. All names and addresses are fictional."""

from tablewright.plans.quality import consolidation, customers
from tablewright.sources.warehouse import Warehouse
from tests.support import to_multiset, make_records, write_tables


def test_cleansing_maps_duplicate_ids_to_survivor_and_is_idempotent(
    spark, tmp_path, output
):
    accounts = make_records(
        "customer_id customer_name email prefecture",
        (5, "Ann", "ann@shop.example", None),
        (3, " Ann", "ANN@shop.example\t", " "),
        (4, "Ann", "ann@shop.example", "North"),
        (8, "Bo", " ", "North"),
        (9, "Bo", "", "North"),
    )
    data_dir = write_tables(tmp_path, shop_customers=accounts)
    master_df = customers.cleanse_customers(spark, data_dir, output)
    assert to_multiset(master_df.select("customer_id", "merged_rows")) == to_multiset(
        [(3, 2), (4, 1), (8, 1), (9, 1)]
    )
    assert to_multiset(Warehouse(spark, output)["customer_id_map"]) == to_multiset(
        [(5, 3)]
    )
    rerun_df = customers.cleanse_customers(spark, output)
    assert to_multiset(rerun_df.drop("merged_rows")) == to_multiset(
        master_df.drop("merged_rows")
    )


def test_merge_matches_accounts_by_email_and_quarantines_blank_emails(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        shop_customers=make_records(
            "customer_id email", (1, "Ann@shop.example"), (2, " ")
        ),
        book_orders_raw=make_records(
            "customer_id customer_email", *[("R1", "ann@shop.example ")] * 2, ("R2", "")
        ),
    )
    customers.merge_customer_masters(spark, data_dir, output)
    warehouse = Warehouse(spark, output)
    assert to_multiset(warehouse["customer_accounts"]) == to_multiset(
        [("shop", "1", "ann@shop.example"), ("bookshop", "R1", "ann@shop.example")]
    )
    assert to_multiset(
        warehouse["shop_customers_rejected"].select("customer_id")
    ) == to_multiset([(2,)])
    assert to_multiset(
        warehouse["book_orders_raw_rejected"].select("customer_id")
    ) == to_multiset([("R2",)])


def test_accounts_transitively_linked_by_email_share_master_record(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        shop_customers=make_records(
            "customer_id email", (10, "A@x"), (9, "b@x\t"), (3, " ")
        ),
        shop_orders=make_records("order_id customer_id", (1, 10), (2, 3), (3, 404)),
        book_orders_raw=make_records(
            "order_id customer_id customer_email",
            ("o1", "c", "a@x"),
            ("o1", "c", "B@x"),
            ("o2", "e", "d@x"),
            ("o3", "d", "d@x"),
            ("o4", "10", ""),
        ),
    )
    assert to_multiset(
        consolidation.consolidate_customer_orders(spark, data_dir, output)
    ) == to_multiset(
        [
            ("shop", "1", "10", "shop", "9"),
            ("shop", "2", "3", "shop", "3"),
            ("shop", "3", "404", None, None),
            ("bookshop", "o1", "c", "shop", "9"),
            ("bookshop", "o2", "e", "bookshop", "d"),
            ("bookshop", "o3", "d", "bookshop", "d"),
            ("bookshop", "o4", "10", "bookshop", "10"),
        ]
    )
    assert Warehouse(spark, output)["book_orders_raw"].count() == 5
