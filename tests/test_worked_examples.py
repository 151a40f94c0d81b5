"""Test jobs on small synthetic datasets against manually calculated results.

Omitted columns default to 1, "x", false, 100 yen or 2025-05-01, or to null if they are optional.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright.plans.bookshop import dependencies
from tablewright.plans.categories import adjacency, closure
from tablewright.plans.courses import repair, reports
from tablewright.plans.personnel import divisions, org_chart, transfers
from tablewright.plans.quality import audits
from tablewright.plans.shop import deletion, orders, products
from tablewright.plans.tuning import statistics
from tablewright.sources.catalog import CATALOG
from tests.support import to_multiset, make_records, collect_tuples, write_tables

MAY = datetime(2025, 5, 1)
# Book b1 has two prices.
BOOK_ORDERS = make_records(
    "order_id book_ids book_titles book_prices publisher_codes publisher_names",
    ("o1", "b1,b2", "t1,t2", "10,20", "p,p", "P,P"),
    ("o2", "b1", "t1", "11", "p", "P"),
    ("o2", "b1", "t1", "11", "p", "P"),
    ("o3", "b2", "t2", "20", "p", "P"),
)
COURSE_TABLES = {
    "courses": make_records(
        "course_id tag_list price", (1, "a, b,a,", 300), (2, "b", 500)
    ),
    "enrollments": make_records(
        "enrollment_id shard_year user_id course_id progress_pct score",
        (1, 2024, 7, 1, 10, 80),
        (1, 2025, 7, 1, 20, 4),
        (2, 2025, 8, 9, 30, 5),
    ),
    "reviews": make_records(
        "review_id user_id course_id rating",
        *[(3, 7, 1, 5)] * 2,
        (2, 7, 1, 9),
        (4, None, 1, 2),
        (5, 6, 2, None),
    ),
    "shared_codes": make_records(
        "code_type code_value code_name",
        ("course_category", "x", "X"),
        ("course_category", "y", "Y"),
    ),
}
STAFF_TABLES = {
    "employees": make_records(
        "emp_id emp_name dept_code manager_id first_choice second_choice",
        ("a", "Ann", "D1", None, "D2", "D2"),
        ("c", "Cy", "D1", "a", None, "D1"),
        ("b", "Bo", "D9", "a", "D2", None),
        ("d", "Di", "D2", "z", None, None),
    ),
    "shared_codes": make_records(
        "code_type code_value code_name parent_value",
        ("department", "D1", "One", "V1"),
        ("department", "D2", "Two", "V9"),
        ("division", "V1", "North", None),
        ("division", "D9", "South", None),
    ),
}
TREE = make_records(
    "category_id parent_id", (1, None), (2, 1), (3, 1), (4, 4), (5, 4), (6, 99), (7, 6)
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, with all other tables empty."""
    return lambda job, **tables: job(
        spark,
        write_tables(tmp_path / job.__name__, **dict.fromkeys(CATALOG, []) | tables),
    )


def test_key_audits_report_primary_and_unique_key_violations(run):
    assert to_multiset(
        run(audits.audit_primary_keys, book_orders_raw=BOOK_ORDERS, **COURSE_TABLES)
    ) == to_multiset(
        [
            ("book_orders_raw.order_id", "o2", 2),
            ("enrollments.enrollment_id", "1", 2),
            ("reviews.review_id", "3", 2),
            ("reviews.user_id,course_id", "7,1", 3),
            ("reviews.user_id,course_id", "NULL,1", 1),
        ]
    )
    customers = make_records("customer_id email", (1, "a"), (2, "a"), (3, "A"))
    assert to_multiset(
        run(audits.audit_unique_keys, shop_customers=customers, **COURSE_TABLES)
    ) == to_multiset(
        [
            ("shop_customers.email", "a", 2),
            ("enrollments.user_id,course_id", "7,1", 2),
            ("reviews.user_id,course_id", "7,1", 2),
        ]
    )


def test_required_value_audit_reports_nulls(run):
    changes = make_records(
        "change_id entity change_op quantity",
        (1, "line", "delete", None),
        (2, "order", "insert", None),
        *[(3, "line", "update", None)] * 2,
    )
    assert to_multiset(
        run(audits.audit_required_values, order_changes=changes, **COURSE_TABLES)
    ) == to_multiset(
        [
            ("reviews.user_id", "4", 1),
            ("reviews.rating", "5", 1),
            ("order_changes.quantity", "3", 2),
        ]
    )


def test_foreign_key_audit_reports_orphaned_references(run):
    violations_df = run(
        audits.audit_foreign_keys,
        shop_categories=TREE,
        shop_orders=[{}, {}],
        **STAFF_TABLES,
    )
    assert to_multiset(violations_df) == to_multiset(
        [
            ("shop_categories.parent_id", "99", 1),
            ("shop_orders.customer_id", "1", 2),
            ("employees.manager_id", "z", 1),
            ("employees.dept_code", "D9", 1),
        ]
    )


def test_range_audit_reports_out_of_range_values(run):
    enrollments = make_records("shard_year score", (2024, 0), (2025, 0))
    order_items = make_records("order_item_id quantity", (1, 5), (2, 6))
    tables = COURSE_TABLES | {
        "enrollments": enrollments,
        "shop_order_items": order_items,
    }
    violations_df = run(audits.audit_value_ranges, **tables)
    assert to_multiset(violations_df) == to_multiset(
        [
            ("rating", "2", 9, 1),
            ("satisfaction", "2025,1", 0, 1),
            ("quantity", "2", 6, 1),
        ]
    )


def test_type_audit_reports_length_and_format_violations(run):
    customers = make_records(
        "customer_id prefecture", (1, "𝒳" * 10), (2, "x" * 10 + " ")
    )
    book_orders = make_records(
        "order_id book_prices", ("a", "1, 2"), ("b", "１"), ("b", "1,,2")
    )
    assert to_multiset(
        run(
            audits.audit_type_fit, shop_customers=customers, book_orders_raw=book_orders
        )
    ) == to_multiset(
        [
            ("shop_customers.prefecture", "2", 1, 11),
            ("book_orders_raw.book_prices", "b", 2, 4),
        ]
    )


def test_audits_report_missing_children_and_order_total_drift(run):
    shop_tables = {
        "shop_orders": make_records(
            "order_id total_amount", (1, 300), (2, 50), (3, 0), (4, 0)
        ),
        "shop_order_items": make_records(
            "order_id quantity", (1, 1), (1, 2), (4, -1), (9, 1)
        ),
    }
    assert to_multiset(
        run(audits.audit_required_children, **shop_tables, **STAFF_TABLES)
    ) == to_multiset([("first_choice", "c"), ("order_line", "2"), ("order_line", "3")])
    assert to_multiset(
        run(audits.audit_order_total_drift, **shop_tables)
    ) == to_multiset([(2, 50, 0, 0, 50), (4, 0, 1, -100, 100)])


def test_cycles_and_orphans_are_reported_and_excluded_from_depths(run):
    assert to_multiset(
        run(audits.audit_hierarchies, shop_categories=TREE, **STAFF_TABLES)
    ) == to_multiset(
        [
            ("shop_categories", "4", "on_cycle"),
            ("shop_categories", "5", "below_cycle"),
            ("shop_categories", "6", "missing_parent"),
            ("shop_categories", "7", "below_missing_parent"),
            ("employees", "d", "missing_parent"),
        ]
    )
    assert to_multiset(
        run(closure.category_depths, shop_categories=TREE)
    ) == to_multiset([(1, "x", 1, 0, 3), (2, "x", 1, 1, 1), (3, "x", 1, 1, 1)])


def test_rollup_counts_order_spanning_two_subcategories_once_for_parent(run):
    rollup_df = run(
        closure.subtree_sales_rollup,
        shop_categories=TREE,
        shop_products=make_records("product_id subcategory_id", (1, 2), (2, 3), (3, 4)),
        shop_orders=[{}],
        shop_order_items=make_records(
            "order_id product_id", (1, 1), (1, 2), (1, 2), (1, 3), (9, 1)
        ),
    )
    assert to_multiset(rollup_df) == to_multiset(
        [(1, "x", 2, 300, 1), (2, "x", 1, 100, 1), (3, "x", 1, 200, 1)]
    )


def test_category_with_children_or_products_is_not_deleted(run):
    result_df = run(
        adjacency.delete_categories_restrict,
        shop_categories=[
            node | {"is_retired": node["category_id"] < 6} for node in TREE
        ],
        shop_products=make_records("category_id subcategory_id", (1, 3), (3, 3)),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, "refused", 2, 1), (3, "refused", 0, 2), (4, "refused", 1, 0)]
        + [(2, "deleted", 0, 0), (5, "deleted", 0, 0)]
    )


def test_book_order_functional_dependencies(run):
    assert to_multiset(
        run(dependencies.audit_lossless_split, book_orders_raw=BOOK_ORDERS)
    ) == to_multiset([("o1", 2, 3), ("o2", 1, 2)])
    assert to_multiset(
        run(dependencies.find_candidate_keys, book_orders_raw=BOOK_ORDERS)
    ) == to_multiset(
        [
            ("order_id", 4, 3, 2, False),
            ("book_id", 4, 2, 2, False),
            ("order_id,book_id", 4, 4, 1, True),
            ("customer_id,book_id", 4, 2, 2, False),
            ("customer_id,order_date,book_id", 4, 2, 2, False),
        ]
    )
    scores = collect_tuples(
        run(dependencies.score_near_dependencies, book_orders_raw=BOOK_ORDERS)
    )
    assert len(scores) == 132
    assert {
        ("book_id", "book_price", 1, 0.25),
        ("book_price", "book_id", 0, 0.0),
        ("customer_id", "order_id", 2, 0.5),
    } < set(scores)


def test_course_reports(run):
    assert to_multiset(run(reports.course_overview, **COURSE_TABLES)) == to_multiset(
        [(1, "x", 2, 3.5), (2, "x", 0, None)]
    )
    assert to_multiset(
        run(reports.course_category_totals, **COURSE_TABLES)
    ) == to_multiset([("x", "X", 2, 600), ("y", "Y", 0, 0)])
    assert to_multiset(
        run(reports.tag_enrollment_report, **COURSE_TABLES)
    ) == to_multiset([("a", 1, 2, 1, 80.0, 4.0), ("b", 2, 2, 1, 80.0, 4.0)])
    assert to_multiset(run(reports.first_courses_wide, **COURSE_TABLES)) == to_multiset(
        [(7, 1, 1, None, 0), (8, 9, None, None, 0)]
    )
    assert to_multiset(
        run(repair.merge_learner_records, **COURSE_TABLES)
    ) == to_multiset(
        [
            (7, 1, MAY, 20, 2, 9),
            (8, 9, MAY, 30, None, None),
            (6, 2, None, None, 5, None),
        ]
    )


def test_review_listing_sorts_null_as_greatest_value(run):
    expected_rows = [
        (6, 1, None, MAY),
        (4, 1, 5, None),
        (5, 1, 5, None),
        (3, 1, 5, MAY),
        (2, 1, 5, datetime(2024, 1, 1)),
        (7, 2, 9, MAY),
        (1, None, 1, MAY),
    ]
    reviews = make_records(
        "review_id course_id rating created_at",
        *sorted(expected_rows),
        expected_rows[0],
    )
    listing_df = run(reports.sort_review_listing, reviews=reviews).drop("user_id")
    assert collect_tuples(listing_df) == [
        (*row, position) for position, row in enumerate(expected_rows, start=1)
    ]


def test_personnel_reports(run):
    assert to_multiset(run(org_chart.employee_managers, **STAFF_TABLES)) == to_multiset(
        [
            ("a", "Ann", None, None, 2, "b,c"),
            ("b", "Bo", "a", "Ann", 0, None),
            ("c", "Cy", "a", "Ann", 0, None),
            ("d", "Di", "z", None, 0, None),
        ]
    )
    assert to_multiset(run(org_chart.org_chart_levels, **STAFF_TABLES)) == to_multiset(
        [("a", "a", 0, "a"), ("b", "a", 1, "a/b"), ("c", "a", 1, "a/c")]
    )
    assert to_multiset(run(transfers.transfer_demand, **STAFF_TABLES)) == to_multiset(
        [("D1", "One", 2, 0, 1, 0), ("D2", "Two", 1, 2, 1, 0)]
    )
    assert to_multiset(
        run(divisions.division_headcount, **STAFF_TABLES)
    ) == to_multiset([("V1", "North", 2), ("D9", "South", 0)])


def test_order_reports(run):
    shop_orders = make_records(
        "order_id order_date order_status total_amount",
        (1, date(2023, 12, 31), "pending", 1),
        (2, date(2024, 1, 1), "pending", 20),
        (3, date(2024, 1, 31), "cancelled", -5),
        (4, date(2025, 12, 31), "Pending", 300),
    )
    assert to_multiset(
        run(orders.sales_by_period, shop_orders=shop_orders)
    ) == to_multiset(
        [
            ("day", date(2024, 1, 1), 1, 20),
            ("day", date(2024, 1, 31), 1, -5),
            ("day", date(2025, 12, 31), 1, 300),
            ("month", date(2024, 1, 1), 2, 15),
            ("month", date(2025, 12, 1), 1, 300),
        ]
    )
    filtered_df = run(orders.quarter_or_pending_orders, shop_orders=shop_orders)
    assert sorted(order.order_id for order in filtered_df.collect()) == [1, 2, 3]
    order_items = make_records("order_id", (2,), (3,), (9,))
    remaining_df = run(
        deletion.delete_cancelled_orders,
        shop_orders=shop_orders,
        shop_order_items=order_items,
    )
    assert to_multiset(remaining_df) == to_multiset(
        [(1, True, 0, 0), (2, True, 1, 100), (4, True, 0, 0), (9, False, 1, 100)]
    )


def test_product_reports_and_profiles(run):
    shop_tables = {
        "shop_products": make_records(
            "product_id unit_price stock_qty is_published",
            (1, Decimal(999), 0, False),
            (2, Decimal(1000), 5, True),
            (3, Decimal(5000), 6, True),
            (4, Decimal(5000), 6, False),
        ),
        "shop_customers": make_records(
            "prefecture", (None,), ("",), ("Torvane",), ("torvane",)
        ),
        "shop_order_items": [{}],
    }
    assert collect_tuples(run(products.low_stock_products, **shop_tables)) == [
        (2, "x", 1, 1000, 5)
    ]
    assert to_multiset(
        run(deletion.delete_unpublished_products, **shop_tables)
    ) == to_multiset([(1, "refused", 1), (4, "deleted", 0)])
    assert to_multiset(
        run(statistics.profile_selectivity, **shop_tables)
    ) == to_multiset(
        [
            (name, 0, 0, None)
            for name in ("customer_since", "quarter", "month", "pending")
        ]
        + [("prefecture", 4, 1, 0.25), ("published", 4, 2, 0.5)]
        + [("low_stock", 4, 1, 0.25), ("price_band", 4, 3, 0.75)]
    )
    assert {
        ("shop_products", "unit_price", 4, 0, 3, "999", "5000"),
        ("shop_products", "is_published", 4, 0, 2, "false", "true"),
        ("shop_customers", "prefecture", 4, 1, 3, "", "torvane"),
        ("shop_customers", "created_at", 4, 0, 1, *["2025-05-01 00:00:00.000000"] * 2),
        ("shop_orders", "order_date", 0, 0, 0, None, None),
    } < set(collect_tuples(run(statistics.profile_shop_columns, **shop_tables)))
