"""Input table specs for the shop, bookshop, course platform and HR datasets."""

from dataclasses import replace

from tablewright.sources.spec import (
    LOAD_TIME,
    Between,
    ForeignKey,
    MaxLength,
    OneOf,
    Required,
    TableSpec,
    Unique,
    IntegerList,
)

YEN = "decimal(10,0)"

# The yearly enrollment tables changed the meaning of their score column in 2025.
SCORE_IS_GRADE = "shard_year < 2025"
SCORE_IS_SATISFACTION = "shard_year >= 2025"

# Delete events contain only the key; all other change events contain the full new row.
_IS_ORDER_UPSERT = "entity = 'order' AND change_op <> 'delete'"
_IS_LINE_UPSERT = "entity = 'line' AND change_op <> 'delete'"


def _make_code_foreign_key(column: str, code_type: str) -> ForeignKey:
    type_filter = f"code_type = '{code_type}'"
    return ForeignKey(
        column, "shared_codes", "code_value", type_filter, f"unknown_{code_type}"
    )


SHOP_CATEGORIES = TableSpec(
    name="shop_categories",
    columns={
        "category_id": "bigint",
        "category_name": "string",
        "parent_id": "bigint",
        "created_at": "timestamp_ntz",
        "is_retired": "boolean",
        "move_to_id": "bigint",
    },
    key=("category_id",),
    constraints=(Required("category_id"), MaxLength("category_name", 50)),
    expectations=(ForeignKey("parent_id", "shop_categories", "category_id"),),
)

SHOP_CUSTOMERS = TableSpec(
    name="shop_customers",
    columns={
        "customer_id": "bigint",
        "customer_name": "string",
        "email": "string",
        "prefecture": "string",
        "created_at": "timestamp_ntz",
    },
    key=("customer_id",),
    constraints=(
        Required("customer_id"),
        MaxLength("customer_name", 100),
        MaxLength("email", 200),
        Required("prefecture"),
        MaxLength("prefecture", 10),
    ),
    expectations=(Unique(("email",)),),
    defaults={"created_at": LOAD_TIME},
)

SHOP_PRODUCTS = TableSpec(
    name="shop_products",
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "category_id": "bigint",
        "subcategory_id": "bigint",
        "unit_price": YEN,
        "stock_qty": "int",
        "is_published": "boolean",
        "created_at": "timestamp_ntz",
    },
    key=("product_id",),
    constraints=(
        Required("product_id"),
        MaxLength("product_name", 200),
        Required("category_id"),
        ForeignKey("category_id", "shop_categories", "category_id"),
    ),
    expectations=(ForeignKey("subcategory_id", "shop_categories", "category_id"),),
    defaults={"stock_qty": 0, "is_published": True, "created_at": LOAD_TIME},
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "order_status": "string",
        "total_amount": "int",
        "created_at": "timestamp_ntz",
    },
    key=("order_id",),
    constraints=(
        Required("order_id"),
        Required("customer_id"),
        Required("order_date"),
        Required("order_status"),
        Required("total_amount"),
        ForeignKey("customer_id", "shop_customers", "customer_id"),
    ),
    defaults={"order_status": "pending", "created_at": LOAD_TIME},
)

SHOP_ORDER_ITEMS = TableSpec(
    name="shop_order_items",
    columns={
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": YEN,
    },
    key=("order_item_id",),
    constraints=(
        Required("order_item_id"),
        Required("order_id"),
        Required("product_id"),
        Required("quantity"),
        Required("unit_price"),
        ForeignKey("order_id", "shop_orders", "order_id"),
        ForeignKey("product_id", "shop_products", "product_id"),
    ),
    expectations=(Between("quantity", 1, 5, "quantity"),),
)

ORDER_CHANGES = TableSpec(
    name="order_changes",
    columns={
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "entity": "string",
        "change_op": "string",
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "order_status": "string",
        "total_amount": "int",
        "order_item_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": YEN,
    },
    key=("change_id",),
    constraints=(
        OneOf("entity", ("order", "line")),
        Required("order_id", where=f"entity = 'order' OR ({_IS_LINE_UPSERT})"),
        Required("customer_id", where=_IS_ORDER_UPSERT),
        Required("order_date", where=_IS_ORDER_UPSERT),
        Required("order_status", where=_IS_ORDER_UPSERT),
        Required("total_amount", where=_IS_ORDER_UPSERT),
        Required("order_item_id", where="entity = 'line'"),
        Required("product_id", where=_IS_LINE_UPSERT),
        Required("quantity", where=_IS_LINE_UPSERT),
        Required("unit_price", where=_IS_LINE_UPSERT),
    ),
)

BOOK_ORDERS_RAW = TableSpec(
    name="book_orders_raw",
    columns={
        "order_id": "string",
        "order_date": "date",
        "customer_id": "string",
        "customer_name": "string",
        "customer_email": "string",
        "pref_code": "string",
        "pref_name": "string",
        "book_ids": "string",
        "book_titles": "string",
        "book_prices": "string",
        "publisher_codes": "string",
        "publisher_names": "string",
    },
    key=("order_id",),
    expectations=(IntegerList("book_prices", 10),),
)

COURSES = TableSpec(
    name="courses",
    columns={
        "course_id": "bigint",
        "title": "string",
        "category_code": "string",
        "level_code": "string",
        "instructor_name": "string",
        "instructor_email": "string",
        "tag_list": "string",
        "price": "int",
        "created_at": "timestamp_ntz",
    },
    key=("course_id",),
    constraints=(MaxLength("title", 200), MaxLength("tag_list", 500)),
    expectations=(
        _make_code_foreign_key("level_code", "course_level"),
        _make_code_foreign_key("category_code", "course_category"),
    ),
    defaults={"created_at": LOAD_TIME},
)

ENROLLMENTS = TableSpec(
    name="enrollments",
    columns={
        "enrollment_id": "bigint",
        "shard_year": "int",
        "user_id": "bigint",
        "course_id": "bigint",
        "enrolled_at": "timestamp_ntz",
        "progress_pct": "int",
        "score": "int",
    },
    key=("shard_year", "enrollment_id"),
    constraints=(ForeignKey("course_id", "courses", "course_id"),),
    expectations=(
        Unique(("user_id", "course_id")),
        Between("progress_pct", 0, 100, "progress"),
        Between("score", 0, 100, "mark", where=SCORE_IS_GRADE),
        Between("score", 1, 5, "satisfaction", where=SCORE_IS_SATISFACTION),
    ),
    defaults={"enrolled_at": LOAD_TIME, "progress_pct": 0},
)

# Enrollments for all years in one table, with a surrogate key and enforced range constraints.
ENROLLMENT_REGISTER = TableSpec(
    name="enrollment_register",
    columns={"stored_id": "bigint", **ENROLLMENTS.columns},
    key=("stored_id",),
    constraints=(
        *(replace(rule, refusal="out_of_range") for rule in ENROLLMENTS.rules(Between)),
        *ENROLLMENTS.rules(ForeignKey),
    ),
    expectations=tuple(ENROLLMENTS.rules(Unique)),
    defaults=ENROLLMENTS.defaults,
    serial="stored_id",
)

REVIEWS = TableSpec(
    name="reviews",
    columns={
        "review_id": "bigint",
        "batch_id": "bigint",
        "user_id": "bigint",
        "course_id": "bigint",
        "rating": "int",
        "comment_text": "string",
        "created_at": "timestamp_ntz",
    },
    key=("review_id",),
    constraints=(
        Required("user_id"),
        Required("course_id"),
        Required("rating"),
        Required("created_at"),
        Between("rating", 1, 5, "rating"),
        ForeignKey("course_id", "courses", "course_id"),
    ),
    expectations=(Unique(("user_id", "course_id")),),
    defaults={"created_at": LOAD_TIME},
)

EMPLOYEES = TableSpec(
    name="employees",
    columns={
        "emp_id": "string",
        "emp_name": "string",
        "dept_code": "string",
        "hire_date": "date",
        "salary": "int",
        "manager_id": "string",
        "cert_code": "string",
        "first_choice": "string",
        "second_choice": "string",
        "third_choice": "string",
    },
    key=("emp_id",),
    expectations=(
        ForeignKey("manager_id", "employees", "emp_id"),
        _make_code_foreign_key("dept_code", "department"),
    ),
)

SHARED_CODES = TableSpec(
    name="shared_codes",
    columns={
        "code_type": "string",
        "code_value": "string",
        "code_name": "string",
        "parent_value": "string",
        "replaced_by": "string",
    },
    key=("code_type", "code_value"),
)

# Listed in load order: parent tables come before the tables that reference them.
SHOP = (SHOP_CATEGORIES, SHOP_CUSTOMERS, SHOP_PRODUCTS, SHOP_ORDERS, SHOP_ORDER_ITEMS)

CATALOG = {
    spec.name: spec
    for spec in (
        *SHOP,
        ORDER_CHANGES,
        BOOK_ORDERS_RAW,
        COURSES,
        ENROLLMENTS,
        REVIEWS,
        EMPLOYEES,
        SHARED_CODES,
    )
}
