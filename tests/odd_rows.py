"""Generate small tables of edge-case rows. All names, addresses and malformed text are synthetic.

Values are sampled from small pools to produce duplicate keys, dangling or cyclic references,
and exact boundary values.
"""

from datetime import date, datetime
from decimal import Decimal
from random import Random

LARGE_ID = 2**62
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NON_BMP_CHAR = "\N{MATHEMATICAL BOLD CAPITAL A}"

DATES = [date.fromisoformat(day) for day in """
        1969-12-31 2023-12-31 2024-01-01 2024-02-29 2024-03-01 2024-03-31 2024-04-01 2024-12-31
        2025-01-01 2025-03-31 2025-04-01 2025-06-30 2025-07-01 2025-12-31 2026-01-01
    """.split()]
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 6, 30, 23, 59, 59, 999_999),
    datetime(2025, 7, 1),
    datetime(2025, 11, 30, 23, 59, 59, 999_999),
    datetime(2025, 12, 1),
    datetime(2025, 12, 24, 8, 0, 0, 120_000),
]
PRICES = [
    Decimal(price) for price in (0, -5, 999, 1000, 3000, 5000, 5001, 9_999_999_999)
]
STATUSES = ["pending", "Pending", "cancelled", "cancelled ", "shipped", ""]
EMAILS = [
    "ann@shop.example",
    " ANN@shop.example\t",
    f"{WIDE_SPACE}Ann@Shop.example",
    "ÉVA@shop.example",
    "éva@shop.example",
    "bo @shop.example",
    "",
    " \t",
    "e" * 200,
    "e" * 201,
]
BOOK_TITLES = ["", "Same", "Same", " Edge\t", "NULL", "本"]
BOOK_PRICES = ["0900", "900", " 1000 ", "999999999"]
HIRE_DATES = """
    2020-02-29 2024-02-29 2025-02-28 2025-03-01 2026-02-28 2027-02-27 2027-02-28 2028-02-29
""".split()
CODES = ["01", "1", "02", "03", "", "99"]
DEPARTMENTS = ["D01", "D02", "D03", "D06", "D07", "d01", "D99", ""]

CATEGORY_IDS = [*range(-2, 40), LARGE_ID]
CUSTOMER_IDS = [42, 123, LARGE_ID, *range(-1, 25)]
PRODUCT_IDS = [LARGE_ID, *range(40)]
ORDER_IDS = [LARGE_ID, *range(-3, 70)]
LINE_IDS = [LARGE_ID, *range(-5, 400, 2)]
COURSE_IDS = [LARGE_ID, *range(14)]
MISSING_ID = 777_777


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "shop_categories": _make_categories(rng),
        "shop_customers": _make_customers(rng),
        "shop_products": _make_products(rng),
        "shop_orders": [{"order_id": key, **_make_order(rng)} for key in ORDER_IDS],
        "shop_order_items": [
            {"order_item_id": key, **_make_line(rng)} for key in LINE_IDS
        ],
        "order_changes": _inject_duplicates(
            rng, [_make_change(rng, key) for key in range(-20, 180)]
        ),
        "book_orders_raw": _inject_duplicates(
            rng, [_make_book_order(rng) for _ in range(70)]
        ),
        "courses": _make_courses(rng),
        "enrollments": _make_enrollments(rng),
        "reviews": _inject_duplicates(
            rng, [_make_review(rng, key) for key in range(-5, 120)]
        ),
        "employees": _make_employees(rng),
        "shared_codes": _make_codes(),
    }


def _inject_nulls(rng: Random, row: dict, probability: float) -> dict:
    return {
        column: None if rng.random() < probability else value
        for column, value in row.items()
    }


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _make_parent_ids(rng: Random, nodes: list, missing_id: object) -> list:
    """Return a parent ID for each node.

    The hierarchy has two deep trees, plus a self-reference, a cycle and a dangling reference,
    each with descendants.
    """
    parents = [
        nodes[0],
        nodes[0],
        nodes[3],
        nodes[4],
        nodes[2],
        nodes[2],
        nodes[5],
        missing_id,
    ]
    parents += [nodes[7], None, None]
    while len(parents) < len(nodes):
        parents.append(rng.choice(nodes[max(9, len(parents) - 5) : len(parents)]))
    return parents


def _make_categories(rng: Random) -> list[dict]:
    names = [
        "Voltware",
        "Voltware",
        "voltware",
        "Voltware ",
        "",
        "Toys",
        NON_BMP_CHAR * 50,
        "n" * 51,
    ]
    return [
        {
            "category_id": key,
            "category_name": rng.choice(names),
            "parent_id": parent_id,
            "created_at": rng.choice(TIMESTAMPS[:2] * 5 + TIMESTAMPS[2:3]),
            "is_retired": rng.random() < 0.25,
            "move_to_id": rng.choice([*CATEGORY_IDS[:22], MISSING_ID, *[None] * 80]),
        }
        for key, parent_id in zip(
            CATEGORY_IDS, _make_parent_ids(rng, CATEGORY_IDS, MISSING_ID)
        )
    ]


def _make_customers(rng: Random) -> list[dict]:
    return [
        {
            "customer_id": key,
            "customer_name": rng.choice(
                ["Ann", " Ann\t", "Ann", "", NON_BMP_CHAR * 100, "n" * 101]
            ),
            "email": rng.choice(EMAILS),
            "prefecture": rng.choice(
                ["Torvane", "Torvane", "Torvane ", "", None, "p" * 11]
            ),
            "created_at": rng.choice(TIMESTAMPS),
        }
        for key in CUSTOMER_IDS
    ]


def _make_products(rng: Random) -> list[dict]:
    names = [
        "Folding Lamp Mk2",
        "folding lamp MK2",
        " Folding",
        "Ｆolding Lamp",
        'Fold%_"',
    ]
    return [
        {
            "product_id": key,
            "product_name": rng.choice([*names, "n" * 201]),
            "category_id": rng.choice([*CATEGORY_IDS, MISSING_ID]),
            "subcategory_id": rng.choice([*CATEGORY_IDS, MISSING_ID]),
            "unit_price": rng.choice(PRICES),
            "stock_qty": rng.choice([-3, 0, 5, 6, 2**31 - 1]),
            "is_published": rng.random() < 0.6,
        }
        for key in PRODUCT_IDS
    ]


def _make_order(rng: Random) -> dict:
    return {
        "customer_id": rng.choice([*[42, 123] * 4, *CUSTOMER_IDS, MISSING_ID]),
        "order_date": rng.choice(DATES),
        "order_status": rng.choice(STATUSES),
        "total_amount": rng.choice([0, -1, 3000, 2**31 - 1]),
    }


def _make_line(rng: Random) -> dict:
    return {
        "order_id": rng.choice([*ORDER_IDS[:60], *[7] * 20, 500, 501, MISSING_ID]),
        "product_id": rng.choice([*PRODUCT_IDS[:30], MISSING_ID]),
        "quantity": rng.choice([-2, 0, 1, 5, 6, 100_000]),
        "unit_price": rng.choice(PRICES),
    }


def _make_change(rng: Random, change_id: int) -> dict:
    entity = rng.choice([*["order", "line"] * 10, "coupon"])
    operation = rng.choice(["insert", "insert", "update", "delete", "DELETE"])
    null_fields = dict.fromkeys([*_make_order(rng), *_make_line(rng), "order_item_id"])
    if entity == "order":
        key = {"order_id": rng.choice([*ORDER_IDS[:20], 500, 501, 502])}
        values = _make_order(rng)
    else:
        key = {"order_item_id": rng.randrange(-5, 40)}
        values = _make_line(rng)
    payload = _inject_nulls(rng, key if operation == "delete" else key | values, 0.06)
    return {
        "change_id": change_id,
        "entity": entity,
        "change_op": operation,
        **null_fields,
        **payload,
    }


def _make_book_order(rng: Random) -> dict:
    books = rng.choices(range(6), k=rng.randint(1, 4))
    customer = rng.randrange(12)
    row = {
        "order_id": rng.choice([*(f"B{number}" for number in range(40)), "b1", ""]),
        "order_date": rng.choice(DATES[-5:]),
        "customer_id": f"R{customer}",
        "customer_name": rng.choice([f"Reader {customer}"] * 14 + [NON_BMP_CHAR, "Ｚ"]),
        "customer_email": [*EMAILS[:8], *["cy@books.example"] * 4][customer],
        "pref_code": str(customer % 3),
        "pref_name": rng.choice([f"Area {customer % 3}"] * 20 + [""]),
        "book_ids": ", ".join(f"T{book}" for book in books),
        "book_titles": ",".join(BOOK_TITLES[book] for book in books),
        "book_prices": ",".join(rng.choice(BOOK_PRICES) for _ in books),
        "publisher_codes": ",".join(f"H{book % 2}" for book in books),
        "publisher_names": ",".join(
            rng.choice(["House"] * 9 + ["house"]) for _ in books
        ),
    }
    bad_price = rng.choice(["１２", "12\n", "-1", "1.0", "", "1" * 10, "1" * 11])
    invalid_overrides = [
        {"book_titles": row["book_titles"] + ",extra"},
        {"book_ids": " " + "," * (len(books) - 1)},
        {"book_prices": ",".join([bad_price] * len(books))},
        {"book_prices": ",".join([*["5"] * (len(books) - 1), bad_price])},
    ]
    return row | rng.choice([*invalid_overrides, *[{}] * 9])


def _make_courses(rng: Random) -> list[dict]:
    tag_lists = [
        None,
        "",
        " ,,",
        f"sql, SQL,{WIDE_SPACE}sql ",
        "a b,sql,\tsql",
        "x，y",
        "t," * 251,
    ]
    return [
        {
            "course_id": key,
            "title": rng.choice(["Keys", "", "t" * 201]),
            "category_code": rng.choice(CODES),
            "level_code": rng.choice(CODES),
            "instructor_name": rng.choice(
                ["Kim", "kim", "Kim ", "", NON_BMP_CHAR, "Ｚ"]
            ),
            "instructor_email": rng.choice(EMAILS),
            "tag_list": rng.choice(tag_lists),
            "price": rng.choice([0, -10, 500, 2**31 - 1]),
        }
        for key in COURSE_IDS
    ]


def _make_enrollments(rng: Random) -> list[dict]:
    return [
        {
            "enrollment_id": key,
            "shard_year": year,
            "user_id": rng.choice([*range(25), *[3] * 10, LARGE_ID]),
            "course_id": rng.choice([*COURSE_IDS[:11], MISSING_ID]),
            "enrolled_at": rng.choice(TIMESTAMPS),
            "progress_pct": rng.choice([-1, 0, 100, 101]),
            "score": rng.choice([None, -1, 0, 1, 5, 6, 100, 101]),
        }
        for year in (-1, 2024, 2025, 2031)
        for key in range(22)
    ]


def _make_review(rng: Random, review_id: int) -> dict:
    nullable_fields = {
        "user_id": rng.randrange(6),
        "course_id": rng.choice([*COURSE_IDS[3:13] * 3, MISSING_ID]),
        "rating": rng.choice([*[1, 2, 5] * 10, 0, 6]),
        "comment_text": rng.choice([None, "", 'Two\n"lines"']),
        "created_at": rng.choice(TIMESTAMPS),
    }
    required_fields = {"review_id": review_id, "batch_id": rng.randrange(-3, 60)}
    return required_fields | _inject_nulls(rng, nullable_fields, 0.03)


def _make_employees(rng: Random) -> list[dict]:
    ids = [
        *(f"W{number}" for number in range(34)),
        "w9",
        "W9 ",
        "",
        "a/b,c",
        NON_BMP_CHAR,
        "Ｚ",
    ]
    transfer_choices = [*DEPARTMENTS, *[None] * 5]
    return [
        {
            "emp_id": key,
            "emp_name": rng.choice(["Lee", "Noor", ""]),
            "dept_code": rng.choice(DEPARTMENTS),
            "hire_date": date.fromisoformat(rng.choice(HIRE_DATES)),
            "salary": rng.choice([0, 300_001, 2**31 - 1]),
            "manager_id": manager_id,
            "cert_code": rng.choice([None, "unlisted", "gone", "01", *"ABCDEFGHI"]),
            "first_choice": rng.choice(transfer_choices),
            "second_choice": rng.choice(transfer_choices),
            "third_choice": rng.choice(transfer_choices),
        }
        for key, manager_id in zip(ids, _make_parent_ids(rng, ids, "nobody"))
    ]


def _make_codes() -> list[dict]:
    def make_code(
        code_type: str, value: str, name: str, **references: str | None
    ) -> dict:
        return {
            "code_type": code_type,
            "code_value": value,
            "code_name": name,
            **references,
        }

    code_types = [
        "course_level",
        "course_category",
        "division",
        "",
        "a/b=c %2F*{x}",
        "種別",
    ]
    divisions = {
        "D01": "01",
        "D02": "01",
        "D03": "02",
        "D06": None,
        "D07": "77",
        "D08": "02",
    }
    successors = dict(
        zip("ABCDEFGHI", ["B", "C", None, "C", "gone", "G", "F", "F", "I"])
    )
    return [
        *(
            make_code(code_type, value, f"{code_type} {value != '03'}")
            for code_type in code_types
            for value in ("01", "02", "03", "04")
        ),
        *(
            make_code("department", value, f"Office {division}", parent_value=division)
            for value, division in divisions.items()
        ),
        *(
            make_code("certification", value, f"Licence {value}", replaced_by=successor)
            for value, successor in successors.items()
        ),
    ]
