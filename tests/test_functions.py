from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablewright.functions.conditions import case_mapping
from tablewright.functions.dates import (
    completed_years,
    in_month,
    local_timestamp,
    timestamp_text,
)
from tablewright.functions.text import (
    format_prefixed_id,
    concat_label,
    email_key,
    has_empty_element,
    is_number_list,
    list_length,
    format_size,
)
from tests.support import settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_mapping(column_fn, expected):
        results = (
            spark.range(1)
            .select(*(column_fn(F.lit(value)) for value in expected))
            .first()
        )
        assert dict(zip(expected, results)) == expected

    return assert_mapping


def test_completed_years_increments_on_anniversary(check):
    expected = {
        date(2024, 2, 29): 1,
        date(2025, 2, 28): 1,
        date(2025, 3, 1): 0,
        date(2027, 2, 27): 0,
        date(2027, 2, 28): -1,
    }
    check(
        lambda hire_date: completed_years(hire_date, F.lit(date(2026, 2, 28))), expected
    )


def test_in_month_respects_month_boundaries(check):
    expected = {
        date(2024, 11, 30): False,
        date(2024, 12, 1): True,
        date(2024, 12, 31): True,
        date(2025, 1, 1): False,
    }
    check(lambda day: in_month(day, "2024-12"), expected)


def test_timestamp_in_dst_gap_is_formatted_unchanged(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted = timestamp_text(
            local_timestamp(datetime(2024, 3, 10, 2, 30, 0, 120_000))
        )
        assert (
            spark.range(1).select(formatted).first()[0] == "2024-03-10 02:30:00.120000"
        )


def test_format_size_switches_unit_at_10240(check):
    expected = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_752: "11 kB",
        10_239 * 1024 + 511: "10239 kB",
        10_239 * 1024 + 512: "10 MB",
        20_000 * 1024**4: "20000 TB",
    }
    check(lambda size: format_size(size.cast("bigint")), expected)


def test_prefixed_id_is_zero_padded_but_never_truncated(check):
    check(
        lambda number: format_prefixed_id("INST", number, 4),
        {1: "INST0001", 12_345: "INST12345"},
    )


def test_is_number_list_accepts_only_ascii_digits(check):
    expected = {
        "007": True,
        "": False,
        "12\n": False,
        "１２": False,
        "-1": False,
        "1234": False,
    }
    list_cases = {" 1 , 22,333": True, "1,": False, "1,2 3": False, "1,\t2": False}
    list_cases["1," * 9999 + "1"] = True
    check(lambda text: is_number_list(text, 3), expected | list_cases)


def test_empty_list_elements_are_counted_and_detected(check):
    check(list_length, {"": 1, "本": 1, "a,": 2, ",,本": 3})
    check(
        has_empty_element,
        {"": True, "a, ,b": True, "a,": True, " a , b": False, "a,\n": False},
    )


def test_email_keys_ignore_case_and_padding(check):
    # The email addresses are fictional.
    padded = "\t ÉVA@Shop.example\N{IDEOGRAPHIC SPACE}"
    check(email_key, {padded: "éva@shop.example", " ": None, "a\n": "a\n"})


def test_concat_label_propagates_null(check):
    check(lambda number: concat_label("Item ", number), {7: "Item 7", None: None})


def test_case_mapping_returns_null_for_unmapped_value(check):
    groups = {"low": ["a", "b"], "high": ["c"]}
    check(
        lambda value: case_mapping(value, groups), {"b": "low", "c": "high", "C": None}
    )
