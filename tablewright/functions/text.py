"""Helpers for trimming, splitting and formatting strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
PADDING = SPACE + "\t" + IDEOGRAPHIC_SPACE

SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
_UNIT_THRESHOLD = 10 * 1024


def trim_to_null(text: Column) -> Column:
    """Trim padding from both ends, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(PADDING)), F.lit(""))


def email_key(email: Column) -> Column:
    """Trim and lowercase an email address for matching, returning null if it is blank."""
    return F.lower(trim_to_null(email))


def split_trimmed(text: Column, trim_chars: str = SPACE) -> Column:
    """Split on commas and trim each element. An empty string yields one empty element."""
    return F.transform(
        F.split(text, ","), lambda element: F.btrim(element, F.lit(trim_chars))
    )


def list_length(text: Column) -> Column:
    """Count the elements that `split_trimmed` would return, without splitting the string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1


def has_empty_element(text: Column) -> Column:
    """Check whether any element of a comma-separated list is empty or contains only spaces."""
    return text.rlike(r"(\A|,) *(,|\z)")


def is_number_list(text: Column, max_digits: int) -> Column:
    """Check whether every comma-separated element is 1 to ``max_digits`` ASCII digits.

    Spaces around an element are ignored.
    """
    return ~text.rlike(rf"(\A|,)(?! *[0-9]{{1,{max_digits}}} *(,|\z))")


def concat_label(*parts: Column | str) -> Column:
    """Concatenate string literals and column values, returning null if any value is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def format_prefixed_id(prefix: str, number: Column, width: int) -> Column:
    """Format an id such as ``INST0007``, zero-padded to ``width`` digits but never truncated."""
    text = number.cast("string")
    return F.concat(F.lit(prefix), F.repeat(F.lit("0"), width - F.length(text)), text)


def format_key(columns: Sequence[str]) -> Column:
    """Format key columns of any type as a comma-separated string, with nulls as ``NULL``."""
    values = (
        F.coalesce(F.col(column).cast("string"), F.lit("NULL")) for column in columns
    )
    return F.concat_ws(",", *values)


def format_size(size_bytes: Column) -> Column:
    """Format a byte count such as ``37 MB``, in the smallest unit that keeps it below 10240."""
    cases = []
    for exponent, unit in enumerate(SIZE_UNITS):
        amount = F.shiftright(size_bytes + 1024**exponent // 2, 10 * exponent)
        text = concat_label(amount, " ", unit)
        cases.append(
            text if unit == SIZE_UNITS[-1] else F.when(amount < _UNIT_THRESHOLD, text)
        )
    return F.coalesce(*cases)
