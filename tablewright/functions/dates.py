"""Calendar arithmetic that does not depend on the session's time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than a formatted string."""
    return F.trunc(date_col, "month")


def format_year_month(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def in_month(date_col: Column, year_month: str) -> Column:
    """Check whether a date is in month ``yyyy-MM``, using a range predicate for data skipping."""
    start_date = date.fromisoformat(f"{year_month}-01")
    next_month_start = (start_date + timedelta(days=31)).replace(day=1)
    return (date_col >= start_date) & (date_col < next_month_start)


def completed_years(start: Column, end: Column) -> Column:
    """Return the number of full years from ``start`` to ``end``, negative if ``end`` is earlier.

    A year is complete on the anniversary of ``start``. In non-leap years, the anniversary of
    29 February is 1 March.
    """
    return ((_date_to_int(end) - _date_to_int(start)) / 10_000).cast("int")


def local_timestamp(moment: datetime) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def timestamp_text(moment: Column) -> Column:
    """Format a ``timestamp_ntz`` column as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    ``date_format`` would convert through the session time zone and shift times in a DST gap.
    """
    parts = F.split(moment.cast("string"), r"\.")
    fraction = F.coalesce(F.get(parts, 1), F.lit(""))
    return F.concat(F.get(parts, 0), F.lit("."), F.rpad(fraction, 6, "0"))


def _date_to_int(date_col: Column) -> Column:
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )
