"""Amounts in whole yen, stored as 64-bit integers because they sum faster than wide decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def yen_amount(column: str) -> Column:
    """Cast a money column to ``bigint``, preserving its name."""
    return F.col(column).cast("bigint").alias(column)


def line_amount() -> Column:
    """Return an order line's total, using the unit price recorded on the line."""
    return F.col("quantity") * F.col("unit_price").cast("bigint")
