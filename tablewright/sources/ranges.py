"""Range partitioning on an integer key. Each range is identified by its inclusive lower bound."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal

KEY_RANGE = "key_range"
FIRST_RANGE_START = -(2**63)
ROWS_PER_RANGE = 20_000_000
FEWEST_RANGES, MOST_RANGES = 8, 10_000
MOST_RANGE_BYTES = 1 << 30


def choose_range_starts(df: DataFrame, key: str) -> set[int]:
    """Return boundaries that give ranges of similar row count, even for unevenly spaced keys."""
    num_ranges = min(
        max(math.ceil(df.count() / ROWS_PER_RANGE), FEWEST_RANGES), MOST_RANGES
    )
    quantiles = array_literal([i / num_ranges for i in range(1, num_ranges)], "double")
    return set(
        df.agg(F.percentile_approx(key, quantiles, 10 * num_ranges)).first()[0] or []
    )


def get_range_start(key: str, starts: Iterable[int]) -> Column:
    """Return the largest range start at or below the key. Null keys map to the first range."""
    starts = sorted({FIRST_RANGE_START, *starts})
    if len(starts) == 1:
        return F.lit(FIRST_RANGE_START)
    return array_literal(starts, "bigint")[get_range_index(key, starts)]


def get_range_index(key: str, starts: Sequence[int]) -> Column:
    """Binary search ascending ``starts`` for the index of the last start <= the key (0 if none)."""
    if len(starts) == 1:
        return F.lit(0)
    bounds = array_literal(starts, "bigint")
    steps = [2**power for power in reversed(range((len(starts) - 1).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step) <= F.col(key), index + step
        ).otherwise(index)

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)
