"""Deterministic pseudorandom values.

Each value is a hash of the seed, a salt and the row id. Unlike ``rand``, the result is unaffected
by partitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowRandom:
    """Random value generator keyed by ``row_id``. Each ``salt`` gives an independent value."""

    seed: int
    row_id: Column

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}:{salt}"), self.row_id.cast("bigint"))
        return F.shiftrightunsigned(row_hash, 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Round a uniform value to the nearest integer, so ``low`` and ``high`` get half weight."""
        return F.rint(self.uniform(salt) * (high - low)).cast("bigint") + low

    def day(self, salt: str, start: date, end: date) -> Column:
        return F.date_add(
            F.lit(start), self.integer(salt, 0, (end - start).days).cast("int")
        )

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), self.integer(salt, 1, len(values)).cast("int")
        )
