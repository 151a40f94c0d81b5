"""Literals that are too large to build element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a possibly nested array literal, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
