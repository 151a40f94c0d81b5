"""Hilbert curve indexing over column ranks, for data skipping on multiple columns.

Sorting by two columns helps filters on the first but not on the second. Rows that are close on the
curve are close in every column: with d columns and n files, any given value falls in about
n ** (1 - 1/d) files. Using ranks instead of values makes the index insensitive to gaps, skew and
data types. The state machine follows Hamilton (2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.conditions import null_as_false
from tablewright.functions.literals import array_literal

RANK_BITS = 10
MAX_CURVE_COLUMNS = 4

_SAMPLES_PER_RANK = 32


def add_hilbert_index(
    rows: DataFrame, columns: Sequence[str], name: str, rank_bits: int = RANK_BITS
) -> DataFrame:
    """Add each row's Hilbert index as column ``name``. Nulls rank first.

    Rank boundaries are estimated from a sample, which affects only row placement. Each level
    bisects every column's rank range, and the resulting orthant gives the next digit of the index.
    """
    if not 0 < len(columns) <= MAX_CURVE_COLUMNS:
        raise ValueError(f"A curve takes 1 to {MAX_CURVE_COLUMNS} columns")
    size = len(columns)
    boundaries = _compute_rank_boundaries(rows, columns, 1 << rank_bits)
    transitions = array_literal(_build_state_transitions(size), "int")
    rank_cols = [f"_rank_{axis}" for axis in range(size)]
    df = rows.withColumns(
        {
            name: F.lit(0).cast("bigint"),
            "_move": F.lit(0),
            **dict.fromkeys(rank_cols, F.lit(0)),
        }
    )
    for level in reversed(range(rank_bits)):
        rank_updates, orthant = {}, F.lit(0)
        for axis, rank_col in enumerate(rank_cols):
            midpoint = F.col(rank_col) + (1 << level)
            is_upper = null_as_false(
                F.col(columns[axis]) >= F.get(boundaries[axis], midpoint)
            )
            rank_updates[rank_col] = F.when(is_upper, midpoint).otherwise(
                F.col(rank_col)
            )
            orthant += F.when(is_upper, 1 << axis).otherwise(0)
        digit = F.col("_move") % (1 << size)
        df = df.withColumns(
            {**rank_updates, "_move": transitions[F.col("_move") - digit + orthant]}
        )
        df = df.withColumn(name, F.shiftleft(name, size) + digit)
    return df.drop("_move", *rank_cols)


def _compute_rank_boundaries(
    rows: DataFrame, columns: Sequence[str], num_ranks: int
) -> list[Column]:
    """Return one array literal per column, holding the lower bound of each rank."""
    fraction = min(num_ranks * _SAMPLES_PER_RANK / max(rows.count(), 1), 1.0)
    sample_df = rows.select(*columns).sample(fraction, seed=0)
    sorted_df = sample_df.agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in columns)
    )

    def select_quantiles(name: str) -> Column:
        ranks = F.sequence(F.lit(0), F.lit(num_ranks - 1))
        quantiles = F.transform(
            ranks, lambda n: F.get(name, (n * F.size(name) / num_ranks).cast("int"))
        )
        return quantiles.cast("array<string>")

    boundaries = sorted_df.select(*map(select_quantiles, columns)).first()
    types = (sorted_df.schema[name].dataType.toNullable() for name in columns)
    return [
        array_literal(values, "string").cast(dtype)
        for values, dtype in zip(boundaries, types)
    ]


def _build_state_transitions(size: int) -> list[int]:
    """Build the state transition table for a curve with ``size`` dimensions.

    The entry at ``state << size | orthant`` is ``next_state << size | digit``. A state encodes the
    corner where the curve enters a hypercube and the axis along which it exits.
    """

    def rotate_left(bits: int, shift: int) -> int:
        return (bits << shift % size | bits >> size - shift % size) % (1 << size)

    gray = [digit ^ digit >> 1 for digit in range(1 << size)]
    transitions = []
    for state in range(size << size):
        entry, axis = divmod(state, size)
        for orthant in range(1 << size):
            digit = gray.index(rotate_left(orthant ^ entry, -axis - 1))
            odd = (digit - 1) | 1
            inner_entry, rotation = (
                (gray[odd - 1], (odd ^ odd + 1).bit_length()) if digit else (0, 1)
            )
            next_state = (entry ^ rotate_left(inner_entry, axis + 1)) * size + (
                axis + rotation
            ) % size
            transitions.append(next_state << size | digit)
    return transitions
