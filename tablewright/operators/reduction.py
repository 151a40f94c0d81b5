"""Semi-join reduction: prefilter a large table using the join keys of a smaller selection.

A plain join would scan and shuffle the entire large table. Instead, statistics are collected on the
selection first, and compact filters built from its keys are applied to the table scan:

- always, a few ranges covering the keys, which Parquet checks against min/max statistics;
- for small key sets, an IN list, which Parquet checks against each row group's Bloom filter;
- for key sets too large to broadcast, a bitmap that drops non-matching rows before the shuffle.

A selection too large even for the bitmap falls back to a regular join. The strategy affects only
performance, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.concurrency import run_concurrently
from tablewright.operators.combine import is_broadcastable, union_by_name
from tablewright.scratch import materialize_with_metrics

MOST_PUSHED_KEYS = 2_000
MOST_PUSHED_RANGES = 32
MOST_BITMAP_BITS = 1 << 30

# A hashed bitmap has a false positive rate of about 1 / (bits per key).
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 64, 2
# Ranges covering more than this fraction of the key span prune too little for their per-row cost.
_MAX_COVERAGE_RATIO = 0.9
_CELL_BITS = 10
_WORDS_PER_BITMAP = 512


@dataclass(frozen=True)
class Selection:
    """Materialized ``rows`` with their ``count`` and the min and max of each key column."""

    rows: DataFrame
    count: int
    spans: Mapping[str, tuple[int, int] | None]
    _pushed: dict[str, Column] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> "Selection":
        """Materialize ``rows`` and collect statistics on the integer keys.

        Keys of other types are joined without prefiltering.
        """
        int_keys = {
            key for key in keys if isinstance(rows.schema[key].dataType, IntegralType)
        }
        min_max_aggs = {
            f"{agg.__name__} {key}": agg(key)
            for key in int_keys
            for agg in (F.min, F.max)
        }
        materialized_df, metrics = materialize_with_metrics(
            rows, count=F.count("*"), **min_max_aggs
        )
        spans = {
            key: (metrics[f"min {key}"], metrics[f"max {key}"]) for key in int_keys
        }
        return cls(
            materialized_df,
            metrics["count"],
            {k: None if None in s else s for k, s in spans.items()},
        )

    @classmethod
    def of_few(cls, rows: DataFrame, key: str) -> "Selection":
        """Build a selection on an integer key by collecting the rows to the driver.

        Falls back to `of` if there are more than `MOST_PUSHED_KEYS` rows.
        """
        head = rows.limit(MOST_PUSHED_KEYS + 1).toArrow()
        if len(head) > MOST_PUSHED_KEYS:
            return cls.of(rows, key)
        values = sorted(head[key].drop_null().unique().to_pylist())
        local_df = rows.sparkSession.createDataFrame(head, rows.schema)
        if not values:
            return cls(local_df, len(head), {key: None})
        return cls(
            local_df,
            len(head),
            {key: (values[0], values[-1])},
            {key: _build_in_predicate(key, values)},
        )

    def sift(self, table: DataFrame, key: str) -> DataFrame:
        """Prefilter ``table`` by the selected keys without shuffling it. May keep false positives."""
        if key not in self.spans:
            return table
        if not self.spans[key]:
            return table.limit(0)
        if key not in self._pushed:
            self._pushed[key] = self._scan_filter(key)
        filtered_df = table.filter(self._pushed[key])
        keys = self.rows.select(key)
        if self.count <= MOST_PUSHED_KEYS or is_broadcastable(keys):
            return filtered_df
        return _filter_by_bitmap(filtered_df, keys, self.count, self.spans[key])

    def matching(self, table: DataFrame, *key: str) -> DataFrame:
        """Return exactly the rows of ``table`` whose key is in the selection."""
        keys = self.rows.select(*key)
        if not is_broadcastable(keys):
            keys = keys.distinct().hint("rebalance")
        filtered_df = table if is_broadcastable(table) else self.sift(table, key[0])
        return filtered_df.join(keys, list(key), "left_semi").select(table.columns)

    def _scan_filter(self, key: str) -> Column:
        keys = self.rows.select(key).dropna()
        if self.count <= MOST_PUSHED_KEYS:
            return _build_in_predicate(
                key, sorted({value for (value,) in keys.collect()})
            )
        min_key, max_key = self.spans[key]
        bucket = F.shiftright(
            key, max((max_key - min_key).bit_length() - _CELL_BITS, 0)
        )
        bucket_bounds = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return _build_range_predicate(key, sorted(row[1:] for row in bucket_bounds))


def join_with_prefilter(
    table: DataFrame, selected_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or semi join, prefiltering ``table`` so few non-matching rows are shuffled.

    Uses a plain lazy join if Spark can already tell that ``selected_df`` is broadcastable.
    """
    if is_broadcastable(selected_df):
        return table.join(selected_df, key, how)
    selection = Selection.of(selected_df, key)
    return selection.sift(table, key).join(selection.rows, key, how)


def join_incremental(
    left: DataFrame,
    new_left: DataFrame,
    right: DataFrame,
    new_right: DataFrame,
    key: str,
) -> DataFrame:
    """Return the rows added to an inner join when new rows are appended to both tables.

    Each side's new rows are joined to the other side's prefiltered existing rows and to its new
    rows. The two existing tables are never joined to each other.
    """

    def join_new_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        selection = Selection.of(new_df, key)
        return selection.sift(existing_df, key).join(selection.rows, key)

    jobs = partial(join_new_rows, left, new_right), partial(
        join_new_rows, right, new_left
    )
    return union_by_name(
        [new_left.join(new_right, key), *run_concurrently(left.sparkSession, *jobs)]
    )


def merge_ranges(
    ranges: Sequence[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge ascending, disjoint ranges into at most ``max_ranges``, preserving the widest gaps."""
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    widest_gap_indices = sorted(
        (i for i in gaps if gaps[i] > 1), key=gaps.get, reverse=True
    )
    splits = sorted(widest_gap_indices[: max_ranges - 1])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, 0])
    ]


def _build_in_predicate(key: str, values: Sequence[int]) -> Column:
    """Build an IN predicate from a SQL string, since ``isin`` makes one JVM call per value."""
    in_predicate = F.expr(f"`{key}` IN ({', '.join(map(str, values))})")
    return _build_range_predicate(key, list(zip(values, values))) & in_predicate


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    merged, span = (
        merge_ranges(ranges, MOST_PUSHED_RANGES),
        ranges[-1][1] - ranges[0][0],
    )
    if sum(high - low for low, high in merged) > _MAX_COVERAGE_RATIO * span:
        merged = merge_ranges(ranges, 1)
    return F.expr(
        " OR ".join(f"`{key}` >= {low} AND `{key}` <= {high}" for low, high in merged)
    )


def _filter_by_bitmap(
    table: DataFrame, keys: DataFrame, count: int, key_range: tuple[int, int]
) -> DataFrame:
    """Prefilter ``table`` with a broadcast bitmap of ``keys``.

    Dense keys get one bit each and sparse keys are hashed, so the bitmap size is known up front.
    """
    range_size = key_range[1] - key_range[0] + 1
    num_bits = min(range_size, count * _BITS_PER_KEY, MOST_BITMAP_BITS)
    if num_bits < min(range_size, count * _FEWEST_BITS_PER_KEY):
        return table
    key = F.col(keys.columns[0]).cast("bigint")
    position = (
        F.pmod(key if num_bits == range_size else F.xxhash64(key), F.lit(num_bits)) + 1
    )
    bucket = F.bitmap_bucket_number(position)
    bit = F.bitmap_bit_position(position).cast("int")

    def extract_word(index: Column) -> Column:
        return F.conv(F.hex(F.substr("bitmap", 8 * index + 1, F.lit(8))), 16, -10).cast(
            "bigint"
        )

    # An array of words can be read in place, whereas a binary value would be copied for each row.
    words = F.transform(
        F.sequence(F.lit(0), F.lit(_WORDS_PER_BITMAP - 1)), extract_word
    ).alias("_words")
    grouped_keys = keys.dropna().groupBy(bucket.alias("_bucket"))
    bitmaps_df = grouped_keys.agg(F.bitmap_construct_agg(bit).alias("bitmap")).select(
        "_bucket", words
    )
    # Words are big-endian, so reverse the byte order of the bit offset.
    shift = (bit % 64).bitwiseXOR(56)
    is_set = F.getbit(F.get("_words", F.shiftright(bit, 6)), shift) == 1
    return table.join(
        F.broadcast(bitmaps_df), (bucket == F.col("_bucket")) & is_set, "left_semi"
    )
