"""Fuzzy line deduplication using a deletion-neighbourhood join.

Two lines are within k edits if and only if deleting at most one character from each, at the same k
positions, makes them equal (Bocek et al., 2007). Each line emits these variants as hashed join
keys. Because a key encodes the positions, all lines that share it are within k edits of each other,
so each is compared only with the earliest line in the group rather than pairwise.

Emitting a variant per character would blow up the data, and most variants would match nothing.
Candidates are therefore pruned first by deleting k out of k + 1 whole blocks and keeping a line
only if another line shares the remainder. For a single edit, this is repeated recursively within
the deleted block, which makes the cost linear in line length. Neither step causes false negatives.

The implementation uses only built-in column functions.
"""

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.llm.corpus import DOCUMENT_KEY, document_key, to_keyed_rows
from tablewright.llm.staging import stage, stage_with_metrics
from tablewright.operators.combine import join_grouped

MAX_EDITS = 1

_BLOCKS = 16
_SHORT_SPAN_LENGTH = 16
_PADDING = " \t\r"
_LINE_KEY = [*DOCUMENT_KEY, "position"]
_CONTENT_KEY = ["hash", "second_hash"]


def dedupe_lines(
    documents: DataFrame, max_edits: int = MAX_EDITS, min_fuzzy_length: int = 0
) -> DataFrame:
    """Remove every line that is within ``max_edits`` edits of an earlier line.

    A line is earlier if it has a lower ``doc_id`` or comes first in the same text, even if it is
    itself removed. Distance is character-level Levenshtein distance after trimming spaces, tabs and
    carriage returns. Lines are never truncated. If one edit could change the meaning of a short
    line, set ``min_fuzzy_length``: shorter lines then only match exact duplicates. With more than
    one edit, each candidate line generates O(length ** max_edits) variants.

    All rows are preserved and only ``text`` changes, becoming empty if every line is removed. Blank
    lines and null texts are unchanged. Null ids sort last. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered
    by hash. Empty input returns no rows.
    """
    duplicates = _find_duplicate_lines(documents, max_edits, min_fuzzy_length)
    positions = F.sort_array(F.collect_set("position")).alias("dropped")
    dropped_positions = stage(duplicates.groupBy(*DOCUMENT_KEY).agg(positions))
    deduped_text = _remove_lines_at(F.col("row.text"), F.col("dropped"))
    text = F.when(F.col("dropped").isNotNull(), deduped_text).otherwise(
        F.col("row.text")
    )
    joined = to_keyed_rows(documents).join(dropped_positions, DOCUMENT_KEY, "left")
    return joined.select(
        [
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in documents.columns
        ]
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions``, which must be sorted in ascending order.

    The lambdas must not reference ``text``. Spark inlines this expression into downstream filters
    on the result, and would then re-split the whole text once per line.
    """

    def build_mask_segment(position: Column, index: Column) -> Column:
        kept_before = position - F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))
        return F.array_append(F.array_repeat(F.lit(False), kept_before), True)

    masked_lines = F.zip_with(
        F.split(text, "\n"),
        F.flatten(F.transform(positions, build_mask_segment)),
        lambda line, is_dropped: F.when(is_dropped, None).otherwise(line),
    )
    return F.array_join(masked_lines, "\n")


def _find_duplicate_lines(
    documents: DataFrame, max_edits: int, min_fuzzy_length: int
) -> DataFrame:
    """Return the keys of lines to remove. Exact duplicates are found first, by a 128-bit hash."""
    texts = documents.select(*document_key(), "text")
    lines = _trim_lines(
        texts.select(*DOCUMENT_KEY, F.posexplode(F.split("text", "\n")))
    )
    length = F.col("length")
    context_hashes = [
        _delete_blocks(F.col("line"), length, deletions, max_edits + 1)[0]
        for deletions in _enumerate_block_deletions(max_edits, max_edits + 1)
    ]
    hashed = stage(
        lines.filter(F.col("line") != "").select(
            *_LINE_KEY,
            F.xxhash64("line").alias("hash"),
            F.xxhash64(length, "line").alias("second_hash"),
            F.when(length >= min_fuzzy_length, F.array(*context_hashes)).alias(
                "outlines"
            ),
        )
    )
    content_groups = hashed.groupBy(*_CONTENT_KEY).agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"), F.count("*").alias("copies")
    )
    first_seen = stage(content_groups.filter("copies > 1"))
    joined = hashed.join(first_seen, _CONTENT_KEY, "left")
    is_duplicate = F.coalesce(F.struct(*_LINE_KEY) > F.col("first"), F.lit(False))
    exact_duplicates = joined.filter(is_duplicate).select(*_LINE_KEY)
    if not max_edits:
        return exact_duplicates

    contexts = hashed.select(
        *_LINE_KEY, *_CONTENT_KEY, F.explode("outlines").alias("context")
    )
    candidates = (
        _filter_shared_context(contexts)
        .join(first_seen, _CONTENT_KEY, "left")
        .filter(~is_duplicate)
    )
    positions = stage(
        candidates.groupBy(*DOCUMENT_KEY).agg(F.collect_set("position").alias("wanted"))
    )
    return exact_duplicates.union(
        _find_near_duplicates(stage(_select_lines_at(texts, positions)), max_edits)
    )


def _trim_lines(lines: DataFrame) -> DataFrame:
    """Rename the columns to the line key and ``line``, trim each line and add its ``length``."""
    trimmed = lines.toDF(*_LINE_KEY, "line").withColumn(
        "line", F.btrim("line", F.lit(_PADDING))
    )
    return trimmed.withColumn("length", F.length("line"))


def _select_lines_at(texts: DataFrame, positions: DataFrame) -> DataFrame:
    with_lines = texts.join(positions, DOCUMENT_KEY).withColumn(
        "lines", F.split("text", "\n")
    )
    exploded = with_lines.select(
        *DOCUMENT_KEY, "lines", F.explode("wanted").alias("position")
    )
    return _trim_lines(exploded.select(*_LINE_KEY, F.col("lines")[F.col("position")]))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the keys of those within ``max_edits`` of an earlier line."""
    spans = lines.withColumns({"context": F.lit(0).cast("long"), "rest": F.col("line")})
    if max_edits == 1:
        spans = _narrow_to_differing_spans(spans.withColumn("hash", F.xxhash64("line")))
    variants = _deletion_variants(
        spans.select(*_LINE_KEY, "context", "rest"), max_edits
    )
    line = F.struct(F.struct(*_LINE_KEY).alias("place"), "context", "rest")
    earliest = variants.groupBy("variant").agg(
        F.min(line).alias("earliest"), F.count("*").alias("lines")
    )
    is_within_distance = F.levenshtein("rest", "earliest.rest", max_edits) >= 0
    return (
        join_grouped(variants, earliest.filter("lines > 1"), "variant")
        .filter(F.struct(*_LINE_KEY) > F.col("earliest.place"))
        .filter((F.col("context") == F.col("earliest.context")) & is_within_distance)
        .select(*_LINE_KEY)
    )


def _deletion_variants(spans: DataFrame, max_edits: int) -> DataFrame:
    """Emit a ``variant`` hash per way of deleting 0 or 1 characters at ``max_edits`` positions."""
    variants = spans.withColumns({"variant": F.col("context"), "tail": F.col("rest")})
    for _ in range(max_edits):
        # Even steps fall between two characters and delete nothing; odd steps delete one.
        step = F.explode(F.sequence(F.lit(0), 2 * F.length("tail")))
        start = F.shiftright("step", 1)
        end = F.shiftright(F.col("step") + 1, 1)
        variants = variants.withColumn("step", step).withColumns(
            {
                "variant": F.xxhash64("variant", F.left(F.col("tail"), start)),
                "tail": F.substr(F.col("tail"), end + 1),
            }
        )
    return variants.select(
        *spans.columns, F.xxhash64("variant", "tail").alias("variant")
    )


def _narrow_to_differing_spans(pending: DataFrame) -> DataFrame:
    """Narrow lines to the short spans (``rest``) that differ when all else (``context``) matches."""
    deletions = array_literal(
        [deletion for (deletion,) in _enumerate_block_deletions(1, _BLOCKS)],
        "array<int>",
    )
    block, delta = F.col("cut")[0], F.col("cut")[1]
    context_hash, span = _delete_blocks(
        F.col("rest"), F.col("length"), [(block, delta)], _BLOCKS
    )
    # Subtract the length delta so that all lines sharing a context agree on the span length.
    is_long = F.length(span) - delta > _SHORT_SPAN_LENGTH

    short_spans = []
    while True:
        spans = pending.withColumn("cut", F.explode(deletions)).select(
            *_LINE_KEY,
            "hash",
            F.xxhash64("context", context_hash).alias("context"),
            span.alias("rest"),
            is_long.alias("is_long"),
        )
        candidates, metrics = stage_with_metrics(
            _filter_shared_context(spans), long=F.count_if("is_long")
        )
        short_spans.append(
            candidates.filter("not is_long").select(*_LINE_KEY, "context", "rest")
        )
        if not metrics["long"]:
            return reduce(DataFrame.union, short_spans)
        pending = candidates.filter("is_long").withColumn("length", F.length("rest"))


def _filter_shared_context(df: DataFrame) -> DataFrame:
    """Keep rows whose ``context`` occurs with more than one distinct line ``hash``."""
    has_multiple_hashes = (F.min("hash") != F.max("hash")).alias("varied")
    shared_contexts = df.groupBy("context").agg(has_multiple_hashes).filter("varied")
    return join_grouped(df, shared_contexts, "context", "left_semi")


def _enumerate_block_deletions(
    max_edits: int, num_blocks: int
) -> list[list[tuple[int, int]]]:
    """List every combination of blocks that could contain the edits, as (block, delta) pairs.

    A delta is the change in a block's length, in characters, relative to the shorter line of a
    pair. The shorter line itself matches with all deltas set to zero.
    """
    valid_deltas = [
        deltas
        for deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(deltas) >= 0 and sum(map(abs, deltas)) <= max_edits
    ]
    block_sets = combinations(range(num_blocks), max_edits)
    return [
        list(zip(blocks, deltas)) for blocks in block_sets for deltas in valid_deltas
    ]


def _delete_blocks(
    text: Column, length: Column, deletions: list, num_blocks: int
) -> tuple[Column, Column]:
    """Delete the given blocks and return (hash of the remaining text, deleted characters)."""
    base_length = length.cast("long") - sum(delta for _, delta in deletions)
    hash_inputs = [base_length]
    deleted = []
    end = F.lit(0)
    shift = 0
    for block, delta in deletions:
        start = (base_length * block / num_blocks).cast("int") + shift
        hash_inputs.append(F.substr(text, end + 1, start - end))
        shift += delta
        end = (base_length * (block + 1) / num_blocks).cast("int") + shift
        deleted.append(F.substr(text, start + 1, end - start))
    return F.xxhash64(*hash_inputs, F.substr(text, end + 1)), F.concat(*deleted)
