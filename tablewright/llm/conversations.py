"""Repair chat logs so that user and assistant turns alternate after an optional system turn.

Spark classifies each turn's fault and groups the turns into segments of bounded size. Only their
symbols are sent to Python, where `edit_grammar` plans the edits; column functions then apply them.

Most conversations fit in one segment. A long conversation is sorted across tasks and split into
several. The segments' transfer matrices determine their entry and exit states on the minimum-cost
path, so they can be repaired in parallel with the same result as repairing the whole conversation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewright.llm import edit_grammar as grammar
from tablewright.llm.batches import map_rows
from tablewright.llm.staging import stage, stage_with_count
from tablewright.operators.combine import join_grouped, union_by_name

SEGMENT_BYTES = 4 << 20

_TURN_OVERHEAD_BYTES = 256
_BLOCK_BITS = 14
_FAULTS = {
    "blank": grammar.BLANK,
    "duplicate": grammar.DUPLICATE,
    "truncated": grammar.TRUNCATED,
}
_COUNT_COLUMNS = [*_FAULTS, "illegal", "cost"]
_SPEAKERS = {grammar.USER: "user", grammar.ASSISTANT: "assistant"}
_VALID_ROLE_TRANSITIONS = {
    (grammar.SYSTEM, grammar.USER),
    (grammar.USER, grammar.ASSISTANT),
    (grammar.ASSISTANT, grammar.USER),
}
_PLAN_SCHEMA = (
    "struct<illegal long, cost long, audit string, "
    "steps array<struct<edit string, place int, role string>>>"
)
_TRANSFER_MATRIX_SCHEMA = "array<array<struct<state int, cost long>>>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments of single-segment (``whole``) and any split (``long``) conversations."""

    turns: DataFrame
    whole: DataFrame
    long: DataFrame | None

    def messages(self) -> DataFrame:
        """Return the repaired turns. ``segment`` and ``position`` give the order per ``conv_id``.

        ``edit`` is K if a turn was kept, R if its ``role`` was changed and I if it was inserted.
        An inserted turn has empty ``text`` and a null ``turn``.
        """
        segments = union_by_name(df for df in (self.whole, self.long) if df is not None)
        exploded_messages = F.posexplode("messages").alias("position", "message")
        return segments.select("conv_id", "segment", exploded_messages).select(
            "conv_id", "segment", "position", "message.*"
        )

    def report(self, expected_ids_df: DataFrame | None = None) -> DataFrame:
        """Return one row per ``conv_id``, including ids in ``expected_ids_df`` that have no turns.

        Each row counts the ``gaps`` in turn numbers (null on long overflow), the ``blank``,
        ``duplicate`` and ``truncated`` turns, and the ``illegal`` role transitions. It also has the
        total edit ``cost``, the edit codes as ``audit``, and ``repaired_sha256``, the hash of the
        repaired turns formatted as ``role:text`` lines.
        """
        digest = F.sha2(_format_transcript(), 256).alias("repaired_sha256")
        report_df = self.whole.select("conv_id", *_COUNT_COLUMNS, "audit", digest)
        if self.long is not None:
            report_df = report_df.union(
                _summarize_long_conversations(self.long, report_df.schema.toDDL())
            )
        turn_numbers_df = self.turns.select("conv_id", "turn")
        if expected_ids_df is not None:
            turn_numbers_df = union_by_name(
                [turn_numbers_df, expected_ids_df.select("conv_id")]
            )
        span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
        gaps = (
            F.zeroifnull(span - F.count_distinct("turn")).try_cast("long").alias("gaps")
        )
        gaps_df = turn_numbers_df.groupBy(F.col("conv_id").alias("id")).agg(gaps)
        return gaps_df.join(
            report_df, F.col("id").eqNullSafe(F.col("conv_id")), "left"
        ).select(
            F.col("id").alias("conv_id"),
            "gaps",
            *(F.zeroifnull(name).alias(name) for name in _COUNT_COLUMNS),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias(
                "repaired_sha256"
            ),
        )


def repair_conversations(
    turns: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> RepairResult:
    """Compute each conversation's minimum-cost repair from rows of conv_id, turn, role and text.

    A turn is assigned the first fault that applies: blank if its text is all whitespace, duplicate
    if an earlier turn has the same role and text, or truncated if it does not end in one of
    ``.!?``. Blank and duplicate turns are deleted. Others may be kept, deleted (cost 4), or
    reassigned to user or assistant (cost 3). Inserting an empty turn costs 3, and retaining a
    truncated turn costs an extra 3. Roles are identified by their first letter. Cost ties are
    broken by the audit string that sorts first in ASCII order.

    Turns are ordered by ``turn`` (nulls first), then role and text, so a repeated row counts as a
    duplicate. A null role or text is treated as "", and null ids form one conversation. Other
    columns are ignored, and empty input produces no rows. Texts and conversations are processed in
    full: ``segment_bytes`` only controls how much of a conversation a task holds at a time.
    """
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sizes_df = turns.groupBy(F.col("conv_id").alias("id")).agg(
        F.sum(_estimate_turn_bytes()).alias("bytes")
    )
    long_ids_df, long_count = stage_with_count(
        sizes_df.where(F.col("bytes") > segment_bytes)
    )
    if not long_count:
        return RepairResult(
            turns, _repair_segments(_build_single_segments(turns)), None
        )
    join_condition = F.col("conv_id").eqNullSafe(F.col("id"))
    short_df, long_df = (
        turns.join(long_ids_df, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    long_segments_df = _assign_boundary_states(
        _split_into_segments(long_df, segment_bytes)
    )
    return RepairResult(
        turns,
        _repair_segments(_build_single_segments(short_df)),
        _repair_segments(long_segments_df),
    )


def _estimate_turn_bytes() -> Column:
    return (
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + _TURN_OVERHEAD_BYTES
    )


def _aggregate_turns(
    turns: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``key``, collecting sorted ``turns`` with their symbols and counting each fault."""
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(last_char == "", grammar.BLANK)
        .when(F.col("is_repeat"), grammar.DUPLICATE)
        .when(last_char.isin(*".!?"), grammar.SOUND)
        .otherwise(grammar.TRUNCATED)
    )
    role = F.array_position(
        F.lit(list(grammar.ROLE_INITIALS)), F.left("role", F.lit(1))
    )
    symbol = (role * grammar.FAULTS + F.col("fault")).cast("tinyint").alias("symbol")
    turn = F.struct("turn", "role", "text", "is_repeat", symbol)
    counts = (
        F.count_if(F.col("fault") == code).alias(name) for name, code in _FAULTS.items()
    )
    grouped = turns.withColumn("fault", fault).groupBy(*key)
    return grouped.agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), *counts, *extra_aggs
    )


def _build_single_segments(turns: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged_df = turns.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(dedup_window) > 1
    )
    defaults = {"segment": 0, "entry": grammar.START, "exit": grammar.FINISHED}
    return _aggregate_turns(
        flagged_df,
        ["conv_id"],
        *(F.lit(defaults[name]).alias(name) for name in defaults),
    )


def _split_into_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Group consecutive turns into segments with unique ids that increase within a conversation."""
    # The last sort key allows even identical rows to be spread across tasks.
    sorted_df = turns.withColumn("origin", F.spark_partition_id()).orderBy(
        *turns.columns, "origin"
    )
    content_hash = F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256).alias(
        "content"
    )
    indexed_df = stage(
        sorted_df.select(
            "*", content_hash, F.monotonically_increasing_id().alias("slot")
        )
    )
    first_seen_df = indexed_df.groupBy("content").agg(
        F.min("slot").alias("first"), F.count("*").alias("rows")
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("slot")
    flagged_df = (
        join_grouped(indexed_df, first_seen_df.where("rows > 1"), "content", "left")
        .withColumn(
            "is_repeat", F.coalesce(F.col("slot") > F.col("first"), F.lit(False))
        )
        .withColumn("block", F.shiftright("slot", _BLOCK_BITS))
        .withColumn(
            "piece",
            F.floor(F.sum(_estimate_turn_bytes()).over(block_window) / segment_bytes),
        )
    )
    return stage(
        _aggregate_turns(
            flagged_df, ["conv_id", "block", "piece"], F.min("slot").alias("segment")
        )
    )


def _assign_boundary_states(segments: DataFrame) -> DataFrame:
    """Add each segment's ``entry`` and ``exit`` state, computed from transfer matrices alone."""
    matrix_type = to_arrow_type(DataType.fromDDL(_TRANSFER_MATRIX_SCHEMA))

    @F.arrow_udf(_TRANSFER_MATRIX_SCHEMA)
    def compute_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = grammar.EditGrammar()
        for sequences in batches:
            costs = [
                [[(state, cost) for state, (cost, _) in row.items()] for row in matrix]
                for matrix in rules.transfers(sequences.to_pylist())
            ]
            yield pa.array(costs, matrix_type)

    matrices_df = segments.select(
        "conv_id", "segment", compute_matrices("turns.symbol").alias("routes")
    )
    sorted_df = matrices_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    states_df = map_rows(
        sorted_df, _find_min_cost_states, "segment long, entry int, exit int"
    )
    return segments.join(states_df, "segment")


def _find_min_cost_states(segments: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each segment's entry and exit state on the minimum-cost path.

    Uses the same matrix product as within a segment, tracking boundary states instead of edits.
    """

    def build_matrix(segment: int, rows: list) -> grammar.TransferMatrix:
        return [
            {
                cell["state"]: (cell["cost"], [segment, entry_state, cell["state"]])
                for cell in row
            }
            for entry_state, row in enumerate(rows)
        ]

    (end_matrix,) = grammar.EditGrammar().transfers([[grammar.END_OF_CONVERSATION]])
    for _, group in groupby(segments, itemgetter(0)):
        product = reduce(
            grammar.multiply, (build_matrix(*segment[1:]) for segment in group)
        )
        _, path = grammar.multiply(product, end_matrix)[grammar.START][grammar.FINISHED]
        *preceding_segments, (last_segment, entry_state, _), _ = grammar.iter_leaves(
            path
        )
        yield from map(tuple, preceding_segments)
        yield last_segment, entry_state, grammar.FINISHED


def _repair_segments(segments: DataFrame) -> DataFrame:
    """Plan each segment's edits from entry to exit state, and apply them to build ``messages``."""
    plan_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    @F.arrow_udf(_PLAN_SCHEMA)
    def compute_plans(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        rules = grammar.EditGrammar()
        for sequences, entry_states, exit_states in batches:
            symbols = map(bytes, sequences.to_pylist())
            requests = list(
                zip(symbols, entry_states.to_pylist(), exit_states.to_pylist())
            )
            plans = _plan_edits(rules, list(dict.fromkeys(requests)))
            yield pa.array([plans[request] for request in requests], plan_type)

    def build_message(step: Column) -> Column:
        turn = F.get("turns", step["place"])
        return F.struct(
            step["edit"].alias("edit"),
            turn["turn"].alias("turn"),
            F.coalesce(step["role"], turn["role"]).alias("role"),
            F.coalesce(turn["text"], F.lit("")).alias("text"),
        )

    boundary_roles = (
        F.element_at("turns.symbol", index) / grammar.FAULTS for index in (1, -1)
    )
    return (
        segments.withColumn("plan", compute_plans("turns.symbol", "entry", "exit"))
        .select("conv_id", "segment", "turns", *_FAULTS, "plan.*")
        .withColumn("messages", F.transform("steps", build_message))
        .withColumn("outer_roles", F.array(*boundary_roles).cast("array<int>"))
        .drop("turns", "steps")
    )


def _plan_edits(
    rules: grammar.EditGrammar, requests: list[tuple]
) -> dict[tuple, tuple]:
    """Return the edit plan for each distinct (symbols, entry state, exit state) request."""
    end_marker = bytes([grammar.END_OF_CONVERSATION])
    sequences = [
        symbols + end_marker * (exit_state == grammar.FINISHED)
        for symbols, _, exit_state in requests
    ]
    plans = {}
    for request, matrix in zip(requests, rules.transfers(sequences)):
        symbols, entry_state, exit_state = request
        cost, rope = matrix[entry_state][exit_state]
        audit, roles = "".join(grammar.iter_leaves(rope)), [
            s // grammar.FAULTS for s in symbols
        ]
        illegal_count = sum(
            pair not in _VALID_ROLE_TRANSITIONS for pair in pairwise(roles)
        )
        plans[request] = (
            illegal_count,
            cost,
            audit,
            list(_iter_edit_steps(audit, roles, entry_state)),
        )
    return plans


def _iter_edit_steps(audit: str, roles: list[int], state: int) -> Iterator[tuple]:
    """Yield each repaired turn's edit code, source index (None if inserted) and any new role."""
    turn_indices = iter(range(len(roles)))
    for edit in audit:
        turn_index = None if edit == grammar.INSERT else next(turn_indices)
        if edit == grammar.KEEP:
            state = roles[turn_index]
            yield edit, turn_index, None
        elif edit != grammar.DELETE:
            state = grammar.next_speaker(state)
            yield edit, turn_index, _SPEAKERS[state]


def _format_transcript() -> Column:
    lines = F.transform(
        "messages", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    return F.array_join(lines, "\n")


def _summarize_long_conversations(segments: DataFrame, schema: str) -> DataFrame:
    """Aggregate segments into one report row per conversation.

    Partial SHA-256 digests cannot be merged, so each conversation's segments are hashed in order.
    """

    def merge_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            totals, audits, digest = (
                dict.fromkeys(_COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
            )
            separator, previous_role = b"", None
            for _, _, *counts, audit, (first_role, last_role), transcript in group:
                totals = {
                    name: totals[name] + count
                    for name, count in zip(_COUNT_COLUMNS, counts)
                }
                if audits:
                    totals["illegal"] += (
                        previous_role,
                        first_role,
                    ) not in _VALID_ROLE_TRANSITIONS
                audits.append(audit)
                previous_role = last_role
                if transcript:
                    digest.update(separator + transcript)
                    separator = b"\n"
            yield conv_id, *totals.values(), "".join(audits), digest.hexdigest()

    transcript = _format_transcript().cast("binary").alias("transcript")
    summaries_df = segments.select(
        "conv_id", "segment", *_COUNT_COLUMNS, "audit", "outer_roles", transcript
    )
    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_rows(sorted_df, merge_segments, schema)
