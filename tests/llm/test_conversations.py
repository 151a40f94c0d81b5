"""Test conversation repair against an exhaustive reference search. All chat turns are synthetic."""

from collections import Counter, defaultdict
from itertools import pairwise, product
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tablewright.llm import edit_grammar
from tablewright.llm.conversations import SEGMENT_BYTES, repair_conversations
from tablewright.llm.edit_grammar import EditGrammar, re_pair
from tablewright.llm.queries import repair_chat_logs
from tests.llm.repair_by_hand import (
    find_min_cost_repair,
    sort_turns,
    build_expected_report,
)
from tests.llm.support import read_sample_rows, table, with_conflicting_columns
from tests.support import to_multiset, collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = [*["user", "assistant"] * 5, "system", "agent", "tool", "User", "", None]
ENDINGS = [*".....!?", "", "。", ". \n", ". "]


def make_edge_case_conversations() -> dict:
    rng = Random(0)

    def make_turn(index: int) -> tuple:
        text = rng.choice(
            [*[f"t{rng.randrange(30)}{rng.choice(ENDINGS)}"] * 9, " \t", None]
        )
        return (
            rng.choice([*[index] * 9, index + 1, 2 * index, None]),
            rng.choice(ROLES),
            text,
        )

    sizes = {None: 20, -1: 400} | {
        conv_id: rng.randrange(1, 14) for conv_id in range(150)
    }
    conversations = {
        conv_id: list(map(make_turn, range(size))) for conv_id, size in sizes.items()
    }
    conversations[-2] = [(3, "user", "Again.")] * 50 + [
        (4, "assistant", "long " * 300_000)
    ]
    conversations[-3] = [(None, None, None)] * 9
    return conversations


def make_conversations_df(spark, conversations: dict):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    return with_conflicting_columns(table(spark, rows, SCHEMA))


@pytest.mark.parametrize("segment_bytes", [SEGMENT_BYTES, 1000])
def test_report_and_messages_match_reference_for_any_segment_size(spark, segment_bytes):
    conversations = make_edge_case_conversations()
    repair = repair_conversations(
        make_conversations_df(spark, conversations), segment_bytes
    )
    assert (repair.long is None) == (segment_bytes == SEGMENT_BYTES)
    assert to_multiset(repair.report()) == to_multiset(
        [
            (conv_id, *build_expected_report(rows))
            for conv_id, rows in conversations.items()
        ]
    )
    repaired = defaultdict(list)
    for message in repair.messages().orderBy("segment", "position").collect():
        repaired[message.conv_id].append((message.role, message.text))
    for conv_id, rows in conversations.items():
        assert repaired[conv_id] == find_min_cost_repair(sort_turns(rows))[2]


def test_all_conversations_up_to_four_turns_match_reference(spark):
    turn_types = list(
        product(["system", "user", "assistant", "tool"], ["{}.", "{}"])
    ) + [("user", "")]
    templates = (
        template
        for size in range(1, 5)
        for template in product(turn_types, repeat=size)
    )
    conversations = {
        conv_id: [
            (turn, role, text.format(turn))
            for turn, (role, text) in enumerate(template)
        ]
        for conv_id, template in enumerate(templates)
    }
    report = repair_conversations(make_conversations_df(spark, conversations)).report()
    assert to_multiset(report) == to_multiset(
        [
            (conv_id, *build_expected_report(rows))
            for conv_id, rows in conversations.items()
        ]
    )


def test_repair_drops_duplicate_turn_and_relabels_role(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Still there"),
    ]
    rows = [(1, 2 * index, *turn) for index, turn in enumerate(turns)]
    repair = repair_conversations(table(spark, rows, SCHEMA))
    assert collect_tuples(repair.report().drop("repaired_sha256")) == [
        (1, 3, 0, 1, 1, 2, 10, "KKDR")
    ]
    assert collect_tuples(repair.messages().select("edit", "turn", "role")) == [
        ("K", 0, "system"),
        ("K", 2, "user"),
        ("R", 6, "assistant"),
    ]


def test_empty_input_reports_only_expected_conversations(spark):
    repair = repair_conversations(table(spark, [], SCHEMA))
    assert repair.report().isEmpty() and repair.messages().isEmpty()
    expected_ids = table(spark, [(7,), (7,)], "conv_id long")
    assert collect_tuples(repair.report(expected_ids)) == [
        (7, *build_expected_report([]))
    ]


def test_job_report_matches_reference_on_sample_data(spark, sample):
    conversations = defaultdict(list)
    for row in read_sample_rows(sample, "conversations"):
        conversations[row["conv_id"]].append((row["turn"], row["role"], row["text"]))
    expected = [
        (conv_id, *build_expected_report(rows))
        for conv_id, rows in conversations.items()
    ]
    assert to_multiset(repair_chat_logs(spark, sample, report=True)) == to_multiset(
        expected
    )


@examples(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5))
def test_grammar_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences, first_rule=3)

    def expand(symbols) -> list[int]:
        return [
            terminal
            for s in symbols
            for terminal in (expand(rules[s - 3]) if s >= 3 else [s])
        ]

    assert list(map(expand, compressed)) == sequences
    assert set(
        Counter(pair for sequence in compressed for pair in pairwise(sequence)).values()
    ) <= {1}


def test_repetitive_conversations_reuse_cached_matrix_products(monkeypatch):
    calls, multiply = [], edit_grammar.multiply
    monkeypatch.setattr(
        edit_grammar, "multiply", lambda *args: calls.append(1) or multiply(*args)
    )
    exchange = [
        role * edit_grammar.FAULTS
        for role in (edit_grammar.USER, edit_grammar.ASSISTANT)
    ]
    grammar = EditGrammar()
    sequences = [exchange * 4096, exchange * 4096, exchange * 512]
    for _ in range(2):
        assert len(list(grammar.transfers(sequences))) == 3
        assert len(calls) == 13
