"""Find minimum-cost edits that make turn sequences valid, using grammar compression.

A sequence is valid if the automaton ``(s?(ua)+)?`` accepts it. A span of turns is represented as a
min-plus transfer matrix that stores the minimum cost and its edit script (audit trail) for each
entry and exit state. Re-Pair (Larsson and Moffat, 2000) compresses the sequences by creating a
rule for every repeated pair. A rule's matrix is the product of the matrices of its two symbols,
computed once and shared by all conversations that contain it.

Edit scripts are stored as ropes (nested pairs of scripts), so multiplication copies no strings.
Insertions are attached to the following turn. As a result, no script for a span is a prefix of
another, and appending to scripts preserves their ASCII order. A matrix stores each state's
transitions in that order, which breaks ties without comparing ropes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import Any

# A turn is encoded as the symbol role * FAULTS + fault.
ROLE_INITIALS = "sua"
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = 4
END_OF_CONVERSATION = 16

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATION_COST = 3

# For each entry state, maps exit state to (cost, edit script rope), ordered by edit script.
TransferMatrix = list[dict[int, tuple[int, Any]]]

_GAP = -1
_MAX_CACHED_RULES = 20_000


class EditGrammar:
    """Transfer matrices for symbols and grammar rules, cached for reuse across batches."""

    def __init__(self):
        self._terminals = [
            *map(_turn_transfer, range(END_OF_CONVERSATION)),
            _closing_transfer(),
        ]
        self._transfers = list(self._terminals)
        self._rules = {}

    def transfers(self, sequences: Sequence[Sequence[int]]) -> Iterator[TransferMatrix]:
        """Return the transfer matrix of each symbol sequence. Sequences must be non-empty."""
        if len(self._rules) > _MAX_CACHED_RULES:
            self._transfers, self._rules = list(self._terminals), {}
        rules, compressed = re_pair(sequences, first_rule=len(self._terminals))
        cache_indices = list(range(len(self._terminals)))
        for left, right in rules:
            cache_indices.append(self._rule(cache_indices[left], cache_indices[right]))
        matrices = [self._transfers[index] for index in cache_indices]
        return (
            reduce(multiply, map(matrices.__getitem__, symbols))
            for symbols in compressed
        )

    def _rule(self, left: int, right: int) -> int:
        if (left, right) not in self._rules:
            self._rules[left, right] = len(self._transfers)
            self._transfers.append(
                multiply(self._transfers[left], self._transfers[right])
            )
        return self._rules[left, right]


def multiply(first: TransferMatrix, second: TransferMatrix) -> TransferMatrix:
    """Compute the min-plus product. Paths are visited in edit script order; ties keep the first."""
    product = []
    for transitions in first:
        best = {}
        for mid_state, (cost, script) in transitions.items():
            for state, (next_cost, next_script) in second[mid_state].items():
                if state not in best or cost + next_cost < best[state][0]:
                    best.pop(state, None)
                    best[state] = cost + next_cost, (script, next_script)
        product.append(best)
    return product


def iter_leaves(rope: Any) -> Iterator[Any]:
    """Yield the leaves of a rope from left to right, avoiding recursion to support any depth."""
    stack = [rope]
    while stack:
        if type(node := stack.pop()) is tuple:
            stack += reversed(node)
        else:
            yield node


def re_pair(
    sequences: Iterable[Sequence[int]], first_rule: int
) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace the most frequent adjacent pair with a new symbol until no pair occurs twice.

    Return the pair for each new symbol, numbered from ``first_rule``, and the compressed sequences.
    """
    symbols = [
        _GAP,
        *(symbol for sequence in sequences for symbol in (*sequence, _GAP)),
    ]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols)))
    pair_positions = defaultdict(set)
    for pos, pair in enumerate(pairwise(symbols)):
        pair_positions[pair].add(pos)

    def pair_at(pos: int) -> tuple[int, int]:
        return symbols[pos], symbols[next_pos[pos]]

    def build_heap_entries(pairs: Iterable[tuple[int, int]]) -> list[tuple]:
        return [
            (-len(pair_positions[p]), p)
            for p in pairs
            if len(pair_positions[p]) > 1 and _GAP not in p
        ]

    rules = []
    heap = build_heap_entries(pair_positions)
    heapify(heap)
    while heap:
        neg_count, pair = heappop(heap)
        changed_pairs = {pair}
        if -neg_count == len(pair_positions[pair]):
            for left in sorted(pair_positions[pair]):
                if left in pair_positions[pair]:
                    before, right = prev_pos[left], next_pos[left]
                    for pos in (before, left, right):
                        pair_positions[pair_at(pos)].discard(pos)
                    symbols[left], symbols[right] = first_rule + len(rules), None
                    next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                    for pos in (before, left):
                        pair_positions[pair_at(pos)].add(pos)
                        changed_pairs.add(pair_at(pos))
            rules.append(pair)
        for entry in build_heap_entries(changed_pairs):
            heappush(heap, entry)

    remaining = [symbol for symbol in symbols if symbol is not None]
    gap_positions = [pos for pos, symbol in enumerate(remaining) if symbol == _GAP]
    return rules, [
        remaining[before + 1 : after] for before, after in pairwise(gap_positions)
    ]


def next_speaker(state: int) -> int:
    """Return the role (user or assistant) expected in ``state``. It doubles as the next state."""
    return ASSISTANT if state == AFTER_USER else USER


def _turn_transfer(symbol: int) -> TransferMatrix:
    role, fault = divmod(symbol, FAULTS)
    penalty = TRUNCATION_COST if fault == TRUNCATED else 0

    def iter_transitions(state: int) -> Iterator[tuple[str, int, int]]:
        # Two insertions suffice: a third would reach the same state as the first.
        for insertions in ("", INSERT, INSERT * 2):
            yield insertions + DELETE, state, 0
            if fault not in (BLANK, DUPLICATE):
                yield insertions + REROLE, next_speaker(state), penalty
                if role == next_speaker(state) or (state, role) == (START, SYSTEM):
                    yield insertions + KEEP, role, penalty
            state = next_speaker(state)

    return [_min_cost_transitions(iter_transitions(state)) for state in range(FINISHED)]


def _closing_transfer() -> TransferMatrix:
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return [
        _min_cost_transitions([(INSERT * count, FINISHED, 0)])
        for count in missing_turns.values()
    ]


def _min_cost_transitions(
    transitions: Iterable[tuple[str, int, int]],
) -> dict[int, tuple[int, str]]:
    """Build a matrix row from (edit script, exit state, penalty) candidates.

    Keep the cheapest candidate per exit state, adding its penalty to the cost of its edits.
    """
    best = {}
    for script, state, penalty in transitions:
        candidate = sum(map(EDIT_COSTS.get, script)) + penalty, script
        best[state] = min(best.get(state, candidate), candidate)
    return dict(sorted(best.items(), key=lambda item: item[1][1]))
