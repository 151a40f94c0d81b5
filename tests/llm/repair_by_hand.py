"""Turn-by-turn reference implementation of conversation repair, with full audits and no grammar."""

import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

# Maps the previous role's initial to the initials of the roles that may follow it.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for role, text in turns:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        is_duplicate = (role, text) in seen
        is_truncated = not stripped.endswith((".", "!", "?"))
        faults.append(
            "blank"
            if not stripped
            else "duplicate" if is_duplicate else "truncated" if is_truncated else None
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Find the minimum-cost repair with Dijkstra's algorithm, breaking ties by audit string."""
    faults = find_turn_faults(turns)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, position, last_role, repaired = heappop(queue)
        if position == len(turns) and last_role in ("", "a"):
            return cost, audit, list(repaired)
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        edits = [("I", 3, 0, (role, "")) for role in ("user", "assistant")]
        if position < len(turns):
            heappush(queue, (cost + 4, audit + "D", position + 1, last_role, repaired))
            if faults[position] in (None, "truncated"):
                penalty, text = 3 * bool(faults[position]), turns[position][1]
                edits += [
                    ("R", 3 + penalty, 1, (role, text))
                    for role in ("user", "assistant")
                ]
                edits.append(("K", penalty, 1, turns[position]))
        for edit, edit_cost, step, turn in edits:
            if turn[0] and turn[0][0] in ALLOWED_NEXT_ROLES[last_role]:
                next_state = (
                    cost + edit_cost,
                    audit + edit,
                    position + step,
                    turn[0][0],
                    (*repaired, turn),
                )
                heappush(queue, next_state)


def sort_turns(rows: list[tuple]) -> list[tuple]:
    """Sort one conversation's (turn, role, text) rows and return their (role, text) pairs."""
    sort_keys = [
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ]
    return [row[2:] for row in sorted(sort_keys)]


def build_expected_report(rows: list[tuple]) -> tuple:
    turns = sort_turns(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    role_transitions = (
        previous[0][:1] + current[0][:1] for previous, current in pairwise(turns)
    )
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_transitions),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
