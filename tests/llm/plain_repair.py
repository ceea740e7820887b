"""Reference implementation of conversation repair, without targets, banding or sectioning."""

import heapq
import string
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}


def find_violations(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, violations = set(), []
    for role, text in turns:
        stripped = text.strip(string.whitespace)
        checks = {"blank": not stripped, "duplicate": (role, text) in seen}
        checks["truncated"] = not stripped.endswith(tuple(".!?"))
        violations.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return violations


def find_min_cost_edits(turns: list[tuple[str, str]]) -> tuple[int, str, list]:
    """Find the minimum-cost repair by uniform-cost search, breaking ties by audit string."""
    violations = find_violations(turns)
    queue = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        last_role = repaired[-1][0][0] if repaired else ""
        if position == len(turns) and last_role in ("", "a"):
            return cost, audit, repaired
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        expected_role = "assistant" if last_role == "u" else "user"
        edits = [(2, "I", 0, [(expected_role, "")])]
        if position < len(turns):
            (role, text), penalty = turns[position], int(
                violations[position] == "truncated"
            )
            edits.append((3, "D", 1, []))
            if violations[position] not in ("blank", "duplicate"):
                edits.append((2 + penalty, "R", 1, [(expected_role, text)]))
                if role.startswith(tuple(ALLOWED_NEXT_ROLES[last_role])):
                    edits.append((penalty, "K", 1, [(role, text)]))
        for edit_cost, edit_code, step, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + step,
                    repaired + added,
                ),
            )


def group_turns_by_conversation(rows: list[tuple]) -> dict:
    """Map each conversation ID to its sorted (turn, role, text) tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in conversations.items()
    }


def report(conversation: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in conversation} - {None}
    turns = [row[1:] for row in conversation]
    cost, audit, repaired = find_min_cost_edits(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(find_violations(turns).count, ["blank", "duplicate", "truncated"]),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
