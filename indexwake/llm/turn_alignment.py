"""Find the minimum-cost edits that make conversation turns match ``(s?(ua)+)?``.

The grammar, an optional system turn followed by user/assistant pairs, has one string of each
feasible length. Turns are aligned to these strings, closest length first, using the Wagner-Fischer
algorithm (1974). The best cost so far bounds both the lengths and the diagonals to search
(Ukkonen, 1985). Backtracking each alignment gives an *audit*, an edit script with one letter per
operation. Cost ties are broken by the lexicographically smallest audit.

Long conversations are aligned in sections, for each entry and exit *phase* (the last role emitted).
Chaining the sections gives the same result as a single alignment table, in linear time.

Each turn is encoded as its role's initial, or ``x`` for other roles, in uppercase if truncated.
"""

import math
import re
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

# Cost of each edit operation, and the penalty for retaining a truncated turn.
KEEP = 0
REROLE = 2
DELETE = 3
INSERT = 2
TRUNCATION = 1

# Symbol for a turn that must be deleted.
UNUSABLE = "-"

START = "^"
NEXT_ROLES = {START: "su", "s": "u", "u": "a", "a": "u"}
FINAL_PHASES = (START, "a")
ROLE_NAMES = {"u": "user", "a": "assistant"}

SECTION_TURNS = 16

# Minimum cost of leaving a diagonal, as truncation is charged up front and refunded on deletion.
_MIN_DEVIATION_COST = min(INSERT, DELETE - TRUNCATION)
# Upper bound on the extra cost of continuing from one phase instead of any other.
_MAX_RESYNC_COST = max(INSERT + DELETE, 2 * INSERT)
_INFEASIBLE_ALIGNMENT = (math.inf, "")


class Repair(NamedTuple):
    """An edit script with its cost and its entry and exit phases."""

    cost: int
    audit: str
    entry: str
    exit: str


def build_target_roles(entry: str, exit: str, length: int) -> str | None:
    """Return the unique sequence of ``length`` roles between two phases, or None if infeasible."""
    for first_role in NEXT_ROLES[entry]:
        roles = (first_role + ("au" if first_role == "u" else "ua") * length)[:length]
        if (entry + roles).endswith(exit):
            return roles
    return None


def align(turns: str, roles: str, slack: int) -> tuple[float, str]:
    """Return the minimum cost and audit of a banded alignment of ``turns`` to ``roles``.

    The band extends ``slack`` diagonals beyond those between the table's corners. No edit can
    create a system turn, so the cost is infinite if the target needs one and none can be kept.
    """
    length_diff = len(roles) - len(turns)
    low = min(length_diff, 0) - slack
    high = max(length_diff, 0) + slack
    # Fill the table backwards, so that each cell can store the smallest optimal first edit.
    table = {}
    for i in range(len(turns), -1, -1):
        turn = turns[i : i + 1]
        turn_role = turn.lower()
        delete_cost = DELETE - TRUNCATION * turn.isupper()
        for j in range(min(i + high, len(roles)), max(i + low, 0) - 1, -1):
            role = roles[j : j + 1]
            penalty = math.inf if role == "s" else 0
            tail_cost = (
                table.get((i + 1, j + 1), _INFEASIBLE_ALIGNMENT)[0]
                if turn or role
                else 0
            )
            table[i, j] = min(
                (delete_cost + table.get((i + 1, j), _INFEASIBLE_ALIGNMENT)[0], "D"),
                (
                    INSERT + penalty + table.get((i, j + 1), _INFEASIBLE_ALIGNMENT)[0],
                    "I",
                ),
                (
                    (KEEP + tail_cost, "K")
                    if role == turn_role
                    else (REROLE + penalty + tail_cost, "R")
                ),
            )
    if table[0, 0][0] == math.inf:
        return _INFEASIBLE_ALIGNMENT
    i, j, audit = 0, 0, ""
    while (i, j) != (len(turns), len(roles)):
        edit = table[i, j][1]
        i = i + (edit != "I")
        j = j + (edit != "D")
        audit = audit + edit
    return table[0, 0][0], audit


def find_min_cost_repair(symbols: str, entry: str, exit: str) -> Repair | None:
    """Return the best repair from ``entry`` to ``exit`` over all target lengths, if one exists."""
    turns = symbols.replace(UNUSABLE, "")
    # A longer target would need two consecutive insertions, which would be redundant.
    lengths = sorted(
        range(2 * len(turns) + 3), key=lambda length: abs(length - len(turns))
    )
    best = _INFEASIBLE_ALIGNMENT
    rewrite_cost = DELETE * len(turns) + 2 * INSERT
    for length in lengths:
        roles = build_target_roles(entry, exit, length)
        if roles is None or ("s" in roles and "s" not in turns.lower()):
            continue
        if best == _INFEASIBLE_ALIGNMENT:
            best = align(turns, roles, slack=1)
        step_budget = min(best[0], rewrite_cost) // _MIN_DEVIATION_COST - abs(
            length - len(turns)
        )
        if step_budget < 0:
            break
        best = min(best, align(turns, roles, slack=step_budget // 2))
    if best == _INFEASIBLE_ALIGNMENT:
        return None
    cost = (
        best[0]
        + TRUNCATION * sum(map(str.isupper, turns))
        + DELETE * symbols.count(UNUSABLE)
    )
    return Repair(cost, _add_forced_deletions(best[1], symbols), entry, exit)


def find_min_cost_chains(
    pieces: Iterable[Callable[[str], Iterable[Repair]]], entry: str
) -> list[list[Repair]]:
    """Return the minimum-cost repair chain for each unpruned exit phase, sorted by audit.

    Each piece maps an entry phase to its candidate repairs. Insertions at a boundary belong to the
    later piece, so no audit is a prefix of another and extending them preserves their order.
    """
    chains = [(0, entry, None)]
    for get_repairs in pieces:
        candidates = sorted(
            (cost + repair.cost, rank, repair.audit, repair)
            for rank, (cost, phase, _) in enumerate(chains)
            for repair in get_repairs(phase)
        )
        best = {
            c[-1].exit: c
            for c in candidates[::-1]
            if c[0] <= candidates[0][0] + _MAX_RESYNC_COST
        }
        ranked = sorted(best.values(), key=lambda c: c[1:3])
        chains = [
            (cost, repair.exit, (repair, chains[rank][2]))
            for cost, rank, _, repair in ranked
        ]
    return [_backtrack_repairs(latest) for _, _, latest in chains]


def select_min_cost_chain(chains: Iterable[list[Repair]]) -> list[Repair]:
    """Return the chain from :func:`find_min_cost_chains` with the lowest total cost."""
    return min(chains, key=lambda repairs: sum(repair.cost for repair in repairs))


def section_repairs(symbols: str, is_last: bool, entry: str) -> list[Repair]:
    """Return a section's repairs that end the conversation or lead into the next section."""
    exits = FINAL_PHASES if is_last else NEXT_ROLES
    repairs = filter(
        None, (find_min_cost_repair(symbols, entry, exit) for exit in exits)
    )
    return [repair for repair in repairs if is_last or not repair.audit.endswith("I")]


def find_span_repairs(
    symbols: str, is_last: bool, entry: str, repair_fn: Callable = section_repairs
) -> list[Repair]:
    """Apply :func:`section_repairs` across a span of any length, sorting the results by audit.

    Sections often repeat, so pass a cached function as ``repair_fn`` when processing many spans.
    """
    starts = range(0, len(symbols) or 1, SECTION_TURNS)
    sections = (
        partial(
            repair_fn,
            symbols[start : start + SECTION_TURNS],
            is_last and start == starts[-1],
        )
        for start in starts
    )
    return [
        Repair(
            sum(r.cost for r in chain),
            "".join(r.audit for r in chain),
            entry,
            chain[-1].exit,
        )
        for chain in find_min_cost_chains(sections, entry)
    ]


def get_output_turns(
    symbols: str, repair: Repair
) -> list[tuple[int | None, str | None]]:
    """Return each output turn's index among the usable input turns, and its new role.

    The index is None for an inserted turn, and the role is None if it is unchanged.
    """
    usable = enumerate(symbols.replace(UNUSABLE, "").lower())
    phase = repair.entry
    output = []
    for edit in _remove_forced_deletions(repair.audit, symbols):
        source_index, turn_role = (None, None) if edit == "I" else next(usable)
        if edit != "D":
            phase = turn_role if edit == "K" else NEXT_ROLES[phase][-1]
            output.append((source_index, None if edit == "K" else ROLE_NAMES[phase]))
    return output


def _add_forced_deletions(audit: str, symbols: str) -> str:
    """Add a deletion for each unusable turn, before any adjacent insertion as ``D`` sorts first."""
    edits = iter(re.findall("I*[DKR]", audit))
    turn_edits = "".join(
        "D" if symbol == UNUSABLE else next(edits) for symbol in symbols
    )
    return turn_edits + audit[len(audit.rstrip("I")) :]


def _remove_forced_deletions(audit: str, symbols: str) -> list[str]:
    turns = iter(symbols)
    return [edit for edit in audit if edit == "I" or next(turns) != UNUSABLE]


def _backtrack_repairs(latest: tuple | None) -> list[Repair]:
    repairs = []
    while latest:
        repair, latest = latest
        repairs.append(repair)
    return repairs[::-1]
