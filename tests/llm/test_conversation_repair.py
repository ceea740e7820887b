"""Tests for conversation repair. All turns are synthetic, and many are deliberately corrupted."""

import random
from collections import Counter
from itertools import product

import pytest

from indexwake.llm import turn_alignment
from indexwake.llm.conversation_repair import (
    repair_conversations,
    build_repair_reports,
    explode_repaired_turns,
)
from indexwake.llm.turn_alignment import START, find_span_repairs
from tests.builders import table, tuples
from tests.llm import plain_repair
from tests.llm.corpus import row_multiset

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLLIDING_COLUMNS = ["part", "audit", "copies", "previous", "fault", "size", "a.b"]


def assert_min_cost_repair(symbols: str) -> None:
    turns = [
        (symbol.lower(), "" if symbol == "-" else f"{i}{'.' * symbol.islower()}")
        for i, symbol in enumerate(symbols)
    ]
    assert (
        min(find_span_repairs(symbols, True, START))[:2]
        == plain_repair.find_min_cost_edits(turns)[:2]
    )


def edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    roles = [*["user", "assistant"] * 4, "system", "admin", "User", "tool", "", None]
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\xa0",
        "Yes.",
        "Yes. \n",
        "Why?\x85",
        "😀!",
        "so then",
    ]

    def generate_turn(conv_id, turn_numbers):
        text = rng.choice([rng.choice(texts), f"{rng.random()}{rng.choice('.?! ')}"])
        return conv_id, rng.choice(turn_numbers), rng.choice(roles), text

    short_conv_turns = [
        generate_turn(rng.choice([None, *range(60)]), [None, *range(-1, 8)])
        for _ in range(400)
    ]
    long_conv_turns = [generate_turn(100, [None, *range(500)]) for _ in range(300)]
    duplicate_turns = [(101, 1, "user", "Again?")] * 200 + [
        (101, 2, "assistant", "word " * 500_000)
    ]
    return [
        *short_conv_turns,
        *short_conv_turns[:20],
        *long_conv_turns,
        *duplicate_turns,
        (102, 0, "user", None),
    ]


def test_all_short_conversations_minimize_cost_then_audit_string():
    for length in range(5):
        for symbols in product("suaxSUA-", repeat=length):
            assert_min_cost_repair("".join(symbols))


@pytest.mark.parametrize("section_turns", [1, 3, turn_alignment.SECTION_TURNS, 1000])
def test_repair_is_independent_of_section_size(monkeypatch, section_turns):
    monkeypatch.setattr(turn_alignment, "SECTION_TURNS", section_turns)
    rng = random.Random(section_turns)
    for fragments in (["ua", "ua", *"suaxSUAX-"], ["UU", "AA"], ["---", *"sSX"]) * 60:
        assert_min_cost_repair("".join(rng.choices(fragments, k=rng.randint(1, 25))))


@pytest.mark.parametrize(
    "session, part_bytes", [("spark", 4 << 20), ("strained", 2_000)]
)
def test_edge_cases_match_reference_with_and_without_splitting(
    session, part_bytes, request
):
    turns_df = table(request.getfixturevalue(session), SCHEMA, edge_case_turns())
    parts_df = repair_conversations(
        turns_df.selectExpr(
            "*", *[f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS]
        ),
        part_bytes,
    )
    conversations = plain_repair.group_turns_by_conversation(edge_case_turns()).items()
    assert row_multiset(build_repair_reports(parts_df)) == Counter(
        (conv_id, *plain_repair.report(turns)) for conv_id, turns in conversations
    )
    assert row_multiset(
        explode_repaired_turns(parts_df).drop("source_turn")
    ) == Counter(
        (conv_id, i, *repaired_turn)
        for conv_id, turns in conversations
        for i, repaired_turn in enumerate(
            plain_repair.find_min_cost_edits([row[1:] for row in turns])[2]
        )
    )
    part_sizes = tuples(parts_df.filter("conv_id = 100").selectExpr("size(turns)"))
    assert len(part_sizes) == 1 if session == "spark" else max(part_sizes) < (20,)


def test_repaired_turns_record_source_turn(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 3, "assistant", "Hello."),
        (1, 4, "user", " "),
    ]
    parts_df = repair_conversations(table(spark, SCHEMA, rows))
    assert tuples(parts_df, "gaps", "cost", "audit") == [(2, 5, "KIKD")]
    assert tuples(explode_repaired_turns(parts_df)) == [
        (1, 0, "system", "Be brief.", 0),
        (1, 1, "user", "", None),
        (1, 2, "assistant", "Hello.", 3),
    ]
    assert (
        parts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_empty_input_returns_no_rows_and_gap_overflow_returns_null(spark):
    parts_df = repair_conversations(table(spark, SCHEMA, []))
    assert (
        build_repair_reports(parts_df).isEmpty()
        and explode_repaired_turns(parts_df).isEmpty()
    )
    boundary_rows = [
        (1, -(2**63), "user", "First?"),
        (1, 2**63 - 1, "assistant", "Last."),
    ]
    parts_df = repair_conversations(table(spark, SCHEMA, boundary_rows))
    assert tuples(build_repair_reports(parts_df), "gaps", "audit") == [(None, "KK")]
