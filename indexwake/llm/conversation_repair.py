"""Detect faults in chat conversations and repair their structure at minimum edit cost.

Faults are detected with window functions and aggregations. Python receives one symbol per turn and
returns the edits (see :mod:`.turn_alignment`). A normal-sized conversation is shuffled once and
forms one *part*. An oversized one is split into parts repaired in parallel, with the same result.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from indexwake.errors import require_columns
from indexwake.functions.sql import CUMULATIVE_FRAME, assign, alias_expressions, over
from indexwake.llm.documents import bind_variables
from indexwake.llm.turn_alignment import (
    NEXT_ROLES,
    START,
    UNUSABLE,
    Repair,
    find_min_cost_chains,
    select_min_cost_chain,
    section_repairs,
    find_span_repairs,
    get_output_turns,
)
from indexwake.operators.lookup import Lookup, join_lookup
from indexwake.operators.ordered import OrderedGroups
from indexwake.scratch import checkpoint

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_SORT_COLUMNS = ["turn", "role", "text"]
_ROW_BYTES_SQL = "256L + octet_length(role) + octet_length(text)"
_SECTION_CACHE_SIZE = 1 << 14

_FAULT_SQL = r"""
    CASE WHEN text NOT RLIKE r'[^\x20\x09-\x0D]' THEN 'blank'
         WHEN is_repeat THEN 'duplicate'
         WHEN text NOT RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 'truncated' END"""


def repair_conversations(turns: DataFrame, part_bytes: int = 4 << 20) -> DataFrame:
    """Return ``COUNT_COLUMNS``, ``audit`` and repaired ``turns`` per ``conv_id`` and ``part``.

    Only a row's first fault is counted. It is ``blank`` if it has only ASCII whitespace, a
    ``duplicate`` if its role and text appeared earlier, and ``truncated`` unless it ends in ``.``,
    ``!`` or ``?``. ``gaps`` counts skipped turn numbers, and ``illegal`` counts transitions other
    than system-user, user-assistant and assistant-user. Roles are identified by their first letter.

    A repaired conversation is either empty or has complete exchanges after at most one system turn.
    Each row is kept (``K``), assigned another role (``R``) or deleted (``D``), and empty turns can
    be inserted (``I``). Blanks and duplicates are always deleted. The audit is the minimum-cost
    edit script, with ties broken alphabetically. Conversations of up to ``part_bytes`` are not
    split and have ``is_whole`` set.

    Rows are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated
    as empty, and rows with a null id form one conversation. Repeated rows count as duplicates.
    Texts are never split or truncated, a gap count that overflows a long is null, other columns
    are ignored regardless of name, and empty input produces empty output.
    """
    require_columns(turns, ["conv_id", *_SORT_COLUMNS], "the conversations")
    df = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    sizes = df.groupBy("conv_id").agg(*alias_expressions(size=f"sum({_ROW_BYTES_SQL})"))
    oversized_ids = Lookup.of(sizes.where(f"size > {part_bytes}").select("conv_id"))
    if not oversized_ids.row_count:
        return _repair_parts(_build_unsplit_parts(df))
    normal_df, oversized_df = (
        oversized_ids.attach_to(df, ["conv_id"], how) for how in ("anti", "semi")
    )
    return _repair_parts(_build_unsplit_parts(normal_df)).union(
        _repair_parts(_build_split_parts(oversized_df, part_bytes))
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with ``turn`` numbered consecutively from zero.

    ``source_turn`` is the original turn number, or null for an inserted turn.
    """
    offset_sql = f"sum(size) {over(['conv_id'], ['part'], CUMULATIVE_FRAME)} - size AS first_turn"
    split_parts = parts.where("NOT is_whole")
    sizes = split_parts.selectExpr("conv_id", "part", "size(turns) AS size")
    with_offsets = join_lookup(
        split_parts,
        sizes.selectExpr("conv_id", "part", offset_sql),
        ["conv_id", "part"],
    )
    return (
        assign(parts.where("is_whole"), first_turn="0L")
        .unionByName(with_offsets)
        .selectExpr("conv_id", "first_turn", "posexplode(turns) AS (place, written)")
        .selectExpr("conv_id", "first_turn + place AS turn", "written.*")
    )


def build_repair_reports(parts: DataFrame) -> DataFrame:
    """Report each conversation's ``COUNT_COLUMNS``, ``audit`` and SHA-256 of ``role:text`` lines.

    The digest must be computed sequentially, so the parts of an oversized conversation stream
    through a single task one at a time. :func:`explode_repaired_turns` has no such step.
    """
    lines_sql = (
        r"array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n')"
    )
    columns = ["conv_id", *COUNT_COLUMNS, "audit"]
    unsplit_reports = parts.where("is_whole").selectExpr(
        *columns, f"sha2({lines_sql}, 256) AS repaired_sha256"
    )
    schema = to_arrow_schema(unsplit_reports.schema.toNullable())

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
            digest, separator, part_reports = hashlib.sha256(), b"", []
            for part in group:
                if text := part.pop("lines"):
                    digest.update(separator + text)
                    separator = b"\n"
                part_reports.append(part)
            report = {
                name: _sum_or_none([part[name] for part in part_reports])
                for name in COUNT_COLUMNS
            } | {
                "conv_id": conv_id,
                "audit": "".join(part["audit"] for part in part_reports),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], schema)

    split_parts = parts.where("NOT is_whole").selectExpr(
        *columns, "part", f"binary({lines_sql}) AS lines"
    )
    sorted_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return unsplit_reports.union(
        sorted_parts.mapInArrow(merge_parts, unsplit_reports.schema.toNullable())
    )


def _build_unsplit_parts(df: DataFrame) -> DataFrame:
    annotated_df = assign(
        df.repartition("conv_id"),
        part="0L",
        copies="1L",
        is_repeat=f"row_number() {over(['conv_id', 'role', 'text'], ['turn'])} > 1",
        previous=f"lag(struct(turn, role)) {over(['conv_id'], _SORT_COLUMNS)}",
    )
    return assign(
        _aggregate_parts(annotated_df),
        is_whole="true",
        entry=f"'{START}'",
        exit="string(NULL)",
    )


def _build_split_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into bounded parts, each with the optimal repair's entry and exit phases.

    Identical rows are deduplicated first, then repeated texts are flagged by comparing each turn
    with the text's first occurrence.
    """
    deduplicated_df = df.groupBy("conv_id", *_SORT_COLUMNS).agg(
        *alias_expressions(copies="count(*)")
    )
    deduplicated_df = checkpoint(
        assign(deduplicated_df, digest="sha2(text, 256)", opening="left(text, 32)")
    )
    join_keys = ["conv_id", "role", "digest"]
    first_occurrences = deduplicated_df.groupBy(*join_keys).agg(
        *alias_expressions(first="min(struct(turn))", times="count(*)")
    )
    flagged_df = assign(
        join_lookup(deduplicated_df, first_occurrences.where("times > 1"), join_keys),
        is_repeat="first IS NOT NULL AND turn IS DISTINCT FROM first.turn",
    )
    # The driver samples the range boundaries, so use text prefixes instead of full texts.
    blocks = OrderedGroups.by_range(
        flagged_df, ["conv_id"], ["turn", "role", "opening"]
    )
    blocks = replace(
        blocks, rows=assign(blocks.rows, block="bigint(_block)"), order=_SORT_COLUMNS
    )
    cumulative_bytes = f"sum({_ROW_BYTES_SQL}) {over(['conv_id', 'block'], _SORT_COLUMNS, CUMULATIVE_FRAME)}"
    annotated_df = assign(
        blocks.neighbours(previous={"previous": "struct(turn, role)"}),
        part=f"shiftleft(block, 32) + {cumulative_bytes} DIV {part_bytes}",
    )
    parts = checkpoint(_aggregate_parts(annotated_df))
    phases = _resolve_boundary_phases(parts.select("conv_id", "part", "symbols"))
    return assign(join_lookup(parts, phases, ["conv_id", "part"]), is_whole="false")


def _aggregate_parts(df: DataFrame) -> DataFrame:
    """Aggregate each part's fault counts, ``symbols`` and sorted ``usable`` rows."""
    role_initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')"
    df = assign(
        assign(df, fault=_FAULT_SQL),
        symbol=f"CASE WHEN fault IS NULL THEN {role_initial} "
        f"WHEN fault = 'truncated' THEN upper({role_initial}) ELSE '{UNUSABLE}' END",
    )
    skipped_turns = "greatest(CAST(turn AS decimal(20, 0)) - previous.turn - 1, 0)"
    is_illegal = (
        "concat(left(previous.role, 1), left(role, 1)) NOT IN ('su', 'ua', 'au')"
    )
    parts = df.groupBy("conv_id", "part").agg(
        *alias_expressions(
            gaps=f"try_cast(sum({skipped_turns}) AS bigint)",
            blank="sum(IF(fault = 'blank', copies, 0))",
            duplicate="sum(IF(fault = 'blank', 0, copies - int(NOT is_repeat)))",
            truncated="count_if(fault = 'truncated')",
            illegal=f"count_if({is_illegal}) + sum(copies - 1)",
            own="sort_array(collect_list(struct(turn, role, text, is_repeat, symbol, copies)))",
        )
    )
    symbols = f"transform(own, one -> concat(one.symbol, repeat('{UNUSABLE}', one.copies - 1)))"
    return parts.selectExpr(
        "* EXCEPT (own)",
        f"array_join({symbols}, '') AS symbols",
        f"filter(own, one -> one.symbol <> '{UNUSABLE}') AS usable",
    )


def _resolve_boundary_phases(parts: DataFrame) -> DataFrame:
    """Resolve each part's ``entry`` and ``exit`` phases. ``exit`` is null for the last part.

    Parts are aligned from every entry phase, so only a few costs per part are sent to one task.
    """

    def find_candidates(repair_section, symbols: str, is_last: bool) -> list[Repair]:
        # Replace each audit with its rank among repairs with the same entry phase.
        repairs_by_phase = (
            find_span_repairs(symbols, is_last, entry, repair_section)
            for entry in NEXT_ROLES
        )
        return [
            repair._replace(audit=str(rank))
            for repairs in repairs_by_phase
            for rank, repair in enumerate(repairs)
        ]

    def select_repairs(_, candidates_by_part: list[list[dict]]) -> list[Repair]:
        def make_phase_lookup(candidates: list[dict]):
            return lambda phase: [
                Repair(**candidate)
                for candidate in candidates
                if candidate["entry"] == phase
            ]

        *preceding, last = select_min_cost_chain(
            find_min_cost_chains(map(make_phase_lookup, candidates_by_part), START)
        )
        return [*preceding, last._replace(exit=None)]

    repairs_ddl = (
        "array<struct<cost: long, audit: string, entry: string, exit: string>>"
    )
    last_parts = parts.groupBy("conv_id").agg(*alias_expressions(last_part="max(part)"))
    candidates_col = _apply_alignment_udf(
        find_candidates, repairs_ddl, "symbols", expr("part = last_part")
    )
    return (
        join_lookup(parts, last_parts, ["conv_id"])
        .select("conv_id", "part", candidates_col.alias("offers"))
        .groupBy("conv_id")
        .agg(*alias_expressions(own="sort_array(collect_list(struct(part, offers)))"))
        .select(
            "conv_id",
            "own.part",
            _apply_alignment_udf(select_repairs, repairs_ddl, "own.offers").alias(
                "chosen"
            ),
        )
        .selectExpr("conv_id", "inline(arrays_zip(part, chosen))")
        .select("conv_id", "part", "chosen.entry", "chosen.exit")
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    def repair_part(
        repair_section, symbols: str, entry_phase: str, exit_phase: str | None
    ) -> tuple:
        candidates = find_span_repairs(
            symbols, exit_phase is None, entry_phase, repair_section
        )
        best = min(
            candidate
            for candidate in candidates
            if exit_phase in (None, candidate.exit)
        )
        return best.cost, best.audit, get_output_turns(symbols, best)

    repair_ddl = "struct<cost: long, audit: string, written: array<struct<source: int, role: string>>>"
    turn_sql = bind_variables(
        "struct(nvl(new.role, old.role) AS role, nvl(old.text, '') AS text, "
        "old.turn AS source_turn)",
        old="get(own, new.source)",
    )
    return (
        parts.withColumn(
            "repair",
            _apply_alignment_udf(repair_part, repair_ddl, "symbols", "entry", "exit"),
        )
        .select("*", "repair.*")
        .selectExpr(
            "conv_id",
            "part",
            "is_whole",
            *COUNT_COLUMNS,
            "audit",
            f"{bind_variables(f'transform(written, new -> {turn_sql})', own='usable')} AS turns",
        )
    )


def _apply_alignment_udf(func, return_ddl: str, *columns: Column | str) -> Column:
    """Call ``func`` per row with a task-cached :func:`section_repairs` and the row's values."""
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        repair_section = lru_cache(_SECTION_CACHE_SIZE)(section_repairs)
        for batch in batches:
            rows = zip(*(values.to_pylist() for values in batch.flatten()))
            yield pa.array([func(repair_section, *row) for row in rows], arrow_type)

    return process_batches(struct(*columns))


def _sum_or_none(counts: list[int | None]) -> int | None:
    return None if None in counts or sum(counts) >= 2**63 else sum(counts)
