"""Detect email addresses, IP addresses, card and phone numbers, and candidate identifiers."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from indexwake.functions.sql import count_at_most, string_literal
from indexwake.llm.documents import ROW_KEY, TEXT_HASH_SQL, bind_variables

CONTEXT_WORDS = 2

_LUHN_SUM_SQL = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + IF(term > 9, term - 9, term))"""


class MentionKind(NamedTuple):
    """A regex pattern and a SQL predicate that validates a match's ``value`` or ``digits``."""

    pattern: str
    check: str


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
SEED_KINDS = {
    "email": MentionKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": MentionKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
    ),
    "card": MentionKind(
        r"[0-9](?:[\x20-]?[0-9])++",
        f"IF(length(digits) BETWEEN 14 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
    ),
    "phone": MentionKind(
        r"\+[0-9][\x20().0-9-]+[0-9]", "length(digits) BETWEEN 10 AND 15"
    ),
}

# Potential personal identifiers: handles, and codes or number groups with at least four digits.
CANDIDATE_KIND = "identifier"
MENTION_KINDS = SEED_KINDS | {
    CANDIDATE_KIND: MentionKind(
        r"(?<![\w@./+-])[A-Za-z_./+-]*+[0-9@](?:[\w@]|[./+-](?=\w)|(?<=[0-9])\x20(?=[0-9]))*+",
        "length(value) >= 6 AND (length(digits) >= 4 OR contains(value, '@'))",
    )
}


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its ``kind``, ``start``, ``end``, ``value`` and context.

    Each kind is matched independently, left to right and without overlaps. Matches that fail
    validation are dropped, as are candidates that overlap a seed mention (``is_seed``). Offsets are
    zero-based, end-exclusive and measured in code points. ``before`` and ``after`` hold up to two
    lowercased context words, stopping at the adjacent mention of the same kind.

    Each row is processed independently in near-linear time, with no shuffle.
    """
    last_seed_sql = (
        f"get(own, {count_at_most('own', 'start', 'candidate.end - 1')} - 1)"
    )
    overlaps_seed_sql = (
        f"exists(seeds, own -> coalesce({last_seed_sql}.end > candidate.start, false))"
    )
    candidates_sql = f"filter({_build_mentions_sql(CANDIDATE_KIND)}, candidate -> NOT {overlaps_seed_sql})"
    seeds_sql = f"array({', '.join(map(_build_mentions_sql, SEED_KINDS))})"
    mentions_sql = bind_variables(
        f"concat(flatten(seeds), {candidates_sql})", seeds=seeds_sql
    )
    return (
        docs.select("doc_id", "text")
        .filter("text RLIKE '[0-9@]'")
        .selectExpr("doc_id", f"{TEXT_HASH_SQL} AS text_hash", "text")
        .selectExpr(*ROW_KEY, f"inline({mentions_sql})")
        .selectExpr("*", f"kind <> '{CANDIDATE_KIND}' AS is_seed")
    )


def _build_mentions_sql(name: str) -> str:
    """Build SQL to extract mentions of one kind in order. ``hits`` indexes the valid matches."""
    pattern = string_literal(MENTION_KINDS[name].pattern)
    is_valid_sql = bind_variables(
        MENTION_KINDS[name].check, digits="regexp_replace(value, '[^0-9]', '')"
    )
    # Text segments before, between and after the valid matches, including any invalid matches.
    segments_sql = """zip_with(concat(array(-1), hits), concat(hits, array(size(matches))), (a, z) ->
        concat(array_join(slice(pieces, a + 2, z - a - 1), ''), gaps[z]))"""
    # Compute prefix sums by recursive doubling, since appending to an array copies it each time.
    end_offsets_sql = """aggregate(
        sequence(0, int(log2(size(hits)))),
        transform(hits, (hit, n) -> length(stretches[n]) + length(matches[hit])),
        (sums, level) ->
            transform(sums, (own, n) -> own + nvl(get(sums, n - shiftleft(1, level)), 0)))"""
    mentions_sql = bind_variables(
        f"""transform(hits, (hit, n) -> struct(
            '{name}' AS kind, ends[n] - length(matches[hit]) AS start, ends[n] AS end,
            matches[hit] AS value,
            lower(substring_index(spaced[n], ' ', {-CONTEXT_WORDS})) AS before,
            lower(substring_index(spaced[n + 1], ' ', {CONTEXT_WORDS})) AS after))""",
        gaps=f"split(text, {pattern})",
        pieces="zip_with(gaps, matches, (gap, value) -> concat(gap, value))",
        stretches=segments_sql,
        ends=end_offsets_sql,
        spaced=r"transform(stretches, own -> trim(regexp_replace(own, r'\s\s+|[^\S ]', ' ')))",
    )
    return bind_variables(
        f"IF(size(hits) = 0, array(), {mentions_sql})",
        matches=f"regexp_extract_all(text, {pattern}, 0)",
        hits=f"filter(transform(matches, (value, n) -> IF({is_valid_sql}, n, -1)), n -> n >= 0)",
    )
