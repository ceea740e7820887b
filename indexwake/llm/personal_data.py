"""Detect and mask personal data (PII), including kinds that no fixed pattern matches.

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds. Their
surrounding words become context patterns such as ``reach me at _``. Patterns and the values they
match form a bipartite graph over which confidence is propagated (see :mod:`.bootstrapping`). Values
matched by high-confidence patterns are also treated as identifiers, and can in turn support further
patterns. Everything runs as Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from indexwake.functions.sql import (
    PRECEDING_ROWS_FRAME,
    assign,
    alias_expressions,
    over,
)
from indexwake.llm.bootstrapping import BootstrappingConfig, score_instances
from indexwake.llm.documents import (
    ROW_KEY,
    TEXT_HASH_SQL,
    nest_documents,
    unnest_documents,
)
from indexwake.llm.mentions import MENTION_KINDS, find_mentions
from indexwake.operators.lookup import join_lookup
from indexwake.scratch import scratch_table


def find_personal_data(
    docs: DataFrame,
    config: BootstrappingConfig = BootstrappingConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row, or its ``keep`` columns, as ``document``, with an array of PII ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``covered``, the
    maximum end of the preceding spans. Spans are sorted by start, then in ``MENTION_KINDS`` order;
    seeds of different kinds may overlap. Every standalone occurrence of a discovered identifier
    gets a span.

    Null and empty texts have no spans. Duplicate rows and values get the same spans but do not
    increase a pattern's confidence. Nothing is discovered without seeds. Texts are searched in
    full, ids may be null or duplicated, and empty input returns an empty result. Other columns are
    passed through regardless of their names. Text is shuffled only if it is kept in the output.
    """
    mentions = scratch_table(
        assign(find_mentions(docs), instance="xxhash64(value)").drop("value")
    )
    known_instances = score_instances(docs, mentions, config)
    discovered = known_instances.attach_to(
        mentions.filter("NOT is_seed"), ["instance"], "left_semi"
    )
    pii_mentions = mentions.filter("is_seed").unionByName(discovered)

    kinds = ", ".join(f"'{name}'" for name in MENTION_KINDS)
    ranked_mentions = assign(
        pii_mentions.select(*ROW_KEY, "kind", "start", "end").distinct(),
        precedence=f"array_position(array({kinds}), kind)",
    )
    covered = f"coalesce(max(end) {over(ROW_KEY, ['start', 'precedence'], PRECEDING_ROWS_FRAME)}, 0)"
    span = "struct(start, precedence, struct(kind, start, end, covered) AS span)"
    spans = (
        assign(ranked_mentions, covered=covered)
        .groupBy(*ROW_KEY)
        .agg(*alias_expressions(spans=f"sort_array(collect_list({span})).span"))
    )
    nested_docs = nest_documents(
        docs, "doc_id", f"{TEXT_HASH_SQL} AS text_hash", keep=keep
    )
    return join_lookup(nested_docs, spans, ROW_KEY).selectExpr(
        "document", "nvl(spans, array()) AS spans"
    )


def mask_personal_data(
    docs: DataFrame, config: BootstrappingConfig = BootstrappingConfig()
) -> DataFrame:
    """Return every row with each PII span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans collapse into the first span's placeholder. Texts without spans (including
    nulls) and all other columns are unchanged, except that ``n_chars`` is updated for masked text.
    """

    # UTF-32 is fixed-width, so indexing a code point needs no scan. The decoder strips one BOM.
    def substring_sql(start: str, end: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    masked_segment = f"concat({substring_sql('span.covered', 'span.start')}, '[', upper(span.kind), ']')"
    masked_text = f"""transform(array(encode(document.text, 'UTF-32')), wide -> concat(
        array_join(transform(spans, span -> IF(span.start < span.covered, '', {masked_segment})), ''),
        {substring_sql("array_max(spans.end)", "int(length(wide) / 4)")}))[0]"""
    docs_with_spans = find_personal_data(docs, config)
    return unnest_documents(
        docs_with_spans, text=f"IF(size(spans) = 0, document.text, {masked_text})"
    )
