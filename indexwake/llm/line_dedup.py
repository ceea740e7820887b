"""Boilerplate removal: keep long lines shared by many documents in only one of them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, lit

from indexwake.functions.sql import alias_expressions
from indexwake.limits import get_max_broadcast_bytes, get_max_rows_per_task
from indexwake.llm.batches import TRANSFER_BYTES, split_batches_by_bytes
from indexwake.llm.documents import (
    TEXT_SQL,
    TEXT_BYTES_SQL,
    TEXT_HASH_SQL,
    nest_documents,
    unnest_documents,
)
from indexwake.llm.line_filter import LineBloomFilter
from indexwake.llm.line_index import (
    OWNER_ID_SQL,
    HashedLines,
    LineIndex,
    Shard,
    get_hash_keys,
    compute_line_hashes,
)
from indexwake.operators.lookup import null_safe_join, join_lookup
from indexwake.operators.sharding import assign_shards, compute_shard_counts
from indexwake.scratch import scratch_table

_DEDUPLICATED_TEXT_SQL = r"""
    IF(size(surplus) = 0, text, array_join(
        transform(array_except(sequence(0, size(lines) - 1), surplus), n -> lines[n]), '\n'))
"""


def deduplicate_lines(
    docs: DataFrame, min_documents: int = 5, index: LineIndex | None = None
) -> DataFrame:
    """Return each input row as ``document``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line of at least 40 code points that occurs in ``min_documents`` or more documents, ignoring
    ASCII case and surrounding whitespace, is kept only in the document with the largest id. Pass an
    ``index`` to use a different minimum length, or to reuse it across thresholds.

    A null or empty text counts as one empty line. Rows with the same id count as one document, so
    duplicating a row neither makes its lines common nor removes them; a null id sorts first. Texts
    may have any length, other columns are passed through, and empty input gives empty output.
    """
    index = index or LineIndex.of(docs)
    shards = index.shards.filter(f"most_documents >= {min_documents}")
    index_bytes = shards.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    probe = (
        _probe_with_broadcast
        if index_bytes <= get_max_broadcast_bytes(docs.sparkSession)
        else _probe_with_shuffle
    )
    nested_docs = nest_documents(
        docs, f"{OWNER_ID_SQL} AS owner", f"{TEXT_SQL} AS text"
    )
    return (
        probe(nested_docs, LineIndex(shards, index.min_length), min_documents)
        .selectExpr("document", "text", "surplus", r"split(text, '\n') AS lines")
        .selectExpr(
            "document",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(surplus)) AS n_dropped",
            f"{_DEDUPLICATED_TEXT_SQL} AS kept_text",
        )
    )


def drop_common_lines(docs: DataFrame, **options) -> DataFrame:
    """Replace each row's text with the output of :func:`deduplicate_lines`, preserving nulls."""
    return unnest_documents(deduplicate_lines(docs, **options), text="kept_text")


def _probe_with_broadcast(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Broadcast the index shards and add the duplicate line numbers as a ``surplus`` column."""
    broadcast_shards = rows.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    min_length = index.min_length

    def find_duplicate_lines(
        batch: pa.RecordBatch, shards: list[tuple[int, int, Shard]]
    ) -> pa.Array:
        lines = HashedLines.of(batch["text"].to_pylist(), min_length)
        doc_ids = batch["owner"].to_numpy()[lines.rows]
        is_duplicate = np.zeros(len(doc_ids), bool)
        for num_buckets, bucket, shard in shards:
            if len(
                indices := np.flatnonzero(lines.keys[:, 0] & num_buckets - 1 == bucket)
            ):
                is_duplicate[indices] |= shard.is_surplus(
                    lines.keys[indices], doc_ids[indices], min_documents
                )
        offsets = np.searchsorted(
            lines.rows[is_duplicate], np.arange(batch.num_rows + 1)
        )
        return pa.ListArray.from_arrays(offsets, lines.numbers[is_duplicate])

    @arrow_udf("array<int>")
    def probe(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shards = [
            (row["buckets"], row["bucket"], Shard.from_row(row))
            for row in broadcast_shards.value
        ]
        batches = (pa.record_batch(list(pair), ["owner", "text"]) for pair in columns)
        for batch in split_batches_by_bytes(batches, "text", TRANSFER_BYTES):
            yield find_duplicate_lines(batch, shards)

    return rows.withColumn("surplus", probe("owner", expr(TEXT_BYTES_SQL)))


def _probe_with_shuffle(
    rows: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Add the ``surplus`` column using a shuffle when the index is too large to broadcast.

    Lines are prefiltered with a Bloom filter, so only candidate hashes are shuffled for an exact
    lookup. Each bucket's candidates are split into task-sized groups, and its index shards are
    replicated to every group.
    """

    def probe(lines: pa.Table, shards: pa.Table) -> pa.Table:
        keys = get_hash_keys(lines)
        doc_ids = lines["owner"].to_numpy()
        is_duplicate = np.zeros(len(doc_ids), bool)
        for row in shards.to_pylist():
            is_duplicate |= Shard.from_row(row).is_surplus(keys, doc_ids, min_documents)
        return lines.filter(is_duplicate).select(["owner", "text_hash", "number"])

    join_keys = ["owner", "text_hash"]
    rows = rows.selectExpr("*", f"{TEXT_HASH_SQL} AS text_hash")
    index_stats = index.shards.selectExpr(
        "coalesce(sum(lines), 0)", "collect_set(buckets)"
    )
    line_count, bucket_counts = index_stats.first()
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(
        LineBloomFilter.of(index.shards, line_count, min_documents).words
    )
    candidates = compute_line_hashes(
        rows.selectExpr(*join_keys, f"{TEXT_BYTES_SQL} AS text"),
        index.min_length,
        lambda keys: LineBloomFilter(broadcast_filter.value).passes(keys),
    )
    bucket_keys = ["buckets", "bucket"]
    lines = (
        scratch_table(candidates)
        .withColumn("buckets", explode(lit(bucket_counts).cast("array<long>")))
        .selectExpr("*", "pmod(high, buckets) AS bucket")
    )
    replica_counts = compute_shard_counts(
        lines, bucket_keys, get_max_rows_per_task(rows.sparkSession)
    )
    replicated_shards = null_safe_join(
        index.shards, replica_counts, bucket_keys, "inner"
    ).selectExpr("*", "explode(sequence(0L, shard_count - 1)) AS shard")
    duplicate_lines = (
        assign_shards(lines, replica_counts, bucket_keys, [*join_keys, "number"])
        .drop("group_size", "shard_count")
        .groupBy(*bucket_keys, "shard")
        .cogroup(
            replicated_shards.drop("group_size", "shard_count").groupBy(
                *bucket_keys, "shard"
            )
        )
        .applyInArrow(probe, "owner long, text_hash long, number int")
        .groupBy(*join_keys)
        .agg(*alias_expressions(surplus="collect_set(number)"))
    )
    return (
        join_lookup(rows.drop("text"), duplicate_lines, join_keys)
        .select("document", "document.text", "surplus")
        .selectExpr(
            "document", f"{TEXT_SQL} AS text", "coalesce(surplus, array()) AS surplus"
        )
    )
