"""Exact substring deduplication across a corpus using sharded suffix arrays.

A corpus is too large for a single suffix array, so texts are split into segments and sharded by
anchor, which co-locates equal windows (see :mod:`.anchoring`). Initially only segment metadata is
shuffled: segments whose anchor occurs once cannot match and are dropped, and identical segments are
deduplicated to one record with a count. Each shard's suffix array is then built by induced sorting.
A window is repeated if its permuted longest common prefix (LCP) is at least the window length, or
if its segment has duplicates.

A skewed anchor, whose distinct segments exceed a quarter of a shard, is split by processing those
segments recursively with longer anchors. Segments are considered identical if both their anchors
and their 64-bit content hashes match.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from indexwake.functions.sql import assign, alias_expressions
from indexwake.llm.anchoring import MIN_ANCHOR_LENGTH, split_into_segments
from indexwake.llm.batches import (
    TRANSFER_BYTES,
    split_batches_by_bytes,
    get_byte_lengths,
)
from indexwake.llm.documents import (
    TEXT_BYTES_SQL,
    TEXT_HASH_SQL,
    nest_documents,
    concat_binary,
    bind_variables,
)
from indexwake.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from indexwake.operators.lookup import Lookup, join_lookup
from indexwake.scratch import release_scratch_tables, scratch_table

# Composite text key: (id, hash) for a document, or (anchor, hash) for a segment.
_TEXT_KEY = ["major", "minor"]
_SEGMENT_KEY = ["anchor", "digest"]

_ANCHORS_PER_SHARD = 4


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return each input row as ``document``, with its removed ``spans`` and its ``kept`` bytes.

    A byte is removed if it belongs to a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position in the same or any other document, even if the occurrences overlap. All
    occurrences are removed. ``spans`` holds the maximal removed ranges, from ``start`` (inclusive)
    to ``end`` (exclusive); a range may split a multi-byte character.

    Matches never cross document boundaries. Nothing is removed from null, empty or short texts. A
    duplicate row counts as another occurrence of its text, and both rows get the same result. Ids
    may be null or non-unique, long texts are searched in full, and other columns are passed
    through. Empty input produces empty output.
    """
    if min_bytes < MIN_ANCHOR_LENGTH:
        raise ValueError(f"Repeats must be at least {MIN_ANCHOR_LENGTH} bytes long")
    lengths = (min_bytes // 3, min_bytes * 7 // 8, min_bytes)
    anchor_lengths = sorted({max(length, MIN_ANCHOR_LENGTH) for length in lengths})

    # Identical texts have the same bytes removed, so any placeholder works for a null id.
    key_exprs = ["coalesce(bigint(doc_id), 0) AS major", f"{TEXT_HASH_SQL} AS minor"]
    texts = docs.selectExpr(*key_exprs, f"{TEXT_BYTES_SQL} AS text")
    runs = _find_repeated_runs(texts, min_bytes, anchor_lengths, shard_bytes)

    boundaries = _merge_run_boundaries(runs, reach=min_bytes)
    spans_sql = (
        f"zip_with(firsts, lasts, (a, z) -> struct(a AS start, z + {min_bytes} AS end))"
    )
    retained_slices_sql = """zip_with(
        concat(array(0), spans.end), concat(spans.start, array(length(whole))),
        (start, end) -> substring(whole, start + 1, end - start))"""
    return (
        join_lookup(nest_documents(docs, *key_exprs), boundaries, _TEXT_KEY)
        .selectExpr(
            "document", "document.text", f"coalesce({spans_sql}, array()) AS spans"
        )
        .selectExpr(
            "document",
            "spans",
            f"{concat_binary(bind_variables(retained_slices_sql, whole=TEXT_BYTES_SQL))} AS kept",
        )
    )


def _merge_run_boundaries(runs: DataFrame, reach: int) -> DataFrame:
    """Merge each text's runs at most ``reach`` apart and return their ``firsts`` and ``lasts``."""
    # Runs never overlap, so sorting by first window also sorts by last window.
    return (
        runs.groupBy(*_TEXT_KEY)
        .agg(*alias_expressions(runs="sort_array(collect_set(struct(first, last)))"))
        .selectExpr(
            *_TEXT_KEY,
            f"""filter(runs, (run, n) ->
                n = 0 OR run.first > get(runs, n - 1).last + {reach}).first AS firsts""",
            f"""filter(runs, (run, n) -> n = size(runs) - 1
                OR get(runs, n + 1).first > run.last + {reach}).last AS lasts""",
        )
    )


def _find_repeated_runs(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return each text's runs of repeated-window start offsets, from ``first`` to ``last``."""
    anchor_length, *remaining_lengths = anchor_lengths
    candidates = scratch_table(_find_candidate_segments(texts, window, anchor_length))
    segments = scratch_table(_attach_segment_bytes(candidates, texts))

    anchor_sizes = segments.groupBy("anchor").agg(
        *alias_expressions(size="sum(size)", members="count(*)")
    )
    skew_condition = f"size > {shard_bytes // _ANCHORS_PER_SHARD} AND members > 1"
    skewed_anchors = Lookup.of(anchor_sizes.filter(skew_condition).select("anchor"))
    if remaining_lengths and skewed_anchors.row_count:
        skewed_segments = skewed_anchors.attach_to(segments, ["anchor"], "left_semi")
        segment_texts = skewed_segments.selectExpr(
            "anchor AS major", "digest AS minor", "text"
        )
        matches = _search_segments(
            skewed_anchors.attach_to(segments, ["anchor"], "left_anti"),
            window,
            shard_bytes,
        )
        # One extra copy is enough to mark all of a segment's windows as repeated.
        duplicates = skewed_segments.filter("copies > 1").selectExpr(
            "anchor", "digest", "text"
        )
        run_fragments = _find_repeated_runs(
            segment_texts.union(duplicates), window, remaining_lengths, shard_bytes
        )
        # Longer anchors fragment runs. Merge them to avoid a row per fragment per segment copy.
        boundaries = _merge_run_boundaries(run_fragments, reach=1)
        matches = matches.union(
            boundaries.selectExpr(*_TEXT_KEY, "inline(arrays_zip(firsts, lasts))")
        )
    else:
        matches = _search_segments(segments, window, shard_bytes)

    matches = Lookup.of(matches)
    release_scratch_tables(segments)
    return matches.attach_to(candidates, _SEGMENT_KEY, "inner").selectExpr(
        *_TEXT_KEY, "position + first AS first", "position + last AS last"
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the ``position`` and ``size`` of every segment whose anchor occurs more than once."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", TRANSFER_BYTES):
            yield _describe_segments(batch, window, anchor_length)

    schema = """major long, minor long, anchor long, digest long,
        position int, size int, lane int, is_suspect boolean"""
    return (
        assign(
            texts.mapInArrow(segment_batches, schema),
            sharing="count(*) OVER (PARTITION BY anchor, lane)",
        )
        .filter("is_suspect OR sharing > 1")
        .drop("lane", "is_suspect", "sharing")
    )


def _describe_segments(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> pa.RecordBatch:
    data = b"".join(batch["text"].to_pylist())
    offsets = np.r_[0, np.cumsum(get_byte_lengths(batch["text"]))]
    anchors, starts, window_counts = split_into_segments(
        data, offsets, window, anchor_length
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1

    digests = np.empty(len(starts), np.uint64)
    may_self_match = np.empty(len(starts), bool)
    for index, (start, count) in enumerate(
        zip(starts.tolist(), window_counts.tolist())
    ):
        segment = data[start : start + count + window - 1]
        digests[index] = xxh3_64_intdigest(segment)
        # Every window contains the segment's middle, so it recurs later if two windows are equal.
        may_self_match[index] = segment.find(segment[count - 1 : window], count) >= 0

    # Only one segment per anchor in each batch contributes to the global count. The rest are known
    # to share their anchor, so they are salted to keep hot anchors from overloading a single task.
    _, first_indices, inverse_indices, anchor_counts = np.unique(
        anchors, True, True, True
    )
    salts = np.arange(1, len(anchors) + 1, dtype=np.int32)
    salts[first_indices] = 0
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in _TEXT_KEY},
            "anchor": anchors.view(np.int64),
            "digest": digests.view(np.int64),
            "position": (starts - offsets[row_indices]).astype(np.int32),
            "size": (window_counts + window - 1).astype(np.int32),
            "lane": salts,
            "is_suspect": may_self_match | (anchor_counts[inverse_indices] > 1),
        }
    )


def _attach_segment_bytes(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``copies`` count and bytes from its first source."""
    segments_by_text = scratch_table(
        candidates.groupBy(*_SEGMENT_KEY)
        .agg(
            *alias_expressions(
                copies="count(*)", source="min(struct(major, minor, position, size))"
            )
        )
        .select(*_SEGMENT_KEY, "copies", "source.*")
        .groupBy(*_TEXT_KEY)
        .agg(
            *alias_expressions(
                wanted="collect_list(struct(anchor, digest, copies, position, size))"
            )
        )
    )
    source_keys = Lookup.of(segments_by_text.select(*_TEXT_KEY))
    if source_keys.is_small:
        texts = source_keys.attach_to(texts, _TEXT_KEY, "left_semi")
    segments_sql = """transform(wanted, segment -> struct(
        segment.anchor, segment.digest, segment.copies, segment.size,
        substring(whole, segment.position + 1, segment.size) AS text))"""
    # Duplicates are dropped before the shuffle, and the join reuses its partitioning and ordering.
    joined = texts.dropDuplicates(_TEXT_KEY).join(
        segments_by_text.hint("merge"), _TEXT_KEY
    )
    return joined.selectExpr(f"inline({bind_variables(segments_sql, whole='text')})")


def _search_segments(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find runs of repeated windows in each segment, never splitting an anchor across shards."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "text")
            for row in zip(*batch.to_pydict().values())
        )
        shard, size = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            anchor_rows = list(group)
            shard += anchor_rows
            size += sum(len(text) for *_, text in anchor_rows)
            if size >= shard_bytes:
                yield _search_shard(shard, window)
                shard, size = [], 0
        if shard:
            yield _search_shard(shard, window)

    return (
        segments.select(*_SEGMENT_KEY, "copies", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "anchor long, digest long, first int, last int")
    )


def _search_shard(
    shard: list[tuple[int, int, int, bytes]], window: int
) -> pa.RecordBatch:
    anchors, digests, copy_counts, segments = zip(*shard)
    # End each segment with a unique sentinel so that no common prefix extends into the next one.
    lengths = np.array([len(segment) + 1 for segment in segments])
    ends = np.cumsum(lengths)
    text = np.frombuffer(b"\0".join([*segments, b""]), np.uint8)
    text = text.astype(np.min_scalar_type(len(shard) + 255)) + len(shard)
    text[ends - 1] = np.arange(len(shard))[::-1]

    adjacent_suffixes, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = lcp >= window
    is_repeated[adjacent_suffixes[is_repeated]] = True
    is_repeated |= np.arange(len(text)) < (
        (ends - window) * (np.array(copy_counts) > 1)
    ).repeat(lengths)

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(ends, run_starts, "right")
    segment_starts = (ends - lengths)[segment_indices]
    return pa.record_batch(
        {
            "anchor": np.array(anchors, np.int64)[segment_indices],
            "digest": np.array(digests, np.int64)[segment_indices],
            "first": (run_starts - segment_starts).astype(np.int32),
            "last": (run_ends - 1 - segment_starts).astype(np.int32),
        }
    )
