"""Per-line document frequencies, stored in arrays indexed by sharded minimal perfect hashes.

A line is identified by the 128-bit hash of its normalized text. The first half selects the shard,
and the second half is stored as a fingerprint to reject lines that are not in the shard. Lines are
also partitioned into frequency tiers, so a search for common lines never loads the long tail of
rare ones, and each tier has only as many shards as it needs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from indexwake.functions.sql import alias_expressions
from indexwake.limits import get_max_rows_per_task
from indexwake.llm.batches import split_batches_by_bytes
from indexwake.llm.documents import TEXT_BYTES_SQL
from indexwake.llm.perfect_hash import PerfectHash
from indexwake.scratch import materialize_with_metrics, scratch_table
from indexwake.sources.files import LARGE_ROW_OPTIONS

# Rows with a null id count as one document, which sorts before all others.
OWNER_ID_SQL = f"coalesce(bigint(doc_id), {-(2**63)}L)"

# Lines found in 1, 2 to 3, 4 to 7, and 8 or more documents are stored in separate shards.
_NUM_TIERS = 4
_TIER_SQL = f"least(int(log2(documents + 0.5)), {_NUM_TIERS - 1})"
_ARRAY_TYPES = {
    "words": "<u8",
    "level_bits": "<i8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "last_owners": "<i8",
}
_LINES_PER_SHARD = 1 << 14
_MAX_COUNT = 2**32 - 1


class HashedLines(NamedTuple):
    """The row index, line number and hash of each line that meets the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], min_length: int) -> Self:
        """Hash lines after trimming surrounding ASCII whitespace and lowercasing A-Z."""
        positions, digests = [], []
        for row, text in enumerate(texts):
            for line_number, line in enumerate(text.lower().split(b"\n")):
                normalized = line.strip()
                if (
                    len(normalized) >= 4 * min_length
                    or len(normalized.decode(errors="replace")) >= min_length
                ):
                    positions.append((row, line_number))
                    digests.append(xxh3_128_digest(normalized))
        rows, line_numbers = np.array(positions, np.int32).reshape(-1, 2).T
        return cls(
            rows, line_numbers, np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        )


@dataclass(frozen=True)
class Shard:
    """Each line's fingerprint, document count and max document id, indexed by a perfect hash."""

    slots: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    last_owners: np.ndarray

    @classmethod
    def from_row(cls, row: dict) -> Self:
        """Deserialize a row of :attr:`LineIndex.shards` into zero-copy array views."""
        words, level_bits, *slot_arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_TYPES.items()
        )
        return cls(PerfectHash(words, level_bits), *slot_arrays)

    def is_surplus(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines in this shard that meet ``min_documents`` and also occur under a larger id."""
        slots = self.slots.slots(keys)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        is_common = self.counts[slots] >= min_documents
        return is_indexed & is_common & (self.last_owners[slots] != doc_ids)


@dataclass(frozen=True)
class LineIndex:
    """Materialized index ``shards``. A line's ``bucket`` is its hash modulo ``buckets``."""

    shards: DataFrame
    min_length: int

    @classmethod
    def of(cls, docs: DataFrame, min_length: int = 40) -> Self:
        """Index every distinct normalized line with at least ``min_length`` code points."""
        texts = docs.selectExpr(f"{OWNER_ID_SQL} AS owner", f"{TEXT_BYTES_SQL} AS text")
        line_stats = (
            compute_line_hashes(texts, min_length)
            .drop("number")
            .distinct()
            .groupBy("high", "low")
            .agg(*alias_expressions(documents="count(*)", last_owner="max(owner)"))
        )
        tier_metrics = {
            f"tier_{tier}": f"count_if({_TIER_SQL} = {tier})"
            for tier in range(_NUM_TIERS)
        }
        line_stats, tier_sizes = materialize_with_metrics(
            scratch_table, line_stats, **tier_metrics
        )
        # Use power-of-two bucket counts so signed and unsigned hashes map to the same bucket.
        lines_per_shard = min(
            get_max_rows_per_task(docs.sparkSession), _LINES_PER_SHARD
        )
        bucket_counts = [
            2 ** math.ceil(math.log2(max(tier_sizes[tier] / lines_per_shard, 1)))
            for tier in tier_metrics
        ]
        buckets_sql = (
            f"array({', '.join(f'{count}L' for count in bucket_counts)})[tier]"
        )
        summary_schema = (
            "buckets long, bucket long, most_documents long, lines long, bytes long"
        )
        array_schema = ", ".join(f"{name} binary" for name in _ARRAY_TYPES)
        shards = (
            line_stats.selectExpr("*", f"{_TIER_SQL} AS tier")
            .selectExpr(
                "*", f"{buckets_sql} AS buckets", f"pmod(high, {buckets_sql}) AS bucket"
            )
            .groupBy("tier", "bucket")
            .applyInArrow(_build_shard, f"{summary_schema}, {array_schema}")
        )
        return cls(scratch_table(shards, LARGE_ROW_OPTIONS), min_length)


def compute_line_hashes(
    texts: DataFrame,
    min_length: int,
    key_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return one row per long line of the binary ``text``, with its ``number`` and hash halves.

    If given, ``key_filter`` takes the hash keys and returns a mask of the lines to keep.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            lines = HashedLines.of(batch["text"].to_pylist(), min_length)
            if key_filter:
                mask = key_filter(lines.keys)
                lines = HashedLines(*(values[mask] for values in lines))
            passthrough = batch.drop_columns("text").take(lines.rows)
            yield pa.record_batch(
                [*passthrough.columns, lines.numbers, *lines.keys.view("<i8").T],
                [*passthrough.column_names, "number", "high", "low"],
            )

    output_template = texts.drop("text").selectExpr(
        "*", "0 AS number", "0L AS high", "0L AS low"
    )
    return texts.mapInArrow(hash_batches, output_template.schema)


def get_hash_keys(lines: pa.Table) -> np.ndarray:
    """Stack the ``high`` and ``low`` columns into perfect hash keys."""
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = get_hash_keys(lines)
    counts = lines["documents"].to_numpy()
    perfect_hash = PerfectHash.of(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        "words": perfect_hash.words,
        "level_bits": perfect_hash.level_bits,
        "fingerprints": keys[slot_order, 1],
        "counts": np.minimum(counts[slot_order], _MAX_COUNT),
        "last_owners": lines["last_owner"].to_numpy()[slot_order],
    }
    serialized = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _ARRAY_TYPES.items()
    }
    summary = {
        "buckets": lines["buckets"][0].as_py(),
        "bucket": lines["bucket"][0].as_py(),
        "most_documents": int(counts.max()),
        "lines": len(counts),
        "bytes": sum(map(len, serialized.values())),
    }
    return pa.Table.from_pylist([summary | serialized])
