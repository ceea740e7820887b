"""A size-bounded Bloom filter over common lines, used to rule out most rare lines."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions
from indexwake.limits import get_max_broadcast_bytes
from indexwake.llm.line_index import Shard

_LINES_PER_WORD = 4
_MIN_WORDS = 1 << 10
# A line sets one bit for each of these six-bit fields of its fingerprint, all in the same word.
_HASH_SHIFTS = np.array([46, 52, 58], np.uint64)


@dataclass(frozen=True)
class LineBloomFilter:
    """Bloom filter of common lines. Overfilling it adds false positives, never false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, shards: DataFrame, line_count: int, min_documents: int) -> Self:
        """Build a filter sized for ``line_count`` lines, capped at the broadcast size limit."""
        max_words = get_max_broadcast_bytes(shards.sparkSession) // 8
        num_words = max(min(line_count // _LINES_PER_WORD, max_words), _MIN_WORDS)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                Shard.from_row(row) for batch in batches for row in batch.to_pylist()
            ):
                word_indices, masks = _compute_word_masks(
                    shard.fingerprints[shard.counts >= min_documents], num_words
                )
                yield pa.record_batch(
                    [word_indices, masks.view(np.int64)], ["place", "bits"]
                )

        masks_by_word = shards.mapInArrow(
            compute_masks, "place int, bits long"
        ).groupBy("place")
        merged_masks = masks_by_word.agg(
            *alias_expressions(bits="bit_or(bits)")
        ).toArrow()
        words = np.zeros(num_words, np.int64)
        words[merged_masks["place"].to_numpy()] = merged_masks["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the lines that may be common."""
        word_indices, masks = _compute_word_masks(keys[:, 1], len(self.words))
        return self.words[word_indices] & masks == masks


def _compute_word_masks(
    fingerprints: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    bits = np.uint64(1) << (fingerprints[:, None] >> _HASH_SHIFTS & 63)
    return (fingerprints % num_words).astype(np.int32), np.bitwise_or.reduce(
        bits, axis=1
    )
