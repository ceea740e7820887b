"""Parquet tables with idempotent, exactly-once batch writes.

Each write attempt creates a new directory, ``batch=<number>/part=<kind>-<id>``, which is committed
only when Spark writes its ``_SUCCESS`` marker. A job interrupted at any point is therefore safe to
rerun. Data is never overwritten or deleted. Concurrent writers are not supported.
"""

import os
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from indexwake.functions.sql import over, quoted
from indexwake.operators.lookup import Lookup
from indexwake.scratch import checkpoint
from indexwake.sources.files import (
    SMALL_PAGE_OPTIONS,
    Location,
    join_path,
    has_glob_match,
    escape_glob,
    matching_paths,
)

# Number of parts at one compaction level that are merged into a single part at the next level.
MERGED_PARTS = 8

# One or more sort columns.
SortOrder = str | Sequence[str]

_COMPLETE_PART = re.compile(r"(.*/batch=(\d+)/part=([a-z]+)(\d*)-\w+)/_SUCCESS")


class _Part(NamedTuple):
    """A data directory covering ``MERGED_PARTS ** rank`` batches, up to and including ``batch``."""

    batch: int
    rank: int
    kind: str
    folder: str


class AppendTable:
    """An append-only table. Batch IDs must be increasing.

    Older batches are compacted, so reads open O(log n) directories. ``order`` names integer columns
    to sort each file by, which lets filters on them skip most of the file. If batch IDs are
    ``consecutive``, the cached listing is refreshed only when the next batch's directory exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        order: SortOrder = (),
        consecutive: bool = False,
    ):
        self.spark = spark
        self.path = os.fspath(path)
        self.order = [order] if isinstance(order, str) else list(order)
        self.consecutive = consecutive
        self._known: list[_Part] = []

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [part.batch for part in self._parts() if not part.rank]

    def write(self, rows: DataFrame, batch: int) -> bool:
        """Write a batch unless it is already committed. Return whether it was written."""
        committed = self._parts()
        if committed and batch <= committed[-1].batch:
            if any(part.batch == batch for part in committed):
                return False
            raise ValueError(
                f"Batch {batch} cannot follow batch {committed[-1].batch} in {self.path}"
            )
        self._store(rows, batch, self._live(committed))
        return True

    def read(self, where: str = "true") -> DataFrame:
        """Read the current table state. Later batches do not affect the returned DataFrame."""
        return self._scan(self._live(self._parts())).drop("batch").filter(where)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(
            [part for part in self._parts() if part[:2] == (batch, 0)]
        ).drop("batch")

    def _store(self, rows: DataFrame, batch: int, live_parts: list[_Part]) -> None:
        while (
            len(tail := live_parts[-MERGED_PARTS:]) == MERGED_PARTS
            and tail[0].rank == tail[-1].rank
        ):
            compacted_df = self._scan(tail).drop("batch")
            live_parts[-MERGED_PARTS:] = [
                self._add(compacted_df, tail[-1].batch, tail[-1].rank + 1, "rows")
            ]
        self._add(rows, batch, 0, "rows")

    def _add(self, rows: DataFrame, batch: int, rank: int, kind: str) -> _Part:
        part_dir = join_path(
            self.path, f"batch={batch}/part={kind}{rank or ''}-{uuid.uuid4().hex}"
        )
        writer = rows.write
        if self.order:
            writer = rows.sortWithinPartitions(self.order).write.options(
                **SMALL_PAGE_OPTIONS
            )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(part_dir, compression="zstd")
        self._known.append(_Part(batch, rank, kind, part_dir))
        return self._known[-1]

    def _parts(self) -> list[_Part]:
        if not (self.consecutive and self._known) or self._was_begun(
            self._known[-1].batch + 1
        ):
            self._known = self._listed()
        return self._known

    def _was_begun(self, batch: int) -> bool:
        return has_glob_match(
            self.spark, join_path(escape_glob(self.path), f"batch={batch}")
        )

    def _listed(self) -> list[_Part]:
        pattern = join_path(escape_glob(self.path), "batch=*/part=*/_SUCCESS")
        matches = [
            _COMPLETE_PART.fullmatch(m).groups()
            for m in matching_paths(self.spark, pattern)
        ]
        parts = [
            _Part(int(batch), int(rank or 0), kind, path)
            for path, batch, kind, rank in matches
        ]
        return sorted({part[:2]: part for part in parts}.values())

    @staticmethod
    def _live(parts: list[_Part]) -> list[_Part]:
        """Return the parts that have not been superseded by compaction."""
        live_parts = []
        for part in parts:
            live_parts[len(live_parts) - (MERGED_PARTS if part.rank else 0) :] = [part]
        return live_parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"No batch has been stored in {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        return reader.parquet(*[escape_glob(part.folder) for part in parts]).drop(
            "part"
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch is an upsert.

    A batch writes only its changed rows and readers select the latest row per key, so write cost
    scales with the changes rather than the table size. Every ``snapshot_every`` batches, a full
    snapshot is written instead to keep reads fast; earlier directories are then unused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        keys: Sequence[str],
        snapshot_every: int = 32,
        **options,
    ):
        super().__init__(spark, path, **options)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def read(self, where: str = "true") -> DataFrame:
        """Return the latest row for each key, with minimal shuffling of unchanged snapshot rows.

        ``where`` is pushed down to the scan, so it must only use columns that are constant per key.
        """
        parts = self._live(self._parts())
        snapshot_df = self._scan(parts[:1]).drop("batch").filter(where)
        if len(parts) == 1:
            return snapshot_df
        changes_df = self._scan(parts[1:]).filter(where)
        row_number_expr = (
            f"row_number() {over([quoted(key) for key in self.keys], ['batch DESC'])}"
        )
        latest_df = changes_df.selectExpr("*", f"{row_number_expr} AS _recency").filter(
            "_recency = 1"
        )
        return self._without(snapshot_df, changes_df).unionByName(
            latest_df.drop("batch", "_recency")
        )

    def _store(self, rows: DataFrame, batch: int, live_parts: list[_Part]) -> None:
        if 0 < len(live_parts) < self.snapshot_every:
            self._add(rows, batch, 0, "changes")
            return
        if live_parts:
            # The changes are used twice, but a stateful micro-batch must be evaluated only once.
            changes_df = checkpoint(rows)
            rows = self._without(self.read(), changes_df).unionByName(changes_df)
        self._add(rows, batch, 0, "snapshot")

    def _without(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return Lookup.of(changes_df.select(*self.keys)).unmatched(rows, self.keys)

    @staticmethod
    def _live(parts: list[_Part]) -> list[_Part]:
        """Return the latest snapshot and the change parts written after it."""
        snapshot_indices = [
            i for i, part in enumerate(parts) if part.kind == "snapshot"
        ]
        return parts[max(snapshot_indices, default=0) :]
